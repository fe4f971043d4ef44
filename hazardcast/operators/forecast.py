"""Temperature forecasts a day ahead, from earlier readings alone.

A forecast is the station's recent mean, free of the time of day, plus what is
usual at that hour.  Whatever it draws on was read more than 24 hours before, so
a forecast for the past is what would have been known then.
"""

from pyspark.sql import DataFrame, Window, functions as F

from hazardcast.functions.text import utc_epoch_seconds_of_text

DAY = 86_400
#: Days of a station's own readings, and days from which the daily cycle is learned.
RECENT, SEASON = 10, 30
#: Forecast where there are no earlier readings at all, in degrees C.
PRIOR = 12.0


def day_ahead(readings: DataFrame) -> DataFrame:
    """``readings`` (station_id, timestamp as UTC text, temperature) that have a
    temperature and a valid time, with the column forecast.

    The daily cycle is that of all stations over days that ended more than 24
    hours before: the mean of an hour less the mean of all hours.  A station
    without recent readings gets the mean of all stations instead of its own.
    """
    timed = (readings.withColumn("_at", utc_epoch_seconds_of_text("timestamp"))
             .where(F.col("_at").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
             .withColumn("_day", F.expr(f"_at div {DAY}")).withColumn("_hour", F.expr(f"_at % {DAY} div 3600")))
    # One row for each hour of the whole span, however many stations there are.
    hours = timed.groupBy("_day", "_hour").agg(F.sum("temperature").alias("total"), F.count("*").alias("n"))
    days = hours.groupBy("_day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    known = Window.orderBy("_day").rangeBetween(-SEASON - 1, -2)
    overall = days.select("_day", (F.sum("total").over(known) / F.sum("n").over(known)).alias("_mean"))
    same_hour = Window.partitionBy("_hour").orderBy("_day").rangeBetween(-SEASON - 1, -2)
    usual = (hours.withColumn("_hourly", F.sum("total").over(same_hour) / F.sum("n").over(same_hour)).join(overall, "_day")
             .select("_day", "_hour", "_mean", F.coalesce(F.col("_hourly") - F.col("_mean"), F.lit(0.0)).alias("_usual")))
    own = Window.partitionBy("station_id").orderBy("_at").rangeBetween(-(RECENT + 1) * DAY, -DAY - 1)
    level = F.avg(F.col("temperature") - F.col("_usual")).over(own)
    return (timed.join(usual, ["_day", "_hour"])
            .withColumn("forecast", F.coalesce(level, "_mean", F.lit(PRIOR)) + F.col("_usual"))
            .select(*readings.columns, "forecast"))
