"""Hours in which something watched gave no data.

Watching and data both become changes at whole hours: +1 where a stretch
begins, -1 where it ends.  Running sums then tell for every hour between two
changes whether it was watched and whether there was data, however the
stretches overlap, repeat or touch.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from hazardcast.functions.text import utc_text
from hazardcast.sources.watchlists import STATION_PREFIX, dense_index

HOUR = 3_600_000_000


def _hour(time: Column, up: bool = False) -> Column:
    """Whole hours since 1970 up to ``time``, or to the next full hour with ``up``."""
    micros = F.unix_micros(time)
    rest = F.pmod(-micros if up else micros, F.lit(HOUR))
    return F.call_function("div", micros + rest if up else micros - rest, F.lit(HOUR))


def gaps(periods: DataFrame, answered: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Longest runs of watched hours without data from ``start`` to ``end``
    (whole hours, with time zone): feed, name, gap_from, gap_until and hours.

    ``periods`` has feed, name, active_from and active_until (null: no end);
    an hour counts if one period holds all of it.  ``answered`` has a row with
    feed, name and time for everything received."""
    first, last = (int(t.timestamp()) // 3600 for t in (start, end))
    begun = F.greatest(_hour(F.col("active_from"), up=True), F.lit(first))
    ended = F.least(F.coalesce(_hour(F.col("active_until")), F.lit(last)), F.lit(last))
    watched = periods.select("feed", "name", begun.alias("a"), ended.alias("b")).where("a < b").distinct()
    # One row per hour with data, whatever the number of answers in it.
    received = (answered.select("feed", "name", _hour(F.col("time")).alias("a")).where(F.col("a").between(first, last - 1)).distinct()
                .withColumn("b", F.col("a") + 1))

    def changes(stretches: DataFrame, kind: str) -> DataFrame:
        ends = F.explode(F.array(F.struct(F.col("a").alias("hour"), F.lit(1).alias(kind)), F.struct(F.col("b").alias("hour"), F.lit(-1).alias(kind))))
        return stretches.select("feed", "name", ends.alias("c")).select("feed", "name", "c.*")

    in_time = Window.partitionBy("feed", "name").orderBy("hour")
    steps = (changes(watched, "watched").unionByName(changes(received, "received"), allowMissingColumns=True)
             .groupBy("feed", "name", "hour").agg(F.coalesce(F.sum("watched"), F.lit(0)).alias("w"), F.coalesce(F.sum("received"), F.lit(0)).alias("r")))
    missing = (F.sum("w").over(in_time) > 0) & (F.sum("r").over(in_time) == 0)
    states = steps.select("feed", "name", "hour", missing.alias("missing"), F.lead("hour").over(in_time).alias("until"))
    runs = states.withColumn("run", F.count_if(~F.col("missing")).over(in_time)).where("missing")
    found = runs.groupBy("feed", "name", "run").agg(F.min("hour").alias("a"), F.max("until").alias("b"))
    return found.select("feed", "name", F.timestamp_seconds(F.col("a") * 3600).alias("gap_from"),
                        F.timestamp_seconds(F.col("b") * 3600).alias("gap_until"), (F.col("b") - F.col("a")).alias("hours"))


def repeat_requests(found: DataFrame, batch_size: int = 10) -> DataFrame:
    """Station API requests that cover every station gap: stations, start_param and end_param.

    The API answers from a start hour to the end of a day.  Gaps that agree in
    both share requests of up to ``batch_size`` stations."""
    last_hour = F.col("gap_until") - F.expr("interval 1 hour")
    asked = found.where("feed = 'station'").select(F.struct(
        F.replace(F.substring(utc_text("gap_from"), 1, 13), F.lit(" "), F.lit("-")).alias("start_param"),
        F.substring(utc_text(last_hour), 1, 10).alias("end_param"), F.col("name").alias("station_id")).alias("gap")).distinct()
    batches = dense_index(asked, "gap").withColumn("batch", F.expr(f"_index div {batch_size}"))
    stations = F.array_join(F.transform(F.array_sort(F.collect_list("gap.station_id")), lambda i: F.concat(F.lit(STATION_PREFIX), i)), "&")
    return batches.groupBy("gap.start_param", "gap.end_param", "batch").agg(stations.alias("stations")).select(
        "stations", "start_param", "end_param")
