from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hazardcast.operators import forecast
from hazardcast.plans import feeds

SCHEMA = "station_id string, timestamp string, temperature double"


def test_forecasts_are_close(spark, sf001):
    found = feeds.temperature_forecast(spark, sf001)
    rows, error, missing = found.agg(F.count("*"), F.avg(F.abs(F.col("forecast") - F.col("temperature"))),
                                     F.count_if(F.col("forecast").isNull() | F.isnan("forecast"))).first()
    assert rows > 500 and error < 4.0 and missing == 0


def test_later_readings_change_no_forecast(spark):
    start = datetime(2026, 4, 30)
    times = [(s, start + timedelta(hours=i * 5 + s)) for s in range(3) for i in range(60)]

    def forecasts(changed_from):
        # Made-up readings; those from the given time on are altered.
        rows = [(str(s), str(t), float(t.hour + s + (500 if changed_from and t >= changed_from else 0))) for s, t in times]
        rows += [("odd", "2026-04-31 00:00:00", 1.0), ("odd", None, 1.0), ("new", "2026-05-09 00:00:00", None)]
        return {(r.station_id, r.timestamp): r.forecast for r in forecast.day_ahead(spark.createDataFrame(rows, SCHEMA)).collect()}

    before = forecasts(None)
    assert len(before) == len(times) and None not in before.values()
    changed = start + timedelta(days=8, hours=3)
    after = forecasts(changed)
    limit = str(changed + timedelta(days=1))
    assert {k: v for k, v in before.items() if k[1] <= limit} == {k: v for k, v in after.items() if k[1] <= limit}
    assert before != after and forecast.day_ahead(spark.createDataFrame([], SCHEMA)).count() == 0
