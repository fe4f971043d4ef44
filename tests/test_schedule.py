"""Poll times that the schedule hands out, and triggers that run twice."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from hazardcast.plans import polls
from hazardcast.sources.schedule import PollTimes, poll_times
from hazardcast.streaming import polling

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def told(row):
    return (200, '{"main": {"temp": 7.5}}') if row["city"] == "Lumen" else (None, None)


def test_every_poll_time_once_however_offsets_fall():
    feeds = {"a": [100, 10], "b": [105, 7]}
    wanted = sorted((f, t) for f, (first, every) in feeds.items() for t in range(first, 201, every))
    for step in (1, 3, 10, 64):
        reader, found = PollTimes(feeds, 200), []
        done = reader.initialOffset()
        for until in [*range(100, 200, step), 200]:
            end = PollTimes(feeds, until).latestOffset()
            found += [(f, int(t.timestamp())) for p in reader.partitions(done, end) for f, t in reader.read(p)]
            done = end
        assert sorted(found) == wanted


def test_a_repeated_trigger_leaves_everything_once(spark, tmp_path):
    watch = spark.createDataFrame([("Lumen",), ("Nowhere",)], "city string")
    feed = polling.PolledFeed(lambda times: polls.city_polls(watch, times), told, polls.CITY_ANSWERS, polls.city_observations)
    due, path = poll_times(spark, {"city": (START, 3600)}, START + timedelta(hours=2)), str(tmp_path)
    polling.start(due, {"city": feed}, path, {"availableNow": True}).awaitTermination()
    sink = polling.PollSink({"city": feed}, path)
    again = spark.createDataFrame([("city", START + timedelta(hours=h)) for h in range(3)], "feed string, poll_time timestamp")
    for _ in range(2):
        assert spark.read.parquet(f"{path}/city/batch=0/answers").groupBy("city").count().orderBy("city").collect() == [("Lumen", 3), ("Nowhere", 3)]
        assert polling.published(spark, path, "city").select(F.hour("poll_time"), "location").orderBy("poll_time").collect() == [
            (h, "Lumen") for h in range(3)]
        assert spark.read.parquet(f"{path}/city/batch=0/topic").count() == 3
        sink(again, 0)
