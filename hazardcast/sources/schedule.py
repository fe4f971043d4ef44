"""Poll times as a stream: each trigger gets those that came due since the last one.

The stream's offset is the last poll time handed out, so a checkpoint of it
says which polls are done, and a trigger that runs again gets the same ones.
"""

import json
import time
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "feed string, poll_time timestamp"


class PollTimes(DataSourceStreamReader):
    def __init__(self, feeds: dict[str, list[int]], until: int | None):
        self.feeds, self.until = feeds, until

    def initialOffset(self) -> dict:
        return {"polled": min(first for first, _ in self.feeds.values()) - 1}

    def latestOffset(self) -> dict:
        now = int(time.time()) if self.until is None else min(int(time.time()), self.until)
        due = [now - (now - first) % every for first, every in self.feeds.values() if first <= now]
        return {"polled": max(due)} if due else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((feed, first, every, start["polled"], end["polled"])) for feed, (first, every) in self.feeds.items()]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        feed, first, every, after, last = partition.value
        begin = first if after < first else after + every - (after - first) % every
        for seconds in range(begin, last + 1, every):
            yield feed, datetime.fromtimestamp(seconds, timezone.utc)


class PollSchedule(DataSource):
    """Stream source ``poll_schedule``.  Option ``feeds`` is a JSON object from
    names to [first poll time, seconds between polls]; ``until`` ends them."""

    @classmethod
    def name(cls) -> str:
        return "poll_schedule"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> PollTimes:
        until = self.options.get("until")
        return PollTimes(json.loads(self.options["feeds"]), None if until is None else int(until))


def poll_times(spark: SparkSession, feeds: dict[str, tuple[datetime, int]], until: datetime | None = None) -> DataFrame:
    """Stream of (feed, poll_time).  ``feeds`` gives the first poll time, with time zone, and the seconds between polls."""
    spark.dataSource.register(PollSchedule)
    stream = spark.readStream.format("poll_schedule").option(
        "feeds", json.dumps({name: [int(first.timestamp()), every] for name, (first, every) in feeds.items()}))
    return (stream if until is None else stream.option("until", int(until.timestamp()))).load()
