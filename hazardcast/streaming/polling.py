"""Both weather APIs as one stream of polls."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazardcast.plans import polls

#: Offsets that each trigger may use in a topic partition.
OFFSETS = 1 << 32


@dataclass
class PolledFeed:
    """One API: the requests for given poll times, who answers them, the
    columns of its answers and how they are read."""
    ask: Callable[[list[datetime]], DataFrame]
    transport: Callable[[dict], tuple]
    answers: str
    read: Callable[[DataFrame], DataFrame]


@dataclass
class PollSink:
    """``foreachBatch`` writer: asks for the polls of a trigger, lands every
    answer and publishes the observations, all in folders of that trigger,
    which a repeated one writes anew."""
    feeds: dict[str, PolledFeed]
    path: str

    def __call__(self, due: DataFrame, batch_id: int) -> None:
        # Poll times only, a few for each trigger.
        times = [(r.feed, datetime.fromtimestamp(r.s, timezone.utc)) for r in due.selectExpr("feed", "unix_seconds(poll_time) s").collect()]
        for name, feed in self.feeds.items():
            own = sorted(t for n, t in times if n == name)
            if own:
                polls.publish(feed.ask(own), feed.transport, feed.answers, feed.read, f"{name}_polls",
                              out=f"{self.path}/{name}/batch={batch_id}", offset_base=batch_id * OFFSETS)


def start(due: DataFrame, feeds: dict[str, PolledFeed], path: str, trigger: dict, query_name: str = "weather_polls") -> StreamingQuery:
    """Runs the polls of the stream ``due`` (see ``sources.schedule``) into tables below ``path``."""
    return (due.writeStream.foreachBatch(PollSink(feeds, path)).option("checkpointLocation", f"{path}/checkpoint")
            .trigger(**trigger).queryName(query_name).start())


def published(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Observations of a feed from all triggers so far."""
    return spark.read.parquet(f"{path}/{feed}/batch=*/published").drop("key", "value")
