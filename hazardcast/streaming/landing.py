"""Append-once streaming jobs: topic landing and the two feeds.

Each micro-batch removes the copies inside itself, then drops the keys the
target table already holds, then appends.  A replayed batch, a re-landed
record or answer, and a restart therefore never add a row twice, and the
checkpoint makes sure no new input is skipped.  For topic records the check
against the table reads only the offset ranges of the batch's partitions.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardcast.operators import city, messages, station
from hazardcast.schemas import OBSERVATION_NAMES, RECORD_KEY
from hazardcast.sinks import topic as topic_sink

TOPIC_NAME = "weather_obs"


def _read_or_none(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_or_empty(spark, path: str, schema) -> DataFrame:
    found = _read_or_none(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def new_rows(rows: DataFrame, path: str, key: list[str], ranged: bool = False) -> DataFrame:
    """Rows of ``rows`` whose key is in neither an earlier row of the batch
    nor the table at ``path``."""
    rows = rows.dropDuplicates(key)
    existing = _read_or_none(rows.sparkSession, path)
    if existing is None:
        return rows
    seen = existing.select(*key)
    if ranged:
        # One row for each topic partition of the batch; the join prunes the table's folders.
        ranges = rows.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        seen = (seen.join(ranges, ["topic", "partition"]).where(F.col("offset").between(F.col("lo"), F.col("hi")))
                .select(*key))
    return rows.join(seen, key, "left_anti")


LANDED_COLUMNS = [*RECORD_KEY, "publish_time", *OBSERVATION_NAMES]


def append_once(rows: DataFrame, path: str, key: list[str], ranged: bool = False) -> DataFrame:
    """Appends the new rows to ``path`` and returns them.  Topic records are
    stored by topic and partition, so the check of a later batch against
    the table lists only the folders of that batch's partitions."""
    fresh = new_rows(rows, path, key, ranged)
    writer = fresh.write.mode("append")
    if ranged:
        writer = writer.partitionBy("topic", "partition")
    writer.parquet(path)
    return fresh


@dataclass
class LandingSink:
    """Decoded observation objects to ``table``, the rest to ``quarantine``."""
    table: str
    quarantine: str

    def decoded(self, records: DataFrame) -> DataFrame:
        return messages.decode(records.withColumnRenamed("timestamp", "publish_time"), keep=(*RECORD_KEY, "publish_time"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kinded = messages.with_value_kind(batch).persist()
        try:
            append_once(self.decoded(kinded.where(F.col("value_kind") == "object")), self.table, RECORD_KEY, ranged=True)
            append_once(messages.quarantine_rows(kinded.drop("value_kind")), self.quarantine, RECORD_KEY, ranged=True)
        finally:
            kinded.unpersist()


@dataclass
class FeedSink:
    """Publishes each newly landed answer once: its observation rows go to
    ``published`` (with their message key and value) and to the topic
    envelope; unusable answers go to ``rejects``."""
    published: str
    envelope: str
    rejects: str
    feed: str
    kafka: dict | None = field(default=None)
    topic: str = TOPIC_NAME

    def rows(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        if self.feed == "city":
            flat = city.flatten(batch)
            rows = city.as_observations(flat)
            rejects = flat.where(F.col("error").isNotNull()).select("request_id", F.col("error").alias("reason"))
            return rows, rejects, ["request_id"]
        readings = station.explode_hourly(batch)
        rows = station.as_observations(readings)
        answers = station.parse_answers(batch)
        rejects = answers.where(F.col("reject_reason").isNotNull()).select(
            "request_id", F.col("reject_reason").alias("reason"))
        return rows, rejects, list(station.READING_KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(["request_id"]).persist()
        try:
            # Requests handled by earlier batches, read only within this
            # batch's request-id range (pushed down to the file statistics);
            # output of an earlier attempt at this same batch id is
            # rewritten below.
            lo, hi = batch.agg(F.min("request_id"), F.max("request_id")).collect()[0]
            in_range = F.col("request_id").between(lo, hi) if lo is not None else F.lit(False)
            seen = [t.where((F.col("batch") < batch_id) & in_range).select("request_id")
                    for t in (_read_or_none(spark, self.published), _read_or_none(spark, self.rejects))
                    if t is not None]
            if seen:
                seen_ids = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
                batch = batch.join(seen_ids.distinct(), "request_id", "left_anti")
            rows, rejects, key = self.rows(batch)
            rows = rows.dropDuplicates(key).withColumns(
                {"key": messages.named_key(self.feed, key), "value": messages.message_value()})
            # The keys follow from the answer and reading, so a replayed batch sends the same ones again.
            out = f"{self.published}/batch={batch_id}"
            rows.write.mode("overwrite").parquet(out)
            landed = spark.read.parquet(out)
            topic_sink.publish(landed.select("key", "value"), self.topic, kafka=self.kafka,
                               envelope_path=f"{self.envelope}/batch={batch_id}", offset_base=batch_id << 32)
            rejects.dropDuplicates(["request_id"]).write.mode("overwrite").parquet(f"{self.rejects}/batch={batch_id}")
        finally:
            batch.unpersist()


def start_foreach(stream: DataFrame, sink, checkpoint: str, query_name: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def published_columns(feed: str) -> list[str]:
    head = ["request_id"] if feed == "city" else list(station.READING_KEY)
    return head + OBSERVATION_NAMES
