"""Publishing keyed messages to the observation topic.

With broker settings the messages go to Kafka through Spark's Kafka sink,
which batches sends inside each task.  Without a broker they are appended
to an envelope table with the Kafka record schema, so the consumer reads
them back exactly as it would read the topic.  Connection settings, and any
secret among them, come from the caller; nothing is built in.
"""

from pyspark.sql import DataFrame, functions as F

from hazardcast.schemas import ENVELOPE_SCHEMA


def kafka_options(bootstrap_servers: str, security: dict | None = None) -> dict:
    """Writer/reader options for a broker; ``security`` holds the
    ``kafka.*`` settings (protocol, SASL mechanism, JAAS config)."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    for k, v in (security or {}).items():
        options[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return options


def publish_kafka(messages: DataFrame, topic: str, options: dict) -> None:
    (messages.select("key", "value").write.format("kafka")
     .options(**options).option("topic", topic).save())


def _existing_offsets(spark, path: str) -> dict[int, int]:
    """Next free offset of each partition of an envelope table (one row per
    topic partition, so its size is bounded by the partition count)."""
    try:
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        rows = existing.groupBy("partition").agg(F.max("offset").alias("m")).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {r["partition"]: r["m"] + 1 for r in rows}


def publish_envelope(messages: DataFrame, path: str, topic: str, offset_base: int | None = None) -> None:
    """Writes messages to an envelope table.  Each Spark partition of the
    input becomes one topic partition, numbered without a shuffle.

    Without ``offset_base`` the rows are appended and offsets continue from
    the table's last offset per partition.  With it, ``path`` is one
    batch's folder, rewritten whole, and offsets start at ``offset_base``:
    a batch written again gets the same offsets instead of new ones."""
    spark = messages.sparkSession
    starts = _existing_offsets(spark, path) if offset_base is None else {}
    part = F.spark_partition_id()
    row_in_part = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    base = F.lit(offset_base or 0).cast("long")
    if starts:
        base = F.coalesce(F.create_map(*[F.lit(x) for kv in starts.items() for x in kv])[part], base)
    envelope = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (base + row_in_part).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append" if offset_base is None else "overwrite").parquet(path)


def publish(messages: DataFrame, topic: str, envelope_path: str | None = None,
            kafka: dict | None = None, offset_base: int | None = None) -> None:
    """Publishes (key, value) rows to Kafka when ``kafka`` options are given,
    else to the envelope table at ``envelope_path``."""
    if kafka:
        publish_kafka(messages, topic, kafka)
    elif envelope_path:
        publish_envelope(messages, envelope_path, topic, offset_base)
    else:
        raise ValueError("give Kafka options or an envelope table path")
