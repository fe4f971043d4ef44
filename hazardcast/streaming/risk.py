"""The consumer as Structured Streaming jobs.

topic stream -> decode -> label -> running maxima per location (state
store) -> per-trigger output written by ``foreachBatch`` into a versioned
table.  Every write is keyed by the micro-batch id, so a batch replayed
after a failure rewrites its own output instead of adding rows.  There is
no watermark: late rows always update their location and state never
expires, exactly as the batch roll-up over all history.

Output modes:

* complete  every trigger re-emits every location; the sink replaces the
            table with that batch (the table holds the latest trigger).
* update    a trigger emits only the locations with new input; the sink
            upserts them by key (maxima never fall, so nothing is deleted).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazardcast import rules
from hazardcast.operators import messages, risk
from hazardcast.sinks import versioned

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
ALERT_KEY = ["location", "nature"]


def risk_state(records: DataFrame, keys=("location",), profile: str = rules.COMPAT,
               lenient: bool | None = None, partitions: int | None = None) -> DataFrame:
    """Streaming (or batch) risk state from topic records.  ``partitions``
    spreads each micro-batch round-robin before decoding, for sources whose
    large batches arrive in fewer splits than there are task slots; it is off
    by default, as for batches of some ten thousand records the extra
    shuffle costs more than the parallel parse saves."""
    if partitions:
        records = records.repartition(partitions)
    if lenient is None:
        # The corrected profile also reads quoted numbers, as its backfill does.
        lenient = profile == rules.CORRECTED
    decoded = messages.decode(records, keep=(), lenient=lenient, fields=risk.LABEL_INPUTS)
    labelled = risk.label(decoded, profile)
    if "day" in keys:
        labelled = labelled.withColumn("day", risk.daily_key())
    return risk.rollup(labelled, keys=keys, profile=profile)


@dataclass
class VersionedSink:
    """``foreachBatch`` writer: batch ``n`` becomes version ``n`` of the
    table at ``path``, replacing (complete) or upserting by ``keys``.

    ``notify``, if given, is called as ``notify(rows, batch_id)`` after the
    batch is committed, with that batch's rows as written (for example to
    send notifications from the executors with ``rows.foreachPartition``).
    A replayed batch notifies again with the same rows.
    """
    path: str
    keys: tuple | None = None
    to_alerts: bool = False
    notify: Callable[[DataFrame, int], None] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = risk.alerts_from_state(batch) if self.to_alerts else batch
        if self.keys is None:
            versioned.replace(rows, self.path, batch_id)
        else:
            versioned.merge(rows, self.path, batch_id, list(self.keys))
        if self.notify is not None:
            written = versioned.read_version(batch.sparkSession, self.path, batch_id) if self.keys is None \
                else rows
            self.notify(written, batch_id)


def start(state: DataFrame, sink: VersionedSink | None, checkpoint: str, output_mode: str = "complete",
          query_name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Starts a named stream of ``state`` into ``sink``; offsets and
    aggregation state are kept in ``checkpoint``, so a restart resumes
    after the last committed batch.  Without a sink the rows go to the
    console, for watching a stream by hand."""
    writer = state.writeStream.outputMode(output_mode)
    writer = writer.format("console") if sink is None else writer.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def alert_stream(records: DataFrame, table: str, checkpoint: str, output_mode: str = "complete",
                 query_name: str = "risk_alerts", trigger: dict | None = None,
                 profile: str = rules.COMPAT,
                 notify: Callable[[DataFrame, int], None] | None = None,
                 partitions: int | None = None) -> StreamingQuery:
    """The consumer job: alerts of every trigger into ``table``.  In update
    mode only changed locations are emitted and upserted by location and
    hazard.  ``notify`` receives each committed batch's alert rows."""
    keys = tuple(ALERT_KEY) if output_mode == "update" else None
    sink = VersionedSink(table, keys=keys, to_alerts=True, notify=notify)
    state = risk_state(records, profile=profile, partitions=partitions)
    return start(state, sink, checkpoint, output_mode, query_name, trigger)


def state_stream(records: DataFrame, table: str, checkpoint: str, output_mode: str = "complete",
                 keys=("location",), query_name: str | None = None, trigger: dict | None = None,
                 partitions: int | None = None) -> StreamingQuery:
    """Running risk state per ``keys`` into ``table`` (replaced per trigger
    in complete mode, merged by ``keys`` in update mode)."""
    sink = VersionedSink(table, keys=tuple(keys) if output_mode == "update" else None)
    return start(risk_state(records, keys=keys, partitions=partitions), sink, checkpoint, output_mode, query_name,
                 trigger)


def drain(query: StreamingQuery) -> None:
    """Lets a running query process everything available, then stops it,
    re-raising a failure of the stream."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(query: StreamingQuery) -> None:
    """Waits until an ``availableNow`` query has read everything, re-raising
    a failure of the stream."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest(spark, table: str, schema=None) -> DataFrame:
    """The table's newest version.  Before the first batch, as on an empty
    topic, it is an empty table of ``schema``."""
    df = versioned.read_latest(spark, table)
    if df is None:
        if schema is None:
            raise RuntimeError(f"no committed batch in {table}")
        df = spark.createDataFrame([], schema)
    return df
