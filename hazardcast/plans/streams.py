"""Streaming jobs run to the end of their input, for backfills and checks.

Each job streams a landed table, keeps offsets and state in a fresh
checkpoint below the shared work folder, and returns the final content of
its sink table.  The consumer job runs on its five-second processing-time
trigger and is stopped once it has caught up; the others use an
``availableNow`` trigger (read everything there, in as many micro-batches
as the source allows, then stop).  In production the same
``hazardcast.streaming`` calls run continuously against Kafka or a landing
folder.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardcast.operators import risk
from hazardcast.schemas import ALERT_COLUMNS, RISK_STATE_COLUMNS
from hazardcast.sources.tables import CITY_FETCHES, STATION_FETCHES, TOPIC, run_folder
from hazardcast.streaming import landing, notices, risk as risk_streams
from hazardcast.streaming.source import landed_stream

TO_END = {"availableNow": True}


def _alerts(spark: SparkSession, folder: str, job: str, output_mode: str, trigger=None) -> DataFrame:
    out = run_folder(spark, job)
    records = landed_stream(spark, folder, TOPIC)
    q = risk_streams.alert_stream(records, f"{out}/alerts", f"{out}/checkpoint", output_mode=output_mode,
                                  query_name=job, trigger=trigger or TO_END)
    if trigger:
        risk_streams.drain(q)
    else:
        risk_streams.run_to_end(q)
    schema = risk.alerts_from_state(risk_streams.risk_state(records)).schema
    return risk_streams.latest(spark, f"{out}/alerts", schema).select(*ALERT_COLUMNS)


def risk_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer job as deployed: a named query on the five-second
    processing-time trigger, complete output per trigger into the alert
    table; stopped once it has caught up with the landed topic."""
    return _alerts(spark, folder, "risk_alert_stream", "complete", trigger=risk_streams.DEFAULT_TRIGGER)


def alert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after the stream: one version per batch id, the
    latest holding the last trigger's alerts."""
    return _alerts(spark, folder, "alert_sink", "complete")


def stream_alerts_update(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of changed locations only, upserted by location and hazard."""
    return _alerts(spark, folder, "stream_alerts_update", "update")


def _state(spark: SparkSession, folder: str, job: str, output_mode: str, keys) -> DataFrame:
    out = run_folder(spark, job)
    records = landed_stream(spark, folder, TOPIC)
    q = risk_streams.state_stream(records, f"{out}/state", f"{out}/checkpoint", output_mode=output_mode,
                                  keys=keys, query_name=job, trigger=TO_END)
    risk_streams.run_to_end(q)
    return risk_streams.latest(spark, f"{out}/state", risk_streams.risk_state(records, keys=keys).schema)


def stream_risk_state(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "stream_risk_state", "complete", ("location",)).select(*RISK_STATE_COLUMNS)


def stream_risk_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, "stream_risk_state_upsert", "update", ("location",)).select(*RISK_STATE_COLUMNS)


def stream_daily_risk(spark: SparkSession, folder: str) -> DataFrame:
    state = _state(spark, folder, "stream_daily_risk", "update", ("location", "day"))
    return state.select("location", "day", *RISK_STATE_COLUMNS[1:])


def hazard_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One notice when a hazard begins at a location and one when it clears."""
    out = run_folder(spark, "hazard_notices")
    risk_streams.run_to_end(notices.start(landed_stream(spark, folder, TOPIC), out, f"{out}/checkpoint", TO_END))
    return notices.read(spark, out)


def observation_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic landed as decoded observations; undecodable records go to
    a quarantine table beside it."""
    out = run_folder(spark, "observation_landing")
    sink = landing.LandingSink(f"{out}/observations", f"{out}/quarantine")
    records = landed_stream(spark, folder, TOPIC)
    q = landing.start_foreach(records, sink, f"{out}/checkpoint",
                              query_name="observation_landing", trigger=TO_END)
    risk_streams.run_to_end(q)
    return landing.read_or_empty(spark, f"{out}/observations", sink.decoded(records).schema).select(*landing.LANDED_COLUMNS)


def _feed(spark: SparkSession, folder: str, feed: str, table: str) -> DataFrame:
    out = run_folder(spark, f"stream_{feed}_feed")
    sink = landing.FeedSink(f"{out}/published", f"{out}/topic", f"{out}/rejects", feed)
    answers = landed_stream(spark, folder, table)
    q = landing.start_foreach(answers, sink, f"{out}/checkpoint",
                              query_name=f"{feed}_feed", trigger=TO_END)
    risk_streams.run_to_end(q)
    return landing.read_or_empty(spark, f"{out}/published", sink.rows(answers)[0].schema).select(*landing.published_columns(feed))


def stream_city_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "city", CITY_FETCHES)


def stream_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "station", STATION_FETCHES)
