"""Batch jobs over the landed observation topic.

Each job takes ``(spark, folder)``, where ``folder`` holds the landed tables,
and returns a DataFrame.  Jobs that return one row per record first reduce
landed copies to one row per (topic, partition, offset); jobs built only
from maxima skip that shuffle, because repeated records cannot change a
maximum.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hazardcast import rules
from hazardcast.functions.risk import (
    frost_risk, gust_risk, heat_risk, humidity_risk, is_harmful, rain_risk,
)
from hazardcast.operators import messages, risk
from hazardcast.schemas import RECORD_KEY, RISK_COLUMNS
from hazardcast.sources.tables import TOPIC, distinct_records, land, read_table, run_folder


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC)


def observations(spark: SparkSession, folder: str, lenient: bool = False, distinct: bool = True,
                 keep=tuple(RECORD_KEY), fields=None) -> DataFrame:
    """Decoded observations (all fields, or only ``fields``) with their
    record key (and ``keep`` columns)."""
    decoded = messages.decode(topic(spark, folder), keep=keep, lenient=lenient, fields=fields)
    return distinct_records(decoded) if distinct else decoded


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic from the earliest record with its envelope, nothing
    decoded; one row per record."""
    return distinct_records(topic(spark, folder)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return observations(spark, folder)


def decode_messages_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return observations(spark, folder, lenient=True)


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records with their reason, written to a quarantine table
    and read back from it."""
    rows = messages.quarantine_rows(distinct_records(topic(spark, folder).select(*RECORD_KEY, "value")))
    return land(rows, f"{run_folder(spark, 'quarantine')}/quarantine")


def _single_label(spark, folder, column, expr) -> DataFrame:
    # Labelled first, so that only the key and a short label are shuffled to remove copies.
    decoded = observations(spark, folder, distinct=False, fields=risk.LABEL_INPUTS)
    return distinct_records(decoded.select(*RECORD_KEY, expr.alias(column)))


def risk_rain(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_pluie", rain_risk("humidite", "description"))


def risk_heat(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_chaleur", heat_risk("temperature"))


def risk_heat_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_chaleur", heat_risk("temperature", rules.CORRECTED))


def risk_frost(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_gel", frost_risk("temperature"))


def risk_gust(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_rafale", gust_risk("vent"))


def risk_humidity(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_humidite", humidity_risk("humidite"))


def risk_humidity_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _single_label(spark, folder, "risque_humidite", humidity_risk("humidite", rules.CORRECTED))


def risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All five labels per record, as the consumer computes them before grouping."""
    labelled = risk.label(observations(spark, folder, distinct=False, fields=risk.LABEL_INPUTS))
    return distinct_records(labelled.select(*RECORD_KEY, "location", "timestamp", *RISK_COLUMNS))


def _labelled_all(spark, folder, profile=rules.COMPAT, lenient=False) -> DataFrame:
    """Every landed row decoded and labelled, copies included (for maxima)."""
    return risk.label(observations(spark, folder, lenient=lenient, distinct=False, fields=risk.LABEL_INPUTS),
                      profile)


def risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return risk.rollup(_labelled_all(spark, folder))


def risk_rollup_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return risk.rollup(_labelled_all(spark, folder, rules.CORRECTED), profile=rules.CORRECTED)


def risk_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    labelled = _labelled_all(spark, folder).withColumn("day", risk.daily_key())
    return risk.rollup(labelled, keys=("location", "day"))


def unpivot_risks(spark: SparkSession, folder: str) -> DataFrame:
    return risk.unpivot(risk_rollup(spark, folder))


def filter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return risk.harmful(unpivot_risks(spark, folder))


def format_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return risk.format_alerts(unpivot_risks(spark, folder))


def risk_alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's query in batch over the whole topic."""
    return risk.alerts_from_state(risk_rollup(spark, folder))


def risk_alert_backfill_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill with lenient decoding and the corrected profile."""
    obs = observations(spark, folder, lenient=True, distinct=False, fields=risk.LABEL_INPUTS)
    return risk.alerts(obs, rules.CORRECTED)


def alert_counts_by_hazard(spark: SparkSession, folder: str) -> DataFrame:
    return (risk_alert_backfill(spark, folder).groupBy("nature", "risque")
            .agg(F.count(F.lit(1)).alias("locations")))


def risk_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    combined = risk_labels(spark, folder).groupBy(*RISK_COLUMNS).agg(F.count(F.lit(1)).alias("readings"))
    return risk.unpivot(combined, ids=("readings",)).groupBy("nature", "risque").agg(F.sum("readings").alias("readings"))


def hazard_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and hazard: first harmful reading time and their number."""
    combined = (risk_labels(spark, folder).groupBy("location", *RISK_COLUMNS)
                .agg(F.min("timestamp").alias("first"), F.count(F.lit(1)).alias("n")))
    long = risk.unpivot(combined, ids=("location", "first", "n")).where(is_harmful("risque"))
    return (long.groupBy("location", "nature")
            .agg(F.min("first").alias("first_timestamp"), F.sum("n").alias("readings")))


def alert_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows per location and calendar day: the daily risk state
    unpivoted, harmless levels dropped, title and message as for the
    all-time alerts.  Unlike the all-time state, a risk here clears on the
    first day without a harmful reading."""
    daily = risk_rollup_daily(spark, folder)
    rows = risk.format_alerts(risk.harmful(risk.unpivot(daily, ids=("location", "day", "timestamp"))))
    return rows.select("location", "day", "timestamp", "nature", "risque", "title", "message")


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a location's daily level of a hazard changes, compared
    with the previous day that location reported: ``raised`` (harmless or
    first day -> harmful), ``changed`` (harmful -> another harmful level),
    ``cleared`` (harmful -> harmless).  Readings without a day are left out.

    The window runs over the daily state, at most one row per location, day
    and hazard, so a location with many readings still has few rows here.
    """
    daily = risk.unpivot(risk_rollup_daily(spark, folder).where(F.col("day").isNotNull()),
                         ids=("location", "day"))
    order = Window.partitionBy("location", "nature").orderBy("day")
    with_prev = daily.withColumn("previous_risque", F.lag("risque").over(order))
    now, before = is_harmful("risque"), F.coalesce(is_harmful("previous_risque"), F.lit(False))
    change = (F.when(now & ~before, F.lit("raised"))
              .when(now & before & (F.col("risque") != F.col("previous_risque")), F.lit("changed"))
              .when(~now & before, F.lit("cleared")))
    return (with_prev.withColumn("change", change).where(F.col("change").isNotNull())
            .select("location", "nature", "day", "previous_risque", "risque", "change"))
