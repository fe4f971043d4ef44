"""Labelling, roll-ups and alerts: the consumer's query.

observations -> five risk labels -> greatest label per location ->
one row per hazard -> drop harmless levels -> title and message.

The compat roll-up takes the greatest label *text* (UTF-8 byte order), so a
milder label can hide a worse one (heat: aucun < extrême < modéré < élevé).
The corrected roll-up takes the most severe label by rank.  Both are plain
``groupBy().agg()`` with partial aggregation before the shuffle, so a
location that holds a large share of the records is combined map-side.
"""

from pyspark.sql import Column, DataFrame, functions as F

from hazardcast import rules
from hazardcast.functions.risk import is_harmful, label_of_rank, risk_label_columns, severity_rank
from hazardcast.schemas import ALERT_COLUMNS, NATURES, RISK_COLUMNS


# Observation fields that the labels and the roll-up read.
LABEL_INPUTS = ["location", "timestamp", "humidite", "description", "temperature", "vent"]


def label(df: DataFrame, profile: str = rules.COMPAT) -> DataFrame:
    """Adds the five ``risque_*`` columns."""
    return df.withColumns(risk_label_columns(profile))


def rollup(labelled: DataFrame, keys=("location",), profile: str = rules.COMPAT) -> DataFrame:
    """Per key group, the greatest timestamp text and each hazard's greatest
    label; null keys form their own group."""
    keys = list(keys)
    if profile == rules.COMPAT:
        aggs = [F.max(c).alias(c) for c in RISK_COLUMNS]
    else:
        aggs = [F.max(severity_rank(n, c)).alias(c) for n, c in zip(NATURES, RISK_COLUMNS)]
    out = labelled.groupBy(*keys).agg(F.max("timestamp").alias("timestamp"), *aggs)
    if profile != rules.COMPAT:
        out = out.withColumns({c: label_of_rank(n, c) for n, c in zip(NATURES, RISK_COLUMNS)})
    return out.select(*keys, "timestamp", *RISK_COLUMNS)


def daily_key() -> Column:
    """Calendar day of an observation: the first ten characters of its time text."""
    return F.substring("timestamp", 1, 10)


def unpivot(state: DataFrame, ids=("location", "timestamp")) -> DataFrame:
    """Five rows per state row: nature (the column name without
    ``risque_``) and risque (its value)."""
    pairs = ", ".join(f"'{n}', `{c}`" for n, c in zip(NATURES, RISK_COLUMNS))
    return state.select(*ids, F.expr(f"stack({len(NATURES)}, {pairs}) AS (nature, risque)"))


def harmful(rows: DataFrame) -> DataFrame:
    """Keeps the levels worth an alert."""
    return rows.where(is_harmful("risque"))


def _none_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def format_alerts(rows: DataFrame) -> DataFrame:
    """Adds the alert title and three-line message; nulls read 'None'."""
    title = F.concat(F.lit("Risque de "), F.col("nature"))
    message = F.concat(
        _none_if_null("timestamp"), F.lit("\n"),
        F.lit("Risque "), _none_if_null("risque"), F.lit(" de "), F.col("nature"), F.lit(" à"), F.lit("\n"),
        _none_if_null("location"),
    )
    return rows.withColumns({"title": title, "message": message})


def alerts_from_state(state: DataFrame) -> DataFrame:
    """Risk state -> alert rows of the harmful hazards."""
    return format_alerts(harmful(unpivot(state))).select(*ALERT_COLUMNS)


def alerts(observations: DataFrame, profile: str = rules.COMPAT) -> DataFrame:
    """Observations -> alert rows: label, roll up per location, unpivot,
    drop harmless levels, format."""
    return alerts_from_state(rollup(label(observations, profile), profile=profile))
