"""Observations of both feeds in one form, and the spells of hazard in them.

The feeds differ in units, clocks and field names, and both have published
under older names.  ``readings`` brings every message to the same columns and
gives a reason for each that can't be used; ``episodes`` then finds when a
hazard began and when it cleared at each location.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from hazardcast import rules
from hazardcast.functions.risk import frost_risk, gust_risk, heat_risk, humidity_risk, is_harmful, label_of_rank, rain_risk, severity_rank
from hazardcast.functions.text import RESPELT, as_written, json_members, json_number, utc_epoch_seconds_of_text
from hazardcast.operators.messages import value_text
from hazardcast.schemas import NATURES, RECORD_KEY

#: Where the publisher of the city feed runs; it writes times as its clock shows them.
CITY_ZONE = "Europe/Paris"
NUMBERS = ["temperature", "temperature_ressentie", "temperature_min", "temperature_max", "pression", "humidite", "vent"]
RAIN = ["pluie_3h", "pluie_1h"]
COLUMNS = ["feed", "location", "observed_at", *NUMBERS, "description", *RAIN]
#: Field names of raw station readings, which are published when a station isn't listed.
RAW_NAMES = {"location": "id_station", "timestamp": "dh_utc", "vent": "vent_moyen"}

#: Observations whose spells one task follows, about; bounds its memory.
ROWS = 500_000


def readings(records: DataFrame, city_zone: str = CITY_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Record key, value, the columns of the history, and ``reason``: null for a usable record.
    Columns of the records named in ``keep`` come along.

    A message with the key ``pluie_1h`` is a station's, any other a city's.
    City times are local ones of ``city_zone``: those skipped when clocks go
    forward count from before the change, and those that occur twice are the
    earlier ones.  City winds are converted to km/h.  NaN becomes null.
    """
    found = records.select(*RECORD_KEY, *keep, "value", value_text().alias("_text")).withColumn("_quick", json_members("_text"))
    # Numbers in place of text are spelt anew by the parser, which shows in these two alone.
    respelt = F.col("_quick")["location"].rlike(RESPELT) | F.col("_quick")["description"].rlike(RESPELT)
    again = json_members(as_written("_text", ["location", "description"]))
    found = found.select(*RECORD_KEY, *keep, "value", F.map_keys("_quick").alias("_keys"),
                         F.when(respelt, again).otherwise(F.col("_quick")).alias("_m"))
    members, raw = F.col("_m"), ~F.array_contains("_keys", "location")

    def field(name: str) -> Column:
        return F.when(raw, members[RAW_NAMES[name]]).otherwise(members[name]) if name in RAW_NAMES else members[name]

    station = F.array_contains("_keys", "pluie_1h")
    clock = F.timestamp_seconds(utc_epoch_seconds_of_text(field("timestamp")))
    values = {name: json_number(field(name)) for name in NUMBERS + RAIN}
    values["vent"] = F.when(station, values["vent"]).otherwise(values["vent"] * rules.MS_TO_KMH)
    out = found.select(
        *RECORD_KEY, *keep, "value", F.when(station, "station").otherwise("city").alias("feed"),
        F.trim(field("location")).alias("location"), F.when(station, clock).otherwise(F.to_utc_timestamp(clock, city_zone)).alias("observed_at"),
        *(values[name].alias(name) for name in NUMBERS), members["description"].alias("description"),
        *(values[name].alias(name) for name in RAIN), members.isNull().alias("_none"))
    reason = (F.when(F.col("_none"), "not_an_object").when(F.coalesce(F.col("location"), F.lit("")) == "", "no_location")
              .when(F.col("observed_at").isNull(), "no_time"))
    return out.withColumn("reason", reason).drop("_none")


def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode NFC."""
    return names.map(lambda name: unicodedata.normalize("NFC", name))


def with_composed_names(rows: DataFrame) -> DataFrame:
    """``rows`` with locations in composed Unicode.  Spark has no function for
    that, so names that may need it, and only these, go through Python:
    characters before U+0300 are always composed."""
    may_differ = F.col("location").rlike(r"[^\x{0}-\x{2FF}]")
    return rows.where(~may_differ).unionByName(
        rows.where(may_differ).withColumn("location", F.pandas_udf(composed, "string")("location")))


def history(usable: DataFrame) -> DataFrame:
    """Distinct observations."""
    return with_composed_names(usable.select(*COLUMNS)).distinct()


def judgements() -> dict[str, tuple[Column, Column]]:
    """For each hazard, the value that judges it and the label of an observation."""
    return {
        "pluie": (F.col("description"), rain_risk("humidite", "description", F.col)),
        "chaleur": (F.col("temperature"), heat_risk("temperature", rules.CORRECTED)),
        "gel": (F.col("temperature"), frost_risk("temperature")),
        "rafale": (F.col("vent"), gust_risk("vent")),
        "humidite": (F.col("humidite"), humidity_risk("humidite", rules.CORRECTED, F.col)),
    }


def instants(observations: DataFrame) -> DataFrame:
    """Per feed, location and time, for each hazard: the number of harmful
    readings, null if nothing judges it, and their greatest severity.
    Combined in each task before the shuffle."""
    sums = []
    for nature, (value, label) in judgements().items():
        harmful = value.isNotNull() & F.coalesce(is_harmful(label), F.lit(False))
        sums += [F.sum(F.when(value.isNotNull(), harmful.cast("int"))).alias(f"{nature}_harmful"),
                 F.max(F.when(harmful, severity_rank(nature, label))).alias(f"{nature}_rank")]
    return observations.groupBy("feed", "location", "observed_at").agg(*sums)


def episodes(observations: DataFrame) -> DataFrame:
    """Longest runs of harmful times without a harmless one between them, with
    the next harmless time as their end (null if none follows).

    A run is named by the number of harmless times before it.  All hazards of a
    location are followed in one pass over its times, from which only harmful
    times and the ends of runs go on.  ``observations`` should be a stored
    table, as its rows are counted first."""
    parts = max(observations.sparkSession.sparkContext.defaultParallelism, observations.count() // ROWS)
    in_time = Window.partitionBy("feed", "location").orderBy("observed_at")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    steps = instants(observations).repartition(parts, "feed", "location").select("*", *(F.count_if(F.col(f"{n}_harmful") == 0).over(in_time).alias(f"{n}_run") for n in NATURES),
                                          *(F.last(f"{n}_harmful", ignorenulls=True).over(before).alias(f"{n}_before") for n in NATURES))
    stacked = ", ".join(f"'{n}', {n}_harmful, {n}_rank, {n}_run, {n}_before" for n in NATURES)
    steps = steps.select("feed", "location", "observed_at", F.expr(f"stack({len(NATURES)}, {stacked}) as (nature, harmful, severity, run, before)"))
    struck = F.col("harmful") > 0
    place = ["feed", "location", "nature"]
    runs = (steps.where("harmful > 0 or (harmful = 0 and before > 0)")
            .groupBy(*place, (F.col("run") - (~struck).cast("int")).alias("run")).agg(
                F.min(F.when(struck, F.col("observed_at"))).alias("started"), F.max(F.when(struck, F.col("observed_at"))).alias("last_harmful"),
                F.max(F.when(~struck, F.col("observed_at"))).alias("cleared"), F.sum("harmful").alias("readings"),
                F.max("severity").alias("severity")))
    peak = F.coalesce(*(F.when(F.col("nature") == n, label_of_rank(n, "severity")) for n in NATURES))
    return runs.select(*place, "started", "last_harmful", "cleared", "readings", peak.alias("peak"))
