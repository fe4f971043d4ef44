"""Jobs over the whole history of observations."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from hazardcast.functions.text import STRING_MARK, json_members, json_number, marked_strings
from hazardcast.functions.weather import feels_like
from hazardcast.operators import climate, history
from hazardcast.operators.messages import decode, value_text
from hazardcast.plans.topic import topic
from hazardcast.schemas import RECORD_KEY
from hazardcast.sources.tables import distinct_records, land, run_folder


def observation_history(spark: SparkSession, folder: str, city_zone: str = history.CITY_ZONE) -> DataFrame:
    """One clean table of the observations of both feeds.  Records that can't
    be used go to a table of rejects beside it, with their reason."""
    out = run_folder(spark, "observation_history")
    # Landed, so that both tables come from one parse of the messages.
    read = land(history.readings(topic(spark, folder), city_zone), f"{out}/read")
    distinct_records(read.where("reason is not null").select(*RECORD_KEY, "value", "reason")).write.parquet(f"{out}/rejects")
    return land(history.history(read.where("reason is null")), f"{out}/history")


def hazard_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of each hazard per location: when it began, when it cleared and how severe it got."""
    return history.episodes(observation_history(spark, folder))


def climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly temperatures per feed and location, and per feed, from daily summaries that are stored first."""
    days = land(climate.daily(observation_history(spark, folder)), f"{run_folder(spark, 'climate_summary')}/days")
    return climate.summarise(days, F.trunc("day", "month"), "month")


def feels_like_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Published feels-like temperatures of station readings beside recomputed
    ones.  ``lost`` marks those sent as text, which the strict decoder drops."""
    published = "temperature_ressentie"
    kept = topic(spark, folder).select(*RECORD_KEY, "value", json_members(marked_strings(value_text(), published)).alias("m"))
    decoded = distinct_records(decode(kept, keep=(*RECORD_KEY, "m"), fields=["location", "timestamp"])
                               .select(*RECORD_KEY, "location", "timestamp", F.map_keys("m").alias("keys"), F.col("m")["temperature"].alias("t"),
                                       F.col("m")["vent"].alias("v"), F.col("m")[published].alias("p")))
    rows = decoded.where(F.array_contains("keys", "pluie_1h") & F.array_contains("keys", published)).select(
        *RECORD_KEY, "location", "timestamp", json_number(F.col("t")).alias("temperature"), json_number(F.col("v")).alias("vent"),
        json_number(F.regexp_replace("p", f"^{STRING_MARK}", "")).alias("published"),
        F.coalesce(F.col("p").startswith(STRING_MARK), F.lit(False)).alias("lost"))
    return (rows.withColumn("recomputed", feels_like("temperature", "vent"))
            .withColumn("difference", F.col("published") - F.col("recomputed")))
