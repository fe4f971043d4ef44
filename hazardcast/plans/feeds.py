"""Batch jobs of the two feeds over landed API answers and watch lists.

Landed copies of an answer share its request_id; jobs parse first and
remove copies on the narrow parsed rows, so the shuffle carries parsed
values rather than raw bodies.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from hazardcast import rules
from hazardcast.functions.risk import gust_risk
from hazardcast.functions.weather import feels_like as wind_chill, fill_rain as rain_pair
from hazardcast.functions.text import decimal_or_null, is_json_object, json_number
from hazardcast.operators import city, forecast, messages, regions, risk, station
from hazardcast.schemas import OBSERVATION_NAMES, READING_FIELDS
from hazardcast.sinks import topic as topic_sink
from hazardcast.sinks import versioned
from hazardcast.sources.tables import (
    CITY_FETCHES, CITY_WATCH, STATION_FETCHES, STATION_WATCH, distinct_records, land, read_table, run_folder,
)
from hazardcast.sources.watchlists import city_requests, parse_station_list, station_requests

TOPIC_NAME = "weather_obs"
# Which of two readings of one station and hour is current: the one from the
# later answer, then the greater request id, then the later position.
READINGS_NEWEST_FIRST = ["fetched_at", "request_id", "pos"]
READING_KEY = station.READING_KEY


# --- city feed -------------------------------------------------------------

def flatten_city(spark: SparkSession, folder: str) -> DataFrame:
    """One observation row per distinct request; failed answers keep a row
    with an error and no weather values."""
    flat = city.flatten(read_table(spark, folder, CITY_FETCHES))
    return distinct_records(flat.select(*city.FLAT_COLUMNS), ["request_id"])


def city_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    flat = city.flatten(read_table(spark, folder, CITY_FETCHES)).where(F.col("error").isNotNull())
    return distinct_records(
        flat.select("request_id", "city", "status", "fetched_at", F.col("error").alias("reason")), ["request_id"])


def city_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable city answers as observations (request_id + 13 fields)."""
    return city.as_observations(flatten_city(spark, folder))


def publish_rows(spark: SparkSession, rows: DataFrame, rejects: DataFrame | None, job: str,
                 topic: str = TOPIC_NAME, kafka: dict | None = None, out: str | None = None,
                 offset_base: int | None = None) -> DataFrame:
    """Lands the rows with their messages, publishes the messages, writes
    the rejects, and returns the landed rows.  Landing first fixes each
    row's random key, so a retried publish sends the same messages.

    With a folder ``out`` and an ``offset_base``, a second call replaces what the first one wrote."""
    out = out or run_folder(spark, job)
    encoded = rows.withColumns({"key": messages.new_key(), "value": messages.message_value()})
    landed = land(encoded, f"{out}/published")
    topic_sink.publish(landed.select("key", "value"), topic, envelope_path=f"{out}/topic", kafka=kafka, offset_base=offset_base)
    if rejects is not None:
        rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return landed.drop("key", "value")


def city_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return city_fetch_failures(spark, folder).select("request_id", "reason")


def city_feed_publish(spark: SparkSession, folder: str, topic: str = TOPIC_NAME,
                      kafka: dict | None = None) -> DataFrame:
    """City feed: each usable answer published as one keyed JSON message;
    the others written to a rejects table with their reason.  With
    ``kafka`` options the messages go to that broker's ``topic``."""
    return publish_rows(spark, city_observations(spark, folder), city_rejects(spark, folder), "city_feed",
                         topic, kafka)


def city_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return city_requests(read_table(spark, folder, CITY_WATCH))


def city_watch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Watched cities against fetches made: never fetched, never fetched
    successfully, and fetched cities that are not watched."""
    watch = read_table(spark, folder, CITY_WATCH).select("city").distinct().withColumn("on_watch", F.lit(True))
    fetches = city.flatten(read_table(spark, folder, CITY_FETCHES)).select("request_id", "city", "fetched_at", "error")
    per_city = distinct_records(fetches, ["request_id"]).groupBy("city").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("error").isNull()).alias("ok_fetches"),
        F.max(F.when(F.col("error").isNull(), F.col("fetched_at"))).alias("last_ok"),
    )
    return (watch.join(per_city, "city", "full_outer")
            .select("city", F.coalesce("on_watch", F.lit(False)).alias("on_watch"),
                    F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.coalesce("ok_fetches", F.lit(0)).alias("ok_fetches"), "last_ok"))


def risk_gust_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Gust risk of the city feed with its m/s wind converted to km/h."""
    flat = flatten_city(spark, folder).where(F.col("error").isNull())
    return flat.select("request_id", "location", gust_risk("vent", rules.MS_TO_KMH).alias("risque_rafale"))


def city_observation_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How old the measurement in each usable answer was when it arrived."""
    flat = city.flatten(read_table(spark, folder, CITY_FETCHES).withColumn("measured_at", city.measured_at("body")), keep=("measured_at",))
    usable = distinct_records(flat.where("error is null").select("request_id", "city", "fetched_at", "measured_at"), ["request_id"])
    delay = F.floor((F.unix_micros("fetched_at") - F.unix_micros("measured_at")) / 1_000_000)
    return usable.withColumn("delay_seconds", delay.cast("bigint"))


# --- station feed ----------------------------------------------------------

def readings(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """One row per distinct (request_id, station_id, pos) reading."""
    exploded = station.explode_hourly(read_table(spark, folder, STATION_FETCHES), keep=keep)
    return distinct_records(exploded, READING_KEY)


def explode_station_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).select(*READING_KEY, *READING_FIELDS)


def station_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).select(*READING_KEY, "name")


def normalize_station(spark: SparkSession, folder: str) -> DataFrame:
    return station.normalize(readings(spark, folder)).select(*station.NORMALIZED_COLUMNS)


def normalize_station_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return station.normalize(readings(spark, folder), rules.CORRECTED).select(*station.NORMALIZED_COLUMNS)


def _rain(spark, folder, profile) -> DataFrame:
    a, b = rain_pair("pluie_3h", "pluie_1h", profile)
    return readings(spark, folder).select(*READING_KEY, a.alias("pluie_3h"), b.alias("pluie_1h"))


def fill_rain(spark: SparkSession, folder: str) -> DataFrame:
    return _rain(spark, folder, rules.COMPAT)


def fill_rain_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _rain(spark, folder, rules.CORRECTED)


def _chill(spark, folder, profile) -> DataFrame:
    listed = readings(spark, folder).where(F.col("name").isNotNull())
    value = wind_chill(decimal_or_null("temperature"), decimal_or_null("vent_moyen"), profile)
    return listed.select(*READING_KEY, value.alias("feels_like"))


def feels_like(spark: SparkSession, folder: str) -> DataFrame:
    return _chill(spark, folder, rules.COMPAT)


def feels_like_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _chill(spark, folder, rules.CORRECTED)


def station_observations(spark: SparkSession, folder: str) -> DataFrame:
    """What the station feed publishes: one row per reading and request."""
    return station.as_observations(readings(spark, folder))


def station_rejects(spark: SparkSession, folder: str) -> DataFrame:
    answers = station.parse_answers(read_table(spark, folder, STATION_FETCHES))
    return distinct_records(
        answers.where(F.col("reject_reason").isNotNull()).select("request_id", F.col("reject_reason").alias("reason")),
        ["request_id"])


def station_feed_publish(spark: SparkSession, folder: str, topic: str = TOPIC_NAME,
                         kafka: dict | None = None) -> DataFrame:
    """Station feed: every reading published as one keyed JSON message;
    unusable answers written to a rejects table with their reason.
    With ``kafka`` options the messages go to that broker's ``topic``."""
    return publish_rows(spark, station_observations(spark, folder), station_rejects(spark, folder), "station_feed",
                         topic, kafka)


def station_gust_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Gust risk of every reading from its measured gust; the mean wind never stands in for it."""
    exploded = station.explode_hourly(read_table(spark, folder, STATION_FETCHES), fields=["dh_utc", station.GUST])
    gust = F.coalesce(decimal_or_null(station.GUST), json_number(station.GUST))
    return distinct_records(exploded, READING_KEY).select(
        *READING_KEY, F.col("name").alias("location"), F.col("dh_utc").alias("timestamp"), gust.alias("rafale"),
        gust_risk(gust).alias("risque_rafale"))


def station_list_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_station_list(read_table(spark, folder, STATION_WATCH))


def station_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return station_requests(station_list_parse(spark, folder))


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids listed under more than one name across answers."""
    answers = station.parse_answers(read_table(spark, folder, STATION_FETCHES))
    listed = answers.where((F.col("status") == 200) & is_json_object(F.col("body")))
    lists = distinct_records(listed.select("request_id", F.col("d.stations").alias("stations")), ["request_id"])
    entries = lists.select(F.explode("stations").alias("s")).select(
        F.col("s.id").alias("station_id"), F.col("s.name").alias("name")).where(F.col("station_id").isNotNull())
    out = entries.groupBy("station_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.count(F.lit(1)).alias("listings"))
    return out.where(F.size("names") >= 2)


def unlisted_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    unlisted = readings(spark, folder).where(F.col("name").isNull())
    return unlisted.groupBy("station_id").agg(
        F.count_distinct("request_id").alias("requests"), F.count(F.lit(1)).alias("readings"))


def station_reading_quality(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(spark, folder)
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(station.bad_number(F.col("temperature"))).alias("bad_temperature"),
        F.count_if(station.bad_number(F.col("pression"))).alias("bad_pression"),
        F.count_if(station.bad_number(F.col("vent_moyen"))).alias("bad_vent"),
        F.count_if(F.col("humidite").isNull()).alias("missing_humidite"),
        F.count_if(F.col("pluie_3h").isNull() != F.col("pluie_1h").isNull()).alias("half_rain"),
    )


def station_watch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    watch = station_list_parse(spark, folder).withColumn("on_watch", F.lit(True))
    counts = readings(spark, folder).groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"))
    return (watch.join(counts, "station_id", "full_outer")
            .select("station_id", F.coalesce("on_watch", F.lit(False)).alias("on_watch"),
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


def station_readings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per (station_id, timestamp), merged into a table
    keyed by them: the reading of the newest answer wins (then the greatest
    request_id, then pos).  The winner rule is a maximum, so merging answers
    in any order gives the same table."""
    cleaned = station.normalize(readings(spark, folder, keep=("fetched_at",)), keep=("fetched_at",))
    cleaned = cleaned.where(F.col("timestamp").isNotNull())
    table = f"{run_folder(spark, 'station_readings')}/readings"
    versioned.merge(cleaned, table, 0, ["station_id", "timestamp"], order=READINGS_NEWEST_FIRST)
    cols = ["station_id", "timestamp", "location", "temperature", "pression", "humidite", "vent", "pluie_3h",
            "pluie_1h", "temperature_ressentie", "request_id", "fetched_at"]
    return versioned.read_latest(spark, table).select(*cols)


def regional_hazards(spark: SparkSession, folder: str, reach_km: float = 100) -> DataFrame:
    """Heat, frost and gusts at neighbouring stations, joined into one event as they spread."""
    current = station_readings_upsert(spark, folder).select("request_id", "station_id", "timestamp", "temperature", "vent")
    placed = current.join(station.positions(read_table(spark, folder, STATION_FETCHES)), ["request_id", "station_id"])
    return regions.events(placed, reach_km)


def temperature_forecast(spark: SparkSession, folder: str, start: str = "2026-05-01 00:00:00") -> DataFrame:
    """Temperatures read from ``start`` on (UTC) beside what was forecast for them a day ahead."""
    current = station_readings_upsert(spark, folder).select("station_id", "timestamp", "temperature")
    # The texts are all of one form, so they sort by time.
    return forecast.day_ahead(current).where(F.col("timestamp") >= start)


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Current name of each station id listed in any usable answer."""
    return station.directory(read_table(spark, folder, STATION_FETCHES))


def unlisted_readings_named(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose own answer does not list their station, named from
    the station directory of all answers; ``name`` stays null for an id no
    answer ever listed."""
    fetches = read_table(spark, folder, STATION_FETCHES)
    unlisted = readings(spark, folder).where(F.col("name").isNull()).select(*READING_KEY)
    # Stored once, so sizing it for the join does not parse every answer again.
    names = land(station.directory(fetches), f"{run_folder(spark, 'station_directory')}/directory")
    named = station.with_directory_names(unlisted, names)
    return named.select(*READING_KEY, F.col("directory_name").alias("name"))


# --- both feeds -------------------------------------------------------------

def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' observations in one table, by column name, duplicates kept."""
    c = city_observations(spark, folder).drop("request_id").withColumn("feed", F.lit("city"))
    s = station_observations(spark, folder).drop(*READING_KEY).withColumn("feed", F.lit("station"))
    return c.unionByName(s).select("feed", *OBSERVATION_NAMES)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode(merge_feeds(spark, folder))


def topic_publish(spark: SparkSession, folder: str, topic: str = TOPIC_NAME) -> DataFrame:
    """Encoded messages of both feeds appended to an envelope table and read
    back as the topic reader sees them."""
    path = f"{run_folder(spark, 'topic_publish')}/topic"
    topic_sink.publish(encode_messages(spark, folder), topic, envelope_path=path)
    return spark.read.parquet(path).select("key", "value", "topic")


def feeds_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """End to end without a broker: publish both feeds to one envelope
    table, read the messages back, and run the consumer's query on them."""
    path = f"{run_folder(spark, 'feeds_to_alerts')}/topic"
    topic_sink.publish(encode_messages(spark, folder), TOPIC_NAME, envelope_path=path)
    published = spark.read.parquet(path)
    return risk.alerts(messages.decode(published, keep=(), fields=risk.LABEL_INPUTS))
