"""Station feed: landed history API answers -> readings -> observations.

An answer body lists ``stations`` (id, name) and maps each station id in
``hourly`` to an array of readings, next to a ``_params`` entry of another
shape.  ``hourly`` is therefore parsed as a map of raw JSON texts, the
``_params`` entry removed, and each remaining text parsed as readings.
Names come from the station list of the same answer, the last duplicate
winning; the lookup runs inside the row, with no join and no shuffle.
"""

from pyspark.sql import Column, DataFrame, functions as F

from hazardcast import rules
from hazardcast.functions.text import as_written, decimal_or_null, is_json_object, json_number, marked_strings, single_json
from hazardcast.functions.weather import feels_like, fill_rain
from hazardcast.schemas import OBSERVATION_FIELDS, READING_FIELDS, STATION_BODY_SCHEMA, reading_schema

PARAMS_KEY = "_params"
#: Measured gust in km/h, which observations leave out.
GUST = "vent_rafales"
READING_KEY = ["request_id", "station_id", "pos"]
NORMALIZED_COLUMNS = READING_KEY + [
    "location", "timestamp", "temperature", "pression", "humidite", "vent", "temperature_min",
    "temperature_max", "pluie_3h", "pluie_1h", "temperature_ressentie"]


def parse_answers(fetches: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Adds the parsed body ``d`` and ``reject_reason`` (null for a usable
    answer: status 200 and a JSON object holding an ``hourly`` object)."""
    d = single_json(as_written("body", fields), f"struct<{STATION_BODY_SCHEMA}>")
    parsed = fetches.withColumn("d", d)
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
              .when(F.col("d.hourly").isNotNull(), F.lit(None).cast("string"))
              .when(~F.coalesce(is_json_object(F.col("body")), F.lit(False)), F.lit("not_json"))
              .when(F.col("d.status") == "KO", F.lit("ko"))
              .otherwise(F.lit("no_hourly")))
    return parsed.withColumn("reject_reason", reason)


def explode_hourly(fetches: DataFrame, keep=(), fields=READING_FIELDS) -> DataFrame:
    """One row per reading of each usable answer (copies not removed here):
    request_id, station_id (the hourly key), pos (0-based), the reading's
    ``fields`` as text, and ``name`` from the same answer's station list."""
    # Unusable answers have nothing to explode.  A filter would be pushed below the parse and repeat it.
    usable = F.when(F.col("reject_reason").isNull(), F.map_filter("d.hourly", lambda k, v: k != PARAMS_KEY))
    series = parse_answers(fetches, fields).select(
        "request_id", *keep, F.col("d.stations").alias("stations"), F.explode(usable).alias("station_id", "raw"))
    same_id = F.filter("stations", lambda s: s.getField("id") == F.col("station_id"))
    # Elements are parsed one by one, so that one of another kind leaves the others alone.
    readings = series.select(
        "request_id", *keep, "station_id", F.try_element_at(same_id, F.lit(-1)).getField("name").alias("name"),
        F.posexplode(F.from_json("raw", "array<string>")).alias("pos", "one"))
    parsed = readings.withColumn("r", F.from_json("one", reading_schema(fields)))
    return parsed.select(
        "request_id", *keep, "station_id", "pos",
        *[F.col("r").getField(f).alias(f) for f in fields], "name")


def normalize(readings: DataFrame, profile: str = rules.COMPAT, keep=()) -> DataFrame:
    """Readings -> cleaned observation values.

    compat cleans listed readings only (name known); corrected also cleans
    unlisted ones, named by their station id, and uses the corrected rain
    pair and wind chill.
    """
    if profile == rules.COMPAT:
        readings = readings.where(F.col("name").isNotNull())
        location = F.col("name")
    else:
        location = F.coalesce(F.col("name"), F.col("station_id"))
    temperature = decimal_or_null("temperature")
    wind = decimal_or_null("vent_moyen")
    rain_3h, rain_1h = fill_rain("pluie_3h", "pluie_1h", profile)
    none = F.lit(None).cast("double")
    return readings.select(
        *READING_KEY, *keep,
        location.alias("location"),
        F.col("dh_utc").alias("timestamp"),
        temperature.alias("temperature"),
        decimal_or_null("pression").alias("pression"),
        F.col("humidite"),
        wind.alias("vent"),
        none.alias("temperature_min"),
        none.alias("temperature_max"),
        rain_3h.alias("pluie_3h"),
        rain_1h.alias("pluie_1h"),
        feels_like(temperature, wind, profile).alias("temperature_ressentie"),
    )


def as_observations(readings: DataFrame, keep=tuple(READING_KEY)) -> DataFrame:
    """What the station feed publishes per reading, in the 13-field schema:
    listed readings cleaned as ``normalize``; unlisted readings carry only
    their humidity text."""
    temperature = decimal_or_null("temperature")
    wind = decimal_or_null("vent_moyen")
    rain_3h, rain_1h = fill_rain("pluie_3h", "pluie_1h")
    listed = F.col("name").isNotNull()
    values = {
        "location": F.col("name"),
        "temperature": temperature,
        "temperature_ressentie": feels_like(temperature, wind),
        "pression": decimal_or_null("pression"),
        "vent": wind,
        "timestamp": F.col("dh_utc"),
        "pluie_3h": rain_3h,
        "pluie_1h": rain_1h,
    }
    cols = []
    for name, dtype in OBSERVATION_FIELDS:
        if name == "humidite":
            expr = F.col("humidite")
        elif name in values:
            expr = F.when(listed, values[name])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return readings.select(*keep, *cols)


def bad_number(text: Column) -> Column:
    """Null, empty or not a decimal number."""
    return decimal_or_null(text).isNull()


def directory(fetches: DataFrame) -> DataFrame:
    """Current name of every listed station id across all usable answers:
    the name in the latest answer (by fetched_at, then request_id) that
    lists the id, the last listing inside that answer winning.  One row per
    id, combined map-side."""
    answers = parse_answers(fetches).where(F.col("reject_reason").isNull())
    listings = answers.select(
        "request_id", "fetched_at", F.posexplode("d.stations").alias("i", "s")).where(F.col("s.id").isNotNull())
    best = listings.groupBy(F.col("s.id").alias("station_id")).agg(
        F.max(F.struct("fetched_at", "request_id", "i", F.col("s.name").alias("name"))).alias("b"))
    return best.select("station_id", F.col("b.name").alias("name"), F.col("b.fetched_at").alias("listed_at"))


def positions(fetches: DataFrame) -> DataFrame:
    """Latitude and longitude of each station listed in an answer, by
    request_id and station_id; the last listing wins.  Left out unless both are
    JSON numbers of a place on Earth."""
    listed = F.from_json(marked_strings(marked_strings("body", "latitude"), "longitude"),
                         "struct<stations: array<struct<id: string, latitude: string, longitude: string>>>")["stations"]
    each = fetches.select("request_id", F.posexplode(listed).alias("i", "s")).where("s.id is not null")
    last = each.groupBy("request_id", F.col("s.id").alias("station_id")).agg(F.max_by("s", "i").alias("s"))
    return last.select("request_id", "station_id", json_number("s.latitude").alias("latitude"), json_number("s.longitude").alias("longitude")
                       ).where("abs(latitude) <= 90 and abs(longitude) <= 180")


def with_directory_names(readings: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``directory_name`` to readings by station id."""
    names = names.select("station_id", F.col("name").alias("directory_name"))
    return readings.join(names, "station_id", "left")
