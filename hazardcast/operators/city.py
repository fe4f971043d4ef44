"""City feed: landed weather API answers -> observations.

An answer is usable when its status is 200 and its body is a JSON object
holding a ``main`` object.  Every other answer keeps a row with an error
reason and no weather values, so failures can be retried and counted.
"""

from pyspark.sql import Column, DataFrame, functions as F

from hazardcast.functions.text import as_written, is_json_object, marked_strings, single_json, utc_text
from hazardcast.schemas import CITY_BODY_SCHEMA, OBSERVATION_FIELDS

# (observation field, path in the answer)
CITY_VALUES = [
    ("temperature", "main.temp"),
    ("temperature_ressentie", "main.feels_like"),
    ("temperature_min", "main.temp_min"),
    ("temperature_max", "main.temp_max"),
    ("pression", "main.pressure"),
    ("vent", "wind.speed"),
]

#: 9999-12-31 23:59:59 UTC
LAST_SECOND = 253_402_300_799

FLAT_COLUMNS = ["request_id", "location", "temperature", "temperature_ressentie", "temperature_min",
                "temperature_max", "pression", "humidite", "vent", "description", "timestamp", "error"]


def failure_reason(status: Column, body: Column, main: Column) -> Column:
    """First matching reason an answer gives no observation; null if it does.
    The object test only runs for answers without ``main``."""
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.lit("http_status"))
            .when(main.isNotNull(), F.lit(None).cast("string"))
            .when(~F.coalesce(is_json_object(body), F.lit(False)), F.lit("not_json"))
            .otherwise(F.lit("no_main")))


def flatten(fetches: DataFrame, keep=()) -> DataFrame:
    """One observation row per landed answer (copies not removed here):
    request_id, the observation values as doubles, humidity as its JSON
    text as written, the first sky description, the fetch time as UTC text, and error."""
    numbers = [path.partition(".")[2] for _, path in CITY_VALUES]
    d = single_json(as_written("body", ["humidity"], numbers), f"struct<{CITY_BODY_SCHEMA}>")
    parsed = fetches.select(*keep, "request_id", "city", "fetched_at", "status", "body", d.alias("d"))
    error = failure_reason(F.col("status"), F.col("body"), F.col("d.main"))
    ok = error.isNull()
    values = [F.when(ok, F.col(f"d.{path}")).alias(name) for name, path in CITY_VALUES]
    return parsed.select(
        *keep, "request_id",
        F.col("city").alias("location"),
        *values[:5],
        F.when(ok, F.col("d.main.humidity")).alias("humidite"),
        values[5],
        F.when(ok, F.get(F.col("d.weather"), 0).getField("description")).alias("description"),
        utc_text("fetched_at").alias("timestamp"),
        error.alias("error"),
        "city", "fetched_at", "status",
    )


def measured_at(body) -> Column:
    """When the weather in an answer was measured: its ``dt``, if that is a
    plain integer and lies in the years 1970 to 9999."""
    written = F.from_json(marked_strings(body, "dt"), "struct<dt: string>")["dt"]
    seconds = F.when(written.rlike(r"^-?[0-9]{1,12}$"), written.cast("bigint"))
    return F.when(seconds.between(0, LAST_SECOND), F.timestamp_seconds(seconds))


def as_observations(flat: DataFrame, keep=("request_id",)) -> DataFrame:
    """Usable flattened answers in the 13-field observation schema; air
    quality and rain are not sent by the city feed."""
    cols = []
    for name, dtype in OBSERVATION_FIELDS:
        src = F.col(name) if name in flat.columns else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    return flat.where(F.col("error").isNull()).select(*keep, *cols)
