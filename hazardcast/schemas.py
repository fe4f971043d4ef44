"""Schemas of the data contract: observation, topic envelope, API answers."""

from pyspark.sql import types as T

# The 13 observation fields published on the topic, in publishing order.
# French names are the wire contract of both feeds.
OBSERVATION_FIELDS = [
    ("location", T.StringType()),
    ("temperature", T.FloatType()),
    ("temperature_ressentie", T.FloatType()),
    ("temperature_min", T.FloatType()),
    ("temperature_max", T.FloatType()),
    ("pression", T.FloatType()),
    ("humidite", T.StringType()),
    ("vent", T.FloatType()),
    ("description", T.StringType()),
    ("qualite_air", T.FloatType()),
    ("timestamp", T.StringType()),
    ("pluie_3h", T.FloatType()),
    ("pluie_1h", T.FloatType()),
]

OBSERVATION_NAMES = [name for name, _ in OBSERVATION_FIELDS]
FLOAT_FIELDS = [name for name, t in OBSERVATION_FIELDS if isinstance(t, T.FloatType)]
STRING_FIELDS = [name for name, t in OBSERVATION_FIELDS if isinstance(t, T.StringType)]

OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OBSERVATION_FIELDS])

# Every field read as text: numbers keep their JSON spelling, so a lenient
# decoder can also accept quoted numbers.
OBSERVATION_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in OBSERVATION_NAMES]
)

# Topic record envelope, as a Kafka source returns it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

RECORD_KEY = ["topic", "partition", "offset"]

# City weather API answer: only the parts the city feed reads.  Humidity is
# kept as JSON text, as the observation carries it as a string.
CITY_BODY_SCHEMA = (
    "main struct<temp double, feels_like double, temp_min double, temp_max double, "
    "pressure double, humidity string>, "
    "wind struct<speed double>, "
    "weather array<struct<description string>>"
)

# Station history API answer.  `hourly` maps a station id to an array of
# readings but also holds a `_params` entry of another shape, so its values
# stay raw JSON text until that entry is removed.
STATION_BODY_SCHEMA = (
    "status string, stations array<struct<id string, name string>>, "
    "hourly map<string,string>"
)

READING_FIELDS = [
    "id_station", "dh_utc", "temperature", "pression", "humidite", "point_de_rosee",
    "vent_moyen", "vent_direction", "pluie_3h", "pluie_1h",
]


def reading_schema(fields) -> str:
    """A station reading of which only ``fields`` are read, as text."""
    return "struct<" + ", ".join(f"{f}: string" for f in fields) + ">"


RISK_COLUMNS = ["risque_pluie", "risque_chaleur", "risque_gel", "risque_rafale", "risque_humidite"]
NATURES = [c[len("risque_"):] for c in RISK_COLUMNS]

RISK_STATE_COLUMNS = ["location", "timestamp"] + RISK_COLUMNS
ALERT_COLUMNS = ["location", "timestamp", "nature", "risque", "title", "message"]
