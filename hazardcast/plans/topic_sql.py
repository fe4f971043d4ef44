"""DuckDB SQL stating what the topic jobs return, over the landed tables
registered as views under their own names.

Written independently of the Spark code: the rules are spelt out here as
plain CASE expressions, and JSON is read with DuckDB's own functions.
"""

_STRING_FIELDS = ["location", "humidite", "description", "timestamp"]
_FLOAT_FIELDS = ["temperature", "temperature_ressentie", "temperature_min", "temperature_max", "pression",
                 "vent", "qualite_air", "pluie_3h", "pluie_1h"]
_ORDER = ["location", "temperature", "temperature_ressentie", "temperature_min", "temperature_max", "pression",
          "humidite", "vent", "description", "qualite_air", "timestamp", "pluie_3h", "pluie_1h"]
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _field(name: str, lenient: bool) -> str:
    path = f"'$.{name}'"
    if name in _STRING_FIELDS:
        return f"CASE WHEN json_type(o, {path}) <> 'NULL' THEN json_extract_string(o, {path}) END AS {name}"
    number = f"CAST(CAST(json_extract(o, {path}) AS DOUBLE) AS FLOAT)"
    if not lenient:
        return f"CASE WHEN json_type(o, {path}) IN {_NUMBER_TYPES} THEN {number} END AS {name}"
    text = f"json_extract_string(o, {path})"
    return (f"CASE WHEN json_type(o, {path}) IN {_NUMBER_TYPES} THEN {number} "
            f"WHEN json_type(o, {path}) = 'VARCHAR' AND regexp_matches({text}, "
            f"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(CAST({text} AS DOUBLE) AS FLOAT) END AS {name}")


def decoded(lenient: bool = False) -> str:
    """CTEs ``records`` (one row per record key) and ``decoded``."""
    fields = ",\n    ".join(_field(n, lenient) for n in _ORDER)
    return f"""records AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS publish_time
  FROM topic_messages GROUP BY topic, "partition", "offset"
),
objects AS (
  SELECT *, CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN decode(value) END AS o FROM records
),
decoded AS (
  SELECT topic, "partition", "offset", publish_time,
    {fields}
  FROM objects
)"""


_H = ("CASE WHEN regexp_matches(humidite, '^\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\s*$') "
      "THEN CAST(trim(humidite, ' \t\n\r') AS DOUBLE) END")


def labelled(heat_gaps: bool = True, humidity_default_high: bool = True) -> str:
    """CTE ``labelled``: decoded rows with the five risk labels."""
    if heat_gaps:
        heat = ("CASE WHEN temperature >= 27 AND temperature < 32 THEN 'modéré' "
                "WHEN temperature >= 33 AND temperature < 39 THEN 'élevé' "
                "WHEN temperature >= 40 THEN 'extrême' ELSE 'aucun' END")
    else:
        heat = ("CASE WHEN temperature >= 27 AND temperature < 33 THEN 'modéré' "
                "WHEN temperature >= 33 AND temperature < 40 THEN 'élevé' "
                "WHEN temperature >= 40 THEN 'extrême' ELSE 'aucun' END")
    if humidity_default_high:
        hum = "CASE WHEN h < 40 THEN 'bas' WHEN h >= 40 AND h < 70 THEN 'modéré' ELSE 'élevé' END"
    else:
        hum = "CASE WHEN h < 40 THEN 'bas' WHEN h >= 40 AND h < 70 THEN 'modéré' WHEN h >= 70 THEN 'élevé' END"
    return f"""with_h AS (SELECT *, {_H} AS h FROM decoded),
labelled AS (
  SELECT *,
    CASE WHEN (h >= 70 AND contains(description, 'cloud')) OR contains(description, 'rain')
         THEN 'probable' ELSE 'aucun' END AS risque_pluie,
    {heat} AS risque_chaleur,
    CASE WHEN temperature <= 0 AND temperature > -2 THEN 'léger'
         WHEN temperature <= -2 AND temperature > -5 THEN 'modéré'
         WHEN temperature <= -5 THEN 'sévère' ELSE 'aucun' END AS risque_gel,
    CASE WHEN vent >= 30 AND vent < 50 THEN 'modéré'
         WHEN vent >= 50 AND vent < 80 THEN 'fort'
         WHEN vent >= 80 THEN 'très fort' ELSE 'aucun' END AS risque_rafale,
    {hum} AS risque_humidite
  FROM with_h
)"""


_ROLLUP = """rollup AS (
  SELECT location, max(timestamp) AS timestamp, max(risque_pluie) AS risque_pluie,
         max(risque_chaleur) AS risque_chaleur, max(risque_gel) AS risque_gel,
         max(risque_rafale) AS risque_rafale, max(risque_humidite) AS risque_humidite
  FROM labelled GROUP BY location
)"""

_UNPIVOT = """long AS (
  SELECT location, timestamp, 'pluie' AS nature, risque_pluie AS risque FROM rollup
  UNION ALL SELECT location, timestamp, 'chaleur', risque_chaleur FROM rollup
  UNION ALL SELECT location, timestamp, 'gel', risque_gel FROM rollup
  UNION ALL SELECT location, timestamp, 'rafale', risque_rafale FROM rollup
  UNION ALL SELECT location, timestamp, 'humidite', risque_humidite FROM rollup
)"""

_FORMAT = """SELECT location, timestamp, nature, risque, 'Risque de ' || nature AS title,
       coalesce(timestamp, 'None') || chr(10) || 'Risque ' || coalesce(risque, 'None') || ' de ' || nature
       || ' à' || chr(10) || coalesce(location, 'None') AS message"""

_HARMFUL = "risque IS NOT NULL AND NOT contains(risque, 'aucun') AND NOT contains(risque, 'bas')"

DECODE_MESSAGES_SQL = f"""WITH {decoded()}
SELECT topic, "partition", "offset", {", ".join(_ORDER)} FROM decoded"""

DECODE_MESSAGES_LENIENT_SQL = f"""WITH {decoded(lenient=True)}
SELECT topic, "partition", "offset", {", ".join(_ORDER)} FROM decoded"""

TOPIC_READ_SQL = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS n FROM topic_messages) t
WHERE n = 1"""

DECODE_QUARANTINE_SQL = """WITH records AS (
  SELECT topic, "partition", "offset", any_value(value) AS value FROM topic_messages
  GROUP BY topic, "partition", "offset"
), kinds AS (
  SELECT *, try(json_type(try(decode(value)))) AS kind FROM records
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason,
       value
FROM kinds WHERE value IS NULL OR kind IS NULL OR kind <> 'OBJECT'"""

RISK_LABELS_SQL = f"""WITH {decoded()}, {labelled()}
SELECT topic, "partition", "offset", location, timestamp, risque_pluie, risque_chaleur, risque_gel,
       risque_rafale, risque_humidite FROM labelled"""


def _one_label(column: str, **kw) -> str:
    return f"""WITH {decoded()}, {labelled(**kw)}
SELECT topic, "partition", "offset", {column} FROM labelled"""


RISK_RAIN_SQL = _one_label("risque_pluie")
RISK_HEAT_SQL = _one_label("risque_chaleur")
RISK_HEAT_CORRECTED_SQL = _one_label("risque_chaleur", heat_gaps=False)
RISK_FROST_SQL = _one_label("risque_gel")
RISK_GUST_SQL = _one_label("risque_rafale")
RISK_HUMIDITY_SQL = _one_label("risque_humidite")
RISK_HUMIDITY_CORRECTED_SQL = _one_label("risque_humidite", humidity_default_high=False)

RISK_ROLLUP_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}
SELECT * FROM rollup"""

_SEVERITY = {
    "risque_pluie": ["aucun", "probable"],
    "risque_chaleur": ["aucun", "modéré", "élevé", "extrême"],
    "risque_gel": ["aucun", "léger", "modéré", "sévère"],
    "risque_rafale": ["aucun", "modéré", "fort", "très fort"],
    "risque_humidite": ["bas", "modéré", "élevé"],
}


def _by_severity(col: str) -> str:
    ranks = " ".join(f"WHEN {col} = '{name}' THEN {i}" for i, name in enumerate(_SEVERITY[col]))
    names = ", ".join(f"'{n}'" for n in _SEVERITY[col])
    return f"list_extract([{names}], max(CASE {ranks} END) + 1) AS {col}"


RISK_ROLLUP_CORRECTED_SQL = f"""WITH {decoded()}, {labelled(heat_gaps=False, humidity_default_high=False)}
SELECT location, max(timestamp) AS timestamp, {", ".join(_by_severity(c) for c in _SEVERITY)}
FROM labelled GROUP BY location"""

RISK_ROLLUP_DAILY_SQL = f"""WITH {decoded()}, {labelled()}
SELECT location, substr(timestamp, 1, 10) AS day, max(timestamp) AS timestamp, max(risque_pluie) AS risque_pluie,
       max(risque_chaleur) AS risque_chaleur, max(risque_gel) AS risque_gel,
       max(risque_rafale) AS risque_rafale, max(risque_humidite) AS risque_humidite
FROM labelled GROUP BY location, substr(timestamp, 1, 10)"""

UNPIVOT_RISKS_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}, {_UNPIVOT}
SELECT * FROM long"""

FILTER_ALERTS_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}, {_UNPIVOT}
SELECT * FROM long WHERE {_HARMFUL}"""

FORMAT_ALERTS_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}, {_UNPIVOT}
{_FORMAT} FROM long"""

RISK_ALERT_BACKFILL_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}, {_UNPIVOT}
{_FORMAT} FROM long WHERE {_HARMFUL}"""

RISK_ALERT_BACKFILL_CORRECTED_SQL = f"""WITH {decoded(lenient=True)},
{labelled(heat_gaps=False, humidity_default_high=False)},
rollup AS (
  SELECT location, max(timestamp) AS timestamp, {", ".join(_by_severity(c) for c in _SEVERITY)}
  FROM labelled GROUP BY location
), {_UNPIVOT}
{_FORMAT} FROM long WHERE {_HARMFUL}"""

ALERT_COUNTS_BY_HAZARD_SQL = f"""WITH {decoded()}, {labelled()}, {_ROLLUP}, {_UNPIVOT}
SELECT nature, risque, count(*) AS locations FROM long WHERE {_HARMFUL} GROUP BY nature, risque"""

_LABELS_LONG = """labels_long AS (
  SELECT location, timestamp, 'pluie' AS nature, risque_pluie AS risque FROM labelled
  UNION ALL SELECT location, timestamp, 'chaleur', risque_chaleur FROM labelled
  UNION ALL SELECT location, timestamp, 'gel', risque_gel FROM labelled
  UNION ALL SELECT location, timestamp, 'rafale', risque_rafale FROM labelled
  UNION ALL SELECT location, timestamp, 'humidite', risque_humidite FROM labelled
)"""

RISK_LABEL_DISTRIBUTION_SQL = f"""WITH {decoded()}, {labelled()}, {_LABELS_LONG}
SELECT nature, risque, count(*) AS readings FROM labels_long GROUP BY nature, risque"""

HAZARD_FIRST_SEEN_SQL = f"""WITH {decoded()}, {labelled()}, {_LABELS_LONG}
SELECT location, nature, min(timestamp) AS first_timestamp, count(*) AS readings
FROM labels_long WHERE {_HARMFUL} GROUP BY location, nature"""

TOPIC_PARTITION_SUMMARY_SQL = """WITH records AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts, bool_or(value IS NULL) AS null_value
  FROM topic_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(ts) AS first_publish, max(ts) AS last_publish, count(*) FILTER (WHERE null_value) AS null_values
FROM records GROUP BY topic, "partition\""""

DEDUPE_OBSERVATIONS_SQL = """WITH records AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, min("timestamp") AS ts
  FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, "partition", "offset"
)
SELECT value, min(ts) AS first_publish, count(*) AS copies FROM records GROUP BY value"""

SCHEMA_DRIFT_KEYS_SQL = f"""WITH records AS (
  SELECT topic, "partition", "offset", any_value(value) AS value FROM topic_messages
  GROUP BY topic, "partition", "offset"
), objects AS (
  SELECT topic, "partition", "offset", decode(value) AS o FROM records
  WHERE try(json_type(try(decode(value)))) = 'OBJECT'
), record_keys AS (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(o)) AS k FROM objects
)
SELECT k AS json_key, count(*) AS records FROM record_keys
WHERE k NOT IN ({", ".join(f"'{n}'" for n in _ORDER)})
GROUP BY k"""

LATE_OBSERVATIONS_SQL = f"""WITH {decoded()}, timed AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                 THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS taken
  FROM decoded
)
SELECT topic, "partition", "offset", location, timestamp, publish_time,
       CAST(floor((epoch_us(publish_time) - epoch_us(taken)) / 1000000) AS BIGINT) AS lag_seconds
FROM timed
WHERE taken IS NOT NULL AND floor((epoch_us(publish_time) - epoch_us(taken)) / 1000000) > 7200"""

LOCATION_LATEST_OBSERVATION_SQL = f"""WITH {decoded()}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location
                               ORDER BY timestamp DESC, publish_time DESC, "partition" DESC, "offset" DESC) AS n
  FROM decoded WHERE location IS NOT NULL AND timestamp IS NOT NULL
)
SELECT {", ".join(_ORDER)}, publish_time FROM ranked WHERE n = 1"""

ALERT_HISTORY_DAILY_SQL = f"""WITH {decoded()}, {labelled()},
daily AS (
  SELECT location, substr(timestamp, 1, 10) AS day, max(timestamp) AS timestamp, max(risque_pluie) AS risque_pluie,
         max(risque_chaleur) AS risque_chaleur, max(risque_gel) AS risque_gel,
         max(risque_rafale) AS risque_rafale, max(risque_humidite) AS risque_humidite
  FROM labelled GROUP BY location, substr(timestamp, 1, 10)
),
long AS (
  SELECT location, day, timestamp, 'pluie' AS nature, risque_pluie AS risque FROM daily
  UNION ALL SELECT location, day, timestamp, 'chaleur', risque_chaleur FROM daily
  UNION ALL SELECT location, day, timestamp, 'gel', risque_gel FROM daily
  UNION ALL SELECT location, day, timestamp, 'rafale', risque_rafale FROM daily
  UNION ALL SELECT location, day, timestamp, 'humidite', risque_humidite FROM daily
)
SELECT location, day, timestamp, nature, risque, 'Risque de ' || nature AS title,
       coalesce(timestamp, 'None') || chr(10) || 'Risque ' || coalesce(risque, 'None') || ' de ' || nature
       || ' à' || chr(10) || coalesce(location, 'None') AS message
FROM long WHERE {_HARMFUL}"""

OBSERVATION_LANDING_STREAM_SQL = f"""WITH {decoded()}
SELECT topic, "partition", "offset", d.publish_time, {", ".join(_ORDER)}
FROM decoded d JOIN objects j USING (topic, "partition", "offset") WHERE j.o IS NOT NULL"""

ALERT_TRANSITIONS_SQL = f"""WITH {decoded()}, {labelled()},
daily AS (
  SELECT location, substr(timestamp, 1, 10) AS day, max(risque_pluie) AS risque_pluie,
         max(risque_chaleur) AS risque_chaleur, max(risque_gel) AS risque_gel,
         max(risque_rafale) AS risque_rafale, max(risque_humidite) AS risque_humidite
  FROM labelled WHERE timestamp IS NOT NULL GROUP BY location, substr(timestamp, 1, 10)
),
long AS (
  SELECT location, day, 'pluie' AS nature, risque_pluie AS risque FROM daily
  UNION ALL SELECT location, day, 'chaleur', risque_chaleur FROM daily
  UNION ALL SELECT location, day, 'gel', risque_gel FROM daily
  UNION ALL SELECT location, day, 'rafale', risque_rafale FROM daily
  UNION ALL SELECT location, day, 'humidite', risque_humidite FROM daily
),
steps AS (
  SELECT *, lag(risque) OVER (PARTITION BY location, nature ORDER BY day) AS previous_risque FROM long
),
flagged AS (
  SELECT *, coalesce({_HARMFUL}, false) AS now_bad,
         coalesce(previous_risque IS NOT NULL AND NOT contains(previous_risque, 'aucun')
                  AND NOT contains(previous_risque, 'bas'), false) AS before_bad
  FROM steps
)
SELECT location, nature, day, previous_risque, risque,
       CASE WHEN now_bad AND NOT before_bad THEN 'raised'
            WHEN now_bad AND before_bad AND risque <> previous_risque THEN 'changed'
            WHEN NOT now_bad AND before_bad THEN 'cleared' END AS change
FROM flagged
WHERE (now_bad AND NOT before_bad) OR (now_bad AND before_bad AND risque <> previous_risque)
   OR (NOT now_bad AND before_bad)"""

DAILY_WEATHER_SUMMARY_SQL = f"""WITH {decoded()}, firsts AS (
  SELECT min(row(topic, "partition", "offset")) AS first FROM records GROUP BY value
), clean AS (
  SELECT location, substr(timestamp, 1, 10) AS day,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
         CASE WHEN NOT isnan(vent) THEN vent END AS v,
         CASE WHEN NOT isnan(pluie_1h) THEN pluie_1h END AS r
  FROM decoded WHERE row(topic, "partition", "offset") IN (SELECT first FROM firsts)
)
SELECT location, day, count(*) AS readings, min(t) AS temperature_min, max(t) AS temperature_max,
       avg(CAST(t AS DOUBLE)) AS temperature_mean, max(v) AS vent_max, sum(CAST(r AS DOUBLE)) AS pluie_1h_total
FROM clean GROUP BY location, day"""

ORACLES = {
    "alert_transitions": ALERT_TRANSITIONS_SQL,
    "observation_landing_stream": OBSERVATION_LANDING_STREAM_SQL,
    "alert_history_daily": ALERT_HISTORY_DAILY_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "decode_messages_lenient": DECODE_MESSAGES_LENIENT_SQL,
    "decode_quarantine": DECODE_QUARANTINE_SQL,
    "topic_read": TOPIC_READ_SQL,
    "risk_labels": RISK_LABELS_SQL,
    "risk_rain": RISK_RAIN_SQL,
    "risk_heat": RISK_HEAT_SQL,
    "risk_heat_corrected": RISK_HEAT_CORRECTED_SQL,
    "risk_frost": RISK_FROST_SQL,
    "risk_gust": RISK_GUST_SQL,
    "risk_humidity": RISK_HUMIDITY_SQL,
    "risk_humidity_corrected": RISK_HUMIDITY_CORRECTED_SQL,
    "risk_rollup": RISK_ROLLUP_SQL,
    "risk_rollup_corrected": RISK_ROLLUP_CORRECTED_SQL,
    "risk_rollup_daily": RISK_ROLLUP_DAILY_SQL,
    "unpivot_risks": UNPIVOT_RISKS_SQL,
    "filter_alerts": FILTER_ALERTS_SQL,
    "format_alerts": FORMAT_ALERTS_SQL,
    "risk_alert_backfill": RISK_ALERT_BACKFILL_SQL,
    "risk_alert_backfill_corrected": RISK_ALERT_BACKFILL_CORRECTED_SQL,
    "alert_counts_by_hazard": ALERT_COUNTS_BY_HAZARD_SQL,
    "risk_label_distribution": RISK_LABEL_DISTRIBUTION_SQL,
    "hazard_first_seen": HAZARD_FIRST_SEEN_SQL,
    # The streaming jobs end in the same tables as their batch counterparts.
    "risk_alert_stream": RISK_ALERT_BACKFILL_SQL,
    "alert_sink": RISK_ALERT_BACKFILL_SQL,
    "risk_alert_restart": RISK_ALERT_BACKFILL_SQL,
    "stream_alerts_update": RISK_ALERT_BACKFILL_SQL,
    "stream_risk_state": RISK_ROLLUP_SQL,
    "stream_risk_state_upsert": RISK_ROLLUP_SQL,
    "stream_daily_risk": RISK_ROLLUP_DAILY_SQL,
}
