"""DuckDB SQL stating what the feed jobs return, over the landed tables
registered as views under their own names; written from the rules, not
from the Spark code."""

from hazardcast.plans.topic_sql import _FORMAT, _HARMFUL, _ROLLUP, _UNPIVOT, labelled

_CITY = """city AS (
  SELECT request_id, any_value(city) AS city, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, any_value(body) AS body
  FROM city_fetches GROUP BY request_id
),
city_kind AS (
  SELECT *, try(json_type(body)) AS kind, try(json_type(body, '$.main')) AS main_kind FROM city
),
flat AS (
  SELECT request_id, city AS location, fetched_at, status,
    CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_status'
         WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_json'
         WHEN main_kind IS DISTINCT FROM 'OBJECT' THEN 'no_main' END AS error,
    body
  FROM city_kind
),
city_obs AS (
  SELECT request_id, location, error, fetched_at, status,
    CASE WHEN error IS NULL AND json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS temperature,
    CASE WHEN error IS NULL AND json_type(body, '$.main.feels_like') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) END AS temperature_ressentie,
    CASE WHEN error IS NULL AND json_type(body, '$.main.temp_min') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) END AS temperature_min,
    CASE WHEN error IS NULL AND json_type(body, '$.main.temp_max') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) END AS temperature_max,
    CASE WHEN error IS NULL AND json_type(body, '$.main.pressure') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.main.pressure') AS DOUBLE) END AS pression,
    CASE WHEN error IS NULL AND json_type(body, '$.main.humidity') <> 'NULL'
         THEN json_extract_string(body, '$.main.humidity') END AS humidite,
    CASE WHEN error IS NULL AND json_type(body, '$.wind.speed') IN ('BIGINT','UBIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$.wind.speed') AS DOUBLE) END AS vent,
    CASE WHEN error IS NULL THEN json_extract_string(body, '$.weather[0].description') END AS description,
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp
  FROM flat
)"""

_FLAT_COLS = ("request_id, location, temperature, temperature_ressentie, temperature_min, temperature_max, "
              "pression, humidite, vent, description, timestamp")

FLATTEN_CITY_SQL = f"""WITH {_CITY}
SELECT {_FLAT_COLS}, error FROM city_obs"""

CITY_FETCH_FAILURES_SQL = f"""WITH {_CITY}
SELECT request_id, location AS city, status, fetched_at, error AS reason FROM city_obs WHERE error IS NOT NULL"""

_F = "CAST({} AS FLOAT)"

CITY_FEED_PUBLISH_SQL = f"""WITH {_CITY}
SELECT request_id, location, {_F.format('temperature')} AS temperature,
       {_F.format('temperature_ressentie')} AS temperature_ressentie,
       {_F.format('temperature_min')} AS temperature_min, {_F.format('temperature_max')} AS temperature_max,
       {_F.format('pression')} AS pression, humidite, {_F.format('vent')} AS vent, description,
       CAST(NULL AS FLOAT) AS qualite_air, timestamp, CAST(NULL AS FLOAT) AS pluie_3h, CAST(NULL AS FLOAT) AS pluie_1h
FROM city_obs WHERE error IS NULL"""

RISK_GUST_CONVERTED_SQL = f"""WITH {_CITY}
SELECT request_id, location,
       CASE WHEN 3.6 * vent >= 30 AND 3.6 * vent < 50 THEN 'modéré'
            WHEN 3.6 * vent >= 50 AND 3.6 * vent < 80 THEN 'fort'
            WHEN 3.6 * vent >= 80 THEN 'très fort' ELSE 'aucun' END AS risque_rafale
FROM city_obs WHERE error IS NULL"""

CITY_FETCH_REQUESTS_SQL = """SELECT DISTINCT city,
       'q=' || replace(replace(url_encode(city), '%20', '+'), '~', '%7E') || '&units=metric' AS query
FROM city_watch"""

CITY_WATCH_COVERAGE_SQL = f"""WITH {_CITY},
watch AS (SELECT DISTINCT city FROM city_watch),
fetched AS (
  SELECT location AS city, count(*) AS fetches, count(*) FILTER (WHERE error IS NULL) AS ok_fetches,
         max(fetched_at) FILTER (WHERE error IS NULL) AS last_ok
  FROM city_obs GROUP BY location
)
SELECT coalesce(w.city, f.city) AS city, w.city IS NOT NULL AS on_watch, coalesce(f.fetches, 0) AS fetches,
       coalesce(f.ok_fetches, 0) AS ok_fetches, f.last_ok
FROM watch w FULL OUTER JOIN fetched f ON w.city = f.city"""

_DECIMAL = "'^\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\s*$'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_DECIMAL}) THEN CAST(trim({col}, ' \t\n\r') AS DOUBLE) END"


_READINGS = """answers AS (
  SELECT request_id, any_value(status) AS status, any_value(body) AS body, any_value(fetched_at) AS fetched_at
  FROM station_fetches GROUP BY request_id
),
usable AS (
  SELECT request_id, fetched_at, json_extract(body, '$.hourly') AS hourly, json_extract(body, '$.stations') AS stations
  FROM answers
  WHERE status = 200 AND try(json_type(body)) = 'OBJECT' AND json_type(body, '$.hourly') = 'OBJECT'
),
series AS (
  SELECT request_id, fetched_at, stations, k AS station_id,
         json_extract(hourly, '$."' || replace(k, '"', '\\"') || '"') AS arr
  FROM (SELECT *, unnest(json_keys(hourly)) AS k FROM usable) s
  WHERE k <> '_params'
),
elements AS (
  SELECT request_id, fetched_at, stations, station_id, pos, json_extract(arr, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT))) AS pos
        FROM series) x
),
listing AS (
  SELECT request_id, json_extract_string(s, '$.id') AS id, json_extract_string(s, '$.name') AS name, i
  FROM (SELECT request_id, unnest(json_extract(stations, '$[*]')) AS s,
               unnest(range(CAST(json_array_length(stations) AS BIGINT))) AS i
        FROM (SELECT DISTINCT request_id, stations FROM usable WHERE json_type(stations) = 'ARRAY') u) t
),
names AS (
  SELECT request_id, id, arg_max(name, i) AS name FROM listing GROUP BY request_id, id
),
readings AS (
  SELECT e.request_id, e.fetched_at, e.station_id, CAST(e.pos AS INTEGER) AS pos,
    json_extract_string(e, '$.id_station') AS id_station, json_extract_string(e, '$.dh_utc') AS dh_utc,
    json_extract_string(e, '$.temperature') AS temperature, json_extract_string(e, '$.pression') AS pression,
    json_extract_string(e, '$.humidite') AS humidite, json_extract_string(e, '$.point_de_rosee') AS point_de_rosee,
    json_extract_string(e, '$.vent_moyen') AS vent_moyen, json_extract_string(e, '$.vent_direction') AS vent_direction,
    json_extract_string(e, '$.pluie_3h') AS pluie_3h, json_extract_string(e, '$.pluie_1h') AS pluie_1h,
    n.name
  FROM elements e LEFT JOIN names n ON n.request_id = e.request_id AND n.id = e.station_id
)"""

_CLEAN = f"""cleaned AS (
  SELECT request_id, station_id, pos, fetched_at, name AS location, dh_utc AS timestamp,
         {_num('temperature')} AS t, {_num('pression')} AS p, humidite, {_num('vent_moyen')} AS v,
         CASE WHEN pluie_3h IS NULL OR pluie_1h IS NULL THEN 0.0 ELSE {_num('pluie_3h')} END AS r3,
         CASE WHEN pluie_3h IS NULL OR pluie_1h IS NULL THEN 0.0 ELSE {_num('pluie_1h')} END AS r1
  FROM readings WHERE name IS NOT NULL
),
chilled AS (
  SELECT *, CASE WHEN t IS NULL OR v IS NULL THEN NULL
      WHEN t < 10 AND v > 4.8 THEN floor(10 * (13.12 + 0.6215 * t + (0.3965 * t - 11.37) * pow(v, 0.16)) + 0.5) / 10
      WHEN t < 10 AND v < 4.8 THEN floor(10 * (t + (0.1345 * t - 1.59) * v) + 0.5) / 10
      ELSE t END AS chill
  FROM cleaned
)"""

_READING_COLS = ("request_id, station_id, pos, id_station, dh_utc, temperature, pression, humidite, "
                 "point_de_rosee, vent_moyen, vent_direction, pluie_3h, pluie_1h")

EXPLODE_STATION_HOURLY_SQL = f"""WITH {_READINGS}
SELECT {_READING_COLS} FROM readings"""

STATION_NAME_LOOKUP_SQL = f"""WITH {_READINGS}
SELECT request_id, station_id, pos, name FROM readings"""

NORMALIZE_STATION_SQL = f"""WITH {_READINGS}, {_CLEAN}
SELECT request_id, station_id, pos, location, timestamp, t AS temperature, p AS pression, humidite, v AS vent,
       CAST(NULL AS DOUBLE) AS temperature_min, CAST(NULL AS DOUBLE) AS temperature_max,
       r3 AS pluie_3h, r1 AS pluie_1h, chill AS temperature_ressentie
FROM chilled"""

FEELS_LIKE_SQL = f"""WITH {_READINGS}, {_CLEAN}
SELECT request_id, station_id, pos, chill AS feels_like FROM chilled"""

FEELS_LIKE_CORRECTED_SQL = f"""WITH {_READINGS}, {_CLEAN}
SELECT request_id, station_id, pos,
       CASE WHEN t IS NULL OR v IS NULL THEN NULL
            WHEN t < 10 AND v >= 4.8
              THEN floor(10 * (13.12 + 0.6215 * t + (0.3965 * t - 11.37) * pow(v, 0.16)) + 0.5) / 10
            WHEN t < 10 AND v < 4.8 THEN floor(10 * (t + 0.2 * ((0.1345 * t - 1.59) * v)) + 0.5) / 10
            ELSE t END AS feels_like
FROM cleaned"""

FILL_RAIN_SQL = f"""WITH {_READINGS}
SELECT request_id, station_id, pos,
       CASE WHEN pluie_3h IS NULL OR pluie_1h IS NULL THEN 0.0 ELSE {_num('pluie_3h')} END AS pluie_3h,
       CASE WHEN pluie_3h IS NULL OR pluie_1h IS NULL THEN 0.0 ELSE {_num('pluie_1h')} END AS pluie_1h
FROM readings"""

FILL_RAIN_CORRECTED_SQL = f"""WITH {_READINGS}
SELECT request_id, station_id, pos,
       CASE WHEN pluie_3h IS NULL THEN 0.0 ELSE {_num('pluie_3h')} END AS pluie_3h,
       CASE WHEN pluie_1h IS NULL THEN 0.0 ELSE {_num('pluie_1h')} END AS pluie_1h
FROM readings"""

STATION_FEED_PUBLISH_SQL = f"""WITH {_READINGS}, {_CLEAN},
unlisted AS (SELECT request_id, station_id, pos, humidite FROM readings WHERE name IS NULL)
SELECT request_id, station_id, pos, location, CAST(t AS FLOAT) AS temperature,
       CAST(chill AS FLOAT) AS temperature_ressentie, CAST(NULL AS FLOAT) AS temperature_min,
       CAST(NULL AS FLOAT) AS temperature_max, CAST(p AS FLOAT) AS pression, humidite, CAST(v AS FLOAT) AS vent,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS FLOAT) AS qualite_air, timestamp,
       CAST(r3 AS FLOAT) AS pluie_3h, CAST(r1 AS FLOAT) AS pluie_1h
FROM chilled
UNION ALL
SELECT request_id, station_id, pos, NULL, NULL, NULL, NULL, NULL, NULL, humidite, NULL, NULL, NULL, NULL, NULL, NULL
FROM unlisted"""

STATION_LIST_PARSE_SQL = """WITH lines AS (SELECT regexp_replace(value, '[\r \t]+$', '') AS line FROM station_watch)
SELECT DISTINCT regexp_extract(line, '^stations\\[\\]=([^&]*)', 1) AS station_id
FROM lines WHERE starts_with(line, 'stations[]=') AND regexp_extract(line, '^stations\\[\\]=([^&]*)', 1) <> ''"""

UNLISTED_STATION_READINGS_SQL = f"""WITH {_READINGS}
SELECT station_id, count(DISTINCT request_id) AS requests, count(*) AS readings
FROM readings WHERE name IS NULL GROUP BY station_id"""

STATION_READING_QUALITY_SQL = f"""WITH {_READINGS}
SELECT station_id, count(*) AS readings,
       count(*) FILTER (WHERE ({_num('temperature')}) IS NULL) AS bad_temperature,
       count(*) FILTER (WHERE ({_num('pression')}) IS NULL) AS bad_pression,
       count(*) FILTER (WHERE ({_num('vent_moyen')}) IS NULL) AS bad_vent,
       count(*) FILTER (WHERE humidite IS NULL) AS missing_humidite,
       count(*) FILTER (WHERE (pluie_3h IS NULL) <> (pluie_1h IS NULL)) AS half_rain
FROM readings GROUP BY station_id"""

STATION_WATCH_COVERAGE_SQL = f"""WITH {_READINGS},
lines AS (SELECT regexp_replace(value, '[\r \t]+$', '') AS line FROM station_watch),
watch AS (
  SELECT DISTINCT regexp_extract(line, '^stations\\[\\]=([^&]*)', 1) AS station_id FROM lines
  WHERE starts_with(line, 'stations[]=') AND regexp_extract(line, '^stations\\[\\]=([^&]*)', 1) <> ''
),
counts AS (SELECT station_id, count(*) AS readings FROM readings GROUP BY station_id)
SELECT coalesce(w.station_id, c.station_id) AS station_id, w.station_id IS NOT NULL AS on_watch,
       coalesce(c.readings, 0) AS readings
FROM watch w FULL OUTER JOIN counts c ON w.station_id = c.station_id"""

STATION_NAME_CONFLICTS_SQL = """WITH answers AS (
  SELECT request_id, any_value(status) AS status, any_value(body) AS body FROM station_fetches GROUP BY request_id
),
entries AS (
  SELECT json_extract_string(s, '$.id') AS station_id, json_extract_string(s, '$.name') AS name
  FROM (SELECT unnest(json_extract(body, '$.stations[*]')) AS s FROM answers
        WHERE status = 200 AND try(json_type(body)) = 'OBJECT' AND json_type(body, '$.stations') = 'ARRAY') t
)
SELECT station_id, list_sort(list_distinct(list(name))) AS names, count(*) AS listings
FROM entries WHERE station_id IS NOT NULL GROUP BY station_id
HAVING count(DISTINCT name) >= 2"""

STATION_READINGS_UPSERT_SQL = f"""WITH {_READINGS}, {_CLEAN},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
                               ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS n
  FROM chilled WHERE timestamp IS NOT NULL
)
SELECT station_id, timestamp, location, t AS temperature, p AS pression, humidite, v AS vent, r3 AS pluie_3h,
       r1 AS pluie_1h, chill AS temperature_ressentie, request_id, fetched_at
FROM ranked WHERE n = 1"""

_STATION_ROWS = """station_rows AS (
  SELECT location, CAST(t AS FLOAT) AS temperature, CAST(chill AS FLOAT) AS temperature_ressentie,
         CAST(NULL AS FLOAT) AS temperature_min, CAST(NULL AS FLOAT) AS temperature_max, CAST(p AS FLOAT) AS pression,
         humidite, CAST(v AS FLOAT) AS vent, CAST(NULL AS VARCHAR) AS description, CAST(NULL AS FLOAT) AS qualite_air,
         timestamp, CAST(r3 AS FLOAT) AS pluie_3h, CAST(r1 AS FLOAT) AS pluie_1h
  FROM chilled
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, humidite, NULL, NULL, NULL, NULL, NULL, NULL
  FROM readings WHERE name IS NULL
)"""

_CITY_ROWS = """city_rows AS (
  SELECT location, CAST(temperature AS FLOAT) AS temperature, CAST(temperature_ressentie AS FLOAT)
           AS temperature_ressentie, CAST(temperature_min AS FLOAT) AS temperature_min,
         CAST(temperature_max AS FLOAT) AS temperature_max, CAST(pression AS FLOAT) AS pression, humidite,
         CAST(vent AS FLOAT) AS vent, description, CAST(NULL AS FLOAT) AS qualite_air, timestamp,
         CAST(NULL AS FLOAT) AS pluie_3h, CAST(NULL AS FLOAT) AS pluie_1h
  FROM city_obs WHERE error IS NULL
)"""

MERGE_FEEDS_SQL = f"""WITH {_CITY}, {_READINGS}, {_CLEAN}, {_STATION_ROWS}, {_CITY_ROWS}
SELECT 'city' AS feed, * FROM city_rows
UNION ALL
SELECT 'station' AS feed, * FROM station_rows"""

FEEDS_TO_ALERTS_SQL = f"""WITH {_CITY}, {_READINGS}, {_CLEAN}, {_STATION_ROWS}, {_CITY_ROWS},
decoded AS (SELECT * FROM city_rows UNION ALL SELECT * FROM station_rows),
{labelled()}, {_ROLLUP}, {_UNPIVOT}
{_FORMAT} FROM long WHERE {_HARMFUL}"""

_DIRECTORY = """all_listings AS (
  SELECT a.request_id, a.fetched_at, json_extract_string(s, '$.id') AS id, json_extract_string(s, '$.name') AS name, i
  FROM (SELECT request_id, fetched_at, unnest(json_extract(stations, '$[*]')) AS s,
               unnest(range(CAST(json_array_length(stations) AS BIGINT))) AS i
        FROM usable WHERE json_type(stations) = 'ARRAY') a
),
directory AS (
  SELECT id AS station_id, name, listed_at FROM (
    SELECT id, name, fetched_at AS listed_at,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, i DESC) AS n
    FROM all_listings WHERE id IS NOT NULL) t
  WHERE n = 1
)"""

STATION_DIRECTORY_SQL = f"""WITH {_READINGS}, {_DIRECTORY}
SELECT station_id, name, listed_at FROM directory"""

UNLISTED_READINGS_NAMED_SQL = f"""WITH {_READINGS}, {_DIRECTORY}
SELECT r.request_id, r.station_id, r.pos, d.name
FROM readings r LEFT JOIN directory d ON d.station_id = r.station_id
WHERE r.name IS NULL"""

ORACLES = {
    "station_directory": STATION_DIRECTORY_SQL,
    "unlisted_readings_named": UNLISTED_READINGS_NAMED_SQL,
    "merge_feeds": MERGE_FEEDS_SQL,
    "feeds_to_alerts": FEEDS_TO_ALERTS_SQL,
    "flatten_city": FLATTEN_CITY_SQL,
    "city_fetch_failures": CITY_FETCH_FAILURES_SQL,
    "city_feed_publish": CITY_FEED_PUBLISH_SQL,
    "stream_city_feed": CITY_FEED_PUBLISH_SQL,
    "risk_gust_converted": RISK_GUST_CONVERTED_SQL,
    "city_fetch_requests": CITY_FETCH_REQUESTS_SQL,
    "city_watch_coverage": CITY_WATCH_COVERAGE_SQL,
    "explode_station_hourly": EXPLODE_STATION_HOURLY_SQL,
    "station_name_lookup": STATION_NAME_LOOKUP_SQL,
    "normalize_station": NORMALIZE_STATION_SQL,
    "feels_like": FEELS_LIKE_SQL,
    "feels_like_corrected": FEELS_LIKE_CORRECTED_SQL,
    "fill_rain": FILL_RAIN_SQL,
    "fill_rain_corrected": FILL_RAIN_CORRECTED_SQL,
    "station_feed_publish": STATION_FEED_PUBLISH_SQL,
    "stream_station_feed": STATION_FEED_PUBLISH_SQL,
    "station_list_parse": STATION_LIST_PARSE_SQL,
    "unlisted_station_readings": UNLISTED_STATION_READINGS_SQL,
    "station_reading_quality": STATION_READING_QUALITY_SQL,
    "station_watch_coverage": STATION_WATCH_COVERAGE_SQL,
    "station_name_conflicts": STATION_NAME_CONFLICTS_SQL,
    "station_readings_upsert": STATION_READINGS_UPSERT_SQL,
}
