"""Both feeds end to end on one city answer and one station answer:
publish, read the topic back, alert.  The answers are made up for the test."""

import json
from datetime import datetime, timezone

from hazardcast.operators import city, messages, risk, station
from hazardcast.sinks import topic as topic_sink
from hazardcast.sources.tables import run_folder

CITY_BODY = {"main": {"temp": 34.5, "feels_like": 37.0, "temp_min": 31.0, "temp_max": 36.0, "pressure": 1009,
                      "humidity": 75},
             "wind": {"speed": 4.0}, "weather": [{"description": "broken clouds"}, {"description": "light rain"}]}
STATION_BODY = {
    "status": "OK",
    "stations": [{"id": "00001", "name": "Old name"}, {"id": "00001", "name": "Hilltop"}],
    "hourly": {
        "_params": ["temperature", "pression"],
        "00001": [{"id_station": "00001", "dh_utc": "2024-01-10 06:00:00", "temperature": "-10.0",
                   "pression": "1021.5", "humidite": "35", "point_de_rosee": "-22.0", "vent_moyen": "30.0",
                   "vent_direction": "40", "pluie_3h": None, "pluie_1h": "0.5"}],
        "00002": [{"id_station": "00002", "dh_utc": "2024-01-10 06:00:00", "temperature": "3.0",
                   "pression": "1019.0", "humidite": "55", "point_de_rosee": "-5.0", "vent_moyen": "2.0",
                   "vent_direction": "90", "pluie_3h": "1.5", "pluie_1h": "0.5"}],
    },
}
AT = datetime(2024, 1, 10, 7, 0, tzinfo=timezone.utc)


def fetches(spark):
    c = spark.createDataFrame([(1, "Port Town", AT, 200, json.dumps(CITY_BODY)),
                               (2, "Port Town", AT, 502, "<html>bad gateway</html>"),
                               (3, "Port Town", AT, None, None)],
                              "request_id bigint, city string, fetched_at timestamp, status int, body string")
    s = spark.createDataFrame([(10, AT, 200, json.dumps(STATION_BODY)), (11, AT, 200, '{"status": "KO", "errors": []}')],
                              "request_id bigint, fetched_at timestamp, status int, body string")
    return c, s


def test_city_flatten_and_failures(spark):
    c, _ = fetches(spark)
    flat = {r["request_id"]: r for r in city.flatten(c).collect()}
    ok = flat[1]
    assert ok["error"] is None and ok["humidite"] == "75" and ok["description"] == "broken clouds"
    assert ok["pression"] == 1009.0 and ok["timestamp"] == "2024-01-10 07:00:00"
    assert flat[2]["error"] == "http_status" and flat[3]["error"] == "timeout"
    assert flat[2]["temperature"] is None and flat[2]["description"] is None


def test_station_lookup_last_duplicate_wins_and_unlisted_kept(spark):
    _, s = fetches(spark)
    r = {(x["station_id"], x["pos"]): x for x in station.explode_hourly(s).collect()}
    assert set(r) == {("00001", 0), ("00002", 0)}
    assert r[("00001", 0)]["name"] == "Hilltop" and r[("00002", 0)]["name"] is None
    rejects = {x["request_id"]: x["reject_reason"] for x in station.parse_answers(s).collect()}
    assert rejects == {10: None, 11: "ko"}


def test_published_feeds_raise_the_expected_alerts(spark):
    c, s = fetches(spark)
    obs = city.as_observations(city.flatten(c)).drop("request_id").unionByName(
        station.as_observations(station.explode_hourly(s)).drop(*station.READING_KEY))
    path = f"{run_folder(spark, 'test_feeds')}/topic"
    topic_sink.publish(messages.encode(obs), "weather_obs", envelope_path=path)
    alerts = risk.alerts(messages.decode(spark.read.parquet(path), keep=()))
    got = {(a["location"], a["nature"]): a["risque"] for a in alerts.collect()}
    assert got == {
        ("Port Town", "pluie"): "probable", ("Port Town", "chaleur"): "élevé", ("Port Town", "humidite"): "élevé",
        ("Hilltop", "gel"): "sévère", ("Hilltop", "rafale"): "modéré",
        (None, "humidite"): "modéré",
    }
    null_msg = [a["message"] for a in alerts.collect() if a["location"] is None][0]
    assert null_msg == "None\nRisque modéré de humidite à\nNone"


def test_envelope_offsets_continue_per_partition(spark):
    path = f"{run_folder(spark, 'test_offsets')}/topic"
    df = spark.createDataFrame([(f"k{i}".encode(), b"{}") for i in range(10)], "key binary, value binary")
    topic_sink.publish(df.repartition(2), "t", envelope_path=path)
    topic_sink.publish(df.repartition(2), "t", envelope_path=path)
    env = spark.read.parquet(path)
    per_part = env.groupBy("partition").agg({"offset": "max", "*": "count"}).collect()
    assert env.select("partition", "offset").distinct().count() == 20
    for r in per_part:
        assert r["max(offset)"] == r["count(1)"] - 1


def test_odd_elements_leave_other_readings_alone(spark):
    # Made-up answer: a number among the readings, and an object where an array should be.
    body = ('{"status":"OK","stations":[{"id":"S1","name":"One"}],"hourly":{"S1":[{"temperature":"1.5"},5,{"temperature":"2"}],'
            '"S2":{"temperature":"3"},"_params":["temperature"]}}')
    fetches = spark.createDataFrame([(1, 200, body)], "request_id long, status int, body string")
    exploded = station.explode_hourly(fetches)
    rows = exploded.orderBy("pos").collect()
    assert [(r.station_id, r.pos, r.temperature) for r in rows] == [("S1", 0, "1.5"), ("S1", 1, None), ("S1", 2, "2")]
    assert exploded._jdf.queryExecution().optimizedPlan().toString().count("StructField(hourly") <= 2
