"""Watch lists, request building and fetching with an in-process transport."""

from dataclasses import dataclass
from datetime import datetime, timezone

from hazardcast.sources import http
from hazardcast.sources.watchlists import city_requests, parse_station_list, station_requests


def test_station_list_lines(spark):
    lines = ["stations[]=000S1&\r", "stations[]=00012&", "stations[]=QQ012&  \r", "stations[]=000S1&\r",
             "", "  ", "garbage", "stations[]=&", "stations[]=MADEUP0012\t", "Stations[]=X&"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert sorted(r[0] for r in parse_station_list(df).collect()) == sorted(["000S1", "00012", "QQ012", "MADEUP0012"])


def test_city_request_encoding(spark):
    df = spark.createDataFrame([("Rio de Janeiro",), ("Tuvériduba",), ("Tuvériduba",), ("a*b~c",)], "city string")
    got = {r["city"]: r["query"] for r in city_requests(df).collect()}
    assert got == {"Rio de Janeiro": "q=Rio+de+Janeiro&units=metric",
                   "Tuvériduba": "q=Tuv%C3%A9riduba&units=metric",
                   "a*b~c": "q=a%2Ab%7Ec&units=metric"}


def test_station_requests_cover_every_id_once(spark):
    ids = spark.createDataFrame([(f"{i:05d}",) for i in range(47)], "station_id string").repartition(5)
    reqs = station_requests(ids, as_of=datetime(2026, 3, 1, 1, 30, tzinfo=timezone.utc), batch_size=10).collect()
    assert len(reqs) == 5
    seen = []
    for r in reqs:
        part = [s.removeprefix("stations[]=") for s in r["stations"].split("&")]
        assert part == sorted(part) and 1 <= len(part) <= 10
        assert r["start_param"] == "2026-02-28-23" and r["end_param"] == "2026-03-01"
        seen += part
    assert sorted(seen) == [f"{i:05d}" for i in range(47)]


@dataclass
class EchoTransport:
    """Answers 200 with the query it was given; times out on one city."""

    def __call__(self, row):
        if row["city"] == "Nowhere":
            return None, None
        return 200, row["query"]


def test_fetch_lands_status_and_body(spark):
    watch = spark.createDataFrame([("Paris",), ("Nowhere",)], "city string")
    reqs = http.city_fetch_requests(city_requests(watch))
    landed = {r["city"]: r for r in http.fetch(reqs, EchoTransport(), http.LANDED_CITY_SCHEMA, 2).collect()}
    assert landed["Paris"]["status"] == 200 and landed["Paris"]["body"] == "q=Paris&units=metric"
    assert landed["Nowhere"]["status"] is None and landed["Nowhere"]["body"] is None
    assert landed["Paris"]["fetched_at"] is not None


def test_http_transport_keeps_the_secret_out_of_its_repr():
    t = http.HttpTransport(http.CITY_API, {"appid": "made-up-test-key"})
    assert "made-up-test-key" not in repr(t)


def test_kafka_options_prefix_security_settings():
    from hazardcast.sinks.topic import kafka_options

    # Made-up broker address and credentials for the test.
    opts = kafka_options("broker.example:9092", {"security.protocol": "SASL_SSL",
                                                  "kafka.sasl.mechanism": "SCRAM-SHA-256"})
    assert opts == {"kafka.bootstrap.servers": "broker.example:9092", "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.mechanism": "SCRAM-SHA-256"}


def test_work_folder_comes_from_the_session(spark):
    from hazardcast.sources.tables import run_folder, work_root

    root = work_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root)


def test_request_ids_differ_between_polls(spark):
    cities = city_requests(spark.createDataFrame([("A",), ("B",), ("C",)], "city string"))
    polls = http.city_fetch_requests(cities, "monday").union(http.city_fetch_requests(cities, "tuesday"))
    assert polls.select("request_id").distinct().count() == 6


def test_city_answers_are_read_strictly(spark):
    from hazardcast.operators import city
    # Made-up answers: respelt numbers, quoted words, text after the object and single quotes.
    bodies = ['{"main": {"temp": "NaN", "humidity": 70.50}, "wind": {"speed": 3}}', '{"main": {"temp": 1}} x', "{'main': {'temp': 1}}",
              '{"main": {"temp": 1.5, "humidity": "70"}}']
    rows = spark.createDataFrame([(i, "A", None, 200, b) for i, b in enumerate(bodies)],
                                 "request_id long, city string, fetched_at timestamp, status int, body string")
    found = city.flatten(rows).orderBy("request_id").collect()
    assert [(r.temperature, r.humidite, r.error) for r in found] == [
        (None, "70.50", None), (None, None, "not_json"), (None, None, "not_json"), (1.5, "70", None)]


def test_station_readings_keep_their_spelling(spark):
    from hazardcast.operators import station
    body = '{"stations": [], "hourly": {"_params": ["x"], "07": [{"temperature": 5.50, "humidite": "7.0", "pression": null}]}}'
    rows = spark.createDataFrame([(1, 200, body), (2, 200, body + " x")], "request_id long, status int, body string")
    found = station.explode_hourly(rows).collect()
    assert [(r.request_id, r.temperature, r.humidite, r.pression) for r in found] == [(1, "5.50", "7.0", None)]
