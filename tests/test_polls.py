from datetime import datetime, timezone

from hazardcast.plans import polls

TIMES = [datetime(2026, 3, 1, 1, tzinfo=timezone.utc), datetime(2026, 3, 1, 13, tzinfo=timezone.utc)]


class MadeUpApi:
    """Answers like the two weather APIs, with made-up weather; one city gets no answer."""

    def __call__(self, row):
        if row.get("city") == "Nowhere":
            return None, None
        if "city" in row:
            return 200, '{"main": {"temp": 3, "humidity": 70.0}}'
        ids = [part.split("=")[1] for part in row["requested"].split("&")]
        stations = ", ".join(f'{{"id": "{i}", "name": "Station {i}"}}' for i in ids)
        hourly = ", ".join(f'"{i}": [{{"dh_utc": "{row["end_param"]} 00:00:00", "temperature": "1.5"}}]' for i in ids)
        return 200, f'{{"stations": [{stations}], "hourly": {{{hourly}}}}}'


def test_cities_are_asked_at_each_poll(spark):
    watch = spark.createDataFrame([("A",), ("A",), ("Nowhere",)], "city string")
    requests = polls.city_polls(watch, TIMES)
    assert requests.select("request_id").distinct().count() == 4
    found = polls.publish(requests, MadeUpApi(), polls.CITY_ANSWERS, polls.city_observations, "test").collect()
    assert sorted((r.location, r.temperature, r.humidite, r.timestamp) for r in found) == [
        ("A", 3.0, "70.0", "2026-03-01 01:00:00"), ("A", 3.0, "70.0", "2026-03-01 13:00:00")]


def test_stations_are_asked_for_two_hours(spark):
    lines = spark.createDataFrame([(f"stations[]={i:02}&\r",) for i in range(5)], "value string")
    requests = polls.station_polls(lines, TIMES, batch_size=2)
    assert {(r.start_param, r.end_param) for r in requests.collect()} == {("2026-02-28-23", "2026-03-01"), ("2026-03-01-11", "2026-03-01")}
    found = polls.publish(requests, MadeUpApi(), polls.STATION_ANSWERS, polls.station_observations, "test").collect()
    assert len(found) == 10 and {(r.station_id, r.location, r.temperature) for r in found} == {(f"{i:02}", f"Station {i:02}", 1.5) for i in range(5)}
