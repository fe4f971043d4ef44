"""The observation history, hazard episodes and the feels-like audit against
plain Python versions, on the odd tables and on made-up records."""

import json
import math
import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from hazardcast.operators import history
from hazardcast.plans import history as jobs
from hazardcast.sources.tables import read_table

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


class Written(str):
    """A JSON number as it is written."""


def members(value):
    try:
        found = json.loads(value.decode(), parse_float=Written, parse_int=Written, parse_constant=Written)
    except (AttributeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def number(value):
    return float(value) if isinstance(value, str) and DECIMAL.fullmatch(value) else None


def observation(m):
    """What a record's members say, or None if it can't be used."""
    names = {} if m is None or "location" in m else history.RAW_NAMES
    location, time = ((m or {}).get(names.get(n, n)) for n in ("location", "timestamp"))
    location = unicodedata.normalize("NFC", location).strip(" ") if isinstance(location, str) else ""
    try:
        at = datetime.strptime(time, "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", time or "") else None
    except ValueError:
        at = None
    if not location or at is None:
        return None
    feed = "station" if "pluie_1h" in m else "city"
    at = at.replace(tzinfo=timezone.utc if feed == "station" else ZoneInfo("Europe/Paris")).astimezone(timezone.utc)
    found = {n: number(m.get(names.get(n, n))) for n in history.NUMBERS + history.RAIN}
    if feed == "city" and found["vent"] is not None:
        found["vent"] *= 3.6
    return feed, location, at, *(found[n] for n in history.NUMBERS), m.get("description"), *(found[n] for n in history.RAIN)


def comparable(row):
    return tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else round(v, 6) if isinstance(v, float) else v for v in row)


def test_history_equals_brute_force(spark, odd):
    wanted = {observation(members(r.value)) for r in read_table(spark, odd, "topic_messages").collect()} - {None}
    found = [comparable(r) for r in jobs.observation_history(spark, odd).collect()]
    assert len(set(found)) == len(found) and set(found) == {comparable(w) for w in wanted}


@pytest.fixture
def records(spark):
    def make(values):
        rows = [("t", 0, i, v if v is None else v.encode()) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    return make


def test_local_times_at_clock_changes(records):
    # Made-up records: an hour that is skipped, one that occurs twice, and others that can't be used.
    def city(time):
        return json.dumps({"location": " Á ", "timestamp": time, "vent": 10})
    texts = [city("2026-03-29 02:30:00"), city("2026-10-25 02:30:00"), city("2026-02-30 00:00:00"), '{"location": " "}', "[]", None,
             '{"location": true, "timestamp": "2026-01-01 00:00:00"}', '{"location": null, "id_station": "07", "dh_utc": "2026-01-01 00:00:00"}']
    rows = history.readings(records(texts)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None, "no_time", "no_location", "not_an_object", "not_an_object", "no_location", "no_location"]
    assert [r.observed_at for r in rows[:2]] == [datetime(2026, 3, 29, 1, 30), datetime(2026, 10, 25, 0, 30)]
    usable = history.readings(records(texts)).where("reason is null")
    assert {(r.location, r.vent) for r in history.history(usable).collect()} == {("Á", 36.0)}


def test_episodes_equal_brute_force(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # Made-up temperatures, some at the same time, some missing.
    rows = [("city", place, start + timedelta(hours=i * 7 % 50), float(i * i % 47 - 5) if i % 6 else None)
            for place in "AB" for i in range(70)]
    others = {"temperature_ressentie": "double", "humidite": "double", "vent": "double", "description": "string"}
    table = spark.createDataFrame(rows, "feed string, location string, observed_at timestamp, temperature double")
    table = table.selectExpr("*", *(f"cast(null as {t}) as {n}" for n, t in others.items()))
    labels = {"chaleur": [(40, math.inf, "extrême"), (33, 40, "élevé"), (27, 33, "modéré")], "gel": [(-99, -4.99, "sévère"), (-4.99, -1.99, "modéré"), (-1.99, 0.01, "léger")]}
    wanted = Counter()
    for place in "AB":
        for nature, bands in labels.items():
            levels = {}
            for _, _, at, t in (r for r in rows if r[1] == place and r[3] is not None):
                levels.setdefault(at, []).append(next((i for i, (low, high, _) in enumerate(bands) if low <= t < high), None))
            run = []
            for at in [*sorted(levels), None]:
                harmful = [x for x in levels.get(at, []) if x is not None]
                if harmful:
                    run.append((at, harmful))
                elif run:
                    worst = min(x for _, h in run for x in h)
                    wanted["city", place, nature, run[0][0], run[-1][0], at, sum(len(h) for _, h in run), bands[worst][2]] += 1
                    run = []
    for parts in (1, 5):
        assert Counter(map(comparable, history.episodes(table.repartition(parts)).collect())) == wanted
    assert history.episodes(table.limit(0)).count() == 0


def test_tasks_stay_small_as_the_history_grows(spark, monkeypatch):
    table = spark.range(1000).selectExpr("'city' feed", "string(id) location", "timestamp_seconds(id) observed_at", "0.0 temperature",
                                         "0.0 temperature_ressentie", "0.0 humidite", "0.0 vent", "'rain' description")
    monkeypatch.setattr(history, "ROWS", 10)
    assert "location#" in (plan := history.episodes(table)._jdf.queryExecution().executedPlan().toString())
    assert ", 100), REPARTITION_BY_NUM" in plan


def test_audit_tells_lost_values(records, spark, tmp_path):
    base = '"pluie_1h": null, "location": "A", "temperature": 5, "vent": "10"'
    # Made-up records: text, a number, null, the key absent, text that is no number, and a word the parser takes for a number.
    texts = [f'{{{base}, "temperature_ressentie": {v}}}' for v in ('"2.9"', "2.90", "null", '"s"', '"NaN"', "NaN", "true")] + [f"{{{base}}}", "{}", None]
    for _ in range(2):  # records landed twice
        records(texts).selectExpr("*", "timestamp'2026-01-01' as timestamp").write.mode("append").parquet(f"{tmp_path}/topic_messages.parquet")
    found = jobs.feels_like_audit(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.published, r.lost) for r in found] == [(2.9, True), (2.9, False), (None, False), (None, True), (None, True), (None, False), (None, False)]
    assert [(r.recomputed, r.difference) for r in found[:3]] == [(pytest.approx(2.7, abs=0.3), pytest.approx(2.9 - found[0].recomputed))] * 2 + [
        (found[0].recomputed, None)]
