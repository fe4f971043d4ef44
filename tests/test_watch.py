"""Gaps of watched feeds and alerts for subscribers against plain Python
versions, on the odd tables and on made-up rows."""

import json
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from hazardcast import rules
from hazardcast.operators import gaps, places, subscriptions
from hazardcast.plans import feeds, history as history_jobs, watch
from hazardcast.sources.tables import read_table

HOUR = timedelta(hours=1)
UTC = timezone.utc


def at(day, hour=0, minute=0):
    return datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def aware(time):
    """Rows come back in local time without a zone."""
    return time and time.astimezone(UTC)


def gaps_by_hour(periods, answered, start, end):
    """Looks at every hour of every name."""
    data = {(feed, name, t.replace(minute=0, second=0, microsecond=0)) for feed, name, t in answered}
    spans = defaultdict(list)
    for name, feed, since, until in periods:
        spans[feed, name].append((since, until))
    found = set()
    for (feed, name), own in spans.items():
        hour, begun = start, None
        while hour <= end:
            missing = hour < end and (feed, name, hour) not in data and any(a <= hour and (b is None or hour + HOUR <= b) for a, b in own)
            if missing and begun is None:
                begun = hour
            if not missing and begun is not None:
                found.add((feed, name, begun, hour, (hour - begun) // HOUR))
                begun = None
            hour += HOUR
    return found


def collected(found):
    return sorted((r.feed, r.name, aware(r.gap_from), aware(r.gap_until), r.hours) for r in found.collect())


def test_gaps_match_a_look_at_every_hour(spark, odd):
    periods = [(r.name, r.feed, aware(r.active_from), aware(r.active_until)) for r in read_table(spark, odd, "watch_periods").collect()
               if r.feed in ("city", "station")]
    answered = [("city", r.location, datetime.fromisoformat(r.timestamp).replace(tzinfo=UTC))
                for r in feeds.flatten_city(spark, odd).where("error is null").collect()]
    for r in feeds.explode_station_hourly(spark, odd).collect():
        try:
            answered.append(("station", r.station_id, datetime.strptime(r.dh_utc or "", "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)))
        except ValueError:
            pass
    found = collected(watch.watch_gaps(spark, odd))
    assert len(found) > 500 and found == sorted(gaps_by_hour(periods, answered, *watch.SEASON))


def test_periods_that_overlap_touch_or_share_an_hour(spark):
    periods = [("a", "city", at(1), at(1, 5)), ("a", "city", at(1, 3), at(1, 8)), ("a", "city", at(1, 8), at(1, 9, 30)),
               ("a", "city", at(1, 9, 30), None), ("a", "city", at(1), at(1, 5)), ("b", "city", at(1, 1, 30), at(1, 2, 20))]
    answered = [("city", "a", at(1, 4, 59)), ("city", "a", at(1, 4)), ("city", "a", at(3)), ("city", "never watched", at(1, 2))]
    found = gaps.gaps(spark.createDataFrame(periods, "name string, feed string, active_from timestamp, active_until timestamp"),
                      spark.createDataFrame(answered, "feed string, name string, time timestamp"), at(1), at(2))
    assert collected(found) == sorted(gaps_by_hour(periods, answered, at(1), at(2)))
    assert [r[4] for r in collected(found)] == [4, 4, 14]


def test_requests_cover_every_station_gap(spark):
    rows = [("station", f"S{i:02}", at(1, i % 2), at(3), 48 - i % 2) for i in range(30)] + [("city", "Lumen", at(1), at(2), 24)]
    found = spark.createDataFrame(rows, "feed string, name string, gap_from timestamp, gap_until timestamp, hours bigint")
    requests = gaps.repeat_requests(found, batch_size=4).collect()
    asked = sorted((s.removeprefix("stations[]="), r.start_param, r.end_param) for r in requests for s in r.stations.split("&"))
    assert asked == [(f"S{i:02}", f"2026-03-01-0{i % 2}", "2026-03-02") for i in range(30)]
    assert max(r.stations.count("=") for r in requests) == 4


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def nearest(place, names):
    """Locations meant, by comparing the place with every name."""
    typed = places.fold(place)
    near = sorted((edits(typed, places.fold(n)), places.fold(n)) for n in names) if typed else []
    near = {f for d, f in near if d == near[0][0] and d <= 2}
    return {n for n in names if places.fold(n) in near} if len(near) == 1 else set()


def test_places_mean_the_nearest_name(spark):
    names = ["Port Lumen", "port-lumen", "Port Lunel", "Été", "Ab", "??", "Saint-Aurélien-sur-Lumen Nord", "Saint-Aurélien-sur-Lumen Sud", "x" * 3000]
    typed = ["PORT LUMEN", "prt lumen", "port lumel", "ete", "été", "", "  ", "zz", "a", "saint aurelien sur lumen nor", "int aurelien sur lumen nord",
             "Saint-Aurelien-sur-Lumen", "x" * 2998, "x" * 2997, "Nowhere"]
    frames = [places.folded(spark.createDataFrame([(t,) for t in column + [None]], "t string"), "t", 2) for column in (typed, names)]
    found = {(r.place, r.location) for r in places.meant(*frames).collect()}
    # The long names are compared by their length, as the plain version is slow.
    short = [n for n in names if len(n) < 100]
    assert found == {(t, n) for t in typed if len(t) < 100 for n in nearest(t, short)} | {("x" * 2998, "x" * 3000)}


def test_names_are_not_sent_whole_to_every_task(spark, tmp_path):
    # Keys make small files, whatever the number of rows.
    for column in ("place", "location"):
        places.folded(spark.createDataFrame([("Port Lumen",), ("Été",)], f"{column} string"), column, 2).write.parquet(f"{tmp_path}/{column}")
    typed, known = (spark.read.parquet(f"{tmp_path}/{column}") for column in ("place", "location"))
    assert "Broadcast" not in places.meant(typed, known)._jdf.queryExecution().executedPlan().toString()


def test_subscriber_alerts_match_plain_python(spark, odd):
    spells = [r.asDict() for r in history_jobs.hazard_episodes(spark, odd).collect()]
    names = [r.location for r in history_jobs.observation_history(spark, odd).select("location").distinct().collect()]
    wanted, known = {}, {}
    for s in {r.subscription_id: r for r in read_table(spark, odd, "alert_subscriptions").collect()}.values():
        if s.place not in known:
            known[s.place] = nearest(s.place, names)
        for e in spells:
            open_end = s.active_until is None
            if (e["location"] in known[s.place] and s.nature in (None, e["nature"]) and (open_end or s.active_from < s.active_until)
                    and (open_end or e["started"] < s.active_until) and (e["cleared"] is None or e["cleared"] > s.active_from)):
                wanted.setdefault((s.subscription_id, s.place, e["feed"], e["location"], e["nature"]), []).append(e)
    expected = sorted((*key, len(own), min(e["started"] for e in own), max((e["peak"] for e in own), key=rules.SEVERITY[key[-1]].index))
                      for key, own in wanted.items())
    assert len(expected) > 100 and sorted(map(tuple, watch.subscriber_alerts(spark, odd).collect())) == expected


def test_spells_count_while_a_subscription_ran(spark):
    spells = spark.createDataFrame([("city", "Lumen", "gel", at(1), at(2), "sévère"), ("city", "Lumen", "gel", at(4), None, "léger")],
                                   "feed string, location string, nature string, started timestamp, cleared timestamp, peak string")
    rows = [(1, None, at(2), None), (2, "gel", at(1, 5), at(4)), (3, "pluie", at(1), None), (4, None, at(5), at(5)), (5, "gel", at(1), None)]
    own = spark.createDataFrame([(i, "lumen", "Lumen", n, a, b) for i, n, a, b in rows],
                                "subscription_id bigint, place string, location string, nature string, active_from timestamp, active_until timestamp")
    found = {r.subscription_id: (r.episodes, aware(r.first_started), r.peak) for r in subscriptions.alerts(own, spells).collect()}
    assert found == {1: (1, at(4), unicodedata.normalize("NFC", "léger")), 2: (1, at(1), "sévère"), 5: (2, at(1), "sévère")}


@pytest.mark.parametrize("dt, delay", [("1772323200", 59), ("1772323260", -1), ('"1772323200"', None), ("1772323200.0", None), ("null", None),
                                       ("-5", None), ("253402300800", None), (None, None)])
def test_age_of_city_answers(spark, tmp_path, dt, delay):
    body = '{"main": {"temp": 1}' + (f', "dt": {dt}' if dt else "") + "}"
    fetched = datetime(2026, 3, 1, 0, 0, 59, 900_000, tzinfo=UTC)
    spark.createDataFrame([(1, "Lumen", fetched, 200, body)] * 2, "request_id bigint, city string, fetched_at timestamp, status int, body string"
                          ).write.parquet(f"{tmp_path}/city_fetches.parquet")
    assert [r.delay_seconds for r in feeds.city_observation_delay(spark, str(tmp_path)).collect()] == [delay]


def test_gusts_never_come_from_the_mean_wind(spark, tmp_path):
    written = {"30": 30.0, '"49.9"': 49.9, "8e1": 80.0, '"n/a"': None, '""': None, "null": None, '"NaN"': None, "true": None}
    readings = ", ".join(f'{{"dh_utc": "t", "vent_moyen": "90", "vent_rafales": {v}}}' for v in written)
    body = f'{{"stations": [], "hourly": {{"_params": ["x"], "S1": [{readings}, {{"vent_moyen": "90"}}]}}}}'
    assert json.loads(body)
    spark.createDataFrame([(1, 200, body)], "request_id bigint, status int, body string").write.parquet(f"{tmp_path}/station_fetches.parquet")
    rows = sorted(feeds.station_gust_risk(spark, str(tmp_path)).collect(), key=lambda r: r.pos)
    assert [r.rafale for r in rows] == [*written.values(), None]
    assert [r.risque_rafale for r in rows] == [rules.MODERATE, rules.MODERATE, rules.VERY_STRONG] + [rules.NONE] * 6
