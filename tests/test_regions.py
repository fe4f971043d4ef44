"""Regional events against a comparison of all pairs of readings."""

import math
from datetime import datetime, timezone

from hazardcast import rules
from hazardcast.operators import regions
from hazardcast.plans import feeds
from hazardcast.operators import station
from hazardcast.sources.tables import read_table

COLUMNS = "station_id string, timestamp string, latitude double, longitude double, temperature double, vent double"
LEVELS = {"chaleur": lambda t, v: next((s for s, low in ((3, 40), (2, 33), (1, 27)) if t is not None and t >= low), 0),
          "gel": lambda t, v: next((s for s, high in ((3, -5), (2, -2), (1, 0)) if t is not None and t <= high), 0),
          "rafale": lambda t, v: next((s for s, low in ((3, 80), (2, 50), (1, 30)) if v is not None and v >= low), 0)}


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, place)) for place in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def by_pairs(readings, reach=100):
    found = []
    for nature, level in LEVELS.items():
        left = []
        for name, text, lat, lon, t, v in readings:
            if level(t, v):
                left.append((int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()), name, (lat, lon), level(t, v)))
        while left:
            event = todo = [left.pop()]
            while todo:
                near = [r for r in left if any(abs(r[0] - o[0]) <= 3600 and km(r[2], o[2]) <= reach for o in todo)]
                left = [r for r in left if r not in near]
                event, todo = event + near, near
            found.append((nature, *min(event)[:2], max(event)[0], len({r[1] for r in event}), len(event), rules.SEVERITY[nature][max(r[3] for r in event)]))
    return sorted(found)


def collected(found):
    return sorted((r.nature, int(r.started.timestamp()), r.first_station, int(r.ended.timestamp()), r.stations, r.readings, r.peak) for r in found.collect())


def test_events_of_the_station_feed(spark, odd):
    current = feeds.station_readings_upsert(spark, odd).join(station.positions(read_table(spark, odd, "station_fetches")), ["request_id", "station_id"])
    rows = [tuple(r) for r in current.select(*(c.split()[0] for c in COLUMNS.split(", "))).collect()]
    found = collected(feeds.regional_hazards(spark, odd))
    assert len(found) > 20 and found == by_pairs(rows)


def test_events_across_the_date_line_and_in_chains(spark):
    rows = [("A", "2026-03-01 10:00:00", -17.0, 179.8, 41.0, None), ("B", "2026-03-01 11:00:00", -17.0, -179.6, 28.0, None),
            ("C", "2026-03-01 12:00:01", -17.0, -179.6, 28.0, 30.0), ("D", "2026-03-01 10:59:59", 89.9, 0.0, -3.0, None),
            ("E", "2026-03-01 11:00:01", 89.9, 180.0, 0.0, None), ("F", "2026-03-01 11:00:01", 60.0, 0.0, -9.0, None)]
    rows += [(f"G{i}", f"2026-03-02 {i:02}:30:00", 40.0, 0.9 * i, 30.0, None) for i in range(12)]
    found = collected(regions.events(spark.createDataFrame(rows, COLUMNS)))
    assert found == by_pairs(rows) and max(r[4] for r in found) == 12


def test_no_readings(spark):
    assert regions.events(spark.createDataFrame([], COLUMNS)).collect() == []
