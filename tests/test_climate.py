"""Climate summaries against exact figures of the observations."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from hazardcast.operators import climate
from hazardcast.plans import history


def check(rows, groups, places):
    assert {(r.feed, r[1], r.location) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.feed, r[1], r.location])
        n = len(values)
        assert (r.readings, r.t_min, r.t_max) == (n, values[0], values[-1])
        for p, q in climate.QUANTILES.items():
            ranks = [i + 1 for i, v in enumerate(values) if v == r[p]]
            assert min(abs(i - math.ceil(q * n)) for i in ranks) <= max(1, 0.01 * n)
        exact = len(places[r.feed, r[1]]) if r.location is None else 1
        assert abs(r.locations - exact) <= 0.05 * exact


def test_months_and_weeks_from_stored_days(spark, sf001, odd):
    for folder in (sf001, odd):
        table = history.observation_history(spark, folder)
        days = climate.daily(table)
        for unit in ("month", "week"):
            groups, places = defaultdict(list), defaultdict(set)
            for r in table.where("temperature is not null").select(
                    "feed", "location", "temperature", F.to_date(F.date_trunc(unit, "observed_at")).alias("start")).collect():
                places[r.feed, r.start].add(r.location)
                for location in (r.location, None):
                    groups[r.feed, r.start, location].append(r.temperature)
            found = climate.summarise(days.repartition(5), F.trunc("day", unit), unit)
            check(found.collect(), groups, places)
        assert history.climate_summary(spark, folder).columns[:3] == ["feed", "month", "location"]


def test_no_observations(spark, odd):
    days = climate.daily(history.observation_history(spark, odd).limit(0))
    assert climate.summarise(days, F.trunc("day", "month"), "month").count() == 0
