"""Roll-up laws: order and copies never matter; corrected labels never fall."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from hazardcast import rules
from hazardcast.functions.risk import heat_risk, severity_rank
from hazardcast.operators import risk

SCHEMA = "location string, timestamp string, temperature float, humidite string, vent float, description string"
row = st.tuples(st.sampled_from(["A", "B", None, "Port Lumen"]),
                st.one_of(st.none(), st.sampled_from(["2026-03-01 00:00:00", "2026-03-02 12:00:00", "x"])),
                st.one_of(st.none(), st.sampled_from([-6.0, -2.0, 0.0, 27.0, 32.5, 35.0, 41.0, float("nan")])),
                st.one_of(st.none(), st.sampled_from(["39", "55", "70", "n/a"])),
                st.one_of(st.none(), st.sampled_from([10.0, 35.0, 60.0, 85.0])),
                st.one_of(st.none(), st.sampled_from(["light rain", "broken clouds", "Rain"])))


def state(spark, rows, profile):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in risk.rollup(risk.label(df, profile), profile=profile).collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=12), st.randoms())
def test_order_and_copies_do_not_change_the_state(spark, rows, rnd):
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    for profile in rules.PROFILES:
        assert state(spark, rows, profile) == state(spark, shuffled, profile)


def test_text_order_hides_worse_heat_in_compat_only(spark):
    rows = [("A", "t", 28.0, "50", 35.0, None), ("A", "t", 41.0, "50", 60.0, None)]
    compat = state(spark, rows, rules.COMPAT)[0]
    corrected = state(spark, rows, rules.CORRECTED)[0]
    assert compat[3] == "modéré" and corrected[3] == "extrême"
    assert compat[5] == "modéré" and corrected[5] == "fort"


def test_corrected_heat_never_milder_as_temperature_rises(spark):
    temps = sorted(random.Random(3).uniform(20, 45) for _ in range(300)) + [27.0, 32.0, 33.0, 39.0, 40.0]
    df = spark.createDataFrame([(t,) for t in sorted(temps)], "t double")
    ranks = [r[0] for r in df.orderBy("t").select(
        severity_rank("chaleur", heat_risk(F.col("t"), rules.CORRECTED))).collect()]
    assert ranks == sorted(ranks)
