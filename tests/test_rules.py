"""Boundary values of every risk band, wind chill and the rain pair, in
both profiles, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from hazardcast import rules
from hazardcast.functions.risk import frost_risk, gust_risk, heat_risk, humidity_risk, rain_risk
from hazardcast.functions.weather import feels_like, fill_rain


def labels(spark, values, expr, dtype="float"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_heat_compat_keeps_gaps(spark):
    got = labels(spark, [26.9, 27.0, 31.9, 32.0, 32.5, 33.0, 38.9, 39.0, 39.5, 40.0, None, float("nan")], heat_risk)
    assert got == ["aucun", "modéré", "modéré", "aucun", "aucun", "élevé", "élevé", "aucun", "aucun",
                   "extrême", "aucun", "extrême"]


def test_heat_corrected_has_no_gaps(spark):
    got = labels(spark, [32.0, 32.5, 39.0, 39.5, 40.0], lambda c: heat_risk(c, rules.CORRECTED))
    assert got == ["modéré", "modéré", "élevé", "élevé", "extrême"]


def test_frost_bands_closed_above(spark):
    got = labels(spark, [0.1, 0.0, -1.9, -2.0, -4.9, -5.0, None, float("nan")], frost_risk)
    assert got == ["aucun", "léger", "léger", "modéré", "modéré", "sévère", "aucun", "aucun"]


def test_gust_bands_closed_below(spark):
    got = labels(spark, [29.9, 30.0, 49.9, 50.0, 79.9, 80.0, None], gust_risk)
    assert got == ["aucun", "modéré", "modéré", "fort", "fort", "très fort", "aucun"]


def test_gust_converted_from_metres_per_second(spark):
    got = labels(spark, [8.3, 8.4, 13.9, 22.3], lambda c: gust_risk(c, rules.MS_TO_KMH), "double")
    assert got == ["aucun", "modéré", "fort", "très fort"]


def test_humidity_compat_counts_unreadable_as_high(spark):
    got = labels(spark, ["39", "40", "69.9", " 69.9 ", "70", None, "n/a", "", "NaN"], humidity_risk, "string")
    assert got == ["bas", "modéré", "modéré", "modéré", "élevé", "élevé", "élevé", "élevé", "élevé"]


def test_humidity_corrected_gives_no_label_when_unreadable(spark):
    got = labels(spark, ["39", "69.9", "70", None, "n/a"], lambda c: humidity_risk(c, rules.CORRECTED), "string")
    assert got == ["bas", "modéré", "élevé", None, None]


def test_rain_rule(spark):
    rows = [("70", "broken clouds"), ("10", "light rain"), (None, "light rain"), ("69", "broken clouds"),
            (None, "broken clouds"), ("90", "Rain"), ("90", "drizzle"), ("90", None)]
    df = spark.createDataFrame(rows, "h string, d string")
    got = [r[0] for r in df.select(rain_risk("h", "d")).collect()]
    assert got == ["probable"] * 3 + ["aucun"] * 5


@pytest.mark.parametrize("profile,expected", [
    (rules.COMPAT, [-5.2, -19.5, -1.5, 0.0, -7.5, 3.2, 10.0, None, None]),
    (rules.CORRECTED, [-5.2, -19.5, -1.5, -1.5, -1.5, 4.6, 10.0, None, None]),
])
def test_feels_like(spark, profile, expected):
    rows = [(0.0, 20.0), (-10.0, 30.0), (0.0, 4.9), (0.0, 4.8), (0.0, 4.7), (5.0, 2.0), (10.0, 20.0),
            (None, 3.0), (3.0, None)]
    df = spark.createDataFrame(rows, "t double, v double")
    got = [r[0] for r in df.select(feels_like("t", "v", profile)).collect()]
    assert [None if g is None else round(g, 6) for g in got] == expected


@pytest.mark.parametrize("profile,expected", [
    (rules.COMPAT, [(1.5, 0.5), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (None, 0.5)]),
    (rules.CORRECTED, [(1.5, 0.5), (0.0, 0.5), (1.5, 0.0), (0.0, 0.0), (None, 0.5)]),
])
def test_fill_rain(spark, profile, expected):
    rows = [("1.5", "0.5"), (None, "0.5"), ("1.5", None), (None, None), ("n/a", "0.5")]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = fill_rain("a", "b", profile)
    assert [tuple(r) for r in df.select(a, b).collect()] == expected


def test_nan_is_not_a_readable_humidity(spark):
    got = labels(spark, ["NaN"], lambda c: humidity_risk(c, rules.CORRECTED), "string")
    assert got == [None]
