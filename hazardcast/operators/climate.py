"""Temperature climate from stored daily summaries.

A day's summary holds exact figures and a quantile sketch.  Summaries merge in
any order, so a month, a season or any other period of whole days is put
together from them without reading the observations again.
"""

from pyspark.sql import Column, DataFrame, functions as F

#: Size parameter of the quantile sketches: ranks are off by some 0.3 % of the readings.
QUANTILE_K = 1000
#: Size of the sketch of distinct locations, as a power of two: off by some 1.5 %.
LOCATION_LG_K = 13
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily(observations: DataFrame) -> DataFrame:
    """One summary for each feed, location and UTC day with a temperature."""
    known = observations.where("temperature is not null")
    return known.groupBy("feed", "location", F.to_date("observed_at").alias("day")).agg(
        F.count("*").alias("readings"), F.min("temperature").alias("t_min"), F.max("temperature").alias("t_max"),
        F.kll_sketch_agg_double("temperature", QUANTILE_K).alias("sketch"))


def summarise(days: DataFrame, period: Column, name: str) -> DataFrame:
    """The climate of each feed, ``period`` (of the column ``day``) and
    location, and of all locations of a feed together (location null).

    Quantiles are temperatures that occurred.  ``locations`` is an estimate
    for all locations together."""
    figures = [F.sum("readings").alias("readings"), F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"),
               F.kll_merge_agg_double("sketch", QUANTILE_K).alias("sketch")]
    dated = days.withColumn(name, period)
    places = dated.groupBy("feed", name, "location").agg(*figures, F.lit(1).cast("bigint").alias("locations"))
    together = dated.groupBy("feed", name).agg(
        *figures, F.hll_sketch_estimate(F.hll_sketch_agg("location", LOCATION_LG_K)).alias("locations"))
    return places.unionByName(together.withColumn("location", F.lit(None).cast("string"))).select(
        "feed", name, "location", "readings", "t_min", "t_max",
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in QUANTILES.items()), "locations")
