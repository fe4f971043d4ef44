"""Regional events: harmful readings of stations that lie close together in space and time.

Readings are put into cells so small that all in one cell belong together:
an hour long, and a cube whose diagonal is the reach.  Only cells are then
linked and followed, so a storm over many stations needs no comparison of
every reading with every other.  Cubes are cut in space, not on the map, so
neither the poles nor the date line matter.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F

from hazardcast import rules
from hazardcast.functions.risk import frost_risk, gust_risk, heat_risk, is_harmful, label_of_rank, severity_rank
from hazardcast.functions.text import utc_epoch_seconds_of_text
from hazardcast.operators.components import connected_components
from hazardcast.sources.scratch import Scratch

RADIUS_KM = 6371
#: Readings at most this many seconds apart can belong together.
APART = 3600
#: Cubes along each side of a block, in which cells look for their neighbours.
BLOCK = 5


def harmful(readings: DataFrame) -> DataFrame:
    """One row per reading and hazard with a harmful level, with its place in space in km."""
    labels = {"chaleur": heat_risk("temperature", rules.CORRECTED), "gel": frost_risk("temperature"), "rafale": gust_risk("vent")}
    found = F.array(*(F.when(is_harmful(label), F.struct(F.lit(n).alias("nature"), severity_rank(n, label).alias("severity")))
                      for n, label in labels.items()))
    north, east = F.radians("latitude"), F.radians("longitude")
    return (readings.withColumn("at", utc_epoch_seconds_of_text("timestamp")).where("at is not null").select(
        "station_id", "at", (F.cos(north) * F.cos(east) * RADIUS_KM).alias("x"), (F.cos(north) * F.sin(east) * RADIUS_KM).alias("y"),
        (F.sin(north) * RADIUS_KM).alias("z"), F.explode(F.array_compact(found)).alias("h")).select("*", "h.*").drop("h"))


def blocks(around: int) -> Column:
    """The blocks of cubes that hold those up to ``around`` cubes away from ``cube`` along each axis."""
    spans = [F.sequence(F.floor((F.col("cube")[i] - around) / BLOCK), F.floor((F.col("cube")[i] + around) / BLOCK)) for i in "ijk"]
    return F.flatten(F.transform(spans[0], lambda i: F.flatten(F.transform(spans[1], lambda j: F.transform(
        spans[2], lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k")))))))


def events(readings: DataFrame, reach_km: float = 100) -> DataFrame:
    """Harmful readings linked, directly or through others, by at most
    ``reach_km`` along the ground and an hour: one row per event.

    ``readings`` have station_id, timestamp, latitude, longitude, temperature and vent."""
    scratch = Scratch(readings.sparkSession, "regions")
    chord = 2 * RADIUS_KM * math.sin(min(reach_km / RADIUS_KM, math.pi) / 2)
    side = chord / math.sqrt(3)
    cube = F.struct(*(F.floor(F.col(axis) / side).alias(name) for axis, name in zip("xyz", "ijk")))
    cell = ["nature", "hour", "cube"]
    rows = scratch.land(harmful(readings).withColumn("hour", F.expr(f"at div {APART}")).withColumn("cube", cube), "readings")
    # Stations of one cube and their times in one hour: few, however long the history.
    cells = scratch.land(rows.groupBy(*cell).agg(F.collect_set(F.struct("at", "x", "y", "z")).alias("points"))
                         .withColumn("node", F.monotonically_increasing_id()), "cells")

    def close(p: Column, q: Column) -> Column:
        return (F.abs(p["at"] - q["at"]) <= APART) & (sum((p[a] - q[a]) * (p[a] - q[a]) for a in "xyz") <= chord * chord)

    # A cell goes to the few blocks around it, once for each, rather than to every cube that its reach may span.
    here = cells.select("nature", "cube", "node", "points", F.explode(blocks(2)).alias("block"), "hour")
    here = here.select("*", F.posexplode(F.array("hour", F.col("hour") + 1)).alias("later", "then")).drop("hour").withColumnRenamed("then", "hour")
    there = cells.select("nature", "hour", F.explode(blocks(0)).alias("block"), F.col("cube").alias("other"), F.col("node").alias("next"),
                         F.col("points").alias("others"))
    near = [F.abs(F.col("cube")[i] - F.col("other")[i]) <= 2 for i in "ijk"]
    pairs = here.join(there, ["nature", "hour", "block"]).where(near[0] & near[1] & near[2] & ((F.col("later") == 1) | (F.col("node") < F.col("next"))))
    linked = pairs.where(F.exists("points", lambda p: F.exists("others", lambda q: close(p, q))))
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("next").alias("b")), scratch)
    event = cells.select(*cell, "node").join(groups, "node", "left").select(*cell, F.coalesce("component", "node").alias("event"))
    found = rows.join(event, cell).groupBy("nature", "event").agg(
        F.min(F.struct("at", "station_id")).alias("first"), F.max("at").alias("last"), F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("readings"), F.max("severity").alias("severity"))
    peak = F.coalesce(*(F.when(F.col("nature") == n, label_of_rank(n, "severity")) for n in ("chaleur", "gel", "rafale")))
    return found.select("nature", F.timestamp_seconds("first.at").alias("started"), F.col("first.station_id").alias("first_station"),
                        F.timestamp_seconds("last").alias("ended"), "stations", "readings", peak.alias("peak"))
