"""Connected components of a graph that only a cluster can hold.

Alternating star operations: every node's larger neighbours are moved to its
least one, then its smaller ones, until every component is a star around its
least node.  The number of rounds grows with the logarithm of the longest
path.  Minima combine before the shuffle, and joins on a node with very many
neighbours are ones that adaptive execution can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    its least node.  Loops and repeated edges are ignored, as are nulls."""
    def least(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("m"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    a, b = F.col("a"), F.col("b")
    # Edges point from the larger node to the smaller one.
    stars = scratch.land(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                         f"{name}_0")
    seen, turn = state(stars), 0
    while seen[0]:
        turn += 1
        both = stars.union(stars.select("b", "a"))
        moved = (both.join(least(both), "a").where(b > a)
                 .select(b.alias("a"), F.least(a, F.col("m")).alias("b")).distinct())
        joined = moved.join(least(moved), "a")
        small = (joined.where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
                 .union(joined.select("a", F.col("m").alias("b"))).distinct())
        stars = scratch.land(small, f"{name}_{turn}")
        scratch.drop(f"{name}_{turn - 1}")
        before, seen = seen, state(stars)
        if seen == before:
            break
    return stars.select(a.alias("node"), b.alias("component")).union(stars.select("b", "b").distinct())
