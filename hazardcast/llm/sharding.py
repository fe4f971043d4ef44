"""Uniformly shuffled shards whose sizes differ by one row at most.

How many rows of each source partition go to each shard follows the
multivariate hypergeometric law, as in a perfect shuffle of the whole table.
Each task draws its own row of that communication matrix: source partitions
form a binary tree, every node splits its counts between its two halves with
random numbers of its own, and a task follows the path to its partition.
Rows are then dealt out by a local permutation, exchanged, and permuted again.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardcast.sources.scratch import Scratch

#: Rows of one shard that one task orders; larger shards are made of several
#: such buckets, each a uniform draw of its own.
BUCKET = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without putting back, are good ones."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws))
    # Beyond numpy's range: invert the distribution over 12 standard deviations around its mode.
    share = draws / (good + bad)
    mode = int((draws + 1) * ((good + 1) / (good + bad + 2)))
    reach = 12 * math.isqrt(int(good * share * (1 - share)) + 1) + 12
    low, high = max(0, draws - bad, mode - reach), min(good, draws, mode + reach)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - x) + np.log(draws - x) - np.log(x + 1) - np.log(bad - draws + x + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def split(rng: np.random.Generator, counts: np.ndarray, draws: int) -> np.ndarray:
    """How many rows of each kind lie in a uniform draw from ``counts``."""
    if counts.sum() < 10**9:
        return rng.multivariate_hypergeometric(counts, draws, method="marginals")
    drawn, left = np.zeros_like(counts), int(counts.sum())
    for i, n in enumerate(counts.tolist()):
        left -= n
        drawn[i] = hypergeometric(rng, n, left, draws) if draws else 0
        draws -= int(drawn[i])
    return drawn


def matrix_row(ends: np.ndarray, sizes: np.ndarray, at: int, seed: int) -> np.ndarray:
    """Rows that source partition ``at`` sends to each bucket.  ``ends`` has
    the row counts of the partitions, summed up; ``sizes`` those of the buckets."""
    low, high, counts = 0, len(ends), sizes
    while high - low > 1:
        middle = (low + high) // 2
        first = int(ends[middle - 1] - (ends[low - 1] if low else 0))
        drawn = split(np.random.default_rng([seed, low, high]), counts, first)
        low, high, counts = (low, middle, drawn) if at < middle else (middle, high, counts - drawn)
    return counts


def shard_rows(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with the columns shard (from 0) and slot (from 0 in each
    shard, without gaps), in uniformly random order.

    All columns of ``rows`` pass through, apart from ones already named
    shard or slot.  Nulls and repeated rows are rows like any others.  The
    same landed rows and seed give the same shards.
    """
    scratch = Scratch(rows.sparkSession, "sharding")
    landed = scratch.land(rows.drop("shard", "slot").withColumn("_source_row", F.monotonically_increasing_id()), "rows")
    # One count for each source partition, whatever the number of rows.
    counted = landed.groupBy(F.shiftright("_source_row", 33).alias("part")).count().orderBy("part").toPandas()
    number = {int(p): i for i, p in enumerate(counted["part"])}
    ends = np.cumsum(counted["count"].to_numpy(np.int64))
    total = int(ends[-1]) if len(ends) else 0
    parts = max(1, math.ceil(total / shards / BUCKET))
    edges = [s * total // shards + p * ((s + 1) * total // shards - s * total // shards) // parts
             for s in range(shards) for p in range(parts)] + [total]
    sizes = np.diff(np.array(edges, np.int64))
    base = np.array([edges[b] - edges[b - b % parts] for b in range(shards * parts)], np.int64)

    @F.pandas_udf("bucket long, first long")
    def bucket(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        part, dealt = -1, np.empty(0, np.int64)
        for source in batches:
            ids = source.to_numpy(np.int64)
            to = np.empty(len(ids), np.int64)
            for p in np.unique(ids >> 33).tolist():
                if p != part:
                    row = matrix_row(ends, sizes, number[p], seed)
                    part, dealt = p, np.random.default_rng([seed, p]).permutation(np.repeat(np.arange(len(row)), row))
                mine = ids >> 33 == p
                to[mine] = dealt[ids[mine] & ((1 << 33) - 1)]
            yield pd.DataFrame({"bucket": to, "first": base[to]})

    order = Window.partitionBy("_to.bucket").orderBy(F.xxhash64(F.lit(seed), "_source_row"), "_source_row")
    return (landed.withColumn("_to", bucket("_source_row"))
            .withColumn("slot", F.col("_to.first") + F.row_number().over(order) - 1)
            .withColumn("shard", F.floor(F.col("_to.bucket") / parts).cast("int"))
            .drop("_to", "_source_row"))
