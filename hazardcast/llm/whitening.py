"""Whitening of embeddings along their principal components.

Entries become integers, so sums and the scatter matrix are exact whatever the
number of vectors and however they are partitioned.  Only these reach the
driver: d(d + 1)/2 numbers for vectors of d entries.  The characteristic
polynomial of the scatter matrix gives the components (see ``spectra``); its
remainders modulo some hundred primes are computed by as many tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm import spectra
from hazardcast.sources.scratch import Scratch

EXACT = pa.decimal128(38, 0)


def whole_numbers(vectors: pa.Array, width: int, scale: float, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and integer entries of the vectors with ``width`` entries, all of them finite."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    entries = np.floor(scale * entries)
    usable = (np.abs(entries) < 2.0**52).all(axis=1)
    return places[usable], entries[usable].astype(np.int64) + offset


def roomy(x: np.ndarray, factor: int, limit: int = 2**63) -> np.ndarray:
    """``x``, as Python's integers if ``factor`` times its greatest entry may pass ``limit``."""
    return x if not x.size or factor * int(np.abs(x).max()) < limit else x.astype(object)


def totals(vectors: DataFrame, scale: float, offset: int) -> tuple[int, list[int]]:
    """Number of vectors of the commonest width (the greatest of several), and the sum of each entry."""
    def add(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(pc.list_value_length(batch.column(0))).to_pylist():
                if width:
                    _, x = whole_numbers(batch.column(0), width, scale, offset)
                    sums = [len(x), *map(int, roomy(x, len(x)).sum(axis=0))]
                    yield pa.RecordBatch.from_pydict({"width": [width] * len(sums), "entry": range(len(sums)),
                                                      "total": pa.array(sums, EXACT)})

    summed = (vectors.select("vector").mapInArrow(add, "width long, entry long, total decimal(38,0)")
              .groupBy("width", "entry").agg(F.sum("total").alias("total")))
    found = {(r.width, r.entry): int(r.total) for r in summed.collect()}
    n, width = max(((n, width) for (width, entry), n in found.items() if entry == 0), default=(0, 0))
    return n, [found[width, entry] for entry in range(1, width + 1)] if n else []


def scatter(vectors: DataFrame, n: int, sums: list[int], scale: float, offset: int) -> np.ndarray:
    """The covariance matrix times n^2, exactly."""
    width = len(sums)
    centre = np.array([s // n for s in sums], np.int64)
    rows, columns = np.triu_indices(width)

    def multiply(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            y = whole_numbers(batch.column(0), width, scale, offset)[1] - centre
            # Products of doubles are exact up to 2^53, and much faster than those of integers.
            exact = roomy(y, len(y) * int(np.abs(y).max(initial=0)), 2**53)
            if exact.dtype != object:
                exact = exact.astype(np.float64)
                total += (exact.T @ exact).astype(np.int64)
            else:
                total += exact.T @ exact
        yield pa.RecordBatch.from_pydict({"row": rows, "column": columns, "total": pa.array(map(int, total[rows, columns]), EXACT)})

    products = (vectors.select("vector").mapInArrow(multiply, "row long, column long, total decimal(38,0)")
                .groupBy("row", "column").agg(F.sum("total").alias("total")))
    found = np.zeros((width, width), object)
    for r in products.collect():
        found[r.row, r.column] = found[r.column, r.row] = int(r.total)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], object)
    return n * found - np.outer(rest, rest)


def characteristic_polynomial(vectors: DataFrame, matrix: np.ndarray) -> list[int]:
    """Coefficients, constant first; each task finds them modulo some of the primes."""
    primes = spectra.primes(2 * spectra.bound(matrix))
    spark = vectors.sparkSession

    def reduce(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = [primes[i] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"prime": pa.array(mine, pa.int64()), "rest": pa.array(
                [spectra.polynomial_modulo(matrix, p).tolist() for p in mine], pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, rest array<long>").collect()
    return spectra.combined((r.prime, r.rest) for r in rests)


def whiten(vectors: DataFrame, components: int = 8, scale: float = 1024.0, offset: int = 0, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """For every usable vector: vec_id, n, deviation, whitened, explained and identity_error.

    An entry c counts as the integer x = floor(``scale`` * c) + ``offset``.
    ``whitened`` holds the vector's coordinates along the principal
    components, greatest first, each with mean 0 and variance 1 over all
    usable vectors; ``explained`` are the shares of the components in the
    total variance.  ``deviation`` is the sum over the entries of
    (n x - sum of all x)^2, exactly, with n the number of usable vectors.
    ``identity_error`` is the greatest absolute entry of the covariance of the
    whitened vectors minus the identity matrix.

    Null vectors, those with a null, infinite or NaN entry or one beyond 2^52
    when scaled, and those that differ in length from most others are left
    out.  Repeated rows and ids are rows like any others.  Components without
    variance don't exist: equal vectors give empty lists, and so a null
    ``identity_error``.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    given = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    id_type = given.schema["vec_id"].dataType.simpleString()
    layout = f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"
    n, sums = totals(given, scale, offset)
    axes, spread, total = np.zeros((len(sums), 0)), [], 1
    if n:
        matrix = scatter(given, n, sums, scale, offset)
        total = int(matrix.trace()) << spectra.PLACES
        spread = spectra.greatest_roots(characteristic_polynomial(given, matrix), components) if total else []
        if spread:
            axes = spectra.eigenvectors(matrix, spread).T / [math.sqrt(e / (n * n << spectra.PLACES)) for e in spread]
    centre = np.array([s // n for s in sums], np.int64) if n else np.zeros(0, np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)

    def project(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches if n else ():
            places, x = whole_numbers(batch.column(1), len(sums), scale, offset)
            y = x - centre
            squares = (roomy(y, len(sums) * int(np.abs(y).max(initial=0))) ** 2).sum(axis=1).astype(object)
            products = (roomy(y, len(sums) * n) @ rest).astype(object)
            deviation = n * n * squares - 2 * n * products + sum(int(r) ** 2 for r in rest)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(places)), "deviation": pa.array(deviation.tolist(), EXACT),
                "whitened": pa.array(((y - rest / n) @ axes).tolist(), pa.list_(pa.float64()))})

    found = scratch.land(given.mapInArrow(project, layout), "whitened")
    pairs = [(i, j) for i in range(len(spread)) for j in range(i + 1)]
    w = [F.get("whitened", i) for i in range(len(spread))]
    error = None
    if pairs:
        means = found.agg(*(F.avg(x) for x in w)).first()
        products = found.agg(*(F.avg((w[i] - means[i]) * (w[j] - means[j])) for i, j in pairs)).first()
        error = max(abs(x - (i == j)) for (i, j), x in zip(pairs, products, strict=True))
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.lit([e / total for e in spread]).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
