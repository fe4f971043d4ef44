"""Tables kept as numbered versions, for idempotent streaming output.

Each write has a folder of its own, named for its version, so a micro-batch
replayed under the same batch id rewrites its own output.

* ``replace``  ``<path>/snapshot=<n>`` holds the whole table.
* ``merge``    ``<path>/delta=<n>`` holds rows to upsert by key.  A reader
               takes the newest snapshot and the deltas after it, and keeps
               one row for each key; nulls are keys like any others.  Every
               ``DELTAS`` merges the result is written as a snapshot.

All reads and writes run in as many tasks as the data needs.  The current
version is found by the folders' names alone, and empty batches count.
Versions that this process wrote go once two newer snapshots exist.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

VERSION = "version"
SNAPSHOT, DELTA = "snapshot", "delta"
#: Merges between two snapshots.
DELTAS = 16
#: Folders that this process wrote: path of the table -> (kind, version).
_written: dict[str, set[tuple[str, int]]] = {}


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _committed(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Versions of each kind whose write has ended, in order."""
    found = {SNAPSHOT: [], DELTA: []}
    files, folder = _folder(spark, path)
    if files.exists(folder):
        for status in files.listStatus(folder):
            kind, _, version = status.getPath().getName().partition("=")
            if kind in found and files.exists(_folder(spark, f"{path}/{kind}={version}/_SUCCESS")[1]):
                found[kind].append(int(version))
    return {kind: sorted(versions) for kind, versions in found.items()}


def latest_version(spark: SparkSession, path: str) -> int | None:
    found = _committed(spark, path)
    return max(found[SNAPSHOT] + found[DELTA], default=None)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The snapshot written as ``version``."""
    return spark.read.parquet(f"{path}/{SNAPSHOT}={version}")


def _rule(df: DataFrame, part: str) -> list[str]:
    """Columns marked as ``key`` or ``order`` of the table, in order."""
    marked = [(f.metadata[part], f.name) for f in df.schema.fields if part in f.metadata]
    return [name for _, name in sorted(marked)]


def read_latest(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The table as of its newest version (below ``below``), or None before the first."""
    found = {kind: [v for v in versions if below is None or v < below] for kind, versions in _committed(spark, path).items()}
    base = max(found[SNAPSHOT], default=None)
    parts = [(SNAPSHOT, base)] if base is not None else []
    parts += [(DELTA, v) for v in found[DELTA] if base is None or v > base]
    if not parts:
        return None
    tables = [spark.read.parquet(f"{path}/{kind}={v}") for kind, v in parts]
    keys, order = _rule(tables[-1], "key"), _rule(tables[-1], "order")
    if len(tables) == 1 and base is not None:
        return tables[0]
    together = None
    for (_, version), table in zip(parts, tables, strict=True):
        numbered = table.withColumn(VERSION, F.lit(version))
        together = numbered if together is None else together.unionByName(numbered)
    rest = [c for c in tables[-1].columns if c not in keys and c not in order]
    best = together.groupBy(*keys).agg(F.max(F.struct(*order, VERSION, *rest)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best").getField(c).alias(c) for c in tables[-1].columns])


def _write(rows: DataFrame, path: str, kind: str, version: int) -> None:
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{path}/{kind}={version}")
    mine = _written.setdefault(path, set())
    mine.add((kind, version))
    snapshots = _committed(spark, path)[SNAPSHOT]
    if kind == SNAPSHOT and len(snapshots) > 2:
        for old in [m for m in mine if m[1] < snapshots[-2]]:
            files, folder = _folder(spark, f"{path}/{old[0]}={old[1]}")
            files.delete(folder, True)
            mine.discard(old)


def replace(rows: DataFrame, path: str, version: int) -> None:
    _write(rows, path, SNAPSHOT, version)


def merge(rows: DataFrame, path: str, version: int, keys, order=None) -> None:
    """Upsert ``rows`` by ``keys`` as ``version``.

    Without ``order`` the row of the newest version wins.  With ``order``
    (column names) the row with the greatest order values does, so merging
    batches in any order gives the same table.
    """
    for part, names in (("key", keys), ("order", order or ())):
        for i, name in enumerate(names):
            rows = rows.withMetadata(name, {part: i})
    _write(rows, path, DELTA, version)
    found = _committed(rows.sparkSession, path)
    if sum(v > max(found[SNAPSHOT], default=-1) for v in found[DELTA]) >= DELTAS:
        merged = read_latest(rows.sparkSession, path)
        for part, names in (("key", keys), ("order", order or ())):
            for i, name in enumerate(names):
                merged = merged.withMetadata(name, {part: i})
        _write(merged, path, SNAPSHOT, version)
