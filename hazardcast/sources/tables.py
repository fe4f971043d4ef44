"""Reading the landed tables, and the shared work folder for job output.

Tables live as ``<folder>/<name>.parquet``.  Jobs that write (sinks,
streaming checkpoints, published messages) write below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, into a fresh run folder, so
they never touch their inputs and never clash with another run.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hazardcast.schemas import RECORD_KEY

TOPIC = "topic_messages"
CITY_FETCHES = "city_fetches"
STATION_FETCHES = "station_fetches"
CITY_WATCH = "city_watch"
STATION_WATCH = "station_watch"
WATCH_PERIODS = "watch_periods"
SUBSCRIPTIONS = "alert_subscriptions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def distinct_records(df: DataFrame, key=None) -> DataFrame:
    """One row per record key.  Landed copies of a record are identical rows,
    so any survivor will do.  Copies collapse in each task before the
    shuffle on the key, so even a record landed very many times sends at
    most one row per task to its reducer."""
    return df.dropDuplicates(list(key or RECORD_KEY))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    since a machine-local folder is useless to a cluster.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_dir = tempfile.mkdtemp(prefix="hazardcast-")
        spark.sparkContext.setCheckpointDir(conf_dir)
        conf_dir = spark.sparkContext.getCheckpointDir() or conf_dir
    return conf_dir.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    path = f"{work_root(spark)}/hazardcast/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet and read it back: cuts the lineage, so later
    steps neither recompute it nor see non-deterministic columns change."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
