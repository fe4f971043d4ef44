"""Intermediate tables of one operator run.

They are Parquet tables in a fresh folder below the cluster's shared
checkpoint folder, so that a lost executor costs only its running tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.tables import run_folder


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self.made: set[str] = set()

    def land(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as a table and read back."""
        df.write.parquet(f"{self.root}/{name}")
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for name in names:
            if name in self.made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.made.discard(name)
