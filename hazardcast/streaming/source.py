"""Streaming sources: the observation topic from Kafka or from landed files.

Offline, a topic is a folder where dumps with the Kafka record schema land
as parquet files; the file source picks up each new file once and records
what it read in the query's checkpoint.  The same reader serves the landed
API answers of the two feeds.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.tables import table_path


def landed_stream(spark: SparkSession, folder: str, table: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of a landed table as a stream.

    ``table`` picks ``<table>.parquet``, a file or a directory, from a folder
    of several tables; without it every parquet file in ``folder`` counts.
    The schema comes from the files already there, never inferred per batch.
    """
    if table is not None:
        schema = spark.read.parquet(table_path(folder, table)).schema
    else:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path of the table holds for one file as well as for a directory of part files.
    return reader.load(folder if table is None else f"{table_path(folder, table)[:-1]}[t]")


def kafka_stream(spark: SparkSession, topic: str, options: dict, min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic from its earliest offset.  ``options`` carries the
    ``kafka.*`` connection settings (servers, SASL, JAAS) from the caller.

    ``min_partitions`` splits the offset ranges of a topic with few
    partitions over more tasks per micro-batch; ``max_offsets_per_trigger``
    bounds a micro-batch, so catching up after downtime runs as several
    batches of known size instead of one very large one.
    """
    reader = (spark.readStream.format("kafka").options(**options)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
