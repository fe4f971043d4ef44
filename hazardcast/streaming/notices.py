"""Notices of hazards: one when a hazard begins at a location, one when it clears.

The state is the last reading that counted for each feed, location and hazard.
Every trigger reads the state of the trigger before it and writes a version of
its own, under the batch id like its notices.  A trigger replayed after a
failure so writes the same notices over the first ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardcast.functions.risk import is_harmful
from hazardcast.operators import history
from hazardcast.schemas import RECORD_KEY
from hazardcast.sinks import versioned
from hazardcast.sources.tables import land

PLACE = ["feed", "location", "nature"]
COLUMNS = [*PLACE, "observed_at", "change", "risque", "published_at"]
SCHEMA = ("feed string, location string, nature string, observed_at timestamp, change string, risque string, "
          "published_at timestamp")


def judged(readings: DataFrame) -> DataFrame:
    """Place, observed_at, published, harmful and risque for each hazard that a
    reading has a value for.  ``published`` sorts as the records were published."""
    labels = [F.when(value.isNotNull(), F.struct(F.lit(nature).alias("nature"), F.coalesce(is_harmful(label), F.lit(False)).alias("harmful"),
                                                 label.alias("risque")))
              for nature, (value, label) in history.judgements().items()]
    each = readings.select("feed", "location", "observed_at", F.struct("published_at", *RECORD_KEY).alias("published"),
                           F.explode(F.array_compact(F.array(*labels))).alias("hazard"))
    return each.select("feed", "location", "hazard.nature", "observed_at", "published", "hazard.harmful", "hazard.risque")


def counted(fresh: DataFrame, state: DataFrame | None) -> DataFrame:
    """The readings later than all before them, in order of publication, with
    ``change``: begin, clear or null.  Those of ``state`` come first."""
    rows = fresh.withColumn("fresh", F.lit(True))
    if state is not None:
        rows = rows.unionByName(state.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy(*PLACE).orderBy("fresh", "published")
    latest = F.max("observed_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = rows.withColumn("latest", latest).where("latest is null or observed_at > latest")
    before = F.coalesce(F.lag("harmful").over(order), F.lit(False))
    change = F.when(F.col("harmful") & ~before, "begin").when(~F.col("harmful") & before, "clear")
    return later.withColumn("change", F.when(F.col("fresh"), change)).drop("latest")


@dataclass
class NoticeSink:
    """``foreachBatch`` writer of the notices and the state below ``path``."""
    path: str
    city_zone: str = history.CITY_ZONE

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = history.readings(batch.withColumnRenamed("timestamp", "published_at"), self.city_zone, keep=("published_at",))
        # Landed, so that composing names doesn't parse the messages again.
        # Copies go before they are judged: equal rows collapse in each task.
        read = land(read.where("reason is null").drop("value", "reason"), f"{self.path}/read").distinct()
        state = versioned.read_latest(spark, f"{self.path}/state", below=batch_id)
        found = land(counted(judged(history.with_composed_names(read)), state), f"{self.path}/counted")
        notices = found.where("change is not null").withColumn("published_at", F.col("published.published_at"))
        notices.select(*COLUMNS).write.mode("overwrite").parquet(f"{self.path}/notices/batch={batch_id}")
        # Counted readings of a place differ in time.
        last = found.groupBy(*PLACE).agg(F.max("observed_at").alias("observed_at"), F.max_by("harmful", "observed_at").alias("harmful"))
        versioned.replace(last, f"{self.path}/state", batch_id)


def start(records: DataFrame, path: str, checkpoint: str, trigger: dict, query_name: str = "hazard_notices") -> StreamingQuery:
    """Notices of a stream of topic records into the table below ``path``.

    Records must arrive in order of publication from one trigger to the next;
    within a trigger their order doesn't matter."""
    return (records.writeStream.foreachBatch(NoticeSink(path)).option("checkpointLocation", checkpoint)
            .trigger(**trigger).queryName(query_name).start())


def read(spark, path: str) -> DataFrame:
    """All notices so far; an empty table before the first trigger."""
    if versioned.latest_version(spark, f"{path}/state") is None:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{path}/notices").select(*COLUMNS)
