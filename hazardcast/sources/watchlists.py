"""Watch lists: the cities to poll and the station list file."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window, functions as F

from hazardcast.functions.text import form_encode

STATION_PREFIX = "stations[]="
UNITS = "metric"


def parse_station_list(lines: DataFrame, column: str = "value") -> DataFrame:
    """Distinct station ids from ``stations[]=<id>&`` lines.

    Trailing carriage returns, spaces and tabs are stripped first; the id is
    the text after the prefix up to the first '&'.  Other and blank lines
    give nothing.  Ids stay text, leading zeros and case kept.
    """
    line = F.regexp_replace(F.col(column), r"[\r \t]+$", "")
    sid = F.when(line.startswith(STATION_PREFIX), F.regexp_extract(line, r"^stations\[\]=([^&]*)", 1))
    return (lines.select(sid.alias("station_id"))
            .where(F.col("station_id").isNotNull() & (F.length("station_id") > 0))
            .distinct())


def city_requests(watch: DataFrame, column: str = "city") -> DataFrame:
    """One request per distinct city text (exact: spaces, case and Unicode
    form kept).  The query string carries no secret; the transport adds the
    API key."""
    return (watch.select(F.col(column).alias("city")).where(F.col("city").isNotNull()).distinct()
            .withColumn("query", F.concat(F.lit("q="), form_encode("city"), F.lit(f"&units={UNITS}"))))


def dense_index(df: DataFrame, order_col: str) -> DataFrame:
    """0-based dense index in ``order_col`` order without moving all rows to
    one task: range-sort, number rows inside each partition, and offset each
    partition by the row counts of the partitions before it (a table with
    one row per partition)."""
    ordered = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_row", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"))
    starts = starts.select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    return (ordered.join(F.broadcast(starts), "_part")
            .select(*[c for c in df.columns], (F.col("_start") + F.col("_row")).alias("_index")))


def station_requests(station_ids: DataFrame, as_of: datetime | None = None, batch_size: int = 10) -> DataFrame:
    """Group station ids into history requests for the two hours before
    ``as_of`` (UTC; now by default).

    Ids are numbered in binary text order and cut into runs of
    ``batch_size``, so there are ceil(ids / batch_size) requests, each with
    1 to batch_size ids in ascending order.
    """
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of = as_of.astimezone(timezone.utc)
    start = (as_of - timedelta(hours=2)).strftime("%Y-%m-%d-%H")
    end = as_of.strftime("%Y-%m-%d")
    indexed = dense_index(station_ids.select("station_id"), "station_id")
    grouped = (indexed.withColumn("request_no", (F.col("_index") / batch_size).cast("int"))
               .groupBy("request_no")
               .agg(F.array_sort(F.collect_list("station_id")).alias("ids")))
    return grouped.select(
        "request_no",
        F.array_join(F.transform("ids", lambda i: F.concat(F.lit(STATION_PREFIX), i)), "&").alias("stations"),
        F.lit(start).alias("start_param"),
        F.lit(end).alias("end_param"),
    )
