"""From documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one gets;
all but the last keep the columns of the documents.  ``run`` writes every
stage's result as a table before the next one reads it.  Rows are told apart
by their id and text together, so null and repeated ids do no harm.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.llm import decontaminate, jobs, languages, near_copies, packing, repeats
from hazardcast.llm.work import row_key
from hazardcast.sources.scratch import Scratch

ROW = "_pipeline_row"


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs``, which have a row key, without the given keys."""
    return docs.join(rows, ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    keyed = docs.withColumn(ROW, row_key("doc_id", "text"))
    found = languages.identify_languages(keyed, doc_id=ROW)
    rejected = Scratch(spark, "pipeline").land(found.where("not kept").select(F.col("doc_id").alias(ROW)), "rejected")
    return without(keyed, rejected)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    scratch = Scratch(spark, "pipeline")
    keyed = docs.withColumn(ROW, row_key("doc_id", "text"))
    groups = near_copies.near_copies(keyed, doc_id=ROW)
    copies = scratch.land(groups.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)).distinct(), "copies")
    repeated = scratch.land(keyed.groupBy(ROW).count().where("count > 1").select(ROW), "repeated")
    again = keyed.join(repeated.join(copies, ROW, "left_anti"), ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)
    return without(keyed, copies.union(repeated)).unionByName(again)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 400 bytes that occur more than once.  Characters cut in half become U+FFFD."""
    others = [c for c in docs.columns if c != "text"]
    cut = repeats.cut_repeats(docs.select(F.struct(*others).alias(ROW), "text"), doc_id=ROW)
    text = F.when(F.size("spans") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("kept").cast("string"))
    return (cut.select("doc_id.*", text.alias("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of the benchmark."""
    keyed = docs.withColumn(ROW, row_key("doc_id", "text"))
    found = decontaminate.find_passages(keyed, jobs.table(spark, folder, "benchmark"), doc_id=ROW)
    leaks = Scratch(spark, "pipeline").land(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), "leaks")
    return without(keyed, leaks)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 4096 tokens."""
    return packing.pack(packing.tokenize(docs, jobs.tokenizer_path()))


STAGES = [
    ("language ID", known_language),
    ("near copies", one_of_near_copies),
    ("repeated strings", without_repeats),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of the documents that pass every stage."""
    scratch = Scratch(spark, "pipeline")
    docs = jobs.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.land(stage(spark, docs, folder), f"stage_{i}")
    return docs
