"""The text operators applied to a folder of tables: documents, benchmark, labels."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.llm import (decontaminate, languages, licenses, near_copies, packing, quality, repeats, scoring, sharding,
                            urls, whitening)

TOKENIZER = "word_bpe_49k.json"
#: Sites that are blocked or allowed, with their subdomains, and from which path on.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in 10-word passages of the
    benchmark, and which items those come from (as a digest of their ids)."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    pieces = packing.tokenize(table(spark, folder, "documents"), tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule features and verdict for each document; documents labelled good
    and harmless are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return quality.judge_quality(table(spark, folder, "documents"), trusted)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    more than once (as a digest)."""
    cut = repeats.cut_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document in a uniform shuffle over 16
    shards with equal numbers of rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used.  Aliases are the addresses that pages name themselves and those that differ only in form."""
    pages = table(spark, folder, "pages")
    return urls.judge_urls(pages, urls.page_links(pages), URL_RULES)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return near_copies.near_copies(table(spark, folder, "documents"), size=4, percent=85)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and where."""
    return licenses.find_licenses(table(spark, folder, "documents")).withColumn("n_licenses", F.size("licenses"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under word counts and under a hidden Markov model."""
    return scoring.score_texts(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document from its text, its declared language and its source."""
    return languages.identify_languages(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each embedding along the eight greatest principal components, one row for each."""
    found = whitening.whiten(table(spark, folder, "embeddings"), 8, scale=1024, offset=100_000)
    return (found.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                    F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error"))
