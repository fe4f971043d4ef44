"""Language identification that weighs a text with what surrounds it.

The posterior of each language combines the likelihood of the text's letter
triples, of the language that its markup declares, and a prior for its host.
Host priors are smoothed towards those of the address suffix, and these
towards the whole corpus, so hosts with few documents add little.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.work import frugal
from hazardcast.sources.scratch import Scratch

#: Documents of each declared language that the text model learns from, about; all of them if there are fewer.
SAMPLE = 5_000
#: A text with letters, as ``LETTERS`` has them.
LETTERED = r"[A-Za-z\x{80}-\x{10FFFF}]"
#: Hashed letter triples.
TRIPLES = 1 << 13
#: Documents that a parent's prior counts for.
WEIGHT = 20.0
#: Neighbouring triples overlap, so each adds less than its own evidence.
OVERLAP = 3.0
#: Bytes that are letters: A to Z become lower case, bytes beyond ASCII stay, the rest are spaces.
LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def primary_tag(declared: Column) -> Column:
    """``en`` for ``en``, ``EN`` and ``en-US``; empty for what is no language tag.
    There are fewer than 20,000 of these, whatever web pages declare."""
    return F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_][A-Za-z0-9_-]*)?\s*$", 1))


def triples(text: str | None) -> np.ndarray:
    """How often each hashed triple of bytes occurs; triples of spaces don't count."""
    padded = f" {text or ''} ".encode("utf-8", "surrogatepass").translate(LETTERS)
    b = np.frombuffer(padded + b" ", np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    code = code[code != 0x202020]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(19), minlength=TRIPLES)


def train(docs: DataFrame, scratch: Scratch) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each triple in each of them.

    Every language that some text with letters declares is learned, however
    rare: the document with its least draw is always in the sample."""
    drawn = (docs.where((F.col("declared") != "") & F.col("text").rlike(LETTERED))
             .select("declared", "text", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")))
    limits = scratch.land(drawn.groupBy("declared").agg(F.greatest(F.min("draw"), SAMPLE / F.count("*")).alias("upto")), "limits")
    sample = drawn.join(F.broadcast(limits), "declared").where("draw <= upto").select("declared", "text")

    @frugal
    def count(batches):
        found = {}
        for batch in batches:
            for language, text in zip(batch.column(0), batch.column(1), strict=True):
                key = language.as_py()
                found[key] = found.get(key, 0) + triples(text.as_py())
        for language, n in found.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"declared": [language] * len(used), "triple": used, "n": n[used]})

    counted = (sample.mapInArrow(count, "declared string, triple long, n long")
               .groupBy("declared", "triple").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["declared"].unique())
    table = np.full((len(languages), TRIPLES), 0.5)
    for i, language in enumerate(languages):
        mine = counted[counted["declared"] == language]
        table[i, mine["triple"]] += mine["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, accepted: list[str] | None = None, doc_id: str = "doc_id", text: str = "text",
                       declared: str | None = "lang", host: str | None = "source", suffix: str | None = None) -> DataFrame:
    """For every document: doc_id, language, probability and kept.

    ``declared``, ``host`` and ``suffix`` name the columns with the language
    that the markup declares, the host and its address suffix; a null or
    missing one adds no evidence.  The languages are all those that a
    document with letters declares, by their primary tags in lower case.  A text without letters, null or empty
    ones too, has no language.  A document is kept if its language is one of
    ``accepted`` (any, if None) with a probability above one half.  Ties go
    to the first language in order.  Repeated rows give repeated results.
    """
    def given(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    scratch = Scratch(docs.sparkSession, "languages")
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                        primary_tag(given(declared)).alias("declared"), given(host).alias("host"), given(suffix).alias("suffix"))
    languages, model = train(known, scratch)
    id_type = known.schema["doc_id"].dataType.simpleString()
    if not languages:
        return known.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                            F.lit(False).alias("kept"))

    def likelihoods(text: str | None) -> list[float] | None:
        counts = triples(text)
        return (model @ counts / OVERLAP).tolist() if counts.any() else None

    @frugal
    def read(batches):
        for batch in batches:
            # The counts of one text take 64 KB, so only its scores are kept.
            scores = pa.array([likelihoods(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 2, 3, 4)), scores],
                                             ["doc_id", "declared", "host", "suffix", "scores"])

    scored = scratch.land(known.mapInArrow(read, f"doc_id {id_type}, declared string, host string, suffix string, "
                                                 "scores array<double>"), "scored")
    guess = F.array_position("scores", F.array_max("scores")) - 1
    counts = F.array(*(F.count_if(guess == i).cast("double") for i in range(len(languages))))

    def smoothed(own: Column, parent: Column) -> Column:
        """Shares of the languages, as if ``WEIGHT`` more documents had the parent's shares."""
        total = F.aggregate(own, F.lit(0.0), lambda s, n: s + n)
        return F.zip_with(own, parent, lambda n, p: (n + WEIGHT * p) / (total + WEIGHT))

    everywhere = np.array(scored.agg(counts).first()[0])
    shares = F.lit(((everywhere + 1) / (everywhere + 1).sum()).tolist())
    by_suffix = scored.groupBy("suffix").agg(counts.alias("own")).select("suffix", smoothed(F.col("own"), shares).alias("parent"))
    by_host = (scored.groupBy("host", "suffix").agg(counts.alias("own")).join(by_suffix, "suffix")
               .select("host", "suffix", F.when(F.col("host") == "", F.col("parent"))
                       .otherwise(smoothed(F.col("own"), F.col("parent"))).alias("prior")))
    # How often documents of each language declare this one.
    totals = F.lit((everywhere + 1).tolist())
    by_declared = scored.groupBy("declared").agg(counts.alias("own")).select(
        "declared", F.when(F.col("declared") == "", F.transform(totals, lambda n: F.lit(1.0)))
        .otherwise(F.zip_with("own", totals, lambda n, t: (n + 0.01) / t)).alias("declares"))

    evidence = F.zip_with("scores", F.zip_with("prior", "declares", lambda p, d: F.log(p) + F.log(d)), lambda s, e: s + e)
    best = F.array_max("posterior")
    share = 1 / F.aggregate("posterior", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    language = F.get(F.lit(languages), (F.array_position("posterior", best) - 1).cast("int"))
    named = (scored.join(by_host, ["host", "suffix"]).join(by_declared, "declared").withColumn("posterior", evidence)
             .select("doc_id", language.alias("language"), F.coalesce(share, F.lit(0.0)).alias("probability")))
    wanted = F.col("language").isin(accepted) if accepted is not None else F.col("language").isNotNull()
    return named.withColumn("kept", F.coalesce(wanted & (F.col("probability") > 0.5), F.lit(False)))
