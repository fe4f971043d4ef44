"""Quality rules and a likelihood-ratio filter, in Spark's own functions.

The filter compares two multinomial models of hashed words and word pairs:
one of trusted documents, one of the whole corpus.  A document's score is
the mean log-likelihood ratio of its features, so long and short texts
compare alike, and one threshold decides for all documents.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.sources.scratch import Scratch

#: Number of hashed features.
FEATURES = 1 << 16
#: Decimal places of the scores that set the threshold; bounds how many different ones there are.
PLACES = 4
#: The threshold lies so many times as far below the trusted documents' median
#: score as their 1 % quantile does.
REACH = 3
#: Words of a window that may repeat; a power of two.
WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(grams: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more in ``grams``,
    the hashes of all windows of ``WINDOW`` words in order."""
    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda g, i: (F.get(ordered, i - 1)["gram"] == g["gram"])
                         | (F.get(ordered, i + 1)["gram"] == g["gram"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(again, lambda g: g["at"])), start,
                           lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at + WINDOW - s["end"])).alias("n"),
                                                  (at + WINDOW).alias("end")), lambda s: s["n"])

    ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(ordered, covered))


def joined_hashes(span: int) -> Callable[[Column], Column]:
    """Hashes of windows twice as long, from those of two windows ``span`` words
    apart.  The last ones reach past the end and mean nothing."""
    return lambda grams: F.transform(grams, lambda gram, i: F.xxhash64(gram, F.get(grams, i + span)))


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of their text and the hashes of these."""
    return (docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
            .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))


def rule_features(worded: DataFrame) -> DataFrame:
    """``worded`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    grams = F.col("hashes")
    for span in (2 ** i for i in range(int(math.log2(WINDOW)))):
        grams = let(grams, joined_hashes(span))
    grams = F.slice(grams, 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    return (worded.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", let(grams, repeated_words).cast("long")))


def hashed_features() -> Column:
    """Feature numbers of all words and pairs of neighbouring words."""
    def features(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.when(i > 0, F.xxhash64(F.get(hashes, i - 1), h)).otherwise(h))
        return F.transform(F.concat(hashes, pairs), lambda f: F.pmod(f, F.lit(FEATURES)).cast("int"))

    return let(F.col("hashes"), features)


def score(ratios: Column) -> Column:
    """Mean log-likelihood ratio of a document's features; null without words."""
    total = F.aggregate(hashed_features(), F.lit(0.0), lambda s, f: s + F.get(ratios, f))
    return F.when(F.size("hashes") > 0, total / (2 * F.size("hashes")))


def marked(texts: DataFrame, good: DataFrame) -> DataFrame:
    """``texts`` with ``trusted``: 1 if their doc_id is in ``good``, else null.

    Ids grow with the corpus, so they are never sent whole to every task; each
    task looks its texts up in its own share of them, without sorting the texts."""
    return texts.join(good.withColumn("trusted", F.lit(1)).hint("shuffle_hash"), "doc_id", "left")


def judge_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id, the rule features, base_failed, score and kept.

    Documents with fewer than 20 words, or with more than 30 in 100 words in
    repeated 8-word windows, fail the rules.  The others are kept if their
    score reaches a threshold set by the scores of the trusted documents that
    pass the rules (see ``REACH``).  ``trusted`` holds the ids of
    documents known to be good: the target model learns from all of them, the
    corpus model from all documents.  Without trusted documents only the rules
    decide.  A null text counts as empty; repeated rows give repeated results.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    good = scratch.land(trusted.select(F.col(trusted.columns[0]).alias("doc_id")).where("doc_id is not null").distinct(), "trusted")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Joined before the texts are split, so that a shuffle carries nothing else.
    counts = (with_words(marked(texts, good)).select(F.explode(hashed_features()).alias("feature"), "trusted").groupBy("feature")
              .agg(F.count("*").alias("corpus"), F.count("trusted").alias("target")))
    counts = scratch.land(counts, "counts")
    sums = counts.agg(F.sum("corpus"), F.sum("target")).first()
    corpus, target = (s or 0 for s in sums)
    ratio = (F.log((F.col("target") + 1) / F.lit(float(target + FEATURES)))
             - F.log((F.col("corpus") + 1) / F.lit(float(corpus + FEATURES))))
    # FEATURES numbers, whatever the size of the corpus: they become one constant of the plan.
    known = dict(counts.select("feature", F.round(ratio, 6)).collect())
    unseen = round(math.log(corpus + FEATURES) - math.log(target + FEATURES), 6)
    ratios = F.split(F.lit(",".join(str(known.get(f, unseen)) for f in range(FEATURES))), ",").cast("array<double>")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = rule_features(with_words(texts)).withColumn("base_failed", failed).withColumn("score", score(ratios))
    judged = scratch.land(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score"),
                          "judged")
    # Counted first, so that no task holds the scores of all trusted documents.
    scores = (judged.where("not base_failed").join(good, "doc_id", "left_semi")
              .groupBy(F.round("score", PLACES).alias("score")).agg(F.count("*").alias("n")))
    low, middle = scores.agg(F.percentile("score", F.array(F.lit(0.01), F.lit(0.5)), F.col("n"))).first()[0] or (None, None)
    threshold = None if middle is None else middle - REACH * (middle - low)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(threshold).cast("double"), F.lit(True)))
