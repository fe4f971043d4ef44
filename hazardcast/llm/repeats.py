"""Removing long byte strings that occur more than once.

A string repeats when another place, in the same or another document, starts
the same ``length`` bytes.  Places are ranked by prefix doubling: equal ranks
at one length, paired with equal bytes further on, give equal ranks at a
greater length, until a rank is unique or the length is reached.

To rank every byte of a corpus would multiply it.  Neighbouring places
therefore travel together.  Every window of ``length`` bytes picks as its
anchor the place in it whose next ``CONTEXT`` bytes have the least hash, and
windows with the same anchor form a run: one row instead of a hundred or
more.  Equal windows pick the same anchor, so a run whose anchor is unique
has no repeats, and equal runs repeat as a whole.  Only the runs left, which
are those at the edges of repeated passages, are ranked at growing lengths
in ever smaller pieces, down to single places.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hazardcast.llm.work import frugal, row_key
from hazardcast.sources.scratch import Scratch

#: Bytes hashed to choose anchors.  Must be less than the length looked for.
CONTEXT = 128
#: Places of a piece of a run in each further round; the last is a single one.
PIECES = (32, 4, 1)
#: Windows of one document handled at once; must be below 2^24.
CHUNK = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, by doubling."""
    found, known = (text.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while known < length:
        step = min(known, length - known)
        left = found[:len(found) - step]
        found = (left ^ (left >> np.uint64(31))) * MIX + found[step:]
        known += step
    return found


def runs(text: bytes, length: int, context: int):
    """First window, number of windows, anchor's place and hash for each run."""
    place = np.uint64((1 << 24) - 1)
    for at in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - at), at)
        hashes = prefix_hashes(part, context)
        least, seen = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        while seen < length - context + 1:
            step = min(seen, length - context + 1 - seen)
            least, seen = np.minimum(least[:len(least) - step], least[step:]), seen + step
        anchors = (least & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        n = np.diff(np.append(first, len(anchors)))
        yield first + at, n, anchors[first] + at, hashes[anchors[first]].view(np.int64)


def find_runs(texts: DataFrame, length: int, context: int) -> DataFrame:
    """Runs of all texts: row, first, n, before, anchor and whole.

    ``before`` is the distance from the first window to the anchor,
    ``anchor`` the hash of its context and ``whole`` that of all bytes from
    the first window's start to the last one's end."""

    @frugal
    def find(batches):
        import xxhash

        for batch in batches:
            found = []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                for first, n, anchor, hashed in runs(text, length, context):
                    ends = zip(first.tolist(), (first + n + length - 1).tolist(), strict=True)
                    whole = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in ends], np.uint64)
                    found.append((np.full(len(n), i), first, n, anchor - first, hashed, whole.view(np.int64)))
            if found:
                i, first, n, before, hashed, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0).take(pa.array(i)), "first": first, "n": n.astype(np.int32),
                    "before": before.astype(np.int32), "anchor": hashed, "whole": whole})

    return texts.select("row", "bytes").mapInArrow(
        find, "row binary, first long, n int, before int, anchor long, whole long")


RUN = ["anchor", "before", "n", "whole"]


def repeated_windows(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Row, start and number of the windows that occur elsewhere too."""
    found = scratch.land(find_runs(texts, length, min(CONTEXT, length)), "runs")
    kinds = found.groupBy(RUN).agg(F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("one"))
    alike = (found.groupBy("anchor").agg(F.count("*").alias("runs"), F.min(F.struct(*RUN)).alias("low"),
                                         F.max(F.struct(*RUN)).alias("high")).where("runs > 1")
             .select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    kinds = scratch.land(kinds.join(alike, "anchor").withColumn("kind", F.monotonically_increasing_id()), "kinds")
    repeated = kinds.where("copies > 1").select(*RUN, F.lit(0).alias("at"), F.col("n").alias("span"))

    # Runs that share their anchor with runs of another kind, with the bytes of one of each kind.
    opened = scratch.land(
        kinds.where("mixed").select(*RUN, "kind", "copies", "one.row", (F.col("one.first") + 1).cast("int").alias("from"))
        .join(texts.select("row", "bytes"), "row").dropDuplicates(["row", "kind"])
        .select(*RUN, "kind", "copies", F.expr(f"substring(bytes, `from`, n + {length - 1})").alias("bytes")), "opened")
    parts = opened.withColumn("part", F.struct(F.lit(0).alias("at"), F.col("n").alias("span")))
    for width in PIECES:
        # Cells have the same distances from the anchor in all runs, so equal windows lie in cells with one number.
        cells = (parts.withColumn("cell", F.explode(F.expr(
            f"sequence(int(floor((part.at - before) / {width})), int(floor((part.at + part.span - 1 - before) / {width})))")))
            .withColumn("at", F.expr(f"greatest(part.at, cell * {width} + before)"))
            .withColumn("end", F.expr(f"least(part.at + part.span, (cell + 1) * {width} + before)"))
            # The rank names the bytes that all windows of a cell share; it grows to the full length.
            .withColumn("rank", F.expr(
                f"xxhash64(substring(bytes, (cell + 1) * {width} + before, {length - width + 1}))"))
            .withColumn("all_bytes", F.expr(
                f"xxhash64(at - before, end - before, substring(bytes, at + 1, end - at + {length - 1}))"))
            .select("kind", "copies", "anchor", "cell", "rank", "all_bytes", "at", (F.col("end") - F.col("at")).alias("span")))
        same_rank = Window.partitionBy("anchor", "cell", "rank")
        same_bytes = Window.partitionBy("anchor", "cell", "rank", "all_bytes")
        ranked = scratch.land(
            cells.withColumn("twins", F.count("*").over(same_bytes))
            .withColumn("nth", F.row_number().over(same_bytes.orderBy("kind")))
            .withColumn("peers", F.count("*").over(same_rank)).where("peers > 1"), f"ranked_{width}")
        repeated = repeated.unionByName(
            ranked.where("twins > 1 and copies = 1").join(opened.select("kind", *RUN[1:]), "kind")
            .select(*RUN, "at", "span"))
        # What is unique is settled, and so is what equals all its peers; one of each kind goes on.
        rest = ranked.where("peers > twins and nth = 1").select("kind", F.struct("at", "span").alias("part"))
        parts = opened.join(rest, "kind")
    return found.join(repeated, RUN).select("row", (F.col("first") + F.col("at")).alias("start"), "span")


def cut_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id, n_bytes, kept and spans.

    ``kept`` is the UTF-8 text without every byte that lies in a string of
    ``length`` bytes which also starts elsewhere, overlaps included;
    ``spans`` are the runs removed, as start and number of bytes.  All
    occurrences go, the first one too, and strings are judged on the texts as
    given.  A null text counts as empty, and texts shorter than ``length``
    stay whole.  Rows that repeat one another are copies like any others.
    Strings are compared by two 64-bit hashes together.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("bytes"))
    windows = (repeated_windows(texts, length, scratch).groupBy("row")
               .agg(F.collect_set(F.struct("start", "span")).alias("windows")))
    joined = texts.join(windows, "row", "left").select("doc_id", "bytes", "windows")
    spans = ArrayType(StructType().add("start", "long").add("bytes", "long"))
    layout = (StructType().add("doc_id", texts.schema["doc_id"].dataType).add("n_bytes", "long").add("kept", "binary")
              .add("spans", spans))

    @frugal
    def cut(batches):
        for batch in batches:
            kept, spans = [], []
            for text, marked in zip(batch.column(1), batch.column(2), strict=True):
                text, gone = text.as_py(), []
                for start, end in sorted((w["start"], w["start"] + w["span"] + length - 1) for w in marked.as_py() or ()):
                    if gone and start <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], end)
                    else:
                        gone.append([start, end])
                edges = [0, *(x for g in gone for x in g), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "bytes": b - a} for a, b in gone])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_bytes": pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()),
                "kept": pa.array(kept, pa.binary()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("bytes", pa.int64())])))})

    return joined.mapInArrow(cut, layout)
