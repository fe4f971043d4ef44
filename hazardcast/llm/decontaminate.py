"""Finding passages of test sets in training documents.

A positional inverted index holds, for every block of documents and every
word in it, the places where the word stands.  A phrase is looked up from its
rarest word: the places of the others, shifted by their offsets in the phrase,
are intersected with those of the rarest, next rarest first.  The phrases of
the test set are a table, of which one bounded part after another is looked up.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.work import frugal
from hazardcast.sources.scratch import Scratch

#: Words of documents whose postings form one block of the index.
BLOCK = 2_000_000
#: Places looked up at once.
CHUNK = 4_000_000
#: Phrases that are looked up together, about: so many fit the driver and every task.
PART = 500_000
#: Bytes of words: letters a to z, digits and all beyond ASCII; A to Z become lower case, the rest a space.
WORDS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))

INDEX = "block long, doc_ids {id}, starts array<long>, counts array<long>, terms array<binary>, sizes array<int>, places binary"
FOUND = ("block long, at int, doc_id {id}, n_words long, n_hit long, items array<string>, "
         "spans array<struct<first: long, words: long>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()


def build_index(docs: DataFrame, gap: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each block of documents: its number, the ids of the
    documents, where each starts and its number of words, and the postings.

    Documents of a block stand one after another, ``gap`` places apart, so
    that no phrase reaches from one into the next.  ``places`` are int32
    numbers, ordered by word and place.  Only as many postings are kept in
    memory as one block and one document hold.
    """
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = INDEX.format(id=f"array<{kept.schema['doc_id'].dataType.simpleString()}>")

    @frugal
    def blocks(batches):
        ids, starts, counts, found, end = [], [], [], [], 0
        vocabulary: dict[bytes, int] = {}
        number = TaskContext.get().partitionId() << 32

        def block():
            terms = np.concatenate(found)
            places = np.flatnonzero(terms >= 0).astype(np.int32)
            terms = terms[places]
            order = np.argsort(terms, kind="stable")
            return pa.RecordBatch.from_pydict({
                "block": [number], "doc_ids": [ids], "starts": [starts], "counts": [counts], "terms": [list(vocabulary)],
                "sizes": [np.bincount(terms, minlength=len(vocabulary)).astype(np.int32)], "places": [places[order].tobytes()]}, layout)

        layout = None
        for batch in batches:
            layout = layout or pa.schema([
                ("block", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)), ("starts", pa.list_(pa.int64())),
                ("counts", pa.list_(pa.int64())), ("terms", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32())),
                ("places", pa.binary())])
            for i, t in zip(batch.column(0), batch.column(1), strict=True):
                words = words_of(t.as_py())
                known = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int32, len(words))
                ids.append(i.as_py())
                starts.append(end)
                counts.append(len(words))
                found += [known, np.full(gap, -1, np.int32)]
                end += len(words) + gap
                if end >= BLOCK:
                    yield block()
                    ids, starts, counts, found, end = [], [], [], [], 0
                    vocabulary, number = {}, number + 1
        if ids:
            yield block()

    return kept.mapInArrow(blocks, schema)


def phrases_of(tests: DataFrame, length: int) -> DataFrame:
    """(item, phrase) for the phrases of (item, text), each one once: its words with spaces between them."""
    @frugal
    def phrases(batches):
        def each() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for item, text in zip(batch.column(0), batch.column(1), strict=True):
                    item, words = item.as_py(), words_of(text.as_py())
                    for at in range(max(1, len(words) - length + 1) if words else 0):
                        yield item, b" ".join(words[at:at + length])

        for some in batched(each(), 10_000):
            items, found = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.binary())], ["item", "phrase"])

    return tests.mapInArrow(phrases, "item string, phrase binary").distinct()


class Phrases:
    """Phrases of test items as rows of word numbers, -1 after the last word."""

    def __init__(self, rows: list[tuple[str, bytes]], length: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in rows})
        number = {item: n for n, item in enumerate(self.items)}
        self.item = np.array([number[item] for item, _ in rows], np.int64)
        self.words = np.full((len(rows), length), -1, np.int64)
        for row, (_, phrase) in zip(self.words, rows, strict=True):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in phrase.split()]
            row[:len(words)] = words


def search_block(row: dict, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, first place and length of every match in a block."""
    known = np.fromiter((phrases.vocabulary.get(w, -1) for w in row["terms"]), np.int64, len(row["terms"]))
    words = np.repeat(known, row["sizes"])
    places = np.frombuffer(row["places"], np.int32)[words >= 0].astype(np.int64)
    places = places[np.argsort(words[words >= 0], kind="stable")]
    sizes = np.zeros(len(phrases.vocabulary) + 1, np.int64)
    sizes[known[known >= 0]] = np.array(row["sizes"], np.int64)[known >= 0]
    first = np.concatenate([[0], np.cumsum(sizes)])
    # The postings of all words as one ordered list: word number, then place.
    base = row["starts"][-1] + row["counts"][-1] + 2 * slop + 2
    postings = np.repeat(np.arange(len(sizes)), sizes) * base + places + slop

    used = phrases.words >= 0
    frequency = np.where(used, sizes[phrases.words], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    candidates = np.where(np.where(used, frequency, 1).min(axis=1) > 0, np.take_along_axis(frequency, order[:, :1], 1)[:, 0], 0)
    hits = []
    live = np.flatnonzero(candidates)
    upto = np.cumsum(candidates[live])
    cuts = np.searchsorted(upto, np.arange(CHUNK, int(upto[-1]) if len(upto) else 0, CHUNK), side="right")
    for some in np.split(live, np.unique(cuts)):
        n = candidates[some]
        phrase = np.repeat(some, n)
        rarest = order[phrase, 0]
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        start = places[first[phrases.words[phrase, rarest]] + nth] - rarest
        for k in range(1, phrases.words.shape[1]):
            offset = order[phrase, k]
            word = phrases.words[phrase, offset]
            wanted = word * base + start + offset
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            near = (postings[at] >= wanted) & (postings[at] <= wanted + 2 * slop)
            keep = (word < 0) | (near & (start + offset >= -slop))
            phrase, start = phrase[keep], start[keep]
        hits.append((phrase, start))
    if not hits:
        return (np.empty(0, np.int64),) * 3
    phrase, start = (np.concatenate(x) for x in zip(*hits, strict=True))
    return phrase, start, used.sum(axis=1)[phrase]


def find_passages(docs: DataFrame, tests: DataFrame, length: int = 10, slop: int = 0,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """For every document: doc_id, n_words, n_hit, items and spans.

    A passage is ``length`` consecutive words of a test item, or the whole
    item if it has fewer.  With ``slop`` 0 its words must follow one another
    in the document; otherwise each may stand up to ``slop`` places from
    where the phrase has it.  ``items`` are the ids of the items with
    passages in the document, as ordered text (null ids as ``null``);
    ``spans`` are the runs of words hit, as first word and number of words,
    and ``n_hit`` counts their words.

    A null or empty text has no words and no hits, a test item without words
    has no passages, and repeated rows give repeated results.  A test set of
    any size is searched, about ``PART`` phrases at a time.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    asked = tests.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), F.col(item_text).cast("string"))
    phrases = scratch.land(phrases_of(asked, length), "phrases")
    parts = -(-phrases.count() // PART) or 1
    index = scratch.land(build_index(docs, length + 2 * slop + 1, doc_id, text), "index")
    results = ["doc_id", "n_words", "n_hit", "items", "spans"]
    if parts == 1:
        return search(index, phrases, length, slop)[0].select(results)

    found = []
    for k in range(parts):
        part = phrases.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(parts)) == k)
        hits, shared = search(index, part, length, slop)
        # The first part also brings the documents without hits.
        found.append(scratch.land(hits.where("n_hit > 0") if k else hits, f"part_{k}"))
        shared.destroy()
    return unite(found).select(results)


def search(index: DataFrame, part: DataFrame, length: int, slop: int) -> tuple[DataFrame, Broadcast]:
    """What each document of the index has of some phrases, and what the tasks share for it."""
    rows = list(zip(*(column.to_pylist() for column in part.toArrow().columns), strict=True))
    shared = index.sparkSession.sparkContext.broadcast(Phrases(rows, length))

    @frugal
    def look_up(batches):
        known = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                phrase, start, n = search_block(row, known, slop)
                starts, counts = np.array(row["starts"]), np.array(row["counts"])
                doc = np.searchsorted(starts, np.maximum(start, 0), side="right") - 1
                low = np.maximum(start, starts[doc])
                high = np.minimum(start + n, starts[doc] + counts[doc])
                edges = np.zeros(int(starts[-1] + counts[-1]) + 2, np.int32)
                np.add.at(edges, low, 1)
                np.add.at(edges, high, -1)
                hit = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
                run_from, run_to = turns[::2], turns[1::2]
                run_doc = np.searchsorted(starts, run_from, side="right") - 1
                spans, items = [[] for _ in starts], [[] for _ in starts]
                for d, a, b in zip(run_doc.tolist(), run_from.tolist(), run_to.tolist(), strict=True):
                    spans[d].append({"first": a - int(starts[d]), "words": b - a})
                for d, i in np.unique(np.stack([doc, known.item[phrase]], 1), axis=0).tolist():
                    items[d].append(known.items[i])
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(starts), pa.int64()),
                    "at": pa.array(range(len(starts)), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    "n_words": pa.array(row["counts"], pa.int64()),
                    "n_hit": pa.array([sum(s["words"] for s in x) for x in spans], pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())])))})

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(look_up, FOUND.format(id=id_type)), shared


def unite(parts: list[DataFrame]) -> DataFrame:
    """One row for each document from what several searches found in it."""
    found = reduce(DataFrame.union, parts)
    runs = found.groupBy("block", "at").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.sum("n_hit").alias("n_hit"),
        F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("spans")).alias("spans"))

    @frugal
    def merge(batches):
        for batch in batches:
            items, spans = [], []
            for i, s in zip(batch.column("items"), batch.column("spans"), strict=True):
                items.append(sorted(set(i.as_py())))
                joined = []
                for first, words in sorted((x["first"], x["words"]) for x in s.as_py()):
                    if joined and first <= joined[-1]["first"] + joined[-1]["words"]:
                        joined[-1]["words"] = max(joined[-1]["words"], first + words - joined[-1]["first"])
                    else:
                        joined.append({"first": first, "words": words})
                spans.append(joined)
            n_hit = pa.array([sum(x["words"] for x in s) for s in spans], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("block", "at", "doc_id", "n_words")), n_hit,
                 pa.array(items, batch.schema.field("items").type), pa.array(spans, batch.schema.field("spans").type)],
                batch.schema.names)

    return runs.mapInArrow(merge, found.schema)
