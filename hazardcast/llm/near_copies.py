"""Groups of documents whose word n-grams are nearly the same.

An exact similarity join by the pigeonhole principle.  Two sets whose Jaccard
similarity reaches the threshold differ in at most H items, where H depends on
their sizes.  For each band of sizes the universe of items is divided into
more than H segments by a hash, so that two such sets have the same items in
at least one segment: its content is indexed.

Sets are alike in an empty segment too, which says nothing, and a common
phrase alone may fill a segment.  A band therefore has some segments to spare.
Each set leaves out that many: its empty ones, then those whose content is
most frequent in the corpus.  As similar sets agree in one segment more than
they leave out, they still meet.  A set with more empty segments than spare
ones is indexed by half as many, larger segments too, where the pair differs
by at most one item in some segment: there each content is indexed with all
ways to delete one item.  Both sets of a pair that only agrees in empty
segments are of that kind.  Candidates are verified with their whole sets.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardcast.llm.work import frugal
from hazardcast.operators.components import connected_components
from hazardcast.sources.scratch import Scratch

#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Documents whose sets a task holds at once.
TOGETHER = 500
#: Orders in which neighbours are compared first.
ORDERS = 8


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles.  Words are
    separated by ASCII white space and have A to Z in lower case; a text with
    fewer words is one shingle, and one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(size, len(words))
    found = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        found = mixed(found + hashes[i:len(hashes) - n + i + 1])
    return np.unique(found)


@functools.cache
def bands(percent: int) -> list[int]:
    """Least sizes of the bands.  Similar sets are in the same or the next one."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-100 * edges[-1] // percent)))
    return edges


@functools.cache
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """Differences, spare segments and larger segments for a band of sizes."""
    low, high = bands(percent)[band], bands(percent)[band + 1] - 1
    differ = (100 - percent) * 2 * high // (100 + percent)

    def cost(spare: int) -> float:
        # Expected index entries: one for each segment, and one for each item if too many segments are empty.
        segments = differ + 1 + spare
        empty = segments * math.exp(-low / segments)
        few = sum(math.exp(i * math.log(empty) - empty - math.lgamma(i + 1)) for i in range(spare + 1))
        return segments + (1 - few) * (low + segments)

    spare = min(range(differ // 2 + 2), key=cost) + 2 + differ // 16 if differ else 0
    return differ, spare, differ // 2 + 1


def signatures(items: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Index entries of a set for its own band and for the next one, where larger
    partners are, and how many it may leave out of those.  Entries of bands with
    even numbers are even, and so come first in the second list."""
    own = int(np.searchsorted(bands(percent), len(items), side="right")) - 1
    out, leave = [], [0, 0]
    for band in (own, own + 1):
        lowest = np.uint64(band % 2)
        differ, spare, larger = allocation(band, percent)

        def contents(segments: int, level: int, band: int = band):
            seed = np.uint64((2 * band + level + 1) * int(MIX) & (1 << 64) - 1)
            place = ((mixed(items ^ seed) >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            order = np.argsort(place, kind="stable")
            place, value = place[order], mixed(items[order] + seed)
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            return seed, place, value, first, np.add.reduceat(value, first)

        seed, place, value, first, content = contents(differ + 1 + spare, 0)
        entries = [mixed(content + mixed(place[first] + seed))]
        leave[band % 2] = max(0, len(first) - differ - 1)
        if len(first) < differ + 1:
            seed, place, value, first, content = contents(larger, 1)
            every = np.zeros(larger, np.uint64)
            every[place[first].astype(np.int64)] = content
            names = mixed(np.arange(larger, dtype=np.uint64) + seed)
            entries += [mixed(every + names), mixed(every[place.astype(np.int64)] - value + names[place.astype(np.int64)])]
        out += [(e & ~np.uint64(1)) | lowest for e in entries]
    return np.unique(np.concatenate(out)), leave


def parities(items: np.ndarray) -> np.ndarray:
    """Whether the number of items in each of 512 cells is odd, as 8 numbers of 64 bits.
    Two sets have at least as many differences as their parities."""
    odd = np.bincount((mixed(items) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def minima(items: np.ndarray) -> np.ndarray:
    """The least hash of the items for each order.  Two sets have one in common
    as often as their similarity says."""
    seeds = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64))
    return np.array([mixed(items ^ seed).min() for seed in seeds]).view(np.int64)


def find_sets(docs: DataFrame, size: int, percent: int | None) -> DataFrame:
    """doc_id, items (number), name (hash of the set), entries and marks: the
    index entries for ``percent`` and how many may be left out, or without it
    the shingles themselves, then their parities and minima."""
    @frugal
    def find(batches):
        import xxhash

        known = WordHashes()
        for batch in (whole[at:at + TOGETHER] for whole in batches for at in range(0, len(whole), TOGETHER)):
            sets = [shingles(t.as_py(), size, known) for t in batch.column(1)]
            entries, marks = zip(*((x, ()) if not len(x) else (x, np.concatenate([parities(x), minima(x)])) if percent is None
                                   else signatures(x, percent) for x in sets), strict=True)
            ends = np.cumsum([0, *map(len, entries)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "items": pa.array([len(x) for x in sets], pa.int64()),
                "name": pa.array([xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) if len(x) else None for x in sets], pa.int64()),
                "entries": pa.LargeListArray.from_arrays(ends, np.concatenate([*entries, np.empty(0, np.uint64)]).view(np.int64))
                .cast(pa.list_(pa.int64())), "marks": pa.array(marks, pa.list_(pa.int64()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {id_type}, items long, name long, entries array<long>, marks array<long>")


def shared_entries(entries: DataFrame) -> DataFrame:
    """The distinct rows of ``entries`` (entry, name) whose entry has several names.

    Rows are put in order across all tasks, so that an entry of very many
    documents is spread over several; each task then looks at neighbours.
    """
    @frugal
    def several(batches):
        held, before = np.empty((2, 0), np.int64), True
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.concatenate([[before], same]) | np.concatenate([same, [False]])
            held, before = rows[:, -1:], bool(keep[-1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:, :-1][:, keep[:-1]]], ["entry", "name"])
        # The next task may have more of the last entry, as the one before of the first.
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["entry", "name"])

    return (entries.repartitionByRange("entry", "name").sortWithinPartitions("entry", "name")
            .mapInArrow(several, "entry long, name long").distinct())


def neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that stand side by side in one of the orders, if
    their parities allow them to be similar.  Sets are ordered by one minimum,
    then by the next ones, so similar sets mostly stand together."""
    @frugal
    def side_by_side(batches):
        last = None
        for batch in batches:
            names, items = (batch.column(i).to_numpy() for i in (0, 1))
            marks = batch.column(2).flatten().to_numpy().reshape(len(names), -1)[:, :8]
            if last:
                names, items, marks = (np.concatenate(x) for x in zip(last, (names, items, marks), strict=True))
            last = names[-1:], items[-1:], marks[-1:]
            differ = np.bitwise_count(marks[1:] ^ marks[:-1]).sum(axis=1, dtype=np.int64)
            alike = (100 + percent) * differ <= (100 - percent) * (items[1:] + items[:-1])
            a, b = names[:-1][alike], names[1:][alike]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    turns = sets.select("name", "items", "marks", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"))
    order = ["turn", *(F.get("marks", 8 + (F.col("turn") + i) % ORDERS) for i in range(3)), "name"]
    return (turns.repartitionByRange(*order).sortWithinPartitions(*order).select("name", "items", "marks")
            .mapInArrow(side_by_side, "a long, b long").where("a != b").distinct())


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    both = (pairs.join(sets.select(F.col("name").alias("a"), F.col("entries").alias("x")), "a")
            .join(sets.select(F.col("name").alias("b"), F.col("entries").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id, n_shingles and component_id.

    Documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` in 100; ``component_id`` is
    the least id that links lead to, or the document's own.  Documents with a
    null id are linked like others, but null is never the least id.  Documents
    without words are linked with nothing.  Documents with the same set are
    one node of the graph, and among the documents of one index entry only
    those are compared that no links connect yet.  Repeated rows give
    repeated results.
    """
    scratch = Scratch(docs.sparkSession, "near_copies")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))  # never null, as ids can be
    found = scratch.land(find_sets(texts.select(F.struct("doc_id", "row").alias("doc_id"), "text"), size, percent), "found")
    shared = scratch.land(shared_entries(
        found.where("name is not null").select(F.explode("entries").alias("entry"), "name")), "shared")
    documents = scratch.land(found.select("doc_id.*", "items", "name", "marks"), "documents")
    scratch.drop("found")
    frequent = Window.partitionBy("name", F.pmod("entry", F.lit(2))).orderBy(F.desc("documents"), "entry")
    index = scratch.land(
        shared.join(shared.groupBy("entry").agg(F.count("*").alias("documents")).where("documents > 1"), "entry")
        .withColumn("nth", F.row_number().over(frequent))
        .join(documents.where("name is not null").select("name", "marks").distinct(), "name")
        .where(F.col("nth") > F.get("marks", F.pmod("entry", F.lit(2)).cast("int"))).select("entry", "name"), "index")

    # One document stands for each set that has candidates.
    chosen = (documents.join(index.select("name").distinct(), "name").groupBy("name").agg(F.min("row").alias("row"))
              .select("row").distinct())
    sets = scratch.land(find_sets(texts.join(chosen, "row").dropDuplicates(["row"]).select("doc_id", "text"), size, None)
                        .select("name", "items", "entries", "marks"), "sets")

    # First sets that are probably similar, then those of each entry with the one that has most links by now, and at
    # last all pairs that no links connect yet.
    def placed(links: DataFrame, name: str) -> DataFrame:
        joined = scratch.land(connected_components(links, scratch, name), f"{name}_joined")
        return index.join(joined, index["name"] == joined["node"], "left").select(
            "entry", "name", F.coalesce("component", "name").alias("at"))

    links = scratch.land(verified(neighbours(sets, percent), sets, percent), "links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(F.count("*").alias("degree"))
    first = placed(links, "first")
    hubs = first.join(degrees, "name").groupBy("entry").agg(
        F.max_by(F.struct("name", "at"), F.struct("degree", "name")).alias("hub"))
    to_hubs = (first.join(hubs, "entry").where("at != hub.at")
               .select(F.col("name").alias("a"), F.col("hub.name").alias("b")).distinct())
    links = links.union(scratch.land(verified(to_hubs, sets, percent), "hub_links"))
    second = placed(links, "second")
    apart = second.groupBy("entry").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low != high").select("entry")
    left = second.join(apart, "entry").join(sets.select("name", "items", "marks").distinct(), "name")
    # Pairs whose parities alone differ too much are refused before they leave the join.
    differ = sum(F.bit_count(F.col("a.marks")[i].bitwiseXOR(F.col("b.marks")[i])) for i in range(8))
    pairs = (left.alias("a").join(left.alias("b"), (F.col("a.entry") == F.col("b.entry")) & (F.col("a.at") < F.col("b.at"))
                                  & ((100 + percent) * differ <= (100 - percent) * (F.col("a.items") + F.col("b.items"))))
             .select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct())
    more = scratch.land(verified(scratch.land(pairs, "pairs"), sets, percent), "more")
    groups = connected_components(links.union(more), scratch, "all")
    nodes = documents.groupBy("name").agg(F.min("doc_id").alias("first"))
    named = (nodes.join(groups, nodes["name"] == groups["node"], "left")
             .select("name", "first", F.coalesce("component", "name").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_name = named.join(least, "component").select("name", "component_id")
    return (documents.select("doc_id", "items", "name").join(by_name, "name", "left")
            .select("doc_id", F.col("items").alias("n_shingles"),
                    F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
