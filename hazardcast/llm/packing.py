"""Packing token pieces into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the largest piece that
still fits; then its smallest piece gives way to two unpacked pieces that
fill the widened gap more tightly, if there are such two.
"""

import itertools
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.work import frugal
from hazardcast.sources.scratch import Scratch

#: Pieces packed together by one task.  Each group leaves at most a few
#: sequences part empty, out of tens of thousands.
GROUP = 100_000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 800_000
#: Texts whose new words are encoded together.
TOGETHER = 32


class WordIds:
    """Ids of words as little-endian bytes, each word encoded once."""

    def __init__(self, tokenizer):
        self.encode = tokenizer.encode
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of the words of each text.  Words not known yet are encoded
        together, which takes half the time of one call for each."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        unknown = {word: self.parts(word) for word in set().union(*texts).difference(self.known)}
        new = list({part for parts in unknown.values() for part in parts}.difference(self.known))
        if new:
            found = self.encode(" ".join(new), add_special_tokens=False)
            packed = np.array(found.ids, "<u4").tobytes()
            firsts = np.cumsum([0, *(len(word) + 1 for word in new)])
            cuts = (4 * np.searchsorted([start for start, _ in found.offsets], firsts)).tolist()
            self.known.update(zip(new, (packed[i:j] for i, j in itertools.pairwise(cuts)), strict=True))
        for word, parts in unknown.items():
            if len(parts) > 1:
                self.known[word] = b"".join(map(self.known.__getitem__, parts))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    @staticmethod
    def parts(word: str) -> tuple[str, ...]:
        """A word and the punctuation after it, which the tokenizer always separates from a letter."""
        stem = word.rstrip(".,;:!?")
        return (stem, word[len(stem):]) if stem != word and stem and stem[-1].lower()[-1].isalpha() else (word,)


def tokenize(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``max_tokens`` ids: doc_id, piece, start, length, ids.

    ``tokenizer`` is the path of a tokenizer file that ignores case and splits
    texts at white space and between letters and punctuation, so that words
    can be encoded one by one.  ``ids`` are unsigned
    32-bit little-endian numbers.  Every document ends with ``end_id``; a
    null text counts as an empty one and gives one piece that holds only
    that.  Repeated rows give repeated pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end, most = struct.pack("<I", end_id), 4 * max_tokens

    def words_of(text: pa.StringScalar) -> list[str]:
        # The tokenizer lower-cases texts anyway; so fewer words differ.
        text = text.as_buffer().to_pybytes().lower().decode() if text.is_valid else ""
        # str.split also splits at these four separators, which the tokenizer keeps
        return [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    @frugal
    def encode(batches):
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(definition)
        known = WordIds(model)
        for batch in batches:
            out = defaultdict(list)
            found = (ids for at in range(0, len(batch), TOGETHER)
                     for ids in known.ids([words_of(t) for t in batch.column(1)[at:at + TOGETHER]]))
            for i, ids in zip(batch.column(0), found, strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), most)):
                    part = ids[at:at + most]
                    out["doc_id"].append(i.as_py())
                    out["piece"].append(piece)
                    out["start"].append(at // 4)
                    out["length"].append(len(part) // 4)
                    out["ids"].append(part)
            if out:
                yield pa.RecordBatch.from_pydict(dict(out), schema)

    kind = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = kind.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])
    return kind.mapInArrow(encode, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and offset of each piece; no length exceeds ``capacity``."""
    stock = defaultdict(list)
    for i, n in enumerate(lengths):
        stock[n].append(i)
    # Bit n of `there` says that a piece of length n is left; `mirror` has the same bits from the other end.
    there = sum(1 << n for n in stock)
    mirror = sum(1 << (capacity - n) for n in stock)

    def take(n: int) -> int:
        nonlocal there, mirror
        i = stock[n].pop()
        if not stock[n]:
            there ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return i

    def give_back(i: int) -> None:
        nonlocal there, mirror
        n = lengths[i]
        stock[n].append(i)
        there |= 1 << n
        mirror |= 1 << (capacity - n)

    def tightest_two(above: int, room: int) -> tuple[int, int] | None:
        for total in range(room, above, -1):
            firsts = there & (mirror >> (capacity - total)) & ((1 << total) - 1)
            while firsts:
                first = firsts.bit_length() - 1
                if 2 * first != total or len(stock[first]) > 1:
                    return first, total - first
                firsts ^= 1 << first
        return None

    place = [(0, 0)] * len(lengths)
    sequence = 0
    while there:
        held, gap = [], capacity
        while fitting := there & ((2 << gap) - 1):
            held.append(take(fitting.bit_length() - 1))
            gap -= lengths[held[-1]]
        smallest = lengths[held[-1]]  # pieces were taken from the longest down
        if gap and (two := tightest_two(smallest, gap + smallest)):
            give_back(held.pop())
            held += [take(n) for n in two]
        offset = 0
        for i in held:
            place[i] = sequence, offset
            offset += lengths[i]
        sequence += 1
    return place


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other
    columns pass through (columns that already bear the new names are
    replaced).  Only row numbers and lengths are shuffled to be packed, in
    groups of about ``GROUP`` pieces drawn at random, so no task and no
    driver sees all of them.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark, "packing")
    landed = scratch.land(pieces.drop("sequence_id", "offset").withColumn("_piece_row", F.monotonically_increasing_id()),
                          "pieces")
    groups = 1 + landed.count() // GROUP

    def packed(batches):
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            table = table.sort_by("_piece_row")
            place = best_two_fit(table["length"].to_pylist(), capacity)
            first = TaskContext.get().partitionId() << 32
            yield from pa.table({"_piece_row": table["_piece_row"],
                                 "sequence_id": pa.array([first + s for s, _ in place], pa.int64()),
                                 "offset": pa.array([o for _, o in place], pa.int64())}).to_batches()

    @frugal
    def placed(batches):
        first = next(batches, None)
        if first is not None:
            yield from packed(itertools.chain([first], batches))

    places = (landed.select("_piece_row", F.col("length").cast("long").alias("length"))
              .repartition(groups, F.xxhash64("_piece_row"))
              .mapInArrow(placed, "_piece_row long, sequence_id long, offset long"))
    return landed.join(places, "_piece_row").drop("_piece_row")
