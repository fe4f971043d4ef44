"""Scoring texts with a hidden Markov language model.

Latent states emit symbols: the commonest words have one each, the others
share hashed ones, and a word is drawn from its symbol by its frequency.
Baum-Welch training sums the expected counts of all partitions in each round.
The scaled forward recursion then gives the exact likelihood of whole texts.

Word counts cover the whole corpus and stay in a table: a bounded number of
common words goes to every task, the others meet their counts in a join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.near_copies import WordHashes
from hazardcast.sources.scratch import Scratch

STATES = 6
#: Symbols, half of them for the commonest words.
SYMBOLS = 4096
#: Common words whose counts every task gets.
COMMON = 200_000
ROUNDS = 4
#: Words of the stretches that training cuts texts into.
STRETCH = 64
#: Added to the count of every word, and of one word never seen.
ADDED = 0.1
END = b""


def tokens(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the words (separated by ASCII white space, A to Z in lower case) and of an end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words)).view(np.int64)


def shared_symbol(words: np.ndarray) -> np.ndarray:
    return SYMBOLS // 2 + (words.view(np.uint64) % np.uint64(SYMBOLS // 2)).astype(np.int64)


class Common:
    """Counts and symbols of the commonest words, looked up by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        symbols = np.where(np.arange(len(words)) < SYMBOLS // 2, np.arange(len(words)), shared_symbol(words))
        order = np.argsort(words)
        self.words, self.counts, self.symbols = words[order], counts[order], symbols[order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, -1 if it isn't common, and its symbol."""
        if not len(self.words):
            return np.full(len(words), -1), shared_symbol(words)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        there = self.words[at] == words
        return np.where(there, self.counts[at], -1), np.where(there, self.symbols[at], shared_symbol(words))


class Model:
    """Probabilities of the first state, of the next one and of each state's symbols."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.first, self.moves, self.emits = (x / x.sum(axis=-1, keepdims=True) for x in (first, moves, emits))
        self.by_symbol = np.ascontiguousarray(self.emits.T)
        #: Where texts stand after a stretch.
        self.later = self.first @ np.linalg.matrix_power(self.moves, STRETCH)

    @classmethod
    def start(cls, symbols: np.ndarray) -> "Model":
        """The corpus's symbol counts, tilted differently for each state.  States
        tend to stay, so that the first rounds tell kinds of text apart."""
        tilt = np.exp(np.random.default_rng(0).normal(size=(STATES, SYMBOLS)))
        return cls(np.ones(STATES), 1 + 50 * np.eye(STATES), (symbols + 1) * tilt)

    def expected(self, x: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Expected counts in the stretches ``x`` (places, stretches), as one
        flat array.  Those marked in ``opens`` begin a text."""
        length, n = x.shape
        ahead, scale = np.empty((length, n, STATES)), np.empty((length, n, 1))
        now = np.where(opens[:, None], self.first, self.later)
        for t in range(length):
            now = (now if t == 0 else now @ self.moves) * self.by_symbol[x[t]]
            scale[t] = now.sum(axis=1, keepdims=True)
            now = ahead[t] = now / scale[t]
        back, moves = np.ones((n, STATES)), np.zeros((STATES, STATES))
        states = np.empty_like(ahead)
        states[-1] = ahead[-1]
        for t in range(length - 1, 0, -1):
            later = self.by_symbol[x[t]] * back / scale[t]
            moves += ahead[t - 1].T @ later
            back = later @ self.moves.T
            states[t - 1] = ahead[t - 1] * back
        flat = x.ravel()
        emits = np.stack([np.bincount(flat, states[:, :, k].ravel(), SYMBOLS) for k in range(STATES)])
        return np.concatenate([states[0][opens].sum(axis=0), (moves * self.moves).ravel(), emits.ravel()])

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-likelihood of each symbol sequence; all are longer than 0."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        starts = np.cumsum(lengths) - lengths
        total = np.zeros(len(texts))
        now = np.broadcast_to(self.first, (len(texts), STATES))
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than t
        for t, n in enumerate(running.tolist()):
            now = (now[:n] if t == 0 else now[:n] @ self.moves) * self.by_symbol[flat[starts[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now = now / scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with one row for each word and batch before the shuffle."""
    def count(batches):
        known = WordHashes()
        for batch in batches:
            words, n = np.unique(np.concatenate([tokens(t.as_py(), known) for t in batch.column(0)] or [np.empty(0, np.int64)]),
                                 return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "n": n})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, bound: int = COMMON) -> pd.DataFrame:
    """At most ``bound`` words with the greatest counts, in falling order.

    Numbers of words by count come first, one row for each step of some 9 %.
    Only words above the step that would pass the bound, and those needed of
    that step itself, are then moved."""
    step = F.floor(F.log2("n") * 8)
    left, lowest = bound, None
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).toLocalIterator():
        lowest = row["step"]
        if row["words"] > left:
            break
        left -= row["words"]
    else:
        return counts.toPandas().sort_values(["n", "word"], ascending=[False, True])
    above = counts.where(step > lowest).toPandas()
    edge = counts.where(step == lowest).orderBy(F.desc("n"), "word").limit(left).toPandas()
    return pd.concat([above, edge]).sort_values(["n", "word"], ascending=[False, True])


def stretches(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts cut every ``STRETCH`` words, each on its own: stretches of one
    length at a time (places, stretches), and which of them begin a text."""
    flat, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (np.cumsum(lengths) - lengths)[text] + nth * STRETCH
    sizes = np.minimum(lengths[text] - nth * STRETCH, STRETCH)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for part in np.split(own, range(4096, len(own), 4096)):
            yield flat[at[part] + np.arange(size)[:, None]].astype(np.int64), nth[part] == 0


def train(read: DataFrame, start: Model) -> Model:
    """Baum-Welch over the training texts of ``read`` (learns, symbols)."""
    model = start
    for _ in range(ROUNDS):
        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for part in stretches([np.frombuffer(s.as_py(), np.uint16) for s in batch.column(0)]) if len(batch) else ():
                    total = total + model.expected(*part)
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "n": total})

        summed = read.where("learns").select("symbols").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
        found = summed.toPandas()  # as many rows as the model has numbers
        if found.empty:
            return model
        flat = np.zeros(STATES * (1 + STATES + SYMBOLS))
        flat[found["at"]] = found["n"]
        first, moves, emits = np.split(flat, [STATES, STATES + STATES * STATES])
        model = Model(first + 1e-3, moves.reshape(STATES, STATES) + 1e-3, emits.reshape(STATES, SYMBOLS) + 1e-3)
    return model


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.

    A text's tokens are its words and one end; a null text counts as empty.
    The models learn from the documents whose id, as text, has a CRC-32 that
    is no multiple of 10 (null ids count as empty text); the others are held
    out.  ``base_score`` is the log10-likelihood under single word counts,
    ``score`` that under the hidden Markov model; ``n_known`` counts tokens
    seen in training.  Words are told apart by 64-bit hashes.  Repeated rows
    give repeated results.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "scoring")
    key = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), (key % 10 != 0).alias("learns"), F.col(text).cast("string").alias("text"))
    counts = scratch.land(count_words(texts.where("learns")), "counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = commonest(counts)
    common = spark.sparkContext.broadcast(Common(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def read(batches):
        known, lookup = WordHashes(), common.value
        for batch in batches:
            out = {k: [] for k in ("n_tokens", "n_known", "logs", "symbols", "rare")}
            for t in batch.column(2):
                words = tokens(t.as_py(), known)
                n, symbols = lookup.find(words)
                out["n_tokens"].append(len(words))
                out["n_known"].append(int((n > 0).sum()))
                out["logs"].append(float(np.log10(n[n > 0] + ADDED).sum()))
                out["symbols"].append(symbols.astype(np.uint16).tobytes())
                out["rare"].append(words[n < 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(out[k]) for k in ("n_tokens", "n_known")),
                 pa.array(out["logs"], pa.float64()), pa.array(out["symbols"], pa.binary()), pa.array(out["rare"], pa.list_(pa.int64()))],
                ["doc_id", "learns", *out])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = scratch.land(texts.mapInArrow(read, f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, logs double, "
                                                "symbols binary, rare array<long>")
                         .withColumn("row", F.monotonically_increasing_id()), "found")

    # Tokens and distinct words of each symbol in training.
    lookup = common.value
    named = {int(w): int(s) for w, s in zip(lookup.words, lookup.symbols, strict=True) if s < SYMBOLS // 2}
    by_hash = counts.groupBy((F.lit(SYMBOLS // 2) + F.expr(f"word & {SYMBOLS // 2 - 1}")).cast("int").alias("symbol")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n, words = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    n[by_hash["symbol"]], words[by_hash["symbol"]] = by_hash["n"], by_hash["words"]
    for word, symbol in named.items():
        c = int(lookup.counts[np.searchsorted(lookup.words, word)])
        shared = SYMBOLS // 2 + (word & (SYMBOLS // 2 - 1))
        n[symbol], words[symbol] = c, 1
        n[shared] -= c
        words[shared] -= 1
    # What a symbol's words share: their counts, and one word of it never seen.
    share = n + ADDED * (words + (np.arange(SYMBOLS) >= SYMBOLS // 2))
    share = np.log10(np.where(share > 0, share, 1))  # no word has the symbols without a share
    model = spark.sparkContext.broadcast((train(found, Model.start(n)), share))

    def score(batches):
        chain, shares = model.value
        for batch in batches:
            symbols = [np.frombuffer(s.as_py(), np.uint16).astype(np.int64) for s in batch.column(1)]
            if symbols:
                # Common words with a symbol of their own are certain, given it.
                scores = chain.log10(symbols) - np.array([shares[s].sum() for s in symbols])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "chain"])

    rare = (found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_logs"), F.count("n").alias("rare_known")))
    scored = found.select("row", "symbols").mapInArrow(score, "row long, chain double")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    unit = float(np.log10(total + ADDED * (distinct + 1)))
    return (found.drop("symbols", "rare").join(scored, "row").join(rare, "row", "left")
            .select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * unit).alias("base_score"),
                    (logs + F.col("chain")).alias("score")))
