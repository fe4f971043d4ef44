"""Formatting reply trees as conversations for training.

A conversation is a tree of messages that reply to one another.  Its branches
are the paths from a first message to an unanswered one; they are ranked by the
mean score of their messages, and the best become one text each.

Paths are followed by self-joins that double their reach: the first finds each
message's parent's parent, the next the one four replies up, and so on.  A
thread of a thousand replies takes ten joins, and only narrow rows take part.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardcast.sources.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: str) -> str:
    """``text`` with a backslash more in each ``<|``, ``<\\|`` and so on, so that it holds no control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def written(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all turns (role and text), and where the learned texts begin and end in it."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        # A line break would end the role; no other character is changed but the backslashes that mark it.
        head = START + escaped(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escaped(text)
        if role == LEARNED:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), learned


def read(text: str) -> list[tuple[str, str]]:
    """The turns that ``written`` made into ``text``."""
    return [(unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescaped(body))
            for role, body in TURN.findall(text)]


def threads(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: each row answers the one before it, in
    the order of turn, role and text.  Repeated rows are turns of their own.
    Adds the columns message and parent."""
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    return (turns.withColumn("message", F.row_number().over(order).cast("long"))
            .withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)))


def best_paths(messages: DataFrame, branches: int, scratch: Scratch) -> DataFrame:
    """Tree, branch (its last message), message and distance from it, for the ``branches`` best branches of each tree.

    ``messages`` are (tree, message, parent, score), one row for each message."""
    sizes = messages.groupBy("tree").agg(F.count("*").alias("size"))
    # `up` is the message 2^k replies up, `total` and `n` sum what lies below it.
    links = scratch.land(messages.join(sizes, "tree").select(
        "tree", "size", "message", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("n")), "links_0")
    reach, settled = [links], []
    largest = links.agg(F.max("size")).first()[0] or 0
    while 1 << len(reach) - 1 < largest:
        # No path is longer than its tree is large, so smaller trees are done.
        open_trees = F.col("size") > 1 << len(reach) - 1
        settled.append(links.where(~open_trees))
        below, above = links.where(open_trees), links.where(open_trees)
        above = above.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        links = scratch.land(below.join(above, ["tree", "up"], "left").select(
            "tree", "size", "message", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("m", F.lit(0))).alias("n")), f"links_{len(reach)}")
        reach.append(links)
    for part in settled:
        links = links.unionByName(part)
    answered = reach[0].where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), F.desc("n"), "message")
    ends = (links.where("up is null").join(answered, ["tree", "message"], "left_anti")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches))
    found = ends.select("tree", F.col("message").alias("branch"), "message", F.lit(0).cast("long").alias("distance"))
    # From the longest reach down, each message so far adds the one that far above it: all distances occur once.
    for k in reversed(range(len(reach))):
        step = reach[k].where("up is not null").select("tree", "message", "up")
        both = F.array(F.struct("message", "distance"), F.struct(F.col("up").alias("message"), (F.col("distance") + (1 << k)).alias("distance")))
        found = (found.join(step, ["tree", "message"], "left")
                 .select("tree", "branch", F.inline(F.filter(both, lambda m: m["message"].isNotNull()))))
    return found


def format_conversations(messages: DataFrame, branches: int = 1, conversation: str = "conv_id", message: str = "message",
                         parent: str = "parent", score: str | None = None) -> DataFrame:
    """The best branches of every conversation: conv_id, branch, formatted and learned.

    ``messages`` has the columns role and text, and names its message and the
    one that it answers (null for a first one).  ``branch`` is the last
    message; ``learned`` lists where the assistant's texts begin and end in
    ``formatted``, in characters.  ``read_conversations`` gives the turns back.

    Null roles and texts count as empty ones, null scores as 0.  A message
    whose parent is missing comes first in its branch.  Of several rows with
    one message number the least counts; rows without one are left out, and so
    are messages that answer each other in a circle.  Ties go to the longer
    branch, then to the lower last message.  A null conversation is one, too.
    """
    scratch = Scratch(messages.sparkSession, "replies")
    # A null conversation must meet itself in joins.
    tree = F.when(F.col(conversation).isNull(), "").otherwise(F.concat(F.lit("="), F.col(conversation).cast("string")))
    points = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    given = messages.where(F.col(message).isNotNull()).select(
        tree.alias("tree"), F.col(message).alias("message"), F.struct(
            F.col(parent).alias("parent"), points.alias("score"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"), F.col(conversation).alias("conv_id")).alias("row"))
    rows = scratch.land(given.groupBy("tree", "message").agg(F.min("row").alias("row")).select("tree", "message", "row.*"), "messages")
    known = rows.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    linked = rows.select("tree", "message", "parent", "score").join(known, ["tree", "parent"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("parent"), "score")
    turn = F.struct((-F.col("distance")).alias("at"), "role", "text")
    chosen = (best_paths(linked, branches, scratch).join(rows, ["tree", "message"]).groupBy("tree", "branch")
              .agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(turn)).alias("turns")))

    def write(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [written([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(2)]
            spans = [[{"start": a, "end": b} for a, b in learned] for _, learned in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([text for text, _ in texts], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "branch", "formatted", "learned"])

    types = {f.name: f.dataType.simpleString() for f in chosen.schema}
    return chosen.select("conv_id", "branch", "turns").mapInArrow(
        write, f"conv_id {types['conv_id']}, branch {types['branch']}, formatted string, learned array<struct<start: bigint, end: bigint>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What stands in the texts of ``format_conversations``: conv_id, branch, turns (role
    and text), learned_text (all that the model learns to write) and n_chars of the formatted text."""
    types = {f.name: f.dataType.simpleString() for f in formatted.schema}

    def parse(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read(t)] for t in texts]
            learned = ["".join(unescaped(t[s["start"]:s["end"]]) for s in spans.as_py())
                       for t, spans in zip(texts, batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["conv_id", "branch", "turns", "learned_text", "n_chars"])

    return formatted.select("conv_id", "branch", "formatted", "learned").mapInArrow(
        parse, f"conv_id {types['conv_id']}, branch {types['branch']}, turns array<struct<role: string, text: string>>, "
               "learned_text string, n_chars bigint")
