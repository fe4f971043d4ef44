"""A Merkle manifest of a table: one root that any change of any row changes.

The rows of each group are the leaves of a tree, and the roots of these trees
those of one more.  Every node carries the interval of leaf ranks that it
covers, so no links between nodes are kept: a node's parent is the one on the
next level whose interval contains its own, found in the bucket of ranks where
it begins, and its siblings are what remains of the parent's interval.

Trees grow upwards level by level; paths then come down from the root, so each
join matches a parent with at most ``FAN`` children, however large its group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardcast.sources.scratch import Scratch

#: Children of a node.
FAN = 16
#: The digests that stand before and after a node's own in its parent.
SIBLINGS = "struct<before: string, after: string>"


def digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, as lower-case hexadecimal text."""
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or as ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)))


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to, with the siblings on its path."""
    return F.aggregate(path, start, lambda h, s: digest(F.concat(s["before"], h, s["after"])))


def ranked(nodes: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``nodes`` with their interval of ranks in their tree (lo, hi) and the tree's size.

    Rows are sorted by range over all tasks, so one large tree takes many of
    them; ranks follow from the number of its rows in each."""
    columns = nodes.columns
    ordered = scratch.land(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                           .withColumn("at", F.monotonically_increasing_id()), f"{name}_ordered")
    part = F.shiftright("at", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = scratch.land(
        ordered.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select("tree", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")),
        f"{name}_parts")
    return (ordered.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("lo", F.col("at") + F.col("shift"))
            .select(*columns, "size", "lo", (F.col("lo") + 1).alias("hi")))


def grown(leaves: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """The nodes above the leaves, level by level, with their children.  ``bucket`` numbers the nodes of a level."""
    levels, nodes, width = [], leaves, 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        child = F.struct("lo", "hi", "digest", *(["row"] if width == 1 else []))
        runs = (nodes.where(F.col("size") > width).groupBy("tree", "size", F.expr(f"lo div {width * FAN}").alias("bucket"))
                .agg(F.array_sort(F.collect_list(child)).alias("children")))
        nodes = scratch.land(runs.select(
            "tree", "size", "bucket", F.get("children", 0)["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            digest(F.array_join("children.digest", "")).alias("digest"), "children"), f"{name}_{len(levels)}")
        levels.append(nodes)
        width *= FAN
    return levels


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all its leaves: tree and digest."""
    found = leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        found = found.unionByName(level.where("hi - lo = size").select("tree", "digest"))
    return found


def siblings(children: Column, lo: Column, hi: Column) -> Column:
    """What a parent's children cover apart from the interval from ``lo`` to ``hi``."""
    before = F.filter(children, lambda c: c["hi"] <= lo)
    after = F.filter(children, lambda c: c["lo"] >= hi)
    return F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))


def traced(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Row, digest and path of every leaf.  ``tops`` gives the path and other columns of each tree's root."""
    given = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        nodes = level.where("hi - lo = size").join(tops, "tree").select(*level.columns, *given, "path")
        if above is not None:
            child, parent = level.where("hi - lo < size").alias("child"), above.alias("parent")
            inside = F.expr(f"child.tree = parent.tree and child.bucket div {FAN} = parent.bucket"
                            " and parent.lo <= child.lo and child.hi <= parent.hi")
            own = siblings(F.col("parent.children"), F.col("child.lo"), F.col("child.hi"))
            nodes = nodes.unionByName(child.join(parent, inside).select(
                "child.*", *(f"parent.{c}" for c in given), F.concat(F.array(own), "parent.path").alias("path")))
        above = nodes
    found = leaves.where("size = 1").join(tops, "tree").select("row", "digest", *given, "path")
    if above is None:
        return found
    one = F.explode(F.transform("children", lambda c: F.struct(
        c["row"].alias("row"), c["digest"].alias("digest"), siblings(F.col("children"), c["lo"], c["hi"]).alias("own"))))
    return found.unionByName(above.select(one.alias("one"), *given, "path").select(
        "one.row", "one.digest", *given, F.concat(F.array("one.own"), "path").alias("path")))


def manifest(rows: DataFrame, fields: list[str], key: str = "doc_id", group: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """For every row: its key, the columns ``keep``, leaf, subroot, root and path.

    ``leaf`` is the digest of ``fields``, ``subroot`` the root of its group's
    tree and ``root`` that of all groups.  ``path`` lists the siblings from
    the leaf up to the root; ``folded`` leads along it.  Leaves stand in the
    order of key and digest, groups in that of their names as UTF-8 bytes; null
    comes first and is a key or group like any other.  Every ``FAN``
    neighbours have one parent until one node is left, so a group of one row
    has its leaf as subroot.  Repeated rows are leaves of their own.  An empty
    table has no rows and no root.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    name = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    given = F.struct(F.col(key).alias("key"), *(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)))
    # Landed before it is sorted, so that texts are read and hashed once.
    digests = scratch.land(rows.select(name.alias("tree"), leaf(*map(F.col, fields)).alias("digest"), given.alias("row")), "leaves")
    leaves = scratch.land(ranked(digests, ["row.key", "digest"], scratch, "rows"), "ranked")
    levels = grown(leaves, scratch, "rows")
    groups = roots(leaves, levels).select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"))
    subroots = scratch.land(ranked(groups, ["row.name"], scratch, "groups"), "subroots")
    upper = grown(subroots, scratch, "groups")
    root = roots(subroots, upper).first()
    start = scratch.land(rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(f"array<{SIBLINGS}>").alias("path")), "start")
    tops = traced(subroots, upper, start).select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "path")
    return traced(leaves, levels, scratch.land(tops, "tops")).select(
        F.col("row.key").alias(key), *(F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)), F.col("digest").alias("leaf"),
        "subroot", F.lit(root and root.digest).cast("string").alias("root"), "path")
