import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardcast.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root of a list of digests, and the siblings on the path of each."""
    paths, covered = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for i in covered[at]:
                    paths[i].append(("".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])))
        nodes, covered = ["".join(nodes[i] for i in run) for run in runs], [[x for i in run for x in covered[i]] for run in runs]
        nodes = [digest(n) for n in nodes]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for doc, source, text in rows:
        groups.setdefault(source, []).append(((doc is not None, doc or 0), digest("".join(map(field, (doc, source, text)))), doc))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = [tree([leaf for _, leaf, _ in sorted(groups[name], key=lambda r: r[:2])]) for name in names]
    root, above = tree([subroot for subroot, _ in built])
    return Counter((doc, leaf, subroot, root, tuple(path + up)) for name, (subroot, paths), up in zip(names, built, above, strict=True)
                   for (_, leaf, doc), path in zip(sorted(groups[name], key=lambda r: r[:2]), paths, strict=True))


def made_up_rows():
    rows = [(i, "hot", f"text {i}") for i in range(300)] + [(i, "é", "ß") for i in range(17)]
    rows += [(i, f"site {i}", None) for i in range(20)] + [(7, "hot", "text 7"), (7, "hot", "other"), (None, None, None), (5, None, "A"), (1, "", "")]
    return rows


@pytest.mark.parametrize("rows", [made_up_rows(), made_up_rows()[:16], made_up_rows()[:1]])
def test_manifest_equals_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4).withColumn("digest", F.lit(1))
    found = manifest.manifest(table, FIELDS).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, source string, text string")
    # Texts are made up, and altered here for the test.
    claimed = manifest.leaf(F.col("doc_id"), F.col("source"), F.when(F.col("text") == "text 9", "text 8").otherwise(F.col("text")))
    found = manifest.manifest(rows.withColumn("claimed", claimed), FIELDS, keep=("claimed",))
    wrong = found.where(manifest.folded(F.col("claimed"), F.col("path")) != F.col("root")).collect()
    assert [(r.doc_id, r.claimed != r.leaf) for r in wrong] == [(9, True)]


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id long, source string, text string"), FIELDS).count() == 0
