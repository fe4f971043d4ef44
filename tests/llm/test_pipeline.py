"""The pipeline from documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, name string, length int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(n))


def land(spark, folder, rows):
    rng = random.Random(9)
    leaked = prose(rng, 12)
    spark.createDataFrame([("b1", leaked), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = rows(rng, leaked)
    table = spark.createDataFrame([(i, "host", "en", None if t is None else len(t), t, "clash", 1) for i, t in docs], SCHEMA)
    table.write.parquet(f"{folder}/documents.parquet")
    return dict(docs), table


def test_each_stage_drops_what_it_should(spark, tmp_path):
    def rows(rng, leaked):
        own = [(i, prose(rng, 60)) for i in range(12)]
        copy = own[3][1]
        shared = prose(rng, 90)
        return own + [(20, copy), (21, copy), (22, copy + " end"), (23, prose(rng, 20) + " " + leaked + " " + prose(rng, 20)),
                      (24, prose(rng, 300) + shared), (25, prose(rng, 300) + shared), (26, None), (27, ""), (28, " 12 ")]

    texts, docs = land(spark, tmp_path, rows)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    own = set(range(12)) - {3}
    copies = {3, 20, 21, 22}
    assert set(kept[0]) == set(texts) - {26, 27, 28}
    assert own | {23, 24, 25} == set(kept[1]) - copies and len(set(kept[1]) & copies) == 1
    assert set(kept[2]) == set(kept[1])
    assert all((kept[2][i] == texts[i]) == (i not in (24, 25)) for i in kept[2])
    assert set(kept[3]) == set(kept[2]) - {23}
    pieces = corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(kept[3])


def test_no_documents(spark, tmp_path):
    land(spark, tmp_path, lambda rng, leaked: [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
