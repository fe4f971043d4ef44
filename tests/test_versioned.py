"""The versioned merge table against a plain dictionary model."""

from hypothesis import given, settings, strategies as st

from hazardcast.sinks import versioned
from hazardcast.sources.tables import run_folder

key = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
batch = st.lists(st.tuples(key, st.integers(0, 50)), min_size=1, max_size=6,
                 unique_by=lambda r: r[0])


@settings(max_examples=8, deadline=None)
@given(st.lists(batch, min_size=1, max_size=4), st.booleans())
def test_merge_matches_a_dictionary(spark, batches, ordered):
    path = f"{run_folder(spark, 'test_versioned')}/t"
    model = {}
    for n, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v int")
        versioned.merge(df, path, n, ["k"], order=["v"] if ordered else None)
        for k, v in rows:
            model[k] = max(v, model.get(k, v)) if ordered else v
    # Replaying the last batch changes nothing.
    last = spark.createDataFrame(batches[-1], "k string, v int")
    versioned.merge(last, path, len(batches) - 1, ["k"], order=["v"] if ordered else None)
    got = {r["k"]: r["v"] for r in versioned.read_latest(spark, path).collect()}
    assert got == model
