"""Decoding, quarantine and encoding of topic messages."""

import json

from hypothesis import given, settings, strategies as st

from hazardcast.operators import messages
from hazardcast.schemas import OBSERVATION_NAMES


def records(spark, values):
    rows = [("t", 0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_strict_decoding(spark):
    # Made-up message values, including malformed ones.
    values = ['{"location": "A", "humidite": 81, "temperature": 12.5, "temperature_ressentie": "-3.2", "x": 1}',
              '{"location": "B", "temperature": NaN, "vent": true}',
              'not json', '[]', None, '', '{"location": "C", "temperature": 5.3']
    out = {r["offset"]: r for r in messages.decode(records(spark, values)).collect()}
    assert out[0]["location"] == "A" and out[0]["humidite"] == "81" and out[0]["temperature"] == 12.5
    assert out[0]["temperature_ressentie"] is None
    assert out[1]["location"] == "B" and out[1]["temperature"] != out[1]["temperature"] and out[1]["vent"] is None
    for i in (2, 3, 4, 5, 6):
        assert all(out[i][n] is None for n in OBSERVATION_NAMES)


def test_lenient_decoding_reads_quoted_decimals(spark):
    values = ['{"temperature_ressentie": "-3.2", "pression": "n/a", "vent": 4}']
    row = messages.decode(records(spark, values), lenient=True).collect()[0]
    assert abs(row["temperature_ressentie"] + 3.2) < 1e-6 and row["pression"] is None and row["vent"] == 4.0


def test_quarantine_reasons(spark):
    values = ['{"a": 1}', '{"a": NaN}', None, '', 'oops', '[]', 'null', '42', '"ok"', '{"a": 1']
    got = {r["offset"]: r["reason"] for r in messages.quarantine_rows(records(spark, values)).collect()}
    assert got == {2: "null_value", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object",
                   7: "not_object", 8: "not_object", 9: "not_json"}


finite = st.floats(allow_nan=False, allow_infinity=False, width=32)
text = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, st.one_of(st.none(), finite), text, st.one_of(st.none(), finite)),
                min_size=1, max_size=8))
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, "location string, temperature float, humidite string, vent float")
    encoded = messages.encode(df)
    keys = [r["key"] for r in encoded.collect()]
    assert len(set(keys)) == len(keys) and all(len(k) == 36 for k in keys)
    back = messages.decode(encoded, keep=())
    got = sorted((tuple(r[n] for n in ("location", "temperature", "humidite", "vent")) for r in back.collect()),
                 key=repr)
    assert got == sorted((tuple(r) for r in df.collect()), key=repr)
    for r in back.collect():
        assert all(r[n] is None for n in ("description", "pluie_3h"))


def test_encoded_value_has_exactly_the_observation_keys(spark):
    df = spark.createDataFrame([("A", 1.5)], "location string, temperature float")
    value = messages.encode(df).collect()[0]["value"]
    assert list(json.loads(value)) == OBSERVATION_NAMES


def test_only_one_json_object_is_a_message(spark):
    # Made-up values: text after the object, two objects, single quotes, a quoted and a bare NaN.
    texts = ['{"location":"A"} x', '{"location":"A"}{"location":"B"}', "{'location':'A'}", '{"location":"A","temperature":"NaN"}',
             '{"location":"A","temperature":NaN}']
    df = spark.createDataFrame([("t", 0, i, t.encode()) for i, t in enumerate(texts)],
                               "topic string, partition int, offset long, value binary")
    rows = messages.decode(df).orderBy("offset").collect()
    assert [r.location for r in rows] == [None, None, None, "A", "A"]
    assert rows[3].temperature is None and rows[4].temperature != rows[4].temperature
    assert [r.offset for r in messages.quarantine_rows(df).orderBy("offset").collect()] == [0, 1, 2]
    again = messages.decode(messages.encode(messages.decode(df.where("offset = 4"), keep=())), keep=()).first()
    assert again.temperature != again.temperature


def test_values_read_as_written(spark):
    # Made-up values whose spelling a parser might change, or whose kind does not fit.
    values = {'{"humidite": 81.50}': "81.50", '{"humidite":1e2, "x": {"humidite": 7.0}}': "1e2", '{"humidite": -0}': "-0",
              '{"humidite": true}': None, '{"humidite": {"a": [1]}}': None, '{"humidite": [5]}': None, '{"humidite": "true"}': "true",
              '{"humidite": "5.50"}': "5.50", '{"humidite": NaN}': None, '{"humidite": "NaN"}': "NaN", '{"humidite": 0}': "0",
              '{"x": "}", "humidite": 1.0}': "1.0", '{"x": "\\\\"humidite\\\\": 1.0", "humidite": 2}': "2"}
    for lenient in (False, True):
        rows = messages.decode(records(spark, [v.replace('\\\\"', '\\"') for v in values]), lenient=lenient).orderBy("offset").collect()
        assert [r.humidite for r in rows] == list(values.values())
