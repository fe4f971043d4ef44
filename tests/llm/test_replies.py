import itertools

from hypothesis import given, strategies as st

from hazardcast.llm import replies

SCHEMA = "conv_id long, message long, parent long, role string, text string, score double, size string"
PART = st.text(alphabet=st.sampled_from("<|\\>\nim_startend é"), max_size=30)


@given(st.lists(st.tuples(PART | st.just("assistant"), PART | st.just(replies.END + replies.START))))
def test_texts_are_a_round_trip(turns):
    text, learned = replies.written(turns)
    assert replies.read(text) == turns and text.count(replies.START) == text.count(replies.END) == len(turns)
    assert [replies.unescaped(text[a:b]) for a, b in learned] == [t for role, t in turns if role == "assistant"]


def all_branches(rows):
    """Every path from a first message to an unanswered one, the best first."""
    known = {r[1]: r for r in rows}
    paths = []
    for end in known.keys() - {r[2] for r in rows}:
        path = [end]
        while known[path[-1]][2] in known:
            path.append(known[path[-1]][2])
        paths.append((-sum(known[m][5] or 0 for m in path) / len(path), -len(path), end, path[::-1]))
    return [path for *_, path in sorted(paths)]


def test_best_branches_equal_brute_force(spark):
    # A made-up tree for each shape: message i answers one of those before it.
    shapes = {1: lambda i: i - 1, 2: lambda i: i // 2, 3: lambda i: max(0, i - 3), None: lambda i: i - i % 5 - 1, 5: lambda i: 0}
    rows = [(c, i, parent(i) or None, ("user", "assistant", None)[i % 3], f"{c} {i}", float(i * 7919 % 101), "x")
            for c, parent in shapes.items() for i in range(1, 70)]
    found = replies.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), 3, score="score")
    read = {}
    for r in replies.read_conversations(found).collect():
        read.setdefault(r.conv_id, {})[r.branch] = [t.text for t in r.turns]
    for c in shapes:
        wanted = all_branches([r for r in rows if r[0] == c])[:3]
        assert read[c] == {path[-1]: [f"{c} {m}" for m in path] for path in wanted}


def test_odd_messages(spark):
    # Made up: a repeated message, one without number, a missing parent, and two that answer each other.
    rows = [(1, 1, None, "user", None, None, ""), (1, 1, None, "user", None, None, ""), (1, None, 1, "user", "lost", 9.0, ""),
            (2, 5, 4, "assistant", "late", None, ""), (3, 1, 2, "user", "a", 1.0, ""), (3, 2, 1, "user", "b", 1.0, "")]
    found = replies.read_conversations(replies.format_conversations(spark.createDataFrame(rows, SCHEMA), score="score")).collect()
    assert sorted((r.conv_id, [tuple(t) for t in r.turns], r.learned_text) for r in found) == [
        (1, [("user", "")], ""), (2, [("assistant", "late")], "late")]
    assert replies.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plain_conversations_keep_all_rows_in_order(spark):
    rows = [(c, t, role, f"{c}.{t}") for c, t, role in itertools.product((1, None), range(40), ("assistant", "user"))]
    rows += [(1, 0, "user", "1.0"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: r for r in replies.read_conversations(replies.format_conversations(replies.threads(table))).collect()}
    for c in (1, 2, None):
        wanted = sorted((t or 0, role or "", text or "") for i, t, role, text in rows if i == c)
        assert [tuple(t) for t in found[c].turns] == [(role, text) for _, role, text in wanted]
        assert found[c].learned_text == "".join(text for _, role, text in wanted if role == "assistant")
