"""Each operator against a brute-force version, a round trip or held-out texts."""

import itertools
import math
import os
import re
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from hazardcast.llm import (decontaminate, jobs, languages, licenses, near_copies, packing, quality, repeats,
                            scoring, sharding, urls)
from hazardcast.operators.components import connected_components
from hazardcast.sources.scratch import Scratch

SPACED = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").encode().lower().decode()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_passages_equal_brute_force(spark, made_up, made_up_texts):
    items = [("7", " ".join(made_up_texts[9][1].split()[-40:])), ("12", made_up_texts[0][1]), ("3", "É a"), (None, "x"), ("4", None)]
    found = by_id(decontaminate.find_passages(made_up, spark.createDataFrame(items, "item_id string, text string")))
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for doc, text in made_up_texts:
        words, hit, names = word.findall(lower(text)), set(), set()
        for item, t in items:
            asked = word.findall(lower(t))
            for i in range(max(1, len(asked) - 9) if asked else 0):
                part = asked[i:i + 10]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        names.add(item or "null")
        assert (found[doc].n_words, found[doc].n_hit, found[doc]["items"]) == (len(words), len(hit), sorted(names))


def test_passages_of_a_test_set_in_several_parts(spark, made_up, made_up_texts, monkeypatch):
    items = [(str(i), made_up_texts[i][1]) for i in (0, 9, 18, 33)] + [("short", "a"), (None, "é")]
    tests = spark.createDataFrame(items, "item_id string, text string")

    def found():
        return Counter(map(str, decontaminate.find_passages(made_up, tests).collect()))

    whole = found()
    monkeypatch.setattr(decontaminate, "PART", 40)
    assert found() == whole and whole.total() == len(made_up_texts)


def test_proximity_allows_shifted_words(spark):
    docs = spark.createDataFrame([(1, "one two x three"), (2, "one two x y z three")], "doc_id long, text string")
    item = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    assert [r.n_hit > 0 for r in decontaminate.find_passages(docs, item, slop=1).orderBy("doc_id").collect()] == [True, False]
    assert not any(r.n_hit for r in decontaminate.find_passages(docs, item).collect())


def test_packing_is_a_round_trip(made_up, made_up_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    model = Tokenizer.from_file(path)
    rows = packing.pack(packing.tokenize(made_up, path, 256), 256).collect()

    def ids(text):
        return np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()

    wanted = Counter((i, ids(t)[at:at + 1024]) for i, t in made_up_texts for at in range(0, len(ids(t)), 1024))
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == wanted
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 256


def test_two_pieces_replace_the_smallest():
    # Greedy filling takes 6 and 2 and leaves 2; 3 and 1 would be left over, and 4 = 3 + 1 fills the gap instead.
    place = packing.best_two_fit([6, 3, 3, 4, 4], 10)
    assert len({s for s, _ in place}) == 2


def test_repeats_equal_brute_force(made_up, made_up_texts):
    found = {}
    for r in repeats.cut_repeats(made_up, 40).collect():
        found.setdefault(r.doc_id, bytes(r.kept))
    texts = [(i, (t or "").encode()) for i, t in made_up_texts]
    seen = Counter(t[at:at + 40] for _, t in texts for at in range(len(t) - 39))
    for doc, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 39):
            if seen[text[at:at + 40]] > 1:
                gone[at:at + 40] = b"\1" * 40
        assert found[doc] == bytes(b for b, g in zip(text, gone, strict=True) if not g), doc


def test_near_copies_equal_brute_force(made_up, made_up_texts):
    found = {}
    for r in near_copies.near_copies(made_up, 4, 85).collect():
        found.setdefault(r.doc_id, (r.n_shingles, r.component_id))
    sets = {}
    for doc, text in made_up_texts:
        words = SPACED.findall(lower(text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    least = {doc: doc for doc in sets}
    for _ in range(10):
        for a, b in itertools.combinations([d for d in sets if sets[d]], 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b], key=lambda i: (i is None, i))
    assert found == {doc: (len(sets[doc]), least[doc]) for doc in sets}


def test_sets_are_made_for_few_documents_at_a_time():
    docs = Mock(schema={"doc_id": StructField("doc_id", LongType())})
    near_copies.find_sets(docs, 5, 80)
    run = docs.mapInArrow.call_args.args[0]
    batch = pa.record_batch({"doc_id": range(1200), "text": [f"a text of words {i}" for i in range(1200)]})
    found = list(run([batch, batch[:0]]))
    assert [i for b in found for i in b["doc_id"].to_pylist()] == list(range(1200)) and max(map(len, found)) <= 500


def test_shared_entries_over_several_tasks(spark):
    rows = [(1, i) for i in range(300)] + [(2, 7)] * 50 + [(3, 8), (3, 9), (3, 9)] + [(i, 5) for i in range(10, 200)]
    found = near_copies.shared_entries(spark.createDataFrame(rows, "entry long, name long").repartition(4)).collect()
    kept = Counter(r.entry for r in found)
    assert kept[1] == 300 and kept[3] == 2 and len(set(found)) == len(found)
    # Of the others, only those at the ends of a task may stay.
    assert sum(n for entry, n in kept.items() if entry not in (1, 3)) <= 16


def test_many_near_copies_of_one_text(spark):
    # Made-up copies with one or two words changed: most pairs differ too much, but all are near the original.
    words = [f"w{i}" for i in range(60)]
    texts = [words] + [[*words[:i], "new", *words[i + 1:]] for i in range(5, 55)]
    texts += [[*words[:i], "odd", *words[i + 1:i + 20], "even", *words[i + 21:]] for i in range(5, 30)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert found == {i: 0 if i <= 50 else i for i, _ in rows}


def test_a_near_copy_without_id_links_others(spark):
    # Made-up texts: the first and the last differ in two words, the one without id in one from each.
    words = [f"w{i}" for i in range(60)]
    between = [*words[:10], "new", *words[11:]]
    texts = [(1, words), (None, between), (None, between), (2, [*between[:40], "odd", *between[41:]]), (3, ["other"] * 9)]
    found = near_copies.near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string"), 4, 85)
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == {(1, 1): 1, (None, 1): 2, (2, 1): 1, (3, 3): 1}


def test_shards_are_equal_and_complete(made_up, made_up_texts):
    rows = sharding.shard_rows(made_up, 8).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in made_up_texts)
    for shard, group in itertools.groupby(sorted(rows, key=lambda r: (r.shard, r.slot)), lambda r: r.shard):
        slots = [r.slot for r in group]
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 8, len(rows) // 8 + 1), shard


def test_matrix_rows_add_up_and_follow_the_law():
    ends, sizes = np.cumsum([30, 0, 50, 20]), np.array([40, 60])
    rows = np.array([[sharding.matrix_row(ends, sizes, p, seed) for p in range(4)] for seed in range(400)])
    assert (rows.sum(axis=1) == sizes).all() and (rows.sum(axis=2) == [30, 0, 50, 20]).all()
    assert rows[:, 0, 0].mean() == pytest.approx(12, abs=0.5)
    draws = [sharding.hypergeometric(np.random.default_rng(s), 10**9, 10**9, 1000) for s in range(300)]
    assert np.mean(draws) == pytest.approx(500, abs=5) and np.std(draws) == pytest.approx(15.8, rel=0.2)


def test_rule_features_and_verdicts(spark, made_up, made_up_texts):
    found = {}
    trusted = spark.createDataFrame([(i,) for i in range(0, 120, 2)], "doc_id long")
    for r in quality.judge_quality(made_up, trusted).collect():
        found.setdefault(r.doc_id, r)
    for doc, text in made_up_texts:
        words = SPACED.findall(text or "")
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(grams)
        again = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.kept and r.base_failed)


def test_all_trusted_documents_are_learned_from(spark):
    # Made-up texts.  Only the last of many good ones, in the order of their hashes, have a word of their own.
    good = spark.range(10_500).selectExpr("id doc_id", "if(row_number() over (order by xxhash64(id), id) > 10000, 'rare rare', 'word word') text")
    other = spark.range(20_000, 20_400).selectExpr("id doc_id", "repeat('noise ', 30) text")
    found = quality.judge_quality(good.union(other), good.select("doc_id")).where("doc_id < 20000")
    assert found.selectExpr("min(score)").first()[0] > 0


def test_trusted_ids_are_not_sent_whole_to_every_task(spark):
    ids = spark.range(10).withColumnRenamed("id", "doc_id")
    found = quality.marked(spark.range(20).selectExpr("id doc_id", "'some text' text"), ids)
    assert sorted((r.doc_id, r.trusted) for r in found.collect()) == [(i, 1 if i < 10 else None) for i in range(20)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://b.com/1"), (3, "HTTP://B.com/2#x"), (4, None), (5, "no address"),
                                   (6, "http://c.com/ok/1"), (7, "http://b.com/1")], "page_id long, url string")
    links = spark.createDataFrame([("http://b.com/1", "http://z.com"), ("http://z.com", "http://a.net/x"), (None, "x"),
                                   ("HTTP://B.com/2#x", "http://c.com/ok/1"), ("http://c.com/ok/1", "http://a.net/y")],
                                  "source string, target string")
    found = urls.judge_urls(pages, links, {"net/": "block", "c.com/ok": "allow"}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (found[2].host, found[2].path, found[3].host, found[4].path) == ("b.com", "/2", "", "")
    html = "<LINK href='https://a.org/1' rel=canonical><meta http-equiv=refresh content='0; url=http://b.org/2'>"
    page = spark.createDataFrame([("http://x.org", html), ("http://y.org", None)], "url string, html string")
    assert {r.target for r in urls.page_links(page).collect()} == {"https://a.org/1", "http://b.org/2"}


def test_addresses_that_differ_only_in_form_are_aliases(spark):
    pages = spark.createDataFrame([(1, "https://B.com/1?utm_source=feed&page=2&gclid=7#top"), (2, "http://b.com/1?page=3"), (3, "http://b.com/1")],
                                  "page_id long, url string")
    links = spark.createDataFrame([("http://b.com/1?page=2", "http://a.net/x")], "source string, target string")
    found = urls.judge_urls(pages, links, {"net/": "block"}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow"]


def test_pages_inherit_blocks_from_their_own_aliases_only(spark, sf001):
    # These pages name no other address, and those that differ only in form fit the same rules.
    verdicts = jobs.url_verdicts(spark, sf001).where("rule is null")
    assert verdicts.where("verdict = 'block'").count() == 0 < verdicts.count()


def test_large_groups_of_aliases(spark):
    # Made up: 5000 pages redirect to one another in a chain and a star, and one of them is blocked.
    pages = spark.range(5000).selectExpr("id as page_id", "concat('http://s', id, '.com/') as url")
    chain = spark.range(40).selectExpr("concat('http://s', id, '.com/') as source", "concat('http://s', id + 1, '.com/') as target")
    star = spark.range(41, 4000).selectExpr("concat('http://s', id, '.com/') as source", "'http://s7.com/' as target")
    found = urls.judge_urls(pages, chain.union(star), {"s40.com/": "block"})
    assert found.where("verdict = 'block' and page_id < 4000").count() == 4000 == found.where("verdict = 'block'").count()
    # An explicit permission anywhere in the group comes first.
    found = urls.judge_urls(pages, chain.union(star), {"s40.com/": "block", "s9.com/": "allow"})
    assert [r.page_id for r in found.where("verdict = 'block'").collect()] == [40]


def test_declared_tags_are_one_language(spark):
    texts = [(i, f"the weather of the day {i}", tag, "a") for i, tag in enumerate(["en", "EN", "en-US", " en_gb ", "english!", None] * 20)]
    found = languages.identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    assert {r.language for r in found.collect()} == {"en"}


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id a", "id + 1 b").union(spark.sql("select 100L, 101L union all select null, 1L"))
    found = connected_components(edges, Scratch(spark, "test"))
    assert Counter(r.component for r in found.collect()) == {0: 41, 100: 2}


def test_licenses(spark):
    mit = dict((name, t) for name, t in licenses.TEMPLATES if len(t) > 500)["MIT"]
    rows = [(1, "Some prose.\nReleased under the MIT license\nMore."), (2, "x\n" + mit.upper() + "\ny"), (3, None), (4, "the license of the mit")]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [[x.license for x in found[i].licenses] for i in (1, 2, 3, 4)] == [["MIT"], ["MIT"], [], []]
    assert (found[1].licenses[0].first_line, found[2].licenses[0].lines) == (1, len(mit.split("\n")))


def test_licenses_within_lines(spark):
    # Made-up documents whose notices share their line with other words.
    mit = dict((name, t) for name, t in licenses.TEMPLATES if len(t) > 500)["MIT"]
    prose = "some words before and after the notice " * 20
    rows = [(1, "Title\n" + prose + "Released under the MIT License. See the LICENSE file for details. " + prose),
            (2, prose + " ".join(mit.split()) + " " + prose), (3, prose + "Licensed under the Apache License, Version 1.1. " + prose),
            (4, "Copyright A. Licensed under CC BY-NC 4.0, and\nreleased under the MIT\nLicense by B.")]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [[(x.license, x.dice, x.first_line, x.lines) for x in found[i].licenses] for i in (1, 2, 3, 4)] == [
        [("MIT", 1, 1, 1)], [("MIT", 1, 0, 1)], [], [("CC-BY-NC-4.0", 1, 0, 1), ("MIT", 1, 1, 2)]]


def test_base_scores_and_held_out_texts(documents):
    found = by_id(scoring.score_texts(documents))
    texts = [(r.doc_id, [*lower(r.text).encode().split(), b""]) for r in documents.select("doc_id", "text").collect()]
    count = Counter(w for i, words in texts if zlib.crc32(str(i).encode()) % 10 for w in words)
    total = sum(count.values())
    for doc, words in texts:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert found[doc].base_score == pytest.approx(base, rel=1e-9)
        assert (found[doc].n_tokens, found[doc].n_known) == (len(words), sum(count[w] > 0 for w in words))
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.98


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    n = scoring.STATES
    model = scoring.Model(rng.random(n), rng.random((n, n)), rng.random((n, scoring.SYMBOLS)))
    text = np.array([5, 9, 5, 2])
    paths = sum(model.first[p[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(p))
                * math.prod(model.emits[s, x] for s, x in zip(p, text, strict=True)) for p in itertools.product(range(n), repeat=4))
    assert model.log10([text[:1], text])[1] == pytest.approx(math.log10(paths))


def test_training_cuts_each_text_on_its_own():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 9, n) for n in (1, 3, 64, 65, 128, 200, 1)]
    pieces = sorted((bool(o), tuple(x[:, i])) for x, opens in scoring.stretches(texts) for i, o in enumerate(opens))
    assert pieces == sorted((at == 0, tuple(t[at:at + 64])) for t in texts for at in range(0, len(t), 64))
    model = scoring.Model.start(rng.random(scoring.SYMBOLS))
    together, apart = (sum(model.expected(*part) for group in groups for part in scoring.stretches(group)) for groups in ([texts], [[t] for t in texts]))
    assert together == pytest.approx(apart)
    # Every text has one first state, every word one state and one symbol.
    assert together[:scoring.STATES].sum() == pytest.approx(len(texts))
    assert together[-scoring.STATES * scoring.SYMBOLS:].sum() == pytest.approx(sum(map(len, texts)))


@pytest.mark.parametrize("bound", [1, 3, 7, 1000])
def test_common_words_are_the_most_frequent(spark, bound):
    counts = {word: 1000 // (word + 1) for word in range(300)}
    found = scoring.commonest(spark.createDataFrame(list(counts.items()), "word long, n long"), bound)
    assert len(found) <= bound and dict(found.itertuples(index=False)) == dict(list(counts.items())[:len(found)])
    assert len(found) == min(bound, 300)


def test_languages_without_the_declared_one(documents):
    found = languages.identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id")
    right, kept, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("kept").cast("int")), F.count("*")).first()
    assert right > 0.98 and kept > 0.99 and total == documents.count()


def test_rare_languages_are_learned(spark, monkeypatch):
    # Made-up texts: one language in two of 2000 documents, far fewer than the model samples of the other.
    monkeypatch.setattr(languages, "SAMPLE", 50)
    rows = [(i, f"the weather of the day {i} is rather mild", "en", "a") for i in range(2000)]
    rows += [(i, "zwyczajny szczyt przyszłości wrzszczy", "pl", "b") for i in (5000, 5001)] + [(6000, "123", "xx", "a")]
    found = by_id(languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {found[i].language for i in range(2000)} == {"en"}
    assert [found[i].language for i in (5000, 5001, 6000)] == ["pl", "pl", None]


@pytest.mark.parametrize("job", [packing.tokenize, repeats.cut_repeats, near_copies.near_copies, sharding.shard_rows, scoring.score_texts,
                                 licenses.find_licenses])
def test_empty_table(spark, job):
    empty = spark.createDataFrame([], "doc_id long, text string")
    args = (os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER),) if job is packing.tokenize else ()
    assert job(empty, *args).count() == 0
