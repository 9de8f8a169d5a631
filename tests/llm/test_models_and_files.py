"""Trained operators by held-out accuracy, and files by round trips, on small
invented rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, language, reshard, toxicity, urlfilter, warc

DOCS = "doc_id long, text string, lang string"


def made_up(syllables: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "the an re ing st", "bb": "der ein sch ung ü", "cc": "los que ción ra ñ"}
    rows = [(i, made_up(kinds[k], 5 + i % 60, i), k) for i, k in zip(range(240), itertools.cycle(kinds))]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, " 12 !?\n", "cc"), (903, "the anre ingst", None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    network = language.learn_languages(docs, F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r for r in language.identify_languages(docs, network).collect()}
    held_out = [(i, k) for i, _, k in rows if i % 4 == 2]
    assert np.mean([got[i].lang_pred == k for i, k in held_out]) >= 0.95
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())


def test_rare_language_with_short_texts_only(spark):
    kinds = {"aa": "the an re ing st", "bb": "der ein sch ung ü"}
    rows = [(i, made_up(kinds[k], 40, i), k) for i, k in zip(range(1200), itertools.cycle(kinds))]
    rows += [(2000 + i, made_up("los que ción ra ñ", 5, i)[:50], "cc") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    network = language.learn_languages(docs, F.col("doc_id") % 3 != 0, sample=60)
    assert network.classes == ["aa", "bb", "cc"]
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, network).collect()}
    assert np.mean([got[i] == "cc" for i in range(2001, 2040, 3)]) >= 0.9
    assert np.mean([got[i] == k for i, _, k in rows[:1200]]) >= 0.95


def test_chain_marginals_by_enumeration():
    rng = np.random.default_rng(1)
    signal, steps = rng.normal(size=9), rng.normal(size=(2, 2))

    def brute(e):
        weights = {y: np.exp(np.dot(e, y) + sum(steps[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=len(e))}
        return sum(w * np.array(y) for y, w in weights.items()) / sum(weights.values())

    got = toxicity.marginals(signal, np.array([0] * 5 + [1] * 4), steps)
    assert got == pytest.approx(np.r_[brute(signal[:5]), brute(signal[5:])])


def test_slopes_by_numerical_differentiation():
    rng = np.random.default_rng(2)
    signal, steps = rng.normal(size=7), rng.normal(size=(2, 2))
    doc, truth = np.array([0] * 4 + [1] * 3), np.array([0, 1, 1, 0, 1, 0, 0])

    def likelihood(signal, steps):
        total = 0.0
        for part in (slice(0, 4), slice(4, 7)):
            raw = lambda y: np.dot(signal[part], y) + sum(steps[a, b] for a, b in zip(y, y[1:]))
            total += raw(truth[part]) - np.log(sum(np.exp(raw(y)) for y in itertools.product((0, 1), repeat=len(truth[part]))))
        return total

    of_signal, of_steps = toxicity.slopes_of_likelihood(signal, doc, steps, truth)
    for got, point, value in ((of_signal, signal, lambda x: likelihood(x, steps)), (of_steps, steps, lambda x: likelihood(signal, x))):
        for at in np.ndindex(point.shape):
            nudge = np.zeros(point.shape)
            nudge[at] = 1e-5
            assert got[at] == pytest.approx((value(point + nudge) - value(point - nudge)) / 2e-5, abs=1e-6)


def test_toxicity_of_odd_rows(spark):
    """No table or labels, repeated rows, clashing columns and a very long made-up text."""
    rows = [(1, "zorgle " * 90_000, "aa", 1), (2, "the an", "aa", 2), (2, "the an", "aa", 2), (3, None, None, None), (None, "zorgle", "aa", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    tagger = toxicity.learn_tagger(docs, labels, F.lit(True))
    assert sorted((r.doc_id or 0) for r in toxicity.score_toxicity(docs, tagger).collect()) == [0, 1, 2, 2, 3]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_tagger(docs.limit(0), labels, F.lit(True))).count() == 0
    assert len({r.score for r in toxicity.score_toxicity(docs, toxicity.learn_tagger(docs, labels.limit(0), F.lit(True))).collect()}) == 1


def test_toxic_words_of_held_out_texts(spark):
    """The insults are made-up words."""
    rows = []
    for i in range(400):
        words = made_up("the an re ing st", 40, i).split()
        if i % 3 == 0:
            words[i % 40] = "Zorgle" + ("!" if i % 2 else "")
        rows.append((i, " ".join(words), "aa"))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, *_ in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_tagger(docs, labels, F.col("doc_id") % 5 != 0)).collect()}
    assert len(got) == 402 and got[900].score < 0.5 and got[901].span_starts == []
    for i, text, _ in rows:
        assert (got[i].score >= 0.5) == (i % 3 == 0)
        assert [text[a:b] for a, b in zip(got[i].span_starts, got[i].span_ends)] == (["Zorgle"] if i % 3 == 0 else [])


def test_every_telling_word_is_learned():
    """Long texts with a made-up insult in each window, and rarer ones in three texts each."""
    texts = [made_up("the an re ing st", 1280, i).split() for i in range(150)]
    for i, words in enumerate(texts):
        words[::64] = ["zorgle"] * 20
        words[64 * (i % 19) + 30] = f"{i % 50}quib"
    clean = [made_up("the an re ing st", 10, 1000 + i) for i in range(1350)]
    tagger = toxicity.fit_tagger([" ".join(w).encode() for w in texts] + [t.encode() for t in clean], np.repeat([1, 0], [150, 1350]))
    insults = toxicity.read_words([" ".join(["zorgle", *(f"{i}quib" for i in range(50))]).encode()]).features[:, 0]
    assert np.isin(insults, tagger.features).all()
    assert (tagger.weights[np.searchsorted(tagger.features, insults)] > 0).all()


def test_leaks_and_paraphrases(spark):
    syllables = "the an re ing st wo ne ka"
    items = [(i, made_up(syllables, 20 + i, 5000 + i)) for i in range(20)] + [(98, None), (99, "")]
    rows = [(i, made_up(syllables, 300, i), "aa") for i in range(60)]
    for i, (_, item) in enumerate(items[:20]):
        words = item.split()
        if i % 2:
            words[5] = words[11] = "other"  # a light paraphrase
        rows.append((1000 + i, f"{made_up(syllables, 90, 700 + i)} {' '.join(words).upper()}. {made_up(syllables, 50, 800 + i)}", "aa"))
    docs = spark.createDataFrame([*rows, (2000, None, None), (2001, "", None)], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, int(r.item)) for r in found.collect()} == {(1000 + i, i) for i in range(20)}


def test_the_cosine_loses_hardly_any_paraphrase(spark, monkeypatch):
    """Made-up items with every sixth word replaced, with and without the latent search."""
    syllables = "the an re ing st wo ne ka"
    items = [(i, made_up(syllables, 12 + i, 3000 + i)) for i in range(50)]
    rows = []
    for i, (_, item) in enumerate(items):
        words = item.split()
        words[i % 6 :: 6] = made_up(syllables, len(words[i % 6 :: 6]), 4000 + i).split()
        rows.append((i, f"{made_up(syllables, 70 + i, i)} {' '.join(words)} {made_up(syllables, 90, 100 + i)}", "aa"))
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    monkeypatch.setattr(decontaminate, "least_cosines", lambda items, *rest: np.full(len(items), -2.0))
    every = {(r.doc_id, r.item) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found <= every and len(every) >= 45 and len(found) >= 0.9 * len(every)


def test_leaks_among_words_of_other_items(spark):
    """Made-up items with a third of their words left out, each between words of all
    other items, in a corpus whose other texts hold hardly any of these words."""
    items = [made_up("the an re ing st", 12, 3000 + i).split() for i in range(40)]
    others = [w for item in items for w in item]
    rng = np.random.default_rng(5)
    rows = [(100 + i, f"{made_up('lo mi du', 300, i)} {others[i % 7]}", "aa") for i in range(600)]
    for i, item in enumerate(items):
        around = rng.choice(others, 120).tolist()
        rows.append((i, " ".join(around[:60] + [w for k, w in enumerate(item) if k % 3] + around[60:]), "aa"))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, int(r.item)) for r in decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), benchmark, min_answered=0.0).collect()}
    assert {(i, i) for i in range(40)} <= found


def test_latent_bound_is_never_too_low():
    """What texts really share with items, against what the latent space lets them share."""
    rng = np.random.default_rng(3)
    weights = rng.uniform(0.1, 5, 60)
    items = [rng.integers(0, 60, 12).tolist() for _ in range(30)]
    held = (rng.random((200, 60)) < 0.3).astype(float)
    basis = np.linalg.qr(rng.normal(size=(60, 8)))[0]
    highest = decontaminate.highest_cosines(held, weights, basis, *decontaminate.latent_items(items, weights, basis))
    least = decontaminate.least_cosines(items, weights, 0.5)
    for i, words in enumerate(items):
        terms = np.unique(words)
        cosine = np.linalg.norm(held[:, terms] * weights[terms], axis=1) / np.linalg.norm(weights[terms])
        assert (cosine <= highest[:, i] + 1e-9).all()
        assert (cosine[held[:, words].mean(axis=1) >= 0.5] >= least[i] - 1e-9).all()


def test_leaks_of_odd_rows(spark):
    """Repeated rows, clashing columns, a very long made-up text, and no documents."""
    item = made_up("lo mi", 20, 7)
    rows = [(1, item, 1, "x")] * 2 + [(2, "the an " * 100_000 + item, 2, "x"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int, terms string")
    benchmark = spark.createDataFrame([(5, item, "y")], "item_id long, text string, doc string")
    assert sorted(r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()) == [1, 1, 2]
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_items_that_share_all_their_words(spark):
    """Repeated items, and invented sums from one template and a few numbers."""
    numbers = ["wone", "twoka", "thene", "foust"]
    items = [f"what is {a} plus {b} or {b} minus {a}" for a in numbers for b in numbers] + ["rivers are blue or green"] * 5 + [made_up("lo mi", 30, 7)]
    texts = [made_up("the an re ing st wo ne ka", 200, i) for i in range(40)]
    copies = [f"{made_up('the an re ing st', 75 + i, 50 + i)} {item}. {made_up('the an re ing st', 60, 90 + i)}" for i, item in enumerate(items)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(copies + texts)], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, int(r.item)) for r in found}
    assert not any(r.doc_id >= len(items) for r in found)


def test_archives_with_records_inside_payloads(spark, tmp_path):
    rng = random.Random(1)
    signs = [warc.MAGIC, warc.BREAK, "x" * 50, "é", "Content-Length: 7\r\n", warc.MAGIC + "Content-Length: 3\r\n\r\nabc\r\n\r\n"]
    rows = [(i, f"http://a/\n{i}", "".join(rng.choice(signs) for _ in range(rng.randrange(40)))) for i in range(150)]
    rows += [(900, None, None), (901, "u", ""), (902, "u", rows[3][2]), (903, "u", rows[3][2])]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, _, html in rows:
        whole = first.setdefault(html or "", i)
        assert (got[i].payload, got[i].refers_to) == ((html or "", None) if whole == i else (None, str(whole)))
    assert len(got) == len(rows)


def test_cheapest_transfers():
    assert reshard.cheapest_transfers([10, 2, 0], [4, 4, 4]) == {(0, 0): 4, (1, 1): 2, (0, 1): 2, (0, 2): 4}
    far = [[0, 9, 9], [9, 0, 1], [9, 9, 0]]
    flow = reshard.cheapest_transfers([6, 6, 0], [4, 4, 4], far)
    assert sum(n for (_, new), n in flow.items() if new == 2) == 4
    with pytest.raises(ValueError):
        reshard.cheapest_transfers([1], [2])


def test_resharding_keeps_all_rows(spark, tmp_path):
    rows = [(i, "x" * (i * 7 % 90), i % 2) for i in range(400)] + [(999, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    reshard.write_shards(docs, str(tmp_path / "a"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    got = reshard.reshard(spark, str(tmp_path / "a"), str(tmp_path / "b"), "doc_id", size, 4).toPandas()
    assert sorted(got.doc_id) == sorted(i for i, *_ in rows)
    sizes = got.assign(n=got.text.fillna("").str.len() + 1).groupby("shard").n.sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 90  # the largest row


def test_url_rules_and_odd_addresses(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    rows = [(1, None), (2, "no address"), (3, "HTTP://A.Example.COM/en/x?y"), (4, "http://www.example.com/en/#t"), (5, "http://example.com?/en/"),
            (6, "a://b.com/x://c.org/"), (7, "http://notexample.com/en/"), (8, "http://com.org/")]
    got = {r.page_id: r for r in urlfilter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[i].rule for i in range(1, 9)] == [None, None, "example.com/en/", "www.example.com/en/", None, "com/", "com/", None]
    assert (got[3].host, got[3].path, got[3].verdict) == ("a.example.com", "/en/x", "block")
    assert (got[1].host, got[1].path, got[6].path) == ("", "", "/x://c.org/")


def test_repeated_pages_are_all_judged(spark):
    rows = [(1, "http://a.com/x")] * 3 + [(2, "http://b.org/İ/y")] * 2 + [(3, None)] * 2 + [(4, "http://a.com/x")]
    got = urlfilter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"com/": "allow"}).collect()
    assert sorted(r.page_id for r in got) == [i for i, _ in rows]


def test_latent_terms_hold_most_of_the_corpus(spark):
    texts = [made_up("the an re ing st wo", 64, i) for i in range(150)]
    words, doc = decontaminate.text_words([t.encode() for t in texts])
    hashes = np.unique(words)[::3]
    _, blocks, held = decontaminate.block_terms(decontaminate.Terms(hashes).of(words), doc, len(hashes))
    table = np.zeros((blocks.max() + 1, len(hashes)))
    table[blocks, held] = 1
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    best = np.square(np.linalg.svd(table, compute_uv=False)[:16]).sum()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    basis = decontaminate.latent_terms(decontaminate._encoded(docs, hashes), np.ones(len(hashes)), 16)
    assert np.square(table @ basis).sum() >= 0.9 * best
