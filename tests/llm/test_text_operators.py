"""Line removal, quality rules, near copies and packing on small invented rows,
against plain Python versions of what they promise."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from kestrel.llm import linededup, packing, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"
SHARED = "This made-up line stands in a good many of the texts."
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, blanks, repeats, shared lines and one long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "né", "ST"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(n))
    texts = [None, None, "", " ", "\n", "\n\n", "one", "<|endoftext|> a  b\t\n c "] + [text(rng.randint(1, 30)) for _ in range(40)]
    texts += [f"{text(2)}\n  {SHARED.upper()}\t\n{text(1)}" for _ in range(7)] + [SHARED] + [texts[20]] * 6 + [text(3000)]
    return [(i * 3, t, rng.choice(["aa", None]), rng.choice(["s", "t"]), "other") for i, t in enumerate(texts)]


def test_shared_lines_by_brute_force(spark, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    shared = {k: max(v) for k, v in held.items() if len(k) >= 40 and len(v) >= 5}
    assert key(SHARED) in shared
    got = linededup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert set(got.columns) == {"doc_id", "text", "lang", "source", "n_lines", "n_dropped"}
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_rows_count_as_one_document(spark):
    rows = [(i, f"{SHARED}\n{i}", "aa", "s", "") for i in (1, 2, 3)] * 2
    got = linededup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in got) == sorted((i, text, 0) for i, text, *_ in rows)


def test_quality_statistics_and_outliers(spark, rows):
    odd = [(10_000 + i, " ".join(f"ka{j}lo#$%" for j in range(80)), "aa", "s", "") for i in range(3)]  # made-up junk
    plain = [(20_000 + i, " ".join(f"ka{i}lo{j}" for j in range(60 + i)), "aa", "s", "") for i in range(30)]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows + odd + plain, SCHEMA)).collect()}
    for i, text, *_ in rows + odd + plain:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times, again, seen, repeats = Counter(windows), set(), set(), 0
        for k, w in enumerate(windows):
            again |= {k, k + 1, k + 2} if times[w] > 1 else set()
        for line in (text or "").split("\n"):
            repeats += bool(line in seen and re.search(r"[^\x20\x09-\x0D]", line))
            seen.add(line)
        r = got[i]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(again)]
        assert [r[c] for c in quality.STATISTICS] == want
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert not any(got[i].kept for i, *_ in odd)
    assert all(got[i].kept for i, *_ in plain)


def test_near_copies_by_brute_force(spark, rows):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("doc_id")
    prints = {i: fingerprint(text) for i, text, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    assert {i: int(np.int64(f).astype(np.uint64)) for i, f in got.fingerprint.items()} == prints
    assert got.component_id.to_dict() == root


def test_links_connect_all_within_distance(spark, monkeypatch):
    """Dense balls, chains and lone values; small blocks split the large groups."""
    rng = np.random.default_rng(2)
    center = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in center for a, b in rng.integers(0, 64, (12, 2))]
    values = np.unique(np.array([*map(int, center), *near], np.uint64))
    monkeypatch.setattr(simhash, "BLOCK", 5)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.near_links(frame).toPandas()
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    a, b = np.triu_indices(len(values), 1)
    close = np.bitwise_count(values[a] ^ values[b]) <= 4
    want = simhash.joined_labels(len(values), a[close], b[close])
    got = simhash.joined_labels(len(values), links.a.map(at).to_numpy(int), links.b.map(at).to_numpy(int))
    assert (want == got).all()


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), TOKENIZER, capacity=256).toPandas()
    for i, text, *_ in rows:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 256
    assert pieces.sequence_id.nunique() * 256 < 1.03 * pieces.length.sum() + 3 * 256


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert linededup.drop_shared_lines(none).count() == 0
    assert quality.judge_documents(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0
