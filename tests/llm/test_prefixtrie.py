"""The conversation trie against a plain Python version, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import prefixtrie
from kestrel.llm.prefixtrie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(own), len(n), min(members[n[:-1]]) if n else None, len(own), children[n], leaves[n], saved[n], digest(ends[n]))
        for n, own in members.items()
    }


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_by_brute_force(spark, band, monkeypatch):
    monkeypatch.setattr(prefixtrie, "PART", 4)  # so that some conversations have many parts
    monkeypatch.setattr(prefixtrie, "LISTED", 8)
    rng = random.Random(band)
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "a", "né"])) for _ in range(rng.randint(0, 9))] for c in range(-3, 120)}
    talks |= {c: [("user", "same")] * 40 for c in range(200, 240)} | {300: [("user", "same")] * 70}
    rows = [(c, i, role, text, "x", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    names = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), names, band=band).collect()
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert set(map(tuple, found)) == brute_force(talks)


def test_odd_rows(spark):
    rows = [(1, None, "user", None, "x", 1), (1, 0, None, "b", "x", 1), (1, 0, None, "b", "x", 1), (None, 1, "user", "c", "x", 1), (2, -5, "user", "", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    talks = {1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]}
    assert set(map(tuple, prefix_trie(turns).collect())) == brute_force(talks)
    assert prefix_trie(turns.limit(0)).count() == 0
