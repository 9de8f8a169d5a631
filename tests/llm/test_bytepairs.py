"""Encoding and decoding against the tokenizer library, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import tiktoken

from kestrel.llm import bytepairs, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_units_and_merges_equal_the_library(ranks, library):
    signs = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "B", "é", "1", "٣", "!", "'s", "　", "😀", "中", "\x85", "\x1c", "\U000105c0", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(4000)] + ["ab" * 40_000, " " * 5000, ""]
    merges = bytepairs.PairMerges(ranks)
    ids, offsets, first = bytepairs.encode_texts([t.encode() for t in texts], merges)
    for i, text in enumerate(texts):
        own = slice(first[i], first[i + 1])
        assert ids[own].tolist() == library.encode_ordinary(text)
        assert bytepairs.decode_ids(ids[own], offsets[own], *merges.table) == text.encode()


def test_transitions_can_be_joined_in_any_order():
    functions, then, _ = bytepairs.transitions()
    n = len(functions)
    for f in range(n):
        for a in range(9):
            joined = functions[then[f, a]]
            assert (joined == functions[a][functions[f]]).all()


def test_part_of_the_ids_gives_part_of_the_text(spark, ranks):
    docs = spark.createDataFrame([(1, "Grüße aus der Stadt")], "doc_id long, text string")
    encoded = bytepairs.encode_documents(docs, ranks)
    row = encoded.first()
    part = encoded.selectExpr("doc_id", "slice(ids, 3, 2) ids", "slice(offsets, 3, 2) offsets")
    end = row["offsets"][4] if len(row["offsets"]) > 4 else None
    assert bytes(bytepairs.decode_documents(part, ranks).first()["decoded"]) == "Grüße aus der Stadt".encode()[row["offsets"][2] : end]


def test_odd_rows(spark, ranks):
    rows = [(1, None, "x"), (1, "", "x"), (2, "a b", "x"), (2, "a b", "x"), (None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bytepairs.decode_documents(bytepairs.encode_documents(docs, ranks), ranks).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"])) for r in found) == [(0, b"c"), (1, b""), (1, b""), (2, b"a b"), (2, b"a b")]
    assert bytepairs.encode_documents(docs.limit(0), ranks).count() == 0


def test_document_tokens(spark, tmp_path, library):
    texts = {1: "It's 5 o'clock, isn't it?\n\n ", 2: None, 3: "你好 world"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.document_tokens(spark, str(tmp_path)).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
