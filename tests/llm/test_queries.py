"""The registered corpus jobs on small tables made up for the test."""

import base64
import hashlib
import os
import struct
import zlib
from collections import Counter

from tokenizers import Tokenizer

from kestrel.llm import queries

ROWS = [(i, f"Made-up text {i % 7}\nwith a second line", "aa", "s", 30) for i in range(60)] + [(60, None, None, None, None), (61, "", "aa", "s", 0)]


def documents(spark, folder, rows=ROWS):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_document_shards(spark, tmp_path):
    found = queries.document_shards(spark, documents(spark, tmp_path)).collect()
    texts = {i: (t or "").encode() for i, t, *_ in ROWS}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    for shard in range(16):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))


def test_repeated_rows_are_all_placed(spark, tmp_path):
    """Ids repeat with equal and with other texts."""
    rows = [r for i, r in enumerate(ROWS) for _ in range(1 + i % 3)] + [(5, "another text", "aa", "s", 12)]
    found = queries.document_shards(spark, documents(spark, tmp_path, rows)).collect()
    assert sorted((r.doc_id, r.text_crc32) for r in found) == sorted((i, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert len({(r.shard, r.slot) for r in found}) == len(rows)


def test_training_sequences_hold_added_tokens(spark, tmp_path):
    texts = ["a  <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", None]
    rows = [(i, t, "aa", "s", 1) for i, t in enumerate(texts)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in queries.training_sequences(spark, documents(spark, tmp_path, rows)).where("start = 0").collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert r.doc_tokens == len(ids)
        if r.length == len(ids):
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_jobs_on_an_empty_table(spark, tmp_path):
    folder = documents(spark, tmp_path, [])
    for job in (queries.document_shards, queries.document_copies, queries.document_lines, queries.document_quality, queries.document_tokens, queries.training_sequences):
        assert job(spark, folder).count() == 0, job.__name__


def test_page_archive(spark, tmp_path):
    """One payload holds what looks like the start of a record."""
    pages = [(3, "http://a.example/x", "same"), (1, "http://a.example/y", "same"), (2, None, None), (4, "http://b.example", "é WARC/1.0\r\nContent-Length: 5\r\n\r\nabc")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in queries.page_archive(spark, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_repeated_pages_each_get_a_record(spark, tmp_path):
    """Page 3 repeats as a revisit, page 1 as a response and with another payload."""
    pages = [(1, "u", "same")] * 2 + [(3, "u", "same")] * 3 + [(1, "u", "other"), (2, "u", "other")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in queries.page_archive(spark, str(tmp_path)).collect())
    assert found == {(1, 4, "response", None): 2, (3, 4, "revisit", 1): 3, (1, 5, "response", None): 1, (2, 5, "revisit", 1): 1}
