"""Jobs over the corpus tables. Each applies one operator with production
settings to its whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bytepairs, decontaminate, language, linededup, packing, quality, reshard, simhash, toxicity, urlfilter, warc
from kestrel.llm.storage import scratch_path
from kestrel.sources import read_table

#: Hosts and path starts with a known verdict.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHARDS = 16


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    stored = F.encode("payload", "UTF-8")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(F.col("record_type") == "response", F.octet_length(stored)).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", warc.sha1_base32(stored)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and shared lines of every document, and a digest of what is kept."""
    kept = linededup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents out in shards by their id, even the shards out, and list
    every document with its place."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    before, after = scratch_path(spark, "shards"), scratch_path(spark, "even-shards")
    laid_out = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int"))
    reshard.write_shards(laid_out, before)
    even = reshard.reshard(spark, before, after, "doc_id", size, SHARDS, laid_out.schema)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = even.select("doc_id", size.cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(reshard.PARTS)))
    placed = reshard.running_total(placed, "shard", ["part", "doc_id"], F.lit(1), "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urlfilter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    found = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumn("item_id", F.col("item").cast("long")).drop("item")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    tagger = toxicity.learn_tagger(docs, read_table(spark, data_dir, "labels"), fold != 0)
    scored = toxicity.score_toxicity(docs, tagger)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "span_starts", "span_ends")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    found = language.identify_languages(docs, language.learn_languages(docs, fold != 2))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    ranks = bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bytepairs.decode_documents(bytepairs.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
