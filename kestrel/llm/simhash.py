"""Near-duplicate documents by SimHash fingerprints and a ring of segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import saved

BITS = 64
#: Fingerprints compared with each other in one go; larger groups are split.
BLOCK = 1024


def fingerprint(text: bytes, words: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of a text: a bit is set if it is set in over
    half of the shingles' XXH64 values. A text without words has 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    if len(parts) <= words:
        return hashed(line, seed)
    hashes = np.array([hashed(line[a : b - 1], seed) for a, b in zip(starts, ends[words - 1 :])], ">u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 15):
        part = hashes[first : first + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py() or b"", words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc long, fingerprint long").withColumnRenamed("doc", id_col)


def segment_masks(segments: int) -> list[int]:
    """The ring: neighbouring bits in ``segments`` parts of nearly equal width."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def chain_filter(x: np.ndarray, distance: int, masks: list[int]) -> np.ndarray:
    """Which of the differences ``x`` can be within ``distance`` bits.

    If at most ``distance`` bits differ, then from some segment on, going round
    the ring, the first k segments differ in at most k times their share of
    ``distance``, for every k. The last k is the whole fingerprint, so it is left
    to the check of all bits.
    """
    counts = [np.bitwise_count(x & np.uint64(m)) for m in masks]
    passed = np.zeros(len(x), bool)
    for start in range(len(masks)):
        total, holds = np.zeros(len(x), np.uint8), np.ones(len(x), bool)
        for k in range(1, len(masks)):
            total += counts[(start + k - 1) % len(masks)]
            holds &= total <= k * distance // len(masks)
        passed |= holds
    return passed


def joined_labels(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """The smallest index reachable from each of n items over the pairs (a, b),
    starting from the labels that earlier pairs gave."""
    label = np.arange(n) if label is None else label
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def link_groups(group: np.ndarray, prints: np.ndarray, distance: int, masks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``distance`` bits in the same group
    connect: one a fingerprint at most. ``group`` is sorted.

    Each pass compares every row with the one ``step`` rows further. Groups that
    have become one component drop out, so near copies don't cost all pairs.
    """
    n = len(group)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    last = np.repeat(np.r_[first[1:], n], np.diff(np.r_[first, n]))
    rows, label, step = np.arange(n), np.arange(n), 1
    while len(rows := rows[rows + step < last[rows]]):
        other = rows + step
        apart = label[rows] != label[other]
        a, b = rows[apart], other[apart]
        x = prints[a] ^ prints[b]
        near = chain_filter(x, distance, masks)
        near[near] = np.bitwise_count(x[near]) <= distance
        label = joined_labels(n, a[near], b[near], label)
        if step % 8 == 0:
            split = np.maximum.reduceat(label, first) != np.minimum.reduceat(label, first)
            rows = rows[np.repeat(split, np.diff(np.r_[first, n]))[rows]]
        step += 1
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, distance: int = 4, segments: int = 6) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of column ``fingerprint``
    that connect all that lie within ``distance`` bits.

    With ``segments`` parts and ``distance`` differing bits at least ``segments -
    distance`` parts are equal. Each choice of so many parts is a key; only rows
    that share a key meet. Seven or eight segments mean more keys a row (35 or
    70 instead of 15) but longer ones, which pays from about 10**8 fingerprints.
    Keys with more than ``BLOCK`` rows are split into blocks that meet in pairs.
    """
    if segments <= distance:
        raise ValueError("segments must exceed distance")
    masks = segment_masks(segments)
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    chosen = [signed(sum(masks[i] for i in c)) for c in combinations(range(segments), segments - distance)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(chosen)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK)
    large = large.select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = keyed.join(large, "key", "left").select("fingerprint", "key", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.where("own <> other or blocks = 1")
    dealt = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in (*batches, None):
            if batch is not None:
                group = np.r_[group, batch.column(0).to_numpy()]
                values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            if not len(group):
                continue
            ready = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            a, b = link_groups(group[:ready], values[:ready], distance, masks) if ready else (values[:0], values[:0])
            group, values = group[ready:], values[ready:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("meeting").sortWithinPartitions("meeting", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4, segments: int = 6
) -> DataFrame:
    """The group of near copies of every document.

    Returns ``id_col``, ``fingerprint`` (a signed long) and ``component_id``, the
    smallest id that can be reached over fingerprints at most ``distance`` bits
    apart. Equal fingerprints are compared once. A null or empty text has
    fingerprint 0 and links like any other; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(groups, distance, segments))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = saved(rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
