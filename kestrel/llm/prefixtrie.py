"""A trie of conversations: which openings they share, and totals of every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from kestrel.llm.storage import saved

#: Turns of a conversation that are put in order in one task.
PART = 1024
#: Conversation ids that are joined to one text before their digest is made.
LISTED = 1 << 14
KEY = ["k1", "k2"]


def numbered(turns: DataFrame, conv: str, order: list[str], name: str) -> DataFrame:
    """Add the place (from 1) of each row in its conversation.

    ``order`` begins with a long. Its values part long conversations, so that even
    one that holds much of the table is ordered by many tasks.
    """
    turns = turns.withColumn("_part", F.coalesce(F.floor(F.col(order[0]) / PART), F.lit(-(1 << 62))))
    earlier = W.partitionBy(conv).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    before = turns.groupBy(conv, "_part").count().withColumn("_before", F.sum("count").over(earlier)).where("_before > 0").drop("count")
    within = F.row_number().over(W.partitionBy(conv, "_part").orderBy(*order))
    return turns.withColumn("_within", within).join(before, [conv, "_part"], "left").withColumn(name, F.col("_within") + F.coalesce("_before", F.lit(0))).drop("_before", "_within")


def _xor(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b))


def read_paths(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """A row for each turn: ``conv``, ``depth``, the key of the opening that ends
    there and of the one before (128 bits each), and the turn's ``chars``.

    A key is the exclusive-or of a hash of each turn with its depth, so the keys of
    a long conversation are made in parts too. Texts aren't shuffled.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), text, role).alias("h2"), F.char_length(text).cast("long").alias("chars"),
    )
    rows = numbered(rows, "conv", ["turn", "h1", "h2"], "depth")
    rows = saved(rows.withColumns({"h1": F.xxhash64("depth", "h1"), "h2": F.xxhash64("h2", "depth")}), "turns")
    so_far = W.partitionBy("conv", "_part").orderBy("depth")
    earlier = W.partitionBy("conv").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = rows.groupBy("conv", "_part").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    parts = parts.select("conv", "_part", *[F.bit_xor(h).over(earlier).alias(f"b{h[1]}") for h in ("h1", "h2")]).where("b1 is not null")
    rows = rows.withColumns({k: F.bit_xor(f"h{k[1]}").over(so_far) for k in KEY}).join(parts, ["conv", "_part"], "left")
    rows = rows.withColumns({k: F.col(k).bitwiseXOR(F.coalesce(f"b{k[1]}", F.lit(0))) for k in KEY})
    return rows.select("conv", "depth", F.struct(*KEY).alias("key"), F.struct(_xor("k1", "h1").alias("k1"), _xor("k2", "h2").alias("k2")).alias("parent"), "chars")


def with_band(paths: DataFrame, band: int) -> DataFrame:
    """Add ``above``: the keys from the last depth that ``band`` divides to the
    parent. No conversation is held whole, only ``band`` of its turns."""
    inside = W.partitionBy("conv", F.floor((F.col("depth") - 1) / band)).orderBy("depth")
    return paths.withColumn("above", F.collect_list("parent").over(inside))


def subtree_sums(values: DataFrame, levels: list[DataFrame], band: int, sums: list[str]) -> DataFrame:
    """Sum up ``sums`` of each node and all below it.

    ``levels[0]`` has ``key``, ``depth`` and ``above`` of all but the root. First every node adds its
    values to its ancestors within its band of ``band`` depths, which completes the
    lowest bands. The tops of the bands are a tree themselves, ``levels[1]``, and are
    summed up in the same way; their totals then go to the ancestors in the band
    above. So a node is copied ``band`` times at most, and there are as many levels
    as the depth has digits to the base ``band``.
    """

    def handed_up(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("above").alias("key"), *sums)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in sums])

    placed = values.join(levels[0], "key", "left")
    below = handed_up(placed.where(F.col("depth") % band != 0))
    within = total(values.select("key", *sums).unionByName(below))
    if len(levels) == 1:
        return within
    within = saved(within, "band-sums")
    tops = levels[0].where(F.col("depth") % band == 0).select("key", "above")
    root = F.col("key") == F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"))
    of_tops = within.join(tops.select("key"), "key", "left_semi").unionByName(within.where(root))
    complete = subtree_sums(of_tops, levels[1:], band, sums)
    return total(within.unionByName(handed_up(complete.join(tops, "key"))))


def id_digests(ends: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of the ids ``conv`` that share it, in numerical order
    and parted by commas. The ids of a key stream through a hasher in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in (*batches, None):
            done: list[tuple] = []
            for k1, k2, ids in zip(*(c.to_pylist() for c in batch.columns[:3])) if batch is not None else [(None, None, "")]:
                if (k1, k2) != last:
                    if digest:
                        done.append((*last, digest.hexdigest()))
                    last, digest = (k1, k2), hashlib.sha256()
                    digest.update(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ([], [], []), (pa.int64(), pa.int64(), pa.string()))], names=[*KEY, "ends_sha256"])

    listed = ends.groupBy("key", F.floor(F.col("conv") / LISTED).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    listed = listed.select("key.*", "ids", "block").repartition(*KEY).sortWithinPartitions(*KEY, "block")
    return listed.mapInArrow(run, "k1 long, k2 long, ends_sha256 string").select(F.struct(*KEY).alias("key"), "ends_sha256")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", band: int = 8,
) -> DataFrame:
    """The trie of all conversations, a row for each distinct opening.

    Turns are ordered by ``turn_col``, null first, and turns that share a number by
    their content; a null role or text is an empty one, repeated rows are turns of
    their own, and turns without a conversation id are left out. ``conversations``
    may name more ids in ``conv_col``, of conversations without turns. The root is
    the opening without turns; without any conversation there are no rows.

    Returns ``conv_id`` (the smallest of the conversations with this opening, which
    with ``depth`` names the node), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (characters in the subtree that needn't be read again
    if each opening is read once) and ``ends_sha256`` (a digest of the ids of the
    conversations that end here).
    """
    nothing = F.struct(*[F.lit(0).cast("long").alias(k) for k in KEY])
    paths = saved(with_band(read_paths(turns, conv_col, turn_col, role_col, text_col), band), "paths")
    members = turns.select(F.col(conv_col).cast("long").alias("conv"))
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")))
    members = members.where("conv is not null").distinct()

    found = paths.groupBy("key").agg(
        F.min("conv").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.first("above").alias("above")
    )
    root = members.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(nothing.alias("key"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(found.schema["parent"].dataType).alias("parent"), "n_convs", F.lit(0).cast("long").alias("chars"), F.lit(None).cast(found.schema["above"].dataType).alias("above"))
    nodes = saved(found.unionByName(root), "nodes")
    children = saved(nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children")), "children")
    nodes = saved(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes")

    levels, tops = [nodes.where("depth > 0").select("key", "depth", "above")], paths
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    while deepest >= band:
        deepest //= band
        tops = tops.where(F.col("depth") % band == 0).select("conv", (F.col("depth") / band).cast("long").alias("depth"), "key", F.col("above")[0].alias("parent"))
        tops = saved(with_band(tops, band), "band-tops")
        levels.append(saved(tops.groupBy("key").agg(F.first("depth").alias("depth"), F.first("above").alias("above")), "bands"))
    values = nodes.select("key", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = subtree_sums(values, levels, band, ["n_leaves", "saved_tokens"])

    last = [F.max_by(F.col(f"key.{k}"), "depth").alias(k) for k in KEY]
    ends = members.select("conv", F.lit(0).alias("depth"), nothing.alias("key")).unionByName(paths.select("conv", "depth", "key"))
    ends = id_digests(ends.groupBy("conv").agg(*last).select("conv", F.struct(*KEY).alias("key")))

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(parents, "parent", "left").join(sums, "key").join(ends, "key", "left")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
