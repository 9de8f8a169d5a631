"""Hard negatives by exact inner-product search in cover trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from kestrel.llm.storage import saved

#: Vectors of one tree at most, on average; their label is the same.
TREE = 1 << 17
#: A ball with so few vectors isn't split further.
LEAF = 64
#: From level to level the radius shrinks by this factor.
SHRINK = 1.3
#: Anchors that descend a tree side by side.
TOGETHER = 128
#: Scores are packed with a row's place in its tree, so they have to be smaller.
LARGEST = 1 << 45
NONE = np.iinfo(np.int64).min
FOUND = "anchor long, slot int, candidate long, score long"


@dataclass
class CoverTree:
    """Balls of vectors; those of a ball lie side by side in ``rows``."""

    ids: np.ndarray
    rows: np.ndarray
    place: np.ndarray  # rank of each row's id, from the largest
    first: np.ndarray  # of each ball
    last: np.ndarray
    radius: np.ndarray  # largest distance from the ball's first row to any of it
    children: list[list[int]]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Split the vectors into balls, level by level.

    A last component raises all norms to the largest one. Then near means a large
    inner product, and the distance from a ball's centre bounds the product of
    anything in it. The centres of a level are further apart than its radius, and
    each vector is in the ball of the first centre within that radius.
    """
    norms = np.square(vectors).sum(axis=1)
    rows = np.c_[vectors, np.sqrt(norms.max(initial=0) - norms)]
    order, first, last, radius, children = np.arange(len(ids)), [0], [len(ids)], [0.0], [[]]
    waiting = [(0, np.inf)] if len(ids) else []
    while waiting:
        ball, limit = waiting.pop()
        own = order[first[ball] : last[ball]]
        far = np.sqrt(np.square(rows[own] - rows[own[0]]).sum(axis=1))
        radius[ball] = float(far.max())
        if len(own) <= LEAF or not radius[ball]:
            continue
        limit = min(limit, radius[ball]) / SHRINK
        left, parts = own, []
        while len(left):
            near = np.square(rows[left] - rows[left[0]]).sum(axis=1) <= limit * limit
            parts.append(left[near])
            left = left[~near]
            if len(parts) >= LEAF and len(left) * LEAF > len(own) * len(parts):  # hardly any vectors are near each other
                parts += np.split(left, range(LEAF, len(left), LEAF))
                break
        order[first[ball] : last[ball]] = np.concatenate(parts)
        at = first[ball]
        for part in parts:
            children[ball].append(len(first))
            waiting.append((len(first), limit))
            first.append(at)
            at += len(part)
            last.append(at)
            radius.append(0.0)
            children.append([])
    ids = ids[order]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(-ids, kind="stable")] = np.arange(len(ids))
    return CoverTree(ids, vectors[order], place, np.array(first), np.array(last), np.array(radius), children)


def search_tree(tree: CoverTree, anchors: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows for each anchor and window of scores, bounds included.

    ``low`` and ``high`` are anchors x windows; a row whose id is the anchor's
    ``own`` doesn't count. The ball that promises the highest score comes first. An
    anchor leaves out balls whose bounds lie outside all its windows or below what
    it has found; the others are compared row by row. Returns anchor, window, row
    and score of what was found; equal scores are ordered by id.
    """
    n, windows = low.shape
    shift = max(1, int(len(tree.ids)).bit_length())
    best = np.full((n, windows, k), NONE)
    length = np.linalg.norm(anchors, axis=1)
    waiting: list[tuple] = []

    def wanted(most: np.ndarray, least: np.ndarray, who: np.ndarray) -> np.ndarray:
        worst = best[who].min(axis=2)
        enough = np.where(worst == NONE, low[who], np.maximum(low[who], worst >> shift))
        return ((most[:, None] >= enough) & (least[:, None] <= high[who])).any(axis=1)

    def offer(balls: list[int], who: np.ndarray) -> None:
        middle = anchors[who] @ tree.rows[tree.first[balls]].T
        for j, ball in enumerate(balls):
            reach = length[who] * tree.radius[ball] * (1 + 1e-9) + 1e-6
            most, least = middle[:, j] + reach, middle[:, j] - reach
            keep = wanted(most, least, who)
            if keep.any():
                heapq.heappush(waiting, (-float(most[keep].max()), ball, who[keep], most[keep], least[keep]))

    if len(tree.ids) and n:
        offer([0], np.arange(n))
    while waiting:
        _, ball, who, most, least = heapq.heappop(waiting)
        who = who[wanted(most, least, who)]
        if not len(who):
            continue
        if tree.children[ball]:
            offer(tree.children[ball], who)
            continue
        rows = slice(tree.first[ball], tree.last[ball])
        scores = (anchors[who] @ tree.rows[rows].T).astype(np.int64)
        packed = np.where(tree.ids[rows] == own[who, None], NONE, (scores << shift) + tree.place[rows])
        for w in range(windows):
            inside = (scores >= low[who, w, None]) & (scores <= high[who, w, None]) & (packed > best[who, w].min(axis=1)[:, None])
            some = np.flatnonzero(inside.any(axis=1))
            if len(some):
                both = np.c_[best[who[some], w], np.where(inside[some], packed[some], NONE)]
                best[who[some], w] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    anchor, window, at = np.nonzero(best != NONE)
    packed = best[anchor, window, at]
    by_place = np.empty(len(tree.ids), np.int64)
    by_place[tree.place] = tree.ids
    return anchor, window, by_place[packed & ((1 << shift) - 1)], packed >> shift


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; short rows end with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def search(candidates: DataFrame, anchors: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best candidates for every anchor and window, over all trees.

    ``candidates`` has ``tree``, ``id`` and ``vector``; ``anchors`` has these too,
    with a row for each tree to be searched, and ``low`` and ``high``. The rows of
    a tree meet in one task, its vectors first. They become a cover tree, past which
    the anchors stream, so a task holds one tree and a few anchors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, tree = None, [], None
        for batch in batches:
            trees = batch.column(0).to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(trees)) + 1, len(trees)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                if trees[a] != number:
                    number, parts, tree = trees[a], [], None
                queries = int(np.count_nonzero(rows.column(1).to_numpy(zero_copy_only=False)))
                if mine := len(rows) - queries:
                    parts.append((rows.column(2).slice(0, mine).to_numpy(), _matrix(rows.column(3).slice(0, mine), width)))
                if queries and parts:
                    tree, parts = build_tree(*(np.concatenate(x) for x in zip(*parts))), []
                for i in range(mine, len(rows) if tree else 0, TOGETHER):
                    some = rows.slice(i, TOGETHER)
                    own = some.column(2).to_numpy()
                    low, high = (np.array(some.column(c).to_pylist()) for c in (4, 5))
                    anchor, slot, candidate, score = search_tree(tree, _matrix(some.column(3), width), own, low, high, k)
                    arrays = [pa.array(own[anchor]), pa.array(slot, pa.int32()), pa.array(candidate), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "slot", "candidate", "score"])

    none = F.lit(None).cast("array<long>")
    rows = candidates.select("tree", F.lit(False).alias("asks"), "id", "vector", none.alias("low"), none.alias("high"))
    rows = rows.unionByName(anchors.select("tree", F.lit(True).alias("asks"), "id", "vector", "low", "high"))
    found = rows.repartition("tree").sortWithinPartitions("tree", "asks").mapInArrow(run, FOUND)
    rank = F.row_number().over(W.partitionBy("anchor", "slot").orderBy(F.desc("score"), "candidate"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vector_col`` holds lists of whole numbers, and a score is their inner product,
    which is exact. The positives of each row for which ``is_anchor`` holds are the
    ``positives`` other rows of its label with the highest scores. For each of them
    the result has the ``negatives`` best rows of other labels whose score is at
    least ``least_percent`` percent of the positive's and not above it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id.

    Rows without an id, label or vector, or with a null in it, take no part; short
    vectors end with zeros. Rows that repeat an id count once, with the smallest
    label and vector. Labels with many rows are split over several trees, and no row
    is left out. Squared lengths must stay below ``LARGEST``.
    """
    valid = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.where(valid).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row")
    )
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    if longest is not None and longest >= LARGEST:
        raise ValueError("the vectors are too long for exact scores")

    parts = rows.groupBy("label").agg(F.ceil(F.count("*") / TREE).alias("parts"))
    parts = saved(parts.withColumn("until", F.sum("parts").over(W.orderBy("label"))), "trees")  # a row for each label
    trees = parts.agg(F.max("until")).first()[0] or 0
    dealt = rows.join(parts, "label").withColumn("tree", F.col("until") - 1 - F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = saved(dealt.drop("anchor"), "candidates")
    anchors = rows.where("anchor").join(parts, "label").select("id", "vector", (F.col("until") - F.col("parts")).alias("own_first"), (F.col("until") - 1).alias("own_last"))
    anchors = saved(anchors, "anchors")

    all_scores = [F.array(F.lit(x).cast("long")).alias(name) for x, name in ((-LARGEST, "low"), (LARGEST, "high"))]
    of_label = anchors.select("id", "vector", F.explode(F.sequence("own_first", "own_last")).alias("tree"), *all_scores)
    liked = saved(search(dealt, of_label, width or 0, positives).select("anchor", "rank", F.col("candidate").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    windows = liked.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("liked")).select(
        F.col("anchor").alias("id"), F.transform("liked", lambda x: x["positive_score"]).alias("high")
    )
    # slots without a positive have an empty window
    filled = lambda c, x: F.slice(F.concat(c, F.array_repeat(F.lit(x).cast("long"), positives)), 1, positives)
    least = F.transform("high", lambda x: F.ceil(x * least_percent / 100).cast("long"))
    others = anchors.join(windows, "id").withColumns({"low": filled(least, LARGEST), "high": filled(F.col("high"), -LARGEST)})
    others = others.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(trees - 1, 0)).cast("long"))))
    others = others.where("tree < own_first or tree > own_last")
    found = search(dealt, others, width or 0, negatives).withColumnRenamed("rank", "place").withColumn("rank", F.col("slot") + 1)
    return found.join(liked, ["anchor", "rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("candidate").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
