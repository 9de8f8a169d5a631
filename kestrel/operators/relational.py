"""Ranking, de-duplication and share operators.

Top-k uses ``orderBy().limit()``, which Spark plans as a distributed
``TakeOrderedAndProject``; per-group top-k uses a ``row_number`` filter, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so a hot
group sends only ``n`` rows per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must end in a unique key so ties
    are broken), numbered 1..k in ``rank_col``.

    The limit runs first as a distributed top-k; only the ``k`` survivors meet
    the numbering window.
    """
    cols = _order(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending priority)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of every key by ``order``. Unlike ``dropDuplicates``
    the survivor is deterministic."""
    return latest_per_key(df, keys, order)


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Second and later rows of every key by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn > 1").drop("_rn")


def share_within(df: DataFrame, count_col: str, group: Sequence[str] = (), share_col: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over ``group`` (over all rows when empty).

    Run it on aggregated rows: the window then sees one row per group value.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate results by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def stack_tagged(tag_col: str = "part", **parts: DataFrame) -> DataFrame:
    """Stack tables that may differ in columns, tagging each row with its part
    name so the parts can be separated again after joint processing."""
    out = None
    for name, d in parts.items():
        tagged = d.withColumn(tag_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def join_labels(features: DataFrame, labels: DataFrame, on: str = "id") -> DataFrame:
    """Attach labels to feature rows (inner equi-join on the id)."""
    return features.join(labels, on, "inner")
