"""Stateful retail jobs: merged stock table and the two purchase streams."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from kestrel.plans import retail
from tests.conftest import assert_matches_sql, rows_of


def _split_table(src: str, dst_dir: str, name: str, parts: int, order: str | None = None) -> str:
    """Copy one table into a folder of ``parts`` files (optionally sorted), so a
    stream sees it as several micro-batches."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_stock_upsert_is_order_free_and_idempotent(spark, odd, tmp_path):
    src = os.path.join(odd, "stock_levels.parquet")
    stock = spark.read.parquet(src)
    a, b, c = stock.randomSplit([1.0, 1.0, 1.0], seed=7)
    s1 = str(tmp_path / "s1")
    for part in (a, b, c):
        retail.merge_stock_counts(spark, part, s1)
    cur1 = retail.merge_stock_counts(spark, b, s1)
    s2 = str(tmp_path / "s2")
    for part in (c, a, b, a):
        cur2 = retail.merge_stock_counts(spark, part, s2)
    assert rows_of(cur1) == rows_of(cur2) == rows_of(spark.read.parquet(os.path.join(s1, "current")))
    assert_matches_sql(cur1, retail.STOCK_CURRENT_SQL, odd)
