"""Retail jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import retail
from tests.conftest import assert_matches_sql, duck

CASES = [
    (retail.top_products_by_count, retail.TOP_PRODUCTS_BY_COUNT_SQL),
    (retail.item_type_share, retail.ITEM_TYPE_SHARE_SQL),
    (retail.top_shop_by_count, retail.TOP_SHOP_BY_COUNT_SQL),
    (retail.top_shop_by_revenue, retail.TOP_SHOP_BY_REVENUE_SQL),
    (retail.top_paypal_area, retail.TOP_PAYPAL_AREA_SQL),
    (retail.top_products_per_area, retail.TOP_PRODUCTS_PER_AREA_SQL),
    (retail.lowest_revenue_area, retail.LOWEST_REVENUE_AREA_SQL),
    (retail.stock_shortfall, retail.STOCK_SHORTFALL_SQL),
    (retail.purchase_price_summary, retail.PURCHASE_PRICE_SUMMARY_SQL),
    (retail.area_payment_counts, retail.AREA_PAYMENT_COUNTS_SQL),
    (retail.stock_days_of_cover, retail.STOCK_DAYS_OF_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(job(spark, d), sql, d)


def test_parse_count(spark):
    from kestrel.functions.parse import parse_count

    vals = [" 12 ", "12.0", "-3", "n/a", "", None, "1.5", "12.00"]
    df = spark.createDataFrame([(v,) for v in vals], "q string")
    got = [r[0] for r in df.select(parse_count(F.col("q"))).collect()]
    assert got == [12, 12, -3, None, None, None, None, None]


def test_approx_distinct_products_within_bounds(spark, sf001):
    got = {r.shop_id: r.n_products_approx for r in retail.approx_distinct_products_per_shop(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            "SELECT shop_id, count(DISTINCT product_id) FROM purchases GROUP BY shop_id"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errs = [abs(got[s] - exact[s]) / exact[s] for s in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[s] == 1 for s in exact if exact[s] == 1)


def test_approx_quantiles_rank_bound(spark, sf001):
    got = retail.approx_price_quantiles_by_item_type(spark, sf001).collect()
    con = duck(sf001)
    for r in got:
        cond = "item_type_n IS NULL" if r.item_type is None else f"item_type_n = '{r.item_type}'"
        prices = sorted(
            x[0] for x in con.execute(
                "WITH p AS (SELECT purchase_id, max(price) AS price, lower(trim(max(item_type))) AS item_type_n "
                f"FROM purchases GROUP BY purchase_id) SELECT price FROM p WHERE price IS NOT NULL AND {cond}"
            ).fetchall()
        )
        n = len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_purchases_ingest_rerun_is_stable(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = retail.purchases_ingest(spark, odd, out)
    n1 = first.count()
    second = retail.purchases_ingest(spark, odd, out)
    assert second.count() == n1
    assert second.select("purchase_id").distinct().count() == n1
    assert second.where("price IS NULL").count() == 0
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.where("price IS NOT NULL").count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_daily_revenue_matches_sql(spark, tables, request, tmp_path):
    d = request.getfixturevalue(tables)
    assert_matches_sql(retail.shop_daily_revenue_by_area(spark, d, str(tmp_path)), retail.SHOP_DAILY_REVENUE_BY_AREA_SQL, d)
