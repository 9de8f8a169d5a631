"""Retail jobs over purchase events and stock counts.

Purchase events may be delivered twice (exact copies or later re-sends), so
every question counts a ``purchase_id`` once. Deduplication is a shuffle on
``purchase_id``, which spreads evenly even when one shop or product holds a
large share of the rows; the per-group aggregates after it are partial
(map-side) aggregates, so a hot shop or product never lands whole on one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.geo import longitude_area
from kestrel.functions.parse import normalize_category, parse_count
from kestrel.operators.relational import share_within, top_k, top_n_per_group
from kestrel.session import state_path
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table

MONEY = T.DecimalType(20, 2)


# ---------------------------------------------------------------- building blocks


def one_row_per_purchase(purchases: DataFrame, *cols: str) -> DataFrame:
    """One row per ``purchase_id`` with the requested columns, taken from its
    earliest delivery (a re-send may differ, e.g. lose a field).

    Deliveries of a purchase that were received at the same time are copies, so
    each column can be taken by itself. Numbers then need no sorting: a partial hash
    aggregate per task, one evenly spread shuffle. Selecting the columns first
    prunes the scan, and of a location only the longitude is ever used and read.
    """
    fields = [c for c in cols if c != "received_at"]
    earliest = [F.min_by("location.lon" if c == "location" else c, "received_at").alias(c) for c in fields]
    first = purchases.groupBy("purchase_id").agg(*earliest or [F.count("*")])
    return first.select("purchase_id", *[F.struct(F.col(c).alias("lon")).alias(c) if c == "location" else F.col(c) for c in fields])


def with_area(df: DataFrame, location_col: str = "location") -> DataFrame:
    """Add the longitude area of each row's location."""
    return df.withColumn("area", longitude_area(F.col(f"{location_col}.lon")))


def money_sum(col: str) -> F.Column:
    """Exact sum of two-decimal money, returned as a double; NULLs skipped and
    NULL when every value is NULL."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def valid_stock_counts(stock: DataFrame) -> DataFrame:
    """Stock counts whose quantity parses, with the quantity as a bigint."""
    return stock.withColumn("qty", parse_count(F.col("quantity"))).where(F.col("qty").isNotNull())


def current_stock(stock: DataFrame) -> DataFrame:
    """One row per product: its valid count with the latest ``counted_at``; on
    a tie, the smaller quantity."""
    valid = valid_stock_counts(stock)
    return valid.groupBy("product_id").agg(
        F.max_by(F.struct(F.col("qty").alias("quantity"), F.col("counted_at")),
                 F.struct(F.col("counted_at"), -F.col("qty"))).alias("cur")
    ).select("product_id", "cur.quantity", "cur.counted_at")


def purchases_per_product(purchases: DataFrame) -> DataFrame:
    """Number of distinct purchases of each product."""
    return one_row_per_purchase(purchases, "product_id").groupBy("product_id").agg(
        F.count("*").alias("n_purchases")
    )


def shortfall(counts: DataFrame, stock: DataFrame) -> DataFrame:
    """Products bought more often than their current stock."""
    return (
        counts.join(stock.select("product_id", "quantity"), "product_id")
        .where(F.col("n_purchases") > F.col("quantity"))
        .select("product_id", "n_purchases", "quantity",
                (F.col("n_purchases") - F.col("quantity")).alias("shortfall"))
    )


# ---------------------------------------------------------------- ingest


def clean_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw purchase events and split them into a clean table and a
    quarantine of purchases without a price.

    The earliest delivery of each ``purchase_id`` is kept. Categories are trimmed
    and lower-cased, the location is flattened and tagged with its area, and
    ``late`` marks deliveries more than 24 hours after the purchase.
    """
    others = ["product_id", "item_type", "shop_id", "price", "payment_type", "location", "purchased_at"]
    first = raw.groupBy("purchase_id").agg(F.min(F.struct("received_at", *others)).alias("r"))
    flat = first.select("purchase_id", "r.*")
    clean = flat.select(
        "purchase_id",
        "product_id",
        normalize_category(F.col("item_type")).alias("item_type"),
        "shop_id",
        "price",
        normalize_category(F.col("payment_type")).alias("payment_type"),
        F.col("location.lon").alias("lon"),
        F.col("location.lat").alias("lat"),
        longitude_area(F.col("location.lon")).alias("area"),
        "purchased_at",
        "received_at",
        F.to_date("purchased_at").alias("purchase_date"),
        (F.col("received_at") > F.col("purchased_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
    )
    return clean.where(F.col("price").isNotNull()), clean.where(F.col("price").isNull())


CLEAN_PURCHASE_COLUMNS = [
    "purchase_id", "product_id", "item_type", "shop_id", "price", "payment_type", "lon", "lat", "area",
    "purchased_at", "received_at", "purchase_date", "late",
]


def purchases_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw purchases with their declared schema, write the clean table
    partitioned by ``purchase_date`` and the quarantine beside it, and return the
    written clean table.

    Both writes replace their targets, so re-running (or re-running after a
    failure) yields the same table without duplicates.
    """
    out_dir = out_dir or state_path(spark, "purchases_ingest", data_dir)
    clean, quarantine = clean_purchases(read_table(spark, data_dir, "purchases"))
    write_table(clean, os.path.join(out_dir, "clean"), partition_by=["purchase_date"])
    write_table(quarantine, os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "clean")).select(*CLEAN_PURCHASE_COLUMNS)


# ---------------------------------------------------------------- questions


def top_products_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products (ties to the smaller product id)."""
    counts = purchases_per_product(read_table(spark, data_dir, "purchases"))
    return top_k(counts, [F.desc("n_purchases"), F.asc("product_id")], k).select(
        "rank", "product_id", "n_purchases"
    )


def item_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all purchases per product type (trimmed, lower-cased; NULL is a
    group of its own)."""
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "item_type")
    counts = p.groupBy(normalize_category(F.col("item_type")).alias("item_type")).agg(
        F.count("*").alias("n_purchases")
    )
    return share_within(counts, "n_purchases")


def top_shop_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop with the most purchases (ties to the smaller shop id)."""
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "shop_id")
    counts = p.groupBy("shop_id").agg(F.count("*").alias("n_purchases"))
    return counts.orderBy(F.desc("n_purchases"), "shop_id").limit(1)


def shop_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue of each shop: exact sum of prices, NULL prices skipped."""
    p = one_row_per_purchase(purchases, "shop_id", "price")
    return p.groupBy("shop_id").agg(money_sum("price").alias("revenue"))


def top_shop_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop that billed the most (shops without any price cannot win)."""
    rev = shop_revenue(read_table(spark, data_dir, "purchases"))
    return rev.where(F.col("revenue").isNotNull()).orderBy(F.desc("revenue"), "shop_id").limit(1)


def top_paypal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area where PayPal is used most (ties to the smaller area name)."""
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "payment_type", "location")
    paypal = p.where(normalize_category(F.col("payment_type")) == "paypal")
    counts = with_area(paypal).groupBy("area").agg(F.count("*").alias("n_paypal"))
    return counts.orderBy(F.desc("n_paypal"), "area").limit(1)


def top_products_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased products in each longitude area."""
    p = with_area(one_row_per_purchase(read_table(spark, data_dir, "purchases"), "product_id", "location"))
    counts = p.groupBy("area", "product_id").agg(F.count("*").alias("n_purchases"))
    top = top_n_per_group(counts, ["area"], [F.desc("n_purchases"), F.asc("product_id")], n)
    return top.select("area", "rank", "product_id", "n_purchases")


def area_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per longitude area."""
    p = with_area(one_row_per_purchase(purchases, "price", "location"))
    return p.groupBy("area").agg(money_sum("price").alias("revenue"))


def lowest_revenue_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area that billed the least (areas with no price do not compete)."""
    rev = area_revenue(read_table(spark, data_dir, "purchases"))
    return rev.where(F.col("revenue").isNotNull()).orderBy("revenue", "area").limit(1)


def shop_daily_revenue_by_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases and revenue per day, shop and area, the table behind dashboards.

    Late deliveries count on the day of purchase; purchases without a price don't
    count. The table replaces the last one and is read back.
    """
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "shop_id", "price", "location", "purchased_at")
    p = with_area(p.where(F.col("price").isNotNull()))
    daily = p.groupBy(F.to_date("purchased_at").alias("purchase_date"), "shop_id", "area").agg(
        F.count("*").alias("n_purchases"), money_sum("price").alias("revenue"))
    out = os.path.join(out_dir or state_path(spark, "shop_daily_revenue_by_area", data_dir), "daily")
    write_table(daily, out)
    return spark.read.schema("purchase_date date, shop_id bigint, area string, n_purchases bigint, revenue double").parquet(out)


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought more times than their current valid stock count.

    Both sides are aggregated to one row per product before the join, so the
    join never sees raw events; AQE broadcasts the smaller side only when its
    measured size is under the broadcast threshold.
    """
    counts = purchases_per_product(read_table(spark, data_dir, "purchases"))
    stock = current_stock(read_table(spark, data_dir, "stock_levels"))
    return shortfall(counts, stock)


def purchase_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of prices.

    One aggregate pass. Spark's exact ``percentile`` keeps a count per distinct
    value in each partial aggregate, so its memory grows with the number of
    distinct prices (bounded for two-decimal money), not with rows.
    """
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "price").where(F.col("price").isNotNull())
    out = p.agg(
        F.count("*").alias("n"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("stddev"),
        F.min("price").alias("min"),
        F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("price").alias("max"),
    )
    return out.select(
        "n", "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max",
    )


def approx_distinct_products_per_shop(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per shop with HyperLogLog++ sketches,
    merged map-side, so a hot shop costs one small sketch per task."""
    p = read_table(spark, data_dir, "purchases")
    return p.groupBy("shop_id").agg(F.approx_count_distinct("product_id", rsd).alias("n_products_approx"))


def approx_price_quantiles_by_item_type(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per product type, from
    mergeable quantile sketches (relative rank error 1/accuracy)."""
    p = one_row_per_purchase(read_table(spark, data_dir, "purchases"), "item_type", "price")
    p = p.where(F.col("price").isNotNull())
    q = p.groupBy(normalize_category(F.col("item_type")).alias("item_type")).agg(
        F.percentile_approx("price", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q")
    )
    return q.select("item_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def area_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and within-area share by area and payment type."""
    p = with_area(one_row_per_purchase(read_table(spark, data_dir, "purchases"), "payment_type", "price", "location"))
    agg = p.groupBy("area", normalize_category(F.col("payment_type")).alias("payment_type")).agg(
        F.count("*").alias("n_purchases"), money_sum("price").alias("revenue")
    )
    return share_within(agg, "n_purchases", ["area"]).select(
        "area", "payment_type", "n_purchases", "revenue", "share"
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what each exact retail question returns; tests compare the
# jobs above with them.

_DEDUP = """
  SELECT purchase_id, product_id, item_type, shop_id, price, payment_type, purchased_at, lon FROM (
    SELECT purchase_id, product_id, item_type, shop_id, price, payment_type, purchased_at, location.lon AS lon,
           row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) AS rn
    FROM purchases) WHERE rn = 1
"""

_AREA = """CASE WHEN lon <= -109.8768 THEN 'area #1' WHEN lon <= -32.9207 THEN 'area #2'
     WHEN lon <= 36.9976 THEN 'area #3' WHEN lon <= 103.2355 THEN 'area #4' ELSE 'area #5' END"""

TOP_PRODUCTS_BY_COUNT_SQL = f"""
WITH p AS ({_DEDUP}), c AS (SELECT product_id, count(*) AS n_purchases FROM p GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank, product_id, n_purchases FROM c)
SELECT * FROM r WHERE rank <= 10
"""

ITEM_TYPE_SHARE_SQL = f"""
WITH p AS ({_DEDUP}), c AS (SELECT lower(trim(item_type)) AS item_type, count(*) AS n_purchases FROM p GROUP BY 1)
SELECT item_type, n_purchases, n_purchases / (SELECT count(*) FROM p) AS share FROM c
"""

TOP_SHOP_BY_COUNT_SQL = f"""
WITH p AS ({_DEDUP})
SELECT shop_id, count(*) AS n_purchases FROM p GROUP BY shop_id ORDER BY n_purchases DESC, shop_id LIMIT 1
"""

TOP_SHOP_BY_REVENUE_SQL = f"""
WITH p AS ({_DEDUP}),
c AS (SELECT shop_id, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS revenue FROM p GROUP BY shop_id)
SELECT shop_id, revenue FROM c WHERE revenue IS NOT NULL ORDER BY revenue DESC, shop_id LIMIT 1
"""

TOP_PAYPAL_AREA_SQL = f"""
WITH p AS ({_DEDUP})
SELECT {_AREA} AS area, count(*) AS n_paypal FROM p WHERE lower(trim(payment_type)) = 'paypal'
GROUP BY 1 ORDER BY n_paypal DESC, area LIMIT 1
"""

TOP_PRODUCTS_PER_AREA_SQL = f"""
WITH p AS ({_DEDUP}), c AS (SELECT {_AREA} AS area, product_id, count(*) AS n_purchases FROM p GROUP BY 1, 2),
r AS (SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank,
             product_id, n_purchases FROM c)
SELECT * FROM r WHERE rank <= 3
"""

SHOP_DAILY_REVENUE_BY_AREA_SQL = f"""
WITH p AS ({_DEDUP})
SELECT CAST(purchased_at AS DATE) AS purchase_date, shop_id, {_AREA} AS area, count(*) AS n_purchases,
       CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM p WHERE price IS NOT NULL GROUP BY 1, 2, 3
"""

LOWEST_REVENUE_AREA_SQL = f"""
WITH p AS ({_DEDUP}),
c AS (SELECT {_AREA} AS area, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS revenue FROM p GROUP BY 1)
SELECT area, revenue FROM c WHERE revenue IS NOT NULL ORDER BY revenue, area LIMIT 1
"""

STOCK_SHORTFALL_SQL = f"""
WITH p AS ({_DEDUP}), c AS (SELECT product_id, count(*) AS n_purchases FROM p GROUP BY product_id),
v AS (SELECT product_id, counted_at,
             CAST(regexp_extract(trim(quantity), '^(-?[0-9]+)(\\.0)?$', 1) AS BIGINT) AS quantity
      FROM stock_levels WHERE regexp_full_match(trim(quantity), '-?[0-9]+(\\.0)?')),
s AS (SELECT product_id, quantity,
             row_number() OVER (PARTITION BY product_id ORDER BY counted_at DESC, quantity) AS rn FROM v)
SELECT c.product_id, n_purchases, quantity, n_purchases - quantity AS shortfall
FROM c JOIN s ON c.product_id = s.product_id AND s.rn = 1 WHERE n_purchases > quantity
"""

PURCHASE_PRICE_SUMMARY_SQL = f"""
WITH p AS ({_DEDUP})
SELECT count(price) AS n, avg(price) AS mean, CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS stddev,
       min(price) AS min, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM p WHERE price IS NOT NULL
"""

AREA_PAYMENT_COUNTS_SQL = f"""
WITH p AS ({_DEDUP}),
c AS (SELECT {_AREA} AS area, lower(trim(payment_type)) AS payment_type, count(*) AS n_purchases,
             CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS revenue FROM p GROUP BY 1, 2)
SELECT area, payment_type, n_purchases, revenue, n_purchases / sum(n_purchases) OVER (PARTITION BY area) AS share FROM c
"""

SHOP_HOURLY_REVENUE_SQL = f"""
WITH p AS (SELECT purchase_id, shop_id, price, purchased_at FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) AS rn FROM purchases) WHERE rn = 1)
SELECT shop_id, date_trunc('hour', purchased_at) AS hour_start, count(*) AS n_purchases,
       CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM p GROUP BY 1, 2
"""

STOCK_CURRENT_SQL = """
WITH v AS (SELECT DISTINCT product_id, counted_at,
             CAST(regexp_extract(trim(quantity), '^(-?[0-9]+)(\\.0)?$', 1) AS BIGINT) AS quantity
      FROM stock_levels WHERE regexp_full_match(trim(quantity), '-?[0-9]+(\\.0)?')),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY counted_at DESC, quantity) AS rn,
             count(*) OVER (PARTITION BY product_id) AS n_counts FROM v)
SELECT product_id, quantity, counted_at, n_counts FROM r WHERE rn = 1
"""


STOCK_DAYS_OF_COVER_SQL = f"""
WITH p AS (SELECT * FROM (SELECT purchase_id, product_id, purchased_at,
                                 row_number() OVER (PARTITION BY purchase_id ORDER BY received_at) AS rn FROM purchases) WHERE rn = 1),
s AS (SELECT product_id, quantity, counted_at FROM ({STOCK_CURRENT_SQL})),
d AS (SELECT CAST(max(purchased_at) AS DATE) AS last_day FROM purchases),
j AS (SELECT s.product_id, s.quantity, s.quantity - count(*) FILTER (WHERE p.purchased_at > s.counted_at) AS remaining,
             count(*) FILTER (WHERE CAST(p.purchased_at AS DATE) > (SELECT last_day FROM d) - 90) AS n_recent
      FROM s LEFT JOIN p USING (product_id) GROUP BY s.product_id, s.quantity)
SELECT *, CASE WHEN remaining <= 0 THEN 0.0 WHEN n_recent > 0 THEN remaining * 90.0::DOUBLE / n_recent END AS days_of_cover FROM j
"""


# ---------------------------------------------------------------- days of cover


def stock_days_of_cover(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """How many days each product's remaining stock lasts at its recent pace.

    What was sold since the last count is taken off it; the pace is that of the
    ``window_days`` days that end with the table's latest purchase. One row per
    product meets the purchases, so the join is a broadcast up to the session's
    size limit, and a skewed join that adaptive execution splits beyond it.
    """
    purchases, stock = read_table(spark, data_dir, "purchases"), current_stock(read_table(spark, data_dir, "stock_levels"))
    last_day = purchases.agg(F.to_date(F.max("purchased_at"))).first()[0]
    sold = one_row_per_purchase(purchases, "product_id", "purchased_at")
    recent = F.to_date("purchased_at") > F.date_sub(F.lit(last_day), window_days)
    pace = sold.where(recent).groupBy("product_id").agg(F.count("*").alias("n_recent"))
    since = sold.join(stock.select("product_id", "counted_at"), "product_id").where("purchased_at > counted_at")
    since = since.groupBy("product_id").agg(F.count("*").alias("n_since"))
    rows = stock.join(since, "product_id", "left").join(pace, "product_id", "left").select(
        "product_id", "quantity", (F.col("quantity") - F.coalesce("n_since", F.lit(0))).alias("remaining"),
        F.coalesce("n_recent", F.lit(0)).alias("n_recent"))
    cover = F.try_divide(F.col("remaining") * F.lit(float(window_days)), F.col("n_recent"))
    return rows.withColumn("days_of_cover", F.when(F.col("remaining") <= 0, 0.0).otherwise(cover))


# ---------------------------------------------------------------- current stock by merging batches


def merge_stock_counts(spark: SparkSession, batch: DataFrame, state_dir: str) -> DataFrame:
    """Merge one batch of raw stock counts into the current-stock state.

    The state is the set of distinct valid ``(product_id, counted_at, quantity)``
    counts; a batch appends only counts not yet present, so applying a batch
    twice, or an older batch later, changes nothing and the order of batches
    does not matter. Unparseable counts are appended to a quarantine the same
    way. Stores under ``current``, and returns, per product the latest valid count
    (the smaller quantity on a tie) and the number of distinct valid counts.
    """
    from kestrel.sources.fs import path_exists

    counts_path = os.path.join(state_dir, "counts")
    quarantine_path = os.path.join(state_dir, "quarantine")
    parsed = batch.withColumn("qty", parse_count(F.col("quantity")))
    valid = parsed.where(F.col("qty").isNotNull()).select(
        "product_id", "counted_at", F.col("qty").alias("quantity")
    ).distinct()
    invalid = parsed.where(F.col("qty").isNull()).select("product_id", "quantity", "counted_at").distinct()
    for new, path, keys in ((valid, counts_path, ["product_id", "counted_at", "quantity"]),
                            (invalid, quarantine_path, ["product_id", "counted_at", "quantity"])):
        if path_exists(spark, path):
            seen = spark.read.parquet(path)
            cond = [new[k].eqNullSafe(seen[k]) for k in keys]
            new = new.join(seen, cond, "left_anti")
        new.write.mode("append").parquet(path)
    log = spark.read.parquet(counts_path)
    rows = log.groupBy("product_id").agg(
        F.max_by(F.struct("quantity", "counted_at"), F.struct(F.col("counted_at"), -F.col("quantity"))).alias("c"),
        F.count("*").alias("n_counts"),
    ).select("product_id", "c.quantity", "c.counted_at", "n_counts")
    write_table(rows, os.path.join(state_dir, "current"))
    return spark.read.schema(rows.schema).parquet(os.path.join(state_dir, "current"))


def stock_current_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the stock-count table into the current-stock state kept under the
    shared state folder and return the current table."""
    state_dir = state_dir or state_path(spark, "stock_current_upsert", data_dir)
    return merge_stock_counts(spark, read_table(spark, data_dir, "stock_levels"), state_dir)
