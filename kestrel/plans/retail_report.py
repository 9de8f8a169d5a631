"""The retail question set answered twice in one run: through the DataFrame
interface and as Spark SQL over registered views. Both answers land in one long
table, so any disagreement between the two shows up as differing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import retail
from kestrel.sources.tables import read_table

# Spark SQL over the views ``purchases`` and ``stock_levels``.
_SPARK_VIEWS = {
    "purchase_once": """
        SELECT purchase_id, r.product_id, r.item_type, r.shop_id, r.price, r.payment_type,
               CASE WHEN r.lon <= -109.8768 THEN 'area #1' WHEN r.lon <= -32.9207 THEN 'area #2'
                    WHEN r.lon <= 36.9976 THEN 'area #3' WHEN r.lon <= 103.2355 THEN 'area #4'
                    ELSE 'area #5' END AS area
        FROM (SELECT purchase_id, min(struct(received_at, product_id, item_type, shop_id, price, payment_type,
                                             location.lon AS lon)) AS r
              FROM purchases GROUP BY purchase_id)""",
    "stock_now": """
        SELECT product_id, c.quantity FROM (
          SELECT product_id, max_by(struct(q AS quantity), struct(counted_at, -q)) AS c FROM (
            SELECT product_id, counted_at,
                   CAST(regexp_extract(trim(quantity), '^(-?[0-9]+)(\\\\.0)?$', 1) AS BIGINT) AS q
            FROM stock_levels WHERE trim(quantity) RLIKE '^-?[0-9]+(\\\\.0)?$')
          GROUP BY product_id)""",
}

_SPARK_QUESTIONS = {
    "top_products_by_count": """
        SELECT row_number() OVER (ORDER BY n DESC, product_id) AS rank, CAST(product_id AS STRING) AS key,
               CAST(n AS DOUBLE) AS value
        FROM (SELECT product_id, count(*) AS n FROM purchase_once GROUP BY product_id ORDER BY n DESC, product_id LIMIT 10)""",
    "top_shop_by_count": """
        SELECT 1 AS rank, CAST(shop_id AS STRING) AS key, CAST(n AS DOUBLE) AS value
        FROM (SELECT shop_id, count(*) AS n FROM purchase_once GROUP BY shop_id ORDER BY n DESC, shop_id LIMIT 1)""",
    "top_shop_by_revenue": """
        SELECT 1 AS rank, CAST(shop_id AS STRING) AS key, v AS value FROM (
          SELECT shop_id, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS v FROM purchase_once
          GROUP BY shop_id HAVING v IS NOT NULL ORDER BY v DESC, shop_id LIMIT 1)""",
    "top_paypal_area": """
        SELECT 1 AS rank, area AS key, CAST(n AS DOUBLE) AS value FROM (
          SELECT area, count(*) AS n FROM purchase_once WHERE lower(trim(payment_type)) = 'paypal'
          GROUP BY area ORDER BY n DESC, area LIMIT 1)""",
    "top_products_per_area": """
        SELECT rank, concat(area, '/', product_id) AS key, CAST(n AS DOUBLE) AS value FROM (
          SELECT area, product_id, n, row_number() OVER (PARTITION BY area ORDER BY n DESC, product_id) AS rank
          FROM (SELECT area, product_id, count(*) AS n FROM purchase_once GROUP BY area, product_id))
        WHERE rank <= 3""",
    "lowest_revenue_area": """
        SELECT 1 AS rank, area AS key, v AS value FROM (
          SELECT area, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DOUBLE) AS v FROM purchase_once
          GROUP BY area HAVING v IS NOT NULL ORDER BY v, area LIMIT 1)""",
    "stock_shortfall": """
        SELECT CAST(NULL AS INT) AS rank, CAST(c.product_id AS STRING) AS key, CAST(c.n - s.quantity AS DOUBLE) AS value
        FROM (SELECT product_id, count(*) AS n FROM purchase_once GROUP BY product_id) c
        JOIN stock_now s ON c.product_id = s.product_id WHERE c.n > s.quantity""",
}


def _dataframe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    def long(question, df, key, value, rank="rank"):
        r = F.col(rank).cast("int") if rank else F.lit(None).cast("int")
        return df.select(
            F.lit(question).alias("question"), r.alias("rank"), key.cast("string").alias("key"),
            value.cast("double").alias("value"),
        )

    parts = [
        long("top_products_by_count", retail.top_products_by_count(spark, data_dir), F.col("product_id"),
             F.col("n_purchases")),
        long("top_shop_by_count", retail.top_shop_by_count(spark, data_dir).withColumn("rank", F.lit(1)),
             F.col("shop_id"), F.col("n_purchases")),
        long("top_shop_by_revenue", retail.top_shop_by_revenue(spark, data_dir).withColumn("rank", F.lit(1)),
             F.col("shop_id"), F.col("revenue")),
        long("top_paypal_area", retail.top_paypal_area(spark, data_dir).withColumn("rank", F.lit(1)),
             F.col("area"), F.col("n_paypal")),
        long("top_products_per_area", retail.top_products_per_area(spark, data_dir),
             F.concat_ws("/", F.col("area"), F.col("product_id").cast("string")), F.col("n_purchases")),
        long("lowest_revenue_area", retail.lowest_revenue_area(spark, data_dir).withColumn("rank", F.lit(1)),
             F.col("area"), F.col("revenue")),
        long("stock_shortfall", retail.stock_shortfall(spark, data_dir), F.col("product_id"), F.col("shortfall"),
             rank=None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("interface", F.lit("dataframe"))


def _sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    read_table(spark, data_dir, "purchases").createOrReplaceTempView("purchases")
    read_table(spark, data_dir, "stock_levels").createOrReplaceTempView("stock_levels")
    for name, sql in _SPARK_VIEWS.items():
        spark.sql(sql).createOrReplaceTempView(name)
    out = None
    for question, sql in _SPARK_QUESTIONS.items():
        part = spark.sql(sql).select(
            F.lit(question).alias("question"), F.col("rank").cast("int"), "key", F.col("value").cast("double")
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("interface", F.lit("sql"))


def retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retail answer from both interfaces, as (question, interface, rank,
    key, value) rows."""
    both = _dataframe_answers(spark, data_dir).unionByName(_sql_answers(spark, data_dir))
    return both.select("question", "interface", "rank", "key", "value")
