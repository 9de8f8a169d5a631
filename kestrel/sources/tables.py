"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema means a malformed or drifting file fails fast or
reads NULLs instead of silently changing types, and the Parquet scan prunes to
the columns a query asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField(
            "location",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField("purchased_at", _NTZ),
        T.StructField("received_at", _NTZ),
    ]
)

STOCK_LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("counted_at", _NTZ),
    ]
)

FILMS_SCHEMA = T.StructType(
    [
        T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("genre", T.StringType()),
    ]
)

FILM_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", _NTZ),
    ]
)

MARKET_WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("week_no", T.IntegerType()),
        T.StructField("index_level", T.StringType()),
        T.StructField("fx_rate", T.StringType()),
        T.StructField("short_rate", T.StringType()),
        T.StructField("long_rate", T.StringType()),
        T.StructField("loaded_at", _NTZ),
    ]
)

NEWS_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("extra_1", T.StringType()),
        T.StructField("extra_2", T.StringType()),
    ]
)

# Wide tables (house_sales, water_points, credit_applications) keep the schema
# stored in the Parquet footer: their column sets are inspected at run time.
DECLARED_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "stock_levels": STOCK_LEVELS_SCHEMA,
    "films": FILMS_SCHEMA,
    "film_ratings": FILM_RATINGS_SCHEMA,
    "market_weeks": MARKET_WEEKS_SCHEMA,
    "news_articles": NEWS_ARTICLES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, with its declared schema when it has one."""
    reader = spark.read
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and
    run ``query`` over them with Spark SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
