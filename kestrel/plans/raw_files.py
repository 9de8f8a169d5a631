"""Loading of the raw files that analyses start from, and a summary of what each
column holds, to see that nothing was lost or changed on the way."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.relational import union_all
from kestrel.sources import tables
from kestrel.sources.files import read_csv, read_csv_locale, read_json

MARKET_VALUES = ["index_level", "fx_rate", "short_rate", "long_rate"]


def load_raw_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw files under ``folder``, read with their declared schemas: purchases
    as JSON lines, stock counts and articles as comma CSV, and market weeks as
    semicolon CSV with decimal commas, kept to four places."""
    path = lambda name: os.path.join(folder, name)
    weeks = read_csv_locale(spark, path("market_weeks"), MARKET_VALUES, tables.MARKET_WEEKS_SCHEMA)
    return {
        "purchases": read_json(spark, path("purchases"), tables.PURCHASES_SCHEMA),
        "stock_levels": read_csv(spark, path("stock_levels"), tables.STOCK_LEVELS_SCHEMA),
        "news_articles": read_csv(spark, path("news_articles"), tables.NEWS_ARTICLES_SCHEMA),
        "market_weeks": weeks.withColumns({c: F.round(c, 4) for c in MARKET_VALUES}),
    }


def column_contents(source: str, df: DataFrame) -> DataFrame:
    """Rows, filled rows, distinct values and characters of every column.

    Fields of a struct count as columns of their own. Values are compared by
    digest, so long texts aren't shuffled, and equal ones are counted before they are.
    """
    fields = []
    for f in df.schema:
        inner = f.dataType.fields if isinstance(f.dataType, T.StructType) else None
        fields += [(f"{f.name}.{x.name}", x.dataType) for x in inner] if inner else [(f.name, f.dataType)]
    texts = [name for name, kind in fields if isinstance(kind, T.StringType)]

    def cell(name: str, kind: T.DataType) -> F.Column:
        value = F.col(name) + 0.0 if isinstance(kind, T.DoubleType) else F.col(name)  # -0.0 equals 0.0
        chars = F.char_length(name) if name in texts else F.lit(0)
        return F.struct(F.lit(name).alias("column"), F.md5(value.cast("string")).alias("digest"), chars.cast("long").alias("chars"))

    values = df.select(F.inline(F.array(*[cell(*f) for f in fields]))).groupBy("column", "digest").agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars"))
    found = values.groupBy("column").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("digest").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("digest").alias("n_distinct"), F.sum("chars").alias("n_chars"))
    every = df.sparkSession.createDataFrame([(name,) for name, _ in fields], "column string")
    counted = every.join(found, "column", "left").fillna(0)
    return counted.select(F.lit(source).alias("source"), "column", "n_rows", "n_filled", "n_distinct",
                          F.when(F.col("column").isin(*texts), F.col("n_chars")).alias("n_chars"))


def raw_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """``column_contents`` of all raw files under ``folder``."""
    return union_all(*[column_contents(name, df) for name, df in load_raw_files(spark, folder).items()])
