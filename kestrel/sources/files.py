"""Text-file readers: JSON lines with nested objects and CSV in two locales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.parse import parse_decimal


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines, nested objects included. A declared schema skips the
    inference pass over the whole input and pins the types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    null_value: str = "",
) -> DataFrame:
    """Read a headed CSV whose quoted cells may hold separators, doubled quotes and
    line breaks. Text is kept as it is; ``null_value`` and empty cells read as NULL.

    With no schema every column is a string, which is what a cleaning job wants
    before it parses values itself.
    """
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n", nullValue=null_value)
    df = (reader.schema(schema) if schema is not None else reader).csv(path)
    return df.withColumns({f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in df.schema if f.dataType == T.StringType()})


def read_csv_locale(
    spark: SparkSession,
    path: str,
    numeric_columns: list[str],
    schema: T.StructType | None = None,
    sep: str = ";",
    decimal: str = ",",
    thousands: str = ".",
) -> DataFrame:
    """Read a CSV written with a decimal comma (``1.782,16``) and parse the listed
    columns to doubles. Headers are kept verbatim; bad numbers become NULL."""
    raw = read_csv(spark, path, schema, sep)
    return raw.withColumns({c: parse_decimal(F.col(f"`{c}`"), decimal=decimal, thousands=thousands) for c in numeric_columns})
