"""Writers. Every writer replaces its target as one job, so a re-run or a
restart after a failure leaves exactly one copy of the output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_headed_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write the listed columns as a headed CSV file set, replacing earlier output."""
    df.select(*columns).write.mode("overwrite").option("header", True).csv(path)


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Export a whole table in a columnar format (Parquet by default)."""
    df.write.mode("overwrite").format(fmt).save(path)
