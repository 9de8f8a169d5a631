"""Removal of lines that many documents share, in DataFrame operations only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, but for one document.

    Lines are compared by ``line_key``; keys shorter than ``min_chars`` code
    points always stay. A shared line stays in the document with the largest id
    that holds it, wherever it stands there. Returns all rows and columns with the
    text rebuilt in its order, and ``n_lines`` and ``n_dropped`` (these replace
    columns of the same names). A null text counts as an empty line and becomes
    an empty text. Rows with the same id are one document.

    Only a digest for each line and document is shuffled to find the shared lines;
    the texts move once, to meet what they lose.
    """

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.md5(key))

    lines = F.array_distinct(F.array_compact(F.transform(_lines(F.col(text_col)), digest)))
    held = docs.select(F.col(id_col).alias("doc"), F.explode(lines).alias("line"))
    shared = held.groupBy("line").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
    shared = shared.where(F.col("n") >= min_docs).select("line", "keeper")
    lost = held.join(shared, "line").where("doc <> keeper").groupBy("doc").agg(F.collect_set("line").alias("lost"))

    rows = docs.select(F.col(id_col).alias("doc"), F.struct("*").alias("row")).join(lost, "doc", "left")
    whole = _lines(F.col("row")[text_col])
    stays = F.filter(whole, lambda x: ~F.coalesce(F.array_contains("lost", digest(x)), F.lit(False)))
    rows = rows.withColumn("kept", F.when(F.col("lost").isNull(), whole).otherwise(stays))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.size(whole).cast("long")
    return rows.select(*columns, n_lines.alias("n_lines"), (n_lines - F.size("kept")).alias("n_dropped"))
