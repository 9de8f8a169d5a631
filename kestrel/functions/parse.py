"""Parsing of raw text fields into typed values; anything unparseable is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal number once separators are normalised.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A stock count: optional minus sign and digits, optionally followed by '.0'.
_STOCK_COUNT = r"^(-?[0-9]+)(\.0)?$"


def parse_decimal(col: Column, decimal: str = ",", thousands: str = ".") -> Column:
    """Parse locale text such as ``1.782,16`` to a double: drop the thousands
    separator, read ``decimal`` as the decimal point. ``n/a``, empty and NULL
    give NULL."""
    text = col
    if thousands:
        text = F.replace(text, F.lit(thousands), F.lit(""))
    if decimal != ".":
        text = F.replace(text, F.lit(decimal), F.lit("."))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_count(col: Column) -> Column:
    """Parse a counted quantity (`` 12 ``, ``12.0``, ``-3``) to a bigint; other
    text (``n/a``, empty, NULL, decimals) gives NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_STOCK_COUNT), F.regexp_extract(trimmed, _STOCK_COUNT, 1).try_cast("bigint"))


def normalize_category(col: Column) -> Column:
    """Trim surrounding white space and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col))


def parse_date_multi(col: Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy")) -> Column:
    """Parse a date written in any of ``formats`` (first match wins); NULL when
    none matches."""
    return F.coalesce(*[F.to_date(F.try_to_timestamp(col, F.lit(fmt))) for fmt in formats])
