"""Row filters, column selection and missing-value repair as reusable
operators. Anything that learns a statistic (median, mean, mode, skewness) is
fitted on the rows passed as ``train`` and applied to ``df``, so test rows
never shape the fill values; the statistics are one aggregate each, and
applying them is a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators import profile as prof

# Name prefixes of input roles in scoring tables.
ROLE_PREFIXES = {"ib_": "binary", "icn_": "nominal", "ico_": "ordinal", "if_": "continuous", "ob_": "target"}


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep only numeric (``kind='numeric'``) or only text columns."""
    cols = prof.numeric_columns(df, exclude) if kind == "numeric" else prof.string_columns(df, exclude)
    return df.select(*cols)


def select_by_role(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Keep columns whose name prefix maps to one of ``roles``."""
    def role(c):
        return next((r for p, r in ROLE_PREFIXES.items() if c.startswith(p)), "other")
    return df.select(*[c for c in df.columns if role(c) in roles])


def keep_valid_labels(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Drop rows whose label is outside ``allowed`` (NULL included)."""
    return df.where(F.col(col).isin(*allowed))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def drop_outliers(df: DataFrame, limits: Mapping[str, float], where: Column | None = None) -> DataFrame:
    """Drop rows strictly above any per-column limit (only among rows matching
    ``where`` when given); NULL and NaN never exceed a limit."""
    over = F.lit(False)
    for c, lim in limits.items():
        over = over | F.coalesce((F.col(c) > lim) & ~F.isnan(F.col(c).cast("double")), F.lit(False))
    if where is not None:
        over = over & F.coalesce(where, F.lit(False))
    return df.where(~over)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(values))


def fill_when(df: DataFrame, col: str, condition: Column, value, otherwise=None) -> DataFrame:
    """Fill gaps of ``col`` with ``value`` where ``condition`` holds, and with
    ``otherwise`` (when given) elsewhere."""
    gap = F.col(col).isNull()
    expr = F.when(gap & F.coalesce(condition, F.lit(False)), F.lit(value))
    if otherwise is not None:
        expr = expr.when(gap, F.lit(otherwise))
    return df.withColumn(col, expr.otherwise(F.col(col)))


def overwrite_when(df: DataFrame, col: str, condition: Column, value) -> DataFrame:
    """Replace even present values where ``condition`` is true (NULL changes nothing)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(col, F.when(F.coalesce(condition, F.lit(False)), v).otherwise(F.col(col)))


def fill_from_column(df: DataFrame, col: str, source: str) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.col(source)))


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c).cast("double"))


def fill_median(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill gaps with the exact (interpolated) training median."""
    med = train.agg(*[F.median(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med[c])) for c in cols})


def fill_mean(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN with the training mean of the present values."""
    means = train.agg(*[F.avg(F.when(~_missing(c), F.col(c))).alias(c) for c in cols]).first()
    return df.withColumns({c: F.when(_missing(c), F.lit(means[c])).otherwise(F.col(c)) for c in cols})


def fill_mode(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill gaps with the most frequent training value (smallest on a tie)."""
    modes = {r.column: r.top for r in prof.categorical_summary(train, cols).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast(train.schema[c].dataType))
                           for c in cols})


def normalize_missing(df: DataFrame, cols: Sequence[str], markers: Sequence[str], replacement: str = "unknown"
                      ) -> DataFrame:
    """Trim and lower-case text, mapping NULL and every marker to ``replacement``."""
    def fix(c):
        v = F.lower(F.trim(F.col(c)))
        return F.when(v.isNull() | v.isin(*markers), F.lit(replacement)).otherwise(v)
    return df.withColumns({c: fix(c) for c in cols})


def fill_group_mean(df: DataFrame, cols: Sequence[str], group: str, invalid: Column) -> DataFrame:
    """Replace values on rows where ``invalid`` holds with the mean of valid
    rows of the same group, or of all valid rows when the group has none."""
    valid = ~F.coalesce(invalid, F.lit(False))
    by = df.groupBy(group).agg(*[F.avg(F.when(valid, F.col(c))).alias(f"_g_{c}") for c in cols])
    overall = df.agg(*[F.avg(F.when(valid, F.col(c))).alias(f"_a_{c}") for c in cols]).first()
    j = df.join(by, group, "left")
    return j.withColumns({c: F.when(valid, F.col(c)).otherwise(F.coalesce(F.col(f"_g_{c}"), F.lit(overall[f"_a_{c}"])))
                          for c in cols}).drop(*[f"_g_{c}" for c in cols])


def canonicalize_names(df: DataFrame, col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Map spelling variants to one name: the first rule whose pattern matches
    the trimmed, lower-cased value wins; others keep that normalised value."""
    v = F.lower(F.trim(F.col(col)))
    expr = None
    for pattern, name in rules:
        expr = F.when(v.rlike(pattern), F.lit(name)) if expr is None else expr.when(v.rlike(pattern), F.lit(name))
    return df.withColumn(col, v if expr is None else expr.otherwise(v))


def log_skewed(train: DataFrame, df: DataFrame, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Apply ``log(1 + x)`` to columns whose absolute training skewness exceeds
    ``threshold``."""
    sk = {r.column: r.skewness for r in prof.skewness_type3(train, cols).collect()}
    chosen = [c for c in cols if sk.get(c) is not None and abs(sk[c]) > threshold]
    return df.withColumns({c: F.log1p(F.col(c)) for c in chosen})


# ---------------------------------------------------------------- column functions


def recode(col: Column, mapping: Mapping, result_type: str = "string") -> Column:
    """Replace values by lookup; values without an entry pass through."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col).cast(result_type)


def as_categorical(col: Column) -> Column:
    return col.cast("string")


def presence_flag(col: Column, absent) -> Column:
    return (col != F.lit(absent)).cast("int")


def sum_columns(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def elapsed_years(end: Column, start: Column) -> Column:
    return end - start


def season_flag(date: Column, months: Sequence[int]) -> Column:
    return F.month(date).isin(*months)


def log_scale(col: Column, inverse: bool = False) -> Column:
    return F.expm1(col) if inverse else F.log1p(col)


def cross_categories(a: Column, b: Column) -> Column:
    return F.concat(F.coalesce(a.cast("string"), F.lit("unknown")), F.lit("_"),
                    F.coalesce(b.cast("string"), F.lit("unknown")))
