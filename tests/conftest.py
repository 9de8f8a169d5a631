"""Shared fixtures: one local Spark session and helpers to compare a job with a
DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "purchases", "stock_levels", "films", "film_ratings", "market_weeks", "news_articles",
    "house_sales", "water_points", "credit_applications",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("kestrel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6):
    """Compare a Spark result with a DuckDB statement, ignoring row order and
    rounding floats to ``digits`` places."""
    got = rows_of(df, digits)
    ref = duck(data_dir).execute(sql)
    names = [d[0] for d in ref.description]
    assert names == df.columns, (names, df.columns)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in ref.fetchall()), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
