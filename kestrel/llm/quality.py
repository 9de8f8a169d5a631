"""Quality rules: text statistics, fixed bounds, and robust outliers for each
language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.functions.stats import chi2_sf
from kestrel.llm.storage import saved
from kestrel.llm.texthash import HashedText, is_space, joined, mix, text_chunks

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def text_statistics(texts: list[bytes]) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text, one array a statistic.

    Words are runs without ASCII white space, and ``word_chars`` their code
    points. ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words that lie in a window of three words found at
    least twice in the text.
    """
    data, starts = joined(texts)
    hashed, n = HashedText(data), len(texts)
    count = lambda positions, **k: np.bincount(np.searchsorted(starts, positions, "right") - 1, minlength=n, **k)
    begin, end = hashed.words()
    doc = np.searchsorted(starts, begin, "right") - 1
    n_words = np.bincount(doc, minlength=n)
    word_chars = count(np.flatnonzero(~is_space(hashed.bytes) & ((hashed.bytes & 0xC0) != 0x80)))
    n_symbols = count(np.flatnonzero(SYMBOLS[hashed.bytes]))

    breaks = np.flatnonzero(hashed.bytes == 10)
    line_from, line_to = np.r_[0, breaks + 1], np.r_[breaks, len(data)]
    worded = np.searchsorted(begin, line_to) > np.searchsorted(begin, line_from)
    line_from, line_to = line_from[worded], line_to[worded]
    line_doc = np.searchsorted(starts, line_from, "right") - 1
    own = lambda keys, docs: mix(keys ^ mix(docs.astype(np.uint64) + np.uint64(1)))  # equal only within a text
    first = np.unique(own(hashed.ranges(line_from, line_to), line_doc), return_index=True)[1]
    n_dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[first], minlength=n)

    words = hashed.ranges(begin, end)
    window = np.flatnonzero(doc[2:] == doc[:-2])
    keys = mix(mix(words[window]) + words[window + 1]) + words[window + 2]
    _, which, times = np.unique(own(keys, doc[window]), return_inverse=True, return_counts=True)
    again = window[times[which] > 1]
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[again + i] = True
    return [n_words, word_chars, n_symbols, n_dup_lines, np.bincount(doc[repeated], minlength=n)]


def document_statistics(docs: DataFrame, key: str = "doc", text: str = "text") -> DataFrame:
    """``key`` and the ``STATISTICS`` (longs) of every whole text; a null text has
    none of anything."""
    kind = docs.select(key).schema[0].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            columns = [pa.array(x.astype(np.int64)) for x in text_statistics(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, to_arrow_type(kind)), *columns], names=[key, *STATISTICS])

    schema = f"`{key}` {kind.simpleString()}, " + ", ".join(f"{c} long" for c in STATISTICS)
    return docs.select(key, text).mapInArrow(run, schema)



#: What is compared within a language and source, as SQL over ``STATISTICS``, and
#: the smallest spread that each is taken to have. Most texts have no symbols or
#: repeats at all; the floor keeps the first few of them from counting as odd.
MEASURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "ln(1 + n_symbols / greatest(n_words, 1))": 0.03,
    "ln(1 + n_dup_lines / greatest(n_words, 1))": 0.05,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.15,
}
#: Share of each group that the estimates rest on.
CORE = 0.75
#: Chance that a regular text lies further out than the bound.
TAIL = 1e-7


def _chi_square_bound(tail: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_sf(middle, degrees) > tail else (low, middle)
    return high


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from ``center`` under ``precision``."""
    off = [F.col(f"x{i}") - F.col("center")[i] for i in range(n)]
    return sum((off[i] * off[j] * F.col("precision")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def core_estimates(rows: DataFrame, floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant estimates for each ``cell``.

    ``rows`` has ``cell`` and the measures x0, x1, ... Starting from medians,
    each step keeps the ``CORE`` share of a cell's rows that lie nearest to its
    centre and estimates centre and covariance from these alone. A cell keeps the
    estimates of its smallest determinant, and the steps end when none falls by over
    a thousandth, which must come, as the floors bound it from below. All rows of
    all cells take part; only sums and quantile sketches are shuffled.
    Returns ``cell``, ``center``, ``precision`` and ``log_det``.
    """
    n = len(floors)
    x = [f"x{i}" for i in range(n)]
    # rows of a normal distribution's core spread less than all of them by this factor
    widen = CORE / (1 - chi2_sf(_chi_square_bound(1 - CORE, n), n + 2))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centers = np.array(batch["center"].tolist()).reshape(-1, n)
            products = np.array(batch["products"].tolist()).reshape(-1, n, n)
            spread = widen * (products - centers[:, :, None] * centers[:, None, :]) + np.diag(np.square(floors))
            precision = np.linalg.inv(spread).reshape(len(batch), n * n)
            yield pd.DataFrame({"cell": batch["cell"], "center": centers.tolist(), "precision": precision.tolist(), "log_det": np.linalg.slogdet(spread)[1]})

    schema = "cell string, center array<double>, precision array<double>, log_det double"
    medians = rows.groupBy("cell").agg(F.array(*[F.percentile_approx(c, 0.5) for c in x]).alias("center"))
    flat = [1 / floors[i] ** 2 if i == j else 0.0 for i in range(n) for j in range(n)]
    found = saved(medians.select("cell", "center", F.array(*map(F.lit, flat)).alias("precision"), F.lit(float("inf")).alias("log_det")), "core")
    while True:
        placed = rows.join(found, "cell").select("cell", *x, _distance(n).alias("distance"))
        bounds = placed.groupBy("cell").agg(F.percentile_approx("distance", CORE, 10_000).alias("bound"))
        core = placed.join(bounds, "cell").where("distance <= bound").groupBy("cell")
        core = core.agg(F.array(*[F.avg(c) for c in x]).alias("center"), F.array(*[F.avg(F.col(a) * F.col(b)) for a in x for b in x]).alias("products"))
        estimates = found.unionByName(core.mapInPandas(invert, schema)).groupBy("cell")
        estimates = estimates.agg(F.min_by(F.struct("center", "precision", "log_det"), "log_det").alias("best"))
        new = saved(estimates.select("cell", "best.*"), "core")
        fall = found.select("cell", F.col("log_det").alias("before")).join(new, "cell").agg(F.max(F.col("before") - F.col("log_det"))).first()[0]
        found = new
        if fall is None or fall < 1e-3:
            return found


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cell_cols: tuple[str, ...] = ("lang", "source"),
    min_words: int = 50, max_repeated: int = 50,
) -> DataFrame:
    """Keep or reject every document by its statistics.

    A text fails at once (``base_failed``) with under ``min_words`` words or over
    ``max_repeated`` percent of its words in repeated windows. The others are
    compared with those of the same language and source: a text whose measures lie
    further from the robust centre than ``TAIL`` of a normal distribution is
    rejected. Returns ``id_col``, the ``STATISTICS``, ``base_failed``, the squared
    ``distance`` (null if failed) and ``kept``. Null languages and sources make
    groups of their own; a null text has no words and fails.
    """
    cell = F.to_json(F.array(*[F.col(c).cast("string") for c in cell_cols]))
    key = F.struct(F.col(id_col).cast("long").alias("id"), cell.alias("cell"))
    found = document_statistics(docs.select(key.alias("doc"), F.col(text_col).alias("text"))).select("doc.*", *STATISTICS)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    found = saved(found.withColumn("base_failed", failed).withColumns({f"x{i}": F.expr(m) for i, m in enumerate(MEASURES)}), "statistics")
    core = core_estimates(found.where("not base_failed"), list(MEASURES.values()))
    judged = found.join(core, "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(len(MEASURES))))
    kept = F.coalesce(F.col("distance") <= _chi_square_bound(TAIL, len(MEASURES)), F.lit(False))
    return judged.select(F.col("id").alias(id_col), *STATISTICS, "base_failed", "distance", kept.alias("kept"))
