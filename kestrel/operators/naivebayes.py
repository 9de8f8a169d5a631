"""Multinomial naive Bayes as counts and joins.

The model is a table of terms, so the vocabulary has no bound and never passes
through the driver. Counts without a fold are all counts less the fold's own, so
one pass gives the models of all folds and the model of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def naive_bayes_scores(docs: DataFrame, terms: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Score each document by the model of all labelled documents outside its fold.

    ``docs`` has ``id``, ``fold`` and ``y``: 1 or 0, or null for documents that are only
    to be scored, which form a fold of their own. ``terms`` has ``id``, ``fold``, ``y``,
    ``term`` and ``n``, how often the term occurs. Terms that no document of the other
    folds holds don't count. Adds ``score``, the log odds of ``y = 1``; a document
    without known terms gets those of the classes' (smoothed) shares.
    """
    of_class = lambda y, n: F.sum(F.when(F.col("y") == y, n).otherwise(0))
    own = terms.groupBy("term", "fold").agg(of_class(1, F.col("n")).alias("own_1"), of_class(0, F.col("n")).alias("own_0"))
    everywhere = W.partitionBy("term")  # a row per fold at most
    counted = own.select(
        "term", "fold", "own_1", "own_0",
        (F.sum("own_1").over(everywhere) - F.col("own_1")).alias("n_1"), (F.sum("own_0").over(everywhere) - F.col("own_0")).alias("n_0"),
        (F.row_number().over(everywhere.orderBy("fold")) == 1).alias("is_first"),
    )
    labelled, elsewhere = F.col("own_1") + F.col("own_0") > 0, F.col("n_1") + F.col("n_0") > 0
    words = counted.groupBy("fold").agg(
        F.sum("own_1").alias("words_1"), F.sum("own_0").alias("words_0"),
        F.count_if(F.col("is_first") & (labelled | elsewhere)).alias("terms"), F.count_if(labelled & ~elsewhere).alias("own_terms"),
    )
    sizes = docs.groupBy("fold").agg(of_class(1, F.lit(1)).alias("docs_1"), of_class(0, F.lit(1)).alias("docs_0"))
    sizes = sizes.join(words, "fold", "left").na.fill(0)
    folds = W.partitionBy(F.lit(0))  # over one row per fold
    rest = lambda name: F.sum(name).over(folds) - F.col(name)
    vocabulary = F.sum("terms").over(folds) - F.col("own_terms")
    sizes = sizes.select(
        "fold", F.log((rest("docs_1") + smoothing) / (rest("docs_0") + smoothing)).alias("prior"),
        F.log((rest("words_1") + smoothing * vocabulary) / (rest("words_0") + smoothing * vocabulary)).alias("per_word"),
    )

    model = counted.where(elsewhere).select("term", "fold", F.log((F.col("n_1") + smoothing) / (F.col("n_0") + smoothing)).alias("odds"))
    sums = terms.select("id", "fold", "term", "n").join(model, ["term", "fold"]).groupBy("id").agg(F.sum(F.col("n") * F.col("odds")).alias("odds"), F.sum("n").alias("n"))
    scored = docs.join(sums, "id", "left").join(sizes, "fold")
    score = F.col("prior") + F.coalesce(F.col("odds") - F.col("n") * F.col("per_word"), F.lit(0.0))
    return scored.select("id", "fold", "y", score.alias("score"))
