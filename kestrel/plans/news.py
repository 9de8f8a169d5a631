"""News-article jobs: ingest and label profiling, text statistics, cleaning
and tokens, term counts and TF-IDF as (article, term) rows, and real-or-fake
classifiers evaluated by cross-validation or hold-out.

The clean training set: distinct ``train`` rows; among rows with the same body
only the smallest ``article_id`` stays (NULL bodies never match); then only
labels exactly ``REAL`` or ``FAKE``. Bodies are compared through their SHA-256
digest, so the grouping shuffles 32-byte keys instead of whole texts, and a
body repeated many times is reduced map-side before the shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import text as tx
from kestrel.operators import textmodels as tm
from kestrel.operators.kernelsvm import KernelSVM, random_projections, search_kernel_svm
from kestrel.operators.naivebayes import naive_bayes_scores
from kestrel.session import right_sized, state_path
from kestrel.sources.sinks import write_headed_csv, write_table
from kestrel.sources.tables import read_table

LABELS = ("REAL", "FAKE")
FOLD_SEED = 42
HOLDOUT_SEED = 7


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``article_id`` (rows sharing an id are copies)."""
    return read_table(spark, data_dir, "news_articles").dropDuplicates(["article_id"])


def first_of_each_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training articles; of those with equal non-NULL body only the smallest id.

    The ids that stay are found from digests, so articles without a body never meet
    under one key, and the texts move once, to bring copies of a row together."""
    bodies = read_table(spark, data_dir, "news_articles").where(F.col("dataset") == "train")
    bodies = bodies.select("article_id", F.sha2(F.col("body"), 256).alias("digest")).dropDuplicates(["article_id"])
    firsts = bodies.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("article_id").alias("article_id"))
    stay = firsts.select("article_id").unionByName(bodies.where(F.col("digest").isNull()).select("article_id"))
    return distinct_articles(spark, data_dir).where(F.col("dataset") == "train").join(stay, "article_id", "left_semi")


def clean_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_of_each_body(spark, data_dir).where(F.col("label").isin(*LABELS))


def test_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_articles(spark, data_dir).where(F.col("dataset") == "test")


# ---------------------------------------------------------------- ingest and profiles


def news_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean article table (clean training rows plus every test
    article with a NULL label) and the quarantine of training rows with an
    invalid label; return the written table."""
    out_dir = out_dir or state_path(spark, "news_ingest", data_dir)
    cols = ["article_id", "dataset", "title", "body", "label"]
    train = first_of_each_body(spark, data_dir)
    good = train.where(F.col("label").isin(*LABELS)).select(*cols)
    bad = train.where(~F.coalesce(F.col("label").isin(*LABELS), F.lit(False)))
    tests = test_articles(spark, data_dir).withColumn("label", F.lit(None).cast("string")).select(*cols)
    write_table(good.unionByName(tests), os.path.join(out_dir, "articles"))
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "articles"))


def news_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw values of ``label``, ``extra_1`` and ``extra_2`` on training
    rows, with the number of articles and of distinct bodies holding each."""
    train = distinct_articles(spark, data_dir).where(F.col("dataset") == "train")
    long = train.select(
        "article_id", F.sha2("body", 256).alias("_h"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                            for c in ("label", "extra_1", "extra_2")])).alias("p"),
    ).select("article_id", "_h", "p.column", "p.value")
    return long.groupBy("column", "value").agg(
        F.count("*").alias("n_rows"), F.count_distinct("_h").alias("n_distinct_bodies")
    )


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    train = distinct_articles(spark, data_dir).where(F.col("dataset") == "train").withColumn(
        "_h", F.sha2("body", 256))
    groups = train.where(F.col("_h").isNotNull()).groupBy("_h").agg(
        F.min("article_id").alias("first_article_id"), F.count("*").alias("n_copies"))
    return train.join(groups, "_h").where(F.col("article_id") > F.col("first_article_id")).select(
        "article_id", "first_article_id", "title", "n_copies")


# ---------------------------------------------------------------- text statistics


def with_text_stats(df: DataFrame, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    return df.withColumns({
        "word_count": tx.word_count(F.col("body")),
        "char_diversity": tx.char_diversity(F.col("body")),
        "stopword_count": tx.stopword_count(F.col("body"), stop_words),
    })


def article_text_stats(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    arts = distinct_articles(spark, data_dir).where(F.col("body").isNotNull())
    return with_text_stats(arts, stop_words).select("article_id", "word_count", "char_diversity", "stopword_count")


def text_stats_by_label(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    arts = clean_training(spark, data_dir).where(F.col("body").isNotNull())
    return with_text_stats(arts, stop_words).groupBy("label").agg(
        F.count("*").alias("n_articles"), F.avg("word_count").alias("mean_word_count"),
        F.avg("char_diversity").alias("mean_char_diversity"), F.avg("stopword_count").alias("mean_stopword_count"),
    )


def word_count_density(spark: SparkSession, data_dir: str, grid_step: float = 100.0, grid_max: float = 5000.0
                       ) -> DataFrame:
    """Gaussian kernel density of word counts per label on a fixed grid, with
    Scott's bandwidth ``s * n^(-1/5)``. The grid is a literal array of a few
    dozen points exploded next to each article, and the density is one grouped
    sum, so no side is broadcast or joined."""
    arts = clean_training(spark, data_dir).where(F.col("body").isNotNull()).select(
        "label", tx.word_count(F.col("body")).cast("double").alias("x"))
    stats = arts.groupBy("label").agg(F.count("*").alias("n"), F.stddev_samp("x").alias("s"))
    bw = stats.select("label", "n", F.when((F.col("n") >= 2) & (F.col("s") > 0),
                                           F.col("s") * F.pow(F.col("n"), -0.2)).alias("h"))
    points = [i * grid_step for i in range(int(grid_max / grid_step) + 1)]
    grid = F.explode(F.array(*[F.lit(p) for p in points])).alias("gx")
    rows = arts.join(bw, "label").select("label", "x", "n", "h", grid)
    z = (F.col("gx") - F.col("x")) / F.col("h")
    dens = rows.groupBy("label", "gx").agg(
        (F.sum(F.exp(-0.5 * z * z)) / (F.first("n") * F.first("h") * F.sqrt(F.lit(2 * 3.141592653589793))))
        .alias("density"))
    return dens.select("label", F.col("gx").alias("x"), "density")


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = distinct_articles(spark, data_dir)
    return arts.select("article_id", "dataset", tx.clean_text(F.col("title")).alias("clean_title"),
                       tx.clean_text(F.col("body")).alias("clean_body"))


def article_markup_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = distinct_articles(spark, data_dir)
    return arts.select("article_id", tx.strip_social_markup(F.col("body")).alias("stripped_body"))


def normalized_article_tokens(spark: SparkSession, data_dir: str,
                              stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    arts = distinct_articles(spark, data_dir).where(F.col("body").isNotNull())
    toks = arts.select("article_id", tx.normalize_tokens(F.col("body"), stop_words).alias("tokens"))
    return toks.withColumn("n_tokens", F.size("tokens"))


# ---------------------------------------------------------------- terms as rows


def modelling_articles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_training(spark, data_dir), test_articles(spark, data_dir)


def term_counts(df: DataFrame, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    """(article_id, term, count) for every term occurrence in the body."""
    return df.select("article_id", F.explode(tx.terms(F.col("body"), stop_words)).alias("term")).groupBy(
        "article_id", "term").agg(F.count("*").cast("int").alias("count"))


def tfidf_rows(train: DataFrame, docs: DataFrame, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    """Unit-length smoothed TF-IDF of ``docs`` over the vocabulary and document
    frequencies of ``train``, as (article_id, term, weight) rows.

    Document frequency is a grouped count of the training (article, term)
    rows; the vocabulary join is a shuffle join on term, so the vocabulary is
    never collected or broadcast whatever its size."""
    n_train = train.select("article_id").distinct().count()
    df_t = term_counts(train, stop_words).groupBy("term").agg(F.count("*").alias("df"))
    counts = term_counts(docs, stop_words).join(df_t, "term")
    raw = counts.withColumn("raw", F.col("count") * (F.log((1.0 + n_train) / (1.0 + F.col("df"))) + 1.0))
    norms = raw.groupBy("article_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "article_id").select("article_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def _flagged_counts(train: DataFrame, tests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """(article_id, is_train, term, count) for training and test articles from
    one pass of term extraction over their bodies."""
    docs = train.select("article_id", "body", F.lit(True).alias("is_train")).unionByName(
        tests.select("article_id", "body", F.lit(False).alias("is_train")))
    terms = docs.select("article_id", "is_train", F.explode(tx.terms(F.col("body"), stop_words)).alias("term"))
    return terms.groupBy("article_id", "is_train", "term").agg(F.count("*").cast("int").alias("count"))


def article_term_counts(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    """Counts of vocabulary terms per article; the vocabulary is every term of
    a clean training body, found from the same grouped counts (Spark reuses the
    one shuffle for both uses)."""
    train, tests = modelling_articles(spark, data_dir)
    counts = _flagged_counts(train, tests, stop_words)
    vocab = counts.where("is_train").select("term").distinct()
    return counts.join(vocab, "term", "left_semi").select("article_id", "term", "count")


def article_tfidf(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = tx.STOP_WORDS) -> DataFrame:
    """Smoothed, unit-length TF-IDF of training and test articles over the
    training vocabulary, from one pass of term extraction."""
    train, tests = modelling_articles(spark, data_dir)
    counts = _flagged_counts(train, tests, stop_words)
    n_train = train.select("article_id").distinct().count()
    df_t = counts.where("is_train").groupBy("term").agg(F.count("*").alias("df"))
    raw = counts.join(df_t, "term").withColumn(
        "raw", F.col("count") * (F.log((1.0 + n_train) / (1.0 + F.col("df"))) + 1.0))
    norms = raw.groupBy("article_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "article_id").select("article_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


# ---------------------------------------------------------------- classifiers


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "terms": F.coalesce(tx.terms(F.col("body")), F.array().cast("array<string>")),
        "label_idx": (F.col("label") == "FAKE").cast("double"),
    })


def _with_folds(train: DataFrame, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    return _labelled(train).withColumn("fold", tm.fold_column("article_id", k, seed)).cache()


def _decode(pred: DataFrame, col: str = "prediction") -> F.Column:
    return F.when(F.col(col) == 1.0, "FAKE").otherwise("REAL")


def _fit_predict(train: DataFrame, test: DataFrame, make_model, features: str):
    feats = tm.fit_text_features(train)
    fit_rows, n = right_sized(feats.transform(train).select(F.col(features).alias("features"), "label_idx"))
    model = make_model(n).fit(fit_rows)
    fit_rows.unpersist()
    return model.transform(feats.transform(test).withColumnRenamed(features, "features"))


def _logistic(c: float):
    return lambda n: LogisticRegression(featuresCol="features", labelCol="label_idx", regParam=1.0 / (c * n),
                                        elasticNetParam=0.0, standardization=False, maxIter=100)


def _svm(c: float):
    return lambda n: LinearSVC(featuresCol="features", labelCol="label_idx", regParam=1.0 / (c * n),
                               standardization=False, maxIter=60, tol=1e-5)


def _score_tests(spark, data_dir, make_model, features, extra=None):
    train, tests = modelling_articles(spark, data_dir)
    pred = _fit_predict(_labelled(train), _labelled(tests.withColumn("label", F.lit(None).cast("string"))),
                        make_model, features)
    cols = ["article_id", _decode(pred).alias("label")]
    if extra is not None:
        cols.append(extra)
    return pred.select(*cols)


def fake_news_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on term counts: test-article labels, with the
    5-fold cross-validated accuracy on the clean training set on every row."""
    train, tests = modelling_articles(spark, data_dir)
    docs = train.select(F.col("article_id").alias("id"), tm.fold_column("article_id", 5, FOLD_SEED).alias("fold"),
                        (F.col("label") == "FAKE").cast("int").alias("y"), "body")
    docs = docs.unionByName(tests.select(F.col("article_id").alias("id"), F.lit(0).alias("fold"), F.lit(None).cast("int").alias("y"), "body"))
    terms = docs.select("id", "fold", "y", F.explode(tx.terms(F.col("body"))).alias("term"))
    terms = terms.groupBy("id", "fold", "y", "term").agg(F.count("*").alias("n"))
    scored = naive_bayes_scores(docs.drop("body"), terms).cache()
    right = ((F.col("score") > 0) == (F.col("y") == 1)).cast("double")
    cv = scored.where("fold > 0").groupBy("fold").agg(F.avg(right).alias("a")).agg(F.avg("a")).first()[0]
    label = F.when(F.col("score") > 0, "FAKE").otherwise("REAL")
    return scored.where("fold = 0").select(F.col("id").alias("article_id"), label.alias("label"), F.lit(cv).cast("double").alias("cv_accuracy"))


def fake_news_logistic_regression(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (inverse strength ``c``) on unit-length TF-IDF."""
    p_fake = vector_to_array(F.col("probability"))[1].alias("p_fake")
    return _score_tests(spark, data_dir, _logistic(c), "tfidf", p_fake)


def linear_svm_grid(spark: SparkSession, data_dir: str, cs: Sequence[float] = (1.0, 10.0, 100.0, 1000.0),
                    k: int = 5) -> list[tuple[float, float]]:
    """Mean k-fold accuracy of a linear SVM on TF-IDF for each C, with the
    same folds and fold-fitted features for every C."""
    folded = _with_folds(clean_training(spark, data_dir), k)
    scores = {c: [] for c in cs}
    for f in range(1, k + 1):
        train, test = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
        feats = tm.fit_text_features(train)
        tr, n = right_sized(feats.transform(train).select(F.col("tfidf").alias("features"), "label_idx"))
        te = feats.transform(test).withColumnRenamed("tfidf", "features").cache()
        for c in cs:
            scores[c].append(tm.accuracy(_svm(c)(n).fit(tr).transform(te)))
        tr.unpersist()
        te.unpersist()
    return [(c, sum(v) / len(v)) for c, v in scores.items()]


def best_svm_labels(spark: SparkSession, data_dir: str, grid: list[tuple[float, float]]) -> DataFrame:
    """Labels of the test articles by the SVM with the best C (the smaller on a tie),
    fitted again on the whole clean training set."""
    best = max(grid, key=lambda t: (t[1], -t[0]))[0]
    return _score_tests(spark, data_dir, _svm(best), "tfidf")


def fake_news_linear_svm_grid(spark: SparkSession, data_dir: str, cs: Sequence[float] = (1.0, 10.0, 100.0, 1000.0),
                              state_dir: str | None = None) -> DataFrame:
    """Accuracy of each C. The test articles' labels by the best one are written to
    ``labels`` in the state folder."""
    grid = linear_svm_grid(spark, data_dir, cs)
    out = state_dir or state_path(spark, "fake_news_linear_svm_grid", data_dir)
    write_table(best_svm_labels(spark, data_dir, grid), os.path.join(out, "labels"))
    best = max(grid, key=lambda t: (t[1], -t[0]))[0]
    return spark.createDataFrame([(float(c), float(a), c == best) for c, a in grid],
                                 "c double, cv_accuracy double, is_best boolean")


def news_predictions_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cs: Sequence[float] = (1.0, 10.0, 100.0, 1000.0)) -> DataFrame:
    """Pick C by the SVM grid, refit on the whole clean training set, label
    every test article and write the headed (id, result) CSV, replacing the
    previous output."""
    grid = linear_svm_grid(spark, data_dir, cs)
    scored = best_svm_labels(spark, data_dir, grid).select(
        F.col("article_id").alias("id"), F.col("label").alias("result"))
    out = os.path.join(out_dir or state_path(spark, "news_predictions_export", data_dir), "submission")
    write_headed_csv(scored, out, ["id", "result"])
    return spark.read.schema("id bigint, result string").option("header", True).csv(out)


def _sparse_docs(train: DataFrame, docs: DataFrame) -> DataFrame:
    """Per article the TF-IDF terms and weights as parallel arrays."""
    rows = tfidf_rows(train, docs)
    grouped = rows.groupBy("article_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("p"))
    with_arrays = grouped.select("article_id", F.col("p.term").alias("terms"), F.col("p.weight").alias("weights"))
    return docs.select("article_id").join(with_arrays, "article_id", "left").select(
        F.col("article_id").alias("id"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("weights", F.array().cast("array<double>")).alias("weights"),
    )


def fit_kernel_svm(train: DataFrame, cs: Sequence[float] = (1.0, 10.0, 15.0, 20.0),
                   gammas: Sequence[float] = (0.1, 0.15, 0.2, 0.25), dim: int = 1024) -> KernelSVM:
    """RBF-kernel SVM on the TF-IDF of clean training articles, with C and gamma chosen by
    5-fold accuracy. Document frequencies, which don't depend on labels, come from all of
    ``train``, so that one projection of an article serves every fold."""
    y = F.when(F.col("label") == "FAKE", 1.0).otherwise(-1.0)
    known = train.select(F.col("article_id").alias("id"), y.alias("y"), tm.fold_column("article_id", 5, FOLD_SEED).alias("fold"))
    return search_kernel_svm(random_projections(_sparse_docs(train, train).join(known, "id"), dim), cs, gammas)


def label_by_kernel_svm(model: KernelSVM, train: DataFrame, docs: DataFrame) -> DataFrame:
    """Labels of ``docs`` by a model that was fitted on ``train``."""
    dim = (len(model.weights) - 1) // 2
    scored = model.decide(random_projections(_sparse_docs(train, docs), dim))
    return scored.select(F.col("id").alias("article_id"), F.when(F.col("score") > 0, "FAKE").otherwise("REAL").alias("label"))


def fake_news_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every test article by an RBF-kernel SVM whose settings are chosen by 5-fold
    accuracy and which is fitted again on all clean training articles."""
    train, tests = modelling_articles(spark, data_dir)
    return label_by_kernel_svm(fit_kernel_svm(train), train, tests)


def fake_news_passive_aggressive(spark: SparkSession, data_dir: str, c: float = 1.0, max_iter: int = 50,
                                 holdout: float = 0.3) -> DataFrame:
    """Passive-aggressive classifier on TF-IDF fitted on 70% of the clean
    training set; one row per held-out article with its true and predicted
    label."""
    train, _ = modelling_articles(spark, data_dir)
    held = tm.holdout_flag("article_id", holdout, HOLDOUT_SEED)
    fit_part, test_part = train.where(~held), train.where(held)
    y = F.when(F.col("label") == "FAKE", 1.0).otherwise(-1.0)
    fit_docs = _sparse_docs(fit_part, fit_part).join(
        fit_part.select(F.col("article_id").alias("id"), y.alias("y")), "id")
    model = tm.passive_aggressive(fit_docs, c=c, max_iter=max_iter)
    scores = tm.pa_scores(_sparse_docs(fit_part, test_part), model)
    return test_part.select(F.col("article_id").alias("id"), "label").join(scores, "id").select(
        F.col("id").alias("article_id"), "label",
        F.when(F.col("score") > 0, "FAKE").otherwise("REAL").alias("predicted"))


# ---------------------------------------------------------------- DuckDB statements

_DISTINCT = "SELECT DISTINCT * FROM news_articles"
_WORDS = "'the','a','of','and','to','in','is','that','for','it','on','was','with','as','by','at','from','this'," \
         "'be','are','or','an','not','but','have','they','he','she','we','you'"

_CLEAN_TRAIN = f"""
  SELECT * FROM (SELECT *, CASE WHEN body IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY body ORDER BY article_id)
                 END AS rn FROM ({_DISTINCT}) WHERE dataset = 'train') WHERE rn = 1 AND label IN ('REAL', 'FAKE')
"""

NEWS_INGEST_SQL = f"""
SELECT article_id, dataset, title, body, label FROM ({_CLEAN_TRAIN})
UNION ALL SELECT article_id, dataset, title, body, CAST(NULL AS VARCHAR) FROM ({_DISTINCT}) WHERE dataset = 'test'
"""

NEWS_LABEL_PROFILE_SQL = f"""
WITH t AS ({_DISTINCT} WHERE dataset = 'train'),
l AS (SELECT 'label' AS "column", label AS value, article_id, body FROM t
      UNION ALL SELECT 'extra_1', extra_1, article_id, body FROM t UNION ALL SELECT 'extra_2', extra_2, article_id, body FROM t)
SELECT "column", value, count(*) AS n_rows, count(DISTINCT body) AS n_distinct_bodies FROM l GROUP BY 1, 2
"""

DUPLICATE_ARTICLES_SQL = f"""
WITH t AS ({_DISTINCT} WHERE dataset = 'train' AND body IS NOT NULL),
g AS (SELECT body, min(article_id) AS first_article_id, count(*) AS n_copies FROM t GROUP BY body)
SELECT t.article_id, g.first_article_id, t.title, g.n_copies FROM t JOIN g USING (body)
WHERE t.article_id > g.first_article_id
"""

_STATS = f"""
  SELECT article_id, label, CAST(len(string_split(body, ' ')) AS INTEGER) AS word_count,
         CASE WHEN length(body) = 0 THEN NULL
              ELSE len(list_distinct(regexp_extract_all(body, '(?s).'))) / length(body) END AS char_diversity,
         CAST(len(list_filter(regexp_split_to_array(body, '\\s+'), lambda x: x IN ({_WORDS}))) AS INTEGER) AS stopword_count
  FROM {{src}} WHERE body IS NOT NULL
"""

ARTICLE_TEXT_STATS_SQL = f"""
SELECT article_id, word_count, char_diversity, stopword_count FROM ({_STATS.format(src=f'({_DISTINCT})')})
"""

TEXT_STATS_BY_LABEL_SQL = f"""
SELECT label, count(*) AS n_articles, avg(word_count) AS mean_word_count, avg(char_diversity) AS mean_char_diversity,
       avg(stopword_count) AS mean_stopword_count FROM ({_STATS.format(src=f'({_CLEAN_TRAIN})')}) GROUP BY label
"""

_PUNCT_CLASS = "[!\"#$%&'()*+,\\-./:;<=>?\\[\\]^_`{|}~´΄’…“”–—―»«]+"


def _clean_sql(c: str) -> str:
    punct = _PUNCT_CLASS.replace("'", "''")
    return f"regexp_replace(regexp_replace({c}, '{punct}', ' ', 'g'), '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')"


CLEAN_ARTICLE_TEXT_SQL = f"""
SELECT article_id, dataset, {_clean_sql('title')} AS clean_title, {_clean_sql('body')} AS clean_body
FROM ({_DISTINCT})
"""

ARTICLE_MARKUP_REMOVED_SQL = f"""
SELECT article_id, regexp_replace(regexp_replace(regexp_replace(body, '&[\\pL\\pN_]*;', '', 'g'),
       '\\$[\\pL\\pN_]*', '', 'g'), '#[\\pL\\pN_]*', '', 'g') AS stripped_body FROM ({_DISTINCT})
"""

_TERMS = f"""
  SELECT article_id, term FROM (SELECT article_id, unnest(regexp_extract_all(lower(body), '[\\pL\\pN_]{{{{2,}}}}')) AS term
                                FROM {{src}}) WHERE term NOT IN ({_WORDS})
"""

ARTICLE_TERM_COUNTS_SQL = f"""
WITH tr AS ({_TERMS.format(src=f'({_CLEAN_TRAIN})')}),
docs AS (SELECT article_id, body FROM ({_CLEAN_TRAIN}) UNION ALL SELECT article_id, body FROM ({_DISTINCT}) WHERE dataset = 'test'),
d AS ({_TERMS.format(src='docs')})
SELECT article_id, term, CAST(count(*) AS INTEGER) AS count FROM d WHERE term IN (SELECT term FROM tr)
GROUP BY article_id, term
"""

ARTICLE_TFIDF_SQL = f"""
WITH tr AS ({_TERMS.format(src=f'({_CLEAN_TRAIN})')}),
n AS (SELECT count(*) AS n FROM ({_CLEAN_TRAIN})),
df AS (SELECT term, count(DISTINCT article_id) AS df FROM tr GROUP BY term),
docs AS (SELECT article_id, body FROM ({_CLEAN_TRAIN}) UNION ALL SELECT article_id, body FROM ({_DISTINCT}) WHERE dataset = 'test'),
c AS (SELECT article_id, term, count(*) AS tf FROM ({_TERMS.format(src='docs')}) GROUP BY 1, 2),
r AS (SELECT article_id, term, tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw FROM c JOIN df USING (term), n)
SELECT article_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)) AS weight FROM r
"""
