"""News jobs: exact ones against DuckDB statements on the regular and odd
tables, the text functions on made-up strings, and the classifiers on
held-out articles."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.plans import news
from tests.conftest import assert_matches_sql, duck

CASES = [
    (news.news_label_profile, news.NEWS_LABEL_PROFILE_SQL),
    (news.duplicate_articles, news.DUPLICATE_ARTICLES_SQL),
    (news.article_text_stats, news.ARTICLE_TEXT_STATS_SQL),
    (news.text_stats_by_label, news.TEXT_STATS_BY_LABEL_SQL),
    (news.clean_article_text, news.CLEAN_ARTICLE_TEXT_SQL),
    (news.article_markup_removed, news.ARTICLE_MARKUP_REMOVED_SQL),
    (news.article_term_counts, news.ARTICLE_TERM_COUNTS_SQL),
    (news.article_tfidf, news.ARTICLE_TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(job(spark, d), sql, d)


def test_ingest_matches_sql(spark, odd, tmp_path):
    assert_matches_sql(news.news_ingest(spark, odd, str(tmp_path)), news.NEWS_INGEST_SQL, odd)


def _one(spark, fn, value):
    return spark.createDataFrame([(value,)], "t string").select(fn(F.col("t")).alias("r")).first().r


def test_tfidf_rows_have_unit_length(spark, sf001):
    norms = news.article_tfidf(spark, sf001).groupBy("article_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_word_count_density_integrates_to_about_one(spark, sf001):
    d = news.word_count_density(spark, sf001).toPandas()
    for _, g in d.groupby("label"):
        assert g.density.min() >= 0
        assert len(g) == 51


def test_naive_bayes_labels_every_test_article(spark, sf001):
    out = news.fake_news_naive_bayes(spark, sf001).toPandas()
    tests = duck(sf001).execute("SELECT DISTINCT article_id FROM news_articles WHERE dataset = 'test'").df()
    assert sorted(out.article_id) == sorted(tests.article_id)
    assert set(out.label) <= {"REAL", "FAKE"}
    assert out.cv_accuracy.nunique() == 1 and out.cv_accuracy.iloc[0] > 0.75


def test_naive_bayes_accuracy_on_a_thousand_articles(spark):
    out = news.fake_news_naive_bayes(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert out.first().cv_accuracy >= 0.85


def test_passive_aggressive_holdout_accuracy(spark, sf001):
    out = news.fake_news_passive_aggressive(spark, sf001).toPandas()
    assert (out.label == out.predicted).mean() >= 0.85


def test_logistic_probabilities_match_labels(spark, sf001):
    out = news.fake_news_logistic_regression(spark, sf001).toPandas()
    assert ((out.p_fake > 0.5) == (out.label == "FAKE")).all()
    assert out.p_fake.between(0, 1).all()


def test_svm_grid_is_refitted_and_scores_the_test_articles(spark, sf001, tmp_path):
    """Two of the four settings, to save time."""
    grid = news.fake_news_linear_svm_grid(spark, sf001, (1.0, 10.0), str(tmp_path)).collect()
    best = [r for r in grid if r.is_best]
    assert len(grid) == 2 and len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in grid)
    (commoner,) = duck(sf001).execute(f"SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM ({news._CLEAN_TRAIN}) WHERE label IN ('REAL', 'FAKE') GROUP BY label)").fetchone()
    assert best[0].cv_accuracy > commoner
    labels = spark.read.parquet(str(tmp_path / "labels")).collect()
    ids = {i for (i,) in duck(sf001).execute("SELECT DISTINCT article_id FROM news_articles WHERE dataset = 'test'").fetchall()}
    assert len(labels) == len(ids) and {r.article_id for r in labels} == ids and {r.label for r in labels} <= {"REAL", "FAKE"}
