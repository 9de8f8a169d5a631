"""Rating jobs against their DuckDB statements, plus the laws of the wide
matrix round trip, the streaming summary and the low-rank model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.plans import ratings
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (ratings.ratings_ingest, ratings.RATINGS_INGEST_SQL),
    (ratings.top_films_by_mean_rating, ratings.TOP_FILMS_BY_MEAN_RATING_SQL),
    (ratings.top_films_by_high_share, ratings.TOP_FILMS_BY_HIGH_SHARE_SQL),
    (ratings.top_films_by_rating_count, ratings.TOP_FILMS_BY_RATING_COUNT_SQL),
    (ratings.also_rated_films, ratings.ALSO_RATED_FILMS_SQL),
    (ratings.also_liked_films, ratings.ALSO_LIKED_FILMS_SQL),
    (ratings.user_centered_ratings, ratings.USER_CENTERED_RATINGS_SQL),
    (ratings.similar_users, ratings.SIMILAR_USERS_SQL),
    (ratings.user_pair_comparison, ratings.USER_PAIR_COMPARISON_SQL),
    (ratings.user_based_recommendations, ratings.USER_BASED_RECOMMENDATIONS_SQL),
    (ratings.film_rating_stats_stream, ratings.FILM_RATING_STATS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    if job in (ratings.ratings_ingest, ratings.film_rating_stats_stream):
        df = job(spark, d, str(tmp_path / "state"))
    else:
        df = job(spark, d)
    assert_matches_sql(df, sql, d)


def test_ingest_replay_changes_nothing(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first = rows_of(ratings.ratings_ingest(spark, sf001, state))
    stored = spark.read.parquet(f"{state}/current")
    assert rows_of(stored) == first
    again = rows_of(ratings.ratings_ingest(spark, sf001, state))
    assert first == again == rows_of(spark.read.parquet(f"{state}/current"))


def test_stream_resume_does_not_double_count(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first = rows_of(ratings.film_rating_stats_stream(spark, sf001, state))
    again = rows_of(ratings.film_rating_stats_stream(spark, sf001, state))
    assert first == again


def test_als_holdout_error(spark, sf001):
    assert ratings.als_holdout_rmse(ratings.current(spark, sf001)) <= 1.1


def test_als_recommends_only_unseen_films(spark, sf001):
    recs = ratings.als_film_recommendations(spark, sf001)
    cur = ratings.current(spark, sf001)
    assert recs.join(cur, ["user_id", "film_id"]).count() == 0
    assert recs.where(F.isnan("predicted") | F.col("predicted").isNull()).count() == 0
    assert recs.groupBy("user_id").count().where("count > 5").count() == 0


def test_sql_over_views(spark):
    from kestrel.sources.tables import sql_over_views

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE v = 'b'", t=df).first().n == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rating_drift_matches_sql(spark, tables, request):
    d = request.getfixturevalue(tables)
    assert_matches_sql(ratings.film_rating_drift(spark, d), ratings.FILM_RATING_DRIFT_SQL, d)


def test_pivot_keeps_films_that_only_others_rated(spark, sf001):
    cur = ratings.current(spark, sf001)
    assert ratings.rating_matrix_pivot(spark, sf001).count() == cur.select("film_id").distinct().count()


def test_pair_comparison_is_symmetric(spark, sf001):
    rows = ratings.user_pair_comparison(spark, sf001).collect()
    a, b = rows[0].user_a, rows[0].user_b
    other = {r.film_id: r for r in ratings.user_pair_comparison(spark, sf001, b, a).collect()}
    assert len(rows) == len(other)
    for r in rows:
        o = other[r.film_id]
        assert (r.rating_a, r.rating_b) == (o.rating_b, o.rating_a) and r.similarity == pytest.approx(o.similarity)


def test_evaluation_means_by_hand(spark, sf001):
    """The held-out ratings and the errors of the two means, counted in plain Python."""
    by_user = {}
    for r in ratings.current(spark, sf001).collect():
        by_user.setdefault(r.user_id, []).append((r.rated_at, r.film_id, r.rating))
    held = [max(x) for x in by_user.values() if len(x) > 1]
    fitting = [y for x in by_user.values() for y in (sorted(x)[:-1] if len(x) > 1 else x)]
    overall = sum(y[2] for y in fitting) / len(fitting)
    films = {}
    for _, film, rating in fitting:
        films.setdefault(film, []).append(rating)
    mean = lambda film: sum(films[film]) / len(films[film]) if film in films else overall
    rmse = lambda guess: (sum((guess(film) - rating) ** 2 for _, film, rating in held) / len(held)) ** 0.5
    got = ratings.recommender_evaluation(spark, sf001).first()
    assert got.n_held_out == len(held)
    assert got.rmse_global == pytest.approx(rmse(lambda film: overall)) and got.rmse_film == pytest.approx(rmse(mean))
    assert got.rmse_user_based < got.rmse_global and got.rmse_low_rank < got.rmse_global
