"""Film-rating jobs: ingest with quarantine, popularity recommendations,
audience-based recommendations, user-based collaborative filtering, a learned
low-rank model and a streaming per-film summary.

Every job starts from the current ratings: valid events (rating 1..5 of a
catalogued film), one per (user, film), the latest ``rated_at`` winning and the
larger rating breaking a tie.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import recommend as rec
from kestrel.operators.relational import top_n_per_group
from kestrel.session import state_path
from kestrel.sources.fs import path_exists
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table


EVALUATION_COLUMNS = "n_held_out long, rmse_global double, rmse_film double, rmse_user_based double, rmse_low_rank double"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "film_ratings"), read_table(spark, data_dir, "films")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, films = _inputs(spark, data_dir)
    return rec.current_ratings(ratings, films)


# ---------------------------------------------------------------- ingest


def merge_rating_batch(spark: SparkSession, batch: DataFrame, films: DataFrame, state_dir: str,
                       batch_id: str) -> DataFrame:
    """Merge one batch of rating events into the current-ratings state.

    Valid events land in ``events/batch=<batch_id>`` and invalid ones in
    ``quarantine/batch=<batch_id>``; writing a batch replaces its own folder,
    so replaying a batch or resuming after a failed write leaves one copy. The
    current table is built from all event batches, latest ``rated_at`` first, and
    stored under ``current``, which is also what this returns.
    """
    valid = rec.valid_ratings(batch, films)
    in_range = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
    invalid = batch.where(~in_range).unionByName(
        batch.where(in_range).join(films.select("film_id"), "film_id", "left_anti")
    )
    valid.write.mode("overwrite").parquet(os.path.join(state_dir, "events", f"batch={batch_id}"))
    invalid.write.mode("overwrite").parquet(os.path.join(state_dir, "quarantine", f"batch={batch_id}"))
    events = spark.read.parquet(os.path.join(state_dir, "events"))
    agg = events.groupBy("user_id", "film_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_m"), F.count("*").alias("n_events")
    )
    rows = agg.select("user_id", "film_id", F.col("_m.rating").cast("int").alias("rating"),
                      F.col("_m.rated_at").alias("rated_at"), "n_events")
    write_table(rows, os.path.join(state_dir, "current"))
    return spark.read.schema(rows.schema).parquet(os.path.join(state_dir, "current"))


def ratings_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                   batch_id: str = "initial") -> DataFrame:
    """Validate the rating table as one batch, quarantine bad events and return
    the current-ratings table (user, film, rating, rated_at, n_events)."""
    ratings, films = _inputs(spark, data_dir)
    state_dir = state_dir or state_path(spark, "ratings_ingest", data_dir)
    return merge_rating_batch(spark, ratings, films, state_dir, batch_id)


# ---------------------------------------------------------------- popularity


def top_films_by_mean_rating(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    ratings, films = _inputs(spark, data_dir)
    stats = rec.film_stats(rec.current_ratings(ratings, films))
    return rec.top_films(stats, films, "mean_rating", k).select("rank", "film_id", "title", "mean_rating",
                                                                "n_ratings")


def top_films_by_high_share(spark: SparkSession, data_dir: str, k: int = 5, threshold: int = 4) -> DataFrame:
    ratings, films = _inputs(spark, data_dir)
    stats = rec.film_stats(rec.current_ratings(ratings, films), threshold)
    return rec.top_films(stats, films, "high_share", k).select("rank", "film_id", "title", "high_share",
                                                               "n_ratings")


def top_films_by_rating_count(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    ratings, films = _inputs(spark, data_dir)
    stats = rec.film_stats(rec.current_ratings(ratings, films))
    return rec.top_films(stats, films, "n_ratings", k).select("rank", "film_id", "title", "n_ratings")


def also_rated_films(spark: SparkSession, data_dir: str, anchor: int = 1, k: int = 5) -> DataFrame:
    return rec.also_rated(current(spark, data_dir), anchor, k)


def also_liked_films(spark: SparkSession, data_dir: str, anchor: int = 1, min_rating: int = 4,
                     k: int = 5) -> DataFrame:
    return rec.also_liked(current(spark, data_dir), anchor, min_rating, k)


def user_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.center_by_user(current(spark, data_dir))


def most_active_users(cur: DataFrame, n: int) -> list[int]:
    """The ``n`` users with the most current ratings (ties to the smaller id);
    a top-k over the per-user counts, so only ``n`` ids reach the driver."""
    counts = cur.groupBy("user_id").agg(F.count("*").alias("c"))
    return [r.user_id for r in counts.orderBy(F.desc("c"), "user_id").limit(n).collect()]


def rating_matrix_pivot(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                        n_users: int = 10) -> DataFrame:
    """Wide film x user matrix of current ratings for the chosen users (by
    default the ``n_users`` most active ones). ``recommend.unpivot_ratings``
    turns it back into long rows."""
    cur = current(spark, data_dir)
    users = users or most_active_users(cur, n_users)
    return rec.pivot_ratings(cur, users)


def film_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each film by calendar quarter and its change since the last
    quarter with ratings. A user counts once per film and quarter, with the latest
    rating. The window runs over a film's quarters, which are few."""
    valid = rec.valid_ratings(*_inputs(spark, data_dir))
    quarter = F.date_trunc("quarter", "rated_at").cast("date").alias("quarter_start")
    last = valid.groupBy("film_id", quarter, "user_id").agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"))
    means = last.groupBy("film_id", "quarter_start").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    before = F.lag("mean_rating").over(Window.partitionBy("film_id").orderBy("quarter_start"))
    return means.withColumn("change", F.col("mean_rating") - before)


# ---------------------------------------------------------------- collaborative filtering


def similar_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return rec.similar_users(current(spark, data_dir).select("user_id", "film_id", "rating"), k)


def user_based_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return rec.user_based_scores(current(spark, data_dir).select("user_id", "film_id", "rating"), k)


def fit_als(ratings: DataFrame, rank: int = 10, reg: float = 0.1, iters: int = 15, seed: int = 7):
    als = ALS(userCol="user_id", itemCol="film_id", ratingCol="rating", rank=rank, regParam=reg, maxIter=iters,
              seed=seed, coldStartStrategy="drop", nonnegative=False)
    return als.fit(ratings.select("user_id", "film_id", F.col("rating").cast("float").alias("rating")))


def als_holdout_rmse(cur: DataFrame, fraction: float = 0.1, seed: int = 11) -> float:
    """RMSE (predictions clipped to 1..5) of an ALS model on a random held-out
    share of the current ratings."""
    held = F.abs(F.xxhash64("user_id", "film_id", F.lit(seed))) % 1000 < int(fraction * 1000)
    model = fit_als(cur.where(~held))
    pred = model.transform(cur.where(held))
    err = pred.select(((F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0)) - F.col("rating")) ** 2)
                      .alias("e"))
    return err.agg(F.sqrt(F.avg("e"))).first()[0]


def als_film_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` unseen films per user from an alternating-least-squares
    factorisation of the current ratings.

    Films a user has rated are left out while the films are scored, so no more than
    ``k`` films per user and block of films leave a task.
    """
    cur = current(spark, data_dir).select("user_id", "film_id", "rating")
    model = fit_als(cur)
    best = rec.best_unseen(model.userFactors, model.itemFactors, cur, k)
    top = top_n_per_group(best, ["user_id"], [F.desc("predicted"), F.asc("film_id")], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "film_id", "predicted")


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of four recommenders on each user's last rating,
    learned from all others: the global mean, the film's mean, users alike, and
    the low-rank model. Where one has no prediction, the film's mean stands in,
    then the global mean; predictions are kept within 1 to 5."""
    fitting, held = (x.select("user_id", "film_id", "rating").cache() for x in rec.hold_out_last(current(spark, data_dir)))
    overall = fitting.agg(F.avg("rating")).first()[0]
    if overall is None or held.isEmpty():
        return spark.createDataFrame([(0, None, None, None, None)], EVALUATION_COLUMNS)
    films = fitting.groupBy("film_id").agg(F.avg("rating").alias("film"))
    alike = rec.user_film_scores(fitting, held).withColumnRenamed("score", "user_based")
    learned = fit_als(fitting).transform(held).select("user_id", "film_id", F.col("prediction").cast("double").alias("low_rank"))
    rows = held.join(films, "film_id", "left").join(alike, ["user_id", "film_id"], "left").join(learned, ["user_id", "film_id"], "left")
    either = F.coalesce("film", F.lit(overall))
    guesses = {"global": F.lit(overall), "film": either, "user_based": F.coalesce("user_based", either),
               "low_rank": F.coalesce(F.nanvl("low_rank", F.lit(None)), either)}
    rmse = [F.sqrt(F.avg((F.least(F.greatest(g, F.lit(1.0)), F.lit(5.0)) - F.col("rating")) ** 2)).alias(f"rmse_{m}") for m, g in guesses.items()]
    result = rows.agg(F.count("*").alias("n_held_out"), *rmse).collect()
    fitting.unpersist()
    held.unpersist()
    return spark.createDataFrame(result, EVALUATION_COLUMNS)


def user_pair_comparison(spark: SparkSession, data_dir: str, user_a: int | None = None, user_b: int | None = None) -> DataFrame:
    """Two users' ratings side by side on the films both rated, with the Pearson
    correlation over these films; by default the two most active users."""
    cur = current(spark, data_dir)
    if user_a is None or user_b is None:
        user_a, user_b = (most_active_users(cur, 2) + [None, None])[:2]
    pair = spark.createDataFrame([(user_a, user_b)], "u bigint, v bigint")
    rows = rec.co_rated(cur, pair).join(rec.user_pearson(cur, pair), ["u", "v"])
    return rows.join(read_table(spark, data_dir, "films"), "film_id").select(
        F.col("u").alias("user_a"), F.col("v").alias("user_b"), "film_id", "title", F.col("r_u").alias("rating_a"),
        F.col("r_v").alias("rating_b"), "similarity")


def load_rating_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Long rating rows of a headed CSV with one row per user (first column
    ``user_id``) and one column per film, headed by its id; empty cells give no row."""
    return rec.rating_matrix_cells(spark.read.option("header", True).option("maxColumns", 10_000_000).csv(path))


# ---------------------------------------------------------------- streaming


def film_rating_stats_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per-film count and mean of current ratings, maintained from the rating
    event stream.

    A streaming aggregation keeps, per (user, film), the latest valid rating in
    the state store (update mode); each micro-batch writes its changed pairs to
    the sink under its batch id, replacing an earlier attempt of that batch. The
    per-film summary is then taken over the newest row of every pair, so a
    re-rating replaces the old value and a restart never double counts.
    """
    from kestrel.streaming.retail_streams import _batch_writer, _run, current_rows
    from kestrel.streaming.sources import read_stream, use_rocksdb_state

    state_dir = state_dir or state_path(spark, "film_rating_stats_stream", data_dir)
    use_rocksdb_state(spark)
    films = read_table(spark, data_dir, "films").select("film_id")
    events = read_stream(spark, data_dir, "film_ratings", files_per_trigger)
    valid = events.where(F.col("rating").between(1, 5)).join(films, "film_id", "left_semi")
    latest = valid.groupBy("user_id", "film_id").agg(F.max(F.struct("rated_at", "rating")).alias("m")).select(
        "user_id", "film_id", F.col("m.rated_at").alias("rated_at"), F.col("m.rating").alias("rating")
    )
    sink = os.path.join(state_dir, "sink")
    _run(latest.writeStream.outputMode("update").foreachBatch(_batch_writer(sink)),
         os.path.join(state_dir, "checkpoint"))
    pairs = current_rows(spark, sink, ["user_id", "film_id"])
    if pairs is None or not path_exists(spark, sink):
        return spark.createDataFrame([], "film_id bigint, n_ratings bigint, mean_rating double")
    return pairs.groupBy("film_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what the exact rating
# questions return; tests compare the jobs above with them.

CURRENT_RATINGS_SQL = """
  SELECT user_id, film_id, rating, rated_at, n_events FROM (
    SELECT user_id, film_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC, rating DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, film_id) AS n_events
    FROM film_ratings WHERE rating BETWEEN 1 AND 5 AND film_id IN (SELECT film_id FROM films)) WHERE rn = 1
"""

RATINGS_INGEST_SQL = CURRENT_RATINGS_SQL

_STATS = f"""
  SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
         count(*) FILTER (WHERE rating >= 4) / count(*) AS high_share
  FROM ({CURRENT_RATINGS_SQL}) GROUP BY film_id
"""

FILM_RATING_DRIFT_SQL = """
WITH v AS (SELECT r.* FROM film_ratings r JOIN films USING (film_id) WHERE rating BETWEEN 1 AND 5),
u AS (SELECT film_id, CAST(date_trunc('quarter', rated_at) AS DATE) AS quarter_start, rating,
             row_number() OVER (PARTITION BY film_id, user_id, date_trunc('quarter', rated_at)
                                ORDER BY rated_at DESC, rating DESC) AS rn FROM v),
m AS (SELECT film_id, quarter_start, count(*) AS n_ratings, avg(rating) AS mean_rating FROM u WHERE rn = 1 GROUP BY 1, 2)
SELECT *, mean_rating - lag(mean_rating) OVER (PARTITION BY film_id ORDER BY quarter_start) AS change FROM m
"""

TOP_FILMS_BY_MEAN_RATING_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, film_id, title, mean_rating, n_ratings FROM (
  SELECT row_number() OVER (ORDER BY mean_rating DESC, film_id) AS rank, s.film_id, f.title, mean_rating, n_ratings
  FROM ({_STATS}) s JOIN films f USING (film_id)) WHERE rank <= 5
"""

TOP_FILMS_BY_HIGH_SHARE_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, film_id, title, high_share, n_ratings FROM (
  SELECT row_number() OVER (ORDER BY high_share DESC, film_id) AS rank, s.film_id, f.title, high_share, n_ratings
  FROM ({_STATS}) s JOIN films f USING (film_id)) WHERE rank <= 5
"""

TOP_FILMS_BY_RATING_COUNT_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, film_id, title, n_ratings FROM (
  SELECT row_number() OVER (ORDER BY n_ratings DESC, film_id) AS rank, s.film_id, f.title, n_ratings
  FROM ({_STATS}) s JOIN films f USING (film_id)) WHERE rank <= 5
"""

ALSO_RATED_FILMS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}), a AS (SELECT user_id FROM c WHERE film_id = 1),
n AS (SELECT film_id, count(*) AS n_both FROM c WHERE film_id <> 1 AND user_id IN (SELECT user_id FROM a)
      GROUP BY film_id)
SELECT CAST(rank AS INTEGER) AS rank, film_id, n_both, share FROM (
  SELECT row_number() OVER (ORDER BY n_both / (SELECT count(*) FROM a) DESC, film_id) AS rank, film_id, n_both,
         n_both / (SELECT count(*) FROM a) AS share FROM n) WHERE rank <= 5
"""

ALSO_LIKED_FILMS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}), a AS (SELECT user_id FROM c WHERE film_id = 1 AND rating >= 4),
n AS (SELECT film_id, avg(rating) AS mean_rating, count(*) AS n_fans FROM c
      WHERE film_id <> 1 AND user_id IN (SELECT user_id FROM a) GROUP BY film_id)
SELECT CAST(rank AS INTEGER) AS rank, film_id, mean_rating, n_fans FROM (
  SELECT row_number() OVER (ORDER BY mean_rating DESC, n_fans DESC, film_id) AS rank, * FROM n) WHERE rank <= 5
"""

USER_CENTERED_RATINGS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL})
SELECT user_id, film_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM c
"""

_PAIRS = f"""
WITH c AS (SELECT user_id, film_id, CAST(rating AS DOUBLE) AS r FROM ({CURRENT_RATINGS_SQL})),
p AS (SELECT a.user_id AS u, b.user_id AS v, count(*) AS n, sum(a.r) AS sx, sum(b.r) AS sy, sum(a.r * a.r) AS sxx,
             sum(b.r * b.r) AS syy, sum(a.r * b.r) AS sxy
      FROM c a JOIN c b ON a.film_id = b.film_id AND a.user_id <> b.user_id GROUP BY 1, 2),
s AS (SELECT u, v, n, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS sim FROM p
      WHERE n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0)
"""

SIMILAR_USERS_SQL = f"""
{_PAIRS}
SELECT user_id, CAST(rank AS INTEGER) AS rank, other_user_id, similarity, n_common FROM (
  SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY sim DESC, v) AS rank, v AS other_user_id,
         sim AS similarity, n AS n_common FROM s) WHERE rank <= 5
"""

USER_BASED_RECOMMENDATIONS_SQL = f"""
{_PAIRS},
m AS (SELECT user_id, avg(r) AS m FROM c GROUP BY user_id),
den AS (SELECT u, sum(abs(sim)) AS d FROM s GROUP BY u),
num AS (SELECT s.u, c.film_id, sum(s.sim * (c.r - m.m)) AS nu FROM s JOIN c ON c.user_id = s.v
        JOIN m ON m.user_id = s.v GROUP BY 1, 2),
sc AS (SELECT num.u AS user_id, num.film_id, mu.m + nu / d AS score FROM num JOIN den ON num.u = den.u
       JOIN m mu ON mu.user_id = num.u
       WHERE d > 0 AND NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = num.u AND c.film_id = num.film_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, film_id, score FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, film_id) AS rank, film_id, score
  FROM sc) WHERE rank <= 5
"""

FILM_RATING_STATS_STREAM_SQL = f"""
SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({CURRENT_RATINGS_SQL}) GROUP BY film_id
"""

USER_PAIR_COMPARISON_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
u AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS place FROM c GROUP BY user_id),
j AS (SELECT a.user_id AS user_a, b.user_id AS user_b, film_id, a.rating AS rating_a, b.rating AS rating_b
      FROM c a JOIN c b USING (film_id) WHERE a.user_id = (SELECT user_id FROM u WHERE place = 1)
                                          AND b.user_id = (SELECT user_id FROM u WHERE place = 2)),
s AS (SELECT CASE WHEN count(*) >= 2 AND stddev_samp(rating_a) > 0 AND stddev_samp(rating_b) > 0
                  THEN corr(rating_a, rating_b) END AS similarity FROM j)
SELECT user_a, user_b, film_id, title, rating_a, rating_b, similarity FROM j JOIN films USING (film_id), s
"""

CURRENT_RATING_ROWS_SQL = f"SELECT user_id, film_id, rating FROM ({CURRENT_RATINGS_SQL})"
