"""Water-point jobs: cleaning, profiling and information gain, fitted
encoders, geographic clusters, fold assignment and three-class status models
(forest, boosted trees, discriminant analysis, L1 logistic selection, vote).

Model features come from the cleaned table: high-cardinality categories are
count-encoded and the others become indicators, both fitted on the training
rows of each fold; numbers pass through with gaps filled by training means.
"""

from __future__ import annotations

import copy
import json
import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parse import parse_date_multi
from kestrel.operators import features as fe
from kestrel.operators import linear as lin
from kestrel.operators import profile as prof
from kestrel.operators.foresttable import ForestGrower, ForestTable, stored
from kestrel.operators.sampling import stratified_folds
from kestrel.session import right_sized, state_path
from kestrel.sources.sinks import write_headed_csv, write_table
from kestrel.sources.tables import read_table

CLASSES = ("functional", "functional needs repair", "non functional")
FOLD_SEED = 42
MISSING_MARKERS = ("", "0", "-", "not known", "none", "no")
DROPPED = ("date_recorded", "quantity_group", "payment_type", "scheme_name", "recorded_by", "district_code",
           "region_code", "region", "public_meeting")
HIGH_CARDINALITY = ("funder", "installer", "wpt_name", "lga", "ward")
LOW_CARDINALITY = ("basin", "scheme_management", "extraction_type", "management", "payment", "water_quality",
                   "quantity", "source", "waterpoint_type", "permit")
NUMBERS = ("amount_tsh", "gps_height", "longitude", "latitude", "num_private", "population", "construction_year",
           "age", "recorded_year", "recorded_month")
CROSSED = (("scheme_management", "payment"), ("basin", "source"), ("source", "waterpoint_type"),
           ("extraction_type", "waterpoint_type"), ("source", "extraction_type"), ("water_quality", "quantity"),
           ("extraction_type", "payment"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "water_points")


def training(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


# ---------------------------------------------------------------- cleaning


def _unify(c: str) -> Column:
    v = F.lower(F.trim(F.col(c)))
    return F.when(v.isNull() | v.isin(*MISSING_MARKERS), F.lit("unknown")).otherwise(v)


def place_means(df: DataFrame) -> tuple[DataFrame, Row]:
    """Mean valid longitude, latitude and population of every ``lga``, and of all rows."""
    valid_geo, good_pop = F.col("longitude") != 0, F.col("population") > 1
    means = [F.avg(F.when(valid_geo, F.col("longitude"))).alias("_lon"), F.avg(F.when(valid_geo, F.col("latitude"))).alias("_lat"),
             F.avg(F.when(good_pop, F.col("population"))).alias("_pop")]
    return df.groupBy("lga").agg(*means), df.agg(*means).first()


def clean_points(raw: DataFrame, means: tuple[DataFrame, Row] | None = None) -> DataFrame:
    """Unify missing markers, parse dates, derive age, repair zero
    coordinates and 0/1 populations with the mean of the same ``lga`` (or of
    all rows), and drop redundant columns. The repairs are the ``place_means``
    of ``raw`` itself or those given, joined on ``lga``, one row per district."""
    df = raw.withColumns({
        "funder": _unify("funder"), "installer": _unify("installer"),
        "scheme_management": F.coalesce(F.col("scheme_management"), F.lit("unknown")),
        "recorded_date": parse_date_multi(F.col("date_recorded")),
        "construction_year": F.when(F.col("construction_year") != 0, F.col("construction_year")),
    }).withColumn("age", (F.year("recorded_date") - F.col("construction_year")).cast("int"))
    valid_geo = F.col("longitude") != 0
    by_lga, overall = means or place_means(raw)
    fixed = df.join(by_lga, "lga", "left").withColumns({
        "longitude": F.when(valid_geo, F.col("longitude")).otherwise(F.coalesce("_lon", F.lit(overall["_lon"]))),
        "latitude": F.when(valid_geo, F.col("latitude")).otherwise(F.coalesce("_lat", F.lit(overall["_lat"]))),
        "population": F.when(F.col("population").isin(0, 1), F.coalesce("_pop", F.lit(overall["_pop"])))
        .otherwise(F.col("population").cast("double")),
    })
    cols = ["id", "dataset", "status_group", "recorded_date", "amount_tsh", "funder", "gps_height", "installer",
            "longitude", "latitude", "wpt_name", "num_private", "basin", "lga", "ward", "population",
            "scheme_management", "permit", "construction_year", "age", "extraction_type", "management", "payment",
            "water_quality", "quantity", "source", "waterpoint_type"]
    return fixed.select(*cols)


def water_points_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = os.path.join(out_dir or state_path(spark, "water_points_clean", data_dir), "clean")
    write_table(clean_points(points(spark, data_dir)), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- profiling


def information_gain(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``H(Y) - sum_v p(v) H(Y | v)`` in bits for every feature, each distinct
    stored value (NULL included) a category. One grouped count over
    (feature, value, class) serves every feature."""
    long = prof.long_values(df, features, keep=[target])
    cnt = long.groupBy("column", "value", target).agg(F.count("*").alias("n"))
    per_value = cnt.groupBy("column", "value").agg(
        F.sum("n").alias("nv"), F.collect_list("n").alias("ns"))
    cond = per_value.select("column", "value", "nv", F.aggregate(
        "ns", F.lit(0.0), lambda acc, n: acc - (n / F.col("nv")) * F.log2(n / F.col("nv"))).alias("h"))
    total = df.count()
    hy = df.groupBy(target).agg(F.count("*").alias("n")).select(
        F.sum(-(F.col("n") / total) * F.log2(F.col("n") / total)).alias("hy")).first()["hy"] or 0.0
    gain = cond.groupBy("column").agg(
        (F.lit(hy) - F.sum(F.col("nv") / total * F.col("h"))).alias("info_gain"), F.count("*").alias("n_values"))
    ranked = gain.withColumn("info_gain", F.greatest(F.lit(0.0), F.least(F.lit(hy), F.col("info_gain"))))
    from kestrel.operators.relational import top_k

    return top_k(ranked, [F.desc("info_gain"), F.asc("column")], len(features)).select(
        F.col("rank").cast("int").alias("rank"), F.col("column").alias("feature"), "info_gain", "n_values")


def water_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training(points(spark, data_dir))
    feats = [c for c in train.columns if c not in ("id", "dataset", "status_group")]
    return information_gain(train, feats, "status_group")


def water_status_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    from kestrel.operators.relational import share_within

    train = training(points(spark, data_dir)).where(F.col("quantity").isNotNull())
    counts = train.groupBy("quantity", "status_group").agg(F.count("*").alias("n_points"))
    return share_within(counts, "n_points", ["quantity"])


def water_low_information_columns(spark: SparkSession, data_dir: str, max_top_share: float = 0.95) -> DataFrame:
    df = points(spark, data_dir)
    cols = [c for c in df.columns if c != "id"]
    summ = prof.categorical_summary(df, cols)
    share = F.try_divide(F.col("top_count"), F.col("n"))
    return summ.select("column", "n_distinct", share.alias("top_share"),
                       ((F.col("n") == 0) | (F.col("n_distinct") <= 1) | F.coalesce(share >= max_top_share, F.lit(False)))
                       .alias("flagged"))


def organisation_names(names: DataFrame) -> DataFrame:
    """The organisation that each ``name`` (with ``n`` points) of a ``role`` stands for.

    Some records cut names to six characters, so a name of five or six stands for
    the most frequent name that begins with it (ties: the longer, then the first
    in the alphabet); other names stand for themselves.
    """
    start = F.explode(F.array_distinct(F.array(F.left("name", F.lit(5)), F.left("name", F.lit(6))))).alias("short")
    best = F.min(F.struct((-F.col("n")).alias("n"), (-F.char_length("name")).alias("length"), "name"))["name"]
    full = names.select("role", "name", "n", start).groupBy("role", "short").agg(best.alias("full"))
    full = full.where(F.char_length("short").isin(5, 6)).withColumnRenamed("short", "name")
    return names.join(full, ["role", "name"], "left").select("role", "name", F.coalesce("full", "name").alias("organisation"))


def water_organisation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, spellings and the share of working points of each funder and
    installer, with the spellings of an organisation put together. Points are
    counted by stored text first, so all later steps work on distinct texts."""
    roles = F.inline(F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("stored")) for c in ("funder", "installer")]))
    texts = points(spark, data_dir).select("status_group", roles).groupBy("role", "stored").agg(
        F.count("*").alias("n"), F.count("status_group").alias("n_surveyed"),
        F.count_if(F.col("status_group") == "functional").alias("n_working"))
    bare = F.trim(F.regexp_replace(F.lower("stored"), r"\s+", " "))
    texts = texts.withColumn("name", F.when(bare.isNull() | bare.isin(*MISSING_MARKERS), "unknown").otherwise(bare))
    named = texts.join(organisation_names(texts.groupBy("role", "name").agg(F.sum("n").alias("n"))), ["role", "name"])
    surveyed = F.sum("n_surveyed")
    return named.groupBy("role", "organisation").agg(
        F.count("stored").alias("n_spellings"), F.sum("n").alias("n_points"), surveyed.alias("n_surveyed"),
        F.try_divide(F.sum("n_working"), surveyed).alias("functional_share"))


# ---------------------------------------------------------------- encoders and derived features


def water_count_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    df = points(spark, data_dir)
    enc = fe.count_encode(training(df), df.select("id", *HIGH_CARDINALITY), HIGH_CARDINALITY)
    return enc.select("id", *HIGH_CARDINALITY)


def water_power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training(points(spark, data_dir))
    return fe.fit_yeo_johnson(train, ["amount_tsh", "gps_height", "population"])


def water_interaction_features(spark: SparkSession, data_dir: str, months: Sequence[int] = (6, 7, 8, 9, 10)
                               ) -> DataFrame:
    df = points(spark, data_dir)
    date = parse_date_multi(F.col("date_recorded"))
    crossed = {f"{a}_x_{b}": F.concat(F.coalesce(F.col(a).cast("string"), F.lit("unknown")), F.lit("_"),
                                      F.coalesce(F.col(b).cast("string"), F.lit("unknown"))) for a, b in CROSSED}
    return df.select("id", F.month(date).isin(*months).alias("dry_season"),
                     (F.col("num_private") > 0).alias("has_private"), *[v.alias(k) for k, v in crossed.items()])


def water_fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    train = training(points(spark, data_dir)).select("id", "status_group")
    return stratified_folds(train, "id", k, seed, ["status_group"]).select("id", "fold")


# ---------------------------------------------------------------- geographic clusters


def _standardised_coords(spark: SparkSession, data_dir: str):
    df = points(spark, data_dir)
    valid = F.col("longitude") != 0
    st = training(df).where(valid).agg(F.avg("longitude").alias("mx"), F.stddev_samp("longitude").alias("sx"),
                                      F.avg("latitude").alias("my"), F.stddev_samp("latitude").alias("sy")).first()
    z = df.select("id", "dataset", valid.alias("valid"),
                  ((F.col("longitude") - st.mx) / st.sx).alias("zx"), ((F.col("latitude") - st.my) / st.sy).alias("zy"))
    return z


def cluster_centers(rows: DataFrame, k: int, seed: int) -> list:
    """``k`` centres of the points (zx, zy), each the mean of its points; one per
    distinct point if there are no more than ``k``."""
    distinct = rows.distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        return [tuple(r) for r in distinct]
    vec = VectorAssembler(inputCols=["zx", "zy"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(vec)
    return fe.lloyd_refine(rows, ["zx", "zy"], [c.tolist() for c in model.clusterCenters()]).tolist()


def water_population_fill(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 3) -> DataFrame:
    """Replace missing populations (0 or 1) by the mean of the training points in
    the same of ``k`` geographic clusters, or of all if the cluster knows none."""
    raw = points(spark, data_dir)
    places = clean_points(raw).select("id", "dataset", "longitude", "latitude").join(raw.select("id", "population"), "id")
    known = F.col("population") > 1
    st = training(places).agg(
        F.avg("longitude").alias("mx"), F.stddev_samp("longitude").alias("sx"), F.avg("latitude").alias("my"),
        F.stddev_samp("latitude").alias("sy"), F.avg(F.when(known, F.col("population"))).alias("population")).first()
    z = places.select("id", "dataset", "population", ((F.col("longitude") - F.lit(st.mx)) / F.lit(st.sx or 1.0)).alias("zx"),
                      ((F.col("latitude") - F.lit(st.my)) / F.lit(st.sy or 1.0)).alias("zy"))
    fit_rows, _ = right_sized(training(z).select("zx", "zy"))
    centers = cluster_centers(fit_rows, k, seed) or [(0.0, 0.0)]
    fit_rows.unpersist()
    dealt = z.withColumn("cluster", fe.nearest_center([F.col("zx"), F.col("zy")], centers)[0])
    means = training(dealt).where(known).groupBy("cluster").agg(F.avg("population").alias("mean"))
    missing = F.coalesce(F.col("population").isin(0, 1), F.lit(False))
    fill = F.coalesce("mean", F.lit(st.population))
    return dealt.join(means, "cluster", "left").select(
        "id", "cluster", F.when(missing, fill).otherwise(F.col("population").cast("double")).alias("population"), missing.alias("filled"))


def water_geo_clusters(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 3) -> DataFrame:
    """k-means on standardised coordinates of valid training points: k-means||
    initialisation and MLlib iterations, then Lloyd steps until the centres
    stop moving, so each centre is the mean of its points."""
    z = _standardised_coords(spark, data_dir)
    fit_rows, _ = right_sized(z.where((F.col("dataset") == "train") & F.col("valid")).select("zx", "zy"))
    centers = cluster_centers(fit_rows, k, seed)
    fit_rows.unpersist()
    cl, eu, man = fe.nearest_center([F.col("zx"), F.col("zy")], centers)
    v = F.col("valid")
    return z.select("id", F.when(v, cl).alias("cluster"), F.when(v, eu).alias("euclid"),
                    F.when(v, man).alias("manhattan"))


def water_kmeans_elbow(spark: SparkSession, data_dir: str, ks: Sequence[int] = (10, 20, 30, 40, 60, 80, 100, 150),
                       seed: int = 3) -> DataFrame:
    """Within-cluster sum of squares of k-means on the standardised valid
    training coordinates, for each k (NULL if there are fewer points); the input is
    cached once for all fits."""
    z = _standardised_coords(spark, data_dir)
    rows, n = right_sized(VectorAssembler(inputCols=["zx", "zy"], outputCol="features").transform(
        z.where((F.col("dataset") == "train") & F.col("valid")).select("zx", "zy")))
    out = []
    for k in ks:
        if k > n:
            out.append((int(k), None))
            continue
        m = KMeans(k=k, seed=seed, maxIter=100).fit(rows)
        out.append((int(k), float(m.summary.trainingCost)))
    rows.unpersist()
    return spark.createDataFrame(out, "k int, wss double")


# ---------------------------------------------------------------- model features


def label_index() -> Column:
    expr = F.lit(None).cast("double")
    for i, c in enumerate(CLASSES):
        expr = F.when(F.col("status_group") == c, float(i)).otherwise(expr)
    return expr


def decode(col: str = "prediction") -> Column:
    expr = F.lit(None).cast("string")
    for i, c in enumerate(CLASSES):
        expr = F.when(F.col(col) == float(i), c).otherwise(expr)
    return expr


def model_table(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"recorded_year": F.year("recorded_date"), "recorded_month": F.month("recorded_date"),
                              "label": label_index(), "permit": F.col("permit").cast("string")})


class WaterFeatures:
    """Encoders fitted on training rows: counts for high-cardinality
    categories, indicators for the others, training means for missing numbers."""

    def __init__(self, counts: dict[str, DataFrame], levels: dict[str, list[str]], means: dict[str, float]):
        self.counts, self.levels, self.means = counts, levels, means
        ind_names, self._ind = fe.indicators(levels)
        self.names = list(NUMBERS) + [f"{c}_count" for c in HIGH_CARDINALITY] + ind_names

    @classmethod
    def fit(cls, train: DataFrame) -> "WaterFeatures":
        """The counts are stored, so encoding rows doesn't count the training rows again."""
        means = train.agg(*[F.avg(c).alias(c) for c in NUMBERS]).first()
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("_v")) for c in HIGH_CARDINALITY]))
        counts = stored(train.select(values).groupBy("column", "_v").agg(F.count("*").alias("_n")), "counts")
        return cls({c: counts.where(F.col("column") == c).select("_v", "_n") for c in HIGH_CARDINALITY}, fe.category_levels(train, LOW_CARDINALITY),
                   {c: (means[c] if means[c] is not None else 0.0) for c in NUMBERS})

    def transform(self, df: DataFrame) -> DataFrame:
        enc = fe.encode_counts(self.counts, df, suffix="_count")
        xs = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.means[c]))) for c in NUMBERS]
        xs += [F.col(f"{c}_count").cast("double") for c in HIGH_CARDINALITY] + self._ind
        return enc.select("id", "label", array_to_vector(F.array(*xs)).alias("features"))


def _clean_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows, stored, as models read them many times."""
    return stored(model_table(clean_points(points(spark, data_dir))), "points")


def _folded(spark: SparkSession, data_dir: str, k: int = 5):
    rows = _clean_model_rows(spark, data_dir)
    train = training(rows)
    return stratified_folds(train, "id", k, FOLD_SEED, ["status_group"]).cache(), rows


def forest(trees: int = 100, depth: int = 25, seed: int = 1) -> ForestGrower:
    return ForestGrower(trees, depth, seed)


def boosted(depth: int = 7, rate: float = 0.3, min_leaf: int = 200, rounds: int = 20, seed: int = 1):
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=depth, stepSize=rate,
                        minInstancesPerNode=min_leaf, maxIter=rounds, seed=seed)
    return OneVsRest(classifier=gbt, labelCol="label", featuresCol="features")


def _fit_on(train: DataFrame, estimator, extra=None):
    feats = WaterFeatures.fit(train)
    rows, _ = right_sized(feats.transform(train))
    if extra is not None:
        rows = extra(rows)
    model = estimator.fit(rows)
    rows.unpersist()
    return feats, model


def out_of_fold(folded: DataFrame, estimator, k: int = 5) -> DataFrame:
    """Predict every training row with a model fitted on the other folds. The folds
    are fitted side by side, as many steps of a fit don't keep all cores busy."""

    def predict(f: int) -> DataFrame:
        train, test = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
        feats, model = _fit_on(train, estimator)
        return model.transform(feats.transform(test)).select("id", "label", "prediction", F.lit(f).alias("fold"))

    with ThreadPoolExecutor(k) as pool:
        return reduce(DataFrame.unionByName, pool.map(predict, range(1, k + 1)))


def confusion(pred: DataFrame) -> DataFrame:
    """All (actual, predicted) pairs with counts, row shares and error shares."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(float(a), float(p)) for a in range(3) for p in range(3)], "label double, prediction double")
    counts = pred.groupBy("label", "prediction").agg(F.count("*").alias("n_points"))
    full = grid.join(counts, ["label", "prediction"], "left").fillna({"n_points": 0})
    from pyspark.sql import Window

    row_share = F.try_divide(F.col("n_points"), F.sum("n_points").over(Window.partitionBy("label")))
    return full.select(decode("label").alias("actual"), decode("prediction").alias("predicted"), "n_points",
                       F.coalesce(row_share, F.lit(0.0)).alias("row_share")).withColumn(
        "error_share", F.when(F.col("actual") == F.col("predicted"), 0.0).otherwise(F.col("row_share")))


def fold_accuracy(pred: DataFrame) -> DataFrame:
    return pred.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count("*").alias("n_rows"))


def fitted_forest(spark: SparkSession, data_dir: str):
    """Encoders and forest fitted on all training rows as they are now, and all
    cleaned rows."""
    rows = _clean_model_rows(spark, data_dir)
    feats, model = _fit_on(training(rows), forest())
    return feats, model, rows


def water_random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold confusion matrix of the forest over 5 stratified folds."""
    folded, _ = _folded(spark, data_dir)
    out = confusion(out_of_fold(folded, forest())).cache()
    out.count()
    folded.unpersist()
    return out


def water_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    folded, _ = _folded(spark, data_dir)
    return fold_accuracy(out_of_fold(folded, boosted()))


class PcaForest:
    """Yeo-Johnson per input (lambda fitted on the training rows), standard
    scaling, projection on all centred principal components, then a forest."""

    def __init__(self, trees: int = 100, depth: int = 25):
        self.rf = ForestGrower(trees, depth, features="features_pca")

    def fit(self, rows: DataFrame) -> "PcaForest":
        """A fitted copy, so that several fits can run at a time."""
        self = copy.copy(self)
        arr = rows.select("id", "label", vector_to_array("features").alias("a"))
        p = len(arr.first()["a"])
        wide = arr.select("id", "label", *[F.col("a")[i].alias(f"f{i}") for i in range(p)])
        self.p = p
        self.yj = {r.column: r["lambda"] for r in fe.fit_yeo_johnson(wide, [f"f{i}" for i in range(p)]).collect()}
        z = self._yj(rows)
        self.scaler = StandardScaler(inputCol="yj", outputCol="std", withMean=True, withStd=True).fit(z)
        s = self.scaler.transform(z)
        self.pca = PCA(k=p, inputCol="std", outputCol="features_pca").fit(s)
        self.model = self.rf.fit(self.pca.transform(s))
        return self

    def _yj(self, rows: DataFrame) -> DataFrame:
        a = vector_to_array("features")
        cols = [fe.yeo_johnson(a[i], float(self.yj.get(f"f{i}", 1.0))) for i in range(self.p)]
        return rows.withColumn("yj", array_to_vector(F.array(*cols)))

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self.pca.transform(self.scaler.transform(self._yj(rows))))


def water_pca_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    folded, _ = _folded(spark, data_dir)
    return fold_accuracy(out_of_fold(folded, PcaForest()))


# ---------------------------------------------------------------- discriminant analysis


class LinearDiscriminant:
    """Linear discriminant analysis from one grouped Gram aggregate: class
    means and counts give the priors, the pooled within-class covariance the
    discriminant; scores and the two axes are linear expressions."""

    def fit(self, rows: DataFrame) -> "LinearDiscriminant":
        """A fitted copy, so that several fits can run at a time."""
        self = copy.copy(self)
        arr = rows.select("label", vector_to_array("features").alias("a"))
        p = len(arr.first()["a"])
        xs = [F.col("a")[i] for i in range(p)]
        grams = lin.gram_by_group(arr.withColumn("g", F.col("label").cast("long")), xs, F.lit(0.0), F.col("g"))
        ms = {int(g): lin.moments(grams, g) for g in grams}
        n = sum(m.n for m in ms.values())
        within = sum(m.cxx * m.n for m in ms.values()) / (n - len(ms))
        sd = np.sqrt(np.diag(within))
        sd = np.where(sd > 0, sd, 1.0)
        inv = np.linalg.pinv(within / np.outer(sd, sd), rcond=1e-10, hermitian=True) / np.outer(sd, sd)
        overall = sum(m.mean_x * m.n for m in ms.values()) / n
        self.classes = sorted(ms)
        self.coef = {k: inv @ ms[k].mean_x for k in self.classes}
        self.const = {k: -0.5 * ms[k].mean_x @ inv @ ms[k].mean_x + math.log(ms[k].n / n) for k in self.classes}
        between = sum(ms[k].n * np.outer(ms[k].mean_x - overall, ms[k].mean_x - overall) for k in self.classes) / n
        vals, vecs = np.linalg.eig(inv @ between)
        order = np.argsort(-vals.real)[: max(1, min(2, len(self.classes) - 1))]
        axes = vecs[:, order].real
        scale = np.sqrt(np.einsum("ij,jk,ki->i", axes.T, within, axes))
        self.axes = axes / np.where(scale > 0, scale, 1.0)
        self.overall = overall
        self.p = p
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        a = vector_to_array("features")

        def linear(w, b=0.0):
            expr = F.lit(float(b))
            for i in range(self.p):
                if w[i] != 0:
                    expr = expr + F.lit(float(w[i])) * a[i]
            return expr

        scores = F.array(*[F.struct(linear(self.coef[k], self.const[k]).alias("s"), F.lit(-k).alias("neg"))
                           for k in self.classes])
        best = F.array_max(scores)
        out = rows.withColumn("prediction", (-best["neg"]).cast("double"))
        for j in range(self.axes.shape[1]):
            out = out.withColumn(f"ld{j + 1}", linear(self.axes[:, j], -float(self.axes[:, j] @ self.overall)))
        return out


def water_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_model_rows(spark, data_dir)
    feats, model = _fit_on(training(rows), LinearDiscriminant())
    scored = model.transform(feats.transform(rows))
    return scored.select("id", decode().alias("predicted"), "ld1",
                         (F.col("ld2") if "ld2" in scored.columns else F.lit(None).cast("double")).alias("ld2"))


def discriminant_cv_accuracy(spark: SparkSession, data_dir: str) -> float:
    folded, _ = _folded(spark, data_dir)
    pred = out_of_fold(folded, LinearDiscriminant())
    return pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


# ---------------------------------------------------------------- scoring, vote, selection


def _fitted_predictions(spark: SparkSession, data_dir: str, estimator, name: str) -> DataFrame:
    rows = _clean_model_rows(spark, data_dir)
    feats, model = _fit_on(training(rows), estimator)
    return model.transform(feats.transform(rows)).select("id", F.col("prediction").alias(name))


def water_status_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest fitted on all training rows; labels every test point and writes
    the headed (id, status_group) CSV."""
    feats, model, rows = fitted_forest(spark, data_dir)
    tests = rows.where(F.col("dataset") == "test")
    pred = model.transform(feats.transform(tests)).select("id", decode().alias("status_group"))
    out = os.path.join(out_dir or state_path(spark, "water_status_predictions", data_dir), "submission")
    write_headed_csv(pred, out, ["id", "status_group"])
    return spark.read.schema("id bigint, status_group string").option("header", True).csv(out)


class StatusModel:
    """Everything that predicting a point's status needs: place means for repairs,
    feature encoders and the forest, learned from training rows and stored together.

    Rows are scored one by one against what was learned, so a row's status doesn't
    depend on the others scored with it.
    """

    def __init__(self, means: tuple[DataFrame, Row], feats: WaterFeatures, model: ForestTable):
        self.means, self.feats, self.model = means, feats, model

    @classmethod
    def fit(cls, train: DataFrame) -> "StatusModel":
        by_lga, overall = place_means(train)
        means = by_lga.cache(), overall
        return cls(means, *_fit_on(stored(model_table(clean_points(train, means)), "points"), forest()))

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.means[0], os.path.join(path, "places"))
        for c, counts in self.feats.counts.items():
            write_table(counts, os.path.join(path, "counts", c))
        settings = json.dumps({"overall": self.means[1].asDict(), "levels": self.feats.levels, "means": self.feats.means})
        write_table(spark.createDataFrame([(settings,)], "settings string"), os.path.join(path, "settings"))
        self.model.save(os.path.join(path, "forest"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StatusModel":
        read = lambda *parts: spark.read.parquet(os.path.join(path, *parts))
        settings = json.loads(read("settings").first()[0])
        feats = WaterFeatures({c: read("counts", c) for c in HIGH_CARDINALITY}, settings["levels"], settings["means"])
        return cls((read("places"), Row(**settings["overall"])), feats, ForestTable.load(spark, os.path.join(path, "forest")))

    def predict(self, raw: DataFrame, name: str = "status_group") -> DataFrame:
        rows = self.feats.transform(model_table(clean_points(raw, self.means)))
        return self.model.transform(rows).select("id", decode().alias(name))


def water_saved_model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the status model on the training rows, store it, and label the test rows
    with the stored copy, beside the labels that the model gave before."""
    raw = points(spark, data_dir)
    tests = raw.where(F.col("dataset") == "test")
    path = model_dir or state_path(spark, "water_saved_model_scoring", data_dir)
    model = StatusModel.fit(training(raw))
    model.save(spark, path)
    return StatusModel.load(spark, path).predict(tests).join(model.predict(tests, "status_before"), "id")


def water_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, model, _ = fitted_forest(spark, data_dir)
    imp = model.importances()
    total = imp.sum()
    vals = [(n, float(v / total) if total > 0 else 0.0) for n, v in zip(feats.names, imp)]
    ranked = sorted(vals, key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def water_hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of the forest, boosted-tree and discriminant predictions per
    point (all three fitted on the training rows); when all three differ, the
    lowest class code wins."""
    feats, model, rows = fitted_forest(spark, data_dir)
    rf = model.transform(feats.transform(rows)).select("id", F.col("prediction").alias("rf"))
    gb = _fitted_predictions(spark, data_dir, boosted(), "gbt")
    ld = _fitted_predictions(spark, data_dir, LinearDiscriminant(), "lda")
    votes = rf.join(gb, "id").join(ld, "id")
    cands = F.array(*[F.struct((-(F.when(F.col("rf") == k, 1).otherwise(0) + F.when(F.col("gbt") == k, 1).otherwise(0)
                                  + F.when(F.col("lda") == k, 1).otherwise(0))).alias("neg_votes"),
                               F.lit(float(k)).alias("k")) for k in range(3)])
    return votes.select("id", decode("rf").alias("forest"), decode("gbt").alias("boosted"),
                        decode("lda").alias("discriminant"), F.array_min(cands)["k"].alias("vote")).select(
        "id", "forest", "boosted", "discriminant", decode("vote").alias("vote"))


def water_l1_selection(spark: SparkSession, data_dir: str, cs: Sequence[float] = (3.0, 10.0, 30.0, 100.0),
                       k: int = 3) -> DataFrame:
    """L1 multinomial logistic regression on standardised features; C chosen by
    mean k-fold accuracy, refitted on all training rows; a feature is kept
    when any class gives it a non-zero weight."""
    folded, rows = _folded(spark, data_dir, k)
    scores = {c: [] for c in cs}
    for f in range(1, k + 1):
        train, test = folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)
        feats = WaterFeatures.fit(train)
        tr, n = right_sized(feats.transform(train))
        te = feats.transform(test).cache()
        for c in cs:
            m = _l1(c, n).fit(tr)
            scores[c].append(m.transform(te).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0])
        tr.unpersist()
        te.unpersist()
    best = max(cs, key=lambda c: (np.mean(scores[c]), -c))
    feats = WaterFeatures.fit(training(rows))
    full, n = right_sized(feats.transform(training(rows)))
    coef = _l1(best, n).fit(full).coefficientMatrix.toArray()
    kept = np.any(coef != 0, axis=0)
    return spark.createDataFrame([(name, bool(kk), float(best)) for name, kk in zip(feats.names, kept)],
                                 "feature string, kept boolean, c double")


def _l1(c: float, n: int) -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", elasticNetParam=1.0,
                              regParam=1.0 / (c * n), standardization=True, maxIter=100)


# ---------------------------------------------------------------- DuckDB statements

WATER_STATUS_BY_QUANTITY_SQL = """
SELECT quantity, status_group, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY quantity) AS share
FROM water_points WHERE dataset = 'train' AND quantity IS NOT NULL GROUP BY 1, 2
"""

WATER_ORGANISATION_SCORECARD_SQL = r"""
WITH s AS (SELECT 'funder' AS role, funder AS stored, status_group FROM water_points
           UNION ALL SELECT 'installer', installer, status_group FROM water_points),
t AS (SELECT *, trim(regexp_replace(lower(stored), '\s+', ' ', 'g')) AS bare FROM s),
m AS (SELECT *, CASE WHEN bare IS NULL OR bare IN ('', '0', '-', 'not known', 'none', 'no') THEN 'unknown' ELSE bare END AS name FROM t),
c AS (SELECT role, name, count(*) AS n FROM m GROUP BY ALL),
f AS (SELECT a.role, a.name, b.name AS organisation FROM c a JOIN c b ON a.role = b.role AND starts_with(b.name, a.name)
      WHERE length(a.name) IN (5, 6)
      QUALIFY row_number() OVER (PARTITION BY a.role, a.name ORDER BY b.n DESC, length(b.name) DESC, b.name) = 1)
SELECT role, coalesce(f.organisation, name) AS organisation, count(DISTINCT stored) AS n_spellings, count(*) AS n_points,
       count(status_group) AS n_surveyed,
       count(*) FILTER (WHERE status_group = 'functional') / nullif(count(status_group), 0) AS functional_share
FROM m LEFT JOIN f USING (role, name) GROUP BY ALL
"""
