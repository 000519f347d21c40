"""Model-fitting jobs: duration curves, star-rating classifiers and regressions, clusters of homes
and rides, review topics and artist recommendations.

Splits are drawn from a seeded hash of the ride id (:func:`ridelake.operators.sampling.hash_split`)
so a ride lands in the same part on every run and layout. A fitted model is reused by the jobs that
report on it within one application as long as its input files stay the same; each
fit also saves its model under the output workspace.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import GaussianMixtureModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.ml import classification as cls
from ridelake.ml import clustering as clu
from ridelake.ml import recommend as rec
from ridelake.ml import regression as reg
from ridelake.ml import text as txt
from ridelake.ml.features import colour_count_at_least_two, formula_features, modeling_data
from ridelake.ml.scoring import load_knots, score_column
from ridelake.operators.relational import union_all
from ridelake.operators.sampling import hash_split
from ridelake.plans.etl import clean, rides_with
from ridelake.plans.logs import complete_listens
from ridelake.sources.workspace import checkpoint_dir, job_path, table_path

SEED = 42
_FITTED: dict[tuple, object] = {}
RIDE_TABLES = ["rides", "drivers", "riders", "ride_reviews"]


def _input_version(spark: SparkSession, root: str, name: str) -> tuple:
    """Changes whenever a file of the tables behind the model ``name`` does; reads no data."""
    tables = {"als": ["access_log"], "forest": [*RIDE_TABLES, "weather"]}.get(name, RIDE_TABLES)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    seen = [spark.read.parquet(table_path(root, t)).select(file.alias("file")).distinct() for t in tables]
    return tuple(union_all(seen).agg(F.count("*"), F.bit_xor("file")).head())


def _memo(spark: SparkSession, root: str, name: str, make):
    key = (spark.sparkContext.applicationId, root, name, _input_version(spark, root, name))
    if key not in _FITTED:
        _FITTED[key] = make()
    return _FITTED[key]


def _split(df: DataFrame, train: float, id_col: str = "ride_id", seed: int = SEED):
    labelled = hash_split(df, id_col, [train, 1.0 - train], ["train", "test"], seed, "__part")
    return (labelled.where(F.col("__part") == "train").drop("__part"),
            labelled.where(F.col("__part") == "test").drop("__part"))


def _completed_durations(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "rides").where(
        ~F.col("cancelled") & F.col("distance").isNotNull() & F.col("duration").isNotNull())


# Duration models ----------------------------------------------------------------------------

def duration_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """OLS of duration on distance on a 70% split with standard errors, t, p and held-out fit."""
    rides = _completed_durations(spark, root).withColumnRenamed("id", "ride_id")
    train, test = _split(rides, 0.7)
    row, model = reg.ols_report(train, test, "distance", "duration")
    model.write().overwrite().save(job_path(spark, root, "models", "duration_linear"))
    return reg.to_frame(spark, [row], reg.OLS_REPORT_SCHEMA)


def duration_model_path(spark: SparkSession, root: str) -> str:
    """Fit the isotonic duration curve over all completed rides and save it; returns its path."""
    def fit():
        path = job_path(spark, root, "models", "duration_isotonic")
        reg.isotonic_fit(_completed_durations(spark, root), "distance", "duration").write(
        ).overwrite().save(path)
        return path

    return _memo(spark, root, "duration_isotonic", fit)


def duration_isotonic_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted non-decreasing duration at each distinct distance of completed rides."""
    knots = load_knots(duration_model_path(spark, root))
    distances = _completed_durations(spark, root).select("distance").distinct()
    return distances.select("distance", score_column(spark, knots, F.col("distance")).alias("fitted"))


# Null marker of the tab-separated predictions.
TSV_NULL = "\\N"


def score_rides_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every clean ride's distance with the saved curve; write TSV with a header."""
    knots = load_knots(duration_model_path(spark, root))
    rides = clean(spark, root, "rides")
    scored = rides.select(
        F.col("id").alias("ride_id"), "distance",
        score_column(spark, knots, F.col("distance")).alias("predicted_duration"))
    path = out or job_path(spark, root, "predictions")
    # Nulls are written as \N: a row of empty fields would be read back as a blank line.
    scored.select("distance", "predicted_duration").write.mode("overwrite").option(
        "sep", "\t").option("header", True).option("nullValue", TSV_NULL).csv(path)
    return scored


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the written predictions back with their types and nulls."""
    return (spark.read.schema("distance int, predicted_duration double").option("sep", "\t")
            .option("header", True).option("nullValue", TSV_NULL).csv(path))


def prediction_summary(scored: DataFrame) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of the predictions."""
    return scored.select("predicted_duration").summary()


def duration_scoring_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the saved curve, shipped to executors as broadcast knots, over completed rides."""
    knots = load_knots(duration_model_path(spark, root))
    rides = _completed_durations(spark, root)
    pred = score_column(spark, knots, F.col("distance"))
    return rides.select((pred - F.col("duration")).alias("e")).agg(
        F.count(F.lit(1)).alias("rides"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear and quadratic least-squares trends of duration on distance."""
    rides = clean(spark, root, "rides")
    rows = reg.polynomial_trends(rides, "distance", "duration", 2)
    return reg.to_frame(spark, rows, "order int, b0 double, b1 double, b2 double, r2 double")


# Five-star classifier -----------------------------------------------------------------------

def _materialised(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` once under the workspace and read it back.

    Iterative fits scan their input many times; reading a written table instead of re-running
    the joins that built it keeps every pass cheap and lets a lost task re-read files instead of
    recomputing the lineage. The folder is specific to the application and the input folder, so
    fits over different inputs never overwrite each other's tables.
    """
    path = job_path(spark, root, "inputs", name, spark.sparkContext.applicationId)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _modeling(spark: SparkSession, root: str) -> DataFrame:
    return _memo(spark, root, "modeling_data", lambda: _materialised(
        spark, modeling_data(rides_with(spark, root, drivers=True, reviews=True))[0],
        "modeling_data", root))


def rating_modeling_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and save the five-star modelling table."""
    path = out or job_path(spark, root, "modeling_data")
    _modeling(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rating_formula_features(spark: SparkSession, root: str) -> DataFrame:
    """Label and feature vector from ``star_rating ~ reviewed + vehicle_year + vehicle_color``."""
    rows, names = formula_features(rides_with(spark, root, drivers=True, reviews=True))
    return rows.withColumn("feature_names", F.array(*[F.lit(n) for n in names]))


def _logistic(spark: SparkSession, root: str):
    def fit():
        train, test = _split(_modeling(spark, root), 0.7)
        model = cls.fit_logistic(train)
        scored = model.transform(test).select(
            "ride_id", "high_rating", cls.positive_probability().alias("probability"),
            "prediction")
        return model, scored

    return _memo(spark, root, "logistic", fit)


def rating_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rides scored by the five-star logistic classifier."""
    return _logistic(spark, root)[1]


def rating_logistic_report(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients, intercept and objective history of the five-star classifier."""
    model = _logistic(spark, root)[0]
    rows = [("intercept", 0, float(model.intercept))]
    rows += [("coefficient", i, float(c)) for i, c in enumerate(model.coefficients)]
    rows += [("objective", i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    return spark.createDataFrame(rows, "item string, idx int, value double")


def rating_roc_points(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC points of the classifier's held-out scores."""
    return cls.roc_points(rating_logistic_fit(spark, root), "probability", "high_rating")


def rating_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact areas under the ROC and precision-recall curves on held-out rides."""
    return cls.areas(rating_logistic_fit(spark, root), "probability", "high_rating")


# Star-rating regressions --------------------------------------------------------------------

LASSO_GRID = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]
ELASTIC_REG_GRID = [0.0, 0.002, 0.004, 0.006, 0.008, 0.01]
ELASTIC_MIX_GRID = [0.0, 0.5, 1.0]


def rating_lasso_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout-tuned lasso of star rating over six penalties, refit on all of train."""
    train, test = _split(_modeling(spark, root), 0.7)
    rows = reg.holdout_grid(train, test, "star_rating", LASSO_GRID, [1.0], seed=SEED)
    return reg.to_frame(spark, rows,
                        "reg_param double, validation_rmse double, is_best boolean, test_rmse double")


def rating_elastic_net_grid(spark: SparkSession, root: str) -> DataFrame:
    """Holdout-tuned linear regression over an 18-point ridge / elastic-net / lasso grid."""
    train, test = _split(_modeling(spark, root), 0.7)
    rows = reg.holdout_grid(train, test, "star_rating", ELASTIC_REG_GRID, ELASTIC_MIX_GRID,
                            seed=SEED)
    return reg.to_frame(spark, rows, "elastic_net_param double, reg_param double, "
                        "validation_rmse double, is_best boolean, test_rmse double")


def rating_lasso_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold cross-validated lasso of star rating over six penalties."""
    train, _ = _split(_modeling(spark, root), 0.7)
    rows = reg.kfold_grid(train, "star_rating", LASSO_GRID, folds=3, seed=SEED)
    return reg.to_frame(spark, rows, "reg_param double, mean_rmse double, is_best boolean")


# Random forest ------------------------------------------------------------------------------

def _forest(spark: SparkSession, root: str):
    def fit():
        checkpoint_dir(spark)
        rows = rides_with(spark, root, drivers=True, reviews=True, weather=True).where(
            F.col("star_rating").isNotNull())
        rows = _materialised(spark, rows.select(
            "ride_id", "cancelled", "star_rating", "review", "vehicle_year", "vehicle_color",
            "CloudCover"), "forest_rows", root)
        train, test = _split(rows, 0.7)
        kept = train.where(~F.col("cancelled") & F.col("vehicle_year").isNotNull()
                           & F.col("CloudCover").isNotNull())
        model, accuracies, grid, forest = cls.tune_forest(
            train, seed=SEED, parallelism=min(8, spark.sparkContext.defaultParallelism),
            encode_colour=colour_count_at_least_two(kept))
        path = job_path(spark, root, "models", "rating_forest")
        model.write().overwrite().save(path)
        reloaded = PipelineModel.load(path)
        scored = reloaded.transform(test).select(
            "ride_id", F.col("star_rating").cast("int").alias("star_rating"), "prediction")
        return scored, model, accuracies, grid, forest

    return _memo(spark, root, "forest", fit)


def rating_forest_tuned(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rides scored by the tuned, saved and reloaded forest pipeline."""
    return _forest(spark, root)[0]


def rating_forest_report(spark: SparkSession, root: str) -> DataFrame:
    """Best parameters, validation accuracies, colour label order and feature importances."""
    _, *fitted = _forest(spark, root)
    rows = cls.forest_report(*fitted)
    return spark.createDataFrame([(r["item"], r["name"], r["value"]) for r in rows],
                                 "item string, name string, value double")


def forest_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted star ratings of the forest on held-out rides."""
    return cls.confusion_matrix(rating_forest_tuned(spark, root))


def forest_accuracy_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Forest accuracy beside always predicting five stars."""
    return cls.accuracy_vs_baseline(rating_forest_tuned(spark, root))


# Clusters -----------------------------------------------------------------------------------

def _student_homes(spark: SparkSession, root: str) -> DataFrame:
    riders = clean(spark, root, "riders").where(
        F.col("student") & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    return clu.assemble(riders.select(F.col("id").alias("rider_id"), "home_lat", "home_lon"),
                        ["home_lat", "home_lon"])


def _mixture(spark: SparkSession, root: str, k: int):
    def fit():
        fitted = clu.fit_mixture(_student_homes(spark, root), k, SEED)
        path = job_path(spark, root, "models", f"student_mixture_{k}")
        fitted.write().overwrite().save(path)
        # The reloaded model scores; the fitted one keeps the training summary.
        return fitted, GaussianMixtureModel.load(path)

    return _memo(spark, root, f"mixture{k}", fit)


def student_home_mixture(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Soft memberships of student homes in a k=3 Gaussian mixture (saved and reloaded model)."""
    model = _mixture(spark, root, k)[1]
    out = clu.soft_assignments(model, _student_homes(spark, root))
    return out.select("rider_id", "home_lat", "home_lon", F.col("cluster").cast("int"),
                      "probabilities")


def student_mixture_report(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    rows = clu.mixture_report(_mixture(spark, root, k)[0])
    return spark.createDataFrame([(r["component"], r["item"], r["value"]) for r in rows],
                                 "component int, item string, value double")


def student_mixture_two(spark: SparkSession, root: str) -> DataFrame:
    """Mixtures with two and three components compared by log-likelihood and cluster sizes."""
    rows = []
    for k in (2, 3):
        m = _mixture(spark, root, k)[0]
        ll = float(m.summary.logLikelihood)
        for i, size in enumerate(m.summary.clusterSizes):
            rows.append((k, i, int(size), float(m.weights[i]), ll))
    return spark.createDataFrame(
        rows, "k int, component int, size bigint, weight double, log_likelihood double")


ENDPOINTS = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]


def _endpoint_clusters(spark: SparkSession, root: str, scale: bool = False):
    def fit():
        rides = clean(spark, root, "rides").where(~F.col("cancelled"))
        data = clu.assemble(rides.select(F.col("id").alias("ride_id"), "service", "distance",
                                         "duration", "star_rating", *ENDPOINTS), ENDPOINTS)
        if scale:
            data = clu.scaled(data)
        model = clu.fit_kmeans(data, 3, SEED)
        return model, model.transform(data)

    return _memo(spark, root, f"kmeans_scaled={scale}", fit)


def ride_endpoint_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Completed rides assigned to three k-means clusters of their end points."""
    _, assigned = _endpoint_clusters(spark, root)
    return assigned.select("ride_id", F.col("cluster").cast("int"))


def ride_endpoint_kmeans_report(spark: SparkSession, root: str, scale: bool = False) -> DataFrame:
    """Centres, sizes, cost and silhouette of the end-point clusters."""
    model, assigned = _endpoint_clusters(spark, root, scale)
    rows = clu.kmeans_report(model, assigned)
    return spark.createDataFrame([(r["cluster"], r["item"], r["value"]) for r in rows],
                                 "cluster int, item string, value double")


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Service mix and mean distance, duration and rating per end-point cluster."""
    _, assigned = _endpoint_clusters(spark, root)
    out = clu.cluster_profile(assigned.withColumn("cluster", F.col("cluster").cast("int")),
                              "cluster", "service", ["distance", "duration", "star_rating"])
    return out.select("cluster", "service", "rides", "share",
                      F.col("mean_distance"), F.col("mean_duration"),
                      F.col("mean_star_rating").alias("mean_rating"))


# Review text --------------------------------------------------------------------------------

def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "ride_reviews").where(F.col("review").isNotNull())


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return txt.without_stop_words(txt.word_tokens(_reviews(spark, root)))


def review_whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased whitespace tokens of each review and their number."""
    out = txt.whitespace_tokens(_reviews(spark, root))
    return out.select("ride_id", "tokens", F.size("tokens").alias("n_tokens"))


def review_word_counts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The hundred most frequent words after stop-word removal."""
    return txt.top_terms(_terms(spark, root), "terms", k, "word")


def review_bigrams(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The hundred most frequent adjacent word pairs."""
    return txt.top_terms(txt.bigrams(txt.word_tokens(_reviews(spark, root))), "bigrams", k, "bigram")


def _vocab(spark: SparkSession, root: str, k: int = 100) -> list[str]:
    return _memo(spark, root, f"vocab{k}", lambda: txt.vocabulary(_terms(spark, root), "terms", k))


def _term_vectors(spark: SparkSession, root: str) -> DataFrame:
    return txt.count_vectors(_terms(spark, root), "terms", _vocab(spark, root))


def review_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per review, counts of the hundred most frequent corpus terms it contains."""
    vocab = _vocab(spark, root)
    return _term_vectors(spark, root).select("ride_id", txt.counts_map("counts_vec", vocab).alias(
        "counts"))


def _theme_vectors(spark: SparkSession, root: str, by_sentence: bool = False) -> DataFrame:
    """Term counts per review, or per sentence, without terms that a quarter of the reviews hold."""
    vocab = _vocab(spark, root)
    shares = _memo(spark, root, "term_shares", lambda: txt.document_shares(_term_vectors(spark, root), vocab))
    rows = txt.sentences(_reviews(spark, root)) if by_sentence else _reviews(spark, root)
    return txt.without_common(txt.count_vectors(txt.without_stop_words(txt.word_tokens(rows)), "terms", vocab), shares)


def _lda(spark: SparkSession, root: str, k: int):
    """Topics of the reviews. They are learned sentence by sentence: one review touches on several
    themes, a sentence hardly ever."""
    def fit():
        counts = F.aggregate(vector_to_array("counts_vec"), F.lit(0.0), lambda total, x: total + x)
        # A single term shows nothing of what goes together.
        rows = _theme_vectors(spark, root, by_sentence=True).where(counts > 1).select("counts_vec")
        return txt.fit_lda(rows, k, seed=SEED, starts=6)

    return _memo(spark, root, f"lda{k}", fit)


def review_topics(spark: SparkSession, root: str, k: int = 3, n: int = 10) -> DataFrame:
    """Each topic's ten heaviest terms with their weights."""
    return txt.topic_terms(_lda(spark, root, k), _vocab(spark, root), n)


def review_topic_report(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    rows = txt.lda_report(_lda(spark, root, k), _theme_vectors(spark, root))
    return spark.createDataFrame([(r["item"], r["value"]) for r in rows], "item string, value double")


def review_doc_topics(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each review's mix over the fitted topics."""
    out = txt.doc_topic_mix(_lda(spark, root, k), _theme_vectors(spark, root))
    return out.select("ride_id", "topic_mix")


# Recommendations ----------------------------------------------------------------------------

def _als(spark: SparkSession, root: str):
    def fit():
        checkpoint_dir(spark)
        data = complete_listens(spark, root)
        labelled = hash_split(
            data.withColumn("__row", F.monotonically_increasing_id()), "__row", [0.75, 0.25],
            ["train", "test"], SEED, "__part")
        # The split is materialised once so that both parts and the fit see the same rows.
        labelled = labelled.drop("__row").checkpoint(eager=True)
        train = labelled.where(F.col("__part") == "train").drop("__part")
        test = labelled.where(F.col("__part") == "test").drop("__part")
        return rec.fit_als(spark, train, seed=SEED), train, test

    return _memo(spark, root, "als", fit)


def artist_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top five artists for every listener in train."""
    return rec.top_items(_als(spark, root)[0], k)


def artist_top_listeners(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most likely listeners of every artist in train."""
    return rec.top_users(_als(spark, root)[0], k)


def listen_model_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Train and test RMSE of predicted preference against play count (unseen ids dropped)."""
    model, train, test = _als(spark, root)
    rows = []
    for name, part in (("train", train), ("test", test)):
        n, e = rec.rmse(model, part)
        rows.append((name, n, e))
    return spark.createDataFrame(rows, "split string, rows bigint, rmse double")


def ride_endpoint_kmeans_scaled(spark: SparkSession, root: str) -> DataFrame:
    """The end-point clusters with each coordinate divided by its sample deviation first."""
    _, assigned = _endpoint_clusters(spark, root, scale=True)
    return assigned.select("ride_id", F.col("cluster").cast("int"))


def review_topics_two(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest terms of a two-topic model of the same review term counts."""
    return review_topics(spark, root, k=2)
