"""Jobs that estimate what the tables do not say: expected rides, chances to return, trip times,
missing ratings, rating gaps with their uncertainty, and pickup zones.

Every fit runs on all rows of its input. Reports about a fit are written beside the saved models.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.ml import text as txt
from ridelake.ml.bayes import class_chances
from ridelake.ml.rates import event_within, fit_poisson_rate, fit_waiting_times, log_rate
from ridelake.ml.zones import zone_tree
from ridelake.operators.bootstrap import resampled_means
from ridelake.operators.sampling import hash_split
from ridelake.plans.etl import clean
from ridelake.sources.workspace import job_path

SEED = 42


def _report(spark: SparkSession, root: str, name: str, values: dict[str, float | None]) -> None:
    """Save a fit's few numbers as a table ``item, value``."""
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    spark.createDataFrame(rows, "item string, value double").coalesce(1).write.mode("overwrite").parquet(
        report_path(spark, root, name))


def report_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the report of a job of this module lies."""
    return job_path(spark, root, "reports", name)


# Rates and waiting times --------------------------------------------------------------------

RATE_FEATURES = ["vehicle_year", "vehicle_grand", "vehicle_noir", "vehicle_elite", "student"]


def driver_expected_rides(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Each driver's lifetime rides beside those expected from days of service and vehicle.

    Rides are Poisson counts whose rate per day of service depends on the vehicle's year and classes
    and on being a student. The coefficients are saved as a report.
    """
    days = F.greatest(F.date_diff(F.lit(as_of), "start_date"), F.lit(1))
    drivers = clean(spark, root, "drivers").where(F.col("rides") >= 0).select(
        F.col("id").alias("driver_id"), days.alias("service_days"), "rides",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in RATE_FEATURES])
    fitted = fit_poisson_rate(drivers, "rides", "service_days", RATE_FEATURES)
    _report(spark, root, "driver_expected_rides", fitted or {"intercept": None})
    expected = F.col("service_days") * F.exp(log_rate(fitted)) if fitted else F.lit(0.0)
    return drivers.select("driver_id", "service_days", "rides", F.round(expected, 2).alias("expected_rides"))


# With fewer gaps that ended, the shape of the waiting time is anyone's guess.
LEAST_GAPS = 100
MINUTES_30_DAYS = 30 * 24 * 60


def ride_gaps(rides: DataFrame) -> DataFrame:
    """``rider_id, n, idle, closed``: minutes from each completed ride to the rider's next one, or to
    the latest ride of all where none followed."""
    timed = rides.where(~F.col("cancelled") & F.col("date_time").isNotNull()).select(
        "rider_id", "id", F.floor(F.unix_timestamp("date_time") / 60).alias("minute"))
    order = Window.partitionBy("rider_id").orderBy("minute", "id")
    following = timed.select("rider_id", "minute", F.row_number().over(order).alias("n"), F.lead("minute").over(order).alias("next"))
    end = timed.agg(F.max("minute").alias("end"))
    return following.crossJoin(F.broadcast(end)).select(
        "rider_id", "n", (F.coalesce("next", "end") - F.col("minute")).alias("idle"), F.col("next").isNotNull().alias("closed"))


def rider_return_odds(spark: SparkSession, root: str, horizon: int = MINUTES_30_DAYS) -> DataFrame:
    """Each rider's chance of riding again within thirty days, after their present time without a ride.

    All gaps between rides are Weibull waiting times whose scale depends on how many rides the rider
    had; gaps still open count as at least so long. The parameters k, a and b are saved as a report.
    """
    gaps = ride_gaps(clean(spark, root, "rides")).select("*", (F.col("idle") + 1).alias("wait"), F.log("n").alias("log_n"))
    enough = gaps.where("closed").count() >= LEAST_GAPS
    k, a, b = fit_waiting_times(gaps, "wait", "closed", "log_n") if enough else (None, None, None)
    _report(spark, root, "rider_return_odds", {"k": k, "a": a, "b": b})
    chance = event_within(horizon, F.col("wait"), F.exp(a + b * F.col("log_n")), k) if enough else F.lit(None).cast("double")
    return gaps.where(~F.col("closed")).select(
        "rider_id", F.col("n").cast("bigint").alias("rides"), F.col("idle").alias("idle_minutes"), chance.alias("return_probability"))


# Trip times ---------------------------------------------------------------------------------

# What a booking holds, as features; the haversine formula gives the straight line in metres.
BOOKING_FEATURES = """
SELECT *, hour(date_time) + minute(date_time) / 60D AS hour, CAST(weekday(date_time) AS DOUBLE) AS weekday,
  CAST(origin_lat AS DOUBLE) AS from_lat, CAST(origin_lon AS DOUBLE) AS from_lon,
  CAST(dest_lat AS DOUBLE) AS to_lat, CAST(dest_lon AS DOUBLE) AS to_lon,
  2 * 6371000 * asin(sqrt(least(1D, pow(sin(radians(dest_lat - origin_lat) / 2), 2)
    + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lon - origin_lon) / 2), 2)))) AS line
FROM __THIS__"""
BOOKING = ["id", "service", "date_time", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]


def fit_trip_times(train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Boosted regression trees for ``duration`` over what is known at booking."""
    service = StringIndexer(inputCol="service", outputCol="service_index", handleInvalid="keep", stringOrderType="alphabetAsc")
    features = VectorAssembler(inputCols=["line", "hour", "weekday", "from_lat", "from_lon", "to_lat", "to_lon", "service_index"],
                               outputCol="features")
    trees = GBTRegressor(labelCol="duration", maxIter=12, maxDepth=5, stepSize=0.3, seed=seed)
    return Pipeline(stages=[SQLTransformer(statement=BOOKING_FEATURES), service, features, trees]).fit(train)


def trip_time_at_booking(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rides with the duration that their booking alone lets one expect.

    Recorded distance, route and rating never enter: the model sees only the columns of ``BOOKING``.
    """
    rides = clean(spark, root, "rides").where(
        ~F.col("cancelled") & F.col("date_time").isNotNull() & F.col("duration").isNotNull()).select(*BOOKING, "duration")
    parted = hash_split(rides, "id", [0.7, 0.3], ["train", "test"], SEED)
    train, test = (parted.where(F.col("part") == p).drop("part") for p in ("train", "test"))
    if train.isEmpty():
        return test.select(F.col("id").alias("ride_id"), "duration", F.lit(0.0).alias("predicted_duration"))
    path = job_path(spark, root, "models", "trip_time")
    fit_trip_times(train).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test.select(*BOOKING, "duration"))
    return scored.select(F.col("id").alias("ride_id"), "duration", F.greatest("prediction", F.lit(0.0)).alias("predicted_duration"))


# Ratings ------------------------------------------------------------------------------------

def guessed_ratings(known: DataFrame, texts: DataFrame) -> DataFrame:
    """``ride_id, expected_rating, estimated_rating`` for each row of ``texts (ride_id, words)``, learned
    from ``known (star_rating, words)``; null where nothing is known."""
    chances = class_chances(known, texts, "ride_id", "star_rating", "words")
    likeliest = F.max_by("star_rating", F.struct("chance", -F.col("star_rating")))
    best = chances.groupBy(F.col("ride_id").alias("__id")).agg(
        F.sum(F.col("star_rating") * F.col("chance")).alias("expected_rating"), likeliest.cast("int").alias("estimated_rating"))
    return texts.join(best, F.col("ride_id") == F.col("__id"), "left").select("ride_id", "expected_rating", "estimated_rating")


def missing_rating_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings of reviewed rides that have none, from the words of their reviews.

    The report holds the accuracy on known reviews set aside, beside always guessing the commonest
    rating. The estimates themselves learn from all known reviews.
    """
    rides = clean(spark, root, "rides").select("id", "star_rating")
    reviews = txt.word_tokens(clean(spark, root, "ride_reviews").where(F.col("review").isNotNull())).select("ride_id", "words")
    rated = reviews.join(rides, F.col("ride_id") == F.col("id"), "left").drop("id")
    known, unknown = rated.where(F.col("star_rating").isNotNull()), rated.where(F.col("star_rating").isNull())
    parted = hash_split(known, "ride_id", [0.7, 0.3], ["train", "test"], SEED)
    train, test = (parted.where(F.col("part") == p) for p in ("train", "test"))
    guesses = guessed_ratings(train, test.select("ride_id", "words")).withColumnRenamed("ride_id", "guessed")
    hit = F.avg((F.col("star_rating") == F.col("estimated_rating")).cast("int"))
    commonest = train.groupBy("star_rating").count().orderBy(F.desc("count"), "star_rating").select(F.col("star_rating").alias("usual")).limit(1)
    row = test.join(guesses, F.col("ride_id") == F.col("guessed")).crossJoin(F.broadcast(commonest)).agg(
        hit.alias("accuracy"), F.avg((F.col("star_rating") == F.col("usual")).cast("int")).alias("commonest_rating")).head()
    _report(spark, root, "missing_rating_estimates", row.asDict())
    return guessed_ratings(known, unknown.select("ride_id", "words"))


def service_rating_gap(spark: SparkSession, root: str, base: str = "Car", draws: int = 1000, seed: int = SEED) -> DataFrame:
    """How much better or worse each service is rated than ``base``, with a 95% interval.

    Riders rate repeatedly, so the interval comes from drawing riders with all their rides.
    """
    rated = clean(spark, root, "rides").where(~F.col("cancelled") & F.col("star_rating").isNotNull())
    means = rated.groupBy("service").agg(F.count("*").alias("rides"), F.avg("star_rating").alias("mean"))
    drawn = resampled_means(rated, "rider_id", "service", "star_rating", draws, seed)
    usual, usual_drawn = (df.where(F.col("service") == base) for df in (means, drawn))
    bounds = (drawn.where(F.col("service") != base)
              .join(usual_drawn.select("draw", F.col("mean").alias("usual")), "draw")
              .groupBy("service").agg(F.percentile(F.col("mean") - F.col("usual"), F.array(F.lit(0.025), F.lit(0.975))).alias("bounds")))
    others = means.where(F.col("service") != base).crossJoin(F.broadcast(usual.select(F.col("mean").alias("usual"))))
    return others.join(bounds, "service", "left").select(
        "service", "rides", (F.col("mean") - F.col("usual")).alias("difference"),
        F.get("bounds", F.lit(0)).alias("lower"), F.get("bounds", F.lit(1)).alias("upper"))


# Zones --------------------------------------------------------------------------------------

def ride_zone_tree(spark: SparkSession, root: str, levels: int = 3, out: str | None = None) -> DataFrame:
    """Nested pickup zones that follow where rides start; each ride's lowest zone is saved."""
    origins = clean(spark, root, "rides").select(
        F.col("id").alias("ride_id"), F.col("origin_lat").cast("double").alias("center_lat"), F.col("origin_lon").cast("double").alias("center_lon"))
    placed, tree = zone_tree(origins, "center_lat", "center_lon", levels)
    placed.select("ride_id", "zone").write.mode("overwrite").parquet(out or job_path(spark, root, "ride_zones"))
    return tree.withColumnRenamed("points", "rides").select("zone", "parent", "level", "rides", "center_lat", "center_lon")


def review_five_star_fit(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a reviewed ride got five stars, from the review's words, for rides held out of the fit.

    Words are hashed into a fixed number of features, so the model keeps its size however many
    different words people use. The fitted pipeline is saved and scores from its saved form.
    """
    rides = clean(spark, root, "rides").where("star_rating IS NOT NULL").select(F.col("id").alias("ride_id"), "star_rating")
    reviews = clean(spark, root, "ride_reviews").where("review IS NOT NULL")
    rated = rides.join(reviews, "ride_id").withColumn("label", (F.col("star_rating") > 4.5).cast("double"))
    parted = hash_split(rated, "ride_id", [0.7, 0.3], ["train", "test"], SEED)
    stages = [
        RegexTokenizer(inputCol="review", outputCol="words", pattern=txt.WORD_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(regParam=0.1, probabilityCol="chances"),
    ]
    path = job_path(spark, root, "models", "review_five_star")
    Pipeline(stages=stages).fit(parted.where("part = 'train'")).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(parted.where("part = 'test'"))
    chance = vector_to_array("chances")[1]
    return scored.select("ride_id", "star_rating", "label", chance.alias("probability"),
                         (chance > 0.5).cast("double").alias("prediction"))
