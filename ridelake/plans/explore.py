"""Joins across the ride tables and exploration tables behind the usual charts.

Dimension sides that are fixed in size (weather, demographics) are broadcast after a size check;
drivers, riders and reviews grow with the data, so their joins are left to the planner and to
adaptive execution, which splits skewed partitions of the ride table at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import block_group
from ridelake.operators import profiling as prof
from ridelake.operators import windows as win
from ridelake.operators.relational import bounded_broadcast, semi_join
from ridelake.plans.etl import (
    WEATHER_MAX_ROWS,
    clean,
    joined_all_from_raw,
    rides_with,
)
from ridelake.sources.raw import read_raw


def _rides(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "rides")


# Joins --------------------------------------------------------------------------------------

def drivers_without_rides(spark: SparkSession, root: str) -> DataFrame:
    """Drivers whose id is no ride's driver id (cancelled rides count as rides).

    The ride side is reduced to distinct driver ids with a partial aggregate before the anti
    join, so a busy driver contributes one row per task rather than all of its rides.
    """
    used = _rides(spark, root).select("driver_id").distinct()
    drivers = clean(spark, root, "drivers")
    out = drivers.join(used, drivers["id"] == used["driver_id"], "left_anti")
    return out.select(F.col("id").alias("driver_id"), "start_date", "vehicle_year")


def happy_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Riders who gave five stars and wrote a review on the same ride, to ask for a recommendation.

    Both joins only test whether a match exists, so no rider is multiplied by their rides.
    """
    reviews = clean(spark, root, "ride_reviews").where(F.col("review").isNotNull())
    rides = _rides(spark, root).where(~F.col("cancelled") & (F.col("star_rating") == 5))
    happy = semi_join(rides, reviews, rides["id"] == reviews["ride_id"])
    riders = clean(spark, root, "riders")
    return semi_join(riders, happy, riders["id"] == happy["rider_id"]).select(
        F.col("id").alias("rider_id"), "first_name", "last_name")


def ride_review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rides and reviews matched from both sides on the ride id (full outer join).

    Both inputs were just de-duplicated on the ride id, so the join reuses that partitioning.
    """
    rides = _rides(spark, root).select("id", "service", F.lit(True).alias("__has_ride"))
    reviews = clean(spark, root, "ride_reviews").select(
        "ride_id", "review", F.lit(True).alias("__has_review"))
    j = rides.join(reviews, rides["id"] == reviews["ride_id"], "full_outer")
    return j.select(
        F.coalesce(F.col("id"), F.col("ride_id")).alias("ride_id"),
        F.coalesce(F.col("__has_ride"), F.lit(False)).alias("has_ride"),
        F.coalesce(F.col("__has_review"), F.lit(False)).alias("has_review"),
        "service",
        F.char_length("review").alias("review_chars"),
    )


def driver_rider_block_groups(spark: SparkSession, root: str) -> DataFrame:
    """Block groups of driver and rider homes: both, drivers only or riders only, with counts."""
    def homes(table: str, name: str) -> DataFrame:
        return clean(spark, root, table).groupBy(
            block_group(F.col("home_block")).alias("block_group")
        ).agg(F.count(F.lit(1)).alias(name))

    j = homes("drivers", "drivers").join(homes("riders", "riders"), "block_group", "full_outer")
    d = F.coalesce(F.col("drivers"), F.lit(0))
    r = F.coalesce(F.col("riders"), F.lit(0))
    side = F.when((d > 0) & (r > 0), "both").when(d > 0, "drivers_only").otherwise("riders_only")
    return j.select("block_group", side.alias("side"), d.cast("bigint").alias("drivers"),
                    r.cast("bigint").alias("riders"))


def same_block_rides(spark: SparkSession, root: str) -> DataFrame:
    """Completed rides whose driver and rider live in the same block group."""
    rides = _rides(spark, root).where(~F.col("cancelled")).select("id", "driver_id", "rider_id")
    d = clean(spark, root, "drivers").select(
        F.col("id").alias("driver_id"), block_group(F.col("home_block")).alias("__dbg"))
    r = clean(spark, root, "riders").select(
        F.col("id").alias("rider_id"), block_group(F.col("home_block")).alias("__rbg"))
    j = rides.join(d, "driver_id").join(r, "rider_id").where(F.col("__dbg") == F.col("__rbg"))
    return j.select(F.col("id").alias("ride_id"), "driver_id", "rider_id",
                    F.col("__dbg").alias("block_group"))


def daily_rides_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rides, cancellations and mean rating beside that day's weather."""
    rides = _rides(spark, root).where(F.col("date_time").isNotNull())
    daily = rides.groupBy(F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"),
        F.avg("star_rating").alias("mean_rating"),
    )
    weather = bounded_broadcast(
        clean(spark, root, "weather").select(
            F.col("Date").alias("day"), F.col("PrecipitationIn").alias("precipitation"),
            F.col("Mean_TemperatureF").alias("mean_temp_f"), F.col("Events").alias("events")),
        WEATHER_MAX_ROWS,
    )
    return daily.join(weather, "day", "left").select(
        "day", "rides", "cancelled", "mean_rating", "precipitation", "mean_temp_f", "events")


def longest_ride_route(spark: SparkSession, root: str) -> DataFrame:
    """Route steps of the longest ride in numeric step order, with its bounding box.

    The longest ride comes from a per-task top-1 (``orderBy().limit(1)``); its id, a single
    value, is then used as a literal filter on the route steps, which Spark pushes into the
    Parquet scan so that row groups without that ride are skipped.
    """
    top = (
        _rides(spark, root).where(F.col("distance").isNotNull())
        .orderBy(F.col("distance").desc(), F.col("id").asc()).select("id").limit(1).collect()
    )
    routes = clean(spark, root, "ride_routes")
    if not top:
        steps = routes.limit(0)
    else:
        steps = routes.where(F.col("ride_id") == F.lit(top[0]["id"]))
    box = steps.groupBy("ride_id").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    out = steps.join(box, "ride_id").select(
        "ride_id", F.col("step_id").try_cast("int").alias("step"), "lat", "lon", "distance",
        "min_lat", "max_lat", "min_lon", "max_lon",
    )
    return out.orderBy("step")


# Exploration --------------------------------------------------------------------------------

def raw_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Is each raw table's identifying column non-null and unique?"""
    checks = [("drivers", "id"), ("riders", "id"), ("rides", "id"), ("ride_reviews", "ride_id"),
              ("demographics", "block_group"), ("weather", "Date")]
    parts = [prof.key_check(read_raw(spark, root, t).select(k), k, t) for t, k in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ride_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, missing and distinct values of every joined_all column."""
    return prof.profile_columns(joined_all_from_raw(spark, root))


def ride_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min, exact quartiles and max of the numeric ride columns."""
    cols = ["utc_offset", "distance", "duration", "star_rating", "origin_lat", "origin_lon",
            "dest_lat", "dest_lon"]
    return prof.numeric_summary(_rides(spark, root), cols)


def service_color_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rides by service and vehicle colour with shares; nulls shown as ``missing``."""
    out = prof.frequencies(rides_with(spark, root, drivers=True).select("service", "vehicle_color"),
                           ["service", "vehicle_color"])
    return out.select("service", "vehicle_color", "rides", "share", "share_in_service")


def five_star_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Share of five-star ratings per value of service, colour, vehicle year and reviewed."""
    j = rides_with(spark, root, drivers=True, reviews=True).where(
        ~F.col("cancelled") & F.col("star_rating").isNotNull())
    features = {
        "service": F.col("service"),
        "vehicle_color": F.col("vehicle_color"),
        "vehicle_year": F.col("vehicle_year"),
        "reviewed": F.col("review").isNotNull(),
    }
    out = prof.label_by_feature(j, features, (F.col("star_rating") == 5).cast("int"))
    return out.select("feature", "value", "rides", F.col("mean_label").alias("five_star_share"))


def distance_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Distance in 20 equal-width bins over the overall range, per service."""
    out = prof.histogram(_rides(spark, root).select("service", "distance"), "distance", bins,
                         "service")
    return out.select("service", F.col("bin").cast("int"), "lo", "hi", "rides", "density")


def duration_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of duration on a 100-point grid, per service."""
    out = prof.kernel_density(_rides(spark, root).select("service", "duration"), "duration",
                              points, "service")
    return out.select("service", F.col("point").cast("int"), "x", "density")


def distance_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of distance per service."""
    return prof.box_stats(_rides(spark, root), "distance", "service")


def rating_mean_interval(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per service with a 95% normal interval."""
    return prof.mean_interval(_rides(spark, root), "star_rating", "service")


def ride_pair_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of distance, duration, rating and vehicle year."""
    j = rides_with(spark, root, drivers=True).select("distance", "duration", "star_rating",
                                                     "vehicle_year")
    return prof.pair_correlations(j, ["distance", "duration", "star_rating", "vehicle_year"])


def ride_sample_per_service(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """At most 100 rides per service picked by a seeded hash of the ride id."""
    rides = _rides(spark, root).select("id", "service", "distance", "duration")
    out = win.spread_pick(rides, "service", n, "id", seed)
    return out.select(F.col("id").alias("ride_id"), "service", "distance", "duration")


def ride_route_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per ride with route steps: step count, summed step distance and duration beside the ride's
    own distance and duration, and whether both agree (steps of a ride should add up to it).

    The steps are totalled per ride with a partial aggregation before the join, so the join
    sees one row per ride on each side.
    """
    totals = clean(spark, root, "ride_routes").groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("distance").cast("bigint").alias("step_distance"),
        F.sum("duration").cast("bigint").alias("step_duration"),
    )
    rides = _rides(spark, root).select(F.col("id").alias("ride_id"), "distance", "duration")
    j = totals.join(rides, "ride_id", "left")
    agrees = (F.col("step_distance") == F.col("distance")) & (F.col("step_duration") == F.col("duration"))
    return j.select("ride_id", "steps", "step_distance", "step_duration", "distance", "duration",
                    F.coalesce(agrees, F.lit(False)).alias("consistent"))
