"""Ride analytics jobs over the clean ride tables.

Every job takes ``(spark, root)``, reads the raw tables under ``root`` through the cleaning
transforms (so it always sees de-duplicated rides with parsed times and the Car service filled)
and returns a lazy ``DataFrame``. Nothing is collected except a few scalars where a job needs a
global bound (histogram and density grids).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.dates import age_years, month_start
from ridelake.functions.geo import haversine_m
from ridelake.functions.text import block_group, full_name, label_of, normalize_upper
from ridelake.functions.units import metres_to_miles, ratio_2dp, seconds_to_minutes
from ridelake.operators import aggregates as agg
from ridelake.operators import profiling as prof
from ridelake.operators import windows as win
from ridelake.plans.etl import clean

SERVICES = ["Car", "Noir", "Grand", "Elite"]


def _rides(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "rides")


# Per-entity time series ---------------------------------------------------------------------

def rider_ride_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per rider: rides with a known time and mean whole days between consecutive rides."""
    return win.event_gaps(_rides(spark, root), "rider_id", "date_time")


def driver_ride_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: rides with a known time and mean whole days between consecutive rides."""
    return win.event_gaps(_rides(spark, root), "driver_id", "date_time")


def rating_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Per rider: rating of the first and last ride in time order, and first and last known."""
    rides = _rides(spark, root).where(F.col("date_time").isNotNull())
    out = agg.first_last(rides, "rider_id", ["date_time", "id"], "star_rating")
    return out.select(
        "rider_id",
        F.col("first").alias("first_rating"),
        F.col("last").alias("last_rating"),
        "first_known",
        "last_known",
    )


def driver_moving_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: number of ratings, mean rating and the moving mean of the last five ratings."""
    rated = _rides(spark, root).where(F.col("date_time").isNotNull())
    out = win.latest_moving_mean(rated, "driver_id", ["date_time", "id"], "star_rating", 5)
    return out.select("driver_id", "reports", F.col("mean_value").alias("mean_rating"),
                      "latest_moving_mean")


def rider_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each ride with its rider's running ride count and running distance in time order."""
    rides = _rides(spark, root).where(F.col("date_time").isNotNull())
    # Ride times have minute precision, so each rider splits into at most one group per minute.
    out = win.running_totals_split(rides, "rider_id", "date_time", "id", "distance",
                                   "running_rides", "running_distance")
    return out.select(F.col("id").alias("ride_id"), "rider_id", "running_rides",
                      F.col("running_distance").cast("bigint"))


def driver_ride_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each ride ranked within its driver by distance (descending, then ride id)."""
    rides = _rides(spark, root).where(F.col("distance").isNotNull())
    # Distances are whole metres, so each driver splits into at most one group per metre.
    out = win.rank_family_split(rides, "driver_id", "distance", "id", descending=True)
    return out.select(
        F.col("id").alias("ride_id"), "driver_id", "distance",
        F.col("rank").cast("int"), F.col("dense_rank").cast("int"), "percent_rank",
        "cume_dist", F.col("quartile").cast("int"),
        F.col("prev_value").alias("prev_distance"), F.col("next2_value").alias("next2_distance"),
    )


# Aggregates ---------------------------------------------------------------------------------

def rider_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per rider: rides, mean and sample deviation of distance; most rides first."""
    d = F.col("distance").cast("double")
    out = _rides(spark, root).groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(d).alias("mean_distance"),
        F.stddev_samp(d).alias("sd_distance"),
    )
    return out.orderBy(F.col("rides").desc(), F.col("rider_id").asc())


def top_riders_by_rides(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The riders with the most completed rides, ties by rider id."""
    done = _rides(spark, root).where(~F.col("cancelled"))
    return agg.top_k(done, "rider_id", F.count(F.lit(1)), "completed_rides", k)


def top_drivers_by_distance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The drivers with the largest total distance driven, ties by driver id."""
    rides = _rides(spark, root)
    return agg.top_k(rides, "driver_id", F.sum("distance").cast("bigint"), "total_distance", k)


def rating_shape_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Per service: mean, deviations, variances, skewness and kurtosis of star ratings."""
    return agg.shape_stats(_rides(spark, root), "service", "star_rating").select(
        "service", "n", "mean", "sd_samp", "var_samp", "sd_pop", "var_pop", "skewness", "kurtosis"
    )


def distance_duration_corr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and covariances of distance and duration per service and overall."""
    return agg.corr_with_total(_rides(spark, root), "service", "distance", "duration")


def rider_service_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per rider: distinct services, all services with repeats, their count and Noir use."""
    sets = agg.collect_sets(_rides(spark, root), "rider_id", "service")
    return sets.select(
        "rider_id",
        F.col("set").alias("services"),
        F.col("list").alias("service_list"),
        F.size("set").alias("n_services"),
        F.array_contains("set", "Noir").alias("used_noir"),
    )


def distinct_riders_approx(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct riders per service and month (mergeable HLL sketches)."""
    rides = _rides(spark, root).where(F.col("date_time").isNotNull())
    return rides.groupBy("service", month_start(F.col("date_time")).alias("month")).agg(
        agg.approx_distinct("rider_id", lg_config_k).alias("riders_approx")
    )


def distance_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of distance per service."""
    return agg.exact_percentiles(_rides(spark, root), "service", "distance", [0.25, 0.5, 0.75],
                                 ["p25", "p50", "p75"])


def distance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of distance and duration with relative rank error 0.01."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return agg.approx_quantiles_long(_rides(spark, root), ["distance", "duration"], probs, 0.01)


def _month_rides(spark: SparkSession, root: str) -> DataFrame:
    return _rides(spark, root).withColumn("month", month_start(F.col("date_time")))


def service_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rides and mean rating by service and month, with per-service subtotals and a grand total."""
    out = agg.rollup_levels(
        _month_rides(spark, root), ["service", "month"],
        [F.count(F.lit(1)).alias("rides"), F.avg("star_rating").alias("mean_rating")],
    )
    return out.select("service", "month", "level", "rides", "mean_rating")


def service_month_cube(spark: SparkSession, root: str) -> DataFrame:
    """Rides and mean rating by service and month with every subtotal and a level bitmask."""
    out = agg.rollup_levels(
        _month_rides(spark, root), ["service", "month"],
        [F.count(F.lit(1)).alias("rides"), F.avg("star_rating").alias("mean_rating")], cube=True,
    )
    return out.select("service", "month", "level", "rides", "mean_rating")


def service_cancel_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Ride counts by service against cancellation, zero-filled."""
    out = agg.crosstab(_rides(spark, root), "service", "cancelled", [False, True])
    return out.select("service_cancelled", F.col("false").cast("bigint"),
                      F.col("true").cast("bigint"))


def rider_service_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per rider, one ride-count column per service value found in the data (null for none)."""
    return agg.pivot_counts(_rides(spark, root), "rider_id", "service")


def service_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per month, rides and mean rating for each listed service (empty cells null)."""
    out = _month_rides(spark, root).groupBy("month").pivot("service", SERVICES).agg(
        F.count(F.lit(1)).alias("rides"), F.avg("star_rating").alias("rating")
    )
    cols = ["month"]
    for s in SERVICES:
        cols += [F.col(f"{s}_rides").cast("bigint"), F.col(f"{s}_rating").cast("double")]
    return out.select(*cols)


def service_quarter_grid(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Rides per service and quarter on the full 4 x 4 grid, zero-filled."""
    rides = _rides(spark, root).where(F.col("date_time").isNotNull())
    counts = (
        rides.where(F.year("date_time") == year)
        .groupBy("service", F.quarter("date_time").alias("q"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"))
        .select("service", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("q"))
    )
    out = F.broadcast(grid).join(counts, ["service", "q"], "left")
    return out.select(
        "service",
        F.concat(F.lit(str(year)), F.lit("Q"), F.col("q").cast("string")).alias("period"),
        F.coalesce(F.col("rides"), F.lit(0)).cast("bigint").alias("rides"),
    )


def rides_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rides per hour of the local start time (null time is its own group)."""
    return _rides(spark, root).groupBy(F.hour("date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))


def rides_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Rides per weekday, Monday 0, with the Sunday-1 numbering beside it."""
    return _rides(spark, root).groupBy(
        F.weekday("date_time").alias("weekday"), F.dayofweek("date_time").alias("weekday_sun1")
    ).agg(F.count(F.lit(1)).alias("rides"))


# Row-level derivations ----------------------------------------------------------------------

def ride_units(spark: SparkSession, root: str) -> DataFrame:
    """Distance in miles (2 places) and duration in minutes (1 place), rounded half up."""
    return _rides(spark, root).select(
        F.col("id").alias("ride_id"), metres_to_miles(F.col("distance")).alias("miles"),
        seconds_to_minutes(F.col("duration")).alias("minutes"),
    )


def ride_five_star_flags(spark: SparkSession, root: str) -> DataFrame:
    """Five-star flag with null for unrated rides, and its three-valued AND with not cancelled."""
    five = F.col("star_rating") == 5
    return _rides(spark, root).select(
        F.col("id").alias("ride_id"), five.alias("five_star"),
        (five & ~F.col("cancelled")).alias("rated_and_reviewable"),
    )


def _straight(rides: DataFrame) -> DataFrame:
    return rides.withColumn(
        "straight_m", haversine_m(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"),
                                  F.col("dest_lon"))
    )


def ride_distance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rides whose straight-line distance exceeds the recorded one: true, false or unknown."""
    r = _straight(_rides(spark, root))
    exceeds = F.when(F.col("distance").isNotNull(), F.col("straight_m") > F.col("distance"))
    return r.groupBy(exceeds.alias("exceeds")).agg(F.count(F.lit(1)).alias("rides"))


def ride_distance_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Rides whose recorded distance is shorter than the straight line between their ends."""
    r = _straight(_rides(spark, root)).where(
        F.col("distance").isNotNull() & (F.col("distance") < F.col("straight_m")))
    return r.select(F.col("id").alias("ride_id"), "straight_m", "distance",
                    (F.col("straight_m") - F.col("distance")).alias("shortfall_m"))


def rider_ages(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 12, 31)) -> DataFrame:
    """Age in whole years and tenure in days on ``as_of``."""
    ref = F.lit(as_of.isoformat()).cast("date")
    return clean(spark, root, "riders").select(
        F.col("id").alias("rider_id"), age_years(F.col("birth_date"), ref).alias("age"),
        F.datediff(ref, F.col("start_date")).alias("tenure_days"),
    )


def driver_star_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime stars per ride, rounded half up to 2 places; null when rides is 0 or unknown."""
    return clean(spark, root, "drivers").select(
        F.col("id").alias("driver_id"), "rides", "stars",
        ratio_2dp(F.col("stars"), F.col("rides")).alias("mean_stars"),
    )


def driver_display_fields(spark: SparkSession, root: str) -> DataFrame:
    """Normalised make, full name (null if a part is), spaced label skipping nulls, block group."""
    return clean(spark, root, "drivers").select(
        F.col("id").alias("driver_id"),
        normalize_upper(F.col("vehicle_make")).alias("make_norm"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        label_of(F.col("first_name"), F.col("last_name"), F.col("vehicle_color")).alias("label"),
        block_group(F.col("home_block")).alias("block_group"),
    )


def vehicle_make_nearest(spark: SparkSession, root: str, probe: str = "Corvin",
                         k: int = 5) -> DataFrame:
    """Distinct vehicle makes ranked by edit distance to ``probe``, then by make."""
    makes = clean(spark, root, "drivers").where(F.col("vehicle_make").isNotNull()).select(
        "vehicle_make").distinct()
    scored = makes.withColumn("edits", F.levenshtein(F.col("vehicle_make"), F.lit(probe)))
    top = scored.orderBy("edits", "vehicle_make").limit(k)
    w = Window.orderBy("edits", "vehicle_make")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle_make",
                      F.col("edits").cast("int"))


def vehicle_attribute_map(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's vehicle attributes as a map, one row per entry in key order."""
    m = F.create_map(
        F.lit("make"), F.col("vehicle_make"), F.lit("model"), F.col("vehicle_model"),
        F.lit("color"), F.col("vehicle_color"), F.lit("year"), F.col("vehicle_year").cast("string"),
    )
    d = clean(spark, root, "drivers").select(F.col("id").alias("driver_id"), m.alias("attrs"))
    return d.select(
        "driver_id", F.posexplode("attrs").alias("pos", "attribute", "value"),
        F.size("attrs").alias("entries"),
    ).select("driver_id", F.col("pos").cast("int"), "attribute", "value",
             F.col("entries").cast("int"))


def home_location_bins(spark: SparkSession, root: str, size: float = 0.01) -> DataFrame:
    """Rider homes per 0.01-degree cell, students and others apart."""
    out = prof.bins_2d(clean(spark, root, "riders"), "home_lat", "home_lon", size, ["student"])
    return out.select("student", F.col("cell_home_lat").alias("cell_lat"),
                      F.col("cell_home_lon").alias("cell_lon"), F.col("n").alias("riders"))


def rider_profile_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Riders missing gender or ethnicity (any, all, neither), filled as unknown, distinct profiles.

    One aggregation: the fill is ``na.fill`` on string columns, compared with the original value;
    distinct profiles count ``struct(gender, ethnicity)``, which is never null, so a null field is
    counted as a value.
    """
    riders = clean(spark, root, "riders").select(
        "gender", "ethnicity", F.col("gender").alias("__orig_gender"))
    filled = riders.na.fill("unknown", subset=["gender", "ethnicity"])
    g0 = F.col("__orig_gender")
    counts = riders.agg(
        F.count(F.when(F.col("gender").isNull() | F.col("ethnicity").isNull(), 1)).alias("any_missing"),
        F.count(F.when(F.col("gender").isNull() & F.col("ethnicity").isNull(), 1)).alias("all_missing"),
        F.count(F.when(F.col("gender").isNotNull() & F.col("ethnicity").isNotNull(), 1)).alias("complete"),
        F.count_distinct(F.struct("gender", "ethnicity")).alias("distinct_profiles"),
    )
    filled_count = filled.agg(
        F.count(F.when(g0.isNull() & (F.col("gender") == "unknown"), 1)).alias("filled_unknown"))
    names = ["any_missing", "all_missing", "complete", "distinct_profiles"]
    rows = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("riders")) for n in names]
    first = counts.select(F.inline(F.array(*rows)))
    second = filled_count.select(F.lit("filled_unknown").alias("measure"),
                                 F.col("filled_unknown").cast("bigint").alias("riders"))
    return first.unionByName(second)


def rides_by_hour_udf(spark: SparkSession, root: str) -> DataFrame:
    """Rides per local hour computed with the Python UDF extension point (same as the native job)."""
    from ridelake.functions.udfs import hour_of_day

    return _rides(spark, root).groupBy(hour_of_day(F.col("date_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))


def rides_by_weekday_udf(spark: SparkSession, root: str) -> DataFrame:
    """Rides per weekday (Monday 0) with the Python UDF extension point."""
    from ridelake.functions.udfs import weekday_monday0

    return _rides(spark, root).groupBy(weekday_monday0(F.col("date_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("rides"))
