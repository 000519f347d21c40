"""Jobs that set each ride against the rides before it: history, overlaps, returning riders and demand.

What a ride sees of earlier rides is computed from totals per key and minute or day, so that the
rides of a busy driver or rider are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.relational import cached
from ridelake.plans.etl import clean
from ridelake.sources.workspace import job_path


def earlier_rides(rides: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per ``keys`` and start time: number, rated number, sum of ratings and latest start of all rides
    of the same keys that began strictly before.

    Rides are counted per distinct start time first; only those counts are put in order.
    """
    before = Window.partitionBy(*keys).orderBy("date_time").rowsBetween(Window.unboundedPreceding, -1)
    per_time = rides.groupBy(*keys, "date_time").agg(
        F.count("*").alias("n"), F.count("star_rating").alias("rated"), F.sum("star_rating").alias("stars"))
    return per_time.select(
        *keys, "date_time",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_rides"),
        F.try_divide(F.sum("stars").over(before).cast("double"), F.sum("rated").over(before)).alias(f"{prefix}_mean_rating"),
        F.lag("date_time").over(Window.partitionBy(*keys).orderBy("date_time")).alias(f"{prefix}_last"))


def ride_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of driver and rider before each completed ride began, saved for rating models.

    Rides that start in the same minute do not see each other, so neither a ride's own rating nor a
    later one can leak into its features.
    """
    rides = (clean(spark, root, "rides").where(~F.col("cancelled") & F.col("date_time").isNotNull())
             .select(F.col("id").alias("ride_id"), "driver_id", "rider_id", "date_time", "star_rating"))
    known = rides
    for prefix, keys in {"driver": ["driver_id"], "rider": ["rider_id"], "pair": ["driver_id", "rider_id"]}.items():
        known = known.join(earlier_rides(rides, keys, prefix), [*keys, "date_time"], "left")
    idle = F.timestamp_diff("MINUTE", F.col("rider_last"), F.col("date_time"))
    path = job_path(spark, root, "ride_history")
    known.select(
        "ride_id", "star_rating", F.coalesce("driver_rides", F.lit(0)).alias("driver_rides"), "driver_mean_rating",
        F.coalesce("rider_rides", F.lit(0)).alias("rider_rides"), "rider_mean_rating",
        F.coalesce("pair_rides", F.lit(0)).alias("pair_rides"), idle.alias("rider_idle_minutes"),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def double_booked_rides(spark: SparkSession, root: str) -> DataFrame:
    """Completed rides that began while their driver was still on another, with the number of rides
    then running and the time at which the last of them ends.

    A ride adds one to its driver's running rides when it starts and takes one off when it ends, so
    no pairs of rides are compared. Sums up to the day before and sums within the day are added.
    """
    runs = F.col("duration") > 0
    end = F.when(runs, F.timestamp_add("SECOND", F.col("duration"), F.col("date_time")))

    def event(at: Column, starts: bool, change: int) -> Column:
        return F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.when(runs, change).otherwise(0).alias("change"),
                        F.when(F.lit(starts), end).alias("end"))

    rides = clean(spark, root, "rides").where("NOT cancelled AND date_time IS NOT NULL AND duration IS NOT NULL AND driver_id IS NOT NULL")
    # Ends come before starts of the same moment: a ride's end does not belong to it.
    events = (rides.select("driver_id", F.col("id").alias("ride_id"), F.inline(F.array(event(F.col("date_time"), True, 1), event(end, False, -1))))
              .where("at IS NOT NULL").withColumn("day", F.to_date("at")))
    earlier_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("driver_id", "day").agg(F.sum("change").alias("change"), F.max("end").alias("end")).select(
        "driver_id", "day", F.sum("change").over(earlier_days).alias("open"), F.max("end").over(earlier_days).alias("open_until"))
    same_day = (Window.partitionBy("driver_id", "day").orderBy("at", "starts", "ride_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    running = F.coalesce("open", F.lit(0)) + F.coalesce("opened", F.lit(0))
    return (events.withColumns({"opened": F.sum("change").over(same_day), "opened_until": F.max("end").over(same_day)})
            .join(days, ["driver_id", "day"]).where(F.col("starts") & (running > 0))
            .select("ride_id", "driver_id", F.col("at").alias("date_time"), running.alias("running_rides"),
                    F.greatest("open_until", "opened_until").alias("free_at")))


def rider_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first ride and month since: riders of that cohort and how many rode in that month."""
    done = clean(spark, root, "rides").where(~F.col("cancelled") & F.col("date_time").isNotNull())
    known = clean(spark, root, "riders").select(F.col("id").alias("rider_id"))
    month = F.trunc("date_time", "month").alias("month")
    # One row per rider and month goes into the join, however often somebody rides.
    months = done.select("rider_id", month).distinct().join(known, "rider_id", "left_semi")
    active = (months.groupBy("rider_id").agg(F.collect_list("month").alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_riders")))
    # From here on there is at most one row per pair of months.
    counts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active_riders"))).alias("active"))
    latest = F.max(F.array_max(F.map_keys("active"))).over(Window.partitionBy(F.lit(0)))
    grid = counts.withColumn("latest", latest).select(
        "cohort_month", F.col("active")[F.col("cohort_month")].alias("cohort_riders"), "active",
        F.posexplode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    riding = F.coalesce(F.col("active")[F.col("month")], F.lit(0))
    return grid.select("cohort_month", "months_since", "cohort_riders", riding.alias("active_riders"),
                       (riding / F.col("cohort_riders")).alias("retention"))


def ride_demand_forecast(spark: SparkSession, root: str, weeks: int = 5, smoothing: int = 4) -> DataFrame:
    """Rides per service, day and hour of the last four weeks and the coming one, beside what was to be
    expected from the days before each week.

    The expectation is the mean of the same weekday and hour, drawn towards the hour's mean over all
    days as if that had been seen on ``smoothing`` more days, since single hours have few rides.
    """
    rides = clean(spark, root, "rides").where("date_time IS NOT NULL")
    # One row per service, day and hour: all that follows works on this small table.
    demand = rides.groupBy("service", F.to_date("date_time").alias("day"), F.hour("date_time").alias("hour")).agg(F.count("*").alias("rides"))
    with cached(demand) as demand:
        span = demand.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        week = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
        starts = span.where("last_day IS NOT NULL").select("*", week).withColumn(
            "week_start", F.date_add("last_day", 7 * (F.col("week") - weeks + 1) + 1))
        before = demand.join(F.broadcast(starts), F.col("day") < F.col("week_start")).groupBy(
            "service", "hour", "week", F.weekday("day").alias("weekday")).agg(F.sum("rides").alias("seen"))
        hours = before.groupBy("service", "hour", "week").agg(F.sum("seen").alias("seen_at_hour"))
        grid = (demand.select("service").distinct().crossJoin(F.broadcast(starts))
                .withColumn("day", F.explode(F.sequence("week_start", F.date_add("week_start", 6))))
                .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", F.weekday("day")))
        days = F.datediff("week_start", "first_day")
        same_weekdays = F.floor(F.datediff("day", "first_day") / 7)
        mean = F.coalesce("seen_at_hour", F.lit(0)) / days
        forecast = F.when(days > 0, (F.coalesce("seen", F.lit(0)) + smoothing * mean) / (same_weekdays + smoothing))
        found = (grid.join(before, ["service", "hour", "week", "weekday"], "left").join(hours, ["service", "hour", "week"], "left")
                 .join(demand, ["service", "day", "hour"], "left")
                 .select("service", "day", "hour", F.when(F.col("day") <= F.col("last_day"), F.coalesce("rides", F.lit(0))).alias("rides"),
                         forecast.alias("forecast")))
        path = job_path(spark, root, "ride_demand")
        found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
