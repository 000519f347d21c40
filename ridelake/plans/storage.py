"""Jobs that decide how tables lie in storage: by rule, by month, and in even files by a key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.rules import rule_outcomes, with_failures
from ridelake.plans.etl import clean, joined_from_raw
from ridelake.plans.logs import listens
from ridelake.sources.files import write_even_files
from ridelake.sources.workspace import job_path

RIDE_RULES = {
    "time_known": "date_time IS NOT NULL",
    "rating_in_range": "star_rating BETWEEN 1 AND 5",
    "completed_has_trip": "cancelled OR (distance > 0 AND duration > 0)",
    "cancelled_has_no_trip": "NOT cancelled OR (distance IS NULL AND duration IS NULL AND star_rating IS NULL)",
    "service_known": "service IN ('Car', 'Noir', 'Grand', 'Elite')",
}


def ride_rule_check(spark: SparkSession, root: str, rules: Mapping[str, str] = RIDE_RULES) -> DataFrame:
    """How many clean rides pass, fail or leave open each rule.

    Rides that fail any rule go to a ``quarantine`` table with the names of those rules, all others
    unchanged to an ``accepted`` table. An invalid condition stops the job before it writes.
    """
    rides = clean(spark, root, "rides")
    judged, out = with_failures(rides, rules), job_path(spark, root, "rule_check")
    failed = F.size("failed_rules") > 0
    judged.where(failed).write.mode("overwrite").parquet(f"{out}/quarantine")
    judged.where(~failed).drop("failed_rules").write.mode("overwrite").parquet(f"{out}/accepted")
    return rule_outcomes(rides, rules)


def listener_history_files(spark: SparkSession, root: str, files: int = 20) -> DataFrame:
    """Rows and range of users of each file, after storing all listens in even files by user.

    A reader of one listener's history skips all files whose range does not hold that user.
    """
    path = job_path(spark, root, "listener_history")
    write_even_files(listens(spark, root).select("user", "artist", "playcount"), path, ["user"], files)
    stored = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    per_file = stored.groupBy("file").agg(F.count("*").alias("listens"), F.min("user").alias("first_user"), F.max("user").alias("last_user"))
    # Files are numbered in the order of their ranges; empty ones have no rows and drop out.
    names = F.array_sort(F.collect_list("file"))
    order = per_file.agg(names.alias("files"))
    return per_file.crossJoin(F.broadcast(order)).select(
        (F.array_position("files", F.col("file")) - 1).cast("int").alias("file_no"), "listens", "first_user", "last_user")


MONTH_FILES = 6


def _store_months(joined: DataFrame, path: str, files: int, replaced: str = "static") -> None:
    """Store joined rides by month, each with at most ``files`` files. With ``replaced="dynamic"`` only
    the months among the rows are replaced, else all."""
    part = F.pmod(F.xxhash64("ride_id"), F.lit(files))
    (joined.withColumn("ride_month", F.date_format("date_time", "yyyy-MM")).repartition("ride_month", part)
     .write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("ride_month").parquet(path))


def refresh_joined_month(spark: SparkSession, root: str, path: str, month: str | None, files: int = MONTH_FILES) -> None:
    """Rebuild one month (null: rides without a time) of the stored joined rides from the current inputs."""
    joined = joined_from_raw(spark, root)
    rows = joined.where(F.date_format("date_time", "yyyy-MM").eqNullSafe(F.lit(month)))
    if rows.isEmpty():
        # No row is left to replace the month with, so it can only go with a full run.
        _store_months(joined, path, files)
    else:
        _store_months(rows, path, files, "dynamic")


def joined_month_refresh(spark: SparkSession, root: str, month: str | None = None, files: int = MONTH_FILES) -> DataFrame:
    """Rides, reviews and distance per month of the joined rides, stored by month.

    The job stores all months, then refreshes one, by default the latest, without touching the others.
    """
    path = job_path(spark, root, "joined_by_month")
    joined = joined_from_raw(spark, root)
    _store_months(joined, path, files)
    schema = joined.schema.add("ride_month", "string")
    latest = month or spark.read.schema(schema).parquet(path).agg(F.max("ride_month")).head()[0]
    refresh_joined_month(spark, root, path, latest, files)
    return spark.read.schema(schema).parquet(path).groupBy("ride_month").agg(
        F.count("*").alias("rides"), F.count("review").alias("reviews"), F.sum("distance").alias("distance"))
