"""Streaming jobs over web-log lines: running play totals per artist and listens per UTC hour.

Both keep their state in Spark's state store (checkpointed with the query) and publish changed
groups to a :mod:`ridelake.streaming.changelog` sink. No watermark is applied by default, so a
late line is always added to the group it names; the state holds one row per (artist, user) pair
or per hour. A watermark can be given to bound the hourly state when very late lines may be
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.logs import hour_start_utc, log_instant
from ridelake.plans.logs import parse_listens
from ridelake.sources.schemas import RAW_ACCESS_LOG
from ridelake.streaming.changelog import batch_writer, init_sink, read_latest

ARTIST_STATE = "artist int, user int, plays bigint, listens bigint"
HOURLY_STATE = "hour_start timestamp, listens bigint, plays bigint"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    reader = spark.readStream.schema(RAW_ACCESS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _counted(artist: str = "artist", playcount: str = "playcount") -> F.Column:
    """True for a listen that counts: artist and play count both present."""
    return F.col(artist).isNotNull() & F.col(playcount).isNotNull()


def run_artist_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every available log file into per-(artist, user) running totals, then stop."""
    init_sink(spark, sink, ARTIST_STATE)
    # Aggregate every parsed listen and leave uncounted ones out through the aggregates, so no
    # filter on the parsed fields sits in front of the parse (see ``parse_listens``).
    listens = parse_listens(log_stream(spark, source, max_files_per_trigger))
    totals = listens.groupBy("artist", "user").agg(
        F.sum("playcount").cast("bigint").alias("plays"), F.count("playcount").alias("listens"))
    q = (totals.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def artist_totals_table(spark: SparkSession, sink: str) -> DataFrame:
    """``artist, total_plays, listens, listeners`` from the latest running totals."""
    latest = read_latest(spark, sink, ["artist", "user"], ARTIST_STATE)
    totals = latest.groupBy("artist").agg(
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum("listens").cast("bigint").alias("listens"),
        F.count(F.when(F.col("listens") > 0, F.col("user"))).alias("listeners"),
        F.count("artist").alias("__present"),
    )
    return totals.where((F.col("__present") > 0) & (F.col("listens") > 0)).drop("__present")


def run_hourly_listens(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       watermark: str | None = None) -> None:
    """Process every available log file into listens and plays per UTC hour, then stop."""
    init_sink(spark, sink, HOURLY_STATE)
    listens = parse_listens(log_stream(spark, source, max_files_per_trigger), keep=("value",)
                            ).withColumn("instant", log_instant(F.col("value")))
    if watermark:
        listens = listens.withWatermark("instant", watermark)
        key = F.window("instant", "1 hour").getField("start").alias("hour_start")
    else:
        key = hour_start_utc(F.col("instant")).alias("hour_start")
    hourly = listens.groupBy(key).agg(
        F.count(F.when(_counted(), 1)).alias("listens"),
        F.sum(F.when(_counted(), F.col("playcount"))).cast("bigint").alias("plays"))
    q = (hourly.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_table(spark: SparkSession, sink: str) -> DataFrame:
    latest = read_latest(spark, sink, ["hour_start"], HOURLY_STATE)
    return latest.where(F.col("hour_start").isNotNull() & (F.col("listens") > 0))
