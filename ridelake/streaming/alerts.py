"""Alerts on badly rated rides from two streams, rides and reviews, that meet in any order.

Neither side is ever too late, so the state store keeps every review and every badly rated ride;
well rated and cancelled rides are left out before they reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.etl import clean_ride_reviews, clean_rides
from ridelake.sources.schemas import RAW_RIDE_REVIEWS, RAW_RIDES
from ridelake.streaming.changelog import batch_writer, init_sink, read_all

ALERTS = "ride_id string, driver_id string, rider_id string, date_time timestamp, star_rating int, review string"


def run_ride_alerts(spark: SparkSession, rides: str, reviews: str, sink: str, checkpoint: str, worst: int = 2,
                    max_files_per_trigger: int = 1000) -> None:
    """Process every available ride and review, then stop: one alert per reviewed ride that was not
    cancelled and got at most ``worst`` stars, however often either side is delivered."""
    init_sink(spark, sink, ALERTS)

    def stream(schema, source: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    bad = clean_rides(stream(RAW_RIDES, rides).where((F.col("star_rating") <= worst) & (F.col("cancelled") == 0)))
    told = clean_ride_reviews(stream(RAW_RIDE_REVIEWS, reviews).where("review IS NOT NULL"))
    alerts = bad.withColumnRenamed("id", "ride_id").join(told, "ride_id").select(
        "ride_id", "driver_id", "rider_id", "date_time", "star_rating", "review")
    q = (alerts.writeStream.outputMode("append").foreachBatch(batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def alerts_table(spark: SparkSession, sink: str) -> DataFrame:
    return read_all(spark, sink, ALERTS)
