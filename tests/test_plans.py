"""Physical plans: filters and column pruning reach the Parquet scan, native paths stay in the JVM,
and the joined table shuffles the ride rows only for the keys it must."""

from __future__ import annotations

import contextlib
import io

from ridelake.plans import explore, posts, rides
from ridelake.plans.etl import joined_from_raw


def plan(df) -> str:
    """The physical plan text as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    p = plan(explore.drivers_without_rides(spark, sf001))
    assert "ReadSchema: struct<id:string,start_date:date,vehicle_year:int>" in p
    p = plan(rides.rides_by_hour(spark, sf001))
    assert "ReadSchema: struct<id:string,date_time:string>" in p
    p = plan(posts.post_hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<id:bigint,entities:struct<" in p
    p = plan(explore.ride_review_coverage(spark, sf001))
    assert "ReadSchema: struct<ride_id:string,review:string>" in p and "distance" not in p


def test_native_jobs_have_no_python_evaluation(spark, sf001):
    for job in (rides.rider_ride_gaps, rides.ride_distance_offenders, rides.ride_units,
                explore.distance_box_stats, explore.five_star_by_feature):
        p = plan(job(spark, sf001))
        assert "Python" not in p, job.__name__


def test_event_gaps_is_a_single_aggregation_without_window(spark, sf001):
    p = plan(rides.rider_ride_gaps(spark, sf001))
    assert "Window" not in p and "HashAggregate" in p


def test_moving_mean_limits_rows_before_the_shuffle(spark, sf001):
    p = plan(rides.driver_moving_rating(spark, sf001))
    assert "WindowGroupLimit" in p


def test_review_join_reuses_ride_partitioning(spark, sf001):
    p = plan(joined_from_raw(spark, sf001))
    # rides: one exchange for the de-duplication by id (reused by the review join), then one per
    # driver and rider key; plus the two dimension sides and the reviews.
    assert p.count("Exchange hashpartitioning(id") == 1


def test_jobs_join_only_the_dimensions_they_read(spark, sf001):
    p = plan(explore.service_color_frequencies(spark, sf001))
    assert "riders.parquet" not in p and "ride_reviews.parquet" not in p
    assert "drivers.parquet" in p


def test_longest_route_filter_reaches_the_route_scan(spark, sf001):
    p = plan(explore.longest_ride_route(spark, sf001))
    assert "EqualTo(ride_id," in p
