"""Column functions on small literal rows, nulls and malformed values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import dates, geo, logs, text, units


def one(spark, expr, ddl="x int", rows=((1,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), ddl).select(expr).collect()]


def test_haversine_golden_value(spark):
    got = one(spark, geo.haversine_m(F.lit(36.12), F.lit(-86.67), F.lit(33.94), F.lit(-118.40)))[0]
    assert got == pytest.approx(2887259.9506071107, rel=1e-12)


def test_haversine_null_in_null_out(spark):
    got = one(spark, geo.haversine_m(F.col("x"), F.lit(1.0), F.lit(2.0), F.lit(3.0)),
              "x double", [(None,)])
    assert got == [None]


def test_three_valued_logic(spark):
    rows = [(True, None), (False, None)]
    df = spark.createDataFrame(rows, "a boolean, b boolean")
    out = df.select((F.col("a") & F.col("b")).alias("and_"), (F.col("a") | F.col("b")).alias("or_"))
    assert [tuple(r) for r in out.collect()] == [(None, True), (False, None)]


def test_parse_minute_time_accepts_only_the_exact_shape(spark):
    rows = [("2026-03-04 05:06",), ("03/04/2026 05:06",), ("2026-03-04 05:06:07",), ("",), (None,),
            ("2026-02-30 10:00",), ("2026-3-04 05:06",)]
    got = one(spark, dates.parse_minute_time(F.col("x")), "x string", rows)
    assert got == [dt.datetime(2026, 3, 4, 5, 6), None, None, None, None, None, None]


def test_hour_and_weekdays(spark):
    ts = spark.createDataFrame([(dt.datetime(2017, 7, 21, 5, 51, 10),), (dt.datetime(2026, 1, 4),)],
                               "t timestamp")
    parts = dates.date_parts(F.col("t"))
    got = [tuple(r) for r in ts.select(parts["hour"], parts["weekday"], parts["weekday_sun1"]).collect()]
    # 2017-07-21 is a Friday; 2026-01-04 is a Sunday.
    assert got == [(5, 4, 6), (0, 6, 1)]


def test_day_gap_ignores_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 59), dt.datetime(2026, 1, 2, 0, 1))],
                               "a timestamp, b timestamp")
    assert df.select(dates.days_between(F.col("b"), F.col("a"))).first()[0] == 1


def test_age_counts_birthday_on_reference_date(spark):
    rows = [(dt.date(2000, 12, 31),), (dt.date(2001, 1, 1),), (None,)]
    got = one(spark, dates.age_years(F.col("d"), dt.date(2026, 12, 31)), "d date", rows)
    assert got == [26, 25, None]


@pytest.mark.parametrize("raw,expected", [
    ("7", 7), ("-101", 5), ("-12", None), ("12x", None), ("", None), ("-0", 0),
    ("99999999999", None), ("-1111111111111111111111111111111111", None), (None, None),
])
def test_play_count_parse_and_binary_repair(spark, raw, expected):
    got = one(spark, logs.repair_binary_count(logs.strict_int(F.col("x"))), "x string", [(raw,)])
    assert got == [expected]


def test_listen_fields_take_the_last_delimiters(spark):
    line = ('10.0.0.1 - - [01/Jan/2026:00:00:29 -0600] "GET /listen?artist=12&playcount=-101 '
            'HTTP/1.1" 200 1 "-" "agent" "USER=7"')
    cut = '10.0.0.1 - - [01/Jan/2026:00:00:29 -0600] "GET /listen?artist=1'
    df = spark.createDataFrame([(line,), (cut,)], "value string")
    f = logs.listen_fields(F.col("value"))
    got = [tuple(r) for r in df.select(f["user"], f["artist"], f["playcount"]).collect()]
    assert got == [(7, 12, 5), (None, None, None)]


def test_request_extraction(spark):
    rows = [('a "GET /x HTTP/1.1" b "GET /y HTTP/1.1" c',), ('a "GET /cut',), ('a "get /x" b',)]
    assert one(spark, logs.log_request(F.col("x")), "x string", rows) == ["GET /y HTTP/1.1", "", ""]


def test_log_time_to_utc_hour_and_local_day(spark):
    line = '1.2.3.4 - - [31/Dec/2026:23:30:00 -0600] "GET /listen?artist=1&playcount=1 HTTP/1.1"'
    df = spark.createDataFrame([(line,), ("junk",)], "value string")
    got = df.select(logs.hour_start_utc(logs.log_instant(F.col("value"))),
                    logs.log_day(F.col("value"))).collect()
    assert tuple(got[0]) == (dt.datetime(2027, 1, 1, 5, 0), dt.date(2026, 12, 31))
    assert tuple(got[1]) == (None, None)


def test_units_round_half_up(spark):
    rows = [(1609,), (8047,), (None,)]
    assert one(spark, units.metres_to_miles(F.col("x")), "x int", rows) == [1.0, 5.0, None]
    assert one(spark, units.seconds_to_minutes(F.col("x")), "x int", [(3,), (93,), (None,)]) == [
        0.1, 1.6, None]
    got = one(spark, units.ratio_2dp(F.col("a"), F.col("b")), "a int, b int",
              [(201, 200), (1, 0), (None, 3), (4485, 1000)])
    assert got == [1.01, None, None, 4.49]


def test_text_helpers_and_null_behaviour(spark):
    df = spark.createDataFrame([(" ford ", "Ann", None, 7), ("Kia", "Bo", "Li", None)],
                               "make string, first string, last string, n int")
    got = df.select(text.normalize_upper(F.col("make")), text.full_name(F.col("first"), F.col("last")),
                    text.label_of(F.col("first"), F.col("last")), text.format_id(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [("FORD", None, "Ann", "0000000007"), ("KIA", "Bo Li", "Bo Li", None)]


def test_logistic_helpers(spark):
    got = one(spark, units.logit(units.expit(F.col("x"))), "x double", [(0.3,), (-2.0,)])
    assert got == pytest.approx([0.3, -2.0])


def test_python_udfs_equal_native_functions(spark):
    from ridelake.functions import udfs

    rows = [(dt.datetime(2026, 1, 4, 23, 59),), (dt.datetime(2026, 7, 21, 5, 51),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(udfs.hour_of_day("t"), F.hour("t"), udfs.weekday_monday0("t"), F.weekday("t")).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in got)
    pts = spark.createDataFrame([(36.12, -86.67, 33.94, -118.40)], "a double, b double, c double, d double")
    v = pts.select(udfs.haversine_vectorised("a", "b", "c", "d")).first()[0]
    assert v == pytest.approx(2887259.9506071107, rel=1e-12)


def test_random_columns_and_cached(spark):
    from ridelake.operators import relational, sampling

    df = sampling.random_columns(spark.range(20000), 5)
    with relational.cached(df) as c:
        stats = c.agg(F.avg("uniform"), F.avg("bernoulli"), F.avg("normal"), F.stddev("normal")).first()
        assert c.is_cached
    assert not df.is_cached
    assert stats[0] == pytest.approx(0.5, abs=0.02) and stats[1] == pytest.approx(0.25, abs=0.02)
    assert stats[2] == pytest.approx(42, abs=0.1) and stats[3] == pytest.approx(2, abs=0.1)
