"""Ride history, overlaps, sessions and alerts on small tables made up to hold many ties."""

from __future__ import annotations

import os
import random

import pytest

import oracle
from ridelake.plans import history, logs
from ridelake.plans.sql import query
from ridelake.sources.schemas import RAW_RIDE_REVIEWS, RAW_RIDES
from ridelake.streaming import alerts


def made_up_rides(count: int, seed: int = 3) -> list[tuple]:
    """Rides of three drivers and four riders within two days, so that most of them clash."""
    draw = random.Random(seed)
    return [(f"{i:03d}", draw.choice("abc"), draw.choice("wxyz"),
             f"2026-03-{draw.choice(['09', '10'])} {draw.choice([0, 12, 23]):02d}:{draw.randrange(0, 60, 5):02d}", -6, None,
             None, None, None, None, 1000, draw.choice([None, 0, -60, 300, 600, 5000, 100_000]), int(draw.random() < 0.1),
             draw.choice([None, 1, 2, 5])) for i in range(count)]


@pytest.fixture
def tables(spark, tmp_path, sf0001):
    """A folder with made-up rides beside the other raw tables."""
    for name in os.listdir(sf0001):
        if name != "rides.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.createDataFrame(made_up_rides(400), RAW_RIDES).toPandas().to_parquet(tmp_path / "rides.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", ["double_booked_rides", "ride_history_features"])
def test_clashing_rides_equal_brute_force(spark, tables, job):
    got = getattr(history, job)(spark, tables)
    assert got.count() > 100
    problems = oracle.compare(got, oracle.duck(tables), query(job))
    assert not problems, problems


def line(time: str, artist: int = 1, user: int = 7, plays: str = "2", status: str = "200") -> str:
    return (f'10.0.0.1 - - [{time}] "GET /listen?artist={artist}&playcount={plays} HTTP/1.1" {status} 5 "-" "app" "USER={user}"',)


def write_log(spark, root, lines):
    spark.createDataFrame(lines, "value string").write.parquet(f"{root}/access_log.parquet")


def test_session_ends_after_more_than_half_an_hour(spark, tmp_path):
    write_log(spark, tmp_path, [
        line("01/Mar/2026:23:50:00 +0000"), line("02/Mar/2026:00:20:00 +0000", artist=2), line("02/Mar/2026:00:20:00 +0000", artist=2),
        line("02/Mar/2026:00:50:01 +0000"), line("01/Mar/2026:18:51:00 -0600", plays="-101"), line("02/Mar/2026:00:35:00 +0000", user=8)])
    got = sorted((r.user_id, str(r.session_start), str(r.session_end), r.listens, r.plays, r.artists)
                 for r in logs.listening_sessions(spark, str(tmp_path)).collect())
    assert got == [(7, "2026-03-01 23:50:00", "2026-03-02 00:20:00", 3, 6, 2),
                   (7, "2026-03-02 00:50:01", "2026-03-02 00:51:00", 2, 7, 1),
                   (8, "2026-03-02 00:35:00", "2026-03-02 00:35:00", 1, 2, 1)]


def test_unreadable_log_lines_are_kept_aside(spark, tmp_path):
    good = line("01/Mar/2026:23:50:00 +0000")
    bad = [line("31/Feb/2026:23:50:00 +0000"), line("01/MAR/2026:23:50:00 +0000"), line("01/Mar/2026:23:50:00 +0000", status="99999999999"),
           (good[0] + "\n",), (good[0][:-3],), ("",), (None,)]
    write_log(spark, tmp_path, [good, good, *bad])
    typed = logs.web_log_clean(spark, str(tmp_path), str(tmp_path / "out"))
    rows = typed.collect()
    assert len(rows) == 2 and rows[0].path == "/listen" and rows[0].query_string == "artist=1&playcount=2" and rows[0].referer is None
    aside = spark.read.parquet(str(tmp_path / "out")).where("NOT readable").select("value").collect()
    assert sorted(map(str, (r.value for r in aside))) == sorted(str(v) for v, in bad)


def test_alerts_come_once_whatever_arrives_first(spark, tmp_path):
    def deliver(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        alerts.run_ride_alerts(spark, str(tmp_path / "rides"), str(tmp_path / "reviews"), str(tmp_path / "sink"), str(tmp_path / "progress"))
        return sorted((r.ride_id, r.review) for r in alerts.alerts_table(spark, str(tmp_path / "sink")).collect())

    def ride(key, cancelled, stars):
        return (key, "d", "r", "2026-03-09 10:00", -6, None, None, None, None, None, 1, 1, cancelled, stars)

    deliver("rides", [ride("1", 0, 1), ride("2", 0, 5), ride("3", 1, 1)], RAW_RIDES)
    deliver("reviews", [("2", "fine"), ("3", "never came"), ("4", " late ")], RAW_RIDE_REVIEWS)
    assert run() == []
    deliver("reviews", [("1", "rude"), ("1", "rude"), ("5", None)], RAW_RIDE_REVIEWS)
    deliver("rides", [ride("4", 0, 2), ride("1", 0, 1), ride("5", 0, 1)], RAW_RIDES)
    assert run() == [("1", "rude"), ("4", " late ")]
    deliver("rides", [ride("4", 0, 2)], RAW_RIDES)
    deliver("reviews", [("4", " late ")], RAW_RIDE_REVIEWS)
    assert run() == [("1", "rude"), ("4", " late ")]
