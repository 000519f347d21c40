"""Rates, waiting times, word-based guesses, resampling and zones, against direct computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.ml.bayes import class_chances
from ridelake.ml.rates import fit_poisson_rate, fit_waiting_times, log_rate
from ridelake.ml.zones import zone_tree
from ridelake.operators.bootstrap import resampled_means
from ridelake.plans import estimates
from ridelake.plans.etl import clean
from ridelake.sources.workspace import job_path


def test_poisson_rate_equals_a_direct_fit(spark):
    rng = np.random.default_rng(1)
    year, grand, days = rng.integers(2000, 2020, 400), rng.integers(0, 2, 400), rng.integers(1, 900, 400)
    rides = rng.poisson(days * np.exp(-3 + .05 * (year - 2010) + .7 * grand))
    rows = list(zip(*(x.tolist() for x in (year, grand, grand, np.zeros(400, int), days, rides))))
    # Cars of a made-up kind that never had a ride: their rate can only shrink.
    rows += [(2010, 0, 0, 1, 500, 0)] * 5
    df = spark.createDataFrame(rows, "year int, grand int, again int, never int, days int, rides int")
    fitted = fit_poisson_rate(df, "rides", "days", ["year", "grand", "again", "never"])
    x, beta = np.stack([np.ones(400), year - 2010, grand], 1), np.array([-3.0, 0, 0])
    for _ in range(50):
        mu = days * np.exp(x @ beta)
        beta += np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (rides - mu))
    got = np.array([r[0] for r in df.select(F.col("days") * F.exp(log_rate(fitted))).collect()])
    assert got[:400] == pytest.approx(days * np.exp(x @ beta), rel=1e-6) and got[400:].max() < 1e-3
    assert fit_poisson_rate(df.withColumn("rides", F.lit(0)), "rides", "days", ["year"]) is None


def test_waiting_times_recover_planted_rates_at_the_maximum(spark):
    rng = np.random.default_rng(2)
    n = 6000
    x = np.log(rng.integers(1, 20, n))
    wait, limit = np.exp(5 - .6 * x) * rng.weibull(1.4, n) + 1e-3, rng.uniform(10, 400, n)
    t, closed = np.minimum(wait, limit), wait <= limit
    df = spark.createDataFrame(list(zip(t.tolist(), closed.tolist(), x.tolist())), "t double, closed boolean, x double")
    k, a, b = fit_waiting_times(df, "t", "closed", "x")
    assert (k, a, b) == pytest.approx((1.4, 5, -.6), abs=.1)

    def likelihood(k: float, a: float, b: float) -> float:
        z = k * (np.log(t) - a - b * x)
        return float((closed * (math.log(k) + z - np.log(t)) - np.exp(z)).sum())

    best = likelihood(k, a, b)
    for i in range(3):
        for step in (-1e-3, 1e-3):
            assert likelihood(*(v + step * (i == j) for j, v in enumerate((k, a, b)))) < best


def test_return_odds_count_every_rider_once(spark, sf001):
    rows = estimates.rider_return_odds(spark, sf001).collect()
    rides = clean(spark, sf001, "rides").where("NOT cancelled AND date_time IS NOT NULL")
    assert {r.rider_id: r.rides for r in rows} == {r.rider_id: r["count"] for r in rides.groupBy("rider_id").count().collect()}
    assert all(0 < r.return_probability < 1 and r.idle_minutes >= 0 for r in rows)


def test_class_chances_equal_hand_made_counts(spark):
    known = [(5, "good good car"), (5, "nice"), (1, "bad car"), (3, "")]
    texts = {"a": "good car unseen good", "b": "", "c": "bad " * 5000, "d": None}
    split = F.when(F.col("text") != "", F.split(F.trim("text"), " ")).alias("words")
    got = class_chances(spark.createDataFrame(known, "stars int, text string").select("stars", split),
                        spark.createDataFrame(list(texts.items()), "id string, text string").select("id", split), "id", "stars", "words")
    counts = {s: Counter(w for t, text in known if t == s for w in text.split()) for s in (1, 3, 5)}
    vocabulary = set().union(*counts.values())
    for key, text in texts.items():
        scores = {s: math.log(sum(t == s for t, _ in known)) + sum(
            math.log((c[w] + 1) / (c.total() + len(vocabulary))) for w in (text or "").split() if w in vocabulary) for s, c in counts.items()}
        total = sum(math.exp(v - max(scores.values())) for v in scores.values())
        want = {s: math.exp(v - max(scores.values())) / total for s, v in scores.items()}
        assert {r.stars: r.chance for r in got.where(F.col("id") == key).collect()} == pytest.approx(want)


def test_missing_ratings_have_estimates_better_than_the_commonest(spark, sf001):
    rows = estimates.missing_rating_estimates(spark, sf001).collect()
    rated = clean(spark, sf001, "rides").where("star_rating IS NOT NULL")
    reviews = clean(spark, sf001, "ride_reviews").where("review IS NOT NULL")
    assert len(rows) == reviews.join(rated, F.col("ride_id") == F.col("id"), "left_anti").count()
    assert all(1 <= r.expected_rating <= 5 for r in rows)
    report = {r.item: r.value for r in spark.read.parquet(estimates.report_path(spark, sf001, "missing_rating_estimates")).collect()}
    assert report["accuracy"] > report["commonest_rating"]


def test_resampled_interval_is_close_to_drawing_riders(spark):
    rng, rows = np.random.default_rng(3), []
    for rider in range(400):
        mood = rng.normal()
        rows += [(str(rider), ["Car", "Noir"][int(rng.random() < .4)], int(np.clip(round(4 + mood + rng.normal() / 2), 1, 5)))
                 for _ in range(rng.integers(1, 12))]
    df = spark.createDataFrame(rows, "rider string, service string, stars int")
    means = {(r.service, r.draw): r["mean"] for r in resampled_means(df, "rider", "service", "stars", 1000, 5).collect()}
    again = {(r.service, r.draw): r["mean"] for r in resampled_means(df.repartition(5, "stars"), "rider", "service", "stars", 1000, 5).collect()}
    assert means == again and len(means) == 2000
    got = np.quantile([means["Noir", d] - means["Car", d] for d in range(1000)], [.025, .975])
    sums = np.zeros((400, 4))
    for rider, service, stars in rows:
        sums[int(rider), 2 * (service == "Noir"):][:2] += (stars, 1)
    drawn = np.stack([sums[rng.integers(0, 400, 400)].sum(0) for _ in range(20000)])
    want = np.quantile(drawn[:, 2] / drawn[:, 3] - drawn[:, 0] / drawn[:, 1], [.025, .975])
    assert np.abs(got - want).max() < .1 * (want[1] - want[0])


def test_zones_nest_and_follow_their_centres(spark, sf001):
    zones = {r.zone: r for r in estimates.ride_zone_tree(spark, sf001).collect()}
    assert set(zones) == set(range(1, 16)) and zones[1].parent is None
    placed = spark.read.parquet(job_path(spark, sf001, "ride_zones"))
    rides = clean(spark, sf001, "rides").join(placed, F.col("id") == F.col("ride_id")).select("zone", "origin_lat", "origin_lon").collect()
    points = np.array([(float(r.origin_lat), float(r.origin_lon)) for r in rides])
    lowest = np.array([r.zone for r in rides])
    for z, row in zones.items():
        mine = (lowest >> (3 - row.level)) == z
        assert row.rides == mine.sum() and (row.center_lat, row.center_lon) == pytest.approx(points[mine].mean(0))
        if row.level < 3:
            left, right = zones[2 * z], zones[2 * z + 1]
            assert left.parent == right.parent == z and left.rides + right.rides == row.rides
            apart = [np.hypot(*(points[mine] - (c.center_lat, c.center_lon)).T) for c in (left, right)]
            assert ((apart[1] < apart[0]) == ((lowest[mine] >> (2 - row.level)) == 2 * z + 1)).mean() >= .99


def test_trip_times_beat_half_the_spread(spark, sf001):
    rows = estimates.trip_time_at_booking(spark, sf001).collect()
    actual, guess = (np.array([r[i] for r in rows], float) for i in (1, 2))
    assert len(rows) > 400 and guess.min() >= 0 and np.sqrt(((actual - guess) ** 2).mean()) < .55 * actual.std()


def test_zones_with_one_place_are_not_split(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 5 else 2.0, 3.0) for i in range(12)], "id int, x double, y double")
    placed, tree = zone_tree(df, "x", "y", 3)
    assert sorted(tuple(r) for r in tree.collect()) == [
        (1, None, 0, 12, pytest.approx(19 / 12), 3.0), (2, 1, 1, 5, 1.0, 3.0), (3, 1, 1, 7, 2.0, 3.0)]
    assert {r.zone for r in placed.collect()} == {2, 3} and zone_tree(df.limit(0), "x", "y", 2)[1].isEmpty()


def test_reviews_tell_five_star_rides(spark, sf001):
    # A few dozen held-out reviews would say little, so this takes the larger tables.
    rows = estimates.review_five_star_fit(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    ranks = sorted(rows, key=lambda r: r.probability)
    good = sum(r.label == 1 for r in rows)
    auc = (sum(i + 1 for i, r in enumerate(ranks) if r.label == 1) - good * (good + 1) / 2) / (good * (len(rows) - good))
    assert len(rows) > 1000 and auc > 0.75
    assert all(r.label == (r.star_rating == 5) and r.prediction == (r.probability > 0.5) for r in rows)
