"""Text jobs against plain-Python tokenising, and approximate jobs against exact counts."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

import oracle
from ridelake.plans import logs, modeling, rides
from ridelake.plans.etl import clean
from ridelake.plans.sql import query


@pytest.fixture(scope="module")
def reviews(spark, sf001):
    rows = clean(spark, sf001, "ride_reviews").where(F.col("review").isNotNull()).collect()
    return {r["ride_id"]: r["review"] for r in rows}


def _words(text):
    return re.findall(r"[a-z'-]+", text.lower())


def _top(counter, k):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def test_whitespace_tokens(spark, sf001, reviews):
    got = {r["ride_id"]: (r["tokens"], r["n_tokens"])
           for r in modeling.review_whitespace_tokens(spark, sf001).collect()}
    for rid, text in reviews.items():
        want = re.split(r"[ \t\n\x0b\f\r]", text.lower())
        while want and want[-1] == "":
            want.pop()
        assert got[rid] == (want, len(want))


def test_word_counts_and_bigrams(spark, sf001, reviews):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    words = collections.Counter(w for t in reviews.values() for w in _words(t) if w not in stop)
    got = [(r["word"], r["count"]) for r in modeling.review_word_counts(spark, sf001).orderBy("rank").collect()]
    assert got == _top(words, 100)
    pairs = collections.Counter()
    for t in reviews.values():
        ws = _words(t)
        pairs.update(f"{a} {b}" for a, b in zip(ws, ws[1:]))
    got = [(r["bigram"], r["count"]) for r in modeling.review_bigrams(spark, sf001).orderBy("rank").collect()]
    assert got == _top(pairs, 100)


def test_term_counts_use_the_top_vocabulary(spark, sf001, reviews):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    words = collections.Counter(w for t in reviews.values() for w in _words(t) if w not in stop)
    vocab = {w for w, _ in _top(words, 100)}
    got = {r["ride_id"]: r["counts"] for r in modeling.review_term_counts(spark, sf001).collect()}
    assert set(got) == set(reviews)
    for rid, text in reviews.items():
        want = collections.Counter(w for w in _words(text) if w in vocab)
        assert got[rid] == dict(want)


def test_daily_listeners_within_five_percent(spark, sf001):
    approx = {r["day"]: r["listeners_approx"] for r in logs.daily_listeners_approx(spark, sf001).collect()}
    exact = dict(oracle.duck(sf001).execute(query("daily_listeners_exact")).fetchall())
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
        if n == 1:
            assert approx[day] == 1


def test_distinct_riders_within_five_percent(spark, sf001):
    approx = {(r["service"], r["month"]): r["riders_approx"]
              for r in rides.distinct_riders_approx(spark, sf001).collect()}
    exact = {(r["service"], r["month"]): r["n"] for r in clean(spark, sf001, "rides")
             .where(F.col("date_time").isNotNull())
             .groupBy("service", F.trunc(F.to_date("date_time"), "month").alias("month"))
             .agg(F.count_distinct("rider_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_approximate_deciles_have_bounded_rank_error(spark, sf001):
    data = clean(spark, sf001, "rides")
    out = rides.distance_quantiles_approx(spark, sf001).collect()
    for col in ("distance", "duration"):
        vals = sorted(r[col] for r in data.select(col).collect() if r[col] is not None)
        n = len(vals)
        for r in (r for r in out if r["column"] == col):
            lo = sum(1 for v in vals if v < r["value"])
            hi = sum(1 for v in vals if v <= r["value"])
            target = r["p"] * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
