"""Schema-agnostic operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators import aggregates, profiling, relational, sampling, windows


def _events(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 20)}"
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 90))
        rows.append((f"id{i:04d}", key, ts if i % 17 else None, rnd.choice([None, 1, 2, 3, 4, 5])))
    # A key with one event and a tie in time broken by id.
    rows.append(("id9998", "single", dt.datetime(2026, 2, 1), 4))
    rows.append(("id9999", "hot", rows[0][2], 3))
    return spark.createDataFrame(rows, "id string, key string, ts timestamp, v int")


def test_event_gaps_equals_window_form(spark):
    ev = _events(spark)
    fast = {r["key"]: (r["rides"], r["mean_days"]) for r in windows.event_gaps(ev, "key", "ts").collect()}
    slow = {r["key"]: (r["rides"], r["mean_days"])
            for r in windows.event_gaps_by_window(ev, "key", "ts", "id").collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        assert fast[k][0] == slow[k][0]
        assert (fast[k][1] is None and slow[k][1] is None) or fast[k][1] == pytest.approx(slow[k][1])
    assert fast["single"] == (1, None)


def test_first_last_and_latest_moving_mean_by_brute_force(spark):
    ev = _events(spark).where(F.col("ts").isNotNull())
    rows = sorted(ev.collect(), key=lambda r: (r["key"], r["ts"], r["id"]))
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r["v"])
    fl = {r["key"]: tuple(r[1:]) for r in aggregates.first_last(ev, "key", ["ts", "id"], "v").collect()}
    for k, vals in by_key.items():
        known = [v for v in vals if v is not None]
        assert fl[k] == (vals[0], vals[-1], known[0] if known else None, known[-1] if known else None)
    mm = {r["key"]: (r["reports"], r["latest_moving_mean"])
          for r in windows.latest_moving_mean(ev, "key", ["ts", "id"], "v", 5).collect()}
    for k, vals in by_key.items():
        known = [v for v in vals if v is not None]
        if known:
            assert mm[k][0] == len(known)
            assert mm[k][1] == pytest.approx(sum(known[-5:]) / len(known[-5:]))


def test_running_totals_of_ids(spark):
    df = spark.range(10).withColumn("g", F.lit("a"))
    out = windows.running_totals(df, "g", ["id"], "id", "n", "s").orderBy("id").collect()
    assert [r["n"] for r in out] == list(range(1, 11))
    assert [r["s"] for r in out] == [sum(range(i + 1)) for i in range(10)]


def test_ranking_windows_golden_table(spark):
    df = spark.createDataFrame([(1, s) for s in [100, 95, 95, 88, 73, 73]], "g int, score int")
    w = Window.partitionBy("g").orderBy(F.col("score").desc())
    out = df.select(
        "score", F.rank().over(w), F.dense_rank().over(w), F.percent_rank().over(w),
        F.cume_dist().over(w), F.ntile(2).over(w), F.lag("score", 1).over(w),
        F.lead("score", 2).over(w)).collect()
    got = [tuple(r) for r in out]
    assert [g[1] for g in got] == [1, 2, 2, 4, 5, 5]
    assert [g[2] for g in got] == [1, 2, 2, 3, 4, 4]
    assert [g[3] for g in got] == pytest.approx([0.0, 0.2, 0.2, 0.6, 0.8, 0.8])
    assert [g[4] for g in got] == pytest.approx([1 / 6, 3 / 6, 3 / 6, 4 / 6, 1, 1])
    assert [g[5] for g in got] == [1, 1, 1, 2, 2, 2]
    assert [g[6] for g in got] == [None, 100, 95, 95, 88, 73]
    assert [g[7] for g in got] == [95, 88, 73, 73, None, None]


def test_shape_stats_zero_variance_gives_null_not_error(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("b", 1), ("b", 5)], "g string, v int")
    out = {r["g"]: r for r in aggregates.shape_stats(df, "g", "v").collect()}
    assert out["a"]["skewness"] is None and out["a"]["kurtosis"] is None
    assert out["b"]["var_pop"] == 4.0 and out["b"]["skewness"] == pytest.approx(0.0)


def test_corr_guards_constant_groups(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), ("b", 1, 2), ("b", 2, 4)],
                               "g string, x int, y int")
    out = {r["g"]: r for r in aggregates.corr_with_total(df, "g", "x", "y").collect()}
    assert out["a"]["corr"] is None
    assert out["b"]["corr"] == pytest.approx(1.0)
    assert out[None]["n"] == 4


def test_replace_sentinel_with_null(spark):
    df = spark.createDataFrame([(v,) for v in [-9, 0, 1, -9, 1, 0]], "x int")
    got = [r[0] for r in df.na.replace(-9, None).collect()]
    assert got == [None, 0, 1, None, 1, 0]


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(0, 101)], "v double")
    out = {r["bin"]: r["rides"] for r in profiling.histogram(df, "v", 20).collect()}
    assert sum(out.values()) == 101 and out[20] == 6 and out[1] == 5


def test_kernel_density_matches_direct_sum(spark):
    import math

    vals = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([("s", v) for v in vals], "g string, v double")
    out = sorted(profiling.kernel_density(df, "v", 4, "g").collect(), key=lambda r: r["point"])
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for r, x in zip(out, [1.0, 3.0, 5.0, 7.0]):
        expect = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x) and r["density"] == pytest.approx(expect)


def test_profile_columns_counts_null_as_a_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, None), ("A ", 2)], "s string, n int")
    out = {r["column"]: r for r in profiling.profile_columns(df).collect()}
    assert (out["s"]["missing"], out["s"]["distinct_values"]) == (1, 3)
    assert (out["n"]["missing"], out["n"]["distinct_values"]) == (2, 3)
    assert out["n"]["data_type"] == "int" and out["s"]["rows"] == 4


def test_set_operations_and_key_check(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(2,), (4,)], "x int")
    assert sorted(r[0] for r in relational.union_all([a, b]).collect()) == [1, 1, 2, 2, 3, 4]
    assert sorted(r[0] for r in relational.union_distinct(a, b).collect()) == [1, 2, 3, 4]
    assert [r[0] for r in relational.intersect_distinct(a, b).collect()] == [2]
    assert sorted(r[0] for r in relational.except_distinct(a, b).collect()) == [1, 3]
    kc = profiling.key_check(a, "x", "a").first()
    assert (kc["rows"], kc["nulls"], kc["distinct_keys"], kc["is_key"]) == (4, 0, 3, False)


def test_hash_split_is_disjoint_normalised_and_stable(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = sampling.hash_split(df, "id", [60, 20, 20], ["tr", "va", "te"], 7)
    b = sampling.hash_split(df.repartition(3), "id", [0.6, 0.2, 0.2], ["tr", "va", "te"], 7)
    ja = {r["id"]: r["part"] for r in a.collect()}
    jb = {r["id"]: r["part"] for r in b.collect()}
    assert ja == jb
    counts = {p: list(ja.values()).count(p) for p in ("tr", "va", "te")}
    for p, share in (("tr", 0.6), ("va", 0.2), ("te", 0.2)):
        sd = (20000 * share * (1 - share)) ** 0.5
        assert abs(counts[p] - 20000 * share) < 4 * sd


def test_stratified_sample_skips_unlisted_and_null_strata(spark):
    rows = [(str(i), ["a", "b", None, "c"][i % 4]) for i in range(8000)]
    df = spark.createDataFrame(rows, "id string, s string")
    out = sampling.stratified_sample(df, "s", {"a": 0.1, "b": 0.5}, "id", 1)
    counts = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    assert set(counts) == {"a", "b"}
    for s, f in (("a", 0.1), ("b", 0.5)):
        assert abs(counts[s] - 2000 * f) < 4 * (2000 * f * (1 - f)) ** 0.5


def test_export_sample_caps_and_widens_types(spark):
    import decimal

    df = spark.createDataFrame([(i, decimal.Decimal("1.5"), dt.date(2026, 1, 2)) for i in range(1000)],
                               "i int, d decimal(9,6), day date")
    out = sampling.export_sample(df, "i", 0.5, 100, 3)
    assert dict(out.dtypes) == {"i": "int", "d": "double", "day": "timestamp"}
    assert out.count() == 100
    again = sampling.export_sample(df.repartition(7), "i", 0.5, 100, 3)
    assert sorted(r["i"] for r in again.collect()) == sorted(r["i"] for r in out.collect())
    assert max(r["i"] for r in out.collect()) > 900


def test_tables_without_values_keep_their_columns(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "g string, v double")
    assert profiling.histogram(df, "v", 5, "g").columns == ["g", "bin", "lo", "hi", "rides", "density"]
    assert profiling.kernel_density(df, "v", 5, "g").columns == ["g", "point", "x", "density"]
    summary = profiling.numeric_summary(df.withColumn("w", F.lit(2)), ["v", "w"]).collect()
    assert {r["column"]: (r["count"], r["p50"]) for r in summary} == {"v": (0, None), "w": (2, 2.0)}


def test_sorted_percentiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(10_001).select((F.col("id") * 7919 % 10_001).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = aggregates.exact_percentiles_sorted(df, None, "v", [0.25, 0.5], ["a", "b"]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (2500.0, 5000.0)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("c", 0)], "k string, v int")
    out = aggregates.top_k(df, "k", F.count(F.lit(1)), "n", 2).collect()
    assert [(r["rank"], r["k"], r["n"]) for r in out] == [(1, "c", 2), (2, "a", 1)]


def test_spread_pick_is_capped_per_group_and_repeatable(spark):
    df = spark.createDataFrame([(str(i), "x" if i % 5 else "y") for i in range(1000)], "id string, g string")
    a = windows.spread_pick(df, "g", 50, "id", 9)
    b = windows.spread_pick(df.repartition(7), "g", 50, "id", 9)
    assert {r["id"] for r in a.collect()} == {r["id"] for r in b.collect()}
    assert {r["g"]: r["count"] for r in a.groupBy("g").count().collect()} == {"x": 50, "y": 50}


def _tied(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        rows.append((f"id{i:05d}", k, rnd.choice([None] + list(range(0, 30))), rnd.choice([None, 1, 2, 3])))
    rows += [("solo", "one", 5, 2), ("pair1", "two", 5, None), ("pair2", "two", 5, None)]
    return spark.createDataFrame(rows, "id string, k string, v int, m int")


def test_split_rank_family_equals_plain_windows(spark):
    d = _tied(spark).where(F.col("v").isNotNull())
    cols = ["id", "rank", "dense_rank", "percent_rank", "cume_dist", "quartile", "prev_value",
            "next2_value"]
    for desc in (True, False):
        a = windows.rank_family(d, "k", "v", "id", desc).select(*cols)
        b = windows.rank_family_split(d, "k", "v", "id", desc, null_safe=True).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_running_totals_equal_plain_windows(spark):
    df = _tied(spark)
    a = windows.running_totals(df, "k", ["v", "id"], "m", "n", "s").select("id", "n", "s")
    b = windows.running_totals_split(df, "k", "v", "id", "m", "n", "s", null_safe=True).select(
        "id", "n", "s")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hll_sketch_estimate_is_close_for_large_and_small_groups(spark):
    df = spark.range(300000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    df = df.unionByName(spark.createDataFrame([(9, 1), (9, 1), (9, 2)], "g long, v long"))
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(aggregates.approx_distinct("v").alias("n")).collect()}
    assert got[9] == 2
    assert all(abs(got[g] - 100000) <= 0.03 * 100000 for g in range(3))


def test_sorted_percentiles_equal_value_map_percentiles(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c"])
        rows.append((g, rnd.choice([None, round(rnd.gauss(0, 10), 1), float(rnd.randint(0, 5))])))
    rows += [("one", 3.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    a = {r["g"]: r for r in aggregates.exact_percentiles(df, "g", "v", probs, names).collect()}
    b = {r["g"]: r for r in aggregates.exact_percentiles_sorted(df, "g", "v", probs, names, 5).collect()}
    assert a.keys() == b.keys()
    for g in a:
        assert [b[g][n] for n in names] == pytest.approx([a[g][n] for n in names])
    whole_a = aggregates.exact_percentiles(df, None, "v", probs, names).first()
    whole_b = aggregates.exact_percentiles_sorted(df, None, "v", probs, names, 5).first()
    assert [whole_b[n] for n in names] == pytest.approx([whole_a[n] for n in names])
