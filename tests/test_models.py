"""Model fits, evaluators and scorers: closed forms, brute force and planted signals."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ridelake.ml import classification, recommend
from ridelake.ml.classification import packed
from ridelake.plans import etl, modeling


def test_isotonic_job_laws(spark, sf001):
    fit = sorted((r["distance"], r["fitted"]) for r in modeling.duration_isotonic_fit(spark, sf001).collect())
    assert all(b[1] >= a[1] for a, b in zip(fit, fit[1:]))
    rides = modeling._completed_durations(spark, sf001)
    lookup = dict(fit)
    rows = rides.select("distance", "duration").collect()
    mean_fit = sum(lookup[r["distance"]] for r in rows) / len(rows)
    assert mean_fit == pytest.approx(sum(r["duration"] for r in rows) / len(rows), rel=1e-9)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_points_and_areas_by_brute_force(spark):
    rnd = random.Random(11)
    data = [(round(rnd.random(), 1), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(data, "p double, y double")
    areas = classification.areas(df, "p", "y").first()
    assert areas["area_under_roc"] == pytest.approx(_brute_auc(*zip(*data)))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    pr = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", metricName="areaUnderPR",
                                       numBins=0).evaluate(df)
    assert areas["area_under_pr"] == pytest.approx(pr)
    pts = classification.roc_points(df, "p", "y").collect()
    start = [r for r in pts if r["threshold"] is None]
    assert len(start) == 1 and (start[0]["fpr"], start[0]["tpr"]) == (0.0, 0.0)
    ordered = sorted((r for r in pts if r["threshold"] is not None), key=lambda r: -r["threshold"])
    assert all(b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"] for a, b in zip(ordered, ordered[1:]))
    assert (ordered[-1]["fpr"], ordered[-1]["tpr"]) == (1.0, 1.0)


def test_confusion_matrix_zero_fills_and_adds_up(spark):
    rows = [(5, 5.0), (5, 4.0), (1, 5.0), (3, 3.0)]
    df = spark.createDataFrame(rows, "star_rating int, prediction double")
    out = {r["star_rating"]: r for r in classification.confusion_matrix(df).collect()}
    assert out[5]["pred_5"] == 1 and out[5]["pred_4"] == 1 and out[1]["pred_1"] == 0
    assert sum(v for r in out.values() for k, v in r.asDict().items() if k.startswith("pred_")) == 4
    acc = classification.accuracy_vs_baseline(df).first()
    assert (acc["accuracy"], acc["baseline_accuracy"], acc["rows"]) == (0.5, 0.5, 4)


def test_indexer_orders_by_frequency_then_alphabet(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "s string")
    assert StringIndexer(inputCol="s", outputCol="i", stringOrderType="frequencyDesc").fit(df).labels == [
        "c", "a", "b"]


def test_logistic_probabilities_follow_one_linear_model(spark, sf001):
    scored = modeling.rating_logistic_fit(spark, sf001)
    model = modeling._logistic(spark, sf001)[0]
    feats = modeling._modeling(spark, sf001).select("ride_id", "features")
    rows = scored.join(feats, "ride_id").limit(200).collect()
    w = model.coefficients.toArray()
    for r in rows:
        z = model.intercept + float(np.dot(w, r["features"].toArray()))
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_modeling_table_encoding(spark, sf001):
    rows = modeling._modeling(spark, sf001)
    colours = (etl.joined_from_raw(spark, sf001)
               .where(~F.col("cancelled") & F.col("star_rating").isNotNull()
                      & F.col("vehicle_year").isNotNull() & F.col("vehicle_color").isNotNull())
               .groupBy("vehicle_color").count().collect())
    order = [c["vehicle_color"] for c in sorted(colours, key=lambda c: (-c["count"], c["vehicle_color"]))]
    sample = rows.join(etl.joined_from_raw(spark, sf001).select("ride_id", "vehicle_color"),
                       "ride_id").limit(300).collect()
    for r in sample:
        vec = r["vehicle_color_encoded"].toArray()
        assert len(vec) == len(order) - 1
        rank = order.index(r["vehicle_color"])
        assert list(vec) == [1.0 if i == rank else 0.0 for i in range(len(order) - 1)]
        assert r["high_rating"] == (1.0 if r["star_rating"] > 4.5 else 0.0)


def test_gaussian_mixture_separates_campuses(spark, sf001):
    out = modeling.student_home_mixture(spark, sf001).collect()
    for r in out:
        assert sum(r["probabilities"]) == pytest.approx(1.0)
        assert r["cluster"] == int(np.argmax(r["probabilities"]))
    assert len({r["cluster"] for r in out}) == 3


def test_kmeans_centres_are_cluster_means(spark, sf001):
    model, assigned = modeling._endpoint_clusters(spark, sf001)
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in modeling.ENDPOINTS]).collect()
    centres = model.clusterCenters()
    for m in means:
        assert list(centres[m["cluster"]]) == pytest.approx([m[c] for c in modeling.ENDPOINTS], rel=1e-9)


def test_topic_mix_and_weights_are_distributions(spark, sf001):
    mixes = modeling.review_doc_topics(spark, sf001).collect()
    assert all(len(r["topic_mix"]) == 3 and sum(r["topic_mix"]) == pytest.approx(1.0, abs=1e-6)
               for r in mixes)
    topics = modeling.review_topics(spark, sf001).collect()
    vocab = set(modeling._vocab(spark, sf001))
    assert all(r["term"] in vocab for r in topics)
    assert {(r["topic"], r["rank"]) for r in topics} == {(t, k) for t in range(3) for k in range(1, 11)}


def test_recommendations_shape(spark, sf001):
    recs = modeling.artist_recommendations(spark, sf001).collect()
    by_user: dict[int, list] = {}
    for r in recs:
        by_user.setdefault(r["user"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert len({r["artist"] for r in rows}) == len(rows)
    rm = {r["split"]: r for r in modeling.listen_model_rmse(spark, sf001).collect()}
    assert rm["train"]["rows"] > 0 and rm["test"]["rmse"] is not None


@pytest.mark.parametrize("parts", [{}, {"cones": 3, "query_rows": 20, "target_rows": 30}])
def test_top_matches_equal_scoring_every_pair(spark, parts):
    rng = np.random.default_rng(5)
    queries, targets = rng.normal(size=(150, 4)).astype("float32"), rng.normal(size=(400, 4)).astype("float32")
    queries[:3], targets[:3], queries[3:30] = 0, 0, queries[3]
    q, t = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, features array<float>").repartition(3)
            for m in (queries, targets))
    found: dict[int, list] = {}
    for r in recommend.top_matches(q, t, 5, **parts).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append(r)
    scores = queries.astype(float) @ targets.T.astype(float)
    assert set(found) == set(range(150))
    for i, rows in found.items():
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and len({r["target"] for r in rows}) == 5
        assert [r["score"] for r in rows] == pytest.approx(sorted(scores[i])[:-6:-1], abs=1e-5)
        assert [r["score"] for r in rows] == pytest.approx([scores[i][r["target"]] for r in rows], abs=1e-5)
    assert recommend.top_matches(q, t.limit(2), 5, **parts).count() == 300
    assert recommend.top_matches(q, t.where("false"), 5).count() == recommend.top_matches(q.where("false"), t, 5).count() == 0


def test_top_listeners_do_not_pair_all_artists_with_all_listeners(spark, sf001):
    top = modeling.artist_top_listeners(spark, sf001)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    model = modeling._als(spark, sf001)[0]
    assert top.count() == 5 * model.itemFactors.count()
    some = model.itemFactors.select(F.col("id").alias("artist")).orderBy("id").limit(3)
    listed = {r["artist"] for r in some.collect()}
    assert sorted(recommend.top_users(model, 5, some).collect()) == sorted(r for r in top.collect() if r["artist"] in listed)


# Themes of the generated reviews, by what they are about.
THEMES = ["trunk cup holders windows air freshener interior floor mats seats", "speed lane changes braking turns merging",
          "podcast playlist radio music volume speakers", "traffic detour pickup navigation route drop-off",
          "conversation attitude help bags greeting"]


def test_each_theme_falls_mainly_in_one_topic(spark, sf001):
    weights = modeling._lda(spark, sf001, 3).topicsMatrix().toArray()
    vocab, shares = modeling._vocab(spark, sf001), weights / weights.sum(0)
    mains = []
    for theme in THEMES:
        mass = sum(shares[vocab.index(w)] for w in theme.split() if w in vocab)
        mains.append(int(mass.argmax()))
        assert mass.max() > .5 * mass.sum(), theme
    assert set(mains) == {0, 1, 2}
    leaders = [r.term for r in modeling.review_topics(spark, sf001).where("rank <= 10").collect()]
    assert "felt" not in leaders and len(set(leaders)) > 25


def test_scaled_kmeans_and_two_topic_variants(spark, sf001):
    scaled = modeling.ride_endpoint_kmeans_scaled(spark, sf001)
    assert scaled.count() == modeling.ride_endpoint_kmeans(spark, sf001).count()
    assert {r["cluster"] for r in scaled.collect()} <= {0, 1, 2}
    two = modeling.review_topics_two(spark, sf001).collect()
    assert {(r["topic"], r["rank"]) for r in two} == {(t, k) for t in range(2) for k in range(1, 11)}


def test_fits_follow_changed_input(spark, sf001, tmp_path):
    root = str(tmp_path)
    for table in ("drivers", "riders", "ride_reviews"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    rides = spark.read.parquet(f"{sf001}/rides.parquet")
    rides.write.parquet(f"{root}/rides.parquet")
    before = modeling.duration_isotonic_fit(spark, root).agg({"fitted": "max"}).first()[0]
    rides.withColumn("duration", rides["duration"] * 10).write.mode("overwrite").parquet(f"{root}/rides.parquet")
    after = modeling.duration_isotonic_fit(spark, root).agg({"fitted": "max"}).first()[0]
    assert after == pytest.approx(10 * before)


def test_packs_of_equal_rows_count_for_all_of_them(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("double").alias("label"),
                                    array_to_vector(F.array((F.col("id") % 2).cast("double"))).alias("features"))
    packs = packed(rows, most=50)
    assert packs.count() <= 50 + 6
    total = lambda df, weight: {(r.label, r.features): r.n for r in df.groupBy("label", "features").agg(weight.alias("n")).collect()}
    assert total(packs, F.sum("weight")) == total(rows, F.count("*"))
