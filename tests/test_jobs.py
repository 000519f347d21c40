"""Jobs without reference SQL: laws, refits and round trips on the sf0.01 tables."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegressionModel, LinearRegression
from pyspark.sql import functions as F

import oracle
from ridelake.plans import etl, modeling
from ridelake.plans.sql import query


def test_lasso_holdout_best_point_and_refit(spark, sf001):
    rows = modeling.rating_lasso_holdout(spark, sf001).collect()
    assert [r["reg_param"] for r in rows] == modeling.LASSO_GRID
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    train, test = modeling._split(modeling._modeling(spark, sf001), 0.7)
    refit = LinearRegression(featuresCol="features", labelCol="star_rating", elasticNetParam=1.0,
                             regParam=best[0]["reg_param"]).fit(train)
    rmse = RegressionEvaluator(labelCol="star_rating", metricName="rmse").evaluate(refit.transform(test))
    assert all(r["test_rmse"] == pytest.approx(rmse, rel=1e-9) for r in rows)


def test_elastic_net_grid_and_kfold_shapes(spark, sf001):
    grid = modeling.rating_elastic_net_grid(spark, sf001).collect()
    assert {(r["elastic_net_param"], r["reg_param"]) for r in grid} == {
        (a, r) for a in modeling.ELASTIC_MIX_GRID for r in modeling.ELASTIC_REG_GRID}
    assert sum(r["is_best"] for r in grid) == 1
    kfold = modeling.rating_lasso_kfold(spark, sf001).collect()
    assert sum(r["is_best"] for r in kfold) == 1
    assert min(kfold, key=lambda r: (r["mean_rmse"], r["reg_param"]))["is_best"]


def test_formula_features_encode_colours_by_frequency(spark, sf001):
    out = modeling.rating_formula_features(spark, sf001)
    rows = out.collect()
    names = rows[0]["feature_names"]
    j = etl.joined_from_raw(spark, sf001).where(
        ~F.col("cancelled") & F.col("star_rating").isNotNull() & F.col("vehicle_year").isNotNull()
        & F.col("vehicle_color").isNotNull())
    counts = {r["vehicle_color"]: r["count"] for r in j.groupBy("vehicle_color").count().collect()}
    order = sorted(counts, key=lambda c: (-counts[c], c))
    assert names == ["reviewed", "vehicle_year"] + [f"vehicle_color_{c}" for c in order[:-1]]
    src = {r["ride_id"]: r for r in j.select("ride_id", "review", "vehicle_year", "vehicle_color",
                                             "star_rating").collect()}
    assert len(rows) == len(src)
    for r in rows[:300]:
        s = src[r["ride_id"]]
        want = [1.0 if s["review"] is not None else 0.0, float(s["vehicle_year"])]
        want += [1.0 if c == s["vehicle_color"] else 0.0 for c in order[:-1]]
        assert list(r["features"].toArray()) == want and r["label"] == float(s["star_rating"])


def test_batch_scores_written_and_monotone(spark, sf001, tmp_path):
    out = str(tmp_path / "pred")
    scored = modeling.score_rides_batch(spark, sf001, out)
    rows = scored.collect()
    assert all((r["distance"] is None) == (r["predicted_duration"] is None) for r in rows)
    pts = sorted((r["distance"], r["predicted_duration"]) for r in rows if r["distance"] is not None)
    assert all(b[1] >= a[1] for a, b in zip(pts, pts[1:]))
    back = modeling.read_predictions(spark, out)
    assert back.columns == ["distance", "predicted_duration"]
    assert sorted(back.collect(), key=str) == sorted(
        [(r["distance"], r["predicted_duration"]) for r in rows], key=str)
    summary = {r["summary"]: r["predicted_duration"] for r in modeling.prediction_summary(scored).collect()}
    assert int(summary["count"]) == sum(1 for r in rows if r["distance"] is not None)


def test_scoring_rmse_equals_model_transform(spark, sf001):
    got = modeling.duration_scoring_rmse(spark, sf001).first()
    model = IsotonicRegressionModel.load(modeling.duration_model_path(spark, sf001))
    rides = modeling._completed_durations(spark, sf001).withColumn("d", F.col("distance").cast("double"))
    scored = model.transform(VectorAssembler(inputCols=["d"], outputCol="features").transform(rides))
    e = scored.select(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("duration"), 2)))).first()[0]
    assert got["rmse"] == pytest.approx(e, rel=1e-9) and got["rides"] == rides.count()


def test_catalog_tables_read_back_by_name(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in etl.publish_catalog_job(spark, sf001).collect()}
    assert set(counts) == set(etl.PUBLISHED)
    # A new application starts with an empty catalog, but the files are still there.
    for name in etl.PUBLISHED:
        spark.sql(f"DROP TABLE {etl.CATALOG_DATABASE}.{name}")
    assert counts == {r["table_name"]: r["row_count"] for r in etl.publish_catalog_job(spark, sf001).collect()}
    rides = spark.table(f"{etl.CATALOG_DATABASE}.rides")
    assert rides.count() == counts["rides"] == etl.clean(spark, sf001, "rides").count()
    drivers = dict(spark.table(f"{etl.CATALOG_DATABASE}.drivers").dtypes)
    assert drivers["birth_date"] == "timestamp" and drivers["start_date"] == "timestamp"


def test_setup_rerun_after_a_stop_replaces_outputs(spark, sf001, tmp_path):
    base = str(tmp_path / "setup")
    # A stopped run left a half-written joined table and stale cleaned rides behind.
    etl.clean(spark, sf001, "rides").union(etl.clean(spark, sf001, "rides")).write.parquet(
        os.path.join(base, "clean", "rides"))
    etl.clean(spark, sf001, "rides").limit(5).write.parquet(os.path.join(base, "joined"))
    got = {r["output"]: r["row_count"] for r in etl.ride_data_setup(spark, sf001, base).collect()}
    want = dict(oracle.duck(sf001).execute(query("ride_data_setup")).fetchall())
    assert got == want


def test_reloaded_forest_predicts_like_the_fitted_one(spark, sf001):
    scored, model, *_ = modeling._forest(spark, sf001)
    rows = modeling.rides_with(spark, sf001, drivers=True, reviews=True, weather=True).where(
        F.col("star_rating").isNotNull())
    _, test = modeling._split(rows, 0.7)
    direct = {r["ride_id"]: r["prediction"] for r in
              model.transform(test).select("ride_id", "prediction").collect()}
    reloaded = {r["ride_id"]: r["prediction"] for r in scored.collect()}
    assert direct == reloaded and len(reloaded) > 0
    assert set(reloaded.values()) <= {1.0, 2.0, 3.0, 4.0, 5.0}


def test_linear_duration_fit_report(spark, sf001):
    r = modeling.duration_linear_fit(spark, sf001).first()
    assert r["slope"] > 0 and r["n_train"] > 0 and r["n_test"] > 0
    assert r["slope_t"] == pytest.approx(r["slope"] / r["slope_se"])
    assert r["intercept_t"] == pytest.approx(r["intercept"] / r["intercept_se"])
    assert 0 <= r["slope_p"] <= 1 and 0 <= r["r2_test"] <= 1


def test_setup_from_delimited_text_equals_parquet(spark, sf001, tmp_path):
    from ridelake.sources.raw import read_raw
    from ridelake.sources.schemas import TEXT_LAYOUT, TEXT_VALUES

    # Reviews made up for the test: all of these must survive the text file.
    hard = ['He said "great", then \\ left', "ends with \\", '"', '\\"', "", " ", " a\tb ", "two\nlines", "a\r\nb\rc", "#1", " é🚕", None]
    made_up = spark.createDataFrame([(f"made-up-{i}", t) for i, t in enumerate(hard)], "ride_id string, review string")
    for table, layout in TEXT_LAYOUT.items():
        raw = read_raw(spark, sf001, table)
        raw = raw.union(made_up) if table == "ride_reviews" else raw
        raw.write.options(**layout, **TEXT_VALUES).csv(f"{tmp_path}/raw/{table}")
        want = etl.CLEANERS[table](raw)
        got = etl.clean_job(spark, f"{tmp_path}/raw", table, f"{tmp_path}/clean/{table}", "csv")
        assert got.dtypes == want.dtypes and got.count() == want.count()
        assert got.exceptAll(want).isEmpty(), table


def test_jobs_can_read_written_clean_tables(spark, sf001, tmp_path):
    from ridelake.plans import rides

    base = str(tmp_path / "setup")
    etl.ride_data_setup(spark, sf001, base).collect()
    want = sorted(rides.rider_ride_gaps(spark, sf001).collect())
    spark.conf.set(etl.CLEAN_DIR_CONF, f"{base}/clean")
    try:
        got = sorted(rides.rider_ride_gaps(spark, sf001).collect())
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            rides.rider_ride_gaps(spark, sf001).explain()
        plan = buf.getvalue()
    finally:
        spark.conf.unset(etl.CLEAN_DIR_CONF)
    assert got == want
    assert "rides.parquet" not in plan
