"""Where tables lie: rules that set rows aside, months, even files and discovered JSON."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridelake.plans import modeling, posts, storage
from ridelake.sources.workspace import job_path


def files_of(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_posts_with_missing_and_extra_fields_are_loaded(spark, tmp_path):
    # Made-up posts of several app versions.
    lines = ['{"id": 9007199254740993, "text": "a\\nb", "entities": {"urls": [{"url": "u", "indices": [1, 2]}, {"url": "u"}], "hashtags": []}}',
             '{"id": 2, "user": {"id": 7, "new_field": [1]}, "entities": {"hashtags": ["x", "y"]}, "other": {"a": 1}}',
             '{"id": 2, "user": {"id": 7, "new_field": [1]}, "entities": {"hashtags": ["x", "y"]}, "other": {"a": 1}}', '{"id": 3}']
    (tmp_path / "lines.json").write_text("\n".join(lines))
    tables = posts.load_posts_json(spark, str(tmp_path / "lines.json"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in tables["links"].collect()) == [
        (9007199254740993, 0, "u", None, 1, 2), (9007199254740993, 1, "u", None, None, None)]
    assert sorted(tuple(r) for r in tables["hashtags"].collect()) == [(2, 0, "x"), (2, 1, "y")]
    rows = {r.id: (r.text, r.author_id, r.lang, r.created_at) for r in tables["posts"].collect()}
    assert rows == {9007199254740993: ("a\nb", None, None, None), 2: (None, 7, None, None), 3: (None, None, None, None)}


def test_refreshing_a_month_leaves_the_others_alone(spark, sf001):
    first = sorted(map(str, storage.joined_month_refresh(spark, sf001).collect()))
    path = job_path(spark, sf001, "joined_by_month")
    before = files_of(path)
    storage.refresh_joined_month(spark, sf001, path, "2026-05")
    after = files_of(path)
    assert {f for f in before if "2026-05" not in f} == {f for f in after if "2026-05" not in f}
    assert not {f for f in before if "2026-05" in f} & set(after)
    months = [os.path.dirname(f) for f in after]
    assert max(months.count(m) for m in months) <= storage.MONTH_FILES
    assert sorted(map(str, storage.joined_month_refresh(spark, sf001).collect())) == first


def test_rides_that_fail_a_rule_are_set_aside(spark, sf001):
    rules = {"short": "duration < 3000", "rated": "star_rating > 2"}
    got = {r.rule: r for r in storage.ride_rule_check(spark, sf001, rules).collect()}
    path = job_path(spark, sf001, "rule_check")
    aside, accepted = (spark.read.parquet(f"{path}/{t}") for t in ("quarantine", "accepted"))
    assert aside.count() + accepted.count() == sum(got["short"][1:]) == sum(got["rated"][1:])
    assert accepted.where("duration >= 3000 OR star_rating <= 2").isEmpty()
    assert aside.where("array_contains(failed_rules, 'short')").count() == got["short"].failed
    before = files_of(path)
    for bad in ("no_such_column > 1", "duration + 1", "duration <"):
        with pytest.raises(Exception):
            storage.ride_rule_check(spark, sf001, {"bad": bad})
    assert files_of(path) == before


def test_fitted_models_follow_every_table_they_read(spark, sf0001, tmp_path):
    root = shutil.copytree(sf0001, tmp_path / "tables")
    before = modeling._input_version(spark, str(root), "forest")
    weather = spark.read.parquet(f"{root}/weather.parquet").withColumn("CloudCover", F.lit(3)).toPandas()
    os.chmod(root, 0o755)
    os.chmod(root / "weather.parquet", 0o644)
    weather.to_parquet(root / "weather.parquet")
    assert modeling._input_version(spark, str(root), "forest") != before
