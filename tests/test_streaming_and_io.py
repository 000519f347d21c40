"""Streams resume after a stop without loss or double counting; file and database round trips."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

import oracle
from ridelake.plans import posts
from ridelake.plans.etl import clean
from ridelake.plans.logs import artist_totals, listens
from ridelake.plans.sql import query
from ridelake.sources.raw import read_raw
from ridelake.streaming import logs as slogs


def _split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files under ``folder`` (one per arrival)."""
    labelled = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        labelled.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_into(src_folder, dst_folder, name):
    """Deliver one staged file into the streamed folder (a copy, as an upload would be)."""
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(src_folder, f), os.path.join(dst_folder, f"{name}-{f}"))


def test_artist_totals_resume_after_stop(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-")
    staged = _split_files(spark, read_raw(spark, sf001, "access_log"), os.path.join(scratch, "staged"), 4)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    _move_into(staged[0], source, "a")
    _move_into(staged[1], source, "b")
    slogs.run_artist_totals(spark, source, sink, ck, max_files_per_trigger=1)
    # Stopped here; two more files arrive and the job is started again from its checkpoint.
    _move_into(staged[2], source, "c")
    _move_into(staged[3], source, "d")
    slogs.run_artist_totals(spark, source, sink, ck, max_files_per_trigger=1)
    slogs.run_artist_totals(spark, source, sink, ck)  # nothing new: a no-op
    got = {r["artist"]: tuple(r[1:]) for r in slogs.artist_totals_table(spark, sink).collect()}
    want = {r["artist"]: tuple(r[1:]) for r in artist_totals(listens(spark, sf001)).collect()}
    assert got == want


def test_posts_json_lines_read_back_exactly(spark, sf001, tmp_path):
    out = str(tmp_path / "posts")
    posts.posts_json_lines(spark, sf001, out)
    back = posts.read_posts_json(spark, out)
    original = posts.distinct_posts(spark, sf001)
    got = sorted(back.collect(), key=lambda r: r["id"])
    want = sorted(original.collect(), key=lambda r: r["id"])
    assert got == want
