"""Where jobs put their outputs, checkpoints and stream progress.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``). Jobs read it from the session. Only when it is unset, as in a
local test session, a fresh temporary folder is made and registered as the checkpoint folder.
A caller can point outputs elsewhere with the ``spark.ridelake.output.dir`` session setting.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ridelake.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ridelake-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.ridelake.output.dir`` if set, else a folder in the
    configured checkpoint folder, which later applications find again."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The context's own checkpoint folder lies below the configured one and ends with the application.
    base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return _join(base, "ridelake-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of one named output under :func:`output_dir`."""
    return _join(output_dir(spark), *parts)


def input_tag(root: str) -> str:
    """A short stable name for an input folder (its path's hash)."""
    return "in-" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Default location of a job's output for the inputs under ``root``.

    Outputs of the same job over the same inputs replace each other; jobs over different input
    folders write to different places, so one never overwrites files another still reads.
    """
    return output_path(spark, input_tag(root), *parts)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)


def table_path(root: str, name: str) -> str:
    """Location of one raw table under ``root`` (one Parquet file or folder per table)."""
    return _join(root.rstrip("/"), f"{name}.parquet")
