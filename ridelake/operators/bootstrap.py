"""Intervals by resampling whole groups with replacement, in one pass over the data.

Drawing as many groups as there are gives each group a number of appearances that is all but
Poisson(1) distributed. So no draw is ever materialised: each group gets a seeded number per draw,
and every task adds up its groups' totals for all draws at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chances of at most 0, 1, 2, ... appearances.
POISSON = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def appearances(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each key appears in each draw; depends on nothing but the key."""
    value = keys.view(np.uint64)[:, None] + STEP * np.arange(1, draws + 1, dtype=np.uint64)
    value = (value ^ (value >> np.uint64(30))) * MIX[0]
    value = (value ^ (value >> np.uint64(27))) * MIX[1]
    uniform = ((value ^ (value >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(POISSON, uniform, side="right")


def resampled_means(df: DataFrame, group: str, category: str, value: str, draws: int, seed: int) -> DataFrame:
    """``category, draw, mean``: each category's mean in each draw of whole groups.

    ``value`` is a whole number, so sums are exact and do not depend on the order of rows. A draw
    without any row of a category gives no row.
    """
    totals = df.groupBy(group, category).agg(F.sum(value).cast("long").alias("total"), F.count(value).alias("n"))
    keyed = totals.select(F.xxhash64(F.lit(seed), group).alias("key"), F.col(category).alias("category"), "total", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("category").to_pylist(), object)
            key, parts = batch.column("key").to_numpy(), np.stack([batch.column(c).to_numpy() for c in ("total", "n")])
            for start in range(0, len(key), 1024):
                times, at = appearances(key[start:start + 1024], draws), slice(start, start + 1024)
                for name in set(names[at]):
                    mine = names[at] == name
                    sums[name] = sums.get(name, 0) + parts[:, at][:, mine] @ times[mine]
        for name, (total, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * draws), pa.array(np.arange(draws)), pa.array(total), pa.array(n)],
                                             names=["category", "draw", "total", "n"])

    drawn = keyed.mapInArrow(run, "category string, draw long, total long, n long").groupBy("category", "draw").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    return drawn.where("n > 0").select(F.col("category").alias(category), "draw", (F.col("total") / F.col("n")).alias("mean"))
