"""Joins, set operations and de-duplication helpers.

Join strategy is left to Catalyst and adaptive execution (runtime broadcast conversion and skew-join
splitting). The one explicit choice offered here is :func:`bounded_broadcast`, which broadcasts a
dimension only after proving that it has at most ``max_rows`` rows; beyond that the planner's
shuffle join is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded even for a large table.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def prefixed(df: DataFrame, prefix: str, keep: Iterable[str] = (),
             keep_prefixes: Iterable[str] = ()) -> DataFrame:
    """Rename every column to ``prefix + name`` except those listed or starting with ``keep_prefixes``."""
    keep = set(keep)
    keep_prefixes = tuple(keep_prefixes)
    mapping = {
        c: prefix + c
        for c in df.columns
        if c not in keep and not (keep_prefixes and c.startswith(keep_prefixes))
    }
    return df.withColumnsRenamed(mapping)


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are full copies.

    Columns that a job does not use are read and shuffled by none of its stages, since only the key
    decides which rows repeat. The output is partitioned by the key, which later joins and
    aggregations on that key reuse without another shuffle.
    """
    return df.repartition(*keys).dropDuplicates(keys)


def join_match_flags(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     out_key: str = "key") -> DataFrame:
    """Full outer join that keeps one key column and adds ``has_left`` / ``has_right`` flags."""
    lmark = left.withColumn("__left", F.lit(True))
    rmark = right.withColumn("__right", F.lit(True))
    joined = lmark.join(rmark, lmark[left_key] == rmark[right_key], "full_outer")
    return joined.select(
        F.coalesce(lmark[left_key], rmark[right_key]).alias(out_key),
        F.coalesce(F.col("__left"), F.lit(False)).alias("has_left"),
        F.coalesce(F.col("__right"), F.lit(False)).alias("has_right"),
        *[c for c in joined.columns if c not in (left_key, right_key, "__left", "__right")],
    )


def anti_join(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Rows of ``left`` without a match in ``right``."""
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Rows of ``left`` with a match in ``right``, each once."""
    return left.join(right, on, "left_semi")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (SQL ``EXCEPT DISTINCT``)."""
    return a.subtract(b)


def rename_all(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


class cached:
    """Context manager that persists a frame for reuse and always releases it.

    ``with cached(df) as c: ...`` runs the block with ``c`` persisted (memory, spilling to disk);
    the cache is dropped when the block ends, even on error. A lost executor only costs a
    recomputation of its cached blocks from lineage.
    """

    def __init__(self, df: DataFrame, storage_level=None):
        from pyspark import StorageLevel

        self.df = df
        self.level = storage_level or StorageLevel.MEMORY_AND_DISK

    def __enter__(self) -> DataFrame:
        return self.df.persist(self.level)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()
