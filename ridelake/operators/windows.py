"""Per-entity time-series operators.

Where a per-key result can be written as an aggregate, it is: the mean gap between consecutive
events telescopes to (last - first) / (n - 1), and "latest moving mean" only needs each key's last
few rows. Aggregates and row-limited windows get a map-side partial step (Spark inserts a
partial ``WindowGroupLimit`` below the shuffle for ``row_number() <= k``), so a key holding a
third of all rows does not funnel its raw rows through one task. Operators that must emit one
value per input row (running totals, ranks) split each key by its order value (see the note
above :func:`running_totals_split`); the plain-window forms are kept beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Per key: number of events with a time and mean whole calendar days between consecutive ones.

    Ordered by time, consecutive day differences are non-negative and sum to
    ``datediff(last, first)``, so the mean gap is that difference over ``n - 1``: one partial
    aggregation, no sort and no window. Null for a key with a single event.
    """
    d = F.to_date(F.col(ts))
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rides"), F.min(d).alias("__first"), F.max(d).alias("__last"))
        .select(
            key,
            "rides",
            F.try_divide(
                F.datediff("__last", "__first").cast("double"), (F.col("rides") - 1).cast("double")
            ).alias("mean_days"),
        )
    )


def event_gaps_by_window(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """The same result as :func:`event_gaps` computed literally with ``lag`` (kept for testing)."""
    w = Window.partitionBy(key).orderBy(ts, tiebreak)
    gaps = df.where(F.col(ts).isNotNull()).withColumn(
        "__gap", F.datediff(F.to_date(F.col(ts)), F.to_date(F.lag(ts, 1).over(w)))
    )
    return gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("rides"), F.avg("__gap").alias("mean_days")
    )


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str,
                   count_name: str = "running_count", sum_name: str = "running_sum") -> DataFrame:
    """Running row count and running sum of non-null ``value`` per key in ``order``."""
    w = (
        Window.partitionBy(key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {count_name: F.count(F.lit(1)).over(w), sum_name: F.sum(value).over(w)}
    )


def latest_moving_mean(df: DataFrame, key: str, order: Sequence[str], value: str,
                       width: int = 5) -> DataFrame:
    """Per key: count and mean of ``value`` and the mean of its last ``width`` values in ``order``.

    The last ``width`` rows come from ``row_number() <= width`` over the reversed order, which
    Spark evaluates with a partial per-task limit before shuffling.
    """
    rated = df.where(F.col(value).isNotNull())
    totals = rated.groupBy(key).agg(
        F.count(F.lit(1)).alias("reports"), F.avg(F.col(value).cast("double")).alias("mean_value")
    )
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    last = (
        rated.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= width)
        .groupBy(key)
        .agg(F.avg(F.col(value).cast("double")).alias("latest_moving_mean"))
    )
    return totals.join(last, key)


def moving_mean(df: DataFrame, key: str, order: Sequence[str], value: str, width: int = 5,
                name: str = "moving_mean") -> DataFrame:
    """Mean of each row's value and up to ``width - 1`` preceding values per key."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(-(width - 1), 0)
    return df.withColumn(name, F.avg(F.col(value).cast("double")).over(w))


def rank_family(df: DataFrame, key: str, value: str, tiebreak: str, descending: bool = True,
                ntiles: int = 4) -> DataFrame:
    """Ranks of ``value`` per key with plain windows.

    ``rank``, ``dense_rank``, ``percent_rank`` and ``cume_dist`` treat equal values as ties;
    ``ntile`` and the neighbours (``lag`` 1, ``lead`` 2) follow the full (value, tiebreak) order.
    See :func:`rank_family_split` for the same result without a per-key task.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    by_value = Window.partitionBy(key).orderBy(v)
    by_row = Window.partitionBy(key).orderBy(v, F.col(tiebreak).asc())
    return df.withColumns(
        {
            "rank": F.rank().over(by_value),
            "dense_rank": F.dense_rank().over(by_value),
            "percent_rank": F.percent_rank().over(by_value),
            "cume_dist": F.cume_dist().over(by_value),
            "quartile": F.ntile(ntiles).over(by_row),
            "prev_value": F.lag(value, 1).over(by_row),
            "next2_value": F.lead(value, 2).over(by_row),
        }
    )


def spread_pick(df: DataFrame, by: str, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """At most ``n`` rows per group, chosen by a seeded hash of the id.

    The pick is the same on every run and does not depend on file order or partitioning. The
    row-number limit runs partially in each task before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


# Skew-safe ordered windows ------------------------------------------------------------------
#
# A per-key window sends all rows of a key to one task. When the order is (value, tiebreak) and
# ``value`` takes a bounded number of distinct values per key (minutes of a year, metres of a
# ride), the window can be split: rows are counted per (key, value) with a partial aggregation,
# a window over those distinct values gives everything that depends on earlier values, and a
# window over each (key, value) tie group gives the position inside the tie. The big table is
# shuffled once on (key, value), so a key holding a third of all rows is spread over its
# values; only the per-key table of distinct values (bounded by the value domain) is ordered
# in one task.


def _join_on_key_value(rows: DataFrame, groups: DataFrame, key: str, value: str,
                       null_safe: bool) -> DataFrame:
    """Join per-(key, value) results back to the rows.

    A plain equi-join reuses the rows' partitioning on (key, value); the null-safe form matches
    null keys and values too, but joins on derived expressions and so shuffles the rows again.
    """
    if not null_safe:
        return rows.join(groups, [key, value])
    g = groups.withColumnsRenamed({key: "__gk", value: "__gv"})
    cond = rows[key].eqNullSafe(g["__gk"]) & rows[value].eqNullSafe(g["__gv"])
    return rows.join(g, cond).drop("__gk", "__gv")


def _null_add(a: Column, b: Column) -> Column:
    """a + b treating null as 0, but null when both are null (like a running SUM)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_totals_split(df: DataFrame, key: str, value: str, tiebreak: str, measure: str,
                         count_name: str = "running_count", sum_name: str = "running_sum",
                         null_safe: bool = False) -> DataFrame:
    """Running row count and running sum of ``measure`` per key in (value, tiebreak) order.

    Same result as :func:`running_totals` with order ``[value, tiebreak]``, computed without
    gathering a key's rows in one task (see the note above). Pass ``null_safe=True`` when the
    key or value may be null.
    """
    groups = df.groupBy(key, value).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(measure).alias("__s"))
    before = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        key, value,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        F.sum("__s").over(before).alias("__s_before"),
    )
    inside = (Window.partitionBy(key, value).orderBy(tiebreak)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = df.withColumns({
        "__n_in": F.count(F.lit(1)).over(inside),
        "__s_in": F.sum(measure).over(inside),
    })
    out = _join_on_key_value(rows, groups, key, value, null_safe)
    return out.withColumns({
        count_name: F.col("__n_before") + F.col("__n_in"),
        sum_name: _null_add(F.col("__s_before"), F.col("__s_in")),
    }).drop("__n_before", "__s_before", "__n_in", "__s_in")


def rank_family_split(df: DataFrame, key: str, value: str, tiebreak: str,
                      descending: bool = True, ntiles: int = 4,
                      null_safe: bool = False) -> DataFrame:
    """:func:`rank_family` for the order (value, tiebreak), without a per-key task.

    From the per-(key, value) counts: rows before the value give ``rank``; distinct values
    before it give ``dense_rank``; the key's total gives ``percent_rank``, ``cume_dist`` and the
    ``ntile`` bucket of each row's position; the neighbouring values (and the next value's
    count) give ``lag``/``lead`` when a row sits at the edge of its tie group.
    """
    v = F.col(value)
    vorder = v.desc() if descending else v.asc()
    groups = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(key).orderBy(vorder)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        key, value, "__cnt",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__before"),
        F.row_number().over(w).alias("__dense"),
        F.sum("__cnt").over(Window.partitionBy(key)).alias("__n"),
        F.lag(value, 1).over(w).alias("__prev_v"),
        F.lead(value, 1).over(w).alias("__next_v"),
        F.lead("__cnt", 1).over(w).alias("__next_cnt"),
        F.lead(value, 2).over(w).alias("__next2_v"),
    )
    inside = Window.partitionBy(key, value).orderBy(tiebreak)
    rows = df.withColumn("__pos", F.row_number().over(inside))
    j = _join_on_key_value(rows, groups, key, value, null_safe)
    n = F.col("__n")
    rn = F.col("__before") + F.col("__pos")
    rank = F.col("__before") + 1
    # ntile: the first (n mod k) buckets hold one row more than the others.
    size = F.floor(n / ntiles)
    extra = n % ntiles
    big = extra * (size + 1)
    bucket = F.when(rn <= big, F.floor((rn - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((rn - 1 - big) / F.greatest(size, F.lit(1))) + 1)
    over = F.col("__pos") + 2 - F.col("__cnt")
    next2 = (F.when(over <= 0, v)
             .when(over == 1, F.col("__next_v"))
             .when(F.col("__next_cnt") >= 2, F.col("__next_v"))
             .otherwise(F.col("__next2_v")))
    return j.withColumns({
        "rank": rank.cast("int"),
        "dense_rank": F.col("__dense").cast("int"),
        "percent_rank": F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)),
        "cume_dist": (F.col("__before") + F.col("__cnt")) / n,
        "quartile": bucket.cast("int"),
        "prev_value": F.when(F.col("__pos") > 1, v).otherwise(F.col("__prev_v")),
        "next2_value": next2,
    }).drop("__cnt", "__before", "__dense", "__n", "__prev_v", "__next_v", "__next_cnt",
            "__next2_v", "__pos")
