"""Profiling and exploration tables computed over all rows.

Charts are returned as the table behind them (histogram bins, kernel density on a grid, box-plot
statistics, 2-D cell counts, trend coefficients), so nothing but model-sized scalars reaches the
driver. Wide profiles unpivot columns into rows once instead of launching a job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.aggregates import (
    exact_percentiles,
    exact_percentiles_sorted,
    safe_corr_parts,
    whole_number_column,
)


def key_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``table_name, key_column, rows, nulls, distinct_keys, is_key`` for one candidate key."""
    k = F.col(key)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(k.isNull(), 1)).alias("nulls"),
        F.count_distinct(k).alias("distinct_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "nulls",
        "distinct_keys",
        ((F.col("nulls") == 0) & (F.col("distinct_keys") == F.col("rows"))).alias("is_key"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, row count, null count and distinct values (null counts as one value).

    Columns are unpivoted into ``(column, value-as-text)`` pairs and de-duplicated with one
    partially aggregated shuffle, then counted per column; text compares exactly.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in cols
        ]
    )
    long = df.select(F.inline(pairs))
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c]) for c in cols], "column string, data_type string"
    )
    return F.broadcast(type_rows).join(per_col, "column").select(
        "column", "data_type", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min, exact quartiles and max for each column, one row each.

    Each column is one group holding every row, so the quartiles come from a distributed sort
    (:func:`exact_percentiles_sorted`) rather than a per-group value map; the other statistics
    are one partially aggregated pass.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    )
    long = df.select(F.inline(pairs))
    stats = long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_percentiles_sorted(long, "column", "v", [0.25, 0.5, 0.75],
                                         ["p25", "p50", "p75"])
    return stats.join(quartiles, "column", "left").select(
        "column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def frequencies(df: DataFrame, cols: Sequence[str], missing_label: str = "missing") -> DataFrame:
    """N-way counts with null shown as ``missing``; ``share`` of all rows and ``share_in_<first>``."""
    labelled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(missing_label)).alias(c)
                           for c in cols])
    counts = labelled.groupBy(*cols).agg(F.count(F.lit(1)).alias("rides"))
    # The counted table holds one row per combination, small next to the data.
    total = Window.partitionBy()
    first = Window.partitionBy(cols[0])
    return counts.withColumns(
        {
            "share": F.col("rides") / F.sum("rides").over(total),
            f"share_in_{cols[0]}": F.col("rides") / F.sum("rides").over(first),
        }
    )


def label_by_feature(df: DataFrame, features: dict[str, Column], label: Column) -> DataFrame:
    """For each feature and value (as text): row count and mean of ``label``; one shuffle."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("feature"), c.cast("string").alias("value"))
          for name, c in features.items()]
    )
    long = df.select(F.inline(pairs), label.cast("double").alias("__y"))
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("__y").alias("mean_label")
    )


def _bounds(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(F.col(value).cast("double")), F.max(F.col(value).cast("double"))).first()
    return r[0], r[1]


def histogram(df: DataFrame, value: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins over the overall [min, max]; the maximum falls in the last bin.

    Returns ``[by,] bin, lo, hi, rides, density`` with density = rides / (group rows x width).
    """
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull())
    lo, hi = _bounds(data, value)
    keys = [by] if by else []
    if lo is None:  # no values: the steps below give an empty table with all columns
        lo = hi = 0.0
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = data.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("rides"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return counts.select(
        *keys,
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        "rides",
        (F.col("rides") / (F.sum("rides").over(group) * F.lit(width))).alias("density"),
    )


def kernel_density(df: DataFrame, value: str, points: int, by: str) -> DataFrame:
    """Gaussian kernel density on an even grid over the overall range, per group.

    Bandwidth h = s n^(-1/5) per group (Scott's rule). Values are first counted per distinct
    value, so the grid is evaluated once per distinct value, not once per row.
    """
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull()).select(by, v.alias("v"))
    lo, hi = _bounds(data, "v")
    if lo is None:
        lo = hi = 0.0
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = data.groupBy(by).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    counts = data.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c"))
    grid = F.sequence(F.lit(1), F.lit(points))
    per = counts.join(stats, by).select(by, "v", "c", "n", "h", F.explode(grid).alias("point"))
    x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    k = F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return per.groupBy(by, "point").agg(
        F.first(x).alias("x"), (F.sum(F.col("c") * k) / F.first("n")).alias("density")
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier count and 1%/99% tails per group (exact)."""
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull()).select(by, v.alias("v"))
    method = "map" if whole_number_column(df, value) else "sort"
    q = exact_percentiles(data, by, "v", [0.25, 0.5, 0.75, 0.01, 0.99],
                          ["q1", "median", "q3", "p01", "p99"], method)
    q = q.withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
            "__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    inside = (F.col("v") >= F.col("__lo")) & (F.col("v") <= F.col("__hi"))
    fences = data.join(q.select(by, "__lo", "__hi"), by).groupBy(by).agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count(F.when(~inside, 1)).alias("outliers"),
    )
    return q.join(fences, by).select(
        by, "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "outliers", "p01", "p99"
    )


def mean_interval(df: DataFrame, value: str, by: str, z: float = 1.96) -> DataFrame:
    """Group mean with a normal confidence interval mean +/- z sd / sqrt(n); null when n < 2."""
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return agg.select(
        by, "n", "mean", F.when(ok, F.col("sd")).alias("sd"),
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


def bins_2d(df: DataFrame, x: str, y: str, size: float, by: Sequence[str] = (),
            places: int = 2) -> DataFrame:
    """Counts per square cell, keyed by the cell's lower corner (exact decimal flooring)."""
    step = F.lit(str(size)).cast("decimal(20,10)")

    def corner(c: str) -> Column:
        dec = F.col(c).cast("decimal(20,10)")
        return F.round((F.floor(dec / step) * step).cast("double"), places)

    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(*by, corner(x).alias(f"cell_{x}"), corner(y).alias(f"cell_{y}"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included, in long form.

    One aggregation computes each unordered pair once over the rows where both are set.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            name = f"__c_{i}_{columns.index(b)}"
            aggs.append(safe_corr_parts(F.col(a), F.col(b))["corr"].alias(name))
            pairs.append((a, b, name))
    wide = df.agg(*aggs)
    rows = []
    for a, b, name in pairs:
        value = F.col(name)
        if a == b:
            # A defined self-correlation is exactly 1; rounding in the ratio could give 0.999...
            value = F.when(value.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), value.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(name).alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def shape(df: DataFrame) -> DataFrame:
    """``column, position, data_type`` per column plus the row count, as one table."""
    rows = df.groupBy().count().first()[0]
    spec = [(f.name, i, f.dataType.simpleString(), rows, len(df.columns))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        spec, "column string, position int, data_type string, rows bigint, columns int")
