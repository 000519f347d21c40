"""Grouped aggregation operators.

All of them are plain ``groupBy().agg()`` plans, so Spark computes partial aggregates in each map
task before the shuffle; a hot key sends one partial row per task, not its raw rows. Statistics
that divide (correlation, shape) use ``try_divide`` so a zero variance gives null instead of an
ANSI error. Exact percentiles use Spark's ``percentile``, which keeps a value -> count map per
group (compact for discrete columns such as metres or seconds), or a distributed sort for
continuous values (:func:`exact_percentiles_sorted`). Approximate distinct counts use mergeable
HLL sketches (:func:`approx_distinct`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def spread_stats(value: Column, prefix: str = "") -> list[Column]:
    """n, mean, sample and population deviation and variance of ``value``."""
    v = value.cast("double")
    return [
        F.count(v).alias(f"{prefix}n"),
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}sd_samp"),
        F.var_samp(v).alias(f"{prefix}var_samp"),
        F.stddev_pop(v).alias(f"{prefix}sd_pop"),
        F.var_pop(v).alias(f"{prefix}var_pop"),
    ]


def shape_stats(df: DataFrame, by: str | Sequence[str] | None, value: str) -> DataFrame:
    """Per group: n, mean, deviations, variances, population skewness and excess kurtosis.

    Moments come from raw power sums, which Spark merges across partial aggregates; shape is
    null when the population variance is zero.
    """
    v = F.col(value).cast("double")
    grouped = df.where(v.isNotNull()).groupBy(*_cols(by))
    agg = grouped.agg(
        *spread_stats(v),
        F.skewness(v).alias("__skew"),
        F.kurtosis(v).alias("__kurt"),
    )
    zero = F.col("var_pop") == 0
    return agg.withColumns(
        {
            "skewness": F.when(~zero, F.col("__skew")),
            "kurtosis": F.when(~zero, F.col("__kurt")),
        }
    ).drop("__skew", "__kurt")


def safe_corr_parts(x: Column, y: Column) -> dict[str, Column]:
    """Aggregates giving n, Pearson correlation and covariances over rows where both are set."""
    both = x.isNotNull() & y.isNotNull()
    xd, yd = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count(xd)
    cov_pop = F.covar_pop(xd, yd)
    corr = F.try_divide(cov_pop, F.stddev_pop(xd) * F.stddev_pop(yd))
    return {
        "n": n,
        "corr": F.when((n >= 2) & (F.stddev_pop(xd) > 0) & (F.stddev_pop(yd) > 0), corr),
        "covar_samp": F.when(n >= 2, F.covar_samp(xd, yd)),
        "covar_pop": cov_pop,
    }


def corr_with_total(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Correlation and covariances per group plus one all-rows row with a null group (one rollup)."""
    parts = safe_corr_parts(F.col(x), F.col(y))
    clean = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return (
        clean.rollup(by)
        .agg(*[c.alias(k) for k, c in parts.items()])
        .select(by, "n", "corr", "covar_samp", "covar_pop")
    )


def first_last(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: str,
               prefix: str = "") -> DataFrame:
    """First and last ``value`` in ``order`` per key, and the first and last non-null ``value``.

    Uses ``min_by`` / ``max_by`` on a struct of the ordering columns: a total order that does not
    depend on row order surviving a shuffle, computed with partial aggregation.
    """
    o = F.struct(*[F.col(c) for c in order])
    v = F.col(value)
    known = F.when(v.isNotNull(), o)
    return df.groupBy(*_cols(key)).agg(
        F.min_by(v, o).alias(f"{prefix}first"),
        F.max_by(v, o).alias(f"{prefix}last"),
        F.min_by(v, known).alias(f"{prefix}first_known"),
        F.max_by(v, known).alias(f"{prefix}last_known"),
    )


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Approximate distinct non-null values with a mergeable HLL sketch (Apache DataSketches).

    Small groups are counted from exact hash coupons and large ones from 2^k registers
    (relative standard error about 1.04 / 2^(k/2), 0.8% at k = 14), so the estimate stays
    within a few percent at every group size. Sketches merge across partial aggregates and can
    be stored and re-aggregated (days into months) without touching the rows again.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def whole_number_column(df: DataFrame, value: str) -> bool:
    """True when the column holds whole numbers (integral, or decimal with scale 0)."""
    from pyspark.sql import types as T

    t = df.schema[value].dataType
    return isinstance(t, T.IntegralType) or (isinstance(t, T.DecimalType) and t.scale == 0)


def exact_percentiles(df: DataFrame, by: str | Sequence[str] | None, value: str,
                      probs: Sequence[float], names: Sequence[str],
                      method: str = "auto") -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics, per group.

    ``method="map"`` uses Spark's ``percentile``, whose buffer is a value -> count map per group:
    small for whole numbers (metres, seconds, ratings), whose distinct values are bounded by
    their range. ``method="sort"`` uses :func:`exact_percentiles_sorted`, which never holds a
    group in one task. ``auto`` picks the map for integral columns and the sort otherwise.
    """
    if method == "sort" or (method == "auto" and not whole_number_column(df, value)):
        return exact_percentiles_sorted(df, by, value, probs, names)
    v = F.col(value).cast("double")
    p = F.percentile(v, F.array(*[F.lit(float(q)) for q in probs]))
    agg = df.where(v.isNotNull()).groupBy(*_cols(by)).agg(p.alias("__p"))
    return agg.select(*_cols(by), *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def approx_quantiles_long(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          relative_error: float = 0.01) -> DataFrame:
    """``column, p, value`` rows of approximate quantiles with bounded rank error (one pass)."""
    # Ten times finer than asked, so that merged sketches stay well inside the bound.
    accuracy = max(1, int(round(10.0 / relative_error)))
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [float(q) for q in probs], accuracy).alias(c)
        for c in columns
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("p"), F.col(c)[i].alias("value"))
        for c in columns
        for i, q in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def top_k(df: DataFrame, key: str, measure: Column, measure_name: str, k: int,
          ascending_key: bool = True) -> DataFrame:
    """The ``k`` keys with the largest measure, ties by key; adds ``rank`` 1..k.

    Aggregates with a partial step, then ``orderBy().limit()`` runs as a per-partition top-k
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    agg = df.groupBy(key).agg(measure.alias(measure_name)).where(F.col(measure_name).isNotNull())
    keyorder = F.col(key).asc() if ascending_key else F.col(key).desc()
    top = agg.orderBy(F.col(measure_name).desc(), keyorder).limit(k)
    w = F.row_number().over(_ordered_window(measure_name, key))
    return top.select(w.cast("int").alias("rank"), key, measure_name)


def _ordered_window(measure: str, key: str):
    from pyspark.sql import Window

    # The frame holds at most k rows (after the limit), so one partition is fine here.
    return Window.orderBy(F.col(measure).desc(), F.col(key).asc())


def collect_sets(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sorted distinct values and sorted values with repeats per key.

    Rows are first counted per (key, value) with a partial aggregation; each key then gathers
    only its distinct values with their counts, and the list with repeats is rebuilt from the
    counts (``array_repeat``). No task ever holds a key's raw rows, however many it has.
    Null values are left out, as ``collect_list`` does.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("__n"))
    per_key = counts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__n").alias("n"))))
        .alias("__vc"))
    keys = df.select(key).distinct()
    out = keys.join(per_key, key, "left").select(
        key,
        F.coalesce(F.transform("__vc", lambda e: e["v"]), F.array().cast(
            f"array<{df.schema[value].dataType.simpleString()}>")).alias("set"),
        F.coalesce(F.flatten(F.transform("__vc", lambda e: F.array_repeat(e["v"], e["n"].cast("int")))),
                   F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")).alias("list"),
    )
    return out


def rollup_levels(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                  cube: bool = False) -> DataFrame:
    """Rollup (or cube) with ``level`` = ``grouping_id`` so null keys stay tell-apart from totals."""
    g = df.cube(*keys) if cube else df.rollup(*keys)
    return g.agg(*aggs, F.grouping_id(*keys).cast("int").alias("level"))


def crosstab(df: DataFrame, a: str, b: str, values: Sequence | None = None) -> DataFrame:
    """Contingency table of ``a`` by ``b``: first column ``a_b`` (text), empty cells 0."""
    key = F.coalesce(F.col(a).cast("string"), F.lit("null")).alias(f"{a}_{b}")
    bcol = F.coalesce(F.col(b).cast("string"), F.lit("null"))
    vals = None if values is None else [str(v).lower() if isinstance(v, bool) else str(v)
                                        for v in values]
    piv = df.select(key, bcol.alias("__b")).groupBy(f"{a}_{b}").pivot("__b", vals).count()
    return piv.fillna(0, subset=[c for c in piv.columns if c != f"{a}_{b}"])


def pivot_counts(df: DataFrame, key: str, pivot_col: str, values: Sequence | None = None) -> DataFrame:
    """Count per key and pivot value; with no listed values Spark discovers them (an extra job)."""
    return df.groupBy(key).pivot(pivot_col, list(values) if values is not None else None).count()


def exact_percentiles_sorted(df: DataFrame, by: str | Sequence[str] | None, value: str,
                             probs: Sequence[float], names: Sequence[str],
                             partitions: int | None = None) -> DataFrame:
    """Exact percentiles (linear interpolation between order statistics) by a distributed sort.

    For continuous values, where :func:`exact_percentiles` would keep every distinct value of a
    group in one task. Equal values are counted first. The counts are then shared out into value
    ranges with fixed edges, so a group holding a third of the table is spread over many tasks.
    Totals per range and running counts inside it give the exact ranks of each value, and only the
    values at the wanted ranks (two per percentile) go on.
    """
    from pyspark.sql import Window

    keys = _cols(by)
    data = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    if not keys:
        data = data.withColumn("__g", F.lit(0))
    gkeys = keys or ["__g"]
    ranges = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(data.approxQuantile("__v", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    bucket = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < F.col("__v"))) if edges else F.lit(0)
    values = data.groupBy(*gkeys, "__v").agg(F.count(F.lit(1)).alias("__c")).withColumn("__k", bucket)
    before = Window.partitionBy(*gkeys).orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy(*gkeys, "__k").agg(F.sum("__c").alias("__t")).select(
        *gkeys, "__k", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
        F.sum("__t").over(Window.partitionBy(*gkeys)).alias("__n"))
    within = Window.partitionBy(*gkeys, "__k").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("__end", F.sum("__c").over(within)).join(totals, [*gkeys, "__k"]).select(
        *gkeys, "__v", "__n", (F.col("__off") + F.col("__end")).alias("__end"),
        (F.col("__off") + F.col("__end") - F.col("__c")).alias("__start"))
    x = F.col("__p") * (F.col("__n") - 1)
    per_p = ranked.select("*", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("__i", "__p"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__start") <= rank) & (rank < F.col("__end")), F.col("__v")))

    parts = per_p.where((F.col("__start") <= F.ceil(x)) & (F.floor(x) < F.col("__end"))).groupBy(*gkeys, "__i").agg(
        at(F.floor(x)).alias("__lo"), at(F.ceil(x)).alias("__hi"), F.first(x - F.floor(x)).alias("__f"))
    interp = parts.withColumn("__q", F.col("__lo") + F.col("__f") * (F.col("__hi") - F.col("__lo")))
    wide = interp.groupBy(*gkeys).agg(
        *[F.max(F.when(F.col("__i") == i, F.col("__q"))).alias(n) for i, n in enumerate(names)])
    return wide.drop("__g") if not keys else wide
