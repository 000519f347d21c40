"""Sampling and splitting.

Spark's ``sample``, ``sampleBy`` and ``randomSplit`` draw per partition, so a different file layout
gives a different sample, and ``randomSplit`` recomputes its input once per part. The key-hash
forms here draw a uniform number from a seeded hash of a row id instead: one pass, the same answer
on every layout and rerun, and checkable against any engine with the same hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TWO_53 = 9007199254740992


def key_uniform(id_col: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the id."""
    h = F.xxhash64(F.lit(seed), id_col)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample of about ``fraction`` of the rows."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def stratified_sample(df: DataFrame, by: str, fractions: Mapping[str, float], id_col: str,
                      seed: int) -> DataFrame:
    """Keep each row of a listed stratum with its fraction; unlisted and null strata give nothing."""
    frac = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    f = frac[F.col(by)]
    return df.where(f.isNotNull() & (key_uniform(F.col(id_col), seed) < f))


def hash_split(df: DataFrame, id_col: str, weights: Sequence[float], names: Sequence[str],
               seed: int, out: str = "part") -> DataFrame:
    """Label each row with one part; weights are normalised, so 60/20/20 equals 0.6/0.2/0.2."""
    total = float(sum(weights))
    u = key_uniform(F.col(id_col), seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def split_frames(df: DataFrame, id_col: str, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint parts by :func:`hash_split`, as separate frames."""
    names = [f"p{i}" for i in range(len(weights))]
    labelled = hash_split(df, id_col, weights, names, seed, "__part")
    return [labelled.where(F.col("__part") == n).drop("__part") for n in names]


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Spark's own ``randomSplit`` (per-partition draws)."""
    return df.randomSplit(list(weights), seed)


def export_sample(df: DataFrame, key: str, fraction: float, max_rows: int, seed: int) -> DataFrame:
    """Sample on the cluster, cap the rows, and widen types for a desktop tool.

    Rows are drawn by the seeded hash of ``key``, and a cap keeps the smallest draws, so the sample
    is the same on every layout and never the start of the table.

    Decimals become doubles and dates become timestamps at midnight, the types a pandas frame
    holds natively.
    """
    casts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            casts[f.name] = F.col(f.name).cast("double")
        elif isinstance(f.dataType, T.DateType):
            casts[f.name] = F.col(f.name).cast("timestamp")
    draw = key_uniform(F.col(key), seed)
    return df.where(draw < fraction).orderBy(draw, key).limit(max_rows).withColumns(casts)


def sample_by(df: DataFrame, by: str, fractions: Mapping[str, float], seed: int) -> DataFrame:
    """Spark's own stratified sample (per-partition draws); unlisted strata give no rows."""
    return df.sampleBy(by, dict(fractions), seed)


def random_columns(df: DataFrame, seed: int) -> DataFrame:
    """Add a uniform [0, 1) draw, a Bernoulli(0.25) flag and a normal(42, sd 2) draw per row."""
    u = F.rand(seed)
    return df.withColumns({
        "uniform": u,
        "bernoulli": (F.rand(seed + 1) < 0.25).cast("int"),
        "normal": F.lit(42.0) + F.lit(2.0) * F.randn(seed + 2),
    })
