"""Checking rows against named SQL conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_failures(df: DataFrame, rules: Mapping[str, str], out: str = "failed_rules") -> DataFrame:
    """``df`` plus the names of the rules that each row fails; an unknown outcome is no failure.

    Conditions are resolved against the columns here, so an invalid one raises before any work.
    """
    for name, condition in rules.items():
        kind = df.select(F.expr(condition)).schema[0].dataType.simpleString()
        if kind not in ("boolean", "void"):
            raise ValueError(f"rule {name} gives {kind}, not a truth value")
    failed = [F.when(~F.expr(condition).cast("boolean"), F.lit(name)) for name, condition in rules.items()]
    return df.withColumn(out, F.filter(F.array(*failed, F.lit(None).cast("string")), lambda x: x.isNotNull()))


def rule_outcomes(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``rule, passed, failed, unknown``: rows per outcome, all rules in one scan."""
    sums = []
    for condition in rules.values():
        met = F.expr(condition).cast("boolean")
        sums += [F.count_if(met), F.count_if(~met), F.count_if(met.isNull())]
    counts = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)])
    rows = [F.struct(F.lit(name).alias("rule"), *[F.col(f"c{3 * i + j}").alias(out) for j, out in enumerate(("passed", "failed", "unknown"))])
            for i, name in enumerate(rules)]
    return counts.select(F.inline(F.array(*rows)))
