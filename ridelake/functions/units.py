"""Unit conversions and simple ratios with null- and zero-safe semantics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_MILE = 1609.344


def _round_half_up(value: Column, places: int) -> Column:
    # Round a decimal rather than a double so that 1.005 becomes 1.01, not 1.0.
    return F.round(value, places).cast("double")


def metres_to_miles(metres: Column, places: int = 2) -> Column:
    """Miles rounded half up, computed in exact decimal arithmetic."""
    return _round_half_up(metres.cast("decimal(20,0)") / F.lit(Decimal(str(METRES_PER_MILE))), places)


def seconds_to_minutes(seconds: Column, places: int = 1) -> Column:
    """Minutes rounded half up, computed in exact decimal arithmetic."""
    return _round_half_up(seconds.cast("decimal(20,0)") / F.lit(Decimal(60)), places)


def ratio_2dp(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up; null for a zero or null denominator."""
    q = F.try_divide(numerator.cast("decimal(38,12)"), denominator.cast("decimal(38,12)"))
    return _round_half_up(q, places)


def expit(x: Column) -> Column:
    """Logistic function 1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logit(p: Column) -> Column:
    """Log odds log(p / (1 - p)); null outside (0, 1)."""
    return F.when((p > 0) & (p < 1), F.log(p / (F.lit(1.0) - p)))
