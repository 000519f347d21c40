"""Counts as rates and waiting times: Poisson regression and survival regression.

Poisson fits depend on the data only through sums per distinct set of features, so rows are first
collapsed to such cells; each step of iteratively reweighted least squares is then one small
aggregation. Waiting times that are still open count with the chance of having lasted so long.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sources.workspace import checkpoint_dir


def log_rate(coefficients: dict[str, float]) -> Column:
    """The fitted logarithm of the rate: intercept plus each coefficient times its column."""
    total = F.lit(coefficients["intercept"])
    for name, value in coefficients.items():
        if name != "intercept":
            total = total + F.lit(value) * F.col(name).cast("double")
    return total


def fit_poisson_rate(df: DataFrame, count: str, exposure: str, features: Sequence[str],
                     max_iter: int = 100, tol: float = 1e-9) -> dict[str, float] | None:
    """Maximum-likelihood coefficients of ``count ~ Poisson(exposure * exp(intercept + features))``.

    ``exposure`` must be positive and ``features`` not null. Where features are collinear, the
    smallest of the equally good steps is taken. Where the likelihood only approaches its maximum,
    as for a group without any event, the rate of that group shrinks until it no longer counts.
    None if there is no event at all.
    """
    checkpoint_dir(df.sparkSession)
    names = list(features)
    cells = df.groupBy(*[F.col(c).cast("double").alias(c) for c in names]).agg(
        F.sum(count).cast("double").alias("__y"), F.sum(exposure).cast("double").alias("__t")).checkpoint()
    spread = [f(c) for c in names for f in (F.avg, F.stddev_pop)]
    events, time, *moments = cells.agg(F.sum("__y"), F.sum("__t"), *spread).head()
    if not events:
        return None
    # Centred and scaled features keep the normal equations well conditioned.
    centre = np.array([0.0, *moments[::2]])
    scale = np.array([1.0, *[s or 1.0 for s in moments[1::2]]])
    x = [F.lit(1.0), *[(F.col(c) - float(m)) / float(s) for c, m, s in zip(names, centre[1:], scale[1:])]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    beta = np.zeros(len(x))
    beta[0] = np.log(events / time)
    for _ in range(max_iter):
        eta = sum((float(b) * c for b, c in zip(beta[1:], x[1:])), F.lit(float(beta[0])))
        mu = F.col("__t") * F.exp(eta)
        sums = cells.agg(*[F.sum((F.col("__y") - mu) * c) for c in x], *[F.sum(mu * x[i] * x[j]) for i, j in pairs]).head()
        gradient, normal = np.array(sums[:len(x)]), np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, sums[len(x):]):
            normal[i, j] = normal[j, i] = value
        step = np.linalg.pinv(normal, rcond=1e-13, hermitian=True) @ gradient
        # A long step could overshoot; the likelihood is concave, so short ones still arrive.
        beta += step / max(1.0, np.abs(step).max() / 2)
        if gradient @ step < tol:
            break
    slopes = beta / scale
    return {"intercept": float(beta[0] - slopes[1:] @ centre[1:]), **dict(zip(names, map(float, slopes[1:])))}


def fit_waiting_times(df: DataFrame, time: str, closed: str, feature: str,
                      max_iter: int = 100, tol: float = 1e-9) -> tuple[float, float, float]:
    """``k, a, b`` of the Weibull waiting time with ``S(t) = exp(-(t / s)^k)``, ``s = exp(a + b * feature)``.

    A row whose ``closed`` is false has waited ``time`` without the event so far. Times are positive.
    With ``z = k * (log(t) - a - b * feature)`` the likelihood is concave in the factors of ``z``, so Newton
    steps, one aggregation each, reach its only maximum.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(F.log(time).alias("t"), F.col(closed).cast("double").alias("closed"), F.col(feature).cast("double").alias("x")).checkpoint()
    mt, st, mx, sx, events = rows.agg(F.avg("t"), F.stddev_pop("t"), F.avg("x"), F.stddev_pop("x"), F.sum("closed")).head()
    st, sx = st or 1.0, sx or 1.0
    terms = [(F.col("t") - mt) / st, F.lit(1.0), (F.col("x") - mx) / sx]
    pairs = [(i, j) for i in range(3) for j in range(i + 1)]
    theta = np.array([st, 0.0, 0.0])
    theta[1] = np.log(events / rows.agg(F.sum(F.exp(st * terms[0]))).head()[0])
    for _ in range(max_iter):
        hazard = F.exp(sum(float(c) * t for c, t in zip(theta, terms)))
        sums = rows.agg(*[F.sum((F.col("closed") - hazard) * t) for t in terms], *[F.sum(hazard * terms[i] * terms[j]) for i, j in pairs]).head()
        gradient, curvature = np.array(sums[:3]), np.zeros((3, 3))
        for (i, j), value in zip(pairs, sums[3:]):
            curvature[i, j] = curvature[j, i] = value
        gradient[0] += events / theta[0]
        curvature[0, 0] += events / theta[0] ** 2
        step = np.linalg.pinv(curvature, rcond=1e-13, hermitian=True) @ gradient
        # The shape stays positive, and no step is long enough to overflow.
        theta += step / max(1.0, np.abs(step).max() / 2, -2 * step[0] / theta[0])
        if gradient @ step < tol:
            break
    k, slope = theta[0] / st, theta[2] / sx
    return float(k), float(mt - (theta[1] - slope * mx) / k), float(-slope / k)


def event_within(horizon: float, waited: Column, scale: Column, k: float) -> Column:
    """The chance that the event comes within ``horizon`` after having waited ``waited`` in vain."""
    return -F.expm1(F.pow(waited / scale, F.lit(k)) - F.pow((waited + horizon) / scale, F.lit(k)))
