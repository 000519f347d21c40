"""Python UDF forms of a few column functions, kept as the extension point for logic that has no
built-in equivalent.

They are null-safe (null in, null out) and work on whole Arrow batches, and each has a
native twin (``F.hour``, ``F.weekday``, :func:`ridelake.functions.geo.haversine_m`) that jobs use
by default: the native form stays inside whole-stage code generation, while any Python UDF adds a
JVM-to-Python round trip per batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from ridelake.functions.geo import EARTH_RADIUS_M


# UDF bodies are defined inside factories so that Spark ships them to Python workers by value;
# workers then need no import path to this package.

def _hour_udf():
    def hour(ts: pd.Series) -> pd.Series:
        return ts.dt.hour.astype("Int32")

    return F.pandas_udf(hour, IntegerType())


def _weekday_udf():
    def weekday(ts: pd.Series) -> pd.Series:
        return ts.dt.weekday.astype("Int32")

    return F.pandas_udf(weekday, IntegerType())


def _haversine_udf():
    radius = EARTH_RADIUS_M

    def haversine(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        p1, p2 = np.radians(lat1.astype(float)), np.radians(lat2.astype(float))
        dphi = p2 - p1
        dlmb = np.radians(lon2.astype(float)) - np.radians(lon1.astype(float))
        a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlmb / 2) ** 2
        return pd.Series(2 * radius * np.arcsin(np.minimum(1.0, np.sqrt(a))))

    return F.pandas_udf(haversine, DoubleType())


# Hour of day (0-23) and weekday with Monday 0, as pandas UDFs.
hour_of_day = _hour_udf()
weekday_monday0 = _weekday_udf()
# Great-circle metres with numpy over Arrow batches; NaN where an input is null.
haversine_vectorised = _haversine_udf()
