"""Date and time column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw ride times are local wall-clock minutes written as yyyy-MM-dd HH:mm.
MINUTE_TIME_FORMAT = "yyyy-MM-dd HH:mm"
_MINUTE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def parse_minute_time(text: Column) -> Column:
    """Timestamp of text written exactly as ``yyyy-MM-dd HH:mm``; anything else gives null.

    The shape check rejects other layouts (slashes, appended seconds, empty text) and
    ``try_to_timestamp`` rejects impossible dates, so malformed rows survive with a null time
    instead of failing the job under ANSI mode.
    """
    return F.when(
        text.rlike(_MINUTE_TIME_SHAPE), F.try_to_timestamp(text, F.lit(MINUTE_TIME_FORMAT))
    )


def days_between(end: Column, start: Column) -> Column:
    """Whole calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def age_years(birth: Column, as_of: _dt.date | str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    ref = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.floor(F.months_between(ref, birth) / F.lit(12)).cast("int")


def date_parts(ts: Column) -> dict[str, Column]:
    """Hour of day, weekday with Monday 0, and day of week with Sunday 1."""
    return {
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
        "weekday_sun1": F.dayofweek(ts),
    }
