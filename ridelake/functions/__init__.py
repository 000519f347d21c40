"""Column functions. Each takes and returns ``Column`` objects built from Spark built-ins, so they
stay inside whole-stage code generation and never round-trip through Python per row."""

from ridelake.functions.dates import (
    age_years,
    date_parts,
    days_between,
    month_start,
    parse_minute_time,
)
from ridelake.functions.geo import haversine_m
from ridelake.functions.logs import (
    listen_fields,
    log_day,
    log_instant,
    log_request,
    repair_binary_count,
    strict_int,
)
from ridelake.functions.text import (
    block_group,
    format_id,
    full_name,
    label_of,
    normalize_upper,
)
from ridelake.functions.units import expit, logit, metres_to_miles, ratio_2dp, seconds_to_minutes

__all__ = [
    "age_years",
    "date_parts",
    "days_between",
    "month_start",
    "parse_minute_time",
    "haversine_m",
    "listen_fields",
    "log_day",
    "log_instant",
    "log_request",
    "repair_binary_count",
    "strict_int",
    "block_group",
    "format_id",
    "full_name",
    "label_of",
    "normalize_upper",
    "expit",
    "logit",
    "metres_to_miles",
    "ratio_2dp",
    "seconds_to_minutes",
]
