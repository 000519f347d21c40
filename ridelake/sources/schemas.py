"""Declared schemas of the raw ride tables, in file order.

Raw files arrive either as delimited text (read by position, so the schema also names the columns)
or as Parquet (read by name). ``RAW`` uses the raw header names; the cleaning jobs rename
``sex`` to ``gender`` and turn 0/1 flags into Booleans.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``name type, name type, ...`` (types listed in ``_SIMPLE`` or decimal)."""
    # Commas inside decimal(p,s) are not column separators.
    parts = re.split(r",\s*(?![^(]*\))", spec.strip())
    return T.StructType([T.StructField(n, _type(t), True) for n, t in (p.split() for p in parts)])


# Person columns shared by drivers and riders, raw header names.
_PERSON = (
    "id string, birth_date date, start_date date, first_name string, last_name string, "
    "sex string, ethnicity string, student int, home_block string, "
    "home_lat decimal(9,6), home_lon decimal(9,6)"
)

RAW_DRIVERS = _schema(
    _PERSON + ", vehicle_make string, vehicle_model string, vehicle_year int, vehicle_color string, "
    "vehicle_grand int, vehicle_noir int, vehicle_elite int, rides int, stars int"
)

RAW_RIDERS = _schema(_PERSON + ", work_lat decimal(9,6), work_lon decimal(9,6)")

RAW_RIDES = _schema(
    "id string, driver_id string, rider_id string, date_time string, utc_offset int, "
    "service string, origin_lat decimal(9,6), origin_lon decimal(9,6), dest_lat decimal(9,6), "
    "dest_lon decimal(9,6), distance int, duration int, cancelled int, star_rating int"
)

RAW_RIDE_ROUTES = _schema(
    "ride_id string, step_id string, lat decimal(9,6), lon decimal(9,6), distance int, duration int"
)

RAW_RIDE_REVIEWS = _schema("ride_id string, review string")

RAW_WEATHER = _schema(
    "Station_ID string, Date date, Max_TemperatureF int, Mean_TemperatureF int, "
    "Min_TemperatureF int, Max_Dew_PointF int, MeanDew_PointF int, Min_DewpointF int, "
    "Max_Humidity int, Mean_Humidity int, Min_Humidity int, "
    "Max_Sea_Level_PressureIn decimal(4,2), Mean_Sea_Level_PressureIn decimal(4,2), "
    "Min_Sea_Level_PressureIn decimal(4,2), Max_VisibilityMiles int, Mean_VisibilityMiles int, "
    "Min_VisibilityMiles int, Max_Wind_SpeedMPH int, Mean_Wind_SpeedMPH int, "
    "Max_Gust_SpeedMPH int, PrecipitationIn string, CloudCover int, Events string, "
    "WindDirDegrees int"
)

RAW_DEMOGRAPHICS = _schema("block_group string, median_income int, median_age decimal(3,1)")

RAW_ACCESS_LOG = _schema("value string")

RAW_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("follower_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("urls", T.ArrayType(T.StructType([
            T.StructField("url", T.StringType()),
            T.StructField("expanded_url", T.StringType()),
            T.StructField("indices", T.ArrayType(T.LongType())),
        ]))),
    ])),
])

RAW_DURATION_REQUESTS = _schema("request_id bigint, received_at timestamp, body string")

RAW = {
    "drivers": RAW_DRIVERS,
    "riders": RAW_RIDERS,
    "rides": RAW_RIDES,
    "ride_routes": RAW_RIDE_ROUTES,
    "ride_reviews": RAW_RIDE_REVIEWS,
    "weather": RAW_WEATHER,
    "demographics": RAW_DEMOGRAPHICS,
    "access_log": RAW_ACCESS_LOG,
    "posts": RAW_POSTS,
    "duration_requests": RAW_DURATION_REQUESTS,
}

# How each raw table is laid out when it arrives as delimited text.
TEXT_LAYOUT = {
    "drivers": {"sep": ",", "header": True},
    "riders": {"sep": ",", "header": True},
    "rides": {"sep": ",", "header": True},
    "ride_routes": {"sep": "\t", "header": False},
    "ride_reviews": {"sep": "\t", "header": False},
    "weather": {"sep": ",", "header": True},
    "demographics": {"sep": "\t", "header": True},
}

# How values are written in all text files: quotes are doubled inside quoted values, which may hold line
# breaks and keep their spaces; null is an empty field and empty text is a pair of quotes. As values may
# span lines, a file is read by one task, so deliver large tables in many files.
TEXT_VALUES = {"escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}

# Key columns that identify a row of each raw table.
KEYS = {
    "drivers": ["id"],
    "riders": ["id"],
    "rides": ["id"],
    "ride_routes": ["ride_id", "step_id"],
    "ride_reviews": ["ride_id"],
    "weather": ["Date"],
    "demographics": ["block_group"],
    "posts": ["id"],
    "duration_requests": ["request_id"],
}
