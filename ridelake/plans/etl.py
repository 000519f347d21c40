"""Batch ETL for the ride tables: raw -> clean -> joined -> joined_all -> catalog.

Each ``clean_*`` transform is a pure ``DataFrame -> DataFrame`` function over the raw table read
with its declared schema; the ``*_job`` functions read the raw table under ``root``, write the
cleaned table as Parquet (replacing earlier output) and return the written table read back.
Cleaning is a narrow scan -> project -> write except for the tables whose raw rows repeat, which
are de-duplicated on their key with one hash-partitioned shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_minute_time
from ridelake.functions.text import block_group
from ridelake.operators.profiling import profile_columns
from ridelake.operators.relational import (
    bounded_broadcast,
    dedupe_by_key,
    is_bounded,
    prefixed,
    union_all,
)
from ridelake.sources.raw import read_raw
from ridelake.sources.workspace import input_tag, job_path

# Fixed-size dimensions: one weather row per day of a year, one row per census block group.
WEATHER_MAX_ROWS = 10_000
DEMOGRAPHICS_MAX_ROWS = 1_000_000

_DRIVER_FLAGS = ["student", "vehicle_grand", "vehicle_noir", "vehicle_elite"]


def _flag(c: str) -> F.Column:
    """0/1 integer flag to Boolean; null stays null, other values give null."""
    col = F.col(c)
    return F.when(col == 1, F.lit(True)).when(col == 0, F.lit(False))


def clean_drivers(raw: DataFrame) -> DataFrame:
    """Rename ``sex`` to ``gender`` and turn the four 0/1 flags into Booleans; no row is dropped."""
    return raw.withColumnRenamed("sex", "gender").withColumns({c: _flag(c) for c in _DRIVER_FLAGS})


def clean_riders(raw: DataFrame) -> DataFrame:
    """Rename ``sex`` to ``gender`` and turn ``student`` into a Boolean; no row is dropped."""
    return raw.withColumnRenamed("sex", "gender").withColumn("student", _flag("student"))


def clean_rides(raw: DataFrame) -> DataFrame:
    """One row per ride id; minute-precision time parsed; null service is ``Car``; Boolean cancel."""
    return dedupe_by_key(raw, ["id"]).withColumns(
        {
            "date_time": parse_minute_time(F.col("date_time")),
            "service": F.coalesce(F.col("service"), F.lit("Car")),
            "cancelled": _flag("cancelled"),
        }
    )


def clean_ride_routes(raw: DataFrame) -> DataFrame:
    """One row per (ride, step); values unchanged, ``step_id`` stays text."""
    return dedupe_by_key(raw, ["ride_id", "step_id"])


def clean_ride_reviews(raw: DataFrame) -> DataFrame:
    """One row per reviewed ride; review text kept byte for byte."""
    return dedupe_by_key(raw, ["ride_id"])


def clean_weather(raw: DataFrame) -> DataFrame:
    """Trace rainfall ``T`` becomes 0.00; other text is read as decimal(4,2), junk as null."""
    p = F.col("PrecipitationIn")
    return raw.withColumn(
        "PrecipitationIn",
        F.when(p == "T", F.lit(0).cast("decimal(4,2)")).otherwise(p.try_cast("decimal(4,2)")),
    )


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Block group as 12-character text, income int, age decimal(3,1)."""
    return raw.select(
        F.col("block_group").cast("string"),
        F.col("median_income").cast("int"),
        F.col("median_age").cast("decimal(3,1)"),
    )


CLEANERS = {
    "drivers": clean_drivers,
    "riders": clean_riders,
    "rides": clean_rides,
    "ride_routes": clean_ride_routes,
    "ride_reviews": clean_ride_reviews,
    "weather": clean_weather,
    "demographics": clean_demographics,
}


# Session setting naming a folder of cleaned tables, such as the ``clean/`` folder that
# ``ride_data_setup`` writes; when set, jobs read those instead of cleaning the raw files again.
# The tables of each input folder lie in a folder of their own.
CLEAN_DIR_CONF = "spark.ridelake.clean.dir"


def clean(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Cleaned table ``table``: the written one under ``spark.ridelake.clean.dir`` if that is
    set, else cleaned lazily from the raw files under ``root``.

    Reading the written tables saves each job the de-duplication shuffle of the raw rows.
    """
    clean_dir = spark.conf.get(CLEAN_DIR_CONF, None)
    if clean_dir:
        return spark.read.parquet(f"{clean_dir.rstrip('/')}/{input_tag(root)}/{table}")
    return clean_from_raw(spark, root, table, fmt)


def clean_from_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Cleaned table ``table`` computed from the raw files under ``root`` (what the cleaning
    jobs write)."""
    return CLEANERS[table](read_raw(spark, root, table, fmt))


def build_joined(rides: DataFrame, drivers: DataFrame, riders: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """Each clean ride with its driver, rider and review: 46 columns, one row per ride.

    The review is joined first, on the ride id the rides were just de-duplicated on, so that join
    reuses the existing hash partitioning and the fact table is shuffled only for the driver and
    rider keys. Left joins keep every ride; missing dimensions give nulls.
    """
    r = rides.withColumnRenamed("id", "ride_id")
    rv = reviews.select(F.col("ride_id").alias("__review_ride_id"), "review")
    d = prefixed(drivers, "driver_", keep_prefixes=("vehicle_",))
    u = prefixed(riders, "rider_")
    out = (
        r.join(rv, r["ride_id"] == rv["__review_ride_id"], "left")
        .drop("__review_ride_id")
        .join(d, "driver_id", "left")
        .join(u, "rider_id", "left")
    )
    return out.select(*JOINED_COLUMNS)


JOINED_COLUMNS = [
    "ride_id", "driver_id", "rider_id", "date_time", "utc_offset", "service", "origin_lat",
    "origin_lon", "dest_lat", "dest_lon", "distance", "duration", "cancelled", "star_rating",
    "driver_birth_date", "driver_start_date", "driver_first_name", "driver_last_name",
    "driver_gender", "driver_ethnicity", "driver_student", "driver_home_block", "driver_home_lat",
    "driver_home_lon", "vehicle_make", "vehicle_model", "vehicle_year", "vehicle_color",
    "vehicle_grand", "vehicle_noir", "vehicle_elite", "driver_rides", "driver_stars",
    "rider_birth_date", "rider_start_date", "rider_first_name", "rider_last_name", "rider_gender",
    "rider_ethnicity", "rider_student", "rider_home_block", "rider_home_lat", "rider_home_lon",
    "rider_work_lat", "rider_work_lon", "review",
]


def build_joined_all(joined: DataFrame, demographics: DataFrame, weather: DataFrame) -> DataFrame:
    """``joined`` plus driver and rider median income by block group and the day's weather: 70 columns.

    Demographics and weather are fixed-size tables; each is broadcast once its size is checked, so
    the fact table is not shuffled for these joins.
    """
    inc = demographics.select("block_group", "median_income")
    small = is_bounded(inc, DEMOGRAPHICS_MAX_ROWS)
    dinc = inc.withColumnsRenamed({"block_group": "__dbg", "median_income": "driver_median_income"})
    rinc = inc.withColumnsRenamed({"block_group": "__rbg", "median_income": "rider_median_income"})
    if small:
        dinc, rinc = F.broadcast(dinc), F.broadcast(rinc)
    w = bounded_broadcast(
        weather.drop("Station_ID").withColumnRenamed("Date", "__day"), WEATHER_MAX_ROWS
    )
    j = joined.withColumns(
        {
            "__dbgk": block_group(F.col("driver_home_block")),
            "__rbgk": block_group(F.col("rider_home_block")),
            "__dayk": F.to_date("date_time"),
        }
    )
    out = (
        j.join(dinc, j["__dbgk"] == dinc["__dbg"], "left")
        .join(rinc, j["__rbgk"] == rinc["__rbg"], "left")
        .join(w, j["__dayk"] == w["__day"], "left")
    )
    weather_cols = [c for c in weather.columns if c not in ("Date", "Station_ID")]
    return out.select(*JOINED_COLUMNS, "driver_median_income", "rider_median_income", *weather_cols)


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_job(spark: SparkSession, root: str, table: str, out: str | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Clean one raw table and write it as Parquet under ``out`` (default: the workspace).

    ``fmt`` is the format of the raw files: Parquet, or delimited text (``csv``)."""
    path = out or job_path(spark, root, "clean", table)
    return _write_parquet(clean_from_raw(spark, root, table, fmt), path)


def clean_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "drivers")


def clean_riders_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "riders")


def clean_rides_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "rides")


def clean_ride_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "ride_routes")


def clean_ride_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "ride_reviews")


def clean_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "weather")


def clean_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_job(spark, root, "demographics")


def rides_with(spark: SparkSession, root: str, drivers: bool = False, riders: bool = False,
               reviews: bool = False, weather: bool = False) -> DataFrame:
    """Clean rides (``id`` as ``ride_id``) left-joined to only the dimensions a job reads.

    Column names are those of the joined tables. Dimension keys are unique, so a left join never
    changes the ride count; leaving out a dimension a job does not read saves a shuffle of the
    whole ride table, which Spark cannot infer on its own.
    """
    out = clean(spark, root, "rides").withColumnRenamed("id", "ride_id")
    if reviews:
        rv = clean(spark, root, "ride_reviews").select(
            F.col("ride_id").alias("__review_ride_id"), "review")
        out = out.join(rv, out["ride_id"] == rv["__review_ride_id"], "left").drop("__review_ride_id")
    if drivers:
        out = out.join(prefixed(clean(spark, root, "drivers"), "driver_", keep_prefixes=("vehicle_",)),
                       "driver_id", "left")
    if riders:
        out = out.join(prefixed(clean(spark, root, "riders"), "rider_"), "rider_id", "left")
    if weather:
        w = bounded_broadcast(
            clean(spark, root, "weather").drop("Station_ID").withColumnRenamed("Date", "__day"),
            WEATHER_MAX_ROWS)
        out = out.join(w, F.to_date(out["date_time"]) == w["__day"], "left").drop("__day")
    return out


def joined_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """The joined table built lazily from the raw tables."""
    return build_joined(
        clean(spark, root, "rides"),
        clean(spark, root, "drivers"),
        clean(spark, root, "riders"),
        clean(spark, root, "ride_reviews"),
    )


def joined_all_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return build_joined_all(
        joined_from_raw(spark, root), clean(spark, root, "demographics"), clean(spark, root, "weather")
    )


def build_joined_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the joined table as Parquet, replacing earlier output."""
    return _write_parquet(joined_from_raw(spark, root), job_path(spark, root, "joined"))


def build_joined_all_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_parquet(joined_all_from_raw(spark, root), job_path(spark, root, "joined_all"))


# Catalog publication ------------------------------------------------------------------------

PUBLISHED = ["drivers", "riders", "rides", "ride_reviews", "joined"]
_DATE_COLUMNS = ("birth_date", "start_date")


def _dates_to_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {c: F.col(c).cast("timestamp") for c in df.columns if c.endswith(_DATE_COLUMNS)}
    )


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                    location: str, parallel_jobs: int = 4) -> DataFrame:
    """Drop and recreate ``database`` at ``location`` and save each table into it.

    Birth and start dates become timestamps at midnight. Returns ``table_name, row_count`` counted
    from the published tables themselves.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")

    def save(item: tuple[str, DataFrame]) -> None:
        name, df = item
        (_dates_to_timestamps(df).write.mode("overwrite").format("parquet")
         .option("path", f"{location.rstrip('/')}/{name}")
         .saveAsTable(f"{database}.{name}"))

    # Independent tables: save them from a few threads so small ones do not wait on large ones.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(save, tables.items()))
    counts = [
        spark.table(f"{database}.{name}").groupBy().count()
        .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


CATALOG_DATABASE = "rides_catalog"


def publish_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish clean drivers, riders, rides, reviews and joined from the raw tables."""
    tables = {
        "drivers": clean(spark, root, "drivers"),
        "riders": clean(spark, root, "riders"),
        "rides": clean(spark, root, "rides"),
        "ride_reviews": clean(spark, root, "ride_reviews"),
        "joined": joined_from_raw(spark, root),
    }
    return publish_catalog(spark, tables, CATALOG_DATABASE, job_path(spark, root, "catalog"))


# Whole chain --------------------------------------------------------------------------------

SETUP_ORDER = ["drivers", "riders", "rides", "ride_routes", "ride_reviews", "weather", "demographics"]


def ride_data_setup(spark: SparkSession, root: str, out: str | None = None,
                    database: str = CATALOG_DATABASE, parallel_jobs: int = 4,
                    fmt: str = "parquet") -> DataFrame:
    """Run cleaning, joining and publication in order; return ``output, row_count`` per output.

    Every stage reads the previous stage's written files, which keeps plans short and lets a
    stopped run start again from the top: each output is replaced whole, so a rerun ends with the
    same tables and counts as one uninterrupted run. ``fmt`` is the format of the raw files:
    Parquet, or delimited text (``csv``).
    """
    base = out or job_path(spark, root, "setup")
    written: dict[str, str] = {f"clean_{t}": f"{base}/clean/{input_tag(root)}/{t}" for t in SETUP_ORDER}

    def write_clean(table: str) -> None:
        clean_from_raw(spark, root, table, fmt).write.mode("overwrite").parquet(
            written[f"clean_{table}"])

    # The seven cleaning jobs are independent; submitting them from a few threads lets Spark run
    # small tables alongside large ones instead of leaving executors idle between jobs.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(write_clean, SETUP_ORDER))
    c = {t: spark.read.parquet(written[f"clean_{t}"]) for t in SETUP_ORDER}
    joined_path = f"{base}/joined"
    build_joined(c["rides"], c["drivers"], c["riders"], c["ride_reviews"]).write.mode(
        "overwrite").parquet(joined_path)
    written["joined"] = joined_path
    joined = spark.read.parquet(joined_path)
    all_path = f"{base}/joined_all"
    written["joined_all"] = all_path

    def write_joined_all() -> None:
        build_joined_all(joined, c["demographics"], c["weather"]).write.mode("overwrite").parquet(
            all_path)

    def publish() -> None:
        publish_catalog(
            spark,
            {"drivers": c["drivers"], "riders": c["riders"], "rides": c["rides"],
             "ride_reviews": c["ride_reviews"], "joined": joined},
            database,
            f"{base}/catalog",
            parallel_jobs,
        ).collect()

    # joined_all and the catalog both read the written joined table and nothing else of each other.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(write_joined_all), pool.submit(publish)]:
            f.result()
    parts = [
        spark.read.parquet(path).groupBy().count()
        .select(F.lit(name).alias("output"), F.col("count").alias("row_count"))
        for name, path in written.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def text_data_setup(spark: SparkSession, text_root: str, out: str | None = None) -> DataFrame:
    """Run the whole chain from delimited text files; return what was loaded per column of each clean
    table: type, rows, non-null values and distinct values.

    A column that was shifted, cut or read with the wrong type shows up here at once.
    """
    base = out or job_path(spark, text_root, "setup")
    ride_data_setup(spark, text_root, base, fmt="csv").collect()
    tables = {t: spark.read.parquet(f"{base}/clean/{input_tag(text_root)}/{t}") for t in SETUP_ORDER}
    columns = spark.createDataFrame(
        [(f"clean_{t}", c, kind) for t, df in tables.items() for c, kind in df.dtypes],
        "output string, column_name string, column_type string")
    loaded = union_all([
        profile_columns(df).select(
            F.lit(f"clean_{t}").alias("output"), F.col("column").alias("column_name"), F.col("rows").alias("row_count"),
            (F.col("rows") - F.col("missing")).alias("non_null"),
            (F.col("distinct_values") - (F.col("missing") > 0).cast("int")).alias("distinct_values"))
        for t, df in tables.items()])
    # Columns of an empty table have no values to profile, but keep their row.
    return columns.join(loaded, ["output", "column_name"], "left").fillna(0)
