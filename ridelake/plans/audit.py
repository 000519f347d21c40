"""Jobs that check references between the clean tables and standardise what people typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import block_group
from ridelake.operators.relational import cached, union_all
from ridelake.plans.etl import clean
from ridelake.sources.workspace import job_path

# Child table, its column, the key in it, parent table and its key.
REFERENCES = [
    ("rides", "driver_id", F.col, "drivers", "id"),
    ("rides", "rider_id", F.col, "riders", "id"),
    ("ride_routes", "ride_id", F.col, "rides", "id"),
    ("ride_reviews", "ride_id", F.col, "rides", "id"),
    ("drivers", "home_block", lambda c: block_group(F.col(c)), "demographics", "block_group"),
    ("riders", "home_block", lambda c: block_group(F.col(c)), "demographics", "block_group"),
    ("rides", "date_time", F.to_date, "weather", "Date"),
]


def matched_keys(child: DataFrame, key: Column, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """``reference, key, children, parents``: rows on either side of a reference, per key.

    Both sides are counted per key before they meet, so a busy key joins as one row.
    """
    children = child.groupBy(key.cast("string").alias("key")).agg(F.count("*").alias("children"))
    parents = parent.groupBy(F.col(parent_key).cast("string").alias("key")).agg(F.count("*").alias("parents"))
    return children.join(parents, "key", "full").select(F.lit(name).alias("reference"), "key", "children", "parents")


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between clean tables: rows, null keys, rows and keys that lead nowhere, and
    parents that nothing refers to. Every orphaned key is saved with its reference."""
    matched = union_all([
        matched_keys(clean(spark, root, child), key(column), clean(spark, root, parent), parent_key, f"{child}.{column}")
        for child, column, key, parent, parent_key in REFERENCES])
    orphan = F.col("key").isNotNull() & F.col("children").isNotNull() & F.col("parents").isNull()
    out = job_path(spark, root, "reference_audit")
    # The matched keys are computed once for both outputs and released afterwards.
    with cached(matched) as keys:
        keys.where(orphan).select("reference", "key").write.mode("overwrite").parquet(f"{out}/orphans")

        def total(value: str, condition: Column = F.lit(True)) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).alias(value)

        keys.groupBy("reference").agg(
            total("children").alias("child_rows"), total("children", F.col("key").isNull()).alias("null_keys"),
            total("children", orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
            total("parents", F.col("children").isNull()).alias("unused_parents"),
        ).write.mode("overwrite").parquet(f"{out}/summary")
    names = spark.createDataFrame([(f"{child}.{column}",) for child, column, *_ in REFERENCES], "reference string")
    return names.join(spark.read.parquet(f"{out}/summary"), "reference", "left").fillna(0)


# White space as Unicode defines it, no-break spaces included.
ENDS = r"(?U)^\s+|\s+$"


def standard_spellings(df: DataFrame, column: str) -> DataFrame:
    """``folded, standard``: the commonest trimmed spelling of each value, whatever its case; ties go to
    the spelling that comes first by code points."""
    trimmed = F.regexp_replace(column, ENDS, "")
    counts = df.select(trimmed.alias("spelling")).where(F.length("spelling") > 0).groupBy("spelling").agg(F.count("*").alias("n"))
    return counts.groupBy(F.lower("spelling").alias("folded")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("standard"))


def vehicle_make_recode(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's vehicle make beside its standard spelling; the recoded drivers are saved.

    A blank make means that it is missing.
    """
    drivers = clean(spark, root, "drivers")
    folded = F.lower(F.regexp_replace("vehicle_make", ENDS, ""))
    recoded = drivers.join(standard_spellings(drivers, "vehicle_make"), folded == F.col("folded"), "left")
    path = job_path(spark, root, "recoded_drivers")
    recoded.withColumn("vehicle_make", F.col("standard")).select(drivers.columns).write.mode("overwrite").parquet(path)
    return recoded.select(F.col("id").alias("driver_id"), "vehicle_make", F.col("standard").alias("make"),
                          (~F.col("vehicle_make").eqNullSafe(F.col("standard"))).alias("recoded"))
