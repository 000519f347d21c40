"""Read the raw ride and music-log tables with their declared schemas.

Parquet is read by column name and cast to the declared types, so an upstream writer that changed a
type is caught here instead of deep inside a job. Delimited text is read by position with the same
schema, which also names headerless columns. Reading only touches the columns a job selects:
Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources import schemas
from ridelake.sources.workspace import table_path

# What an empty field is read as before it becomes null; by default it could not be told from empty text.
NO_VALUE = "\0null\0"


def read_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table under ``root``: ``{root}/{table}.parquet`` or a text folder ``{root}/{table}``."""
    schema = schemas.RAW[table]
    if fmt == "parquet":
        df = spark.read.parquet(table_path(root, table))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt in ("csv", "text"):
        layout = schemas.TEXT_LAYOUT.get(table, {"sep": ",", "header": True})
        return (
            spark.read.schema(schema)
            .options(**schemas.TEXT_VALUES, **layout, nullValue=NO_VALUE, mode="PERMISSIVE")
            .csv(f"{root.rstrip('/')}/{table}")
        )
    if fmt == "json":
        return spark.read.schema(schema).json(f"{root.rstrip('/')}/{table}")
    raise ValueError(f"unknown raw format {fmt!r}")


class RawTables:
    """Lazy accessor for the raw tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, table: str) -> DataFrame:
        if table in schemas.RAW:
            return read_raw(self.spark, self.root, table, self.fmt)
        raise AttributeError(table)

    def table(self, name: str) -> DataFrame:
        """Any Parquet table under the root, raw ride tables cast to their declared schema."""
        if name in schemas.RAW:
            return read_raw(self.spark, self.root, name, self.fmt)
        return self.spark.read.parquet(table_path(self.root, name))
