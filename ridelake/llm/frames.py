"""Running per-text Python over DataFrames in Arrow batches, and cutting lineage safely."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridelake.sources.workspace import checkpoint_dir

# Rows (and roughly characters) that are turned into Python strings at a time.
SLICE_ROWS = 256

TEXT = "__text"


def add_text_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[list[str]]], Iterator[dict[str, list]]],
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """``keep`` columns of ``df`` plus columns computed from its text, batch by batch.

    ``compute`` gets an iterator of text lists (null texts arrive as empty strings) and yields, for
    each, one list or array per new column. A new column replaces a kept one of the same name, so
    extra columns with clashing names cannot break the job.
    """
    fields = StructType.fromDDL(schema)
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    types = {f.name: to_arrow_type(f.dataType) for f in fields}
    source = df.select(*[F.col(f"`{c}`") for c in keep],
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(TEXT))
    out = StructType([source.schema[c] for c in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(start, SLICE_ROWS)
                    kept.append(part)
                    yield part.column(TEXT).to_pylist()

        for columns in compute(texts()):
            part = kept.pop()
            arrays = [part.column(c) for c in keep]
            arrays += [pa.array(columns[name], type=kind) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *types])

    return source.mapInArrow(run, out)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later jobs read the files instead of repeating the work, also after executors were lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked so that a join shuffles both sides. A side that grows with the corpus would else be
    sent to all executors while it is just small enough, and many such joins fill the driver's memory."""
    return df.hint("merge")


def shielded(docs: DataFrame, needed: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all but the ``needed`` columns under neutral names, and a function that turns a
    frame made from it back to the columns of ``docs``. So no column can clash with a working one."""
    names = {c: f"__{i}" for i, c in enumerate(docs.columns) if c not in needed}
    return docs.withColumnsRenamed(names), lambda df: df.select(
        *[F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns])
