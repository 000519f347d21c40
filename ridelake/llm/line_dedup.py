"""Removing lines that many documents repeat, such as menus and licence notes.

Only hashes of lines travel: they are range-partitioned and sorted by document and position, so one
pass over each run of equal hashes sees where a line comes first. The result is a compressed bitmap
per document instead of text: the places where its lines change between kept and dropped. The
bitmap is then applied to the text.

A few lines may make up much of a corpus. Keys that hold more than a set share of all lines are
counted by partial aggregation instead, so no run of equal hashes has to fit one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import checkpointed
from ridelake.sources.workspace import table_path

WHITE = " \t\n\v\f\r"
# A key is crowded if it holds more than one in so many lines; there are at most as many such keys.
SHARE = 10_000


def lines_of(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, position, high, low``: each line of at least ``min_chars`` code points, by a
    128-bit hash of its key. ``version`` tells texts with the same id apart."""
    key = F.btrim(F.col("line"), F.lit(WHITE))
    lowered = docs.select("doc_id", F.xxhash64("text").alias("version"),
                          F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    return (lowered.select("doc_id", "version", F.posexplode(lines_of()).alias("position", "line"))
            .select("doc_id", "version", "position", key.alias("key")).where(F.length("key") >= min_chars)
            .select("doc_id", "version", "position", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")))


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, share: int = SHARE) -> DataFrame:
    """``doc_id, version, flips`` for each document that loses lines.

    ``flips`` is the compressed bitmap: sorted positions at which lines turn from kept to dropped or
    back, the first line counting as kept before them.
    """
    places = checkpointed(line_places(docs, min_chars))
    sizes = places.groupBy("high", "low").agg(F.count("*").alias("size"))
    crowded = checkpointed(sizes.where(F.col("size") * share > places.count()).select("high", "low"))
    spread = places.join(F.broadcast(crowded), ["high", "low"], "left_anti").repartitionByRange("high", "low")
    # Documents count by id; the one with the largest id comes first in a run.
    run = Window.partitionBy("high", "low").orderBy(F.col("doc_id").desc_nulls_last(), "version", "position")
    new = (F.row_number().over(run) == 1) | ~F.lag("doc_id").over(run).eqNullSafe(F.col("doc_id"))
    spread = (spread.withColumns({"last": F.first("doc_id").over(run), "new": new.cast("int")})
              .withColumn("docs", F.sum("new").over(Window.partitionBy("high", "low"))))
    by_doc = places.join(F.broadcast(crowded), ["high", "low"]).groupBy("high", "low", "doc_id").agg(F.lit(1).alias("one"))
    counted = by_doc.groupBy("high", "low").agg(F.max("doc_id").alias("last"), F.count("*").alias("docs"))
    known = places.join(F.broadcast(counted.where(F.col("docs") >= min_docs)), ["high", "low"])
    dropped = spread.select(*known.columns).union(known).where(
        (F.col("docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("last")))
    at = F.col("at")
    starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
    ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1))
    return (dropped.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("position")).alias("at"))
            .select("doc_id", "version", F.array_sort(F.concat(starts, F.transform(ends, lambda x: x + 1))).alias("flips")))


def kept_text(text: str, flips: str) -> Column:
    """The lines of a text that its bitmap keeps, joined again; a null bitmap keeps all."""
    def join(lines: Column) -> Column:
        bounds = F.concat(F.array(F.lit(0)), F.col(flips), F.array(F.size(lines), F.size(lines)))
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(flips) / 2).cast("int")), lambda i: F.slice(
            lines, F.get(bounds, 2 * i) + 1, F.get(bounds, 2 * i + 1) - F.get(bounds, 2 * i)))
        return F.array_join(F.flatten(runs), "\n")

    # Going through a one-element array splits the text once, not once per run.
    pieced = F.get(F.transform(F.array(lines_of(text)), join), F.lit(0))
    return F.when(F.col(flips).isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(pieced)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, share: int = SHARE) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for each row of ``docs``.

    Lines end at a line feed. Their key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` code points found in ``min_docs`` documents or more lose all their
    lines but those in the largest ``doc_id`` that holds them. Null and empty texts have one empty
    line. Rows that repeat an id are one document; a null id is smaller than all others.
    """
    docs = docs.select("doc_id", "text")
    flips = repeated_lines(docs, min_chars, min_docs, share).select(
        F.col("doc_id").alias("flip_id"), F.col("version").alias("flip_version"), "flips")
    joined = docs.join(flips, F.col("doc_id").eqNullSafe(F.col("flip_id")) & (F.xxhash64("text") == F.col("flip_version")), "left")
    run = F.transform(F.sequence(F.lit(1), F.size("flips"), F.lit(2)), lambda i: F.get("flips", i) - F.get("flips", i - 1))
    dropped = F.when(F.col("flips").isNull(), 0).otherwise(F.aggregate(run, F.lit(0), lambda total, x: total + x))
    return joined.select("doc_id", kept_text("text", "flips").alias("text"),
                         F.size(lines_of()).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many of them repeat elsewhere, and a digest of the text that stays."""
    docs = drop_repeated_lines(spark.read.parquet(table_path(sf_dir, "documents")))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
