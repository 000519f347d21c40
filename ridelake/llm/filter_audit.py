"""How filters of a corpus interact: what each removes in every order in which they could run.

The audit keeps sorted posting lists instead of running the filters again and again. For every part
of the corpus and every range of document ids there is one list per filter, with the ids that fail
it, and one per label. What a filter removes after others is the difference between its list and
the union of theirs. Unions and differences are merged within a range by galloping: the shorter
list's ids are looked up in the longer one. Their sizes are added up over the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import add_text_columns, checkpointed
from ridelake.sources.workspace import table_path

FILTERS = "ABCDE"
LABELS = ("good", "toxic")
# Ids per range, which bounds the length of a posting list.
RANGE = 4096

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, A, B, C, D, same``: which filters a text fails on its own, and its digest.

    A: under 100 words. B: under 80% of them distinct. C: over 10% of the code points are A-Z. D: a
    symbol of ``SYMBOLS``.
    """

    def compute(texts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for part in texts:
            raw = [t.encode() for t in part]
            words = [t.split() for t in raw]
            yield {"A": [len(w) < 100 for w in words],
                   "B": [100 * len(set(w)) < 80 * len(w) for w in words],
                   "C": [100 * (len(r) - len(r.translate(None, UPPER))) > 10 * len(t) for r, t in zip(raw, part)],
                   "D": [len(r) != len(r.translate(None, SYMBOLS)) for r in raw],
                   "same": [xxhash.xxh3_128_digest(r) for r in raw]}

    plain = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    return add_text_columns(plain, "A boolean, B boolean, C boolean, D boolean, same binary", compute, ["doc_id", "part"])


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, part`` and one boolean per filter and label; E: the same text has a smaller ``doc_id``."""
    failures = checkpointed(text_failures(docs))
    first = (failures.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").select(F.col("same").alias("copied"), "first_id"))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Rows without an id get one from their text, below all others.
    own = F.coalesce("doc_id", -F.shiftrightunsigned(F.xxhash64("same"), 1) - 1)
    later = F.col("doc_id") > F.col("first_id")
    return (failures.join(first, F.col("same") == F.col("copied"), "left")
            .join(known, F.col("doc_id") == F.col("labelled"), "left")
            .select(own.alias("id"), "part", "A", "B", "C", "D", later.alias("E"), *LABELS))


def posting_lists(rows: DataFrame, width: int = RANGE) -> DataFrame:
    """``part, range, documents`` and one array of ids per filter and label, for every ``width`` ids."""
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("id")))).alias(c) for c in (*FILTERS, *LABELS)]
    return rows.groupBy("part", F.floor(F.col("id") / width).alias("range")).agg(F.count("*").alias("documents"), *lists)


def found(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted list ``other`` holds."""
    if len(other) < len(ids):
        held = np.zeros(len(ids) + 1, np.int64)
        np.add.at(held, np.searchsorted(ids, other, "left"), 1)
        np.add.at(held, np.searchsorted(ids, other, "right"), -1)
        return np.cumsum(held[:-1]) > 0
    at = np.searchsorted(other, ids)
    return np.append(other, 0)[at] == ids if len(other) else np.zeros(len(ids), bool)


def differences(lists: dict[str, np.ndarray]) -> list[tuple[str, str, int, int, int]]:
    """``filter, earlier, removed, good, toxic`` for each filter after each set of earlier ones."""
    unions, rows = {"": np.zeros(0, np.int64)}, []
    for size in range(len(FILTERS)):
        for earlier in [e for e in unions if len(e) == size]:
            gone = unions[earlier]
            for name in FILTERS:
                if name in earlier:
                    continue
                new = lists[name][~found(lists[name], gone)]
                rows.append((name, earlier, len(new), *(int(found(new, lists[label]).sum()) for label in LABELS)))
                if (both := "".join(sorted(earlier + name))) not in unions:
                    unions[both] = np.sort(np.concatenate([gone, new]), kind="stable")
    return rows


def interactions(postings: DataFrame) -> DataFrame:
    """``part, filter, earlier, removed, good, toxic`` per part, added up over its id ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lists = {c: row.column(c)[0].values.to_numpy(zero_copy_only=False) for c in (*FILTERS, *LABELS)}
                rows = differences(lists)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row.column("part").to_pylist() * len(rows)), *[pa.array(list(c)) for c in zip(*rows)]],
                    names=["part", "filter", "earlier", "removed", *LABELS])

    schema = "part string, filter string, earlier string, removed long, good long, toxic long"
    sums = [F.sum(c).alias(c) for c in ("removed", *LABELS)]
    return postings.select("part", *FILTERS, *LABELS).mapInArrow(run, schema).groupBy("part", "filter", "earlier").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, width: int = RANGE) -> DataFrame:
    """Five rows for each part and each of the 120 orders of the five filters.

    ``docs`` has ``doc_id, text, lang``; a part is a language, null being the empty string. Null texts
    are empty. Copies of a row count one by one; other rows that share an id count as removed where
    any of them is. Only the largest of a document's repeated labels counts.
    """
    postings = checkpointed(posting_lists(judged(docs, labels), width))
    sizes = postings.groupBy("part").agg(F.sum("documents").alias("documents"))
    orders = [("".join(order), step + 1, order[step], "".join(sorted(order[:step])))
              for order in permutations(FILTERS) for step in range(len(order))]
    steps = F.broadcast(docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, earlier string"))
    found_alone = F.max(F.when(F.col("earlier") == "", F.col("removed")))
    found_last = F.max(F.when(F.length("earlier") == len(FILTERS) - 1, F.col("removed")))
    merged = interactions(postings)
    own = merged.groupBy("part", "filter").agg(found_alone.alias("fails"), found_last.alias("unique_fails"))
    rows = merged.join(own, ["part", "filter"]).join(sizes, "part").join(steps, ["filter", "earlier"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return rows.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit over all documents, by language."""
    return audit_filters(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "labels")))
