"""A quality classifier: boosted trees over statistics of each document's text.

The statistics of all documents are computed once. The trees are fitted on at most
``LABELLED_DOCUMENTS`` labelled documents (those with the smallest hashed ids), outside the
held-out quarter; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from ridelake.llm.frames import add_text_columns, checkpointed
from ridelake.llm.quality_rules import repeated_words
from ridelake.llm.words import WordHashes
from ridelake.sources.workspace import table_path

LABELLED_DOCUMENTS = 20_000
GOOD_FROM = 0.7

STATISTICS = ["log_words", "word_length", "word_length_spread", "distinct_words", "repeated_runs",
              "commonest_word", "repeated_lines", "words_per_line", "upper", "digits", "symbols",
              "stops", "marks", "other_bytes"]

# Byte values counted by each of the last six statistics.
CLASSES = {
    "upper": range(65, 91), "digits": range(48, 58), "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "stops": b".,;:", "marks": b"!?\"'()-/[]", "other_bytes": range(128, 256),
}
CLASS_TABLE = np.stack([np.isin(np.arange(256), list(values)) for values in CLASSES.values()], 1).astype(float)


def statistics(text: str, known: WordHashes) -> list[float]:
    """The ``STATISTICS`` of one text; all 0 without words."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    hashes, n = known.of(words), len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    _, counts = np.unique(hashes, return_counts=True)
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASS_TABLE / lengths.sum()
    return [np.log(n), lengths.mean(), lengths.std(), len(counts) / n, repeated_words(hashes) / n,
            counts.max() / n, 1 - len(set(lines)) / len(lines), n / len(lines), *shares]


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with one double per statistic of the whole text."""

    def compute(texts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        known = WordHashes()
        for part in texts:
            yield dict(zip(STATISTICS, np.array([statistics(t, known) for t in part]).T))

    return add_text_columns(docs, ", ".join(f"{s} double" for s in STATISTICS), compute, keep)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter kept for evaluation; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(stats: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> BoostedTrees:
    """Trees fitted on at most ``most`` labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (stats.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("doc_id").select("quality", *STATISTICS).toPandas())
    return fit_boosted_trees(rows[STATISTICS].to_numpy(float), rows["quality"].to_numpy(float))


def score_quality(stats: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of statistics."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS], 1)
            score = shared.value.probability(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= GOOD_FROM).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return (stats.select("doc_id", held_out().alias("held_out"), *STATISTICS)
            .mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, empty texts included; repeated rows score alike."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    stats = checkpointed(text_statistics(docs, ["doc_id"]))
    return score_quality(stats, fit_quality(stats, labels))
