"""Quality rules: cheap counts per document, and how much a text reads like trusted text.

Every document gets a score: the log-likelihood ratio of its hashed words and word pairs between
two multinomials, one over trusted documents and one over the whole corpus, divided by the number
of n-grams. A document is kept if it passes the plain rules and its score reaches a fixed
threshold, so a rerun decides alike and no document is drawn at random.

The counts cover every distinct text once, and the trusted side those with a copy labelled good. So a
clean text is not taken for unusual because it occurs in many copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.frames import SLICE_ROWS, add_text_columns
from ridelake.llm.words import WordHashes, windows
from ridelake.sources.workspace import table_path

BUCKETS = 1 << 16
# Mean log-likelihood ratio per n-gram (nats) below which a text is unlike trusted text.
LOWEST_RATIO = -0.15
SMOOTHING = 8.0

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "log_ratio double, base_failed boolean, kept boolean")


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all single words and neighbouring pairs."""
    both = np.concatenate([windows(hashes, 1), windows(hashes, 2)])
    return (both % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(hashes: np.ndarray, n: int = 3) -> int:
    """Words inside ``n``-word windows that occur twice or more, the first occurrence included."""
    runs = windows(hashes, n)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(n):
        covered[k:k + len(runs)] |= repeated
    return int(covered.sum())


def ngram_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, raw, trusted``: hashed n-gram counts of all distinct texts and of the trusted ones.

    Each task adds up its own documents first, so a task ships at most one row per bucket. Of equal
    texts the one with the smallest id is counted. The chosen ids grow with the corpus, so they are
    not broadcast: the texts are shuffled to them once.
    """
    # A null id stands for itself here.
    texts = docs.where("text <> ''").select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("doc_id"), "text",
                                            F.xxhash64("text").alias("hash"))
    labelled = trusted.select("doc_id", F.lit(True).alias("good")).distinct()
    chosen = (texts.groupBy("hash", "doc_id").agg(F.count("*").alias("rows"))
              .join(labelled.hint("shuffle_hash"), "doc_id", "left")
              .groupBy("hash").agg(F.min(F.struct("doc_id", "rows")).alias("one"), F.max("good").alias("good"))
              .select("hash", "one.doc_id", "one.rows", F.coalesce("good", F.lit(False)).alias("good")))
    flagged = texts.join(chosen.hint("shuffle_hash"), ["hash", "doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = WordHashes(), np.zeros((2, BUCKETS))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS).to_pydict()
                found = [buckets(known.of(t.encode().split())) for t in part["text"]]
                sizes, every = [len(f) for f in found], np.concatenate(found)
                # Repeated rows share one count.
                share = np.repeat(1 / np.array(part["rows"]), sizes)
                totals[0] += np.bincount(every, share, BUCKETS)
                totals[1] += np.bincount(every, share * np.repeat(part["good"], sizes), BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
            names=["bucket", "raw", "trusted"])

    parts = flagged.select("text", "rows", "good").mapInArrow(count, "bucket long, raw double, trusted double")
    # Shares add up to whole numbers but for rounding, which must not depend on the order of the tasks.
    return parts.groupBy("bucket").agg(*[F.round(F.sum(c)).cast("long").alias(c) for c in ("raw", "trusted")])


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for each bucket (at most ``BUCKETS`` rows are read).

    Without any trusted text all ratios are 0, which leaves the decision to the plain rules.
    """
    totals = np.zeros((2, BUCKETS))
    for row in counts.collect():
        totals[:, row["bucket"]] = row["raw"], row["trusted"]
    if not totals[1].any():
        return np.zeros(BUCKETS)
    # Raw counts are scaled to the size of the trusted side; both then get the same pseudo-count,
    # which pulls the ratio of rarely seen n-grams towards 0.
    expected = totals[0] * (totals[1].sum() / totals[0].sum())
    return np.log((totals[1] + SMOOTHING) / (expected + SMOOTHING))


def judge_quality(docs: DataFrame, trusted: DataFrame, keep: list[str],
                  lowest: float = LOWEST_RATIO) -> DataFrame:
    """``keep`` columns of ``docs`` with counts, score and decision (see ``COLUMNS``).

    A null or empty text has no words, scores 0 and fails the plain rules. Repeated rows are judged
    one by one and alike. An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(ngram_counts(docs, trusted)))

    def compute(texts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        known, ratios = WordHashes(), shared.value
        for part in texts:
            rows = [judged(text, known, ratios, lowest) for text in part]
            yield dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                            "log_ratio", "base_failed", "kept"), zip(*rows)))

    return add_text_columns(docs, COLUMNS, compute, keep)


def judged(text: str, known: WordHashes, ratios: np.ndarray, lowest: float) -> tuple:
    data = text.encode()
    hashes = known.of(data.split())
    n_words = len(hashes)
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(hashes)
    ratio = float(ratios[buckets(hashes)].mean()) if n_words else 0.0
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    return (n_words, len(text) - spaces, symbols, len(lines) - len(set(lines)), repeats, ratio,
            failed, not failed and ratio >= lowest)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, score and keep decision of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return judge_quality(docs, trusted_documents(labels), ["doc_id"])
