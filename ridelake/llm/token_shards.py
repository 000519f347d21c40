"""Training data as fixed-length token sequences in a shuffled order that is never sorted by chance.

Texts are encoded, joined with a separator and cut into sequences of equal length. A keyed Feistel
network permutes the sequence numbers: each sequence gets its own slot in the training order,
without a table of random numbers. Slots outside the range are permuted again until they fall
inside (cycle-walking). Each range of slots is one partition, and so one shard of fixed stride: a
reader that stopped at slot ``n`` goes on in shard ``n // SHARD_SEQUENCES``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bpe import encode, encoding, share_vocabulary, vocabulary_path
from ridelake.llm.frames import SLICE_ROWS
from ridelake.llm.words import mixed
from ridelake.sources.workspace import output_path, table_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
KEY = 1
ROUNDS = 4


def permuted(index: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number below ``count``; a one-to-one mapping for every key."""
    half = max(1, (int(count - 1).bit_length() + 1) // 2)
    mask, half = np.uint64((1 << half) - 1), np.uint64(half)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> half, value[todo] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right + np.uint64((key * ROUNDS + turn) << 32)) & mask)
        value[todo] = (left << half) | right
        todo = value >= count
    return value.astype(np.int64)


def pack(docs: DataFrame, ranks: Broadcast, length: int) -> DataFrame:
    """``part, number, doc_ids, tokens``: each task's texts as sequences of ``length`` tokens.

    Every text is followed by the separator, the first id after the vocabulary; the last sequence of
    a task is filled up with it. Tokens are unsigned 16-bit numbers, low byte first. ``doc_ids``
    lists the documents in a sequence in order; null and empty texts are only a separator.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = encoding(ranks.value), TaskContext.get().partitionId(), 0
        end = np.array([coder.n_vocab], np.uint16)
        tokens, owners, ends = np.zeros(0, np.uint16), [], np.zeros(0, np.int64)

        def cut(count: int) -> pa.RecordBatch:
            first = np.searchsorted(ends, np.arange(count) * length, side="right")
            last = np.searchsorted(ends, np.arange(1, count + 1) * length, side="left")
            rows = tokens[:count * length].astype("<u2").reshape(count, length)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part, np.int32)), pa.array(np.arange(number, number + count)),
                 pa.array([owners[a:b + 1] for a, b in zip(first, last)], pa.list_(pa.int64())),
                 pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["part", "number", "doc_ids", "tokens"])

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS).to_pydict()
                found = [np.concatenate([np.array(encode(coder, t or ""), np.uint16), end])
                         for t in rows["text"]]
                ends = np.concatenate([ends, len(tokens) + np.cumsum([len(f) for f in found])])
                tokens, owners = np.concatenate([tokens, *found]), owners + rows["doc_id"]
                if count := len(tokens) // length:
                    yield cut(count)
                    done = int(np.searchsorted(ends, count * length, side="right"))
                    tokens, owners, ends = tokens[count * length:], owners[done:], ends[done:] - count * length
                    number += count
        if len(tokens):
            tokens = np.concatenate([tokens, np.repeat(end, length - len(tokens))])
            yield cut(1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "part int, number long, doc_ids array<long>, tokens binary")


def training_order(docs: DataFrame, ranks: Broadcast, length: int = SEQUENCE_TOKENS,
                   per_shard: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """``slot, shard, position, doc_ids, tokens``: all sequences, one partition per shard, by slot.

    Written as Parquet, every shard is one file with ``per_shard`` rows of equal size (the last may
    hold fewer). Repeated rows are packed each; an empty table gives no sequences.
    """
    spark = docs.sparkSession
    # The packed sequences are written first, so numbering them cannot change if a task is rerun.
    path = output_path(spark, "packed", uuid.uuid4().hex)
    pack(docs, ranks, length).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema("part int, number long, doc_ids array<long>, tokens binary").parquet(path)
    counts = sorted(packed.groupBy("part").count().collect())  # one row per task that packed texts
    total = sum(n for _, n in counts)
    starts = np.cumsum([0] + [n for _, n in counts])
    first = F.broadcast(spark.createDataFrame(
        [(part, int(start)) for (part, _), start in zip(counts, starts)], "part int, first long"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    placed = packed.join(first, "part").withColumn("slot", slot(F.col("first") + F.col("number")))
    placed = placed.select("slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"),
                           (F.col("slot") % per_shard).cast("int").alias("position"), "doc_ids", "tokens")
    return placed.repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("slot")


def read_from(spark: SparkSession, path: str, slot: int) -> DataFrame:
    """Written shards from ``slot`` on, in order; earlier files are skipped by their statistics."""
    return spark.read.parquet(path).where(F.col("slot") >= slot).orderBy("slot")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences in training order."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return training_order(docs, share_vocabulary(spark, vocabulary_path()))
