"""From raw documents to token ids: each stage reads what the stage before it wrote.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of ``documents``, and
returns a DataFrame with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bpe import encode_texts, share_vocabulary, vocabulary_path
from ridelake.llm.frames import checkpointed, shielded
from ridelake.llm.mixing import mix_sources, word_count
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.quality_rules import judge_quality, trusted_documents
from ridelake.llm.secret_scan import redact
from ridelake.sources.workspace import output_path, table_path

# Weights of the sources in the mix, taken in turn in the order of their names.
SOURCE_WEIGHTS = [1, 2, 3]


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    plain, restore = shielded(docs, ["doc_id", "text"])
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return restore(judge_quality(plain, trusted_documents(labels), plain.columns).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    ids = checkpointed(near_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id")).count())
    kept = docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")
    repeated = not ids.where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: left out, once, or in up to three copies."""
    plain, restore = shielded(docs, ["doc_id", "source"])
    text = plain.columns[docs.columns.index("text")]
    keep = tuple(c for c in plain.columns if c not in ("doc_id", "source"))
    mixed = mix_sources(plain.withColumn("size", word_count(text)), SOURCE_WEIGHTS, keep)
    return restore(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of each document of the mix."""
    return encode_texts(docs, share_vocabulary(spark, vocabulary_path()), ["doc_id"])


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Every run writes to a new folder beside the checkpoints."""
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
