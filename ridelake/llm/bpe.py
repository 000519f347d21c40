"""Byte-level BPE: encoding whole texts to token ids and decoding ids back to bytes.

A text is first cut into pre-tokens by a pattern, and each pre-token is encoded on its own. So a
very long text can be shared between tasks: it is cut into overlapping chunks, every chunk is
pre-tokenised in parallel, and neighbouring chunks are stitched where both see a pre-token start
at the same character. From such a place on, both see the same pre-tokens. The pieces between these
places are encoded in parallel and their ids put together in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import add_text_columns
from ridelake.sources.workspace import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-token pattern of the vocabulary above.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters per chunk of a long text, and how far a chunk reaches into the next one.
CHUNK = 1 << 16
OVERLAP = 512
# A match that ends this close to a chunk's end could be longer in the whole text.
MARGIN = 4

# The pattern steps back along a run of white space, and millions of characters are too deep for that.
LONG_WHITE = regex.compile(r"(?<!\s)\s{10000,}")

Describe = Callable[[tiktoken.Encoding, list[int]], tuple]


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a rank file (about 1 MB) that only the driver has to see."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=PRE_TOKENS, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, however long its runs of white space are.

    By the pattern such a run is one pre-token, but for its last character where more text follows.
    """
    ids, at = [], 0
    for run in LONG_WHITE.finditer(text) if len(text) >= 10000 else ():
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[at:run.start()]) + coder._encode_single_piece(text[run.start():end])
        at = end
    return ids + coder.encode_ordinary(text[at:]) if at else coder.encode_ordinary(text)


def ids_only(_: tiktoken.Encoding, ids: list[int]) -> tuple:
    return len(ids), ids


def digests(coder: tiktoken.Encoding, ids: list[int]) -> tuple:
    """Token count, SHA-256 of the comma-joined ids, and SHA-256 of the bytes they decode to."""
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(coder.decode_bytes(ids)).hexdigest())


def encode_texts(docs: DataFrame, ranks: Broadcast, keep: list[str], schema: str = "n_tokens long, ids array<int>",
                 describe: Describe = ids_only, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``keep`` columns of ``docs`` plus what ``describe`` makes of each text's token ids.

    Null and empty texts have no tokens. Texts longer than ``chunk`` characters are encoded in
    parallel pieces, each distinct one once; the ids equal those of the whole text.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def compute(texts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        coder = encoding(ranks.value)
        for part in texts:
            yield dict(zip(names, zip(*(describe(coder, encode(coder, t)) for t in part))))

    short = add_text_columns(docs.where(~long), schema, compute, keep)
    keep = short.columns[:-len(names)]
    key = F.sha2("text", 256).alias("__key")
    texts = docs.where(long).select(key, "text").dropDuplicates(["__key"])
    encoded = _described(_encoded_pieces(texts, ranks, chunk, overlap), ranks, schema, describe)
    pieced = docs.where(long).select(key, *[F.col(f"`{c}`") for c in keep]).join(encoded, "__key").drop("__key")
    return short.unionByName(pieced)


def chunk_starts(text: str, at: int, overlap: int, chunk: int) -> tuple[list[int], list[int]]:
    """Places in the whole text where pre-tokens start: in the chunk's head and in its tail, which
    are the parts it shares with its neighbours. ``at`` is the chunk's own place."""
    head, tail = [], []
    for match in regex.finditer(PRE_TOKENS, text):
        start = match.end()
        if start > len(text) - MARGIN:
            break
        if start < overlap:
            head.append(at + start)
        if start >= chunk:
            tail.append(at + start)
    return head, tail


def _encoded_pieces(texts: DataFrame, ranks: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """``__key, start, ids`` for pieces of ``texts (__key, text)`` that begin at pre-token starts."""
    chunks = (texts.select("__key", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))).alias("at"))
              .select("__key", "at", F.substring(F.col("text"), F.col("at") + 1, F.lit(chunk + overlap)).alias("text"))
              .repartition("__key", "at"))

    def find_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunk_starts(t, at, overlap, chunk)
                     for t, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("__key"), batch.column("at"),
                 *[pa.array(list(x), pa.list_(pa.int32())) for x in zip(*found)]],
                names=["__key", "at", "head", "tail"])

    starts = chunks.mapInArrow(find_starts, "__key string, at int, head array<int>, tail array<int>")
    before = F.lag("tail").over(Window.partitionBy("__key").orderBy("at"))
    met = starts.select("__key", "at", F.when(F.col("at") == 0, F.lit(0)).otherwise(
        F.array_min(F.array_intersect("head", before))).alias("cut"))
    # If two chunks never agree, as in a text without pre-token starts, the text stays in one piece.
    cuts = met.groupBy("__key").agg(F.array_sort(F.collect_set("cut")).alias("cuts"), F.count_if(F.col("cut").isNull()).alias("missed"))
    cuts = cuts.select("__key", F.when(F.col("missed") == 0, F.col("cuts")).otherwise(F.array(F.lit(0))).alias("cuts"))
    pieces = (texts.join(cuts, "__key").select("__key", "text", "cuts", F.posexplode("cuts").alias("i", "start"))
              .select("__key", "start", F.substring(
                  F.col("text"), F.col("start") + 1,
                  F.coalesce(F.get("cuts", F.col("i") + 1), F.length("text")) - F.col("start")).alias("text"))
              .repartition("__key", "start"))

    def compute(parts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        coder = encoding(ranks.value)
        for part in parts:
            yield {"ids": [encode(coder, t) for t in part]}

    return add_text_columns(pieces, "ids array<int>", compute, ["__key", "start"])


def _described(pieces: DataFrame, ranks: Broadcast, schema: str, describe: Describe) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("start", "ids")))
    whole = pieces.groupBy("__key").agg(F.flatten(F.transform(ordered, lambda p: p.ids)).alias("ids"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            rows = [describe(coder, ids) for ids in batch.column("ids").to_pylist()]
            if rows:
                arrays = [pa.array(list(c)) for c in zip(*rows)]
                arrays = [a.cast(pa.list_(pa.int32())) if pa.types.is_list(a.type) else a for a in arrays]
                yield pa.RecordBatch.from_arrays([batch.column("__key"), *arrays], names=["__key", *names])

    return whole.mapInArrow(run, f"__key string, {schema}")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return encode_texts(docs, share_vocabulary(spark, vocabulary_path()), ["doc_id"],
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
