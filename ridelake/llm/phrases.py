"""Phrases of two to five words that occur together far more often than their parts suggest.

Every word of the corpus starts a suffix, of which at most five words matter. Suffixes are routed to
tasks by their leading word, so that a task holds all that begin alike. There a multikey quicksort
splits pointers to them three ways, word by word: the size of a part with equal words is the number
of times that phrase occurs, and parts below the least frequency are abandoned unsorted.

Three things keep the routed data small without changing a count. A first pass counts pairs of
neighbouring words, and suffixes end before a pair that is too rare to be part of any result. Equal
suffixes of a stretch of text travel once, with their number. Where more suffixes share a leading
word than one task should hold, they are routed by two leading words, and so on.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import SLICE_ROWS, checkpointed
from ridelake.llm.words import mixed
from ridelake.sources.workspace import table_path

LONGEST = 5
# Words that a task looks at together.
STRETCH = 2_000_000
# Distinct suffixes that a task sorts together, on average and at most.
SORTED, MOST_SORTED = 100_000, 300_000
# Bits that mark frequent pairs (8 MB). Pairs that share a bit with one only cost some work.
SLOTS = 1 << 26

# Punctuation and line ends cut a text into pieces; byte 255 never occurs in UTF-8.
CUTS = b".,;:!?\n\v\f\r"
CUT = b"\xff"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + CUTS, string.ascii_lowercase.encode() + b" " + CUT * len(CUTS))


class Stretch:
    """Numbered words of neighbouring texts, by language; number 0 is a cut."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {CUT: 0}
        self.ids: dict[str, list[np.ndarray]] = {}
        self.size = 0

    def add(self, lang: str, texts: list[str]) -> None:
        numbers = self.words
        for text in texts:
            found = (text.encode().translate(PLAIN) + CUT).replace(CUT, b" \xff ").split()
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found))
            self.ids.setdefault(lang, []).append(ids)
            self.size += len(ids)

    def pairs(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """``lang``, its word numbers, and a hash for each word with the next one, 0 at a cut."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        for lang, parts in self.ids.items():
            ids = np.concatenate(parts)
            own = hashes[ids]
            pair = mixed(own[:-1] * np.uint64(3) + own[1:] + np.uint64(xxhash.xxh3_64_intdigest(lang)))
            yield lang, ids, np.where((ids[:-1] > 0) & (ids[1:] > 0), pair, np.uint64(0))


def stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Stretch]:
    now = Stretch()
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS).to_pydict()
            for lang, text in zip(part["lang"], part["text"]):
                now.add(lang, [text])
            if now.size >= size:
                yield now
                now = Stretch()
    if now.size:
        yield now


def frequent_pairs(docs: DataFrame, least: int, stretch: int = STRETCH) -> Broadcast:
    """One bit per slot: set if a pair of neighbouring words with that hash occurs ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in stretches(batches, stretch):
            for _, _, pairs in part.pairs():
                pair, count = np.unique(pairs[pairs > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(count)], names=["pair", "n"])

    slot = F.col("pair").bitwiseAND(F.lit(SLOTS - 1))
    chunks = (docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .groupBy(F.shiftright(slot, 15).alias("chunk"))
              .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")))
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for row in chunks.toLocalIterator():  # at most 2048 rows of 4 KB
        bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def suffixes(docs: DataFrame, frequent: Broadcast, stretch: int = STRETCH) -> DataFrame:
    """``lang, words, n``: up to five words from each word on, ending before a rare pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for part in stretches(batches, stretch):
            names = list(part.words)
            for lang, ids, pairs in part.pairs():
                slot = (pairs & np.uint64(SLOTS - 1)).astype(np.int64)
                on = np.append((pairs > 0) & (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0), False)
                alone = np.bincount(ids[~on], minlength=1)
                alone[0] = 0
                single = np.flatnonzero(alone)
                at = np.flatnonzero(on)
                rows, going = np.zeros((len(at), LONGEST), np.int32), np.ones(len(at), bool)
                for k in range(LONGEST):
                    rows[going, k] = ids[at[going] + k]
                    going[going] = on[at[going] + k]
                rows = rows[np.lexsort(rows.T[::-1])]
                first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1))) if len(rows) else at
                words = [names[i] for i in single] + [b" ".join([names[i] for i in row if i]) for row in rows[first].tolist()]
                count = np.concatenate([alone[single], np.diff(np.append(first, len(rows)))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string()), pa.array(count.astype(np.int64))],
                    names=["lang", "words", "n"])

    return docs.mapInArrow(run, "lang string, words string, n long")


def equal_parts(words: np.ndarray, weight: np.ndarray, least: int, whole: int = 1) -> list[tuple[int, int, int]]:
    """``row, length, count`` of every run of leading words that ``least`` or more rows share.

    A multikey quicksort of pointers to the rows of ``words``, where -1 stands after a row's last
    word. Rows count ``weight`` times. Runs of fewer than ``whole`` words are reported at any count.
    """
    parts, left = [], [(np.arange(len(words)), 0)]
    while left:
        rows, depth = left.pop()
        enough = least if depth + 1 >= whole else 1
        if weight[rows].sum() < enough:
            continue
        value = words[rows, depth]
        pivot = value[len(value) // 2]
        left += [(rows[value < pivot], depth), (rows[value > pivot], depth)]
        same = rows[value == pivot]
        count = int(weight[same].sum())
        if pivot >= 0 and count >= enough:
            parts.append((int(same[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                left.append((same, depth + 1))
    return parts


def routed(found: DataFrame, average: int, most: int) -> DataFrame:
    """``found`` with ``depth, route``: suffixes that share ``depth`` leading words share a route."""
    def leading(k: int) -> Column:
        return F.substring_index("words", " ", k)

    buckets = found.count() // average + 1
    rows = found.select("lang", "words", "n", F.lit(1).alias("depth"), F.pmod(F.xxhash64("lang", leading(1)), F.lit(buckets)).alias("route"))
    for k in range(1, LONGEST):
        heavy = checkpointed(rows.where(F.col("depth") == k).groupBy(F.col("lang").alias("heavy_lang"), leading(k).alias("head"))
                             .agg(F.count("*").alias("size")).where(F.col("size") > most))
        if heavy.isEmpty():
            break
        # Fewer than one in ``most`` rows gives a heavy head.
        rows = rows.join(F.broadcast(heavy), (F.col("depth") == k) & (F.col("lang") == F.col("heavy_lang")) & (leading(k) == F.col("head")), "left")
        dealt = F.xxhash64("lang", "head", F.pmod(F.xxhash64(leading(k + 1)), F.ceil(F.col("size") / average)))
        rows = rows.select("lang", "words", "n", F.when(F.col("size").isNull(), F.col("depth")).otherwise(k + 1).alias("depth"),
                           F.when(F.col("size").isNull(), F.col("route")).otherwise(dealt).alias("route"))
    return rows


def phrase_counts(found: DataFrame, least: int, average: int = SORTED, most: int = MOST_SORTED) -> DataFrame:
    """``lang, phrase, n`` for every phrase of one to five words with ``n >= least``, from ``suffixes``."""

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        split = pc.split_pattern(table.column("words").combine_chunks(), " ")
        codes = split.flatten().dictionary_encode()
        sizes = pc.list_value_length(split).to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        words = np.full((len(sizes), LONGEST + 1), -1, np.int64)
        words[:, 0] = table.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
        words[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = codes.indices.to_numpy()
        # The language comes before the first word.
        whole = table.column("depth")[0].as_py() + 1
        parts = [p for p in equal_parts(words, table.column("n").to_numpy(), least, whole) if p[1] > 1]
        names, langs = codes.dictionary.to_pylist(), table.column("lang")
        return pa.table({"lang": pa.array([langs[i].as_py() for i, _, _ in parts], pa.string()),
                         "phrase": pa.array([" ".join([names[c] for c in words[i, 1:k]]) for i, k, _ in parts], pa.string()),
                         "n": pa.array([n for _, _, n in parts], pa.int64())})

    counted = routed(found, average, most).groupBy("depth", "route").applyInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score_phrases(counts: DataFrame, sizes: DataFrame, best: int, percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``best`` phrases.

    ``counts`` has ``lang, phrase, n`` for phrases of one word or more, ``sizes`` the words per ``lang``.
    """
    words = F.split("phrase", " ")
    cuts = (counts.withColumn("words", words).where(F.size("words") > 1)
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")))
    tail = F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"), tail.alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    sizes = sizes.select("lang", F.col("n").alias("n"))
    exact = F.expr("(1000 * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))) DIV (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase is at least as frequent as any longer one around it, so one word more is enough to look at.
    around = (counts.withColumn("words", words).where(F.size("words") > 2)
              .select("lang", "n", F.explode(F.array(
                  F.array_join(F.slice("words", 1, F.size("words") - 1), " "),
                  F.array_join(F.slice("words", 2, F.size("words")), " "))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_phrases(docs: DataFrame, least: int = 100, best: int = 2000, stretch: int = STRETCH,
                 average: int = SORTED, most: int = MOST_SORTED) -> DataFrame:
    """The ``best`` phrases of each language in ``docs (text, lang)`` that occur ``least`` times.

    A-Z are lower-cased, and phrases do not cross punctuation or line ends. A phrase's score is
    ``1000 * a * n / (l * r)``, rounded down, for its own count ``a``, the counts ``l`` and ``r`` of its two
    parts and all ``n`` words, at the cut where that is lowest. Phrases that occur only inside a
    longer one are left out. Null texts are empty, a null language is ``und``, and repeated rows count.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = checkpointed(suffixes(docs, frequent_pairs(docs, least, stretch), stretch))
    counts = checkpointed(phrase_counts(found, least, average, most))
    return score_phrases(counts, found.groupBy("lang").agg(F.sum("n").alias("n")), best)


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language among all documents."""
    return mine_phrases(spark.read.parquet(table_path(sf_dir, "documents"))).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
