"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A document's expected number of copies
rises slowly with its length and is scaled so that its source meets the target. The whole part of
that number is certain: so many copies are taken of every such document. The remainder is the
document's inclusion probability: documents are ranked by random odds divided by inclusion odds,
and taken in that order until the source's target is met. The random numbers are hashes of the
documents, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import checkpointed
from ridelake.sources.workspace import table_path

MOST_COPIES = 3
SEED = 20
# Ranks are first counted in so many bins per source; only the bin where a target is met is sorted.
BINS = 1 << 14
# Plans of up to so many sources (some 100 MB) are sent to every executor; more are joined by a shuffle.
SHARED_SOURCES = 1_000_000


@dataclass(frozen=True)
class SourcePlan:
    source: str | None
    size: int
    target: float
    scale: float  # copies per unit of a document's weight


def targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a full source cannot take is shared out again by weight among the others.
    """
    found, left = [0.0] * len(sizes), float(sum(sizes))
    weight = float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        found[i] = min(float(most * sizes[i]), left * weights[i] / weight)
        left -= found[i]
        weight -= weights[i]
    return found


def copy_scale(by_weight: dict[int, int], target: float, most: int = MOST_COPIES) -> float:
    """The factor with which copies ``min(most, factor * weight)`` add up to ``target`` words."""
    left, load = target, float(sum(w * s for w, s in by_weight.items()))
    for weight, size in sorted(by_weight.items(), reverse=True):
        if load <= 0 or left * weight / load <= most:
            break
        left -= most * size
        load -= weight * size
    return left / load if load > 0 else float(most)


def length_weight(size: Column) -> Column:
    """4 for empty and one-word texts, one more for each doubling of the length."""
    return (F.floor(F.log2(F.greatest(size, F.lit(1)))) + 4).cast("int")


def plan_sources(sized: DataFrame, source_weights: list[float]) -> list[SourcePlan]:
    """One plan per source. Reads one row per source and length class, never documents.

    Sources take the weights in turn, in the order of their names, null last.
    """
    sums: dict[str | None, dict[int, int]] = {}
    for row in sized.groupBy("source", "weight").agg(F.sum("size").alias("size")).collect():
        sums.setdefault(row["source"], {})[row["weight"]] = row["size"]
    names = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = [sum(sums[s].values()) for s in names]
    wanted = targets(sizes, [source_weights[i % len(source_weights)] for i in range(len(names))])
    return [SourcePlan(s, size, target, copy_scale(sums[s], target))
            for s, size, target in zip(names, sizes, wanted)]


def mix_sources(docs: DataFrame, source_weights: list[float], keep: tuple[str, ...] = (),
                seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` and the ``keep`` columns, one row per document.

    ``docs`` has ``doc_id, source, size``; null sizes count as 0, null sources are one source, and
    repeated rows are documents of their own. A document without words gets no copy.
    """
    # Hashing id and size gives each document its random number, a multiple of 2^-52 inside (0, 1).
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", "doc_id", "size"), 12) + 0.5) / float(1 << 52)
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    full = docs.select("doc_id", "source", size.alias("size"), *keep).withColumns(
        {"weight": length_weight(F.col("size")), "draw": draw})
    sized = checkpointed(full.drop(*keep))
    plans = plan_sources(sized, source_weights)
    plan = docs.sparkSession.createDataFrame(
        [(p.source, p.size, p.target, p.scale) for p in plans],
        "plan_source string, source_size long, target double, scale double")

    def per_source(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if len(plans) <= SHARED_SOURCES else rows

    expected = F.least(F.lit(float(MOST_COPIES)), F.col("scale") * F.col("weight"))
    chance = F.col("expected") - F.col("certain")
    rank = (F.col("draw") / (1 - F.col("draw"))) / (chance / (1 - chance))

    def ranked(df: DataFrame) -> DataFrame:
        return (df.join(per_source(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
                .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
                .withColumn("certain", F.floor("expected"))
                .withColumn("rank", F.when(chance > 0, rank))
                .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))

    # Words of each bin, added up in rank order; the target is met inside one bin of each source.
    order = Window.partitionBy("source").orderBy(F.col("bin").asc_nulls_first())
    bins = (ranked(sized).groupBy("source", "bin").agg(
                F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("certain_words"),
                F.first("target").alias("target"))
            .withColumn("open", F.col("target") - F.sum("certain_words").over(Window.partitionBy("source")))
            .withColumn("before", F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("words")))
                                             .over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .where("bin is not null and before < open and before + words >= open")
            .select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), F.col("open") - F.col("before")))
    cut = {row[0]: (row[1], row[2]) for row in bins.collect()}
    cuts = docs.sparkSession.createDataFrame(
        [(p.source, *cut.get(p.source, (BINS + 1, 0.0))) for p in plans],
        "cut_source string, cut_bin long, room double")
    placed = ranked(full if keep else sized).join(per_source(cuts), F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")
    in_cut = F.coalesce(F.col("bin") == F.col("cut_bin"), F.lit(False))
    kept = ["doc_id", "source", "size", "source_size", "target", *keep]
    sure = placed.where(~in_cut).select(*kept, (F.col("certain") + F.coalesce(
        (F.col("bin") < F.col("cut_bin")).cast("long"), F.lit(0))).alias("copies"))
    # The document that crosses the target is taken if that brings the source closer to it.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    last = placed.where(in_cut).withColumn("so_far", so_far).select(*kept, (F.col("certain") + (
        F.col("so_far") - F.col("size") / 2 <= F.col("room")).cast("long")).alias("copies"))
    return sure.unionByName(last)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document when the sources, by name, weigh 1, 2, 3 in turn."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    mixed = mix_sources(docs.select("doc_id", "source", word_count().alias("size")), [1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
