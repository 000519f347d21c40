"""Approximate nearest neighbours with a forest of random-projection trees.

The planes of the trees are fitted on a bounded sample; every vector is then placed in one leaf of
each tree. A query walks all trees at once through one priority queue, always following the branch
that its vector is least far on the wrong side of, until it has visited enough leaves. The
candidates in those leaves are ranked by exact cosine. How many leaves are enough is measured on the
sample, so clustered vectors cost little and scattered ones still reach the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.frames import checkpointed
from ridelake.sources.workspace import table_path

TREES = 6
LEAF_VECTORS = 800
# Share of the sample's true neighbours that the visited leaves must hold.
RECALL = 0.98
# Vectors of one leaf that are compared in one task; larger leaves are shared out.
PART_VECTORS = 20_000
# Scores that a task holds at a time.
SCORES = 4_000_000
# Vectors on which planes are fitted; with fewer than SPLIT of them a node is not split again.
SAMPLE = 20_000
SPLIT = 12


@dataclass
class Forest:
    """Full binary trees: planes by (tree, node) as normal and offset, children 2i + 1 and 2i + 2."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def inner(self) -> int:
        return self.normals.shape[1]

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(x), len(self.normals)), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < self.inner:
                node = 2 * node + 1 + (np.einsum("ij,ij->i", x, normals[node]) > offsets[node])
            found[:, tree] = node
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The ``leaves`` most promising ``(tree, leaf)`` over all trees, through one queue."""
        margins = self.normals @ vector - self.offsets
        queue, found = [(0.0, tree, 0) for tree in range(len(self.normals))], []
        while queue and len(found) < leaves:
            wrong, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree, node]
                right = margin > 0
                heapq.heappush(queue, (max(wrong, abs(margin)), tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            found.append((tree, node))
        return found


def fit_forest(sample: np.ndarray, vectors: int, trees: int = TREES, seed: int = 7) -> Forest:
    """Planes that halve the sample until leaves hold about ``LEAF_VECTORS`` of all vectors."""
    depth = int(np.ceil(np.log2(max(1, vectors / LEAF_VECTORS))))
    depth = max(0, min(depth, int(np.log2(max(1, len(sample) / SPLIT)))))
    inner, random = 2**depth - 1, np.random.default_rng(seed)
    forest = Forest(np.zeros((trees, inner, sample.shape[1]), np.float32), np.zeros((trees, inner), np.float32))
    for tree in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(inner):
            own = rows.pop(node)
            # The plane between the means of two random handfuls follows the data better than noise.
            normal = random.normal(size=sample.shape[1])
            if len(own) > 1:
                some = random.permutation(own)[:10]
                spread = sample[some[::2]].mean(0) - sample[some[1::2]].mean(0)
                normal = spread if np.abs(spread).sum() > 1e-6 else normal
            normal = (normal / np.linalg.norm(normal)).astype(np.float32)
            side = sample[own] @ normal
            offset = np.float32(np.median(side)) if len(own) else np.float32(0)
            forest.normals[tree, node], forest.offsets[tree, node] = normal, offset
            rows[2 * node + 1], rows[2 * node + 2] = own[side <= offset], own[side > offset]
    return forest


def leaves_needed(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """Leaves that a search must visit to find ``recall`` of the true neighbours within the sample."""
    trees, every = len(forest.normals), len(forest.normals) * (forest.inner + 1)
    at, needed = forest.leaves(sample), []
    for i in range(min(queries, len(sample))):
        score = sample @ sample[i]
        score[i] = -np.inf
        order = np.empty((trees, 2 * forest.inner + 1), np.int64)
        for turn, (tree, leaf) in enumerate(forest.search(sample[i], every)):
            order[tree, leaf] = turn + 1
        for j in np.argsort(-score)[:min(k, len(sample) - 1)]:
            needed.append(order[np.arange(trees), at[j]].min())
    return int(np.quantile(needed, recall, method="higher")) if needed else every


def usable(vector: str) -> Column:
    """False for vectors that are null, zero, or hold a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def best_of(
    y: np.ndarray, x: np.ndarray, ids: np.ndarray, owner: np.ndarray, search: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``search``, id and cosine of the ``k`` nearest of ``x`` to each of ``y``, ties to the smaller id.

    ``ids`` are those of ``x[owner]``, at least one for each row of ``x``.
    """
    rough = y @ x.T
    # A matrix product rounds equal pairs differently by place, so the choice has some slack and the
    # scores of the chosen are computed pair by pair.
    last = np.partition(rough, -k, axis=1)[:, -k] if k < len(x) else np.full(len(y), -np.inf)
    near = rough >= last[:, None] - 1e-9
    row, at = np.nonzero(near[:, owner])
    score = np.einsum("ij,ij->i", y[row], x[owner[at]])
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return search[row[kept]], ids[at[kept]], score[kept]


def nearest(vectors: DataFrame, queries: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows of ``vectors (vec_id, embedding)`` that
    ``queries`` selects, the ``k`` nearest others found, ties to the smaller id.

    Unusable vectors (see :func:`usable`) and those of another length than most take no part.
    Repeated rows count once; a row is never its own neighbour, nor is one with the same id.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable("embedding")).distinct()
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["n"])
    # Equal vectors are searched for and found as one. Only the k + 1 smallest of their ids can be
    # among any query's k nearest, so large groups of copies stay small.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = checkpointed(rows.withColumn("n", first).where(F.col("n") <= k + 1)
                            .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow()
    known = unit(matrix(sample.column("embedding").combine_chunks()))
    forest = fit_forest(known, distinct.count())
    leaves = leaves_needed(forest, known, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = shared.value.leaves(unit(matrix(batch.column("embedding"))))
            for tree in range(at.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), tree, np.int32)), pa.array(at[:, tree]), *batch.columns],
                    names=["tree", "leaf", *batch.schema.names])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = [shared.value.search(v, leaves) for v in unit(matrix(batch.column("embedding")))]
            row = pa.array(np.repeat(np.arange(len(visited)), [len(v) for v in visited]))
            tree, leaf = zip(*(pair for v in visited for pair in v)) if visited else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree, pa.int32()), pa.array(leaf, pa.int64()), *(c.take(row) for c in batch.columns)],
                names=["tree", "leaf", *batch.schema.names])

    kind = vectors.schema["embedding"].dataType.simpleString()
    wanted = rows.where(queries).select("vec_id", "embedding")
    # Searches go by number, so that what is found need not carry the vector searched for.
    searches = checkpointed(wanted.groupBy("embedding").count().select(
        F.monotonically_increasing_id().alias("search"), "embedding"))
    placed = distinct.mapInArrow(place, f"tree int, leaf long, embedding {kind}, ids array<long>")
    visits = searches.mapInArrow(visit, f"tree int, leaf long, search long, embedding {kind}")
    # A leaf that holds many vectors is cut into parts, and its queries go to each of them.
    parts = F.broadcast(placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts")))
    placed = placed.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts"))).drop("parts")
    visits = (visits.join(parts, ["tree", "leaf"])
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))

    def rank(asked: pa.Table, there: pa.Table) -> pa.Table:
        """Exact cosines between a leaf's queries and vectors; each query keeps its k + 1 best."""
        found = []
        if asked.num_rows and there.num_rows:
            ids = there.column("ids").combine_chunks()
            flat, owner = ids.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(ids.offsets.to_numpy()))
            x = unit(matrix(there.column("embedding").combine_chunks()))
            y = unit(matrix(asked.column("embedding").combine_chunks()))
            search = asked.column("search").to_numpy()
            for start in range(0, len(y), step := max(1, SCORES // len(x))):
                found.append(best_of(y[start:start + step], x, flat, owner, search[start:start + step], k + 1))
        search, vec, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
        return pa.table({"search": pa.array(search, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    scored = (visits.groupBy("tree", "leaf", "part").cogroup(placed.groupBy("tree", "leaf", "part"))
              .applyInArrow(rank, "search long, vec_id long, score double"))
    best = scored.groupBy("search", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    pairs = (wanted.withColumnRenamed("vec_id", "query_id").join(searches, "embedding").drop("embedding")
             .join(best, "search").where("query_id <> vec_id")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.withColumn("rank", place_of).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
