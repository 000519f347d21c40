"""Implicit-feedback matrix factorisation of play counts (alternating least squares).

Training checkpoints its factor lineage into the session's checkpoint folder every few
iterations, so a lost executor replays a few iterations rather than the whole fit. Items
for users come from MLlib's blocked scoring, which keeps a bounded top-k per block instead of
materialising every user-item pair. Users for items are as exact, but only pairs that can matter
are scored (see :func:`top_matches`). The subset variants score only the listed users or items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sources.workspace import checkpoint_dir


def fit_als(spark: SparkSession, train: DataFrame, user: str = "user", item: str = "artist",
            rating: str = "playcount", rank: int = 10, reg: float = 0.1, alpha: float = 1.0,
            max_iter: int = 10, seed: int = 42) -> ALSModel:
    checkpoint_dir(spark)
    blocks = max(10, spark.sparkContext.defaultParallelism)
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, userCol=user, itemCol=item, ratingCol=rating, implicitPrefs=True, rank=rank,
              regParam=reg, alpha=alpha, maxIter=max_iter, seed=seed, checkpointInterval=5,
              coldStartStrategy="drop", nonnegative=False)
    return als.fit(train)


def _vectors(rows: pa.RecordBatch | pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and factor vectors of Arrow rows."""
    flat = np.asarray(pc.list_flatten(rows.column("features")), dtype=np.float64)
    return np.asarray(rows.column("id")), flat.reshape(-1, rank)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; zero vectors stay zero."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def _spread(points: np.ndarray, n: int) -> np.ndarray:
    """The zero vector and up to ``n`` of the points, each the farthest from those before it."""
    chosen = [np.zeros(points.shape[1])]
    gap = np.linalg.norm(points, axis=1)
    while len(chosen) <= n and gap.max() > 0:
        chosen.append(points[gap.argmax()])
        gap = np.minimum(gap, np.linalg.norm(points - chosen[-1], axis=1))
    return np.array(chosen)


def top_matches(queries: DataFrame, targets: DataFrame, k: int, cones: int = 256,
                query_rows: int = 20_000, target_rows: int = 50_000) -> DataFrame:
    """``query, rank, target, score``: each query's ``k`` targets of largest dot product, exactly.

    Both inputs hold ``id, features``. A query's length does not change the order of its targets, so
    queries are grouped into cones of similar direction. With centre c and radius r of a cone, and m
    the mean of k good targets for c, a target t is worth at most c(t - m) + r|t - m| more than m to
    any query of the cone. Targets for which that is less than what the k good ones are sure to reach
    are left out; all others are scored. The centres come from a bounded sample of the queries, which
    affects the time but not the result. Large cones are scored in parts of at most about
    ``query_rows`` by ``target_rows``.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(20_000).select("features").collect()
    if not sample:
        return queries.sparkSession.createDataFrame([], "query int, rank int, target int, score float")
    centres = _spread(_directions(np.array([r["features"] for r in sample], dtype=np.float64)), cones)
    n, rank = centres.shape
    row = "cone int, id int, features array<float>"

    def rows(cone: np.ndarray, at: np.ndarray, batch: pa.RecordBatch, **more: np.ndarray) -> pa.RecordBatch:
        columns = {"cone": pa.array(cone, pa.int32()), "id": batch.column("id").take(pa.array(at)),
                   "features": batch.column("features").take(pa.array(at))}
        return pa.RecordBatch.from_pydict(columns | {name: pa.array(v) for name, v in more.items()})

    def nearest_cone(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = _directions(_vectors(batch, rank)[1])
            cone = (d @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            yield rows(cone, np.arange(len(d)), batch, distance=np.linalg.norm(d - centres[cone], axis=1))

    def good_targets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _vectors(batch, rank)[1] @ centres.T
            best = np.argsort(-scores, axis=0, kind="stable")[:k]
            yield rows(np.tile(np.arange(n), len(best)), best.ravel(), batch,
                       value=np.take_along_axis(scores, best, 0).ravel())

    grouped = queries.select("id", "features").mapInArrow(nearest_cone, f"{row}, distance double")
    targets = targets.select("id", "features")
    radius, n_queries = np.zeros(n), np.zeros(n, dtype=int)
    for r in grouped.groupBy("cone").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        # The margin is for rounding; queries that are zero need none.
        radius[r["cone"]], n_queries[r["cone"]] = r["radius"] + (1e-7 if r["cone"] else 0), r["n"]
    best_first = Window.partitionBy("cone").orderBy(F.desc("value"), "id")
    good = (targets.mapInArrow(good_targets, f"{row}, value double")
            .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k).orderBy("cone", "place").collect())
    if not good:
        return queries.sparkSession.createDataFrame([], "query int, rank int, target int, score float")
    vectors = np.array([r["features"] for r in good], dtype=np.float64).reshape(n, -1, rank)
    mean = vectors.mean(1)
    apart = vectors - mean[:, None]
    sure = (np.einsum("ckd,cd->ck", apart, centres) - radius[:, None] * np.linalg.norm(apart, axis=2)).min(1)
    # To a query that is zero all targets are equal.
    any_k = [r["id"] for r in good if r["cone"] == 0]

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = _vectors(batch, rank)
            gap = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (mean ** 2).sum(1) - 2 * (x @ mean.T), 1e-14))
            keep = x @ centres.T - (mean * centres).sum(1) + radius * gap > sure
            keep[:, 0] |= np.isin(ids, any_k)
            at, cone = np.nonzero(keep & (n_queries > 0))
            yield rows(cone, at, batch)

    def score(q: pa.Table, t: pa.Table) -> pa.Table:
        (q_ids, x), (t_ids, y) = _vectors(q, rank), _vectors(t, rank)
        found = [(q_ids[:0], t_ids[:0], np.zeros(0, np.float32))]
        step = max(1, 2_000_000 // max(1, len(y)))
        for i in range(0, len(x) if len(y) else 0, step):
            scores = x[i:i + step] @ y.T
            best = np.argpartition(-scores, min(k, len(y)) - 1, axis=1)[:, :k]
            # Added up in order and in single precision, so that scores do not depend on how rows are dealt.
            exact = np.cumsum(x[i:i + step, None].astype(np.float32) * y[best].astype(np.float32), axis=2)[..., -1]
            found.append((np.repeat(q_ids[i:i + step], best.shape[1]), t_ids[best].ravel(), exact.ravel()))
        return pa.table(dict(zip(("query", "target", "score"), map(np.concatenate, zip(*found)))))

    reachable = targets.mapInArrow(candidates, row)
    parts = [(r["cone"], 1 + int(n_queries[r["cone"]]) // query_rows, 1 + r["count"] // target_rows)
             for r in reachable.groupBy("cone").count().collect()]
    parts = F.broadcast(queries.sparkSession.createDataFrame(parts, "cone int, q_parts int, t_parts int"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other side."""
        return side.join(parts, "cone").select(
            "cone", F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other), "id", "features")

    keys = ["cone", "q", "t"]
    scored = dealt(grouped, "q", "t").groupBy(*keys).cogroup(dealt(reachable, "t", "q").groupBy(*keys)).applyInArrow(
        score, "query int, target int, score float")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "target"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("query", "rank", "target", "score")


def top_items(model: ALSModel, k: int = 5, users: DataFrame | None = None) -> DataFrame:
    """``user, rank, artist, score`` for every user (or only the given users)."""
    recs = model.recommendForAllUsers(k) if users is None else model.recommendForUserSubset(users, k)
    flat = recs.select(model.getUserCol(), F.posexplode("recommendations").alias("pos", "r"))
    return flat.select(
        model.getUserCol(), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"r.{model.getItemCol()}").alias(model.getItemCol()), F.col("r.rating").cast("float").alias("score"))


def top_users(model: ALSModel, k: int = 5, items: DataFrame | None = None) -> DataFrame:
    """``artist, rank, user, score`` for every item (or only the given items)."""
    item, wanted = model.getItemCol(), model.itemFactors
    if items is not None:
        wanted = wanted.join(items.select(F.col(item).alias("id")), "id", "left_semi")
    return top_matches(wanted, model.userFactors, k).toDF(item, "rank", model.getUserCol(), "score")


def rmse(model: ALSModel, pairs: DataFrame, rating: str = "playcount") -> tuple[int, float | None]:
    """Rows scored (unseen users and items dropped) and RMSE of predicted preference vs rating."""
    scored = model.transform(pairs)
    n = scored.count()
    if n == 0:
        return 0, None
    ev = RegressionEvaluator(labelCol=rating, predictionCol="prediction", metricName="rmse")
    return n, float(ev.evaluate(scored.withColumn(rating, F.col(rating).cast("double"))))


def factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """User and item factor tables (``id, features``)."""
    return model.userFactors, model.itemFactors
