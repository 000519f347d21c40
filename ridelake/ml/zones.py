"""A tree of zones by repeated splits into two, for all zones of a level at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sources.workspace import checkpoint_dir

ROUNDS = 200
# A zone is settled once its centres move less than this; in degrees about a metre.
SETTLED = 1e-5


def split_level(points: DataFrame, x: str, y: str, first: int) -> DataFrame:
    """``points`` with each ``zone`` from ``first`` on split into ``2 * zone`` and ``2 * zone + 1`` by two-means.

    Every round is one aggregation over the points. A zone starts from halves on either side of its
    mean, along the axis on which it is wider, and rounds go on until the centres settle. Zones whose
    points are all equal stay as they are.
    """
    wide = points.where(F.col("zone") >= first).groupBy("zone").agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
                                      (F.min(F.struct(x, y)) != F.max(F.struct(x, y))).alias("varied"))
    centres = {}
    for r in wide.where("varied").collect():  # one row per zone of the level
        dx, dy = (r["sx"], 0.0) if r["sx"] >= r["sy"] else (0.0, r["sy"])
        centres[r["zone"]] = (r["mx"] - dx, r["my"] - dy, r["mx"] + dx, r["my"] + dy)

    def split(found: dict[int, tuple]) -> DataFrame:
        both = F.create_map(*[c for z, at in found.items() for c in (F.lit(z), F.array(*map(F.lit, at)))])[F.col("zone")]

        def distance(i: int) -> Column:
            return (F.col(x) - both[i]) ** 2 + (F.col(y) - both[i + 1]) ** 2

        side = (distance(2) < distance(0)).cast("int")
        return points.withColumn("zone", F.when(both.isNull(), F.col("zone")).otherwise(2 * F.col("zone") + side))

    moving = dict(centres)
    for _ in range(ROUNDS):
        if not moving:
            break
        halves = {r["zone"]: (r["mx"], r["my"]) for r in split(moving).where(F.col("zone").isin(
            [2 * z + s for z in moving for s in (0, 1)])).groupBy("zone").agg(F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()}
        new = {z: (*halves[2 * z], *halves[2 * z + 1]) for z in moving}
        moving = {z: c for z, c in new.items() if max(abs(a - b) for a, b in zip(c, centres[z])) > SETTLED}
        centres |= new
    return split(centres) if centres else points


def zone_tree(points: DataFrame, x: str, y: str, levels: int) -> tuple[DataFrame, DataFrame]:
    """Points with their lowest ``zone``, and ``zone, parent, level, points, x, y`` of every zone."""
    checkpoint_dir(points.sparkSession)
    placed = points.withColumn("zone", F.lit(1)).checkpoint()
    for level in range(levels):
        placed = split_level(placed, x, y, 1 << level).checkpoint()
    # A zone's ancestors are its number halved again and again.
    level = F.length(F.bin("zone")) - 1
    chain = F.transform(F.sequence(F.lit(0), level), lambda i: F.call_function("shiftright", F.col("zone"), i))
    sums = placed.groupBy("zone").agg(F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"))
    tree = (sums.select(F.explode(chain).alias("zone"), "n", "sx", "sy").groupBy("zone")
            .agg(F.sum("n").alias("points"), (F.sum("sx") / F.sum("n")).alias(x), (F.sum("sy") / F.sum("n")).alias(y)))
    parent = F.when(F.col("zone") > 1, F.floor(F.col("zone") / 2).cast("int"))
    return placed, tree.select("zone", parent.alias("parent"), level.alias("level"), "points", x, y)
