"""Classifiers of ride ratings and their evaluation tables.

ROC points and areas are computed exactly from per-score counts: rows are first counted per
distinct score and label (a partial aggregation), and only the distinct scores are ordered, so the
cumulative step touches as many rows as there are distinct scores, not as many as there are rides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_logistic(train: DataFrame, label: str = "high_rating", features: str = "features"):
    """Unregularised logistic regression."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=0.0).fit(train)


def positive_probability() -> F.Column:
    """Probability of class 1 from the ``probability`` vector."""
    return vector_to_array(F.col("probability"))[1]


def score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positive and negative rows per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"),
    )


def _cumulative(scored: DataFrame, score: str, label: str) -> DataFrame:
    counts = score_counts(scored, score, label)
    # One row per distinct score; ordering them needs a single partition of that small table.
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    return counts.select(
        "score", "pos", "neg",
        F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(total).alias("P"), F.sum("neg").over(total).alias("N"),
    )


def roc_points(scored: DataFrame, score: str, label: str) -> DataFrame:
    """``threshold, fpr, tpr`` per distinct score plus the (null, 0, 0) start point."""
    c = _cumulative(scored, score, label)
    pts = c.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    start = c.limit(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(pts)


def areas(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact areas under the ROC curve (ties count half) and the precision-recall curve."""
    c = _cumulative(scored, score, label)
    w = Window.orderBy(F.col("score").desc())
    prev_tp = F.coalesce(F.lag("tp", 1).over(w), F.lit(0))
    prev_prec = F.coalesce(
        F.lag(F.col("tp") / (F.col("tp") + F.col("fp")), 1).over(w),
        F.col("tp") / (F.col("tp") + F.col("fp")),
    )
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    steps = c.select(
        # ROC: positives at this score beat negatives below it, and tie with those at it.
        (F.col("pos") * (F.col("N") - F.col("fp")) + 0.5 * F.col("pos") * F.col("neg")).alias("auc_part"),
        (F.try_divide(F.col("tp") - prev_tp, F.col("P")) * (prec + prev_prec) / 2).alias("pr_part"),
        "P", "N",
    )
    return steps.agg(
        F.try_divide(F.sum("auc_part"), F.first("P") * F.first("N")).alias("area_under_roc"),
        F.sum("pr_part").alias("area_under_pr"),
    )


# Random forest pipeline --------------------------------------------------------------------

FOREST_ROWS_SQL = (
    "SELECT *, CAST(review IS NOT NULL AS INT) AS reviewed, "
    "CAST(star_rating AS DOUBLE) AS label "
    "FROM __THIS__ WHERE NOT cancelled AND star_rating IS NOT NULL "
    "AND vehicle_year IS NOT NULL AND vehicle_color IS NOT NULL AND CloudCover IS NOT NULL"
)

FOREST_FEATURES = ["reviewed", "vehicle_year", "vehicle_color_encoded", "CloudCover"]


def forest_stages(seed: int = 42, encode_colour: bool = True
                  ) -> tuple[Pipeline, RandomForestClassifier]:
    """The feature stages (filter and derive, index and one-hot the colour, assemble) and the forest.

    Deep trees (depth 20 is in the grid) re-derive every row's node on each level unless node
    ids are cached; caching them, checkpointed every 10 levels into the session's checkpoint
    folder, halves the tuning time here without changing the model. With a single colour the
    colour stages are left out (its one-hot vector would be empty).
    """
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=seed,
                                    cacheNodeIds=True, checkpointInterval=10)
    stages = [SQLTransformer(statement=FOREST_ROWS_SQL)]
    inputs = list(FOREST_FEATURES)
    if encode_colour:
        stages += [
            StringIndexer(inputCol="vehicle_color", outputCol="vehicle_color_indexed",
                          stringOrderType="frequencyDesc", handleInvalid="skip"),
            OneHotEncoder(inputCols=["vehicle_color_indexed"],
                          outputCols=["vehicle_color_encoded"], dropLast=True),
        ]
    else:
        inputs.remove("vehicle_color_encoded")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return Pipeline(stages=stages), forest


# Rows that a forest is grown from; where there are more, equal ones go in packs.
FOREST_ROWS = 200_000


def packed(rows: DataFrame, most: int = FOREST_ROWS) -> DataFrame:
    """``rows (label, features)`` with a ``weight``: one each up to ``most`` rows, else packs of equal rows.

    The features have few values, so many rides are alike. A pack counts for all its rows, and none is
    left out; trees draw packs instead of single rows.
    """
    size = -(-rows.count() // most)
    if size <= 1:
        return rows.withColumn("weight", F.lit(1.0))
    groups = rows.groupBy("label", "features").agg(F.count("*").alias("n"))
    packs = groups.withColumn("pack", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / size) - 1)))
    weight = F.least(F.lit(size), F.col("n") - F.col("pack") * size).cast("double")
    # The groups are few and may lie in one partition.
    return (packs.select("label", "features", weight.alias("weight"), "pack")
            .repartition(rows.sparkSession.sparkContext.defaultParallelism, "features", "pack").drop("pack"))


def tune_forest(train: DataFrame, depths=(5, 10, 20), trees=(20, 50, 100),
                subsampling=(0.5, 1.0), train_ratio: float = 0.75, seed: int = 42,
                parallelism: int = 4, encode_colour: bool = True):
    """Grid-search a forest by holdout accuracy, over features that are prepared once.

    Returns the whole fitted pipeline with the best forest last, the accuracy of each grid point,
    the grid and the estimator it sets.
    """
    stages, forest = forest_stages(seed, encode_colour)
    features = stages.fit(train)
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, list(depths))
            .addGrid(forest.numTrees, list(trees))
            .addGrid(forest.subsamplingRate, list(subsampling)).build())
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                           metricName="accuracy", weightCol="weight")
    tvs = TrainValidationSplit(estimator=forest, estimatorParamMaps=grid, evaluator=ev,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    tuned = tvs.fit(packed(features.transform(train).select("label", "features")))
    return PipelineModel([*features.stages, tuned.bestModel]), tuned.validationMetrics, grid, forest


def forest_report(best: PipelineModel, accuracies: list[float], grid, forest) -> list[dict]:
    """Best parameters, validation accuracy per grid point, label order and importances."""
    fitted = best.stages[-1]
    indexers = [s for s in best.stages if hasattr(s, "labels")]
    labels = indexers[0].labels if indexers else []
    rows = []
    for pm, acc in zip(grid, accuracies):
        rows.append({
            "item": "validation_accuracy",
            "name": f"maxDepth={pm[forest.maxDepth]},numTrees={pm[forest.numTrees]},"
                    f"subsamplingRate={pm[forest.subsamplingRate]}",
            "value": float(acc),
        })
    rows.append({"item": "best_param", "name": "maxDepth", "value": float(fitted.getMaxDepth())})
    rows.append({"item": "best_param", "name": "numTrees", "value": float(fitted.getNumTrees)})
    rows.append({"item": "best_param", "name": "subsamplingRate",
                 "value": float(fitted.getSubsamplingRate())})
    for i, lab in enumerate(labels):
        rows.append({"item": "colour_label", "name": lab, "value": float(i)})
    names = ["reviewed", "vehicle_year"] + [f"vehicle_color_{c}" for c in labels[:-1]] + [
        "CloudCover"]
    imp = fitted.featureImportances.toArray()
    for i, v in enumerate(imp):
        rows.append({"item": "feature_importance",
                     "name": names[i] if i < len(names) else str(i), "value": float(v)})
    return rows


def confusion_matrix(scored: DataFrame, label: str = "star_rating",
                     prediction: str = "prediction", classes=(1, 2, 3, 4, 5)) -> DataFrame:
    """Actual label by predicted class counts over listed classes, zero-filled."""
    piv = (scored.withColumn("__p", F.col(prediction).cast("int"))
           .groupBy(F.col(label).cast("int").alias(label))
           .pivot("__p", list(classes)).count())
    cols = [F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(f"pred_{c}") for c in classes]
    return piv.select(label, *cols)


def accuracy_vs_baseline(scored: DataFrame, label: str = "star_rating",
                         prediction: str = "prediction", baseline_class: float = 5.0) -> DataFrame:
    """Held-out accuracy beside always predicting ``baseline_class``."""
    return scored.agg(
        F.avg((F.col(prediction) == F.col(label).cast("double")).cast("double")).alias("accuracy"),
        F.avg((F.col(label).cast("double") == baseline_class).cast("double")).alias(
            "baseline_accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )
