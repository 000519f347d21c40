"""Feature engineering for the star-rating models.

The modelling rows are completed, rated rides with a known vehicle year and colour. Colours are
indexed by falling frequency (ties alphabetical) and one-hot encoded without the last colour, so
the encoding is a deterministic function of the data; the fitted indexer is part of the pipeline,
so a model applied to new rows uses the colours it saw in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Binarizer,
    OneHotEncoder,
    RFormula,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH_RATING_THRESHOLD = 4.5

# SQL stage: keep completed, rated rides with the fields the model needs, and derive reviewed.
MODELING_ROWS_SQL = (
    "SELECT *, CAST(review IS NOT NULL AS INT) AS reviewed, "
    "CAST(star_rating AS DOUBLE) AS star_rating_d "
    "FROM __THIS__ "
    "WHERE NOT cancelled AND star_rating IS NOT NULL "
    "AND vehicle_year IS NOT NULL AND vehicle_color IS NOT NULL"
)


def _kept() -> F.Column:
    """The rows the modelling table keeps, as a DataFrame predicate (same as MODELING_ROWS_SQL)."""
    return (~F.col("cancelled") & F.col("star_rating").isNotNull()
            & F.col("vehicle_year").isNotNull() & F.col("vehicle_color").isNotNull())


def colour_count_at_least_two(df: DataFrame, column: str = "vehicle_color") -> bool:
    """Whether ``column`` holds two or more distinct non-null values (reads at most two)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().limit(2).count() >= 2


def modeling_pipeline(encode_colour: bool = True) -> Pipeline:
    """Filter and derive, index and one-hot the colour, label five stars, assemble features.

    With a single colour the one-hot vector has no entries (the last colour is dropped), and the
    encoder, which needs two categories, is left out.
    """
    stages = [SQLTransformer(statement=MODELING_ROWS_SQL)]
    inputs = ["reviewed", "vehicle_year"]
    if encode_colour:
        stages += [
            StringIndexer(inputCol="vehicle_color", outputCol="vehicle_color_indexed",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=["vehicle_color_indexed"], outputCols=["vehicle_color_encoded"],
                          dropLast=True),
        ]
        inputs.append("vehicle_color_encoded")
    stages += [
        Binarizer(inputCol="star_rating_d", outputCol="high_rating",
                  threshold=HIGH_RATING_THRESHOLD),
        VectorAssembler(inputCols=inputs, outputCol="features"),
    ]
    return Pipeline(stages=stages)


def modeling_data(joined: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """The five-star modelling table and the fitted feature pipeline."""
    encode = colour_count_at_least_two(joined.where(_kept()))
    model = modeling_pipeline(encode).fit(joined)
    out = model.transform(joined)
    if not encode:
        out = out.withColumn("vehicle_color_encoded", array_to_vector(F.array().cast("array<double>")))
    out = out.select(
        "ride_id", "reviewed", "vehicle_year", "vehicle_color_encoded",
        F.col("star_rating_d").alias("star_rating"), "high_rating", "features",
    )
    return out, model


FORMULA = "star_rating ~ reviewed + vehicle_year + vehicle_color"


def formula_features(joined: DataFrame, formula: str = FORMULA) -> tuple[DataFrame, list[str]]:
    """Label and features from an R-style formula, with the names of the vector's entries."""
    rows = joined.where(_kept()).withColumn("reviewed", F.col("review").isNotNull().cast("int"))
    if formula == FORMULA and not colour_count_at_least_two(rows):
        # One colour: its only dummy would be dropped, and the encoder needs two categories.
        formula = "star_rating ~ reviewed + vehicle_year"
    model = RFormula(formula=formula, featuresCol="features", labelCol="label",
                     stringIndexerOrderType="frequencyDesc").fit(rows)
    out = model.transform(rows)
    names = vector_names(out, "features")
    return out.select("ride_id", F.col("label").cast("double").alias("label"), "features"), names


def vector_names(df: DataFrame, column: str) -> list[str]:
    """Names of a vector column's entries from its ML attribute metadata, in index order."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    named = [a for group in attrs.values() for a in group]
    named.sort(key=lambda a: a["idx"])
    return [a.get("name", str(a["idx"])) for a in named]
