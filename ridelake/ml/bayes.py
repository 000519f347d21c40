"""Multinomial naive Bayes over words, as joins and sums.

Word counts per class stay a distributed table, so the vocabulary may outgrow any single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_chances(known: DataFrame, texts: DataFrame, key: str, label: str, tokens: str) -> DataFrame:
    """``key, label, chance`` for each row of ``texts`` and each class among ``known``.

    The chance of a class is its share of the known texts times, for each word of the text,
    ``(occurrences in the class + 1) / (words in the class + distinct known words)``. Words that no
    known text has are skipped. Logarithms are added up, so texts of any length work.
    """
    words = known.select(label, F.explode(tokens).alias("word"))
    counts = words.groupBy("word", label).agg(F.count("*").alias("n"))
    # A few rows: one per class.
    sizes = (known.groupBy(label).agg(F.count("*").alias("texts"))
             .join(counts.groupBy(F.col(label).alias("__class")).agg(F.sum("n").alias("words")), F.col(label) == F.col("__class"), "left")
             .select(label, "texts", F.coalesce("words", F.lit(0)).alias("words"))
             .crossJoin(counts.select(F.count_distinct("word").alias("vocabulary"))))
    unseen = -F.log(F.col("words") + F.col("vocabulary"))
    prior = F.log(F.col("texts") / F.sum("texts").over(Window.partitionBy()))
    classes = sizes.select(F.struct(label, prior.alias("prior"), unseen.alias("unseen")).alias("class"))
    classes = classes.agg(F.array_sort(F.collect_list("class")).alias("classes"))
    # Each known word once, with what it adds to every class that has it.
    weights = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct(label, F.log(F.col("n") + 1.0)))).alias("gain"))
    found = (texts.select(key, F.explode(tokens).alias("word")).groupBy(key, "word").agg(F.count("*").alias("times"))
             .join(weights, "word").select(key, "times", F.explode("gain").alias(label, "gain")))
    gains = found.groupBy(key, label).agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
    known_words = (texts.select(key, F.explode(tokens).alias("word")).join(weights.select("word"), "word", "left_semi")
                   .groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("length")))
    scored = (texts.select(key).join(known_words, F.col(key) == F.col("__key"), "left").drop("__key")
              .crossJoin(F.broadcast(classes)).select(key, "length", F.inline("classes"))
              .join(gains, [key, label], "left")
              .select(key, label, (F.col("prior") + F.coalesce("length", F.lit(0)) * F.col("unseen") + F.coalesce("gain", F.lit(0.0))).alias("score")))
    text = Window.partitionBy(key)
    odds = F.exp(F.col("score") - F.max("score").over(text))
    return scored.withColumn("odds", odds).select(key, label, (F.col("odds") / F.sum("odds").over(text)).alias("chance"))
