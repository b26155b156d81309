"""Class scores of stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluation import score_logits
from tessera.operators.neighbours import nearest_neighbours
from tessera.session import read_table, store_path, write_table

SEED = 42
TRAINING_PERCENT = 75


def embedding_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of a linear classifier for every embedding, stored. It learns from the
    labelled rows of three quarters of all ids; ``held_out`` marks the others."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    held_out = F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(100)) >= TRAINING_PERCENT
    rows = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    rows = rows.select("vec_id", "label", held_out.alias("held_out"), array_to_vector("embedding").alias("features"))
    classifier = LogisticRegression(family="multinomial", regParam=0.001, maxIter=50)
    model = classifier.fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    logits = model.transform(rows).select("vec_id", "label", "held_out", vector_to_array("rawPrediction").alias("logits"))
    return write_table(logits, store_path(spark, "predictions", "embedding_logits", data_dir=data_dir))


def embedding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities, predicted class and cross-entropy of every embedding."""
    return score_logits(embedding_logits(spark, data_dir), "logits", "label").drop("logits")


def nearest_examples(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` nearest other embeddings of every stored one, with their labels."""
    rows = read_table(spark, data_dir, "embeddings")
    labels = rows.groupBy(F.col("vec_id").cast("long").alias("neighbour")).agg(F.min("label").alias("neighbour_label"))
    found = nearest_neighbours(rows, "vec_id", "embedding", k).join(labels, "neighbour")
    return found.select(F.col("id").alias("vec_id"), "rank", "neighbour", "distance", "neighbour_label")
