"""Channels with similar videos, by the words of their titles and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.similar import most_similar
from tessera.plans.title_terms import tfidf
from tessera.plans.watch import channel_documents_job

MAX_TITLE_TERMS = 7000
MAX_TAG_TERMS = 5000
NEAREST = 10


def _vectors(weights: DataFrame, space: str, share: float) -> DataFrame:
    """Weights of which the products of two rows add up to ``share`` of their cosine."""
    return weights.select(
        F.col("channelTitle").alias("key"), F.concat(F.lit(space), "term").alias("term"), (F.col("weight") * share**0.5).alias("weight")
    )


def similar_channels_weighted(spark: SparkSession, data_dir: str, k: int = NEAREST) -> DataFrame:
    """The ``k`` channels most similar to each other one, titles and tags counting half each."""
    docs = channel_documents_job(spark, data_dir)
    titles = _vectors(tfidf(docs, "channelTitle", "title_text", max_terms=MAX_TITLE_TERMS), "title ", 0.5)
    tags = _vectors(tfidf(docs, "channelTitle", "tag_text", max_terms=MAX_TAG_TERMS), "tag ", 0.5)
    found = most_similar(titles.union(tags), k)
    return found.select(F.col("key").alias("channelTitle"), F.col("other").alias("similar_channel"), "score", "rank")


def similar_channels_combined(spark: SparkSession, data_dir: str, k: int = NEAREST) -> DataFrame:
    """The ``k`` channels most similar to each one, itself included, by all words of titles
    and tags together, in percent. Channels without enough similar ones are filled up with
    the first others by name, at 0."""
    docs = channel_documents_job(spark, data_dir).select("channelTitle", F.concat_ws(" ", "title_text", "tag_text").alias("words")).checkpoint()
    found = most_similar(_vectors(tfidf(docs, "channelTitle", "words", max_terms=MAX_TITLE_TERMS), "", 1.0), k, with_self=True)
    found = found.select("key", "other", "score").checkpoint()
    # A channel lacks k others at most and has k at most, so 2 k names are enough.
    names = [row["channelTitle"] for row in docs.select("channelTitle").orderBy("channelTitle").limit(2 * k).collect()]
    short = docs.select(F.col("channelTitle").alias("key")).join(found.groupBy("key").count().where(F.col("count") >= k), "key", "left_anti")
    filling = short.select("key", F.explode(F.lit(names) if names else F.array().cast("array<string>")).alias("other"))
    filling = filling.join(found, ["key", "other"], "left_anti").withColumn("score", F.lit(0.0))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "other")
    ranked = found.union(filling).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("key").alias("channelTitle"), F.col("other").alias("similar_channel"), F.round(100 * F.col("score"), 2).alias("similarity"), "rank")
