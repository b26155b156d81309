"""Document text preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.session import read_table


def clean_tokens(col, stop_words: Sequence[str]) -> Column:
    """Lower-case, delete Unicode punctuation, split on runs of white space and
    drop empty tokens and stop words, keeping order and repeats."""
    lowered = F.lower(F.col(col) if isinstance(col, str) else col)
    stripped = F.regexp_replace(lowered, r"\p{P}", "")
    parts = F.split(stripped, r"(?U)\s+")
    non_empty = F.filter(parts, lambda t: t != "")
    return text.drop_words(non_empty, list(stop_words))


def document_tokens(spark: SparkSession, data_dir: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Token list of every document with text; Spark's English stop words by default."""
    words = text.ENGLISH_STOP_WORDS if stop_words is None else stop_words
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    tokens = docs.select("doc_id", clean_tokens("text", words).alias("tokens"))
    return tokens.withColumn("n_tokens", F.size("tokens").cast("int"))


def labeled_text_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled texts of more than three words, without the punctuation that a comment
    classifier ignores. A label other than 0 or 1 is an error."""
    labels = read_table(spark, data_dir, "labels").where(F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    cleaned = docs.join(labels, "doc_id").withColumn("text", text.remove_chars("text", text.COMMENT_PUNCTUATION))
    label = F.when(F.col("toxic").isin(0, 1), F.col("toxic")).otherwise(F.raise_error(F.lit("labels must be 0 or 1")))
    counted = cleaned.select("doc_id", "text", F.regexp_count("text", F.lit(r"(?U)\S+")).alias("n_words"), label.cast("int").alias("label"))
    return counted.where("n_words > 3")
