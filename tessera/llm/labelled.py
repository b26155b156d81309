"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` documents of each class, chosen by a hash
    of doc_id. Rows held out, without a label or without a text are left out."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = None
    for value in (0, 1):
        of_class = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = of_class if chosen is None else chosen.union(of_class)
    # At most 2 * per_class pairs of numbers, so the broadcast has a fixed bound.
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return rows.select("text", "label").distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """The rows of ``labelled_rows`` in an order of their own."""
    return labelled_rows(docs, labels, label, per_class).orderBy(F.xxhash64("text"), "label").toArrow()
