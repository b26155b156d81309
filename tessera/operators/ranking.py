"""Ranking, top-k and duplicate operators over whole tables.

Per-group limits use a window with a rank filter, which Spark plans as a
``WindowGroupLimit`` so each task keeps only its top rows before the shuffle.
Every ordering ends with key columns so ties are broken the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence,
    n: int | None = None,
    rank_col: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """Number rows inside each group by ``order`` and keep ranks up to ``n``.

    ``method`` is ``row_number`` (distinct ranks), ``rank`` or ``dense_rank``
    (ties share a rank, so more than ``n`` rows may be kept).
    """
    w = Window.partitionBy(*partition).orderBy(*_order(order)) if partition else Window.orderBy(*_order(order))
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    out = df.withColumn(rank_col, fn().over(w).cast("int"))
    if n is not None:
        out = out.where(F.col(rank_col) <= n)
    return out


def top_k(df: DataFrame, k: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a per-task top-k followed by one small merge.
    """
    top = df.orderBy(*_order(order)).limit(k)
    return rank_within(top, [], order, None, rank_col)


def average_rank(
    df: DataFrame, partition: Sequence[str], value: str, descending: bool = True, rank_col: str = "avg_rank"
) -> DataFrame:
    """Fractional rank within each group: tied values get the mean of the
    1-based positions they occupy."""
    v = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition).orderBy(v)
    ties = Window.partitionBy(*partition, value)
    return df.withColumn(
        rank_col, (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double")
    )


def rows_at_minimum(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the minimum of its key group, ties kept."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_min", F.min(value).over(w)).where(F.col(value) == F.col("_min")).drop("_min")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first by ``order`` (``dropDuplicates`` would keep an
    arbitrary one)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def repeated_rows(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """One row per key occurring twice or more, with its number of rows.

    Null keys compare equal because grouping treats nulls as one value. The
    count is a map-side partial aggregate, so a hot key costs one row per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)
