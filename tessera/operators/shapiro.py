"""Shapiro-Wilk normality test of numeric columns in every group of a large table.

The test is defined for up to 5000 values, so each group is represented by a sample. The
weights and the p-value follow Royston's approximation (Applied Statistics 44, 1995).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import asin, erfc, exp, log, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.stats import ALPHA, to_long

CAP = 5000
MERGED_IN = 32

# Polynomials of the approximation, lowest power first. The first two correct the largest
# weights and take 1 / sqrt(n); the others give mean and log deviation of the transformed
# statistic: for up to 11 values in n, beyond in log(n).
LARGEST = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SECOND = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
SMALL_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
DEVIATION = (-0.4803, -0.082676, 0.0030302)


def _polynomial(factors: Sequence[float], x: float) -> float:
    return sum(factor * x**power for power, factor in enumerate(factors))


@lru_cache(maxsize=256)
def order_weights(n: int) -> np.ndarray:
    """Weights of the ``n`` sorted values: antisymmetric, with squares that add up to 1."""
    if n == 3:
        return np.array([-sqrt(0.5), 0.0, sqrt(0.5)])
    normal = NormalDist()
    expected = np.array([normal.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    length = sqrt(expected @ expected)
    corrected = [expected[-1] / length + _polynomial(LARGEST, n**-0.5)]
    if n > 5:
        corrected.append(expected[-2] / length + _polynomial(SECOND, n**-0.5))
    ends = len(corrected)
    inner = expected[ends : n - ends]
    weights = np.zeros(n)
    weights[ends : n - ends] = inner * sqrt((1 - 2 * sum(w * w for w in corrected)) / (inner @ inner))
    for i, weight in enumerate(corrected):
        weights[i], weights[n - 1 - i] = -weight, weight
    return weights


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    """Statistic and p-value; both None for fewer than 3 values or values all equal."""
    n = len(values)
    if n < 3 or values.min() == values.max():
        return None, None
    x = np.sort(values)
    x = (x - x.mean()) / (x[-1] - x[0])
    w = min(1.0, float((order_weights(n) @ x) ** 2 / (x @ x)))
    if n == 3:
        return w, max(0.0, 6 / pi * (asin(sqrt(w)) - asin(sqrt(0.75))))
    if w == 1:
        return w, 1.0
    distance = log(1 - w)
    if n <= 11:
        limit = 0.459 * n - 2.273
        if distance >= limit:
            return w, 0.0
        distance, mean, deviation = -log(limit - distance), _polynomial(SMALL_MEAN, n), exp(_polynomial(SMALL_DEVIATION, n))
    else:
        mean, deviation = _polynomial(MEAN, log(n)), exp(_polynomial(DEVIATION, log(n)))
    return w, erfc((distance - mean) / deviation / sqrt(2)) / 2


def _keep_first(group: str, cap: int):
    """The ``cap`` rows of each group that come first by ``_place``, batch after batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            both = batch if held is None else pd.concat([held, batch])
            held = both.sort_values("_place").groupby(group).head(cap)
        if held is not None:
            yield held

    return run


def sample_by_group(df: DataFrame, group: str, cap: int, seed: int = 42) -> DataFrame:
    """``cap`` rows of each group, or all where it has fewer; rows without a group are left out.

    A row's place is a seeded hash of its values, so the sample depends neither on the
    order of rows nor on partitions. Each task keeps the first rows of every group, some
    tasks merge what is left, and only then does a group meet in one place.
    """
    placed = df.where(F.col(group).isNotNull()).withColumn("_place", F.xxhash64(F.lit(seed), *df.columns))
    in_tasks = placed.mapInPandas(_keep_first(group, cap), placed.schema)
    kept = in_tasks.repartition(MERGED_IN).mapInPandas(_keep_first(group, cap), placed.schema)
    first = Window.partitionBy(group).orderBy("_place")
    return kept.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= cap).drop("_rank", "_place")


def shapiro_by_group(df: DataFrame, cols: Sequence[str], group: str, cap: int = CAP, seed: int = 42) -> DataFrame:
    """One row per column and group: n (values tested), w_statistic, p_value, reject_null.

    Nulls and NaN in the sample are left out; a column without any other value in a group
    has no row there. Fewer than 3 values, or equal ones, have no statistic.
    """
    sample = sample_by_group(df.select(group, *[F.col(c).cast("double").alias(c) for c in cols]), group, cap, seed)
    long = to_long(sample, cols, ids=[group]).where(F.col("value").isNotNull() & ~F.isnan("value"))

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(rows["value"].to_numpy())
        return pd.DataFrame({"column_name": rows["column_name"].iloc[:1], group: rows[group].iloc[:1], "n": len(rows), "w_statistic": [w], "p_value": [p]})

    kind = df.schema[group].dataType.simpleString()
    found = long.groupBy("column_name", group).applyInPandas(
        test, f"column_name string, `{group}` {kind}, n long, w_statistic double, p_value double"
    )
    return found.withColumn("reject_null", F.col("p_value") < ALPHA)
