"""Models of a conditional quantile, fitted under the pinball loss.

The loss of a prediction ``f`` for ``y`` at quantile ``q`` is ``q (y - f)`` where ``f``
is too low and ``(1 - q) (f - y)`` where it is too high.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# Slopes tried in one pass over the rows, and passes; each pass narrows the range 8.5 times.
SLOPES = 16
PASSES = 7
# Rank error of a quantile sketch is at most one in so many rows.
ACCURACY = 10_000


class Line(NamedTuple):
    q: float
    intercept: float | None
    slope: float | None


def pinball_loss(y: Column, fit: Column, q: float) -> Column:
    return F.greatest(q * (y - fit), (q - 1) * (y - fit))


def fit_quantile_lines(rows: DataFrame, x: str, y: str, quantiles: Sequence[float]) -> list[Line]:
    """The line ``intercept + slope * x`` of least pinball loss for each quantile.

    For a given slope, the best intercept is the quantile of ``y - slope * x``, and the
    loss left is convex in the slope. So each pass tries a row of slopes at once, first
    taking all their quantiles, then all their losses, and goes on between the two
    neighbours of the best. Only these few numbers reach the driver. Slopes are spaced
    evenly by angle, which covers steep and flat lines alike. Without rows, the lines
    are null; where ``x`` or ``y`` is constant, they are flat.
    """
    rows = rows.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    spread = rows.agg(F.stddev_pop("x").alias("x"), F.stddev_pop("y").alias("y")).first()
    if spread["x"] is None:
        return [Line(q, None, None) for q in quantiles]
    unit = spread["y"] / spread["x"] if spread["x"] else 0.0
    ranges = {q: (-math.pi / 2, math.pi / 2) for q in quantiles}
    lines = {}
    for _ in range(PASSES if unit else 1):
        angles = {q: [low + (high - low) * i / (SLOPES + 1) for i in range(SLOPES + 2)] for q, (low, high) in ranges.items()}
        tried = [(q, i, unit * math.tan(angles[q][i])) for q in quantiles for i in range(1, SLOPES + 1)]
        intercepts = rows.agg(
            *[F.percentile_approx(F.col("y") - slope * F.col("x"), q, ACCURACY).alias(f"c{n}") for n, (q, _, slope) in enumerate(tried)]
        ).first()
        losses = rows.agg(
            *[
                F.avg(pinball_loss(F.col("y"), intercepts[n] + slope * F.col("x"), q)).alias(f"c{n}")
                for n, (q, _, slope) in enumerate(tried)
            ]
        ).first()
        for q in quantiles:
            loss, n = min((losses[n], n) for n, (of, _, _) in enumerate(tried) if of == q)
            _, i, slope = tried[n]
            ranges[q] = (angles[q][i - 1], angles[q][i + 1])
            lines[q] = min(lines.get(q, (math.inf,)), (loss, intercepts[n], slope))
    return [Line(q, *lines[q][1:]) for q in quantiles]


def boost_quantile(
    rows: DataFrame, features: str, target: str, training: str, q: float, rounds: int = 12, depth: int = 4, rate: float = 0.4, seed: int = 42
) -> DataFrame:
    """``rows`` with the prediction ``fit`` of trees boosted under the pinball loss.

    Starts from the overall quantile. Each tree is grown on the side of the prediction on
    which a row lies, and each of its leaves then moves by part of the quantile of its own
    residuals. Only rows whose boolean column ``training`` is true are learned from. Rows
    are checkpointed after every round, so a lost executor costs one round at most.
    """
    from pyspark.ml.regression import DecisionTreeRegressor

    ensure_checkpoint_dir(rows.sparkSession)
    y, fit = F.col(target), F.col("fit")
    start = rows.where(training).agg(F.percentile_approx(y, q, ACCURACY)).first()[0]
    if start is None:
        return rows.withColumn("fit", F.lit(None).cast("double"))
    columns = [*rows.columns, "fit"]
    rows = rows.withColumn("fit", F.lit(float(start)))
    grower = DecisionTreeRegressor(featuresCol=features, labelCol="side", leafCol="leaf", maxDepth=depth, minInstancesPerNode=20, seed=seed)
    for _ in range(rounds):
        sided = rows.withColumn("side", F.when(y > fit, q).otherwise(q - 1.0))
        placed = grower.fit(sided.where(training)).transform(rows)
        moves = placed.where(training).groupBy("leaf").agg(F.percentile_approx(y - fit, q, ACCURACY).alias("move"))
        # One row per leaf, at most 2 ** depth.
        moved = placed.join(F.broadcast(moves), "leaf", "left").withColumn("fit", fit + rate * F.coalesce("move", F.lit(0.0)))
        rows = moved.select(*columns).checkpoint()
    return rows
