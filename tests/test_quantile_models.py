import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.quantile_models import boost_quantile, fit_quantile_lines
from tessera.plans import logistics as L
from tests.helpers import data_dir


def loss(y, fit, q):
    return np.maximum(q * (y - fit), (q - 1) * (y - fit)).mean()


def least_loss(x, y, q):
    """Some best line passes through two points, so trying all pairs finds it."""
    points = sorted(set(zip(x, y)))
    best = np.inf
    for (x0, y0), (x1, y1) in itertools.combinations(points, 2):
        if x0 != x1:
            slope = (y1 - y0) / (x1 - x0)
            best = min(best, loss(y, y0 + slope * (x - x0), q))
    return best


@pytest.mark.parametrize("slope", [0.0, -40.0, 0.002])
def test_lines_reach_the_least_loss(spark, slope):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 40, 120).astype(float)
    y = np.round(slope * x + rng.exponential(5, 120), 1)
    rows = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0), (1.0, None)], "x double, y double")
    for line in fit_quantile_lines(rows, "x", "y", [0.2, 0.8]):
        assert loss(y, line.intercept + line.slope * x, line.q) <= 1.001 * least_loss(x, y, line.q)


def test_lines_of_few_or_equal_rows(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert fit_quantile_lines(empty, "x", "y", [0.5]) == [(0.5, None, None)]
    upright = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 9.0)], "x double, y double")
    assert fit_quantile_lines(upright, "x", "y", [0.5]) == [(0.5, 3.0, 0.0)]


def test_band_follows_the_lines(spark):
    folder = data_dir("sf0.01")
    lines = L.shipment_quantile_regression(spark, folder).toPandas().set_index("q")
    band = L.shipment_prediction_band(spark, folder).toPandas()
    assert (abs(lines["coverage"] - lines.index) < 0.01).all()
    assert len(band) == L.timed_segments(spark, folder).count()
    assert np.isclose(band["loss_lower"].mean(), lines.loc[0.2, "loss"])
    assert np.isclose(band["loss_upper"].mean(), lines.loc[0.8, "loss"])
    assert abs(band["inside"].mean() - 0.6) < 0.02


def test_boosting_learns_only_from_training_rows(spark):
    from pyspark.ml.feature import VectorAssembler

    # The noise grows with x, so that the quantile is no straight shift of the mean.
    rows = spark.range(3000).select(
        (F.col("id") % 3 > 0).alias("training"), (F.col("id") % 10).cast("double").alias("x"), (F.xxhash64("id") % 1000 / 1000).alias("u")
    ).withColumn("y", F.when(F.col("training"), F.col("x") * (2 + F.col("u"))).otherwise(F.lit(1e6)))
    fitted = boost_quantile(VectorAssembler(inputCols=["x"], outputCol="v").transform(rows), "v", "y", "training", 0.8).toPandas()
    assert fitted["fit"].max() < 40
    train = fitted[fitted["training"]]
    assert abs((train["y"] <= train["fit"]).mean() - 0.8) < 0.05
    assert loss(train["y"], train["fit"], 0.8) < 0.5 * loss(train["y"], train["y"].quantile(0.8), 0.8)
