import numpy as np
from pyspark.sql import functions as F

from tessera.operators.shapiro import order_weights, sample_by_group, shapiro_by_group, shapiro_wilk


def test_published_example():
    # Weights of 11 men in pounds, from Shapiro and Wilk (1965).
    w, p = shapiro_wilk(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236.0]))
    assert abs(w - 0.7888) < 1e-4 and abs(p - 0.0067) < 1e-4


def test_weights_and_level():
    for n in (3, 4, 5, 6, 11, 12, 100, 5000):
        weights = order_weights(n)
        assert np.isclose(weights @ weights, 1) and np.allclose(weights, -weights[::-1])
    # Of normal samples about one in twenty is rejected, whatever their size.
    rng = np.random.default_rng(5)
    for n in (4, 8, 11, 12, 50, 500):
        rejected = np.mean([shapiro_wilk(rng.normal(7, 3, n))[1] < 0.05 for _ in range(2000)])
        assert 0.03 < rejected < 0.07, (n, rejected)
    assert shapiro_wilk(rng.exponential(size=500))[1] < 1e-9
    assert shapiro_wilk(np.array([1.0, 2.0])) == shapiro_wilk(np.full(9, 4.0)) == (None, None)


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, 'few', if(id % 97 = 1, null, 'many')) AS g", "sin(id) AS v", "id % 2 AS flag")
    samples = [sorted(map(tuple, sample_by_group(rows.repartition(n), "g", 400).collect())) for n in (1, 7)]
    assert samples[0] == samples[1]
    sizes = {g: sum(r[0] == g for r in samples[0]) for g in ("few", "many", None)}
    assert sizes == {"few": 300, "many": 400, None: 0}
    got = {(r["column_name"], r["g"]): r for r in shapiro_by_group(rows.withColumn("none", F.lit(None).cast("double")), ["v", "flag", "none"], "g", 400).collect()}
    assert set(got) == {(c, g) for c in ("v", "flag") for g in ("few", "many")}
    few = [r[1] for r in samples[0] if r[0] == "few"]
    assert np.isclose(got["v", "few"]["w_statistic"], shapiro_wilk(np.array(few))[0])
    assert got["flag", "few"]["w_statistic"] is None and got["flag", "many"]["reject_null"]
