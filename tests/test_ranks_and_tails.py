import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.operators import ranks as R


def _frame(spark):
    rng = random.Random(5)
    rows = []
    for g in ["a", "b", "c"]:
        size = {"a": 400, "b": 7, "c": 1}[g]
        for i in range(size):
            rows.append((g, float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8])) if i % 13 else None, i))
    return spark.createDataFrame(rows, "g string, v double, i long"), pd.DataFrame(rows, columns=["g", "v", "i"])


def test_average_ranks_match_pandas(spark):
    df, pdf = _frame(spark)
    got = R.average_ranks(df, ["g"], "v", num_partitions=5).toPandas()
    pdf = pdf.dropna()
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    want = pdf.groupby(["g", "v"])["r"].first().reset_index()
    merged = want.merge(got, on=["g", "v"])
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged["r"], merged["avg_rank"])


def test_row_ranks_are_a_permutation(spark):
    df, pdf = _frame(spark)
    got = R.row_ranks(df, ["g"], ["i"], num_partitions=7).toPandas()
    for g, part in got.groupby("g"):
        assert sorted(part["_rank"]) == list(range(len(part)))
        assert (part.sort_values("i")["_rank"].tolist()) == list(range(len(part)))


def test_ranks_hold_on_many_rows_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(600_000).selectExpr("id % 3 = 0 AS g", "hash(id) AS h", "id AS i", "repeat('x', 20) AS more")
        ranked = R.row_ranks(rows, ["g"], ["h", "i"], num_partitions=9)
        found = ranked.groupBy("g").agg(F.count_distinct("_rank").alias("ranks"), F.max("_rank").alias("top"), F.max("_n").alias("n"))
        assert {tuple(r)[1:] for r in found.collect()} == {(200_000, 199_999, 200_000), (400_000, 399_999, 400_000)}
        counted = R.prefix_counts(rows, ["g"], "h", num_partitions=9)
        assert counted.where("below + c = n").count() == 2
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_exact_quantiles_match_numpy(spark):
    df, pdf = _frame(spark)
    got = R.exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0], num_partitions=4).toPandas().set_index("g")
    for g, part in pdf.dropna().groupby("g"):
        want = np.quantile(part["v"].to_numpy(), [0.0, 0.25, 0.5, 0.75, 1.0])
        assert np.allclose(got.loc[g, ["q0", "q1", "q2", "q3", "q4"]].to_numpy(dtype=float), want)


def _t_tail_by_integration(t, dof):
    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    dens = c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 2 * np.trapezoid(dens, x)
