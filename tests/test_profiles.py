import numpy as np
import pandas as pd
import pytest

from tessera.operators import stats
from tessera.plans import credit as C
from tessera.plans import listening as L
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(3)
    return pd.DataFrame({"g": rng.choice(["x", "y"], 60), "a": rng.integers(0, 6, 60) * 1.0, "b": np.round(rng.exponential(3, 60), 2)})


@pytest.fixture(scope="module")
def table(spark, numbers):
    rows = [*numbers.itertuples(index=False, name=None), (None, None, None)]
    return spark.createDataFrame(rows, "g string, a double, b double")


def test_distinct_values_per_column(table, numbers):
    got = {r["column_name"]: tuple(r)[1:] for r in stats.cardinality_profile(table, ["g", "a", "b"]).collect()}
    assert got == {c: (numbers[c].nunique(), numbers[c].nunique() <= 10) for c in numbers}


def test_shape(table, numbers):
    got = stats.shape_profile(table, ["a", "b"]).toPandas().set_index("column_name")
    for c in ("a", "b"):
        x = numbers[c]

        def moment(v, k):
            return ((v - v.mean()) ** k).mean() / v.std(ddof=0) ** k

        want = [moment(x, 3), moment(x[x != 0], 3), moment(np.log1p(x), 3), moment(x, 4) - 3, (x == 0).sum()]
        assert np.allclose(got.loc[c, ["skew", "skew_nonzero", "skew_log1p", "kurtosis", "zeros"]].astype(float), want)
    assert list(got.sort_values("skew", ascending=False)["skew_rank"]) == [1, 2]


def test_density(table, numbers):
    got = stats.gaussian_kde(table, "b", 20).toPandas().sort_values("point")
    x = numbers["b"].to_numpy()
    width = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 20)
    want = np.exp(-0.5 * ((grid[:, None] - x) / width) ** 2).sum(axis=1) / (len(x) * width * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want)


def test_measures_within_categories(table, numbers):
    got = stats.category_measure_grid(table.where("g IS NOT NULL"), ["g"], ["a", "b"]).toPandas()
    assert len(got) == 4
    for r in got.itertuples():
        x = numbers.loc[numbers["g"] == r.level, r.measure_column]
        assert np.allclose([r.rows, r.mean, r.min, r.max, r.median], [len(x), x.mean(), x.min(), x.max(), x.median()])


def test_normality_of_evenly_spaced_values(spark):
    rows = spark.range(20).selectExpr("CAST(id AS DOUBLE) AS v", "1.0D AS same")
    got = {r["column_name"]: r["k2"] for r in stats.normality_test(rows, ["v", "same"]).collect()}
    # Without skewness, the statistic is the squared kurtosis score.
    assert np.isclose(got["v"], 1.7058104152122062**2) and got["same"] is None


def test_collinear_columns_are_eliminated_in_order(spark):
    folder = data_dir("sf0.01")
    got = C.credit_vif_elimination(spark, folder).toPandas()
    x = C.credit_merge_clean(spark, folder).select(*got["column_name"]).toPandas().astype(float)
    present = list(x.columns)
    for r in got.itertuples():
        others, y = x[[c for c in present if c != r.column_name]].to_numpy(), x[r.column_name].to_numpy()
        if not y.any():
            continue
        scale = np.linalg.norm(others, axis=0)
        unit = others[:, scale > 0] / scale[scale > 0]
        rest = y - unit @ np.linalg.lstsq(unit, y, rcond=None)[0]
        share = (rest @ rest) / (y @ y)
        assert np.isinf(r.vif) if share < 1e-12 else np.isclose(r.vif, 1 / share, rtol=1e-5)
        assert r.kept == (r.vif <= C.VIF_KEEP)
        if not r.kept:
            present.remove(r.column_name)


def test_sample_of_plays(spark):
    folder = data_dir("sf0.01")
    first, again = (L.plays_sample(spark, folder, n=50).toPandas() for _ in range(2))
    assert first.equals(again) and sorted(first["position"]) == list(range(1, 51))
    assert not first.sort_values("position")["ts"].is_monotonic_increasing
    other = L.plays_sample(spark, folder, n=50, seed=18).toPandas()
    assert set(other["ts"]) != set(first["ts"])


def test_play_length_quantiles(spark):
    folder = data_dir("sf0.01")
    plays = spark.read.parquet(f"{folder}/plays.parquet").distinct().where("ms_played > 0").select("platform", "ms_played").toPandas()
    got = L.ms_played_quantiles_approx(spark, folder).toPandas().set_index("platform")
    assert len(got) == plays["platform"].nunique(dropna=False)
    for platform, x in plays.groupby("platform")["ms_played"]:
        assert got.loc[platform, "plays"] == len(x)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            value = got.loc[platform, name]
            assert (x == value).any()
            assert (x < value).sum() - 0.01 * len(x) - 1 <= q * len(x) <= (x <= value).sum() + 0.01 * len(x) + 1
