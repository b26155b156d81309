import math

import numpy as np
import pandas as pd
import pytest

from tessera.operators import kendall
from tessera.operators.kendall import kendall_pairs, strip_bounds
from tessera.operators.stats import correlation_tests
from tessera.plans import credit as C
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (C.credit_merge_clean, C.CREDIT_MERGE_CLEAN_SQL),
    (C.credit_null_profile, C.CREDIT_NULL_PROFILE_SQL),
    (C.credit_describe, C.CREDIT_DESCRIBE_SQL),
    (C.credit_crosstab, C.CREDIT_CROSSTAB_SQL),
    (C.credit_iqr_outliers, C.CREDIT_IQR_OUTLIERS_SQL),
    (C.credit_correlation_matrix, C.CREDIT_CORRELATION_MATRIX_SQL),
    (C.credit_histogram, C.CREDIT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same_rows(job(spark, d), duckdb_rows(sql, d), rel=1e-7, abs_=1e-7)


@pytest.fixture(scope="module")
def model_table(spark):
    return C.credit_model_table(spark, data_dir("sf0.01")).toPandas()


def test_sparse_columns_on_survey_tables(spark):
    _, dropped = C.clean_credit(C.credit_join(spark, data_dir("sf0.01")))
    assert sorted(dropped) == sorted(C.SPARSE_ON_SURVEY)


def test_anova_matches_numpy(spark, model_table):
    got = C.credit_anova(spark, data_dir("sf0.01")).toPandas().set_index("column_name")
    j = C.credit_join(spark, data_dir("sf0.01")).toPandas()
    for col in ["AGE", "NETMONTHLYINCOME", "enq_L3m"]:
        d = j[[col, "Approved_Flag"]].dropna()
        groups = [g[col].to_numpy(float) for _, g in d.groupby("Approved_Flag")]
        allv = np.concatenate(groups)
        ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = (ssb / (len(groups) - 1)) / (ssw / (len(allv) - len(groups)))
        assert math.isclose(got.loc[col, "f_statistic"], f, rel_tol=1e-9)


def test_correlation_tests_match_brute_force(spark, model_table):
    got = C.credit_correlation_tests(spark, data_dir("sf0.01")).toPandas().set_index(["x", "y"])
    t = model_table
    for x, y in [("AGE", "NETMONTHLYINCOME"), ("Total_TL", "Tot_Closed_TL"), ("CC_Flag", "enq_L3m")]:
        a, b = sorted([x, y])
        xa, yb = t[a].to_numpy(float), t[b].to_numpy(float)
        row = got.loc[(a, b)]
        assert math.isclose(row["pearson_r"], np.corrcoef(xa, yb)[0, 1], rel_tol=1e-9)
        ra, rb = t[a].rank().to_numpy(), t[b].rank().to_numpy()
        assert math.isclose(row["spearman_rho"], np.corrcoef(ra, rb)[0, 1], rel_tol=1e-9)
        sx = np.sign(xa[:, None] - xa[None, :])
        sy = np.sign(yb[:, None] - yb[None, :])
        s = (sx * sy).sum() / 2
        n0 = len(xa) * (len(xa) - 1) / 2
        tx = (sx == 0).sum() / 2 - len(xa) / 2
        ty = (sy == 0).sum() / 2 - len(xa) / 2
        assert math.isclose(row["kendall_tau"], s / math.sqrt((n0 - tx) * (n0 - ty)), rel_tol=1e-9)


def test_kendall_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.integers(0, 40, 900), "b": rng.normal(size=900).round(1), "c": rng.integers(0, 3, 900), "d": np.full(900, 2)}
    values["e"] = np.where(rng.random(900) < 0.6, 0.0, rng.normal(size=900).round(2))  # one frequent value among rare ones
    df = spark.createDataFrame(pd.DataFrame({k: v.astype(float) for k, v in values.items()}))
    for row in kendall_pairs(df, list(values), strips=7).collect():
        x, y = (np.sign(np.subtract.outer(values[row[k]], values[row[k]]))[np.triu_indices(900, 1)] for k in "xy")
        counts = (int((x * y > 0).sum()), int((x * y < 0).sum()), int((x == 0).sum()), int((y == 0).sum()))
        assert (row["concordant"], row["discordant"], row["tied_x"], row["tied_y"]) == counts
        assert (row["kendall_tau"] is None) == ("d" in (row["x"], row["y"]))


def test_frequent_values_have_a_strip_of_their_own():
    bounds, alone = strip_bounds([-1.0, 0.0, 0.0, 0.0, 0.5])
    assert alone == [0.0]
    strips = np.searchsorted(bounds, [-1.5, -0.001, 0.0, 0.001, 9.0])
    assert len(set(strips)) == 5 and (np.diff(strips) > 0).all()


def test_no_task_meets_all_cells_of_a_pair(spark, monkeypatch):
    # A value that most rows share, and many rare ones.
    df = spark.range(4000).selectExpr("if(id % 5 < 3, 0D, CAST(id AS DOUBLE)) AS a", "CAST(id * 7919 % 4001 AS DOUBLE) AS b")
    sizes = spark.sparkContext.accumulator(0)
    counted = kendall.count_discordant

    def measured(x, y, weight):
        if len(x) > 1000:
            sizes.add(1)
        return counted(x, y, weight)

    monkeypatch.setattr(kendall, "count_discordant", measured)
    row = kendall_pairs(df, ["a", "b"], strips=16).first()
    assert row["n"] == 4000 and sizes.value == 0


def test_missing_values_are_an_error_in_correlation_tests(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0)], "a double, b double")
    with pytest.raises(Exception, match="missing values"):
        correlation_tests(df, ["a", "b"]).collect()


def test_vif_marks_exact_collinearity(spark):
    got = C.credit_vif(spark, data_dir("sf0.01")).toPandas().set_index("column_name")
    for c in ["Total_TL", "Tot_Closed_TL", "Tot_Active_TL"]:
        assert math.isinf(got.loc[c, "vif"])
    assert got.loc["GL_Flag", "vif"] is None or np.isnan(got.loc["GL_Flag", "vif"])


def test_chi_square_matches_numpy(spark, model_table):
    got = C.credit_chi_square(spark, data_dir("sf0.01")).toPandas().set_index("column_name")
    for col in C.CATEGORICAL:
        ct = model_table.groupby([col, "Approved_Flag"]).size().unstack(fill_value=0).to_numpy(float)
        e = ct.sum(1, keepdims=True) * ct.sum(0, keepdims=True) / ct.sum()
        dof = (ct.shape[0] - 1) * (ct.shape[1] - 1)
        corr = np.minimum(0.5, np.abs(ct - e)) if dof == 1 else 0.0
        stat = (((np.abs(ct - e) - corr) ** 2) / e).sum()
        assert math.isclose(got.loc[col, "statistic"], stat, rel_tol=1e-9)
        assert got.loc[col, "dof"] == dof


def test_kruskal_matches_numpy(spark, model_table):
    got = C.credit_kruskal(spark, data_dir("sf0.01")).toPandas().set_index("column_name")
    t = model_table
    for col in ["AGE", "num_std"]:
        r = t[col].rank()
        n = len(t)
        s = sum(r[t["Approved_Flag"] == g].sum() ** 2 / (t["Approved_Flag"] == g).sum() for g in t["Approved_Flag"].unique())
        h = 12 / (n * (n + 1)) * s - 3 * (n + 1)
        ties = t[col].value_counts().to_numpy(float)
        h /= 1 - (ties ** 3 - ties).sum() / (n ** 3 - n)
        assert math.isclose(got.loc[col, "h_statistic"], h, rel_tol=1e-9)


def test_feature_selection_rows(spark):
    out = C.credit_feature_selection(spark, data_dir("sf0.01")).toPandas()
    assert set(out["stage"]) <= {"chi_square", "vif", "anova"}
    assert out["column_name"].is_unique
