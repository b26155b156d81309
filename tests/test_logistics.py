import math

import numpy as np
import pytest

from tessera.plans import logistics as L
from tests.helpers import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_rollup_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(L.trip_rollup(spark, d), duckdb_rows(L.TRIP_ROLLUP_SQL, d), rel=1e-9, abs_=1e-6)


def test_linear_regression_matches_sql(spark):
    d = data_dir("sf0.01")
    assert_same_rows(L.shipment_linear_regression(spark, d), duckdb_rows(L.SHIPMENT_LINEAR_REGRESSION_SQL, d),
                     rel=1e-6, abs_=1e-6)


def test_running_totals_end_at_leg_sums(spark):
    segs = L.read_shipments(spark, data_dir("odd"))
    side = L.segment_running_totals(segs).toPandas()
    sums = segs.toPandas().groupby(L.LEG, dropna=False)["segment_actual_time"].sum(min_count=1)
    last = side.sort_values("segment_no").groupby(L.LEG, dropna=False).tail(1).set_index(L.LEG)
    for key, value in sums.items():
        got = last.loc[key, "segment_actual_time_running"]
        assert (math.isnan(value) and (got is None or math.isnan(got))) or math.isclose(got, value, rel_tol=1e-9)


def test_paired_test_matches_pandas(spark):
    d = data_dir("sf0.01")
    trips = L.trip_rollup(spark, d).toPandas()
    diff = (trips["actual_time"] - trips["osrm_time"]).dropna()
    got = L.trip_paired_test(spark, d).first()
    assert got["n"] == len(diff)
    assert math.isclose(got["mean_diff"], diff.mean(), rel_tol=1e-9)
    assert math.isclose(got["sd_diff"], diff.std(ddof=1), rel_tol=1e-9)
    assert math.isclose(got["t"], diff.mean() / (diff.std(ddof=1) / math.sqrt(len(diff))), rel_tol=1e-9)
    assert got["dof"] == len(diff) - 1


def test_shipment_correlations_match_numpy(spark):
    d = data_dir("sf0.01")
    got = L.shipment_correlation_tests(spark, d).toPandas().set_index(["x", "y"])
    assert len(got) == 21
    rows = L.read_shipments(spark, d).toPandas().dropna(subset=L.CORRELATION_COLUMNS)
    a, b = "actual_time", "osrm_time"
    row = got.loc[(a, b)]
    assert row["n"] == len(rows)
    assert math.isclose(row["pearson_r"], np.corrcoef(rows[a], rows[b])[0, 1], rel_tol=1e-9)
    assert math.isclose(row["spearman_rho"], np.corrcoef(rows[a].rank(), rows[b].rank())[0, 1], rel_tol=1e-9)


def test_trip_features(spark):
    from pyspark.sql import functions as F

    names = spark.createDataFrame([("A_B_C (D E)",), ("A (S)",), ("A_B",), (None,)], "n string")
    assert [tuple(r) for r in names.select(*L.hub_parts("n", "src")).collect()] == [
        ("A", "B", "C", "D E"), ("A", None, None, "S"), ("A", "B", None, None), (None,) * 4,
    ]
    got = L.trip_features(spark, data_dir("sf0.01"))
    rows = L.read_shipments(spark, data_dir("sf0.01"))
    assert got.count() == rows.select(*L.LEG).distinct().count()
    assert got.where(F.col("elapsed_minutes").isNull() | (F.col("elapsed_minutes") <= 0)).count() == 0
