import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import timeline, trip_model
from tessera.plans.logistics import read_shipments, trip_rollup
from tests.helpers import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_and_streaks_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(timeline.activity_timeline(spark, d), duckdb_rows(timeline.ACTIVITY_TIMELINE_SQL, d))
    assert_same_rows(timeline.listening_streaks(spark, d), duckdb_rows(timeline.LISTENING_STREAKS_SQL, d))


def test_grains_agree(spark):
    found = timeline.activity_timeline(spark, data_dir("sf0.01")).groupBy("grain").agg(*[F.sum(c) for c in ("plays", "views", "visits")]).collect()
    assert len(found) == 3 and len({tuple(row)[1:] for row in found}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_table_equals_numpy(spark, folder):
    d = data_dir(folder)
    trips = trip_rollup(spark, d).join(read_shipments(spark, d).groupBy("trip_uuid").agg(F.min("data").alias("split")), "trip_uuid").toPandas().set_index("trip_uuid")
    found = trip_model.trip_model_table(spark, d).toPandas().set_index("trip_uuid").loc[trips.index]
    outside = np.zeros(len(trips), int)
    for name in trip_model.MEASURES:
        values = trips[name].astype(float)
        q1, q3 = values[trips["split"] == "training"].dropna().quantile([0.25, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        clipped = values.clip(low, high)
        training = clipped[trips["split"] == "training"]
        want = (clipped - training.min()) / (training.max() - training.min())
        assert np.allclose(found[name].astype(float), want, atol=1e-9, equal_nan=True), name
        outside += ((values < low) | (values > high)).to_numpy()
    assert (found["clipped"] == outside).all()


def test_later_trips_use_what_was_fitted(spark):
    fitted = trip_model.fit_scaling(spark.createDataFrame([(float(i),) for i in range(11)], "x double"), ["x"]).collect()
    later = spark.createDataFrame([(-100.0,), (5.0,), (100.0,), (None,)], "x double")
    found = trip_model.scale_trips(later, spark.createDataFrame(fitted)).collect()
    assert [tuple(row) for row in found] == [(-0.5, 1), (0.5, 0), (1.5, 1), (None, 0)]


def test_no_training_trips(spark, tmp_path):
    read_shipments(spark, data_dir("sf0.001")).where("data <> 'training'").write.parquet(str(tmp_path / "shipments.parquet"))
    with pytest.raises(ValueError, match="training"):
        trip_model.trip_model_table(spark, str(tmp_path))
