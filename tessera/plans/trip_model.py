"""Delivery trips prepared for models: outliers clipped, measures scaled.

What is learned from training trips, the fences and ranges, is stored. Later trips are
prepared with it and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranks import exact_quantiles
from tessera.plans.logistics import CUMULATIVE_FIELDS, SEGMENT_FIELDS, read_shipments, trip_rollup
from tessera.session import store_path, write_table

MEASURES = ["start_scan_to_end_scan", *CUMULATIVE_FIELDS, *SEGMENT_FIELDS]
FENCE = 1.5


def fit_scaling(trips: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """``(measure, low_fence, high_fence, low, high)``: fences 1.5 interquartile ranges beyond
    the quartiles, and the range of the values clipped to them. Nulls are left out."""
    values = trips.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("of"))
    values = values.select("of.*").dropna()
    fences = exact_quantiles(values, ["measure"], "value", [0.25, 0.75])
    reach = (F.col("q1") - F.col("q0")) * FENCE
    fences = fences.select("measure", (F.col("q0") - reach).alias("low_fence"), (F.col("q1") + reach).alias("high_fence"))
    ranges = values.groupBy("measure").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    # Clipping keeps order, so the clipped range is the range clipped.
    clip = [F.greatest("low_fence", F.least("high_fence", name)).alias(name) for name in ("low", "high")]
    return fences.join(ranges, "measure").select("measure", "low_fence", "high_fence", *clip)


def scale_trips(trips: DataFrame, scaling: DataFrame) -> DataFrame:
    """The trips with every fitted measure clipped and scaled, and ``clipped``: how many lay
    beyond their fences. ``scaling`` has one row per measure. A null stays null."""
    rules = {row["measure"]: row for row in scaling.collect()}
    scaled, outside = {}, F.lit(0)
    for name, rule in rules.items():
        value = F.greatest(F.lit(rule["low_fence"]), F.least(F.lit(rule["high_fence"]), name))
        width = rule["high"] - rule["low"]
        scaled[name] = F.when(F.col(name).isNotNull(), (value - rule["low"]) / width if width else F.lit(0.0))
        outside = outside + F.coalesce(((F.col(name) < rule["low_fence"]) | (F.col(name) > rule["high_fence"])).cast("int"), F.lit(0))
    return trips.withColumns({"clipped": outside, **scaled})


def trip_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips prepared with what the training trips teach; both are stored."""
    splits = read_shipments(spark, data_dir).groupBy("trip_uuid").agg(F.min("data").alias("split"))
    trips = trip_rollup(spark, data_dir).join(splits, "trip_uuid")
    scaling = write_table(fit_scaling(trips.where("split = 'training'")), store_path(spark, "models", "trip_scaling", data_dir=data_dir))
    if scaling.isEmpty():
        raise ValueError("there are no training trips to learn fences and ranges from")
    created = F.col("trip_creation_time")
    types = [F.coalesce((F.col("route_type") == kind).cast("int"), F.lit(0)).alias(name) for kind, name in (("FTL", "is_ftl"), ("Carting", "is_carting"))]
    parts = [part(created).cast("int").alias(name) for part, name in ((F.year, "year"), (F.month, "month"), (F.dayofmonth, "day"))]
    table = scale_trips(trips, scaling).select("trip_uuid", "split", *parts, *types, *MEASURES, "clipped")
    return write_table(table, store_path(spark, "tables", "trip_model", data_dir=data_dir))
