"""Delivery logistics jobs over the shipment segment log.

Each shipment row is one segment of a leg ``(trip_uuid, source_center,
destination_center)``. Segment fields (``segment_*``) are per segment; the other
time and distance fields are cumulative along the leg, so a leg's value is the
one on its last segment. Trips sum their legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.operators.quantile_models import boost_quantile, fit_quantile_lines, pinball_loss
from tessera.session import read_table, store_path, write_table

LEG = ["trip_uuid", "source_center", "destination_center"]
SEGMENT_FIELDS = ["segment_actual_time", "segment_osrm_time", "segment_osrm_distance"]
CUMULATIVE_FIELDS = ["actual_time", "osrm_time", "osrm_distance"]
CORRELATION_COLUMNS = [
    "actual_time", "osrm_time", "osrm_distance", "actual_distance_to_destination",
    "segment_actual_time", "segment_osrm_time", "segment_osrm_distance",
]


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def segment_running_totals(segments: DataFrame) -> DataFrame:
    """Per segment, running sums of the segment fields within its leg in cutoff order.

    Ties in cutoff time are broken by the cumulative actual time, which only grows
    along a leg, so the order (and the last segment) is deterministic.
    """
    order = Window.partitionBy(*LEG).orderBy("cutoff_timestamp", "actual_time", "osrm_time", "osrm_distance")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return segments.select(
        *LEG, "trip_creation_time", "route_type", "start_scan_to_end_scan", "cutoff_timestamp", *CUMULATIVE_FIELDS,
        F.row_number().over(order).alias("segment_no"),
        *[F.sum(c).over(running).alias(f"{c}_running") for c in SEGMENT_FIELDS],
    )


def leg_rollup(side: DataFrame) -> DataFrame:
    """One row per leg: running totals and cumulative fields at its last segment."""
    last = F.max_by(
        F.struct(*[F.col(f"{c}_running").alias(c) for c in SEGMENT_FIELDS], *CUMULATIVE_FIELDS),
        F.col("segment_no"),
    )
    legs = side.groupBy(*LEG).agg(
        F.first("trip_creation_time").alias("trip_creation_time"),
        F.first("route_type").alias("route_type"),
        F.first("start_scan_to_end_scan").alias("start_scan_to_end_scan"),
        F.count(F.lit(1)).alias("segments"),
        last.alias("_last"),
    )
    return legs.select(*LEG, "trip_creation_time", "route_type", "start_scan_to_end_scan", "segments", "_last.*")


def sum_legs(legs: DataFrame) -> DataFrame:
    """One row per trip: leg values summed, with leg and segment counts."""
    fields = ["start_scan_to_end_scan", *CUMULATIVE_FIELDS, *SEGMENT_FIELDS]
    return legs.groupBy("trip_uuid").agg(
        F.first("trip_creation_time").alias("trip_creation_time"),
        F.first("route_type").alias("route_type"),
        F.count(F.lit(1)).alias("legs"),
        F.sum("segments").alias("segments"),
        *[F.sum(c).alias(c) for c in fields],
    )


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the sums of their legs. The running totals of all segments are stored
    as a table beside it."""
    running = segment_running_totals(read_shipments(spark, data_dir))
    return sum_legs(leg_rollup(write_table(running, store_path(spark, "tables", "segment_running_totals", data_dir=data_dir))))


def hub_parts(name: str, prefix: str) -> list[F.Column]:
    """City, place, code and state of a hub name such as ``City_Place_Code (State)``;
    what is missing is null."""
    place = F.split(F.regexp_replace(name, r"\s*\([^()]*\)\s*$", ""), "_", 3)
    parts = [F.get(place, F.lit(i)) for i in range(3)] + [F.regexp_extract(name, r"\(([^()]*)\)\s*$", 1)]
    return [F.when(part != "", part).alias(f"{prefix}_{label}") for part, label in zip(parts, ["city", "place", "code", "state"])]


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub name parts of every leg, its minutes, and their gap to the scanned time."""
    columns = ["source_name", "destination_name", "od_start_time", "od_end_time", "start_scan_to_end_scan"]
    legs = read_shipments(spark, data_dir).groupBy(*LEG).agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
    seconds = F.expr("timestampdiff(MICROSECOND, od_start_time, od_end_time)") / 1e6
    legs = legs.withColumn("elapsed_minutes", seconds / 60)
    gap = (F.col("elapsed_minutes") - F.col("start_scan_to_end_scan")).alias("gap")
    return legs.select(*LEG, *hub_parts("source_name", "src"), *hub_parts("destination_name", "dst"), "elapsed_minutes", gap)


def trip_paired_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t test of trip actual time against the routing engine's estimate."""
    trips = sum_legs(leg_rollup(segment_running_totals(read_shipments(spark, data_dir))))
    return stats.paired_t_test(trips, "actual_time", "osrm_time")


def shipment_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and Kendall tests for every pair of the numeric
    time and distance columns, on rows where all of them are present."""
    rows = read_shipments(spark, data_dir).dropna(subset=CORRELATION_COLUMNS)
    return stats.correlation_tests(rows, CORRELATION_COLUMNS)


def shipment_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of segment actual time on estimated time and distance.

    MLlib's normal-equation solver sums the 3 x 3 normal equations in one pass;
    R-squared and mean squared error come from a second pass over the residuals.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    x = ["segment_osrm_time", "segment_osrm_distance"]
    y = "segment_actual_time"
    rows = read_shipments(spark, data_dir).select(y, *x).dropna()
    data = VectorAssembler(inputCols=x, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol=y, solver="normal", regParam=0.0,
                             standardization=False).fit(data)
    b0, (b1, b2) = float(model.intercept), [float(v) for v in model.coefficients]
    fit = F.lit(b0) + F.lit(b1) * F.col(x[0]) + F.lit(b2) * F.col(x[1])
    mean_y = rows.agg(F.avg(y)).scalar()
    out = rows.agg(
        F.sum((F.col(y) - fit) ** 2).alias("rss"),
        F.sum((F.col(y) - mean_y) ** 2).alias("tss"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        F.lit(b0).alias("b0"), F.lit(b1).alias("b1"), F.lit(b2).alias("b2"),
        (1 - F.col("rss") / F.col("tss")).alias("r2"), (F.col("rss") / F.col("n")).alias("mse"), "n",
    )


BAND = (0.2, 0.8)


def shipment_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a fifth and four fifths of all segment times stay below, by estimated time."""
    rows = timed_segments(spark, data_dir)
    y = F.col("segment_actual_time")
    results = None
    for line in fit_quantile_lines(rows, "segment_osrm_time", "segment_actual_time", BAND):
        fit = F.lit(line.intercept).cast("double") + F.lit(line.slope).cast("double") * F.col("segment_osrm_time")
        result = rows.agg(F.avg(pinball_loss(y, fit, line.q)).alias("loss"), F.avg((y <= fit).cast("int")).alias("coverage")).select(
            F.lit(line.q).alias("q"), F.lit(line.intercept).cast("double").alias("intercept"), F.lit(line.slope).cast("double").alias("slope"),
            "loss", "coverage",
        )
        results = result if results is None else results.unionByName(result)
    return results


def timed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shipments(spark, data_dir).dropna(subset=["segment_actual_time", "segment_osrm_time"])


def shipment_prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment with the range its time was expected in, and how far it missed the bounds."""
    rows = timed_segments(spark, data_dir)
    lines = fit_quantile_lines(rows, "segment_osrm_time", "segment_actual_time", BAND)
    lower, upper = [
        F.lit(line.intercept).cast("double") + F.lit(line.slope).cast("double") * F.col("segment_osrm_time") for line in lines
    ]
    y = F.col("segment_actual_time")
    banded = rows.select(*LEG, "cutoff_timestamp", y, lower.alias("lower"), upper.alias("upper"))
    return banded.select(
        *LEG, "cutoff_timestamp", "lower", "upper",
        ((F.col("lower") + F.col("upper")) / 2).alias("midpoint"),
        (F.col("upper") - F.col("lower")).alias("width"),
        y.between(F.col("lower"), F.col("upper")).alias("inside"),
        pinball_loss(y, F.col("lower"), BAND[0]).alias("loss_lower"),
        pinball_loss(y, F.col("upper"), BAND[1]).alias("loss_upper"),
    )


def shipment_quantile_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for both bounds of the band, fitted on the training segments and
    measured on the test segments."""
    from pyspark.ml.feature import VectorAssembler

    inputs = ["segment_osrm_time", "segment_osrm_distance", "by_truck"]
    y = F.col("segment_actual_time")
    rows = read_shipments(spark, data_dir).where(F.col("data").isin("training", "test")).select(
        (F.col("data") == "training").alias("training"), "segment_actual_time", *inputs[:2],
        F.coalesce((F.col("route_type") == "FTL").cast("double"), F.lit(0.5)).alias("by_truck"),
    ).dropna()
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).drop(*inputs)
    results = None
    for q in BAND:
        test = boost_quantile(rows, "features", "segment_actual_time", "training", q).where(~F.col("training"))
        result = test.agg(
            F.count(F.lit(1)).alias("test_rows"), F.avg((y <= F.col("fit")).cast("int")).alias("coverage"),
            F.avg(pinball_loss(y, F.col("fit"), q)).alias("loss"),
        ).select(F.lit(q).alias("q"), "test_rows", "coverage", "loss")
        results = result if results is None else results.unionByName(result)
    return results


# ---------------------------------------------------------------- reference SQL

TRIP_ROLLUP_SQL = """
WITH legs AS (
  SELECT trip_uuid, source_center, destination_center,
         any_value(trip_creation_time) AS trip_creation_time, any_value(route_type) AS route_type,
         any_value(start_scan_to_end_scan) AS start_scan_to_end_scan, count(*) AS segments,
         sum(segment_actual_time) AS segment_actual_time, sum(segment_osrm_time) AS segment_osrm_time,
         sum(segment_osrm_distance) AS segment_osrm_distance,
         arg_max(actual_time, (cutoff_timestamp, actual_time, osrm_time, osrm_distance)) AS actual_time,
         arg_max(osrm_time, (cutoff_timestamp, actual_time, osrm_time, osrm_distance)) AS osrm_time,
         arg_max(osrm_distance, (cutoff_timestamp, actual_time, osrm_time, osrm_distance)) AS osrm_distance
  FROM shipments GROUP BY ALL
)
SELECT trip_uuid, any_value(trip_creation_time) AS trip_creation_time, any_value(route_type) AS route_type,
       count(*) AS legs, sum(segments) AS segments, sum(start_scan_to_end_scan) AS start_scan_to_end_scan,
       sum(actual_time) AS actual_time, sum(osrm_time) AS osrm_time, sum(osrm_distance) AS osrm_distance,
       sum(segment_actual_time) AS segment_actual_time, sum(segment_osrm_time) AS segment_osrm_time,
       sum(segment_osrm_distance) AS segment_osrm_distance
FROM legs GROUP BY trip_uuid
"""

SHIPMENT_LINEAR_REGRESSION_SQL = """
WITH r AS (
  SELECT segment_actual_time AS y, segment_osrm_time AS a, segment_osrm_distance AS b FROM shipments
  WHERE segment_actual_time IS NOT NULL AND segment_osrm_time IS NOT NULL AND segment_osrm_distance IS NOT NULL
), m AS (
  SELECT covar_pop(a, a) AS saa, covar_pop(b, b) AS sbb, covar_pop(a, b) AS sab,
         covar_pop(a, y) AS say, covar_pop(b, y) AS sby, avg(a) AS ma, avg(b) AS mb, avg(y) AS my FROM r
), c AS (
  SELECT (sbb * say - sab * sby) / (saa * sbb - sab * sab) AS b1,
         (saa * sby - sab * say) / (saa * sbb - sab * sab) AS b2, ma, mb, my FROM m
), f AS (
  SELECT my - b1 * ma - b2 * mb AS b0, b1, b2, my FROM c
)
SELECT any_value(b0) AS b0, any_value(b1) AS b1, any_value(b2) AS b2,
       1 - sum((y - b0 - b1 * a - b2 * b) ^ 2) / sum((y - my) ^ 2) AS r2,
       sum((y - b0 - b1 * a - b2 * b) ^ 2) / count(*) AS mse, count(*) AS n
FROM r CROSS JOIN f
"""
