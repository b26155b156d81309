"""Edge cases of rounding and of time zones."""

from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_2dp
from tessera.functions.timefn import utc_wall_clock


def test_ratio_rounds_exactly_with_large_denominators(spark):
    row = spark.range(1).select(ratio_2dp(F.lit(20000), F.lit(4000001)).alias("a"), ratio_2dp(F.lit(-1), F.lit(8)).alias("b"))
    assert tuple(row.first()) == (0.0, -0.13)


def test_wall_clock_ignores_summer_time_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2023-11-05T05:30:00Z", "2023-11-05T06:30:00.123456Z", "1969-12-31T23:59:59.5Z", "2023-03-12T02:30:00+00:00"]
        found = spark.createDataFrame([(t,) for t in times], "t string").select(utc_wall_clock("t").cast("string")).collect()
        assert [r[0] for r in found] == ["2023-11-05 05:30:00", "2023-11-05 06:30:00.123456", "1969-12-31 23:59:59.5", "2023-03-12 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
