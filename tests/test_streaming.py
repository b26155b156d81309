"""Streaming jobs equal batch results, also when files arrive between two runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.session import store_path
from tessera.streaming import activity
from tests.helpers import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_jobs_go_on_where_they_stopped(spark, tmp_path):
    plays = spark.read.parquet(os.path.join(data_dir("sf0.001"), "plays.parquet")).coalesce(1)
    numbered = plays.withColumn("place", F.monotonically_increasing_id())
    half = plays.count() // 2
    folder = str(tmp_path)
    # The second delivery repeats part of the first.
    for part in (numbered.where(F.col("place") < half), numbered.where(F.col("place") >= half - 200)):
        part.drop("place").write.mode("append").parquet(f"{folder}/plays.parquet")
        minutes = activity.plays_stream_daily_minutes(spark, folder)
        once = activity.plays_stream_dedup(spark, folder)
        arrived = spark.read.parquet(f"{folder}/plays.parquet").distinct()
        assert once.count() == arrived.count()
        heard = arrived.where("artist_name is not null and ms_played > 0").groupBy(F.to_date(F.left("ts", F.lit(10))), "artist_name")
        assert [r[3:] for r in rows(minutes.toDF(*"abcd"))] == [
            r[3:] for r in rows(heard.agg(F.count("*"), F.sum("ms_played")).toDF(*"abcd"))
        ]


def test_daily_views_equal_batch(spark):
    folder = data_dir("sf0.001")
    got = activity.watch_stream_daily_views(spark, folder)
    assert rows(got) == rows(activity.watch_stream_daily_views(spark, folder))
    entries = spark.read.parquet(os.path.join(folder, "watch_history.parquet"))
    shown = entries.where("subtitles is not null and not coalesce(exists(details, d -> d.name = 'From Video Ads'), false)")
    want = shown.groupBy(F.to_date(F.left("time", F.lit(10))).alias("date"), F.expr("subtitles[0].name").alias("channel"))
    assert rows(got) == rows(want.agg(F.count("*").alias("views")))


def test_a_write_that_stops_halfway_loses_nothing(spark, tmp_path):
    path = tmp_path / "table"
    write = activity.upsert(str(path), ["date", "channel"])

    def counts(*rows):
        return spark.createDataFrame(rows, "date date, channel string, views long")

    def stored():
        schema = "date date, channel string, views long, batch long, slot int"
        return rows(activity.newest(spark.read.schema(schema).parquet(str(path)), "date").select("date", "channel", "views"))

    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 1, 2), None
    write(counts((first, "a", 1), (first, None, 5), (second, "a", 2), (third, "a", 3)), 0)
    write(counts((first, "b", 7), (third, "b", 4)), 1)
    before = set(path.rglob("*.parquet"))
    batch = counts((first, "a", 2), (first, None, 6), (third, "a", 9))
    write(batch, 2)
    want = rows(counts((first, "a", 2), (first, "b", 7), (first, None, 6), (second, "a", 2), (third, "a", 9), (third, "b", 4)))
    assert stored() == want
    # As after a crash between deleting a day's old files and moving in the new ones.
    for file in set(path.rglob("*.parquet")) - before:
        file.unlink()
    write(batch, 2)
    assert stored() == want


def batches(spark, stream, folder):
    done = store_path(spark, "streams", stream, "progress", "commits", data_dir=folder).removeprefix("file:")
    return sum(name.isdigit() for name in os.listdir(done))


def test_many_small_files_of_plays_are_read_together(spark, tmp_path):
    plays = spark.read.parquet(os.path.join(data_dir("sf0.001"), "plays.parquet"))
    plays.repartition(40).write.parquet(f"{tmp_path}/plays.parquet")
    assert activity.plays_stream_dedup(spark, str(tmp_path)).count() == plays.distinct().count()
    # The second one only moves the watermark.
    assert batches(spark, "plays", str(tmp_path)) <= 2


def test_many_small_files_of_views_are_read_together(spark, tmp_path):
    entries = spark.read.parquet(os.path.join(data_dir("sf0.001"), "watch_history.parquet")).limit(60)
    entries.repartition(40).write.parquet(f"{tmp_path}/watch_history.parquet")
    activity.watch_stream_daily_views(spark, str(tmp_path))
    assert batches(spark, "daily_views", str(tmp_path)) == 1


def test_days_of_a_month_share_a_file(spark, tmp_path):
    write = activity.upsert(str(tmp_path / "table"), ["date", "channel"])
    for batch in range(2):
        days = [(dt.date(2024, month, day), "a", batch) for month in (1, 2) for day in range(1, 29)]
        write(spark.createDataFrame(days, "date date, channel string, views long"), batch)
    # Two months in two versions.
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 4
