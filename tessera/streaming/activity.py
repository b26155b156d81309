"""Activity logs read as streams.

Each job drains what has arrived and stops. Its progress and its table lie in the
shared store, in a folder for its input, so the next run goes on where the last one
stopped: with new files only those are read, and after a failure nothing is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.watch import is_ad
from tessera.session import ensure_checkpoint_dir, path_exists, store_path, table_path
from tessera.sources.exports import PLAYS_SCHEMA, WATCH_HISTORY_SCHEMA

# Plays may arrive 70 days after later ones; a day more covers the edge.
LATEST_ARRIVAL = "71 days"
# Every batch costs tasks on all partitions and a look at the whole stored table.
BATCH_BYTES = 1 << 28


def read_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table of a data folder as a stream, in batches whose number follows its size, not its files."""
    path = table_path(data_dir, name)
    # A stream takes a single file only through a pattern; this one matches just the path.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{path[:-1]}[{path[-1]}]")


def utc_date(instant) -> Column:
    """UTC date of an instant, whatever the session's zone."""
    days = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def newest(table: DataFrame, day: str) -> DataFrame:
    """The rows that the latest batch wrote for each day; a day may be null."""
    last = table.groupBy(F.col(day).alias("_day")).agg(F.max("batch").alias("_last"))
    return table.join(F.broadcast(last), F.col(day).eqNullSafe(F.col("_day")) & (F.col("batch") == F.col("_last")), "left_semi")


def upsert(path: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that replaces the rows of a table with the same keys.

    The first key is a day. Days are stored by month, so the number of files follows the
    months, not the days. Every month has two slots: a batch writes the months that it
    touches, whole, to the slot that does not hold their latest version. A write that
    stops halfway therefore spoils nothing that was there before, and the batch finds the
    same rows when it is repeated. Rows hold whole results, not increments.
    """
    day = keys[0]

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        values = [c for c in batch.columns if c not in keys]
        month = F.trunc(day, "month").alias("month")
        rows = batch.checkpoint().withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(0)})
        if path_exists(spark, path):
            # What this batch left behind in an earlier attempt does not count.
            old = newest(spark.read.schema(rows.schema).parquet(path).drop("month").where(F.col("batch") < batch_id), day)
            touched = rows.select(month).distinct()
            old = old.join(F.broadcast(touched), F.trunc(day, "month").eqNullSafe(F.col("month")), "left_semi").checkpoint()
            taken = old.groupBy(month).agg(F.max("slot").alias("_taken"))
            latest = F.max_by(F.struct(*values), "batch").alias("latest")
            rows = old.unionByName(rows).groupBy(*keys).agg(latest).select(*keys, "latest.*", F.lit(batch_id).cast("long").alias("batch"))
            rows = rows.join(F.broadcast(taken), F.trunc(day, "month").eqNullSafe(F.col("month")), "left")
            rows = rows.withColumn("slot", F.coalesce(1 - F.col("_taken"), F.lit(0))).drop("month", "_taken")
        # One task writes a month's rows, so a month is one file.
        writer = rows.select("*", month).repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month", "slot").parquet(path)

    return run


def _drain(writer, progress: str) -> None:
    writer.option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()


def _daily(counts: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Keep a table of daily results current and return it."""
    table = f"{folder}/table"
    _drain(counts.writeStream.outputMode("update").foreachBatch(upsert(table, keys)), f"{folder}/progress")
    stored = T.StructType([*counts.schema, T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType())])
    return newest(counts.sparkSession.read.schema(stored).parquet(table), keys[0]).select(*counts.columns)


def plays_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play once, however many overlapping exports deliver it.

    A play is remembered for as long as a copy may still arrive.
    """
    folder = store_path(spark, "streams", "plays", data_dir=data_dir)
    plays = read_stream(spark, data_dir, "plays", PLAYS_SCHEMA).withColumn("ts", F.to_timestamp("ts")).withColumnRenamed("ts", "played_at")
    once = plays.withWatermark("played_at", LATEST_ARRIVAL).dropDuplicatesWithinWatermark()
    _drain(once.writeStream.format("parquet").option("path", f"{folder}/table"), f"{folder}/progress")
    return spark.read.schema(once.schema).parquet(f"{folder}/table")


def plays_stream_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and milliseconds of every artist and UTC day, late plays included.

    Reads the table of plays without copies as a stream of its own.
    """
    plays_once = plays_stream_dedup(spark, data_dir)
    folder = store_path(spark, "streams", "plays", data_dir=data_dir)
    plays = spark.readStream.schema(plays_once.schema).parquet(f"{folder}/table")
    heard = plays.where("artist_name is not null and ms_played > 0").withWatermark("played_at", LATEST_ARRIVAL)
    daily = heard.groupBy(F.window("played_at", "1 day").alias("day"), "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_total")
    )
    daily = daily.select(utc_date("day.start").alias("date"), "artist_name", "plays", "ms_total")
    return _daily(daily, store_path(spark, "streams", "daily_minutes", data_dir=data_dir), ["date", "artist_name"])


def watch_stream_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of every channel and UTC day, without ads.

    Exports list the newest entries first, so any day may still change and all days
    are remembered.
    """
    entries = read_stream(spark, data_dir, "watch_history", WATCH_HISTORY_SCHEMA)
    views = entries.where(F.col("subtitles").isNotNull() & ~is_ad()).groupBy(
        utc_date(F.to_timestamp("time")).alias("date"), F.get("subtitles", F.lit(0))["name"].alias("channel")
    )
    counts = views.agg(F.count(F.lit(1)).alias("views"))
    return _daily(counts, store_path(spark, "streams", "daily_views", data_dir=data_dir), ["date", "channel"])
