"""Declared schemas and loaders for the personal and business exports.

Reading with a declared schema pins the column types regardless of what a given
export file inferred, drops undeclared fields and lets Parquet prune columns.
Times are declared as text and converted afterwards, so a time that Spark cannot
parse is visible rather than silently null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import read_table

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("conn_country", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("track_uri", T.StringType()),
        T.StructField("reason_start", T.StringType()),
        T.StructField("reason_end", T.StringType()),
        T.StructField("shuffle", T.BooleanType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("offline", T.BooleanType()),
        T.StructField("incognito_mode", T.BooleanType()),
    ]
)

TRACK_SCHEMA = T.StructType(
    [
        T.StructField("trackName", T.StringType()),
        T.StructField("artistName", T.StringType()),
        T.StructField("albumName", T.StringType()),
        T.StructField("trackUri", T.StringType()),
    ]
)

PLAYLISTS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("lastModifiedDate", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("numberOfFollowers", T.LongType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("addedDate", T.StringType()),
                        T.StructField("episode", T.StringType()),
                        T.StructField("localTrack", T.StringType()),
                        T.StructField("audiobook", T.StringType()),
                        T.StructField("track", TRACK_SCHEMA),
                    ]
                )
            ),
        ),
    ]
)

WATCH_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("header", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("titleUrl", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("activityControls", T.ArrayType(T.StringType())),
        T.StructField(
            "subtitles",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])),
        ),
        T.StructField("details", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ]
)

VIDEOS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("categoryId", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

BROWSER_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays", PLAYS_SCHEMA)


def load_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlists", PLAYLISTS_SCHEMA)


def load_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_history", WATCH_HISTORY_SCHEMA)


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "videos", VIDEOS_SCHEMA)


def load_browser_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "browser_visits", BROWSER_SCHEMA)
