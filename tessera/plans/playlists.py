"""Playlist jobs over the nested library export, joined to the play log.

Entries are flattened with ``explode_outer`` so empty playlists survive as one
row. Engagement joins pre-aggregated sides (plays per track, entries per
playlist and track) so a track listed in many playlists never multiplies its
plays into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.listening import distinct_plays, minutes_down
from tessera.sources.exports import load_playlists, load_plays


def _date(col) -> F.Column:
    return F.to_date(F.try_to_timestamp(F.col(col) if isinstance(col, str) else col))


def flatten_items(playlists: DataFrame) -> DataFrame:
    """One row per playlist entry; an empty or null ``items`` gives one null row."""
    e = playlists.select("name", "lastModifiedDate", F.explode_outer("items").alias("item"))
    return e.select(
        "name",
        _date("lastModifiedDate").alias("last_modified"),
        _date("item.addedDate").alias("added_date"),
        F.when(F.col("item").isNotNull(), F.col("item.episode").isNotNull()).alias("is_episode"),
        F.col("item.track.trackName").alias("track_name"),
        F.col("item.track.artistName").alias("artist_name"),
        F.col("item.track.albumName").alias("album_name"),
        F.col("item.track.trackUri").alias("track_uri"),
    )


def playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library export flattened to one row per playlist entry."""
    return flatten_items(load_playlists(spark, data_dir))


PLAYLIST_ITEMS_SQL = """
WITH e AS (SELECT name, lastModifiedDate, unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS item FROM playlists)
SELECT name, CAST(lastModifiedDate AS DATE) AS last_modified, CAST(item.addedDate AS DATE) AS added_date,
       CASE WHEN item IS NOT NULL THEN item.episode IS NOT NULL END AS is_episode,
       item.track.trackName AS track_name, item.track.artistName AS artist_name,
       item.track.albumName AS album_name, item.track.trackUri AS track_uri
FROM e
"""


def playlist_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playlist: plays matched to its entries, distinct tracks, artists and
    albums among them, minutes and the most played track."""
    items = load_playlists(spark, data_dir).select("name", F.explode("items").alias("item"))
    entries = (
        items.where(F.col("item.track").isNotNull())
        .groupBy("name", F.col("item.track.trackUri").alias("track_uri"))
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    plays = distinct_plays(load_plays(spark, data_dir)).where(F.col("track_uri").isNotNull())
    per_track = plays.groupBy("track_uri", "artist_name", "album_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ms_played").alias("ms")
    )
    j = entries.join(per_track, "track_uri")
    j = j.withColumn("pairs", F.col("mult") * F.col("n")).withColumn("pair_ms", F.col("mult") * F.col("ms"))
    track_ms = j.groupBy("name", "track_uri").agg(F.sum("pair_ms").alias("t_ms"))
    top = track_ms.groupBy("name").agg(F.min_by("track_uri", F.struct(-F.col("t_ms"), F.col("track_uri"))).alias("top_track_uri"))
    album = F.when(F.col("artist_name").isNotNull() & F.col("album_name").isNotNull(), F.struct("artist_name", "album_name"))
    agg = j.groupBy("name").agg(
        F.sum("pairs").alias("matched_plays"),
        F.count_distinct("track_uri").alias("distinct_tracks"),
        F.count_distinct("artist_name").alias("distinct_artists"),
        F.count_distinct(album).alias("distinct_albums"),
        minutes_down(F.sum("pair_ms")).alias("minutes"),
    )
    return agg.join(top, "name").select(
        "name", "matched_plays", "distinct_tracks", "distinct_artists", "distinct_albums", "minutes", "top_track_uri"
    )


PLAYLIST_ENGAGEMENT_SQL = """
WITH e AS (SELECT name, unnest(items) AS item FROM playlists),
t AS (SELECT name, item.track.trackUri AS track_uri FROM e WHERE item.track IS NOT NULL),
p AS (SELECT DISTINCT * FROM plays WHERE track_uri IS NOT NULL),
j AS (SELECT t.name, p.* FROM t JOIN p USING (track_uri)),
tm AS (SELECT name, track_uri, sum(ms_played) AS s FROM j GROUP BY ALL),
top AS (SELECT name, arg_min(track_uri, (-s, track_uri)) AS top_track_uri FROM tm GROUP BY 1)
SELECT name, count(*) AS matched_plays, count(DISTINCT track_uri) AS distinct_tracks,
       count(DISTINCT artist_name) AS distinct_artists,
       count(DISTINCT CASE WHEN artist_name IS NOT NULL AND album_name IS NOT NULL THEN (artist_name, album_name) END) AS distinct_albums,
       CAST(floor(sum(ms_played) / 60000.0) AS BIGINT) AS minutes, any_value(top.top_track_uri) AS top_track_uri
FROM j JOIN top USING (name) GROUP BY name
"""


def playlist_overlap(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Tracks and artists found in at least ``min_count`` playlists, with the
    sorted list of those playlists."""
    items = load_playlists(spark, data_dir).select("name", F.explode("items").alias("item")).where(
        F.col("item.track").isNotNull()
    )
    long = items.select("name", F.inline(F.array(
        F.struct(F.lit("track").alias("kind"), F.col("item.track.trackUri").alias("item")),
        F.struct(F.lit("artist").alias("kind"), F.col("item.track.artistName").alias("item")),
    ))).where(F.col("item").isNotNull()).distinct()
    g = long.groupBy("kind", "item").agg(F.array_sort(F.collect_list("name")).alias("playlists"))
    g = g.withColumn("n_playlists", F.size("playlists"))
    return g.where(F.col("n_playlists") >= min_count)


PLAYLIST_OVERLAP_SQL = """
WITH e AS (SELECT name, unnest(items) AS item FROM playlists),
l AS (SELECT DISTINCT 'track' AS kind, item.track.trackUri AS item, name FROM e WHERE item.track IS NOT NULL
      UNION SELECT DISTINCT 'artist', item.track.artistName, name FROM e WHERE item.track IS NOT NULL),
g AS (SELECT kind, item, list_sort(list(name)) AS playlists FROM l WHERE item IS NOT NULL GROUP BY ALL)
SELECT kind, item, playlists, CAST(len(playlists) AS INTEGER) AS n_playlists FROM g WHERE len(playlists) >= 2
"""


def playlist_summary(spark: SparkSession, data_dir: str, seed: int = 7, n_examples: int = 3) -> DataFrame:
    """Per playlist name: distinct tracks and artists, last modified date, first
    addition and a seeded choice of example track names."""
    pl = load_playlists(spark, data_dir)
    modified = pl.groupBy("name").agg(F.max(_date("lastModifiedDate")).alias("last_modified"))
    items = pl.select("name", F.explode("items").alias("item")).where(F.col("item.track").isNotNull())
    stats = items.groupBy("name").agg(
        F.count_distinct("item.track.trackUri").alias("n_tracks"),
        F.count_distinct("item.track.artistName").alias("n_artists"),
        F.min(_date("item.addedDate")).alias("first_added"),
    )
    names = items.select("name", F.col("item.track.trackName").alias("t")).where(F.col("t").isNotNull()).distinct()
    names = names.withColumn("_h", F.xxhash64(F.lit(seed), "name", "t"))
    picked = names.withColumn("_r", F.row_number().over(Window.partitionBy("name").orderBy("_h", "t"))).where(
        F.col("_r") <= n_examples
    )
    examples = picked.groupBy("name").agg(F.array_sort(F.collect_list("t")).alias("examples"))
    return (
        modified.join(stats, "name", "left")
        .join(examples, "name", "left")
        .select(
            "name",
            F.coalesce("n_tracks", F.lit(0)).alias("n_tracks"),
            F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
            "last_modified",
            "first_added",
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        )
    )
