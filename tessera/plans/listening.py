"""Listening-history jobs over the music play log.

The play log is exported in overlapping files, so most jobs start from the
distinct rows, which are stored once for each state of the log. Every aggregate
over them is planned as partial plus final, so a hot artist costs one partial row
per task rather than a hot reducer.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``plays.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import timefn
from tessera.operators.ranking import rank_within, repeated_rows, rows_at_minimum, top_k
from tessera.session import store_path, stored_once, write_table
from tessera.sources.exports import load_plays

TRACK_FIELDS = ["track_name", "artist_name", "album_name", "track_uri"]
MIN_PLAY_MS = 10_000
MAX_PLAY_MS = 1_200_000


# ---------------------------------------------------------------- building blocks


def with_utc_time(df: DataFrame, text_col: str = "ts", out: str = "played_at") -> DataFrame:
    """Add the UTC wall clock of an ISO text time."""
    return df.withColumn(out, timefn.utc_wall_clock(text_col))


def distinct_plays(df: DataFrame) -> DataFrame:
    """Rows equal in every column are copies from overlapping exports."""
    return df.distinct()


def trim_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Keep ``lo < col < hi``, both bounds strict."""
    return df.where((F.col(col) > lo) & (F.col(col) < hi))


def minutes_up(ms_sum) -> F.Column:
    """Minutes rounded up, taken after summing."""
    return F.ceil(ms_sum / 60000.0).cast("long")


def minutes_down(ms_sum) -> F.Column:
    return F.floor(ms_sum / 60000.0).cast("long")


def minutes_2dp(ms_sum) -> F.Column:
    """Minutes rounded half up to 2 places, exactly, in integer arithmetic."""
    return ((ms_sum * 100 + 30000).cast("long") / 60000).cast("long").cast("double") / 100.0


def _played_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with a UTC time column ``t``.

    Finding copies shuffles all columns of the log, so it is done once for each state of
    the log; jobs then read only the columns they need.
    """

    def build() -> DataFrame:
        return distinct_plays(load_plays(spark, data_dir)).withColumn("t", timefn.utc_wall_clock("ts"))

    return stored_once(spark, "plays_distinct", data_dir, ["plays"], build)


def _full_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _played_plays(spark, data_dir).where(F.col("track_uri").isNotNull())


def top_by_time(
    df: DataFrame, entity: list[str], ms: str, n: int, period: list[str] | None = None, rank_col: str = "rank"
) -> DataFrame:
    """Entities ranked by minutes (rounded up after summing), overall or per period."""
    period = period or []
    agg = df.groupBy(*period, *entity).agg(minutes_up(F.sum(ms)).alias("minutes"))
    order = [F.col("minutes").desc(), *[F.col(c).asc() for c in entity]]
    if period:
        return rank_within(agg, period, order, n, rank_col)
    return top_k(agg, n, order, rank_col)


# ---------------------------------------------------------------- stored clean log


def plays_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean play log: declared schema, podcast rows without any track field
    dropped, export copies removed, ``ts`` turned into ``played_at`` (UTC).

    Rows whose time cannot be parsed go to a ``rejected`` table next to the log
    instead of becoming null. Both tables are overwritten, so a rerun after a
    failure gives the same rows.
    """
    out_path = out_path or store_path(spark, "tables", "plays_clean", data_dir=data_dir)
    raw = load_plays(spark, data_dir)
    has_track = F.greatest(*[F.col(c).isNotNull() for c in TRACK_FIELDS])
    kept = distinct_plays(raw.where(has_track)).withColumn("played_at", timefn.utc_wall_clock("ts"))
    cols = ["played_at", *[c for c in raw.columns if c != "ts"]]
    write_table(kept.where(F.col("played_at").isNull()).select("ts", *cols[1:]), out_path + "_rejected")
    return write_table(kept.where(F.col("played_at").isNotNull()).select(*cols), out_path)


PLAYS_INGEST_SQL = """
SELECT DISTINCT CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS played_at, platform, ms_played, conn_country,
       track_name, artist_name, album_name, track_uri, reason_start, reason_end, shuffle, skipped, offline,
       incognito_mode
FROM plays
WHERE NOT (track_name IS NULL AND artist_name IS NULL AND album_name IS NULL AND track_uri IS NULL)
"""


# ---------------------------------------------------------------- rankings


def top_artists_monthly(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top artists by minutes in each calendar month (UTC), after removing export
    copies and plays at or outside 10 s and 20 min."""
    plays = trim_range(_played_plays(spark, data_dir), "ms_played", MIN_PLAY_MS, MAX_PLAY_MS)
    plays = plays.where(F.col("artist_name").isNotNull()).select(
        F.year("t").alias("year"), F.month("t").alias("month"), "artist_name", "ms_played"
    )
    return top_by_time(plays, ["artist_name"], "ms_played", n, ["year", "month"], "rank_in_month").select(
        "year", "month", "artist_name", "minutes", "rank_in_month"
    )


TOP_ARTISTS_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS t, artist_name, ms_played FROM p
      WHERE artist_name IS NOT NULL AND ms_played > 10000 AND ms_played < 1200000),
a AS (SELECT year(t) AS year, month(t) AS month, artist_name,
             CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS minutes
      FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY minutes DESC, artist_name) AS rank_in_month FROM a)
SELECT year, month, artist_name, minutes, CAST(rank_in_month AS INTEGER) AS rank_in_month FROM r WHERE rank_in_month <= 10
"""


def top_tracks_overall(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The tracks (title and artist) with the most minutes over the whole history."""
    plays = trim_range(_played_plays(spark, data_dir), "ms_played", MIN_PLAY_MS, MAX_PLAY_MS)
    plays = plays.where(F.col("track_name").isNotNull() & F.col("artist_name").isNotNull())
    agg = plays.groupBy("track_name", "artist_name").agg(
        minutes_up(F.sum("ms_played")).alias("minutes"), F.count(F.lit(1)).alias("play_count")
    )
    order = [F.col("minutes").desc(), F.col("play_count").desc(), F.col("track_name"), F.col("artist_name")]
    return top_k(agg, n, order).select("rank", "track_name", "artist_name", "minutes", "play_count")


TOP_TRACKS_OVERALL_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
a AS (SELECT track_name, artist_name, CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS minutes,
             count(*) AS play_count
      FROM p WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND ms_played > 10000 AND ms_played < 1200000
      GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY minutes DESC, play_count DESC, track_name, artist_name) AS INTEGER) AS rank,
         track_name, artist_name, minutes, play_count FROM a) WHERE rank <= 10
"""


def listening_year_review(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per year: top artists and top tracks by minutes, with the year's minutes
    and active days."""
    plays = trim_range(_full_plays(spark, data_dir), "ms_played", MIN_PLAY_MS, MAX_PLAY_MS).select(
        F.year("t").alias("year"), F.to_date("t").alias("date"), "artist_name", "track_uri", "ms_played"
    )
    totals = plays.groupBy("year").agg(
        minutes_up(F.sum("ms_played")).alias("total_minutes"),
        F.count_distinct("date").alias("active_days"),
    )
    artists = top_by_time(plays.where(F.col("artist_name").isNotNull()), ["artist_name"], "ms_played", n, ["year"])
    tracks = top_by_time(plays, ["track_uri"], "ms_played", n, ["year"])
    ranked = artists.select(
        "year", F.lit("artist").alias("kind"), "rank", F.col("artist_name").alias("item"), "minutes"
    ).unionByName(tracks.select("year", F.lit("track").alias("kind"), "rank", F.col("track_uri").alias("item"), "minutes"))
    return ranked.join(F.broadcast(totals), "year").select(
        "year", "kind", "rank", "item", F.col("minutes").alias("item_minutes"), "total_minutes", "active_days"
    )


LISTENING_YEAR_REVIEW_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS t, artist_name, track_uri, ms_played FROM p
      WHERE track_uri IS NOT NULL AND ms_played > 10000 AND ms_played < 1200000),
tot AS (SELECT year(t) AS year, CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS total_minutes,
               count(DISTINCT CAST(t AS DATE)) AS active_days FROM f GROUP BY 1),
a AS (SELECT year(t) AS year, 'artist' AS kind, artist_name AS item,
             CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS m FROM f WHERE artist_name IS NOT NULL GROUP BY 1, 3),
tr AS (SELECT year(t) AS year, 'track' AS kind, track_uri AS item,
              CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS m FROM f GROUP BY 1, 3),
u AS (SELECT * FROM a UNION ALL SELECT * FROM tr),
r AS (SELECT *, row_number() OVER (PARTITION BY year, kind ORDER BY m DESC, item) AS rank FROM u)
SELECT r.year, r.kind, CAST(r.rank AS INTEGER) AS rank, r.item, r.m AS item_minutes, tot.total_minutes, tot.active_days
FROM r JOIN tot USING (year) WHERE r.rank <= 5
"""


# ---------------------------------------------------------------- calendar rollups


def listening_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: first and last date, active days, plays, minutes, and distinct
    tracks, artists and albums (an album is an artist and album pair)."""
    p = _full_plays(spark, data_dir).withColumn("date", F.to_date("t"))
    album = F.when(F.col("artist_name").isNotNull() & F.col("album_name").isNotNull(), F.struct("artist_name", "album_name"))
    return (
        p.groupBy(F.year("t").alias("year"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("active_days"),
            F.count(F.lit(1)).alias("plays"),
            minutes_down(F.sum("ms_played")).alias("minutes"),
            F.count_distinct("track_uri").alias("distinct_tracks"),
            F.count_distinct("artist_name").alias("distinct_artists"),
            F.count_distinct(album).alias("distinct_albums"),
        )
    )


LISTENING_OVERVIEW_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS d, * FROM p WHERE track_uri IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS active_days,
       count(*) AS plays, CAST(floor(sum(ms_played) / 60000.0) AS BIGINT) AS minutes,
       count(DISTINCT track_uri) AS distinct_tracks, count(DISTINCT artist_name) AS distinct_artists,
       count(DISTINCT CASE WHEN artist_name IS NOT NULL AND album_name IS NOT NULL THEN (artist_name, album_name) END)
         AS distinct_albums
FROM f GROUP BY 1
"""


def listening_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and plays per UTC date with ISO and Monday-based week labels."""
    p = _full_plays(spark, data_dir).where(F.col("ms_played") > 0)
    daily = p.groupBy(F.to_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"), minutes_2dp(F.sum("ms_played")).alias("minutes")
    )
    d = F.col("date")
    return daily.select(
        "date",
        "plays",
        "minutes",
        timefn.iso_week_year(d).alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        timefn.monday_week_label(d).alias("week_label"),
        timefn.iso_weekday(d).cast("int").alias("weekday"),
        timefn.month_name(d).alias("month_name"),
    )


LISTENING_DAILY_SERIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS d, ms_played FROM p
      WHERE track_uri IS NOT NULL AND ms_played > 0),
a AS (SELECT d, count(*) AS plays, ((sum(ms_played) * 100 + 30000) // 60000) / 100.0 AS minutes FROM f GROUP BY d)
SELECT d AS date, plays, minutes, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       strftime(d, '(%W) %Y') AS week_label, CAST(isodow(d) AS INTEGER) AS weekday, monthname(d) AS month_name
FROM a
"""


def listening_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per artist and part of day, and each part's share of the artist."""
    p = _played_plays(spark, data_dir).where(F.col("artist_name").isNotNull())
    parts = p.groupBy("artist_name", timefn.day_part(F.hour("t"), timefn.LISTENING_DAY_PARTS).alias("day_part")).agg(
        F.count(F.lit(1)).alias("plays"), minutes_up(F.sum("ms_played")).alias("minutes")
    )
    total = F.sum("minutes").over(Window.partitionBy("artist_name"))
    return parts.withColumn(
        "share", F.when(total == 0, F.lit(0.0)).otherwise(F.col("minutes") / total).cast("double")
    )


LISTENING_DAYPART_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT hour(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS h, artist_name, ms_played FROM p
      WHERE artist_name IS NOT NULL),
a AS (SELECT artist_name,
             CASE WHEN h < 4 THEN 'Mid-Night' WHEN h < 10 THEN 'Morning' WHEN h < 15 THEN 'Afternoon'
                  WHEN h < 19 THEN 'Evening' WHEN h < 23 THEN 'Study-Hour' ELSE 'Night' END AS day_part,
             count(*) AS plays, CAST(ceil(sum(ms_played) / 60000.0) AS BIGINT) AS minutes
      FROM f GROUP BY ALL)
SELECT *, CASE WHEN sum(minutes) OVER (PARTITION BY artist_name) = 0 THEN 0.0
               ELSE minutes / sum(minutes) OVER (PARTITION BY artist_name) END AS share FROM a
"""


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled play counts by ISO weekday (rows) and hour (columns h00..h23)."""
    p = _played_plays(spark, data_dir).select(
        timefn.iso_weekday("t").cast("int").alias("weekday"), F.hour("t").alias("hour")
    )
    cells = p.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = list(range(24))
    wide = cells.groupBy("weekday").pivot("hour", hours).agg(F.first("n"))
    wide = wide.select("weekday", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in hours])
    days = wide.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return days.join(wide, "weekday", "left").select(
        "weekday", *[F.coalesce(F.col(f"h{h:02d}"), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in hours]
    )


LISTENING_HEATMAP_SQL = (
    """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(isodow(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS INTEGER) AS weekday,
             hour(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS h FROM p),
d AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8))
SELECT d.weekday, """
    + ", ".join(f"CAST(count(f.h) FILTER (WHERE f.h = {h}) AS BIGINT) AS h{h:02d}" for h in range(24))
    + """
FROM d LEFT JOIN f USING (weekday) GROUP BY d.weekday
"""
)


def binge_periods(spark: SparkSession, data_dir: str, per_count: int = 5) -> DataFrame:
    """Tracks played at least 5 times and artists at least 20 times in one UTC day,
    showing the earliest ``per_count`` days for each count value."""
    p = trim_range(_full_plays(spark, data_dir), "ms_played", MIN_PLAY_MS, MAX_PLAY_MS).withColumn(
        "date", F.to_date("t")
    )
    tracks = p.select(F.lit("track").alias("kind"), F.col("track_uri").alias("entity"), "date", F.lit(5).alias("th"))
    artists = p.where(F.col("artist_name").isNotNull()).select(
        F.lit("artist").alias("kind"), F.col("artist_name").alias("entity"), "date", F.lit(20).alias("th")
    )
    counts = (
        tracks.unionByName(artists)
        .groupBy("kind", "entity", "date", "th")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .where(F.col("play_count") >= F.col("th"))
    )
    return rank_within(counts, ["kind", "play_count"], ["date", "entity"], per_count, "_r").select(
        "kind", "entity", "date", "play_count"
    )


BINGE_PERIODS_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays),
f AS (SELECT CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS date, track_uri, artist_name FROM p
      WHERE track_uri IS NOT NULL AND ms_played > 10000 AND ms_played < 1200000),
c AS (SELECT 'track' AS kind, track_uri AS entity, date, count(*) AS play_count FROM f GROUP BY ALL HAVING count(*) >= 5
      UNION ALL
      SELECT 'artist', artist_name, date, count(*) FROM f WHERE artist_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 20)
SELECT kind, entity, date, play_count FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, play_count ORDER BY date, entity) AS r FROM c) WHERE r <= 5
"""


def inactive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates strictly between the first and last play with no play at all, with
    the length of the gap each belongs to.

    The work on dates is bounded by the calendar span, not by the number of plays.
    """
    dates = load_plays(spark, data_dir).select(F.to_date(timefn.utc_wall_clock("ts")).alias("date")).distinct()
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    missing = calendar.join(dates, "date", "left_anti")
    run = F.date_sub(F.col("date"), F.row_number().over(Window.orderBy("date")).cast("int"))
    missing = missing.withColumn("_run", run)
    return missing.select(
        "date",
        timefn.iso_weekday("date").cast("int").alias("weekday"),
        F.count(F.lit(1)).over(Window.partitionBy("_run")).cast("int").alias("gap_days"),
    )


INACTIVE_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS DATE) AS date FROM plays),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
m AS (SELECT date FROM cal WHERE date NOT IN (SELECT date FROM d)),
g AS (SELECT date, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS run FROM m)
SELECT date, CAST(isodow(date) AS INTEGER) AS weekday, CAST(count(*) OVER (PARTITION BY run) AS INTEGER) AS gap_days FROM g
"""


# ---------------------------------------------------------------- catalogues


def artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track heard per artist with play count, first and last date, minutes."""
    p = _played_plays(spark, data_dir).where(
        F.col("artist_name").isNotNull() & F.col("track_name").isNotNull() & (F.col("ms_played") > 0)
    )
    return p.groupBy("artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.to_date(F.min("t")).alias("first_played"),
        F.to_date(F.max("t")).alias("last_played"),
        minutes_down(F.sum("ms_played")).alias("minutes"),
    )


ARTIST_CATALOG_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays)
SELECT artist_name, track_name, count(*) AS play_count,
       CAST(min(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS DATE) AS first_played,
       CAST(max(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS DATE) AS last_played,
       CAST(floor(sum(ms_played) / 60000.0) AS BIGINT) AS minutes
FROM p WHERE artist_name IS NOT NULL AND track_name IS NOT NULL AND ms_played > 0 GROUP BY ALL
"""


def first_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest play of each track, every row tied at that time kept."""
    p = _full_plays(spark, data_dir)
    return rows_at_minimum(p, ["track_uri"], "t").select(
        "track_uri", F.col("t").alias("first_played_at"), "track_name", "artist_name", "platform", "ms_played"
    )


FIRST_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT *, CAST(replace(ts, 'Z', '') AS TIMESTAMP) AS t FROM plays WHERE track_uri IS NOT NULL)
SELECT track_uri, t AS first_played_at, track_name, artist_name, platform, ms_played FROM p
WHERE t = (SELECT min(t) FROM p AS q WHERE q.track_uri = p.track_uri)
"""


def heard_once_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with exactly one play, with when and how long."""
    p = _full_plays(spark, data_dir).where(F.col("ms_played") > 0)
    g = p.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("track_name").alias("track_name"),
        F.first("artist_name").alias("artist_name"),
        F.first("t").alias("played_at"),
        F.first("ms_played").alias("ms_played"),
    )
    return g.where("n = 1").select("track_uri", "track_name", "artist_name", "played_at", "ms_played")


HEARD_ONCE_TRACKS_SQL = """
WITH p AS (SELECT DISTINCT * FROM plays WHERE track_uri IS NOT NULL AND ms_played > 0)
SELECT track_uri, any_value(track_name) AS track_name, any_value(artist_name) AS artist_name,
       CAST(replace(any_value(ts), 'Z', '') AS TIMESTAMP) AS played_at, any_value(ms_played) AS ms_played
FROM p GROUP BY track_uri HAVING count(*) = 1
"""


def duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays delivered more than once (same time, track, length and platform)."""
    keys = ["ts", "track_uri", "ms_played", "platform"]
    return repeated_rows(load_plays(spark, data_dir).select(*keys), keys).withColumn(
        "surplus", F.col("copies") - 1
    )


DUPLICATE_PLAYS_SQL = """
SELECT ts, track_uri, ms_played, platform, count(*) AS copies, count(*) - 1 AS surplus
FROM plays GROUP BY ALL HAVING count(*) >= 2
"""


def title_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles split into a base title and the version text."""
    pairs = (
        load_plays(spark, data_dir)
        .where(F.col("track_name").isNotNull() & F.col("artist_name").isNotNull())
        .select("track_name", "artist_name")
        .distinct()
    )
    extra = F.regexp_extract("track_name", r"([-(][\s\S]*)$", 1)
    has = F.col("track_name").rlike(r"[-(]")
    base = F.regexp_replace(F.regexp_extract("track_name", r"^([^-(]*)", 1), r"\s+$", "")
    return pairs.select(
        "track_name",
        "artist_name",
        F.when(has, base).otherwise(F.regexp_replace("track_name", r"\s+$", "")).alias("base_title"),
        F.when(has, extra).alias("extra"),
    )


TITLE_SPLIT_SQL = r"""
SELECT DISTINCT track_name, artist_name,
       CASE WHEN regexp_matches(track_name, '[-(]') THEN regexp_replace(regexp_extract(track_name, '^([^-(]*)', 1), '\s+$', '')
            ELSE regexp_replace(track_name, '\s+$', '') END AS base_title,
       CASE WHEN regexp_matches(track_name, '[-(]') THEN regexp_extract(track_name, '([-(][\s\S]*)$', 1) END AS extra
FROM plays WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
"""


# ---------------------------------------------------------------- sampling and sketches


def plays_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 17) -> DataFrame:
    """Exactly ``min(n, distinct rows)`` distinct plays in a seeded shuffled order.

    Each row's place comes from a seeded 64-bit hash of the whole row, so every
    distinct row has the same chance and the choice does not depend on
    partitioning. ``orderBy().limit()`` keeps only ``n`` rows per task.
    """
    p = distinct_plays(load_plays(spark, data_dir))
    cols = p.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    sample = p.select(h.alias("_h"), *cols).orderBy("_h", *cols).limit(n)
    w = Window.orderBy("_h", *cols)
    return sample.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "ts", "platform", "ms_played", "track_name", "artist_name", "track_uri"
    )


def artist_reach_approx(spark: SparkSession, data_dir: str, log2_size: int = 14) -> DataFrame:
    """Approximate distinct tracks and listening days per artist and year.

    HyperLogLog sketches merge map-side, so a hot artist never gathers its values in one
    place; only the play count needs the distinct rows. A sketch holds the first values
    one by one, so small counts are exact.
    """
    p = load_plays(spark, data_dir).where(F.col("artist_name").isNotNull() & F.col("track_uri").isNotNull())
    keys = [F.year("t").alias("year"), "artist_name"]

    def estimate(value) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size))

    sketches = p.withColumn("t", timefn.utc_wall_clock("ts")).groupBy(*keys).agg(
        estimate("track_uri").alias("approx_tracks"), estimate(F.unix_date(F.to_date("t"))).alias("approx_days")
    )
    exact = distinct_plays(p).withColumn("t", timefn.utc_wall_clock("ts")).groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    return sketches.join(exact, ["year", "artist_name"]).select(
        F.col("year").cast("int"), "artist_name", "approx_tracks", "approx_days", "plays"
    )


def ms_played_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of play length per platform.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is at
    most ``1 / accuracy`` of the group size and each answer is an observed value.
    """
    p = distinct_plays(load_plays(spark, data_dir)).where(F.col("ms_played") > 0)
    q = F.percentile_approx("ms_played", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = p.groupBy("platform").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
    return g.select(
        "platform", "plays", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )
