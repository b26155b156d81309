"""Listening, watching and browsing together over time, and runs of days with plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import timefn
from tessera.plans import browser, watch
from tessera.plans.listening import MAX_PLAY_MS, MIN_PLAY_MS, TRACK_FIELDS, distinct_plays, minutes_down, trim_range
from tessera.sources.exports import load_plays

# Wall clock of the timeline, in minutes ahead of UTC; visits are shown in it already.
AHEAD_MINUTES = 330


def _dated(rows: DataFrame, date, **counts) -> DataFrame:
    """Daily counts of one log; what it doesn't count is 0."""
    zero = F.lit(0).cast("long")
    columns = [counts.get(name, zero).alias(name) for name in ("plays", "ms", "views", "visits")]
    site = F.col("netloc") if "netloc" in rows.columns else F.lit("")
    return rows.groupBy(date.alias("date"), site.alias("site")).agg(*columns)


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, minutes, views, visits and different sites of every day, week and month.

    The logs are counted per day and site once; all grains are made from those counts, so
    they agree, and sites are distinct within each period.
    """
    here = F.expr(f"make_interval(0, 0, 0, 0, 0, {AHEAD_MINUTES}, 0)")
    has_track = F.greatest(*[F.col(c).isNotNull() for c in TRACK_FIELDS])
    plays = distinct_plays(load_plays(spark, data_dir).where(has_track)).withColumn("at", timefn.utc_wall_clock("ts"))
    views = watch.viewing_log(spark, data_dir).where("not removed and not is_ad")
    one = F.count(F.lit(1))
    days = (
        _dated(plays, (F.col("at") + here).cast("date"), plays=one, ms=F.coalesce(F.sum("ms_played"), F.lit(0)))
        .union(_dated(views, (F.col("watched_at") + here).cast("date"), views=one))
        .union(_dated(browser.visits(spark, data_dir), F.col("visited_at").cast("date"), visits=one))
        .where(F.col("date").isNotNull())
    )
    grains = [F.struct(F.lit("day").alias("grain"), F.col("date").alias("period_start"))]
    grains += [F.struct(F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")) for grain in ("week", "month")]
    sums = [F.sum(name).alias(name) for name in ("plays", "ms", "views", "visits")]
    spread = days.withColumn("of", F.explode(F.array(*grains))).select("of.*", "site", "plays", "ms", "views", "visits")
    periods = spread.groupBy("grain", "period_start", "site").agg(*sums)
    periods = periods.groupBy("grain", "period_start").agg(*sums, F.count(F.when(F.col("site") != "", 1)).alias("sites"))
    return periods.select("grain", "period_start", "plays", minutes_down(F.col("ms")).alias("minutes"), "views", "visits", "sites")


ACTIVITY_TIMELINE_SQL = (
    "WITH "
    + watch._SQL_LOG
    + ","
    + browser._SQL_VISITS
    + """,
p AS (SELECT DISTINCT * FROM plays
      WHERE track_name IS NOT NULL OR artist_name IS NOT NULL OR album_name IS NOT NULL OR track_uri IS NOT NULL),
e AS (SELECT CAST(CAST(replace(ts, 'Z', '') AS TIMESTAMP) + INTERVAL 330 MINUTE AS DATE) AS d, 'p' AS k, ms_played AS ms, NULL AS site FROM p
      UNION ALL SELECT CAST(watched_at + INTERVAL 330 MINUTE AS DATE), 'w', 0, NULL FROM l WHERE NOT removed AND NOT is_ad
      UNION ALL SELECT CAST(visited_at AS DATE), 'b', 0, nullif(netloc, '') FROM v),
g AS (SELECT 'day' AS grain, d AS period_start, * FROM e
      UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), * FROM e
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM e)
SELECT grain, period_start, count(*) FILTER (k = 'p') AS plays, CAST(floor(coalesce(sum(ms), 0) / 60000) AS BIGINT) AS minutes,
       count(*) FILTER (k = 'w') AS views, count(*) FILTER (k = 'b') AS visits, count(DISTINCT site) AS sites
FROM g WHERE d IS NOT NULL GROUP BY ALL
"""
)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of consecutive days with plays of every artist and track.

    Plays become distinct days before anything is sorted. So the most frequent artist has
    at most one row for each day of the log, however often it was played.
    """
    plays = trim_range(load_plays(spark, data_dir), "ms_played", MIN_PLAY_MS, MAX_PLAY_MS)
    plays = plays.withColumn("date", timefn.utc_wall_clock("ts").cast("date"))
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("entity")) for kind, column in (("artist", "artist_name"), ("track", "track_uri"))]
    days = plays.select("date", F.explode(F.array(*kinds)).alias("of")).select("of.*", "date").dropna().distinct()
    # Dates less their place among the entity's dates are equal within a run.
    place = F.row_number().over(Window.partitionBy("kind", "entity").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", place)).groupBy("kind", "entity", "run")
    runs = runs.agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("start"), F.max("date").alias("end"))
    longest = F.max_by(F.struct("days", "start", "end"), F.struct("days", -F.unix_date("start")))
    found = runs.groupBy("kind", "entity").agg(F.sum("days").alias("active_days"), F.count(F.lit(1)).alias("streaks"), longest.alias("of"))
    return found.select(
        "kind", "entity", "active_days", "streaks", F.col("of.days").alias("longest_days"),
        F.col("of.start").alias("longest_start"), F.col("of.end").alias("longest_end"),
    )


LISTENING_STREAKS_SQL = """
WITH p AS (SELECT CAST(replace(ts, 'Z', '') AS TIMESTAMP)::DATE AS d, artist_name, track_uri FROM plays
           WHERE ms_played > 10000 AND ms_played < 1200000),
e AS (SELECT DISTINCT 'artist' AS kind, artist_name AS entity, d FROM p WHERE artist_name IS NOT NULL AND d IS NOT NULL
      UNION ALL SELECT DISTINCT 'track', track_uri, d FROM p WHERE track_uri IS NOT NULL AND d IS NOT NULL),
n AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY kind, entity ORDER BY d) AS INTEGER) AS run FROM e),
r AS (SELECT kind, entity, count(*) AS days, min(d) AS first_day, max(d) AS last_day FROM n GROUP BY kind, entity, run),
o AS (SELECT *, row_number() OVER (PARTITION BY kind, entity ORDER BY days DESC, first_day) AS place,
             sum(days) OVER (PARTITION BY kind, entity) AS active, count(*) OVER (PARTITION BY kind, entity) AS streaks FROM r)
SELECT kind, entity, CAST(active AS BIGINT) AS active_days, streaks, days AS longest_days, first_day AS longest_start, last_day AS longest_end
FROM o WHERE place = 1
"""
