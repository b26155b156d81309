"""Video-activity jobs: flattening the nested export, viewing rollups, video
details and the per-channel text documents behind the recommender.

One projection turns the nested export into a flat log, so each rollup is a
single grouped aggregate over native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text, timefn
from tessera.session import store_path, write_table
from tessera.sources.exports import load_videos, load_watch_history

AD_MARKER = "From Video Ads"
# Activity-control labels of the export and the flag each sets.
ACTIVITY_FLAGS = {
    "in_watch_history": "Video watch history",
    "in_search_history": "Video search history",
    "in_app_activity": "Web & App Activity",
}
FREQUENT_VIEWS = 7


def video_id(url) -> F.Column:
    """The ``v=`` value of a watch URL, null when absent."""
    v = F.regexp_extract(F.col(url) if isinstance(url, str) else url, r"[?&]v=([^&#]*)", 1)
    return F.when(v != "", v)


def first_channel() -> F.Column:
    return F.get(F.col("subtitles"), 0).getField("name")


def is_ad() -> F.Column:
    return F.coalesce(F.exists("details", lambda d: d.getField("name") == AD_MARKER), F.lit(False))


def clean_watch_history(raw: DataFrame) -> DataFrame:
    """The export as a flat viewing log; ``watched_at`` is null where the time
    text cannot be parsed."""
    title = text.strip_ws(F.regexp_replace("title", r"(?s)^(.*?)(?:Watched |Visited )", "$1"))
    t = timefn.utc_wall_clock("time")
    return raw.select(
        title.alias("video_title"),
        video_id("titleUrl").alias("video_id"),
        first_channel().alias("channel"),
        F.col("subtitles").isNull().alias("removed"),
        t.alias("watched_at"),
        "header",
        *[F.coalesce(F.array_contains("activityControls", label), F.lit(False)).alias(name) for name, label in ACTIVITY_FLAGS.items()],
        is_ad().alias("is_ad"),
        F.coalesce(F.lower("title").contains("#short"), F.lit(False)).alias("is_short"),
        F.to_date(t).alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.hour(t).alias("hour"),
        timefn.iso_weekday(t).cast("int").alias("weekday"),
        timefn.month_name(t).alias("month_name"),
        F.col("time").alias("_time"),
    )


def viewing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_watch_history(load_watch_history(spark, data_dir)).where(F.col("watched_at").isNotNull()).drop("_time")


def watch_history_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Flatten the export and store the viewing log; entries whose time cannot be
    parsed go to a ``rejected`` table beside it."""
    out_path = out_path or store_path(spark, "tables", "watch_history", data_dir=data_dir)
    flat = clean_watch_history(load_watch_history(spark, data_dir))
    write_table(flat.where(F.col("watched_at").isNull()).select("_time", "video_title", "video_id"), out_path + "_rejected")
    return write_table(flat.where(F.col("watched_at").isNotNull()).drop("_time"), out_path)


_SQL_LOG = r"""
l AS (SELECT trim(regexp_replace(title, '^(.*?)(?:Watched |Visited )', '\1', 's'), ' ') AS video_title,
             nullif(regexp_extract(titleUrl, '[?&]v=([^&#]*)', 1), '') AS video_id,
             subtitles[1].name AS channel, subtitles IS NULL AS removed,
             CAST(replace("time", 'Z', '') AS TIMESTAMP) AS watched_at, header,
             coalesce(list_contains(activityControls, 'Video watch history'), false) AS in_watch_history,
             coalesce(list_contains(activityControls, 'Video search history'), false) AS in_search_history,
             coalesce(list_contains(activityControls, 'Web & App Activity'), false) AS in_app_activity,
             coalesce(len(list_filter(details, lambda d: d.name = 'From Video Ads')) > 0, false) AS is_ad,
             coalesce(contains(lower(title), '#short'), false) AS is_short
      FROM watch_history)
"""

WATCH_HISTORY_INGEST_SQL = (
    "WITH "
    + _SQL_LOG
    + """SELECT *, CAST(watched_at AS DATE) AS date, CAST(year(watched_at) AS INTEGER) AS year,
       CAST(month(watched_at) AS INTEGER) AS month, CAST(hour(watched_at) AS INTEGER) AS hour,
       CAST(isodow(watched_at) AS INTEGER) AS weekday, monthname(watched_at) AS month_name FROM l"""
)


def watch_monthly_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, shorts and distinct videos per channel and calendar month."""
    log = viewing_log(spark, data_dir).where(~F.col("removed") & ~F.col("is_ad"))
    return log.groupBy("year", "month", "channel").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if("is_short").alias("shorts"),
        F.count_distinct("video_id").alias("distinct_videos"),
    )


WATCH_MONTHLY_CHANNEL_VIEWS_SQL = (
    "WITH "
    + _SQL_LOG
    + """SELECT CAST(year(watched_at) AS INTEGER) AS year, CAST(month(watched_at) AS INTEGER) AS month, channel,
       count(*) AS views, count(*) FILTER (WHERE is_short) AS shorts, count(DISTINCT video_id) AS distinct_videos
FROM l WHERE NOT removed AND NOT is_ad GROUP BY ALL"""
)


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load_watch_history(spark, data_dir).where(F.col("subtitles").isNotNull())
    return w.select(first_channel().alias("channel"), timefn.utc_wall_clock("time").alias("t"), is_ad().alias("is_ad"))


def watch_daypart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per channel and part of day (viewing preset, UTC hours)."""
    v = _views(spark, data_dir)
    part = timefn.day_part(F.hour("t"), timefn.VIEWING_DAY_PARTS, timefn.VIEWING_DEFAULT_PART)
    return v.groupBy("channel", part.alias("day_part")).agg(F.count(F.lit(1)).alias("views"))


WATCH_DAYPART_VIEWS_SQL = """
WITH v AS (SELECT subtitles[1].name AS channel, hour(CAST(replace("time", 'Z', '') AS TIMESTAMP)) AS h
           FROM watch_history WHERE subtitles IS NOT NULL)
SELECT channel, CASE WHEN h >= 5 AND h < 12 THEN 'Morning' WHEN h >= 12 AND h < 17 THEN 'Afternoon'
                     WHEN h >= 17 AND h < 21 THEN 'Evening' ELSE 'Night' END AS day_part, count(*) AS views
FROM v GROUP BY ALL
"""


def channel_frequency_segments(spark: SparkSession, data_dir: str, threshold: int = FREQUENT_VIEWS) -> DataFrame:
    """Numbers of frequently (more than ``threshold`` views) and occasionally
    watched channels, with their views; every channel is in exactly one."""
    per = _views(spark, data_dir).groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
    seg = F.when(F.col("n") > threshold, "frequent").otherwise("occasional")
    return per.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("channels"), F.sum("n").alias("views"))


CHANNEL_FREQUENCY_SEGMENTS_SQL = """
WITH c AS (SELECT subtitles[1].name AS channel, count(*) AS n FROM watch_history WHERE subtitles IS NOT NULL GROUP BY 1)
SELECT CASE WHEN n > 7 THEN 'frequent' ELSE 'occasional' END AS segment, count(*) AS channels, CAST(sum(n) AS BIGINT) AS views
FROM c GROUP BY 1
"""


def duration_seconds(col) -> tuple[F.Column, F.Column]:
    """Seconds of an ISO-8601 duration from its H, M and S parts after ``T`` (the
    day part is flagged, not added), and whether it carries days. Null seconds
    when the text has none of the D, H, M or S parts."""
    d = F.col(col) if isinstance(col, str) else col
    tpart = F.regexp_extract(d, r"T(.*)$", 1)

    def num(p: str) -> F.Column:
        return F.coalesce(F.regexp_extract(tpart, rf"(\d+){p}", 1).try_cast("long"), F.lit(0))

    has_days = d.rlike(r"\d+D")
    any_part = has_days | tpart.rlike(r"\d+[HMS]")
    seconds = F.when(any_part, num("H") * 3600 + num("M") * 60 + num("S"))
    return seconds, has_days


def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of each distinct video duration, flagging those with days."""
    v = load_videos(spark, data_dir).select("id", "duration").distinct()
    seconds, has_days = duration_seconds("duration")
    return v.select("id", "duration", seconds.alias("seconds"), has_days.alias("has_days"))


_SQL_SECONDS = r"""CASE WHEN regexp_matches(duration, '\d+D') OR regexp_matches(regexp_extract(duration, 'T(.*)$', 1), '\d+[HMS]') THEN
  coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(duration, 'T(.*)$', 1), '(\d+)H', 1), '') AS BIGINT), 0) * 3600 +
  coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(duration, 'T(.*)$', 1), '(\d+)M', 1), '') AS BIGINT), 0) * 60 +
  coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(duration, 'T(.*)$', 1), '(\d+)S', 1), '') AS BIGINT), 0) END"""

VIDEO_DURATIONS_SQL = f"""
SELECT id, duration, {_SQL_SECONDS} AS seconds, regexp_matches(duration, '\\d+D') AS has_days
FROM (SELECT DISTINCT id, duration FROM videos)
"""


def video_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, mean length in seconds (floored) and shorts per category and
    channel, joining non-ad views of available videos to video details.

    Views are pre-aggregated per video before the join, so a hot video is one
    row on each side.
    """
    w = load_watch_history(spark, data_dir).where(F.col("subtitles").isNotNull() & ~is_ad())
    per_video = w.select(video_id("titleUrl").alias("id")).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("views")
    )
    seconds, _ = duration_seconds("duration")
    videos = load_videos(spark, data_dir).distinct().select(
        "id", "categoryId", "channelTitle", seconds.alias("seconds"), F.col("tags").isNull().alias("short")
    )
    j = per_video.join(videos, "id")
    return j.groupBy("categoryId", "channelTitle").agg(
        F.sum("views").alias("views"),
        F.floor(F.sum(F.col("seconds") * F.col("views")) / F.sum(F.when(F.col("seconds").isNotNull(), F.col("views")))).cast("long").alias("mean_seconds"),
        F.sum(F.when(F.col("short"), F.col("views")).otherwise(0)).alias("shorts"),
    )


VIDEO_BREAKDOWN_SQL = f"""
WITH v AS (SELECT nullif(regexp_extract(titleUrl, '[?&]v=([^&#]*)', 1), '') AS id FROM watch_history
           WHERE subtitles IS NOT NULL AND NOT coalesce(len(list_filter(details, lambda d: d.name = 'From Video Ads')) > 0, false)),
d AS (SELECT DISTINCT * FROM videos),
s AS (SELECT id, categoryId, channelTitle, {_SQL_SECONDS} AS seconds, tags IS NULL AS short FROM d)
SELECT categoryId, channelTitle, count(*) AS views, CAST(floor(avg(seconds)) AS BIGINT) AS mean_seconds,
       CAST(count(*) FILTER (WHERE short) AS BIGINT) AS shorts
FROM v JOIN s USING (id) GROUP BY ALL
"""


def title_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct videos of each lower-cased title hashtag and tag."""
    v = load_videos(spark, data_dir).distinct()
    tags = v.select("id", F.explode(F.regexp_extract_all("title", F.lit(r"#([\p{L}\p{Nd}_]+)"), 1)).alias("term"))
    tags = tags.select(F.lit("hashtag").alias("kind"), "id", F.lower("term").alias("term"))
    vt = v.select("id", F.explode("tags").alias("term")).select(
        F.lit("tag").alias("kind"), "id", F.lower(text.strip_ws("term")).alias("term")
    ).where(F.col("term") != "")
    both = tags.unionByName(vt)
    return both.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("videos"))


TITLE_HASHTAGS_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM videos),
h AS (SELECT 'hashtag' AS kind, id, lower(unnest(regexp_extract_all(title, '#([\p{L}\p{Nd}_]+)', 1))) AS term FROM v),
t AS (SELECT 'tag' AS kind, id, lower(trim(unnest(tags))) AS term FROM v),
b AS (SELECT * FROM h UNION ALL SELECT * FROM t WHERE term <> '')
SELECT kind, term, count(*) AS occurrences, count(DISTINCT id) AS videos FROM b GROUP BY ALL
"""


def channel_documents(videos: DataFrame, title_short: int = 3, tag_short: int = 2) -> DataFrame:
    """One document per channel from its distinct cleaned titles and tags (sorted,
    space-joined); channels without any tag are dropped."""
    v = videos.distinct()
    titles = v.select("channelTitle", text.clean_short_text("title", title_short).alias("t")).where(F.col("t") != "")
    title_docs = titles.groupBy("channelTitle").agg(F.array_join(F.array_sort(F.collect_set("t")), " ").alias("title_text"))
    tagged = v.where(F.size(F.coalesce("tags", F.array().cast("array<string>"))) > 0)
    tags = tagged.select("channelTitle", F.explode("tags").alias("g")).select(
        "channelTitle", text.clean_short_text("g", tag_short).alias("g")
    )
    tag_docs = tags.groupBy("channelTitle").agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("g") != "", F.col("g")))), " ").alias("tag_text")
    )
    return tag_docs.join(title_docs, "channelTitle", "left").select(
        "channelTitle", F.coalesce("title_text", F.lit("")).alias("title_text"), "tag_text"
    )


def channel_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel title and tag documents, the recommender's input."""
    return channel_documents(load_videos(spark, data_dir))


def json_map_to_table(df: DataFrame, col: str, key: str = "key", value: str = "value") -> DataFrame:
    """Explode JSON objects of id to name into a distinct ``(key, value)`` dimension."""
    m = F.from_json(F.col(col), "map<string,string>")
    return df.select(F.explode(m).alias(key, value)).distinct()
