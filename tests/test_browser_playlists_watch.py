import pytest

from tessera.plans import browser as B
from tessera.plans import playlists as P
from tessera.plans import watch as W
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (B.browser_ingest, B.BROWSER_INGEST_SQL),
    (B.top_domains_monthly, B.TOP_DOMAINS_MONTHLY_SQL),
    (B.hour_window_report, B.HOUR_WINDOW_REPORT_SQL),
    (B.code_host_paths, B.CODE_HOST_PATHS_SQL),
    (B.browser_title_terms, B.BROWSER_TITLE_TERMS_SQL),
    (B.search_queries, B.SEARCH_QUERIES_SQL),
    (P.playlist_items, P.PLAYLIST_ITEMS_SQL),
    (P.playlist_engagement, P.PLAYLIST_ENGAGEMENT_SQL),
    (P.playlist_overlap, P.PLAYLIST_OVERLAP_SQL),
    (W.watch_history_ingest, W.WATCH_HISTORY_INGEST_SQL),
    (W.watch_monthly_channel_views, W.WATCH_MONTHLY_CHANNEL_VIEWS_SQL),
    (W.watch_daypart_views, W.WATCH_DAYPART_VIEWS_SQL),
    (W.channel_frequency_segments, W.CHANNEL_FREQUENCY_SEGMENTS_SQL),
    (W.video_durations, W.VIDEO_DURATIONS_SQL),
    (W.video_breakdown, W.VIDEO_BREAKDOWN_SQL),
    (W.title_hashtags, W.TITLE_HASHTAGS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_rows(sql, d))


def test_url_parts_keep_spaces_and_ports(spark):
    rows = [("https://www.a.example:8080/x y/z?q=1#f",), ("no-scheme/path",), ("https://b.example",)]
    df = spark.createDataFrame(rows, ["url"])
    parts = B.url_parts("url")
    got = df.select(parts["netloc"], parts["path"], parts["query"]).collect()
    assert [tuple(r) for r in got] == [("a.example:8080", "/x y/z", "q=1"), ("", "no-scheme/path", ""), ("b.example", "", "")]


def test_playlist_summary_counts_and_examples(spark):
    d = data_dir("odd")
    out = P.playlist_summary(spark, d).toPandas()
    again = P.playlist_summary(spark, d).toPandas()
    assert out["name"].is_unique
    assert (out["examples"].map(len) <= 3).all()
    assert out.sort_values("name")["examples"].map(tuple).tolist() == again.sort_values("name")["examples"].map(tuple).tolist()
    empty = out[out["n_tracks"] == 0]
    assert (empty["examples"].map(len) == 0).all()


def test_channel_documents_cleaning(spark):
    # made-up video rows for the test
    rows = [
        ("a", "Big news of the day 2024 🎉!", "c1", "C1", "1", "2020-01-01T00:00:00Z", "PT1M", ["ab tag", "Music"]),
        ("b", "Big news of the day 2024 🎉!", "c1", "C1", "1", "2020-01-01T00:00:00Z", "PT1M", None),
        ("c", "Another title", "c2", "C2", "1", "2020-01-01T00:00:00Z", "PT1M", None),
    ]
    cols = ["id", "title", "channelId", "channelTitle", "categoryId", "publishedAt", "duration", "tags"]
    docs = W.channel_documents(spark.createDataFrame(rows, cols)).collect()
    assert len(docs) == 1
    assert docs[0]["title_text"] == "news"
    assert docs[0]["tag_text"] == "music tag"
