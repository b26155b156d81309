import pytest

from tessera.plans import listening as L
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (L.top_artists_monthly, L.TOP_ARTISTS_MONTHLY_SQL),
    (L.top_tracks_overall, L.TOP_TRACKS_OVERALL_SQL),
    (L.listening_year_review, L.LISTENING_YEAR_REVIEW_SQL),
    (L.listening_overview, L.LISTENING_OVERVIEW_SQL),
    (L.listening_daily_series, L.LISTENING_DAILY_SERIES_SQL),
    (L.listening_daypart, L.LISTENING_DAYPART_SQL),
    (L.listening_heatmap, L.LISTENING_HEATMAP_SQL),
    (L.binge_periods, L.BINGE_PERIODS_SQL),
    (L.inactive_days, L.INACTIVE_DAYS_SQL),
    (L.artist_catalog, L.ARTIST_CATALOG_SQL),
    (L.first_plays, L.FIRST_PLAYS_SQL),
    (L.heard_once_tracks, L.HEARD_ONCE_TRACKS_SQL),
    (L.duplicate_plays, L.DUPLICATE_PLAYS_SQL),
    (L.title_split, L.TITLE_SPLIT_SQL),
    (L.plays_ingest, L.PLAYS_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_rows(sql, d))


def test_small_counts_of_artist_reach_are_exact(spark):
    folder = data_dir("sf0.01")
    exact = duckdb_rows(
        """SELECT year(CAST(replace(ts, 'Z', '') AS TIMESTAMP)) AS year, artist_name, count(DISTINCT track_uri) AS tracks,
                  count(DISTINCT left(ts, 10)) AS days, count(*) AS plays FROM (SELECT DISTINCT * FROM plays)
           WHERE artist_name IS NOT NULL AND track_uri IS NOT NULL GROUP BY ALL""",
        folder,
    )
    got = L.artist_reach_approx(spark, folder).toPandas().merge(exact, on=["year", "artist_name"], suffixes=("", "_exact"))
    assert len(got) == len(exact) and (got["plays"] == got["plays_exact"]).all()
    for estimate, true in (("approx_tracks", "tracks"), ("approx_days", "days")):
        small = got[got[true] <= 10]
        assert (small[estimate] == small[true]).all()
        assert (abs(got[estimate] / got[true] - 1) <= 0.05).mean() >= 0.95
