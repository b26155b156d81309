import pytest

from tessera.plans import elections as E
from tessera.plans import keywords as K
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (E.election_winners, E.ELECTION_WINNERS_SQL),
    (E.seat_share, E.SEAT_SHARE_SQL),
    (E.vote_share, E.VOTE_SHARE_SQL),
    (E.election_hierarchy_totals, E.ELECTION_HIERARCHY_TOTALS_SQL),
    (K.keyword_tags, K.KEYWORD_TAGS_SQL),
    (K.keyword_scores, K.KEYWORD_SCORES_SQL),
    (K.low_intent_keywords, K.LOW_INTENT_KEYWORDS_SQL),
    (K.keyword_dedup, K.KEYWORD_DEDUP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_rows(sql, d))


def test_validated_join_rejects_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b")], ["k", "v"])
    right = spark.createDataFrame([(1, "x")], ["k", "w"])
    with pytest.raises(E.DuplicateKeyError, match="left"):
        E.join_one_to_one(left, right, ["k"])
    with pytest.raises(E.DuplicateKeyError, match="right"):
        E.join_one_to_one(right, left, ["k"])


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_validated_join_matches_winners(spark, folder):
    d = data_dir(folder)
    out = E.constituency_validated_join(spark, d).toPandas()
    assert len(out) == E.latest_winners(E.load_votes(spark, d)).count()
    assert out["pc_no"].is_unique
    assert out["party"].notna().all()
