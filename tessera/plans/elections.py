"""Election results: winners, seat and vote shares, validated joins, rollups.

All jobs start from candidate rows. Winners come from one window over
``(year, pc_no)``; everything after that works on one row per constituency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import pct_2dp, sql_ratio_2dp
from tessera.operators.ranking import top_k
from tessera.session import read_table

# Default alliance membership by party abbreviation; callers pass their own.
DEFAULT_ALLIANCES = {
    "Alliance A": ["LPP", "TDM", "JMK", "SAD"],
    "Alliance B": ["NDF", "SJP", "AITP", "CPM", "AAR"],
}
OTHERS = "Others"


def load_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "constituency_votes")


def winners(votes: DataFrame) -> DataFrame:
    """The winning candidate of every ``(year, pc_no)``: most votes, ties by name.

    NOTA rows never win but count in ``total_votes``; ``margin`` is the lead over
    the runner-up, 0 when unopposed.
    """
    key = ["year", "pc_no"]
    total = F.sum("totvotpoll").over(Window.partitionBy(*key))
    rows = votes.withColumn("total_votes", total).where(F.col("partyabbre") != "NOTA")
    order = Window.partitionBy(*key).orderBy(F.col("totvotpoll").desc(), F.col("cand_name"))
    rows = rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 2)
    win = F.when(F.col("_r") == 1, F.struct("st_name", "pc_name", "cand_name", "partyabbre", "totvotpoll", "total_votes"))
    g = rows.groupBy(*key).agg(
        F.max(win).alias("w"), F.max(F.when(F.col("_r") == 2, F.col("totvotpoll"))).alias("second")
    )
    return g.select(
        "year",
        "pc_no",
        F.upper("w.st_name").alias("state"),
        F.col("w.pc_name").alias("pc_name"),
        F.col("w.cand_name").alias("cand_name"),
        F.col("w.partyabbre").alias("party"),
        F.col("w.totvotpoll").alias("votes"),
        (F.col("w.totvotpoll") - F.coalesce(F.col("second"), F.col("w.totvotpoll"))).alias("margin"),
        F.col("w.total_votes").alias("total_votes"),
    )


def election_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner of every constituency in every election year."""
    return winners(load_votes(spark, data_dir))


ELECTION_WINNERS_SQL = """
WITH t AS (SELECT year, pc_no, sum(totvotpoll) AS total_votes FROM constituency_votes GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, pc_no ORDER BY totvotpoll DESC, cand_name) AS r
      FROM constituency_votes WHERE partyabbre <> 'NOTA'),
w AS (SELECT * FROM r WHERE r = 1), s AS (SELECT * FROM r WHERE r = 2)
SELECT w.year, w.pc_no, upper(w.st_name) AS state, w.pc_name, w.cand_name, w.partyabbre AS party, w.totvotpoll AS votes,
       w.totvotpoll - coalesce(s.totvotpoll, w.totvotpoll) AS margin, t.total_votes
FROM w JOIN t USING (year, pc_no) LEFT JOIN s USING (year, pc_no)
"""


def latest_winners(votes: DataFrame) -> DataFrame:
    """Winners of the latest election year (a scalar subquery picks the year)."""
    latest = votes.agg(F.max("year")).scalar()
    return winners(votes.where(F.col("year") == latest))


def alliance_of(party, alliances: dict[str, list[str]]) -> F.Column:
    """First alliance listing the party, else ``Others``."""
    p = F.col(party) if isinstance(party, str) else party
    expr = None
    for name, members in alliances.items():
        expr = F.when(p.isin(members), name) if expr is None else expr.when(p.isin(members), name)
    return expr.otherwise(OTHERS) if expr is not None else F.lit(OTHERS)


def seat_share(
    spark: SparkSession, data_dir: str, alliances: dict[str, list[str]] | None = None, top_parties: int = 10
) -> DataFrame:
    """Seats of the latest election per alliance, per top party and per party
    within each state, with the share of the relevant constituencies."""
    alliances = alliances or DEFAULT_ALLIANCES
    w = latest_winners(load_votes(spark, data_dir)).select("state", "party")
    seats_total = w.agg(F.count(F.lit(1))).scalar()
    by_alliance = w.groupBy(alliance_of("party", alliances).alias("group")).agg(F.count(F.lit(1)).alias("seats"))
    by_party = w.groupBy(F.col("party").alias("group")).agg(F.count(F.lit(1)).alias("seats"))
    top = top_k(by_party, top_parties, [F.col("seats").desc(), F.col("group")], "_r").drop("_r")
    state_party = w.groupBy("state", "party").agg(F.count(F.lit(1)).alias("seats"))
    state_party = state_party.withColumn("_state_total", F.sum("seats").over(Window.partitionBy("state")))
    national = by_alliance.select(F.lit("alliance").alias("kind"), "group", "seats").unionByName(
        top.select(F.lit("party").alias("kind"), "group", "seats")
    )
    national = national.withColumn("share", 100.0 * F.col("seats") / seats_total)
    local = state_party.select(
        F.lit("state_party").alias("kind"),
        F.concat_ws(" / ", "state", "party").alias("group"),
        "seats",
        (100.0 * F.col("seats") / F.col("_state_total")).alias("share"),
    )
    return national.unionByName(local)


def seat_share_sql(alliances: dict[str, list[str]] | None = None) -> str:
    alliances = alliances or DEFAULT_ALLIANCES
    case = " ".join(
        f"WHEN party IN ({', '.join(repr(p) for p in members)}) THEN '{name}'" for name, members in alliances.items()
    )
    return f"""
WITH v AS (SELECT * FROM constituency_votes WHERE year = (SELECT max(year) FROM constituency_votes)),
r AS (SELECT *, row_number() OVER (PARTITION BY year, pc_no ORDER BY totvotpoll DESC, cand_name) AS r
      FROM v WHERE partyabbre <> 'NOTA'),
w AS (SELECT upper(st_name) AS state, partyabbre AS party FROM r WHERE r = 1),
n AS (SELECT count(*) AS c FROM w),
a AS (SELECT 'alliance' AS kind, CASE {case} ELSE 'Others' END AS "group", count(*) AS seats FROM w GROUP BY 2),
p AS (SELECT 'party' AS kind, party AS "group", count(*) AS seats FROM w GROUP BY 2 ORDER BY seats DESC, "group" LIMIT 10),
sp AS (SELECT state, party, count(*) AS seats FROM w GROUP BY ALL)
SELECT kind, "group", seats, 100.0 * seats / (SELECT c FROM n) AS share FROM a
UNION ALL SELECT kind, "group", seats, 100.0 * seats / (SELECT c FROM n) FROM p
UNION ALL SELECT 'state_party', state || ' / ' || party, seats, 100.0 * seats / sum(seats) OVER (PARTITION BY state) FROM sp
"""


SEAT_SHARE_SQL = seat_share_sql()


def vote_share(spark: SparkSession, data_dir: str, parties: tuple[str, ...] = ("LPP", "NDF")) -> DataFrame:
    """Chosen parties' percentage of all votes cast each year (to 2 places)."""
    v = load_votes(spark, data_dir)
    per = v.groupBy("year").agg(
        F.sum("totvotpoll").alias("_total"),
        *[F.sum(F.when(F.col("partyabbre") == p, F.col("totvotpoll")).otherwise(0)).alias(f"_p{i}") for i, p in enumerate(parties)],
    )
    pairs = F.array(*[F.struct(F.lit(p).alias("party"), F.col(f"_p{i}").alias("votes")) for i, p in enumerate(parties)])
    long = per.select("year", "_total", F.inline(pairs))
    return long.select("year", "party", F.col("votes").cast("long").alias("votes"), pct_2dp("votes", "_total").alias("pct"))


VOTE_SHARE_SQL = f"""
WITH t AS (SELECT year, sum(totvotpoll) AS total FROM constituency_votes GROUP BY year),
p AS (SELECT year, party FROM t CROSS JOIN (VALUES ('LPP'), ('NDF')) AS x(party)),
s AS (SELECT year, partyabbre AS party, sum(totvotpoll) AS votes FROM constituency_votes GROUP BY ALL)
SELECT p.year, p.party, CAST(coalesce(s.votes, 0) AS BIGINT) AS votes, {sql_ratio_2dp("coalesce(s.votes, 0)", "t.total", 100)} AS pct
FROM p JOIN t USING (year) LEFT JOIN s USING (year, party)
"""


class DuplicateKeyError(ValueError):
    """A validated one-to-one join found a repeated key."""


def join_one_to_one(left: DataFrame, right: DataFrame, on: list[str], names=("left", "right")) -> DataFrame:
    """Inner join that fails unless ``on`` is unique on both sides.

    Each check is an aggregate that returns at most one offending key.
    """
    for side, df in zip(names, (left, right)):
        dup = df.groupBy(*on).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"{side} side repeats key {dict(zip(on, dup[0][: len(on)]))}")
    return left.join(right, on, "inner")


def constituency_validated_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest winners joined one-to-one to the previous election's constituency
    list, with the previous winner's party."""
    v = load_votes(spark, data_dir)
    latest = v.agg(F.max("year")).scalar()
    previous = v.where(F.col("year") < latest).agg(F.max("year")).scalar()
    left = winners(v.where(F.col("year") == latest)).select("pc_no", "state", "pc_name", "party")
    prev_votes = v.where(F.col("year") == previous)
    right = prev_votes.select("pc_no", F.upper("st_name").alias("prev_state"), F.col("pc_name").alias("prev_pc_name"), "pc_type").distinct()
    joined = join_one_to_one(left, right, ["pc_no"], ("latest winners", "previous constituencies"))
    prev_w = winners(prev_votes).select("pc_no", F.col("party").alias("previous_party"))
    return joined.join(prev_w, "pc_no", "left").select("pc_no", "state", "pc_name", "pc_type", "party", "previous_party")


def election_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest seats as state-to-party rows with state subtotals and a grand total."""
    w = latest_winners(load_votes(spark, data_dir))
    r = w.rollup("state", "party").agg(F.count(F.lit(1)).alias("seats"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return r.select(level.cast("int").alias("level"), "state", "party", "seats")


ELECTION_HIERARCHY_TOTALS_SQL = """
WITH v AS (SELECT * FROM constituency_votes WHERE year = (SELECT max(year) FROM constituency_votes)),
r AS (SELECT *, row_number() OVER (PARTITION BY year, pc_no ORDER BY totvotpoll DESC, cand_name) AS r
      FROM v WHERE partyabbre <> 'NOTA'),
w AS (SELECT upper(st_name) AS state, partyabbre AS party FROM r WHERE r = 1)
SELECT 2 AS level, state, party, count(*) AS seats FROM w GROUP BY ALL
UNION ALL SELECT 1, state, NULL, count(*) FROM w GROUP BY state
UNION ALL SELECT 0, NULL, NULL, count(*) FROM w
"""
