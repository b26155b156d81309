"""Keyword research: dictionary tags, weighted scores and de-duplication.

Tags are case-insensitive substring tests, native column expressions over the
whole table. Scaling by the maximum uses scalar subqueries, so the maxima are
computed once and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

# Default dictionaries: category and intent words matched as substrings.
CATEGORIES = {
    "brand": ["acmeshoes", "brandx", "zenthread", "kumo"],
    "location": ["near me", "berlin", "austin", "delhi", "online"],
    "competition": ["vs", "alternative", "compare", "cheaper"],
}
INTENTS = {
    "transactional": ["buy", "price", "discount"],
    "navigational": ["login", "official site"],
    "comparison": ["best", "review"],
    "informational": ["how to", "what is", "why"],
}
# Score weights of each category and intent flag.
CATEGORY_WEIGHTS = {"brand": 7, "location": 6, "competition": 5}
INTENT_WEIGHTS = {"transactional": 4, "navigational": 3, "comparison": 2, "informational": 1}


def load_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_keywords")


def contains_any(col, words: list[str]) -> F.Column:
    """True when the lower-cased text contains any of ``words``."""
    low = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = F.lit(False)
    for w in words:
        expr = expr | low.contains(w.lower())
    return expr


def tag_keywords(df: DataFrame, col: str = "keyword", categories=None, intents=None) -> DataFrame:
    """One flag per dictionary plus ``no_intent``."""
    categories = categories or CATEGORIES
    intents = intents or INTENTS
    flags = {**categories, **intents}
    out = df.select("*", *[contains_any(col, words).alias(name) for name, words in flags.items()])
    no_intent = F.lit(True)
    for name in intents:
        no_intent = no_intent & ~F.col(name)
    return out.withColumn("no_intent", no_intent)


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword row with its category, intent and no-intent flags."""
    return tag_keywords(load_keywords(spark, data_dir))


def keyword_tags_sql() -> str:
    flags = {**CATEGORIES, **INTENTS}
    cols = ", ".join(
        "(" + " OR ".join(f"contains(lower(keyword), '{w}')" for w in words) + f") AS {name}" for name, words in flags.items()
    )
    no_intent = " AND ".join(f"NOT ({' OR '.join(f'contains(lower(keyword), {w!r})' for w in ws)})" for ws in INTENTS.values())
    return f"SELECT keyword, volume, {cols}, ({no_intent}) AS no_intent FROM search_keywords"


KEYWORD_TAGS_SQL = keyword_tags_sql()


def score_keywords(tagged: DataFrame) -> DataFrame:
    """Count and weighted scores, each divided by its maximum, then summed."""

    def total(names: dict[str, int], weighted: bool) -> F.Column:
        expr = F.lit(0)
        for name, weight in names.items():
            expr = expr + F.col(name).cast("int") * (weight if weighted else 1)
        return expr.cast("int")

    scored = tagged.select(
        "keyword",
        "volume",
        total(CATEGORY_WEIGHTS, False).alias("category_count"),
        total(CATEGORY_WEIGHTS, True).alias("category_weight"),
        total(INTENT_WEIGHTS, False).alias("intent_count"),
        total(INTENT_WEIGHTS, True).alias("intent_weight"),
    )
    parts = ["category_count", "category_weight", "intent_count", "intent_weight"]
    maxima = scored.agg(*[F.max(p).alias(p) for p in parts])
    score = F.lit(0.0)
    for p in parts:
        m = maxima.select(p).scalar()
        score = score + F.when(m > 0, F.col(p) / m).otherwise(F.lit(0.0))
    return scored.withColumn("score", score.cast("double"))


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows with their category and intent scores."""
    return score_keywords(tag_keywords(load_keywords(spark, data_dir)))


def keyword_scores_sql() -> str:
    def total(weights, weighted):
        terms = []
        for name, w in weights.items():
            words = {**CATEGORIES, **INTENTS}[name]
            cond = " OR ".join(f"contains(lower(keyword), '{x}')" for x in words)
            terms.append(f"CASE WHEN {cond} THEN {w if weighted else 1} ELSE 0 END")
        return "CAST(" + " + ".join(terms) + " AS INTEGER)"

    parts = ["category_count", "category_weight", "intent_count", "intent_weight"]
    score = " + ".join(f"CASE WHEN (SELECT max({p}) FROM s) > 0 THEN {p} / (SELECT max({p}) FROM s) ELSE 0.0 END" for p in parts)
    return f"""
WITH s AS (SELECT keyword, volume, {total(CATEGORY_WEIGHTS, False)} AS category_count,
                  {total(CATEGORY_WEIGHTS, True)} AS category_weight, {total(INTENT_WEIGHTS, False)} AS intent_count,
                  {total(INTENT_WEIGHTS, True)} AS intent_weight FROM search_keywords)
SELECT *, {score} AS score FROM s
"""


KEYWORD_SCORES_SQL = keyword_scores_sql()


def low_intent_keywords(spark: SparkSession, data_dir: str, categories: tuple[str, ...] = ("location",)) -> DataFrame:
    """Keywords with no intent that fall only into the given categories."""
    t = tag_keywords(load_keywords(spark, data_dir))
    any_given = F.lit(False)
    for c in categories:
        any_given = any_given | F.col(c)
    no_other = F.lit(True)
    for c in CATEGORIES:
        if c not in categories:
            no_other = no_other & ~F.col(c)
    return t.where(F.col("no_intent") & any_given & no_other).select("keyword", "volume")


def low_intent_keywords_sql() -> str:
    def has(name):
        return "(" + " OR ".join(f"contains(lower(keyword), '{w}')" for w in {**CATEGORIES, **INTENTS}[name]) + ")"

    no_intent = " AND ".join(f"NOT {has(n)}" for n in INTENTS)
    others = " AND ".join(f"NOT {has(n)}" for n in CATEGORIES if n != "location")
    return f"SELECT keyword, volume FROM search_keywords WHERE {no_intent} AND {has('location')} AND {others}"


LOW_INTENT_KEYWORDS_SQL = low_intent_keywords_sql()


def normalize_keyword(col) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def keyword_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised keyword: the highest-volume spelling (ties by the
    original text), the number of spellings and their summed volume."""
    k = load_keywords(spark, data_dir).withColumn("norm", normalize_keyword("keyword"))
    best = F.min_by(F.struct("keyword", "volume"), F.struct(-F.col("volume"), F.col("keyword")))
    g = k.groupBy("norm").agg(best.alias("b"), F.count(F.lit(1)).alias("copies"), F.sum("volume").alias("total_volume"))
    return g.select("norm", "b.keyword", "b.volume", "copies", "total_volume")


KEYWORD_DEDUP_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm, *
           FROM search_keywords),
r AS (SELECT *, row_number() OVER (PARTITION BY norm ORDER BY volume DESC, keyword) AS r,
             count(*) OVER (PARTITION BY norm) AS copies, sum(volume) OVER (PARTITION BY norm) AS total_volume FROM k)
SELECT norm, keyword, volume, copies, CAST(total_volume AS BIGINT) AS total_volume FROM r WHERE r = 1
"""
