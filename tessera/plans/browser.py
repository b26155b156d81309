"""Browser-history jobs: parsing, monthly site ranks, hour windows, code-host
paths, title words and search terms.

URLs are split with the generic URI pattern rather than a strict parser, so a
URL with a space still yields its parts, and a missing part is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text, timefn
from tessera.operators.ranking import rank_within, top_k
from tessera.session import store_path, write_table
from tessera.sources.exports import load_browser_visits

# Generic URI pattern: scheme, authority, path, query, fragment.
URI_PATTERN = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"
# Wall clock the visit times are reported in.
VISIT_ZONE = "+05:30"
CODE_HOST = "code.example"
# Hour windows of the hour-window report: name, start hour, end hour.
HOUR_WINDOWS = [("night", 20, 0), ("work", 10, 17)]


def url_parts(url) -> dict[str, F.Column]:
    """Host with one leading ``www.`` removed, path and query of a URL."""
    u = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(u, URI_PATTERN, 4)
    return {
        "netloc": F.regexp_replace(authority, r"^www\.", ""),
        "path": F.regexp_extract(u, URI_PATTERN, 5),
        "query": F.regexp_extract(u, URI_PATTERN, 7),
    }


def parse_visits(raw: DataFrame, zone: str = VISIT_ZONE) -> DataFrame:
    """Visits with their wall-clock time in ``zone`` and URL parts; ``visited_at``
    is null where the time text cannot be parsed."""
    parts = url_parts("url")
    return raw.select(
        timefn.wall_clock(timefn.parse_instant("timestamp"), zone).alias("visited_at"),
        "url",
        "title",
        parts["netloc"].alias("netloc"),
        parts["path"].alias("path"),
        parts["query"].alias("query"),
        "timestamp",
    )


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed visits with a valid time."""
    return parse_visits(load_browser_visits(spark, data_dir)).where(F.col("visited_at").isNotNull()).drop("timestamp")


def browser_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the browser export and store it; unparseable times go to a
    ``rejected`` table beside it instead of becoming null."""
    out_path = out_path or store_path(spark, "tables", "browser_visits", data_dir=data_dir)
    parsed = parse_visits(load_browser_visits(spark, data_dir))
    write_table(parsed.where(F.col("visited_at").isNull()).select("timestamp", "url", "title"), out_path + "_rejected")
    good = parsed.where(F.col("visited_at").isNotNull()).select("visited_at", "url", "title", "netloc", "path", "query")
    return write_table(good, out_path)


_SQL_VISITS = r"""
v AS (SELECT CAST(CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS TIMESTAMP) AS visited_at, url, title,
             regexp_replace(regexp_extract(url, '^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?', 4), '^www\.', '') AS netloc,
             regexp_extract(url, '^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?', 5) AS path,
             regexp_extract(url, '^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?', 7) AS query
      FROM browser_visits)
"""

BROWSER_INGEST_SQL = "WITH " + _SQL_VISITS + " SELECT * FROM v"


def top_domains_monthly(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Sites by visits in every year and month, dense-ranked (ties share a rank)."""
    v = visits(spark, data_dir)
    counts = v.groupBy(F.year("visited_at").alias("year"), F.month("visited_at").alias("month"), "netloc").agg(
        F.count(F.lit(1)).alias("visits")
    )
    return rank_within(counts, ["year", "month"], [F.col("visits").desc()], n, "rank", method="dense_rank")


TOP_DOMAINS_MONTHLY_SQL = (
    "WITH "
    + _SQL_VISITS
    + """, c AS (SELECT year(visited_at) AS year, month(visited_at) AS month, netloc, count(*) AS visits FROM v GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY visits DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10"""
)


def hour_window_report(spark: SparkSession, data_dir: str, windows=None, n: int = 10) -> DataFrame:
    """Top sites and weekday counts for visits inside each hour window.

    The windows are tagged in one pass: each visit is exploded to the windows it
    falls in, then one aggregate per output kind.
    """
    windows = windows or HOUR_WINDOWS
    v = visits(spark, data_dir).select("netloc", F.hour("visited_at").alias("h"), timefn.iso_weekday("visited_at").alias("wd"))
    tags = F.array(*[F.when(timefn.in_hour_window("h", s, e), F.lit(name)) for name, s, e in windows])
    tagged = v.select("netloc", "wd", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("window"))
    sites = tagged.groupBy("window", "netloc").agg(F.count(F.lit(1)).alias("visits"))
    sites = rank_within(sites, ["window"], [F.col("visits").desc(), "netloc"], n, "rank")
    days = tagged.groupBy("window", "wd").agg(F.count(F.lit(1)).alias("visits"))
    return sites.select("window", F.lit("site").alias("kind"), F.col("netloc").alias("value"), "visits", "rank").unionByName(
        days.select("window", F.lit("weekday").alias("kind"), F.col("wd").cast("string").alias("value"), "visits",
                    F.lit(None).cast("int").alias("rank"))
    )


HOUR_WINDOW_REPORT_SQL = (
    "WITH "
    + _SQL_VISITS
    + """, t AS (SELECT 'night' AS "window", netloc, isodow(visited_at) AS wd FROM v WHERE hour(visited_at) >= 20 OR hour(visited_at) < 0
      UNION ALL SELECT 'work', netloc, isodow(visited_at) FROM v WHERE hour(visited_at) >= 10 AND hour(visited_at) < 17),
s AS (SELECT "window", netloc, count(*) AS visits FROM t GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "window" ORDER BY visits DESC, netloc) AS INTEGER) AS rank FROM s)
SELECT "window", 'site' AS kind, netloc AS value, visits, rank FROM r WHERE rank <= 10
UNION ALL SELECT "window", 'weekday', CAST(wd AS VARCHAR), count(*), CAST(NULL AS INTEGER) FROM t GROUP BY ALL"""
)


def path_category(path) -> F.Column:
    """Code-host page category by ordered rules: home, search, profile, or the
    ``owner/repo`` of the first two segments (null if either is empty)."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.split(p, "/")
    owner, repo = F.get(seg, 1), F.get(seg, 2)
    slashes = F.length(p) - F.length(F.regexp_replace(p, "/", ""))
    repo_cat = F.when((F.coalesce(owner, F.lit("")) != "") & (F.coalesce(repo, F.lit("")) != ""), F.concat_ws("/", owner, repo))
    return (
        F.when(p.isin("", "/", "/feed"), "home")
        .when(p.startswith("/search"), "search")
        .when(slashes == 1, "profile")
        .otherwise(repo_cat)
    )


def code_host_paths(spark: SparkSession, data_dir: str, host: str = CODE_HOST, n: int = 10) -> DataFrame:
    """Top page categories on the code host."""
    v = visits(spark, data_dir).where(F.col("netloc") == host)
    cats = v.select(path_category("path").alias("category")).where(F.col("category").isNotNull())
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("visits"))
    return top_k(counts, n, [F.col("visits").desc(), "category"]).select("category", "visits", "rank")


CODE_HOST_PATHS_SQL = (
    "WITH "
    + _SQL_VISITS
    + """, c AS (SELECT CASE WHEN path IN ('', '/', '/feed') THEN 'home' WHEN starts_with(path, '/search') THEN 'search'
                   WHEN length(path) - length(replace(path, '/', '')) = 1 THEN 'profile'
                   WHEN coalesce(split_part(path, '/', 2), '') <> '' AND coalesce(split_part(path, '/', 3), '') <> ''
                     THEN split_part(path, '/', 2) || '/' || split_part(path, '/', 3) END AS category
             FROM v WHERE netloc = 'code.example'),
k AS (SELECT category, count(*) AS visits FROM c WHERE category IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY visits DESC, category) AS INTEGER) AS rank FROM k) WHERE rank <= 10"""
)


def browser_title_terms(spark: SparkSession, data_dir: str, n: int = 100, stop_words=None) -> DataFrame:
    """Most frequent title words after removing stop words and site words.

    Site words are the labels of every host seen; they are removed with an
    anti-join, so their number never has to fit in memory.
    """
    stop_words = list(stop_words if stop_words is not None else text.ENGLISH_STOP_WORDS)
    v = parse_visits(load_browser_visits(spark, data_dir))
    words = v.where(F.col("title").isNotNull()).select(F.explode(text.letter_words("title")).alias("word"))
    words = words.where((F.length("word") > 1) & ~F.col("word").isin(stop_words))
    labels = v.select(F.explode(F.split("netloc", r"\.")).alias("word")).distinct()
    counts = words.join(labels, "word", "left_anti").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, n, [F.col("occurrences").desc(), "word"])


def browser_title_terms_sql(stop_words=None) -> str:
    stop_words = stop_words if stop_words is not None else text.ENGLISH_STOP_WORDS
    listed = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
    return (
        "WITH "
        + _SQL_VISITS
        + f""", w AS (SELECT unnest(regexp_extract_all(lower(title), '\\p{{L}}+')) AS word FROM v WHERE title IS NOT NULL),
l AS (SELECT DISTINCT unnest(string_split(netloc, '.')) AS word FROM v),
c AS (SELECT word, count(*) AS occurrences FROM w WHERE length(word) > 1 AND word NOT IN ({listed})
      AND word NOT IN (SELECT word FROM l) GROUP BY 1)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank FROM c) WHERE rank <= 100"""
    )


BROWSER_TITLE_TERMS_SQL = browser_title_terms_sql()


def search_term(query) -> F.Column:
    """The first ``q`` parameter of a query string, decoded and normalised."""
    q = F.regexp_extract(F.col(query) if isinstance(query, str) else query, r"(?:^|&)q=([^&]*)", 1)
    decoded = F.coalesce(F.try_url_decode(q), F.regexp_replace(q, r"\+", " "))
    return F.lower(text.collapse_spaces(decoded))


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms from ``q=`` parameters with their count and first and last time."""
    v = visits(spark, data_dir).where(F.col("query").rlike(r"(^|&)q="))
    t = v.select(search_term("query").alias("term"), "visited_at").where(F.col("term") != "")
    return t.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.min("visited_at").alias("first_seen"), F.max("visited_at").alias("last_seen")
    )


SEARCH_QUERIES_SQL = (
    "WITH "
    + _SQL_VISITS
    + r""", t AS (SELECT lower(trim(regexp_replace(url_decode(replace(regexp_extract(query, '(?:^|&)q=([^&]*)', 1), '+', ' ')), '\s+', ' ', 'g'))) AS term,
             visited_at FROM v WHERE regexp_matches(query, '(^|&)q='))
SELECT term, count(*) AS searches, min(visited_at) AS first_seen, max(visited_at) AS last_seen FROM t WHERE term <> '' GROUP BY 1"""
)
