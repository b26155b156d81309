"""Business questions over a data-jobs salary survey.

Each answer is one grouped aggregate over the survey; conditional aggregates
replace the self-joins a hand-written SQL version would use, so every question
reads the table once. Means are compared through their integer sums and counts
where a strict comparison decides membership, which is exact at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import mean_2dp, pct_2dp, ratio_2dp, sql_ratio_2dp
from tessera.operators.ranking import average_rank, rank_within
from tessera.session import read_table

SALARY_COLUMNS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]


def load_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salaries")


def salary_remote_manager_countries(spark: SparkSession, data_dir: str, min_usd: int = 90_000) -> DataFrame:
    """Countries with fully remote manager roles paying more than ``min_usd``."""
    s = load_salaries(spark, data_dir)
    keep = F.col("job_title").contains("Manager") & (F.col("salary_in_usd") > min_usd) & (F.col("remote_ratio") == 100)
    return s.where(keep).groupBy("company_location").agg(F.count(F.lit(1)).alias("roles"))


SALARY_REMOTE_MANAGER_COUNTRIES_SQL = """
SELECT company_location, count(*) AS roles FROM salaries
WHERE contains(job_title, 'Manager') AND salary_in_usd > 90000 AND remote_ratio = 100 GROUP BY 1
"""


def salary_large_company_countries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top countries by entry-level answers from large companies."""
    s = load_salaries(spark, data_dir).where((F.col("experience_level") == "EN") & (F.col("company_size") == "L"))
    counts = s.groupBy("company_location").agg(F.count(F.lit(1)).alias("answers"))
    top = counts.orderBy(F.col("answers").desc(), "company_location").limit(n)
    return rank_within(top, [], [F.col("answers").desc(), "company_location"]).select("rank", "company_location", "answers")


SALARY_LARGE_COMPANY_COUNTRIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company_location) AS INTEGER) AS rank, company_location,
         count(*) AS answers
  FROM salaries WHERE experience_level = 'EN' AND company_size = 'L' GROUP BY company_location) WHERE rank <= 5
"""


def salary_remote_share(spark: SparkSession, data_dir: str, min_usd: int = 100_000) -> DataFrame:
    """Share of answers above ``min_usd`` that are fully remote, one pass."""
    s = load_salaries(spark, data_dir)
    high = F.col("salary_in_usd") > min_usd
    agg = s.agg(F.count_if(high).alias("base"), F.count_if(high & (F.col("remote_ratio") == 100)).alias("remote"))
    return agg.select("base", "remote", pct_2dp("remote", "base").alias("pct"))


SALARY_REMOTE_SHARE_SQL = f"""
WITH a AS (SELECT count(*) FILTER (WHERE salary_in_usd > 100000) AS base,
                  count(*) FILTER (WHERE salary_in_usd > 100000 AND remote_ratio = 100) AS remote FROM salaries)
SELECT base, remote, {sql_ratio_2dp("remote", "base", 100)} AS pct FROM a
"""


def salary_above_title_average(spark: SparkSession, data_dir: str, level: str = "EN") -> DataFrame:
    """Title and country pairs whose mean is strictly above the title's row-level mean.

    Country sums are aggregated first; the title totals are window sums over those
    few rows, so the survey is read and shuffled once.
    """
    s = load_salaries(spark, data_dir).where(F.col("experience_level") == level)
    pairs = s.groupBy("job_title", "company_location").agg(
        F.sum("salary_in_usd").alias("c_sum"), F.count(F.lit(1)).alias("answers")
    )
    w = Window.partitionBy("job_title")
    pairs = pairs.withColumn("t_sum", F.sum("c_sum").over(w)).withColumn("t_n", F.sum("answers").over(w))
    above = (F.col("c_sum").cast("decimal(38,0)") * F.col("t_n")) > (F.col("t_sum").cast("decimal(38,0)") * F.col("answers"))
    return pairs.where(above).select(
        "job_title",
        "company_location",
        (F.col("c_sum") / F.col("answers")).alias("country_mean"),
        (F.col("t_sum") / F.col("t_n")).alias("title_mean"),
        "answers",
    )


SALARY_ABOVE_TITLE_AVERAGE_SQL = """
WITH c AS (SELECT job_title, company_location, sum(salary_in_usd) AS cs, count(*) AS answers
           FROM salaries WHERE experience_level = 'EN' GROUP BY ALL),
t AS (SELECT *, sum(cs) OVER (PARTITION BY job_title) AS ts, sum(answers) OVER (PARTITION BY job_title) AS tn FROM c)
SELECT job_title, company_location, cs / answers AS country_mean, ts / tn AS title_mean, answers FROM t
WHERE cs * tn > ts * answers
"""


def _country_means(s: DataFrame) -> DataFrame:
    return s.groupBy("job_title", "company_location").agg(F.avg("salary_in_usd").alias("mean_usd"))


def salary_best_country_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the country or countries with the highest mean (ties kept)."""
    means = _country_means(load_salaries(spark, data_dir))
    best = rank_within(means, ["job_title"], [F.col("mean_usd").desc()], 1, "_r", method="dense_rank")
    return best.select("job_title", "company_location", "mean_usd")


SALARY_BEST_COUNTRY_PER_TITLE_SQL = """
WITH m AS (SELECT job_title, company_location, avg(salary_in_usd) AS mean_usd FROM salaries GROUP BY ALL)
SELECT * FROM m WHERE mean_usd = (SELECT max(mean_usd) FROM m AS x WHERE x.job_title = m.job_title)
"""


def salary_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional rank of each country's mean within its title (ties averaged)."""
    means = _country_means(load_salaries(spark, data_dir))
    return average_rank(means, ["job_title"], "mean_usd", descending=True)


SALARY_AVERAGE_RANK_SQL = """
WITH m AS (SELECT job_title, company_location, avg(salary_in_usd) AS mean_usd FROM salaries GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY job_title ORDER BY mean_usd DESC) AS DOUBLE)
          + (count(*) OVER (PARTITION BY job_title, mean_usd) - 1) / 2.0 AS avg_rank FROM m
"""


def salary_sustained_growth(spark: SparkSession, data_dir: str, as_of: int = 2024, years: int = 3) -> DataFrame:
    """Locations with answers in each of the last ``years`` years whose mean rose
    every year (strictly), from one conditional aggregate."""
    ys = [as_of - i for i in range(years - 1, -1, -1)]
    s = load_salaries(spark, data_dir).where(F.col("work_year").isin(ys))
    means = s.groupBy("company_location").agg(
        *[F.avg(F.when(F.col("work_year") == y, F.col("salary_in_usd"))).alias(f"m{y}") for y in ys]
    )
    cond = F.lit(True)
    for a, b in zip(ys, ys[1:]):
        cond = cond & (F.col(f"m{a}") < F.col(f"m{b}"))
    present = F.lit(True)
    for y in ys:
        present = present & F.col(f"m{y}").isNotNull()
    names = [f"mean_y{as_of - y}" for y in ys]
    return means.where(present & cond).select(
        "company_location", *[F.col(f"m{y}").alias(n) for y, n in zip(ys, names)]
    )


SALARY_SUSTAINED_GROWTH_SQL = """
WITH m AS (SELECT company_location,
                  avg(salary_in_usd) FILTER (WHERE work_year = 2022) AS mean_y2,
                  avg(salary_in_usd) FILTER (WHERE work_year = 2023) AS mean_y1,
                  avg(salary_in_usd) FILTER (WHERE work_year = 2024) AS mean_y0
           FROM salaries WHERE work_year IN (2022, 2023, 2024) GROUP BY 1)
SELECT * FROM m WHERE mean_y2 < mean_y1 AND mean_y1 < mean_y0
"""


def salary_remote_share_change(spark: SparkSession, data_dir: str, a: int = 2021, b: int = 2024) -> DataFrame:
    """Share of fully remote answers per experience level in two years, and the
    change between the rounded shares."""
    s = load_salaries(spark, data_dir).where(F.col("work_year").isin(a, b))
    remote = F.col("remote_ratio") == 100
    g = s.groupBy("experience_level").agg(
        F.count_if(F.col("work_year") == a).alias("na"),
        F.count_if((F.col("work_year") == a) & remote).alias("ra"),
        F.count_if(F.col("work_year") == b).alias("nb"),
        F.count_if((F.col("work_year") == b) & remote).alias("rb"),
    )
    g = g.where((F.col("ra") > 0) & (F.col("rb") > 0))
    out = g.select("experience_level", pct_2dp("ra", "na").alias(f"pct_{a}"), pct_2dp("rb", "nb").alias(f"pct_{b}"))
    return out.withColumn("change", F.col(f"pct_{b}") - F.col(f"pct_{a}"))


SALARY_REMOTE_SHARE_CHANGE_SQL = f"""
WITH g AS (SELECT experience_level,
                  count(*) FILTER (WHERE work_year = 2021) AS na,
                  count(*) FILTER (WHERE work_year = 2021 AND remote_ratio = 100) AS ra,
                  count(*) FILTER (WHERE work_year = 2024) AS nb,
                  count(*) FILTER (WHERE work_year = 2024 AND remote_ratio = 100) AS rb
           FROM salaries WHERE work_year IN (2021, 2024) GROUP BY 1),
p AS (SELECT experience_level, {sql_ratio_2dp("ra", "na", 100)} AS pct_2021, {sql_ratio_2dp("rb", "nb", 100)} AS pct_2024
      FROM g WHERE ra > 0 AND rb > 0)
SELECT *, pct_2024 - pct_2021 AS change FROM p
"""


def salary_yearly_change(spark: SparkSession, data_dir: str, a: int = 2023, b: int = 2024) -> DataFrame:
    """Percentage change of the rounded mean from year ``a`` to ``b`` per level and title."""
    s = load_salaries(spark, data_dir).where(F.col("work_year").isin(a, b))
    g = s.groupBy("experience_level", "job_title").agg(
        F.sum(F.when(F.col("work_year") == a, F.col("salary_in_usd"))).alias("sa"),
        F.count_if(F.col("work_year") == a).alias("na"),
        F.sum(F.when(F.col("work_year") == b, F.col("salary_in_usd"))).alias("sb"),
        F.count_if(F.col("work_year") == b).alias("nb"),
    ).where((F.col("na") > 0) & (F.col("nb") > 0))
    # Rounded means as whole cents, so the percentage is a ratio of integers.
    ca = F.round(mean_2dp("sa", "na") * 100).cast("long")
    cb = F.round(mean_2dp("sb", "nb") * 100).cast("long")
    g = g.withColumn("ca", ca).withColumn("cb", cb)
    return g.where(F.col("ca") != 0).select(
        "experience_level",
        "job_title",
        (F.col("ca") / 100.0).alias("m23"),
        (F.col("cb") / 100.0).alias("m24"),
        ratio_2dp(F.col("cb") - F.col("ca"), F.col("ca"), 100).alias("pct_change"),
    )


SALARY_YEARLY_CHANGE_SQL = f"""
WITH g AS (SELECT experience_level, job_title,
                  sum(salary_in_usd) FILTER (WHERE work_year = 2023) AS sa, count(*) FILTER (WHERE work_year = 2023) AS na,
                  sum(salary_in_usd) FILTER (WHERE work_year = 2024) AS sb, count(*) FILTER (WHERE work_year = 2024) AS nb
           FROM salaries WHERE work_year IN (2023, 2024) GROUP BY ALL HAVING na > 0 AND nb > 0),
c AS (SELECT experience_level, job_title,
             CAST(round(({sql_ratio_2dp("sa", "na")}) * 100) AS BIGINT) AS ca,
             CAST(round(({sql_ratio_2dp("sb", "nb")}) * 100) AS BIGINT) AS cb FROM g)
SELECT experience_level, job_title, ca / 100.0 AS m23, cb / 100.0 AS m24,
       {sql_ratio_2dp("cb - ca", "ca", 100)} AS pct_change FROM c WHERE ca <> 0
"""


def salary_scoped_view(spark: SparkSession, data_dir: str, level: str = "EN", view_name: str | None = None) -> DataFrame:
    """Per-role view: rows of one experience level, with full-time rows' work
    year shown as 2025. Registered as a temporary view; the table is untouched."""
    s = load_salaries(spark, data_dir)
    scoped = s.where(F.col("experience_level") == level).withColumn(
        "work_year", F.when(F.col("employment_type") == "FT", F.lit(2025)).otherwise(F.col("work_year")).cast("int")
    )
    scoped = scoped.select(*SALARY_COLUMNS)
    scoped.createOrReplaceTempView(view_name or f"salaries_{level.lower()}")
    return scoped


SALARY_SCOPED_VIEW_SQL = """
SELECT CAST(CASE WHEN employment_type = 'FT' THEN 2025 ELSE work_year END AS INTEGER) AS work_year,
       experience_level, employment_type, job_title, salary, salary_currency, salary_in_usd, employee_residence,
       remote_ratio, company_location, company_size
FROM salaries WHERE experience_level = 'EN'
"""


def salary_title_advice(
    spark: SparkSession,
    data_dir: str,
    experience_level: str = "SE",
    employment_type: str = "FT",
    company_location: str = "US",
    company_size: str = "M",
) -> DataFrame:
    """Job titles ranked by mean salary for one profile, a parameterised query."""
    load_salaries(spark, data_dir).createOrReplaceTempView("_salaries_for_advice")
    g = spark.sql(
        """
        SELECT job_title, avg(salary_in_usd) AS mean_usd, count(*) AS answers
        FROM _salaries_for_advice
        WHERE experience_level = :lvl AND employment_type = :emp AND company_location = :loc AND company_size = :size
        GROUP BY job_title
        """,
        args={"lvl": experience_level, "emp": employment_type, "loc": company_location, "size": company_size},
    )
    return rank_within(g, [], [F.col("mean_usd").desc(), "job_title"]).select("rank", "job_title", "mean_usd", "answers")


SALARY_TITLE_ADVICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(salary_in_usd) DESC, job_title) AS INTEGER) AS rank, job_title,
       avg(salary_in_usd) AS mean_usd, count(*) AS answers
FROM salaries WHERE experience_level = 'SE' AND employment_type = 'FT' AND company_location = 'US' AND company_size = 'M'
GROUP BY job_title
"""


def salary_title_year_pivot(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    """Mean USD salary per title with one column per year (pivot values given)."""
    s = load_salaries(spark, data_dir).where(F.col("work_year").isNotNull())
    wide = s.groupBy("job_title").pivot("work_year", list(years)).agg(F.avg("salary_in_usd"))
    return wide.select("job_title", *[F.col(str(y)).alias(f"y{y}") for y in years])


SALARY_TITLE_YEAR_PIVOT_SQL = (
    "SELECT job_title, "
    + ", ".join(f"avg(salary_in_usd) FILTER (WHERE work_year = {y}) AS y{y}" for y in range(2020, 2025))
    + " FROM salaries WHERE work_year IS NOT NULL GROUP BY job_title"
)


def salary_year_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing survey years filled with the most frequent year (smallest on ties).

    The mode is a scalar subquery over a per-year count, so it is computed once
    and inlined; no join with the survey is needed.
    """
    s = load_salaries(spark, data_dir)
    counts = s.where(F.col("work_year").isNotNull()).groupBy("work_year").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.agg(F.min_by("work_year", F.struct(-F.col("n"), F.col("work_year")))).scalar()
    return s.select(
        F.coalesce(F.col("work_year"), mode).cast("int").alias("work_year"),
        F.col("work_year").isNull().alias("imputed"),
        "experience_level",
        "job_title",
        "salary_in_usd",
        "company_location",
    )


SALARY_YEAR_IMPUTE_SQL = """
WITH m AS (SELECT work_year AS y FROM salaries WHERE work_year IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT CAST(coalesce(work_year, (SELECT y FROM m)) AS INTEGER) AS work_year, work_year IS NULL AS imputed,
       experience_level, job_title, salary_in_usd, company_location FROM salaries
"""
