"""Credit-risk preparation, profiling and feature selection.

The bank and bureau tables are joined on ``PROSPECTID``; the ``-99999``
sentinel becomes null in every numeric column; mostly missing columns and then
incomplete rows are dropped. Each statistic is one long-form job over every
column, so the job count does not grow with the column count.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import stats
from tessera.plans.elections import join_one_to_one
from tessera.operators.kendall import kendall_pairs
from tessera.operators.shapiro import shapiro_by_group
from tessera.session import read_table, store_path, stored_once, write_table

KEY = "PROSPECTID"
TARGET = "Approved_Flag"
SENTINEL = -99999
# A column is dropped when its null share reaches this fraction of the rows.
MAX_NULL_SHARE = 10000 / 51336
CATEGORICAL = ["MARITALSTATUS", "EDUCATION", "GENDER", "last_prod_enq2", "first_prod_enq2"]
GRID_CATEGORIES = [*CATEGORICAL, TARGET]
VIF_HIGH = 5.0
VIF_KEEP = 6.0


def sentinel_to_null(df: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Null the sentinel in every numeric column, in one projection."""
    nums = set(stats.numeric_columns(df))
    return df.select(*[F.when(F.col(c) != sentinel, F.col(c)).alias(c) if c in nums else F.col(c) for c in df.columns])


def credit_join(spark: SparkSession, data_dir: str, validate: bool = False) -> DataFrame:
    """Inner join of the bank and bureau tables with sentinels turned into null."""
    bank = read_table(spark, data_dir, "credit_bank")
    bureau = read_table(spark, data_dir, "credit_bureau")
    if validate:
        joined = join_one_to_one(bank, bureau, [KEY], ("credit_bank", "credit_bureau"))
    else:
        joined = bank.join(bureau, KEY, "inner")
    return sentinel_to_null(joined)


def sparse_columns(df: DataFrame, max_share: float = MAX_NULL_SHARE) -> list[str]:
    """Columns whose null share is at least ``max_share`` (one aggregate)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    n = row["_n"] or 0
    return [c for c in df.columns if n and row[c] / n >= max_share]


def clean_credit(joined: DataFrame, max_share: float = MAX_NULL_SHARE) -> tuple[DataFrame, list[str]]:
    """Drop mostly missing columns, then incomplete rows."""
    dropped = sparse_columns(joined, max_share)
    return joined.drop(*dropped).dropna(), dropped


def credit_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned modelling table, stored so that jobs neither plan nor run the join
    and the cleaning again for each of their steps. All jobs share it while the two
    credit tables stay as they are."""
    return stored_once(
        spark, "credit_model", data_dir, ["credit_bank", "credit_bureau"], lambda: clean_credit(credit_join(spark, data_dir))[0]
    )


def credit_merge_clean(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Join, clean and store the modelling table; fails when a prospect repeats in
    either table. The dropped columns are recorded beside the table."""
    out_path = out_path or store_path(spark, "tables", "credit_model", data_dir=data_dir)
    table, dropped = clean_credit(credit_join(spark, data_dir, validate=True))
    spark.createDataFrame([(json.dumps(dropped),)], "dropped_columns string").write.mode("overwrite").json(out_path + "_dropped")
    return write_table(table, out_path)


def _numeric(df: DataFrame) -> list[str]:
    return stats.numeric_columns(df, exclude=[KEY])


def credit_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column of the sentinel-cleaned join."""
    return stats.null_profile(credit_join(spark, data_dir))


def credit_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column of the modelling table, flagging category candidates."""
    t = credit_model_table(spark, data_dir)
    return stats.cardinality_profile(t, [c for c in t.columns if c != KEY])


def credit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the sentinel-cleaned join."""
    j = credit_join(spark, data_dir)
    return stats.describe(j, _numeric(j))


def credit_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.shape_profile(t, _numeric(t))


def credit_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.histogram(t, _numeric(t), bins)


def credit_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of monthly income, Scott bandwidth."""
    return stats.gaussian_kde(credit_model_table(spark, data_dir), "NETMONTHLYINCOME", points)


def credit_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.correlation_matrix(t, _numeric(t))


def credit_crosstab(spark: SparkSession, data_dir: str, classes=("P1", "P2", "P3", "P4")) -> DataFrame:
    """Zero-filled counts of education level by approval class."""
    t = credit_model_table(spark, data_dir)
    wide = t.groupBy("EDUCATION").pivot(TARGET, list(classes)).count()
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in classes]
    out = wide.select("EDUCATION", *cols)
    total = sum((F.col(c) for c in classes), F.lit(0))
    return out.withColumn("total", total.cast("long"))


def credit_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    nums = [c for c in _numeric(t)]
    return stats.category_measure_grid(t, GRID_CATEGORIES, nums)


def credit_iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.iqr_outliers(t, _numeric(t), k)


def credit_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of each categorical column and the approval class."""
    return stats.chi_square_test(credit_model_table(spark, data_dir), CATEGORICAL, TARGET)


def credit_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of each numeric column across approval classes (sentinel-cleaned join)."""
    j = credit_join(spark, data_dir)
    return stats.anova_test(j, _numeric(j), TARGET)


def credit_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.kruskal_test(t, _numeric(t), TARGET)


def credit_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.correlation_tests(t, _numeric(t))


# Columns with so many distinct values that pairs of them have millions of cells.
WIDEST = ["time_since_recent_payment", "pct_currentBal_all_TL", "NETMONTHLYINCOME", "Time_With_Curr_Empr", "Age_Oldest_TL", "Credit_Score"]


def credit_kendall_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-b and its pair counts for the columns with the most distinct values."""
    return kendall_pairs(credit_model_table(spark, data_dir), WIDEST)


def credit_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    return stats.normality_test(t, _numeric(t))


def credit_shapiro_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality of every numeric column within each approval class."""
    t = credit_model_table(spark, data_dir)
    return shapiro_by_group(t, _numeric(t), TARGET)


def _vif_rows(spark: SparkSession, cols: list[str], values: list[float | None]) -> DataFrame:
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("vif", T.DoubleType())])
    return spark.createDataFrame([(c, v) for c, v in zip(cols, values)], schema)


def credit_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred VIF of every numeric column against all the others (no
    intercept); exact collinearity gives infinity, an all-zero column null."""
    t = credit_model_table(spark, data_dir)
    cols = _numeric(t)
    g = stats.gram_matrix(t, cols)
    vifs = [stats.vif_from_gram(g, i, range(len(cols))) for i in range(len(cols))]
    return _vif_rows(spark, cols, vifs).withColumn("high", F.col("vif") > VIF_HIGH)


def vif_elimination(g, cols: list[str], threshold: float = VIF_KEEP) -> list[tuple[int, str, float | None, bool]]:
    """Walk columns in order, keeping each whose VIF against the columns still
    present is at most ``threshold``; a removed column leaves before the next step."""
    present = list(range(len(cols)))
    out = []
    for i, name in enumerate(cols):
        v = stats.vif_from_gram(g, i, present)
        keep = v is not None and v <= threshold
        if not keep:
            present.remove(i)
        out.append((i + 1, name, v, keep))
    return out


def credit_vif_elimination(spark: SparkSession, data_dir: str, threshold: float = VIF_KEEP) -> DataFrame:
    t = credit_model_table(spark, data_dir)
    cols = _numeric(t)
    rows = vif_elimination(stats.gram_matrix(t, cols), cols, threshold)
    return spark.createDataFrame(rows, "step int, column_name string, vif double, kept boolean")


def credit_feature_selection(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), out_path: str | None = None
) -> DataFrame:
    """Chi-square for categoricals, VIF elimination then ANOVA for numerics, with an
    always-keep list; the selected column list is stored for the model jobs."""
    out_path = out_path or store_path(spark, "models", "credit_selected_columns", data_dir=data_dir)
    t = credit_model_table(spark, data_dir)
    chi = stats.chi_square_test(t, CATEGORICAL, TARGET).select(
        "column_name", F.lit("chi_square").alias("stage"), "statistic", "p_value"
    )
    nums = _numeric(t)
    steps = vif_elimination(stats.gram_matrix(t, nums), nums)
    survivors = [name for _, name, _, kept in steps if kept]
    removed = spark.createDataFrame(
        [(name, "vif", v if v is None or math.isfinite(v) else float("inf"), None) for _, name, v, kept in steps if not kept],
        "column_name string, stage string, statistic double, p_value double",
    )
    parts = [chi, removed]
    if survivors:
        anova = stats.anova_test(t, survivors, TARGET).select(
            "column_name", F.lit("anova").alias("stage"), F.col("f_statistic").alias("statistic"), "p_value"
        )
        parts.append(anova)
    decided = parts[0]
    for p in parts[1:]:
        decided = decided.unionByName(p)
    kept = F.when(F.col("column_name").isin(list(keep)) if keep else F.lit(False), True).otherwise(
        (F.col("stage") != "vif") & F.coalesce(F.col("p_value") <= 0.05, F.lit(False))
    )
    result = decided.withColumn("kept", kept)
    stored = write_table(result, out_path)
    return stored


# ---------------------------------------------------------------- reference SQL

BANK_NUMERIC = [
    "Total_TL", "Tot_Closed_TL", "Tot_Active_TL", "Total_TL_opened_L6M", "Tot_TL_closed_L6M", "pct_tl_open_L6M",
    "pct_tl_closed_L6M", "Tot_Missed_Pmnt", "Auto_TL", "CC_TL", "Home_TL", "PL_TL", "Age_Oldest_TL", "Age_Newest_TL",
]
BUREAU_NUMERIC = [
    "time_since_recent_payment", "time_since_first_deliquency", "max_delinquency_level", "num_times_delinquent",
    "num_deliq_6mts", "num_std", "recent_level_of_deliq", "enq_L3m", "tot_enq", "AGE", "NETMONTHLYINCOME",
    "Time_With_Curr_Empr", "CC_utilization", "pct_currentBal_all_TL", "CC_Flag", "PL_Flag", "HL_Flag", "GL_Flag",
]
BUREAU_TEXT = ["MARITALSTATUS", "EDUCATION", "GENDER", "last_prod_enq2", "first_prod_enq2"]
# Columns the cleaning drops on the survey tables (null share at or over the limit).
SPARSE_ON_SURVEY = ["time_since_first_deliquency", "max_delinquency_level", "CC_utilization"]


def _sql_joined() -> str:
    nums = [*BANK_NUMERIC, *BUREAU_NUMERIC, "Credit_Score"]
    cols = ", ".join(
        [f"{KEY}"]
        + [f"CASE WHEN {c} = -99999 THEN NULL ELSE {c} END AS {c}" for c in BANK_NUMERIC]
        + [f"CASE WHEN {c} = -99999 THEN NULL ELSE {c} END AS {c}" for c in BUREAU_NUMERIC]
        + BUREAU_TEXT
        + ["CASE WHEN Credit_Score = -99999 THEN NULL ELSE Credit_Score END AS Credit_Score", TARGET]
    )
    del nums
    return f"j AS (SELECT {cols} FROM credit_bank JOIN credit_bureau USING ({KEY}))"


def _sql_clean() -> str:
    keep = [c for c in [KEY, *BANK_NUMERIC, *BUREAU_NUMERIC, *BUREAU_TEXT, "Credit_Score", TARGET] if c not in SPARSE_ON_SURVEY]
    cond = " AND ".join(f"{c} IS NOT NULL" for c in keep)
    return _sql_joined() + f", m AS (SELECT {', '.join(keep)} FROM j WHERE {cond})"


def _model_numeric() -> list[str]:
    return [c for c in [*BANK_NUMERIC, *BUREAU_NUMERIC, "Credit_Score"] if c not in SPARSE_ON_SURVEY]


CREDIT_MERGE_CLEAN_SQL = "WITH " + _sql_clean() + " SELECT * FROM m"

CREDIT_NULL_PROFILE_SQL = (
    "WITH " + _sql_joined() + ", u AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM j"
        for c in [KEY, *BANK_NUMERIC, *BUREAU_NUMERIC, *BUREAU_TEXT, "Credit_Score", TARGET]
    )
    + ") SELECT column_name, nulls, 100.0 * nulls / rows AS null_pct, rows FROM u"
)

CREDIT_DESCRIBE_SQL = (
    "WITH " + _sql_joined() + " "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS median, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM j"
        for c in [*BANK_NUMERIC, *BUREAU_NUMERIC, "Credit_Score"]
    )
)

CREDIT_CROSSTAB_SQL = (
    "WITH " + _sql_clean() + " SELECT EDUCATION, "
    + ", ".join(f"count(*) FILTER (WHERE {TARGET} = '{p}') AS {p}" for p in ["P1", "P2", "P3", "P4"])
    + ", count(*) FILTER (WHERE Approved_Flag IN ('P1', 'P2', 'P3', 'P4')) AS total FROM m GROUP BY EDUCATION"
)

CREDIT_IQR_OUTLIERS_SQL = (
    "WITH " + _sql_clean() + ", q AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3, "
        f"list({c}::DOUBLE) AS vals FROM m"
        for c in _model_numeric()
    )
    + "), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q) "
    + "SELECT column_name, q1, q3, lower, upper, len(list_filter(vals, lambda v: v < lower)) AS below, "
    + "len(list_filter(vals, lambda v: v > upper)) AS above FROM f"
)

CREDIT_CORRELATION_MATRIX_SQL = (
    "WITH " + _sql_clean() + " "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN stddev_samp({a}::DOUBLE) > 0 AND stddev_samp({b}::DOUBLE) > 0 "
        f"THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM m"
        for a in _model_numeric() for b in _model_numeric()
    )
)

CREDIT_HISTOGRAM_SQL = (
    "WITH " + _sql_clean() + ", l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM m" for c in _model_numeric())
    + "), r AS (SELECT column_name, min(v) AS a, max(v) AS b, count(*) AS rows FROM l GROUP BY 1), "
    + "g AS (SELECT column_name, a, b, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM r WHERE a < b), "
    + "c AS (SELECT column_name, 1 + "
    + " + ".join(f"CAST(v > a + {i} * ((b - a) / 10) AS INTEGER)" for i in range(1, 10))
    + " AS bin, count(*) AS n FROM l JOIN r USING (column_name) WHERE a < b GROUP BY ALL) "
    + "SELECT g.column_name, g.bin, CASE WHEN g.bin = 10 THEN b ELSE a + g.bin * (b - a) / 10 END AS breakpoint, "
    + "coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (column_name, bin) "
    + "UNION ALL SELECT column_name, 1, a, rows FROM r WHERE a = b"
)
