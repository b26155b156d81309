"""Profiling statistics and hypothesis tests over many columns at once.

Columns are processed in long form ``(column_name, value)`` so one job covers
every column: the number of Spark jobs does not grow with the column count.
Statistics are aggregated on Spark; only one row per column (or per column
pair) is turned into a p-value.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.distributions import chi2_upper_p, f_upper_p, nan_to_null, t_two_sided_p
from tessera.operators.kendall import kendall_pairs
from tessera.operators.ranks import average_ranks, exact_quantiles
from tessera.session import ensure_checkpoint_dir

ALPHA = 0.05


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long: one ``(ids..., column_name, value)`` row per cell, values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


# ---------------------------------------------------------------- profiles


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of every column, with the row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_rows"], cols, "column_name", "nulls")
    return long.select("column_name", "nulls", (100.0 * F.col("nulls") / F.col("_rows")).alias("null_pct"), F.col("_rows").alias("rows"))


def cardinality_profile(df: DataFrame, cols: Sequence[str], low: int = 10) -> DataFrame:
    """Distinct values per column, flagging ``low`` or fewer as category candidates."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    d = long.where(F.col("v").isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    return d.withColumn("is_category_candidate", F.col("distinct") <= low)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per column."""
    long = to_long(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    out = basic.join(q, "column_name", "left")
    return out.select(
        "column_name", "count", "nulls", "mean", nan_to_null(F.when(F.col("count") >= 2, F.col("std"))).alias("std"), "min",
        F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"), "max",
    )


def shape_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skew (all values, non-zero values, after log1p), excess
    kurtosis and zero count per column, ranked by skew."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    g = long.groupBy("column_name").agg(
        F.skewness(v).alias("skew"),
        F.skewness(F.when(v != 0, v)).alias("skew_nonzero"),
        F.skewness(F.when(v > -1, F.log1p(v))).alias("skew_log1p"),
        F.kurtosis(v).alias("kurtosis"),
        F.count_if(v == 0).alias("zeros"),
    )
    g = g.select("column_name", *[nan_to_null(c).alias(c) for c in ["skew", "skew_nonzero", "skew_log1p", "kurtosis"]], "zeros")
    w = Window.orderBy(F.col("skew").desc_nulls_last(), "column_name")
    return g.withColumn("skew_rank", F.row_number().over(w).cast("int"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width right-closed bins (the first also holds the minimum) as upper
    breakpoint and count, zero-count bins included."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("a"), F.max("value").alias("b"), F.count(F.lit(1)).alias("rows"))
    width = (F.col("b") - F.col("a")) / bins
    edges = [F.col("a") + i * width for i in range(1, bins)]
    j = long.join(F.broadcast(rng), "column_name")
    idx = F.lit(1)
    for e in edges:
        idx = idx + (F.col("value") > e).cast("int")
    counts = j.where(F.col("a") < F.col("b")).groupBy("column_name", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.where(F.col("a") < F.col("b")).select("column_name", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select("column_name", F.col("bin").cast("int").alias("bin"),
                       F.when(F.col("bin") == bins, F.col("b")).otherwise(F.col("a") + F.col("bin") * (F.col("b") - F.col("a")) / bins).alias("breakpoint"))
    varying = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "breakpoint", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    constant = rng.where(F.col("a") == F.col("b")).select(
        "column_name", F.lit(1).alias("bin"), F.col("a").alias("breakpoint"), F.col("rows").alias("count")
    )
    return varying.unionByName(constant)


def gaussian_kde(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott bandwidth.

    Values are first counted per distinct value; each distinct value then adds
    its weighted kernel to every grid point, summed with a partial aggregate.
    """
    x = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    n, s, lo, hi = (stats.select(c).scalar() for c in ["n", "s", "lo", "hi"])
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    weights = x.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    grid = weights.select("x", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    g = lo + (F.col("point") - 1) * (hi - lo) / (points - 1)
    z = (g - F.col("x")) / h
    contrib = F.col("w") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = grid.groupBy("point").agg(F.sum(contrib).alias("_s"))
    return dens.select(F.col("point").cast("int"), (lo + (F.col("point") - 1) * (hi - lo) / (points - 1)).alias("x"),
                       (F.col("_s") / (n * h)).alias("density"))


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Interquartile fences per column and the counts strictly outside them."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.75]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")
    )
    fences = q.withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "upper", F.col("q3") + k * (F.col("q3") - F.col("q1"))
    )
    counts = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("lower")).alias("below"), F.count_if(F.col("value") > F.col("upper")).alias("above")
    )
    return fences.join(counts, "column_name")


def category_measure_grid(df: DataFrame, cats: Sequence[str], nums: Sequence[str]) -> DataFrame:
    """Rows, mean, min, max and median of every numeric column within every level
    of every categorical column, from one long table."""
    cat_long = df.select(*[F.col(c).cast("string").alias(c) for c in cats], *[F.col(c).cast("double").alias(c) for c in nums])
    cat_long = cat_long.unpivot(list(nums), list(cats), "category_column", "level")
    long = cat_long.unpivot(["category_column", "level"], list(nums), "measure_column", "value").where(F.col("value").isNotNull())
    keys = ["category_column", "level", "measure_column"]
    basic = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    med = exact_quantiles(long, keys, "value", [0.5]).withColumnRenamed("q0", "median")
    return basic.join(med, keys)


# ---------------------------------------------------------------- correlation


def _pairs(cols: Sequence[str], ordered: bool) -> list[tuple[str, str]]:
    if ordered:
        return [(a, b) for a in cols for b in cols]
    return [(a, b) for a, b in itertools.combinations(sorted(cols), 2)]


def correlation_matrix(df: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    """Pearson r (or Spearman rho, the Pearson r of average ranks) for every ordered
    pair (x = y included) over the rows complete in ``cols``; null where either
    column is constant.

    MLlib builds the k x k covariance in one tree aggregate, so the work is one
    pass over the rows and only k x k numbers reach the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(cols)
    spark = df.sparkSession
    schema = "x string, y string, r double"
    if not cols:
        return spark.createDataFrame([], schema)
    cast = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)]).dropna()
    vec = VectorAssembler(inputCols=[f"_c{i}" for i in range(len(cols))], outputCol="_v").transform(cast).select("_v")
    first = Correlation.corr(vec, "_v", method).first()
    if first is None:
        return spark.createDataFrame([(a, b, None) for a in cols for b in cols], schema)
    m = first[0].toArray()
    spread = cast.agg(*[(F.max(f"_c{i}") > F.min(f"_c{i}")).alias(f"_c{i}") for i in range(len(cols))]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(m[i, j])
            ok = spread[i] and spread[j] and math.isfinite(v)
            rows.append((a, b, v if ok else None))
    return spark.createDataFrame(rows, schema)


def _pearson_p(r, n) -> F.Column:
    rest = 1 - r * r
    t = r * F.sqrt((n - 2) / F.when(rest > 0, rest))
    return F.when(rest <= 0, F.lit(0.0)).otherwise(t_two_sided_p(t, (n - 2).cast("double")))


def correlation_tests(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson, Spearman (Pearson of average ranks) and Kendall tau-b with two-sided
    p-values for every unordered pair of columns. A null or NaN is an error."""
    ensure_checkpoint_dir(df.sparkSession)
    checked = []
    for c in cols:
        value = F.col(c).cast("double")
        checked.append(F.when(value.isNull() | F.isnan(value), F.raise_error(F.lit(f"{c} has missing values"))).otherwise(value).alias(c))
    base = df.select(*checked).checkpoint()
    r = correlation_matrix(base, cols, "pearson")
    rho = correlation_matrix(base, cols, "spearman").withColumnRenamed("r", "rho")
    out = kendall_pairs(base, cols).join(r, ["x", "y"]).join(rho, ["x", "y"])
    n = F.col("n").cast("double")
    return out.select(
        "x", "y", "n",
        nan_to_null("r").alias("pearson_r"), nan_to_null(_pearson_p(nan_to_null("r"), n)).alias("pearson_p"),
        nan_to_null("rho").alias("spearman_rho"), nan_to_null(_pearson_p(nan_to_null("rho"), n)).alias("spearman_p"),
        "kendall_tau", F.col("p_value").alias("kendall_p"),
    )


# ---------------------------------------------------------------- group tests


def anova_test(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """One-way ANOVA F test of each column across the groups, nulls dropped per column."""
    long = to_long(df, cols, ids=[group]).where(F.col("value").isNotNull() & F.col(group).isNotNull())
    per = long.groupBy("column_name", group).agg(
        F.count(F.lit(1)).alias("ng"), F.avg("value").alias("mg"), (F.var_pop("value") * F.count(F.lit(1))).alias("ssw_g")
    )
    w = Window.partitionBy("column_name")
    per = per.withColumn("N", F.sum("ng").over(w)).withColumn("gm", F.sum(F.col("ng") * F.col("mg")).over(w) / F.col("N"))
    col = per.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.first("N").alias("N"),
        F.sum(F.col("ng") * (F.col("mg") - F.col("gm")) ** 2).alias("ssb"), F.sum("ssw_g").alias("ssw"),
    )
    f = F.when((F.col("ssw") > 0) & (F.col("k") > 1), (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k"))))
    out = col.select("column_name", f.alias("f_statistic"), (F.col("k") - 1).cast("int").alias("df_between"),
                     (F.col("N") - F.col("k")).cast("long").alias("df_within"))
    p = F.when(F.col("f_statistic").isNotNull(), f_upper_p("f_statistic", F.col("df_between").cast("double"), F.col("df_within").cast("double")))
    out = out.withColumn("p_value", nan_to_null(p))
    return out.withColumn("reject_null", F.col("p_value") < ALPHA)


def kruskal_test(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction per column across the groups."""
    long = to_long(df, cols, ids=[group]).where(F.col("value").isNotNull() & F.col(group).isNotNull())
    ranks = average_ranks(long, ["column_name"], "value").select("column_name", "value", "avg_rank", "c", "n")
    per_value_group = long.groupBy("column_name", "value", group).agg(F.count(F.lit(1)).alias("cg"))
    j = per_value_group.join(ranks, ["column_name", "value"])
    rg = j.groupBy("column_name", group).agg(F.sum(F.col("cg") * F.col("avg_rank")).alias("R"), F.sum("cg").alias("ng"))
    h_raw = rg.groupBy("column_name").agg(F.sum(F.col("R") ** 2 / F.col("ng")).alias("s"), F.count(F.lit(1)).alias("k"), F.sum("ng").alias("N"))
    ties = ranks.groupBy("column_name").agg(F.sum(F.col("c").cast("double") ** 3 - F.col("c")).alias("tt"))
    h = h_raw.join(ties, "column_name")
    N = F.col("N").cast("double")
    corr = 1 - F.col("tt") / (N ** 3 - N)
    stat = F.when(corr > 0, (12.0 / (N * (N + 1)) * F.col("s") - 3 * (N + 1)) / corr)
    out = h.select("column_name", stat.alias("h_statistic"), "k")
    out = out.withColumn("p_value", nan_to_null(F.when(F.col("h_statistic").isNotNull(), chi2_upper_p("h_statistic", (F.col("k") - 1).cast("double")))))
    return out.select("column_name", "h_statistic", "p_value", (F.col("p_value") < ALPHA).alias("reject_null"))


def chi_square_test(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Chi-square independence of each categorical column and the target over the
    full grid of present levels; Yates correction at one degree of freedom."""
    long = df.select(F.col(target).cast("string").alias("_t"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = long.unpivot(["_t"], list(cols), "column_name", "level").where(F.col("level").isNotNull() & F.col("_t").isNotNull())
    obs = long.groupBy("column_name", "level", "_t").agg(F.count(F.lit(1)).alias("O"))
    rows = obs.groupBy("column_name", "level").agg(F.sum("O").alias("rt"))
    colt = obs.groupBy("column_name", "_t").agg(F.sum("O").alias("ct"))
    levels = rows.groupBy("column_name").agg(F.collect_list(F.struct("level", "rt")).alias("L"), F.sum("rt").alias("n"))
    classes = colt.groupBy("column_name").agg(F.collect_list(F.struct("_t", "ct")).alias("C"))
    grid = levels.join(classes, "column_name").select(
        "column_name", "n", F.size("L").alias("nl"), F.size("C").alias("nc"), F.explode("L").alias("l"), "C"
    ).select("column_name", "n", "nl", "nc", "l.level", "l.rt", F.explode("C").alias("cc")).select(
        "column_name", "n", "nl", "nc", "level", "rt", "cc._t", "cc.ct"
    )
    cells = grid.join(obs, ["column_name", "level", "_t"], "left").withColumn("O", F.coalesce("O", F.lit(0)))
    dof = (F.col("nl") - 1) * (F.col("nc") - 1)
    e = F.col("rt") * F.col("ct") / F.col("n")
    diff = F.abs(F.col("O") - e)
    corr = F.when(dof == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    stat = cells.groupBy("column_name").agg(F.sum((diff - corr) ** 2 / e).alias("statistic"), F.first(dof).cast("int").alias("dof"))
    stat = stat.withColumn("p_value", nan_to_null(F.when(F.col("dof") > 0, chi2_upper_p("statistic", F.col("dof").cast("double")))))
    return stat.withColumn("reject_null", F.col("p_value") < ALPHA)


def _skewness_score(skew, n) -> F.Column:
    """D'Agostino's (1970) transformation of sample skewness to a standard normal."""
    scaled = skew * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    fourth = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = F.sqrt(2 * fourth - 2) - 1
    return F.asinh(scaled * F.sqrt((w_squared - 1) / 2)) * F.sqrt(2 / F.log(w_squared))


def _kurtosis_score(kurtosis, n) -> F.Column:
    """Anscombe and Glynn's (1983) transformation of sample kurtosis to a standard normal."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / (F.pow(n + 1, F.lit(2)) * (n + 3) * (n + 5))
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / third * (2 / third + F.sqrt(1 + 4 / (third * third)))
    ratio = (1 - 2 / dof) / (1 + (kurtosis - mean) / F.sqrt(variance) * F.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - F.cbrt(ratio)) * F.sqrt(4.5 * dof)


def normality_test(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """D'Agostino-Pearson test: squared normal scores of skewness and kurtosis added.
    Needs 20 values that are not all equal."""
    per = to_long(df, cols).where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("value").alias("skew"), F.kurtosis("value").alias("excess")
    )
    n = F.col("n").cast("double")
    k2 = F.pow(_skewness_score(F.col("skew"), n), F.lit(2)) + F.pow(_kurtosis_score(F.col("excess") + 3, n), F.lit(2))
    out = per.select("column_name", "n", F.when((F.col("n") >= 20) & ~F.isnan("skew"), nan_to_null(k2)).alias("k2"))
    out = out.withColumn("p_value", F.exp(-F.col("k2") / 2))
    return out.withColumn("reject_null", F.col("p_value") < ALPHA)


def paired_t_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Paired t test of ``a - b``: one row with n, mean, sample sd, t, dof, p."""
    d = df.select((F.col(a) - F.col(b)).alias("d")).where(F.col("d").isNotNull())
    g = d.agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("sd_diff"))
    t = F.when(F.col("sd_diff") > 0, F.col("mean_diff") / (F.col("sd_diff") / F.sqrt("n")))
    out = g.select("n", "mean_diff", nan_to_null("sd_diff").alias("sd_diff"), t.alias("t"), (F.col("n") - 1).alias("dof"))
    out = out.withColumn("p_value", nan_to_null(F.when(F.col("t").isNotNull(), t_two_sided_p("t", F.col("dof").cast("double")))))
    return out.withColumn("reject_null", F.col("p_value") < ALPHA)


# ---------------------------------------------------------------- collinearity


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Raw cross-products ``X'X`` over the rows complete in ``cols``.

    Each task multiplies its own batches with numpy and emits k x k partial sums;
    a small aggregate adds them per cell, so only k x k numbers reach the driver.
    """
    cols = list(cols)
    k = len(cols)
    if k == 0:
        return np.zeros((0, 0))
    cast = df.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)]).dropna()

    def partial(batches):
        g = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            g += x.T @ x
        yield pd.DataFrame({"cell": np.arange(k * k, dtype=np.int64), "v": g.ravel()})

    cells = cast.mapInPandas(partial, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    g = np.zeros(k * k)
    for row in cells.collect():
        g[row["cell"]] = row["v"]
    return g.reshape(k, k)


def vif_from_gram(g: np.ndarray, target: int, regressors: Sequence[int], tol: float = 1e-10) -> float | None:
    """Uncentred VIF of column ``target`` regressed on ``regressors`` without intercept."""
    gjj = float(g[target, target])
    if gjj <= 0:
        return None
    regs = [r for r in regressors if r != target and g[r, r] > 0]
    if not regs:
        return 1.0
    # Columns scaled to unit length: collinearity then does not hide behind their sizes.
    length = np.sqrt(np.diag(g))
    sub = g[np.ix_(regs, regs)] / np.outer(length[regs], length[regs])
    rhs = g[regs, target] / (length[regs] * length[target])
    beta, *_ = np.linalg.lstsq(sub, rhs, rcond=1e-11)
    rest = 1 - float(rhs @ beta)
    return math.inf if rest <= tol else 1 / rest
