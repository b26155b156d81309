"""Exact ranks and quantiles within groups, without a single-task window.

An unpartitioned window (or one partitioned by a hot group) sorts everything in
one task. Instead, values are counted per ``(group, value)``, range-partitioned
on ``(group, value)`` so one large group spreads over many tasks, prefix-summed
inside each partition, and shifted by the totals of the earlier partitions of
the same group (a table with at most one row per partition and group).

Range bounds come from a sample, so partitioning the same rows twice may cut them
at different places. The partitioned rows are therefore checkpointed before anything
is counted from them, and every later step sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _ranged(df: DataFrame, keys: Sequence, num_partitions: int | None) -> DataFrame:
    """The rows partitioned by ranges of ``keys`` and stored, with their partition."""
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(_partitions(df, num_partitions), *keys)
    return parts.withColumn("_pid", F.spark_partition_id()).checkpoint()


def _partitions(df: DataFrame, hint: int | None) -> int:
    if hint:
        return hint
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_counts(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    weight: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Per distinct ``(groups, value)``: ``c`` = rows (or summed ``weight``),
    ``below`` = rows of the group with a smaller value, ``n`` = rows of the group.

    Nulls in ``value`` are left out.
    """
    g = list(groups)
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(w.cast("long").alias("c"))
    ranged = _ranged(counts, [*g, value], num_partitions)
    local = Window.partitionBy("_pid", *g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_cum", F.sum("c").over(local))
    totals = ranged.groupBy("_pid", *g).agg(F.sum("c").alias("_t"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    group_all = Window.partitionBy(*g)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).withColumn(
        "n", F.sum("_t").over(group_all)
    )
    out = ranged.join(totals.select("_pid", *g, "_off", "n"), ["_pid", *g])
    return out.select(*g, value, "c", (F.col("_off") + F.col("_cum") - F.col("c")).alias("below"), "n")


def average_ranks(df: DataFrame, groups: Sequence[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """Per distinct ``(groups, value)``: the 1-based average rank of the value
    among the group's values (ties share the mean of their positions), the tie
    count ``c`` and group size ``n``."""
    pc = prefix_counts(df, groups, value, num_partitions=num_partitions)
    return pc.withColumn("avg_rank", F.col("below") + (F.col("c") + 1) / 2.0)


def row_ranks(df: DataFrame, groups: Sequence[str], order: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based) and ``_n`` (group size) to every row, ordering by
    ``order`` within ``groups``; ``order`` must be unique within a group.

    Built on range partitioning, so a group holding a third of all rows is still
    ranked by many tasks.
    """
    g = list(groups)
    key = F.struct(*[F.col(c) for c in order])
    keyed = df.withColumn("_key", key)
    ranged = _ranged(keyed, [*g, "_key"], num_partitions)
    local = Window.partitionBy("_pid", *g).orderBy("_key")
    ranged = ranged.withColumn("_local", F.row_number().over(local) - 1)
    totals = ranged.groupBy("_pid", *g).agg(F.count(F.lit(1)).alias("_t"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_t").over(Window.partitionBy(*g))
    )
    out = ranged.join(totals.select("_pid", *g, "_off", "_n"), ["_pid", *g])
    return out.withColumn("_rank", (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off", "_key")


def _holds(rank) -> Column:
    """Whether a counted value takes up this 0-based rank of its group."""
    return (rank >= F.col("below")) & (rank < F.col("below") + F.col("c"))


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], num_partitions: int | None = None
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position
    ``(n - 1) p``), one row per group with columns ``q0``, ``q1``, ... in the
    order of ``probs``.

    Only the distinct values with their counts are shuffled. The wanted ranks, one row
    per group, are sent to all tasks, so no group meets in one of them; ``groups`` must
    therefore name few groups, such as columns or categories.
    """
    g = list(groups)
    pc = prefix_counts(df, g, value, num_partitions=num_partitions)
    sizes = pc.select(*g, "n").distinct()
    targets = sizes.select(
        *g,
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("t"),
        "n",
    ).select(*g, "t.k", (F.col("t.p") * (F.col("n") - 1)).alias("pos"))
    targets = targets.select(
        *g, "k", "pos", F.floor("pos").cast("long").alias("lo"), F.ceil("pos").cast("long").alias("hi")
    )
    # One row per group with all wanted ranks: each counted value checks them by itself.
    wanted = targets.groupBy(*g).agg(F.collect_list(F.struct("k", "lo", "hi")).alias("wanted"))
    hit = pc.join(F.broadcast(wanted), g).select(
        *g, value, "below", "c", F.explode(F.filter("wanted", lambda t: _holds(t["lo"]) | _holds(t["hi"]))).alias("t")
    )
    vals = hit.groupBy(*g, F.col("t.k").alias("k")).agg(
        F.max(F.when(_holds(F.col("t.lo")), F.col(value))).alias("v_lo"),
        F.max(F.when(_holds(F.col("t.hi")), F.col(value))).alias("v_hi"),
    )
    q = vals.join(targets.select(*g, "k", "pos", "lo"), [*g, "k"]).select(
        *g, "k", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("lo"))).alias("q")
    )
    return q.groupBy(*g).pivot("k", list(range(len(probs)))).agg(F.first("q")).select(
        *g, *[F.col(str(i)).cast("double").alias(f"q{i}") for i in range(len(probs))]
    )
