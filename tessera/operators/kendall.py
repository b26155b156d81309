"""Kendall's tau-b for pairs of columns, with the pair counts behind it.

Two rows are discordant when one is larger in x and smaller in y. They are counted
from distinct (x, y) cells. Every column is cut into strips at approximate quantiles;
cells in different strips of both columns are compared through a small grid of strip
totals, and only cells that share a strip meet in a task, so a column pair is spread
over many tasks however many distinct cells it has. A frequent value has a strip of its
own, whose cells are tied and need not meet at all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_two_sided_p
from tessera.session import ensure_checkpoint_dir

STRIPS = 64


def strip_bounds(quantiles: Sequence[float]) -> tuple[list[float], list[float]]:
    """Upper bounds of strips, and the values that are alone in theirs.

    A value that several quantiles hit is frequent; a bound just below keeps others out."""
    values, hits = np.unique(np.asarray(quantiles, dtype=float), return_counts=True)
    alone = values[hits > 1]
    return np.unique(np.r_[values, np.nextafter(alone, -np.inf)]).tolist(), alone.tolist()


def count_discordant(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> int:
    """Weighted number of pairs with x smaller and y larger than in the other.

    For every bit of the rank in y, cells that agree in all higher bits are read in
    the order of x: each cell with the bit unset is below all earlier ones with it set.
    """
    _, rank = np.unique(y, return_inverse=True)
    order = np.lexsort((rank, x))
    rank, weight = rank[order], weight[order].astype(np.int64)
    total = 0
    for bit in range(int(rank.max(initial=0)).bit_length()):
        order = np.argsort(rank >> (bit + 1), kind="stable")
        part, w = rank[order], weight[order]
        is_set = (part >> bit & 1) == 1
        above = np.cumsum(np.where(is_set, w, 0))
        first = np.flatnonzero(np.r_[True, np.diff(part >> (bit + 1)) != 0])
        before = np.repeat(np.where(first > 0, above[first - 1], 0), np.diff(np.r_[first, len(part)]))
        total += int(((above - before) * w)[~is_set].sum())
    return total


def _discordant(group: pd.DataFrame) -> pd.DataFrame:
    found = count_discordant(group["u"].to_numpy(), group["v"].to_numpy(), group["c"].to_numpy())
    return pd.DataFrame({"x": [group["x"].iloc[0]], "y": [group["y"].iloc[0]], "discordant": [found]})


def kendall_pairs(df: DataFrame, columns: Sequence[str], strips: int | None = None) -> DataFrame:
    """One row per pair of columns, x before y by name: n, cells, concordant,
    discordant, tied_x, tied_y, kendall_tau, z, p_value.

    Rows must be complete. The p-value is that of the large-sample normal
    approximation with its variance corrected for ties; tau, z and p_value are null
    when a column is constant. Without ``strips`` their number grows with the cube root of
    the rows, which keeps both the grid and a strip's cells small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = sorted(columns)
    base = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    strips = strips or max(STRIPS, round(base.count() ** (1 / 3)))
    cuts = base.approxQuantile(columns, [i / strips for i in range(1, strips)], 0.25 / strips)
    values = []
    for name, quantiles in zip(columns, cuts):
        limits, frequent = (F.array(*map(F.lit, bounds)).cast("array<double>") for bounds in strip_bounds(quantiles))
        strip = F.size(F.filter(limits, lambda bound: bound < F.col(name)))
        alone = F.array_contains(frequent, F.col(name))
        values.append(F.struct(F.lit(name).alias("name"), F.col(name).alias("value"), strip.alias("strip"), alone.alias("alone")).alias(name))
    marked = base.select(*values)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    both = F.explode(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])).alias("pair")
    keys = {"x": "a.name", "y": "b.name", "u": "a.value", "v": "b.value", "su": "a.strip", "sv": "b.strip", "au": "a.alone", "av": "b.alone"}
    flat = marked.select(both).select(*[F.col(f"pair.{path}").alias(name) for name, path in keys.items()])
    cells = flat.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).checkpoint()

    # Pairs in different strips of both columns; then in the same strip of x; then in
    # different strips of x and the same strip of y.
    grid = cells.groupBy("x", "y", "su", "sv").agg(F.sum("c").alias("c"))
    parts = [
        (["x", "y"], grid.select("x", "y", F.col("su").alias("u"), F.col("sv").alias("v"), "c")),
        (["x", "y", "su"], cells.where("not au").select("x", "y", "su", "u", "v", "c")),
        (["x", "y", "sv"], cells.where("not av").select("x", "y", "sv", F.col("su").alias("u"), "v", "c")),
    ]
    counted = [part.groupBy(*by).applyInPandas(_discordant, "x string, y string, discordant long") for by, part in parts]
    discordant = counted[0].union(counted[1]).union(counted[2]).groupBy("x", "y").agg(F.sum("discordant").alias("discordant"))

    t = F.col("t").cast("double")
    tied = marked.select(F.explode(F.array(*columns)).alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("t"))
    tied = tied.groupBy("name").agg(
        F.sum(F.expr("t * (t - 1) div 2")).alias("pairs"),
        F.sum(t * (t - 1) * (2 * t + 5)).alias("fives"),
        F.sum(t * (t - 1) * (t - 2)).alias("triples"),
    )
    of = {side: tied.select(F.col("name").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in tied.columns[1:]]) for side in "xy"}
    totals = cells.groupBy("x", "y").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("cells"), F.sum(F.expr("c * (c - 1) div 2")).alias("tied_both")
    )
    joined = totals.join(discordant, ["x", "y"]).join(of["x"], "x").join(of["y"], "y").withColumn("all_pairs", F.expr("n * (n - 1) div 2"))
    joined = joined.withColumn("concordant", F.expr("all_pairs - pairs_x - pairs_y + tied_both - discordant"))
    n, surplus = F.col("n").cast("double"), F.col("concordant") - F.col("discordant")
    varied = (F.col("pairs_x") < F.col("all_pairs")) & (F.col("pairs_y") < F.col("all_pairs"))
    spread = (n * (n - 1) * (2 * n + 5) - F.col("fives_x") - F.col("fives_y")) / 18
    spread += 2.0 * F.col("pairs_x") * F.col("pairs_y") / (n * (n - 1))
    spread += F.when(n > 2, F.col("triples_x") * F.col("triples_y") / (9 * n * (n - 1) * (n - 2))).otherwise(0.0)
    tau = surplus / (F.sqrt(F.col("all_pairs") - F.col("pairs_x")) * F.sqrt(F.col("all_pairs") - F.col("pairs_y")))
    found = joined.select(
        "x", "y", "n", "cells", "concordant", "discordant", F.col("pairs_x").alias("tied_x"), F.col("pairs_y").alias("tied_y"),
        F.when(varied, tau).alias("kendall_tau"), F.when(varied & (spread > 0), surplus / F.sqrt(spread)).alias("z"),
    )
    return found.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_two_sided_p("z")))
