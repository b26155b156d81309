"""The rows most similar to each row by the weights of shared terms.

Vectors come as ``(key, term, weight)`` with weights above 0, and the score of two rows is
the sum of products over their shared terms. Every row is a guest and a host. Both are dealt
into a fixed number of parts, and each part of the guests meets each part of the hosts in one
task, so a row is sent to a fixed number of tasks, however many rows there are. Scores are
added up inside the task, and only the best of each guest leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranks import row_ranks
from tessera.session import ensure_checkpoint_dir

PARTS = 8
HOSTS = 1 << 16  # the most that one task holds; more rows make more parts

FOUND = "row long, other long, score double"


class _Hosts:
    """The rows of one part, listed by term."""

    def __init__(self, parts: list[pa.RecordBatch]):
        self.rows = np.concatenate([part.column("row").to_numpy() for part in parts])
        terms = np.concatenate([part.column("terms").flatten().to_numpy() for part in parts])
        weights = np.concatenate([part.column("weights").flatten().to_numpy() for part in parts])
        sizes = np.concatenate([pc.list_value_length(part.column("terms")).to_numpy() for part in parts])
        order = np.argsort(terms, kind="stable")
        self.places, self.weights = np.repeat(np.arange(len(sizes)), sizes)[order], weights[order]
        self.terms, self.first, self.counts = np.unique(terms[order], return_index=True, return_counts=True)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        counts = self.counts[at]
        listed = np.repeat(self.first[at] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        added = self.weights[listed] * np.repeat(weights, counts)
        return np.bincount(self.places[listed], added, len(self.rows)).astype(np.float64)


def _best(guests: pa.RecordBatch, hosts: _Hosts, k: int, with_self: bool) -> pa.RecordBatch:
    """The ``k`` highest scores above 0 of each guest, ties by row."""
    rows, terms, weights = guests.column("row").to_numpy(), guests.column("terms").flatten().to_numpy(), guests.column("weights").flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(guests.column("terms")).to_numpy())
    others, found = [], []
    for row, low, high in zip(rows, [0, *ends[:-1]], ends):
        # Rounded, so that equal rows tie in whatever order their products were added.
        scores = np.round(hosts.scores(terms[low:high], weights[low:high]), 12)
        if not with_self:
            scores[hosts.rows == row] = 0
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        near = np.flatnonzero((scores >= least) & (scores > 0))
        near = near[np.lexsort((hosts.rows[near], -scores[near]))[:k]]
        others.append(hosts.rows[near])
        found.append(scores[near])
    columns = [np.repeat(rows, [len(x) for x in others]), np.concatenate(others), np.concatenate(found)]
    return pa.record_batch(list(map(pa.array, columns)), ["row", "other", "score"])


def partners(k: int, with_self: bool):
    """Each unit begins with its hosts, who are met by the guests that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, parts, hosts = None, [], None
        for batch in batches:
            units, guests = batch.column("unit").to_numpy(), batch.column("guest").to_numpy()
            runs = np.flatnonzero(np.r_[True, (units[1:] != units[:-1]) | (guests[1:] != guests[:-1])]) if len(units) else []
            for low, high in zip(runs, [*runs[1:], len(units)]):
                if units[low] != unit:
                    unit, parts, hosts = units[low], [], None
                part = batch.slice(low, high - low)
                if not guests[low]:
                    parts.append(part)
                elif parts:
                    hosts = hosts or _Hosts(parts)
                    yield _best(part, hosts, k, with_self)

    return run


def most_similar(vectors: DataFrame, k: int, with_self: bool = False, most_hosts: int = HOSTS) -> DataFrame:
    """``(key, other, score, rank)``: the ``k`` highest scores above 0 of each row, ties by
    the other key. ``most_hosts`` decides how rows are dealt to tasks, never the result."""
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.checkpoint()
    # Numbers in the order of the keys, so ties by number are ties by key.
    keys = row_ranks(vectors.select("key").distinct(), [], ["key"]).select("key", F.col("_rank").alias("row")).checkpoint()
    terms = vectors.select("term").distinct().select("term", F.monotonically_increasing_id().alias("t")).checkpoint()
    parts = max(PARTS, -(-keys.count() // most_hosts))
    rows = vectors.join(terms, "term").join(keys, "key").groupBy("row").agg(F.collect_list(F.struct("t", "weight")).alias("v"))
    rows = rows.select("row", F.col("v.t").alias("terms"), F.col("v.weight").alias("weights")).checkpoint()
    own, each = F.pmod("row", F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    sides = [
        rows.select("*", own.alias("own"), each.alias("met")).select((F.col(host) * parts + F.col(guest)).alias("unit"), F.lit(side).alias("guest"), "row", "terms", "weights")
        for side, host, guest in ((0, "own", "met"), (1, "met", "own"))
    ]
    units = sides[0].union(sides[1]).repartition("unit").sortWithinPartitions("unit", "guest")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "other")
    best = units.mapInArrow(partners(k, with_self), FOUND).withColumn("score", F.round("score", 12))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = best.join(keys, "row").join(keys.select(F.col("key").alias("other_key"), F.col("row").alias("other")), "other")
    return named.select("key", F.col("other_key").alias("other"), "score", "rank")
