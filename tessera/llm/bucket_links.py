"""Links between similar documents that share a bucket.

Documents are compared on their complete sets of shingles, in tasks that hold a few
hundred of them at most. Buckets with the same smallest member are one unit of work while
all their documents fit, so most texts are sent once, however many buckets they are in.

A bucket with more members is first compared with one of them alone, which takes one look
at each. What isn't linked to it is then compared with all members, block by block. So a
large group of near copies costs little more than reading it, and no link between two
groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scan import find_words, lower_ascii, pieces, shingles, text_bytes

SHINGLE_WORDS = 5
BLOCK = 128
SPOKES = 2048

# Tables of two numbers a row that may be sent to every task: at most 32 MB.
ROWS_SENT_WHOLE = 1 << 21

Link = Callable[[list[np.ndarray], int], list[tuple[int, int]]]


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, lower-cased A to Z, as (hashes, owner)."""
    raw, offsets = text_bytes(texts)
    found, owner, _ = shingles(find_words(lower_ascii(raw), offsets), size)
    return _distinct(found, owner)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets, only as many as connect what is similar."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(joined := np.concatenate(sets), kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    joined = joined[order]
    column = np.cumsum(np.r_[False, joined[1:] != joined[:-1]])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.r_[False, column[1:] != column[:-1]])
        for low in range(0, int(column[-1]) + 1, 4096):
            here = slice(*np.searchsorted(column, (low, low + 4096)))
            matrix = np.zeros((n, 4096), np.float32)
            matrix[owner[here], column[here] - low] = 1
            common += matrix @ matrix.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(n, bool)
    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached:
            i = reached.pop()
            near = np.flatnonzero(similar[i] & waiting)
            waiting[near] = False
            links += [(i, int(j)) for j in near]
            reached += near.tolist()
    return links


def _compare_units(percent: int, link: Link):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []

        def links() -> list[tuple[int, int]]:
            return [(ids[i], ids[j]) for i, j in link(sets, percent)] if len(ids) > 1 else []

        for batch in batches:
            found = []
            for piece in pieces(batch, "text"):
                hashes, owner = shingle_sets(piece.column("text"))
                cuts = np.searchsorted(owner, np.arange(piece.num_rows + 1))
                for i, (key, doc_id) in enumerate(zip(piece.column("unit").to_pylist(), piece.column("doc_id").to_pylist())):
                    if key != unit:
                        found += links()
                        unit, ids, sets = key, [], []
                    ids.append(doc_id)
                    sets.append(hashes[cuts[i] : cuts[i + 1]])
            if found:
                yield _pairs(found)
        if found := links():
            yield _pairs(found)

    return run


def _compare_spokes(percent: int):
    """Each unit begins with the document that all others in it are compared with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, first, hub = None, None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for piece in pieces(batch, "text"):
                hashes, owner = shingle_sets(piece.column("text"))
                cuts = np.searchsorted(owner, np.arange(piece.num_rows + 1))
                ids, units = piece.column("doc_id").to_pylist(), piece.column("unit").to_numpy()
                runs = np.flatnonzero(np.r_[True, units[1:] != units[:-1]]).tolist()
                for low, high in zip(runs, [*runs[1:], len(units)]):
                    if units[low] != unit:
                        unit, first, hub = units[low], ids[low], hashes[cuts[low] : cuts[low + 1]]
                        low += 1
                    here = slice(cuts[low], cuts[high])
                    at = np.minimum(np.searchsorted(hub, hashes[here]), len(hub) - 1)
                    common = np.bincount(owner[here][hub[at] == hashes[here]] - low, minlength=high - low)
                    union = len(hub) + np.diff(cuts[low : high + 1]) - common
                    found += [(first, ids[low + i]) for i in np.flatnonzero(100 * common >= percent * union).tolist()]
            if found:
                yield _pairs(found)

    return run


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sent_whole_if_small(rows: DataFrame) -> DataFrame:
    """The stored rows, with a broadcast hint if they are few; otherwise joins shuffle."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= ROWS_SENT_WHOLE else rows


def links_in_buckets(texts: DataFrame, members: DataFrame, percent: int, link: Link = links_within) -> DataFrame:
    """Links (a, b) between documents whose shingle sets share ``percent`` of their union
    or more, as many as connect every two such documents of one bucket.

    ``texts`` has doc_id and text, ``members`` rows (bucket, doc_id, n_shingles), each once;
    no text of a member is without words. Texts that no bucket needs are left out first. ``link`` finds the links among the sets of one task.
    """
    several = members.groupBy("bucket").count().where("count > 1").select("bucket")
    held = members.join(_sent_whole_if_small(several), "bucket", "left_semi")
    # Similar sets have similar sizes: what has no neighbour in size is linked with nothing.
    by_size = Window.partitionBy("bucket").orderBy("n_shingles")
    smaller, larger = F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    held = held.withColumn("close", (100 * smaller >= percent * F.col("n_shingles")) | (100 * F.col("n_shingles") >= percent * larger))
    held = held.where("close").select("bucket", "doc_id").checkpoint()
    # Buckets with the same members are one: the smallest of each kind stays.
    who = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    buckets = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), who.alias("who"), F.min("doc_id").alias("first"))
    buckets = buckets.where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket"), F.min("first").alias("first"))
    held = held.join(_sent_whole_if_small(buckets.drop("who")), "bucket").checkpoint()
    texts = texts.join(_sent_whole_if_small(held.select("doc_id").distinct()), "doc_id", "left_semi").checkpoint()

    def compared(units: DataFrame, order: list[str], compare) -> DataFrame:
        rows = texts.join(_sent_whole_if_small(units), "doc_id").repartition("unit").sortWithinPartitions(*order)
        return rows.select("unit", "doc_id", "text").mapInArrow(compare, "a long, b long")

    joint = held.select("first", "doc_id").distinct()
    crowded = joint.groupBy("first").count().where(F.col("count") > 2 * BLOCK).select("first").checkpoint()
    joint = joint.join(crowded, "first", "left_anti").select("doc_id", F.col("first").alias("unit"))
    held = held.join(crowded, "first", "left_semi")
    small = held.where(F.col("size") <= 2 * BLOCK).select("doc_id", F.col("bucket").alias("unit"))
    links = compared(joint.union(small), ["unit"], _compare_units(percent, link))
    large = held.where(F.col("size") > 2 * BLOCK)
    if large.isEmpty():
        return links
    spokes = large.where("doc_id <> first").select("first", "doc_id").distinct()
    shares = spokes.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / SPOKES).alias("shares"))
    dealt = spokes.join(shares, "first").select(
        "doc_id", F.xxhash64("first", F.pmod(F.xxhash64("doc_id"), F.col("shares"))).alias("unit"), F.lit(1).alias("place")
    )
    hubs = shares.select(F.col("first").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    hubs = hubs.select("doc_id", F.xxhash64("doc_id", "share").alias("unit"), F.lit(0).alias("place"))
    near = compared(dealt.union(hubs), ["unit", "place"], _compare_spokes(percent)).checkpoint()
    apart = large.where("doc_id <> first").join(near.selectExpr("a first", "b doc_id"), ["first", "doc_id"], "left_anti")
    # Every block of documents that stand apart meets every block of the bucket.
    apart = apart.select("bucket", "doc_id", "size").checkpoint()
    blocks = apart.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("others") - 1)
    ours = apart.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")))
    ours = ours.withColumn("others", F.ceil(F.col("size") / BLOCK)).withColumn("other", F.explode(every))
    theirs = large.join(blocks, "bucket").withColumn("other", F.pmod(F.xxhash64("bucket", "doc_id"), F.ceil(F.col("size") / BLOCK)))
    theirs = theirs.withColumn("others", F.col("blocks")).withColumn("block", F.explode(every))
    units = ours.select("doc_id", "bucket", "block", "other").union(theirs.select("doc_id", "bucket", "block", "other"))
    units = units.select("doc_id", F.xxhash64("bucket", "block", "other").alias("unit")).distinct()
    return links.union(near).union(compared(units, ["unit"], _compare_units(percent, link)))
