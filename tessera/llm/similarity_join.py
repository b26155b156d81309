"""Exact similarity join of documents on their five-word shingles.

Two sets that share four fifths of their union share a shingle among the first fifth of
each, whatever order shingles are put in, as long as it is the same for all documents.
So each order is a filter, and a pair has to pass all of them.

The first order is applied by a shuffle: documents meet where their prefixes share a
shingle. Shingles that many documents hold, such as those of licences and page footers,
come last in every order, so passages alone rarely bring documents together. The other
orders are applied where documents have met: those that share no prefix with a partner
under every order drop out before complete sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bucket_links import SHINGLE_WORDS, links_in_buckets, links_within, shingle_sets
from tessera.llm.components import connected_components
from tessera.llm.scan import find_words, lower_ascii, mix, pieces, shingles, text_bytes
from tessera.session import ensure_checkpoint_dir, read_table

PERCENT = 80
ORDERS = 3
SLOTS = 1 << 23
COUNTED_AT_ONCE = 4 << 20


def _count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of the shingles that occur more than once among some millions, with counts."""
    held: list[np.ndarray] = []

    def repeated() -> pa.RecordBatch:
        values = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        counts = np.diff(np.r_[first, len(values)])
        often = counts > 1
        slots = values[first[often]] & np.uint64(SLOTS - 1)
        return pa.record_batch([pa.array(slots.astype(np.int32)), pa.array(counts[often])], ["slot", "n"])

    for batch in batches:
        for piece in pieces(batch, "text"):
            raw, offsets = text_bytes(piece.column("text"))
            held.append(shingles(find_words(lower_ascii(raw), offsets), SHINGLE_WORDS)[0])
            if sum(map(len, held)) > COUNTED_AT_ONCE:
                yield repeated()
                held.clear()
    if any(map(len, held)):
        yield repeated()


def shingle_ranks(texts: DataFrame) -> np.ndarray:
    """A rank from 0 to 255 for each slot that shingles are hashed to, rising with how
    often they occur.

    Ranks only decide how many pairs are compared: any ranks give the same links. So
    shingles may share a slot, counts may leave out shingles that are rare within a task,
    and the table that every task gets has a fixed size."""
    counts = texts.select("text").mapInArrow(_count_repeated, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.select("slot", F.least(F.lit(255), F.ceil(8 * F.log2("n"))).cast("short").alias("rank")).toArrow()
    ranks = np.zeros(SLOTS, np.uint8)
    ranks[found["slot"].to_numpy()] = found["rank"].to_numpy()
    return ranks


def prefixes(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int, ranks: np.ndarray, order: int) -> np.ndarray:
    """Which shingles are in the prefix of their set under one order. ``owner`` is sorted."""
    keys = ranks[hashes & np.uint64(SLOTS - 1)].astype(np.uint64) << np.uint64(48) | mix(hashes + np.uint64(order)) >> np.uint64(16)
    sorting = np.lexsort((keys, owner))
    place = np.empty(len(hashes), np.int64)
    place[sorting] = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Similar sets share this percentage of the larger one, rounded up.
    return place < (sizes + (-percent * sizes) // 100 + 1)[owner]


def _sign(percent: int, ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, owner = shingle_sets(piece.column("text"))
                sizes = np.bincount(owner, minlength=piece.num_rows)
                begins = np.cumsum(sizes) - sizes
                columns = [piece.column("doc_id"), pa.array(sizes)]
                # Two sums over the set stand for the set: equal sets are one document from here on.
                for seed in (1, 2):
                    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(seed)), dtype=np.uint64)]
                    columns.append(pa.array((sums[begins + sizes] - sums[begins]).view(np.int64)))
                chosen = prefixes(hashes, owner, sizes, percent, ranks, 0)
                ends = np.r_[0, np.cumsum(np.bincount(owner[chosen], minlength=piece.num_rows))]
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[chosen].view(np.int64))))
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_a", "set_b", "prefix"])

    return run


def _filtered_links(ranks: np.ndarray, orders: int):
    """Links among sets that met under the first order: only those with a partner that
    shares a prefix under each other order are compared in full."""

    def link(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        smaller, larger = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
        candidates = (100 * smaller >= percent * larger) & ~np.eye(len(sets), dtype=bool)
        if not candidates.any():
            return []
        hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        for order in range(1, orders):
            chosen = prefixes(hashes, owner, sizes, percent, ranks, order)
            candidates &= _sharing(hashes[chosen], owner[chosen], len(sets))
        left = np.flatnonzero(candidates.any(1))
        if len(left) < 2:
            return []
        return [(int(left[i]), int(left[j])) for i, j in links_within([sets[i] for i in left], percent)]

    return link


def _sharing(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For every two of ``n`` sets whether they share an element."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    counts = np.diff(np.r_[begins, len(hashes)])
    several = np.repeat(counts > 1, counts)
    owner, column = owner[several], np.repeat(np.arange(int((counts > 1).sum())), counts[counts > 1])
    shared = np.zeros((n, n), bool)
    for low in range(0, int((counts > 1).sum()), 4096):
        here = slice(*np.searchsorted(column, (low, low + 4096)))
        held = np.zeros((n, min(4096, int(column[-1]) + 1 - low)), np.float32)
        held[owner[here], column[here] - low] = 1
        shared |= held @ held.T > 0
    return shared


def join_similar(docs: DataFrame, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Documents whose shingle sets share ``percent`` of their union or more are linked, every
    such pair without exception; component_id is the smallest doc_id reachable over links.
    A text of fewer than five words is one shingle; a null text, or one without words, has
    an empty set and is linked with nothing. Rows that repeat a doc_id are one document and
    should have the same text; rows without a doc_id stay alone. An empty table gives an
    empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    ranks = shingle_ranks(texts)
    signed = texts.mapInArrow(
        _sign(percent, ranks), "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>"
    ).checkpoint()
    named = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    # One document stands for all with the same set.
    alone = named.groupBy(*same).agg(F.min(F.struct("doc_id", "prefix")).alias("of"))
    members = alone.select("of.doc_id", "n_shingles", F.explode("of.prefix").alias("bucket"))
    links = links_in_buckets(texts, members, percent, _filtered_links(ranks, orders))
    components = connected_components(links).withColumnRenamed("node", "first_id")
    groups = named.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first = groups.join(components, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(first, same, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by pairs that share four fifths of their shingles."""
    return join_similar(read_table(spark, data_dir, "documents"))
