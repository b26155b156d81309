"""Near-duplicate documents by SuperMinHash.

Every document is the set of its distinct five-word shingles. A shingle visits the
places of the signature in an order of its own; the value it leaves at a place is its
rank there plus a random fraction. As a shingle reaches each place once, at different
ranks, places depend on each other and the similarity estimate varies less than with
independent hashes. Ranks are tried one after another, and a document stops as soon
as all its places are filled, since later ranks can only be larger: most documents
stop after the first.

Bands of the signature find candidates. Buckets with the same members are compared
once, on the complete shingle sets, and only as many links leave a task as its
documents need to hang together. Union by smallest id over all links gives the
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bucket_links import links_in_buckets, shingle_sets
from tessera.llm.components import connected_components
from tessera.llm.scan import mix, pieces
from tessera.session import ensure_checkpoint_dir, read_table

PLACES = 128
MISSED = 1e-4
PERCENT = 85
CORPUS_PERCENT = 80


def banding(percent: int) -> tuple[int, int]:
    """Bands of a signature and the places in each: the longest bands, which give the
    fewest candidates, that miss at most ``MISSED`` of the pairs at this similarity."""
    similarity = percent / 100
    fitting = (rows for rows in range(1, PLACES + 1) if (1 - similarity**rows) ** (PLACES // rows) <= MISSED)
    rows = max(fitting, default=1)
    return PLACES // rows, rows


def super_minhash(hashes: np.ndarray, owner: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """Signatures of ``n`` sets given as element hashes with the sorted index of their
    set. ``places`` is a power of two. Empty sets keep the largest value everywhere.

    The order in which an element visits the places is an arithmetic progression with
    odd step, so any rank of it can be computed on its own.
    """
    nothing = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full(n * places, nothing)
    start, step = hashes & np.uint64(places - 1), (hashes >> np.uint64(20)) | np.uint64(1)
    base = owner.astype(np.uint64) * np.uint64(places)
    for rank in range(places):
        place = (start + step * np.uint64(rank)) & np.uint64(places - 1)
        fraction = mix(hashes + np.uint64(rank)) >> np.uint64(32)
        np.minimum.at(signature, (base + place).astype(np.int64), np.uint64(rank << 32) | fraction)
        unfilled = (signature.reshape(n, places) == nothing).any(1)
        going_on = unfilled[owner]
        if not going_on.any():
            break
        if not going_on.all():
            hashes, owner, start, step, base = (x[going_on] for x in (hashes, owner, start, step, base))
    return signature.reshape(n, places)


def _sum_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[np.searchsorted(owner, np.arange(n + 1))])


def _sign(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.arange(1, 2 * rows, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for piece in pieces(batch, "text"):
                n = piece.num_rows
                hashes, owner = shingle_sets(piece.column("text"))
                sizes = np.bincount(owner, minlength=n)
                # Two sums over the set stand for the set: equal sets are one document from here on.
                same = [_sum_by(owner, mix(hashes ^ np.uint64(seed)), n).view(np.int64) for seed in (1, 2)]
                places = super_minhash(hashes, owner, n)[:, : bands * rows].reshape(n, bands, rows)
                keys = mix((places * odd).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands), pa.int32()), pa.array(keys.ravel()))
                yield pa.record_batch(
                    [piece.column("doc_id"), *map(pa.array, (sizes, *same)), lists], ["doc_id", "n_shingles", "set_a", "set_b", "keys"]
                )

    return run


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets share ``percent`` of their union or more;
    component_id is the smallest doc_id reachable over links, and only that document
    is kept. A text of fewer than five words is one shingle; a text without words, or
    a null text, has an empty set and stays alone. Rows with a null doc_id are left
    out of groups and kept. Rows that repeat a doc_id are one document and should have
    the same text. An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    signing = _sign(*banding(percent))
    signed = texts.mapInArrow(signing, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>").checkpoint()
    named = signed.where("n_shingles > 0 and doc_id is not null")
    groups = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    alone = groups.select(F.col("first_id").alias("doc_id")).distinct()
    banded = named.join(alone, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("keys").alias("bucket")).distinct()
    links = links_in_buckets(texts, banded, percent)
    components = connected_components(links)
    first = groups.join(components, groups.first_id == components.node, "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    found = signed.join(first, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, percent: int = CORPUS_PERCENT) -> DataFrame:
    """The input rows whose document is the first of its group, with all their columns,
    whatever their names.

    Null and empty texts and rows without a doc_id are in no group and stay, as do all rows
    that repeat the doc_id of a document that stays. An empty table gives an empty result."""
    kept = near_duplicates(docs, percent).where("kept").select(F.struct("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long")).alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, and which one of each stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
