"""Exact deduplication of whole texts by Grace hashing.

Texts are equal when they are identical after lower-casing A to Z; a null text
counts as empty. Each input partition first folds its own copies together, so a
text that fills a third of the corpus reaches the shuffle once per partition. The
shuffle is the first hash partitioning. A task that receives more distinct text
than its table may hold splits the records into spill files by further bits of
their hash, again and again, until each bucket fits. The table is a Python dict:
an open-addressing hash table that compares complete keys, here complete texts.

Spill files belong to one running task and go with it; a task that is lost starts
again from its shuffled input.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

TABLE_BYTES = 64 << 20
ENTRY_BYTES = 200  # what an entry takes besides its text
FAN_OUT = 16

Record = tuple[bytes, "int | None", int]  # normalised text, largest id, number of rows


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with only A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _bucket(text: bytes, level: int) -> int:
    """A hash that is new at each level, so a bucket splits however it was chosen."""
    return hashlib.blake2b(text, digest_size=4, salt=bytes([level])).digest()[0] % FAN_OUT


def grace_fold(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """Fold records with equal text into one, holding at most ``table_bytes`` of
    distinct text (or one text, if that is longer) in memory."""
    table: dict[bytes, tuple[int | None, int]] = {}
    held = 0
    records = iter(records)
    for text, largest, n in records:
        found = table.get(text)
        if found is None:
            held += len(text) + ENTRY_BYTES
            table[text] = (largest, n)
        else:
            table[text] = (_larger(found[0], largest), found[1] + n)
        if held > table_bytes and len(table) > 1:
            break
    else:
        yield from ((text, largest, n) for text, (largest, n) in table.items())
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(FAN_OUT)]
        files = [open(path, "wb") for path in paths]
        for text, (largest, n) in table.items():
            pickle.dump((text, largest, n), files[_bucket(text, level)])
        table.clear()
        for record in records:
            pickle.dump(record, files[_bucket(record[0], level)])
        for file in files:
            file.close()
        for path in paths:
            yield from grace_fold(_stored(path), table_bytes, level + 1)


def _stored(path: str) -> Iterator[Record]:
    with open(path, "rb") as file:
        while file.peek(1):
            yield pickle.load(file)


def _fold_input(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies within a partition; what exceeds the table is passed on in parts."""
    table: dict[bytes, tuple[int | None, int]] = {}
    held = 0
    for batch in batches:
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            key = normalised(text.as_py())
            found = table.get(key)
            if found is None:
                table[key] = (row_id, 1)
                held += len(key) + ENTRY_BYTES
            else:
                table[key] = (_larger(found[0], row_id), found[1] + 1)
            if held > TABLE_BYTES // 2:
                yield from _batches(table)
                table.clear()
                held = 0
    yield from _batches(table)


def _batches(table: dict[bytes, tuple[int | None, int]], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[bytes, bytes, int | None, int]] = []
    held = 0
    for text, (largest, n) in table.items():
        rows.append((hashlib.blake2b(text, digest_size=8).digest(), text, largest, n))
        held += len(text) + ENTRY_BYTES
        if held > limit:
            yield _record_batch(rows)
            rows, held = [], 0
    if rows:
        yield _record_batch(rows)


def _record_batch(rows: list) -> pa.RecordBatch:
    bucket, text, largest, n = zip(*rows)
    return pa.record_batch(
        [pa.array(bucket, pa.binary()), pa.array(text, pa.binary()), pa.array(largest, pa.int64()), pa.array(n, pa.int64())],
        ["bucket", "text", "largest", "n"],
    )


def _fold_bucket(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (text.as_py(), largest, n)
            for batch in batches
            for text, largest, n in zip(batch.column("text"), batch.column("largest").to_pylist(), batch.column("n").to_pylist())
        )
        rows = []
        for text, largest, n in grace_fold(records, table_bytes):
            if n > 1:
                rows.append((hashlib.sha256(text).hexdigest(), largest, n))
            if len(rows) == 10_000:
                yield _groups(rows)
                rows = []
        if rows:
            yield _groups(rows)

    return run


def _groups(rows: list) -> pa.RecordBatch:
    sha, largest, n = zip(*rows)
    return pa.record_batch(
        [pa.array(sha, pa.string()), pa.array(largest, pa.int64()), pa.array(n, pa.int64())], ["text_sha256", "keep_id", "group_size"]
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalised(text.as_py())).hexdigest() for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.string())], ["doc_id", "text_sha256"])


def repeated_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per text that occurs more than once: text_sha256, keep_id (the largest
    doc_id that has it), group_size."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folded = rows.mapInArrow(_fold_input, "bucket binary, text binary, largest long, n long")
    return folded.repartition("bucket").mapInArrow(
        _fold_bucket(table_bytes), "text_sha256 string, keep_id long, group_size long"
    )


def label_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. A null doc_id ranks below
    every other; a group with no other id keeps null as its keep_id. Rows that
    repeat both the text and the doc_id that stays are all marked kept. An empty
    table gives an empty result. Other columns of the input are ignored.
    """
    digests = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _digests, "doc_id long, text_sha256 string"
    )
    found = digests.join(repeated_texts(docs, table_bytes), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(alone, F.lit(1).cast("long")).otherwise(F.col("group_size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The input rows that stay, with all their columns, whatever their names.

    Of rows with equal text the one with the largest doc_id stays; of rows that repeat
    both, one stays. A null text counts as empty, a null doc_id as the smallest. An empty
    table gives an empty result."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), upper, upper.lower()), 256)
    kept = label_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long"), digest.alias("text_sha256")).alias("key"))
    rows = rows.join(kept, "key", "left_semi")
    same = Window.partitionBy("key").orderBy(F.lit(1))
    return rows.withColumn("place", F.row_number().over(same)).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, and which row of each group stays."""
    return label_copies(read_table(spark, data_dir, "documents"))
