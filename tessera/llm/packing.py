"""Packing tokenised documents into training sequences of fixed length.

Each partition keeps a fixed number of open windows. A document longer than a
window fills whole windows first; its rest goes where it fits best. If it fits
nowhere, the fullest window is emitted, topped up with the head of the rest when
the gap is worth a cut, so little of it is padding. Windows still open at the end
of the partitions are taken apart and packed together in a last step.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scan import after_wide_space, find_words, pieces, text_bytes
from tessera.llm.vocabulary import PieceEncoder, byte_pair_encoder
from tessera.session import ensure_checkpoint_dir, read_table

WINDOW = 1024
OPEN_WINDOWS = 64
LEAST_TOP_UP = 16
PARTITIONS_MERGED = 32
ENCODED_AT_ONCE = 1 << 19
END_OF_TEXT = 0

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encode_texts(texts: pa.Array, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by END_OF_TEXT, and the number of ids of each.

    Byte-level vocabularies never join a visible character to white space after it,
    so a text can be cut there and its parts encoded on their own.
    """
    raw, offsets = text_bytes(texts)
    words = find_words(raw, offsets)
    cuts = words.ends[~after_wide_space(raw, words.ends)] if len(words.ends) else words.ends
    begins = np.zeros(len(raw) + 1, bool)
    begins[offsets] = begins[cuts] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(raw))[: len(starts)]
    owner = np.searchsorted(offsets, starts, "right") - 1
    ids, counts = encoder(raw, starts, ends, words.rolling(starts, ends))
    lengths = np.bincount(owner, counts, len(texts)).astype(np.int64) + 1
    out = np.full(int(lengths.sum()), END_OF_TEXT, "<u4")
    out[np.arange(len(ids)) + np.repeat(owner, counts)] = ids
    return out, lengths


class WindowPacker:
    """A fixed number of open windows; ``add`` and ``rest`` return rows of PIECE_COLUMNS."""

    def __init__(self, first_id: int, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.window = window
        self.next_id = first_id
        self.free = np.zeros(open_windows, np.int64)  # 0: the slot holds no window
        self.held: list[list[tuple]] = [[] for _ in range(open_windows)]

    def _emit(self, slot: int) -> list[tuple]:
        rows = [(*row[:5], self.next_id, row[5]) for row in self.held[slot]]
        self.next_id += 1
        self.held[slot], self.free[slot] = [], 0
        return rows

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        out, at, total = [], 0, len(ids)

        def piece(length: int) -> tuple:
            return doc_id, at, length, zlib.crc32(ids[at : at + length].tobytes()), total

        while total - at >= self.window:
            out.append((*piece(self.window), self.next_id, 0))
            self.next_id += 1
            at += self.window
        while at < total:
            length = total - at
            fits = np.flatnonzero(self.free >= length)
            if len(fits):
                slot = int(fits[np.argmin(self.free[fits])])
            elif len(empty := np.flatnonzero(self.free == 0)):
                slot = int(empty[0])
                self.free[slot] = self.window
            else:
                slot = int(np.argmin(self.free))
                length = int(self.free[slot])
                if length < LEAST_TOP_UP:
                    out += self._emit(slot)
                    continue
            self.held[slot].append((*piece(length), self.window - int(self.free[slot])))
            self.free[slot] -= length
            at += length
            if self.free[slot] == 0:
                out += self._emit(slot)
        return out

    def rest(self) -> list[tuple]:
        return [row for slot in range(len(self.held)) for row in (self._emit(slot) if self.held[slot] else [])]


def _rows(rows: list[tuple], still_open: bool) -> pa.RecordBatch:
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.record_batch([*columns, pa.array([still_open] * len(rows))], [*PIECE_COLUMNS, "still_open"])


def _merge(window: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Pack pieces, longest first, each where it fits best; ids of sequences are reused."""
        group = group.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True], ignore_index=True)
        names = np.sort(group["sequence_id"].unique())
        free = np.full(len(group), window)
        used, slots, offsets = 0, [], []
        for length in group["length"]:
            fits = np.flatnonzero(free[:used] >= length)
            slot = int(fits[np.argmin(free[fits])]) if len(fits) else used
            used = max(used, slot + 1)
            slots.append(slot)
            offsets.append(window - free[slot])
            free[slot] -= length
        # More windows than before cannot be needed: if packing anew is no better, keep the old places.
        if used <= len(names):
            group["sequence_id"], group["offset"] = names[slots], offsets
        return group[list(PIECE_COLUMNS)]

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document is its ids followed by id 0; each id lies in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` the ids before it
    in its sequence. A null or empty text is the closing id alone. Repeated rows are
    packed separately. An empty table gives an empty result; other columns of the
    input are ignored. ``tokenizer_path`` must be readable on every executor.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(byte_pair_encoder(tokenizer_path))
        packer = WindowPacker(TaskContext.get().partitionId() << 33, window, open_windows)
        for batch in batches:
            for part in pieces(batch, "text", ENCODED_AT_ONCE):
                ids, lengths = encode_texts(part.column(1), encoder)
                ends = np.cumsum(lengths)
                rows = []
                for doc_id, end, length in zip(part.column(0).to_pylist(), ends.tolist(), lengths.tolist()):
                    rows += packer.add(doc_id, ids[end - length : end])
                if rows:
                    yield _rows(rows, False)
        if rows := packer.rest():
            yield _rows(rows, True)

    schema = ", ".join(f"{name} long" for name in PIECE_COLUMNS)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    # Stored once: both the finished windows and those merged below are read from it.
    packed = texts.mapInArrow(run, schema + ", still_open boolean").checkpoint()
    group = F.shiftright("sequence_id", 33) / PARTITIONS_MERGED
    merged = packed.where("still_open").drop("still_open").groupBy(F.floor(group)).applyInPandas(_merge(window), schema)
    return packed.where("not still_open").drop("still_open").unionByName(merged)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
