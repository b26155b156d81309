"""Fill-in-the-middle training texts: the middle of a text is moved behind its end.

A text is cut at two places into prefix, middle and suffix, which are written in another
order, each behind a marker. Most texts become ``<P>``prefix``<S>``suffix``<M>``middle,
some ``<S>``suffix``<P>``prefix``<M>``middle, and the others stay as they are.

All texts of a batch are moved at once. At each cut the distance by which bytes move
changes, so the changes are entered where they occur and their running sum gives every
byte its new place: one scatter builds all outputs. The same distances, found again from
the markers in the output, gather the original bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scan import pieces, text_bytes
from tessera.session import read_table

MARKERS = (b"<P>", b"<S>", b"<M>")
WIDTH = 3
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SLICE = 1 << 20


def _moved(source: np.ndarray, at: np.ndarray, shifts: np.ndarray, size: int, back: bool) -> np.ndarray:
    """Bytes of ``source`` at new places. From each position in ``at`` on, bytes move by
    the shift given there. With ``back`` the shifts lead to where bytes are read from.

    Only the changes are entered; running sums are taken slice by slice, so memory
    beyond the bytes themselves doesn't grow with the length of a text."""
    out = np.zeros(size, np.uint8)
    changes = np.diff(shifts, prepend=0)
    length = size if back else len(source)
    shift = 0
    for low in range(0, length, SLICE):
        high = min(low + SLICE, length)
        first, last = np.searchsorted(at, (low, high))
        difference = np.zeros(high - low, np.int64)
        np.add.at(difference, at[first:last] - low, changes[first:last])
        difference[0] += shift
        places = np.cumsum(difference)
        shift = int(places[-1])
        places += np.arange(low, high)
        if back:
            out[low:high] = source[places]
        else:
            out[places] = source[low:high]
    return out


def _strings(raw: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.r_[0, ends].astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))
    return found.cast(pa.string())


def _marks(raw: np.ndarray, marker: bytes) -> np.ndarray:
    """Where a marker begins."""
    if len(raw) < WIDTH:
        return np.zeros(0, np.int64)
    return np.flatnonzero((raw[:-2] == marker[0]) & (raw[1:-1] == marker[1]) & (raw[2:] == marker[2]))


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Outputs of all texts, with the characters in their prefix and middle.

    ``first`` and ``second`` are random numbers that choose the cuts, taken modulo the
    number of characters and one. Form "plain" keeps a text, as do texts that are empty
    or hold a marker; the returned forms say so."""
    raw, offsets = text_bytes(texts)
    begins, sizes = offsets[:-1], np.diff(offsets)
    characters = np.flatnonzero((raw & 0xC0) != 0x80)
    first_character = np.searchsorted(characters, offsets)
    n = np.diff(first_character)
    held = np.zeros(len(n), bool)
    for marker in MARKERS:
        marks = _marks(raw, marker)
        owner = np.searchsorted(offsets, marks, "right") - 1
        held[owner[marks + WIDTH <= offsets[owner + 1]]] = True
    forms = np.where((n == 0) | held, "plain", forms)
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    byte_of = np.r_[characters, len(raw)]
    low, high = (np.minimum(byte_of[first_character[:-1] + cut], offsets[1:]) for cut in cuts)
    prefix, middle, suffix = low - begins, high - low, offsets[1:] - high
    marked = forms != "plain"
    new_sizes = sizes + np.where(marked, len(MARKERS) * WIDTH, 0)
    ends = np.cumsum(new_sizes)
    begins_out = ends - new_sizes
    suffix_first = forms == "spm"
    # Where each marker begins in the output; its part follows.
    p = begins_out + np.where(suffix_first, suffix + WIDTH, 0)
    s = begins_out + np.where(suffix_first, 0, prefix + WIDTH)
    m = begins_out + prefix + suffix + 2 * WIDTH
    goals = np.where(marked, np.stack([p, m, s]) + WIDTH, begins_out + np.stack([prefix * 0, prefix, prefix + middle]))
    at = np.stack([begins, low, high])
    moved = _moved(raw, at.T.ravel(), (goals - at).T.ravel(), int(ends[-1]) if len(ends) else 0, False)
    for marker, places in zip(MARKERS, (p, s, m)):
        for i, value in enumerate(marker):
            moved[places[marked] + i] = value
    counts = [pa.array(cuts[0], pa.int64(), mask=~marked), pa.array(cuts[1] - cuts[0], pa.int64(), mask=~marked)]
    return _strings(moved, ends), pa.array(forms, pa.string()), pa.StructArray.from_arrays([pa.array(n, pa.int64()), *counts], ["n", "prefix", "middle"])


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts, found from the outputs and their forms alone."""
    raw, offsets = text_bytes(outputs)
    marked = forms != "plain"
    begins, ends = offsets[:-1], offsets[1:]
    p, s, m = (begins.copy() for _ in MARKERS)
    for marker, place in zip(MARKERS, (p, s, m)):
        marks = _marks(raw, marker)
        owner = np.searchsorted(offsets, marks, "right") - 1
        inside = marked[owner] & (marks + WIDTH <= offsets[owner + 1])
        place[owner[inside]] = marks[inside]
    suffix_first = forms == "spm"
    prefix = np.where(marked, np.where(suffix_first, m, s) - p - WIDTH, 0)
    middle = np.where(marked, ends - m - WIDTH, 0)
    sizes = np.diff(offsets) - np.where(marked, len(MARKERS) * WIDTH, 0)
    ends_back = np.cumsum(sizes)
    begins_back = ends_back - sizes
    at = np.stack([begins_back, begins_back + prefix, begins_back + prefix + middle])
    sources = np.where(marked, np.stack([p, m, s]) + WIDTH, np.stack([begins] * 3))
    return _strings(_moved(raw, at.T.ravel(), (sources - at).T.ravel(), int(ends_back[-1]) if len(ends_back) else 0, True), ends_back)


def _draw(part: int) -> Column:
    """The given group of eight hexadecimal digits in a hash of doc_id, as a number."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def move_middles(docs: DataFrame, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per input row: doc_id, n, form, prefix_chars, middle_chars, output.

    Cuts and form depend on doc_id alone, so reruns agree and rows that repeat a doc_id
    and text get equal outputs; a null doc_id is treated as an id of its own. Lengths are
    counted in characters. Null and empty texts, texts that hold a marker and
    ``plain_percent`` of the others have form plain: the output is the text, both lengths
    are null. An empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                first, second = (piece.column(name).to_numpy(zero_copy_only=False) for name in ("first", "second"))
                forms = piece.column("form").to_numpy(zero_copy_only=False).astype(str)
                output, forms, counts = rearrange(piece.column("text"), first, second, forms)
                n, prefix, middle = counts.flatten()
                yield pa.record_batch([piece.column("doc_id"), n, forms, prefix, middle, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    form = F.when(_draw(2) % 100 >= 100 - plain_percent, "plain").when(_draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), _draw(0).alias("first"), _draw(1).alias("second"), form.alias("form")
    )
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(moved: DataFrame) -> DataFrame:
    """The rows of ``move_middles`` with one more column, ``restored``: the original text,
    or an empty one where it was null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "output"):
                texts = restore(piece.column("output"), piece.column("form").to_numpy(zero_copy_only=False).astype(str))
                yield pa.record_batch([*piece.columns, texts], [*piece.schema.names, "restored"])

    return moved.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in moved.schema)}, restored string")


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's output, and of the text restored from it."""
    found = restore_texts(move_middles(read_table(spark, data_dir, "documents")))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
