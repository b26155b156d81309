"""Alignment of two tokenisers over whole texts, for moving scores or labels between
models with different vocabularies.

Both vocabularies encode every text in full. Where a token of each ends at the same byte
and the next ones begin with a space, the text is cut into windows, mostly of one word.
How the tokens of a window lie over each other depends on their ids alone, so each tuple
of ids is aligned once and looked up from then on.

Documents are worked on in blocks of some megabytes of text. A block is one stored row:
its distinct windows, the windows of each document, and how many of its documents hold
each pair of overlapping tokens. The corpus-wide counts are sums over blocks, so the most
common pair adds one row per block to a shuffle, not one per document, and every block
gets back only the counts of its own pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.scan import RollingHash, after_wide_space, find_words, pieces, text_bytes
from tessera.llm.vocabulary import PieceEncoder, plain_byte_pairs, plain_sentence_pieces
from tessera.session import ensure_checkpoint_dir, read_table

BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 19
MOST_KNOWN = 250_000


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, kind="stable")
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def align_windows(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, widths: list[np.ndarray]) -> pa.ListArray:
    """Links of many windows, given as the ids of all of them one after another and the
    number of ids each has in ``a`` and in ``b``. A link is one number, with the A id in
    the upper 32 bits.

    Every stretch between two token ends, of whichever side, is one overlap."""
    ends = [np.cumsum(width[ids]) for width, ids in zip(widths, (a, b))]
    begins = np.r_[0, _distinct(np.concatenate(ends))[:-1]].astype(np.int64)
    at_a, at_b = (np.searchsorted(end, begins, "right") for end in ends)
    n_links = np.bincount(np.repeat(np.arange(len(sizes[0])), sizes[0])[at_a], minlength=len(sizes[0]))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_links)], pa.int32()), pa.array(a[at_a] << 32 | b[at_b]))


def _token_strings(most: int) -> pa.Array:
    """All ids as text, four times: alone and after each of the marks , | and ;"""
    ids = pa.array(np.arange(most)).cast(pa.string())
    return pa.concat_arrays([pc.binary_join_element_wise(mark, ids, "") for mark in ("", ",", "|", ";")])


def write_groups(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, widths: list[np.ndarray], strings: pa.Array) -> pa.Array:
    """The groups of many windows as text; a group lies between two ends that both share."""
    ends = [np.cumsum(width[ids]) for width, ids in zip(widths, (a, b))]
    shared = np.intersect1d(*ends, assume_unique=True)
    # The group of each token, and so its place in the text: all of A before all of B.
    groups = [np.searchsorted(shared, end) for end in ends]
    before_a, before_b = (np.r_[0, np.cumsum(np.bincount(group, minlength=len(shared)))].astype(np.int64) for group in groups)
    place_a = np.arange(len(a)) + before_b[groups[0]]
    place_b = np.arange(len(b)) + before_a[groups[1] + 1]
    mark = np.ones(len(a) + len(b), np.int64)
    mark[place_a[before_a[:-1]]] = 3
    mark[place_b[before_b[:-1]]] = 2
    window_ends = np.cumsum(sizes[0] + sizes[1])
    mark[np.r_[0, window_ends[:-1]]] = 0
    ids = np.empty(len(mark), np.int64)
    ids[place_a], ids[place_b] = a, b
    tokens = strings.take(pa.array(ids + mark * (len(strings) // 4)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, window_ends], pa.int32()), tokens), "")


class Aligner:
    """Cuts texts into windows and aligns each distinct one once."""

    def __init__(self, byte_pair_path: str, sentence_piece_path: str):
        sides = plain_byte_pairs(byte_pair_path), plain_sentence_pieces(sentence_piece_path)
        self._encoders = [PieceEncoder(encode, MOST_KNOWN) for encode, _ in sides]
        self.widths = [np.array([len(token) for token in known]) for _, known in sides]
        self.forget()

    def forget(self) -> None:
        # Hashes of the id tuples that are known, sorted, and where each is in the columns.
        self._keys, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._columns: list[list[pa.ListArray]] = [[], [], []]

    def full(self) -> bool:
        return len(self._keys) > MOST_KNOWN

    def known(self, places: np.ndarray) -> list[pa.ListArray]:
        """A ids, B ids and links of windows that were looked up before."""
        if not self._columns[0]:
            return [pa.array([], pa.list_(pa.int64()))] * 3
        self._columns = [[pa.concat_arrays(column)] for column in self._columns]
        return [column[0].take(pa.array(places)) for column in self._columns]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The numbers of A tokens, B tokens and windows of each text, and all windows
        one after another, as places that ``known`` takes."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        raw, offsets = text_bytes(spaced)
        # Neither vocabulary joins a visible character to a space after it, so what
        # lies between such places is encoded once, however often it occurs.
        words = find_words(raw, offsets)
        cuts = words.ends[~after_wide_space(raw, words.ends)] if len(words.ends) else words.ends
        cuts = cuts[np.r_[raw, np.uint8(32)][cuts] == 32]
        begins = np.zeros(len(raw) + 1, bool)
        begins[offsets] = begins[cuts] = True
        starts = np.flatnonzero(begins[:-1])
        stops = np.append(starts[1:], len(raw))[: len(starts)]
        hashes = words.rolling(starts, stops)
        (a, a_counts), (b, b_counts) = (encoder(raw, starts, stops, hashes) for encoder in self._encoders)
        owner = np.searchsorted(offsets, starts, "right") - 1
        lossy = np.zeros(len(texts), bool)
        lossy[np.repeat(owner, b_counts)[b == len(self.widths[1]) - 1]] = True
        if lossy.any():
            return self(pc.if_else(pa.array(lossy), "", texts))
        n_a, n_b = (np.bincount(owner, counts, len(texts)).astype(np.int64) for counts in (a_counts, b_counts))
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_ends, b_ends = (np.cumsum(widths[ids]) for widths, ids in zip(self.widths, (a, b)))
        shared = np.zeros((2, len(raw) + 1), bool)
        shared[0, a_ends] = shared[1, b_ends] = True
        anchors = shared.all(0) & np.r_[raw == 32, True]
        a_cuts, b_cuts = (np.r_[0, np.flatnonzero(anchors[ends]) + 1] for ends in (a_ends, b_ends))
        of_doc = np.searchsorted(a_cuts, np.cumsum(n_a))
        return n_a, n_b, np.diff(of_doc, prepend=0), self._look_up(a, b, a_cuts, b_cuts)

    def _look_up(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """The place of each window among the known ones, new ones being aligned."""
        key = np.zeros(len(a_cuts) - 1, np.uint64)
        for ids, cuts in ((a, a_cuts), (b, b_cuts)):
            rolling = RollingHash(ids.astype("<u4").view(np.uint8))
            key = key * np.uint64(0x9E3779B97F4A7C15) + rolling(4 * cuts[:-1], 4 * cuts[1:])
        keys, example, which = np.unique(key, return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, keys)
        new = np.r_[self._keys, np.uint64(0)][at] != keys
        new[at == len(self._keys)] = True
        places = np.r_[self._places, 0][at]
        places[new] = len(self._keys) + np.arange(int(new.sum()))
        if new.any():
            self._keys, self._places = np.insert(self._keys, at[new], keys[new]), np.insert(self._places, at[new], places[new])
            begins = [cuts[example[new]] for cuts in (a_cuts, b_cuts)]
            sizes = np.stack([cuts[example[new] + 1] - begin for cuts, begin in zip((a_cuts, b_cuts), begins)])
            ids = [side[_spread(begin, size)] for side, begin, size in zip((a, b), begins, sizes)]
            lists = [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)], pa.int32()), side) for side, size in zip(ids, sizes)]
            for column, values in zip(self._columns, [*lists, align_windows(*ids, sizes, self.widths)]):
                column.append(values)
        return places[which]


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of several runs, each given by its begin and length."""
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _packed(**columns) -> bytes:
    """Equally long columns as compressed Arrow data."""
    batch = pa.record_batch(list(map(pa.array, columns.values())), list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _block(aligner: Aligner, parts: list[tuple]) -> pa.RecordBatch:
    """One row: pairs and how many documents hold each, and three compressed tables."""
    doc_ids = pa.concat_arrays([part[0] for part in parts])
    n_a, n_b, n_windows, windows = (np.concatenate([part[i] for part in parts]) for i in range(1, 5))
    used = _distinct(windows)
    a, b, links = aligner.known(used)
    sizes = np.diff(links.offsets.to_numpy()).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    pairs, link = np.unique(links.values.to_numpy(), return_inverse=True)
    held = np.zeros(len(pairs), np.int64)
    for part in parts:
        # Distinct windows of each document, then its distinct pairs.
        owner = np.repeat(np.arange(len(part[0])), part[3])
        owner, window = np.divmod(_distinct(owner * max(len(used), 1) + np.searchsorted(used, part[4])), max(len(used), 1))
        at = _spread(begins[window], sizes[window])
        holders = _distinct(np.repeat(owner, sizes[window]) * max(len(pairs), 1) + link[at])
        held += np.bincount(holders % max(len(pairs), 1), minlength=len(pairs))
    docs = _packed(doc_id=doc_ids, n_a=n_a, n_b=n_b, n_windows=n_windows)
    narrow = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max(map(len, aligner.widths)))))
    columns = [pa.array([pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64()))]
    columns += [pa.array([data], pa.binary()) for data in (docs, _packed(window=np.searchsorted(used, windows).astype(np.int32)), _packed(a=a.cast(narrow), b=b.cast(narrow)))]
    return pa.record_batch(columns, ["pairs", "held", "docs", "windows", "known"])


def _make_blocks(byte_pair_path: str, sentence_piece_path: str, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_pair_path, sentence_piece_path)
        parts, held = [], 0
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                parts.append((piece.column("doc_id"), *aligner(piece.column("text"))))
                held += piece.column("text").nbytes
                if held >= block_bytes:
                    yield _block(aligner, parts)
                    parts, held = [], 0
                    if aligner.full():
                        aligner.forget()
        if parts:
            yield _block(aligner, parts)

    return run


def _read_blocks(byte_pair_path: str, sentence_piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = Aligner(byte_pair_path, sentence_piece_path).widths
        strings = _token_strings(max(map(len, widths)))
        for batch in batches:
            for row in range(batch.num_rows):
                docs, windows, known = (_unpacked(batch.column(name)[row].as_py()) for name in ("docs", "windows", "known"))
                sizes = np.stack([np.diff(column.offsets.to_numpy()) for column in known.columns]).astype(np.int64)
                ids = [column.values.to_numpy().astype(np.int64) for column in known.columns]
                groups, sums = pa.array([], pa.string()), np.zeros((0, 4), np.int64)
                if len(known):
                    groups = write_groups(*ids, sizes, widths, strings)
                    sums = _window_sums(groups, align_windows(*ids, sizes, widths), batch.column("counts")[row].values)
                yield from _documents(docs, windows.column(0).to_numpy(), groups, sums)

    return run


def _window_sums(groups: pa.Array, links: pa.ListArray, counts: pa.StructArray) -> np.ndarray:
    """Of each window: groups, links, links whose count no other partner exceeds, sum of counts."""
    pairs, count, best = (part.to_numpy() for part in counts.flatten())
    order = np.argsort(pairs)
    at = order[np.searchsorted(pairs, links.values.to_numpy(), sorter=order)]
    ends = links.offsets.to_numpy()
    found = [np.diff(np.r_[0, np.cumsum(values[at])][ends]) for values in (best, count)]
    return np.column_stack([pc.count_substring(groups, "|").to_numpy(), np.diff(ends), *found]).astype(np.int64)


def _documents(docs: pa.RecordBatch, windows: np.ndarray, groups: pa.Array, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per document of a block, from the groups and sums of its distinct windows."""
    totals = np.zeros((len(windows) + 1, 4), np.int64)
    np.cumsum(sums[windows], axis=0, out=totals[1:])
    n_windows = docs.column("n_windows").to_numpy()
    stops = np.cumsum(n_windows)
    per_doc = totals[stops] - totals[stops - n_windows]
    step = 1000
    for low in range(0, len(docs), step):
        some = docs.slice(low, step)
        to = stops[low : low + step]
        at = windows[to[0] - n_windows[low] : to[-1]]
        lists = pa.ListArray.from_arrays(pa.array(np.r_[to[0] - n_windows[low], to] - (to[0] - n_windows[low]), pa.int32()), groups.take(pa.array(at)))
        columns = [*some.columns[:3], *map(pa.array, per_doc[low : low + step].T), pc.binary_join(lists, ";")]
        yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_pair_path: str, sentence_piece_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    A is the byte-level vocabulary, B the sentence-piece model. ``groups`` holds the ids
    between shared ends, such as ``a1,a2|b1;a3|b2,b3``. A link is a pair of overlapping
    tokens; its count is the number of rows of the whole input that hold the same pair of
    ids linked. n_best is the number of links whose count no other partner of their A id
    exceeds, count_sum the sum over all links.

    Null and empty texts, and texts that a vocabulary doesn't give back byte for byte,
    have no tokens: zeros and an empty string. Rows that repeat a doc_id, or have none, are
    rows of their own; an empty table gives an empty result; other columns are ignored.
    Both paths must be readable on every executor.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    blocks = rows.mapInArrow(
        _make_blocks(byte_pair_path, sentence_piece_path, block_bytes),
        "pairs array<long>, held array<long>, docs binary, windows binary, known binary",
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("of")).select("block", "of.pairs", "of.held")
    counts = held.groupBy("pairs").agg(F.sum("held").alias("n"))
    # The partners of one id are at most as many as the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("pairs", 32))
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(partners)).cast("long"))
    own = held.join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("pairs", "n", "best")).alias("counts"))
    found = blocks.join(own, "block", "left").select("docs", "windows", "known", "counts")
    return found.mapInArrow(
        _read_blocks(byte_pair_path, sentence_piece_path),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies lie over each other in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
