"""Removing long repeated passages with a distributed sort of suffixes.

A byte is removed if it lies in a 100-byte string that also starts earlier in the
corpus. Sorting every suffix would move hundreds of times the corpus, so suffixes are
sampled in a way that keeps the result exact: every 100-byte window picks the 32-byte
gram in it with the smallest hash, its *anchor*. Equal windows have equal anchors at
equal offsets, and neighbouring windows mostly share theirs, so about one suffix in 35
stands for all.

1. Anchors are grouped by their gram. Where the whole stretch of windows around an
   anchor equals an earlier one, all its windows are repeats. A gram seen with one
   stretch only needs no more work, and that is nearly all of them.
2. The others, at the edges of repeated passages, are compared as sorted suffixes.
   Each task sorts its suffixes into runs and front-codes them: only what differs from
   the suffix before is sent. Runs are exchanged by range of the order and merged with
   a loser tree that carries common prefix lengths, so known prefixes are never
   compared again. The prefix lengths between neighbours, with the text before each
   anchor, then tell which windows repeat an earlier one.
3. A gram at the edge of a passage that very many documents share would fill one range.
   Its windows are sorted one by one instead, led by a hash of the whole window, so they
   spread over all ranges, and equal ones are settled within each run.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.scan import RollingHash, mix, pieces, text_bytes
from tessera.session import ensure_checkpoint_dir, read_table

LENGTH = 100
GRAM = 32
SPREAD = LENGTH - GRAM  # largest distance from the start of a window to its anchor
COMMON = 20_000  # places of a gram from which on its windows are compared one by one
RUN_ENTRIES = 100_000
RANGE_ENTRIES = 50_000

# A place is one number: 16 bits that tell rows with the same doc_id apart, 33 bits for
# the start of the first window, 7 for how many windows follow it and 7 for the
# distance from there to the anchor.
_TWIN_BITS, _START_BITS = 16, 33


def _place(twin: np.ndarray, start: np.ndarray, more: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    return twin.astype(np.int64) << 47 | start.astype(np.int64) << 14 | more.astype(np.int64) << 7 | ahead.astype(np.int64)


def _start(place: np.ndarray) -> np.ndarray:
    return place >> 14 & ((1 << _START_BITS) - 1)


def _more(place: np.ndarray) -> np.ndarray:
    return place >> 7 & 127


def _ahead(place: np.ndarray) -> np.ndarray:
    return place & 127


def find_anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: owning text, first window, number of
    further windows, anchor (positions in ``raw``), gram hash and stretch hash."""
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    rolling = RollingHash(raw)
    at = np.arange(len(raw) - GRAM + 1)
    grams = rolling(at, at + GRAM)
    lowest = (grams >> np.uint64(32)) << np.uint64(32) | at.astype(np.uint64)
    width = 1
    while width * 2 <= SPREAD + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(raw) - LENGTH + 1], lowest[SPREAD + 1 - width :])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][owner]
    anchor = anchor[window]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]) if len(owner) else none
    more = np.diff(np.r_[new, len(owner)]) - 1
    first, anchor = window[new], anchor[new]
    return owner[new], first, more, anchor, grams[anchor], rolling(first, first + more + LENGTH)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            raw, offsets = text_bytes(piece.column("text"))
            owner, first, more, anchor, gram, stretch = find_anchors(raw, offsets)
            doc = piece.column("doc").to_numpy()[owner]
            twin = piece.column("twin").to_numpy()[owner]
            place = _place(twin, first - offsets[owner], more, anchor - first)
            # Repeats within the piece are settled here, so a passage that many
            # documents share reaches the exchange once per piece.
            order = np.lexsort((place, doc, stretch, gram))
            gram, stretch, doc, place = gram[order], stretch[order], doc[order], place[order]
            again = np.zeros(len(order), bool)
            again[1:] = (gram[1:] == gram[:-1]) & (stretch[1:] == stretch[:-1])
            head = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
            settled = again & ((doc != doc[head]) | (place != place[head]))
            group = np.where(settled, RollingHash(place.view(np.uint8))(np.arange(len(place)) * 8, np.arange(len(place)) * 8 + 8), gram)
            yield pa.record_batch(
                [pa.array(group.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc), pa.array(place), pa.array(settled)],
                ["gram", "stretch", "doc", "place", "settled"],
            )


# ---- sorted, front-coded runs ----------------------------------------------------


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: the prefix shared with the string before, and the rest."""
    shared, rests, last = [], [], b""
    for string in strings:
        n = common_prefix(last, string, 0)
        shared.append(n)
        rests.append(string[n:])
        last = string
    return shared, rests


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded runs into (run, index in run, string, prefix shared with the
    string before it).

    Every string waiting in the loser tree keeps the prefix length it shares with the
    last one that left through its node. Of two strings the one that shares more with
    the last output is the smaller; only at a tie are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    at = [0] * size
    # A head is [prefix shared with the last output, string, run]; None is an ended run.
    heads: list[list | None] = [[0, run[1][0], i] if run[1] else None for i, run in enumerate(runs)]
    heads += [None] * (size - len(heads))

    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        """(winner, loser), the loser with its prefix shared with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        x, y = a[1][n : n + 1], b[1][n : n + 1]
        winner, loser = (a, b) if x < y or (x == y and a[2] < b[2]) else (b, a)
        loser[0] = n
        return winner, loser

    losers: list[list | None] = [None] * size
    winners = [None] * size + heads
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while best is not None:
        shared, string, run = best
        yield run, at[run], string, shared
        at[run] += 1
        prefixes, rests = runs[run]
        if at[run] < len(rests):
            n = prefixes[at[run]]
            best = [n, string[:n] + rests[at[run]], run]
        else:
            best = None
        node = (size + run) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def each_window(places: np.ndarray) -> np.ndarray:
    """One place for every window of the given places."""
    counts = _more(places) + 1
    of = np.repeat(places, counts)
    step = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return _place(of >> 47, _start(of) + step, np.zeros(len(of), np.int64), _ahead(of) - step)


def _joined_windows(owner: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted windows put together where they follow each other: the first of each stretch
    and how many follow it."""
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)])
    return new, np.diff(np.r_[new, len(owner)]) - 1


def _settled_run(entries: list[tuple], target: int) -> pa.RecordBatch:
    """Places known to be repeats, as a run without suffixes."""
    docs, places = (np.array([entry[i] for entry in entries], np.int64) for i in (2, 3))
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    # At most the windows of one anchor are put together, whose number fits a place.
    anchors = _start(places) + _ahead(places)
    owner = np.cumsum(np.r_[True, (docs[1:] != docs[:-1]) | (places[1:] >> 47 != places[:-1] >> 47) | (anchors[1:] != anchors[:-1])])
    # A place of several windows is repeated whole; only single ones are put together.
    owner = np.where(_more(places) > 0, -np.arange(len(places)) - 1, owner)
    new, more = _joined_windows(owner, _start(places))
    place = _place(places[new] >> 47, _start(places[new]), np.maximum(more, _more(places[new])), np.zeros(len(new), np.int64))
    return _run_row(target, [], [], [], docs[new], place)


def _run_row(target: int, shared: list[int], rests: list[bytes], before: list[bytes], docs, places) -> pa.RecordBatch:
    columns = [
        pa.array([target], pa.int32()), pa.array([shared], pa.list_(pa.int32())), pa.array([rests], pa.list_(pa.binary())),
        pa.array([before], pa.list_(pa.binary())), pa.array([docs], pa.list_(pa.int64())), pa.array([places], pa.list_(pa.int64())),
    ]
    return pa.record_batch(columns, ["target", "shared", "rests", "before", "docs", "places"])


def sorted_run(entries: list[tuple], targets: int) -> Iterator[pa.RecordBatch]:
    """One row for each range of the order, of entries (suffix led by its hash, text before
    the anchor, doc, place). Entries equal to one before them are repeats already."""
    entries.sort()
    again = [False, *(a[0] == b[0] and a[1] == b[1] for a, b in zip(entries, entries[1:]))]
    if any(again):
        yield _settled_run([entry for entry, settled in zip(entries, again) if settled], zlib.crc32(entries[0][0]) % targets)
        entries = [entry for entry, settled in zip(entries, again) if not settled]
    high = [int.from_bytes(entry[0][:4]) * targets >> 32 for entry in entries]
    cuts = np.flatnonzero(np.diff(high, prepend=-1)).tolist() + [len(entries)]
    for low, end in zip(cuts, cuts[1:]):
        suffixes, before, docs, places = zip(*entries[low:end])
        yield _run_row(high[low], *front_code(suffixes), before, docs, places)


def _runs(targets: int, most: int = RUN_ENTRIES):
    """Sorted runs of bounded size of the suffixes at unsettled anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = []
        for batch in batches:
            marked = batch.filter(batch.column("open").is_valid())
            for piece in pieces(marked, "text"):
                docs = piece.column("doc").to_pylist()
                for doc, text, places, common in zip(docs, piece.column("text"), piece.column("open"), piece.column("common")):
                    data = text.as_py().encode()
                    rolling = RollingHash(np.frombuffer(data, np.uint8))
                    for single, places in ((False, places.values.to_numpy()), (True, each_window(common.values.to_numpy()))):
                        starts = _start(places)
                        anchors, ends = starts + _ahead(places), starts + _more(places) + LENGTH
                        # A hash leads the order, so ranges of equal width are even. It is mixed
                        # once more, because anchors are grams whose own hash is small.
                        lead = mix(rolling(starts, ends) if single else rolling(anchors, anchors + GRAM)).astype(">u8").tobytes()
                        for i, (s, a, e, place) in enumerate(zip(starts.tolist(), anchors.tolist(), ends.tolist(), places.tolist())):
                            entries.append((lead[8 * i : 8 * i + 8] + data[a:e], data[s:a], doc, place))
                    if len(entries) >= most:
                        yield from sorted_run(entries, targets)
                        entries = []
        if entries:
            yield from sorted_run(entries, targets)

    return run


def _repeated_windows(shared: np.ndarray, before: list[bytes], docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, window start) of windows that an earlier place has too, for suffixes in
    sorted order. Two windows are equal if the suffixes share the part after the anchor
    and the same bytes come before it."""
    found_entries, found_starts = [], []
    sizes = np.array([len(b) for b in before])
    ends = np.cumsum(sizes)
    rolling = RollingHash(np.frombuffer(b"".join(before), np.uint8))
    ahead, more, starts = _ahead(places), _more(places), _start(places)
    twin = places >> 47
    for distance in range(SPREAD + 1):  # from the window's start to the anchor
        suffix_class = np.cumsum(shared < 8 + LENGTH - distance)
        has = np.flatnonzero((distance <= ahead) & (distance >= ahead - more))
        if len(has) < 2:
            continue
        left = rolling(ends[has] - distance, ends[has])
        start = starts[has] + ahead[has] - distance
        order = np.lexsort((start, twin[has], docs[has], left, suffix_class[has]))
        entry = has[order]
        same = (suffix_class[entry][1:] == suffix_class[entry][:-1]) & (left[order][1:] == left[order][:-1])
        again = np.flatnonzero(np.r_[False, same])
        found_entries.append(entry[again])
        found_starts.append(start[order][again])
    if not found_entries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_entries), np.concatenate(found_starts)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each range. Only those of one range at a time become Python objects."""
    target, parts = None, []
    for batch in batches:
        targets = batch.column("target").to_numpy()
        cuts = [*np.flatnonzero(np.diff(targets, prepend=-1)).tolist(), len(targets)]
        for low, high in zip(cuts, cuts[1:]):
            if targets[low] != target:
                if parts:
                    yield from _merged(parts)
                target, parts = targets[low], []
            parts.append(batch.slice(low, high - low))
    if parts:
        yield from _merged(parts)


def _merged(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in (row for part in parts for row in part.to_pylist()):
        if row["rests"]:
            rows.append(row)
        else:
            yield pa.record_batch([pa.array(row["docs"], pa.int64()), pa.array(row["places"], pa.int64())], ["doc", "place"])
    if not rows:
        return
    order = [(run, at, shared) for run, at, _, shared in merge_runs([(row["shared"], row["rests"]) for row in rows])]
    shared = np.array([item[2] for item in order])
    before = [rows[run]["before"][at] for run, at, _ in order]
    docs = np.array([rows[run]["docs"][at] for run, at, _ in order])
    places = np.array([rows[run]["places"][at] for run, at, _ in order])
    entries, starts = _repeated_windows(shared, before, docs, places)
    if len(entries):
        # Windows next to each other become one place of several windows.
        sequence = np.lexsort((starts, entries))
        entries, starts = entries[sequence], starts[sequence]
        new, more = _joined_windows(entries, starts)
        entry = entries[new]
        place = _place(places[entry] >> 47, starts[new], more, np.zeros(len(new), np.int64))
        yield pa.record_batch([pa.array(docs[entry]), pa.array(place)], ["doc", "place"])


# ---- the whole job ---------------------------------------------------------------


def cut_spans(text: bytes, places: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the windows at the given places, the number of bytes removed
    and the number of runs they form."""
    edges = np.zeros(len(text) + 1, np.int64)
    starts = _start(places)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + _more(places) + LENGTH, -1)
    removed = np.cumsum(edges[:-1]) > 0
    runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            rows = []
            for text, sure, found in zip(piece.column("text"), piece.column("sure"), piece.column("found")):
                data = (text.as_py() or "").encode()
                lists = [x.values.to_numpy() for x in (sure, found) if x.is_valid]
                kept, removed, runs = cut_spans(data, np.concatenate(lists)) if lists else (data, 0, 0)
                rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch([piece.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _listed(places: DataFrame, name: str) -> DataFrame:
    twin: Column = F.shiftright("place", 47)
    return places.groupBy("doc", twin.alias("twin")).agg(F.collect_list("place").alias(name))


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text.

    Texts are taken as UTF-8 bytes and matches never cross documents. Earlier means a
    smaller doc_id, or an earlier start in the same document; a null doc_id comes
    first. Rows with the same doc_id are ordered by a hash of their text, and rows that
    repeat both are one document. kept_text leaves out characters that were cut in
    part; kept_sha256 is over the remaining bytes. A null text counts as empty; an
    empty table gives an empty result; other columns of the input are ignored. ``common``
    decides how windows are compared, never the result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1 << _TWIN_BITS)), F.lit(0)).cast("long").alias("twin"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    anchors = texts.select("doc", "twin", "text").mapInArrow(
        _anchors, "gram long, stretch long, doc long, place long, settled boolean"
    )
    of_gram = Window.partitionBy("gram")
    seen = anchors.repartition("gram").select(
        "doc",
        "place",
        (F.col("settled") | (F.rank().over(Window.partitionBy("gram", "stretch").orderBy("doc", "place")) > 1)).alias("repeat"),
        (F.min("stretch").over(of_gram) != F.max("stretch").over(of_gram)).alias("contested"),
        (F.count(F.lit(1)).over(of_gram) >= common).alias("common"),
    )
    twin = F.shiftright("place", 47)
    marks = seen.where("repeat or contested").groupBy("doc", twin.alias("twin")).agg(
        F.collect_list(F.when(F.col("repeat"), F.col("place"))).alias("sure"),
        F.collect_list(F.when(~F.col("repeat") & ~F.col("common"), F.col("place"))).alias("open"),
        F.collect_list(F.when(~F.col("repeat") & F.col("common"), F.col("place"))).alias("common"),
    )
    marks = marks.checkpoint()
    undecided = marks.where((F.size("open") > 0) | (F.size("common") > 0)).select("doc", "twin", "open", "common")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges hold a bounded number of suffixes, however many there are.
    targets = max(2 * tasks, (undecided.agg(F.sum(F.size("open"))).first()[0] or 0) // RANGE_ENTRIES)
    runs = texts.join(undecided, ["doc", "twin"], "left").select("doc", "text", "open", "common").mapInArrow(
        _runs(targets),
        "target int, shared array<int>, rests array<binary>, before array<binary>, docs array<long>, places array<long>",
    )
    found = runs.repartition(tasks, "target").sortWithinPartitions("target").mapInArrow(_merge, "doc long, place long")
    cut = texts.join(marks.select("doc", "twin", "sure"), ["doc", "twin"], "left").join(_listed(found, "found"), ["doc", "twin"], "left")
    return cut.select("doc_id", "text", "sure", "found").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")
