"""Quality rules from tokeniser fertility.

A public vocabulary spends few tokens on text like that it was made from. For every
text the characters per token, the share of tokens that stand for single bytes and
the entropy of its tokens are measured. Texts far outside the band that is usual for
their language are rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scan import find_words, pieces, shingles, text_bytes
from tessera.llm.vocabulary import PieceEncoder, sentence_piece_encoder
from tessera.session import ensure_checkpoint_dir, read_table

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A band reaches this many interquartile ranges beyond the quartiles of a language,
# and at least this far in each measure.
BAND_REACH = 3.0
MEASURES = {"chars_per_token": 0.35, "byte_share": 0.02, "token_entropy": 1.0}

# The first byte of a character tells its script, roughly; the first row is Latin.
SCRIPTS = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "east asian", "hangul", "other")
_SCRIPT_OF = np.full(256, 8)
for _name, _first, _last in (
    (0, 0x41, 0x5A), (0, 0x61, 0x7A), (0, 0xC3, 0xC9), (1, 0xCD, 0xCF), (2, 0xD0, 0xD3), (3, 0xD6, 0xD7),
    (4, 0xD8, 0xDB), (5, 0xE0, 0xE0), (6, 0xE3, 0xE9), (7, 0xEA, 0xED),
):
    _SCRIPT_OF[_first : _last + 1] = _name


def _total(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has it twice or more, and whether it came before."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    often, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order], often[order] = same[:-1], same[:-1] | same[1:]
    return often, again


def measure_texts(texts: pa.Array, encoder: PieceEncoder, is_byte: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and token measures of each text; a null text counts as empty."""
    raw, offsets = text_bytes(texts)
    n = len(texts)
    words = find_words(raw, offsets)
    begins_character = (raw & 0xC0) != 0x80
    white = np.isin(raw, (9, 10, 11, 12, 13, 32))
    characters = _total(begins_character & ~white, offsets)
    script = np.full(n, len(SCRIPTS) - 1)
    most = np.zeros(n, np.int64)
    scripts = _SCRIPT_OF[raw]
    for i in range(len(SCRIPTS) - 1):
        count = _total(scripts == i, offsets)
        script, most = np.where(count > most, i, script), np.maximum(count, most)
    # Lines: from each line's start to its end.
    feeds = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    line_owner = np.repeat(np.arange(n), _total(raw == 10, offsets) + 1)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_owner = starts[has_word], ends[has_word], line_owner[has_word]
    _, again = _repeats(line_owner, words.rolling(starts, ends))
    windows, window_owner, first_word = shingles(words, 3)
    often, _ = _repeats(window_owner, windows)
    repeated = np.zeros(len(words.starts) + 3, bool)
    for i in range(3):
        repeated[first_word[often] + i] = True
    ids, counts = encoder(raw, words.starts, words.ends, words.hashes)
    owner = np.repeat(words.owner, counts)
    tokens = np.bincount(owner, minlength=n)
    pairs = np.sort(owner.astype(np.int64) << 32 | ids)
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, int)
    share = np.diff(np.r_[first, len(pairs)]) / np.maximum(tokens[pairs[first] >> 32], 1)
    entropy = np.bincount(pairs[first] >> 32, -share * np.log2(share), n) if len(first) else np.zeros(n)
    at_least_one = np.maximum(tokens, 1)
    return {
        "script": np.array(SCRIPTS, object)[script],
        "n_words": np.diff(words.first),
        "word_chars": characters,
        "n_symbols": _total(np.isin(raw, list(SYMBOLS)), offsets),
        "n_dup_lines": np.bincount(line_owner[again], minlength=n),
        "n_repeat_words": np.bincount(words.owner[repeated[: len(words.starts)]], minlength=n),
        "chars_per_token": characters / at_least_one,
        "byte_share": np.bincount(owner, is_byte[ids], n) / at_least_one if len(ids) else np.zeros(n),
        "token_entropy": entropy,
    }


def text_measures(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per input row: doc_id, lang, and what ``measure_texts`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, is_byte = sentence_piece_encoder(model_path)
        encoder = PieceEncoder(encode)
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = measure_texts(piece.column("text"), encoder, is_byte)
                yield pa.record_batch([piece.column(0), piece.column(1), *map(pa.array, found.values())], ["doc_id", "lang", *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measures = ", ".join(f"{name} double" for name in MEASURES)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(lang as string) lang", "cast(text as string) text")
    return rows.mapInArrow(run, f"doc_id long, lang string, script string, {counts}, {measures}")


def judge_fertility(docs: DataFrame, model_path: str, reach: float = BAND_REACH) -> DataFrame:
    """One row per input row with its measures, base_failed and kept.

    base_failed marks texts under 50 words or with more than half of their words in
    repeated three-word windows. Of the others, a text is kept if each token measure
    lies in the band of its language, or of its script where the language is null.
    Bands come from the quartiles of all texts that pass the base rules. A null text
    counts as empty; an empty table gives an empty result; further columns of the
    input are ignored. ``model_path`` must be readable on every executor.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Stored once, as both the bands and the verdicts are made from it.
    measured = text_measures(docs, model_path).withColumn("base_failed", failed).checkpoint()
    measured = measured.withColumn("kind", F.coalesce("lang", F.concat(F.lit("script: "), "script")))
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 10_000).alias(name) for name in MEASURES]
    usual = measured.where("not base_failed").groupBy(F.col("kind").alias("of_kind")).agg(*quartiles)
    bands = usual.select(
        "of_kind",
        *[F.col(name)[0].alias(f"{name}_low") for name in MEASURES],
        *[F.col(name)[1].alias(f"{name}_high") for name in MEASURES],
    )
    inside = F.lit(True)
    for name, least in MEASURES.items():
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        room = F.greatest((high - low) * reach, F.lit(least))
        inside = inside & F.col(name).between(low - room, high + room)
    # One row per language, so every task can have all bands.
    judged = measured.join(F.broadcast(bands), F.col("kind") == F.col("of_kind"), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("of_kind", "kind", *bands.columns[1:])


def document_fertility(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Text counts, token measures and the verdict for every document."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = judge_fertility(read_table(spark, data_dir, "documents"), path)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[name for name in found.columns if name not in first])
