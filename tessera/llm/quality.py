"""Text quality from compression.

Two zstandard dictionaries are filled with snippets of texts labelled good and bad.
A text like the good ones compresses better with the good dictionary. The score
calibrates the normalised difference of the two compressed sizes by logistic
regression, together with how far the text compresses at all and its length, since
the difference means little for very short or very repetitive texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.labelled import held_out, labelled_sample
from tessera.llm.scan import mix
from tessera.session import read_table

DICTIONARY_BYTES = 1 << 19
SNIPPET_BYTES = 300
# A frame refers to its dictionary only within its window of about 512 KB.
PIECE_BYTES = 1 << 17
LEVEL = -1
LABELLED_PER_CLASS = 4000
KEEP_FROM = 0.3


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _snippets(texts: list[bytes]) -> bytes:
    """One snippet of each text in turn, from a place that its length decides, until
    the dictionary is full."""
    out, size = [], 0
    for turn in range(64):
        for i, text in enumerate(texts):
            room = max(1, len(text) - SNIPPET_BYTES)
            at = int(mix(np.array([len(text) * 1000003 + i * 64 + turn], np.uint64))[0]) % room
            out.append(text[at : at + SNIPPET_BYTES])
            size += len(out[-1]) + 1
            if size >= DICTIONARY_BYTES:
                return b"\n".join(out)
    return b"\n".join(out)


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the calibration of the size difference.
    Without texts of both classes it holds only the share of good ones."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    share: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            found.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return found

    def score(self, texts: list[bytes], compressors: list | None = None) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(texts), self.share)
        x = (measures(texts, compressors or self.compressors()) - self.centre) / self.spread
        logit = np.column_stack([np.ones(len(x)), x]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Size of a text compressed in pieces, so that the dictionary serves all of it."""
    return sum(len(compressor.compress(text[at : at + PIECE_BYTES])) for at in range(0, max(len(text), 1), PIECE_BYTES))


def measures(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Normalised size difference, both compression ratios, log length, and the
    difference weighted by log length, for each text."""
    good, bad = compressors
    sizes = np.array([(compressed_size(t, good), compressed_size(t, bad), len(t)) for t in texts], float).reshape(-1, 3)
    difference = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1])
    long = np.log1p(sizes[:, 2])
    return np.column_stack([difference, sizes[:, 0] / (sizes[:, 2] + 1), sizes[:, 1] / (sizes[:, 2] + 1), long, difference * long])


def fit_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Three of every four texts fill the dictionaries, the others calibrate."""
    y = np.array(labels, int)
    to_dictionary = np.arange(len(texts)) % 4 != 0
    parts = [[texts[i] for i in np.flatnonzero(to_dictionary & (y == value))] for value in (1, 0)]
    kept = np.flatnonzero(~to_dictionary)
    nothing = np.zeros(0)
    share = float(y.mean()) if len(y) else 0.5
    if not parts[0] or not parts[1] or len(set(y[kept])) < 2:
        return QualityModel(b"", b"", nothing, nothing, nothing, share)
    model = QualityModel(_snippets(parts[0]), _snippets(parts[1]), nothing, nothing, nothing, share)
    x = measures([texts[i] for i in kept], model.compressors())
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - model.centre) / model.spread])
    model.weights = fit_logistic(x, y[kept])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1, higher for better text).

    The whole text is compressed. A null text is scored as an empty one. An empty
    table gives an empty result; other columns of the input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors() if len(model.weights) else None
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(model.score(texts, compressors))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, per_class: int = LABELLED_PER_CLASS) -> DataFrame:
    """Quality score of every document, learned from at most ``per_class`` labelled
    documents of each class outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", per_class)
    model = fit_quality([t.encode() for t in sample["text"].to_pylist()], sample["label"].to_pylist())
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (scored.score >= KEEP_FROM).cast("int").alias("predicted"))
