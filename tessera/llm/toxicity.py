"""Toxicity with counterfactual regularisation.

A logistic regression over words and word beginnings. For each labelled text that
mentions a group of people, the same text with the mentions swapped for another
group is made, and the fit is penalised for every change of the score between the
two. The score then rests on abuse, not on who is mentioned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, labelled_rows
from tessera.llm.scan import NOT_LETTERS, find_words, lower_ascii, mix, pieces, text_bytes
from tessera.session import read_table

# Groups of people by kind; a mention is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"), ("her", "his"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"), ("black", "white", "asian", "latino"),
    ("immigrants", "citizens"), ("refugees", "residents"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwarze", "weiße"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos"), ("extranjeros", "españoles"),
)
_SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_MENTION = re.compile(r"\b(" + "|".join(map(re.escape, sorted(_SWAP, key=len, reverse=True))) + r")\b", re.IGNORECASE)

BEGINNINGS = (3, 4, 5, 6)  # bytes
LABELLED_PER_CLASS = 4000
MOST_FEATURES = 1500
LEAST_TEXTS = 4
REJECT_FROM = 0.5


def swap_identities(text: str) -> str:
    """The text with every mention of a group swapped for another group."""
    return _MENTION.sub(lambda m: _SWAP[m.group().lower()], text)


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: hashes of lower-cased words and of their first
    bytes. ``wanted`` keeps only these features, given as sorted hashes."""
    raw, offsets = text_bytes(texts)
    words = find_words(lower_ascii(raw), offsets, NOT_LETTERS)
    sieve = np.zeros(1 << 16, bool)
    if wanted is not None:
        sieve[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    owners, hashes = [], []
    for size in (*BEGINNINGS, None):
        if size is None:
            owner, found = words.owner, words.hashes
        else:
            long = np.flatnonzero(words.ends - words.starts > size)
            start = words.starts[long]
            owner, found = words.owner[long], mix(words.rolling(start, start + size) + np.uint64(size))
        if wanted is not None:
            near = sieve[(found & np.uint64(0xFFFF)).astype(np.int64)]
            owner, found = owner[near], found[near]
            at = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
            same = wanted[at] == found if len(wanted) else np.zeros(len(found), bool)
            owner, found = owner[same], found[same]
        owners.append(owner)
        hashes.append(found)
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return owner[new], found[new]


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, found = _features(texts, self.features)
        logit = np.full(len(texts), self.intercept)
        if len(found):
            logit += np.bincount(owner, self.weights[np.searchsorted(self.features, found)], len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _matrix(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    x = np.zeros((len(texts), len(features)), np.float32)
    at = 0
    for piece in pieces(pa.record_batch([texts], ["text"]), "text"):
        owner, found = _features(piece.column(0), features)
        x[owner + at, np.searchsorted(features, found)] = 1
        at += piece.num_rows
    return x


def _counts(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features and in how many texts each occurs."""
    batch = pa.record_batch([texts], ["text"])
    found = [_features(piece.column(0), wanted)[1] for piece in pieces(batch, "text")]
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    del found
    hashes.sort()
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.diff(np.r_[first, len(hashes)])


def _associated(texts: pa.Array, y: np.ndarray) -> np.ndarray:
    """Features of toxic texts whose share of texts differs most between the classes."""
    features, toxic = _counts(texts.filter(pa.array(y == 1)))
    features, toxic = features[toxic >= LEAST_TEXTS], toxic[toxic >= LEAST_TEXTS]
    seen, others = _counts(texts.filter(pa.array(y == 0)), features)
    n = toxic.astype(float)
    n[np.searchsorted(features, seen)] += others
    share = y.mean()
    score = np.abs(toxic - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
    return np.sort(features[np.argsort(-score, kind="stable")[:MOST_FEATURES]])


def fit_toxicity(texts: list[str], labels: list[int], fairness: float = 10.0, ridge: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit by accelerated gradient descent. ``fairness`` weighs the mean squared change
    of the logit when the groups mentioned are swapped. With labels of one class only,
    every text gets the share of toxic ones."""
    y = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    column = pa.array(texts, pa.string())
    mentions = [i for i, text in enumerate(texts) if _MENTION.search(text)]
    swapped = pa.array([swap_identities(texts[i]) for i in mentions], pa.string())
    features = _associated(column, y)
    x = _matrix(column, features)
    change = x[mentions] - _matrix(swapped, features) if mentions else np.zeros((0, len(features)), np.float32)
    change = change[np.abs(change).any(1)]
    n, w, b = len(y), np.zeros(len(features), np.float32), 0.0
    # Both classes weigh the same, so the score does not depend on how many were sampled.
    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    vector = np.full(len(features), len(features) ** -0.5, np.float32)
    for _ in range(15):  # largest curvature, by power iteration
        image = x.T @ (weigh * (x @ vector)) / (4 * n) + 2 * fairness * change.T @ (change @ vector) / n + ridge * vector / n
        vector = image / np.linalg.norm(image)
    rate = 1 / (1.2 * float(np.linalg.norm(image)) + 0.3)
    ahead, ahead_b, momentum = w.copy(), b, 1.0
    for _ in range(steps):
        error = weigh * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_b, -30, 30))) - y)
        slope = x.T @ error / n + 2 * fairness * change.T @ (change @ ahead) / n + ridge * ahead / n
        new_w, new_b = ahead - rate * slope, ahead_b - rate * float(error.mean())
        next_momentum = (1 + (1 + 4 * momentum * momentum) ** 0.5) / 2
        push = (momentum - 1) / next_momentum
        ahead, ahead_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b, momentum = new_w, new_b, next_momentum
    return ToxicityModel(features, w.astype(float), float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1, higher for more toxic text).

    The whole text is read; a null text is scored as an empty one. An empty table
    gives an empty result; other columns of the input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.record_batch([piece.column(0), pa.array(model.score(piece.column(1)))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The input rows that score below ``reject_from``, with all their columns.

    A null text is scored as an empty one; rows that repeat a text all stay or all go. An
    empty table gives an empty result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield piece.filter(pa.array(model.score(piece.column("text")) < reject_from))

    return docs.mapInArrow(run, docs.schema)


def learned_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """A model fitted on at most ``per_class`` labelled documents of each class outside
    the held-out fifth. They are fitted in a task; only the model reaches the driver."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            known += batch.column("label").to_pylist()
        model = fit_toxicity(texts, known)
        columns = [[model.features.view(np.int64)], [model.weights], [model.intercept]]
        yield pa.record_batch(list(map(pa.array, columns)), ["features", "weights", "intercept"])

    rows = labelled_rows(docs, labels, "toxic", per_class).repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    found = rows.mapInArrow(fit, "features array<long>, weights array<double>, intercept double").toArrow()
    if not found.num_rows:  # no task ran
        return fit_toxicity([], [])
    features, weights = (found[name].combine_chunks().flatten().to_numpy() for name in ("features", "weights"))
    return ToxicityModel(features.view(np.uint64), weights, found["intercept"][0].as_py())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, learned_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (scored.score >= REJECT_FROM).cast("int").alias("predicted"))
