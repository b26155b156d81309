"""Encoding many texts with a public tokeniser, one call per distinct piece.

Natural text repeats its words, so a task cuts all texts into pieces, encodes each
distinct piece once, keeps recent pieces in memory, and puts the ids together again
with numpy.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import numpy as np

MOST_KNOWN = 600_000
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class PieceEncoder:
    """Token ids of byte ranges, through ``encode``: texts to all their ids one after
    another and the number of ids of each."""

    def __init__(self, encode: Encode, most_known: int = MOST_KNOWN):
        self._encode, self._most_known = encode, most_known
        self._forget()

    def _forget(self) -> None:
        # Sorted arrays hold as many pieces in a tenth of the memory of a dictionary.
        self._known = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._sizes = np.zeros(0, np.int64)

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ranges one after another, and how many each range has."""
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
        which = np.empty(len(order), np.int64)
        which[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
        example, keys = order[first], ordered[first]
        if len(self._known) > self._most_known:
            self._forget()
        at = np.searchsorted(self._known, keys)
        old = at < len(self._known)
        old[old] = self._known[at[old]] == keys[old]
        places = np.zeros(len(keys), np.int64)
        places[old] = self._places[at[old]]
        new = np.flatnonzero(~old)
        if len(new):
            data, shown = raw.tobytes(), example[new]
            ids, sizes = self._encode([data[a:b].decode() for a, b in zip(starts[shown].tolist(), ends[shown].tolist())])
            places[new] = np.arange(len(self._sizes), len(self._sizes) + len(new))
            self._known = np.insert(self._known, at[new], keys[new])
            self._places = np.insert(self._places, at[new], places[new])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._sizes = np.concatenate([self._sizes, sizes])
        begins = (np.cumsum(self._sizes) - self._sizes)[places][which]
        counts = self._sizes[places][which]
        shift = begins - (np.cumsum(counts) - counts)
        return self._ids[np.repeat(shift, counts) + np.arange(int(counts.sum()))], counts


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files: visible
    Latin-1 characters stand for themselves, the others for code points from 256 on."""
    visible = {b for span in ((33, 127), (161, 173), (174, 256)) for b in range(*span)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of all ordinary tokens, by their bytes, and of the special ones of a
    byte-level ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {entry["content"]: entry["id"] for entry in content["added_tokens"]}
    values = byte_characters()
    ranks = {bytes(map(values.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    return ranks, special


def byte_pair_encoder(path: str) -> Encode:
    """Encoding with a byte-level ``tokenizers`` JSON file, without special tokens
    around the text.

    Its vocabulary is run by tiktoken, which gives the same ids several times faster.
    Pieces that begin with white space and end without are encoded in one string: such
    a vocabulary never joins a visible character to white space after it.
    """
    import tiktoken

    ranks, special = byte_level_vocabulary(path)
    encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    width = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in ranks.items():
        width[i] = len(token)
    for token, i in special.items():
        width[i] = len(token.encode())

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [i for i, text in enumerate(texts) if text[0] in " \t\n\r\x0b\x0c" and not text[-1].isspace()]
        apart = sorted(set(range(len(texts))) - set(joined))
        parts = [np.array(encoding.encode("".join([texts[i] for i in joined]), allowed_special="all"), np.int64)]
        sizes = np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(texts[i].encode()) for i in joined]) if joined else np.zeros(0, np.int64)
        sizes[joined] = np.diff(np.searchsorted(np.cumsum(width[parts[0]]), ends, "left") + 1, prepend=0)
        for i in apart:
            parts.append(np.array(encoding.encode(texts[i], allowed_special="all"), np.int64))
            sizes[i] = len(parts[-1])
        order = np.array(joined + apart, np.int64)
        counts, begins = sizes[order], np.zeros(len(texts), np.int64)
        begins[order] = np.cumsum(counts) - counts
        shift = begins - (np.cumsum(sizes) - sizes)
        return np.concatenate(parts)[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], sizes

    return encode


def sentence_piece_encoder(path: str) -> tuple[Encode, np.ndarray]:
    """Encoding with a ``sentencepiece`` model, and which of its ids stand for a byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(texts, num_threads=1)
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)

    return encode, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


LONG_TEXT = 200_000


def plain_byte_pairs(path: str) -> tuple[Encode, list[bytes]]:
    """Encoding with a byte-level ``tokenizers`` JSON file in which the strings of special
    tokens are ordinary text, and the bytes of each token."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks, _ = byte_level_vocabulary(path)
    encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cache
    def patient() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # tiktoken is faster, but its stack overflows at some hundred thousand blanks in a row.
        return _joined(
            [
                encoding.encode_ordinary(text) if len(text) <= LONG_TEXT else patient().encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    return encode, known


def plain_sentence_pieces(path: str) -> tuple[Encode, list[bytes]]:
    """Encoding of texts that begin with a space with a ``sentencepiece`` model, which
    puts that space there itself, and the bytes of each token.

    The last entry of the list is no token of the model: it stands for a text whose
    tokens don't give back its bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    known = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode() for i, piece in enumerate(pieces)]
    blank, lossy = model.piece_to_id("\u2581"), [len(pieces)]

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode([text[1:] for text in texts], num_threads=1)
        found = [ids or [blank] for ids in found]
        return _joined([ids if b"".join([known[i] for i in ids]) == text.encode() else lossy for ids, text in zip(found, texts)])

    return encode, [*known, b""]


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)
