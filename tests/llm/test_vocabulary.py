"""Encoding of distinct pieces."""

import tracemalloc

import numpy as np

from tessera.llm.scan import RollingHash
from tessera.llm.vocabulary import PieceEncoder


def test_known_pieces_take_little_memory():
    texts = [f"{i:06d}".encode() for i in range(100_000)]
    raw = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.arange(len(texts)) * 6
    hashes = RollingHash(raw)(starts, starts + 6)
    tracemalloc.start()
    encoder = PieceEncoder(lambda new: (np.array([int(text) for text in new]), np.ones(len(new), np.int64)))
    for half in (slice(0, None, 2), slice(1, None, 2), slice(None)):
        ids, counts = encoder(raw, starts[half], starts[half] + 6, hashes[half])
        assert ids.tolist() == list(range(100_000))[half] and (counts == 1).all()
    del ids, counts
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 50 * len(texts)
