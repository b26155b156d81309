"""Texts as token ids of one length, as classifiers on transformers take them."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

LENGTH = 212
START, END = "<|startoftext|>", "<|endoftext|>"
CHARACTERS_AT_ONCE = 1 << 18


def portions(texts: list[str], characters: int = CHARACTERS_AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of up to so many characters together, with the place of the first.
    A longer text comes alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > characters:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def encode_sequences(text, vocabulary: str, length: int = LENGTH) -> Column:
    """``input_ids`` and ``attention_mask`` of each text, both exactly ``length`` long.

    ``vocabulary`` is the JSON of a tokenizer, sent to the executors with the function, so
    they need no file. A start and an end token are added; longer texts are cut before the
    end token; shorter ones are filled up with id 0, which the mask marks 0. A null text
    counts as empty. What looks like a special token in a text is ordinary text.
    """

    @F.arrow_udf("input_ids array<int>, attention_mask array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        start, end = tokenizer.token_to_id(START), tokenizer.token_to_id(END)
        for texts in batches:
            ids, mask = np.zeros((2, len(texts), length), np.int32)
            # Encoded texts take a hundred times the memory of their ids.
            for first, some in portions(texts.fill_null("").to_pylist()):
                for i, row in enumerate(tokenizer.encode_batch_fast(some, add_special_tokens=False), first):
                    own = [start, *row.ids[: length - 2], end]
                    ids[i, : len(own)] = own
                    mask[i, : len(own)] = 1
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * length)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(x.ravel())) for x in (ids, mask)], ["input_ids", "attention_mask"])

    return encoded(text)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token ids; ``tokenizer`` is a file, by default from ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return read_table(spark, data_dir, "documents").select("doc_id", encode_sequences("text", vocabulary).alias("e")).select("doc_id", "e.*")
