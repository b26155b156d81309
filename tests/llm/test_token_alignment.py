"""Alignment of two vocabularies against a plain version. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tessera.llm import token_alignment
from tessera.llm.vocabulary import byte_characters, plain_byte_pairs

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_texts() -> list[str | None]:
    r = random.Random(5)
    alphabet = "abcdeé ñ  \n\t日本,.<>123🙂"
    texts = ["".join(r.choice(alphabet) for _ in range(r.randint(1, 80))) for _ in range(120)]
    plain = ["the cat sat on the mat", "The internationalisation of unfathomable things", "a" * 3000]
    odd = [None, "", " ", "\n", "with ▁ inside", "<|endoftext|> and <s> </s> <unk> <0x41>", "x\x00y", " lead", "trail  ", "　wide"]
    return [*texts, *plain, *plain, *odd]


def aligned(texts: list[str | None]) -> list[tuple]:
    import sentencepiece

    tokenizer, model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    tokenizer.encode_special_tokens = True
    values = byte_characters()
    found = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(values[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(data.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i in model.encode(text or "") for p in [model.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
            found.append(([], [], [], []))
            continue
        spans = []
        for side in (a, b):
            at, of = 0, []
            for i, x in side:
                of.append((i, at, at + len(x)))
                at += len(x)
            spans.append(of)
        links = [(i, k) for i, s, e in spans[0] for k, t, f in spans[1] if s < f and t < e]
        groups, at = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if at <= s < end) for side in spans))
            at = end
        found.append((a, b, groups, links))
    return found


@pytest.mark.parametrize("block_bytes", [token_alignment.BLOCK_BYTES, 500])
def test_alignment_equals_a_plain_version(spark, block_bytes):
    texts = made_texts()
    plain = aligned(texts)
    held = Counter(pair for *_, links in plain for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = [
        (i, len(a), len(b), len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), ";".join(groups))
        for i, (a, b, groups, links) in enumerate(plain)
    ]
    made = [(i, text, 7, 8) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, block int, counts int").repartition(3)
    found = token_alignment.align_tokens(docs, *PATHS, block_bytes)
    assert sorted(map(tuple, found.collect())) == want


def test_rows_without_text_or_id(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokens(spark.createDataFrame([], schema), *PATHS).count() == 0
    found = token_alignment.align_tokens(spark.createDataFrame([(None, "cat"), (1, "cat"), (1, "cat"), (2, None)], schema), *PATHS).collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"]) for r in found) == [(0, 3), (1, 3), (1, 3), (2, 0)]


def test_long_texts_have_the_same_ids():
    encode, known = plain_byte_pairs(PATHS[0])
    text = "Some words, 12 of them. " * 10_000
    ids, (short, long) = encode([text[:190_000], text])
    assert long > short > 40_000 and (ids[: short - 1] == ids[short : 2 * short - 1]).all()
    blanks = " " * 500_000 + "x"
    assert b"".join(known[i] for i in encode([blanks])[0]) == blanks.encode()


def test_stored_digest_is_that_of_the_groups(spark, tmp_path):
    spark.createDataFrame([(1, "two words"), (2, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["groups_sha256"] for r in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(";".join(aligned(["two words"])[0][2]).encode()).hexdigest(), 2: ""}
