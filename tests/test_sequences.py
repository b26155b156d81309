import os

from tokenizers import Tokenizer

from tessera.plans.sequences import LENGTH, document_sequences, portions


def test_sequences_are_cut_and_padded(spark, tmp_path):
    # Made-up texts.
    texts = ["a short text", "", None, "word " * 500, "say <|endoftext|> aloud"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in document_sequences(spark, str(tmp_path)).collect()}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    start, end = plain.token_to_id("<|startoftext|>"), plain.token_to_id("<|endoftext|>")
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids[: LENGTH - 2]
        want = [start, *ids, end]
        assert list(got[i]["input_ids"]) == want + [0] * (LENGTH - len(want))
        assert list(got[i]["attention_mask"]) == [1] * len(want) + [0] * (LENGTH - len(want))


def test_few_long_texts_are_encoded_at_once():
    texts = ["a" * 30, "", "b" * 60, "c" * 500, "d"]
    assert list(portions(texts, 100)) == [(0, texts[:3]), (3, texts[3:4]), (4, texts[4:])]
    assert list(portions([])) == []
