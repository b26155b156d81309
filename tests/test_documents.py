import unicodedata

import pytest

from tessera.functions.text import ENGLISH_STOP_WORDS
from tessera.plans import documents as D
from tests.helpers import data_dir


def python_tokens(text, stop):
    lowered = text.lower()
    kept = "".join(ch for ch in lowered if not unicodedata.category(ch).startswith("P"))
    return [t for t in kept.split() if t and t not in stop]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_match_python(spark, folder):
    stop = set(ENGLISH_STOP_WORDS)
    got = D.document_tokens(spark, data_dir(folder)).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").toPandas()
    docs = docs[docs["text"].notna()]
    assert len(got) == len(docs)
    for doc_id, t in zip(docs["doc_id"], docs["text"]):
        want = python_tokens(t, stop)
        row = got.loc[doc_id]
        assert list(row["tokens"]) == want, doc_id
        assert row["n_tokens"] == len(want)


def test_stop_words_are_a_parameter(spark):
    out = D.document_tokens(spark, data_dir("sf0.01"), stop_words=[]).first()
    assert out["n_tokens"] == len(out["tokens"])


def test_labelled_texts(spark, tmp_path):
    from tessera.plans.documents import labeled_text_prep

    # Made-up texts.
    spark.createDataFrame([(1, "a (b) c-d e f"), (2, "one two"), (3, None), (4, "a b c d")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [tuple(r) for r in labeled_text_prep(spark, str(tmp_path)).collect()] == [(1, "a b cd e f", 5, 1)]
