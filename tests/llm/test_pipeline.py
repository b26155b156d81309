"""Corpus stages on tables with awkward names and repeated ids, and all stages in a row.
All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import exact_dedup, mixing, near_dedup, toxicity

OWN_NAMES = ["row", "_row", "key", "place", "copy", "copies", "rows", "_id", "_kept_id", "_taken_id", "component_id", "kept", "size", "bucket", "n", "score"]


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def awkward(spark):
    """Columns named like those that stages use, each with a value of its own per row."""
    texts = [words(i % 40, 60) for i in range(50)] + [None, "", "one two"]
    made = [(None if i == 3 else i, text, "s" if i % 3 else None, *(f"{name}{i}" for name in OWN_NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(made, f"doc_id long, text string, source string, {', '.join(f'{name} string' for name in OWN_NAMES)}")


def test_toxicity_is_learned_outside_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(i, words(i, 9) + " blorg" * (i % 2)) for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    assert (toxicity.learned_toxicity(docs, labels).score(pa.array(["a blorg", "a word"])) > 0.5).tolist() == [True, False]
    assert len(toxicity.learned_toxicity(docs, labels.where("toxic > 1")).features) == 0
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, known: toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(os.getpid())))
    assert toxicity.learned_toxicity(docs, labels).intercept != os.getpid()


def test_stages_keep_every_value(awkward):
    given = {tuple(row) for row in awkward.collect()}
    model = toxicity.fit_toxicity(["bad blorg"] * 5 + ["fine words"] * 5, [1] * 5 + [0] * 5)
    stages = {
        "copies": exact_dedup.drop_copies, "near copies": near_dedup.drop_near_copies,
        "mixing": mixing.repeat_rows, "toxic": lambda docs: toxicity.drop_toxic(docs, model),
    }
    for name, stage in stages.items():
        found = stage(awkward)
        assert found.columns == awkward.columns, name
        rows = [tuple(row) for row in found.collect()]
        assert rows and set(rows) <= given, name
    # 10 texts occur twice, a null and an empty one are equal.
    assert exact_dedup.drop_copies(awkward).count() == 42
    # The row without a doc_id is in no group.
    assert near_dedup.drop_near_copies(awkward).count() == 44


def test_mix_of_repeated_ids_takes_what_it_wants(spark):
    made = [(i // 2, "w " * (1 + i % 9 if i % 4 else 3), f"s{i % 3}", i) for i in range(2000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string, number long")
    wanted = mixing.mix_sources(docs, mixing.word_count("text")).agg(F.sum("copies"), F.sum(F.col("copies") * F.col("size"))).first()
    found = mixing.repeat_rows(docs)
    assert tuple(found.agg(F.count(F.lit(1)), F.sum(mixing.word_count("text"))).first()) == tuple(wanted)
    same = spark.createDataFrame([(7, "a b c", "s", i) for i in range(100)], docs.schema)
    assert max(Counter(row["number"] for row in mixing.repeat_rows(same).collect()).values()) <= 2


def test_all_stages_in_a_row(spark, tmp_path):
    clean = [words(i, 80) for i in range(200)]
    toxic = [words(1000 + i, 30) + " you vile blorg " + words(2000 + i, 30) for i in range(60)]
    near = [text + " end" for text in clean[:20]]
    made = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate([*clean, *toxic, *clean[:30], *near])]
    labels = [(i, 1, int(200 <= i < 260)) for i in range(260)]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept.append({row["doc_id"] for row in docs.collect()})
    rest = set(range(len(made)))
    assert kept[0] == rest - set(range(200, 260))
    # Of equal texts the largest doc_id stays, of near copies the smallest.
    assert kept[1] == kept[0] - set(range(30))
    assert kept[2] == kept[1] - set(range(290, 310))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) <= kept[2]
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert abs(packed["length"].sum() / packed.groupby(["doc_id"])["doc_tokens"].first().sum() - 1.5) < 0.2
