"""Prompts against a plain version, on chat turns made up for the test."""

import numpy as np

from tessera.plans.prompts import SYSTEM, few_shot_table, first_exchanges


def test_first_answered_question(spark):
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "why?"), (1, 2, "user", "how?"), (1, 3, "assistant", "so"), (1, 4, "user", "x"), (1, 5, "assistant", "y"),
        (2, 0, "user", "alone"), (3, 0, "user", " "), (3, 1, "assistant", "a"), (4, 0, "user", None), (4, 1, "assistant", "b"),
        (None, 0, "user", "q"), (None, 1, "assistant", "a"), (5, 0, "user", "q"), (5, 0, "user", "q"), (5, 1, "assistant", "a"), (5, None, None, None),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, first_exchanges(table).collect())) == [(1, "how?", "so"), (5, "q", "a")]


def test_prompts_hold_the_nearest_examples_that_fit(spark, tmp_path):
    rng = np.random.default_rng(1)
    said = {i: ("q" * int(rng.integers(1, 300)), "a" * int(rng.integers(1, 300))) for i in range(60)}
    said[7] = ("q" * 2000, "a")
    turns = [(i, t, ("user", "assistant")[t], text) for i, pair in said.items() for t, text in enumerate(pair)]
    vectors = {i: rng.normal(size=4).tolist() for i in range(80) if i != 3}
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["conv_id"]: r for r in few_shot_table(spark, str(tmp_path), k=5, max_chars=1500).collect()}
    assert set(got) == set(said)
    for i, (question, _) in said.items():
        end = f"\n\nQuestion: {question}\nAnswer:"
        text, examples = SYSTEM, []
        near = sorted((np.linalg.norm(np.subtract(vectors[i], vectors[j])), j) for j in said if j in vectors and j != i) if i in vectors else []
        for _, j in near[:5]:
            more = "\n\nQuestion: {}\nAnswer: {}".format(*said[j])
            if len(text + more + end) > 1500:
                break
            text, examples = text + more, [*examples, j]
        assert (got[i]["examples"], got[i]["prompt"]) == (examples, text + end)
