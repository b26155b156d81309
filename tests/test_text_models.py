import math
from collections import Counter

import pytest

from tessera.plans import content_types as C
from tessera.plans import labelled_text as T
from tessera.plans import title_terms as W
from tessera.session import store_path
from tests.helpers import data_dir

SMALL = "sf0.01"


def test_content_type_jobs_speak_of_one_model(spark):
    folder = data_dir(SMALL)
    report = C.content_type_classifier(spark, folder).toPandas().set_index("class_label")
    examples = C.labelled_titles(spark, folder).toPandas()
    test = examples[examples["is_test"]]
    assert not set(test["title"]) & set(examples[~examples["is_test"]]["title"])
    n = report.loc["accuracy", "support"]
    assert n == len(test)
    assert report.loc["accuracy", "f1"] > test["label"].value_counts().max() / n

    pairs = C.content_type_confusion(spark, folder).toPandas()
    assert pairs["count"].sum() == n
    assert (pairs.groupby("actual")["count"].sum() == pairs.groupby("actual")["actual_total"].first()).all()
    assert (pairs.groupby("predicted")["count"].sum() == pairs.groupby("predicted")["predicted_total"].first()).all()
    wrong = C.content_type_misclassified(spark, folder).toPandas()
    assert len(wrong) == round(n * (1 - report.loc["accuracy", "f1"]))
    assert (wrong.groupby(["actual", "predicted"])["pair_count"].transform("size") == wrong["pair_count"]).all()

    scores = C.content_type_batch_scoring(spark, folder).toPandas()
    assert scores["title"].is_unique and scores["probability"].between(0, 1, inclusive="right").all()
    by_title = scores.set_index("title")["predicted"]
    predicted = examples.assign(predicted=examples["title"].map(by_title)).dropna(subset=["predicted"])
    want = {}
    for (channel, label), group in predicted.groupby(["channel", "label"]):
        majority, votes = min(Counter(group["predicted"]).items(), key=lambda c: (-c[1], c[0]))
        if majority != label:
            want[channel] = (label, majority, len(group), votes / len(group))
    got = C.content_type_channel_audit(spark, folder).collect()
    assert {r["channel"]: tuple(r)[1:] for r in got} == want


def test_text_split_and_batches(spark):
    folder = data_dir(SMALL)
    split = T.stratified_text_split(spark, folder).toPandas()
    assert split["doc_id"].is_unique
    for _, group in split.groupby("label"):
        for name, share in T.SHARES.items():
            assert abs((group["split"] == name).sum() - share * len(group)) <= 1
    batches = T.text_batches(spark, folder).toPandas()
    assert set(batches["doc_id"]) == set(split[split["split"] == "train"]["doc_id"])
    sizes = batches.groupby("batch_id")["position"].agg(["size", "min", "max"])
    assert list(sizes.index) == list(range(len(sizes)))
    assert (sizes["size"].iloc[:-1] == T.BATCH).all() and (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all()
    assert (batches.groupby("batch_id")["n_words"].transform("max") == batches["batch_max_words"]).all()


def test_toxicity_report_beats_the_larger_class(spark):
    folder = data_dir(SMALL)
    report = T.toxicity_classifier(spark, folder).toPandas().set_index("class_label")
    test = T.stratified_text_split(spark, folder).where("split = 'test'").toPandas()
    assert report.loc["accuracy", "support"] == len(test)
    assert report.loc["accuracy", "f1"] > test["label"].value_counts(normalize=True).max()
    # Every step of the fit reads these words instead of parting the texts again.
    words = spark.read.parquet(store_path(spark, "tables", "toxicity_words", data_dir=folder))
    assert words.where("split = 'test' and size(words) > 0").count() == len(test)


def brute_tfidf(docs, stop, max_terms):
    counts = {}
    for key, text in docs:
        words = [w for w in text.split() if len(w) > 1 and w not in stop]
        counts[key] = Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])
    total, df = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        df.update(c.keys())
    kept = sorted(total, key=lambda t: (-total[t], t))[:max_terms]
    out = {}
    for key, c in counts.items():
        w = {t: c[t] * (math.log((1 + len(docs)) / (1 + df[t])) + 1) for t in kept if t in c}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out |= {(key, t): v / norm for t, v in w.items()}
    return out


@pytest.mark.parametrize("max_terms", [4, 100])
def test_tfidf_matches_a_plain_version(spark, max_terms):
    docs = [("a", "red the blue red x blue red"), ("b", "blue"), ("c", ""), ("d", "the"), ("e", "green blue red green")]
    got = W.tfidf(spark.createDataFrame(docs, "k string, t string"), "k", "t", ["the"], max_terms).collect()
    want = brute_tfidf(docs, {"the"}, max_terms)
    assert {(r["k"], r["term"]) for r in got} == set(want)
    assert all(math.isclose(r["weight"], want[r["k"], r["term"]]) for r in got)


def test_words_become_their_roots(spark):
    rows = spark.createDataFrame(
        [(1, ["cities", "city", "making"]), (2, ["make", "cities", "sing"]), (3, []), (4, None), (5, ["walked", "walks", "walk", "bus"])],
        "id long, words array<string>",
    )
    lexicon = W.root_lexicon(rows.selectExpr("explode(words) AS term").distinct())
    got = {r["id"]: r["terms"] for r in W.normalize_terms(rows, "id", "words", lexicon).collect()}
    assert got == {1: ["city", "city", "make"], 2: ["make", "city", "sing"], 3: [], 4: [], 5: ["walk", "walk", "walk", "bus"]}
