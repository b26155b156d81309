"""Similar rows and channels against all products."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tessera.operators.similar import most_similar, partners
from tessera.plans import similar_channels
from tessera.plans.title_terms import tfidf
from tessera.plans.watch import channel_documents_job
from tests.helpers import data_dir


def all_products(rows, k, with_self=False):
    vectors = defaultdict(dict)
    for key, term, weight in rows:
        vectors[key][term] = weight
    found = {}
    for a, x in vectors.items():
        scores = [(-round(sum(w * y[t] for t, w in x.items() if t in y), 12), b) for b, y in vectors.items() if with_self or a != b]
        found |= {(a, rank + 1): (b, -s) for rank, (s, b) in enumerate(sorted(scores)[:k]) if s < 0}
    return found


@pytest.mark.parametrize("rare", [1, 5, 1000])
def test_best_partners_equal_all_products(spark, rare):
    r = random.Random(2)
    terms = [f"t{i}" for i in range(300)]
    rows = []
    for key in range(120):
        chosen = {"t0", *r.choices(terms, [1 / (i + 1) for i in range(300)], k=12)} if key else {"alone"}
        rows += [(f"k{key}", t, r.choice((0.1, 0.2, 0.7))) for t in sorted(chosen)]
    rows += [("copy", t, w) for k, t, w in rows if k == "k5"]
    found = most_similar(spark.createDataFrame(rows, "key string, term string, weight double"), 4, rare == 5, rare).collect()
    want = all_products(rows, 4, rare == 5)
    assert {(x["key"], x["rank"]): x["other"] for x in found} == {key: b for key, (b, _) in want.items()}
    assert all(abs(x["score"] - want[x["key"], x["rank"]][1]) < 1e-9 for x in found)


def test_only_the_best_partners_leave_a_task():
    n = 200
    rows = [pa.array(range(n)), pa.array([[7]] * n), pa.array([[1.0 + i] for i in range(n)])]
    sides = [pa.record_batch([pa.array([5] * n), pa.array([guest] * n), *rows], ["unit", "guest", "row", "terms", "weights"]) for guest in (0, 1)]
    found = pa.Table.from_batches(partners(3, False)(sides))
    assert found.num_rows == 3 * n
    assert found.slice(0, 3)["other"].to_pylist() == [199, 198, 197]


def test_channels_by_titles_and_tags(spark):
    folder = data_dir("sf0.01")
    docs = channel_documents_job(spark, folder).cache()
    rows = []
    for column, most in (("title_text", 7000), ("tag_text", 5000)):
        rows += [(r[0], (column, r[1]), r[2] * 0.5**0.5) for r in tfidf(docs, "channelTitle", column, max_terms=most).collect()]
    want = all_products(rows, 10)
    found = similar_channels.similar_channels_weighted(spark, folder).collect()
    assert len(found) == len(want)
    assert all(abs(x["score"] - want[x["channelTitle"], x["rank"]][1]) < 1e-9 for x in found)


def test_combined_channels_have_ten_each(spark):
    folder = data_dir("sf0.01")
    found = similar_channels.similar_channels_combined(spark, folder).toPandas()
    assert (found.groupby("channelTitle").size() == min(10, found["channelTitle"].nunique())).all()
    own = found[found["channelTitle"] == found["similar_channel"]]
    assert (own["similarity"] >= 99.99).mean() > 0.9
