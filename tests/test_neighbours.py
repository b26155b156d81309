"""Nearest neighbours against all distances."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import neighbours
from tessera.operators.neighbours import nearest_neighbours
from tessera.plans import embeddings
from tests.helpers import data_dir


def brute_force(ids, vectors, k):
    found = {}
    for i, vector in zip(ids, vectors):
        distance = np.sqrt(((vectors - vector) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
        found |= {(int(i), rank + 1): (int(ids[j]), distance[j]) for rank, j in enumerate(order)}
    return found


@pytest.mark.parametrize(("pivots", "block"), [(16, 50), (1, 4096), (200, 3)])
def test_neighbours_equal_brute_force(spark, pivots, block):
    r = np.random.default_rng(3)
    # Clusters, vectors on a grid with many ties, and equal vectors.
    vectors = np.concatenate([r.normal(c, 0.3, (80, 4)) for c in (0, 3, 9)] + [r.integers(0, 3, (150, 4)).astype(float), np.ones((20, 4))])
    ids = r.permutation(len(vectors)) * 3
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)]
    made = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 4, 1), (5, None, 1)], "key long, v array<double>, cell int")
    found = nearest_neighbours(made, "key", "v", 3, pivots, block).collect()
    want = brute_force(ids, vectors, 3)
    assert {(row["id"], row["rank"]): row["neighbour"] for row in found} == {key: i for key, (i, _) in want.items()}
    assert all(np.isclose(row["distance"], want[row["id"], row["rank"]][1]) for row in found)


def test_a_vector_is_sent_once_to_each_group():
    r = np.random.default_rng(4)
    vectors = r.normal(size=(500, 8))
    cells = neighbours._Cells(vectors[:50], np.zeros(50), np.full(50, 99.0), np.full(50, 3))
    columns = [np.arange(500), pa.FixedSizeListArray.from_arrays(vectors.ravel(), 8).cast(pa.list_(pa.float64())), np.zeros(500, np.int64), np.full(500, 99.0)]
    (planned,) = neighbours._plan_visits(cells, 4)([pa.record_batch(list(map(pa.array, columns)), ["id", "vector", "block", "reach"])])
    # All 150 blocks may hold a neighbour, in four groups.
    assert planned["goals"].to_pylist() == [[0, 1, 2, 3]] * 500


def test_few_or_no_rows(spark):
    schema = "key long, v array<double>"
    assert nearest_neighbours(spark.createDataFrame([], schema), "key", "v", 2).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(1, [0.0])], schema), "key", "v", 2).count() == 0
    found = nearest_neighbours(spark.createDataFrame([(1, [0.0]), (2, [2.0])], schema), "key", "v", 2).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2.0, 1), (2, 1, 2.0, 1)]


def test_stored_embeddings(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    want = brute_force(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float), 2)
    found = embeddings.nearest_examples(spark, folder).collect()
    assert {(row["vec_id"], row["rank"]): row["neighbour"] for row in found} == {key: i for key, (i, _) in want.items()}
    labels = dict(zip(rows["vec_id"], rows["label"]))
    assert all(row["neighbour_label"] == labels[row["neighbour"]] for row in found)
