import numpy as np
from tessera.plans.embeddings import embedding_scores
from tests.helpers import data_dir


def test_held_out_embeddings_beat_the_largest_class(spark):
    scored = embedding_scores(spark, data_dir("sf0.01")).toPandas()
    assert scored["vec_id"].is_unique
    unseen = scored[scored["held_out"]]
    assert (unseen["predicted"] == unseen["label"]).mean() > unseen["label"].value_counts(normalize=True).max()
