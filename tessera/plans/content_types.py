"""What kind of video a title belongs to, learned from hand-labelled channels.

One job fits the model, stores it and stores its predictions for the titles it has not
seen. The others read what it stored, so all of them speak of the same model and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.evaluation import classification_report
from tessera.operators.text_features import tfidf_stages
from tessera.plans.watch import viewing_log
from tessera.session import path_exists, read_table, store_path, write_table

SEED = 42
TEST_PERCENT = 25
MODEL = "content_type"


def channel_types(labels: DataFrame) -> DataFrame:
    """One lower-cased content type per trimmed channel name; of several, the first by name."""
    named = labels.select(text.strip_ws("channelTitle").alias("channel"), F.lower("contentType").alias("label"))
    return named.dropna().groupBy("channel").agg(F.min("label").alias("label"))


def labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles that were watched on labelled channels, without ads and shorts. All
    rows of a title fall on the same side of the split."""
    watched = viewing_log(spark, data_dir).where(~F.col("removed") & ~F.col("is_ad") & ~F.col("is_short"))
    titles = watched.select(F.col("video_title").alias("title"), "channel").where(F.col("title").isNotNull()).distinct()
    is_test = F.pmod(F.xxhash64("title", F.lit(SEED)), F.lit(100)) < TEST_PERCENT
    return titles.join(channel_types(read_table(spark, data_dir, "channel_labels")), "channel").withColumn("is_test", is_test)


def _model_path(spark: SparkSession, data_dir: str) -> str:
    return store_path(spark, "models", MODEL, data_dir=data_dir)


def _predictions_path(spark: SparkSession, data_dir: str) -> str:
    return store_path(spark, "predictions", MODEL, data_dir=data_dir)


def _fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training titles, store the model, then store what it predicts for the others."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IndexToString, StringIndexer

    examples = labelled_titles(spark, data_dir)
    train = examples.where(~F.col("is_test"))
    classes = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc").fit(train)
    bayes = NaiveBayes(smoothing=0.1, labelCol="label_index")
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=classes.labels)
    model = Pipeline(stages=[*tfidf_stages("title"), bayes, named]).fit(classes.transform(train))
    model.write().overwrite().save(_model_path(spark, data_dir))
    predicted = model.transform(examples.where("is_test")).select("title", "channel", F.col("label").alias("actual"), "predicted")
    return write_table(predicted, _predictions_path(spark, data_dir))


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions for the test titles. The model is fitted only if none is stored."""
    path = _predictions_path(spark, data_dir)
    # Predictions are written after the model, so when they are complete, so is the model.
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else _fit(spark, data_dir)


def _stored_model(spark: SparkSession, data_dir: str):
    from pyspark.ml import PipelineModel

    _test_predictions(spark, data_dir)
    return PipelineModel.load(_model_path(spark, data_dir))


def content_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on TF-IDF of titles and report it on the test titles."""
    predictions = _fit(spark, data_dir)
    classes = sorted(r["actual"] for r in predictions.select("actual").distinct().collect())
    names = F.array(*[F.lit(c) for c in classes])
    indexed = predictions.select(*[(F.array_position(names, F.col(c)) - 1).alias(c) for c in ("actual", "predicted")])
    return classification_report(indexed, "actual", "predicted", classes)


def content_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test titles per actual and predicted type, with the totals of both."""
    pairs = _test_predictions(spark, data_dir).groupBy("actual", "predicted").count()
    actual = pairs.groupBy("actual").agg(F.sum("count").alias("actual_total"))
    predicted = pairs.groupBy("predicted").agg(F.sum("count").alias("predicted_total"))
    return pairs.join(actual, "actual").join(predicted, "predicted").select("actual", "predicted", "count", "actual_total", "predicted_total")


def content_type_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test titles predicted wrongly, with how many share the same mistake."""
    wrong = _test_predictions(spark, data_dir).where(F.col("actual") != F.col("predicted"))
    # One row per pair of types.
    pairs = F.broadcast(wrong.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("pair_count")))
    return wrong.join(pairs, ["actual", "predicted"]).select("title", "channel", "actual", "predicted", "pair_count")


def content_type_channel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled channels whose titles are mostly predicted as another type than their label."""
    scored = _stored_model(spark, data_dir).transform(labelled_titles(spark, data_dir))
    counts = scored.groupBy("channel", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    most = F.min_by(F.struct("predicted", "n"), F.struct(-F.col("n"), F.col("predicted")))
    channels = counts.groupBy("channel", "label").agg(most.alias("most"), F.sum("n").alias("titles"))
    return channels.where(F.col("most.predicted") != F.col("label")).select(
        "channel", "label", F.col("most.predicted").alias("majority"), "titles", (F.col("most.n") / F.col("titles")).alias("majority_share")
    )


def content_type_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and its probability for every title ever watched, by the stored model; stored."""
    from pyspark.ml.functions import vector_to_array

    titles = viewing_log(spark, data_dir).select(F.col("video_title").alias("title")).where(F.col("title") != "").distinct()
    scored = _stored_model(spark, data_dir).transform(titles)
    best = scored.select("title", "predicted", F.array_max(vector_to_array("probability")).alias("probability"))
    return write_table(best, store_path(spark, "predictions", "content_type_titles", data_dir=data_dir))
