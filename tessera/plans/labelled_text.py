"""A classifier of toxic comments: split, batches and model choice over labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.evaluation import classification_report
from tessera.operators.ranks import row_ranks
from tessera.operators.splits import stratified_split
from tessera.operators.text_features import tfidf_stages
from tessera.plans.documents import labeled_text_prep
from tessera.session import run_together, store_path, write_table

SEED = 42
SHARES = {"test": 0.25, "validation": 0.15}
BATCH = 16
# L1 weights compared on the validation texts. L1 keeps the few words that matter in long texts.
PENALTIES = (0.0003, 0.001, 0.003)


def split_texts(prepared: DataFrame) -> DataFrame:
    return stratified_split(prepared.select("doc_id", "label").distinct(), "doc_id", "label", SHARES, "train", SEED)


def stratified_text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test for every prepared text, in the same shares of each class."""
    return split_texts(labeled_text_prep(spark, data_dir))


def text_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts in shuffled batches of 16, with the longest length to pad each batch to."""
    prepared = labeled_text_prep(spark, data_dir).select("doc_id", "label", "n_words").distinct()
    train = prepared.join(split_texts(prepared).where("split = 'train'").select("doc_id"), "doc_id")
    shuffled = row_ranks(train.withColumn("_h", F.xxhash64("doc_id", F.lit(SEED + 1))), [], ["_h", "doc_id"])
    placed = shuffled.select(
        "doc_id", F.floor(F.col("_rank") / BATCH).cast("int").alias("batch_id"), (F.col("_rank") % BATCH).cast("int").alias("position"), "n_words"
    )
    return placed.withColumn("batch_max_words", F.max("n_words").over(Window.partitionBy("batch_id")))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on TF-IDF features. Of several penalties, the one with the best
    macro F1 on the validation texts is stored and reported on the test texts."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression

    prepared = labeled_text_prep(spark, data_dir)
    tokenizer, *weighting = tfidf_stages("text")
    # Stored, so that texts are cleaned and parted into words once and not in every step of the fit.
    rows = tokenizer.transform(prepared.join(split_texts(prepared).select("doc_id", "split"), "doc_id")).drop("text")
    rows = write_table(rows, store_path(spark, "tables", "toxicity_words", data_dir=data_dir))
    featurizer = Pipeline(stages=weighting).fit(rows.where("split = 'train'"))
    features = featurizer.transform(rows).select("doc_id", "split", "label", "features")
    stored = write_table(features, store_path(spark, "tables", "toxicity_features", data_dir=data_dir))

    def report(model, split: str) -> tuple[DataFrame, DataFrame]:
        scored = model.transform(stored.where(F.col("split") == split)).select("doc_id", "label", F.col("prediction").cast("int").alias("prediction"))
        return scored, classification_report(scored, "label", "prediction", ["0", "1"])

    def candidate(penalty: float) -> tuple:
        model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False).fit(stored.where("split = 'train'"))
        score = report(model, "validation")[1].where("class_label = 'macro avg'").first()["f1"]
        return score, -penalty, model

    best = max(run_together(spark, candidate, PENALTIES), key=lambda c: c[:2])[2]
    PipelineModel([tokenizer, *featurizer.stages, best]).write().overwrite().save(store_path(spark, "models", "toxicity", data_dir=data_dir))
    scored, result = report(best, "test")
    write_table(scored, store_path(spark, "predictions", "toxicity", data_dir=data_dir))
    return result
