"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / source size`` times.
Within each source the documents are laid end to end, each as long as its expected
copies, a random offset is added once, and a document is taken once for every whole
number its stretch crosses. Documents are laid in order of size, so long and short
ones are taken in proportion and the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text) -> Column:
    """Number of words of a text; a null text has none."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return words.cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add weight and target to a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn. Together they
    get ``share`` times all words, in proportion to weight, but none more than
    ``most_repeats`` times its own size; what is cut off goes to the others by weight.
    With sources ordered by the level at which they reach their limit, the common
    level of the others is the largest of the levels found when the first 0, 1, 2, ...
    sources are at their limit. The table has one row per source, so ordering it
    whole is cheap.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    pick = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(pick, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    limit = F.col("source_size") * float(most_repeats)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("limit", limit).withColumn(
        "level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(later),
    )
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights=WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target, copies.

    ``size`` is the length of a document in the unit that is mixed, such as words.
    Rows without a size are never taken; repeated rows count separately; null
    sources form one source; an empty table gives an empty result. The offset of a
    source depends on its name and ``seed`` alone, so reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col("doc_id"), F.col("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    # Sorted by range, so a large source spans many partitions. The stored copy fixes
    # the place of every row before places are counted.
    laid = (
        sized.repartitionByRange("source", "size", "doc_id")
        .sortWithinPartitions("source", "size", "doc_id")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    parts = laid.groupBy("part", "source").agg(
        F.min("place").alias("first_place"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")
    )
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_repeats
    ).withColumnRenamed("source", "of_source")
    known = parts.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("part").alias("of_part"), "of_source", "first_place", "before", "source_size", "target"
    )
    placed = laid.join(known, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("before") + F.col("place") - F.col("first_place")
    copies = F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def repeat_rows(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The mixed corpus: every input row as often as the mix takes it, with all its
    columns, whatever their names.

    Rows of one doc_id, source and size share the copies that the mix takes of them, so
    repeated rows don't add to it. Rows without words are left out. An empty table gives an
    empty result."""
    key = ["doc_id", "source", "size"]
    mixed = mix_sources(docs, word_count("text"), weights)
    taken = mixed.groupBy(F.struct(*key).alias("key")).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source", word_count("text").alias("size")).alias("key"))
    same = Window.partitionBy("key").orderBy(F.lit(1))
    rows = rows.join(taken.where("copies > 0"), "key").withColumn("place", F.row_number().over(same))
    copies = F.expr("place * copies div rows - (place - 1) * copies div rows")
    return rows.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
