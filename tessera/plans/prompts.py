"""Prompts with examples: each question preceded by similar ones and their answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.neighbours import nearest_neighbours
from tessera.session import read_table

SYSTEM = "Answer the last question. Earlier questions with their answers show the style."
EXAMPLES = 8
MAX_CHARS = 4000


def first_exchanges(turns: DataFrame) -> DataFrame:
    """``(id, question, answer)`` of each conversation: the first turn of a user that an
    assistant answers in the very next one. Others, and empty texts, are passed over.

    Of turns that repeat a number the smallest by role and text counts.
    """
    one = turns.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn")
    one = one.agg(F.min(F.struct("role", "text")).alias("said"))
    # Both turns of a pair meet under the number of the question.
    asked = F.when(F.col("said.role") == "user", F.col("turn")).when(F.col("said.role") == "assistant", F.col("turn") - 1)
    text = F.when(F.trim("said.text") != "", F.col("said.text"))
    pairs = one.groupBy("conv_id", asked.alias("asked")).agg(
        F.max(F.when(F.col("said.role") == "user", text)).alias("question"),
        F.max(F.when(F.col("said.role") == "assistant", text)).alias("answer"),
    )
    first = F.min(F.struct("asked", "question", "answer")).alias("first")
    return pairs.dropna().groupBy(F.col("conv_id").alias("id")).agg(first).select("id", "first.question", "first.answer")


def _asked(question: str) -> Column:
    return F.concat(F.lit("\n\nQuestion: "), F.col(question), F.lit("\nAnswer:"))


def few_shot_prompts(
    exchanges: DataFrame, neighbours: DataFrame, system: str = SYSTEM, max_chars: int = MAX_CHARS
) -> DataFrame:
    """``(id, examples, prompt)`` for every exchange: the system text, the nearest other
    exchanges in order of distance, then the question, left open for its answer.

    ``neighbours`` has ``(id, neighbour, rank)``. Examples are added from the nearest on
    for as long as the prompt stays within ``max_chars`` characters; the first that does
    not fit ends them, and texts are never cut. ``examples`` lists their ids. A question
    that alone exceeds the limit has none.
    """
    example = exchanges.select(
        F.col("id").alias("neighbour"), F.concat(_asked("question"), F.lit(" "), F.col("answer")).alias("example")
    )
    asked = exchanges.select("id", _asked("question").alias("asked"))
    room = F.lit(max_chars - len(system)) - F.char_length("asked")
    so_far = Window.partitionBy("id").orderBy("rank")
    # Lengths decide first, so only the texts of examples that fit are carried further.
    sized = neighbours.join(example.select("neighbour", F.char_length("example").alias("size")), "neighbour")
    sized = sized.withColumn("used", F.sum("size").over(so_far)).join(asked.select("id", room.alias("room")), "id")
    fitting = sized.where(F.col("used") <= F.col("room")).select("id", "rank", "neighbour").join(example, "neighbour")
    shown = fitting.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour", "example"))).alias("shown"))
    none = F.array().cast("array<long>")
    return asked.join(shown, "id", "left").select(
        "id",
        F.coalesce(F.col("shown.neighbour"), none).alias("examples"),
        F.concat(F.lit(system), F.coalesce(F.array_join("shown.example", ""), F.lit("")), "asked").alias("prompt"),
    )


def few_shot_table(spark: SparkSession, data_dir: str, k: int = EXAMPLES, max_chars: int = MAX_CHARS) -> DataFrame:
    """A prompt with up to ``k`` examples for the first question of every conversation.

    Questions are alike when their conversations' stored vectors are near; a conversation
    without a vector gets no examples.
    """
    exchanges = first_exchanges(read_table(spark, data_dir, "conversations"))
    vectors = read_table(spark, data_dir, "embeddings").join(exchanges.select(F.col("id").alias("vec_id")), "vec_id", "left_semi")
    prompts = few_shot_prompts(exchanges, nearest_neighbours(vectors, "vec_id", "embedding", k), max_chars=max_chars)
    return prompts.withColumnRenamed("id", "conv_id")
