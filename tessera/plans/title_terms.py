"""Terms of video titles: weights per channel and root words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.plans.watch import channel_documents_job
from tessera.sources.exports import load_videos

MAX_TERMS = 7000
# English endings that a word shares with its root, and what stands there in the root.
ENDINGS = [("ies", "y"), ("es", ""), ("s", ""), ("ing", ""), ("ing", "e"), ("ed", ""), ("ed", "e")]
SHORTEST_ROOT = 3


def tfidf(docs: DataFrame, key: str, col: str, stop_words: Sequence[str] = text.ENGLISH_STOP_WORDS, max_terms: int = MAX_TERMS) -> DataFrame:
    """``(key, term, weight)`` for the words and word pairs of each document.

    Only the ``max_terms`` most frequent terms count, ties by term. A weight is the
    term's count times ``ln((1 + n) / (1 + df)) + 1``, scaled so that the squares of a
    document's weights add up to 1. Stop words are removed before pairs are formed.
    """
    n = docs.count()
    tokens = docs.select(key, text.drop_words(text.word_tokens(F.col(col)), stop_words).alias("tokens"))
    counts = tokens.select(key, F.explode(text.with_bigrams("tokens")).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    totals = counts.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocabulary = totals.orderBy(F.desc("total"), "term").limit(max_terms).select("term", (F.log((1 + n) / (1 + F.col("df"))) + 1).alias("idf"))
    # At most max_terms rows.
    weighted = counts.join(F.broadcast(vocabulary), "term").withColumn("w", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return weighted.select(key, "term", (F.col("w") / length).alias("weight"))


def channel_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted terms of every channel's titles."""
    return tfidf(channel_documents_job(spark, data_dir), "channelTitle", "title_text")


def root_lexicon(terms: DataFrame) -> DataFrame:
    """``(term, root)`` for each term that is another one of the same terms plus an English
    ending. The first ending in the list that leads to a known word decides."""
    guesses = [
        F.when(F.col("term").endswith(ending), F.struct(F.lit(i).alias("i"), F.concat(F.expr(f"left(term, length(term) - {len(ending)})"), F.lit(put)).alias("root")))
        for i, (ending, put) in enumerate(ENDINGS)
    ]
    guessed = terms.select("term", F.explode(F.array_compact(F.array(*guesses))).alias("g")).select("term", "g.*")
    known = terms.select(F.col("term").alias("root")).where(F.length("root") >= SHORTEST_ROOT)
    return guessed.join(known, "root").groupBy("term").agg(F.min_by("root", "i").alias("root"))


def normalize_terms(df: DataFrame, key: str, tokens: str, lexicon: DataFrame) -> DataFrame:
    """``(key, terms)``: the tokens of each row in order, those in the lexicon replaced by
    their root. ``key`` is unique; rows without tokens have an empty list."""
    placed = df.select(key, F.posexplode_outer(tokens).alias("at", "term")).join(lexicon, "term", "left")
    token = F.when(F.col("at").isNotNull(), F.struct("at", F.coalesce("root", "term").alias("term")))
    return placed.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(token)), lambda t: t["term"]).alias("terms"))


def video_title_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every video title as root words, by a lexicon of all words in titles."""
    videos = load_videos(spark, data_dir).groupBy("id").agg(F.min("title").alias("title"))
    words = videos.select("id", text.letter_words("title").alias("words"))
    terms = words.select(F.explode("words").alias("term")).distinct()
    return normalize_terms(words, "id", "words", root_lexicon(terms))
