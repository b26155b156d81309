"""TF-IDF features for MLlib classifiers."""

from __future__ import annotations

# The most frequent terms kept; bounds the vocabulary and every model built on it.
MAX_TERMS = 1 << 18


def tfidf_stages(text: str, features: str = "features") -> list:
    """Pipeline stages from a text column to a TF-IDF vector over runs of word characters."""
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer

    return [
        RegexTokenizer(inputCol=text, outputCol="words", pattern=r"(?U)\w+", gaps=False),
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=MAX_TERMS),
        IDF(inputCol="counts", outputCol=features),
    ]
