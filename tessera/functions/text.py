"""Text cleaning and tokenising expressions, all native Spark columns.

Patterns use Java regex with Unicode classes so accented and non-Latin words
are treated as words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from labelled comments before training.
COMMENT_PUNCTUATION = "\"&'()*+-/[]{}"
# Emoji and pictographs, plus the joiner and variation selector that glue them.
EMOJI_CLASS = r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{200D}\x{FE0F}"


# The default English stop words of MLlib's StopWordsRemover, in its order.
ENGLISH_STOP_WORDS = tuple(
    """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is are
was were be been being have has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above below to from up down in out
on off over under again further then once here there when where why how all any both each few more most
other some such no nor not only own same so than too very s t can will just don should now i'll you'll he'll
she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
who's why's would
""".split()
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def collapse_spaces(col) -> Column:
    """Runs of white space to one space, trimmed."""
    return F.regexp_replace(F.regexp_replace(_c(col), r"(?U)\s+", " "), r"^ | $", "")


def strip_ws(col) -> Column:
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def letter_words(col) -> Column:
    """Runs of Unicode letters of the lower-cased text, as an array."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(r"\p{L}+"), 0)


def drop_words(tokens, words) -> Column:
    """Remove the listed words from a token array, keeping order and repeats."""
    if not words:
        return _c(tokens)
    return F.filter(_c(tokens), lambda t: ~t.isin(list(words)))


def clean_short_text(col, max_short: int) -> Column:
    """Recommender text cleaning, in order: words of 1 to ``max_short`` word
    characters are blanked; punctuation, symbols, digits and emoji are deleted;
    white space is collapsed and trimmed; the result is lower-cased."""
    c = F.regexp_replace(_c(col), rf"(?U)\b\w{{1,{max_short}}}\b", " ")
    c = F.regexp_replace(c, rf"[\p{{P}}\p{{S}}\p{{Nd}}{EMOJI_CLASS}]", "")
    return F.lower(collapse_spaces(c))


def word_tokens(col) -> Column:
    """Tokens of two or more word characters, the usual vectoriser default."""
    return F.regexp_extract_all(_c(col), F.lit(r"(?U)\b\w\w+\b"), 0)


def with_bigrams(tokens) -> Column:
    """Unigrams followed by the bigrams of adjacent tokens."""
    t = _c(tokens)
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(t) - 1),
        lambda i: F.concat(F.element_at(t, i), F.lit(" "), F.element_at(t, i + 1)),
    )
    empty = F.array().cast("array<string>")
    return F.concat(t, F.when(F.size(t) >= 2, pairs).otherwise(empty))


def remove_chars(col, chars: str) -> Column:
    """Delete every listed character."""
    return F.translate(_c(col), chars, "")
