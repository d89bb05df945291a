"""Term extraction for lexical scoring of support text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F


def english_stop_words() -> list[str]:
    """Spark's own list of English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def word_runs(text: Column) -> Column:
    """All lower-cased maximal runs of ASCII ``[a-z0-9_]`` in the text."""
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z0-9_]+)"), 1)


def content_terms(text: Column, stop_words: Iterable[str] | None = None) -> Column:
    """Distinct content terms: word runs longer than 2 characters, minus stop words
    (by default the common English ones).

    NULL text gives an empty array."""
    stops = F.array(*[F.lit(w) for w in sorted(set(english_stop_words() if stop_words is None else stop_words))])
    runs = F.filter(word_runs(F.coalesce(text, F.lit(""))), lambda w: F.length(w) > 2)
    return F.array_distinct(F.array_except(runs, stops))
