"""Group spelling variants: words that one inserted, deleted or replaced letter
tells apart, joined through pivotal bigrams.

Every word has two pivots, disjoint bigrams that few words have. One edit falls
on the left pivot or before it, on the right one or after it, or between them,
so the rest of the word, with one pivot or both, is the same in both words.
Bigrams are ordered from rare to common, and a word is indexed under its rarest
ones only (its prefix): of two words, the pivots of the one whose prefix ends
with the rarer bigram are looked up among the prefix bigrams of the other.
Position limits are part of the join key: the letters that the edit leaves alone
stand with their pivot, at the same distance from the start or the end.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.components import staged
from wagerlake.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Bigrams in the prefix of a word. Three always hold two disjoint ones; the
#: fourth gives more choice of pivots.
_PREFIX = 4
#: About how many times fewer words share one more letter beside a bigram.
_NARROWS = 20.0


def word_counts(docs: DataFrame, key_column: str = "doc_id", text_column: str = "text", min_length: int = 5,
                min_count: int = 3, typo_every: int = 97) -> DataFrame:
    """How often each word occurs: (word, n) for words of at least
    ``min_length`` letters and ``min_count`` occurrences.

    A word is a maximal run of letters, A-Z in lower case. With ``typo_every``
    p, one in about p pairs of document and word loses a letter, drawn from the
    hash of ``key:word``: misspellings whose right form is known. 0 keeps the
    words as they are. Null texts have no words; words are counted text by
    text, so memory grows with a text's distinct words."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(m[0] for m in run.finditer((text.as_py() or "").translate(_LOWER)))
                for word, n in found.items():
                    if typo_every:
                        draw = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
                        if draw % typo_every == 0:
                            at = draw % len(word)
                            word = word[:at] + word[at + 1:]
                    total[word] += n
            yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                  names=["word", "n"])

    found = docs.select(key_column, text_column).mapInArrow(count, "word string, n long")
    return (found.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def pivots(word: str, prefix: list[int], frequency: dict[str, int]) -> tuple[int, int]:
    """The starts of the two disjoint bigrams, among those that start at
    ``prefix`` (ascending), that the fewest words should share with the letters
    their zones leave alone: those after the left one, those before the right.

    Going from left to right, the best pair that ends here is this bigram with
    the cheapest one that ended before it began."""
    best, pair, cheapest, waiting = None, None, None, []
    for start in prefix:
        while waiting and waiting[0][1] <= start - 2:
            done = waiting.pop(0)
            cheapest = done if cheapest is None or done < cheapest else cheapest
        count = frequency[word[start:start + 2]]
        cost = count * _NARROWS ** -start
        if cheapest is not None and (best is None or cheapest[0] + cost < best):
            best, pair = cheapest[0] + cost, (cheapest[1], start)
        waiting.append((count * _NARROWS ** -(len(word) - start - 2), start))
    return pair


def pivot_keys(word: str, prefix: list[int], frequency: dict[str, int]) -> Iterator[tuple[str, str | None]]:
    """What another word must share, by where the edit falls: (key, found).
    Partners that begin with ``found`` have turned up under an earlier key."""
    left, right = pivots(word, prefix, frequency)
    yield f"{word[:right]}*", None
    if right > left + 2:
        yield f"{word[:left + 2]}*{word[right:]}", word[:right]
    yield f"*{word[left + 2:]}", word[:left + 2]


def index_keys(word: str, prefix: list[int]) -> Iterator[str]:
    """Every key that holds a prefix bigram, or two disjoint ones, of ``word``."""
    for end in range(prefix[0] + 2, len(word) + 1):
        yield f"{word[:end]}*"
    for begin in range(prefix[-1] + 1):
        yield f"*{word[begin:]}"
    for left in prefix:
        for right in prefix:
            if right >= left + 2:
                yield f"{word[:left + 2]}*{word[right:]}"


def _keys(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """The join keys of every word: (word, last, key, seeks, found). ``last``
    ranks the commonest bigram of the word's prefix."""
    known = words.sparkSession.sparkContext.broadcast(frequency)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = known.value
        ranks = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                ranked = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(ranked)[min(_PREFIX, len(ranked)) - 1]
                prefix = [i for i, rank in enumerate(ranked) if rank <= last]
                rows += [(word, last, key, True, found) for key, found in pivot_keys(word, prefix, counts)]
                rows += [(word, last, key, False, None) for key in index_keys(word, prefix)]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 5, (pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.string()))],
                names=["word", "last", "key", "seeks", "found"])

    return words.select("word").mapInArrow(keys, "word string, last int, key string, seeks boolean, found string")


def near_words(words: DataFrame) -> DataFrame:
    """Every two words of the column ``word`` that exactly one inserted,
    deleted or replaced letter tells apart, once: (a, b).

    Words need at least four letters (three bigrams, of which two are
    disjoint); shorter ones and nulls have no partner. Repeated words count
    once. The table of bigram frequencies is broadcast; it is bounded by the
    square of the alphabet."""
    words = words.select("word").where(F.char_length("word") >= 4).distinct()
    bigrams = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2))))).alias("gram"))
    keys = staged(_keys(words, {r.gram: r["count"] for r in bigrams.groupBy("gram").count().collect()}), "pivots")
    seek = keys.where("seeks").select(F.col("word").alias("a"), F.col("last").alias("a_last"), "key", "found")
    index = keys.where("NOT seeks").select(F.col("word").alias("b"), F.col("last").alias("b_last"), "key")
    return seek.join(index, "key").where(
        (F.abs(F.char_length("a") - F.char_length("b")) <= 1)
        & ((F.col("a_last") < F.col("b_last")) | ((F.col("a_last") == F.col("b_last")) & (F.col("a") < F.col("b"))))
        & (F.col("found").isNull() | ~F.startswith("b", "found"))
        & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def spelling_forms(counts: DataFrame, dominance: int = 2) -> DataFrame:
    """For every word of (word, n): its ``form``, the commonest near word if it
    occurs at least ``dominance`` times as often; ``root``, the last word that
    forms lead to; ``n_near``, the number of near words; ``form_n``.

    Ties go to the first word in code-point order. Words without a near word
    are their own root. Words must be distinct, as ``word_counts`` gives them."""
    counts = staged(counts.select("word", "n"), "word-counts")
    pairs = near_words(counts)
    both = pairs.union(pairs.select("b", "a"))
    best = (both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
            .groupBy(F.col("a").alias("word")).agg(F.count("b").alias("n_near"),
                                                   F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("top")))
    strong = -F.col("top.rank") >= dominance * F.col("n")
    forms = staged(counts.join(best, "word", "left").select(
        "word", "n", F.when(strong, F.col("top.b")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, -F.col("top.rank")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms that starts at each word with a form.
    Each step doubles the links followed. Counts grow along a chain, so it has
    no cycle and at most as many links as the largest count has bits."""
    links = staged(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_forms(word_counts(read_table(spark, folder, "documents")))
