"""Quality rules for documents, in DataFrame functions only.

Two rules look at a document by itself: too few words, and too many words in
repeated phrases. The third looks across documents: a line that many documents
of one host hold is boilerplate. Such lines are removed, and a document left
with little text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.rows import without
from wagerlake.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
PHRASE = 8

#: A line is boilerplate if at least this many documents of its host hold it,
#: and more than this share of the host's documents.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.01
#: A document is depleted if less than this share of its words is left.
REMAINING_SHARE = 0.2
#: Common lines of so many words together are a copied text, not boilerplate; the first document with them keeps them.
COPIED_WORDS = 50

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "n_boilerplate_words", "kept"]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use``
    refers to it, lambdas included."""
    return F.transform(F.array(value), use).getItem(0)


def _joined(step: int) -> Callable[[Column], Column]:
    """Joins each hash of an array with the one ``step`` places on."""
    return lambda runs: F.transform(runs, lambda run, i: F.xxhash64(run, F.get(runs, i + step)))


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")


def repeated_phrase_words(words: Column, phrase: int = PHRASE) -> Column:
    """How many words lie in a window of ``phrase`` words that occurs at least
    twice among ``words``, its first occurrence included."""

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(ordered, in_repeats)

    def in_repeats(ordered: Column) -> Column:
        def repeated(entry: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["h"] == entry["h"], F.lit(False))
            return same(i - 1) | same(i + 1)

        starts = F.sort_array(F.transform(F.filter(ordered, repeated), lambda e: e["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda acc, s: F.struct((s + phrase).alias("end"),
                                    (acc["total"] + phrase - F.greatest(acc["end"] - s, F.lit(0))).alias("total")),
            lambda acc: acc["total"])

    def windows(word_hashes: Column) -> Column:
        """Hashes of 2, 4, 8 ... words in a row, each from two shorter ones."""
        runs, width = word_hashes, 1
        while width < phrase:
            step = min(width, phrase - width)
            runs = _bind(runs, _joined(step))
            width += step
        return F.slice(runs, 1, F.size(word_hashes) - (phrase - 1))

    def measured(w: Column) -> Column:
        hashes = _bind(_bind(F.transform(w, lambda word: F.xxhash64(word)), windows),
                       lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)))
        return F.when(F.size(w) > phrase, hashes)

    return F.coalesce(_bind(words, measured), F.lit(0))


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _normalised(text: Column) -> Column:
    """Lower case, and every number as 0."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "0")


def _line_hash(line: Column) -> Column:
    """A hash of the words of a normalised line, whatever its spacing."""
    return F.xxhash64(words_of(line))


def _measured(docs: DataFrame, host: str, text: str) -> DataFrame:
    """``docs`` with the measures of each text by itself."""
    content = F.coalesce(F.col(text), F.lit(""))
    words = words_of(F.col(text))
    counts = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_phrase_words(w).cast("long").alias("n_repeat_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (docs.withColumn("__counts", counts)
            .withColumns({"n_words": F.col("__counts.n_words"), "word_chars": F.col("__counts.word_chars"),
                          "n_symbols": _symbols(content).cast("long"),
                          "n_dup_lines": _repeated_lines(content).cast("long"),
                          "n_repeat_words": F.col("__counts.n_repeat_words")})
            .withColumn("base_failed", failed).drop("__counts"))


def document_lines(docs: DataFrame, host: str, text: str) -> DataFrame:
    """The distinct lines of each document: (key, host, mark, line, words).

    ``mark`` is the hash of the whole text. Only exact copies of a document share
    it, so that counting marks counts distinct documents, and a group of copies
    once instead of taking its whole text for boilerplate."""
    split = F.transform(F.split(_normalised(F.col(text)), "\n"), words_of)
    lines = F.transform(F.filter(split, lambda words: F.size(words) > 0), lambda words: F.struct(
        F.size(words).alias("words"), F.xxhash64(words).alias("hash")))
    each = docs.select("__key", F.coalesce(host, F.lit("")).alias("host"), F.xxhash64(text).alias("mark"),
                       F.explode(lines).alias("each"))
    each = each.select("__key", "host", "mark", F.col("each.hash").alias("line"), "each.words")
    return each.groupBy("__key", "host", "mark", "line").agg(F.sum("words").alias("words"))


def boilerplate_lines(lines: DataFrame, min_documents: int = LINE_DOCUMENTS, share: float = LINE_SHARE) -> DataFrame:
    """(host, line, first) for lines above the limits; ``first`` is one of the
    documents that hold the line."""
    marks = lines.groupBy("host", "line", "mark").agg(F.min("__key").alias("first"))
    counts = marks.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first")).where(
        F.col("documents") >= min_documents)
    hosts = lines.select("host", "mark").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    return counts.join(hosts, "host").where(F.col("documents") > share * F.col("host_documents")).select("host", "line", "first")


def apply_quality_rules(docs: DataFrame, host: str = "source", text: str = "text",
                        min_documents: int = LINE_DOCUMENTS, share: float = LINE_SHARE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    All lines of a group of near copies are common. One document of the group
    keeps them, so that the text is not lost; the others are depleted.

    Returns ``docs`` with n_words, word_chars, n_symbols, n_dup_lines (repeats
    of an earlier line), n_repeat_words (words in repeated phrases),
    base_failed, n_boilerplate_words, kept and clean_text (the text without
    boilerplate lines, null if not kept). A null text counts as empty and fails
    for its length; documents without a host form one host; repeated rows are
    judged alike. Result columns replace input columns of their name.
    """
    plain = without(docs, [*_RESULT, "clean_text", "__key", "__found"])
    keyed = plain.withColumn("__key", F.xxhash64(*[c for c in dict.fromkeys(("doc_id", host, text)) if c in plain.columns]))
    lines = document_lines(keyed, host, text)
    found = (lines.join(boilerplate_lines(lines, min_documents, share), ["host", "line"])
             .withColumn("own", F.col("__key") == F.col("first")).groupBy("__key", "own")
             .agg(F.sum("words").alias("words"), F.collect_set("line").alias("found"))
             .where(~F.col("own") | (F.col("words") < COPIED_WORDS))
             .groupBy("__key").agg(F.sum("words").alias("n_boilerplate_words"), F.flatten(F.collect_list("found")).alias("__found")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    depleted = left < REMAINING_SHARE * F.col("n_words")
    judged = (_measured(keyed, host, text).join(found, "__key", "left")
              .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)).cast("long"))
              .withColumn("kept", ~F.col("base_failed") & ~depleted))
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("__found", _line_hash(_normalised(line)))), "\n")
    return judged.withColumn("clean_text", F.when(F.col("kept"), F.when(F.col("__found").isNull(), F.col(text))
                                                  .otherwise(clean))).select(*plain.columns, *_RESULT, "clean_text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every row of ``documents``."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select("doc_id", *_RESULT)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the rules, without boilerplate lines."""
    kept = apply_quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    return kept.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])
