"""Find passages of evaluation items in training texts, and remove them.

The items' word windows go to every task as a hash set, so the training texts
are scanned once and never shuffled. A broadcast set needs a bound: with more
than ``MAX_BROADCAST_WINDOWS`` windows, the windows of the texts are joined
with those of the items instead. A hash match counts once the words, or in
the join a second independent hash, match as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns, without
from wagerlake.llm.words import (WordBlock, column_bytes, covered, separators, text_windows, word_blocks,
                                 word_hashes)
from wagerlake.sources.tables import read_table

WINDOW = 10
MAX_BROADCAST_WINDOWS = 2_000_000
_SECOND_HASH = 0x5851F42D4C957F2D

#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = separators(c for c in range(0x80) if not chr(c).isalnum())

_RESULT = {"n_words": T.LongType(), "n_hit": T.LongType(), "n_items": T.LongType(),
           "items": T.ArrayType(T.StringType())}

#: (first word in the block, width of the window, items that hold it)
Hit = tuple[int, int, Iterable[str]]


def _window_rows(texts: DataFrame, widths: list[int], shorten: bool) -> DataFrame:
    """Windows of ``texts`` (key, text): one row per window of each width.
    With ``shorten``, a text of fewer words is one window of all its words,
    and its words are kept for verification."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column("key").to_pylist(), dtype=object)
            for block in word_blocks(column_bytes(batch.column("text")), _SEPARATORS, lower=True):
                hashes = word_hashes(block)
                lengths = np.diff(block.offsets)
                wanted = {*widths, *lengths[(lengths > 0) & (lengths < max(widths))].tolist()} if shorten else widths
                for width in sorted(wanted):
                    starts, first = text_windows(block, hashes, width)
                    _, second = text_windows(block, hashes, width, _SECOND_HASH)
                    rows = block.rows_of(starts)
                    if shorten and width < max(widths):
                        whole = lengths[rows] == width
                        starts, first, second, rows = starts[whole], first[whole], second[whole], rows[whole]
                    words = [block.phrase(s, width) for s in starts] if shorten else [None] * len(starts)
                    yield pa.record_batch(
                        [pa.array(keys[block.first + rows], batch.column("key").type),
                         pa.array(starts - block.offsets[rows], pa.int32()),
                         pa.array(np.full(len(starts), width), pa.int32()), pa.array(first.view(np.int64)),
                         pa.array(second.view(np.int64)), pa.array(words, pa.binary())],
                        names=["key", "start", "width", "hash", "hash2", "words"])

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(emit, f"key {key_type}, start int, width int, hash long, hash2 long, words binary")


class _WindowSet:
    """Item windows by width and hash."""

    def __init__(self, rows: list):
        self.items: dict[tuple[int, bytes], list[str]] = defaultdict(list)
        hashes: dict[int, set[int]] = defaultdict(set)
        for row in rows:
            self.items[(row.width, bytes(row.words))].append(row.key)
            hashes[row.width].add(row.hash)
        self.hashes = {w: np.sort(np.array(list(h), dtype=np.int64)) for w, h in hashes.items()}

    def hits(self, block: WordBlock) -> Iterator[Hit]:
        hashes = word_hashes(block)
        for width, known in self.hashes.items():
            starts, values = text_windows(block, hashes, width)
            values = values.view(np.int64)
            place = np.minimum(np.searchsorted(known, values), len(known) - 1)
            for start in starts[known[place] == values]:
                items = self.items.get((width, block.phrase(start, width)))
                if items:
                    yield int(start), width, items


def _cut(text: bytes, block: WordBlock, row: int, hit: np.ndarray) -> bytes:
    """The text without its runs of hit words."""
    low, high, begin = block.offsets[row], block.offsets[row + 1], block.begins[row]
    edges = np.flatnonzero(np.diff(hit[low:high], prepend=False, append=False))
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:block.starts[low + first] - begin])
        at = int(block.ends[low + end - 1] - begin)
    return b"".join([*kept, text[at:]])


def _measure(texts: list[bytes | None], block: WordBlock, hits: Iterable[Hit], clean: bool) -> dict[str, list]:
    """The result columns for the texts of one block."""
    by_width, by_row = defaultdict(list), defaultdict(set)
    for start, width, items in hits:
        by_width[width].append(start)
        by_row[int(block.rows_of(np.array(start)))].update(items)
    hit = np.zeros(len(block.starts), dtype=bool)
    for width, starts in by_width.items():
        hit |= covered(np.array(starts), width, len(hit))
    sums = np.concatenate([[0], np.cumsum(hit)])
    n_hit = (sums[block.offsets[1:]] - sums[block.offsets[:-1]]).tolist()
    items = [sorted(by_row.get(r, ())) for r in range(len(n_hit))]
    out = {"n_words": np.diff(block.offsets).tolist(), "n_hit": n_hit, "n_items": list(map(len, items)),
           "items": items}
    if clean:
        out["clean_text"] = [
            _cut(text, block, r, hit).decode("utf-8", "replace") if n_hit[r] else text and text.decode("utf-8", "replace")
            for r, text in enumerate(texts[block.first:block.last])]
    return out


def find_item_passages(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, clean: bool = False,
                       max_broadcast_windows: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Mark the words of each text that lie in a window of an item.

    A window is ``window`` consecutive words, lower-cased in ASCII; an item of
    fewer words is one window. Returns ``docs`` with n_words, n_hit (words in
    an occurrence of a window), n_items and items (their ids as sorted
    strings), and with ``clean`` also clean_text, the text without the hit
    words. Null and empty texts have no words and no hits (their clean_text is
    unchanged); items without id or words match nothing; repeated items and
    rows change nothing. Result columns replace input columns of their name.
    """
    named = items.select(F.col(item_id).cast("string").alias("key"), F.col(item_text).alias("text"))
    windows = _window_rows(named.where("key is not null"), [window], True).drop("start").distinct()
    fields = _RESULT | ({"clean_text": T.StringType()} if clean else {})
    rows = windows.limit(max_broadcast_windows + 1).collect()
    if len(rows) > max_broadcast_windows:
        return _find_by_join(docs, windows, fields, text_column, clean)
    known = docs.sparkSession.sparkContext.broadcast(_WindowSet(rows))

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        texts, out = column_bytes(batch.column(text_column)), {n: [] for n in fields}
        for block in word_blocks(texts, _SEPARATORS, lower=True):
            for name, values in _measure(texts, block, known.value.hits(block), clean).items():
                out[name] += values
        return out

    return add_columns(docs, fields, compute)


def _find_by_join(docs: DataFrame, windows: DataFrame, fields: dict, text_column: str, clean: bool) -> DataFrame:
    """The same result where the items' windows are too many to broadcast."""
    text = F.col(text_column)
    widths = [r.width for r in windows.select("width").distinct().collect()]
    keyed = without(docs, ["__text_key", "__hits"]).withColumn("__text_key", F.sha2(F.coalesce(text, F.lit("")), 256))
    occurring = _window_rows(keyed.select(F.col("__text_key").alias("key"), text.alias("text")).distinct(),
                             widths, False).drop("words")
    hits = (occurring.join(windows.select("width", "hash", "hash2", F.col("key").alias("item")),
                           ["width", "hash", "hash2"])
            .groupBy(F.col("key").alias("__text_key"))
            .agg(F.collect_list(F.struct("start", "width", "item")).alias("__hits")))

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        texts, out = column_bytes(batch.column(text_column)), {n: [] for n in fields}
        found = batch.column("__hits").to_pylist()
        for block in word_blocks(texts, _SEPARATORS, lower=True):
            own = ((int(block.offsets[r]) + h["start"], h["width"], [h["item"]])
                   for r in range(block.last - block.first) for h in found[block.first + r] or ())
            for name, values in _measure(texts, block, own, clean).items():
                out[name] += values
        return out

    return add_columns(keyed.join(hits, "__text_key", "left"), fields, compute, drop=("__text_key", "__hits"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in ``documents``: words hit and the items they come
    from, as a digest of their comma-joined ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_item_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def remove_contamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with passages of the benchmark cut from their texts."""
    found = find_item_passages(docs, read_table(spark, folder, "benchmark"), clean=True)
    return found.withColumn("text", F.col("clean_text")).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])
