"""Remove passages that an earlier document already holds.

A passage is 50 consecutive words. Grouping every window of a corpus exactly
would shuffle many times the corpus, so a count-min sketch comes first:

1. Each task adds the windows of its documents to a sketch of its own; the
   sketches are merged by segment. A merged counter is never below the number
   of documents that hold the window, so no repeat can be missed.
2. A second pass groups exactly, by a 96-bit hash, only the windows whose
   estimate is two or more, and finds the smallest doc_id of each.

A window enters the sketch through its key, the lowest-hashed run of
``KEY_WORDS`` words in it. Equal windows have equal keys, so the estimate stays
an upper bound, and neighbouring windows mostly share a key: the sketch takes
about a sixteenth of the entries and serves sixteen times the text. Its size is
fixed (``SKETCH_ROWS`` x 2**``sketch_bits`` counters, one bit each once merged).
A corpus too large for it only sends more windows to the exact grouping.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns, without
from wagerlake.llm.words import (WordBlock, column_bytes, covered, mix, text_windows, window_hashes, word_blocks,
                                 word_hashes)
from wagerlake.sources.tables import read_table

WINDOW = 50
KEY_WORDS = 20
SKETCH_ROWS = 2
SKETCH_BITS = 26
_SEGMENT_BITS = 19
_SECOND_HASH = 0x5851F42D4C957F2D


def _key_hashes(hashes: np.ndarray, window: int, key_words: int) -> np.ndarray:
    """For each window, the lowest hash of the word runs in it."""
    lowest, span = window_hashes(hashes, key_words), window - key_words + 1
    width = 1
    while width * 2 <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])


def _document_keys(block: WordBlock, window: int, key_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, key and word hashes of all windows that lie in one text."""
    hashes = word_hashes(block)
    if len(hashes) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), hashes
    keys = _key_hashes(hashes, window, key_words)
    starts = np.arange(len(keys))
    inside = starts + window <= block.offsets[block.rows_of(starts) + 1]
    return starts[inside], keys[inside], hashes


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each key in every row of the sketch."""
    return [(mix(keys + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) for row in range(SKETCH_ROWS)]


def _pack(cells: np.ndarray) -> bytes:
    """Sorted counter positions within a segment, as compressed gaps."""
    return zlib.compress(np.diff(cells, prepend=0).astype(np.uint32).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), dtype=np.uint32).astype(np.int64))


def repeated_counters(docs: DataFrame, text_column: str = "text", window: int = WINDOW,
                      key_words: int = KEY_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The merged sketch: (segment, counters), the packed positions of the
    counters that reached two, for each segment of the sketch."""
    segment_bits = min(_SEGMENT_BITS, sketch_bits)
    per_row = sketch_bits - segment_bits

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of one task, sent on whenever it has gathered many."""
        gathered, size = [[] for _ in range(SKETCH_ROWS)], 0

        def send() -> Iterator[pa.RecordBatch]:
            for row, parts in enumerate(gathered):
                if not parts:
                    continue
                cells, counts = np.unique(np.concatenate(parts), return_counts=True)
                segments = cells >> segment_bits
                bounds = np.flatnonzero(np.diff(segments, prepend=-1, append=-1))
                out = [(row << per_row | int(segments[a]), _pack(cells[a:b] & ((1 << segment_bits) - 1)),
                        np.packbits(counts[a:b] > 1).tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                names = ("segment", "counters", "twice")
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary()))],
                                      names=names)
                parts.clear()

        for batch in batches:
            for block in word_blocks(column_bytes(batch.column(0))):
                starts, keys, _ = _document_keys(block, window, key_words)
                rows = block.rows_of(starts)
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                for parts, cells in zip(gathered, _cells(keys[new], sketch_bits)):
                    parts.append(cells)
                size += int(new.sum())
                if size > 4_000_000:
                    yield from send()
                    size = 0
        yield from send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the parts of each segment, which arrive one after another."""
        current, counts = None, None

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current], pa.int64()),
                                    pa.array([_pack(np.flatnonzero(counts > 1))], pa.binary())],
                                   names=["segment", "counters"])

        for batch in batches:
            for segment, cells, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield done()
                    current, counts = segment, np.zeros(1 << segment_bits, dtype=np.uint8)
                at = _unpack(cells)
                more = np.unpackbits(np.frombuffer(twice, dtype=np.uint8), count=len(at))
                counts[at] = np.minimum(counts[at] + 1 + more, 2)
        if current is not None:
            yield done()

    parts = docs.select(text_column).mapInArrow(local, "segment long, counters binary, twice binary")
    return (parts.repartition("segment").sortWithinPartitions("segment")
            .mapInArrow(merge, "segment long, counters binary"))


def _sketch_bitmap(merged: DataFrame, sketch_bits: int) -> np.ndarray:
    """One bit per counter, set where it reached two. Its size is fixed by
    ``sketch_bits``, whatever the corpus."""
    segment_bits = min(_SEGMENT_BITS, sketch_bits)
    bitmap = np.zeros((SKETCH_ROWS << (sketch_bits - segment_bits), (1 << segment_bits) // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        flags = np.zeros(1 << segment_bits, dtype=bool)
        flags[_unpack(row.counters)] = True
        bitmap[row.segment] = np.packbits(flags)
    return bitmap.reshape(SKETCH_ROWS, -1)


def _reached_two(bitmap: np.ndarray, keys: np.ndarray, sketch_bits: int) -> np.ndarray:
    flags = np.ones(len(keys), dtype=bool)
    for row, cells in zip(bitmap, _cells(keys, sketch_bits)):
        flags &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return flags


def repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                     key_words: int = KEY_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Where documents repeat a window of a document with a smaller id:
    (doc_id, text_hash, starts), the first words of those windows."""
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _sketch_bitmap(repeated_counters(docs, text_column, window, key_words, sketch_bits), sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            texts = batch.column("text_hash").to_numpy(zero_copy_only=False)
            for block in word_blocks(column_bytes(batch.column("text"))):
                starts, keys, hashes = _document_keys(block, window, key_words)
                often = _reached_two(bitmap.value, keys, sketch_bits)
                if not often.any():
                    continue
                starts = starts[often]
                rows = block.rows_of(starts)
                yield pa.record_batch(
                    [pa.array(window_hashes(hashes, window)[starts].view(np.int64)),
                     pa.array((window_hashes(hashes, window, _SECOND_HASH)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(ids[block.first + rows]), pa.array(texts[block.first + rows]),
                     pa.array((starts - block.offsets[rows]).astype(np.int32))],
                    names=["hash", "hash2", "doc_id", "text_hash", "start"])

    keyed = docs.select(F.col(id_column).alias("doc_id"), F.hash(text_column).alias("text_hash"),
                        F.col(text_column).alias("text")).where("doc_id is not null")
    found = keyed.mapInArrow(candidates, "hash long, hash2 int, doc_id long, text_hash int, start int")
    first = (found.groupBy("hash", "hash2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .where("first_id < last_id").drop("last_id"))
    return (found.join(first, ["hash", "hash2"]).where("first_id < doc_id")
            .groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW, key_words: int = KEY_WORDS,
                             sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Remove each word covered by a window that also starts in a document
    with a smaller id. Windows are judged on the input texts.

    Returns ``docs`` with n_words, n_removed and kept_text, the remaining words
    joined by one space. A null or empty text has no words and an empty
    kept_text. Rows with the same id are one document, so they do not remove
    each other's words; a null id takes no part and keeps its words. Result
    columns replace input columns of their name.
    """
    starts = repeated_windows(docs, id_column, text_column, window, key_words, sketch_bits)
    keyed = without(docs, ["__text_hash", "__starts"]).withColumn("__text_hash", F.hash(text_column))
    marked = keyed.join(
        starts.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("starts").alias("__starts")),
        (F.col(id_column) == F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left").drop("__id", "__hash")

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        texts, found = column_bytes(batch.column(text_column)), batch.column("__starts")
        out = {"n_words": [], "n_removed": [], "kept_text": []}
        for i, text in enumerate(texts):
            words = (text or b"").split()
            gone = 0
            if found[i].is_valid:
                removed = covered(found[i].values.to_numpy(), window, len(words))
                gone = int(removed.sum())
                words = [w for w, r in zip(words, removed.tolist()) if not r] if gone < len(words) else []
            out["n_words"].append(len(words) + gone)
            out["n_removed"].append(gone)
            out["kept_text"].append(b" ".join(words).decode("utf-8", "replace"))
        return out

    return add_columns(marked, {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()},
                       compute, drop=("__text_hash", "__starts"))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of ``documents``: how many words go, and a digest of
    those that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
