"""Fill-in-the-middle training texts: cut a text in three and put the middle last.

Cut points are counted in units (characters or words), so the cutter has to
find the byte where a given unit starts. Texts are split into chunks where a
rolling hash of the last bytes says so, hence a passage that many documents
share falls into the same chunks everywhere. What a chunk adds to the count is
kept in a cache keyed by its content; adding up the counts of a text's chunks
finds the one chunk that holds a cut, and only that one is looked into.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns, without
from wagerlake.llm.words import WHITE_SPACE, column_bytes
from wagerlake.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

_HASH_BYTES = 16
_CHUNK_BITS = 9
_LONGEST_CHUNK = 1 << 16
_BLOCK_BYTES = 1 << 20
_CACHE_BYTES = 16 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end: after each run of 16 bytes whose hash
    has nine zero bits (every 512 bytes on average), after 64 KB without one,
    and at the end."""
    ends = []
    for first in range(0, len(text), _BLOCK_BYTES):
        begin = max(0, first - _HASH_BYTES + 1)
        data = np.frombuffer(text, np.uint8, min(len(text), first + _BLOCK_BYTES) - begin, begin)
        hashes, step, width = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP), _STEP, 1
        while width < _HASH_BYTES:  # each pass doubles the bytes behind a hash
            hashes = hashes[width:] + hashes[:-width] * np.uint64(step)
            step, width = step * step % (1 << 64), 2 * width
        if len(hashes):
            cuts = np.flatnonzero(hashes >> np.uint64(64 - _CHUNK_BITS) == 0)
            ends += (cuts + begin + _HASH_BYTES).tolist()
    out, last = [], 0
    for end in [*ends, len(text)]:
        while end - last > _LONGEST_CHUNK:
            last += _LONGEST_CHUNK
            out.append(last)
        if end > last:
            out.append(end)
            last = end
    return out


class UnitCutter:
    """Counts the units of texts and finds where they start.

    A character starts at each byte that continues no other; a word at each
    byte that is no white space and follows white space. Whether a chunk's
    first word began in the chunk before it is settled when the two meet: the
    cache keeps, per chunk, its count as if nothing came before it, and
    whether its first and last bytes lie inside a word."""

    def __init__(self, unit: str):
        if unit not in ("character", "word"):
            raise ValueError(f"unknown unit {unit!r}")
        self.words = unit == "word"
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.size = 0

    def starts(self, chunk: bytes) -> np.ndarray:
        """Offsets of the units that start in ``chunk``, taken by itself."""
        data = np.frombuffer(chunk, np.uint8)
        if not self.words:
            return np.flatnonzero((data & 0xC0) != 0x80)
        inside = ~WHITE_SPACE[data]
        return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            edges = [self.words and not WHITE_SPACE[chunk[i]] for i in (0, -1)]
            found = (len(self.starts(chunk)), *edges)
            if self.size > _CACHE_BYTES:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + 200
        return found

    def measure(self, text: bytes) -> tuple[int, list[tuple[int, int, int, bool]]]:
        """The number of units, and per chunk: units started before it, where
        it begins and ends, and whether it goes on with a word."""
        total, begin, open_word, chunks = 0, 0, False, []
        for end in chunk_ends(text):
            count, opens, closes = self.summary(text[begin:end])
            goes_on = open_word and opens
            chunks.append((total, begin, end, goes_on))
            total += count - goes_on
            begin, open_word = end, closes
        return total, chunks

    def offset(self, text: bytes, chunks: list[tuple[int, int, int, bool]], total: int, units: int) -> int:
        """The byte after the first ``units`` units and what separates them
        from the next one."""
        if units in (0, total):
            return 0 if units == 0 else len(text)
        low, high = 0, len(chunks)
        while high - low > 1:  # the last chunk with no more than ``units`` before it
            middle = (low + high) // 2
            low, high = (middle, high) if chunks[middle][0] <= units else (low, middle)
        before, begin, end, goes_on = chunks[low]
        return begin + int(self.starts(text[begin:end])[units - before + goes_on])


def fill_middle(docs: DataFrame, key_column: str = "doc_id", text_column: str = "text", unit: str = "character",
                plain_percent: int = 10, suffix_first_percent: int = 20, seed: str = "1",
                markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with the text rearranged for fill-in-the-middle training.

    Added columns: ``fim_text``, ``form``, ``n_units``, ``prefix_units`` and
    ``middle_units``. The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` (the text as it is; no cut, so null
    prefix and middle). Form and cuts are drawn from the hash of
    ``seed:key``, so a rerun gives the same texts.

    A null text counts as empty; empty texts, and texts that hold a marker,
    stay plain. Texts of any length are cut whole; memory grows with the
    longest one. A null key draws as an empty one, repeated rows give repeated
    results, and input columns named like an added one are replaced."""
    cutter = UnitCutter(unit)
    prefix_mark, suffix_mark, middle_mark = marks = [m.encode() for m in markers]
    names = {"fim_text": T.StringType(), "form": T.StringType(), "n_units": T.LongType(),
             "prefix_units": T.LongType(), "middle_units": T.LongType()}

    def rearrange(key, text: bytes) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
        one, two, plain, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        total, chunks = cutter.measure(text)
        if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in marks):
            return text, "plain", total, None, None
        first, second = sorted((one % (total + 1), two % (total + 1)))
        a, b = (cutter.offset(text, chunks, total, u) for u in (first, second))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            parts, form = (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle), "spm"
        else:
            parts, form = (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle), "psm"
        return b"".join(parts), form, total, first, second - first

    def compute(batch: pa.RecordBatch) -> dict[str, list | pa.Array]:
        keys = batch.column("__key").to_pylist()
        rows = [rearrange(k, t or b"") for k, t in zip(keys, column_bytes(batch.column("__text")))]
        columns = dict(zip(names, zip(*rows))) if rows else {n: () for n in names}
        texts = pa.array(columns.pop("fim_text"), pa.binary()).cast(pa.string())
        return {"fim_text": texts} | {n: list(v) for n, v in columns.items()}

    read = without(docs, ["__key", "__text"]).withColumns({"__key": F.col(key_column), "__text": F.col(text_column)})
    return add_columns(read, names, compute, drop=("__key", "__text"))


def restored_text(fim_text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_middle`` rearranged, from its output and form."""
    prefix, suffix, middle = (rf"\Q{m}\E(.*?)" for m in markers)
    middle = middle.replace("?", "")  # the middle runs to the end
    return (F.when(form == "plain", fim_text)
            .when(form == "psm", F.regexp_replace(fim_text, f"(?s)^{prefix}{suffix}{middle}$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(fim_text, f"(?s)^{suffix}{prefix}{middle}$", "$2$3$1")))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` rearranged, as digests of the new text and
    of the original rebuilt from it."""
    cut = fill_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"))
