"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Texts are laid end to end in blocks of bounded size; word boundaries, word
hashes and window hashes are then array operations, with no Python loop per
word. A word is a run of bytes outside a set of separator bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_powers: dict[tuple[int, bool], np.ndarray] = {}


def separators(codes: Iterable[int]) -> np.ndarray:
    """A lookup table over byte values, true for those that end a word."""
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


#: Space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = separators([0x20, *range(0x09, 0x0E)])


@dataclass
class WordBlock:
    """Words of the texts ``first`` to ``last - 1`` of a batch. The r-th text
    of the block begins at ``data[begins[r]]`` and its words are
    ``offsets[r]`` to ``offsets[r + 1] - 1``; word w is
    ``data[starts[w]:ends[w]]``."""

    first: int
    last: int
    data: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """The text of the block that each word belongs to."""
        return np.searchsorted(self.offsets, words, side="right") - 1

    def phrase(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, joined by one space."""
        return b" ".join(self.data[self.starts[w]:self.ends[w]].tobytes() for w in range(word, word + count))


def column_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def word_blocks(texts: list[bytes | None], ends_word: np.ndarray = WHITE_SPACE,
                lower: bool = False) -> Iterator[WordBlock]:
    """Blocks of about ``BLOCK_BYTES``; a longer text is a block of its own.
    A null text has no words. With ``lower``, A-Z become a-z."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or b"") <= BLOCK_BYTES):
            size += len(texts[last] or b"") + 1
            last += 1
        parts = [t or b"" for t in texts[first:last]]
        joined = b"\n".join(parts) + b"\n"
        data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        inside = ~ends_word[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin = np.cumsum([0] + [len(p) + 1 for p in parts])
        starts, ends = edges[::2], edges[1::2]
        yield WordBlock(first, last, data, begin, starts, ends, np.searchsorted(starts, begin))
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, count: int, inverse: bool) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, or those of its inverse."""
    table = _powers.get((base, inverse))
    if table is None or len(table) < count:
        factor = pow(base, -1, 1 << 64) if inverse else base
        steps = np.full(max(count, BLOCK_BYTES + 1024), factor, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        _powers[(base, inverse)] = table
    return table[:count]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[starts[i]:ends[i]] for every i, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, len(values), False), out=sums[1:])
    shift = _power_table(base, len(values) + 1, True)[starts]
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * shift + lengths)


def word_hashes(block: WordBlock) -> np.ndarray:
    """A 64-bit hash for each word of the block; equal words, equal hashes."""
    return range_hashes(block.data.astype(np.uint64) + np.uint64(1), block.starts, block.ends, _BYTE_BASE)


def window_hashes(hashes: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """Hashes of every ``width`` consecutive words, by first word; another
    ``salt`` gives an independent hash. Empty if there are too few words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(count)
    salted = mix(hashes + np.uint64(salt)) if salt else hashes
    return range_hashes(salted, starts, starts + width, _WORD_BASE)


def text_windows(block: WordBlock, hashes: np.ndarray, width: int,
                 salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that lie within one text."""
    found = window_hashes(hashes, width, salt)
    starts = np.arange(len(found))
    inside = starts + width <= block.offsets[block.rows_of(starts) + 1]
    return starts[inside], found[inside]


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at ``starts``."""
    change = np.zeros(count + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, count), -1)
    return np.cumsum(change[:-1]) > 0
