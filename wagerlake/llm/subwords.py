"""Encode and decode texts with a SentencePiece vocabulary, by suffix arrays.

A batch is cut into units that no piece crosses (a word with the spaces before
it), and every distinct unit is encoded once. The new units of a batch are laid
end to end and their suffixes sorted; a binary search per piece then yields all
its occurrences. These are the edges of a graph over the text positions. Sorted
by position they are relaxed in one sweep: of the pieces that end at a position
exactly one fits its predecessor under the vocabulary's merge order, so the
path that remains is the encoding.

Only the model's pieces and scores are used, not its encoder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns
from wagerlake.llm.words import BLOCK_BYTES, range_hashes, column_bytes
from wagerlake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SORT_BYTES = 1 << 20
MAX_KNOWN_UNITS = 2_000_000
_SPACE_MARK = "▁"
_GAP = 0xFF  # never occurs in UTF-8


def load_vocabulary(path: str) -> list[tuple[str, float, str]]:
    """(piece, score, kind) by id; kind is piece, byte or other."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = lambda i: "byte" if model.is_byte(i) else "other" if model.is_control(i) or model.is_unknown(i) else "piece"
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


def _flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes blocks of texts; keeps the encodings of units it has seen."""

    def __init__(self, vocabulary: list[tuple[str, float, str]]):
        self.size = len(vocabulary)
        self.scores = {p.replace(_SPACE_MARK, " "): s for p, s, k in vocabulary if k == "piece"}
        self.texts = [p.replace(_SPACE_MARK, " ") if k == "piece" else "" for p, _, k in vocabulary]
        unknown = next((i for i, v in enumerate(vocabulary) if v[0] == "<unk>"), 0)
        self.byte_ids = np.full(256, unknown, dtype=np.int64)
        self.is_byte = np.zeros(self.size + 1, dtype=bool)
        raw = [t.encode() for t in self.texts]
        for i, (piece, _, kind) in enumerate(vocabulary):
            if kind == "byte":
                self.byte_ids[int(piece[3:5], 16)] = i
                self.is_byte[i] = True
                raw[i] = bytes([int(piece[3:5], 16)])
        self.is_byte[[unknown, self.size]] = True  # the last stands for the start of a unit
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.raw_lengths = np.array([len(r) for r in raw], dtype=np.int64)
        self.raw_starts = np.cumsum(self.raw_lengths) - self.raw_lengths
        pieces = [(r, i) for i, (r, v) in enumerate(zip(raw, vocabulary)) if v[2] == "piece" and r]
        self.levels = max(-(-len(r) // 8) for r, _ in pieces)
        self.piece_ids = np.array([i for _, i in pieces])
        wide = lambda fill: np.array([np.frombuffer(r.ljust(8 * self.levels, fill), dtype=">u8") for r, _ in pieces]).astype(np.uint64)
        self.low, self.high = wide(b"\0"), wide(b"\xff")
        # An ASCII character that is in no piece stands alone: texts are cut around it.
        used = {c for t in self.texts if len(t) > 1 for c in t}
        self.alone = np.array([c < 0x80 and chr(c) not in used for c in range(256)])
        self.pairs, self.fits = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _fit(self, before: str, piece: str) -> bool:
        """Whether merging both texts together leaves them apart as they are."""
        symbols, edge = list(before + piece), len(before)
        while True:
            best, place = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return len(symbols) == (2 if before else 1)
            if before and sum(map(len, symbols[:place + 1])) == edge:
                return False
            symbols[place:place + 2] = [symbols[place] + symbols[place + 1]]

    def _fits(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """``_fit`` for arrays of ids, remembered by pair."""
        before = np.where(self.is_byte[before], self.size, before)
        codes = before * (self.size + 1) + pieces
        place = np.searchsorted(self.pairs, codes)
        missing = place == len(self.pairs)
        missing[~missing] = self.pairs[place[~missing]] != codes[~missing]
        if missing.any():
            new = np.unique(codes[missing])
            texts = [*self.texts, ""]
            fits = np.array([self._fit(texts[c // (self.size + 1)], texts[c % (self.size + 1)]) for c in new.tolist()])
            pairs = np.concatenate([self.pairs, new])
            order = np.argsort(pairs, kind="stable")
            self.pairs, self.fits = pairs[order], np.concatenate([self.fits, fits])[order]
            place = np.searchsorted(self.pairs, codes)
        return self.fits[place] | self.is_byte[pieces]

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, id) of every occurrence of every piece in ``data``,
        and of the bytes of characters without a piece."""
        padded = np.concatenate([data, np.full(8 * self.levels + 8, _GAP, dtype=np.uint8)])
        words = np.zeros(len(data) + 8 * self.levels, dtype=np.uint64)
        for i in range(8):
            words |= padded[i:i + len(words)].astype(np.uint64) << np.uint64(56 - 8 * i)
        keys = [words[8 * level:8 * level + len(data)] for level in range(self.levels)]
        suffixes = np.lexsort(keys[::-1])
        first = keys[0][suffixes]
        low = np.searchsorted(first, self.low[:, 0], side="left")
        high = np.searchsorted(first, self.high[:, 0], side="right")
        for i in np.flatnonzero((high > low) & (self.raw_lengths[self.piece_ids] > 8)):
            for level in range(1, self.levels):
                part = keys[level][suffixes[low[i]:high[i]]]
                low[i], high[i] = (low[i] + np.searchsorted(part, self.low[i, level], side="left"),
                                   low[i] + np.searchsorted(part, self.high[i, level], side="right"))
        counts = high - low
        starts = suffixes[_flat_ranges(low, counts)]
        ids = np.repeat(self.piece_ids, counts)
        lengths = self.raw_lengths[ids]
        # Characters that are no piece by themselves are spelled in bytes.
        begins = np.flatnonzero(((data & 0xC0) != 0x80) & (data != _GAP))
        width = np.zeros(len(data) + 1, dtype=np.int64)
        width[begins] = 1 + (data[begins] >= 0xC0) + (data[begins] >= 0xE0) + (data[begins] >= 0xF0)
        single = starts[lengths == width[starts]]
        width[single] = 0
        spelled = begins[width[begins] > 0]
        places = _flat_ranges(spelled, width[spelled])
        return (np.concatenate([starts, places]), np.concatenate([lengths, np.ones(len(places), dtype=np.int64)]),
                np.concatenate([ids, self.byte_ids[data[places]]]))

    def _encode_units(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and their number per unit."""
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.full(int(begins[-1] + lengths[-1]) + 1, _GAP, dtype=np.uint8)
        text[_flat_ranges(begins, lengths)] = data[_flat_ranges(starts, lengths)]
        edge_starts, edge_lengths, ids = self._edges(text)
        ends = edge_starts + edge_lengths
        step = ends - begins[np.searchsorted(begins, edge_starts, side="right") - 1]
        order = np.argsort(step, kind="stable")
        edge_starts, ends, ids, step = edge_starts[order], ends[order], ids[order], step[order]
        last, back = np.full(len(text) + 1, -1, dtype=np.int64), np.zeros(len(text) + 1, dtype=np.int64)
        count = np.zeros(len(text) + 1, dtype=np.int64)
        last[begins] = self.size
        bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            before = last[edge_starts[a:b]]
            reached = np.flatnonzero(before >= 0) + a
            chosen = reached[self._fits(last[edge_starts[reached]], ids[reached])]
            last[ends[chosen]], back[ends[chosen]] = ids[chosen], edge_starts[chosen]
            count[ends[chosen]] = count[edge_starts[chosen]] + 1
        at, numbers = begins + lengths, count[begins + lengths]
        out, place = np.zeros(int(numbers.sum()), dtype=np.int32), np.cumsum(numbers)
        left = np.arange(len(at))
        while len(left):
            place[left] -= 1
            out[place[left]] = last[at[left]]
            at[left] = back[at[left]]
            left = left[at[left] > begins[left]]
        return out, numbers

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Encode new units, in parts of bounded size, and remember them."""
        part = np.cumsum(lengths + 1) // SORT_BYTES
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        found = [self._encode_units(data, starts[a:b], lengths[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        numbers = np.concatenate([n for _, n in found])
        begins = len(self.ids) + np.cumsum(numbers) - numbers
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts, self.lengths = np.concatenate([self.starts, begins])[order], np.concatenate([self.lengths, numbers])[order]
        self.ids = np.concatenate([self.ids, *[i for i, _ in found]])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and their number per text."""
        mark = _SPACE_MARK.encode()
        parts = [b" " + t.replace(mark, b" ") if t else b"" for t in texts]
        data = np.frombuffer(b"\xff".join([*parts, b""]), dtype=np.uint8)
        space, gap, alone = data == 0x20, data == _GAP, self.alone[data]
        starting = np.ones(len(data) + 1, dtype=bool)
        starting[1:-1] = (space[1:] & ~space[:-1]) | gap[:-1] | gap[1:] | alone[1:] | alone[:-1]
        bounds = np.flatnonzero(starting)
        starts, ends = bounds[:-1], bounds[1:]
        real = ~gap[starts]
        starts, ends = starts[real], ends[real]
        hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, 0x9E3779B97F4A7C15)
        units, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN_UNITS:
            self._forget()
        place = np.minimum(np.searchsorted(self.known, units), max(len(self.known) - 1, 0))
        new = np.ones(len(units), dtype=bool) if not len(self.known) else self.known[place] != units
        if new.any():
            self._learn(data, units[new], starts[first[new]], (ends - starts)[first[new]])
        place = np.searchsorted(self.known, units)[which]
        numbers = self.lengths[place]
        ids = self.ids[_flat_ranges(self.starts[place], numbers)]
        rows = np.searchsorted(np.flatnonzero(gap), starts)
        return ids, np.bincount(rows, weights=numbers, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, numbers: np.ndarray) -> list[bytes]:
        """The texts of consecutive runs of ids."""
        lengths = self.raw_lengths[ids]
        data = self.raw[_flat_ranges(self.raw_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(numbers)])].tolist()
        return [data[a + 1:b] if data[a:a + 1] == b" " else data[a:b] for a, b in zip(ends[:-1], ends[1:])]


#: The encoder of this worker process, which lives through many tasks.
_encoders: dict[str, Encoder] = {}


def _text_blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if texts[first:]:
        yield texts[first:]


def encode_texts(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with piece_ids, the ids of the text's pieces, and round_trip,
    whether decoding them gives the text back.

    A null text has null ids and an empty one none; both count as a round trip.
    Characters without a piece are spelled in bytes. Only a text that holds the
    vocabulary's own mark for spaces decodes differently. Result columns
    replace input columns of their name.
    """
    entries = load_vocabulary(model_path)
    vocabulary = docs.sparkSession.sparkContext.broadcast(entries)
    name = hashlib.sha256(repr(entries).encode()).hexdigest()

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(vocabulary.value)
        encoder = _encoders[name]
        texts = column_bytes(batch.column(text_column))
        present = [t or b"" for t in texts]
        ids, numbers, same = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
        for block in _text_blocks(present):
            found, count = encoder.encode(block)
            same += [a == b for a, b in zip(encoder.decode(found, count), block)]
            ids.append(found)
            numbers.append(count)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(numbers))]).astype(np.int32)
        missing = pa.array([t is None for t in texts], pa.bool_())
        return {"piece_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=missing),
                "round_trip": same}

    return add_columns(docs, {"piece_ids": T.ArrayType(T.IntegerType()), "round_trip": T.BooleanType()}, compute)


def default_model_path() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = encode_texts(docs, model_path or default_model_path())
    return found.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "round_trip")


def add_piece_ids(spark: SparkSession, docs: DataFrame, folder: str, model_path: str | None = None) -> DataFrame:
    """``docs`` with piece_ids and round_trip."""
    return encode_texts(docs, model_path or default_model_path())
