"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the
previous word with its overall frequency. The mixture weight depends on how
often the previous word was seen, and is learned by expectation-maximisation on
counts from which each training document's own share is deleted.

Neither the counts nor the texts fit on one machine, so they meet by key:

1. Documents are gathered in chunks of about ``CHUNK_TOKENS`` tokens, as word
   hashes and positions into them.
2. Each chunk sends its distinct words and word pairs, with its training
   counts, to the part of the key space they belong to. A part adds up the
   counts and answers every chunk. A frequent word is one key per chunk.
3. Chunks join their answers and have then all counts that their texts need.
   They go on in runs of about ``RUN_TOKENS`` tokens, each with its own counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.components import staged
from wagerlake.llm.words import column_bytes, mix, word_blocks, word_hashes
from wagerlake.sources.tables import read_table

CHUNK_TOKENS = 2_000_000
PART_KEYS = 1_500_000
#: Tokens of a chunk that are stored and estimated together.
RUN_TOKENS = 200_000
#: The keys of a chunk are sorted range by range, told by so many leading bits.
RANGE_BITS = 4
SMOOTHING = 0.1
#: Contexts are grouped by the logarithm of their count, and the evidence of
#: each group by that of the two estimates' ratio, 20 steps per factor e.
CONTEXT_BUCKETS = 40
RATIO_BINS = 801
_END = np.uint64(0xA0761D6478BD642F)
_KEY_BYTES = 7


def _pairs(words: np.ndarray, tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text starts after an end."""
    pairs = np.empty(len(tokens), dtype=np.uint64)
    pairs[1:] = words[tokens[:-1]]
    pairs[begins] = _END
    for first in range(0, len(tokens), RUN_TOKENS):
        run = slice(first, first + RUN_TOKENS)
        pairs[run] = mix(pairs[run] * np.uint64(0x9E3779B97F4A7C15) + words[tokens[run]])
    return pairs


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the place of each hash among them.
    Sorting range by range takes a fraction of the memory of one sort."""
    keys, places, count = [], np.empty(len(hashes), dtype=np.uint32), 0
    ranges = (hashes >> np.uint64(64 - RANGE_BITS)).astype(np.uint8)
    for number in range(1 << RANGE_BITS):
        inside = np.flatnonzero(ranges == number)
        found, which = np.unique(hashes[inside], return_inverse=True)
        places[inside] = which + count
        keys.append(found)
        count += len(found)
    return np.concatenate(keys), places


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, trained, text) in chunks: ids, flags, tokens per text,
    the distinct word hashes, and for every token its place among them."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, trained, lengths, hashes, size = [], [], [], [], 0

        def chunk() -> pa.RecordBatch:
            joined = np.concatenate(hashes)
            hashes.clear()
            words, tokens = _distinct(joined)
            return pa.record_batch(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([ids], pa.list_(pa.int64())), pa.array([trained], pa.list_(pa.bool_())),
                 pa.array([np.concatenate(lengths)], pa.list_(pa.int32())), pa.array([words.tobytes()], pa.binary()),
                 pa.array([tokens.tobytes()], pa.binary())],
                names=["chunk", "ids", "trained", "lengths", "words", "tokens"])

        for batch in batches:
            batch_ids, flags = batch.column("doc_id").to_pylist(), batch.column("trained").to_pylist()
            for block in word_blocks(column_bytes(batch.column("text")), lower=True):
                hashes.append(np.insert(word_hashes(block), block.offsets[1:], _END))
                lengths.append((np.diff(block.offsets) + 1).astype(np.int32))
                ids += batch_ids[block.first:block.last]
                trained += flags[block.first:block.last]
                size += len(hashes[-1])
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    ids, trained, lengths, hashes, size = [], [], [], [], 0
        if ids:
            yield chunk()

    return docs.mapInArrow(gather, "chunk long, ids array<long>, trained array<boolean>, lengths array<int>, "
                                   "words binary, tokens binary")


def _numbers(batch: pa.RecordBatch, i: int, name: str, kind: type = np.uint32) -> np.ndarray:
    """The numbers that a binary column holds in row ``i``, not copied."""
    return np.frombuffer(batch.column(name)[i].as_buffer(), dtype=kind)


def _lengths(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return batch.column("lengths")[i].values.to_numpy().astype(np.int64)


def _trained(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return batch.column("trained")[i].values.to_numpy(zero_copy_only=False)


def _unpack(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, first token of each text, word hashes, tokens) of a chunk."""
    lengths = _lengths(batch, i)
    return lengths, np.cumsum(lengths) - lengths, _numbers(batch, i, "words", np.uint64), _numbers(batch, i, "tokens")


def _answers(chunks: DataFrame, parts: int) -> DataFrame:
    """(chunk, kind, part, counts, total, distinct): training counts of the
    keys of each chunk, by part in key order. ``total`` and ``distinct`` are
    those of a part's words, given once."""
    edges = (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, begins, words, tokens = _unpack(batch, i)
                trained = np.repeat(_trained(batch, i), lengths)
                for kind in (0, 1):
                    keys, places = _distinct(_pairs(words, tokens, begins)) if kind else (words, tokens)
                    counts = np.bincount(places[trained], minlength=len(keys)).astype(np.uint32)
                    bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                    filled = np.flatnonzero(np.diff(bounds))
                    # Pairs go without their lowest byte: what is left still tells them apart.
                    short = keys.view(np.uint8).reshape(-1, 8)[:, 8 - (_KEY_BYTES if kind else 8):]
                    yield pa.record_batch(
                        [pa.array(np.full(len(filled), batch.column("chunk")[i].as_py())), pa.array(np.full(len(filled), kind, np.int32)),
                         pa.array(filled.astype(np.int32)),
                         pa.array([short[bounds[p]:bounds[p + 1]].tobytes() for p in filled], pa.binary()),
                         pa.array([counts[bounds[p]:bounds[p + 1]].tobytes() for p in filled], pa.binary())],
                        names=["chunk", "kind", "part", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        width = _KEY_BYTES if kind else 8
        raw = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint8).reshape(-1, width)
        wide = np.zeros((len(raw), 8), dtype=np.uint8)
        wide[:, 8 - width:] = raw
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.uint32)
        keys, which = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
        totals = np.bincount(which, weights=counts, minlength=len(keys))
        found = totals[which].astype(np.uint32)
        ends = np.cumsum([len(k) // width for k in table.column("keys").to_pylist()])
        once = lambda value: [0 if kind else int(value), *[0] * (len(ends) - 1)]
        return pa.table({"chunk": table.column("chunk"), "kind": table.column("kind"), "part": table.column("part"),
                         "counts": pa.array([f.tobytes() for f in np.split(found, ends[:-1])], pa.binary()),
                         "total": pa.array(once(totals.sum()), pa.int64()),
                         "distinct": pa.array(once((totals > 0).sum()), pa.int64())})

    asked = chunks.mapInArrow(ask, "chunk long, kind int, part int, keys binary, counts binary")
    return asked.groupBy("kind", "part").applyInArrow(
        add, "chunk long, kind int, part int, counts binary, total long, distinct long")


def _counted(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """The texts of the chunks in runs of about ``RUN_TOKENS``, with the place
    of every token among the run's words, the training counts of these words
    (``seen``) and of every token with its predecessor (``paired``)."""
    lists = answers.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("kind", "part", "counts"))).alias("answers"))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, begins, words, tokens = _unpack(batch, i)
                answered = batch.column("answers")[i].values
                kinds, counts = answered.field("kind").to_numpy(), answered.field("counts")
                seen, paired = (np.frombuffer(b"".join(counts.filter(pa.array(kinds == k)).to_pylist()), dtype=np.uint32)
                                for k in (0, 1))
                paired = paired[_distinct(_pairs(words, tokens, begins))[1]]
                ends, places, first = begins + lengths, np.empty(len(words), dtype=np.uint32), 0
                while first < len(lengths):
                    last = max(first + 1, int(np.searchsorted(ends, begins[first] + RUN_TOKENS, side="right")))
                    run = slice(begins[first], ends[last - 1])
                    own = np.unique(tokens[run])
                    places[own] = np.arange(len(own))
                    yield pa.record_batch(
                        [*[pa.ListArray.from_arrays([0, last - first], batch.column(n)[i].values[first:last]) for n in ("ids", "trained", "lengths")],
                         *[pa.array([v.tobytes()], pa.binary()) for v in (places[tokens[run]], seen[own], paired[run])]],
                        names=["ids", "trained", "lengths", "tokens", "seen", "paired"])
                    first = last

    return chunks.join(lists, "chunk").mapInArrow(
        put, "ids array<long>, trained array<boolean>, lengths array<int>, tokens binary, seen binary, paired binary")


def _estimates(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, ...]:
    """Of a run of texts: (lengths, tokens, token before each, count of each
    token, of its predecessor, of both)."""
    lengths = _lengths(batch, i)
    tokens, seen, paired = (_numbers(batch, i, n) for n in ("tokens", "seen", "paired"))
    tokens = tokens.astype(np.int64)
    previous = np.roll(tokens, 1)
    previous[np.cumsum(lengths) - lengths] = tokens[-1]  # every text ends alike, and starts after an end
    return (lengths, tokens, previous, seen[tokens].astype(np.float64), seen[previous].astype(np.float64),
            paired.astype(np.float64))


def _own_counts(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own text."""
    _, which, counts = np.unique(texts << 32 | keys, return_inverse=True, return_counts=True)
    return counts[which].astype(np.float64)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64), CONTEXT_BUCKETS - 1)


def learn_weights(counted: DataFrame, total: int, distinct: int) -> np.ndarray:
    """The weight of the pair estimate for each context bucket. Tasks reduce
    the corpus to a histogram of fixed size, on which the weights are learned."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros(CONTEXT_BUCKETS * RATIO_BINS, dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, tokens, previous, seen, before, paired = _estimates(batch, i)
                texts = np.repeat(np.arange(len(lengths)), lengths)
                pair_ids = np.unique(previous << 32 | tokens, return_inverse=True)[1]
                rest = total - np.repeat(lengths, lengths)
                context = before - _own_counts(texts, previous)
                single = (seen - _own_counts(texts, tokens) + SMOOTHING) / (rest + SMOOTHING * (distinct + 1))
                pair = (paired - _own_counts(texts, pair_ids)) / np.maximum(context, 1)
                use = np.repeat(_trained(batch, i), lengths) & (context > 0)
                ratio = np.log(np.maximum(pair[use], 1e-300) / single[use])
                bin_ = np.clip(np.round(ratio * 20) + RATIO_BINS // 2, 0, RATIO_BINS - 1).astype(np.int64)
                bins += np.bincount(_bucket(context[use]) * RATIO_BINS + bin_, minlength=len(bins))
        found = np.flatnonzero(bins)
        yield pa.record_batch([pa.array(found), pa.array(bins[found])], names=["bin", "n"])

    histogram = np.zeros(CONTEXT_BUCKETS * RATIO_BINS)
    for row in counted.mapInArrow(tally, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        histogram[row.bin] = row.n
    histogram = histogram.reshape(CONTEXT_BUCKETS, RATIO_BINS)
    ratios = np.exp((np.arange(RATIO_BINS) - RATIO_BINS // 2) / 20)
    ratios[0] = 0  # pairs that only the deleted text holds
    weights = np.full(CONTEXT_BUCKETS, 0.5)
    for _ in range(200):
        share = weights[:, None] * ratios / (weights[:, None] * ratios + 1 - weights[:, None])
        weights = ((histogram * share).sum(axis=1) + 0.5) / (histogram.sum(axis=1) + 1)
        weights = np.clip(weights, 0, 0.9999)
    return weights


def score_texts(docs: DataFrame, trained: str = "trained", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those marked ``trained``.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and an end),
    n_known (tokens seen in training), train_tokens, base_score (single words,
    add-0.1 smoothing) and score (the interpolated model). Words are lower-cased
    in ASCII. A null or empty text is an end alone; null marks count as false.
    Without training texts all tokens are unknown and score alike. Other columns
    are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(trained), F.lit(False)).alias("trained"), F.col(text_column).alias("text"))
    chunks = staged(_chunks(texts), "chunks")
    parts = max(4, chunks.count() * CHUNK_TOKENS // PART_KEYS)
    with _one_chunk_at_a_time(docs.sparkSession):
        return _scored(chunks, parts)


@contextmanager
def _one_chunk_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send Python one row, that is one chunk, at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _scored(chunks: DataFrame, parts: int) -> DataFrame:
    """Count, learn and score; the result is stored."""
    answers = staged(_answers(chunks, parts), "answers")
    sums = answers.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
                       F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()
    total, distinct = sums.total, sums.distinct
    counted = staged(_counted(chunks, answers), "counts")
    weights = learn_weights(counted, total, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, _, _, seen, before, paired = _estimates(batch, i)
                single = (seen + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
                weight = np.where(before > 0, weights[_bucket(before)], 0)
                mixed = weight * paired / np.maximum(before, 1) + (1 - weight) * single
                begins = np.cumsum(lengths) - lengths
                yield pa.record_batch(
                    [batch.column("ids")[i].values, pa.array(lengths),
                     pa.array(np.add.reduceat((seen > 0).astype(np.int64), begins)), pa.array(np.full(len(lengths), total)),
                     pa.array(np.add.reduceat(np.log10(single), begins)), pa.array(np.add.reduceat(np.log10(mixed), begins))],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return staged(counted.mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every row of ``documents``; a tenth of the ids,
    by checksum, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, folder, "documents").withColumn("trained", ~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
