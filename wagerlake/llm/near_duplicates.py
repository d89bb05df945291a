"""Group near-duplicate documents by weighted MinHash signatures.

A document is the multiset of its five-word shingles. Its signature comes from
darts: every shingle has its own endless row of hashed darts, each with a
weight, a rank and a coordinate, and a dart counts where its weight lies below
the shingle's weight. The earliest dart of each coordinate is kept. Two
documents agree on a coordinate with a chance equal to their weighted Jaccard
similarity, and a document throws about ``k log k`` darts however long it is.

Signatures are joined in bands. Within a bucket, documents are first compared
with one of them, which connects most of a large group. After that, every two
documents of a bucket that nothing connects yet are compared, unless a sketch of
their shingles proves them too different. Candidates are verified by their exact
weighted Jaccard similarity, and the links are closed into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.components import connected_components, staged
from wagerlake.llm.words import column_bytes, mix, window_hashes, word_blocks, word_hashes
from wagerlake.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 4
#: 64-bit words of the sketch that rules out pairs.
PARITY_WORDS = 16
#: Members of a bucket that meet the others before all meet each other.
HUBS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def _thrown(elements: np.ndarray, weights: np.ndarray, max_rank: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ranks of all darts up to ``max_rank`` that hit a weight.

    The weight axis of an element is cut into the regions [0, 1), [1, 2),
    [2, 4), [4, 8) ...; each region has its own row of darts, whose ranks are
    exponential gaps apart, as many per unit of rank as the region is wide.
    """
    darts, ranks = [], []
    low, width, region = 0.0, 1.0, 0
    while len(elements):
        state = mix(elements ^ mix(np.array([region + 1], dtype=np.uint64)))
        near = _uniform(mix(state + _STEP)) >= np.exp(-max_rank * width)
        state, weight = state[near], weights[near]
        count = int(max_rank * width + 6 * np.sqrt(max_rank * width) + 6)
        while len(state):
            steps = np.arange(1, count + 1, dtype=np.uint64) * _STEP
            each = mix(state[:, None] + steps)
            rank = np.cumsum(-np.log(_uniform(each)), axis=1) / width
            if rank[:, -1].min() > max_rank:
                dart = mix(each ^ _STEP)
                hit = (rank <= max_rank) & (low + width * _uniform(dart) <= weight[:, None])
                darts.append(dart[hit])
                ranks.append(rank[hit])
                break
            count *= 2
        low, width, region = low + width, max(1.0, low + width), region + 1
        more = weights > low
        elements, weights = elements[more], weights[more]
    return np.concatenate(darts or [np.zeros(0, np.uint64)]), np.concatenate(ranks or [np.zeros(0)])


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash of ``size`` coordinates for distinct 64-bit elements
    with positive weights."""
    total = float(weights.sum())
    max_rank = size * (np.log(size) + 2) / total
    while True:
        darts, ranks = _thrown(elements, weights, max_rank)
        order = np.argsort(-ranks, kind="stable")
        signature, filled = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
        places = (darts[order] % np.uint64(size)).astype(np.int64)
        signature[places] = darts[order]
        filled[places] = True
        if filled.all():
            return signature
        max_rank *= 2


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, text_key, bands, parity, shingles) for ``docs`` (doc_id,
    text_key, text): a hash for each band, the parity sketch, and the sorted
    32-bit shingle hashes. A text of fewer than five words is one shingle; one
    without words has no row."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(column_bytes(batch.column("text"))):
                hashes, kept, marks, sketches, lists = word_hashes(block), [], [], [], []
                for r, (low, high) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    if low == high:
                        continue
                    shingles = window_hashes(hashes[low:high], int(min(SHINGLE, high - low)))
                    elements, counts = np.unique(shingles, return_counts=True)
                    signature = dart_signature(elements, counts.astype(np.float64), bands * rows)
                    marks.append(_band_hashes(signature.reshape(bands, rows)))
                    ordered = np.sort((shingles >> np.uint64(32)).astype(np.uint32))
                    sketches.append(parity_sketch(ordered))
                    lists.append(ordered.tobytes())
                    kept.append(block.first + r)
                chosen = batch.take(pa.array(kept, pa.int64()))
                yield pa.record_batch([chosen.column("doc_id"), chosen.column("text_key"),
                                       pa.array(marks, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                                       pa.array(lists, pa.binary())],
                                      names=["doc_id", "text_key", "bands", "parity", "shingles"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        emit, "doc_id long, text_key string, bands array<long>, parity array<long>, shingles binary")


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each row of a signature cut into bands."""
    value = np.arange(len(signature), dtype=np.uint64)
    for column in signature.T:
        value = mix(value * _STEP + column)
    return value.view(np.int64)


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their weighted Jaccard
    similarity, from the sorted shingle lists, is high enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(one, dtype=np.uint32), np.frombuffer(other, dtype=np.uint32)
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    linked.append(False)
                    continue
                common = len(np.intersect1d(_numbered(x), _numbered(y), assume_unique=True))
                linked.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                  names=["a", "b", "linked"])

    of = lambda name, column: shingles.select(F.col("doc_id").alias(name), F.col("shingles").alias(column))
    return (pairs.join(of("a", "left"), "a").join(of("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, linked boolean"))


def _numbered(values: np.ndarray) -> np.ndarray:
    """The values of a sorted array, each with the number of equal ones before
    it, so that equal counts match one to one."""
    at = np.arange(len(values))
    first = np.concatenate([[True], values[1:] != values[:-1]])
    copies = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    return values.astype(np.uint64) << np.uint64(32) | copies


def parity_sketch(values: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the sorted ``values`` fall on
    them. What two documents share falls on the same bits, so at least as many
    shingles differ between them as bits of their sketches."""
    places = mix(_numbered(values)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicate_links(signed: DataFrame, firsts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect the distinct texts of ``signed``, of which
    ``firsts`` (doc_id) names one document each.

    Every bucket of a band has a hub, its smallest id. Comparing each document
    with the smallest of its hubs connects most of a large group; then it is
    compared with those of its other hubs that nothing connects it to. The same
    is done with ``HUBS`` members of a bucket, which leaves few components in a
    large group, and at last with all, so that no link between two is missed.
    """
    shingles = signed.select("doc_id", "shingles")
    members = (signed.select("doc_id", "bands").join(firsts, "doc_id", "left_semi")
               .select(F.col("doc_id").alias("member"), F.explode("bands").alias("bucket")))
    hubs = (members.groupBy("bucket").agg(F.min("member").alias("hub"), F.max("member").alias("last"))
            .where("hub < last").select("bucket", "hub"))
    met = staged(members.join(hubs, "bucket"), "buckets")
    pairs = met.where("hub < member").select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct()
    tested = staged(_verified(pairs.groupBy("b").agg(F.min("a").alias("a")), shingles, similarity), "pairs")
    for candidates in (lambda known: _unconnected(pairs, known),
                       lambda known: _pairs_between(met, known, signed, similarity, HUBS),
                       lambda known: _pairs_between(met, known, signed, similarity)):
        apart = candidates(connected_components(tested.where("linked"))).join(tested, ["a", "b"], "left_anti")
        tested = tested.union(staged(_verified(apart, shingles, similarity), "pairs"))
    return tested.where("linked").select("a", "b")


def _pairs_between(met: DataFrame, components: DataFrame, signed: DataFrame, similarity: float,
                   hubs: int | None = None) -> DataFrame:
    """The distinct pairs (a, b) that share a bucket of ``met`` but no
    component, without those that cannot be similar enough.

    The members outside a bucket's largest component meet all others, so that
    the members of a large group do not meet each other. With ``hubs``, they meet
    at most so many members of a bucket.
    """
    placed = (met.join(components, met.member == components.node, "left")
              .select("member", "bucket", F.coalesce("component", "member").alias("component")))
    mixed = (placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket")
             .agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("bucket", "largest"))
    sketches = signed.select(F.col("doc_id").alias("member"), (F.length("shingles") / 4).alias("size"), "parity")
    each = staged(placed.join(mixed, "bucket").join(sketches, "member"), "members")
    others = each if hubs is None else (
        each.groupBy("bucket", F.pmod(F.xxhash64("member"), F.lit(hubs)).alias("slot"))
        .agg(F.min(F.struct("member", "component", "largest", "size", "parity")).alias("hub")).select("bucket", "hub.*"))
    x, y = each.where("component <> largest").alias("x"), others.alias("y")
    differing = sum((F.bit_count(F.get("x.parity", F.lit(i)).bitwiseXOR(F.get("y.parity", F.lit(i))))
                     for i in range(PARITY_WORDS)), F.lit(0))
    sizes = F.col("x.size"), F.col("y.size")
    similar = ((F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-9)
               & (differing <= (1 - similarity) / (1 + similarity) * (sizes[0] + sizes[1]) + 1e-6))
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.member") < F.col("y.member"))
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & once & similar)
            .select(F.least("x.member", "y.member").alias("a"), F.greatest("x.member", "y.member").alias("b")).distinct())


def _unconnected(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that lie in different components."""
    of = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """The class of each document: (doc_id, class_id, class_size), one row per id.

    Documents belong to one class if a chain of exact copies, or of texts whose
    weighted Jaccard similarity over five-word shingles is at least
    ``similarity``, connects them; class_id is its smallest doc_id. Texts
    without words, null ones included, are classes of their own, and null ids
    have no row. Rows that share an id are one document. Other columns are not
    read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    keyed = texts.where("doc_id is not null").withColumn("text_key", F.md5("text"))
    signed = staged(signatures(keyed), "signatures")
    copies = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    same = (signed.select("doc_id", "text_key").join(copies, "text_key").where("doc_id <> first_id")
            .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    firsts = copies.select(F.col("first_id").alias("doc_id"))
    links = near_duplicate_links(signed, firsts, similarity).union(same)
    found = connected_components(links)
    classes = (keyed.select("doc_id").distinct().join(found, F.col("doc_id") == F.col("node"), "left")
               .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with
    the smallest id. Documents without an id stay; of rows that share an id and
    text, one does."""
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
