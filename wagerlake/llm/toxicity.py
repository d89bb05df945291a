"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio: how much likelier a
toxic training text holds it than a clean one. Logistic regression over the
scaled features then sets the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerlake.llm.rows import add_columns
from wagerlake.llm.words import BLOCK_BYTES
from wagerlake.sources.tables import read_table

NGRAMS = (4, 5, 6)
BUCKET_BITS = 22
#: Bounds of the training: labelled texts, chosen by hash, and features kept.
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 4096
MIN_TEXTS = 4


@dataclass
class Model:
    """``weights`` (classifier weight times log-count ratio) by ``buckets``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        """Probabilities for ``count`` texts from their present features."""
        total = np.bincount(rows, weights=self.weights[features], minlength=count)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def present_ngrams(texts: list[str | None], wanted: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of the distinct n-grams of each text, in parts; with
    ``wanted``, a lookup by bucket, only of those that it numbers."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") <= BLOCK_BYTES // 4):
            size += len(texts[last] or "") + 1
            last += 1
        parts = [f"{t.lower()}\n" if t else "\n" for t in texts[first:last]]
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        for n in NGRAMS:
            if len(codes) < n:
                continue
            value = np.full(len(codes) - n + 1, n, dtype=np.uint32)
            for i in range(n):
                value = value * np.uint32(0x01000193) + codes[i:len(codes) - n + 1 + i]
            value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets = (value >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
            places = np.arange(len(buckets)) if wanted is None else np.flatnonzero(wanted[buckets] >= 0)
            rows = np.searchsorted(ends, places, side="right")
            inside = places + n <= ends[rows]
            pairs = np.unique(rows[inside] << BUCKET_BITS | buckets[places[inside]])
            yield first + (pairs >> BUCKET_BITS), pairs & ((1 << BUCKET_BITS) - 1)
        first = last


def _lookup(buckets: np.ndarray) -> np.ndarray:
    table = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    table[buckets] = np.arange(len(buckets))
    return table


def _fit(rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised logistic regression, by
    accelerated gradient steps."""
    values = ratios[features]
    scale = 4.0 / (np.bincount(rows, weights=values ** 2, minlength=len(labels)).max() + 1)
    weights, bias = np.zeros(len(ratios)), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    ahead, ahead_bias = weights.copy(), bias
    for step in range(1500):
        margin = np.bincount(rows, weights=values * ahead[features], minlength=len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.bincount(features, weights=values * error[rows], minlength=len(ratios)) / len(labels) + 1e-5 * ahead
        new, new_bias = ahead - scale * gradient, ahead_bias - scale * error.mean()
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> Model:
    """Fit a model on up to ``max_texts`` labelled texts. Labels other than 0
    and 1 are left out, and of several for one id the highest counts. Without
    both kinds of label, every text scores the share of toxic ones."""
    known = (labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id"))
             .agg(F.max(label_column).alias("label")).where("id is not null")
             .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(known), "id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False)
            for rows, buckets in present_ngrams(batch.column("text").to_pylist(), None):
                for label in (0, 1):
                    np.add.at(seen[label], buckets[toxic[rows] == label], 1)
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch([pa.array(found), pa.array(seen[0][found]), pa.array(seen[1][found])],
                              names=["bucket", "clean", "toxic"])

    sizes = texts.groupBy().agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    rate = (sizes.toxic + 1) / (sizes.n + 2)
    if not 0 < sizes.toxic < sizes.n:
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(rate / (1 - rate))))
    ratio = F.log((F.col("toxic") + 1) / (sizes.toxic + 2)) - F.log((F.col("clean") + 1) / (sizes.n - sizes.toxic + 2))
    counts = (texts.mapInArrow(count, "bucket long, clean int, toxic int").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.greatest("toxic", "clean") >= MIN_TEXTS).withColumn("ratio", ratio))
    # The evidence of a feature: its ratio, as far as the texts that hold it bear it out.
    chosen = counts.orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean") * rate)), "bucket").limit(
        MAX_FEATURES).collect()
    buckets, ratios = np.array([r.bucket for r in chosen]), np.array([r.ratio for r in chosen])
    wanted = docs.sparkSession.sparkContext.broadcast(_lookup(buckets))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for rows, present in present_ngrams(batch.column("text").to_pylist(), wanted.value):
                for row, feature in zip(rows.tolist(), wanted.value[present].tolist()):
                    found[row].append(feature)
            yield pa.record_batch([batch.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                  names=["label", "features"])

    examples = texts.mapInArrow(features, "label int, features array<int>").toArrow()
    lists = examples.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    weights, bias = _fit(np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy().astype(np.int64), ratios,
                         examples.column("label").to_numpy().astype(np.float64))
    return Model(buckets, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic. Null
    and empty texts hold no n-gram and get the score of the bias alone. The
    result replaces an input column called score."""
    shared = docs.sparkSession.sparkContext.broadcast((model, _lookup(model.buckets)))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        known, wanted = shared.value
        found = list(present_ngrams(batch.column(text_column).to_pylist(), wanted))
        rows = np.concatenate([r for r, _ in found] or [np.zeros(0, np.int64)])
        buckets = np.concatenate([b for _, b in found] or [np.zeros(0, np.int64)])
        return {"score": pa.array(known.scores(rows, wanted[buckets], batch.num_rows))}

    return add_columns(docs, {"score": T.DoubleType()}, compute)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a fifth of the ids, by checksum,
    is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
