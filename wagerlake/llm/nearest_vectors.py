"""Nearest vectors by inner product, searched in a few random projections.

Projecting onto Gaussian directions keeps distances in distribution: the
squared projected distance over the squared true one follows a chi-square law
with one degree of freedom per direction. So vectors are indexed by a kd-tree
over eight projections. A query looks at the vectors whose projections are
next to its own, verifies them on the original vectors, and stops once a
vector still unseen would beat its k-th best only with a small probability.

Largest inner product becomes smallest distance by one more component, which
lifts all indexed vectors to the same length. The upper levels of the tree cut
the index into shards, one group of rows each; the lower levels are built
inside the task that searches the shard. A query goes to its own shard first
and then, with the k-th best found there, to the shards it still has to see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.components import staged
from wagerlake.sources.tables import read_table

DIRECTIONS = 8
_CELL_ROWS = 512
_QUERY_ROWS = 2048
_FOUND = "query long, found array<struct<score double, ids array<bigint>>>"


def chi_square_limit(share: float, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of ``degrees``
    stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < share else (low, (low + high) / 2)
    return high


class Projection:
    """Vectors of ``size`` components lifted to length ``longest`` and
    projected; queries are scaled to that length, which keeps their order."""

    def __init__(self, size: int, longest: float, seed: int):
        self.longest = longest
        self.directions = np.random.default_rng(seed).standard_normal((size + 1, DIRECTIONS))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        rows = rows / self.longest
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", rows, rows)))
        return rows @ self.directions[:-1] + lift[:, None] * self.directions[-1]

    def queries(self, rows: np.ndarray) -> np.ndarray:
        return (rows / np.linalg.norm(rows, axis=1)[:, None]) @ self.directions[:-1]


class Splits:
    """The upper levels of the kd-tree: ``2 ** depth`` regions of equal shares
    of a sample, each cut in two along its widest direction."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.cuts = depth, []
        self.low = np.full((1, DIRECTIONS), -np.inf)
        self.high = -self.low
        parts = [sample]
        for _ in range(depth):
            axes = [int(np.argmax(np.ptp(p, axis=0))) if len(p) else 0 for p in parts]
            at = [float(np.median(p[:, a])) if len(p) else 0.0 for p, a in zip(parts, axes)]
            self.cuts.append((np.array(axes), np.array(at)))
            parts = [half for p, a, x in zip(parts, axes, at) for half in (p[p[:, a] <= x], p[p[:, a] > x])]
            low, high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            for i, (a, x) in enumerate(zip(axes, at)):
                high[2 * i, a], low[2 * i + 1, a] = x, x
            self.low, self.high = low, high

    def shards(self, points: np.ndarray) -> np.ndarray:
        """The region of each point."""
        region = np.zeros(len(points), dtype=np.int64)
        for axes, at in self.cuts:
            region = 2 * region + (points[np.arange(len(points)), axes[region]] > at[region])
        return region

    def reached(self, points: np.ndarray, radius2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point with each region at a squared distance below its own."""
        return np.nonzero(_box_distances(points, self.low, self.high) < radius2[:, None])


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from every point to every box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(0, np.maximum(low[:, axis] - p, p - high[:, axis])) ** 2
    return total


class Shard:
    """The vectors of one shard under the lower levels of the tree: cells of up
    to 512 vectors with their bounding boxes."""

    def __init__(self, vectors: np.ndarray, ids: list, projection: Projection):
        points = projection.vectors(vectors)
        cells, waiting = [], [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= _CELL_ROWS:
                cells.append(rows)
                continue
            axis, half = int(np.argmax(np.ptp(points[rows], axis=0))), len(rows) // 2
            order = np.argpartition(points[rows, axis], half)
            waiting += [rows[order[:half]], rows[order[half:]]]
        self.cells = [(rows, vectors[rows]) for rows in cells]
        self.low, self.high = (np.array([f(points[rows], axis=0) for rows in cells]) for f in (np.min, np.max))
        self.ids, self.first = ids, np.array([i[0] for i in ids])
        self.projection = projection

    def search(self, queries: np.ndarray, worst: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, ...]:
        """The best vectors of the shard for each query that score no less than
        its ``worst``: (query, row, score), best first.

        Cells are visited in order of projected distance, twice as many in
        each round; after a round, a query stops at the distance that the
        chi-square limit allows for its k-th best."""
        lengths, worst = np.linalg.norm(queries, axis=1), worst.copy()
        distances = _box_distances(self.projection.queries(queries), self.low, self.high)
        order = np.argsort(distances, axis=1)
        best = tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.float64))
        done, step = 0, 1
        while done < len(self.cells):
            near = order[:, done:done + step]
            open_ = np.take_along_axis(distances, near, 1) < stop_radius2(worst, lengths, self.projection, limit)[:, None]
            if not open_.any():
                break
            who, cell = np.nonzero(open_)[0], near[open_]
            by_cell = np.argsort(cell, kind="stable")
            who, cell = who[by_cell], cell[by_cell]
            edges = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
            found = [best]
            for begin, end in zip(edges[:-1], edges[1:]):
                rows, vectors = self.cells[cell[begin]]
                asked = who[begin:end]
                scores = queries[asked] @ vectors.T
                if scores.shape[1] > k:
                    floor = np.maximum(worst[asked], np.partition(scores, -k, axis=1)[:, -k])
                else:
                    floor = worst[asked]
                q, v = np.nonzero(scores >= floor[:, None])
                found.append((asked[q], rows[v], scores[q, v]))
            best = self._top([np.concatenate(column) for column in zip(*found)], k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) >= k)
            last = np.searchsorted(best[0], full, side="right") - 1
            worst[full] = np.maximum(worst[full], best[2][last])
            done, step = done + step, 2 * step
        return best

    def _top(self, found: list[np.ndarray], k: int) -> tuple[np.ndarray, ...]:
        """The k best of each query; ties go to the smaller id."""
        who, rows, scores = found
        order = np.lexsort((self.first[rows], -scores, who))
        who, rows, scores = who[order], rows[order], scores[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        return who[rank < k], rows[rank < k], scores[rank < k]


def stop_radius2(worst: np.ndarray, lengths: np.ndarray, projection: Projection, limit: float) -> np.ndarray:
    """Squared projected distance beyond which a vector beats the inner
    product ``worst`` only with the probability that ``limit`` leaves."""
    return np.maximum(0, 2 - 2 * worst / (lengths * projection.longest)) * limit


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column without nulls, all of one size, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Whether a vector is neither null, nor zero, nor holds a null, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(index: DataFrame, asked: DataFrame, projection: Projection, k: int, limit: float) -> DataFrame:
    """Each row of ``asked`` (shard, query, vector, worst) searched in its shard.

    A partition gets a shard's vectors first, then its queries, which are
    answered batch by batch: a task holds one shard and one batch."""
    nothing = F.lit(None)
    rows = index.select("shard", F.lit(0).alias("kind"), nothing.cast("long").alias("query"), "vector",
                        nothing.cast("double").alias("worst"), "ids").unionByName(
        asked.select("shard", F.lit(1).alias("kind"), "query", "vector", "worst",
                     nothing.cast("array<bigint>").alias("ids")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, shard = None, [], None
        for batch in batches:
            keys = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin == end:
                    continue
                number, is_query = divmod(int(keys[begin]), 2)
                if number != current:
                    current, parts, shard = number, [], None
                piece = batch.slice(begin, end - begin)
                vectors = _matrix(piece.column("vector"))
                if not is_query:
                    parts.append((vectors, piece.column("ids").to_pylist()))
                    continue
                if shard is None:
                    if not parts:
                        continue
                    shard = Shard(np.concatenate([p[0] for p in parts]), [i for p in parts for i in p[1]], projection)
                    parts = []
                numbers, worst = piece.column("query"), piece.column("worst").to_numpy()
                for at in range(0, len(vectors), _QUERY_ROWS):
                    who, rows_, scores = shard.search(vectors[at:at + _QUERY_ROWS], worst[at:at + _QUERY_ROWS], k, limit)
                    edges_ = np.flatnonzero(np.diff(who, prepend=-1, append=-1))
                    found = [[{"score": s, "ids": shard.ids[r]} for r, s in zip(rows_[a:b].tolist(), scores[a:b].tolist())]
                             for a, b in zip(edges_[:-1], edges_[1:])]
                    yield pa.record_batch([numbers.take(pa.array(who[edges_[:-1]] + at)), pa.array(
                        found, pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int64()))])))],
                        names=["query", "found"])

    return rows.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(answer, _FOUND)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The k best over all shards that a query was sent to."""
    order = lambda a, b: (F.when(a.score > b.score, -1).when(a.score < b.score, 1)
                          .when(a.ids[0] < b.ids[0], -1).when(a.ids[0] > b.ids[0], 1).otherwise(0))
    return found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found")), order), 1, k).alias("found"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, id_column: str = "vec_id",
                    vector_column: str = "embedding", shard_rows: int = 100_000, sample_rows: int = 20_000,
                    seed: int = 7) -> DataFrame:
    """For each row of ``queries``, the ``k`` vectors of other ids with the
    largest inner product: (query_id, rank, vec_id, score).

    ``recall`` is the least probability with which each of the true nearest is
    looked at. Every vector is indexed; the shards' borders come from
    ``sample_rows`` of them, those with the smallest hashes. Equal vectors are
    indexed once with their smallest ids, as more can be nobody's nearest, and
    equal queries are searched once, so large groups of copies cost nothing.

    Ties go to the smaller id. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those shorter than the longest.
    A repeated row counts once; with no vector left the result is empty. Other
    columns are ignored."""
    spark = vectors.sparkSession
    limit = chi_square_limit(recall)
    columns = [F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    usable = vectors.select(*columns).where(_usable(F.col("vector")) & F.col("id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest, count = usable.agg(F.max(F.size("vector")), F.max(F.sqrt(square)), F.count("id")).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == size)
    asked = queries.select(*columns).where(
        _usable(F.col("vector")) & F.col("id").isNotNull() & (F.size("vector") == size))
    projection = Projection(size, longest, seed)

    from pyspark.sql import Window
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = (usable.withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    depth = max(math.ceil(math.log2(max(1, count / shard_rows))),
                int(math.log2(max(1, min(spark.sparkContext.defaultParallelism, count / _CELL_ROWS)))))
    sample = usable.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toArrow()
    splits = Splits(projection.vectors(_matrix(sample.column("vector").combine_chunks())), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = splits.shards(projection.vectors(_matrix(batch.column("vector"))))
            yield pa.record_batch([pa.array(found), *batch.columns], names=["shard", *batch.schema.names])

    def route(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch.column("vector"))
                points, worst = projection.queries(rows), batch.column("worst").to_numpy()
                own = splits.shards(points)
                if first:
                    who, shard = np.arange(len(own)), own
                else:
                    radius2 = stop_radius2(worst, np.linalg.norm(rows, axis=1), projection, limit)
                    who, shard = splits.reached(points, radius2)
                    who, shard = who[shard != own[who]], shard[shard != own[who]]
                yield pa.record_batch([pa.array(shard), *batch.take(pa.array(who)).columns],
                                      names=["shard", *batch.schema.names])
        return run

    index = staged(distinct.mapInArrow(place, "shard long, vector array<double>, ids array<bigint>"), "vector-index")
    groups = staged(asked.groupBy("vector").agg(F.min("id").alias("query")), "vector-queries")
    plan = "shard long, query long, vector array<double>, worst double"
    fresh = groups.select("query", "vector", F.lit(float("-inf")).alias("worst"))
    near = staged(_search(index, fresh.mapInArrow(route(True), plan), projection, k + 1, limit), "vectors-near")
    bound = F.when(F.size("found") > k, F.element_at("found", -1).score).otherwise(float("-inf"))
    bounded = groups.join(near.select("query", bound.alias("bound")), "query", "left").select(
        "query", "vector", F.coalesce("bound", F.lit(float("-inf"))).alias("worst"))
    far = _search(index, bounded.mapInArrow(route(False), plan), projection, k + 1, limit)
    best = _merged(near.unionByName(far), k + 1)

    answered = asked.join(groups, "vector").select(F.col("id").alias("query_id"), "query").distinct().join(best, "query")
    flat = F.flatten(F.transform("found", lambda f: F.transform(f.ids, lambda i: F.struct(
        (-f.score).alias("order"), i.alias("vec_id")))))
    others = F.slice(F.array_sort(F.filter(flat, lambda x: x.vec_id != F.col("query_id"))), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
