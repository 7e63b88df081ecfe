"""Exact search for the largest inner products with an M-tree.

The tree has three kinds of entries: pivots (a bounded sample of the vectors),
pages of vectors near one pivot, and the vectors.  A page knows its routing
vector, its covering radius and its distance to the pivot; a vector knows its
distance to the routing vector.  With a query q, no vector x within the
distance r of c has a larger inner product than q.c + |q| r, and by the
triangle inequality the stored distances bound what lies below an entry before
any distance to it is computed.  Pages are visited best bound first, until
none can hold a better result.

Every vector is indexed, in pages that Spark tasks build and search; queries
go to the tasks in blocks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

PIVOTS = 128
PAGE_ROWS = 256
QUERY_BLOCK = 8_192
#: Doubles hold whole numbers up to this exactly.
_EXACT = float(1 << 53)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers as doubles; a shorter vector is filled up with zeros."""
    ends = np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    out[row, np.arange(ends[-1]) - ends[row]] = vectors.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of rows, as exact whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def build_tree(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Pages of the tree over rows (vec_id, vector): pivot, parent_distance, radius, ids, distances and members.

    The first member of a page is its routing vector.
    """
    width = pivots.shape[1]

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), width)
            square = (x * x).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(axis=1)
            pivot = square.argmin(axis=1)
            distance = np.sqrt(((x - pivots[pivot]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(distance)], names=["vec_id", "vector", "pivot", "distance"])

    def page(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, pivot = as_matrix(batch.column(1), width), batch.column(0).to_numpy(), batch.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            rows = []
            for group in np.split(np.arange(len(x)), cuts):
                for i in range(0, len(group), PAGE_ROWS):
                    own = group[i : i + PAGE_ROWS]
                    routing = own[((x[own] - x[own].mean(axis=0)) ** 2).sum(axis=1).argmin()]
                    distance = np.sqrt(((x[own] - x[routing]) ** 2).sum(axis=1))
                    order = np.argsort(distance, kind="stable")
                    up = float(np.sqrt(((x[routing] - pivots[pivot[routing]]) ** 2).sum()))
                    rows.append((int(pivot[routing]), up, float(distance.max()), ids[own[order]], distance[order], x[own[order]].astype("<i8").tobytes()))
            if rows:
                kinds = (pa.int32(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=["pivot", "parent_distance", "radius", "ids", "distances", "members"])

    assigned = materialize(vectors.mapInArrow(near, "vec_id bigint, vector array<bigint>, pivot int, distance double"), "assigned")
    ordered = assigned.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    return materialize(ordered.mapInArrow(page, "pivot int, parent_distance double, radius double, ids array<bigint>, distances array<double>, members binary"), "pages")


class BestFirst:
    """A block of queries that goes through pages and keeps the `k` best results of each."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries * queries).sum(axis=1))
        self.to_pivots = queries @ pivots.T
        self.least = least  # a score that the k-th best surely reaches
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _bound(self, product: np.ndarray, distance: np.ndarray | float, q: np.ndarray | slice = slice(None)) -> np.ndarray:
        bound = product + self.norms[q] * distance
        return bound + 1e-9 * np.abs(bound) + 1e-6

    def visit(self, pivot: np.ndarray, parent: np.ndarray, radius: np.ndarray, ids: list[np.ndarray], distances: list[np.ndarray], members: list[np.ndarray]) -> None:
        best = np.array([self._bound(self.to_pivots[:, p], a + r).max() for p, a, r in zip(pivot, parent, radius)])
        for i in np.argsort(-best, kind="stable").tolist():
            q = np.flatnonzero(self._bound(self.to_pivots[:, pivot[i]], parent[i] + radius[i]) >= self.least)
            to_routing = self.queries[q] @ members[i][0]
            near = self._bound(to_routing, radius[i], q) >= self.least[q]
            q, to_routing = q[near], to_routing[near]
            if not len(q):
                continue
            # Members lie in the order of their distances; the farthest can have the largest products.
            reach = (self.least[q] - to_routing) / np.maximum(self.norms[q], 1e-12)
            first = int(np.searchsorted(distances[i], reach.min() * (1 - 1e-9) - 1e-6))
            scores = _products(self.queries[q], members[i][first:])
            a, b = np.nonzero((scores >= self.least[q][:, None]) & (ids[i][first:][None, :] != self.ids[q][:, None]))
            if len(a):
                self.found.append((q[a], ids[i][first:][b], scores[a, b]))
                if sum(len(x[0]) for x in self.found) > 4 * self.k * len(self.ids):
                    self.prune()

    def prune(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best of each query, and raise what a result must reach."""
        q, x, score = (np.concatenate(c) for c in zip(*self.found)) if self.found else (np.zeros(0, dtype=np.int64),) * 3
        order = np.lexsort((x, -score, q))
        q, x, score = q[order], x[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == self.k - 1
        self.least[q[last]] = np.maximum(self.least[q[last]], score[last])
        kept = rank < self.k
        self.found = [(q[kept], x[kept], score[kept])]
        return self.found[0]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner products for each query: query_id, rank, vec_id and score.

    Both have rows (vec_id, vector), vectors of whole numbers.  Ties go to
    the smaller vec_id.  Rows with the query's own vec_id don't count for it.
    Rows with a null vec_id take no part.  Of vectors of unequal length the
    shorter counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    vectors, queries = (materialize(d.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")), "vectors") for d in (vectors, queries))
    width = max(1, vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow().combine_chunks()
    pivot_ids, pivots = sample["vec_id"].to_numpy(), as_matrix(sample["vector"].combine_chunks(), width)
    schema = "query_id bigint, vec_id bigint, score bigint"
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pages = build_tree(vectors, pivots)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    results = []
    for block in range(blocks):
        own = dealt.where(F.col("block") == block).toArrow().combine_chunks()
        if own.num_rows:
            results.append(materialize(_search(pages, own["vec_id"].to_numpy(), as_matrix(own["vector"].combine_chunks(), width), pivot_ids, pivots, k, schema), "found"))
    found = results[0] if results else spark.createDataFrame([], schema)
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(pages: DataFrame, ids: np.ndarray, queries: np.ndarray, pivot_ids: np.ndarray, pivots: np.ndarray, k: int, schema: str) -> DataFrame:
    # The k-th best among the pivots is a bound that holds from the start.
    known = np.where(pivot_ids[None, :] == ids[:, None], -np.inf, _products(queries, pivots))
    least = np.sort(known, axis=1)[:, -k] if len(pivots) >= k else np.full(len(ids), -np.inf)
    shared = pages.sparkSession.sparkContext.broadcast((ids, queries, pivots, least))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own, roots, bound = shared.value
        state = BestFirst(own_ids, own, roots, bound.copy(), k)
        for batch in batches:
            lists = [[np.asarray(x.values) for x in batch.column(c)] for c in (3, 4)]
            members = [np.frombuffer(x.as_py(), dtype="<i8").reshape(-1, own.shape[1]).astype(np.float64) for x in batch.column(5)]
            state.visit(*(batch.column(c).to_numpy() for c in range(3)), *lists, members)
        q, x, score = state.prune()
        yield pa.RecordBatch.from_arrays([pa.array(own_ids[q]), pa.array(x), pa.array(score)], names=["query_id", "vec_id", "score"])

    return pages.mapInArrow(search, schema)


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) for each component; vectors that are null or hold a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product of the quantized vectors."""
    vectors = quantized(load(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
