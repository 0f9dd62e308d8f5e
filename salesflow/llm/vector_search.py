"""Exact nearest vectors by inner product, with the threshold algorithm.

Every dimension of a block of vectors is a list sorted by value.  A query reads
all lists from the end that suits it, scores each vector when it first appears,
and stops once the best possible score of a vector not yet seen, which is the
sum over the values it has reached in each list, is below its k-th result.
Queries and vectors meet in blocks of bounded size, and the few best of each
block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import written

SCALE = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
#: Entries read from each list in the first step; every step doubles them.
FIRST_DEPTH = 16


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """Row numbers of `vectors` by rising value, one list per dimension."""
    return np.argsort(vectors, axis=0, kind="stable").T


def threshold_search(query: np.ndarray, vectors: np.ndarray, lists: np.ndarray, names: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the `k` best vectors, best first, ties to the smaller name; row `own` takes no part."""
    count, dimensions = vectors.shape
    lists = np.where((query > 0)[:, None], lists[:, ::-1], lists)
    seen = np.zeros(count, bool)
    if own >= 0:
        seen[own] = True
    rows, scores, depth, reached = np.zeros(0, np.int64), np.zeros(0), FIRST_DEPTH, 0
    while reached < count:
        stop = min(count, depth)
        fresh = np.zeros(count, bool)
        fresh[lists[:, reached:stop]] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ query])
        if len(rows) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= least
            rows, scores = rows[keep], scores[keep]
        best = query @ vectors[lists[:, stop - 1], np.arange(dimensions)]
        if len(rows) >= k and scores.min() > best:
            break
        reached, depth = stop, 2 * stop
    order = np.lexsort((names[rows], -scores))[:k]
    return rows[order], scores[order]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(float)


def nearest_vectors(table: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The `k` best other rows for every row of `table` (`vec_id`, `embedding`) where `is_query` holds.

    Components x count as floor(256 x).  Returns `query_id`, `rank` from 1,
    `vec_id` and `score`.  Vectors that are null or empty or hold a null or
    non-finite component take no part, and vectors of other lengths than the
    query's are none of its candidates.  Of rows that repeat an id, each is a
    candidate for the others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where("vec_id is not null and size(embedding) > 0").where(finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = written(
        usable.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            scaled.alias("vector"),
            F.size("embedding").alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = 1 + total // BLOCK_VECTORS, 1 + asking // BLOCK_QUERIES

    def block(count: int, name: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).alias(name)

    def every(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    queries = rows.where("asks").select("row", "vec_id", "vector", "length", block(turns, "turn"), every(parts, "part"))
    vectors = rows.select("row", "vec_id", "vector", "length", block(parts, "part"), every(turns, "turn"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            matrix, names, place = _matrix(held["vector"]), held["vec_id"].to_numpy(), held["row"].to_numpy()
            lists, at = sorted_lists(matrix), {row: k for k, row in enumerate(place.tolist())}
            for row, name, query in zip(asked["row"].to_pylist(), asked["vec_id"].to_pylist(), _matrix(asked["vector"]), strict=True):
                best, scores = threshold_search(query, matrix, lists, names, at.get(row, -1), k)
                found.append((np.full(len(best), row), np.full(len(best), name), place[best], names[best], scores.astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["row", "query_id", "other", "vec_id", "score"])

    keys = ("length", "turn", "part")
    merged = queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(
        search, "row long, query_id long, other long, vec_id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id", "other"))
    return merged.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
