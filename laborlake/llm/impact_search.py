"""Exact top-k vector search over an impact-ordered index, one score level at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlake.sources.tables import read_table

INDEX_BLOCK = 2048
QUERY_BLOCK = 1024


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones end in zeros."""
    arrays = vectors.combine_chunks()
    sizes = np.asarray(arrays.value_lengths())
    out = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(arrays.flatten())
    return out


def best_in_block(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) places that may be among a query's k highest inner products; all that are, are there.

    ``own`` marks the (query, vector) places that are no candidates.
    A posting is a vector's component; its impact is quantised to a power of two.
    Segments of equal impact are added to all scores from the highest impact down.
    What the rest can still change is bounded by the norms. It stops once a vector's
    highest possible score is below k others' lowest ones for all but a few.
    """
    impact = np.frexp(np.abs(vectors))[1]
    scores = np.zeros((len(queries), len(vectors)))
    query_norms = np.sqrt((queries**2).sum(axis=1))[:, None]
    left = (vectors**2).sum(axis=1)
    whole = left.max(initial=0.0)
    possible = ~own
    for level in np.unique(impact[vectors != 0])[::-1]:
        segment = np.where(impact == level, vectors, 0.0)
        scores += queries @ segment.T
        left = np.maximum(left - (segment**2).sum(axis=1), 0.0)
        if left.max() * 64 > whole or len(vectors) <= k:
            continue  # the rest is too large for a proof
        slack = query_norms * np.sqrt(left) * (1 + 1e-9) + 1e-3
        lowest = np.where(own, -np.inf, scores - slack)
        least = np.partition(lowest, len(vectors) - k, axis=1)[:, len(vectors) - k]
        possible = (scores + slack >= least[:, None]) & ~own
        if possible.sum() <= 8 * k * len(queries):
            break
    return np.nonzero(possible)


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products of whole numbers."""
    if len(a) and np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a * b).sum(axis=1).astype(np.int64)
    whole = [sum(int(x) * int(y) for x, y in zip(u, v)) for u, v in zip(a, b)]
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in whole], np.int64)


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    ids, query_ids = np.asarray(vectors["vec_id"]), np.asarray(queries["query_id"])
    q_parts, v_parts, s_parts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(ids) and len(query_ids):
        q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
        width = max(q.shape[1], v.shape[1])
        q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, v))
        at, found = best_in_block(q, v, k, query_ids[:, None] == ids)
        scores = _exact(q[at], v[found])
        order = np.lexsort((ids[found], -scores, at))
        at, found, scores = at[order], found[order], scores[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        q_parts, v_parts, s_parts = [query_ids[at[place < k]]], [ids[found[place < k]]], [scores[place < k]]
    return pa.table({"query_id": np.concatenate(q_parts), "vec_id": np.concatenate(v_parts), "score": np.concatenate(s_parts)})


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k highest inner products with other vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and vector, an array of whole numbers as doubles. Equal
    scores rank by vec_id; vectors with the query's own vec_id are no candidates. If
    there are fewer than k, all are returned. Missing components of shorter vectors
    count as 0. Rows with a null id, a null vector or a null component take no part.
    Every row of a repeated vec_id is a candidate and a query of its own row; equal rows count once.

    Blocks of about 2,048 vectors meet blocks of about 1,024 queries, each pair of
    blocks in one group of bounded size.
    """
    clean = "vec_id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    queries, vectors = (x.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(clean).distinct() for x in (queries, vectors))
    n_index, n_query = (max(1, -(-x.count() // size)) for x, size in ((vectors, INDEX_BLOCK), (queries, QUERY_BLOCK)))

    def blocks(count: int, own: bool):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int") if own else F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select(F.col("vec_id").alias("query_id"), "vector", blocks(n_query, True).alias("q"), blocks(n_index, False).alias("v"))
    right = vectors.select("vec_id", "vector", blocks(n_index, True).alias("v"), blocks(n_query, False).alias("q"))
    found = (
        left.groupBy("q", "v")
        .cogroup(right.groupBy("q", "v"))
        .applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product in 1/256 steps."""
    rows = read_table(spark, base, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
