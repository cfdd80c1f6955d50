"""Exact search for the highest integer inner products by block-at-a-time pruning.

The vectors are dealt over shards, and each shard holds its vectors in id order in blocks. A block
knows the largest and smallest value of every term (component). For a query, the sum of the best
products with those is an upper bound on every score in the block. Blocks are scored from the highest
bound on, by the values they hold, until the next bound is below the query's k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import Scratch, read_table
from dugout.llm.vectors import is_finite, matrix

#: Vectors in a shard, vectors in a block and queries in a group: what one task holds at a time.
SHARD, BLOCK, QUERIES = 8192, 128, 8192

def terms(embeddings: pa.ChunkedArray, columns: int, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(embeddings, columns))


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; Python's own numbers where 64 bits may not do."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(rows.shape[1], 1)
    if largest < 1 << 53:
        return (queries @ rows.T).astype(np.int64)
    if largest < 1 << 62:  # the estimate itself is rounded
        return queries.astype(np.int64) @ rows.astype(np.int64).T
    if not np.isfinite([np.abs(queries).max(), np.abs(rows).max()]).all():
        raise OverflowError("a vector's values are too large for whole-number scores")
    whole = np.vectorize(int, otypes=[object])
    return whole(queries) @ whole(rows).T


def block_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ids and scores of its k best rows other than itself, ties to the smaller id.

    Missing places have the lowest possible score. ``ids`` ascend.
    """
    none = np.iinfo(np.int64).min
    starts = np.arange(0, len(rows), BLOCK)
    bounds = (np.maximum(queries, 0) @ np.maximum.reduceat(rows, starts).T
              + np.minimum(queries, 0) @ np.minimum.reduceat(rows, starts).T)
    size = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(rows.shape[1], 1)
    if size >= 1 << 53:  # doubles round such sums, so the bounds need some room
        bounds += 1e-12 * (np.abs(queries) @ np.maximum.reduceat(np.abs(rows), starts).T) + 1
    order = np.argsort(-bounds, axis=1)
    best, best_ids = np.full((len(queries), k), none), np.full((len(queries), k), np.iinfo(np.int64).max)
    for place in range(len(starts)):
        blocks = order[:, place]
        open_ = bounds[np.arange(len(queries)), blocks] >= best[:, -1]
        if not open_.any():
            break
        for block in np.unique(blocks[open_]):
            asked, own = np.flatnonzero(open_ & (blocks == block)), slice(starts[block], starts[block] + BLOCK)
            scores = inner_products(queries[asked], rows[own])
            scores[query_ids[asked, None] == ids[own]] = none
            if scores.dtype == object and ((scores < none) | (scores > np.iinfo(np.int64).max)).any():
                raise OverflowError("an inner product doesn't fit 64 bits; use a smaller scale")
            scores = np.hstack([best[asked], scores.astype(np.int64)])
            found = np.hstack([best_ids[asked], np.broadcast_to(ids[own], (len(asked), len(ids[own])))])
            first = np.lexsort((found, ~scores))[:, :k]
            best[asked], best_ids[asked] = np.take_along_axis(scores, first, 1), np.take_along_axis(found, first, 1)
    return best_ids, best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For every query row of ``vectors`` (vec_id, embedding) its ``k`` best other rows: query_id, rank,
    vec_id, score.

    A vector's terms are floor(scale * x). Ties go to the smaller vec_id; a query has fewer rows if there
    are fewer others. Vectors without an id, and those that are null, empty or hold null or non-finite
    numbers, take no part. A shorter vector counts as ending in zeros, and rows that repeat a vec_id count each on
    their own, though never as neighbours of that id. Scores are exact; one beyond 64 bits is an error.
    """
    usable = Scratch(vectors.sparkSession, "top-vectors").save(
        vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")))
    count, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = (max(1, -(-n // size)) for n, size in ((count, SHARD), (asked, QUERIES)))
    dealt = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    held = usable.select("vec_id", "embedding", dealt(shards, "shard"), every(groups, "group"))
    queries = usable.where("asks").select("vec_id", "embedding", dealt(groups, "group"), every(shards, "shard"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        columns = max((t["embedding"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for t in (rows, queries)), default=0)
        query_ids = queries["vec_id"].to_numpy()
        if not len(rows) or not len(query_ids):
            ids = scores = np.zeros((0, k), np.int64)
            query_ids = query_ids[:0]
        else:
            ids, scores = block_search(rows["vec_id"].to_numpy(), terms(rows["embedding"], columns, scale), query_ids,
                                       terms(queries["embedding"], columns, scale), k)
        there = scores.ravel() > np.iinfo(np.int64).min
        return pa.table({"query_id": np.repeat(query_ids, k)[there], "vec_id": ids.ravel()[there], "score": scores.ravel()[there]})

    found = (held.groupBy("shard", "group").cogroup(queries.groupBy("shard", "group"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest integer inner products for every fiftieth one."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
