"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, coarsely at first and then finer. For two segments
of equal length with means m and deviations d, the inner product is at most
length * (m1 * m2 + d1 * d2), so few numbers per vector bound its score. A query
only computes exact scores for vectors whose bound reaches the score of its
present k-th best, at every resolution; distances and inner products order
candidates alike here, so an upper bound on one is a lower bound on the other.

Queries and vectors are packed into blocks. The vector blocks are dealt to a fixed number of
places, and each place gets all query blocks, so what is shuffled grows with the vectors and not with
the number of pairs of blocks. Each pair sends on its best k per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.storage import saved
from ordertide.sources.tables import read_table

SCALE = 256
SEGMENTS = (2, 8)
BLOCK = 4096
# Tasks that share the vectors; each gets a copy of the queries.
PLACES = 64
# Scaled components up to here keep every inner product exact in 64-bit integers. Vectors with larger ones have blocks of
# their own, which are compared in integers of any size.
LARGEST = 2**24
GREATEST_SCORE = 2**63 - 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the usable vectors, by their number of components, into blocks of bytes."""
    waiting: dict[tuple[int, bool], list[tuple[int, np.ndarray]]] = {}

    def packed(width: int, large: bool, rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids, vectors = zip(*rows, strict=True)
        data = np.array(vectors, np.float64 if large else np.int32).tobytes()
        return pa.RecordBatch.from_pydict({"width": [width], "large": [large], "ids": [np.array(ids, np.int64).tobytes()], "vectors": [data]})

    for batch in batches:
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
            if not vector.is_valid or vector.values.null_count or vec_id is None:
                continue
            components = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if not np.all(np.isfinite(components)):
                continue
            width, components = len(components), components if len(components) else np.zeros(1)  # an empty vector scores like a zero
            kind = width, bool(np.any(np.abs(components) > LARGEST / SCALE))
            rows = waiting.setdefault(kind, [])
            rows.append((vec_id, components if kind[1] else np.floor(SCALE * components)))
            if len(rows) == BLOCK:
                yield packed(*kind, waiting.pop(kind))
    for kind, rows in waiting.items():
        yield packed(*kind, rows)


def _statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each segment, both times the root of its length."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    roots = np.sqrt([part.shape[1] for part in parts])
    return np.stack([part.mean(axis=1) for part in parts], axis=1) * roots, np.stack([part.std(axis=1) for part in parts], axis=1) * roots


def _whole_numbers(data: bytes, shape: tuple[int, int], large: bool) -> np.ndarray:
    """The scaled vectors of a block, as Python's integers if some are large."""
    if not large:
        return np.frombuffer(data, np.int32).reshape(shape).astype(np.int64)
    # Doubles beyond 2**53 are whole already, and scaling them as integers can't overflow.
    scaled = [int(x) * SCALE if abs(x) > 2**53 else floor(x * SCALE) for x in np.frombuffer(data, np.float64).tolist()]
    return np.array(scaled, object).reshape(shape)


def _compare_all(k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    """The best scores of large vectors, whose statistics would be too inexact for bounds."""
    found = []
    for query_id, query in zip(query_ids.tolist(), queries.astype(object), strict=True):
        scores = zip((vectors.astype(object) @ query).tolist(), ids.tolist(), strict=True)
        best = nsmallest(k, ((-score, vec_id) for score, vec_id in scores if vec_id != query_id))
        found += [(query_id, vec_id, max(-GREATEST_SCORE, min(GREATEST_SCORE, -score))) for score, vec_id in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(np.int64)


def _search(k: int):
    def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        levels = []
        for segments in SEGMENTS:
            (query_means, query_spreads), (means, spreads) = _statistics(queries, segments), _statistics(vectors, segments)
            levels.append((np.hstack([query_means, query_spreads]), np.hstack([means, spreads]).T))
        found = []
        for i, query_id in enumerate(query_ids):
            others = np.flatnonzero(ids != query_id)
            bounds = levels[0][0][i] @ levels[0][1][:, others]
            first = others[np.argsort(-bounds, kind="stable")[: 4 * k]]
            reached = np.sort(vectors[first] @ queries[i])[-k:]
            least = reached[0] if len(reached) == k else -np.inf
            for query_side, vector_side in levels:
                bounds = query_side[i] @ vector_side[:, others]
                others = others[bounds >= least - 1 - 1e-9 * abs(least)]
            scores = vectors[others] @ queries[i]
            top = np.lexsort((ids[others], -scores))[:k]
            found.append((np.full(len(top), query_id), ids[others][top], scores[top]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pd.DataFrame({"query_id": columns[0], "vec_id": columns[1], "score": columns[2].astype(np.int64)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                queries = _whole_numbers(row.queries, (len(query_ids), max(1, row.width)), row.large_queries)
                vectors = _whole_numbers(row.vectors, (len(ids), max(1, row.width)), row.large)
                if row.large or row.large_queries:
                    yield _compare_all(k, query_ids, queries, ids, vectors)
                else:
                    yield best(query_ids, queries, ids, vectors)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best scores of each query: ``query_id, rank, vec_id, score``.

    Components are scaled by 256 and rounded down; the score is the inner product
    of these integers. Ties go to the smaller ID, and a row is no candidate for its own
    ID. Rows without an ID, and vectors that are null or hold null or non-finite components
    take no part. Scores beyond 64 bits are returned as the greatest or least that fits. Vectors only meet vectors of as many
    components; empty ones score 0. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    layout = "width long, large boolean, ids binary, vectors binary"
    blocks = saved(rows.select("vec_id", "vector").mapInArrow(_blocks, layout), "vector-blocks")
    asks = rows.where("asks").select("vec_id", "vector")
    asking = saved(asks.repartition(1 + asks.count() // BLOCK).mapInArrow(_blocks, layout), "query-blocks")

    places = max(1, min(PLACES, blocks.count()))
    placed = blocks.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)))
    everywhere = asking.select(
        "width", F.col("large").alias("large_queries"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(places - 1).cast("long"))).alias("place"),
    )
    # Spark's size estimate leaves out the copies, so it would broadcast them all through the driver.
    found = placed.join(everywhere.hint("merge"), ["place", "width"]).mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)
