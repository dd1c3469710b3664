"""Exact top-k search by inner product over integer vectors.

Queries and candidates are packed into blocks of bounded size, and every query
block meets every candidate block. There, scores add up term by term: each
component's postings are weighted and added to dense score arrays, from which a
partition picks the best. A task keeps only its best k per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwise.session import materialize, ship_package

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
_TILE = 64


def _matrix(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; shorter vectors are filled up with zeros."""
    rows = block.values
    ids, vectors = rows.field("id").to_numpy(), rows.field("vector")
    sizes = vectors.value_lengths().to_numpy()
    dense = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    dense[np.arange(dense.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], dense[order]


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all candidates, one component's postings at a time."""
    terms = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :terms], candidates[:, :terms]
    most = sum(float(a) * float(b) for a, b in zip(abs(queries).max(0, initial=0), abs(candidates).max(0, initial=0)))
    kind = np.int32 if most < 2**31 else np.int64
    total = np.zeros((len(queries), len(candidates)), kind)
    weights, postings = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    for low in range(0, len(queries), _TILE):
        tile = total[low : low + _TILE]
        for weight, posting in zip(weights[low : low + _TILE].T, postings):
            met = np.flatnonzero(posting)
            if 4 * len(met) < len(posting):
                tile[:, met] += weight[:, None] * posting[met]
            else:
                tile += weight[:, None] * posting
    return total


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores; of equal ones, the first."""
    if len(score) <= k:
        return np.arange(len(score))
    least = np.partition(score, len(score) - k)[len(score) - k]
    above = np.flatnonzero(score > least)
    return np.concatenate((above, np.flatnonzero(score == least)[: k - len(above)]))


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    ``vectors`` has the columns id (long) and vector (array of long); ``is_query``
    is a condition on them that picks the queries. Every other row is a
    candidate. Returns (query_id, rank, id, score), with rank from 1 and ties to
    the smaller id; all candidates, if there are fewer than k.

    Rows with a null id, a null vector or a null component take no part. Of rows
    that repeat an id the least vector counts. Missing components of a shorter
    vector are zero. An empty table, or one row alone, gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = vectors.where("id is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    rows = materialize(known.groupBy("id").agg(F.min("vector").alias("vector")))
    n, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()

    def packed(some: DataFrame, blocks: int, name: str) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(blocks))
        return some.groupBy(place.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "vector")).alias(name))

    blocks = max(1, -(-n // CANDIDATE_BLOCK))
    queries = packed(rows.where(is_query), max(1, -(-asked // QUERY_BLOCK)), "queries")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    pairs = queries.withColumn("candidates_block", every).join(packed(rows, blocks, "candidates"), "candidates_block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for asked, offered in zip(batch.column("queries"), batch.column("candidates")):
                (query_ids, weights), (ids, values) = _matrix(asked), _matrix(offered)
                for query, score in zip(query_ids.tolist(), scores(weights, values)):
                    at = _best(score, k + 1)
                    at = at[ids[at] != query]
                    old_ids, old = best.get(query, (ids[:0], np.zeros(0, np.int64)))
                    new_ids, new = np.concatenate((old_ids, ids[at])), np.concatenate((old, score[at]))
                    order = np.lexsort((new_ids, -new))[:k]
                    best[query] = new_ids[order], new[order]
        for query, (ids, found) in best.items():
            yield pa.RecordBatch.from_arrays([np.full(len(ids), query), ids, found], ["query_id", "id", "score"])

    found = pairs.select("queries", "candidates").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
