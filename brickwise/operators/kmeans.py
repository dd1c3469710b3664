"""K-Means for many starts and cluster counts at once.

Fits are short next to the cost of reading the vectors, so every pass moves the
centres of all starts that still change. Starts are seeded by k-means++: the next
centre is drawn with a chance in proportion to the squared distance from the
nearest one so far. The draw is a race in which each vector gets a time from a
hash of its id, so one pass finds the winner for all starts, wherever rows lie.

Over many rows most passes go over group means instead, which stand for all rows at
a small part of the cost. From where the starts come to rest there, passes over the
rows themselves bring each of them to its end. Starts that have met go on as one.

The passes are many and short, so they run over packed blocks as an RDD, which
spares each of them the planning of a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.session import ship_package

BLOCK_ROWS = 4096
# Group means that stand for a block, and the number of rows above which they are used.
BLOCK_MEANS = 64
MANY_ROWS = 16 * BLOCK_ROWS


def vector_blocks(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Rows (ids, flags, bits, rows) of packed id hashes and vectors, spread over the cluster's cores.

    Columns that hold only 0 and 1 in a block take a bit a row (``bits``); ``flags`` says which.
    """
    spark = vectors.sparkSession
    parts = min(spark.sparkContext.defaultParallelism, 1 + vectors.count() // BLOCK_ROWS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, rows = (batch.column(c).slice(at, BLOCK_ROWS) for c in ("id", "x"))
                x = rows.flatten().to_numpy().reshape(len(ids), -1)
                flags = ((x == 0) | (x == 1)).all(axis=0)
                packed = ids.to_numpy(), flags, np.packbits(x[:, flags] == 1, axis=1), x[:, ~flags]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in packed], ["ids", "flags", "bits", "rows"])

    slim = vectors.select(F.xxhash64("client_id").alias("id"), features_col).repartition(parts, "id")
    return slim.select("id", vector_to_array(features_col).alias("x")).mapInArrow(
        pack, "ids binary, flags binary, bits binary, rows binary"
    )


def unpacked(block: Row) -> tuple[np.ndarray, np.ndarray]:
    """The id hashes and the matrix of vectors of a block."""
    ids, flags = np.frombuffer(block.ids, np.uint64), np.frombuffer(block.flags, bool)
    rows, n = np.empty((len(ids), len(flags))), int(flags.sum())
    bits = np.unpackbits(np.frombuffer(block.bits, np.uint8).reshape(len(ids), -(-n // 8)), axis=1, count=n)
    values = np.frombuffer(block.rows, np.float64).reshape(len(ids), len(flags) - n)
    # Neighbouring columns of a kind are copied together, which takes a tenth of the time of single ones.
    starts = np.flatnonzero(np.r_[True, flags[1:] != flags[:-1]])
    for a, b in zip(starts, [*starts[1:], len(flags)]):
        before = int(flags[:a].sum())
        rows[:, a:b] = bits[:, before : before + b - a] if flags[a] else values[:, a - before : b - before]
    return ids, rows


def _weighted(block: Row) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a block, each with the weight 1."""
    _, rows = unpacked(block)
    return np.ones(len(rows)), rows


def _group_means(points: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a block summed up around ``BLOCK_MEANS`` of them, as sizes and means."""
    _, rows = points
    pivots = np.unique(rows[:: -(-len(rows) // BLOCK_MEANS)], axis=0)
    nearest = squared_distances(rows, pivots).argmin(axis=1)
    member = np.zeros((len(rows), len(pivots)))
    member[np.arange(len(rows)), nearest] = 1
    sizes = member.sum(axis=0)
    some = sizes > 0
    return sizes[some], (member.T @ rows)[some] / sizes[some, None]


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    distances = rows @ (-2 * centres.T)
    distances += (rows * rows).sum(1)[:, None]
    distances += (centres * centres).sum(1)
    return np.maximum(distances, 0, out=distances)


def _nearest(distances: np.ndarray) -> np.ndarray:
    """The first row with the least value of each column; quick for few rows."""
    least, nearest = distances[0].copy(), np.zeros(distances.shape[1], np.int64)
    for i, row in enumerate(distances[1:], 1):
        nearest[row < least] = i
        np.minimum(least, row, out=least)
    return nearest


def _arrivals(ids: np.ndarray, draw: int) -> np.ndarray:
    """Exponentially distributed times, the same for an id in every run."""
    x = ids + np.array(draw + 1, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return -np.log(((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)


def add_up(parts: RDD, add: Callable):
    """Add up parts of a fixed size; many of them are first added on the executors."""
    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= 64 else 2)


def _next_centres(blocks: RDD, centres: np.ndarray, seed: int) -> np.ndarray:
    """One more centre for each start; ``centres`` has the shape (starts, centres so far, columns)."""
    chosen = centres.shape[1]

    def race(block: Row) -> list[tuple[float, bytes]]:
        ids, rows = unpacked(block)
        first = []
        if chosen:
            every = squared_distances(rows, centres.reshape(-1, rows.shape[1]))
            nearest = every.reshape(len(rows), -1, chosen).min(axis=2)
        for start in range(len(centres)):
            times = _arrivals(ids, (seed + start) * 1000 + chosen)
            if chosen:
                with np.errstate(divide="ignore"):
                    times = times / nearest[:, start]
            at = int(np.argmin(times))
            first.append((float(times[at]), rows[at].tobytes()))
        return first

    won = add_up(blocks.map(race), lambda a, b: [min(x, y) for x, y in zip(a, b)])
    return np.concatenate([centres, np.stack([np.frombuffer(x, np.float64) for _, x in won])[:, None]], axis=1)


def _moved(points: RDD, fits: list[np.ndarray]) -> tuple[list[np.ndarray], list[float]]:
    """The means of the weighted vectors nearest to each centre, and each fit's cost before the move."""
    every, bounds = np.concatenate(fits), np.cumsum([0, *map(len, fits)])

    def add(some: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Per centre: the sum of its vectors, their weight and their cost."""
        weights, rows = some
        distances = np.ascontiguousarray(squared_distances(rows, every).T)
        member, line = np.zeros(distances.shape), np.arange(len(rows))
        for a, b in zip(bounds, bounds[1:]):
            member[_nearest(distances[a:b]) + a, line] = weights
        return np.column_stack([member @ rows, member.sum(axis=1), np.einsum("ij,ij->i", member, distances)])

    sums = add_up(points.map(add), np.add)
    n = sums[:, -2:-1]
    means = np.where(n > 0, sums[:, :-2] / np.maximum(n, 1), every)
    return [means[a:b] for a, b in zip(bounds, bounds[1:])], np.add.reduceat(sums[:, -1], bounds[:-1]).tolist()


def _settled(points: RDD, fits: dict[tuple[int, int], np.ndarray], max_iter: int) -> tuple[dict, dict]:
    """The fits once their centres stay where they are, and the cost of each."""
    fits, costs, moving = dict(fits), {}, list(fits)
    for _ in range(max_iter):
        moved, cost = _moved(points, [fits[f] for f in moving])
        costs |= zip(moving, cost)
        still = [f for f, new in zip(moving, moved) if np.abs(new - fits[f]).max() > 1e-9]
        fits |= zip(moving, moved)
        moving = still
        if not moving:
            break
    return fits, costs


def _different(fits: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """One of each set of fits with the same centres, whatever their order."""
    kept = {}
    for f, centres in fits.items():
        rounded = np.round(centres, 6) + 0.0
        kept.setdefault((f[0], rounded[np.lexsort(rounded.T[::-1])].tobytes()), f)
    return {f: fits[f] for f in kept.values()}


def model_of(spark: SparkSession, centres: np.ndarray, features_col: str, prediction_col: str) -> KMeansModel:
    """An MLlib model with these centres, which can be stored and loaded like any other."""
    context = spark.sparkContext
    jvm = context._jvm
    points = context._gateway.new_array(jvm.org.apache.spark.mllib.linalg.Vector, len(centres))
    for i, centre in enumerate(centres):
        points[i] = jvm.org.apache.spark.mllib.linalg.Vectors.fromML(_py2java(context, Vectors.dense(centre)))
    fitted = jvm.org.apache.spark.mllib.clustering.KMeansModel(points)
    model = KMeansModel(jvm.org.apache.spark.ml.clustering.KMeansModel(f"kmeans_{len(centres)}", fitted))
    model._resetUid(model._java_obj.uid())
    model._set(k=len(centres))
    return model.setFeaturesCol(features_col).setPredictionCol(prediction_col)


def fit_all(
    vectors: DataFrame,
    starts: dict[int, int],
    seed: int = config.SEED,
    max_iter: int = config.KMEANS_MAX_ITER,
    features_col: str = "features",
    prediction_col: str = "cluster",
    many_rows: int = MANY_ROWS,
) -> dict[int, KMeansModel]:
    """The best fit for each k in ``starts``, which says how many starts each gets.

    Rows need a client_id and a vector. A start stops when its centres stay where
    they are over all rows; the lowest sum of squared distances wins. Above ``many_rows``
    rows, starts first settle over group means. Clusters are numbered in the order of
    their centres.
    With fewer different vectors than k, some clusters stay empty.
    """
    ship_package(vectors.sparkSession)
    blocks = vector_blocks(vectors, features_col).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = np.zeros((max(starts.values()), 0, len(vectors.first()[features_col])))
        for _ in range(max(starts)):
            seeds = _next_centres(blocks, seeds, seed)
        fits = {(k, start): seeds[start, :k] for k, n in starts.items() for start in range(n)}
        points = blocks.map(_weighted)
        if vectors.count() > many_rows:
            means = points.map(_group_means).persist(StorageLevel.MEMORY_AND_DISK)
            fits = _different(_settled(means, fits, max_iter)[0])
            means.unpersist()
        fits, costs = _settled(points, fits, max_iter)
    finally:
        blocks.unpersist()
    best = {k: min((f for f in fits if f[0] == k), key=costs.get) for k in starts}
    ordered = {k: fits[f][np.lexsort(fits[f].T[::-1])] for k, f in best.items()}
    return {k: model_of(vectors.sparkSession, centres, features_col, prediction_col) for k, centres in ordered.items()}
