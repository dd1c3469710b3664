"""Find the keys that several owners have in common, over packed key blocks.

Corpora have billions of n-grams, nearly all of which occur in one document.
Shipping each as a row would cost far more than its eight bytes, so map tasks
send (keys, owners) blocks, one per target partition, and each partition sorts
its share of the key space in array memory and returns only the common keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brickwise.llm.fingerprints import chunks

PENDING_KEYS = 1 << 20
_BLOCK = "part int, keys binary, owners binary"
_BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])

Extract = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def partition_count(df: DataFrame) -> int:
    """Partitions for work in proportion to df: as many as its scan has, or the session's setting."""
    conf = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(conf, df.rdd.getNumPartitions())


def _distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[fresh], owners[fresh]


def shared_keys(docs: DataFrame, extract: Extract) -> DataFrame:
    """Rows (key, owner, owners) for every key that at least two owners have.

    ``extract`` turns a record batch of ``docs`` (with a text column) into equally
    long uint64 arrays of keys and owners; repeats count once. ``owners`` is the
    number of different owners of the key. Each key is judged in one partition,
    where an owner costs 16 bytes.
    """
    parts = partition_count(docs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, owners = _distinct(*(np.concatenate(x) for x in zip(*pending)))
            cuts = np.searchsorted(keys, [(i << 64) // parts for i in range(1, parts)])
            edges = [0, *cuts.tolist(), len(keys)]
            rows = [
                {"part": i, "keys": keys[a:b].tobytes(), "owners": owners[a:b].tobytes()}
                for i, (a, b) in enumerate(zip(edges, edges[1:]))
                if a < b
            ]
            pending.clear()
            return pa.RecordBatch.from_pylist(rows, schema=_BLOCK_SCHEMA)

        for batch in chunks(batches):
            pending.append(extract(batch))
            if sum(len(k) for k, _ in pending) >= PENDING_KEYS:
                yield flush()
        if pending:
            yield flush()

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [
            (np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(o.as_buffer(), np.uint64))
            for b in batches
            for k, o in zip(b.column("keys"), b.column("owners"))
        ]
        if not got:
            return
        keys, owners = _distinct(*(np.concatenate(x) for x in zip(*got)))
        got.clear()
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        per_row = np.repeat(sizes, sizes)
        several = per_row > 1
        keys, owners, per_row = keys[several], owners[several], per_row[several]
        for a in range(0, len(keys), PENDING_KEYS):
            cut = slice(a, a + PENDING_KEYS)
            yield pa.RecordBatch.from_arrays(
                [keys[cut].view(np.int64), owners[cut].view(np.int64), per_row[cut].astype(np.int64)],
                ["key", "owner", "owners"],
            )

    packed = docs.mapInArrow(blocks, _BLOCK).repartitionById(parts, "part")
    return packed.mapInArrow(common, "key long, owner long, owners long")
