"""The prefix trie of a table of conversations: which openings they share, and what sharing saves.

A prefix is known by a 128-bit fingerprint of its turns. Most prefixes belong
to one conversation only, and once a prefix does, so do all longer ones. A
count-min sketch over all fingerprints never counts too low, so an estimate of
one proves that. The nodes below such a prefix are written where they are;
only the rest is grouped across conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwise.llm.shared_keys import partition_count
from brickwise.session import ship_package, stored

#: The sketch has four cells a prefix, and at most this many in each of its two rows (8 MB of bits).
MOST_CELLS = 1 << 25
SLICES = 64
NODE = ["depth", "a", "b"]
_EMPTY = hashlib.sha256(b"").hexdigest()
_CELLS = pa.schema([("slice", pa.int32()), ("cells", pa.binary())])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the fingerprint (a, b) of all turns so far, and of those before it (up_a, up_b)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(7), role, text).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"one": F.xxhash64("depth", "one"), "two": F.xxhash64("two", "depth")})
    found = placed.select(
        "conv_id",
        "depth",
        F.count(F.lit(1)).over(whole).alias("turns"),
        F.bit_xor("one").over(so_far).alias("a"),
        F.bit_xor("two").over(so_far).alias("b"),
        "one",
        "two",
        (F.sum("words").over(so_far) - F.col("words")).alias("words_before"),
        F.sum("words").over(whole).alias("all_words"),
    )
    up = {"up_a": F.col("a").bitwiseXOR(F.col("one")), "up_b": F.col("b").bitwiseXOR(F.col("two"))}
    return found.withColumns(up).drop("one", "two")


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy().view(np.uint64)


def _repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The sketch, packed to one bit a cell: whether it counts at least two."""
    slice_size = 2 * cells // SLICES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate([_numbers(batch, "a") % cells, _numbers(batch, "b") % cells + cells])
            cell, n = np.unique(both.astype(np.int64), return_counts=True)
            cuts = np.searchsorted(cell, np.arange(SLICES + 1) * slice_size)
            marked = (cell % slice_size * 2 + (n > 1)).astype(np.uint32)
            rows = [{"slice": i, "cells": marked[x:y].tobytes()} for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
            yield pa.RecordBatch.from_pylist(rows, schema=_CELLS)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, cell in zip(batch.column("slice").to_pylist(), batch.column("cells").to_pylist()):
                marked = np.frombuffer(cell, np.uint32)
                counts = sums.setdefault(i, np.zeros(slice_size, np.uint8))
                counts[marked >> 1] = np.minimum(2, counts[marked >> 1] + 1 + (marked & 1))
        rows = [{"slice": i, "cells": np.packbits(counts > 1).tobytes()} for i, counts in sums.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=_CELLS)

    kind = "slice int, cells binary"
    sketch = np.zeros((SLICES, slice_size // 8), np.uint8)
    for row in prefixes.select("a", "b").mapInArrow(counted, kind).repartition("slice").mapInArrow(added, kind).collect():
        sketch[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return sketch.ravel()


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``shared`` and ``up_shared``: whether a prefix, and the one above it, may have several conversations."""
    cells = min(MOST_CELLS, 1 << max(16, (4 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(_repeated_cells(prefixes, cells))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value

        def several(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at = (a % cells).astype(np.int64), (b % cells).astype(np.int64) + cells
            one, two = (bits[x >> 3] >> (7 - (x & 7)).astype(np.uint8) & 1 for x in at)
            return (one & two).astype(bool)

        for batch in batches:
            own = several(_numbers(batch, "a"), _numbers(batch, "b"))
            up = several(_numbers(batch, "up_a"), _numbers(batch, "up_b")) | (batch.column("depth").to_numpy() == 1)
            yield batch.append_column("shared", pa.array(own)).append_column("up_shared", pa.array(up))

    kind = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(screen, f"{kind}, shared boolean, up_shared boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node, in order.

    The ids are sorted by ranges, so the many copies of one conversation lie in
    several partitions; each writes its share as one text per record batch. The
    hash itself has to read a node's texts one after another.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            new = np.ones(len(ids), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            starts = np.flatnonzero(new)
            texts = [",".join(map(str, part)) for part in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                ["a", "b", "conv_id", "ids"],
            )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    key = ["a", "b", "conv_id"]
    texts = ends.select(key).repartitionByRange(partition_count(ends), *key).sortWithinPartitions(*key)
    texts = texts.mapInArrow(joined, "a long, b long, conv_id long, ids string")
    return texts.repartition("a", "b").sortWithinPartitions(*key).mapInArrow(hashed, "a long, b long, digest string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "digest"])


def _shared_nodes(routes: DataFrame) -> DataFrame:
    """Exact figures of every node that ``routes`` passes.

    A conversation stands for the nodes of which it is the smallest member.
    Those are the end of its route, from some depth on, so that depth says for
    every node above whether a child, a leaf or repeated words begin there.
    """
    nodes = routes.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n"),
        F.max("turns").alias("longest"),
        F.min("words_before").alias("words_before"),
        F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"),
    )
    heads = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "up_a", "up_b")).alias("top"),
        F.min("words_before").alias("own_from"),
        F.bool_or((F.col("n") == 1) | (F.col("longest") == F.col("depth"))).alias("leaf"),
    )
    ends = F.col("turns") == F.col("depth")
    repeated = F.coalesce("own_from", "all_words") - F.col("words_before")
    return (
        routes.join(heads, "conv_id", "left")
        .groupBy(NODE)
        .agg(
            F.min(F.struct("conv_id", "top")).alias("least"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if((F.col("top.depth") <= F.col("depth") + 1) & ~ends).alias("n_children"),
            F.count_if("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.lit(0), repeated)).alias("saved_tokens"),
            F.count_if(ends).alias("n_ends"),
            F.min(F.when(ends, F.col("conv_id"))).alias("end"),
        )
        .select(F.col("least.conv_id").alias("conv_id"), "*", "least.top")
        .drop("least")
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Nodes with a thousandth of all nodes as children, fewer than 1,000, are sent to every task."""
    above = nodes.select(
        F.col("a").alias("up_a"),
        F.col("b").alias("up_b"),
        (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
        "n_children",
    )
    busy = F.col("n_children") * 1000 > nodes.count()
    key = ["up_a", "up_b", "depth"]
    own = nodes.where("top.depth < depth or depth = 0")
    asking = nodes.where("top.depth = depth and depth > 0").withColumns({"up_a": F.col("top.up_a"), "up_b": F.col("top.up_b")})
    few = F.broadcast(above.where(busy).drop("n_children"))
    rest = asking.join(few.select(key), key, "left_anti").join(above.where(~busy).drop("n_children"), key)
    found = asking.join(few, key).unionByName(rest).drop("up_a", "up_b")
    return own.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).unionByName(found)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, as a node of their trie.

    ``turns`` has conv_id, turn, role and text. A node of depth d is a sequence
    of d turns with which at least one conversation begins; the root has depth 0
    and all conversations. ``conversations`` may name further ones by conv_id,
    which then have no turns. Returns one row per node:

    - conv_id, depth: the smallest conversation that begins so, and the number of turns
    - parent_conv_id: conv_id of the node above, null for the root
    - n_convs, n_children, n_leaves: conversations, nodes right below, and nodes
      without children in the subtree (the node itself included)
    - saved_tokens: words that need not be processed again in the subtree if every
      node is processed once instead of once per conversation
    - ends_sha256: SHA-256 of the conv_ids that end here, ascending, with commas between

    Null roles and texts are empty; a null turn comes first, and turns of the same
    number are ordered by a fingerprint of role and text. Repeated rows are
    repeated turns. Rows without conv_id take no part. Without conversations the
    result is empty. Other columns are not looked at. One task orders the turns of a
    conversation, as rows of about 50 bytes that can spill. With more prefixes than
    the sketch can tell apart, more of them are grouped exactly, and the result is
    the same.
    """
    ship_package(turns.sparkSession)
    prefixes = _screened(stored(_prefixes(turns), "prefixes"))
    zero = F.lit(0).cast("long")
    starts = prefixes.where("turns = depth").select("conv_id", "turns", "all_words")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        silent = silent.join(starts, "conv_id", "left_anti")
        starts = starts.unionByName(silent.withColumns({"turns": zero, "all_words": zero}))
    root = dict.fromkeys([*NODE, "up_a", "up_b", "words_before"], zero)
    root |= dict.fromkeys(["shared", "up_shared"], F.lit(True))
    routes = stored(prefixes.where("up_shared").unionByName(starts.withColumns(root)).drop("up_shared"), "routes")

    nodes = _with_parents(stored(_shared_nodes(routes), "trie_nodes"))
    digests = _end_digests(routes.where("turns = depth and shared"))
    one_end = F.when(F.col("n_ends") == 1, F.sha2(F.col("end").cast("string"), 256)).otherwise(_EMPTY)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    exact = nodes.join(digests, ["a", "b"], "left").select(*columns, F.coalesce("digest", one_end).alias("ends_sha256"))

    last = F.col("turns") == F.col("depth")
    one = F.lit(1).cast("long")
    tails = prefixes.where("not up_shared").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"),
        F.when(last, zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"),
        zero.alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_EMPTY).alias("ends_sha256"),
    )
    return exact.unionByName(tails)
