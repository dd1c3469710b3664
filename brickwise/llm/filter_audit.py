"""How quality filters of a corpus overlap, for every order in which they could run.

Five filters look at whole texts. The last one drops repeats of a text, so
whether a document fails it depends on all others. The corpus is read as a
stream of files. The state of each text is its smallest doc_id so far; when a
smaller one arrives, the counters take back what they said about the earlier
one. After any number of files they are right for what has been read.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import _parse_datatype_string

from brickwise.llm.fingerprints import chunks, split_words, utf8
from brickwise.session import ship_package
from brickwise.streaming.tables import read_batches, write_batch

#: A: short; B: repetitive; C: mostly capitals; D: holds markup signs; E: repeats the text of a smaller doc_id.
FILTERS = "ABCDE"
SIGNS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")

#: Counters: documents by part, failed filters (a bit each) and labels (1: good, 2: toxic).
COUNTER = "part string, fails int, labels int, n long"
_TEXT = "text_key binary, doc_id long, part string, fails int"
#: Copies of one text in one record batch: how many there are, and how many of these have the smallest doc_id.
_COPIES = "bucket long, text_key binary, fails int, part string, labels int, doc_id long, n_least long, n long"
_WHO = ["text_key", "fails", "part", "labels"]


def _distinct_words(hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return np.bincount(owners[new], minlength=texts)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge every text by filters A to D, and replace it by its digest."""
    signs = np.isin(np.arange(256), list(SIGNS))
    for batch in chunks(batches):
        column = batch.column("text")
        words = split_words(column)
        data, rows = utf8(column)

        def per_text(marked: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marked)))[rows])

        distinct = _distinct_words(words.hashes, words.owners(), len(column))
        capitals, points = per_text((data >= ord("A")) & (data <= ord("Z"))), per_text(data & 0xC0 != 0x80)
        failed = [words.counts < 100, 100 * distinct < 80 * words.counts, 100 * capitals > 10 * points, per_text(signs[data]) > 0]
        fails = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
        raw = data.tobytes()
        keys = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(rows, rows[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32())],
            ["text_key", "doc_id", "part", "fails"],
        )


def _copies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add copies up before they meet, so that a text of many documents is a few rows."""
    by = ["bucket", *_WHO]
    for frame in frames:
        least = frame.groupby(by)["doc_id"].transform("min")
        frame = frame.assign(n_least=(frame["doc_id"] == least).astype("int64"), n=1)
        yield frame.groupby(by, as_index=False).agg({"doc_id": "min", "n_least": "sum", "n": "sum"})


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new copies of texts change in the counters.

    The state has the smallest doc_id of each text, with the rows that have it.
    These take part again as rows already counted: what they said is taken back
    if a smaller doc_id has come.
    """
    new = pd.concat([frame.drop(columns="bucket") for frame in frames]).assign(counted=0)
    if state.exists:
        held = pa.ipc.open_stream(state.get[0]).read_pandas()
        new = pd.concat([held.assign(n=held["n_least"], counted=held["n_least"]), new], ignore_index=True)
    is_least = new["doc_id"] == new.groupby("text_key")["doc_id"].transform("min")
    first = new["n_least"].where(is_least, 0)
    rows = new[is_least].groupby([*_WHO, "doc_id"], as_index=False)["n_least"].sum()
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    once = new.assign(n=first - new["counted"])
    again = new.assign(n=new["n"] - first, fails=new["fails"] | REPEATED)
    yield pd.concat([once, again]).groupby(["part", "fails", "labels"], as_index=False)["n"].sum()


def start_counting(docs: DataFrame, labels: DataFrame, table: str, checkpoint: str, buckets: int = 1024) -> StreamingQuery:
    """Start the stream that keeps the counters in ``table`` right for all documents read so far.

    ``docs`` is a stream with doc_id, text and lang, ``labels`` a table with doc_id,
    quality and toxic. Started again with the same folders and ``buckets`` it goes on
    where it stopped. Texts are dealt into buckets, each with one state of about 40
    bytes a text; some ten thousand texts in each are a good number.

    Null texts are empty, and a null lang is the part ''. Rows that repeat a doc_id
    are counted each and don't make each other repeats. Rows without doc_id are left
    out. Of several labels of a doc_id, any 1 counts. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), part, "text").mapInArrow(_measured, _TEXT)
    flags = F.bit_or(F.when(F.col("quality") == 1, 1).otherwise(0).bitwiseOR(F.when(F.col("toxic") == 1, 2).otherwise(0)))
    known = labels.groupBy(F.col("doc_id").cast("long")).agg(flags.alias("labels"))
    copies = texts.join(known, "doc_id", "left").fillna(0, ["labels"]).withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
    changes = (
        copies.mapInPandas(_copies, _COPIES)
        .groupBy("bucket")
        .applyInPandasWithState(_changes, COUNTER, "texts binary", "append", GroupStateTimeout.NoTimeout)
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("part", "fails", "labels").agg(F.sum("n").alias("n")), table, batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(add)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def counters(spark: SparkSession, table: str) -> DataFrame:
    """Documents by part, failed filters and labels, as of the last finished micro-batch."""
    rows = read_batches(spark, table, _parse_datatype_string(COUNTER))
    return rows.groupBy("part", "fails", "labels").agg(F.sum("n").alias("n")).where("n != 0")


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from the counters alone.

    Returns one row per part, filter_order and step (from 1): documents kept after
    the step, removed by it, redundant (failing its filter, but gone before) and
    unique_fails (failing no other filter); good_lost and toxic_lost count labels among
    the removed; shapley is what its filter removes over all orders together.
    """
    steps, weights = [], {size: math.factorial(len(FILTERS)) // size for size in range(1, len(FILTERS) + 1)}
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append((len(steps), "".join(order), step, 1 << FILTERS.index(name), before))
            before |= steps[-1][3]
    table = counts.sparkSession.createDataFrame(steps, "i int, filter_order string, step int, own int, before int")
    fails, own, before, n = (F.col(c) for c in ("fails", "own", "before", "n"))
    failing = fails.bitwiseAND(own) != 0
    gone = fails.bitwiseAND(before) != 0
    share = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.bit_count(fails))
    figures = {
        "kept": ~failing & ~gone,
        "removed": failing & ~gone,
        "redundant": failing & gone,
        "unique_fails": fails == own,
        "good_lost": failing & ~gone & (F.col("labels").bitwiseAND(1) != 0),
        "toxic_lost": failing & ~gone & (F.col("labels").bitwiseAND(2) != 0),
    }
    spread = counts.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(table), "i")
    return spread.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.when(what, n).otherwise(0)).alias(name) for name, what in figures.items()],
        F.sum(F.when(failing, n * share).otherwise(0)).alias("shapley"),
    )
