"""Find passages that documents repeat from earlier ones, word by word.

A passage of ``length`` words that starts at some word is the top of that
word's suffix. Two suffixes that agree on it pass through the same deep
internal node of the corpus's suffix tree. The node is known by the fingerprint
of its path, so trees need no pointers and no copies of the text, and the
least document below each node is a plain aggregate.

Suffixes are dealt out by an anchor, the least fingerprint of a half-length
word sequence within the passage. Equal passages have equal anchors, and
neighbouring suffixes share one, so a first pass over few anchors finds those
that several documents have; only suffixes below these reach the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.fingerprints import Words, chunks, ngrams, sequences, split_words
from brickwise.llm.shared_keys import shared_keys
from brickwise.session import materialize, scratch_path, ship_package


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, by doubling the reach."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _passages(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor and node of every passage of ``length`` words."""
    starts, nodes = ngrams(words, length)
    if not len(starts):
        return starts, nodes, nodes
    half = max(1, length // 2)
    at, grams = ngrams(words, half)
    spread = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    spread[at] = grams
    return starts, _sliding_least(spread, length - half + 1)[starts], nodes


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), words.counts, sequences(words).view(np.int64)],
                ["doc_id", "n_words", "sequence_id"],
            )

    return docs.mapInArrow(run, "doc_id long, n_words long, sequence_id long")


def _shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    def anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(batch.column("text"))
        starts, anchor, _ = _passages(words, length)
        owner = sequences(words)[words.owners()[starts]]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        return anchor[new], owner[new]

    return shared_keys(docs, anchors)


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Rows (anchor, node, doc_id, start) of the suffixes below each document's shared anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            starts, anchor, node = _passages(words, length)
            text = words.owners()[starts]
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            kept = np.zeros(len(starts), bool)
            for i, shared in enumerate(batch.column("anchors")):
                span = slice(first[i], first[i + 1])
                kept[span] = np.isin(anchor[span], shared.values.to_numpy().view(np.uint64))
            ids = batch.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [anchor[kept].view(np.int64), node[kept].view(np.int64), ids[kept], (starts - words.first[text])[kept]],
                ["anchor", "node", "doc_id", "start"],
            )

    return docs.mapInArrow(run, "anchor long, node long, doc_id long, start long")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Where each document repeats passages of at least ``length`` words from earlier documents.

    Words are runs without white space, compared as they are. Returns one row
    (doc_id, n_words, starts) for every row of ``docs`` with a doc_id: ``starts``
    lists, in order, the words (from 0) at which ``length`` words begin that also
    stand, in a row, in a document with a smaller doc_id. It is null if there are
    none, and ``[-1]`` if the whole text is a copy of an earlier document's and
    at least that long, so that every passage of it repeats.

    Null and empty texts have no words and repeat nothing; nor do texts shorter
    than ``length``. Equal passages within one document, and in rows that repeat
    its doc_id, are kept. An empty table gives an empty result. Columns other
    than doc_id and text are not looked at.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = materialize(_word_counts(docs))
    originals = (
        counts.where(F.col("n_words") >= length)
        .groupBy("sequence_id", "n_words")
        .agg(F.min("doc_id").alias("original"))
    )
    anchors = (
        _shared_anchors(docs, length)
        .groupBy(F.col("owner").alias("sequence_id"))
        .agg(F.collect_list("key").alias("anchors"))
        .join(originals, "sequence_id")
        .select(F.col("original").alias("doc_id"), "anchors")
    )
    # Columnar storage keeps an anchor's run of suffixes at little more than their nodes.
    path = scratch_path(docs.sparkSession, "suffixes")
    _suffixes(docs.join(anchors, "doc_id").select("doc_id", "text", "anchors"), length).write.parquet(path)
    suffixes = docs.sparkSession.read.parquet(path)
    first = suffixes.groupBy("anchor", "node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeats = (
        suffixes.join(first.where("first < last"), ["anchor", "node"])
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )
    per_text = originals.join(repeats, F.col("original") == F.col("doc_id"), "left").drop("doc_id")
    return counts.join(per_text, ["sequence_id", "n_words"], "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("doc_id") > F.col("original"), F.array(F.lit(-1).cast("long"))).otherwise(F.col("starts")).alias("starts"),
    )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document's words that no repeated passage covers.

    Returns (doc_id, n_words, n_removed, text): the kept words joined by single
    spaces. See ``repeated_passages`` for what repeats and for odd rows.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = repeated_passages(docs, length).groupBy("doc_id").agg(F.first("starts", ignorenulls=True).alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, text, starts in zip(*(batch.column(c) for c in ("doc_id", "text", "starts"))):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n = len(words)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    if at[0] < 0:
                        words = []
                    else:
                        edges = np.zeros(n + 1, np.int64)
                        edges[at] += 1
                        edges[at + length] -= 1
                        words = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
                rows.append((doc_id.as_py(), n, n - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return (
        docs.join(found, "doc_id", "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
    )
