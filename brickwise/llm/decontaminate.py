"""Find training documents that hold copies of benchmark items, edited ones included.

Every word n-gram of an item is a seed, so any stretch that an edited copy keeps
can find it. A seed found in a document marks a passage about as long as the
item. Passages that hold too few of the item's words to be a copy leave at once,
and for the others Smith-Waterman alignment of the words decides.

Items are worked off in blocks of bounded text. Only a block's items and seeds
are sent to the executors; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.fingerprints import ALPHANUMERIC, Words, chunks, ngrams, split_words
from brickwise.session import ship_package

BLOCK_CHARS = 4_000_000
SEED_WORDS = 3
_SIEVE_BITS = 22


@dataclass
class Seeds:
    """Sorted n-gram fingerprints, and the item and word at which each stands."""

    keys: np.ndarray
    item: np.ndarray
    at: np.ndarray

    def __post_init__(self) -> None:
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.keys >> np.uint64(64 - _SIEVE_BITS)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index in grams, index of a seed) for every seed met; a repeated seed is met each time."""
        maybe = np.flatnonzero(self.sieve[grams >> np.uint64(64 - _SIEVE_BITS)])
        low = np.searchsorted(self.keys, grams[maybe], "left")
        count = np.searchsorted(self.keys, grams[maybe], "right") - low
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(maybe, count), np.repeat(low, count) + step


def _all_seeds(items: Words) -> Seeds:
    starts, grams = ngrams(items, SEED_WORDS)
    order = np.argsort(grams, kind="stable")
    item = items.owners()[starts]
    return Seeds(grams[order], item[order], (starts - items.first[item])[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences, and the passage word where that alignment ends.

    An equal word counts 1, a changed, added or missing one costs 1.
    """
    reach = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(step + reach) - reach  # words of the passage left out
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top - 1
    return best, end


def _passages(start: np.ndarray, length: int, total: int) -> Iterator[tuple[int, int]]:
    """Merge what the seeds point to into passages with room for added words."""
    room = length // 4 + 2
    low, high = None, None
    for s in np.unique(start).tolist():
        a, b = max(0, s - room), min(total, s + length + room)
        if high is not None and a <= high:
            high = b
            continue
        if high is not None:
            yield low, high
        low, high = a, b
    if high is not None:
        yield low, high


def _matches(docs: DataFrame, ids: np.ndarray, items: Words, seeds: Seeds, percent: int, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            starts, grams = ngrams(words, SEED_WORDS)
            gram, seed = seeds.find(grams)
            at = starts[gram]
            doc, item = words.owners()[at], seeds.item[seed]
            start = at - words.first[doc] - seeds.at[seed]
            order = np.lexsort((item, doc))
            doc, item, start = doc[order], item[order], start[order]
            edges = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))))
            found = []
            for a, b in zip(edges, np.append(edges[1:], len(doc))) if len(doc) else ():
                text = words.hashes[words.first[doc[a]] : words.first[doc[a] + 1]]
                target = items.hashes[items.first[item[a]] : items.first[item[a] + 1]]
                needed = max(least, -(-percent * len(target) // 100))
                score, end = max(
                    (
                        (score, low + end)
                        for low, high in _passages(start[a:b], len(target), len(text))
                        if (target[:, None] == text[low:high]).any(1).sum() >= needed  # no alignment scores more
                        for score, end in [align(target, text[low:high])]
                    ),
                    default=(0, 0),
                )
                if score >= least and 100 * score >= percent * len(target):
                    found.append((doc[a], ids[item[a]], score / len(target), end))
            rows = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows[0], pa.int64())),
                    pa.array(rows[1], pa.int64()),
                    pa.array(rows[2], pa.float64()),
                    pa.array(rows[3], pa.int64()),
                ],
                ["doc_id", "item_id", "similarity", "last_word"],
            )

    return docs.mapInArrow(run, "doc_id long, item_id long, similarity double, last_word long")


def benchmark_copies(docs: DataFrame, items: DataFrame, percent: int = 50, least: int = 6) -> DataFrame:
    """Rows (doc_id, item_id, similarity, last_word): the benchmark items that each document holds.

    ``items`` has the columns item_id and text. Words are runs of letters and
    digits, A-Z lower-cased. A document holds an item if the best local alignment
    scores at least ``percent`` hundredths of the item's words, and ``least``;
    similarity is that share, and 1.0 for a whole, unchanged copy. last_word is
    the document's word (from 0) at which the best passage ends.

    Items with fewer than ``least`` words, null or empty ones are held by no
    document, nor do null or empty documents hold any. Repeated rows, of either
    table, each give their own result rows. An empty table gives an empty
    result. Other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = [spark.createDataFrame([], "doc_id long, item_id long, similarity double, last_word long")]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        batch = rows.to_batches()[0]
        words = split_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
        ids = batch.column("item_id").to_numpy(zero_copy_only=False)
        found.append(_matches(docs, ids, words, _all_seeds(words), percent, least))
    return reduce(DataFrame.unionByName, found[1:] or found)
