"""Perplexity of documents under an interpolated, modified Kneser-Ney n-gram model of the corpus.

Documents are encoded once, in blocks of about a million words: the block's
words, its different n-grams as places in the list of shorter ones, and which
of them each document has. From then on only fingerprints of different n-grams
travel. They are dealt into shards by their leading bits. A shard adds up what
the blocks counted, keeps the model's share as sorted arrays in a mapped
scratch file, and tells each block the totals of its own n-grams.

The counts of shorter n-grams build on those of longer ones, so the orders are
taken from the longest down. One block is told that it owns an n-gram, and it
alone reports it to the next order. No word, however frequent, makes a shard
or task larger, as each block sends it once.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.fingerprints import chunks, mix, split_words
from brickwise.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from brickwise.session import ship_package, stored

BLOCK_WORDS = 1 << 20
SHARD_GRAMS = 1 << 20
#: Bits by which fingerprints of n-grams are longer than their number needs: one in a million is mistaken for another.
SPARE_BITS = 20
_BEGIN, _END = mix(np.array([1, 2], np.uint64))

#: Figures of an n-gram: its count (of different words before it, for all but the longest); as a context, the sum of
#: counts after it and how many of these are 1, 2 and more; and for words how often they occur.
COUNT, AFTER, ONES, TWOS, MORE, OCCURS = range(6)
#: Sums over a shard: n-grams with a count of 1, 2, 3 and 4; all with one; all counts; different words; words.
_SUMS = 8
_BLOCK = (
    "block long, sizes array<long>, doc_ids array<long>, training array<boolean>, "
    "words binary, grams array<binary>, counts binary, uses binary"
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("sizes", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
        ("training", pa.list_(pa.bool_())),
        ("words", pa.binary()),
        ("grams", pa.list_(pa.binary())),
        ("counts", pa.binary()),
        ("uses", pa.binary()),
    ]
)
_PIECE = "shard long, block long, grams binary, figures array<binary>"
_SCORES = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_ANSWER = "shard long, block long, figures array<binary>, sums array<long>"


@dataclass
class Grams:
    """The different n-grams of one length in a block, as places in the lists of shorter ones.

    ``context`` lacks the last word, ``suffix`` the first.
    """

    word: np.ndarray
    prints: np.ndarray
    context: np.ndarray | None = None
    suffix: np.ndarray | None = None


def _orders(words: np.ndarray, grams: list[np.ndarray]) -> list[Grams]:
    size = len(words)
    found = [Grams(np.arange(size), words)]
    for i, codes in enumerate(grams):
        context, word = np.divmod(codes.astype(np.int64), size)
        suffix = np.searchsorted(grams[i - 1], (found[-1].suffix[context] * size + word).astype(np.uint64)) if i else word
        found.append(Grams(word, mix(found[-1].prints[context] * np.uint64(0x9E3779B97F4A7C15) + words[word]), context, suffix))
    return found


def _encoded(docs: DataFrame, order: int) -> DataFrame:
    def block(number: int, pending: list[tuple]) -> pa.RecordBatch:
        hashes, counts, ids, training = (np.concatenate(x) if i < 2 else sum(x, []) for i, x in enumerate(zip(*pending)))
        starts = np.concatenate(([0], np.cumsum(counts + 2)))
        owner = np.repeat(np.arange(len(counts)), counts + 2)
        tokens = np.full(starts[-1], _END, np.uint64)
        tokens[starts[:-1]] = _BEGIN
        tokens[np.arange(len(hashes)) + 2 * np.repeat(np.arange(len(counts)), counts) + 1] = hashes
        before = np.arange(len(tokens)) - 1
        before[starts[:-1]] = starts[:-1]

        words, word = np.unique(tokens, return_inverse=True)
        grams, place = [], word
        for _ in range(order - 1):
            codes, place = np.unique(place[before] * len(words) + word, return_inverse=True)
            grams.append(codes)
        scored = np.ones(len(tokens), bool)
        scored[starts[:-1]] = False
        learned = np.repeat(np.array(training, bool), counts + 2) & scored
        row = {
            "block": number,
            "sizes": [len(words), *map(len, grams)],
            "doc_ids": ids,
            "training": training,
            "words": pack_sorted(words),
            "grams": [pack_sorted(codes) for codes in grams],
            "counts": pack(np.bincount(place[learned], minlength=len(grams[-1] if grams else words))),
            "uses": pack_sorted(np.sort((owner[scored] << 32) + place[scored])),
        }
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pending, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in chunks(batches):
            words = split_words(batch.column("text"), fold_case=True)
            pending.append((words.hashes, words.counts, batch.column("doc_id").to_pylist(), batch.column("training").to_pylist()))
            size += len(words.hashes) + batch.num_rows
            if size >= BLOCK_WORDS:
                yield block(number, pending)
                number, pending, size = number + 1, [], 0
        if pending:
            yield block(number, pending)

    return docs.mapInArrow(encode, _BLOCK)


@dataclass
class Shards:
    """How n-grams of one length are dealt out: the bits of a fingerprint, and those of them that name the shard."""

    bits: int
    leading: int

    @classmethod
    def of(cls, grams: int, exact: bool) -> Shards:
        leading = max(0, (grams // SHARD_GRAMS).bit_length())
        return cls(64 if exact else min(64, grams.bit_length() + SPARE_BITS), leading)

    def sort(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the shortened fingerprints, and these in order."""
        short = prints >> np.uint64(64 - self.bits)
        order = np.argsort(short, kind="stable")
        return order, short[order]

    def cuts(self, prints: np.ndarray) -> np.ndarray:
        bounds = [i << (self.bits - self.leading) for i in range(1, 1 << self.leading)]
        return np.concatenate(([0], np.searchsorted(prints, np.array(bounds, np.uint64)), [len(prints)])).astype(np.int64)


class Block:
    """One encoded block with the answers it has so far."""

    def __init__(self, row: dict, shards: dict[int, Shards]):
        self.row, self.shards = row, shards
        self.orders = _orders(unpack_sorted(row["words"]), [unpack_sorted(g) for g in row["grams"]])
        self.counts = unpack(row["counts"]).astype(np.int64)

    def answers(self, n: int) -> np.ndarray:
        """Figures of the n-grams over all blocks, and in a last line whether this block owns them."""
        order, _ = self.shards[n].sort(self.orders[n - 1].prints)
        totals = np.zeros((OCCURS + 2, len(order)), np.int64)
        for total, parts in zip(totals, zip(*(a["figures"] for a in self.row[f"answers_{n}"]))):
            found = np.concatenate([unpack(p) for p in parts])
            if found.any():
                total[order] = found
        return totals

    def figures(self, n: int) -> np.ndarray:
        """What this block has to report about its n-grams."""
        size = len(self.orders[n - 1].word)
        found = np.zeros((OCCURS + 1, size), np.int64)
        if n == len(self.orders):
            found[COUNT] = self.counts
        else:
            longer, above = self.orders[n], self.answers(n + 1)
            own = above[-1] > 0
            count, context = above[COUNT][own], longer.context[own]
            found[COUNT] = np.bincount(longer.suffix[own], minlength=size)
            found[AFTER] = np.bincount(context, weights=count, minlength=size)
            for line, chosen in ((ONES, count == 1), (TWOS, count == 2), (MORE, count > 2)):
                found[line] = np.bincount(context[chosen], minlength=size)
        if n == 1:
            found[OCCURS] = np.bincount(self.orders[-1].word, weights=self.counts, minlength=size)
        return found


def _pieces(blocks: DataFrame, n: int, shards: dict[int, Shards]) -> DataFrame:
    """What every block reports to every shard."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, shards)
            order, prints = shards[n].sort(block.orders[n - 1].prints)
            figures, cuts = [line[order] if line.any() else line for line in block.figures(n)], shards[n].cuts(prints)
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    columns = [shard], [row["block"]], [pack_sorted(prints[a:b])], [[pack(line[a:b]) for line in figures]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "block", "grams", "figures"])

    return blocks.mapInArrow(report, _PIECE)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array in a scratch file that has no name and goes with the worker's last use of it."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


def _answer(pieces: pa.Table) -> pa.Table:
    """Add up one shard, and answer each block."""
    shard, blocks = pieces["shard"][0].as_py(), pieces["block"].to_pylist()
    asked = [unpack_sorted(g.as_py()) for g in pieces["grams"]]
    figures = [np.concatenate([unpack(f) for f in line]).astype(np.int64) for line in zip(*pieces["figures"].to_pylist())]
    every = np.concatenate(asked)
    used = [i for i, line in enumerate(figures) if line.any()]
    known = np.zeros(len(every), bool)
    for i in used:
        known |= figures[i] > 0
    grams, place = np.unique(every[known], return_inverse=True)
    totals = np.zeros((OCCURS + 1, len(grams)), np.int64)
    for i in used:
        totals[i] = np.bincount(place, weights=figures[i][known], minlength=len(grams))
    counted = np.flatnonzero(figures[COUNT])
    owned = np.zeros(len(every), np.int64)
    owned[counted[np.unique(every[counted], return_index=True)[1]]] = 1
    del every, figures, known, place, counted
    count, occurs = totals[COUNT], totals[OCCURS]
    sums = [*(int((count == i).sum()) for i in range(1, 5)), int((count > 0).sum()), int(count.sum()), int((occurs > 0).sum()), int(occurs.sum())]
    grams, totals = _mapped(grams), {i: _mapped(totals[i]) for i in used}

    answers, start = [], 0
    for prints in asked:
        at = np.searchsorted(grams, prints)
        found = at < len(grams)
        found[found] = grams[at[found]] == prints[found]
        answer = np.zeros((OCCURS + 2, len(prints)), np.int64)
        for i, total in totals.items():
            answer[i, found] = total[at[found]]
        answer[-1] = owned[start : start + len(prints)]
        answers.append([pack(line) for line in answer])
        start += len(prints)
    return pa.table(
        {
            "shard": pa.array([shard] * (len(blocks) + 1), pa.int64()),
            "block": pa.array([*blocks, None], pa.int64()),
            "figures": pa.array([*answers, None], pa.list_(pa.binary())),
            "sums": pa.array([None] * len(blocks) + [sums], pa.list_(pa.int64())),
        }
    )


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What is taken off counts of 0, 1, 2 and more, from how many n-grams have counts of 1 to 4.

    Corpora too small for the estimate (a number is 0, or a discount isn't between 0 and its count) use 0.5, 1 and 1.5.
    """
    if min(ones, twos, threes, fours) > 0:
        y = ones / (ones + 2 * twos)
        found = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
        if all(0 < d < i for i, d in enumerate(found, 1)):
            return [0.0, *found]
    return [0.0, 0.5, 1.0, 1.5]


def _probabilities(block: Block, sums: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each longest n-gram's last word, and how often each word occurs in training."""
    words = block.answers(1)
    _, _, _, _, different, total, known, _ = sums[1]
    lower = np.full(words.shape[1], 1 / (known + 1))
    for n, grams in enumerate(block.orders, 1):
        figures = words if n == 1 else block.answers(n)
        off = np.array(discounts(*sums[n][:4]))
        if n == 1:
            ones, twos = sums[1][:2]
            after, left = np.full(len(lower), total), off[1] * ones + off[2] * twos + off[3] * (different - ones - twos)
        else:
            context = shorter[:, grams.context]
            after, left = context[AFTER], off[1] * context[ONES] + off[2] * context[TWOS] + off[3] * context[MORE]
            lower = lower[grams.suffix]
        count = figures[COUNT]
        seen = np.maximum(after, 1)
        lower = np.where(after > 0, (count - off[np.minimum(count, 3)]) / seen + left / seen * lower, lower)
        shorter = figures
    return lower, words[OCCURS]


def document_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """Log-probability and perplexity of every document.

    ``docs`` has doc_id, text and training; the model learns from the rows whose
    training is true, and all rows are scored. Words are runs without white space,
    with A-Z in lower case, and each text ends in a sign that is a word too. Returns
    one row per row of ``docs``:

    - doc_id, training, n_tokens, n_known (words that occur in training)
    - train_tokens: words in training
    - base_score: log10 of the text's probability by word frequencies with 0.5 added
    - score, perplexity: by the model, in which all unknown words share one place

    Null texts are empty, and empty texts have their end only. A null training is
    false. Rows that repeat a doc_id are documents of their own. An empty table gives
    an empty result; without training rows every probability is 1. Other columns are
    not looked at. Words are told apart by 64-bit fingerprints.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("training", F.lit(False)).alias("training"))
    encoded = stored(_encoded(docs, order), "ngram_blocks")
    sizes = encoded.agg(*[F.sum(F.col("sizes")[n]) for n in range(order)]).first()
    blocks, shards, sums = encoded, {}, {}
    for n in range(order, 0, -1):
        shards[n] = Shards.of(sizes[n - 1] or 0, exact=n == 1)
        answers = stored(_pieces(blocks, n, dict(shards)).groupBy("shard").applyInArrow(_answer, _ANSWER), "ngram_model")
        sums[n] = [x or 0 for x in answers.agg(*[F.sum(F.col("sums")[i]) for i in range(_SUMS)]).first()]
        told = F.sort_array(F.collect_list(F.struct("shard", "figures"))).alias(f"answers_{n}")
        blocks = blocks.join(answers.where("block is not null").groupBy("block").agg(told), "block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, train_tokens = sums[1][-2:]
        for row in _rows(batches):
            block = Block(row, shards)
            chances, occurs = _probabilities(block, sums)
            uses = unpack_sorted(row["uses"]).astype(np.int64)
            doc, gram = uses >> 32, uses & 0xFFFFFFFF
            word = block.orders[-1].word[gram]
            base = np.log10((occurs + 0.5) / (train_tokens + 0.5 * (known + 1)))
            size = len(row["doc_ids"])
            columns = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["training"], pa.bool_()),
                np.bincount(doc, minlength=size),
                np.bincount(doc[occurs[word] > 0], minlength=size),
                np.full(size, train_tokens),
                np.bincount(doc, weights=base[word], minlength=size),
                np.bincount(doc, weights=np.log10(chances)[gram], minlength=size),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _SCORES.split(", ")])

    return blocks.mapInArrow(score, _SCORES).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
