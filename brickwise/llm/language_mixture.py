"""Estimate which languages each document mixes, and in what proportions.

Training counts letter trigrams per language over all labelled documents. A
document is then taken as a mixture whose words each come from one language:
expectation-maximisation finds the proportions from the words' trigram
likelihoods, and the penalised likelihood decides how many languages the
evidence supports.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.fingerprints import chunks, mix, utf8
from brickwise.session import ship_package

UNDETERMINED = "und"
BIN_BITS = 15
ROUNDS = 12
_SMOOTHING = 0.5

_letters = np.zeros(256, np.uint32)
_letters[ord("a") : ord("z") + 1] = _letters[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_letters[128:] = np.arange(27, 155)


@dataclass
class LanguageModel:
    """Log-likelihoods of trigram bins (rows) under each language (columns)."""

    languages: list[str]
    likelihood: np.ndarray


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bin around every letter, where words begin among them, and where texts do.

    Anything but ASCII letters and characters beyond ASCII ends a word; a
    word's edge counts as a sign of its first and last trigram.
    """
    data, rows = utf8(column)
    signs = np.zeros(len(data) + 2, np.uint32)
    signs[1:-1] = _letters[data]
    inside = signs[1:-1] > 0
    before, after = signs[:-2].copy(), signs[2:].copy()
    edges = rows[:-1][rows[:-1] < rows[1:]]
    before[edges] = 0
    after[edges[edges > 0] - 1] = 0
    packed = ((before << 16) | (signs[1:-1] << 8) | after)[inside]
    bins = (mix(packed.astype(np.uint64)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    words = np.flatnonzero(before[inside] == 0)
    texts = np.concatenate(([0], np.cumsum(inside)))[rows]
    return bins, words, texts


def train(labelled: DataFrame) -> LanguageModel:
    """Count trigrams per language over every row of ``labelled`` with a text and a lang.

    What reaches the driver is one number per language and trigram bin, however
    many documents there are.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            bins, _, texts = _trigrams(batch.column("text"))
            codes = batch.column("lang").dictionary_encode()
            of = np.repeat(codes.indices.to_numpy(), np.diff(texts)).astype(np.int64)
            size = len(codes.dictionary) << BIN_BITS
            found = np.bincount((of << BIN_BITS) | bins, minlength=size).reshape(-1, 1 << BIN_BITS)
            for lang, counts in zip(codes.dictionary.to_pylist(), found):
                totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            met = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(met), pa.string()), met, counts[met]], ["lang", "bin", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((1 << BIN_BITS, len(languages)), _SMOOTHING)
    column = np.searchsorted(np.array(languages, object), np.array(table.column("lang").to_pylist(), object)) if languages else []
    counts[table.column("bin").to_numpy(), column] += table.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _mixtures(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language shares of each text, its words, and whether it reads like language at all."""
    bins, words, texts = _trigrams(column)
    first = np.searchsorted(words, texts)
    n = np.diff(first)
    filled = np.flatnonzero(n)
    shares = np.zeros((len(column), len(model.languages)))
    known = np.zeros(len(column), bool)
    if not len(filled) or not model.languages:
        return shares, n, known
    by_word = np.add.reduceat(model.likelihood[bins], words, axis=0)
    top = by_word.max(1, keepdims=True)
    odds = np.exp(by_word - top)
    starts, owner = first[:-1][filled], np.repeat(np.arange(len(filled)), n[filled])
    weight = np.full((len(filled), odds.shape[1]), 1 / odds.shape[1], np.float32)
    for _ in range(ROUNDS):
        part = weight[owner] * odds
        part /= part.sum(1, keepdims=True)
        weight = np.add.reduceat(part, starts, axis=0) / n[filled][:, None]
    order = np.argsort(-weight, axis=1, kind="stable")
    best, chosen = np.full(len(filled), np.inf), weight
    for k in range(1, odds.shape[1] + 1):
        allowed = np.zeros_like(weight)
        np.put_along_axis(allowed, order[:, :k], 1, axis=1)
        some = weight * allowed + 1e-9 * allowed
        some /= some.sum(1, keepdims=True)
        likelihood = np.add.reduceat(np.log((some[owner] * odds).sum(1) + 1e-30), starts)
        cost = -2 * likelihood + 2 * (k - 1) * np.log(n[filled] + 1)
        better = cost < best
        best = np.where(better, cost, best)
        chosen = np.where(better[:, None], some, chosen)
    shares[filled] = chosen
    letters = np.diff(texts)[filled]
    evidence = np.add.reduceat(top[:, 0].astype(np.float64), starts)
    known[filled] = evidence > -letters * BIN_BITS * np.log(2)
    return shares, n, known


def _has_letters(text: pa.Scalar) -> bool:
    return any(map(str.isalpha, text.as_py() or ""))


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text ``identify`` calls known. Needs no shuffle."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            text = batch.column("text")
            _, words, known = _mixtures(model, text)
            yield batch.filter(pa.array([bool(k and w and _has_letters(t)) for k, w, t in zip(known, words, text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every whole text.

    Returns one row (doc_id, lang_pred, score, languages, shares, known) for each
    row of ``docs``. languages and shares list the selected mixture, largest
    first; lang_pred and score are its first entries. known is false where the
    letters fit no learned language better than evenly drawn trigrams would.

    A null text, and one without any letter, has lang_pred ``und``, score 0 and
    empty lists; so has every text if the model has no language. Ties go to the
    language that comes first in the alphabet. Repeated rows give repeated
    results, an empty table an empty one. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    names = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            text = batch.column("text")
            shares, words, known = _mixtures(model, text)
            rows = []
            for i, share in enumerate(shares.tolist()):
                if not names or not words[i] or not _has_letters(text[i]):
                    rows.append((UNDETERMINED, 0.0, [], [], False))
                    continue
                kept = sorted((-s, name) for s, name in zip(share, names) if s > 1e-6)
                rows.append((kept[0][1], min(1.0, -kept[0][0]), [x for _, x in kept], [-s for s, _ in kept], bool(known[i])))
            types = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64()), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["doc_id", "lang_pred", "score", "languages", "shares", "known"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>, known boolean"
    )
