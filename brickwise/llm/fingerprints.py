"""Word and n-gram fingerprints of whole Arrow text columns.

Words are hashed straight from a column's UTF-8 bytes with array arithmetic,
so no Python string is made per word. A word's fingerprint is a polynomial
over its bytes modulo 2**64, an n-gram's is a polynomial over its words'
fingerprints; both are taken from running sums, so the cost does not depend
on n. The same text gives the same fingerprints in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

_white = np.zeros(256, bool)
_white[[0x20, *range(0x09, 0x0E)]] = True
#: Words are runs of anything but the six ASCII white-space characters.
SPACED = ~_white
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


@dataclass
class Words:
    """Fingerprints of the words of several texts, one after another.

    ``first`` holds the index of each text's first word, and the total at the end.
    """

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """Polynomial of values[start:end] for each span, independent of where the span stands."""
    size = 1 << max(12, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), size)
    return mix((sums[ends] - sums[starts]) * back[starts])


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins and ends; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(ends) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    """Fingerprint every word of every text; fold_case lower-cases A-Z only."""
    data, rows = utf8(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = rows[:-1] < rows[1:]
    edges, last = rows[:-1][filled], rows[1:][filled] - 1
    begins[edges] = inside[edges]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(spans(_byte_values(fold_case)[data], starts, ends, _BYTE_BASE), np.searchsorted(starts, rows))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram of n words within one text starts, and its fingerprint."""
    starts = np.flatnonzero(np.arange(len(words.hashes)) + n <= np.repeat(words.first[1:], words.counts))
    return starts, spans(words.hashes, starts, starts + n)


def sequences(words: Words) -> np.ndarray:
    """One fingerprint for the whole word sequence of each text."""
    return spans(words.hashes, words.first[:-1], words.first[1:])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        rows = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(rows, rows[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
