"""Encode texts as SentencePiece ids by Unigram Viterbi, and decode them again.

The pieces stand in a double-array trie. All characters of an Arrow column walk
it at the same time, which gives every piece that starts anywhere; a Viterbi
pass then finds each word's segmentation with the largest sum of log scores.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.fingerprints import chunks, spans, utf8
from brickwise.session import ship_package

MARKER = "▁"
CHUNK_BYTES = 1 << 21
_UNKNOWN_COST = 10.0


@dataclass
class DoubleArray:
    """A trie over character codes: the child of state s by code c is base[s] + c, if check says s there."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(words: list[list[int]]) -> DoubleArray:
    """Double array of the given code sequences; value is a sequence's index, or -1."""
    children: dict[int, dict[int, int]] = defaultdict(dict)
    ends: dict[int, int] = {}
    nodes = 1
    for index, codes in enumerate(words):
        node = 0
        for code in codes:
            if code not in children[node]:
                children[node][code] = nodes
                nodes += 1
            node = children[node][code]
        ends[node] = index
    width = max((max(c) for c in words if c), default=0) + 1
    size = 2 * nodes + 2 * width
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    slot, lowest = {0: 0}, 1
    value[0] = ends.get(0, -1)
    for node in sorted(children, key=lambda n: (n != 0, n)):
        codes = np.array(sorted(children[node]))
        if not len(codes):
            continue
        while not free[lowest]:
            lowest += 1
        at = max(lowest, int(codes[0]))
        while True:
            open_slots = at + np.flatnonzero(free[at : at + 4096])
            span = codes[-1] - codes[0]
            if len(free) <= at + 4096 + span:
                grow = len(free)
                base, check, value = (np.concatenate((x, np.full(grow, f, np.int32))) for x, f in ((base, 0), (check, -1), (value, -1)))
                free = np.concatenate((free, np.ones(grow, bool)))
            fits = free[open_slots[:, None] + (codes - codes[0])].all(1)
            if fits.any():
                start = int(open_slots[fits.argmax()]) - int(codes[0])
                break
            at += 4096
        base[slot[node]] = start
        for code in codes.tolist():
            child = children[node][code]
            slot[child] = start + code
            value[start + code] = ends.get(child, -1)
        check[start + codes] = slot[node]
        free[start + codes] = False
    return DoubleArray(base, check, value)


class PieceCodec:
    """Unigram encoder and decoder over the pieces of a SentencePiece model file.

    A Unigram model's log scores are used as they are. A BPE model holds merge
    ranks instead, which become the log probabilities of Zipf's law. Characters
    without a piece, and the marker itself, are written as byte pieces, so
    every text can be restored exactly.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as schema

        model = schema.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = schema.ModelProto.SentencePiece
        normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        if any(MARKER in text.lstrip(MARKER) for _, text, _ in normal):
            raise ValueError("pieces that go on beyond a word's end are not supported")
        alphabet = {c: i for i, c in enumerate(sorted({c for _, text, _ in normal for c in text}), 1)}
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(c) for c in alphabet]] = list(alphabet.values())
        self.marker = alphabet[MARKER]
        self.trie = build_trie([[alphabet[c] for c in text] for _, text, _ in normal])
        self.longest = max(len(text) for _, text, _ in normal)
        self.ids = np.array([i for i, _, _ in normal], np.int32)
        scores = np.array([s for _, _, s in normal])
        if model.trainer_spec.model_type == schema.TrainerSpec.BPE:
            rank = np.empty(len(scores))
            rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
            scores = -np.log(rank * (np.log(len(rank)) + np.euler_gamma))
        self.scores = scores
        self.unknown = scores.min() - _UNKNOWN_COST
        in_bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        if len(in_bytes) != 256:
            raise ValueError("the model has no byte pieces to fall back on")
        self.byte_ids = np.array([in_bytes[b] for b in range(256)], np.int32)
        spelled = [b""] * len(model.pieces)
        for i, text, _ in normal:
            spelled[i] = text.replace(MARKER, " ").encode()
        for b, i in in_bytes.items():
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))

    def encode(self, column: pa.Array) -> pa.Array:
        """Piece ids of every text, as lists; a null text stays null, an empty one has no ids."""
        data, rows = utf8(column)
        lead = (data & 0xC0) != 0x80
        at = np.concatenate(([0], np.cumsum(lead)))[rows]
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        filled = np.diff(at) > 0
        points = np.insert(points, at[:-1][filled], ord(" "))
        at = at + np.concatenate(([0], np.cumsum(filled)))
        codes = np.where(points == ord(MARKER), 0, self.codes[points])
        codes[points == ord(" ")] = self.marker
        chosen = self._segment(codes, at)
        ends = np.flatnonzero(chosen > -2)
        ids = chosen[ends]
        widths = np.ones(len(ends), np.int64)
        odd = np.flatnonzero(ids == -1)
        spelled = [chr(p).encode() for p in points[ends[odd]].tolist()]
        widths[odd] = [len(s) for s in spelled]
        out = np.repeat(np.where(ids < 0, 0, self.ids[ids]), widths)
        raw = np.repeat(ids == -1, widths)
        out[raw] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        offsets = np.concatenate(([0], np.cumsum(widths)))[np.searchsorted(ends, at)]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out, pa.int32()))
        return pa.compute.if_else(column.is_valid(), lists, None) if column.null_count else lists

    def _segment(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """At each character where a chosen piece ends its index, -1 for an unknown character; elsewhere -2."""
        n = len(codes)
        starts = np.zeros(n + 1, bool)
        starts[rows] = True
        gap = codes == self.marker
        starts[1:n] |= gap[1:] & ~gap[:-1]
        starts[:n] |= codes == 0
        starts[1:] |= codes == 0
        starts[n] = True
        first = np.flatnonzero(starts)
        begin, length = first[:-1], np.diff(first)
        _, sample, word = np.unique(spans(codes.astype(np.uint64) + np.uint64(1), begin, first[1:]), return_index=True, return_inverse=True)
        new_first = np.concatenate(([0], np.cumsum(length[sample])))
        shift = begin[sample] - new_first[:-1]
        result = self._viterbi(codes[np.arange(new_first[-1]) + np.repeat(shift, length[sample])], new_first)
        return result[np.arange(n) + np.repeat(new_first[word] - begin, length)]

    def _viterbi(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best pieces of words that begin at ``first``, as _segment returns them."""
        n = len(codes)
        begin, length = first[:-1], np.diff(first)
        stop = np.repeat(first[1:], length)

        starts, pieces, widths = [], [], []
        here, state = np.arange(n), np.zeros(n, np.int32)
        for width in range(1, self.longest + 1):
            inside = here + width <= stop[here]
            here, state = here[inside], state[inside]
            code = codes[here + width - 1]
            child = self.trie.base[state] + code
            alive = (self.trie.check[child] == state) & (code > 0)
            here, state = here[alive], child[alive]
            whole = self.trie.value[state] >= 0
            starts.append(here[whole])
            pieces.append(self.trie.value[state[whole]])
            widths.append(np.full(len(starts[-1]), width, np.int32))
        bare = np.ones(n, bool)
        bare[starts[0]] = False
        starts.append(np.flatnonzero(bare))
        pieces.append(np.full(len(starts[-1]), -1, np.int32))
        widths.append(np.ones(len(starts[-1]), np.int32))
        start, piece, width = (np.concatenate(x) for x in (starts, pieces, widths))

        # Of the pieces that start equally far into their words, no two end at the same character.
        offset = (np.arange(n) - np.repeat(begin, length)).astype(np.int32)[start]
        if len(offset) and offset.max() < 1 << 16:
            offset = offset.astype(np.uint16)  # sorted by counting
        order = np.argsort(offset, kind="stable")
        start, piece, width = start[order], piece[order], width[order]
        gain = np.append(self.scores, self.unknown)[piece]
        end = start + width - 1
        cuts = np.cumsum(np.bincount(offset)).tolist() if n else []
        score, piece_at, width_at = np.full(n, -np.inf), np.full(n, -1, np.int32), np.ones(n, np.int32)
        for low, high in zip([0, *cuts], cuts):
            value = gain[low:high] + (score[start[low:high] - 1] if low else 0.0)
            better = np.flatnonzero(value > score[end[low:high]])
            to = end[low:high][better]
            score[to], piece_at[to], width_at[to] = value[better], piece[low:high][better], width[low:high][better]

        chosen = np.full(n, -2, np.int32)
        at, low = first[1:] - 1, begin
        while len(at):
            chosen[at] = piece_at[at]
            at = at - width_at[at]
            more = at >= low
            at, low = at[more], low[more]
        return chosen

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of every list of piece ids; control pieces have none, and bytes that are not UTF-8 are replaced."""
        lists = column.fill_null([]) if column.null_count else column
        ids = lists.flatten().to_numpy()
        rows = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        width = np.diff(self.spelled_at)[ids]
        ends = np.concatenate(([0], np.cumsum(width)))
        data = self.spelled[np.arange(ends[-1]) + np.repeat(self.spelled_at[ids] - ends[:-1], width)].tobytes()
        at = ends[rows].tolist()
        texts = [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(at, at[1:])]
        return pa.array([t if v else None for t, v in zip(texts, column.is_valid().to_pylist())], pa.string())


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of every whole text, each decoded again as a check.

    Returns (doc_id, n_tokens, token_ids, restored) for each row of ``docs``;
    restored says that decoding gives the text back unchanged. The model file is
    read on the Spark driver only.

    A null text has null token_ids and n_tokens 0 and is restored; an empty text
    has no ids. Repeated rows give repeated results, an empty table an empty one.
    Other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceCodec(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in chunks(batches, size=CHUNK_BYTES):
            text = batch.column("text")
            ids = codec.encode(text)
            same = pa.compute.equal(codec.decode(ids), text.cast(pa.string())).fill_null(True)
            count = pa.compute.list_value_length(ids).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), count, ids, same], ["doc_id", "n_tokens", "token_ids", "restored"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>, restored boolean"
    )
