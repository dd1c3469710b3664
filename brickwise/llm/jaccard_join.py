"""Exact n-gram Jaccard self-join of documents through a token-group matrix.

Documents whose n-gram sets overlap are partitioned into bounded groups. The
matrix says which rare tokens (n-gram fingerprints) each group has; two groups
are looked at together only when they share one. There, the union of a group's
tokens bounds what any document of the other can have in common with it, and
only the documents that pass the bound are compared, exactly.

Why nothing is lost: with n tokens, a document's partner at the threshold has
at least r = ceil(threshold * n) of them, so it misses at most n - r. Of the
first n - r + s tokens in fingerprint order two partners share s (``_indexed``
sets the length); ordering those by the number of documents that have them,
the first n - r + 1 and the slack between both partners' s must meet. Tokens
that one document has alone come first in that order, so a document with
enough of them has no partner and leaves at once. So does a set too small to
reach the threshold with any but an equal one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.llm.components import components
from brickwise.llm.fingerprints import Words, chunks, ngrams, sequences, split_words
from brickwise.llm.shared_keys import shared_keys
from brickwise.session import materialize, ship_package

GROUP_TOKENS = 200_000
GROUP_DOCS = 2_000
LEAD_ROUNDS = 4
_SLICE = 4096
#: Sides of a pair of groups on which a document stands; both, where a group meets itself.
_ONE, _TWO, _BOTH = range(3)


def _needed(n, percent: int):
    """Least overlap of a set of n tokens with a partner at the threshold."""
    return (n * percent + 99) // 100


def _slack(n):
    return 1 + n // 10


def _has_unequal_partners(n, percent: int):
    """Whether a set of n tokens reaches the threshold with one that has a token more."""
    return 100 * n >= percent * (n + 1)


def _indexed(n, percent: int):
    return np.where(_has_unequal_partners(n, percent), np.minimum(n, n - _needed(n, percent) + _slack(n)), 0)


def token_sets(column: pa.Array, size: int, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram fingerprints of each text, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its one
    n-gram; a text without words has none.
    """
    words = split_words(column, fold_case=fold_case)
    starts, grams = ngrams(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = sequences(words)
    owner = words.owners()[starts]
    first = np.searchsorted(owner, np.arange(len(column) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
    for i in short:
        sets[i] = whole[i : i + 1]
    edges = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), edges


def _set_ids(tokens: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return sequences(Words(tokens, edges))


def _sketches(docs: DataFrame, size: int, fold_case: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, edges = token_sets(batch.column("text"), size, fold_case)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), np.diff(edges), _set_ids(tokens, edges).view(np.int64)],
                ["doc_id", "n_shingles", "set_id"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _shared(docs: DataFrame, size: int, fold_case: bool, percent: int) -> DataFrame:
    def first_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, edges = token_sets(batch.column("text"), size, fold_case)
        counts = np.diff(edges)
        rank = np.arange(len(tokens)) - np.repeat(edges[:-1], counts)
        kept = rank < np.repeat(_indexed(counts, percent), counts)
        return tokens[kept], np.repeat(_set_ids(tokens, edges), counts)[kept]

    return shared_keys(docs, first_tokens)


def _query_tokens(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Rows (set_id, n_shingles, doc_id, key): the rarest tokens of each set that can have a partner."""
    n = F.col("n_shingles")
    needed = F.floor((n * percent + 99) / 100)
    slack = lambda x: 1 + F.floor(x / 10)
    indexed = F.least(n, n - needed + slack(n))
    alone = indexed - F.size("common")
    wanted = n - needed + 1 + slack(n) - slack(needed) - alone
    per_set = shared.groupBy(F.col("owner").alias("set_id")).agg(
        F.sort_array(F.collect_list(F.struct("owners", "key"))).alias("common")
    )
    return (
        per_set.join(classes, "set_id")
        .withColumn("wanted", wanted.cast("int"))
        .where((F.col("wanted") > 0) & _has_unequal_partners(n, percent))
        .select("set_id", "n_shingles", "doc_id", F.explode(F.slice("common", F.lit(1), F.col("wanted"))).alias("c"))
        .select("set_id", "n_shingles", "doc_id", F.col("c.key").alias("key"))
    )


def _grouped(tokens: DataFrame) -> DataFrame:
    """Rows (doc_id, grp): similar documents together, in groups of about GROUP_TOKENS tokens or GROUP_DOCS documents.

    Documents follow the least document that a shared token leads to. After a few
    rounds, copies of copies are in one group too, and few groups have partners
    elsewhere. What is compared does not depend on the number of rounds.
    """
    led = tokens.groupBy("doc_id", "n_shingles").agg(F.min("doc_id").alias("lead"))
    for _ in range(LEAD_ROUNDS):
        lead = tokens.join(led.select("doc_id", "lead"), "doc_id").groupBy("key").agg(F.min("lead").alias("lead"))
        led = tokens.join(lead, "key").groupBy("doc_id", "n_shingles").agg(F.min("lead").alias("lead"))
    cuts = led.groupBy("lead").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / GROUP_TOKENS, F.count("*") / GROUP_DOCS)).alias("cuts")
    )
    return led.join(cuts, "lead").select(
        "doc_id", F.struct("lead", F.pmod(F.xxhash64("doc_id"), F.col("cuts")).alias("cut")).alias("grp")
    )


def _links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links (document, least linked document), enough to connect all that are linked across both sides."""
    union = [np.unique(np.concatenate([s for s, x in zip(sets, side) if x in (k, _BOTH)] or [ids[:0]])) for k in (_ONE, _TWO)]
    common = np.intersect1d(*union, assume_unique=True)
    within = [np.searchsorted(common, s[np.isin(s, common, assume_unique=True)]) for s in sets]
    size = np.array([len(s) for s in sets])
    able = np.flatnonzero(np.array([len(w) for w in within]) >= _needed(size, percent))
    a, b = able[side[able] != _TWO], able[side[able] != _ONE]
    if not len(a) or not len(b):
        return
    both = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, len(common), _SLICE):
        left, right = (np.zeros((len(x), _SLICE), np.float32) for x in (a, b))
        for part, rows in ((left, a), (right, b)):
            for i, row in enumerate(rows):
                w = within[row]
                part[i, w[np.searchsorted(w, low) : np.searchsorted(w, low + _SLICE)] - low] = 1
        both += left @ right.T
    total = size[a][:, None] + size[b][None, :] - both
    linked = (100 * both.astype(np.int64) >= percent * total.astype(np.int64)) & (ids[a][:, None] != ids[b][None, :])
    # Labels of the two-sided graph sink to the least document of each component.
    la, lb = ids[a].copy(), ids[b].copy()
    far = np.iinfo(np.int64).max
    while True:
        na = np.minimum(la, np.where(linked, lb[None, :], far).min(1))
        nb = np.minimum(lb, np.where(linked, na[:, None], far).min(0))
        if (na == la).all() and (nb == lb).all():
            break
        la, lb = na, nb
    yield from ((int(i), int(j)) for i, j in zip(np.concatenate((ids[a], ids[b])), np.concatenate((la, lb))) if i != j)


def _compare(docs: DataFrame, groups: DataFrame, pairs: DataFrame, size: int, fold_case: bool, percent: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, edges = token_sets(batch.column("text"), size, fold_case)
            sets = [tokens[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grp"), pa.array(sets, pa.binary())], ["doc_id", "grp", "tokens"]
            )

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in table.column("tokens")]
        found = list(_links(ids, sets, table.column("side").to_numpy(), percent))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    grp = groups.schema["grp"].dataType.simpleString()
    texts = docs.join(groups, "doc_id").select("doc_id", "grp", "text")
    members = materialize(texts.mapInArrow(read, f"doc_id long, grp {grp}, tokens binary"))
    same = F.col("one") == F.col("two")
    sides = [
        of.join(members.withColumnRenamed("grp", name), name).select("one", "two", "doc_id", "tokens", side.alias("side"))
        for of, name, side in (
            (pairs, "one", F.when(same, _BOTH).otherwise(_ONE)),
            (pairs.where(~same), "two", F.lit(_TWO)),
        )
    ]
    return sides[0].unionByName(sides[1]).groupBy("one", "two").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, fold_case: bool = True) -> DataFrame:
    """Each document's set size and the least document that links lead to.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``percent`` hundredths; words are runs
    without white space, A-Z lower-cased if ``fold_case``. Returns one row
    (doc_id, n_shingles, component_id) for every row of ``docs`` with a doc_id.

    Null and empty texts have no n-grams and are linked with nothing. A doc_id
    should name one text; where it repeats, every row is returned, and different
    texts of one doc_id may count as linked.
    An empty table gives an empty result. Columns other than doc_id and text
    are not looked at. Equal sets stand for one document throughout, so a text
    copied any number of times is compared once.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(_sketches(docs, size, fold_case))
    classes = sketches.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    tokens = materialize(_query_tokens(_shared(docs, size, fold_case, percent), classes, percent))
    groups = materialize(_grouped(tokens))
    matrix = tokens.join(groups, "doc_id").select("key", "grp").distinct()
    one, two = matrix.withColumnRenamed("grp", "one"), matrix.withColumnRenamed("grp", "two")
    pairs = one.join(two, "key").where("one <= two").select("one", "two").distinct()
    linked = components(_compare(docs, groups, pairs, size, fold_case, percent))
    labels = classes.join(linked, classes.doc_id == linked.node, "left").select(
        "set_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketches.join(labels, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
