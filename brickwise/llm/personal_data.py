"""Find personal data: what follows a fixed format, and what boosted trees take for it.

Wide patterns propose overlapping spans with a high recall. Spans that fit a
format and its checks (parts of an address, check digits) always count. The
others are judged by gradient-boosted trees over the form of the span and the
signs around it, and only count beyond a threshold calibrated for precision.
The trees are turned into a column expression, so documents are read once and
nothing but the result leaves their rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

#: Fixed formats. Possessive repeats keep the search linear on long runs; none of them changes a match.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a format to be worth looking for.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Wide patterns: anything around an at sign, and runs of digits with any usual separators.
PROPOSALS = {
    "email": r"(?<!\S)[^\s@]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[^\s@]{3,}+",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,24}+",
}

PRECISION = 0.98
_AROUND = 12


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and value of every match, as an array."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def place(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.gap)
        end = start + F.length(piece.value)
        span = F.struct(start.alias("start"), end.alias("end"), piece.value.alias("value"))
        last = piece.value.isNull()
        return F.struct(
            F.when(last, start).otherwise(end).alias("at"),
            F.when(last, state.spans).otherwise(F.concat(state.spans, F.array(span))).alias("spans"),
        )

    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place).spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, by its digit sum."""

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _fits(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    n = F.length(_digits(value))
    return n.between(8, 15) if kind == "phone" else F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(False)


def _fixed(text: Column, kind: str) -> Column:
    sign = SIGNS[kind]
    there = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9]")
    found = F.filter(_matches(text, FORMATS[kind]), lambda s: _fits(kind, s.value))
    return F.coalesce(F.when(there, found), F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>"))


def _features(text: Column, span: Column) -> list[Column]:
    """Numbers about a span's form and the characters around it; check digits are left out."""
    value = span.value
    before = F.substr(text, F.greatest(span.start - _AROUND, F.lit(0)) + 1, F.least(span.start, F.lit(_AROUND)))
    after = F.substr(text, span.end + 1, F.lit(2))
    counts = [F.regexp_count(value, F.lit(p)) for p in ("[0-9]", r"\.", r"[\x20]", "-", "[()/]", r"[\p{L}]", "@", r"\+")]
    groups = F.regexp_count(value, F.lit("[0-9]++"))
    flags = [
        before.rlike(r"\s$|^$"),
        before.rlike("[:=(]\\s*+$"),
        before.rlike(r"\p{L}{2}\s*+$"),
        after.rlike(r"^[\s.,;)]|^$"),
        value.rlike(r"@[^.]++\.[^.]"),
    ]
    return [c.cast("double") for c in [F.length(value), *counts, groups, *(F.when(f, 1).otherwise(0) for f in flags)]]


def _proposed(text: Column) -> Column:
    """Wide spans with their kind, as an array."""

    def named(kind: str) -> Column:
        tag = F.lit(kind).alias("kind")
        return F.transform(
            _matches(text, PROPOSALS[kind]),
            lambda s: F.struct(tag, s.start.alias("start"), s.end.alias("end"), s.value.alias("value")),
        )

    return F.when(text.rlike(r"[0-9@]|[\[(]at[\])]"), F.concat(*map(named, PROPOSALS)))


@dataclass
class SpanJudge:
    """Boosted trees as (weight, root) pairs, and the least probability that counts."""

    trees: list
    threshold: float

    def accepts(self, features: list[Column]) -> Column:
        def walk(node) -> Column:
            if node.getClass().getSimpleName() == "LeafNode":
                return F.lit(node.prediction())
            split = node.split()
            return F.when(features[split.featureIndex()] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

        margin = reduce(lambda a, b: a + b, (weight * walk(root) for weight, root in self.trees))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def train_judge(docs: DataFrame, precision: float = PRECISION) -> SpanJudge | None:
    """Fit the trees on the proposals of all documents, labelled by the fixed formats.

    A proposal is positive if it overlaps a span that passed all checks. Half of
    the proposals fit the trees; the other half finds the least probability from
    which at least ``precision`` of them are positive. Returns None if either
    half has no such examples.
    """
    text = F.col("text")
    valid = F.concat(*(_fixed(text, k) for k in KINDS))
    spans = docs.select("doc_id", "text", valid.alias("valid"), F.explode(_proposed(text)).alias("s"))
    hit = F.exists("valid", lambda v: (v.start < F.col("s.end")) & (v.end > F.col("s.start")))
    rows = spans.select(
        F.when(hit, 1.0).otherwise(0.0).alias("label"),
        array_to_vector(F.array(*_features(text, F.col("s")))).alias("features"),
        (F.pmod(F.xxhash64("doc_id", "s.start"), F.lit(2)) == 0).alias("fits"),
    ).persist()
    try:
        kinds = {(r.fits, r.label) for r in rows.select("fits", "label").distinct().collect()}
        if len(kinds) < 4:
            return None
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(rows.where("fits"))
        chance = F.floor(vector_to_array("probability")[1] * 200) / 200
        scored = model.transform(rows.where("NOT fits")).groupBy(chance.alias("p")).agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
        bins = sorted(((r.p, r.hits, r.n) for r in scored.collect()), reverse=True)
    finally:
        rows.unpersist()
    hits = total = 0
    threshold = None
    for p, some, count in bins:
        hits, total = hits + some, total + count
        if hits >= precision * total:
            threshold = p
    if threshold is None:
        return None
    roots = [tree._call_java("rootNode") for tree in model.trees]
    return SpanJudge(list(zip(model.treeWeights, roots)), threshold)


def personal_data(docs: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """Rows (doc_id, email, ip, card, phone, judged) for each row of ``docs``.

    The four lists have start, end (in characters, end exclusive) and value of
    the spans that follow each fixed format, without overlap within a kind.
    ``judged`` lists the further spans, with their kind, that ``judge`` accepts and
    that no fixed span overlaps; none if it is None.

    A null text counts as empty, and has no spans. Repeated rows give repeated
    results, an empty table an empty one. Other columns are not looked at.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = docs.select("doc_id", text.alias("text"), *(_fixed(text, k).alias(k) for k in KINDS))
    none = F.from_json(F.lit("[]"), "array<struct<kind:string,start:int,end:int,value:string>>")
    if judge is None:
        return fixed.select("doc_id", *KINDS, none.alias("judged"))
    taken = F.concat(*KINDS)

    def new(s: Column) -> Column:
        free = ~F.exists(taken, lambda v: (v.start < s.end) & (v.end > s.start))
        return F.when(free, judge.accepts(_features(F.col("text"), s))).otherwise(False)

    return fixed.select("doc_id", *KINDS, F.coalesce(F.filter(_proposed(F.col("text")), new), none).alias("judged"))


def span_list(found: DataFrame) -> DataFrame:
    """Counts of the fixed spans of each kind, and all spans written as kind:start:end."""

    def written(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end))

    fixed = F.flatten(F.array(*(written(k, F.col(k)) for k in KINDS)))

    def with_judged(kind: str) -> Column:
        plain = lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))
        more = F.transform(F.filter("judged", lambda s: s.kind == kind), plain)
        return written(kind, F.sort_array(F.concat(F.transform(F.col(kind), plain), more)))

    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"),
        F.array_join(F.flatten(F.array(*(with_judged(k) for k in KINDS))), ",").alias("spans"),
    )
