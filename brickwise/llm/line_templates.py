"""Drop lines that follow a template which recurs across documents.

Lines go down a tree of fixed depth: first by their number of tokens, then by
their leading tokens, with every token that holds a digit generalised. Below a
leaf, lines belong to one template if they agree in every token at either the
even or the odd places, or in every token that is common at its place. At least
half of the tokens hold, and the others may vary.

A template recurs if it stands in several documents that are no near copies of
each other. Near copies, found by sketches of their word n-grams, count as one
document, so text does not go because it was copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickwise.llm.components import components
from brickwise.session import materialize

VARIABLE = "<*>"
DEPTH = 3
#: Least n-gram hashes that stand for a text, and how many of them look for its near copies.
SKETCH = 32
LOOKED_UP = 12
#: Hundredths of their n-grams that near copies share.
NEAR = 50
#: A whole token that holds a digit; the repeats are possessive, so each sign is read once.
_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _single_spaced(text: Column) -> Column:
    """The text with one space between tokens; most texts have that already and are spared the pattern."""
    uneven = F.contains(text, F.lit("  ")) | F.contains(text, F.lit("\t"))
    return F.when(uneven, F.regexp_replace(text, r"[ \t]+", " ")).otherwise(text)


def _generalised(tokens: Column) -> Column:
    return F.regexp_replace(tokens, _WITH_DIGIT, VARIABLE)


def _leaf(line: Column) -> Column:
    """Leaf of a trimmed, single-spaced line, made without taking the line apart."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, _generalised(F.substring_index(line, " ", DEPTH)))


def _words(line: Column) -> Column:
    """Hashes of the tokens of a trimmed, single-spaced line."""
    return F.transform(F.split(_generalised(line), " ", -1), lambda x: F.hash(x))


def near_copies(docs: DataFrame) -> DataFrame:
    """Rows (text_id, copied): the group of every text in ``docs`` (text_id, text) that has near copies."""

    def sketch(words: Column) -> Column:
        grams = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(F.sort_array(F.array_distinct(grams)), 1, SKETCH)

    spaced = F.replace(F.replace("text", F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    words = F.transform(F.split(spaced, " ", -1), lambda w: F.hash(w))
    sketches = materialize(
        docs.select("text_id", F.transform(F.array(words), sketch)[0].alias("sketch")).dropDuplicates(["text_id"])
    )
    keys = sketches.select("text_id", F.explode(F.slice("sketch", 1, LOOKED_UP)).alias("key"))
    first = keys.groupBy("key").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(first, "key").where("text_id != first").select("text_id", "first").distinct()
    both = pairs.join(sketches, "text_id").join(
        sketches.select(F.col("text_id").alias("first"), F.col("sketch").alias("other")), "first"
    )
    union = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.array_intersect(F.array_intersect("sketch", "other"), union)
    near = both.where(100 * F.size(common) >= NEAR * F.size(union))
    return components(near.select(F.col("text_id").alias("a"), F.col("first").alias("b"))).select(
        F.col("node").alias("text_id"), F.col("component").alias("copied")
    )


def _common_words(lines: DataFrame, least: int) -> DataFrame:
    """Rows (leaf, line, common): the template by common tokens of each different line that has varying ones.

    A token is common if at least ``least`` lines of its leaf have it at its place.
    """
    different = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.first("words").alias("words"))
    tokens = different.select("leaf", "line", "n", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    held = F.sum("n").over(Window.partitionBy("leaf", "place", "word")) >= least
    fixed = F.sort_array(F.collect_list(F.when(F.col("held"), F.struct("place", "word"))))
    return (
        tokens.withColumn("held", held)
        .groupBy("leaf", "line", "size")
        .agg(fixed.alias("fixed"))
        .where((F.size("fixed") < F.col("size")) & (2 * F.size("fixed") >= F.col("size")))
        .select("leaf", "line", F.xxhash64("leaf", "fixed").alias("common"))
    )


def recurring_lines(docs: DataFrame, least: int = 5) -> DataFrame:
    """Rows (doc_id, text_id, dropped): the places, from 0, of each document's lines with a recurring template.

    A template recurs if at least ``least`` documents have it, where near copies
    count as one, and so do all documents that hold nothing else. ``text_id`` is
    the text's hash, which tells apart rows that repeat a doc_id.
    """
    docs = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    alone = ~F.contains(F.btrim("text", F.lit(" \n")), F.lit("\n"))
    # Made in a step of its own: beside the generator, Spark would search the whole text again for every line.
    split = docs.withColumn("alone", alone).select(
        "doc_id", "text_id", "alone", F.posexplode(_lines(_single_spaced(F.col("text")))).alias("at", "line")
    )
    trimmed = split.withColumn("line", F.trim("line")).where("line != ''")
    # Most leaves hold few lines; tokens and templates are only made below the others. Finding the leaves
    # twice costs less than a stored copy of all lines.
    rows = trimmed.withColumn("leaf", _leaf(F.col("line")))
    several = rows.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    lines = materialize(
        rows.join(several, "leaf", "left_semi")
        .withColumn("words", _words(F.col("line")))
        .withColumn("line", F.xxhash64("words"))
    )

    def held(parity: int) -> Column:
        return F.xxhash64(F.lit(parity), "leaf", F.filter("words", lambda x, i: i % 2 == parity))

    templates = F.array_compact(F.array(held(0), held(1), "common"))
    found = materialize(
        lines.join(_common_words(lines, least), ["leaf", "line"], "left").select(
            "doc_id", "text_id", "alone", "at", F.explode(templates).alias("template")
        )
    )
    often = found.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    copied = F.when(F.col("alone"), F.lit(0)).otherwise(F.coalesce("copied", "text_id"))
    recurring = (
        found.join(often, "template", "left_semi")
        .join(near_copies(docs), "text_id", "left")
        .groupBy("template")
        .agg(F.count_distinct(copied).alias("documents"))
        .where(F.col("documents") >= least)
    )
    return (
        found.join(recurring, "template", "left_semi")
        .groupBy("doc_id", "text_id")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )


def without_recurring_lines(docs: DataFrame, least: int = 5) -> DataFrame:
    """Every row of ``docs`` with the lines that follow a recurring template taken out of its text.

    Keeps all columns and adds ``n_lines`` and ``n_dropped``. See ``recurring_lines``
    for what recurs. Blank lines stay. A null text stays null and has no lines; an
    empty one has one. Rows that repeat count as one document and lose the same
    lines. An empty table gives an empty result.
    """
    found = recurring_lines(docs.select("doc_id", "text"), least).select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.col("dropped").alias("_dropped")
    )
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_text")), "left")
    lines = _lines(docs["text"])
    stops = F.concat("_dropped", F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform("_dropped", lambda i: i + 1))
    runs = F.arrays_zip(starts.alias("start"), stops.alias("stop"))

    def kept(all_lines: Column) -> Column:
        return F.array_join(F.flatten(F.transform(runs, lambda r: F.slice(all_lines, r.start + 1, r.stop - r.start))), "\n")

    text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(F.transform(F.array(lines), kept)[0])
    return joined.select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(F.when(docs["text"].isNotNull(), F.size(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
