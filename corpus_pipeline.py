"""Turn raw documents into token ids for language-model training.

Documents that read like no known language leave first. Then boilerplate lines
go, one document of each group of near copies stays, documents that hold
benchmark items leave, and the rest is encoded. Each stage's result is written
to the shared folder of the cluster and read again by the next. Rows are told
apart by a key of their own, as a doc_id may be missing or repeat. Nulls, empty
texts and repeated rows are documents like others until a stage says otherwise,
and an empty table passes through all stages as an empty one. Input columns may
have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise.llm.decontaminate import benchmark_copies
from brickwise.llm.jaccard_join import near_duplicates
from brickwise.llm.language_mixture import in_known_languages, train
from brickwise.llm.line_templates import without_recurring_lines
from brickwise.llm.pieces import encode_documents
from brickwise.session import scratch_path, stored
from brickwise.sources.tables import table_path

#: Marks the column that holds the key of each row; a name alone could be an input column's.
KEY_MARK = {"corpus_row_key": True}


def _key(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema if f.metadata == KEY_MARK), None)


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, which is fixed once they are written."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    key = F.monotonically_increasing_id().alias(name, metadata=KEY_MARK)
    return docs.select("*", key)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs if _key(docs) else stored(_with_key(docs), "corpus/keyed")


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(_key(docs)).alias("doc_id"), "text")


def _only(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose key is a doc_id of ``found``, or is none with ``left_anti``."""
    keys = found.select(F.col("doc_id").alias("found_key"))
    return docs.join(keys, docs[_key(docs)] == keys["found_key"], how)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages learned from the labelled ones.

    Null and empty texts leave, as do others without letters, and texts whose
    letters follow no learned language. Without any labelled text to learn from,
    all documents with letters stay.
    """
    model = train(docs)
    kept = in_known_languages(docs, model) if model.languages else docs.where(F.col("text").rlike(r"\p{L}"))
    return kept if _key(docs) else _with_key(kept)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them; a null text stays null."""
    plain = docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))
    return without_recurring_lines(plain).select(*plain.columns).toDF(*docs.columns)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near copies, repeated rows included; null and empty texts all stay."""
    docs = _keyed(docs)
    return _only(docs, near_duplicates(_by_row(docs), size=5, percent=80).where("doc_id = component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    docs = _keyed(docs)
    return _only(docs, benchmark_copies(_by_row(docs), items), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every remaining document."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("lines", drop_boilerplate),
    ("near_copies", keep_originals),
    ("benchmark", drop_benchmark_copies),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
