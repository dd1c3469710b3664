"""Jobs of (spark, folder) that apply the text operators to their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise.llm.decontaminate import benchmark_copies
from brickwise.llm.filter_audit import counters, order_effects, start_counting
from brickwise.llm.html_text import extract_text
from brickwise.llm.jaccard_join import near_duplicates
from brickwise.llm.language_mixture import identify, train
from brickwise.llm.line_templates import without_recurring_lines
from brickwise.llm.ngram_model import document_scores
from brickwise.llm.personal_data import personal_data, span_list, train_judge
from brickwise.llm.pieces import encode_documents
from brickwise.llm.repeated_passages import without_repeats
from brickwise.llm.top_k import top_k
from brickwise.session import scratch_path
from brickwise.sources.tables import table_path
from brickwise.streaming.tables import stream_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under 4-word shingle similarity of 0.85 or more."""
    return near_duplicates(_table(spark, folder, "documents"), size=4, percent=85)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that earlier documents have are gone."""
    return without_repeats(_table(spark, folder, "documents"), length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, whole or edited."""
    return benchmark_copies(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    return identify(docs, train(docs.where(~_held_out()))).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "languages", "shares"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, over components in whole 64ths."""
    rows = _table(spark, folder, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(vectors, F.col("id") % 20 == 0, 20).withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by counts and places."""
    docs = _table(spark, folder, "documents")
    return span_list(personal_data(docs, train_judge(docs)))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return without_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def filter_interactions(spark: SparkSession, folder: str, batches: int = 4, work_dir: str | None = None) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order of running them.

    Reads the files in about ``batches`` micro-batches; with the ``work_dir`` of an earlier call, only new files.
    """
    work_dir = work_dir or scratch_path(spark, "filter_audit")
    table = _table(spark, folder, "documents")
    docs = stream_table(spark, folder, "documents", -(-len(table.inputFiles()) // batches))
    wanted = spark.createDataFrame([(max(64, table.count() // 10_000),)], "buckets int")
    wanted.write.mode("ignore").parquet(f"{work_dir}/buckets")
    buckets = spark.read.parquet(f"{work_dir}/buckets").first()["buckets"]
    query = start_counting(docs, _table(spark, folder, "labels"), f"{work_dir}/counters", f"{work_dir}/checkpoint", buckets)
    query.awaitTermination()
    return order_effects(counters(spark, f"{work_dir}/counters"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a bigram model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = document_scores(_table(spark, folder, "documents").withColumn("training", ~held_out), order=2)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:])
