"""Streaming ingestion of uploaded CSV lines and streaming answers to filter requests.

Uploads: a file's lines may arrive over several micro-batches, and a record
can only be read once its file's header is known. Header lines are kept in
one table, and records that came before their header wait in another. Each
micro-batch parses exactly the records that became readable with it: its own
records whose header is known by now, and waiting records whose header it
brings. Every record is therefore written once, to the accepted table of its
kind or to the quarantine, and a replayed batch overwrites its own partitions.

Filter requests: each micro-batch of requests is answered against a buyer
cube computed once from the full tables, and appended to a results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brickwise.operators import requests as req_ops
from brickwise.sources import uploads
from brickwise.streaming.tables import read_batches, write_batch

LINE_COLUMNS = ["line_id", "upload_id", "file_kind", "line_no", "line_text", "uploaded_at"]
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_text", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)


def upload_paths(root: str) -> dict[str, str]:
    return {
        "headers": f"{root}/headers",
        "waiting": f"{root}/waiting",
        uploads.CLIENT_KIND: f"{root}/client_records",
        uploads.LISTING_KIND: f"{root}/listing_records",
        "rejects": f"{root}/quarantine",
    }


def _lines_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return read_batches(spark, path, LINE_SCHEMA).where(F.col("batch_id") < batch_id).select(*LINE_COLUMNS)


def start_upload_ingest(
    lines_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that appends accepted records and quarantines rejected ones."""
    paths = upload_paths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*LINE_COLUMNS).persist()
        records = lines.where("line_no > 1")
        new_headers = lines.where("line_no = 1")
        headers = _lines_before(spark, paths["headers"], batch_id).unionByName(new_headers)
        woken = _lines_before(spark, paths["waiting"], batch_id).join(new_headers, "upload_id", "left_semi")
        readable = records.join(headers, "upload_id", "left_semi").unionByName(woken.select(*LINE_COLUMNS))
        todo = readable.select(*LINE_COLUMNS).unionByName(headers).persist()

        write_batch(uploads.accepted_records(todo, uploads.CLIENT_KIND), paths[uploads.CLIENT_KIND], batch_id)
        write_batch(uploads.accepted_records(todo, uploads.LISTING_KIND), paths[uploads.LISTING_KIND], batch_id)
        write_batch(uploads.upload_rejects(todo), paths["rejects"], batch_id)
        write_batch(records.join(headers, "upload_id", "left_anti").select(*LINE_COLUMNS), paths["waiting"], batch_id)
        write_batch(new_headers, paths["headers"], batch_id)
        todo.unpersist()
        lines.unpersist()

    writer = lines_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def accepted_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The accepted records of one file kind written so far."""
    columns = ", ".join(f"{c} string" for c in uploads.KIND_COLUMNS[kind])
    schema = T._parse_datatype_string(f"upload_id bigint, line_no int, {columns}")
    return read_batches(spark, upload_paths(root)[kind], schema).drop("batch_id")


def upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per upload seen so far: kind, accepted and rejected record counts from the written tables."""
    paths = upload_paths(root)
    seen = read_batches(spark, paths["headers"], LINE_SCHEMA).select("upload_id", "file_kind").distinct()

    def counts(path: str, schema: str, name: str) -> DataFrame:
        rows = read_batches(spark, path, T._parse_datatype_string(schema))
        return rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias(name))

    accepted_schema = "upload_id bigint, line_no int"
    accepted = counts(paths[uploads.CLIENT_KIND], accepted_schema, "n").unionByName(
        counts(paths[uploads.LISTING_KIND], accepted_schema, "n")
    )
    accepted = accepted.groupBy("upload_id").agg(F.sum("n").alias("accepted"))
    rejected = counts(paths["rejects"], "upload_id bigint, line_no int, reason string, line_text string", "rejected")
    out = seen.join(accepted, "upload_id", "left").join(rejected, "upload_id", "left")
    return out.select(
        "upload_id",
        "file_kind",
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


# ---------------------------------------------------------------- filter requests

ANSWER_SCHEMA = "request_id bigint, buyers bigint, total_investment double, loan_rate double, investment_rate double"


def start_request_answers(
    requests_stream: DataFrame, cube: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer each micro-batch of filter requests with headline buyer figures."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(req_ops.filtered_kpis(batch, cube), table_path, batch_id)

    writer = requests_stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answers(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_batches(spark, table_path, T._parse_datatype_string(ANSWER_SCHEMA))
    return rows.drop("batch_id")
