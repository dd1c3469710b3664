"""Readers for the raw input tables.

Raw tables arrive as Parquet files named after the table inside one folder:
``client_records``, ``listing_records``, ``upload_lines`` and
``filter_requests``. Every text column stays raw; cleaning happens in the
operators. Required columns are checked before any work starts, so a missing
column fails at once instead of deep inside a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from brickwise import config

CLIENT_RECORDS = "client_records"
LISTING_RECORDS = "listing_records"
UPLOAD_LINES = "upload_lines"
FILTER_REQUESTS = "filter_requests"

REQUIRED_COLUMNS = {
    CLIENT_RECORDS: ["line_no", *config.CLIENT_COLUMNS],
    LISTING_RECORDS: ["line_no", *config.LISTING_COLUMNS],
    UPLOAD_LINES: ["line_id", "upload_id", "file_kind", "line_no", "line_text", "uploaded_at"],
    FILTER_REQUESTS: ["request_id", "countries", "regions", "purposes", "client_types", "segment_name"],
}


class MissingColumnsError(ValueError):
    """An input table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail before any work when a required column is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from a folder, check its required columns."""
    df = spark.read.parquet(table_path(folder, name))
    if name in REQUIRED_COLUMNS:
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def client_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLIENT_RECORDS)


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_RECORDS)


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPLOAD_LINES)


def filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTER_REQUESTS)
