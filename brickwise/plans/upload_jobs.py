"""Jobs over uploaded CSV files: headers, rejects and accepted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.plans.cleaning_jobs import sql_trim
from brickwise.session import scratch_path
from brickwise.sources import tables, uploads
from brickwise.streaming import ingest
from brickwise.streaming.tables import stream_table

# ------------------------------------------------------------ reference SQL
# The same field grammar in RE2 syntax (DuckDB), without possessive loops.

_FIELD_RE2 = r'(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)'
_UNQUOTE_RE2 = r'^"((?:[^"]|"")*)"([\s\S]*)$'
_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in config.NA_TOKENS)

_PARSED_SQL = f"""
SELECT *, regexp_full_match(line_text, '{_FIELD_RE2}(?:,{_FIELD_RE2})*') AS ok,
  list_transform(regexp_extract_all(',' || line_text, ',({_FIELD_RE2})', 1),
    lambda f: CASE WHEN starts_with(f, '"')
      THEN replace(regexp_extract(f, '{_UNQUOTE_RE2}', 1), '""', '"') || regexp_extract(f, '{_UNQUOTE_RE2}', 2)
      ELSE f END) AS vals
FROM upload_lines
"""

_RECORDS_SQL = f"""
WITH l AS ({_PARSED_SQL}),
h AS (SELECT upload_id, file_kind, list_transform(vals, lambda v: {sql_trim('v')}) AS names FROM l WHERE line_no = 1)
SELECT l.*, h.names,
  CASE WHEN NOT l.ok THEN 'open_quote' WHEN len(l.vals) > coalesce(len(h.names), 0) THEN 'too_many_fields' END AS reason
FROM l LEFT JOIN h USING (upload_id)
WHERE l.line_no > 1 AND l.line_text <> ''
"""

UPLOAD_REJECTS_SQL = f"SELECT upload_id, line_no, reason, line_text FROM ({_RECORDS_SQL}) AS r WHERE reason IS NOT NULL"


def _ingest_sql(kind: str) -> str:
    cols = []
    for c in uploads.KIND_COLUMNS[kind]:
        pos = f"coalesce(list_position(names, '{c}'), 0)"
        value = f"CASE WHEN {pos} > 0 AND {pos} <= len(vals) THEN vals[{pos}] END"
        cols.append(f"CASE WHEN {value} IN ({_NA_SQL}) THEN NULL ELSE {value} END AS {c}")
    return (
        f"SELECT upload_id, line_no, {', '.join(cols)} FROM ({_RECORDS_SQL}) AS r "
        f"WHERE reason IS NULL AND file_kind = '{kind}'"
    )


INGEST_CLIENT_UPLOADS_SQL = _ingest_sql(uploads.CLIENT_KIND)
INGEST_LISTING_UPLOADS_SQL = _ingest_sql(uploads.LISTING_KIND)

_KNOWN_CASE = " ".join(
    f"WHEN '{k}' THEN [{', '.join(repr(c) for c in v)}]" for k, v in uploads.KIND_COLUMNS.items()
)
UPLOAD_HEADERS_SQL = f"""
WITH l AS ({_PARSED_SQL}),
h AS (SELECT upload_id, file_kind, list_transform(vals, lambda v: {sql_trim('v')}) AS names FROM l WHERE line_no = 1),
e AS (SELECT upload_id, file_kind, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS position FROM h)
SELECT upload_id, CAST(position AS INTEGER) AS position, column_name,
  coalesce(list_contains(CASE file_kind {_KNOWN_CASE} END, column_name), false) AS known
FROM e
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.upload_lines(spark, folder)


def upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed header names of every uploaded file, with whether each is a known column."""
    return uploads.upload_headers(_lines(spark, folder))


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded records that cannot be read, with the reason."""
    return uploads.upload_rejects(_lines(spark, folder))


def _ingest(spark: SparkSession, folder: str, kind: str, work_dir: str | None) -> DataFrame:
    root = work_dir or scratch_path(spark, f"uploads_{kind}")
    lines = stream_table(spark, folder, tables.UPLOAD_LINES).where(F.col("file_kind") == kind)
    ingest.start_upload_ingest(lines, f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return ingest.accepted_records(spark, f"{root}/tables", kind)


def ingest_client_uploads(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Accepted records of uploaded client files as raw client rows.

    Accepted records and the quarantine of rejected ones, with their reason, are
    written under ``work_dir``. Started again with the same folder after a stop,
    the job goes on where it stopped and writes every record once.
    """
    return _ingest(spark, folder, uploads.CLIENT_KIND, work_dir)


def ingest_listing_uploads(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Accepted records of uploaded listing files as raw listing rows; written like the client files."""
    return _ingest(spark, folder, uploads.LISTING_KIND, work_dir)
