"""Cleaning jobs over the raw client and listing tables.

Each job takes a session and the folder holding the raw tables and returns
a lazy DataFrame. Beside each job is reference SQL (DuckDB dialect, the raw
tables registered as views under their names) stating what the job returns;
the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.functions.dates import clamp
from brickwise.functions.text import to_number
from brickwise.operators import audits, cleaning
from brickwise.operators.cleaning import raw_age
from brickwise.operators.features import sold_properties as _sold
from brickwise.sources import tables

# ------------------------------------------------------------ SQL building blocks

_WS = config.WHITESPACE_CLASS


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_unknown(expr: str) -> str:
    t = sql_trim(expr)
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'Unknown' ELSE {t} END"


def sql_replace(expr: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {expr} END"


def sql_number(expr: str) -> str:
    t = sql_trim(expr)
    return f"CASE WHEN regexp_matches({t}, '{config.PLAIN_NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"


def sql_date(expr: str) -> str:
    t = sql_trim(expr)

    def mk(pat: str, y: int, m: int, d: int) -> str:
        parts = ", '-', ".join(f"regexp_extract({t}, '{pat}', {i})" for i in (y, m, d))
        return f"CAST(try_strptime(concat({parts}), '%Y-%m-%d') AS DATE)"

    ymd_d = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    xxy_d = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
    ymd_s = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    xxy_s = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    return (
        f"CASE WHEN regexp_matches({t}, '{ymd_d}') THEN {mk(ymd_d, 1, 2, 3)} "
        f"WHEN regexp_matches({t}, '{xxy_d}') THEN coalesce({mk(xxy_d, 3, 2, 1)}, {mk(xxy_d, 3, 1, 2)}) "
        f"WHEN regexp_matches({t}, '{ymd_s}') THEN {mk(ymd_s, 1, 2, 3)} "
        f"WHEN regexp_matches({t}, '{xxy_s}') THEN coalesce({mk(xxy_s, 3, 1, 2)}, {mk(xxy_s, 3, 2, 1)}) END"
    )


def sql_price(expr: str) -> str:
    t = sql_trim(f"regexp_replace({expr}, '[$,]', '', 'g')")
    return f"CASE WHEN regexp_matches({t}, '{config.PLAIN_NUMBER_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


_AS_OF_SQL = f"DATE '{config.DEFAULT_AS_OF.isoformat()}'"

# Every raw client row cleaned on its own (trimmed, labels filled and mapped,
# dates parsed, clamped age, numeric score).
CLIENT_ROWS_SQL = f"""
SELECT line_no,
  {sql_trim('client_id')} AS client_id,
  {sql_replace(sql_unknown('client_type'), config.CLIENT_TYPE_SYNONYMS)} AS client_type,
  {sql_trim('first_name')} AS first_name,
  {sql_trim('last_name')} AS last_name,
  {sql_unknown('gender')} AS gender,
  {sql_unknown('country')} AS country,
  {sql_unknown('region')} AS region,
  {sql_replace(sql_unknown('acquisition_purpose'), config.PURPOSE_SYNONYMS)} AS acquisition_purpose,
  {sql_replace(sql_unknown('loan_applied'), config.LOAN_SYNONYMS)} AS loan_applied,
  {sql_unknown('referral_channel')} AS referral_channel,
  {sql_date('date_of_birth')} AS date_of_birth_parsed,
  CASE WHEN r.raw_age < 18 THEN 18.0 WHEN r.raw_age > 100 THEN 100.0 ELSE r.raw_age END AS age,
  {sql_number('satisfaction_score')} AS satisfaction_score
FROM client_records,
LATERAL (SELECT round(date_diff('day', {sql_date('date_of_birth')}, {_AS_OF_SQL}) / 365.25, 1) AS raw_age) AS r
"""

CLIENTS_CLEAN_SQL = f"""
WITH rows AS ({CLIENT_ROWS_SQL}),
med AS (SELECT median(age) AS m_age, median(satisfaction_score) AS m_sat FROM rows),
kept AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY line_no) = 1
)
SELECT client_id, line_no, client_type, first_name, last_name, gender, country, region,
  acquisition_purpose, loan_applied, referral_channel, date_of_birth_parsed,
  coalesce(age, m_age) AS age, coalesce(satisfaction_score, m_sat) AS satisfaction_score
FROM kept, med
"""

PROPERTIES_CLEAN_SQL = f"""
SELECT line_no, listing_id,
  CASE WHEN client_ref = '' THEN NULL ELSE client_ref END AS client_ref,
  {sql_price('sale_price')} AS sale_price_num,
  {sql_number('floor_area_sqft')} AS floor_area_sqft,
  unit_category,
  {sql_date('transaction_date')} AS transaction_date_parsed
FROM listing_records
"""

TRIM_TEXT_SQL = "SELECT line_no, " + ", ".join(
    f"{sql_trim(c)} AS {c}"
    for c in ["client_id", "first_name", "last_name", *config.LABEL_COLUMNS]
) + " FROM client_records"

FILL_UNKNOWN_SQL = "SELECT line_no, " + ", ".join(
    f"{sql_unknown(c)} AS {c}" for c in config.LABEL_COLUMNS
) + " FROM client_records"

CANONICAL_CLIENT_TYPE_SQL = (
    f"SELECT line_no, {sql_replace(sql_unknown('client_type'), config.CLIENT_TYPE_SYNONYMS)} AS client_type "
    "FROM client_records"
)
CANONICAL_PURPOSE_SQL = (
    f"SELECT line_no, {sql_replace(sql_unknown('acquisition_purpose'), config.PURPOSE_SYNONYMS)} "
    "AS acquisition_purpose FROM client_records"
)
CANONICAL_LOAN_SQL = (
    f"SELECT line_no, {sql_replace(sql_unknown('loan_applied'), config.LOAN_SYNONYMS)} AS loan_applied "
    "FROM client_records"
)
DERIVE_AGE_SQL = (
    f"SELECT line_no, round(date_diff('day', {sql_date('date_of_birth')}, {_AS_OF_SQL}) / 365.25, 1) AS raw_age "
    "FROM client_records"
)
CLAMP_AGE_SQL = f"SELECT line_no, age FROM ({CLIENT_ROWS_SQL})"
COERCE_NUMERIC_SQL = (
    f"SELECT 'client_records' AS source, line_no, {sql_number('satisfaction_score')} AS value FROM client_records "
    f"UNION ALL SELECT 'listing_records' AS source, line_no, {sql_number('floor_area_sqft')} AS value "
    "FROM listing_records"
)
IMPUTE_MEDIAN_SQL = f"""
WITH rows AS ({CLIENT_ROWS_SQL}),
med AS (SELECT median(age) AS m_age, median(satisfaction_score) AS m_sat FROM rows)
SELECT line_no, coalesce(age, m_age) AS age, coalesce(satisfaction_score, m_sat) AS satisfaction_score
FROM rows, med
"""
DEDUPE_CLIENTS_SQL = f"""
SELECT {sql_trim('client_id')} AS client_id, min(line_no) AS kept_line_no, count(*) AS raw_rows
FROM client_records GROUP BY 1
"""
STANDARDIZE_DATES_SQL = (
    f"SELECT 'client_records' AS source, line_no, {sql_date('date_of_birth')} AS parsed FROM client_records "
    f"UNION ALL SELECT 'listing_records' AS source, line_no, {sql_date('transaction_date')} AS parsed "
    "FROM listing_records"
)
NULL_BLANK_REF_SQL = "SELECT line_no, CASE WHEN client_ref = '' THEN NULL ELSE client_ref END AS client_ref FROM listing_records"
NORMALIZE_PRICES_SQL = f"SELECT line_no, {sql_price('sale_price')} AS sale_price_num FROM listing_records"
SOLD_PROPERTIES_SQL = f"SELECT * FROM ({PROPERTIES_CLEAN_SQL}) WHERE client_ref IS NOT NULL"
INVALID_SOLD_PRICES_SQL = f"""
SELECT line_no, client_ref, sale_price FROM listing_records
WHERE client_ref IS NOT NULL AND client_ref <> '' AND sale_price IS NOT NULL
  AND {sql_price('sale_price')} IS NULL
"""


def _quality_sql(table: str, column: str) -> str:
    value = sql_trim(column)
    parsed = {
        "date_of_birth": sql_date, "transaction_date": sql_date, "satisfaction_score": sql_number,
        "floor_area_sqft": sql_number, "sale_price": sql_price,
    }.get(column)
    unreadable = f"count(*) FILTER ({value} <> '' AND {parsed(column)} IS NULL)" if parsed else "0"
    return f"""
SELECT '{table}' AS source, '{column}' AS column_name, count(*) AS raw_rows,
  count(*) FILTER ({column} IS NULL OR {value} = '') AS missing, {unreadable} AS unreadable,
  count(DISTINCT {column}) FILTER ({value} <> '') AS distinct_values
FROM {table}
"""


INPUT_QUALITY_SQL = " UNION ALL ".join(
    [_quality_sql(tables.CLIENT_RECORDS, c) for c in config.CLIENT_COLUMNS]
    + [_quality_sql(tables.LISTING_RECORDS, c) for c in config.LISTING_COLUMNS]
)

RELIST_HISTORY_SQL = f"""
WITH v AS (
  SELECT listing_id, client_ref, sale_price, min(line_no) AS first_line_no, count(*) AS copies
  FROM listing_records WHERE listing_id IS NOT NULL
  GROUP BY listing_id, client_ref, sale_price, floor_area_sqft, unit_category, transaction_date
),
n AS (
  SELECT a.*, {sql_price('a.sale_price')} AS sale_price_num,
    (SELECT count(*) FROM v AS b WHERE b.listing_id = a.listing_id AND b.first_line_no <= a.first_line_no) AS version,
    (SELECT count(*) FROM v AS b WHERE b.listing_id = a.listing_id) AS versions
  FROM v AS a
)
SELECT n.listing_id, CAST(n.version AS INTEGER) AS version, n.first_line_no, n.copies,
  nullif(n.client_ref, '') AS client_ref, n.sale_price_num, n.sale_price_num - p.sale_price_num AS price_change,
  CASE WHEN n.client_ref <> '' THEN n.copies ELSE 0 END AS counted_rows
FROM n LEFT JOIN n AS p ON p.listing_id = n.listing_id AND p.version = n.version - 1
WHERE n.versions > 1
"""

DUPLICATE_CLIENT_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT {sql_trim('client_id')} AS client_id, line_no,
    row({', '.join(c for c in config.CLIENT_COLUMNS if c != 'client_id')}) AS version
  FROM client_records
)
SELECT client_id, count(*) AS raw_rows, count(DISTINCT version) AS versions, min(line_no) AS kept_line_no,
  count(DISTINCT version) > 1 AS conflicting
FROM v GROUP BY client_id HAVING count(*) > 1
"""


# ------------------------------------------------------------ jobs


def _clients(spark: SparkSession, folder: str) -> DataFrame:
    return tables.client_records(spark, folder)


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listing_records(spark, folder)


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw client rows with key, names and labels stripped of surrounding white space."""
    cols = ["line_no", "client_id", "first_name", "last_name", *config.LABEL_COLUMNS]
    return cleaning.trim_text(_clients(spark, folder)).select(*cols)


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Raw client rows with blank or missing labels set to 'Unknown'."""
    return cleaning.fill_unknown(_clients(spark, folder)).select("line_no", *config.LABEL_COLUMNS)


def _canonical(spark: SparkSession, folder: str, column: str) -> DataFrame:
    df = cleaning.canonical_labels(cleaning.fill_unknown(_clients(spark, folder)))
    return df.select("line_no", column)


def canonical_client_type(spark: SparkSession, folder: str) -> DataFrame:
    """Client type with synonyms of 'Company' mapped, per raw row."""
    return _canonical(spark, folder, "client_type")


def canonical_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition purpose with personal-use synonyms mapped to 'Home', per raw row."""
    return _canonical(spark, folder, "acquisition_purpose")


def canonical_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Loan answer with yes/no synonyms mapped, per raw row."""
    return _canonical(spark, folder, "loan_applied")


def derive_age(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Unclamped age in years on ``as_of`` per raw client row."""
    return _clients(spark, folder).select("line_no", raw_age("date_of_birth", as_of).alias("raw_age"))


def clamp_age(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Age clamped to [18, 100] per raw client row; missing stays missing."""
    age = clamp(raw_age("date_of_birth", as_of), config.MIN_AGE, config.MAX_AGE)
    return _clients(spark, folder).select("line_no", age.alias("age"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfaction scores and floor areas as numbers; non-numeric text is missing."""
    c = _clients(spark, folder).select(
        F.lit("client_records").alias("source"), "line_no", to_number("satisfaction_score").alias("value")
    )
    listing = _listings(spark, folder).select(
        F.lit("listing_records").alias("source"), "line_no", to_number("floor_area_sqft").alias("value")
    )
    return c.unionByName(listing)


def impute_median(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Age and score per raw client row with gaps filled by the exact medians over all rows."""
    rows = cleaning.clean_client_rows(_clients(spark, folder), as_of).select("line_no", "age", "satisfaction_score")
    return cleaning.impute_median(rows, ["age", "satisfaction_score"])


def dedupe_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per trimmed client id: the first line kept and how many raw rows it had."""
    return cleaning.dedupe_clients(_clients(spark, folder))


def clients_clean(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One cleaned, typed row per client."""
    return cleaning.clients_clean(_clients(spark, folder), as_of)


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and transaction date texts of both tables parsed into dates."""
    from brickwise.functions.dates import parse_mixed_date

    c = _clients(spark, folder).select(
        F.lit("client_records").alias("source"), "line_no", parse_mixed_date("date_of_birth").alias("parsed")
    )
    listing = _listings(spark, folder).select(
        F.lit("listing_records").alias("source"), "line_no", parse_mixed_date("transaction_date").alias("parsed")
    )
    return c.unionByName(listing)


def null_blank_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer reference per listing, empty meaning unsold; never trimmed."""
    return cleaning.null_blank_ref(_listings(spark, folder)).select("line_no", "client_ref")


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Sale prices in cents; fails on a malformed price of a sold listing."""
    return cleaning.normalize_prices(_listings(spark, folder)).select("line_no", "sale_price_num")


def properties_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows."""
    return cleaning.properties_clean(_listings(spark, folder))


def sold_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows that name a buyer."""
    return _sold(cleaning.properties_clean(cleaning.sold_listings(_listings(spark, folder))))


def invalid_sold_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Sold listings whose price cannot be read; empty means the price check passes."""
    return cleaning.invalid_sold_prices(_listings(spark, folder))


def duplicate_client_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated client ids with their raw row and version counts."""
    return audits.duplicate_client_conflicts(_clients(spark, folder))


def input_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw text column: how much is missing or unreadable, and how many values occur."""
    clients = audits.column_quality(_clients(spark, folder), tables.CLIENT_RECORDS, config.CLIENT_COLUMNS)
    return clients.unionByName(
        audits.column_quality(_listings(spark, folder), tables.LISTING_RECORDS, config.LISTING_COLUMNS)
    )


def relist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every relisted listing with price changes and the rows the features count."""
    return audits.relist_history(_listings(spark, folder))
