"""Cleaning of raw client and listing rows.

Row-level steps are narrow projections that fuse into one codegen stage.
The two whole-table statistics (the age and score medians) are one-row
aggregates joined back by broadcast, and deduplication is a single
aggregation on the trimmed client id whose partial, map-side phase keeps a
hot or NULL id from landing in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickwise import config
from brickwise.functions.dates import age_in_years, clamp, parse_mixed_date
from brickwise.functions.text import (
    blank_to_unknown,
    parse_price,
    price_is_malformed,
    replace_values,
    to_number,
    utrim,
)


class MalformedPriceError(ValueError):
    """A sold listing carries a sale price that is not a number."""


# ---------------------------------------------------------------- clients


def trim_text(clients: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from the key, names and labels."""
    present = [c for c in config.CLIENT_TEXT_COLUMNS if c in clients.columns]
    return clients.withColumns({c: utrim(c) for c in present})


def fill_unknown(clients: DataFrame) -> DataFrame:
    """Blank or missing labels (after trimming) become 'Unknown'."""
    return clients.withColumns({c: blank_to_unknown(utrim(c)) for c in config.LABEL_COLUMNS})


def canonical_labels(clients: DataFrame) -> DataFrame:
    """Map client type, purpose and loan synonyms to their canonical labels.

    Expects trimmed, Unknown-filled labels. Matching is whole-value and
    case-sensitive.
    """
    return clients.withColumns(
        {
            "client_type": replace_values("client_type", config.CLIENT_TYPE_SYNONYMS),
            "acquisition_purpose": replace_values("acquisition_purpose", config.PURPOSE_SYNONYMS),
            "loan_applied": replace_values("loan_applied", config.LOAN_SYNONYMS),
        }
    )


def raw_age(date_of_birth: str | Column, as_of: _dt.date) -> Column:
    return age_in_years(parse_mixed_date(date_of_birth), as_of)


def clean_client_rows(clients: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every raw client row cleaned on its own, before medians and deduplication.

    Adds ``date_of_birth_parsed``, clamped ``age`` and numeric
    ``satisfaction_score``; both may still be NULL.
    """
    df = fill_unknown(trim_text(clients))
    df = canonical_labels(df)
    df = df.withColumn("date_of_birth_parsed", parse_mixed_date("date_of_birth"))
    return df.withColumns(
        {
            "age": clamp(age_in_years("date_of_birth_parsed", as_of), config.MIN_AGE, config.MAX_AGE),
            "satisfaction_score": to_number("satisfaction_score"),
        }
    )


def column_medians(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the exact median of each column over all rows.

    The exact percentile keeps a value-to-count map per partition and merges
    those maps, so its cost follows the number of distinct values; ages are
    rounded to 0.1 years and clamped, and scores are few, so both stay small.
    """
    return rows.agg(*[F.median(c).alias(f"median_{c}") for c in columns])


def impute_median(rows: DataFrame, columns: list[str] = ("age", "satisfaction_score")) -> DataFrame:
    """Fill NULLs with each column's exact median over all given rows."""
    columns = list(columns)
    medians = column_medians(rows, columns)
    filled = rows.join(F.broadcast(medians), how="cross")
    return filled.withColumns({c: F.coalesce(F.col(c), F.col(f"median_{c}")) for c in columns}).drop(
        *[f"median_{c}" for c in columns]
    )


def first_row_per_client(rows: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order_col`` of every trimmed client id.

    NULL ids form one group. One aggregation: the minimum of a struct led by
    the order column picks the whole first row, and its partial phase reduces
    every map partition to one row per id before the shuffle.
    """
    value_cols = [c for c in rows.columns if c not in ("client_id", order_col)]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in value_cols])).alias("first")
    kept = rows.groupBy("client_id").agg(first)
    return kept.select("client_id", *[F.col(f"first.{c}").alias(c) for c in [order_col, *value_cols]])


def dedupe_clients(clients: DataFrame) -> DataFrame:
    """Per trimmed client id: the kept (lowest) line_no and the raw row count."""
    return (
        clients.select(utrim("client_id").alias("client_id"), "line_no")
        .groupBy("client_id")
        .agg(F.min("line_no").alias("kept_line_no"), F.count(F.lit(1)).alias("raw_rows"))
    )


CLIENTS_CLEAN_COLUMNS = [
    "client_id",
    "line_no",
    "client_type",
    "first_name",
    "last_name",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "date_of_birth_parsed",
    "age",
    "satisfaction_score",
]


def fill_medians(rows: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill missing ages and scores from one row of medians (median_age, median_satisfaction_score)."""
    return rows.join(F.broadcast(medians), how="cross").withColumns(
        {
            "age": F.coalesce("age", "median_age"),
            "satisfaction_score": F.coalesce("satisfaction_score", "median_satisfaction_score"),
        }
    )


def clients_clean(
    clients: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, medians: DataFrame | None = None
) -> DataFrame:
    """One typed row per trimmed client id, from its first raw row.

    Medians of age and score fill the kept row's gaps. They are taken over all
    raw rows before deduplication, unless ``medians`` holds those of another run
    (one row: median_age, median_satisfaction_score).
    """
    rows = clean_client_rows(clients, as_of).select(*CLIENTS_CLEAN_COLUMNS)
    if medians is None:
        medians = column_medians(rows, ["age", "satisfaction_score"])
    return fill_medians(first_row_per_client(rows), medians).select(*CLIENTS_CLEAN_COLUMNS)


# ---------------------------------------------------------------- listings


def null_blank_ref(listings: DataFrame) -> DataFrame:
    """An exactly empty buyer reference means unsold; references are not trimmed."""
    return listings.withColumn(
        "client_ref", F.when(F.col("client_ref") == "", F.lit(None)).otherwise(F.col("client_ref"))
    )


def is_sold(client_ref: str | Column = "client_ref") -> Column:
    c = F.col(client_ref) if isinstance(client_ref, str) else client_ref
    return c.isNotNull() & (c != "")


def sold_listings(listings: DataFrame) -> DataFrame:
    """Raw listing rows with a non-empty buyer reference.

    The same rows that stay sold after cleaning, stated on the raw column so
    that the Parquet scan can skip unsold rows before any parsing.
    """
    return listings.where(is_sold("client_ref"))


def normalize_prices(listings: DataFrame) -> DataFrame:
    """Add ``sale_price_num`` in cents; a malformed price on a sold row fails the job.

    The check is a ``raise_error`` inside a filter, so it runs where the rows are,
    with no extra pass, and also when nothing reads the price. Unsold rows with
    junk prices get NULL.
    """
    malformed_sold = price_is_malformed("sale_price") & is_sold("client_ref")
    error = F.raise_error(
        F.concat(
            F.lit(f"{MalformedPriceError.__name__}: malformed sale price on sold listing line_no="),
            F.col("line_no").cast("string"),
            F.lit(": "),
            F.col("sale_price"),
        )
    )
    checked = listings.where(F.when(malformed_sold, error.cast("boolean")).otherwise(F.lit(True)))
    return checked.withColumn("sale_price_num", parse_price("sale_price"))


PROPERTIES_CLEAN_COLUMNS = [
    "line_no",
    "listing_id",
    "client_ref",
    "sale_price_num",
    "floor_area_sqft",
    "unit_category",
    "transaction_date_parsed",
]


def properties_clean(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed listing rows: blank references, prices, areas and dates, and the raw columns to ``keep``.

    No deduplication.
    """
    df = normalize_prices(listings)
    df = null_blank_ref(df)
    return df.withColumns(
        {
            "floor_area_sqft": to_number("floor_area_sqft"),
            "transaction_date_parsed": parse_mixed_date("transaction_date"),
        }
    ).select(*PROPERTIES_CLEAN_COLUMNS, *keep)


def invalid_sold_prices(listings: DataFrame) -> DataFrame:
    """Sold listings whose price is malformed: the rows that make a run fail."""
    return listings.where(is_sold("client_ref") & price_is_malformed("sale_price")).select(
        "line_no", "client_ref", "sale_price"
    )
