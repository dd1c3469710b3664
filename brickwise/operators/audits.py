"""Data-quality audits: repeated clients, relisted listings, purchases that drop out, values that cannot be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickwise import config
from brickwise.functions.dates import parse_mixed_date
from brickwise.functions.text import price_is_malformed, to_number, utrim
from brickwise.operators.cleaning import normalize_prices

RAW_CLIENT_VALUE_COLUMNS = [c for c in config.CLIENT_COLUMNS if c != "client_id"]

# Typed columns of both raw tables, with the test that a present value fails.
UNREADABLE = {
    "date_of_birth": lambda c: parse_mixed_date(c).isNull(),
    "satisfaction_score": lambda c: to_number(c).isNull(),
    "floor_area_sqft": lambda c: to_number(c).isNull(),
    "transaction_date": lambda c: parse_mixed_date(c).isNull(),
    "sale_price": price_is_malformed,
}


def duplicate_client_conflicts(clients: DataFrame) -> DataFrame:
    """Per repeated trimmed client id: raw rows, distinct raw versions, kept line, conflict flag.

    Two aggregations, both with a map-side phase: first per (id, raw version),
    then per id, so an id holding a third of all rows is still reduced
    before each shuffle.
    """
    version = F.struct(*[F.col(c) for c in RAW_CLIENT_VALUE_COLUMNS]).alias("_version")
    per_version = (
        clients.select(utrim("client_id").alias("client_id"), version, "line_no")
        .groupBy("client_id", "_version")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("line_no").alias("_first"))
    )
    per_id = per_version.groupBy("client_id").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("kept_line_no"),
    )
    return per_id.where(F.col("raw_rows") > 1).select(
        "client_id", "raw_rows", "versions", "kept_line_no", (F.col("versions") > 1).alias("conflicting")
    )


def orphan_purchases(properties: DataFrame, clients: DataFrame) -> DataFrame:
    """Sold-listing references that match no cleaned client id exactly.

    Listings are first reduced to one row per reference, so the anti-join
    and the trimmed lookup see unique keys on both sides.
    """
    per_ref = (
        properties.where(F.col("client_ref").isNotNull())
        .groupBy("client_ref")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("sale_price_num").cast("double"), F.lit(0.0)).alias("investment"),
        )
    )
    ids = clients.select("client_id").where(F.col("client_id").isNotNull())
    orphans = per_ref.join(ids, per_ref["client_ref"] == ids["client_id"], "left_anti")
    orphans = orphans.withColumn("_trimmed", utrim("client_ref"))
    matched = ids.select(F.col("client_id").alias("_trimmed"), F.lit(True).alias("trimmed_match"))
    out = orphans.join(matched, "_trimmed", "left")
    return out.select(
        "client_ref",
        "listings",
        "investment",
        (F.col("client_ref") != F.col("_trimmed")).alias("padded"),
        F.coalesce(F.col("trimmed_match"), F.lit(False)).alias("trimmed_match"),
    )


def column_quality(rows: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Per text column: all rows, missing ones, unreadable ones and distinct values that are present.

    Every value is judged once however often it occurs. The columns are counted
    one by one, so a task holds the different values of one column only. A column
    of an empty table has a row of zeros.
    """

    def quality(column: str) -> DataFrame:
        values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        present = F.coalesce(utrim("value") != "", F.lit(False))
        failed = UNREADABLE[column]("value") if column in UNREADABLE else F.lit(False)
        found = values.select("n", present.alias("present"), (present & failed).alias("unreadable"))
        counts = {
            "raw_rows": F.sum("n"),
            "missing": F.sum(F.when(~F.col("present"), F.col("n"))),
            "unreadable": F.sum(F.when(F.col("unreadable"), F.col("n"))),
            "distinct_values": F.count_if("present"),
        }
        totals = found.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])
        return totals.select(F.lit(source).alias("source"), F.lit(column).alias("column_name"), *counts)

    return reduce(DataFrame.unionByName, [quality(c) for c in columns])


def relist_history(listings: DataFrame) -> DataFrame:
    """Versions of every relisted listing in the order they first came, with price changes.

    A version is a distinct combination of the raw terms; resent rows are
    copies of it. ``counted_rows`` says how many of them the property features
    count, which is every row that names a buyer.
    """
    terms = [c for c in config.LISTING_COLUMNS if c != "listing_id"]
    versions = (
        normalize_prices(listings.where("listing_id IS NOT NULL"))
        .groupBy("listing_id", *terms, "sale_price_num")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
    )
    in_order = Window.partitionBy("listing_id").orderBy("first_line_no")
    change = F.col("sale_price_num") - F.lag("sale_price_num").over(in_order)
    numbered = versions.select(
        "listing_id",
        F.row_number().over(in_order).alias("version"),
        "first_line_no",
        "copies",
        F.nullif("client_ref", F.lit("")).alias("client_ref"),
        "sale_price_num",
        change.cast("decimal(18,2)").alias("price_change"),
        F.count(F.lit(1)).over(Window.partitionBy("listing_id")).alias("versions"),
    )
    counted = F.when(F.col("client_ref").isNotNull(), F.col("copies")).otherwise(F.lit(0)).cast("bigint")
    return numbered.where("versions > 1").drop("versions").withColumn("counted_rows", counted)
