"""When listings are sold, how soon buyers come back, and whom unsold listings suit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickwise.functions.text import utrim
from brickwise.operators.quantiles import exact_percentiles
from brickwise.session import stored


def monthly_sales(sold: DataFrame, clients: DataFrame) -> DataFrame:
    """Sold listings and the investment of known clients per transaction month and unit category.

    ``sold`` holds cleaned listings, ``clients`` raw client rows. Listings are
    added up per buyer reference first, so the largest buyer meets the client
    ids as a few rows.
    """
    per_buyer = sold.groupBy(
        "client_ref", F.trunc("transaction_date_parsed", "month").alias("month"), "unit_category"
    ).agg(F.count(F.lit(1)).alias("listings"), F.sum("sale_price_num").alias("amount"))
    ids = clients.select(utrim("client_id").alias("client_ref")).distinct().withColumn("known", F.lit(True))
    return (
        per_buyer.join(ids, "client_ref", "left")
        .groupBy("month", "unit_category")
        .agg(
            F.sum("listings").alias("sold_listings"),
            F.coalesce(F.sum(F.when(F.col("known"), F.col("amount"))).cast("double"), F.lit(0.0)).alias("linked_investment"),
        )
    )


def repeat_purchases(segments: DataFrame, sold: DataFrame) -> DataFrame:
    """Per segment: buyers with dated purchases, those who bought again, how soon, and what that brought.

    All purchases of a buyer on one date count as one purchase day, so the rows
    put in order per buyer are never more than the days of the calendar.
    """
    days = (
        sold.where("transaction_date_parsed IS NOT NULL")
        .groupBy("client_ref", F.col("transaction_date_parsed").alias("day"))
        .agg(F.sum("sale_price_num").alias("amount"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("client_ref").orderBy("day")))
    )
    per_buyer = days.groupBy("client_ref").agg(
        F.min(F.when(F.col("nth") == 2, F.col("day"))).alias("second_day"),
        F.min("day").alias("first_day"),
        F.sum(F.when(F.col("nth") > 1, F.col("amount"))).alias("later"),
    )
    joined = segments.select("client_id", "segment_name").join(
        per_buyer, F.col("client_id") == F.col("client_ref"), "left"
    )
    return joined.groupBy("segment_name").agg(
        F.count("first_day").alias("dated_buyers"),
        F.count("second_day").alias("repeat_buyers"),
        F.median(F.date_diff("second_day", "first_day")).alias("median_days"),
        F.coalesce(F.sum("later").cast("double"), F.lit(0.0)).alias("later_investment"),
    )


def price_ranges(sold: DataFrame, segments: DataFrame) -> DataFrame:
    """Purchases and the middle half of prices, per segment and unit category as written.

    Equal prices of a buyer are added up before buyers meet their segments, so the
    largest buyer is no hot key.
    """
    prices = (
        sold.where("sale_price_num IS NOT NULL")
        .groupBy("client_ref", "unit_category", "sale_price_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paid = stored(
        prices.join(segments.select("client_id", "segment_name"), F.col("client_ref") == F.col("client_id"))
        .groupBy(F.struct("segment_name", "unit_category").alias("market"), "sale_price_num")
        .agg(F.sum("n").alias("n")),
        "prices_paid",
    )
    purchases = paid.groupBy("market").agg(F.sum("n").alias("purchases"))
    middle = exact_percentiles(paid, "sale_price_num", [0.25, 0.75], key="market", count="n")
    return purchases.join(middle, "market").select(
        "market.*", "purchases", F.col("quantiles")[0].alias("low"), F.col("quantiles")[1].alias("high")
    )


def inventory_match(listings: DataFrame, sold: DataFrame, segments: DataFrame) -> DataFrame:
    """For every unsold listing with a price, the segments that usually pay as much for its kind of unit.

    ``listings`` and ``sold`` hold cleaned listings. The latest row of a listing
    counts; rows without a listing_id are listings of their own.
    """
    values = F.struct("line_no", "client_ref", "unit_category", "sale_price_num")
    alone = F.when(F.col("listing_id").isNull(), F.col("line_no"))
    current = listings.groupBy("listing_id", alone.alias("alone")).agg(F.max(values).alias("latest"))
    inventory = current.select("listing_id", "latest.*").where("client_ref IS NULL AND sale_price_num IS NOT NULL")
    ranges = price_ranges(sold, segments).withColumnRenamed("unit_category", "category")
    suits = F.col("unit_category").eqNullSafe(F.col("category")) & F.col("sale_price_num").between(F.col("low"), F.col("high"))
    return inventory.join(ranges, suits).select(
        "line_no", "segment_name", "listing_id", "unit_category", "sale_price_num", "purchases", "low", "high"
    )
