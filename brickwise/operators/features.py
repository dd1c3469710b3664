"""Per-buyer property features and the modelling table.

Listings are aggregated per buyer reference before the join, so the join
sees one row per key on both sides: a buyer owning a third of all listings
is reduced map-side by the partial aggregation and never skews the join.
Both sides come out of aggregations hash-partitioned on the join key, which
lets the sort-merge join reuse that partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators.cleaning import clients_clean, properties_clean, sold_listings
from brickwise.operators.quantiles import exact_percentiles
from brickwise.session import stored


def sold_properties(properties: DataFrame) -> DataFrame:
    """Listings with a buyer reference; no status column is read."""
    return properties.where(F.col("client_ref").isNotNull())


ROLLUP_COLUMNS = [
    "client_ref",
    "property_count",
    "total_investment",
    "avg_sale_price",
    "max_sale_price",
    "avg_floor_area_sqft",
    "office_units",
    "apartment_units",
    "first_purchase_date",
    "latest_purchase_date",
]


def purchase_rollup(sold: DataFrame) -> DataFrame:
    """Counts, money, area, unit mix and purchase dates per exact buyer reference.

    Money is summed as exact decimals so the totals do not depend on how the
    rows are split; means divide the exact sum by the count of prices.
    """
    price = F.col("sale_price_num")
    agg = sold.groupBy("client_ref").agg(
        F.count("listing_id").alias("property_count"),
        F.sum(price).alias("_price_sum"),
        F.count(price).alias("_price_n"),
        F.max(price).cast("double").alias("max_sale_price"),
        F.avg("floor_area_sqft").alias("avg_floor_area_sqft"),
        F.count_if(F.col("unit_category") == config.OFFICE_CATEGORY).alias("office_units"),
        F.count_if(F.col("unit_category") == config.APARTMENT_CATEGORY).alias("apartment_units"),
        F.min("transaction_date_parsed").alias("first_purchase_date"),
        F.max("transaction_date_parsed").alias("latest_purchase_date"),
    )
    return agg.withColumns(
        {
            "total_investment": F.coalesce(F.col("_price_sum").cast("double"), F.lit(0.0)),
            "avg_sale_price": F.col("_price_sum").cast("double") / F.nullif(F.col("_price_n"), F.lit(0)),
        }
    ).select(*ROLLUP_COLUMNS)


def unit_mix(rollup: DataFrame) -> DataFrame:
    """Office and apartment shares of the counted listings; 0 when none are counted."""

    def ratio(units: str):
        return F.when(F.col("property_count") > 0, F.col(units) / F.col("property_count")).otherwise(F.lit(0.0))

    return rollup.withColumns({"office_ratio": ratio("office_units"), "apartment_ratio": ratio("apartment_units")})


PROPERTY_FEATURE_COLUMNS = [*ROLLUP_COLUMNS, "office_ratio", "apartment_ratio"]


def property_features(properties: DataFrame) -> DataFrame:
    """Rollup of the sold listings with unit-mix ratios, one row per buyer reference."""
    return unit_mix(purchase_rollup(sold_properties(properties))).select(*PROPERTY_FEATURE_COLUMNS)


def join_purchases(clients: DataFrame, features: DataFrame) -> DataFrame:
    """Left join on exact ``client_id = client_ref``.

    Clients without purchases keep NULL features, purchases of unknown or
    padded references drop out. Both sides are one row per key, and both
    grow with the data, so no side is broadcast by hint.
    """
    joined = clients.join(features, clients["client_id"] == features["client_ref"], "left")
    return joined.drop("client_ref")


def zero_fill(buyers: DataFrame) -> DataFrame:
    """Numeric property features become 0 where NULL; purchase dates stay NULL."""
    fills = {}
    for c in config.ZERO_FILL_COLUMNS:
        zero = F.lit(0) if c in ("property_count", "office_units", "apartment_units") else F.lit(0.0)
        fills[c] = F.coalesce(F.col(c), zero)
    return buyers.withColumns(fills)


def buyer_flags(buyers: DataFrame) -> DataFrame:
    """Four 0/1 flags from exact, case-sensitive label matches."""
    return buyers.withColumns(
        {
            "investment_buyer": (F.col("acquisition_purpose") == config.INVESTMENT_PURPOSE).cast("int"),
            "loan_applied_flag": (F.col("loan_applied") == config.LOAN_YES).cast("int"),
            "corporate_flag": (F.col("client_type") == config.CORPORATE_TYPE).cast("int"),
            "international_flag": (F.col("country") != config.HOME_COUNTRY).cast("int"),
        }
    )


def luxury_threshold(buyers: DataFrame) -> DataFrame:
    """One row: exact 75th percentile of ``avg_sale_price`` over all buyers, zeros included."""
    found = exact_percentiles(buyers, "avg_sale_price", [config.LUXURY_PERCENTILE])
    return found.select(F.col("quantiles")[0].alias("threshold"))


def approx_luxury_threshold(buyers: DataFrame, accuracy: int = config.APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """One row: a 75th percentile of ``avg_sale_price`` within n/accuracy ranks.

    A bounded quantile sketch per partition, merged once: the cost no longer
    follows the number of distinct prices. The threshold is a value that
    occurs among the buyers.
    """
    return buyers.agg(
        F.percentile_approx("avg_sale_price", config.LUXURY_PERCENTILE, accuracy).alias("threshold")
    )


def luxury_flag(buyers: DataFrame, threshold: DataFrame | None = None) -> DataFrame:
    """Flag buyers whose average sale price reaches the threshold (default: exact).

    For the exact threshold the buyers are stored first, so that the raw tables
    are read once; a listing that cannot be read fails the job there.
    """
    if threshold is None:
        buyers = stored(buyers, "buyers")
        threshold = luxury_threshold(buyers)
    flagged = buyers.join(F.broadcast(threshold.where("threshold IS NOT NULL")), how="cross")
    return flagged.withColumn("luxury_flag", (F.col("avg_sale_price") >= F.col("threshold")).cast("int"))


BUYER_TABLE_COLUMNS = [
    "client_id",
    "client_type",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "date_of_birth_parsed",
    "age",
    "satisfaction_score",
    "property_count",
    "total_investment",
    "avg_sale_price",
    "max_sale_price",
    "avg_floor_area_sqft",
    "office_units",
    "apartment_units",
    "office_ratio",
    "apartment_ratio",
    "first_purchase_date",
    "latest_purchase_date",
    "investment_buyer",
    "loan_applied_flag",
    "corporate_flag",
    "international_flag",
    "luxury_flag",
]


def zero_filled_buyers(
    clients: DataFrame,
    listings: DataFrame,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Cleaned clients joined to their property features, zero-filled; ``medians`` as in ``clients_clean``."""
    cleaned = clients_clean(clients, as_of, medians)
    features = property_features(properties_clean(sold_listings(listings)))
    return zero_fill(join_purchases(cleaned, features))


def buyer_table(clients: DataFrame, listings: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The modelling table: one cleaned row per client with features and five flags."""
    buyers = buyer_flags(zero_filled_buyers(clients, listings, as_of))
    return luxury_flag(buyers).select(*BUYER_TABLE_COLUMNS)


MODEL_FEATURE_COLUMNS = ["client_id", *config.NUMERIC_FEATURES, *config.CATEGORICAL_FEATURES]


def model_features(buyers: DataFrame) -> DataFrame:
    """The seven numeric and seven categorical model inputs, keyed by client id."""
    return buyers.select(
        "client_id",
        *[F.col(c).cast("double").alias(c) for c in config.NUMERIC_FEATURES],
        *config.CATEGORICAL_FEATURES,
    )
