"""Jobs that build per-buyer property features and the modelling table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators import audits, cleaning, features, sales
from brickwise.plans.cleaning_jobs import CLIENTS_CLEAN_SQL, PROPERTIES_CLEAN_SQL
from brickwise.session import stored
from brickwise.sources import tables

PURCHASE_ROLLUP_SQL = f"""
SELECT client_ref,
  count(listing_id) AS property_count,
  coalesce(CAST(sum(sale_price_num) AS DOUBLE), 0.0) AS total_investment,
  CAST(sum(sale_price_num) AS DOUBLE) / nullif(count(sale_price_num), 0) AS avg_sale_price,
  CAST(max(sale_price_num) AS DOUBLE) AS max_sale_price,
  avg(floor_area_sqft) AS avg_floor_area_sqft,
  CAST(count_if(coalesce(unit_category = '{config.OFFICE_CATEGORY}', false)) AS BIGINT) AS office_units,
  CAST(count_if(coalesce(unit_category = '{config.APARTMENT_CATEGORY}', false)) AS BIGINT) AS apartment_units,
  min(transaction_date_parsed) AS first_purchase_date,
  max(transaction_date_parsed) AS latest_purchase_date
FROM ({PROPERTIES_CLEAN_SQL}) AS p
WHERE client_ref IS NOT NULL
GROUP BY client_ref
"""

PROPERTY_FEATURES_SQL = f"""
SELECT *,
  CASE WHEN property_count > 0 THEN office_units / property_count ELSE 0.0 END AS office_ratio,
  CASE WHEN property_count > 0 THEN apartment_units / property_count ELSE 0.0 END AS apartment_ratio
FROM ({PURCHASE_ROLLUP_SQL}) AS r
"""

UNIT_MIX_SQL = f"SELECT client_ref, office_ratio, apartment_ratio FROM ({PROPERTY_FEATURES_SQL}) AS f"

JOIN_PURCHASES_SQL = f"""
SELECT c.client_id, f.property_count, f.total_investment, f.avg_sale_price, f.avg_floor_area_sqft,
  f.office_units, f.office_ratio, f.first_purchase_date
FROM ({CLIENTS_CLEAN_SQL}) AS c LEFT JOIN ({PROPERTY_FEATURES_SQL}) AS f ON c.client_id = f.client_ref
"""

# Clean clients, left-joined to property features, zero-filled.
ZERO_FILLED_SQL = f"""
SELECT c.*,
  coalesce(f.property_count, 0) AS property_count,
  coalesce(f.total_investment, 0.0) AS total_investment,
  coalesce(f.avg_sale_price, 0.0) AS avg_sale_price,
  coalesce(f.max_sale_price, 0.0) AS max_sale_price,
  coalesce(f.avg_floor_area_sqft, 0.0) AS avg_floor_area_sqft,
  coalesce(f.office_units, 0) AS office_units,
  coalesce(f.apartment_units, 0) AS apartment_units,
  coalesce(f.office_ratio, 0.0) AS office_ratio,
  coalesce(f.apartment_ratio, 0.0) AS apartment_ratio,
  f.first_purchase_date, f.latest_purchase_date
FROM ({CLIENTS_CLEAN_SQL}) AS c LEFT JOIN ({PROPERTY_FEATURES_SQL}) AS f ON c.client_id = f.client_ref
"""

ZERO_FILL_SQL = f"""
SELECT client_id, property_count, total_investment, avg_sale_price, max_sale_price, avg_floor_area_sqft,
  office_units, apartment_units, office_ratio, apartment_ratio, first_purchase_date, latest_purchase_date
FROM ({ZERO_FILLED_SQL}) AS z
"""

BUYER_FLAGS_SQL = f"""
SELECT client_id,
  CAST(acquisition_purpose = '{config.INVESTMENT_PURPOSE}' AS INTEGER) AS investment_buyer,
  CAST(loan_applied = '{config.LOAN_YES}' AS INTEGER) AS loan_applied_flag,
  CAST(client_type = '{config.CORPORATE_TYPE}' AS INTEGER) AS corporate_flag,
  CAST(country <> '{config.HOME_COUNTRY}' AS INTEGER) AS international_flag
FROM ({CLIENTS_CLEAN_SQL}) AS c
"""

LUXURY_FLAG_SQL = f"""
WITH z AS ({ZERO_FILLED_SQL}),
t AS (SELECT quantile_cont(avg_sale_price, {config.LUXURY_PERCENTILE}) AS threshold FROM z)
SELECT client_id, threshold, CAST(avg_sale_price >= threshold AS INTEGER) AS luxury_flag FROM z, t
"""

BUYER_TABLE_SQL = f"""
WITH z AS ({ZERO_FILLED_SQL}),
t AS (SELECT quantile_cont(avg_sale_price, {config.LUXURY_PERCENTILE}) AS threshold FROM z)
SELECT client_id, client_type, gender, country, region, acquisition_purpose, loan_applied, referral_channel,
  date_of_birth_parsed, age, satisfaction_score, property_count, total_investment, avg_sale_price,
  max_sale_price, avg_floor_area_sqft, office_units, apartment_units, office_ratio, apartment_ratio,
  first_purchase_date, latest_purchase_date,
  CAST(acquisition_purpose = '{config.INVESTMENT_PURPOSE}' AS INTEGER) AS investment_buyer,
  CAST(loan_applied = '{config.LOAN_YES}' AS INTEGER) AS loan_applied_flag,
  CAST(client_type = '{config.CORPORATE_TYPE}' AS INTEGER) AS corporate_flag,
  CAST(country <> '{config.HOME_COUNTRY}' AS INTEGER) AS international_flag,
  CAST(avg_sale_price >= threshold AS INTEGER) AS luxury_flag
FROM z, t
"""

MODEL_FEATURES_SQL = f"""
SELECT client_id, age, satisfaction_score, CAST(property_count AS DOUBLE) AS property_count, total_investment,
  avg_sale_price, avg_floor_area_sqft, office_ratio, client_type, gender, country, region,
  acquisition_purpose, loan_applied, referral_channel
FROM ({BUYER_TABLE_SQL}) AS b
"""

ORPHAN_PURCHASES_SQL = f"""
WITH p AS ({PROPERTIES_CLEAN_SQL}), c AS ({CLIENTS_CLEAN_SQL}),
r AS (
  SELECT client_ref, count(*) AS listings, coalesce(CAST(sum(sale_price_num) AS DOUBLE), 0.0) AS investment
  FROM p WHERE client_ref IS NOT NULL GROUP BY client_ref
)
SELECT r.client_ref, r.listings, r.investment,
  r.client_ref <> regexp_replace(r.client_ref, '^{config.WHITESPACE_CLASS}+|{config.WHITESPACE_CLASS}+$', '', 'g') AS padded,
  EXISTS (SELECT 1 FROM c WHERE c.client_id =
    regexp_replace(r.client_ref, '^{config.WHITESPACE_CLASS}+|{config.WHITESPACE_CLASS}+$', '', 'g')) AS trimmed_match
FROM r WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.client_id = r.client_ref)
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date_parsed) AS DATE) AS month, unit_category, count(*) AS sold_listings,
  coalesce(CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM ({CLIENTS_CLEAN_SQL}) AS c WHERE c.client_id = p.client_ref)
    THEN sale_price_num END) AS DOUBLE), 0.0) AS linked_investment
FROM ({PROPERTIES_CLEAN_SQL}) AS p WHERE client_ref IS NOT NULL GROUP BY ALL
"""


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.client_records(spark, folder), tables.listing_records(spark, folder)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    sold = cleaning.sold_listings(tables.listing_records(spark, folder))
    return features.property_features(cleaning.properties_clean(sold))


def purchase_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer reference: counts, money, area, unit mix and purchase dates of sold listings."""
    props = cleaning.properties_clean(cleaning.sold_listings(tables.listing_records(spark, folder)))
    return features.purchase_rollup(features.sold_properties(props))


def unit_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Office and apartment shares per buyer reference."""
    return _features(spark, folder).select("client_ref", "office_ratio", "apartment_ratio")


def property_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup and unit mix per buyer reference."""
    return _features(spark, folder)


def join_purchases(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Cleaned clients with their (possibly missing) property features."""
    clients, listings = _inputs(spark, folder)
    joined = features.join_purchases(cleaning.clients_clean(clients, as_of), _features(spark, folder))
    return joined.select(
        "client_id",
        "property_count",
        "total_investment",
        "avg_sale_price",
        "avg_floor_area_sqft",
        "office_units",
        "office_ratio",
        "first_purchase_date",
    )


def zero_fill(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Clients with numeric property features zero-filled and dates left missing."""
    clients, listings = _inputs(spark, folder)
    z = features.zero_filled_buyers(clients, listings, as_of)
    return z.select("client_id", *config.ZERO_FILL_COLUMNS, "first_purchase_date", "latest_purchase_date")


def buyer_flags(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Investment, loan, corporate and international flags per client."""
    clients, _ = _inputs(spark, folder)
    return features.buyer_flags(cleaning.clients_clean(clients, as_of)).select(
        "client_id", "investment_buyer", "loan_applied_flag", "corporate_flag", "international_flag"
    )


def luxury_flag(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Luxury threshold and flag per client."""
    clients, listings = _inputs(spark, folder)
    z = features.zero_filled_buyers(clients, listings, as_of)
    return features.luxury_flag(z).select("client_id", "threshold", "luxury_flag")


def approx_luxury_threshold(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Luxury threshold from a bounded quantile sketch and the buyers it flags."""
    clients, listings = _inputs(spark, folder)
    z = stored(features.zero_filled_buyers(clients, listings, as_of), "buyers")
    flagged = features.luxury_flag(z, features.approx_luxury_threshold(z))
    return flagged.agg(
        F.first("threshold").alias("threshold"), F.sum("luxury_flag").cast("bigint").alias("luxury_buyers")
    )


def buyer_table(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The modelling table: one row per client with features and flags."""
    clients, listings = _inputs(spark, folder)
    return features.buyer_table(clients, listings, as_of)


def model_features(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The fourteen model inputs per buyer."""
    return features.model_features(buyer_table(spark, folder, as_of))


def orphan_purchases(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Sold-listing references that match no cleaned client."""
    clients, listings = _inputs(spark, folder)
    sold = cleaning.properties_clean(cleaning.sold_listings(listings))
    return audits.orphan_purchases(sold, cleaning.clients_clean(clients, as_of))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sold listings and linked investment per transaction month and unit category."""
    clients, listings = _inputs(spark, folder)
    return sales.monthly_sales(cleaning.properties_clean(cleaning.sold_listings(listings)), clients)
