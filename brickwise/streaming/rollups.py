"""Streaming upkeep of per-buyer property features and of the client table.

Both are streaming aggregations whose state lives in the query's
checkpoint. In update mode each micro-batch emits the full current values
of the keys it touched, and ``foreachBatch`` upserts them into a keyed
table. Aggregates are order-independent (counts, sums, minima, maxima and
the minimum of a struct led by line_no), so late rows and any batch sizes
give the same final state as the batch jobs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickwise import config
from brickwise.operators import cleaning, features
from brickwise.streaming.tables import read_latest, upsert_batch

# ---------------------------------------------------------------- listings

FEATURE_SCHEMA = (
    "client_ref string, property_count bigint, total_investment double, avg_sale_price double, "
    "max_sale_price double, avg_floor_area_sqft double, office_units bigint, apartment_units bigint, "
    "first_purchase_date date, latest_purchase_date date, office_ratio double, apartment_ratio double"
)


def sold_rows(listings: DataFrame) -> DataFrame:
    """Cleaned sold listings; prices are validated on the way in."""
    return features.sold_properties(cleaning.properties_clean(cleaning.sold_listings(listings)))


def listing_sums() -> list[Column]:
    """Aggregates of cleaned sold listings from which their property features follow."""
    price = F.col("sale_price_num")
    return [
        F.count("listing_id").alias("property_count"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_n"),
        F.max(price).alias("price_max"),
        F.sum("floor_area_sqft").alias("area_sum"),
        F.count("floor_area_sqft").alias("area_n"),
        F.count_if(F.col("unit_category") == config.OFFICE_CATEGORY).alias("office_units"),
        F.count_if(F.col("unit_category") == config.APARTMENT_CATEGORY).alias("apartment_units"),
        F.min("transaction_date_parsed").alias("first_purchase_date"),
        F.max("transaction_date_parsed").alias("latest_purchase_date"),
    ]


def features_from_state(state: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Property features of the touched buyer references, as in the batch rollup, after the columns to ``keep``."""
    rollup = state.select(
        *keep,
        "client_ref",
        "property_count",
        F.coalesce(F.col("price_sum").cast("double"), F.lit(0.0)).alias("total_investment"),
        (F.col("price_sum").cast("double") / F.nullif(F.col("price_n"), F.lit(0))).alias("avg_sale_price"),
        F.col("price_max").cast("double").alias("max_sale_price"),
        (F.col("area_sum") / F.nullif(F.col("area_n"), F.lit(0))).alias("avg_floor_area_sqft"),
        "office_units",
        "apartment_units",
        "first_purchase_date",
        "latest_purchase_date",
    )
    return features.unit_mix(rollup).select(*keep, *features.PROPERTY_FEATURE_COLUMNS)


def start_listing_rollup(
    listings_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the features table at ``table_path`` current."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(features_from_state(batch), table_path, ["client_ref"], batch_id)

    state = sold_rows(listings_stream).groupBy("client_ref").agg(*listing_sums())
    writer = state.writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_features(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["client_ref"], FEATURE_SCHEMA)


# ---------------------------------------------------------------- clients

CLIENT_TABLE_COLUMNS = cleaning.CLIENTS_CLEAN_COLUMNS


def client_state(clients: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per trimmed client id, the cleaned values of its lowest line_no seen so far."""
    rows = cleaning.clean_client_rows(clients, as_of).select(*CLIENT_TABLE_COLUMNS)
    value_cols = [c for c in CLIENT_TABLE_COLUMNS if c not in ("client_id", "line_no")]
    first = F.min(F.struct("line_no", *value_cols)).alias("first")
    return rows.groupBy("client_id").agg(first)


def _client_rows(state: DataFrame) -> DataFrame:
    return state.select("client_id", *[F.col(f"first.{c}").alias(c) for c in CLIENT_TABLE_COLUMNS[1:]])


def start_client_upsert(
    clients_stream: DataFrame, table_path: str, checkpoint: str, as_of: _dt.date = config.DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that merges client rows into the keyed client table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(_client_rows(batch), table_path, ["client_id"], batch_id)

    writer = client_state(clients_stream, as_of).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


CLIENT_SCHEMA = (
    "client_id string, line_no bigint, client_type string, first_name string, last_name string, gender string, "
    "country string, region string, acquisition_purpose string, loan_applied string, referral_channel string, "
    "date_of_birth_parsed date, age double, satisfaction_score double"
)


def current_clients(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["client_id"], CLIENT_SCHEMA)
