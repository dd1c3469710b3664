"""The complete buyer table, kept current while clients and listings stream in.

Both streams meet in one aggregation whose groups are the buyer ids, so a
purchase may come before its client, and no batch joins or rereads what came
earlier. The same aggregation counts how often each age and score occurs among
all client rows. A batch stores all of this in one keyed table, in one write:
readers never see buyers whose medians belong to another batch.

What depends on all buyers (the medians that fill gaps, and the luxury
threshold) is applied on reading, since a batch can change it for buyers
without new rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickwise import config
from brickwise.operators import cleaning, features
from brickwise.streaming.rollups import CLIENT_SCHEMA, FEATURE_SCHEMA, features_from_state, listing_sums, sold_rows
from brickwise.streaming.tables import read_latest, upsert_batch

#: What a row of the table is about: a buyer, or a value that client rows have.
BUYER, AGE, SCORE = "buyer", "age", "satisfaction_score"
KEYS = ["part", "client_ref", "value"]
TABLE_SCHEMA = f"part string, value double, n bigint, client struct<{CLIENT_SCHEMA}>, {FEATURE_SCHEMA}"


def _client_parts(clients: DataFrame, as_of: _dt.date) -> DataFrame:
    """Three rows per raw client row: the client, its age and its score."""
    rows = cleaning.clean_client_rows(clients, as_of)
    # Led by line_no, so that the least struct is the first row in export order.
    order = ["line_no", *[c for c in cleaning.CLIENTS_CLEAN_COLUMNS if c != "line_no"]]
    client = F.struct(*order)
    no_id, no_value, no_client = F.lit(None).cast("string"), F.lit(None).cast("double"), F.when(F.lit(False), client)

    def part(name, client_ref, value, row):
        return F.struct(
            F.lit(name).alias("part"), client_ref.alias("client_ref"), value.alias("value"), row.alias("client")
        )

    parts = F.array(
        part(BUYER, F.col("client_id"), no_value, client),
        part(AGE, no_id, F.col("age").cast("double"), no_client),
        part(SCORE, no_id, F.col("satisfaction_score").cast("double"), no_client),
    )
    return rows.select(F.inline(parts))


def buyer_state(clients: DataFrame, listings: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per buyer id, its first client row and the sums of its purchases; per age and score, its client rows."""
    sold = sold_rows(listings).drop("line_no").withColumn("part", F.lit(BUYER))
    rows = _client_parts(clients, as_of).unionByName(sold, allowMissingColumns=True)
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.min("client").alias("client"), *listing_sums())


def start_buyer_table(
    clients_stream: DataFrame,
    listings_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the buyer table at ``table_path`` current.

    A sold listing with a malformed price fails its batch before anything is
    written, so the table stays as it was.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(features_from_state(batch, ["part", "value", "n", "client"]), table_path, KEYS, batch_id)

    writer = buyer_state(clients_stream, listings_stream, as_of).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_medians(rows: DataFrame) -> DataFrame:
    """One row with the exact median age and score, from how often each value occurs."""

    def median(part: str):
        return F.percentile(F.when(F.col("part") == part, F.col("value")), 0.5, F.col("n"))

    counts = rows.where(F.col("part") != BUYER).select("part", "value", "n")
    return counts.agg(median(AGE).alias("median_age"), median(SCORE).alias("median_satisfaction_score"))


def current_buyers(spark: SparkSession, table_path: str) -> DataFrame:
    """The buyer table over the rows read so far, as the batch job builds it."""
    rows = read_latest(spark, table_path, KEYS, TABLE_SCHEMA)
    purchases = [c for c in features.PROPERTY_FEATURE_COLUMNS if c != "client_ref"]
    clients = rows.where((F.col("part") == BUYER) & F.col("client").isNotNull()).select("client.*", *purchases)
    filled = cleaning.fill_medians(clients, current_medians(rows))
    return features.luxury_flag(features.buyer_flags(features.zero_fill(filled))).select(*features.BUYER_TABLE_COLUMNS)
