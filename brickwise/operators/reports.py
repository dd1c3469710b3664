"""Report queries over labelled buyers.

Every report is an aggregation whose partial phase runs map-side, followed
by work on its small result. Rankings order the aggregated rows, never the
buyers. Per-segment statistics that must meet the buyer rows again
(histogram edges, box-plot fences) are one row per segment, a table bounded
by the number of clusters, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickwise import config
from brickwise.operators.quantiles import exact_percentiles


def _rate(c: str) -> Column:
    return F.coalesce(F.avg(c), F.lit(0.0))


def buyer_kpis(buyers: DataFrame) -> DataFrame:
    """Buyer count, linked investment, loan rate and investment-purpose rate; zeros when empty."""
    return buyers.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("total_investment"), F.lit(0.0)).alias("total_investment"),
        _rate("loan_applied_flag").alias("loan_rate"),
        _rate("investment_buyer").alias("investment_rate"),
    )


def executive_summary(buyers: DataFrame) -> DataFrame:
    """Client count, linked investment, investment and loan rates, mean satisfaction."""
    return buyers.agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(F.sum("total_investment"), F.lit(0.0)).alias("total_investment"),
        _rate("investment_buyer").alias("investment_rate"),
        _rate("loan_applied_flag").alias("loan_rate"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Buyers per segment, ranked largest first (ties by name)."""
    counts = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("buyers"))
    w = Window.orderBy(F.desc("buyers"), F.asc("segment_name"))
    return counts.withColumn("rank", F.row_number().over(w))


def segment_behavior(segments: DataFrame) -> DataFrame:
    """Per segment: buyers, mean investment and sale price, investment and loan rates."""
    return segments.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("total_investment").alias("avg_total_investment"),
        F.avg("avg_sale_price").alias("avg_sale_price"),
        _rate("investment_buyer").alias("investment_rate"),
        _rate("loan_applied_flag").alias("loan_rate"),
    )


RATE_LABELS = {"investment_rate": "Investment purpose", "loan_rate": "Loan applied"}


def rates_long(behavior: DataFrame) -> DataFrame:
    """Investment and loan rates per segment in long form, labelled for a grouped bar chart."""
    long = behavior.unpivot("segment_name", list(RATE_LABELS), "metric", "rate")
    labels = F.create_map(*[F.lit(x) for kv in RATE_LABELS.items() for x in kv])
    return long.withColumn("metric", F.element_at(labels, F.col("metric")))


def purpose_mix(segments: DataFrame) -> DataFrame:
    """Buyers per (segment, purpose) at level 0, plus a level-1 subtotal per segment."""
    rolled = segments.rollup("segment_name", "acquisition_purpose").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.grouping("segment_name").alias("_g_segment"),
        F.grouping("acquisition_purpose").cast("int").alias("level"),
    )
    return rolled.where(F.col("_g_segment") == 0).select("segment_name", "acquisition_purpose", "level", "buyers")


def referral_mix(segments: DataFrame) -> DataFrame:
    """Buyers and linked investment per segment and referral channel."""
    return segments.groupBy("segment_name", "referral_channel").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("total_investment"), F.lit(0.0)).alias("investment_value"),
    )


def country_summary(buyers: DataFrame) -> DataFrame:
    """Buyers and linked investment per cleaned country."""
    return buyers.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("total_investment"), F.lit(0.0)).alias("investment_value"),
    )


def country_iso(summary: DataFrame) -> DataFrame:
    """Country summary with ISO alpha-3 codes from a fixed map; unmapped countries get NULL."""
    codes = F.create_map(*[F.lit(x) for kv in config.COUNTRY_ISO3.items() for x in kv])
    return summary.withColumn("iso_alpha", F.try_element_at(codes, F.col("country")))


def top_countries(summary: DataFrame, n: int = config.TOP_COUNTRIES) -> DataFrame:
    """The n countries with the largest linked investment (ties by country)."""
    w = Window.orderBy(F.desc("investment_value"), F.asc("country"))
    ranked = summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("rank", "country", F.col("buyers").alias("clients"), "investment_value")


def region_segments(segments: DataFrame) -> DataFrame:
    """Buyers per (region, segment); same-named regions of different countries merge."""
    return segments.groupBy("region", "segment_name").agg(F.count(F.lit(1)).alias("buyers"))


def top_regions(buyers: DataFrame, n: int = config.TOP_REGIONS) -> DataFrame:
    """The n regions with the most buyers (ties by region)."""
    counts = buyers.groupBy("region").agg(F.count(F.lit(1)).alias("buyers"))
    w = Window.orderBy(F.desc("buyers"), F.asc("region"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("rank", "region", "buyers")


def top_region_segments(region_seg: DataFrame, top: DataFrame) -> DataFrame:
    """Region-by-segment counts of the top regions (semi-join on a bounded top-n table)."""
    return region_seg.join(F.broadcast(top.select("region")), "region", "left_semi")


FILTER_DIMENSIONS = ["country", "region", "acquisition_purpose", "client_type", "segment_name"]


def filter_options(segments: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL values of each filter dimension, numbered from 1.

    Strings compare by UTF-8 bytes, which is code-point order.
    """
    long = segments.select(*[F.col(c).cast("string") for c in FILTER_DIMENSIONS]).unpivot(
        [], FILTER_DIMENSIONS, "dimension", "value"
    )
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w))


def age_histogram(segments: DataFrame, bins: int = config.AGE_BINS) -> DataFrame:
    """Age distribution per segment in equal-width bins between the segment's min and max.

    The maximum falls in the last bin; a segment whose ages are all equal
    gets one bin holding all its buyers. Empty bins are returned with 0.
    """
    rows = segments.where(F.col("age").isNotNull())
    edges = rows.groupBy("segment_name").agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
    edges = edges.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    e = F.broadcast(edges)
    raw_bin = F.floor((F.col("age") - F.col("lo")) / F.col("width")) + 1
    binned = rows.join(e, "segment_name").withColumn(
        "bin",
        F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int"),
    )
    counts = binned.groupBy("segment_name", "bin").agg(F.count(F.lit(1)).alias("buyers"))
    grid = edges.withColumn(
        "bin",
        F.explode(F.when(F.col("lo") == F.col("hi"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))),
    )
    out = grid.join(counts, ["segment_name", "bin"], "left")
    same = F.col("lo") == F.col("hi")
    return out.select(
        "segment_name",
        "bin",
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
    )


def investment_range(segments: DataFrame) -> DataFrame:
    """Box-plot statistics of total investment per segment: exact quartiles, whiskers, outliers."""
    v = F.col("total_investment")
    quart = exact_percentiles(segments, "total_investment", [0.25, 0.5, 0.75], key="segment_name").select(
        "segment_name",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    quart = quart.withColumns(
        {"_low": F.col("q1") - 1.5 * F.col("_iqr"), "_high": F.col("q3") + 1.5 * F.col("_iqr")}
    )
    joined = segments.select("segment_name", v).join(F.broadcast(quart), "segment_name")
    stats = joined.groupBy("segment_name", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_low"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_high"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_low")) | (v > F.col("_high"))).alias("outliers"),
    )
    return stats.select("segment_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_investment_quartiles(segments: DataFrame, accuracy: int = config.APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """Quartiles of total investment per segment from a bounded quantile sketch.

    Each quartile is a value occurring in the segment whose rank is within
    n/accuracy of the exact one; memory per segment no longer follows the
    number of distinct amounts.
    """
    q = segments.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.percentile_approx("total_investment", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "segment_name", "buyers", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
