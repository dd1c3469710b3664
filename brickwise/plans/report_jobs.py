"""Report jobs over named segments.

The jobs here label buyers with deterministic rule-based clusters, so every
figure after clustering can be checked exactly; the learned segmentation
feeds the same operators (see ``plans.runs``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from brickwise import config
from brickwise.operators import cleaning, reports, sales, segments
from brickwise.plans.cleaning_jobs import PROPERTIES_CLEAN_SQL
from brickwise.plans.feature_jobs import BUYER_TABLE_SQL, buyer_table
from brickwise.sources import tables

# ------------------------------------------------------------ reference SQL

RULE_CLUSTERS_SQL = f"""
SELECT *, CAST(CASE WHEN property_count >= 10 THEN 0 WHEN luxury_flag = 1 THEN 1
  WHEN office_units * 5 > property_count THEN 2 ELSE 3 END AS INTEGER) AS cluster
FROM ({BUYER_TABLE_SQL}) AS b
"""

_PROFILE_SELECT = """
SELECT cluster, count(*) AS buyers, avg(age) AS avg_age, median(age) AS median_age,
  avg(satisfaction_score) AS avg_satisfaction,
  coalesce(avg(loan_applied_flag), 0.0) AS loan_rate,
  coalesce(avg(investment_buyer), 0.0) AS investment_rate,
  coalesce(avg(corporate_flag), 0.0) AS corporate_rate,
  coalesce(avg(international_flag), 0.0) AS international_rate,
  coalesce(avg(luxury_flag), 0.0) AS luxury_rate,
  avg(property_count) AS avg_property_count,
  avg(total_investment) AS avg_total_investment,
  avg(avg_sale_price) AS avg_sale_price,
  coalesce(avg(office_ratio), 0.0) AS office_ratio
"""

CLUSTER_PROFILES_SQL = f"{_PROFILE_SELECT} FROM ({RULE_CLUSTERS_SQL}) AS c GROUP BY cluster"


def _round_sql(prev: list[str], score: str) -> str:
    excl = " AND ".join(f"cluster NOT IN (SELECT cluster FROM {p})" for p in prev) or "TRUE"
    return (
        f"SELECT cluster, score FROM (SELECT cluster, {score} AS score FROM prof WHERE {excl}) AS s "
        "ORDER BY score DESC, cluster LIMIT 1"
    )


def _norm(c: str) -> str:
    return f"{c} / greatest(max({c}) OVER (), 1)"


NAME_SEGMENTS_SQL = f"""
WITH prof AS ({CLUSTER_PROFILES_SQL}),
r1 AS ({_round_sql([], f"2 * corporate_rate + office_ratio + {_norm('avg_property_count')}")}),
r2 AS ({_round_sql(['r1'], f"2 * luxury_rate + {_norm('avg_sale_price')} + avg_satisfaction / 5")}),
r3 AS ({_round_sql(['r1', 'r2'], f"2 * investment_rate + international_rate + {_norm('avg_total_investment')}")}),
r4 AS ({_round_sql(['r1', 'r2', 'r3'], f"2 * loan_rate - median_age / 100 + (1 - {_norm('avg_property_count')})")}),
named AS (
  SELECT cluster, '{config.CORPORATE_SEGMENT}' AS segment_name, score FROM r1
  UNION ALL SELECT cluster, '{config.LUXURY_SEGMENT}', score FROM r2
  UNION ALL SELECT cluster, '{config.GLOBAL_SEGMENT}', score FROM r3
  UNION ALL SELECT cluster, '{config.FIRST_TIME_SEGMENT}', score FROM r4
)
SELECT * FROM named
UNION ALL
SELECT cluster, 'C' || CAST({config.FIRST_EMERGING_NUMBER - 1} + row_number() OVER (ORDER BY cluster) AS VARCHAR)
  || ' - Emerging Segment', CAST(NULL AS DOUBLE)
FROM prof WHERE cluster NOT IN (SELECT cluster FROM named)
"""

SEGMENTS_SQL = f"""
SELECT c.*, n.segment_name FROM ({RULE_CLUSTERS_SQL}) AS c LEFT JOIN ({NAME_SEGMENTS_SQL}) AS n USING (cluster)
"""

LABEL_BUYERS_SQL = f"SELECT client_id, cluster, segment_name FROM ({SEGMENTS_SQL}) AS s"

SEGMENT_PROFILES_NAMED_SQL = f"""
SELECT p.cluster, n.segment_name, p.buyers, p.avg_age, p.median_age, p.avg_satisfaction, p.loan_rate,
  p.investment_rate, p.corporate_rate, p.international_rate, p.luxury_rate, p.avg_property_count,
  p.avg_total_investment, p.avg_sale_price, p.office_ratio
FROM ({CLUSTER_PROFILES_SQL}) AS p LEFT JOIN ({NAME_SEGMENTS_SQL}) AS n USING (cluster)
"""

SORTED_PROFILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY segment_name, cluster) AS INTEGER) AS position, cluster, segment_name, buyers
FROM ({SEGMENT_PROFILES_NAMED_SQL}) AS p
"""

BUYER_KPIS_SQL = f"""
SELECT count(*) AS buyers, coalesce(sum(total_investment), 0.0) AS total_investment,
  coalesce(avg(loan_applied_flag), 0.0) AS loan_rate, coalesce(avg(investment_buyer), 0.0) AS investment_rate
FROM ({BUYER_TABLE_SQL}) AS b
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(*) AS clients, coalesce(sum(total_investment), 0.0) AS total_investment,
  coalesce(avg(investment_buyer), 0.0) AS investment_rate, coalesce(avg(loan_applied_flag), 0.0) AS loan_rate,
  avg(satisfaction_score) AS avg_satisfaction
FROM ({BUYER_TABLE_SQL}) AS b
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment_name, count(*) AS buyers,
  CAST(row_number() OVER (ORDER BY count(*) DESC, segment_name) AS INTEGER) AS rank
FROM ({SEGMENTS_SQL}) AS s GROUP BY segment_name
"""

SEGMENT_BEHAVIOR_SQL = f"""
SELECT segment_name, count(*) AS buyers, avg(total_investment) AS avg_total_investment,
  avg(avg_sale_price) AS avg_sale_price, coalesce(avg(investment_buyer), 0.0) AS investment_rate,
  coalesce(avg(loan_applied_flag), 0.0) AS loan_rate
FROM ({SEGMENTS_SQL}) AS s GROUP BY segment_name
"""

RATES_LONG_SQL = f"""
SELECT segment_name, 'Investment purpose' AS metric, investment_rate AS rate FROM ({SEGMENT_BEHAVIOR_SQL}) AS a
UNION ALL SELECT segment_name, 'Loan applied' AS metric, loan_rate AS rate FROM ({SEGMENT_BEHAVIOR_SQL}) AS b
"""

PURPOSE_MIX_SQL = f"""
SELECT segment_name, acquisition_purpose, 0 AS level, count(*) AS buyers FROM ({SEGMENTS_SQL}) AS s
GROUP BY segment_name, acquisition_purpose
UNION ALL
SELECT segment_name, NULL AS acquisition_purpose, 1 AS level, count(*) AS buyers FROM ({SEGMENTS_SQL}) AS s
GROUP BY segment_name
"""

COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(*) AS buyers, coalesce(sum(total_investment), 0.0) AS investment_value
FROM ({BUYER_TABLE_SQL}) AS b GROUP BY country
"""

_ISO_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.COUNTRY_ISO3.items())
COUNTRY_ISO_SQL = f"SELECT *, CASE country {_ISO_CASE} END AS iso_alpha FROM ({COUNTRY_SUMMARY_SQL}) AS c"

TOP_COUNTRIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY investment_value DESC, country) AS INTEGER) AS rank, country,
    buyers AS clients, investment_value
  FROM ({COUNTRY_SUMMARY_SQL}) AS c
) AS r WHERE rank <= {config.TOP_COUNTRIES}
"""

REGION_SEGMENTS_SQL = f"SELECT region, segment_name, count(*) AS buyers FROM ({SEGMENTS_SQL}) AS s GROUP BY 1, 2"

TOP_REGIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS buyers
  FROM ({BUYER_TABLE_SQL}) AS b GROUP BY region
) AS r WHERE rank <= {config.TOP_REGIONS}
"""

TOP_REGION_SEGMENTS_SQL = f"""
SELECT * FROM ({REGION_SEGMENTS_SQL}) AS rs WHERE region IN (SELECT region FROM ({TOP_REGIONS_SQL}) AS t)
"""

FILTER_OPTIONS_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
l AS (
  SELECT 'country' AS dimension, country AS value FROM s
  UNION SELECT 'region', region FROM s
  UNION SELECT 'acquisition_purpose', acquisition_purpose FROM s
  UNION SELECT 'client_type', client_type FROM s
  UNION SELECT 'segment_name', segment_name FROM s
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM l WHERE value IS NOT NULL
"""

AGE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT * FROM ({SEGMENTS_SQL}) AS x WHERE age IS NOT NULL),
e AS (SELECT segment_name, min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / {config.AGE_BINS} AS width
      FROM s GROUP BY segment_name),
b AS (
  SELECT s.segment_name,
    CAST(CASE WHEN e.lo = e.hi THEN 1 ELSE least(floor((s.age - e.lo) / e.width) + 1, {config.AGE_BINS}) END AS INTEGER) AS bin
  FROM s JOIN e USING (segment_name)
),
c AS (SELECT segment_name, bin, count(*) AS buyers FROM b GROUP BY 1, 2),
g AS (
  SELECT e.*, CAST(bin AS INTEGER) AS bin FROM e,
  LATERAL (SELECT unnest(CASE WHEN e.lo = e.hi THEN [1] ELSE range(1, {config.AGE_BINS + 1}) END) AS bin) AS r
)
SELECT g.segment_name, g.bin,
  CASE WHEN g.lo = g.hi THEN g.lo ELSE g.lo + (g.bin - 1) * g.width END AS lower,
  CASE WHEN g.lo = g.hi THEN g.lo ELSE g.lo + g.bin * g.width END AS upper,
  coalesce(c.buyers, 0) AS buyers
FROM g LEFT JOIN c USING (segment_name, bin)
"""

INVESTMENT_RANGE_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
q AS (
  SELECT segment_name, quantile_cont(total_investment, 0.25) AS q1, quantile_cont(total_investment, 0.5) AS median,
    quantile_cont(total_investment, 0.75) AS q3
  FROM s GROUP BY segment_name
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.segment_name, f.q1, f.median, f.q3,
  min(CASE WHEN s.total_investment >= f.lo THEN s.total_investment END) AS lower_whisker,
  max(CASE WHEN s.total_investment <= f.hi THEN s.total_investment END) AS upper_whisker,
  count_if(s.total_investment < f.lo OR s.total_investment > f.hi) AS outliers
FROM s JOIN f USING (segment_name) GROUP BY f.segment_name, f.q1, f.median, f.q3
"""

REFERRAL_MIX_SQL = f"""
SELECT segment_name, referral_channel, count(*) AS buyers, coalesce(sum(total_investment), 0.0) AS investment_value
FROM ({SEGMENTS_SQL}) AS s GROUP BY segment_name, referral_channel
"""

REPEAT_PURCHASES_SQL = f"""
WITH p AS (
  SELECT client_ref, transaction_date_parsed AS day, sale_price_num FROM ({PROPERTIES_CLEAN_SQL}) AS l
  WHERE client_ref IS NOT NULL AND transaction_date_parsed IS NOT NULL
),
f AS (SELECT client_ref, min(day) AS first_day FROM p GROUP BY client_ref),
b AS (
  SELECT f.client_ref, f.first_day, min(p.day) AS second_day, sum(p.sale_price_num) AS later
  FROM f LEFT JOIN p ON p.client_ref = f.client_ref AND p.day > f.first_day GROUP BY f.client_ref, f.first_day
)
SELECT segment_name, count(first_day) AS dated_buyers, count(second_day) AS repeat_buyers,
  median(second_day - first_day) AS median_days, coalesce(CAST(sum(later) AS DOUBLE), 0.0) AS later_investment
FROM ({SEGMENTS_SQL}) AS s LEFT JOIN b ON s.client_id = b.client_ref GROUP BY segment_name
"""

INVENTORY_MATCH_SQL = f"""
WITH l AS ({PROPERTIES_CLEAN_SQL}),
r AS (
  SELECT s.segment_name, l.unit_category, count(*) AS purchases,
    quantile_cont(CAST(l.sale_price_num AS DOUBLE), 0.25) AS low,
    quantile_cont(CAST(l.sale_price_num AS DOUBLE), 0.75) AS high
  FROM l JOIN ({SEGMENTS_SQL}) AS s ON l.client_ref = s.client_id
  WHERE l.sale_price_num IS NOT NULL GROUP BY s.segment_name, l.unit_category
)
SELECT l.line_no, r.segment_name, l.listing_id, l.unit_category, l.sale_price_num, r.purchases, r.low, r.high
FROM l JOIN r ON l.unit_category IS NOT DISTINCT FROM r.unit_category AND l.sale_price_num BETWEEN r.low AND r.high
WHERE l.client_ref IS NULL AND (
  l.listing_id IS NULL OR l.line_no IN (SELECT max(line_no) FROM listing_records GROUP BY listing_id)
)
"""


# ------------------------------------------------------------ shared inputs


def stand_in_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The buyer table labelled with rule clusters and the names those clusters earn.

    The clustered buyers are persisted: naming needs their profiles first
    (a small action), and every report then reads them again.
    """
    clustered = segments.rule_clusters(buyer_table(spark, folder, as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    names = segments.name_segments(segments.cluster_profiles(clustered))
    return segments.label_buyers(clustered, names)


def _profiles_and_names(spark: SparkSession, folder: str, as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    clustered = segments.rule_clusters(buyer_table(spark, folder, as_of)).persist(StorageLevel.MEMORY_AND_DISK)
    profiles = segments.cluster_profiles(clustered)
    return profiles, segments.name_segments(profiles)


# ------------------------------------------------------------ jobs


def label_buyers(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Client id, rule cluster and segment name per buyer."""
    return stand_in_segments(spark, folder, as_of).select("client_id", "cluster", "segment_name")


def cluster_profiles(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Profile per rule cluster."""
    return segments.cluster_profiles(segments.rule_clusters(buyer_table(spark, folder, as_of)))


def name_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Segment name and winning score per rule cluster."""
    return _profiles_and_names(spark, folder, as_of)[1]


def segment_profiles_named(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Cluster profiles with segment names."""
    profiles, names = _profiles_and_names(spark, folder, as_of)
    return segments.segment_profiles_named(profiles, names)


def sorted_profiles(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Named profiles ordered by segment name."""
    named = segment_profiles_named(spark, folder, as_of)
    return segments.sorted_profiles(named).select("position", "cluster", "segment_name", "buyers")


def buyer_kpis(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Headline figures over all buyers."""
    return reports.buyer_kpis(buyer_table(spark, folder, as_of))


def executive_summary(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Report summary over all clients."""
    return reports.executive_summary(buyer_table(spark, folder, as_of))


def segment_distribution(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers per segment, ranked."""
    return reports.segment_distribution(stand_in_segments(spark, folder, as_of))


def segment_behavior(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Investment behaviour per segment."""
    return reports.segment_behavior(stand_in_segments(spark, folder, as_of))


def rates_long(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Investment and loan rates per segment, long form."""
    return reports.rates_long(reports.segment_behavior(stand_in_segments(spark, folder, as_of)))


def purpose_mix(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers per segment and purpose with segment subtotals."""
    return reports.purpose_mix(stand_in_segments(spark, folder, as_of))


def country_summary(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers and linked investment per country."""
    return reports.country_summary(buyer_table(spark, folder, as_of))


def country_iso(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Country summary with ISO alpha-3 codes."""
    return reports.country_iso(reports.country_summary(buyer_table(spark, folder, as_of)))


def top_countries(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The eight countries with the largest linked investment."""
    return reports.top_countries(reports.country_summary(buyer_table(spark, folder, as_of)))


def region_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers per region and segment."""
    return reports.region_segments(stand_in_segments(spark, folder, as_of))


def top_regions(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The twenty regions with the most buyers."""
    return reports.top_regions(buyer_table(spark, folder, as_of))


def top_region_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Region-by-segment counts of the top regions."""
    seg = stand_in_segments(spark, folder, as_of)
    return reports.top_region_segments(reports.region_segments(seg), reports.top_regions(seg))


def filter_options(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Sorted distinct values for the dashboard filters and segment picker."""
    return reports.filter_options(stand_in_segments(spark, folder, as_of))


def age_histogram(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Age distribution per segment in twenty equal-width bins."""
    return reports.age_histogram(stand_in_segments(spark, folder, as_of))


def investment_range(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Box-plot statistics of total investment per segment."""
    return reports.investment_range(stand_in_segments(spark, folder, as_of))


def approx_investment_quartiles(
    spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Sketch-based quartiles of total investment per segment."""
    return reports.approx_investment_quartiles(stand_in_segments(spark, folder, as_of))


def referral_mix(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers and linked investment per segment and referral channel."""
    return reports.referral_mix(stand_in_segments(spark, folder, as_of))


def repeat_purchases(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per segment: how many buyers buy again, how soon, and what their later purchases bring."""
    sold = cleaning.properties_clean(cleaning.sold_listings(tables.listing_records(spark, folder)))
    return sales.repeat_purchases(stand_in_segments(spark, folder, as_of), sold)


def inventory_match(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Unsold listings with the buyer segments that usually pay their price for their kind of unit."""
    listings = tables.listing_records(spark, folder)
    sold = cleaning.properties_clean(cleaning.sold_listings(listings))
    return sales.inventory_match(cleaning.properties_clean(listings), sold, stand_in_segments(spark, folder, as_of))
