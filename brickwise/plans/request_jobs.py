"""Dashboard jobs: every filter request answered over the labelled buyers."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators import panels, segments
from brickwise.operators import requests as req_ops
from brickwise.plans.feature_jobs import BUYER_TABLE_SQL, buyer_table
from brickwise.plans.report_jobs import SEGMENT_PROFILES_NAMED_SQL, SEGMENTS_SQL, stand_in_segments
from brickwise.session import scratch_path, stored
from brickwise.sources import tables

# ------------------------------------------------------------ reference SQL
# Brute force: every request against every buyer.


def _pass_sql(lst: str, col: str) -> str:
    return f"(r.{lst} IS NULL OR len(r.{lst}) = 0 OR list_contains(r.{lst}, b.{col}))"


_PASS = " AND ".join(_pass_sql(lst, col) for lst, col in req_ops.REQUEST_LISTS.items())

FILTERED_KPIS_SQL = f"""
WITH b AS ({BUYER_TABLE_SQL}),
m AS (
  SELECT r.request_id,
    sum(CASE WHEN {_PASS} THEN 1 ELSE 0 END) AS n,
    sum(CASE WHEN {_PASS} THEN b.total_investment ELSE 0.0 END) AS inv,
    sum(CASE WHEN {_PASS} THEN b.loan_applied_flag ELSE 0 END) AS loans,
    sum(CASE WHEN {_PASS} THEN b.investment_buyer ELSE 0 END) AS investors
  FROM filter_requests AS r CROSS JOIN b GROUP BY r.request_id
)
SELECT request_id, CAST(n AS BIGINT) AS buyers, inv AS total_investment,
  CASE WHEN n > 0 THEN loans / n ELSE 0.0 END AS loan_rate,
  CASE WHEN n > 0 THEN investors / n ELSE 0.0 END AS investment_rate
FROM m
"""

FILTER_BUYERS_SQL = f"SELECT request_id, buyers FROM ({FILTERED_KPIS_SQL}) AS k"

EXPORT_FILTERED_SQL = (
    f"SELECT request_id, buyers AS rows_written, total_investment FROM ({FILTERED_KPIS_SQL}) AS k"
)

SEGMENT_DETAIL_SQL = f"""
WITH b AS ({SEGMENTS_SQL})
SELECT r.request_id, r.segment_name,
  CAST(sum(CASE WHEN {_PASS} AND b.segment_name = r.segment_name THEN 1 ELSE 0 END) AS BIGINT) AS buyers,
  sum(CASE WHEN {_PASS} AND b.segment_name = r.segment_name THEN b.total_investment ELSE 0.0 END) AS total_investment,
  avg(CASE WHEN {_PASS} AND b.segment_name = r.segment_name THEN b.age END) AS avg_age
FROM filter_requests AS r CROSS JOIN b
WHERE r.segment_name IS NOT NULL
GROUP BY r.request_id, r.segment_name
"""

VISIBLE_PROFILES_SQL = f"""
WITH b AS ({SEGMENTS_SQL}),
seen AS (SELECT DISTINCT r.request_id, b.segment_name FROM filter_requests AS r CROSS JOIN b WHERE {_PASS})
SELECT seen.request_id, seen.segment_name, p.cluster, p.buyers
FROM seen JOIN ({SEGMENT_PROFILES_NAMED_SQL}) AS p USING (segment_name)
"""


# Ages in hundredths, so that an age on an inner edge falls in the upper bin.
SEGMENT_INSIGHTS_SQL = f"""
WITH b AS ({SEGMENTS_SQL}),
m AS (
  SELECT r.request_id, b.segment_name, b.age, b.total_investment AS v, CAST(round(b.age * 100) AS BIGINT) AS a
  FROM filter_requests AS r CROSS JOIN b WHERE {_PASS}
),
q AS (
  SELECT request_id, segment_name, count(*) AS passing_buyers, min(age) AS min_age, max(age) AS max_age,
    min(a) AS lo, max(a) AS hi, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM m GROUP BY request_id, segment_name
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q),
w AS (
  SELECT request_id, segment_name, min(v) FILTER (v >= low) AS lower_whisker, max(v) FILTER (v <= high) AS upper_whisker,
    count(*) FILTER (v < low OR v > high) AS outliers,
    list(CASE WHEN hi = lo THEN 0 ELSE least((a - lo) * {config.AGE_BINS} // (hi - lo), {config.AGE_BINS - 1}) END) AS bins
  FROM m JOIN f USING (request_id, segment_name) GROUP BY request_id, segment_name
)
SELECT f.request_id, f.segment_name, {", ".join(f"p.{c}" for c in req_ops.PROFILE_TABLE)},
  passing_buyers, min_age, max_age,
  list_transform(range(CASE WHEN hi = lo THEN 1 ELSE {config.AGE_BINS} END), lambda i: len(list_filter(bins, lambda b: b = i))) AS age_bins,
  q1, median, q3, lower_whisker, upper_whisker, outliers
FROM f JOIN w USING (request_id, segment_name) JOIN ({SEGMENT_PROFILES_NAMED_SQL}) AS p USING (segment_name)
"""


def _view_sql(view: str, metrics: dict[str, str], source: str, segment: str = "NULL", item: str = "NULL") -> str:
    names, values = ", ".join(f"'{m}'" for m in metrics), ", ".join(f"CAST({v} AS DOUBLE)" for v in metrics.values())
    return (
        f"SELECT request_id, '{view}' AS view, {segment} AS segment_name, {item} AS item, "
        f"unnest([{names}]) AS metric, unnest([{values}]) AS value FROM {source}"
    )


def _grouped_sql(*by: str) -> str:
    keys = ", ".join(["request_id", *by])
    return (
        f"(SELECT {keys}, count(*) AS buyers, sum(total_investment) AS value, avg(total_investment) AS mean_value, "
        "avg(avg_sale_price) AS mean_price, avg(investment_buyer) AS investors, avg(loan_applied_flag) AS loans "
        f"FROM m GROUP BY {keys}) AS g"
    )


_RATES = {"investment_rate": "investors", "loan_rate": "loans"}
_MEANS = {"avg_total_investment": "mean_value", "avg_sale_price": "mean_price"}
_BOX = {c: c for c in ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]}
_WIDTH = "(max_age - min_age) / len(age_bins)"
_BIN = {"lower": f"min_age + (bin - 1) * {_WIDTH}", "upper": f"min_age + bin * {_WIDTH}", "buyers": "age_bins[bin]"}

DASHBOARD_REPORTS_SQL = " ".join(
    [
        f"WITH b AS ({SEGMENTS_SQL}), i AS ({SEGMENT_INSIGHTS_SQL}),",
        f"m AS (SELECT r.request_id, b.* FROM filter_requests AS r CROSS JOIN b WHERE {_PASS})",
        " UNION ALL ".join(
            [
                _view_sql("kpis", {"buyers": "buyers", "total_investment": "value"} | _RATES, _grouped_sql()),
                _view_sql("export", {"rows": "buyers"}, _grouped_sql()),
                _view_sql("segment_distribution", {"buyers": "buyers"}, _grouped_sql("segment_name"), "segment_name"),
                _view_sql(
                    "segment_behavior", {"buyers": "buyers"} | _MEANS | _RATES, _grouped_sql("segment_name"), "segment_name"
                ),
                _view_sql(
                    "purpose_mix",
                    {"buyers": "buyers"},
                    _grouped_sql("segment_name", "acquisition_purpose"),
                    "segment_name",
                    "acquisition_purpose",
                ),
                _view_sql(
                    "country_summary", {"buyers": "buyers", "investment_value": "value"}, _grouped_sql("country"), item="country"
                ),
                _view_sql("region_segments", {"buyers": "buyers"}, _grouped_sql("region", "segment_name"), "segment_name", "region"),
                _view_sql("profile_table", {c: c for c in req_ops.PROFILE_TABLE}, "i", "segment_name"),
                _view_sql("investment_range", _BOX, "i", "segment_name"),
                _view_sql(
                    "age_histogram",
                    _BIN,
                    "(SELECT *, unnest(range(1, len(age_bins) + 1)) AS bin FROM i) AS h",
                    "segment_name",
                    "CAST(bin AS VARCHAR)",
                ),
            ]
        ),
    ]
)


# ------------------------------------------------------------ shared inputs


def _buyers_and_requests(spark: SparkSession, folder: str, as_of: _dt.date, labelled: bool):
    buyers = stand_in_segments(spark, folder, as_of) if labelled else buyer_table(spark, folder, as_of)
    if not labelled:
        buyers = buyers.withColumn("segment_name", F.lit(None).cast("string"))
    return buyers, tables.filter_requests(spark, folder)


def _cube(buyers: DataFrame) -> DataFrame:
    return req_ops.buyer_cube(buyers).persist(StorageLevel.MEMORY_AND_DISK)


def _named_profiles(buyers: DataFrame) -> DataFrame:
    return segments.segment_profiles_named(
        segments.cluster_profiles(buyers), buyers.select("cluster", "segment_name").distinct()
    )


# ------------------------------------------------------------ jobs


def filter_buyers(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """How many buyers pass each filter request."""
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=False)
    return req_ops.filter_buyers(requests, _cube(buyers))


def filtered_kpis(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Headline figures of the buyers passing each filter request."""
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=False)
    return req_ops.filtered_kpis(requests, _cube(buyers))


def segment_detail(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """For requests that pick a segment: its passing buyers' count, investment and mean age."""
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=True)
    return req_ops.segment_detail(requests, _cube(buyers))


def visible_profiles(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Global segment profiles visible under each filter request."""
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=True)
    return req_ops.visible_profiles(requests, _cube(buyers), _named_profiles(buyers))


def segment_insights(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Profile, age histogram and investment range of every segment that each filter request shows."""
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=True)
    return panels.segment_insights(requests, panels.segment_panels(requests, buyers, _named_profiles(buyers)))


def export_filtered(
    spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write each request's passing buyers as a CSV export and summarize the exports.

    Exports go to ``out_dir``, by default a fresh folder under the shared
    checkpoint root.
    """
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=True)
    buyers = buyers.persist(StorageLevel.MEMORY_AND_DISK)
    out_dir = out_dir or scratch_path(spark, "exports")
    return req_ops.export_filtered(requests, buyers, _cube(buyers), out_dir)


def dashboard_reports(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every dashboard view's numbers for each filter request, in long form.

    Rows are (request_id, view, segment_name, item, metric, value); see
    ``operators.requests.dashboard_views``. The exports themselves are written by
    ``export_filtered``.
    """
    buyers, requests = _buyers_and_requests(spark, folder, as_of, labelled=True)
    shown = stored(panels.segment_panels(requests, buyers, _named_profiles(buyers)), "panels")
    return req_ops.dashboard_views(requests, _cube(buyers), shown)
