"""Runs, exports and price checks on small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brickwise.plans import feature_jobs, model_jobs, report_jobs, request_jobs
from brickwise.sources import tables


def test_segments_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for n in ("8", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({r.client_id: r.cluster for r in model_jobs.kmeans_segments(spark, small_dir).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert len(set(found[0].values())) == 4


@pytest.mark.parametrize("job", [feature_jobs.unit_mix, report_jobs.top_regions])
def test_malformed_sold_price_fails_jobs_that_read_no_price(spark, small_dir, tmp_path, job):
    """One sold listing gets a made-up price text that is no amount."""
    tables.client_records(spark, small_dir).write.parquet(f"{tmp_path}/client_records.parquet")
    listings = tables.listing_records(spark, small_dir)
    sold = listings.where("client_ref <> ''").agg(F.min("line_no")).first()[0]
    price = F.when(F.col("line_no") == sold, "POA").otherwise(F.col("sale_price"))
    listings.withColumn("sale_price", price).write.parquet(f"{tmp_path}/listing_records.parquet")
    with pytest.raises(Exception, match="malformed sale price"):
        job(spark, str(tmp_path)).collect()


def test_every_request_gets_an_export(spark, small_dir, tmp_path):
    out = tmp_path / "exports"
    report = {r.request_id: r.rows_written for r in request_jobs.export_filtered(spark, small_dir, out_dir=str(out)).collect()}
    assert 0 in report.values()
    headers = set()
    for request, rows in report.items():
        files = [f for f in (out / f"request_id={request}").iterdir() if f.suffix in {".csv", ".txt"}]
        headers |= {f.read_text().split("\n")[0] for f in files}
        assert files and (rows or len(files) == 1)
    assert len(headers) == 1 and "client_id" in headers.pop().split(",")
