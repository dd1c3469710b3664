"""Audits of the raw tables."""

from __future__ import annotations

import re

from brickwise.operators.audits import column_quality


def test_values_of_different_columns_are_counted_apart(spark, tmp_path):
    rows = [("a", "1"), ("a", " "), (None, "x"), ("b", "2")]
    spark.createDataFrame(rows, "gender string, satisfaction_score string").write.parquet(f"{tmp_path}/rows")
    quality = column_quality(spark.read.parquet(f"{tmp_path}/rows"), "made_up", ["gender", "satisfaction_score"])
    # A task that read both columns would hold the values of both at once.
    read = re.findall(r"ReadSchema: struct<(.*?)>", quality._jdf.queryExecution().toString())
    assert set(read) == {"gender:string", "satisfaction_score:string"}
    assert sorted(map(tuple, quality.collect())) == [
        ("made_up", "gender", 4, 1, 0, 2),
        ("made_up", "satisfaction_score", 4, 1, 1, 3),
    ]
