"""Exact percentiles against numpy on small, tied, empty and uneven groups."""

from __future__ import annotations

import numpy as np
import pytest

from brickwise.operators import reports
from brickwise.operators.quantiles import exact_percentiles

SHARES = [0.05, 0.25, 0.5, 0.75, 1.0]
GROUPS = {
    "one": [7.5],
    "two": [1.0, 2.0],
    "zeros": [0.0] * 40,
    "mostly zero": [0.0] * 30 + [float(x) for x in range(1, 12)],
    "spread": [float((x * 7919) % 1009) / 3 for x in range(500)],
    None: [3.0, 1.0, 2.0, 2.0],
}


def test_matches_numpy_per_group(spark):
    rows = [(name, v) for name, values in GROUPS.items() for v in values] + [("one", None), ("only null", None)]
    data = spark.createDataFrame(rows, "name string, amount double").repartition(5)
    got = {r["name"]: r["quantiles"] for r in exact_percentiles(data, "amount", SHARES, key="name").collect()}
    assert set(got) == set(GROUPS)
    for name, values in GROUPS.items():
        assert got[name] == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12)


def test_whole_table_and_empty_table(spark):
    data = spark.range(1, 102).selectExpr("CAST(id AS DOUBLE) AS amount")
    assert exact_percentiles(data, "amount", [0.75]).first()["quantiles"] == [76.0]
    assert exact_percentiles(data.where("amount < 0"), "amount", [0.75]).collect() == []


def test_box_plot_of_five_amounts(spark):
    data = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4, 100)], "segment_name string, total_investment double")
    row = reports.investment_range(data).first()
    assert tuple(row) == ("s", 2.0, 3.0, 4.0, 1.0, 4.0, 1)
