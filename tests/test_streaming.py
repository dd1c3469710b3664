"""Streaming jobs: several micro-batches, a restart in the middle, and the batch job as the oracle.

Each raw table is copied into a folder as several Parquet files, one per
slice, written one after another so the file stream reads them in order.
A job first runs over the early slices, the rest of the files land, and the
job runs again from the same checkpoint; the final table must equal the
batch job over the whole table, with no row lost or counted twice.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from brickwise.sources import tables
from brickwise.streaming import tables as stream_tables

SLICES = 4


def _slice_col(df: DataFrame, order: str, hashed: bool) -> DataFrame:
    if hashed:
        return df.withColumn("_slice", F.pmod(F.xxhash64("line_id"), F.lit(SLICES)))
    if dict(df.dtypes)[order] == "timestamp":
        ordinal = F.unix_micros(F.col(order))
        lo, hi = df.select(F.min(ordinal), F.max(ordinal)).first()
        width = max(1, (hi - lo) // SLICES + 1)
        return df.withColumn("_slice", ((ordinal - F.lit(lo)) / F.lit(width)).cast("int"))
    bounds = df.approxQuantile(order, [i / SLICES for i in range(1, SLICES)], 0.0)
    cond = F.lit(0)
    for b in bounds:
        cond = cond + (F.col(order) > F.lit(b)).cast("int")
    return df.withColumn("_slice", cond)


def _land(df: DataFrame, target: str, slices: range) -> None:
    for i in slices:
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(target)
        time.sleep(0.05)


def _copy(spark, src_dir, dst_dir, name):
    spark.read.parquet(tables.table_path(src_dir, name)).write.parquet(tables.table_path(dst_dir, name))


@pytest.fixture
def stream_dir(tmp_path):
    return str(tmp_path / "tables")


def _restarted(spark, small_dir, stream_dir, name, order, run, hashed=False):
    raw = _slice_col(spark.read.parquet(tables.table_path(small_dir, name)), order, hashed).persist()
    target = tables.table_path(stream_dir, name)
    _land(raw, target, range(0, 2))
    first = run(max_files_per_trigger=1).toPandas()
    _land(raw, target, range(2, SLICES))
    final = run(max_files_per_trigger=1)
    raw.unpersist()
    return first, final


def test_keyed_table_reads_few_runs(spark, tmp_path, monkeypatch):
    """Each batch changes some keys, NULL among them; the state equals a dict that is updated alike."""
    monkeypatch.setattr(stream_tables, "MERGED_RUNS", 2)
    table, state = str(tmp_path / "keyed"), {}
    for batch in range(11):
        rows = [(key, batch) for i, key in enumerate([None, "a", "b", "c", "d"]) if batch % (i + 1) == 0]
        state |= dict(rows)
        stream_tables.upsert_batch(spark.createDataFrame(rows, "k string, v int"), table, ["k"], batch)
        got = stream_tables.read_latest(spark, table, ["k"], "k string, v int").collect()
        assert len(got) == len(state) and {r.k: r.v for r in got} == state
    assert stream_tables.current_runs(spark, table) == [(10, 10), (8, 9), (0, 7)]


def test_stop_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    """A merged run without its completion mark is passed over, and the replayed batch writes it anew."""
    monkeypatch.setattr(stream_tables, "MERGED_RUNS", 2)
    table = str(tmp_path / "keyed")
    batches = [spark.createDataFrame([(k, i)], "k string, v int") for i, k in enumerate("ab")]
    for i, rows in enumerate(batches):
        stream_tables.upsert_batch(rows, table, ["k"], i)
    (tmp_path / "keyed" / "run-0-1" / "_SUCCESS").unlink()
    assert stream_tables.current_runs(spark, table) == [(1, 1), (0, 0)]
    stream_tables.upsert_batch(batches[1], table, ["k"], 1)
    assert stream_tables.current_runs(spark, table) == [(0, 1)]
    assert sorted(map(tuple, stream_tables.read_latest(spark, table, ["k"], "k string, v int").collect())) == [("a", 0), ("b", 1)]
