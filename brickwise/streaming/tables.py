"""Stream sources and exactly-once sinks.

An appended table has one Parquet partition per micro-batch (``batch_id=N``).
``foreachBatch`` overwrites only its own partition, so a batch replayed after
a failure replaces what it wrote before instead of adding to it.

A keyed table holds the new values of the keys that each batch changed, and
its current state is the latest row of each key. Every batch writes a run of
its own, and each ``MERGED_RUNS`` runs of one width are merged into a wider
one, which keeps one row per key. Reading therefore meets a few runs however
many batches there were, and a row is rewritten once per width. A run counts
only once Spark has marked it complete, and merging takes no run away: readers
go on with the runs they found, and a stop during a merge loses nothing. Runs
that lie within a wider complete one are no longer read by new readers, and the
store's own retention rules may expire them.

Together with the streaming query's checkpoint (offsets and aggregation
state), a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickwise.sources import tables

#: How many runs of a keyed table are merged into one.
MERGED_RUNS = 8


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of its Parquet files.

    ``folder/name.parquet`` may be one file or a folder of files; new files
    landing in the folder are picked up by later micro-batches.
    """
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended so far, with their ``batch_id``; empty when nothing was written."""
    if not _is_directory(spark, path):
        fields = [f for f in schema.fields if f.name != "batch_id"]
        return spark.createDataFrame([], T.StructType([*fields, T.StructField("batch_id", T.LongType())]))
    return spark.read.option("basePath", path).parquet(path)


class Run(NamedTuple):
    """The latest rows of the keys that the batches from ``first`` to ``last`` changed."""

    first: int
    last: int

    def path(self, table: str) -> str:
        return f"{table}/run-{self.first}-{self.last}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing the table at ``path``."""
    marker, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def current_runs(spark: SparkSession, table: str, within: Run | None = None, but: Run | None = None) -> list[Run]:
    """The widest complete runs that together hold every batch, or every batch of ``within``; ``but`` is left out."""
    if not _is_directory(spark, table):
        return []
    folder, fs = _hadoop_path(spark, table)
    names = [f.getPath().getName().split("-") for f in fs.listStatus(folder)]
    runs = [Run(int(n[1]), int(n[2])) for n in names if n[0] == "run"]
    if within:
        runs = [r for r in runs if within.first <= r.first and r.last <= within.last and r != but]
    chosen: list[Run] = []
    for run in sorted(runs, key=lambda r: (-r.last, r.first)):
        if (not chosen or run.last < chosen[-1].first) and is_complete(spark, run.path(table)):
            chosen.append(run)
    return chosen


def _latest_rows(spark: SparkSession, table: str, runs: list[Run], keys: list[str]) -> DataFrame:
    """The latest row of each key, with the batch that wrote it. A single run has one row per key already."""
    rows = spark.read.parquet(*[run.path(table) for run in runs])
    if len(runs) == 1:
        return rows
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def upsert_batch(df: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """Write the new rows of the keys that a micro-batch changed (one each), and merge runs that are due."""
    spark = df.sparkSession
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        Run(batch_id, batch_id).path(table)
    )
    width = MERGED_RUNS
    while (batch_id + 1) % width == 0:
        merged = Run(batch_id + 1 - width, batch_id)
        parts = current_runs(spark, table, within=merged, but=merged)
        _latest_rows(spark, table, parts, keys).write.mode("overwrite").parquet(merged.path(table))
        width *= MERGED_RUNS


def read_latest(
    spark: SparkSession, table: str, keys: list[str], schema: str, before: int | None = None
) -> DataFrame:
    """State of a keyed table, now or ``before`` a batch, one row per key; NULL is a key.

    Empty when nothing was written.
    """
    runs = current_runs(spark, table, None if before is None else Run(0, before - 1))
    if not runs:
        return spark.createDataFrame([], schema)
    return _latest_rows(spark, table, runs, keys).drop("batch_id")
