"""Exact percentiles without gathering the values in one task.

The values are first reduced to distinct values with their counts, so a value
that most rows share costs one row. Those are range-partitioned in order and
written to the shared folder. Adding up the row counts of the partitions shows
which partition holds each wanted rank, and only those partitions are put in
order, each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickwise.session import stored


def exact_percentiles(rows: DataFrame, value: str, shares: list[float], key: str | None = None, count: str | None = None) -> DataFrame:
    """Percentiles of ``value``, one row per ``key`` (or one in all), as the array ``quantiles``.

    The share p lies at position p * (n - 1) of the n sorted values, counted
    from 0, interpolated between neighbours. NULL values do not count; a key
    without values, or an empty table, has no row. A NULL key is a key. With
    ``count``, a row stands for as many values as that column says.
    """
    group = F.col(key) if key else F.lit(0)
    counted = (
        rows.where(F.col(value).isNotNull())
        .groupBy(F.struct(group.alias("key")).alias("group"), F.col(value).cast("double").alias("value"))
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("n"))
    )
    ordered = stored(
        counted.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()), "percentiles"
    )

    so_far = Window.partitionBy("group").orderBy("part")
    parts = ordered.groupBy("group", "part").agg(F.sum("n").alias("n")).select(
        "group",
        "part",
        (F.sum("n").over(so_far) - F.col("n")).alias("before"),
        F.sum("n").over(so_far).alias("up_to"),
        F.sum("n").over(Window.partitionBy("group")).alias("total"),
    )
    position = F.col("share") * (F.col("total") - 1)
    wanted = (
        parts.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
        .withColumn("position", position)
        .withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("position"), F.ceil("position")))))
        .where("before <= rank AND rank < up_to")
        .select("group", "part", "before", "share", "position", "rank")
    )

    in_part = Window.partitionBy("group", "part", "share", "rank").orderBy("value")
    found = (
        ordered.join(wanted, ["group", "part"])
        .withColumn("end", F.col("before") + F.sum("n").over(in_part))
        .where("end - n <= rank AND rank < end")
    )
    low, high = F.min("value"), F.max("value")
    each = found.groupBy("group", "share").agg(
        (low + (high - low) * (F.first("position") - F.floor(F.first("position")))).alias("quantile")
    )
    by_share = each.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("share", "quantile"))).alias("found"))
    quantiles = F.array(*[F.element_at("found", F.lit(float(s))) for s in shares]).alias("quantiles")
    return by_share.select(*([F.col("group.key").alias(key)] if key else []), quantiles)
