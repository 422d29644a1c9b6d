"""Dense row numbers 1..N in a stable order without a single-partition window.

Rows are range-partitioned on the sort key, sorted within partitions and stored once, with
their partition and their place in it. Each partition's offset is a running sum over the
stored partitions' sizes (one small row per partition). Rows and offsets must come from one
stored table: range bounds are sampled, so partitioning twice may cut in different places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import store


def assign_ids(df: DataFrame, order_by: list[str], name: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ids 1..N in the order of ``order_by``, whose values identify a row."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    stored = store.checkpoint(placed, "numbered")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        stored.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_off")
    )


def key_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their row counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter((F.col("rows") > 1) | any_null)


def check_key(df: DataFrame, cols: list[str]) -> None:
    """Raise when the key columns are not unique and non-null."""
    bad = key_violations(df, cols).limit(5).collect()
    if bad:
        raise ValueError(f"key {cols} is not unique and non-null: {bad}")
