"""Interval arithmetic along roads with window functions.

Stretches of a road are closed intervals [m_from, m_to] of the distance along it. Unions,
gap bridging and differences are sweeps over intervals sorted within a key, expressed as
running window aggregates and a grouped aggregate on the same key, so the data is shuffled
once by key and no group is collected into an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge(df: DataFrame, keys: list[str], lo: str = "m_from", hi: str = "m_to", gap: float = 1e-6,
          bridge_below: bool = False) -> DataFrame:
    """Union of intervals per key.

    Overlapping and touching intervals merge. With bridge_below, two consecutive intervals
    also merge when the gap between them is less than ``gap`` (a gap of exactly ``gap`` stays
    open); merging is transitive, so one sorted pass settles every chain."""
    w = Window.partitionBy(*keys).orderBy(F.col(lo), F.col(hi))
    prev_end = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if bridge_below:
        starts = prev_end.isNull() | ((F.col(lo) - prev_end) >= F.lit(float(gap)))
    else:
        starts = prev_end.isNull() | (F.col(lo) > prev_end + F.lit(float(gap)))
    grp = F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        df.select(*keys, lo, hi).withColumn("_grp", grp)
        .groupBy(*keys, "_grp").agg(F.min(lo).alias(lo), F.max(hi).alias(hi))
        .drop("_grp")
    )


def number(df: DataFrame, keys: list[str], order: str = "m_from", name: str = "seq") -> DataFrame:
    """Number intervals 1, 2, ... within each key by their start."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(order)))


def sweep(df: DataFrame, keys: list[str], min_length: float = 1e-3) -> DataFrame:
    """Pieces covered by some ``add`` interval and by no ``cut`` interval.

    Input rows: keys, m_from, m_to, kind ('add' or 'cut'). Boundary events at one position
    are summed before the running counts, so the result does not depend on row order.
    Pieces shorter than ``min_length`` are dropped."""
    events = df.select(
        *keys,
        F.explode(F.array(
            F.struct(F.col("m_from").alias("m"), F.when(F.col("kind") == "add", 1).otherwise(0).alias("da"),
                     F.when(F.col("kind") == "cut", 1).otherwise(0).alias("dc")),
            F.struct(F.col("m_to").alias("m"), F.when(F.col("kind") == "add", -1).otherwise(0).alias("da"),
                     F.when(F.col("kind") == "cut", -1).otherwise(0).alias("dc")),
        )).alias("e"),
    ).groupBy(*keys, F.col("e.m").alias("m")).agg(F.sum("e.da").alias("da"), F.sum("e.dc").alias("dc"))
    w = Window.partitionBy(*keys).orderBy("m")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        events.withColumn("na", F.sum("da").over(run)).withColumn("nc", F.sum("dc").over(run))
        .withColumn("m_next", F.lead("m").over(w))
        .filter((F.col("na") > 0) & (F.col("nc") == 0) & F.col("m_next").isNotNull())
        .select(*keys, F.col("m").alias("m_from"), F.col("m_next").alias("m_to"))
    )
    return merge(pieces, keys).filter(F.col("m_to") - F.col("m_from") >= F.lit(float(min_length)))
