"""A small filter for rows that are about to be shuffled to a large set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. They go to every task as 16 MB at most, however many keys there are.
MARKS = 1 << 27


def _tested(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """`rows` with `_marked`: false if their column `name` is surely not among those of `keys`."""
    bit = F.pmod(F.xxhash64(name), F.lit(MARKS)) + 1
    place = F.bitmap_bit_position(bit)
    bits = keys.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_part"), "left").withColumn("_marked", found).drop("_part", "_bits")


def marked(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose column `name` may be among those of `keys`: all that are, and few others.

    Each key sets one of MARKS bits. The more keys, the more other rows pass, so a join has to
    follow; without this filter it would shuffle every row."""
    return _tested(rows, keys, name).filter("_marked").drop("_marked")


def without(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose column `name` is not among those of `keys`. Only rows that may be are shuffled."""
    tested = _tested(rows, keys, name)
    return tested.filter("not _marked").unionByName(tested.filter("_marked").join(keys.select(name), name, "left_anti")).drop("_marked")
