"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents are neighbours if they share a link key (such as equal text). Each round, groups of
neighbours that are still spread move to the shard that holds most of them, among those with
room. Groups that fill a good part of a shard, or several, get their places before the others.
A last step evens the shards out exactly and moves unlinked documents for it first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint

#: Rows that one task ranks at most, on average.
RANKED_ROWS = 1 << 20
#: Groups of more than a shard's rows divided by this are placed one after another.
LARGE_PART = 20


def even_share(total: int, shards: int) -> Column:
    """Rows of each shard when counts are at most one apart."""
    return F.when(F.col("shard") < total % shards, total // shards + 1).otherwise(total // shards)


def hashed_bucket(total: int) -> Column:
    """A bucket for `ranked`. Small groups stay whole in it, so that they also leave a shard as a whole."""
    return F.pmod(F.when(F.col("kind") == 1, F.xxhash64("link")).otherwise(F.xxhash64("node")), F.lit(max(1, total // RANKED_ROWS)))


def ranked(rows: DataFrame, by: list[str], first: Column, bucket: Column, ties: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, those with a smaller `first` before others.

    Groups may be large: rows are dealt into buckets, each numbered by itself and then moved
    up by the sizes of the buckets before it (one row for each group and bucket)."""
    rows = rows.withColumn("_first", first).withColumn("_bucket", bucket)
    place = ["_first", "_bucket"]
    sizes = rows.groupBy(*by, *place).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, *place, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, *place).orderBy(*ties)
    return (rows.withColumn("_row", F.row_number().over(inside)).join(F.broadcast(sizes), [*by, *place])
            .withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_first", "_bucket", "_row", "_before"))


def seats(groups: list[tuple[int, int]], rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """(link, low, high, shard): the shard of the rows low to high - 1 of each group (size, link).

    The largest group comes first. It goes where it fits most tightly; if it fits nowhere, it
    fills the emptiest shard and goes on with the rest. What is taken is subtracted from `rooms`."""
    free, taken = sorted((room, shard) for shard, room in enumerate(rooms) if room > 0), []
    for size, link in sorted(groups, reverse=True):
        low = 0
        while low < size:
            room, shard = free.pop(min(bisect_left(free, (size - low, -1)), len(free) - 1))
            high = min(size, low + room)
            taken.append((link, low, high, shard))
            rooms[shard] -= high - low
            if rooms[shard]:
                insort(free, (rooms[shard], shard))
            low = high
    return taken


def propagate(groups: DataFrame, rooms: list[int], rounds: int) -> DataFrame:
    """Give each group (link, size, held) one shard. `held` lists how many of its documents each
    shard has, as (n, -shard), most first. What is taken is subtracted from `rooms`.

    In each round, groups without a shard choose the one that holds most of them, of those with
    room, or else any with room. If more choose a shard than it has room for, some wait for the
    next round. The last round takes all."""
    groups = groups.withColumn("shard", F.lit(None).cast("int"))
    for turn in range(rounds):
        waiting = F.col("shard").isNull()
        open_shards = [shard for shard, room in enumerate(rooms) if room > 0] or list(range(len(rooms)))
        is_open = F.lit([room > 0 for room in rooms])
        nearest = -F.get(F.filter("held", lambda h: F.get(is_open, -h["other"])), F.lit(0))["other"]
        chance = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(len(open_shards))).cast("int")
        choice = groups.withColumn("target", F.when(waiting, F.coalesce(nearest, F.get(F.lit(open_shards), chance))))
        wanted = dict(choice.filter(waiting).groupBy("target").agg(F.sum("size")).collect())
        if not wanted:
            break
        let_in = [1.0 if turn == rounds - 1 else max(0, room) / wanted.get(shard, 1) for shard, room in enumerate(rooms)]
        luck = F.pmod(F.xxhash64("link", F.lit(-1 - turn)), F.lit(1 << 20)) / (1 << 20)
        enters = waiting & (luck < F.get(F.lit(let_in), F.col("target")))
        groups = checkpoint(choice.select("link", "size", "held", F.when(enters, F.col("target")).otherwise(F.col("shard")).alias("shard"),
                                          enters.alias("entered")), "groups")
        for shard, size in groups.filter("entered").groupBy("shard").agg(F.sum("size")).collect():
            rooms[shard] -= size
        groups = groups.drop("entered")
    return groups.select("link", "shard")


def shard_evenly(docs: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Put documents into shards whose row counts are at most one apart, equal texts together
    as far as that allows: a group larger than a shard takes as few as it needs, and evening out
    splits at most two other groups for each shard.

    Takes `doc_id` and `text`; other columns are ignored. Returns doc_id, size (UTF-8 bytes of
    the text and 8), text_crc32, shard, and slot: the row's place in its shard, from 0.
    Null texts count as empty. Repeated rows and null ids are rows like any other."""
    spark = docs.sparkSession
    rows = checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("link"), F.monotonically_increasing_id().alias("node"))
        .withColumn("link", F.xxhash64("link", "text_crc32", "bytes")), "texts")
    total = rows.count()
    rooms = [total // shards + (shard < total % shards) for shard in range(shards)]
    held = rows.groupBy("link", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("start")).agg(F.count("*").alias("n"))
    groups = checkpoint(held.groupBy("link").agg(
        F.sum("n").alias("size"), F.sort_array(F.collect_list(F.struct("n", (-F.col("start")).alias("other"))), asc=False).alias("held")).filter("size > 1"), "groups")
    is_large = F.col("size") * LARGE_PART > max(1, total // shards)
    taken = seats([(size, link) for size, link in groups.filter(is_large).select("size", "link").collect()], rooms)
    places = F.broadcast(spark.createDataFrame(taken, "link long, low long, high long, shard int"))
    moved = propagate(groups.filter(~is_large), rooms, rounds)

    # The rows that one task has read are a bucket, so that no task ranks a whole large group.
    large = ranked(rows.join(places.select("link").distinct(), "link", "left_semi"), ["link"], F.lit(0), F.shiftright("node", 33), ["node"], "nth")
    large = large.join(places, "link").filter("nth >= low and nth < high").select(*rows.columns, "shard", F.lit(0).alias("kind"))
    # Unlinked documents are dealt out in proportion to the room that is left.
    ends = list(accumulate(max(0, room) for room in rooms))
    draw = F.pmod(F.xxhash64("node"), F.lit(max(1, ends[-1] if ends else 1)))
    drawn = F.size(F.filter(F.lit(ends), lambda end: end <= draw))
    others = rows.join(places.select("link").distinct(), "link", "left_anti").join(moved, "link", "left").select(
        *rows.columns, F.coalesce("shard", drawn).alias("shard"), F.when(F.col("shard").isNull(), 2).otherwise(1).alias("kind"))
    # Linked documents keep their places first; what exceeds a shard's share fills the gaps of others.
    ties = ["link", "node"]
    placed = checkpoint(ranked(large.unionByName(others), ["shard"], F.col("kind"), hashed_bucket(total), ties, "slot"), "placed")
    share = even_share(total, shards)
    stay, leave = placed.filter(F.col("slot") < share), placed.filter(F.col("slot") >= share)
    filled = placed.groupBy("shard").agg(F.count("*").alias("n"))
    all_shards = spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(filled, "shard", "left")
    before = Window.orderBy(F.desc("room"), "shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    room = F.greatest(share - F.coalesce("n", F.lit(0)), F.lit(0))
    gaps = all_shards.select("shard", room.alias("room"), F.coalesce("n", F.lit(0)).alias("n")).withColumn(
        "low", F.coalesce(F.sum("room").over(before), F.lit(0))).filter("room > 0").withColumnRenamed("shard", "new_shard")
    movers = ranked(leave.drop("slot").withColumn("_all", F.lit(0)), ["_all"], F.col("kind"), hashed_bucket(total), ties, "turn")
    fit = (F.col("turn") >= F.col("low")) & (F.col("turn") < F.col("low") + F.col("room"))
    movers = movers.join(F.broadcast(gaps), fit).select(
        "doc_id", "bytes", "text_crc32", F.col("new_shard").alias("shard"), (F.col("n") + F.col("turn") - F.col("low")).alias("slot"))
    return stay.select(*movers.columns).unionByName(movers).select(
        "doc_id", (F.col("bytes") + 8).alias("size"), "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
