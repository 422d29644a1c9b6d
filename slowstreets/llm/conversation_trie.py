"""The prefix trie of conversations, from whole sequences instead of turn-by-turn growth.

Identical conversations collapse into one weighted sequence with the list of those that end
there. Sequences that are a proper prefix of another are found by an anti-join; the others are
the trie's leaves. Only then is each distinct sequence unfolded into its prefixes, which are
summed with their weights. So a conversation that a third of all have costs one path.

A prefix is known by 128 bits: the exclusive or of its turns' hashes, each mixed with its
position. It needs no text and can be put together from parts. Nothing that grows with a
conversation or a group is held in one task: turns are numbered and summed in chunks, and the
ids that end in a sequence are hashed as a stream of short pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import store

#: Turns, or ids of conversations, that one group may hold.
CHUNK = 4096
BASE_EVERY, MOST_SHARED = 20, 3
WORD = r"[^\x20\x09-\x0D]+"
PREFIX = ["depth", "a", "b"]


def running(rows: DataFrame, key: list[str], chunk: Column, order: list[Column], **totals: tuple[str, str]) -> DataFrame:
    """Add running totals within `key` along `order`: name=(function, column), `bit_xor` or `sum`.
    `chunk` numbers the parts of a key in that order.

    Each chunk of a key is summed on its own, after the totals of the chunks before it, so a
    key with many rows is spread over tasks."""
    join = {"bit_xor": lambda x, y: x.bitwiseXOR(y), "sum": lambda x, y: x + y}
    rows = rows.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*key, "_chunk").orderBy(*order)
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    fold = lambda how, column: getattr(F, how)(column)
    parts = rows.groupBy(*key, "_chunk").agg(*[fold(how, c).alias(f"_{n}") for n, (how, c) in totals.items()])
    parts = parts.select(*key, "_chunk", *[F.coalesce(fold(how, f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n, (how, _) in totals.items()])
    so_far = rows.select("*", *[fold(how, c).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n, (how, c) in totals.items()])
    return so_far.join(parts, [*key, "_chunk"]).select(
        *[c for c in rows.columns if c != "_chunk"], *[join[how](F.col(n), F.col(f"_{n}")).alias(n) for n, (how, _) in totals.items()])


def rebuilt_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), h1, h2 (hashes of role and text) and words of every turn of every
    rebuilt conversation; each conversation also has a row of depth 0.

    Conversation c starts with the first h = crc32(c) % 4 turns of conversation c - c % 20, and
    goes on with its own turns after its first h."""
    said = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    turns = running(said, ["conv_id"], F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62))), order, place=("sum", "one")).select(
        "conv_id", "place", F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", F.lit(1), "role").alias("h2"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    turns = store.checkpoint(turns, "turns")
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)
    heads = turns.filter((F.col("conv_id") % BASE_EVERY == 0) & (F.col("place") <= MOST_SHARED)).groupBy(F.col("conv_id").alias("base")).agg(
        F.array_sort(F.collect_list(F.struct("place", "h1", "h2", "words"))).alias("head"))
    all_of = turns.select("conv_id").distinct().select("conv_id", shared.alias("h"), (F.col("conv_id") - F.col("conv_id") % BASE_EVERY).alias("base"))
    all_of = all_of.join(heads, "base", "left").select("conv_id", "h", F.slice(F.coalesce("head", F.array().cast(heads.schema["head"].dataType)), F.lit(1), F.col("h").cast("int")).alias("head"))
    top = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"), F.lit(0).cast("long").alias("words"))
    start = all_of.select("conv_id", F.explode(F.concat(F.array(top), "head")).alias("t")).select("conv_id", F.col("t.place").alias("depth"), "t.h1", "t.h2", "t.words")
    own = turns.join(all_of.select("conv_id", "h", F.size("head").alias("n")), "conv_id").filter(F.col("place") > F.col("h"))
    return start.unionByName(own.select("conv_id", (F.col("place") - F.col("h") + F.col("n")).alias("depth"), "h1", "h2", "words"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's pieces joined by commas; a sequence's pieces follow one another."""
    key, digest, out = None, None, []
    for batch in batches:
        for *found, piece in zip(*(batch.column(c).to_pylist() for c in [*PREFIX, "piece"])):
            if found != key:
                if digest:
                    out.append([*key, digest.hexdigest()])
                key, digest = found, hashlib.sha256(piece.encode())
            else:
                digest.update(f",{piece}".encode())
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*PREFIX, "ends_sha256"])
            out = []
    if digest:
        out.append([*key, digest.hexdigest()])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*PREFIX, "ends_sha256"])


def end_lists(ends: DataFrame) -> DataFrame:
    """For each sequence (depth, a, b), the SHA-256 of the ids that end there, in ascending order."""
    pieces = ends.groupBy(*PREFIX, F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece"))
    return pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "chunk").select(*PREFIX, "piece").mapInArrow(
        _hash_lists, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    Takes conv_id, turn, role and text. Rows without a conv_id take no part; a null role or text
    counts as empty; turns without a number come first; equal turn numbers go by role, then text.
    Repeated rows are turns of their own. Without any conversation there is no node.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (words that sharing the nodes below saves) and ends_sha256."""
    turns = rebuilt_turns(conversations)
    mixed = lambda h, salt: F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64("depth", h, F.lit(salt)))
    turns = store.checkpoint(turns.select("conv_id", "depth", "words", mixed("h1", 1).alias("x1"), mixed("h2", 2).alias("x2")), "rebuilt")

    ends = store.checkpoint(turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("x1").alias("a"), F.bit_xor("x2").alias("b")), "ends")
    sequences = store.checkpoint(ends.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")

    path = turns.join(sequences.select("conv_id", F.col("depth").alias("length"), "weight"), "conv_id")
    path = running(path, ["conv_id"], F.floor(F.col("depth") / CHUNK), [F.col("depth")], a=("bit_xor", "x1"), b=("bit_xor", "x2"))
    path = store.checkpoint(path.withColumn("pa", F.col("a").bitwiseXOR(F.col("x1"))).withColumn("pb", F.col("b").bitwiseXOR(F.col("x2"))), "paths")
    begun = path.filter("depth < length").select(*PREFIX).distinct()
    leaves = sequences.join(begun, PREFIX, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A node belongs to the path of its smallest conversation, where its saving is counted once.
    nodes = path.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"))
    owned = nodes.select("conv_id", "depth", F.col("n_convs").alias("sharing"))
    path = path.join(owned, ["conv_id", "depth"], "left").withColumn("saving", F.coalesce((F.col("sharing") - 1) * F.col("words"), F.lit(0)))
    path = path.select("conv_id", *PREFIX, "pa", "pb", "weight", "saving", (-F.col("depth")).alias("back"))
    path = running(path, ["conv_id"], F.floor(F.col("back") / CHUNK), [F.col("back")], saved=("sum", "saving")).join(leaves, "conv_id", "left")
    nodes = store.checkpoint(path.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.first("pa").alias("pa"), F.first("pb").alias("pb")), "nodes")

    above = (F.col("depth") - 1).alias("depth")
    children = nodes.filter("depth > 0").groupBy(above, F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(children, PREFIX, "left").join(end_lists(ends), PREFIX, "left").join(parents, ["depth", "pa", "pb"], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                      "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
