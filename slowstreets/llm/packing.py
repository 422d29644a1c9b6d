"""Documents packed into training sequences of a fixed size, by the sum-of-squares rule.

Longest pieces come first. A piece joins the open sequence for which the squared counts of
open sequences per remaining gap add up to least, which keeps many different gaps open for
the pieces to come; a new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import checkpoint
from .text import forget_kept, slices
from .tokens import encoder

#: Pieces packed together in one task. Each group wastes about two sequences.
GROUP_PIECES = 1 << 15

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for part in (part for batch in batches for part in slices(batch, "text")):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
            ids = encode(text.as_py()) + end
            edges = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                piece = ids[4 * a : 4 * b]
                rows.append((doc_id, k, a, b - a, zlib.crc32(piece), *[piece] * keep_ids))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + keep_ids]
        columns = list(zip(*rows)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Token ids of each text and `end_id`, cut into pieces of `capacity` ids; the first piece
    takes the remainder. Takes `doc_id` (long) and `text`; a null text is an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity, keep_ids=keep_ids), PIECES + ", ids binary" * keep_ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece. `lengths`: longest first, each from 1 to capacity."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by how far they are filled
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        levels = np.flatnonzero(count[1 : capacity - size + 1]) + 1
        level = 0
        if len(levels):
            # taking one from `level` and adding one to `level + size`; a full sequence is closed
            change = np.where(levels + size < capacity, count[levels + size] + 1, 0) - count[levels]
            level = int(levels[change.argmin()])
            place = open_at[level].pop()
            count[level] -= 1
        else:
            place, made = made, made + 1
        sequence[i], offset[i] = place, level
        if level + size < capacity:
            open_at[level + size].append(place)
            count[level + size] += 1
    return sequence, offset


def _pack_group(key: tuple, pieces: pa.Table, capacity: int) -> pa.Table:
    forget_kept()  # all texts are encoded by now
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    sequence, offset = sum_of_squares(pieces.column("length").to_numpy(), capacity)
    return pieces.drop_columns("bucket").append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to every piece (doc_id, piece, start, length, ids_crc32 and,
    if kept, ids). Sequences are gapless from offset 0 and hold at most `capacity` ids."""
    stored = checkpoint(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full, part = stored.filter(F.col("length") >= capacity), stored.filter(F.col("length") < capacity)
    groups = max(1, -(-part.count() // GROUP_PIECES))
    sized = part.drop("ids")  # those of a whole group would fill the memory of its task
    packed = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))).groupBy("bucket").applyInArrow(
        lambda key, group: _pack_group(key, group, capacity), ", ".join(f"{c} {t}" for c, t in sized.dtypes) + ", sequence_id long, offset long")
    if "ids" in stored.columns:
        packed = packed.join(part.select("row", "ids"), "row")
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone).select(*pieces.columns, "sequence_id", "offset")
