"""Token ids stored as small grammars (Re-Pair), with random access.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again. A block
keeps the rules, how many ids each symbol stands for, and the shortened sequence, so any
range of ids can be read by expanding only the symbols that cover it.

Stored as a Parquet table with a row for each block of whole documents:

=============  ==================================================================
shard, block   place in the order of documents
start          ids of the shard before this block
doc_ids        documents of the block, in order
lengths        ids of each document
first_rule     ids and symbols below this number stand for themselves
rules          unsigned 32-bit pairs: what symbol first_rule + k is replaced by
spans          unsigned 32-bit: ids that symbol first_rule + k stands for
symbols        unsigned 32-bit: the shortened sequence
=============  ==================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import encoder

BLOCK_IDS = 1 << 20
BLOCKS = ("shard int, block int, start long, doc_ids array<long>, lengths array<long>, first_rule long, "
          "rules binary, spans binary, symbols binary")


def compress(ids: np.ndarray, rounds: int = 12, least: int = 8) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(first_rule, rules, spans, symbols) of a sequence of ids.

    A round replaces every pair that occurs at least `least` times and is more frequent than
    the pairs overlapping it; it ends early when no such pair is left."""
    symbols = ids.astype(np.uint64)
    first = int(ids.max()) + 1 if len(ids) else 0
    rules, spans = np.zeros((0, 2), np.uint32), np.ones(first, np.uint32)
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        bucket = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        often = np.bincount(bucket, minlength=1 << 20)[bucket] * 2
        often[1::2] += 1  # neighbours never tie: a run of one symbol is paired off
        best = often >= 2 * least
        best[1:] &= often[1:] > often[:-1]
        best[:-1] &= often[:-1] > often[1:]
        at = np.flatnonzero(best)
        found, which, count = np.unique(pairs[at], return_inverse=True, return_counts=True)
        new = np.cumsum(count >= least) - 1
        kept = count[which] >= least
        if not kept.any():
            break
        at, found = at[kept], found[count >= least]
        symbols[at] = (new[which[kept]] + len(spans)).astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        parts = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules = np.concatenate([rules, parts])
        spans = np.concatenate([spans, spans[parts].sum(axis=1, dtype=np.uint32)])
    return first, rules, spans[first:], symbols.astype(np.uint32)


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for. Each distinct symbol is unfolded once."""
    seen = np.zeros(first + len(rules), bool)
    seen[symbols] = True
    ids = np.flatnonzero(seen).astype(np.uint32)
    owner = np.arange(len(ids))
    while (deep := ids >= first).any():
        at = np.cumsum(deep + 1) - 1
        longer = np.empty(len(ids) + int(deep.sum()), np.uint32)
        parts = rules[ids[deep] - first]
        longer[at[~deep]] = ids[~deep]
        longer[at[deep] - 1], longer[at[deep]] = parts[:, 0], parts[:, 1]
        ids, owner = longer, np.repeat(owner, deep + 1)
    spans = np.bincount(owner)
    which = (np.cumsum(seen) - 1)[symbols]
    ends = np.cumsum(spans[which])
    moved = (np.cumsum(spans) - spans)[which] - ends + spans[which]
    return ids[np.repeat(moved, spans[which]) + np.arange(ends[-1] if len(ends) else 0)]


def read_range(block: dict, start: int, length: int) -> np.ndarray:
    """`length` ids of a stored block from its id number `start`, expanding only what covers them."""
    first = block["first_rule"]
    symbols = np.frombuffer(block["symbols"], "<u4")
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    spans = np.ones(len(symbols), np.int64)
    deep = symbols >= first
    spans[deep] = np.frombuffer(block["spans"], "<u4")[symbols[deep] - first]
    ends = np.cumsum(spans)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + length, "left") + 1
    skip = start - (int(ends[a - 1]) if a else 0)
    return expand(first, rules, symbols[a:b])[skip : skip + length]


def _write_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
    shard, number, start, held, texts, doc_ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

    def block() -> pa.RecordBatch:
        first, *parts = compress(np.frombuffer(b"".join(texts), "<u4"))
        row = [shard, number, start, doc_ids, [len(t) // 4 for t in texts], first, *(p.astype("<u4").tobytes() for p in parts)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            texts.append(encode(text.as_py()) + end)
            doc_ids.append(doc_id)
            held += len(texts[-1]) // 4
            if held >= BLOCK_IDS:
                yield block()
                number, start, held, texts, doc_ids = number + 1, start + held, 0, [], []
    if texts:
        yield block()


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append `end_id`, and store the ids at `path` in ascending doc_id order.

    Takes `doc_id` (long) and `text`; other columns are ignored. A null text is an empty one.
    Null ids come first; rows with one doc_id are ordered by a hash of their texts. One row's
    text must fit in a task's memory, as must a block of BLOCK_IDS ids."""
    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(partial(_write_blocks, tokenizer=tokenizer, end_id=end_id), BLOCKS)
     .write.parquet(path))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            lengths = np.array(block["lengths"], np.int64)
            ends = np.cumsum(lengths)
            ids = read_range(block, 0, int(ends[-1])).astype("<u4").tobytes()
            texts = [ids[4 * (e - n) : 4 * e] for n, e in zip(lengths.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(block["offset"] + ends - lengths), pa.array(lengths),
                 pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_ids(blocks: DataFrame) -> DataFrame:
    """Documents of a stored table: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 and ids (little-endian unsigned 32-bit)."""
    shards = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task that wrote blocks
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (blocks.join(F.broadcast(shards), "shard").withColumn("offset", F.col("before") + F.col("start"))
            .select("offset", "doc_ids", "lengths", "first_rule", "rules", "spans", "symbols")
            .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
