"""Exact duplicates of texts that keep arriving, by a stateful stream over their digests.

The stream groups texts by SHA-256. Its state lives in RocksDB on the executors' disks, saved
to the shared checkpoint folder after every batch, and never expires: a copy is found however
long after the first. Per digest it holds how many texts had it, the stable id of the one that
stays and where that text lies (file and row), never the text itself. An equal digest is only
a hit: the whole bytes of all texts that share one are compared, and if a digest turns out to
stand for different texts, these are told apart by their bytes.

Only digests, ids and places are shuffled by the stream. The byte check shuffles the texts that
have copies; those within a task are combined before, so even a text that a third of all rows
hold is light.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import store
from ..streaming.layers import stream_table
from .marks import marked

#: Text read in one batch of the stream. A stopped run repeats one batch at most.
BATCH_BYTES = 1 << 40
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Space set aside in advance adds up to megabytes for each partition of the state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def placed_texts(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, text (null counts as empty), digest and the place of each row: its file and row there."""
    text = F.coalesce(documents["text"], F.lit(""))
    return documents.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                            F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


@contextmanager
def _disk_backed(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def register(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Add the files of `path` that the register in the folder `state` hasn't seen yet, and
    return all it holds: digest, keeper (doc_id and place of the text that stays) and group_size."""
    arriving = placed_texts(stream_table(spark, path, max_bytes=batch_bytes), digest)
    held = arriving.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))
    with _disk_backed(spark):
        held.writeStream.outputMode("update").format("noop").option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
        if not store.exists(spark, f"{state}/commits/0"):  # no file has arrived yet
            return spark.createDataFrame([], held.schema)
        return store.checkpoint(spark.read.format("statestore").load(state).select("key.*", "value.*").toDF(*held.columns), "register")


def exact_copies(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per document of the Parquet table `path`: doc_id, keep_id (of the equal text with
    the largest doc_id), group_size, kept and text_sha256. Exactly one row of a group is kept,
    also if ids repeat or are null (null comes before all others). Null texts count as empty.
    `state` is the register's folder; calls over a growing table use the same one each time."""
    held = register(spark, path, state, digest, batch_bytes)
    texts = placed_texts(spark.read.parquet(path), digest)
    # Equal digests are hits; what they stand for is compared byte by byte.
    hits = marked(texts, held.filter("group_size > 1"), "digest").groupBy("digest").agg(F.size(F.collect_set("text")).alias("n"))
    mixed = store.checkpoint(hits.filter("n > 1").select("digest"), "mixed")
    columns = ["doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("keeper.place")).alias("kept")]
    if mixed.isEmpty():
        return texts.drop("text").join(held, "digest").select(*columns, F.lower(F.hex("digest")).alias("text_sha256"))
    alone = texts.join(mixed, "digest", "left_anti").join(held, "digest")
    apart = texts.join(mixed, "digest", "left_semi").groupBy("digest", "text").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))
    return alone.unionByName(texts.join(apart, ["digest", "text"])).select(*columns, F.sha2("text", 256).alias("text_sha256"))
