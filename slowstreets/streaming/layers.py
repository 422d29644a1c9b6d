"""Structured Streaming versions of the layer jobs.

Each job reads a table as a file stream (new files are new rows), applies the same
DataFrame logic as the batch job and writes through a checkpointed sink, so a restart
resumes from the saved offsets without losing or repeating rows. ``run_available``
processes everything present and stops, which is how a scheduled run uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import build as B
from ..operators import select as S
from ..sources import osm as O
from ..sources import store


def stream_table(spark: SparkSession, path: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, as a stream with its stored schema.

    A file stream watches a folder; a single file is watched as its folder filtered to
    the file's name. At most ``max_files`` files or ``max_bytes`` bytes form one batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if not store.is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(df: DataFrame, out_path: str, checkpoint: str, name: str) -> None:
    """Append a stream's rows to a Parquet table until the input is used up."""
    q = (df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append").queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def speed_classify_stream(spark: SparkSession, lines_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Classify road speed tags as line rows arrive; each row is classified on its own."""
    lines = stream_table(spark, lines_path)
    out = S.speed_classify(S.road_class_filter(lines)).drop("way")
    run_available(out, out_path, checkpoint, "speed_classify")
    return spark.read.parquet(out_path)


def trigger_objects_stream(spark: SparkSession, paths: dict[str, str], out_path: str, checkpoint: str) -> DataFrame:
    """Emit the trigger rows of point, line and polygon features as they arrive."""
    pts, lns, pls = (stream_table(spark, paths[k]) for k in ("point", "line", "polygon"))
    out = S.trigger_objects(pts, lns, pls).select("layer", "fid", "osm_id", "type", "radius_m")
    run_available(out, out_path, checkpoint, "trigger_objects")
    return spark.read.parquet(out_path)


BUCKETS = 16


def _upsert(batch: DataFrame, table: str, buckets: int) -> None:
    """Merge the newest state of the nodes in one micro-batch into the point table.

    The table is partitioned by a hash bucket of the node id; only the buckets a batch
    touches are rewritten. Replaying a batch gives the same table."""
    spark = batch.sparkSession
    newest = batch.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    newest = store.checkpoint(newest, "node-batch")
    live, _ = O.split_live_nodes(newest)
    points = B.node_points(live).join(newest.select(F.col("id").alias("osm_id"), "bucket"), "osm_id")
    # An overwrite only replaces buckets that have rows, so each touched bucket gets a row
    # without an id; else the last point of a bucket could never be deleted.
    touched = newest.select("bucket").distinct()
    merged = points.unionByName(touched, allowMissingColumns=True)
    if store.exists(spark, table):
        keep = spark.read.parquet(table).filter("osm_id is not null").join(touched, "bucket", "left_semi").join(
            newest.select(F.col("id").alias("osm_id")), "osm_id", "left_anti")
        merged = store.checkpoint(keep.unionByName(merged.select(*keep.columns)), "points-merge")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))


def node_points_stream(spark: SparkSession, nodes_path: str, table: str, checkpoint: str,
                       buckets: int = BUCKETS, max_files: int | None = None) -> DataFrame:
    """Keep the point layer current while node rows stream in.

    A streaming aggregation holds each node's newest version (repeats and older versions
    arriving late change nothing); each micro-batch's changed nodes are upserted into the
    point table, and nodes whose newest version is deleted, unusable or untagged are
    removed from it."""
    nodes = stream_table(spark, nodes_path, max_files)
    cols = O.STATE_COLUMNS + ["visible", "lon", "lat", "tags"]
    newest = nodes.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("r")).select("r.*")
    q = (newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _: _upsert(df, table, buckets)).queryName("node_points")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table).filter("osm_id is not null").drop("bucket")
