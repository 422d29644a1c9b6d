"""Ids on wide rows, residential roads in the mask, and streams over folders and deletions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slowstreets import rules as R
from slowstreets.operators import ids as ID
from slowstreets.operators import select as S
from slowstreets.plans import jobs
from slowstreets.plans import analysis as A
from slowstreets.sources import layers as L
from slowstreets.streaming import layers as ST


@pytest.mark.parametrize("partitions", [4, 16])
def test_ids_of_wide_rows(spark, partitions):
    rows = spark.range(200_000, numPartitions=7).select(
        F.xxhash64("id").alias("osm_id"), F.col("id").alias("fid"), F.repeat(F.col("id").cast("string"), 20).alias("name"))
    got = ID.assign_ids(rows, ["osm_id", "fid"], partitions=partitions).drop("name")
    n, distinct, low, high = got.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert (n, distinct, low, high) == (200_000, 200_000, 1, 200_000)


def test_residential_roads_are_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = A.analyse(*(L.read_layer(spark, folder, k) for k in ("point", "line", "polygon")), R.DOCUMENTED)
    length = a.redges.filter("road_highway = 'residential'").groupBy("road_fid").agg(F.sum("len").alias("whole"))
    kept = a.stretches.groupBy("road_fid").agg(F.sum(F.col("m_to") - F.col("m_from")).alias("kept"))
    rows = length.join(kept, "road_fid", "left").collect()
    assert rows and all(abs(r.whole - (r.kept or 0)) < 0.01 for r in rows if r.whole > 0.01)


def test_numeric_speed_must_match_in_full(spark):
    rows = spark.createDataFrame([("50",), ("30\n",), ("30",)], "maxspeed string")
    assert [r.speed_kmh for r in S.speed_classify(rows).collect()] == [50.0, None, 30.0]


def _nodes(spark, folder, rows):
    """Made-up nodes of one import file."""
    when = dt.datetime(2020, 1, 1)
    full = [(i, v, when, 1, 1, "u", live, {"amenity": "cafe"} if live else {}, 9.0 if live else None, 50.0 if live else None) for i, v, live in rows]
    spark.createDataFrame(full, "id long, version int, ts timestamp, changeset long, uid long, user string, visible boolean, "
                                "tags map<string,string>, lon double, lat double").coalesce(1).write.mode("append").parquet(folder)


def test_node_stream_follows_deletions_over_restarts(spark):
    top = tempfile.mkdtemp(prefix="nodes-")
    source, table, progress = f"file://{top}/nodes.parquet", f"{top}/points", f"{top}/progress"
    _nodes(spark, source, [(1, 1, True), (2, 3, True)])
    _nodes(spark, source, [(3, 1, True), (2, 2, False)])
    run = lambda: sorted(r.osm_id for r in ST.node_points_stream(spark, source, table, progress, buckets=64, max_files=1).collect())
    assert run() == [1, 2, 3]
    _nodes(spark, source, [(1, 2, False), (4, 1, True)])
    assert run() == [2, 3, 4]


def test_streams_of_two_folders_are_separate(spark, data_root):
    counts = [jobs.speed_classify_stream(spark, os.path.join(data_root, d)).count() for d in ("sf0.001", "sf0.01", "sf0.001")]
    assert counts[0] == counts[2] < counts[1]
