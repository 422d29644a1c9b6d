"""Loaders, layer builders and streams on the small tables and the odd copy."""

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from slowstreets.functions import projection as P
from slowstreets.sources import osm as O

from .compare import spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_projection_reference_points(spark):
    df = spark.createDataFrame([(8.7875, 53.0709), (8.8282, 53.0769), (9.0, 53.0), (9.0, 0.0)], "lon double, lat double")
    x, y = P.lonlat_to_mercator(F.col("lon"), F.col("lat"))
    e, n = P.lonlat_to_utm(F.col("lon"), F.col("lat"))
    got = [tuple(round(v, 3) for v in r) for r in df.select(x, y, e, n).collect()]
    assert got == [(978220.025, 6996123.285, 485762.428, 5880178.721),
                   (982750.729, 6997235.026, 488490.939, 5880838.868),
                   (1001875.417, 6982997.92, 500000.0, 5872270.528),
                   (1001875.417, 0.0, 500000.0, 0.0)]
    back = df.select(*P.mercator_to_lonlat(x, y)).collect()
    for (lon, lat), r in zip([(8.7875, 53.0709), (8.8282, 53.0769), (9.0, 53.0), (9.0, 0.0)], back):
        assert abs(r[0] - lon) < 1e-9 and abs(r[1] - lat) < 1e-9


def test_current_nodes_ignore_order_and_repeats(spark, odd_dir):
    path = os.path.join(odd_dir, "osm_nodes.parquet")
    good, bad = O.load_nodes(spark, path)
    base = spark_rows(good)
    raw = spark.read.parquet(path)
    scratch = tempfile.mkdtemp(prefix="nodes-")
    shuffled = raw.unionByName(raw.sample(0.3, seed=1)).repartition(5).orderBy(F.rand(2))
    shuffled.write.parquet(os.path.join(scratch, "n"))
    again, _ = O.load_nodes(spark, os.path.join(scratch, "n"))
    assert spark_rows(again) == base
    assert bad.filter(F.col("reason").isNull()).count() == 0
    shutil.rmtree(scratch)


def test_schema_mismatch_is_refused(spark, odd_dir):
    with pytest.raises(ValueError):
        O.read_declared(spark, os.path.join(odd_dir, "osm_ways.parquet"), O.NODE_SCHEMA)


def test_utm_round_trip(spark, small_dir):
    pts = spark.read.parquet(os.path.join(small_dir, "osm_point.parquet")).select(
        F.col("way.parts")[0][0]["x"].alias("x"), F.col("way.parts")[0][0]["y"].alias("y"))
    e, n = P.mercator_to_utm(F.col("x"), F.col("y"))
    back = pts.select("x", "y", e.alias("e"), n.alias("n"))
    bx, by = P.utm_to_mercator(F.col("e"), F.col("n"))
    worst = back.select(F.max(F.greatest(F.abs(bx - F.col("x")), F.abs(by - F.col("y")))).alias("d")).first().d
    assert worst < 1e-3
    lon, lat = P.utm_to_lonlat(F.lit(500000.0), F.lit(5872270.528))
    r = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(r.lon - 9.0) < 1e-9 and abs(r.lat - 53.0) < 1e-8
