"""Physical plans: filters reach the scan, and no spatial join degrades to a nested loop."""

import os
import tempfile

from slowstreets.plans import jobs
from slowstreets.sources import layers as L


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan(jobs.road_class_filter(spark, small_dir))
    assert "PushedFilters: [In(highway" in text
    assert "ReadSchema: struct<fid:bigint,osm_id:bigint,highway:string,name:string,tags:" in text


def test_spatial_joins_are_equi_joins(spark, small_dir):
    for name in ("proximity_pairs", "trigger_segments", "box_overlap_pairs", "window_features"):
        text = plan(getattr(jobs, name)(spark, small_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_window_read_prunes_by_box(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "lines")
    L.cluster_layer(L.read_layer(spark, small_dir, "line"), out, 1000.0, files=4)
    df = L.read_window(spark, out, 978220.0, 6996123.0, 982750.0, 6997235.0)
    text = plan(df)
    assert "PushedFilters" in text and "LessThanOrEqual(xmin" in text
    assert df.count() > 0
