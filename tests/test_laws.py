"""Relations that must hold between the jobs' results on the small tables."""

from pyspark.sql import functions as F

from slowstreets.plans import jobs


def test_proximity_laws(spark, small_dir):
    pairs = jobs.proximity_pairs(spark, small_dir)
    boxes = jobs.box_overlap_pairs(spark, small_dir)
    keys = ["road_fid", "trigger_layer", "trigger_fid", "type"]
    assert pairs.select(keys).join(boxes, keys, "left_anti").count() == 0
    counts = {r.road_fid: r.social + r.noise for r in jobs.trigger_counts_per_road(spark, small_dir).collect()}
    per_road = {r.road_fid: r["count"] for r in pairs.groupBy("road_fid").count().collect()}
    assert counts == per_road
    nearest = {r.road_fid: r.distance_m for r in jobs.nearest_trigger_per_road(spark, small_dir).collect()}
    least = {r.road_fid: r.d for r in pairs.groupBy("road_fid").agg(F.min("distance_m").alias("d")).collect()}
    assert nearest == least


def test_segment_and_cover_laws(spark, small_dir):
    seg = jobs.trigger_segments(spark, small_dir)
    assert seg.filter(F.col("m_from") > F.col("m_to")).count() == 0
    pairs = jobs.proximity_pairs(spark, small_dir).select("road_fid", "trigger_layer", "trigger_fid", "type")
    assert seg.select(pairs.columns).distinct().count() == pairs.count()
    cover = jobs.covered_length_per_road(spark, small_dir).collect()
    assert cover and all(0 <= r.covered_m <= r.road_length_m + 1e-6 for r in cover)
    corridors = jobs.bridged_corridors(spark, small_dir).collect()
    by_road = {}
    for r in corridors:
        by_road.setdefault(r.road_fid, []).append((r.m_from, r.m_to))
    for ivs in by_road.values():
        ivs.sort()
        assert all(b[0] - a[1] >= 500.0 for a, b in zip(ivs, ivs[1:]))


def test_result_laws(spark, small_dir):
    res = jobs.eligible_roads(spark, small_dir).collect()
    assert sorted(r.id for r in res) == list(range(1, len(res) + 1))
    assert len({r.fid for r in res}) == len(res)
    pairs = {("residential", "Noise protection"), ("social", "Social facilities"), ("noise", "Noise protection"),
             ("gapfill", "Gap filling / Zone expansion")}
    assert all((r.category, r.justification) in pairs for r in res)
    assert all(r.geom.kind == "MultiLineString" and r.geom.srid == 3857 and r.geom.parts for r in res)
    flags = {r.road_fid: r for r in jobs.candidate_flags(spark, small_dir).collect()}
    for r in res:
        if r.highway != "residential":
            assert flags[r.fid].anchored
