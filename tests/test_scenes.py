"""Analytic scenes with known answers: one primary road from (0, 0) to (2000, 0) and
triggers placed along it (coordinates in metres)."""

import pytest

from slowstreets import rules as R
from slowstreets.plans import analysis as A

from . import scenes as SC

METRIC = {"utm_lon0": None}


def run(spark, preset, roads, points=(), polygons=()):
    rules = preset.with_(**METRIC)
    return A.analyse(*SC.layers(spark, roads=roads, points=points, polygons=polygons), rules)


def intervals(df, key="road_fid"):
    return sorted((r[key], round(r.m_from, 3), round(r.m_to, 3)) for r in df.collect())


MAIN = [SC.road(1, [(0, 0), (2000, 0)])]


def close(got, want, tol):
    assert len(got) == len(want), (got, want)
    for (g0, g1), (w0, w1) in zip(got, want):
        assert abs(g0 - w0) <= tol and abs(g1 - w1) <= tol, (got, want)


def test_school_segment_and_mask(spark):
    a = run(spark, R.DOCUMENTED, MAIN, points=[SC.point(10, 1000, 30, amenity="school")])
    seg = [(r.m_from, r.m_to) for r in a.segments.collect()]
    close(seg, [(960.0, 1040.0)], 1e-3)
    close([(r.m_from, r.m_to) for r in a.stretches.collect()], [(810.0, 1190.0)], 2.0)
    res = a.result.collect()
    assert [(r.justification, r.category) for r in res] == [("Social facilities", "social")]
    assert abs(res[0].length_m - 380.0) < 4.0


def test_school_too_far(spark):
    a = run(spark, R.DOCUMENTED, MAIN, points=[SC.point(10, 1000, 51, amenity="school")])
    assert a.segments.count() == 0
    assert a.result.count() == 0


def test_house_rectangle_segment(spark):
    a = run(spark, R.DOCUMENTED, MAIN, polygons=[SC.polygon(20, [SC.rect(990, 10, 1010, 20)], building="house")])
    close([(r.m_from, r.m_to) for r in a.segments.collect()], [(978.820, 1021.180)], 1e-3)
    res = a.result.collect()
    assert [(r.justification, r.category) for r in res] == [("Noise protection", "noise")]


@pytest.mark.parametrize("second,as_written,documented", [
    (1200, [(300, 1400)], [(300, 1400)]),
    (1300, [(300, 741.886), (1058.114, 1500)], [(300, 1500)]),
    (1410, [(300, 700), (1210, 1610)], [(300, 700), (1210, 1610)]),
])
def test_zebra_gaps(spark, second, as_written, documented):
    pts = [SC.zebra(30, 500), SC.zebra(31, second)]
    aw = run(spark, R.AS_WRITTEN, MAIN, points=pts)
    close(sorted((r.m_from, r.m_to) for r in aw.kept.collect()), as_written, 2.0)
    assert {r.justification for r in aw.result.collect()} == {"Gap filling / Zone expansion"}
    doc = run(spark, R.DOCUMENTED, MAIN, points=pts)
    close(sorted((r.m_from, r.m_to) for r in doc.kept.collect()), documented, 2.0)
    assert {r.category for r in doc.result.collect()} == {"social"}


def test_parallel_road_dropped(spark):
    roads = MAIN + [SC.road(2, [(0, 100), (2000, 100)], name="B")]
    a = run(spark, R.DOCUMENTED, roads, points=[SC.point(10, 1000, 30, amenity="school")])
    st = {r.road_fid for r in a.stretches.collect()}
    assert st == {1, 2}
    assert {r.fid for r in a.result.collect()} == {1}


def test_residential_road(spark):
    roads = [SC.road(5, [(0, 0), (500, 0)], highway="residential", name="R")]
    doc = run(spark, R.DOCUMENTED, roads).result.collect()
    assert [(r.justification, r.category) for r in doc] == [("Noise protection", "residential")]
    assert abs(doc[0].length_m - 500.0) < 1e-6
    aw = run(spark, R.AS_WRITTEN, roads).result.collect()
    assert [(r.justification, r.category) for r in aw] == [("Noise protection", None)]
    assert abs(aw[0].length_m - 500.0) < 1e-6


def test_school_area_and_hole(spark):
    square = SC.polygon(40, [SC.rect(900, -100, 1100, 100)], amenity="school")
    a = run(spark, R.DOCUMENTED, MAIN, polygons=[square])
    close([(r.m_from, r.m_to) for r in a.segments.collect()], [(850.0, 1150.0)], 1e-3)
    holed = SC.polygon(41, [SC.rect(700, -300, 1300, 300), SC.rect(900, -100, 1100, 100)[::-1]], amenity="school")
    b = run(spark, R.DOCUMENTED, MAIN, polygons=[holed])
    close(sorted((r.m_from, r.m_to) for r in b.segments.collect()), [(650.0, 950.0), (1050.0, 1350.0)], 1e-3)
    close([(r.m_from, r.m_to) for r in b.kept.collect()], [(500.0, 1500.0)], 2.0)


def test_no_speed_tag(spark):
    roads = [SC.road(1, [(0, 0), (2000, 0)], maxspeed=None)]
    pts = [SC.point(10, 1000, 30, amenity="school")]
    assert run(spark, R.AS_WRITTEN, roads, points=pts).result.count() == 0
    doc = run(spark, R.DOCUMENTED, roads, points=pts).result.collect()
    assert [r.category for r in doc] == ["social"]


def test_touching_school(spark):
    a = run(spark, R.DOCUMENTED, MAIN, points=[SC.point(10, 1000, 50, amenity="school")])
    close([(r.m_from, r.m_to) for r in a.segments.collect()], [(1000.0, 1000.0)], 1e-3)
    close([(r.m_from, r.m_to) for r in a.kept.collect()], [(850.0, 1150.0)], 2.0)


def test_split_road(spark):
    roads = [SC.road(1, [(0, 0), (1100, 0)]), SC.road(2, [(1100, 0), (2000, 0)])]
    doc = run(spark, R.DOCUMENTED, roads, points=[SC.point(10, 1000, 30, amenity="school")])
    got = {r.fid: r for r in doc.result.collect()}
    assert got[1].category == "social" and got[2].category == "gapfill"
    close([(r.m_from, r.m_to) for r in doc.kept.filter("road_fid = 2").collect()], [(0.0, 90.0)], 2.0)
