"""Layer statistics and element tables, recomputed row by row in plain Python."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slowstreets import rules as R
from slowstreets.functions import projection as P
from slowstreets.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def elements(spark, folder):
    """Newest version of every element that is not deleted, by kind and id."""
    found = {}
    for kind in ("nodes", "ways", "relations"):
        newest = {}
        for r in spark.read.parquet(f"{folder}/osm_{kind}.parquet").collect():
            if r.id not in newest or r.version > newest[r.id].version:
                newest[r.id] = r
        found[kind] = {i: r for i, r in newest.items() if r.visible}
    nodes = found["nodes"]
    found["nodes"] = {i: r for i, r in nodes.items() if r.lon is not None and r.lat is not None and abs(r.lon) <= 180 and abs(r.lat) <= 90}
    found["ways"] = {i: r for i, r in found["ways"].items() if len(set(r.refs)) >= 2}
    found["relations"] = {i: r for i, r in found["relations"].items() if r.members}
    return found


@pytest.fixture(scope="module")
def metric(spark, elements):
    rows = spark.createDataFrame([(i, r.lon, r.lat) for i, r in elements["nodes"].items()], "id long, lon double, lat double")
    e, n = P.lonlat_to_utm(F.col("lon"), F.col("lat"))
    return {r.id: (r.e, r.n) for r in rows.select("id", e.alias("e"), n.alias("n")).collect()}


def length(points):
    return sum(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5 for a, b in zip(points, points[1:]))


def test_promote_tags(spark, folder, elements):
    keys = ("highway", "name", "amenity", "leisure", "building")
    want = {i: (*[r.tags.get(k) for k in keys], {k: v for k, v in r.tags.items() if k not in keys}) for i, r in elements["nodes"].items() if r.tags}
    assert {r.id: (*[r[k] for k in keys], r.tags) for r in jobs.promote_tags(spark, folder).collect()} == want and want


def test_incomplete_relations(spark, folder, elements):
    known = {("node", i) for i in elements["nodes"]} | {("way", i) for i in elements["ways"]} | {("relation", i) for i in elements["relations"]}
    want = {(i, k, m.type, m.ref, m.role) for i, r in elements["relations"].items() for k, m in enumerate(r.members) if (m.type, m.ref) not in known}
    got = jobs.incomplete_relations(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_way_polygons(spark, folder, elements, metric):
    want = {}
    for i, w in elements["ways"].items():
        tagged = any(k in w.tags for k in ("building", "amenity", "leisure")) or w.tags.get("area") == "yes"
        if tagged and w.tags.get("area") != "no" and w.refs[0] == w.refs[-1] and len(set(w.refs)) >= 3 and all(n in metric for n in w.refs):
            x0, y0 = metric[w.refs[0]]
            ring = [(metric[n][0] - x0, metric[n][1] - y0) for n in w.refs]
            want[i] = (len(set(w.refs)), abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2)
    got = {r.osm_id: (r.n_points, r.area_m2) for r in jobs.way_polygons(spark, folder).collect()}
    assert set(got) == set(want) and want
    assert all(got[i][0] == n and abs(got[i][1] - area) < 1e-3 for i, (n, area) in want.items())


def test_route_lines(spark, folder, elements, metric):
    want = {}
    for i, r in elements["relations"].items():
        if r.tags.get("type") == "route":
            lines = []
            for m in r.members:
                refs = elements["ways"][m.ref].refs if m.type == "way" and m.ref in elements["ways"] else []
                found = [n for n in refs if n in metric]
                if len(set(found)) >= 2:
                    lines.append(length([metric[n] for n in found]))
            if lines:
                want[-i] = (r.tags.get("route"), r.tags.get("name"), len(lines), sum(lines))
    got = {r.osm_id: (r.route, r.name, r.n_parts, r.length_m) for r in jobs.route_lines(spark, folder).collect()}
    assert set(got) == set(want) and want
    assert all(got[i][:3] == w[:3] and abs(got[i][3] - w[3]) < 1e-3 for i, w in want.items())


def vertices(spark, folder, name, *columns):
    """(columns, metric x and y of every vertex, part by part) of a layer's rows."""
    layer = spark.read.parquet(f"{folder}/{name}.parquet").select("fid", *columns, F.posexplode("way.parts").alias("part", "p"))
    flat = layer.select("fid", *columns, "part", F.posexplode("p").alias("i", "v"))
    e, n = P.mercator_to_utm(F.col("v.x"), F.col("v.y"))
    rows = defaultdict(lambda: defaultdict(list))
    for r in sorted(flat.select("*", e.alias("e"), n.alias("n")).collect(), key=lambda r: (r.fid, r.part, r.i)):
        rows[(r.fid, *[r[c] for c in columns])][r.part].append((r.e, r.n))
    return rows


def test_road_length_by_class(spark, folder):
    lines, metres = Counter(), Counter()
    for (_, highway), parts in vertices(spark, folder, "osm_line", "highway").items():
        lines[highway] += 1
        metres[highway] += sum(map(length, parts.values()))
    got = {r.highway: (r.lines, r.length_m) for r in jobs.road_length_by_class(spark, folder).collect()}
    assert {k: n for k, (n, _) in got.items()} == dict(lines)
    assert all(abs(got[k][1] - m) < 1e-3 for k, m in metres.items())


def test_layer_extent(spark, folder):
    for r in jobs.layer_extent(spark, folder).collect():
        spots = spark.read.parquet(f"{folder}/osm_{r.layer}.parquet").select(F.explode(F.flatten("way.parts")).alias("v"))
        lon, lat = P.mercator_to_lonlat(F.col("v.x"), F.col("v.y"))
        want = spots.agg(F.min(lon), F.min(lat), F.max(lon), F.max(lat)).first()
        assert max(abs(a - b) for a, b in zip((r.west, r.south, r.east, r.north), want)) < 1e-9


def test_trigger_density_cells(spark, folder):
    at = {("point", f): p[0][0] for (f,), p in vertices(spark, folder, "osm_point").items()}
    at |= {(k, f): p[0][0] for k in ("line", "polygon") for (f,), p in vertices(spark, folder, f"osm_{k}").items()}
    want = Counter()
    for layer, fid, kind in {(t.layer, t.fid, t.type) for t in jobs.trigger_objects(spark, folder).collect()}:
        x, y = at[layer, fid]
        want[int(x // 1000), int(y // 1000), kind] += 1
    assert {(r.cell_e, r.cell_n, r.type): r.triggers for r in jobs.trigger_density_cells(spark, folder).collect()} == dict(want) and want


def test_facility_roads(spark, folder):
    """Every point facility measured to every edge of every road that the original speed test keeps."""
    roads = {r.fid: r for r in jobs.speed_filter_as_written(spark, folder).collect()}
    courses = {f: list(p.values()) for (f,), p in vertices(spark, folder, "osm_line").items() if f in roads}
    spots = vertices(spark, folder, "osm_point")
    places = [spots[(t.fid,)][0][0] for t in jobs.facility_triggers(spark, folder).filter("layer = 'point'").collect()]

    def away(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / ((dx * dx + dy * dy) or 1)))
        return ((p[0] - a[0] - t * dx) ** 2 + (p[1] - a[1] - t * dy) ** 2) ** 0.5

    want = {}
    for fid, parts in courses.items():
        near = [d for d in (min(away(p, a, b) for part in parts for a, b in zip(part, part[1:])) for p in places) if d <= 50]
        if near:
            want[fid] = (len(near), min(near))
    got = {r.road_fid: (r.facilities, r.min_distance_m) for r in jobs.facility_roads_50m(spark, folder).collect()}
    assert set(got) == set(want) and want and all(got[f][0] == n and abs(got[f][1] - d) < 1e-3 for f, (n, d) in want.items())


def test_eligible_length_by_reason(spark, folder):
    roads, metres = Counter(), Counter()
    for r in jobs.eligible_roads(spark, folder).collect():
        roads[r.justification, r.category] += 1
        metres[r.justification, r.category] += r.length_m
    got = {(r.justification, r.category): (r.roads, r.length_m) for r in jobs.eligible_length_by_reason(spark, folder).collect()}
    assert {k: n for k, (n, _) in got.items()} == dict(roads) and all(abs(got[k][1] - m) < 1e-3 for k, m in metres.items())


def test_trigger_stream_gives_the_batch_rows(spark, folder):
    rows = lambda df: Counter((r.layer, r.fid, r.osm_id, r.type, r.radius_m) for r in df.collect())
    assert rows(jobs.trigger_objects_stream(spark, folder)) == rows(jobs.trigger_objects(spark, folder))
    assert {r.radius_m for r in jobs.trigger_objects(spark, folder).collect()} == {R.DOCUMENTED.social_radius_m, R.DOCUMENTED.noise_radius_m}
