"""Validation rules, display attributes and GeoJSON export on rows built here."""

import json
import math

from pyspark.sql import functions as F

from slowstreets.operators import validate as V
from slowstreets.plans import jobs
from slowstreets.sources import layers as L

from . import scenes as SC


def _line(fid, kind, srid, parts):
    return (fid, fid, "primary", "A", {}, (kind, srid, parts))


def test_geometry_rules_first_failure(spark):
    nan = float("nan")
    rows = [
        _line(1, "LineString", 3857, [[(0.0, 0.0), (1.0, 1.0)]]),          # valid
        _line(2, "LineString", 4326, [[(0.0, 0.0), (1.0, 1.0)]]),          # srid
        _line(3, "Point", 3857, [[(0.0, 0.0)]]),                           # kind
        _line(4, "LineString", 3857, []),                                  # empty
        _line(5, "MultiLineString", 3857, [[(0.0, 0.0), (1.0, 1.0)], []]),  # empty part
        _line(6, "LineString", 3857, [[(0.0, nan), (1.0, 1.0)]]),          # coordinates
        _line(7, "LineString", 3857, [[(2.0, 2.0), (2.0, 2.0)]]),          # short
    ]
    df = spark.createDataFrame(rows, SC.LINE)
    got = {r.fid: r.problem for r in V.violations(df, "line").collect()}
    assert got == {2: "srid", 3: "kind", 4: "empty", 5: "empty", 6: "coordinates", 7: "short"}
    polys = spark.createDataFrame([
        (1, 1, None, None, None, None, {}, ("Polygon", 3857, [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]])),
        (2, 2, None, None, None, None, {}, ("Polygon", 3857, [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]])),
        (3, 3, None, None, None, None, {}, ("Polygon", 3857, [[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]])),
    ], SC.POLYGON)
    assert {r.fid: r.problem for r in V.violations(polys, "polygon").collect()} == {2: "open", 3: "open"}


def test_display_columns(spark):
    rows = [(1, "Hauptstraße", "social", "Social facilities"), (2, None, "residential", "Noise protection"),
            (3, "", "odd", None), (4, "B", None, "Gap filling / Zone expansion")]
    df = spark.createDataFrame(rows, "id long, name string, category string, justification string")
    got = {r.id: r for r in jobs.display_columns(df).collect()}
    assert got[1].display_name == "Hauptstraße" and got[1].colour == "#33a02c"
    assert got[2].display_name == "Unnamed road" and got[2].label == "Residential (automatic candidate)"
    assert got[3].display_name == "Unnamed road" and got[3].label == "odd" and got[3].colour == "#ef4444"
    assert got[3].justification == ""
    assert got[4].category == "unknown" and got[4].label == "unknown"


def test_geojson_round_trip(spark, small_dir):
    lines = L.read_layer(spark, small_dir, "line").limit(50)
    feats = L.geojson_features(lines, "fid", ["fid", "osm_id", "highway", "name", "tags"], F.col("way.kind"))
    src = {r.fid: r for r in lines.collect()}
    for r in feats.collect():
        f = json.loads(r.feature)
        row = src[r.fid]
        assert f["type"] == "Feature" and f["properties"]["fid"] == r.fid
        assert f["properties"]["tags"] == dict(row.tags)
        coords = f["geometry"]["coordinates"]
        first = coords[0] if row.way.kind == "LineString" else coords[0][0]
        x, y = row.way.parts[0][0].x, row.way.parts[0][0].y
        lon = math.degrees(x / 6378137.0)
        lat = math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2)
        assert abs(first[0] - lon) < 1e-9 and abs(first[1] - lat) < 1e-9
