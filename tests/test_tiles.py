"""Map tiles: the roads in full, nothing else, and files that say the same as the table."""

import glob
import math
import os
import random

from pyspark.sql import functions as F

from slowstreets.operators import tiles as T
from slowstreets.plans import web

RESULT = ("fid long, osm_id long, name string, justification string, category string, "
          "geom struct<kind: string, srid: int, parts: array<array<struct<x: double, y: double>>>>")


def fields(data):
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint():
        nonlocal at
        n = shift = 0
        while True:
            n |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return n

    while at < len(data):
        tag = varint()
        value = varint()
        if tag & 7 == 2:
            value, at = data[at : at + value], at + value
        yield tag >> 3, value


def numbers(data):
    out, n, shift = [], 0, 0
    for b in data:
        n, shift = n | (b & 127) << shift, shift + 7
        if b < 128:
            out, n, shift = [*out, n], 0, 0
    return out


def decode(data):
    """fid: (attributes, paths) of a tile's only layer."""
    (_, layer), = fields(data)
    parts = list(fields(layer))
    keys = [v.decode() for n, v in parts if n == 3]
    values = [v.decode() if k == 1 else v for n, m in parts if n == 4 for k, v in fields(m)]
    assert dict(parts)[15] == 2 and dict(parts)[5] == 4096
    out = {}
    for f in (dict(fields(m)) for n, m in parts if n == 2):
        tags, todo, paths, x, y = numbers(f[2]), numbers(f[4]), [], 0, 0
        while todo:
            command, todo = todo[0], todo[1:]
            if command & 7 == 1:
                paths.append([])
            for _ in range(command >> 3):
                x, y = x + (todo[0] >> 1 ^ -(todo[0] & 1)), y + (todo[1] >> 1 ^ -(todo[1] & 1))
                paths[-1].append((x, y))
                todo = todo[2:]
        out[f[1]] = ({keys[k]: values[v] for k, v in zip(tags[::2], tags[1::2])}, paths)
    return out


def off_course(p, parts):
    """Distance from a point to a course."""
    def to(a, b):
        d = (b[0] - a[0], b[1] - a[1])
        t = min(1, max(0, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / ((d[0] ** 2 + d[1] ** 2) or 1)))
        return math.hypot(p[0] - a[0] - t * d[0], p[1] - a[1] - t * d[1])
    return min(to(a, b) for part in parts for a, b in zip(part, part[1:]))


def test_tiles_hold_every_road_and_nothing_else(spark, tmp_path):
    rng = random.Random(5)
    roads = []
    for fid in range(1, 25):
        parts = []
        for _ in range(rng.choice((1, 1, 2))):
            x, y, part = 980000 + rng.random() * 9000, 7000000 + rng.random() * 9000, []
            for _ in range(rng.randint(2, 9)):
                part.append((x, y))
                x, y = x + rng.choice((0, rng.gauss(0, 900))), y + rng.choice((0, rng.gauss(0, 900)))
            parts.append([*part, part[-1]])
        roads.append((fid, -fid, None if fid % 3 else "Straße", "why", "noise", ("MultiLineString", 3857, parts)))
    tiles = web.result_tiles(spark.createDataFrame(roads, RESULT)).cache()
    rows = tiles.collect()
    assert len({(r.z, r.x, r.y, r.fid) for r in rows}) == len(rows)
    course = {r[0]: r[5][2] for r in roads}
    for z in web.ZOOMS:
        side = 2 * 20037508.342789244 / 2**z
        unit, drawn = side / 4096, {}
        for r in (r for r in rows if r.z == z):
            for path in r.paths:
                assert len(path) > 1 and all(0 <= v.x <= 4096 and 0 <= v.y <= 4096 for v in path)
                drawn.setdefault(r.fid, []).append([((r.x * 4096 + v.x) * unit - 20037508.342789244, 20037508.342789244 - (r.y * 4096 + v.y) * unit) for v in path])
        for fid, parts in course.items():
            spots = lambda ps: [(a[0] + t / 7 * (b[0] - a[0]), a[1] + t / 7 * (b[1] - a[1])) for p in ps for a, b in zip(p, p[1:]) for t in range(8)]
            seen = [p for p in parts if sum(map(math.dist, p, p[1:])) > 10]  # a part may be a single point
            assert all(off_course(p, drawn[fid]) < unit + 2 for p in spots(seen))
            assert all(off_course(p, parts) < unit for p in spots(drawn.get(fid, [])))

    folder = str(tmp_path / "tiles")
    web.write_tile_files(tiles, folder)
    assert web.write_tile_files(tiles.filter("fid < 9"), folder) == tiles.filter("fid < 9").select(*T.TILE).distinct().count()
    found = {}
    for path in glob.glob(f"{folder}/*/*/*.mvt"):
        z, x, y = (int(p) for p in path[:-4].split(os.sep)[-3:])
        with open(path, "rb") as f:
            found |= {(z, x, y, fid): v for fid, v in decode(f.read()).items()}
    signed = lambda n: n - 2**64 if n >> 63 else n
    assert {k: ({**a, "osm_id": signed(a["osm_id"])}, p) for k, (a, p) in found.items()} == {
        (r.z, r.x, r.y, r.fid): ({k: r[k] for k in web.ATTRIBUTES if r[k] is not None}, [[tuple(v) for v in p] for p in r.paths])
        for r in rows if r.fid < 9}


def test_no_roads_make_no_tiles(spark, tmp_path):
    tiles = web.result_tiles(spark.createDataFrame([], RESULT))
    assert tiles.isEmpty() and web.write_tile_files(tiles, str(tmp_path / "none")) == 0
