"""Lines cut to the square tiles of web maps, and the vector tile format that those read."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Half the side of the square world in EPSG:3857.
HALF_M = math.pi * 6378137.0
#: Units along the side of a tile.
EXTENT = 4096
TILE = ["z", "x", "y"]


def tile_paths(lines: DataFrame, zooms: list[int]) -> DataFrame:
    """The course of each line inside every tile it enters: z, x, y, fid and paths, in units from
    the tile's north-west corner.

    ``lines``: fid and geom in EPSG:3857. Each edge is cut at the borders of tile columns, then of
    rows, so it makes one piece per tile it crosses. Pieces shorter than a unit may vanish."""
    edges = lines.select("fid", F.posexplode("geom.parts").alias("part", "p")).filter(F.size("p") > 1).select(
        "fid", "part", F.expr("inline(transform(sequence(1, size(p) - 1), k -> named_struct('k', k, 'a', p[k - 1], 'b', p[k])))"))
    edges = edges.filter("a.x != b.x or a.y != b.y").withColumn("z", F.explode(F.array(*map(F.lit, zooms))))
    scale = F.pow(F.lit(2.0), "z") / (2 * HALF_M)
    across, down = lambda c: (F.col(f"{c}.x") + HALF_M) * scale, lambda c: (F.lit(HALF_M) - F.col(f"{c}.y")) * scale
    rows = edges.select("fid", "part", "k", "z", across("a").alias("x0"), down("a").alias("y0"), across("b").alias("x1"), down("b").alias("y1"),
                        F.lit(0.0).alias("t0"), F.lit(1.0).alias("t1"))
    for axis in "xy":
        c0, step = F.col(f"{axis}0"), F.col(f"{axis}1") - F.col(f"{axis}0")
        at = lambda t: F.floor(c0 + F.col(t) * step)
        rows = rows.withColumn(axis, F.explode(F.sequence(F.least(at("t0"), at("t1")), F.greatest(at("t0"), at("t1")))))
        enter, leave = ((F.col(axis) + side - c0) / F.nullif(step, F.lit(0.0)) for side in (0, 1))
        # greatest and least skip nulls: an edge along the other axis is never cut here
        rows = rows.withColumns({"t0": F.greatest("t0", F.least(enter, leave)), "t1": F.least("t1", F.greatest(enter, leave))}).filter("t0 < t1")

    unit = lambda axis, t: F.least(F.greatest(F.round(
        (F.col(f"{axis}0") + F.col(t) * (F.col(f"{axis}1") - F.col(f"{axis}0")) - F.col(axis)) * EXTENT), F.lit(0)), F.lit(EXTENT)).cast("int").alias(axis)
    point = lambda t: F.struct(unit("x", t), unit("y", t))
    key = [*TILE, "fid"]
    pieces = rows.select("z", F.col("x").cast("int"), F.col("y").cast("int"), "fid", "part", "k", "t0", "t1", point("t0").alias("a"), point("t1").alias("b"))
    course = Window.partitionBy(*key).orderBy("part", "k")
    before = lambda c: F.lag(c).over(course)
    goes_on = (before("part") == F.col("part")) & (before("k") == F.col("k") - 1) & (before("t1") == 1) & (F.col("t0") == 0)
    runs = pieces.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(course))
    joined = runs.groupBy(*key, "run").agg(F.array_sort(F.collect_list(F.struct("k", "a", "b"))).alias("s")).select(
        *key, "run", F.concat(F.array(F.col("s")[0]["a"]), F.transform("s", lambda e: e["b"])).alias("path"))
    paths = joined.withColumn("path", F.filter("path", lambda v, i: (i == 0) | (v != F.get("path", i - 1))))
    return paths.filter(F.size("path") > 1).groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("run", "path"))).alias("r")).select(
        *key, F.transform("r", lambda r: r["path"]).alias("paths"))


def _varint(n: int) -> bytes:
    n &= 2**64 - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _commands(paths: list[list[dict]]) -> bytes:
    """Lines as moves of a pen: each point relative to the one before it."""
    out, x, y = [], 0, 0
    for path in paths:
        for i, v in enumerate(path):
            if i < 2:  # move to the first point, draw to all others
                out.append(2 | len(path) - 1 << 3 if i else 1 | 1 << 3)
            out += [d << 1 ^ d >> 31 for d in (v["x"] - x, v["y"] - y)]
            x, y = v["x"], v["y"]
    return b"".join(map(_varint, out))


def vector_tile(layer: str, features: list[dict], names: list[str]) -> bytes:
    """One tile with one layer of lines, in the Mapbox Vector Tile format, version 2.

    Each feature has fid, paths and the attributes ``names``; those that are null are left out."""
    values, body = {}, b""
    for f in features:
        tags = [n for i, name in enumerate(names) if f[name] is not None for n in (i, values.setdefault(f[name], len(values)))]
        body += _block(2, _number(1, f["fid"]) + _block(2, b"".join(map(_varint, tags))) + _number(3, 2) + _block(4, _commands(f["paths"])))
    stored = (_block(1, v.encode()) if isinstance(v, str) else _number(4, v) for v in values)
    return _block(3, _number(15, 2) + _block(1, layer.encode()) + body + b"".join(_block(3, n.encode()) for n in names)
                  + b"".join(_block(4, v) for v in stored) + _number(5, EXTENT))
