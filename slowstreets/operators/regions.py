"""Zones, their gap-closing mask and the parts of roads inside it, without a global union.

A zone is a road piece grown by a radius, i.e. a union of capsules (one per straight
edge). Growing zones by the closing distance c and merging them gives a region D that is
again a union of capsules, with radii grown by c. Shrinking D by c keeps the points whose
distance to D's boundary is at least c. So the mask along a road is

    (road inside some capsule)  minus  (road within c of D's boundary),

and D's boundary is what remains of the capsule outlines after cutting away the parts
strictly inside other capsules. Every step is a grid join between nearby rows followed by
interval arithmetic per edge or per road, so the work is local and spreads over the
cluster; no area is ever assembled in one task.

Capsule tests are exact (true circles). Outlines are polygons whose vertices lie slightly
outside the circle and whose edges dip slightly inside it, by equal amounts, so the
boundary is within a few decimetres of the true one at the default 12 segments per
quarter circle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..sources import store
from . import edges as E
from . import intervals as I
from .grid import box_join, segment_box, with_cells
from .outlines import outline, signed_area

SEG = ("x0", "y0", "x1", "y1")
#: Side of the squares of the map whose capsules are kept together.
SQUARE_M = 2000.0


def clip_edges(intervals: DataFrame, redges: DataFrame, keys: list[str], with_mercator: bool = False) -> DataFrame:
    """Cut road edges to intervals along the road: one sub-edge per (interval, edge) overlap.

    ``intervals``: road_fid, part, m_from, m_to and ``keys``; ``redges``: road_fid, part, k,
    x0..y1, m0, len (and mx0..my1 with_mercator). Output: keys, road_fid, part, k, m_from,
    m_to, f0, f1 (fractions of the edge) and the sub-edge ends."""
    iv = intervals.select(*dict.fromkeys(["road_fid", "part", "m_from", "m_to", *keys]))
    e = redges.select("road_fid", "part", "k", "m0", "len", *SEG, *(["mx0", "my0", "mx1", "my1"] if with_mercator else []))
    j = iv.join(e, ["road_fid", "part"]).filter((F.col("m0") <= F.col("m_to")) & (F.col("m0") + F.col("len") >= F.col("m_from")))
    frac = lambda m: F.when(F.col("len") > 0, F.least(F.greatest((m - F.col("m0")) / F.col("len"), F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    j = j.withColumn("f0", frac(F.col("m_from"))).withColumn("f1", frac(F.col("m_to")))
    out = j.select(
        *dict.fromkeys([*keys, "road_fid", "part", "k", "m_from", "m_to"]), "f0", "f1",
        (F.col("x0") + F.col("f0") * (F.col("x1") - F.col("x0"))).alias("sx0"),
        (F.col("y0") + F.col("f0") * (F.col("y1") - F.col("y0"))).alias("sy0"),
        (F.col("x0") + F.col("f1") * (F.col("x1") - F.col("x0"))).alias("sx1"),
        (F.col("y0") + F.col("f1") * (F.col("y1") - F.col("y0"))).alias("sy1"),
        *([(F.col("mx0") + F.col("f0") * (F.col("mx1") - F.col("mx0"))).alias("smx0"),
           (F.col("my0") + F.col("f0") * (F.col("my1") - F.col("my0"))).alias("smy0"),
           (F.col("mx0") + F.col("f1") * (F.col("mx1") - F.col("mx0"))).alias("smx1"),
           (F.col("my0") + F.col("f1") * (F.col("my1") - F.col("my0"))).alias("smy1")] if with_mercator else []),
    )
    return out


def capsules(pieces: DataFrame, radius: float) -> DataFrame:
    """Capsule rows (cap_id, x0, y0, x1, y1, r) from sub-edges (sx0, sy0, sx1, sy1).

    Identical capsules (the same piece twice, in either direction) are kept once; the id
    is a hash of the canonical coordinates, so it is stable across recomputation. Capsules of
    one square of the map come in one partition, where what they cover in common is found
    before it is shuffled."""
    a_first = (F.col("sx0") < F.col("sx1")) | ((F.col("sx0") == F.col("sx1")) & (F.col("sy0") <= F.col("sy1")))
    c = pieces.select(
        F.when(a_first, F.col("sx0")).otherwise(F.col("sx1")).alias("x0"),
        F.when(a_first, F.col("sy0")).otherwise(F.col("sy1")).alias("y0"),
        F.when(a_first, F.col("sx1")).otherwise(F.col("sx0")).alias("x1"),
        F.when(a_first, F.col("sy1")).otherwise(F.col("sy0")).alias("y1"),
        F.lit(float(radius)).alias("r"),
    )
    c = c.withColumn("_sx", F.floor(F.col("x0") / SQUARE_M)).withColumn("_sy", F.floor(F.col("y0") / SQUARE_M))
    c = c.repartition("_sx", "_sy").dropDuplicates(["_sx", "_sy", *SEG, "r"]).drop("_sx", "_sy")
    return c.withColumn("cap_id", F.xxhash64("x0", "y0", "x1", "y1", "r"))


def _arc_factor(per_quarter: int) -> float:
    """Distance of arc vertices from the centre, in radii."""
    return 2.0 / (1.0 + math.cos(math.pi / per_quarter / 4.0))


def outline_edges(caps: DataFrame, per_quarter: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Polygon outline of every capsule, one row per outline edge (cap_id, j, ax, ay, bx, by), with
    the columns ``keep`` of the capsule.

    Vertices run around the end at (x1, y1) from the left side to the right side, then
    around the end at (x0, y0) back; side vertices lie on the true offset lines, arc
    vertices at a radius chosen so the polygon straddles the circle."""
    n = per_quarter
    half = 2 * n  # arc steps per end
    total = 2 * half + 2  # vertices
    step = math.pi / half
    rv = _arc_factor(n)
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    ln = F.hypot(dx, dy)
    c = caps.withColumn("_phi", F.when(ln > 0, F.atan2(dx, -dy)).otherwise(F.lit(math.pi / 2.0)))

    def vertex(i):
        first = i <= F.lit(half)
        kk = F.when(first, i).otherwise(i - F.lit(half + 1))
        ang = F.col("_phi") - F.when(first, F.lit(0.0)).otherwise(F.lit(math.pi)) - kk * F.lit(step)
        rad = F.when((kk == 0) | (kk == half), F.col("r")).otherwise(F.col("r") * F.lit(rv))
        cx = F.when(first, F.col("x1")).otherwise(F.col("x0"))
        cy = F.when(first, F.col("y1")).otherwise(F.col("y0"))
        return cx + rad * F.cos(ang), cy + rad * F.sin(ang)

    c = c.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(total - 1))))
    ax, ay = vertex(F.col("j"))
    bx, by = vertex((F.col("j") + 1) % F.lit(total))
    e = c.select("cap_id", "j", *keep, ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))
    return e.filter((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))


COVER_CELL_M = 50.0
COVER_MARGIN_M = 1.0


def covered_cells(caps: DataFrame, cell: float = COVER_CELL_M, margin: float = COVER_MARGIN_M) -> DataFrame:
    """Grid cells lying wholly inside some capsule, at least ``margin`` from its rim.

    A capsule is convex, so a cell is inside when its four corners are. A segment whose
    every touched cell is covered lies inside the union of capsules and needs no exact test."""
    c = caps.select("x0", "y0", "x1", "y1", "r")
    c = c.withColumn("cx", F.explode(F.sequence(F.floor((F.least("x0", "x1") - F.col("r")) / cell),
                                                F.floor((F.greatest("x0", "x1") + F.col("r")) / cell))))
    c = c.withColumn("cy", F.explode(F.sequence(F.floor((F.least("y0", "y1") - F.col("r")) / cell),
                                                F.floor((F.greatest("y0", "y1") + F.col("r")) / cell))))
    lim = F.col("r") - F.lit(margin)
    inside = None
    for ox in (0, 1):
        for oy in (0, 1):
            px = (F.col("cx") + ox) * F.lit(cell)
            py = (F.col("cy") + oy) * F.lit(cell)
            t = G.point_segment_distance(px, py, F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1")) <= lim
            inside = t if inside is None else inside & t
    return c.filter(inside).select("cx", "cy").distinct()


#: Cells along the side of a block. The cells of each of its columns are the bits of one number.
BLOCK_CELLS = 64


def _covered_blocks(covered: DataFrame) -> DataFrame:
    """Covered cells by blocks: cx, cy and full, with one number for each column of the block."""
    n = BLOCK_CELLS
    columns = covered.groupBy(F.floor(F.col("cx") / n).alias("cx"), F.floor(F.col("cy") / n).alias("cy"), F.expr(f"pmod(cx, {n})").alias("i")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(cy, {n}) as int)))").alias("bits"))
    blocks = columns.groupBy("cx", "cy").agg(F.map_from_entries(F.collect_list(F.struct("i", "bits"))).alias("found"))
    return blocks.select("cx", "cy", F.expr(f"transform(sequence(0L, {n - 1}L), i -> coalesce(found[i], 0L))").alias("full"))


def _leaving_cover(placed: DataFrame, seg: tuple[str, str, str, str], cell: float) -> DataFrame:
    """Rows whose segment touches a cell of their block (cx, cy, full) that is not covered."""
    n = BLOCK_CELLS
    for axis, a, b in (("x", seg[0], seg[2]), ("y", seg[1], seg[3])):  # the cells touched, counted from the corner of the block
        low, high = (F.floor(f(a, b) / cell) - F.col("c" + axis) * n for f in (F.least, F.greatest))
        placed = placed.withColumn(f"{axis}_low", F.greatest(low, F.lit(0))).withColumn(f"{axis}_high", F.least(high, F.lit(n - 1)))
    bare = F.expr("exists(sequence(x_low, x_high), i -> exists(sequence(y_low, y_high), k -> "
                  "coalesce(shiftright(full[i], cast(k as int)) & 1, 0) = 0))")
    return placed.filter("x_low <= x_high and y_low <= y_high").filter(bare)


def drop_covered(df: DataFrame, keys: list[str], seg: tuple[str, str, str, str], covered: DataFrame,
                 cell: float = COVER_CELL_M) -> DataFrame:
    """Rows whose segment touches at least one grid cell that is not wholly covered. ``keys``
    identify a row."""
    placed = with_cells(df, segment_box(*seg), BLOCK_CELLS * cell).join(_covered_blocks(covered), ["cx", "cy"], "left")
    return _leaving_cover(placed, seg, cell).select(df.columns).dropDuplicates(keys)


def rim_edges(caps: DataFrame, per_quarter: int, covered: DataFrame, cell: float = COVER_CELL_M) -> DataFrame:
    """Outline edges that touch at least one grid cell that is not wholly covered.

    A capsule has dozens of outline edges, nearly all of them covered where zones are dense. So
    capsules, not edges, are brought together with the covered cells of the blocks they touch; the
    edges are drawn and tested there, and only those at the rim are ever shuffled."""
    reach = F.col("r") * F.lit(_arc_factor(per_quarter))
    placed = with_cells(caps, segment_box(*SEG, reach), BLOCK_CELLS * cell).select("cap_id", *SEG, "r", "cx", "cy")
    placed = placed.join(_covered_blocks(covered), ["cx", "cy"], "left")
    edges = G.fence(outline_edges(placed, per_quarter, ("cx", "cy", "full")), ["ax", "ay", "bx", "by"])
    edges = _leaving_cover(edges, ("ax", "ay", "bx", "by"), cell)
    return edges.select("cap_id", "j", "ax", "ay", "bx", "by").dropDuplicates(["cap_id", "j"])


def boundary(caps: DataFrame, per_quarter: int, cell: float, covered: DataFrame | None = None) -> DataFrame:
    """Pieces of capsule outlines not strictly inside another capsule: the boundary of the
    union, holes included. Rows: bx0, by0, bx1, by1.

    Outline edges that fall in wholly covered grid cells are dropped first; only edges near
    the union's rim get exact capsule tests."""
    covered = covered_cells(caps) if covered is None else covered
    oe = store.checkpoint(rim_edges(caps, per_quarter, covered), "rim-edges")
    other = caps.select(F.col("cap_id").alias("other_id"), *SEG, "r")
    pairs = box_join(oe, other, segment_box("ax", "ay", "bx", "by"), segment_box(*SEG, "r"), cell,
                     extra=F.col("cap_id") != F.col("other_id"))
    pairs = pairs.withColumn("_rin", F.col("r") - F.lit(1e-6))
    cov = G.with_capsule_interval(pairs, ("ax", "ay", "bx", "by"), SEG, "_rin", out=("m_from", "m_to"))
    cov = G.fence(cov.select("cap_id", "j", "m_from", "m_to"), ["m_from", "m_to"]).filter(F.col("m_from") < F.col("m_to"))
    # sentinels just outside [0, 1] turn "uncovered" into "gap between covered intervals"
    ends = oe.select("cap_id", "j", F.explode(F.array(
        F.struct(F.lit(-1.0).alias("m_from"), F.lit(0.0).alias("m_to")),
        F.struct(F.lit(1.0).alias("m_from"), F.lit(2.0).alias("m_to")))).alias("s")).select("cap_id", "j", "s.*")
    merged = I.merge(cov.unionByName(ends), ["cap_id", "j"], gap=0.0)
    w = Window.partitionBy("cap_id", "j").orderBy("m_from")
    gaps = merged.withColumn("_next", F.lead("m_from").over(w)).filter(
        F.col("_next").isNotNull() & (F.col("_next") > F.col("m_to"))).select(
        "cap_id", "j", F.col("m_to").alias("t0"), F.col("_next").alias("t1"))
    b = gaps.join(oe.select("cap_id", "j", "ax", "ay", "bx", "by"), ["cap_id", "j"])
    return b.select(
        (F.col("ax") + F.col("t0") * (F.col("bx") - F.col("ax"))).alias("bx0"),
        (F.col("ay") + F.col("t0") * (F.col("by") - F.col("ay"))).alias("by0"),
        (F.col("ax") + F.col("t1") * (F.col("bx") - F.col("ax"))).alias("bx1"),
        (F.col("ay") + F.col("t1") * (F.col("by") - F.col("ay"))).alias("by1"),
    )


#: Shorter stretches count as points and are dropped.
SHORTEST_M = 1e-3


def zone_stretches(redges: DataFrame, caps: DataFrame, closing: float, cell: float) -> DataFrame:
    """Intervals (road_fid, part, m_from, m_to) of roads inside the zones that ``caps`` were
    grown from by ``closing``. Zones without an extent of their own give none."""
    re = redges.select("road_fid", "part", "m0", "len", *SEG)
    zones = caps.withColumn("r", F.col("r") - F.lit(closing)).filter("r > 0").select(
        F.col("x0").alias("cx0"), F.col("y0").alias("cy0"), F.col("x1").alias("cx1"), F.col("y1").alias("cy1"), "r")
    met = box_join(re, zones, segment_box(*SEG), segment_box("cx0", "cy0", "cx1", "cy1", "r"), cell)
    met = G.with_capsule_interval(met, SEG, ("cx0", "cy0", "cx1", "cy1"), "r")
    return G.fence(met.select("road_fid", "part", "m0", "len", "t0", "t1"), ["t0", "t1"]).filter(
        F.col("t0") <= F.col("t1")).select("road_fid", "part", (F.col("m0") + F.col("t0") * F.col("len")).alias("m_from"),
                                           (F.col("m0") + F.col("t1") * F.col("len")).alias("m_to"))


def mask_stretches(redges: DataFrame, caps: DataFrame, closing: float, per_quarter: int, cell: float,
                   min_length: float = SHORTEST_M, prune: bool = True) -> DataFrame:
    """Maximal intervals (road_fid, part, m_from, m_to) of roads inside the union of
    ``caps`` shrunk by ``closing``; pieces shorter than ``min_length`` are dropped.

    With prune, road edges and capsule outline edges lying in grid cells wholly inside one
    capsule skip the exact tests; the result is the same."""
    re = redges.select("road_fid", "part", "k", "m0", "len", *SEG)
    covered = store.checkpoint(covered_cells(caps if prune else caps.limit(0)), "covered-cells")
    # edges lying wholly in covered cells are inside the zones; only the rest needs capsule tests
    partial = drop_covered(re, ["road_fid", "part", "k"], SEG, covered)
    whole = re.join(partial.select("road_fid", "part", "k"), ["road_fid", "part", "k"], "left_anti").select(
        "road_fid", "part", F.col("m0").alias("m_from"), (F.col("m0") + F.col("len")).alias("m_to"),
        F.lit("add").alias("kind"))
    cb = caps.select(F.col("x0").alias("cx0"), F.col("y0").alias("cy0"), F.col("x1").alias("cx1"),
                     F.col("y1").alias("cy1"), "r")
    inside = box_join(partial, cb, segment_box(*SEG), segment_box("cx0", "cy0", "cx1", "cy1", "r"), cell)
    inside = G.with_capsule_interval(inside, SEG, ("cx0", "cy0", "cx1", "cy1"), "r")
    add = G.fence(inside.select("road_fid", "part", "m0", "len", "t0", "t1"), ["t0", "t1"]).filter(
        F.col("t0") <= F.col("t1")).select("road_fid", "part", (F.col("m0") + F.col("t0") * F.col("len")).alias("m_from"),
                                           (F.col("m0") + F.col("t1") * F.col("len")).alias("m_to"),
                                           F.lit("add").alias("kind"))
    bnd = store.checkpoint(boundary(caps, per_quarter, cell, covered), "boundary")
    rr = closing + 1e-6
    near = box_join(re, bnd, segment_box(*SEG), segment_box("bx0", "by0", "bx1", "by1", rr), cell)
    near = G.with_capsule_interval(near, SEG, ("bx0", "by0", "bx1", "by1"), rr)
    cut = G.fence(near.select("road_fid", "part", "m0", "len", "t0", "t1"), ["t0", "t1"]).filter(
        F.col("t0") <= F.col("t1")).select("road_fid", "part", (F.col("m0") + F.col("t0") * F.col("len")).alias("m_from"),
                                           (F.col("m0") + F.col("t1") * F.col("len")).alias("m_to"),
                                           F.lit("cut").alias("kind"))
    return I.sweep(add.unionByName(whole).unionByName(cut), ["road_fid", "part"], min_length=min_length)


def _draw_outline(batches: Iterator[pd.DataFrame], per_turn: int) -> Iterator[pd.DataFrame]:
    """The zone of each feature and its area; rows without geometry get a zone without rings."""
    for rows in batches:
        zones, areas = [], []
        for parts, radius, layer in zip(rows["g"], rows["radius_m"], rows["layer"]):
            lines = [np.array([(v["x"], v["y"]) for v in p]) for p in parts]
            rings = outline(lines, radius, layer == "polygon", per_turn) if lines else []
            rings.sort(key=signed_area, reverse=True)
            areas.append(sum(map(signed_area, rings)))
            zones.append({"kind": "Polygon", "srid": 25832, "parts": [[{"x": x, "y": y} for x, y in ring.tolist()] for ring in rings]})
        yield rows[["layer", "fid", "type"]].assign(zone=zones, area_m2=np.array(areas, float))


def buffer_outlines(triggers: DataFrame, lon0: float | None, per_quarter: int = 16) -> DataFrame:
    """Each trigger's protection zone as a polygon in EPSG:25832 with its area: outer rings
    first, then gaps. Drawing is a per-row helper on Arrow batches. It takes milliseconds a
    feature, far more than reading one, so rows are first dealt out evenly."""
    tasks = int(triggers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = E.with_metric(triggers.select("layer", "fid", "type", "radius_m", "way"), lon0=lon0)
    schema = ("layer string, fid long, type string, zone struct<kind:string,srid:int,parts:array<array<struct<x:double,y:double>>>>, "
              "area_m2 double")
    return t.select("layer", "fid", "type", "radius_m", "g").repartition(tasks, "layer", "fid").mapInPandas(partial(_draw_outline, per_turn=4 * per_quarter), schema)
