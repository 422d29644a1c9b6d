"""Geometry columns to metric vertex and edge rows.

Layers store geometry as ``way struct<kind, srid, parts array<array<struct<x, y>>>>`` in
EPSG:3857. Analysis works in EPSG:25832 metres on flat rows: one row per straight edge,
with its position ``m0`` along the feature, so joins and interval arithmetic need no
per-row geometry library. Projection runs inside each row, keeping vertex order without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import UTM32_LON0, parts_to_utm

# A part survives cleaning when it has vertices and all of them are finite numbers.
_CLEAN = (
    "filter({parts}, p -> size(p) > 0 AND NOT exists(p, v -> v IS NULL OR v.x IS NULL OR v.y IS NULL "
    "OR isnan(v.x) OR isnan(v.y) OR abs(v.x) = double('infinity') OR abs(v.y) = double('infinity')))"
)


SCOPE = "scope_dx"


def scope_columns(df: DataFrame) -> list[str]:
    """The optional ``scope_dx`` column: a metric x offset that keeps independent analyses
    (one per window, say) apart in one pass."""
    return [SCOPE] if SCOPE in df.columns else []


def with_metric(df: DataFrame, geom: str = "way", lon0: float = UTM32_LON0) -> DataFrame:
    """Add ``mp`` (the cleaned EPSG:3857 parts) and ``g`` (the same parts in EPSG:25832,
    shifted by ``scope_dx`` when the row has one)."""
    df = df.withColumn("mp", F.expr(_CLEAN.format(parts=f"{geom}.parts")))
    # lon0 None: the stored coordinates are already metric
    df = df.withColumn("g", F.col("mp") if lon0 is None else parts_to_utm("mp", lon0))
    if SCOPE in df.columns:
        df = df.withColumn("g", F.expr(f"transform(g, p -> transform(p, v -> named_struct('x', v.x + {SCOPE}, 'y', v.y)))"))
    return df


def with_box(df: DataFrame, parts: str = "g", prefix: str = "b") -> DataFrame:
    """Add the box of all vertices of all parts: bxmin, bymin, bxmax, bymax."""
    flat = f"flatten({parts})"
    return (
        df.withColumn(f"{prefix}xmin", F.expr(f"array_min(transform({flat}, v -> v.x))"))
        .withColumn(f"{prefix}ymin", F.expr(f"array_min(transform({flat}, v -> v.y))"))
        .withColumn(f"{prefix}xmax", F.expr(f"array_max(transform({flat}, v -> v.x))"))
        .withColumn(f"{prefix}ymax", F.expr(f"array_max(transform({flat}, v -> v.y))"))
    )


def length_expr(parts: str = "g") -> F.Column:
    """Total length of straight edges over all parts."""
    per_part = (
        "aggregate(sequence(0, greatest(size(p) - 2, 0)), 0D, "
        "(a, k) -> a + hypot(p[least(k + 1, size(p) - 1)].x - p[k].x, p[least(k + 1, size(p) - 1)].y - p[k].y))"
    )
    return F.expr(f"aggregate({parts}, 0D, (s, p) -> s + CASE WHEN size(p) = 0 THEN 0D ELSE {per_part} END)")


def explode_edges(df: DataFrame, keys: list[str], with_mercator: bool = False) -> DataFrame:
    """One row per straight edge of every part of ``g`` (a point is a zero-length edge).

    Columns: keys, part, k, x0, y0, x1, y1 (metres), len, m0 (metres along the whole feature
    at the edge start; parts follow one another), and with_mercator the same ends in
    EPSG:3857 as mx0, my0, mx1, my1."""
    cum = (
        "CASE WHEN size(p) < 2 THEN array(0D) ELSE aggregate(sequence(1, size(p) - 1), array(0D), "
        "(acc, i) -> concat(acc, array(element_at(acc, -1) + hypot(p[i].x - p[i - 1].x, p[i].y - p[i - 1].y)))) END"
    )
    df = df.withColumn("_cum", F.expr(f"transform(g, p -> {cum})"))
    df = df.withColumn("_pstart", F.expr("transform(_cum, (c, i) -> aggregate(slice(transform(_cum, z -> element_at(z, -1)), 1, i), 0D, (a, b) -> a + b))"))
    merc = ", 'mp', mp[i]" if with_mercator else ""
    parts = F.expr(f"explode(transform(sequence(0, size(g) - 1), i -> named_struct('part', i, 'u', g[i], 'c', _cum[i], 'start', _pstart[i]{merc})))")
    df = df.filter(F.size("mp") > 0).select(*keys, parts.alias("_p"))
    mfields = (
        ", 'mx0', _p.mp[k].x, 'my0', _p.mp[k].y, 'mx1', _p.mp[least(k + 1, size(_p.u) - 1)].x, "
        "'my1', _p.mp[least(k + 1, size(_p.u) - 1)].y" if with_mercator else ""
    )
    edges = F.expr(
        "explode(transform(sequence(0, greatest(size(_p.u) - 2, 0)), k -> named_struct("
        "'k', k, 'x0', _p.u[k].x, 'y0', _p.u[k].y, 'x1', _p.u[least(k + 1, size(_p.u) - 1)].x, "
        "'y1', _p.u[least(k + 1, size(_p.u) - 1)].y, 'm0', _p.start + _p.c[k]" + mfields + ")))"
    )
    out = df.select(*keys, F.col("_p.part").alias("part"), edges.alias("_e")).select(*keys, "part", "_e.*")
    return out.withColumn("len", F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))


def explode_vertices(df: DataFrame, keys: list[str], parts: str = "g") -> DataFrame:
    """One row per vertex: keys, part, i, x, y."""
    vs = F.expr(f"explode(flatten(transform({parts}, (p, pi) -> transform(p, (v, vi) -> named_struct('part', pi, 'i', vi, 'x', v.x, 'y', v.y)))))")
    return df.select(*keys, vs.alias("_v")).select(*keys, "_v.*")
