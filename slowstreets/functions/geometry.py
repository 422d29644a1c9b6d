"""Planar geometry on flat columns: distances, clipping and containment.

Every function takes and returns Spark columns of doubles, so a join of edge rows can test
and measure pairs without leaving the JVM. Coordinates are metric (EPSG:25832); inputs are
differenced before products are taken, which keeps precision at northings near 6e6 m.

Intervals along an edge A->B are parameters t in [0, 1]. An empty interval is returned as
(+inf, -inf), so unions are least()/greatest() and emptiness is lo > hi.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def fence(df: DataFrame, names: list[str]) -> DataFrame:
    """Pass computed columns through a one-row generator.

    The optimizer neither inlines the expressions above this point nor pushes filters on
    them below it, so a test on a long geometric expression is not copied into a join
    condition, and each generated method stays within the JVM's size limit."""
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def cross(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return ax * by - ay * bx


def point_segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Euclidean distance from point P to segment AB (AB may be a single point)."""
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, ((px - ax) * dx + (py - ay) * dy) / l2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(ax + t * dx - px, ay + t * dy - py)


def segments_cross(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when AB and CD cross at a single interior point of both."""
    o1 = cross(bx - ax, by - ay, cx - ax, cy - ay)
    o2 = cross(bx - ax, by - ay, dx - ax, dy - ay)
    o3 = cross(dx - cx, dy - cy, ax - cx, ay - cy)
    o4 = cross(dx - cx, dy - cy, bx - cx, by - cy)
    return (o1 * o2 < 0) & (o3 * o4 < 0)


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Euclidean distance between segments AB and CD (either may be a single point).

    Zero when they cross; otherwise the smallest endpoint-to-segment distance, which also
    covers touching and collinear overlapping segments."""
    d = F.least(
        point_segment_distance(ax, ay, cx, cy, dx, dy),
        point_segment_distance(bx, by, cx, cy, dx, dy),
        point_segment_distance(cx, cy, ax, ay, bx, by),
        point_segment_distance(dx, dy, ax, ay, bx, by),
    )
    return F.when(segments_cross(ax, ay, bx, by, cx, cy, dx, dy), F.lit(0.0)).otherwise(d)


def with_segment_distance(df: DataFrame, a: tuple[str, str, str, str], c: tuple[str, str, str, str],
                          out: str = "distance_m") -> DataFrame:
    """Add the distance between segments a = (ax, ay, bx, by) and c = (cx, cy, dx, dy).

    The four endpoint distances are staged as columns so each generated method stays small."""
    ax, ay, bx, by = (F.col(n) for n in a)
    cx, cy, dx, dy = (F.col(n) for n in c)
    df = (
        df.withColumn("_d1", point_segment_distance(ax, ay, cx, cy, dx, dy))
        .withColumn("_d2", point_segment_distance(bx, by, cx, cy, dx, dy))
        .withColumn("_d3", point_segment_distance(cx, cy, ax, ay, bx, by))
        .withColumn("_d4", point_segment_distance(dx, dy, ax, ay, bx, by))
        .withColumn("_x", segments_cross(ax, ay, bx, by, cx, cy, dx, dy))
    )
    return df.withColumn(out, F.when(F.col("_x"), F.lit(0.0)).otherwise(F.least("_d1", "_d2", "_d3", "_d4"))).drop(
        "_d1", "_d2", "_d3", "_d4", "_x")


def _linear_range(alpha: Column, beta: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Parameters t with lo <= alpha + beta*t <= hi."""
    t_a = (lo - alpha) / beta
    t_b = (hi - alpha) / beta
    inside = (alpha >= lo) & (alpha <= hi)
    t0 = (
        F.when(beta > 0, t_a)
        .when(beta < 0, t_b)
        .when(inside, F.lit(-INF))
        .otherwise(F.lit(INF))
    )
    t1 = (
        F.when(beta > 0, t_b)
        .when(beta < 0, t_a)
        .when(inside, F.lit(INF))
        .otherwise(F.lit(-INF))
    )
    return t0, t1


def _line_disk(ax, ay, ux, uy, cx, cy, r) -> tuple[Column, Column]:
    """Parameters t with |A + t*u - C| <= r."""
    wx, wy = ax - cx, ay - cy
    a2 = ux * ux + uy * uy
    b = ux * wx + uy * wy
    c = wx * wx + wy * wy - r * r
    disc = b * b - a2 * c
    root = F.sqrt(F.greatest(disc, F.lit(0.0)))
    t0 = (
        F.when(a2 > 0, F.when(disc >= 0, (-b - root) / a2).otherwise(F.lit(INF)))
        .when(c <= 0, F.lit(-INF))
        .otherwise(F.lit(INF))
    )
    t1 = (
        F.when(a2 > 0, F.when(disc >= 0, (-b + root) / a2).otherwise(F.lit(-INF)))
        .when(c <= 0, F.lit(INF))
        .otherwise(F.lit(-INF))
    )
    return t0, t1


def with_capsule_interval(df: DataFrame, a: tuple[str, str, str, str], c: tuple[str, str, str, str], r,
                          out: tuple[str, str] = ("t0", "t1")) -> DataFrame:
    """Add (lo, hi): the parameters t in [0, 1] of the points of segment a = AB within
    distance r of segment c = CD (r a number or a column name).

    Distance to a segment is convex along a line, so the answer is one closed interval: the
    union of the line's intervals inside the two end disks and inside the side rectangle.
    Empty when lo > hi. Intermediate terms are staged as columns."""
    ax, ay, bx, by = (F.col(n) for n in a)
    cx, cy, dx, dy = (F.col(n) for n in c)
    rr = F.col(r) if isinstance(r, str) else F.lit(float(r))
    df = (
        df.withColumn("_ux", bx - ax).withColumn("_uy", by - ay)
        .withColumn("_vx", dx - cx).withColumn("_vy", dy - cy)
        .withColumn("_r", rr)
    )
    ux, uy, vx, vy, r_ = F.col("_ux"), F.col("_uy"), F.col("_vx"), F.col("_vy"), F.col("_r")
    df = df.withColumn("_l2", vx * vx + vy * vy)
    l2 = F.col("_l2")
    d1 = _line_disk(ax, ay, ux, uy, cx, cy, r_)
    df = df.withColumn("_a0", d1[0]).withColumn("_a1", d1[1])
    d2 = _line_disk(ax, ay, ux, uy, dx, dy, r_)
    df = df.withColumn("_b0", d2[0]).withColumn("_b1", d2[1])
    s0, s1 = _linear_range((ax - cx) * vx + (ay - cy) * vy, ux * vx + uy * vy, F.lit(0.0), l2)
    df = df.withColumn("_s0", s0).withColumn("_s1", s1)
    length = F.sqrt(l2)
    w0, w1 = _linear_range(cross(vx, vy, ax - cx, ay - cy), cross(vx, vy, ux, uy), -r_ * length, r_ * length)
    df = df.withColumn("_w0", w0).withColumn("_w1", w1)
    rect_lo = F.when(l2 > 0, F.greatest("_s0", "_w0")).otherwise(F.lit(INF))
    rect_hi = F.when(l2 > 0, F.least("_s1", "_w1")).otherwise(F.lit(-INF))
    df = df.withColumn("_c0", rect_lo).withColumn("_c1", rect_hi)
    ok = F.col("_c0") <= F.col("_c1")
    df = df.withColumn("_c0", F.when(ok, F.col("_c0")).otherwise(F.lit(INF))).withColumn(
        "_c1", F.when(ok, F.col("_c1")).otherwise(F.lit(-INF)))
    df = df.withColumn(out[0], F.greatest(F.least("_a0", "_b0", "_c0"), F.lit(0.0))).withColumn(
        out[1], F.least(F.greatest("_a1", "_b1", "_c1"), F.lit(1.0)))
    return df.drop("_ux", "_uy", "_vx", "_vy", "_r", "_l2", "_a0", "_a1", "_b0", "_b1", "_s0", "_s1", "_w0", "_w1",
                   "_c0", "_c1")


def segment_crossing_t(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Parameter t on AB where it meets CD, or null when they do not meet at one point."""
    ux, uy = bx - ax, by - ay
    vx, vy = dx - cx, dy - cy
    den = cross(ux, uy, vx, vy)
    t = cross(cx - ax, cy - ay, vx, vy) / den
    s = cross(cx - ax, cy - ay, ux, uy) / den
    ok = (den != 0) & (t >= 0) & (t <= 1) & (s >= 0) & (s <= 1)
    return F.when(ok, t)


def sql_point_in_parts(parts: str, px: str, py: str) -> str:
    """SQL text: even-odd containment of point (px, py) in the rings of `parts`.

    All rings count, so holes are outside and separate outer rings are inside. Evaluated
    within the row that already holds the polygon, so it needs no join on polygon edges."""
    crossing = (
        f"CASE WHEN ((r[i].y > {py}) != (r[i + 1].y > {py})) AND "
        f"({px} < (r[i + 1].x - r[i].x) * ({py} - r[i].y) / (r[i + 1].y - r[i].y) + r[i].x) "
        f"THEN 1 ELSE 0 END"
    )
    per_ring = f"aggregate(sequence(0, size(r) - 2), 0, (acc, i) -> acc + {crossing})"
    return f"(aggregate({parts}, 0, (n, r) -> n + CASE WHEN size(r) < 2 THEN 0 ELSE {per_ring} END) % 2 = 1)"


def sql_crossings_along(parts: str, ax: str, ay: str, bx: str, by: str) -> str:
    """SQL text: array of parameters t on segment AB where it meets any ring edge of `parts`."""
    ux, uy = f"({bx} - {ax})", f"({by} - {ay})"
    vx, vy = "(r[i + 1].x - r[i].x)", "(r[i + 1].y - r[i].y)"
    den = f"({ux} * {vy} - {uy} * {vx})"
    t = f"(((r[i].x - {ax}) * {vy} - (r[i].y - {ay}) * {vx}) / {den})"
    s = f"(((r[i].x - {ax}) * {uy} - (r[i].y - {ay}) * {ux}) / {den})"
    ring_ts = (
        f"filter(transform(sequence(0, size(r) - 2), i -> CASE WHEN {den} != 0 AND {t} >= 0 AND {t} <= 1 "
        f"AND {s} >= 0 AND {s} <= 1 THEN {t} END), t -> t IS NOT NULL)"
    )
    return (
        f"aggregate({parts}, cast(array() as array<double>), "
        f"(acc, r) -> CASE WHEN size(r) < 2 THEN acc ELSE concat(acc, {ring_ts}) END)"
    )
