"""Road-trigger proximity: which roads reach a trigger's protection radius, how close they
come, and which stretches of road lie inside it.

Both sides are exploded to metric edges and paired by a grid box join with the trigger
edge boxes grown by the radius. Each edge pair yields its exact distance and the closed
interval of the road edge within the radius (closed form, true circles). Roads that enter a
polygon also get the stretches inside it, found by crossings with the rings and an
even-odd test, so a road running through a large school ground is covered even far from
its fence. One pass feeds the pair table, the nearest trigger and the stretch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from . import edges as E
from . import intervals as I
from .grid import box_join, segment_box

ROAD_KEYS = ["road_fid", "road_osm_id", "road_name"]
EDGE_KEYS = ROAD_KEYS + ["road_highway"]
TRIGGER_KEYS = ["trigger_layer", "trigger_fid", "type", "radius_m"]
PAIR_KEYS = ["road_fid", "trigger_layer", "trigger_fid", "type"]


def road_edges(roads: DataFrame, lon0: float, with_mercator: bool = False) -> DataFrame:
    """Metric edges of roads keyed by road_fid, road_osm_id, road_name, road_highway."""
    r = E.with_metric(roads.select(F.col("fid").alias("road_fid"), F.col("osm_id").alias("road_osm_id"),
                                   F.col("name").alias("road_name"), F.col("highway").alias("road_highway"), "way",
                                   *E.scope_columns(roads)), lon0=lon0)
    return E.explode_edges(r, EDGE_KEYS, with_mercator=with_mercator)


def trigger_features(triggers: DataFrame, lon0: float) -> DataFrame:
    t = triggers.select(F.col("layer").alias("trigger_layer"), F.col("fid").alias("trigger_fid"), "type",
                        "radius_m", "way", *E.scope_columns(triggers))
    return E.with_metric(t, lon0=lon0)


def contacts(roads: DataFrame | None, triggers: DataFrame, lon0: float, cell: float,
             redges: DataFrame | None = None) -> DataFrame:
    """Every (road edge, trigger) contact within the trigger's radius.

    Rows: road keys, part, k, m0, len, trigger keys, distance_m, t0, t1 (the parameters of
    the road edge within the radius). Triggers should already be distinct."""
    tf = trigger_features(triggers, lon0)
    if redges is None:
        redges = road_edges(roads, lon0)
    te = E.explode_edges(tf, TRIGGER_KEYS).withColumnRenamed("part", "tpart").withColumnRenamed("k", "tk")
    te = te.select(*TRIGGER_KEYS, F.col("x0").alias("cx0"), F.col("y0").alias("cy0"), F.col("x1").alias("cx1"),
                   F.col("y1").alias("cy1"))
    a, c = ("x0", "y0", "x1", "y1"), ("cx0", "cy0", "cx1", "cy1")
    pairs = box_join(redges, te, segment_box(*a), segment_box(*c, "radius_m"), cell)
    near = G.with_capsule_interval(G.with_segment_distance(pairs, a, c), a, c, "radius_m")
    near = G.fence(near.select(*ROAD_KEYS, "part", "k", "m0", "len", *TRIGGER_KEYS, "distance_m", "t0", "t1"),
                   ["distance_m", "t0", "t1"])
    near = near.filter(F.col("distance_m") <= F.col("radius_m"))
    return near.unionByName(_inside_polygons(redges, tf, cell))


def _inside_polygons(redges: DataFrame, tf: DataFrame, cell: float) -> DataFrame:
    """Stretches of road edges inside polygon triggers (distance 0)."""
    polys = E.with_box(tf.filter(F.col("trigger_layer") == "polygon"), "g", prefix="p")
    pairs = box_join(redges, polys, segment_box("x0", "y0", "x1", "y1"), ("pxmin", "pymin", "pxmax", "pymax"), cell)
    ts = G.sql_crossings_along("g", "x0", "y0", "x1", "y1")
    pairs = pairs.withColumn("_ts", F.expr(f"array_sort(array_distinct(concat(array(0D, 1D), {ts})))"))
    mid_x = "(x0 + (iv.lo + iv.hi) / 2 * (x1 - x0))"
    mid_y = "(y0 + (iv.lo + iv.hi) / 2 * (y1 - y0))"
    inside = G.sql_point_in_parts("g", mid_x, mid_y)
    pieces = F.expr(
        "filter(transform(sequence(1, size(_ts) - 1), i -> named_struct('lo', _ts[i - 1], 'hi', _ts[i])), "
        f"iv -> {inside})"
    )
    return (
        pairs.select(*ROAD_KEYS, "part", "k", "m0", "len", *TRIGGER_KEYS, F.explode(pieces).alias("iv"))
        .select(*ROAD_KEYS, "part", "k", "m0", "len", *TRIGGER_KEYS, F.lit(0.0).alias("distance_m"),
                F.col("iv.lo").alias("t0"), F.col("iv.hi").alias("t1"))
    )


def pairs_from_contacts(con: DataFrame) -> DataFrame:
    """One row per road and trigger within its radius, with the smallest distance."""
    return con.groupBy("road_fid", "road_osm_id", *TRIGGER_KEYS).agg(F.min("distance_m").alias("distance_m"))


def segments_from_contacts(con: DataFrame) -> DataFrame:
    """Maximal closed intervals of each road inside each trigger's radius, per part."""
    iv = con.filter(F.col("t0") <= F.col("t1")).select(
        *PAIR_KEYS, "road_name", "part",
        (F.col("m0") + F.col("t0") * F.col("len")).alias("m_from"),
        (F.col("m0") + F.col("t1") * F.col("len")).alias("m_to"))
    merged = I.merge(iv, PAIR_KEYS + ["road_name", "part"])
    return I.number(merged, PAIR_KEYS).withColumnRenamed("road_name", "trigger_road_name")
