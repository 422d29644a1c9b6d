"""Grouping roads: connected protection areas and continuous named streets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import geometry as G
from . import intervals as I
from . import regions as RG
from .components import components
from .grid import box_join


def zone_components(segments: DataFrame, redges: DataFrame, rules: R.Rules) -> DataFrame:
    """Roads whose zones would merge during gap closing, grouped transitively.

    Zones are the trigger stretches of a road grown by ``zone_growth_m`` and residential
    roads as they are. Two zones link when their pieces lie within twice the closing
    distance plus the growth of each. Pieces are joined on a grid with boxes grown by half
    the reach, and only distinct road pairs go on to the component rounds."""
    merged = I.merge(segments.select("road_fid", "part", "m_from", "m_to"), ["road_fid", "part"])
    grown = RG.clip_edges(merged, redges, []).select("road_fid", "sx0", "sy0", "sx1", "sy1").withColumn(
        "g", F.lit(rules.zone_growth_m))
    res = redges.filter(F.col("road_highway") == "residential").select(
        "road_fid", F.col("x0").alias("sx0"), F.col("y0").alias("sy0"), F.col("x1").alias("sx1"),
        F.col("y1").alias("sy1"), F.lit(0.0).alias("g"))
    pieces = grown.unionByName(res)
    half = rules.closing_m
    pad = F.col("g") + F.lit(half)
    pieces = (pieces.withColumn("xmin", F.least("sx0", "sx1") - pad).withColumn("ymin", F.least("sy0", "sy1") - pad)
              .withColumn("xmax", F.greatest("sx0", "sx1") + pad).withColumn("ymax", F.greatest("sy0", "sy1") + pad))
    other = pieces.select(*[F.col(c).alias("o_" + c) for c in pieces.columns])
    pairs = box_join(pieces, other, ("xmin", "ymin", "xmax", "ymax"), ("o_xmin", "o_ymin", "o_xmax", "o_ymax"),
                     rules.grid_cell_m * 2, extra=F.col("road_fid") < F.col("o_road_fid"))
    pairs = G.fence(G.with_segment_distance(pairs, ("sx0", "sy0", "sx1", "sy1"), ("o_sx0", "o_sy0", "o_sx1", "o_sy1"), "d")
                    .select("road_fid", "o_road_fid", "g", "o_g", "d"), ["d"])
    links = pairs.filter(F.col("d") <= F.lit(2 * half) + F.col("g") + F.col("o_g")).select(
        F.col("road_fid").alias("a"), F.col("o_road_fid").alias("b")).distinct()
    nodes = pieces.select(F.col("road_fid").alias("node")).distinct()
    comp = components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("roads"))
    return comp.join(sizes, "component").select(F.col("node").alias("road_fid"), "component", "roads")


def named_street_chains(lines: DataFrame) -> DataFrame:
    """Street pieces chained through shared end vertices with exactly equal names.

    Each end point and name is a key; every piece at a key links to the smallest fid there
    (a star, not all pairs), so a junction shared by many pieces stays linear in size."""
    streets = lines.filter(F.col("highway").isNotNull() & F.col("name").isNotNull()).select(
        "fid", "name",
        F.element_at(F.element_at("way.parts", 1), 1).alias("p0"),
        F.element_at(F.element_at("way.parts", -1), -1).alias("p1"))
    ends = streets.select("fid", "name", F.explode(F.array("p0", "p1")).alias("p")).filter(F.col("p").isNotNull()).select(
        "fid", "name", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    hub = ends.groupBy("name", "x", "y").agg(F.min("fid").alias("hub"))
    links = ends.join(hub, ["name", "x", "y"]).filter(F.col("fid") != F.col("hub")).select(
        F.col("fid").alias("a"), F.col("hub").alias("b"))
    comp = components(streets.select(F.col("fid").alias("node")), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("fid"), F.col("component").alias("chain_id"),
                                                "chain_size")
