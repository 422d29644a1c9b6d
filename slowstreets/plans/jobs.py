"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored layers (osm_point, osm_line, osm_polygon), the raw elements
(osm_nodes, osm_ways, osm_relations) and analysis_windows as Parquet. Jobs that publish a
table write it below the output folder (see ``sources.store``) and return it read back.
"""

from __future__ import annotations

import functools
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import projection as P
from ..operators import edges as E
from ..operators import ids as ID
from ..operators import intervals as I
from ..operators import proximity as X
from ..operators import select as S
from ..operators.grid import box_join
from ..sources import layers as L
from ..sources import osm as O
from ..session import tune
from ..sources import store
from ..streaming import layers as ST
from . import analysis as A
from ..operators import build as B
from ..operators import regions as RG
from ..operators import validate as V
from ..operators import zones as Z

PAIR_COLUMNS = ["road_fid", "road_osm_id", "trigger_layer", "trigger_fid", "type", "radius_m", "distance_m"]


def _layers(spark: SparkSession, data_dir: str):
    return (L.read_layer(spark, data_dir, "point"), L.read_layer(spark, data_dir, "line"),
            L.read_layer(spark, data_dir, "polygon"))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- road and trigger selection

def road_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the four road classes that may get a lower limit, with their speed tag."""
    return S.road_class_filter(L.read_layer(spark, data_dir, "line")).drop("way")


def speed_filter_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original statement's speed test, which also drops roads without a speed tag."""
    return S.speed_filter_as_written(S.road_class_filter(L.read_layer(spark, data_dir, "line"))).drop("way")


def speed_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed tag parsed by the documented rule, with the eligibility flag."""
    return S.speed_classify(S.road_class_filter(L.read_layer(spark, data_dir, "line"))).drop("way")


def speed_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct speed tag: candidate roads, and how many each preset keeps."""
    roads = S.speed_classify(S.road_class_filter(L.read_layer(spark, data_dir, "line")))
    kept = F.col("maxspeed").isNotNull() & ~F.col("maxspeed").isin(*R.AS_WRITTEN_SLOW_TAGS)
    return roads.groupBy("maxspeed").agg(
        F.count(F.lit(1)).alias("roads"),
        F.count(F.when(kept, 1)).alias("as_written"),
        F.count(F.when(F.col("eligible"), 1)).alias("documented"),
    )


TRIGGER_COLUMNS = ["layer", "fid", "osm_id", "type", "radius_m"]


def facility_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social facilities and playgrounds, points and areas, with a 50 m radius."""
    pts, _, pls = _layers(spark, data_dir)
    return S.facility_triggers(pts, pls).select(TRIGGER_COLUMNS)


def crossing_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zebra crossings, points and lines, with a 50 m radius."""
    pts, lns, _ = _layers(spark, data_dir)
    return S.crossing_triggers(pts, lns).select(TRIGGER_COLUMNS)


def housing_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential buildings, points and areas, with a 15 m radius."""
    pts, _, pls = _layers(spark, data_dir)
    return S.housing_triggers(pts, pls).select(TRIGGER_COLUMNS)


def trigger_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six trigger branches stacked, one row per branch a feature matches."""
    return S.trigger_objects(*_layers(spark, data_dir)).select(TRIGGER_COLUMNS)


# ---------------------------------------------------------------- proximity

def _pair_inputs(spark: SparkSession, data_dir: str, rules: R.Rules):
    pts, lns, pls = _layers(spark, data_dir)
    roads = S.candidate_roads(lns, rules).filter(F.col("highway").isin(*rules.pairing_classes))
    triggers = S.distinct_triggers(S.trigger_objects(pts, lns, pls, rules))
    return roads, triggers


def contacts(spark: SparkSession, data_dir: str, rules: R.Rules) -> DataFrame:
    roads, triggers = _pair_inputs(spark, data_dir, rules)
    return X.contacts(roads, triggers, rules.utm_lon0, rules.grid_cell_m)


def proximity_pairs(spark: SparkSession, data_dir: str, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """Eligible main roads paired with every trigger whose radius they reach, with the distance."""
    return X.pairs_from_contacts(contacts(spark, data_dir, rules)).select(PAIR_COLUMNS)


def proximity_pairs_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-trigger pairs as the original statement forms them (its speed test, all four classes)."""
    return proximity_pairs(spark, data_dir, R.AS_WRITTEN)


def box_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-trigger pairs whose metric boxes overlap once the trigger box is grown by its
    radius: the cheap pre-test that every proximity pair passes."""
    rules = R.DOCUMENTED
    roads, triggers = _pair_inputs(spark, data_dir, rules)
    rb = E.with_box(E.with_metric(roads.select(F.col("fid").alias("road_fid"), "way"), lon0=rules.utm_lon0), "g", "r")
    tb = E.with_box(X.trigger_features(triggers, rules.utm_lon0), "g", "t")
    tb = tb.select("trigger_layer", "trigger_fid", "type",
                   *[(F.col(f"t{c}") + (F.col("radius_m") * (1 if c.endswith("max") else -1))).alias(f"t{c}")
                     for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = box_join(rb.select("road_fid", "rxmin", "rymin", "rxmax", "rymax"), tb,
                     ("rxmin", "rymin", "rxmax", "rymax"), ("txmin", "tymin", "txmax", "tymax"), rules.grid_cell_m)
    return pairs.select("road_fid", "trigger_layer", "trigger_fid", "type")


def facility_roads_50m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads passing the original speed test that come within 50 m of a point facility:
    how many such points and the closest distance."""
    rules = R.AS_WRITTEN
    pts, lns, _ = _layers(spark, data_dir)
    roads = S.speed_filter_as_written(S.road_class_filter(lns))
    fac = S.facility_triggers(pts, None, rules)
    con = X.contacts(roads, fac, rules.utm_lon0, rules.grid_cell_m)
    return con.groupBy(F.col("road_fid"), F.col("road_osm_id").alias("osm_id"), F.col("road_name").alias("name")).agg(
        F.countDistinct("trigger_fid").alias("facilities"), F.min("distance_m").alias("min_distance_m"))


def nearest_trigger_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest trigger of every eligible main road that reaches one (ties by layer, fid, type)."""
    pairs = proximity_pairs(spark, data_dir)
    best = F.min(F.struct("distance_m", "trigger_layer", "trigger_fid", "type")).alias("b")
    return pairs.groupBy("road_fid").agg(best).select(
        "road_fid", "b.trigger_layer", "b.trigger_fid", "b.type", "b.distance_m")


def trigger_counts_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social and housing triggers reached by each eligible main road."""
    pairs = proximity_pairs(spark, data_dir)
    return pairs.groupBy("road_fid").agg(
        F.count(F.when(F.col("type") == R.SOCIAL, 1)).alias("social"),
        F.count(F.when(F.col("type") == R.NOISE, 1)).alias("noise"))


def trigger_segments(spark: SparkSession, data_dir: str, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """For every road-trigger pair, the stretches of road inside the trigger's radius."""
    seg = X.segments_from_contacts(contacts(spark, data_dir, rules))
    return seg.select("road_fid", "trigger_layer", "trigger_fid", "type", "trigger_road_name", "seq", "m_from", "m_to")


def _road_lengths(spark: SparkSession, data_dir: str, rules: R.Rules) -> DataFrame:
    lines = L.read_layer(spark, data_dir, "line").select(F.col("fid").alias("road_fid"), "way")
    return E.with_metric(lines, lon0=rules.utm_lon0).select("road_fid", E.length_expr("g").alias("road_length_m"))


def covered_length_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible main road with trigger stretches: its length and the length inside any radius."""
    rules = R.DOCUMENTED
    con = contacts(spark, data_dir, rules)
    iv = con.filter(F.col("t0") <= F.col("t1")).select(
        "road_fid", "part", (F.col("m0") + F.col("t0") * F.col("len")).alias("m_from"),
        (F.col("m0") + F.col("t1") * F.col("len")).alias("m_to"))
    covered = I.merge(iv, ["road_fid", "part"]).groupBy("road_fid").agg(
        F.sum(F.col("m_to") - F.col("m_from")).alias("covered_m"))
    return covered.join(_road_lengths(spark, data_dir, rules), "road_fid").select("road_fid", "road_length_m", "covered_m")


def bridged_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger stretches grown into 300 m corridors along the road, joined across gaps under 500 m."""
    rules = R.DOCUMENTED
    seg = X.segments_from_contacts(contacts(spark, data_dir, rules))
    lengths = _road_lengths(spark, data_dir, rules)
    grown = seg.join(lengths, "road_fid").select(
        "road_fid",
        F.greatest(F.col("m_from") - rules.zone_growth_m, F.lit(0.0)).alias("m_from"),
        F.least(F.col("m_to") + rules.zone_growth_m, F.col("road_length_m")).alias("m_to"))
    merged = I.merge(grown, ["road_fid"], gap=rules.bridge_gap_m, bridge_below=True)
    return I.number(merged, ["road_fid"]).select("road_fid", "seq", "m_from", "m_to")


def road_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate road rows numbered 1..N by osm_id, then fid."""
    roads = S.road_class_filter(L.read_layer(spark, data_dir, "line")).select("fid", "osm_id")
    return ID.assign_ids(roads, ["osm_id", "fid"]).select("fid", "id")


# ---------------------------------------------------------------- layer statistics and projections

def analysis_window_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lon/lat analysis window as a Web Mercator rectangle."""
    w = L.read_table(spark, data_dir, "analysis_windows")
    x0, y0 = P.lonlat_to_mercator(F.col("west"), F.col("south"))
    x1, y1 = P.lonlat_to_mercator(F.col("east"), F.col("north"))
    return w.select("window_id", x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"))


WINDOW_CELL_M = 2000.0


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every analysis window, the features whose boxes overlap it (not clipped)."""
    wins = analysis_window_box(spark, data_dir).select(
        "window_id", F.col("xmin").alias("wxmin"), F.col("ymin").alias("wymin"), F.col("xmax").alias("wxmax"),
        F.col("ymax").alias("wymax"))
    out = None
    for layer in ("point", "line", "polygon"):
        feats = L.mercator_box(L.read_layer(spark, data_dir, layer).select("fid", "way")).drop("way")
        j = box_join(feats, wins, ("xmin", "ymin", "xmax", "ymax"), ("wxmin", "wymin", "wxmax", "wymax"), WINDOW_CELL_M)
        j = j.select("window_id", F.lit(layer).alias("layer"), "fid")
        out = j if out is None else out.unionByName(j)
    return out


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layer's box in longitude and latitude, over all vertices."""
    out = None
    for layer in ("point", "line", "polygon"):
        b = L.mercator_box(L.read_layer(spark, data_dir, layer).select("way")).agg(
            F.min("xmin").alias("x0"), F.min("ymin").alias("y0"), F.max("xmax").alias("x1"),
            F.max("ymax").alias("y1"), F.count(F.lit(1)).alias("n"))
        w, s = P.mercator_to_lonlat(F.col("x0"), F.col("y0"))
        e, n = P.mercator_to_lonlat(F.col("x1"), F.col("y1"))
        b = b.filter(F.col("n") > 0).select(F.lit(layer).alias("layer"), w.alias("west"), s.alias("south"),
                                            e.alias("east"), n.alias("north"))
        out = b if out is None else out.unionByName(b)
    return out


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point features in lon/lat and in UTM zone 32N metres."""
    pts = L.read_layer(spark, data_dir, "point").select(
        "fid", F.col("way.parts")[0][0]["x"].alias("x"), F.col("way.parts")[0][0]["y"].alias("y"))
    lon, lat = P.mercator_to_lonlat(F.col("x"), F.col("y"))
    e, n = P.mercator_to_utm(F.col("x"), F.col("y"))
    return pts.select("fid", lon.alias("lon"), lat.alias("lat"), e.alias("easting"), n.alias("northing"))


def road_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and total metric length per highway value."""
    lines = E.with_metric(L.read_layer(spark, data_dir, "line").select("highway", "way"))
    return lines.groupBy("highway").agg(F.count(F.lit(1)).alias("lines"), F.sum(E.length_expr("g")).alias("length_m"))


def trigger_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triggers per 1 km UTM cell (of their first vertex) and type."""
    t = S.distinct_triggers(S.trigger_objects(*_layers(spark, data_dir)))
    x, y = F.col("way.parts")[0][0]["x"], F.col("way.parts")[0][0]["y"]
    e, n = P.mercator_to_utm(x, y)
    return t.select(F.floor(e / 1000.0).alias("cell_e"), F.floor(n / 1000.0).alias("cell_n"), "type").groupBy(
        "cell_e", "cell_n", "type").agg(F.count(F.lit(1)).alias("triggers"))


OVERVIEW_HIGHWAYS = ("motorway", "motorway_link", "trunk", "trunk_link", "primary", "primary_link", "secondary",
                     "secondary_link")


def overview_rows(lines: DataFrame) -> DataFrame:
    return lines.filter(
        F.col("highway").isin(*OVERVIEW_HIGHWAYS) | F.map_contains_key("tags", F.lit("railway"))
        | (F.coalesce(S.tag("boundary") == "administrative", F.lit(False))))


def overview_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview layer shown as all roads: major highways, railways, administrative
    boundaries. Published as a table."""
    lines = L.read_layer(spark, data_dir, "line")
    return store.publish(overview_rows(lines).select("fid", "osm_id", "highway", "name", "tags", "way"), "overview_roads")


def export_overview_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview layer as GeoJSON features in lon/lat, one per line of text."""
    lines = overview_rows(L.read_layer(spark, data_dir, "line"))
    feats = L.geojson_features(lines, "fid", ["fid", "osm_id", "highway", "name", "tags"], F.col("way.kind"))
    L.write_features(feats, store.table_path(spark, "overview_geojson"))
    return feats


def cluster_layer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line layer written clustered by 1 km Web Mercator cells with box columns."""
    lines = L.read_layer(spark, data_dir, "line")
    out = L.cluster_layer(lines, store.table_path(spark, "osm_line_clustered"), 1000.0)
    return out.select("fid", "cell_x", "cell_y", "xmin", "ymin", "xmax", "ymax")


# ---------------------------------------------------------------- raw elements

def load_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current usable nodes, published; unusable coordinates are quarantined with a reason."""
    good, bad = O.load_nodes(spark, _path(data_dir, "osm_nodes"))
    store.publish(bad, "nodes_quarantine")
    return store.publish(good, "nodes")


def load_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drawable ways, published; ways with fewer than two distinct nodes are quarantined."""
    good, bad = O.load_ways(spark, _path(data_dir, "osm_ways"))
    store.publish(bad, "ways_quarantine")
    return store.publish(good, "ways")


def load_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current relations with members, published; empty relations are quarantined."""
    good, bad = O.load_relations(spark, _path(data_dir, "osm_relations"))
    store.publish(bad, "relations_quarantine")
    return store.publish(good, "relations")


def node_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node ids stored in more than one row, with versions and copies."""
    return O.node_id_violations(spark, _path(data_dir, "osm_nodes"))


def missing_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way positions that refer to a node absent from the current node set."""
    ways, _ = O.load_ways(spark, _path(data_dir, "osm_ways"), tags=False, state=["id"])
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"), tags=False, state=["id"])
    return O.missing_way_nodes(ways, nodes)


def incomplete_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation members that refer to an absent node, way or relation."""
    only_ids = {"tags": False, "state": ["id"]}
    rels, _ = O.load_relations(spark, _path(data_dir, "osm_relations"), **only_ids)
    ways, _ = O.load_ways(spark, _path(data_dir, "osm_ways"), **only_ids)
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"), **only_ids)
    return O.incomplete_relations(rels, ways, nodes)


def nodes_to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current node projected to Web Mercator metres."""
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"), tags=False, state=["id"])
    x, y = P.lonlat_to_mercator(F.col("lon"), F.col("lat"))
    return nodes.select("id", x.alias("x"), y.alias("y"))


# ---------------------------------------------------------------- layers built from elements

def _current(spark: SparkSession, data_dir: str):
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"), tags=False, state=["id"])
    ways, _ = O.load_ways(spark, _path(data_dir, "osm_ways"), state=["id"])
    return nodes, ways


def promote_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged current nodes with the well-known tags moved to columns."""
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"))
    return B.promote_tags(nodes)


def node_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point layer from current nodes with meaningful tags, published."""
    nodes, _ = O.load_nodes(spark, _path(data_dir, "osm_nodes"))
    return store.publish(B.node_points(nodes), "node_points")


def way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line layer from current ways that are not areas, with metric length; published."""
    nodes, ways = _current(spark, data_dir)
    out = store.publish(B.way_lines(ways, nodes), "way_lines")
    return out.select("osm_id", "highway", "name", "tags", "n_points", "length_m")


def way_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area layer from closed current ways tagged as areas, with metric area; published."""
    nodes, ways = _current(spark, data_dir)
    out = store.publish(B.way_polygons(ways, nodes), "way_polygons")
    return out.select("osm_id", "amenity", "leisure", "building", "name", "tags", "n_points", "area_m2")


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route relations as multi-part lines of their resolvable way members."""
    nodes, ways = _current(spark, data_dir)
    rels, _ = O.load_relations(spark, _path(data_dir, "osm_relations"))
    return B.route_lines(rels, ways, nodes).select("osm_id", "route", "name", "n_parts", "length_m")


def route_lines_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route relations as GeoJSON multi-lines in lon/lat, also written one per line of text."""
    nodes, ways = _current(spark, data_dir)
    rels, _ = O.load_relations(spark, _path(data_dir, "osm_relations"))
    feats = store.checkpoint(L.geojson_features(B.route_lines(rels, ways, nodes), "osm_id", ["osm_id", "route", "name"], "MultiLineString"), "route-features")
    L.write_features(feats, store.table_path(spark, "route_lines_geojson"))
    return feats


def multipolygon_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area features from multipolygon relations, their member ways stitched into rings
    with holes, with the metric area; published as a layer."""
    nodes, ways = _current(spark, data_dir)
    rels, _ = O.load_relations(spark, _path(data_dir, "osm_relations"))
    out = store.publish(B.multipolygon_areas(rels, ways, nodes), "multipolygon_areas")
    return out.select("osm_id", "amenity", "leisure", "building", "name", "tags", "n_outer", "n_inner", "area_m2")


def layer_geometry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored layer rows whose geometry breaks the layer's shape rules, with the first
    failing rule. The failing rows themselves are set aside in one quarantine table per
    layer, so the analysis can read only valid rows."""
    out = None
    for layer in ("point", "line", "polygon"):
        _, bad = V.split_valid(L.read_layer(spark, data_dir, layer), layer)
        bad = store.publish(bad, f"{L.LAYERS[layer]}_quarantine")
        v = bad.select(F.lit(layer).alias("layer"), "fid", "problem")
        out = v if out is None else out.unionByName(v)
    return out


# ---------------------------------------------------------------- the analysis and its reports

def _analysis(spark: SparkSession, data_dir: str, rules: R.Rules = R.DOCUMENTED):
    return A.analyse(*_layers(spark, data_dir), rules)


def eligible_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis under the documented rules, published as the result table. The
    intermediate tables it stored are removed once the result is written."""
    with store.scratch(spark):
        return A.publish_result(_analysis(spark, data_dir).result, "eligible_roads")


def eligible_roads_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis as the original statement computes it, published; intermediate
    tables are removed once the result is written."""
    with store.scratch(spark):
        return A.publish_result(_analysis(spark, data_dir, R.AS_WRITTEN).result, "eligible_roads_as_written")


def mask_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible road cut to the gap-closed zone mask, as intervals along the road."""
    st = _analysis(spark, data_dir).stretches
    return I.number(st, ["road_fid"]).select("road_fid", "seq", "m_from", "m_to")


def candidate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road cut to the mask: anchored to a segment, near a social or a housing segment."""
    return _analysis(spark, data_dir).flags.select("road_fid", "near_social", "near_noise", "anchored")


DISPLAY = {
    # category: (label, colour) as the map legend shows them
    "residential": ("Residential (automatic candidate)", "#1f78b4"),
    "social": ("Social facilities (school / kindergarten / hospital / playground / crossing)", "#33a02c"),
    "noise": ("Noise protection (residential buildings)", "#ff7f00"),
    "gapfill": ("Gap filling (distance < 500 m)", "#6a3d9a"),
}
OTHER_COLOUR = "#ef4444"


def display_columns(df: DataFrame) -> DataFrame:
    """Map display name, category, legend label and colour of result rows."""
    cat = F.coalesce(F.nullif(F.col("category"), F.lit("")), F.lit("unknown"))
    label, colour = F.when(F.lit(False), F.lit(None)), F.when(F.lit(False), F.lit(None))
    for k, (lab, col) in DISPLAY.items():
        label = label.when(cat == k, F.lit(lab))
        colour = colour.when(cat == k, F.lit(col))
    return df.select(
        "id",
        F.coalesce(F.nullif(F.col("name"), F.lit("")), F.lit("Unnamed road")).alias("display_name"),
        cat.alias("category"),
        label.otherwise(cat).alias("label"),
        colour.otherwise(F.lit(OTHER_COLOUR)).alias("colour"),
        F.coalesce(F.col("justification"), F.lit("")).alias("justification"),
    )


def display_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map's display name, category label and colour for each result road."""
    return display_columns(_analysis(spark, data_dir).result)


def eligible_length_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible roads and their total eligible length per reason."""
    res = _analysis(spark, data_dir).result
    return res.groupBy("justification", "category").agg(F.count(F.lit(1)).alias("roads"),
                                                        F.sum("length_m").alias("length_m"))


def export_result_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result table as GeoJSON features in lon/lat, one per line of text."""
    res = _analysis(spark, data_dir).result
    feats = L.geojson_features(res, "id", ["id", "osm_id", "name", "highway", "justification", "category"],
                               "MultiLineString", "geom.parts")
    L.write_features(feats, store.table_path(spark, "eligible_roads_geojson"))
    return feats


WINDOW_SHIFT_M = 1.0e7


def analysis_by_window(spark: SparkSession, data_dir: str) -> tuple[A.Analysis, dict[str, DataFrame]]:
    """One analysis that treats every window on its own, and the layers it reads.

    Each window gets copies of the features whose boxes overlap it, under a ``fid`` of their
    own (``source_fid`` is the stored one) and shifted far apart in metric x. So copies in
    different windows never meet, while distances within a window are unchanged."""
    wf = window_features(spark, data_dir)
    scoped = {}
    for layer, rows in zip(L.LAYERS, _layers(spark, data_dir)):
        copies = rows.withColumnRenamed("fid", "source_fid").join(
            wf.filter(F.col("layer") == layer).select("window_id", F.col("fid").alias("source_fid")), "source_fid")
        scoped[layer] = store.checkpoint(copies.withColumn("fid", F.monotonically_increasing_id()).withColumn(
            "scope_dx", F.col("window_id").cast("double") * F.lit(WINDOW_SHIFT_M)), f"windows-{layer}")
    return A.analyse(*scoped.values(), R.DOCUMENTED), scoped


def eligible_roads_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented analysis run separately for every analysis window, each on the
    features whose boxes overlap the window (triggers just outside are ignored).

    Rows are numbered once over all windows; a window's ids start after those before it."""
    run, scoped = analysis_by_window(spark, data_dir)
    res = run.result.join(scoped["line"].select("fid", "window_id", "source_fid"), "fid").drop("fid", "id")
    res = ID.assign_ids(res.withColumnRenamed("source_fid", "fid"), ["window_id", "osm_id", "fid"])
    first = res.groupBy("window_id").agg((F.min("id") - 1).alias("before"))
    return res.join(first, "window_id").withColumn("id", F.col("id") - F.col("before")).select("window_id", *A.RESULT_COLUMNS)


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible roads grouped into connected protection areas: roads whose grown zones
    would merge when gaps are closed."""
    a = _analysis(spark, data_dir)
    return Z.zone_components(a.segments, a.redges, a.rules)


def named_street_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street pieces joined into continuous named streets through shared end points."""
    return Z.named_street_chains(L.read_layer(spark, data_dir, "line"))


def buffer_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trigger's protection zone drawn as a polygon in metric coordinates, with its area."""
    t = S.distinct_triggers(S.trigger_objects(*_layers(spark, data_dir)))
    return RG.buffer_outlines(t, 9.0, 16)


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output table and progress of a stream. Each input folder has its own, so one stream
    never resumes from the progress of another."""
    own = f"{name}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return store.table_path(spark, f"{own}/table"), store.table_path(spark, f"{own}/progress")


def speed_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speed tags classified continuously as line rows arrive."""
    out, ck = _stream_dirs(spark, "speed_classify_stream", data_dir)
    return ST.speed_classify_stream(spark, _path(data_dir, "osm_line"), out, ck)


def trigger_objects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger rows emitted continuously as layer rows arrive."""
    out, ck = _stream_dirs(spark, "trigger_objects_stream", data_dir)
    paths = {k: _path(data_dir, v) for k, v in L.LAYERS.items()}
    return ST.trigger_objects_stream(spark, paths, out, ck)


def node_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point layer kept current while node rows stream in."""
    out, ck = _stream_dirs(spark, "node_points_stream", data_dir)
    return ST.node_points_stream(spark, _path(data_dir, "osm_nodes"), out, ck)


def _with_session_settings(fn):
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        tune(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


# Every public job applies the recommended session settings before planning.
for _name, _fn in list(globals().items()):
    if (not _name.startswith("_") and inspect.isfunction(_fn) and _fn.__module__ == __name__
            and list(inspect.signature(_fn).parameters)[:2] == ["spark", "data_dir"]):
        globals()[_name] = _with_session_settings(_fn)
