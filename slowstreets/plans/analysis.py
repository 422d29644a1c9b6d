"""The eligibility analysis end to end: road stretches that qualify for a 30 km/h limit.

Steps, as DataFrame jobs over whole layers (all lengths and distances in EPSG:25832):

1. candidate roads by class and speed tag;
2. trigger features (facilities, zebra crossings, homes) with their protection radius;
3. trigger segments: for each road and trigger, the stretches of road inside the radius;
4. zones: segments grown by 150 m, plus residential roads;
5. the gap-closing mask: zones grown by 250 m, merged and shrunk by 250 m;
6. each road cut to the mask (and, under the documented rules, joined across gaps under
   500 m along the road);
7. anchoring: a stretch must lie near a segment or share its street name, which drops
   parallel roads that only the mask reaches;
8. the reason of each kept road, its geometry in EPSG:3857 and a dense id.

The two presets of ``rules`` switch between the documented behaviour and the original
statement's. Intermediate tables that several later steps read are checkpointed in the
cluster's checkpoint folder, which also bounds recomputation after a lost executor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import geometry as G
from ..operators import ids as ID
from ..operators import intervals as I
from ..operators import proximity as X
from ..operators import regions as RG
from ..operators import select as S
from ..operators.grid import box_join, segment_box
from ..sources import store

RESULT_COLUMNS = ["id", "fid", "osm_id", "name", "highway", "justification", "category", "length_m", "geom"]


class Analysis:
    """The analysis steps as lazily built tables.

    Each table is planned on first use, and those that several later steps read are then
    stored in the checkpoint folder once, so a job asking only for the trigger segments
    never computes the mask."""

    def __init__(self, points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: R.Rules,
                 materialise: bool = True):
        self.rules = rules
        self._points, self._lines, self._polygons = points, lines, polygons
        self._keep = store.checkpoint if materialise else (lambda d, *_: d)

    @cached_property
    def roads(self) -> DataFrame:
        return S.candidate_roads(self._lines, self.rules)

    @cached_property
    def redges(self) -> DataFrame:
        return self._keep(X.road_edges(self.roads, self.rules.utm_lon0, with_mercator=True), "road-edges")

    @cached_property
    def segments(self) -> DataFrame:
        r = self.rules
        triggers = S.distinct_triggers(S.trigger_objects(self._points, self._lines, self._polygons, r))
        main_edges = self.redges.filter(F.col("road_highway").isin(*r.pairing_classes))
        con = X.contacts(None, triggers, r.utm_lon0, r.grid_cell_m, redges=main_edges)
        return self._keep(X.segments_from_contacts(con), "segments")

    @cached_property
    def caps(self) -> DataFrame:
        return self._keep(zone_caps(self.segments, self.redges, self.rules), "zone-capsules")

    @cached_property
    def stretches(self) -> DataFrame:
        r = self.rules
        # Grown zones are up to 800 m wide: in smaller cells, each would be shuffled in many copies.
        shrunk = RG.mask_stretches(self.redges, self.caps, r.closing_m, r.arc_segments, r.grid_cell_m * 4)
        # Closing gaps never takes away from the zones themselves: residential roads and what
        # lies in a grown segment stay whole, also where the zones' drawn rim dips inside.
        own = RG.zone_stretches(self.redges, self.caps, r.closing_m, r.grid_cell_m * 2).unionByName(
            self.redges.filter(F.col("road_highway") == "residential").select(
                "road_fid", "part", F.col("m0").alias("m_from"), (F.col("m0") + F.col("len")).alias("m_to")))
        whole = I.merge(shrunk.unionByName(own), ["road_fid", "part"])
        return self._keep(whole.filter(F.col("m_to") - F.col("m_from") >= RG.SHORTEST_M), "mask-stretches")

    @cached_property
    def kept(self) -> DataFrame:
        r = self.rules
        if r.bridge_gap_m is None:
            return self.stretches
        return self._keep(I.merge(self.stretches, ["road_fid", "part"], gap=r.bridge_gap_m, bridge_below=True),
                          "kept-stretches")

    @cached_property
    def flags(self) -> DataFrame:
        flagger = _flags_documented if self.rules.typed_reasons else _flags_as_written
        # The result reads them twice, and planning it together with their joins takes much of the driver's memory.
        return self._keep(flagger(self.kept, self.segments, self.redges, self.roads, self.rules), "flags")

    @cached_property
    def result(self) -> DataFrame:
        return _result(self.roads, self.redges, self.kept, self.flags, self.rules)


def zone_caps(segments: DataFrame, redges: DataFrame, rules: R.Rules) -> DataFrame:
    """Capsules of the grown zones: merged segment pieces with radius growth + closing, and
    residential road edges with radius closing."""
    merged = I.merge(segments.select("road_fid", "part", "m_from", "m_to"), ["road_fid", "part"])
    pieces = RG.clip_edges(merged, redges, [])
    seg_caps = RG.capsules(pieces, rules.zone_growth_m + rules.closing_m)
    res = redges.filter(F.col("road_highway") == "residential").select(
        F.col("x0").alias("sx0"), F.col("y0").alias("sy0"), F.col("x1").alias("sx1"), F.col("y1").alias("sy1"))
    return seg_caps.unionByName(RG.capsules(res, rules.closing_m))


def _flags_documented(kept: DataFrame, segments: DataFrame, redges: DataFrame, roads: DataFrame,
                      rules: R.Rules) -> DataFrame:
    """near_social, near_noise and anchored per road with kept stretches."""
    kp = RG.clip_edges(kept, redges, [])
    kp = kp.join(roads.select(F.col("fid").alias("road_fid"), F.col("name").alias("road_name")), "road_fid")
    kp = kp.select("road_fid", "road_name", "sx0", "sy0", "sx1", "sy1")
    seg = I.merge(segments.select("road_fid", "part", "type", "trigger_road_name", "m_from", "m_to"),
                  ["road_fid", "part", "type", "trigger_road_name"])
    sp = RG.clip_edges(seg, redges, ["type", "trigger_road_name"]).select(
        "type", "trigger_road_name", F.col("sx0").alias("qx0"), F.col("sy0").alias("qy0"),
        F.col("sx1").alias("qx1"), F.col("sy1").alias("qy1"))
    reach = max(rules.social_radius_m, rules.noise_radius_m, rules.anchor_distance_m)
    a, q = ("sx0", "sy0", "sx1", "sy1"), ("qx0", "qy0", "qx1", "qy1")
    near = box_join(kp, sp, segment_box(*a), segment_box(*q, reach), rules.grid_cell_m)
    near = G.fence(G.with_segment_distance(near, a, q, "d").select("road_fid", "type", "d"), ["d"])
    near = near.select(
        "road_fid",
        ((F.col("type") == R.SOCIAL) & (F.col("d") <= rules.social_radius_m)).alias("near_social"),
        ((F.col("type") == R.NOISE) & (F.col("d") <= rules.noise_radius_m)).alias("near_noise"),
        (F.col("d") <= rules.anchor_distance_m).alias("anchored"),
    )
    named_reach = rules.name_match_m
    spn = sp.filter(F.col("trigger_road_name").isNotNull()).drop("type")
    # Cells as wide as the boxes: each segment is copied to a few of them, and names keep the pairs few.
    named = box_join(kp.filter(F.col("road_name").isNotNull()), spn, segment_box(*a), segment_box(*q, named_reach),
                     max(rules.grid_cell_m, 2.5 * named_reach), on=[("road_name", "trigger_road_name")])
    named = G.fence(G.with_segment_distance(named, a, q, "d").select("road_fid", "d"), ["d"])
    named = named.filter(F.col("d") <= named_reach).select(
        "road_fid", F.lit(False).alias("near_social"), F.lit(False).alias("near_noise"), F.lit(True).alias("anchored"))
    per_road = near.unionByName(named).groupBy("road_fid").agg(
        F.bool_or("near_social").alias("near_social"), F.bool_or("near_noise").alias("near_noise"),
        F.bool_or("anchored").alias("anchored"))
    base = kept.select("road_fid").distinct().join(
        roads.select(F.col("fid").alias("road_fid"), "highway"), "road_fid")
    out = base.join(per_road, "road_fid", "left")
    return out.select(
        "road_fid",
        F.coalesce("near_social", F.lit(False)).alias("near_social"),
        F.coalesce("near_noise", F.lit(False)).alias("near_noise"),
        (F.coalesce("anchored", F.lit(False)) | (F.col("highway") == "residential")).alias("anchored"),
    )


def _flags_as_written(kept: DataFrame, segments: DataFrame, redges: DataFrame, roads: DataFrame,
                      rules: R.Rules) -> DataFrame:
    """The original anchoring test: a segment whose box overlaps the box of the road's kept
    stretches is within 1 m of them or carries the road's non-null name. The original
    reason tests compare type names that never occur, so the near flags stay false."""
    kp = RG.clip_edges(kept, redges, [])
    kp = kp.join(roads.select(F.col("fid").alias("road_fid"), F.col("name").alias("road_name")), "road_fid")
    kbox = kp.groupBy("road_fid", "road_name").agg(
        F.min(F.least("sx0", "sx1")).alias("kxmin"), F.min(F.least("sy0", "sy1")).alias("kymin"),
        F.max(F.greatest("sx0", "sx1")).alias("kxmax"), F.max(F.greatest("sy0", "sy1")).alias("kymax"))
    pair = ["seg_road", "trigger_layer", "trigger_fid", "type"]
    sp = RG.clip_edges(segments.withColumn("seg_road", F.col("road_fid")), redges,
                       ["seg_road", "trigger_layer", "trigger_fid", "type", "trigger_road_name"])
    sbox = sp.groupBy(*pair, "trigger_road_name").agg(
        F.min(F.least("sx0", "sx1")).alias("qxmin"), F.min(F.least("sy0", "sy1")).alias("qymin"),
        F.max(F.greatest("sx0", "sx1")).alias("qxmax"), F.max(F.greatest("sy0", "sy1")).alias("qymax"))
    guarded = box_join(kbox, sbox, ("kxmin", "kymin", "kxmax", "kymax"), ("qxmin", "qymin", "qxmax", "qymax"),
                       rules.grid_cell_m)
    by_name = guarded.filter(F.col("road_name").isNotNull() & (F.col("road_name") == F.col("trigger_road_name"))).select(
        "road_fid")
    d = rules.anchor_distance_m
    ke = kp.select("road_fid", "sx0", "sy0", "sx1", "sy1")
    se = sp.select(*pair, F.col("sx0").alias("qx0"), F.col("sy0").alias("qy0"), F.col("sx1").alias("qx1"),
                   F.col("sy1").alias("qy1"))
    a, q = ("sx0", "sy0", "sx1", "sy1"), ("qx0", "qy0", "qx1", "qy1")
    close = box_join(ke, se, segment_box(*a), segment_box(*q, d), rules.grid_cell_m)
    close = G.fence(G.with_segment_distance(close, a, q, "d")
                    .select("road_fid", *pair, "d"), ["d"]).filter(F.col("d") <= d)
    by_distance = close.select("road_fid", *pair).distinct().join(
        guarded.select("road_fid", *pair), ["road_fid", *pair], "left_semi").select("road_fid")
    anchored = by_name.unionByName(by_distance).distinct().withColumn("a", F.lit(True))
    base = kept.select("road_fid").distinct().join(roads.select(F.col("fid").alias("road_fid"), "highway"), "road_fid")
    out = base.join(anchored, "road_fid", "left")
    return out.select("road_fid", F.lit(False).alias("near_social"), F.lit(False).alias("near_noise"),
                      (F.coalesce("a", F.lit(False)) | (F.col("highway") == "residential")).alias("anchored"))


def stretch_geometry(kept: DataFrame, redges: DataFrame) -> DataFrame:
    """Each road's kept stretches as one multi-line in EPSG:3857: (road_fid, parts, length_m).

    Stretch ends are interpolated on the stored edges at the same fraction as in metric
    coordinates; inner vertices are the stored ones."""
    iv = I.number(kept, ["road_fid"], name="sseq")
    sub = RG.clip_edges(iv, redges, ["sseq"], with_mercator=True)
    pts = sub.groupBy("road_fid", "sseq", "m_from", "m_to").agg(
        F.array_sort(F.collect_list(F.struct("k", "smx0", "smy0", "smx1", "smy1"))).alias("es"))
    line = F.concat(
        F.array(F.struct(F.col("es")[0]["smx0"].alias("x"), F.col("es")[0]["smy0"].alias("y"))),
        F.transform("es", lambda e: F.struct(e["smx1"].alias("x"), e["smy1"].alias("y"))),
    )
    per = pts.select("road_fid", "sseq", "m_from", "m_to", line.alias("line"))
    return per.groupBy("road_fid").agg(
        F.array_sort(F.collect_list(F.struct("sseq", "line"))).alias("ls"),
        F.sum(F.col("m_to") - F.col("m_from")).alias("length_m"),
    ).select("road_fid", F.transform("ls", lambda s: s["line"]).alias("parts"), "length_m")


def analyse(points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: R.Rules = R.DOCUMENTED,
            materialise: bool = True) -> Analysis:
    """The analysis over three layers. With materialise, tables read by several later steps
    are checkpointed when first built."""
    return Analysis(points, lines, polygons, rules, materialise)


def _reason(rules: R.Rules):
    res = F.col("highway") == "residential"
    if not rules.typed_reasons:
        just = F.when(res, F.lit("Noise protection")).otherwise(F.lit("Gap filling / Zone expansion"))
        return just, F.lit(None).cast("string")
    just = (F.when(res, F.lit("Noise protection")).when(F.col("near_social"), F.lit("Social facilities"))
            .when(F.col("near_noise"), F.lit("Noise protection")).otherwise(F.lit("Gap filling / Zone expansion")))
    cat = (F.when(res, F.lit("residential")).when(F.col("near_social"), F.lit("social"))
           .when(F.col("near_noise"), F.lit("noise")).otherwise(F.lit("gapfill")))
    return just, cat


def _result(roads: DataFrame, redges: DataFrame, kept: DataFrame, flags: DataFrame, rules: R.Rules) -> DataFrame:
    attrs = roads.select(F.col("fid").alias("road_fid"), "osm_id", "name", "highway", "way")
    anchored = flags.filter("anchored")
    if rules.residential_whole:
        cut = kept.join(anchored.select("road_fid"), "road_fid", "left_semi").join(
            attrs.filter(F.col("highway") != "residential").select("road_fid"), "road_fid", "left_semi")
    else:
        cut = kept.join(anchored.select("road_fid"), "road_fid", "left_semi")
    geo = stretch_geometry(cut, redges)
    rows = geo.join(attrs.drop("way"), "road_fid").join(flags, "road_fid", "left")
    rows = rows.select("road_fid", "osm_id", "name", "highway", "near_social", "near_noise", "length_m",
                       F.struct(F.lit("MultiLineString").alias("kind"), F.lit(3857).alias("srid"),
                                F.col("parts").alias("parts")).alias("geom"))
    if rules.residential_whole:
        whole = attrs.filter(F.col("highway") == "residential").join(
            redges.groupBy("road_fid").agg(F.sum("len").alias("length_m")), "road_fid", "left")
        whole = whole.select("road_fid", "osm_id", "name", "highway", F.lit(False).alias("near_social"),
                             F.lit(False).alias("near_noise"), F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
                             F.struct(F.lit("MultiLineString").alias("kind"), F.lit(3857).alias("srid"),
                                      F.col("way.parts").alias("parts")).alias("geom"))
        rows = rows.unionByName(whole)
    just, cat = _reason(rules)
    rows = rows.select(F.col("road_fid").alias("fid"), "osm_id", "name", "highway", just.alias("justification"),
                       cat.alias("category"), "length_m", "geom")
    return ID.assign_ids(rows, ["osm_id", "fid"]).select(RESULT_COLUMNS)


def publish_result(result: DataFrame, name: str) -> DataFrame:
    """Verify the key of the new result, then replace the stored table as a whole."""
    new = store.checkpoint(result, "result")
    ID.check_key(new, ["id"])
    return store.publish(new, name)
