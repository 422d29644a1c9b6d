"""Plans that must hold when tables outgrow one machine."""

import re

from pyspark.sql import functions as F

from slowstreets import rules as R
from slowstreets import session
from slowstreets.operators import regions as RG
from slowstreets.operators.grid import box_join, segment_box
from slowstreets.plans import analysis as A
from slowstreets.plans import web
from slowstreets.sources import store

from .scenes import layers, road, zebra


def _caps(spark, n=60):
    at = lambda k, m: (F.col("id") * k % m).cast("double")
    pieces = spark.range(n).select(at(197, 1500).alias("sx0"), at(331, 1100).alias("sy0"), (at(197, 1500) + at(71, 90)).alias("sx1"), at(331, 1100).alias("sy1"))
    return store.checkpoint(RG.capsules(pieces, 250.0), "caps")


def test_rim_edges_are_those_that_leave_the_covered_cells(spark):
    caps = _caps(spark)
    for covered in (RG.covered_cells(caps), RG.covered_cells(caps.limit(0))):
        want = RG.drop_covered(RG.outline_edges(caps, 12), ["cap_id", "j"], ("ax", "ay", "bx", "by"), covered)
        found = RG.rim_edges(caps, 12, covered)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select(found.columns).collect()))
        assert want.count() > 0


def test_covered_outline_edges_are_dropped_before_any_shuffle(spark):
    caps = _caps(spark)
    covered = store.checkpoint(RG.covered_cells(caps), "covered")
    plan = RG.rim_edges(caps, 12, covered)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("exists(sequence(")]  # from the result down to the test of the edges
    assert "Join" not in above and above.count("Aggregate") == 1


def test_a_side_copied_to_many_cells_is_not_broadcast_on_a_guess(spark):
    session.tune(spark)
    rows = store.checkpoint(spark.range(50).select(*(F.col("id").cast("double").alias(c) for c in ("x0", "y0", "x1", "y1"))), "boxes")
    other = rows.select(*(F.col(c).alias("o" + c) for c in rows.columns))
    pairs = box_join(rows, other, tuple(rows.columns), tuple(other.columns), 0.1)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_boxes_are_not_shuffled_beside_their_segments(spark):
    at = lambda k: (F.col("id") * k % 97).cast("double")
    rows = store.checkpoint(spark.range(80).select("id", at(13).alias("x0"), at(29).alias("y0"), at(41).alias("x1"), at(7).alias("y1")), "segments")
    other = rows.select(*(F.col(c).alias("o" + c) for c in rows.columns))
    pairs = box_join(rows, other, segment_box("x0", "y0", "x1", "y1"), segment_box("ox0", "oy0", "ox1", "oy1", 3.0), 20.0)
    join = pairs._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().apply(0)
    assert [join.children().apply(i).output().size() for i in (0, 1)] == [7, 7]  # the segment, its id and its cell
    sides = [(r.id, *(f(r.x0, r.x1) for f in (min, max)), *(f(r.y0, r.y1) for f in (min, max))) for r in rows.collect()]
    want = [(a[0], b[0]) for a in sides for b in sides if a[1] <= b[2] + 3 and b[1] - 3 <= a[2] and a[3] <= b[4] + 3 and b[3] - 3 <= a[4]]
    assert sorted((r.id, r.oid) for r in pairs.select("id", "oid").collect()) == sorted(want)


def test_a_chosen_broadcast_limit_is_kept(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "2m")
    session.tune(own)
    assert own.conf.get("spark.sql.autoBroadcastJoinThreshold") == "2m"
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_capsules_of_one_square_share_a_partition(spark):
    at = lambda k, m: (F.col("id") * k % m).cast("double")
    pieces = spark.range(400).select(at(197, 9000).alias("sx0"), at(331, 7000).alias("sy0"), (at(197, 9000) + 50).alias("sx1"), at(331, 7000).alias("sy1"))
    squares = RG.capsules(pieces.union(pieces), 250.0).select(
        F.floor(F.col("x0") / RG.SQUARE_M).alias("sx"), F.floor(F.col("y0") / RG.SQUARE_M).alias("sy"), F.spark_partition_id().alias("at"))
    found = squares.groupBy("sx", "sy").agg(F.countDistinct("at").alias("parts"), F.count("*").alias("n")).collect()
    assert len(found) > 5 and {r.parts for r in found} == {1} and sum(r.n for r in found) == 400


def test_cover_is_looked_up_in_few_wide_blocks(spark):
    caps = _caps(spark)
    blocks = RG._covered_blocks(RG.covered_cells(caps))
    assert blocks.count() <= 4
    cells = {(r.cx * 64 + i, r.cy * 64 + k) for r in blocks.collect() for i in range(64) for k in range(64) if r.full[i] >> k & 1}
    assert cells == {tuple(r) for r in RG.covered_cells(caps).collect()}


def test_segments_are_copied_to_few_cells_to_find_roads_of_their_name(spark):
    wide, text = (lambda name: F.col("id").cast("double").alias(name)), (lambda name: F.col("id").cast("string").alias(name))
    stretch = [F.col("id").alias("road_fid"), F.lit(0).alias("part"), wide("m_from"), wide("m_to")]
    kept = store.checkpoint(spark.range(9).select(*stretch), "kept")
    segments = store.checkpoint(spark.range(9).select(*stretch, text("type"), text("trigger_road_name")), "segments")
    redges = store.checkpoint(spark.range(9).select(*stretch[:2], F.lit(0).alias("k"), *map(wide, ("x0", "y0", "x1", "y1", "m0", "len"))), "edges")
    roads = store.checkpoint(spark.range(9).select(F.col("id").alias("fid"), text("name"), text("highway")), "roads")
    plan = A._flags_documented(kept, segments, redges, roads, R.DOCUMENTED)._jdf.queryExecution().optimizedPlan().toString()
    cells = {float(width) for width in re.findall(r"- 400\.0\) / ([\d.]+)\)", plan)}
    assert cells and min(cells) >= 800  # a box reaches 400 m to each side


def test_roads_are_not_sent_to_every_tile_on_a_guess(spark):
    session.tune(spark)
    line = F.array(F.array(*(F.struct((F.col("id") * k).cast("double").alias("x"), F.lit(float(k)).alias("y")) for k in (1, 900))))
    roads = spark.range(20).select(F.col("id").alias("fid"), F.struct(line.alias("parts")).alias("geom"), F.col("id").alias("osm_id"),
                                   *(F.lit(name).alias(name) for name in web.ATTRIBUTES[1:]))
    tiles = web.result_tiles(store.checkpoint(roads, "roads"))
    assert "BroadcastHashJoin" not in tiles._jdf.queryExecution().executedPlan().toString()
    assert {r.fid for r in tiles.collect()} == set(range(20))


def test_the_result_is_planned_apart_from_its_flags_and_the_mask_from_its_rim(spark, monkeypatch):
    """One plan for all of it takes more of the driver's memory than the data ever does."""
    read, keep = {}, store.checkpoint

    def noted(df, name="stage"):
        read[name] = {re.sub(r"-[0-9a-f]{32}$", "", f.split("/")[-2]) for f in df.inputFiles()}
        return keep(df, name)
    monkeypatch.setattr(store, "checkpoint", noted)
    scene = layers(spark, [road(1, [(0, 0), (2000, 0)])], [zebra(1, 500)])
    result = A.analyse(*scene, R.DOCUMENTED.with_(utm_lon0=None)).result
    assert [r.fid for r in result.collect()] == [1]
    assert "segments" in read["flags"] and "flags" in read["numbered"] and "segments" not in read["numbered"]
    assert "rim-edges" in read["boundary"] and "boundary" in read["mask-stretches"] and "rim-edges" not in read["mask-stretches"]
