"""What changed between two imports of the map, and which edits can have caused it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules as R
from ..operators import proximity as X
from ..operators import select as S
from ..session import tune
from ..sources import layers as L
from ..sources import store
from .reports import eligible_roads_change

#: The farthest that an edit can act on a road's eligibility.
REACH_M = 700.0


def compared_features(points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """What the analysis reads of each feature: layer, osm_id, kind ('road' or a trigger type),
    its course, and a digest of all values that count."""
    digest = lambda *columns: F.sha2(F.to_json(F.struct(*columns)), 256).alias("digest")
    roads = S.speed_classify(S.road_class_filter(lines)).select(
        F.lit("line").alias("layer"), "osm_id", F.lit("road").alias("kind"), "way", digest("highway", "name", "eligible", "way"))
    triggers = S.trigger_objects(points, lines, polygons, rules).select("layer", "osm_id", F.col("type").alias("kind"), "way", digest("way"))
    return roads.unionByName(triggers)


def map_edits(features: DataFrame) -> DataFrame:
    """Features (with ``later``, the import they come from) whose sets of distinct values differ:
    layer, osm_id, kind, and edit: 'added', 'removed' or 'changed'."""
    key = ["layer", "osm_id", "kind"]
    values = features.groupBy(*key, "digest").agg(F.bool_or(~F.col("later")).alias("old"), F.bool_or("later").alias("new"))
    found = values.groupBy(*key).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    edit = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return found.filter("differs").select(*key, edit.alias("edit"))


def edits_near_roads(changed: DataFrame, features: DataFrame, rules: R.Rules = R.DOCUMENTED, reach_m: float = REACH_M) -> DataFrame:
    """Each changed road (osm_id, change) with every edit within ``reach_m`` of it, and the smallest
    distance between any two of their courses, old or new."""
    edits = store.checkpoint(map_edits(features), "edits")
    key = ["layer", "osm_id", "kind"]
    # Features are numbered anew by each import, so both sides go by osm_id.
    roads = features.filter("kind = 'road'").join(changed, "osm_id", "left_semi").select(
        F.col("osm_id").alias("fid"), "osm_id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("highway"), "way")
    edited = features.join(edits, key, "left_semi").select(
        "layer", F.col("osm_id").alias("fid"), F.col("kind").alias("type"), F.lit(float(reach_m)).alias("radius_m"), "way")
    near = X.pairs_from_contacts(X.contacts(roads.distinct(), edited.distinct(), rules.utm_lon0, reach_m)).select(
        F.col("road_osm_id").alias("road"), F.col("trigger_layer").alias("layer"), F.col("trigger_fid").alias("osm_id"), F.col("type").alias("kind"), "distance_m")
    return near.join(edits, key).withColumnRenamed("osm_id", "edit_osm_id").join(
        changed.select(F.col("osm_id").alias("road"), "change"), "road").select(
        F.col("road").alias("osm_id"), "change", "layer", "edit_osm_id", "kind", "edit", "distance_m")


def eligibility_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road whose eligibility or reason changed since the earlier import, with the map edits
    near enough to have caused it."""
    tune(spark)
    with store.scratch(spark):
        changed = store.checkpoint(eligible_roads_change(spark, data_dir).select("osm_id", "change"), "changed")
        before, after = (compared_features(*L.read_layers(spark, data_dir, suffix)).withColumn("later", F.lit(later))
                         for suffix, later in (("_before", False), ("", True)))
        features = store.checkpoint(before.unionByName(after), "compared-features")
        return store.publish(edits_near_roads(changed, features), "eligibility_change_causes")
