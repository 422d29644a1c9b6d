"""Row filters of the analysis: road classes, speed tags and the six trigger branches.

Tag tests are exact: case, white space and Unicode form all count, as map data is matched
by its literal values. Promoted columns are top-level, so their tests reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules as R


def tag(key: str) -> Column:
    """Value of a tag from the open map column, null when absent."""
    return F.try_element_at(F.col("tags"), F.lit(key))


def road_class_filter(lines: DataFrame, classes=R.ROAD_CLASSES) -> DataFrame:
    """Lines of the road classes considered for a lower limit, with their speed tag."""
    extra = [c for c in ("scope_dx",) if c in lines.columns]
    return lines.filter(F.col("highway").isin(*classes)).select(
        "fid", "osm_id", "highway", "name", tag("maxspeed").alias("maxspeed"), "way", *extra
    )


def speed_filter_as_written(roads: DataFrame) -> DataFrame:
    """The original speed test: NOT (maxspeed IN ('30', 'DE:zone:30')) under SQL null logic,
    which also drops roads without a speed tag."""
    return roads.filter(F.col("maxspeed").isNotNull() & ~F.col("maxspeed").isin(*R.AS_WRITTEN_SLOW_TAGS))


NUMERIC_SPEED = r"\A[0-9]+(\.[0-9]+)?\z"


def speed_classify(roads: DataFrame) -> DataFrame:
    """The documented speed rule: a road qualifies when it has no speed tag, a numeric speed
    above 30, or a non-numeric tag that is not one of the slow-zone codes."""
    ms = F.col("maxspeed")
    numeric = F.coalesce(ms.rlike(NUMERIC_SPEED), F.lit(False))
    speed = F.when(numeric, ms.cast("double"))
    eligible = (
        F.when(ms.isNull(), F.lit(True))
        .when(numeric, speed > 30)
        .otherwise(~ms.isin(*R.DOCUMENTED_SLOW_TAGS))
    )
    return roads.withColumn("speed_kmh", speed).withColumn("eligible", eligible)


def candidate_roads(lines: DataFrame, rules: R.Rules) -> DataFrame:
    """Roads the analysis may limit, under the preset's speed rule."""
    roads = road_class_filter(lines)
    if rules.speed_rule == "as_written":
        return speed_filter_as_written(roads)
    return speed_classify(roads).filter("eligible").drop("speed_kmh", "eligible")


def _facility(rules: R.Rules) -> Column:
    return (
        F.col("amenity").isin(*R.FACILITY_AMENITIES)
        | ((F.col("amenity") == "social_facility") & (tag("social_facility:for") == "senior"))
        | (F.col("leisure") == "playground")
    )


def _crossing() -> Column:
    return (F.col("highway") == "crossing") & ((tag("crossing") == "zebra") | (tag("crossing_ref") == "zebra"))


def _housing() -> Column:
    return F.col("building").isin(*R.HOUSING_BUILDINGS)


def _branches(df: DataFrame, layer: str, branches: list[tuple[Column, str, float]]) -> DataFrame:
    """One scan of a layer: each row explodes to the trigger branches it matches."""
    matched = F.filter(
        F.array(*[F.struct(cond.alias("m"), F.lit(t).alias("type"), F.lit(float(r)).alias("radius_m"))
                  for cond, t, r in branches]),
        lambda b: F.coalesce(b["m"], F.lit(False)),
    )
    extra = [c for c in ("scope_dx",) if c in df.columns]
    return (
        df.select("fid", "osm_id", "way", *extra, F.explode(matched).alias("b"))
        .select(F.lit(layer).alias("layer"), "fid", "osm_id", F.col("b.type").alias("type"),
                F.col("b.radius_m").alias("radius_m"), "way", *extra)
    )


def facility_triggers(points: DataFrame, polygons: DataFrame | None, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """Schools, kindergartens, care homes, hospitals, senior facilities and playgrounds.
    Without polygons, only the point branch."""
    b = [(_facility(rules), R.SOCIAL, rules.social_radius_m)]
    pts = _branches(points, "point", b)
    return pts if polygons is None else _branches(polygons, "polygon", b).unionByName(pts)


def crossing_triggers(points: DataFrame, lines: DataFrame, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """Zebra crossings, as points on streets or as short crossing lines."""
    b = [(_crossing(), R.SOCIAL, rules.social_radius_m)]
    return _branches(points, "point", b).unionByName(_branches(lines, "line", b))


def housing_triggers(points: DataFrame, polygons: DataFrame, rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """Residential buildings, as areas or as house points."""
    b = [(_housing(), R.NOISE, rules.noise_radius_m)]
    return _branches(polygons, "polygon", b).unionByName(_branches(points, "point", b))


def trigger_objects(points: DataFrame, lines: DataFrame, polygons: DataFrame,
                    rules: R.Rules = R.DOCUMENTED) -> DataFrame:
    """All six trigger branches stacked, one row per branch a feature matches, duplicates
    kept. Each layer is scanned once."""
    social, noise = rules.social_radius_m, rules.noise_radius_m
    pts = _branches(points, "point", [(_facility(rules), R.SOCIAL, social), (_crossing(), R.SOCIAL, social),
                                      (_housing(), R.NOISE, noise)])
    lns = _branches(lines, "line", [(_crossing(), R.SOCIAL, social)])
    pls = _branches(polygons, "polygon", [(_facility(rules), R.SOCIAL, social), (_housing(), R.NOISE, noise)])
    return pls.unionByName(pts).unionByName(lns)


def distinct_triggers(triggers: DataFrame) -> DataFrame:
    """Identical trigger rows once (a feature matching two branches of one type)."""
    return triggers.dropDuplicates(["layer", "fid", "type", "radius_m"])
