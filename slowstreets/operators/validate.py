"""Shape rules of stored layers, checked before analysis; failing rows are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"point": ("Point",), "line": ("LineString", "MultiLineString"), "polygon": ("Polygon", "MultiPolygon")}


def geometry_problem(layer: str) -> F.Column:
    """The first rule a row's ``way`` breaks, or null: srid, kind, empty, coordinates,
    short, open."""
    parts = F.col("way.parts")
    empty = parts.isNull() | (F.size(parts) == 0) | F.exists(parts, lambda p: p.isNull() | (F.size(p) == 0))
    bad_xy = F.exists(F.flatten(parts), lambda v: v.isNull() | v["x"].isNull() | v["y"].isNull() | F.isnan(v["x"])
                      | F.isnan(v["y"]) | (F.abs(v["x"]) == float("inf")) | (F.abs(v["y"]) == float("inf")))
    if layer == "point":
        short = F.exists(parts, lambda p: F.size(p) > 1)
    elif layer == "line":
        short = F.exists(parts, lambda p: F.size(F.array_distinct(p)) < 2)
    else:
        short = F.lit(False)
    if layer == "polygon":
        open_ring = F.exists(parts, lambda p: (F.size(p) < 4) | (F.element_at(p, 1) != F.element_at(p, -1)))
    else:
        open_ring = F.lit(False)
    return (
        F.when(F.col("way").isNull() | F.col("way.srid").isNull() | (F.col("way.srid") != 3857), F.lit("srid"))
        .when(~F.coalesce(F.col("way.kind").isin(*KINDS[layer]), F.lit(False)), F.lit("kind"))
        .when(empty, F.lit("empty"))
        .when(bad_xy, F.lit("coordinates"))
        .when(short, F.lit("short"))
        .when(open_ring, F.lit("open"))
    )


def violations(df: DataFrame, layer: str) -> DataFrame:
    """(layer, fid, problem) for every row that breaks a rule."""
    return df.select(F.lit(layer).alias("layer"), "fid", geometry_problem(layer).alias("problem")).filter(
        F.col("problem").isNotNull())


def split_valid(df: DataFrame, layer: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a problem column)."""
    flagged = df.withColumn("problem", geometry_problem(layer))
    return flagged.filter(F.col("problem").isNull()).drop("problem"), flagged.filter(F.col("problem").isNotNull())
