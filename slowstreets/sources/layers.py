"""Stored feature layers (points, lines, polygons in EPSG:3857) and their sinks.

Layers are Parquet tables with promoted tag columns, an open ``tags`` map and a ``way``
geometry struct. Window reads are cheap once a layer is written clustered by map cell with
box columns (``cluster_layer``): Parquet keeps min/max statistics per row group, so a box
filter skips unrelated files and row groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.projection import parts_to_lonlat

LAYERS = {"point": "osm_point", "line": "osm_line", "polygon": "osm_polygon"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, data_dir: str, layer: str, suffix: str = "") -> DataFrame:
    """A stored layer by its short name: point, line or polygon. Earlier imports are kept
    beside the current one under the same name with a suffix."""
    return read_table(spark, data_dir, LAYERS[layer] + suffix)


def read_layers(spark: SparkSession, data_dir: str, suffix: str = "") -> list[DataFrame]:
    """The point, line and polygon layers."""
    return [read_layer(spark, data_dir, layer, suffix) for layer in LAYERS]


def mercator_box(df: DataFrame, geom: str = "way") -> DataFrame:
    """Add xmin, ymin, xmax, ymax over all vertices of all parts, in the layer's units."""
    flat = f"flatten({geom}.parts)"
    return (
        df.withColumn("xmin", F.expr(f"array_min(transform({flat}, v -> v.x))"))
        .withColumn("ymin", F.expr(f"array_min(transform({flat}, v -> v.y))"))
        .withColumn("xmax", F.expr(f"array_max(transform({flat}, v -> v.x))"))
        .withColumn("ymax", F.expr(f"array_max(transform({flat}, v -> v.y))"))
    )


def cluster_layer(df: DataFrame, path: str, cell_m: float = 1000.0, files: int | None = None) -> DataFrame:
    """Write a layer with box columns, grouped by map cell and sorted within files.

    Range partitioning on the cell keeps neighbouring cells in the same files, and sorting
    within them tightens the row-group statistics that box filters prune with. Returns the
    written layer read back."""
    boxed = mercator_box(df)
    boxed = boxed.withColumn("cell_x", F.floor(F.col("xmin") / F.lit(cell_m))).withColumn(
        "cell_y", F.floor(F.col("ymin") / F.lit(cell_m)))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = boxed.repartitionByRange(n, "cell_y", "cell_x").sortWithinPartitions("cell_y", "cell_x", "xmin", "ymin")
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_window(spark: SparkSession, path: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Rows of a clustered layer whose box overlaps a window; the range tests on plain
    columns reach the scan as pushed filters."""
    return overlapping(spark.read.parquet(path), (xmin, ymin, xmax, ymax))


def overlapping(df: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Rows whose box columns overlap ``box`` (xmin, ymin, xmax, ymax), touching included."""
    xmin, ymin, xmax, ymax = map(F.lit, box)
    return df.filter((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))


TILE_M = 50_000.0


def write_tiles(df: DataFrame, path: str, tile_m: float = TILE_M) -> None:
    """Write a layer with box columns in one folder per map tile (tx, ty), so that a window
    reads only the folders near it.

    A feature lies in the tile of its lower left corner. Those longer than a tile go to a
    folder of their own, with null as tx and ty. Dense tiles are written by several tasks."""
    boxed = mercator_box(df)
    fits = (F.col("xmax") - F.col("xmin") <= tile_m) & (F.col("ymax") - F.col("ymin") <= tile_m)
    for c, low in (("tx", "xmin"), ("ty", "ymin")):
        boxed = boxed.withColumn(c, F.when(fits, F.floor(F.col(low) / F.lit(tile_m)).cast("int")))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boxed.repartitionByRange(n, "ty", "tx", "ymin", "xmin").sortWithinPartitions("ty", "tx", "ymin", "xmin").write.mode(
        "overwrite").partitionBy("ty", "tx").parquet(path)


def read_tiles(spark: SparkSession, path: str, schema: T.StructType, box: tuple[float, float, float, float],
               tile_m: float = TILE_M) -> DataFrame:
    """Rows of a tiled layer whose box overlaps ``box`` (xmin, ymin, xmax, ymax), touching
    included. Tiles out of reach are pruned by their folder, the rest by Parquet statistics.
    ``schema`` is that of the layer; without it Spark would open some file to find out."""
    stored = T.StructType([*schema.fields, *[T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")],
                           T.StructField("ty", T.IntegerType()), T.StructField("tx", T.IntegerType())])
    near = F.col("ty").isNull()
    within = lambda c, low, high: F.col(c).between(math.floor(low / tile_m) - 1, math.floor(high / tile_m))
    near = near | (within("tx", box[0], box[2]) & within("ty", box[1], box[3]))
    rows = overlapping(spark.read.schema(stored).parquet(path).filter(near), box)
    return rows.drop("tx", "ty", "xmin", "ymin", "xmax", "ymax")


def geojson_geometry(kind, parts: str) -> F.Column:
    """GeoJSON geometry text in lon/lat from EPSG:3857 parts.

    A Point uses its first vertex and a LineString its first part; multi-part kinds and
    polygons use all parts."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    ll = parts_to_lonlat(parts)
    coords = (
        F.when(kind_col == "Point", F.to_json(F.element_at(F.element_at(ll, 1), 1)))
        .when(kind_col == "LineString", F.to_json(F.element_at(ll, 1)))
        .otherwise(F.to_json(ll))
    )
    return F.concat(F.lit('{"type":"'), kind_col, F.lit('","coordinates":'), coords, F.lit("}"))


def geojson_features(df: DataFrame, key: str, props: list[str], kind, parts: str = "way.parts") -> DataFrame:
    """One GeoJSON Feature text per row: (key, feature). Properties keep nulls as JSON null
    and a map column becomes a JSON object."""
    props_json = F.to_json(F.struct(*[F.col(c) for c in props]), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","properties":'), props_json, F.lit(',"geometry":'),
                       geojson_geometry(kind, parts), F.lit("}"))
    return df.select(F.col(key), feature.alias("feature"))


def write_features(features: DataFrame, path: str) -> None:
    """Write one GeoJSON Feature per line to a folder, replacing earlier output."""
    features.select("feature").write.mode("overwrite").text(path)
