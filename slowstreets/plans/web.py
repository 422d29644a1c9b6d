"""The result as web maps load it: tile by tile."""

from __future__ import annotations

import json

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tiles as T
from ..session import tune
from ..sources import layers as L
from ..sources import store
from . import analysis as A

ZOOMS = [12, 13, 14, 15]
ATTRIBUTES = ["osm_id", "name", "justification", "category"]
LAYER = "eligible_roads"


def result_tiles(result: DataFrame, zooms: list[int] = ZOOMS) -> DataFrame:
    """One row per tile and road with a part inside it: z, x, y, fid, attributes and paths."""
    return T.tile_paths(result, zooms).join(result.select("fid", *ATTRIBUTES), "fid").select(*T.TILE, "fid", *ATTRIBUTES, "paths")


def write_tile_files(tiles: DataFrame, folder: str) -> int:
    """Write each tile as ``folder``/z/x/y.mvt and return their number. Works on local and shared
    folders, HDFS and the object stores that pyarrow can reach.

    Everything in the folder is replaced by a description of the tiles first, so none that is now
    empty stays. A task that is run again writes the same files again."""
    about = {"tilejson": "3.0.0", "tiles": ["{z}/{x}/{y}.mvt"], "minzoom": min(ZOOMS), "maxzoom": max(ZOOMS),
             "vector_layers": [{"id": LAYER, "fields": {name: "" for name in ATTRIBUTES}}]}
    tiles.sparkSession.range(1).select(F.lit(json.dumps(about)).alias("value")).write.mode("overwrite").text(folder)
    where = folder.removeprefix("file:").replace("s3a://", "s3://", 1)

    def write(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by("fid").to_pylist()
        z, x, y = (rows[0][c] for c in T.TILE)
        files, root = fs.FileSystem.from_uri(where)
        files.create_dir(f"{root}/{z}/{x}", recursive=True)
        with files.open_output_stream(f"{root}/{z}/{x}/{y}.mvt") as out:
            out.write(T.vector_tile(LAYER, rows, ATTRIBUTES))
        return pa.table({"written": pa.array([1], pa.int64())})

    return tiles.groupBy(*T.TILE).applyInArrow(write, "written long").agg(F.count("*")).first()[0]


def result_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eligible roads as map tiles, so that a web map loads only what it shows: files
    below eligible_roads_tiles, and the same content as a table."""
    tune(spark)
    with store.scratch(spark):
        result = store.checkpoint(A.analyse(*L.read_layers(spark, data_dir)).result, "result")
        tiles = store.publish(result_tiles(result), "result_map_tiles")
    write_tile_files(tiles, store.table_path(spark, "eligible_roads_tiles"))
    return tiles
