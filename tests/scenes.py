"""Small hand-built map layers in metric coordinates for analytic checks.

Coordinates are metres from (486000, 5880500) in EPSG:25832. The layers keep the stored
layer schema; analyses run with no projection (``utm_lon0=None``)."""

from pyspark.sql import types as T

OX, OY = 486000.0, 5880500.0

PT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM = T.StructType([T.StructField("kind", T.StringType()), T.StructField("srid", T.IntegerType()),
                     T.StructField("parts", T.ArrayType(T.ArrayType(PT)))])
TAGS = T.MapType(T.StringType(), T.StringType())
LINE = T.StructType([T.StructField("fid", T.LongType()), T.StructField("osm_id", T.LongType()),
                     T.StructField("highway", T.StringType()), T.StructField("name", T.StringType()),
                     T.StructField("tags", TAGS), T.StructField("way", GEOM)])
POINT = T.StructType([T.StructField("fid", T.LongType()), T.StructField("osm_id", T.LongType()),
                      T.StructField("amenity", T.StringType()), T.StructField("leisure", T.StringType()),
                      T.StructField("highway", T.StringType()), T.StructField("building", T.StringType()),
                      T.StructField("name", T.StringType()), T.StructField("tags", TAGS), T.StructField("way", GEOM)])
POLYGON = T.StructType([T.StructField("fid", T.LongType()), T.StructField("osm_id", T.LongType()),
                        T.StructField("amenity", T.StringType()), T.StructField("leisure", T.StringType()),
                        T.StructField("building", T.StringType()), T.StructField("name", T.StringType()),
                        T.StructField("tags", TAGS), T.StructField("way", GEOM)])


def _parts(*lines):
    return [[(OX + x, OY + y) for x, y in line] for line in lines]


def road(fid, coords, highway="primary", name="A", maxspeed="50"):
    tags = {} if maxspeed is None else {"maxspeed": maxspeed}
    return (fid, fid, highway, name, tags, ("LineString", 25832, _parts(coords)))


def point(fid, x, y, amenity=None, highway=None, building=None, tags=None):
    return (fid, fid, amenity, None, highway, building, None, tags or {}, ("Point", 25832, _parts([(x, y)])))


def rect(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def polygon(fid, rings, amenity=None, building=None):
    return (fid, fid, amenity, None, building, None, {}, ("Polygon", 25832, _parts(*rings)))


def zebra(fid, x):
    return point(fid, x, 0.0, highway="crossing", tags={"crossing": "zebra"})


def layers(spark, roads=(), points=(), polygons=(), lines=()):
    return (spark.createDataFrame(list(points), POINT), spark.createDataFrame(list(roads) + list(lines), LINE),
            spark.createDataFrame(list(polygons), POLYGON))
