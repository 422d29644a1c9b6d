"""Raw map elements: nodes, ways and relations as stored by a history-aware import.

Extracts merged from several sources repeat rows and keep old versions. Each loader reads
with the declared schema (and refuses a table that does not match it), keeps the newest
version of every element, drops elements whose newest version is a deletion and sets
aside rows that cannot be drawn, with the reason. Jobs that need less pass ``tags=False`` or
fewer ``state`` columns; the others are then never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = [
    T.StructField("id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("visible", T.BooleanType()),
]
_TAGS = T.StructField("tags", T.MapType(T.StringType(), T.StringType()))
MEMBER = T.StructType([T.StructField("type", T.StringType()), T.StructField("ref", T.LongType()),
                       T.StructField("role", T.StringType())])

NODE_SCHEMA = T.StructType(_COMMON + [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()), _TAGS])
WAY_SCHEMA = T.StructType(_COMMON + [T.StructField("refs", T.ArrayType(T.LongType())), _TAGS])
RELATION_SCHEMA = T.StructType(_COMMON + [T.StructField("members", T.ArrayType(MEMBER)), _TAGS])

STATE_COLUMNS = ["id", "version", "ts", "changeset", "uid", "user"]


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; raise when the stored columns or types differ.

    Only the file footers are consulted for the check."""
    found = spark.read.parquet(path).schema
    want = {f.name: _strip_nullability(f.dataType) for f in schema.fields}
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    missing = [n for n in want if n not in have]
    wrong = [n for n in want if n in have and have[n] != want[n]]
    if missing or wrong:
        raise ValueError(f"{path}: schema mismatch, missing {missing}, wrong type {wrong}")
    return spark.read.schema(schema).parquet(path)


def current_state(elements: DataFrame, payload: list[str], state: list[str] = STATE_COLUMNS) -> DataFrame:
    """The newest version of every element, deletions included (visible = false), with the
    ``state`` and ``payload`` columns. Only these are read.

    max_by aggregates partially before the shuffle, so an element with many versions or a
    heavily repeated row is combined map-side instead of being shipped whole."""
    cols = state + ["visible"] + payload
    newest = elements.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("r"))
    return newest.select("r.*")


def _split(current: DataFrame, bad_reason, payload: list[str], state: list[str] = STATE_COLUMNS):
    live = current.filter(F.col("visible"))
    flagged = live.withColumn("reason", bad_reason)
    good = flagged.filter(F.col("reason").isNull()).select(state + payload)
    quarantine = flagged.filter(F.col("reason").isNotNull()).select(state + payload + ["reason"])
    return good, quarantine


def node_problem():
    return (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("missing coordinates"))
        .when((F.col("lon") < -180) | (F.col("lon") > 180), F.lit("longitude out of range"))
        .when((F.col("lat") < -90) | (F.col("lat") > 90), F.lit("latitude out of range"))
    )


def split_live_nodes(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current node rows split into usable visible nodes and quarantined ones."""
    return _split(current, node_problem(), ["lon", "lat", "tags"])


def load_nodes(spark: SparkSession, path: str, *, tags: bool = True, state: list[str] = STATE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Current visible nodes, and the quarantined ones whose coordinates are unusable."""
    payload = ["lon", "lat"] + ["tags"] * tags
    cur = current_state(read_declared(spark, path, NODE_SCHEMA), payload, state)
    return _split(cur, node_problem(), payload, state)


def load_ways(spark: SparkSession, path: str, *, tags: bool = True, state: list[str] = STATE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Current visible ways, and the quarantined ones with fewer than two distinct nodes."""
    payload = ["refs"] + ["tags"] * tags
    cur = current_state(read_declared(spark, path, WAY_SCHEMA), payload, state)
    reason = F.when(F.size(F.array_distinct(F.coalesce("refs", F.array().cast("array<bigint>")))) < 2,
                    F.lit("fewer than two distinct nodes"))
    return _split(cur, reason, payload, state)


def load_relations(spark: SparkSession, path: str, *, tags: bool = True, state: list[str] = STATE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Current visible relations, and the quarantined ones without members."""
    payload = ["members"] + ["tags"] * tags
    cur = current_state(read_declared(spark, path, RELATION_SCHEMA), payload, state)
    reason = F.when(F.coalesce(F.size("members"), F.lit(0)) <= 0, F.lit("no members"))
    return _split(cur, reason, payload, state)


def node_id_violations(spark: SparkSession, path: str) -> DataFrame:
    """Node ids that break a unique key: ids stored in more than one row, with how many of
    those rows are distinct versions and how many are copies."""
    nodes = read_declared(spark, path, NODE_SCHEMA)
    return (
        nodes.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("version").alias("versions"))
        .filter(F.col("rows") > 1)
        .withColumn("repeats", F.col("rows") - F.col("versions"))
    )


def missing_way_nodes(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Way positions whose node is not among the current usable nodes."""
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node_id"))
    return refs.join(nodes.select(F.col("id").alias("node_id")), "node_id", "left_anti").select("way_id", "pos", "node_id")


def incomplete_relations(relations: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Relation members that refer to an element absent from the current element sets."""
    members = relations.select(F.col("id").alias("relation_id"), F.posexplode("members").alias("pos", "m")).select(
        "relation_id", "pos", F.col("m.type").alias("member_type"), F.col("m.ref").alias("member_ref"),
        F.col("m.role").alias("role"))
    known = (
        nodes.select(F.lit("node").alias("member_type"), F.col("id").alias("member_ref"))
        .unionByName(ways.select(F.lit("way").alias("member_type"), F.col("id").alias("member_ref")))
        .unionByName(relations.select(F.lit("relation").alias("member_type"), F.col("id").alias("member_ref")))
    )
    return members.join(known, ["member_type", "member_ref"], "left_anti").select(
        "relation_id", "pos", "member_type", "member_ref", "role")
