"""Helpers to compare a Spark result with rows from DuckDB as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["osm_point", "osm_line", "osm_polygon", "osm_nodes", "osm_ways", "osm_relations", "analysis_windows",
          "customer", "supplier", "part", "orders"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits=6):
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql, columns, digits=6):
    rel = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    out = []
    for r in rel.fetchall():
        vals = []
        for x in r:
            if isinstance(x, dict) and not x:
                x = {}
            vals.append(norm(x, digits))
        out.append(tuple(vals))
    return Counter(out)
