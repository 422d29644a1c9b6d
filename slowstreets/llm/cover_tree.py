"""Exact highest inner products of many queries at once, by a dual-tree search.

Vectors and queries are each indexed in a cover tree: a node's children are centres far from
each other that cover all its vectors within a radius. A pair of nodes bounds every inner
product between them from its centres and radii, and is left out if even that bound is below
the worst k-th score so far in the query node. What remains meets in matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task indexes.
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 13
LEAF_VECTORS, LEAF_QUERIES, CHILDREN = 1024, 256, 8
#: Products below this are exact in float64.
EXACT = 1 << 53
#: Larger components count as this; their products would not fit 64 bits anyway.
LARGEST = 1 << 56


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf  # of a query node: the lowest k-th score of its queries


def build(points: np.ndarray, rows: np.ndarray, leaf: int) -> Node:
    """Cover tree of some rows. The next centre is always the vector farthest from all centres."""
    centre = points[rows].mean(axis=0)
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(away.max()))
    if len(rows) > leaf and node.radius > 0:
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        pick = int(away.argmax())
        for k in range(CHILDREN):
            gap = np.linalg.norm(points[rows] - points[rows[pick]], axis=1)
            owner[gap < nearest] = k
            nearest = np.minimum(nearest, gap)
            pick = int(nearest.argmax())
        node.children = [build(points, rows[owner == k], leaf) for k in np.unique(owner)]
    return node


def bound(a: Node, b: Node) -> float:
    """No inner product between the nodes is higher; the last term covers rounding."""
    norms = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    top = a.centre @ b.centre + norms[0] * b.radius + norms[1] * a.radius + a.radius * b.radius
    return float(top + 1e-9 * (1 + abs(top)))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows of vectors, scores), the best k for each query; -1 where there are fewer.

    Whole numbers in float64 arrays, or Python integers in object arrays where products need more
    bits. Equal scores go to the smaller id; a query's own id is left out. `ids` are in ascending
    order."""
    found = np.full((len(queries), k), -1, np.int64)
    scores = np.full((len(queries), k), -np.inf, queries.dtype)

    def meet(q: Node, v: Node) -> None:
        fresh = queries[q.rows] @ vectors[v.rows].T
        fresh[query_ids[q.rows][:, None] == ids[v.rows][None, :]] = -np.inf
        if fresh.shape[1] > 4 * k:  # keep what reaches the k-th score, ties included
            least = np.partition(fresh, -k, axis=1)[:, -k:].min(axis=1)
            least = np.maximum(least, scores[q.rows].min(axis=1))
            at, column = np.nonzero((fresh >= least[:, None]) & (fresh > -np.inf))
        else:
            at, column = np.nonzero(fresh > -np.inf)
        old, slot = np.nonzero(found[q.rows] >= 0)
        who = np.concatenate([at, old])
        row = np.concatenate([v.rows[column], found[q.rows][old, slot]])
        score = np.concatenate([fresh[at, column], scores[q.rows][old, slot]])
        order = np.lexsort((row, -score, who))
        who, row, score = who[order], row[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        kept = place < k
        found[q.rows[who[kept]], place[kept]], scores[q.rows[who[kept]], place[kept]] = row[kept], score[kept]
        q.worst = float(scores[q.rows].min())

    def visit(q: Node, v: Node) -> None:
        if bound(q, v) < q.worst:
            return
        if q.children:
            for child in q.children:
                visit(child, v)
            q.worst = min(child.worst for child in q.children)
        elif v.children:
            for child in sorted(v.children, key=lambda c: -bound(q, c)):
                visit(q, child)
        else:
            meet(q, v)

    if len(queries) and len(vectors):
        index = lambda points, leaf: build(points.astype(np.float64), np.arange(len(points)), leaf)
        visit(index(queries, LEAF_QUERIES), index(vectors, LEAF_VECTORS))
    return found, scores


def _search_blocks(group: pa.Table, k: int) -> pa.Table:
    group = group.sort_by("vec_id")
    asked = np.asarray(group.column("asked"), bool)
    values = np.array(group.column("vector").combine_chunks().flatten(), np.float64).reshape(len(group), -1)
    ids = group.column("vec_id").to_numpy()
    largest = [np.abs(values[side]).max(initial=0) for side in (asked, ~asked)]
    if largest[0] * largest[1] * values.shape[1] >= EXACT:
        values = np.array([[int(x) for x in row] for row in values], object)
    found, scores = search(values[asked], ids[asked], values[~asked], ids[~asked], k)
    who, place = np.nonzero(found >= 0)
    score = pa.array([Decimal(int(s)) for s in scores[who, place]], pa.decimal128(38))
    return pa.table({"query_id": ids[asked][who], "vec_id": ids[~asked][found[who, place]], "score": score})


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Takes `vec_id` (long) and `embedding`. Components x count as floor(scale * x). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Null ids, vectors
    that are null or empty or hold a null or non-finite component, take no part. Scores beyond 64
    bits rank by their true value and are returned as the nearest 64-bit number.
    Vectors of different length are never compared. Rows are searched in blocks: each block of
    queries meets each block of vectors in a task of its own."""
    edge = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, edge), -edge)))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("width"), is_query.alias("is_query"))
    n, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    numbers = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    place = lambda m: F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int")
    stored = usable.select("vec_id", "vector", "width", F.lit(False).alias("asked"), place(blocks).alias("block"), numbers(query_blocks).alias("query_block"))
    asked = usable.filter("is_query").select("vec_id", "vector", "width", F.lit(True).alias("asked"), numbers(blocks).alias("block"), place(query_blocks).alias("query_block"))
    best = stored.unionByName(asked).groupBy("width", "block", "query_block").applyInArrow(
        lambda group: _search_blocks(group, k), "query_id long, vec_id long, score decimal(38,0)")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.greatest(F.least("score", F.lit(2**63 - 1)), F.lit(-(2**63 - 1))).cast("long").alias("score"))
