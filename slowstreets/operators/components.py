"""Connected components of a link table, by merging each node with its smallest neighbour.

Nodes that follow their smallest neighbour form trees. The top of a tree is its smallest node,
since two steps never lead to a larger one. Each tree becomes one node and the links between
trees go on to the next round, so every round leaves at most half of the nodes, whatever the
shape of the graph. Once the links that are left fit one task, it settles them in the same way.
The round loop runs on the driver; the data never does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import store

#: Most links that one task settles: 16 MB of node ids.
TASK_LINKS = 1 << 20


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of these links is connected to."""
    ends = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if not ends:
        return
    nodes, places = np.unique(np.concatenate([*(a for a, _ in ends), *(b for _, b in ends)]), return_inverse=True)
    a, b = np.split(places, 2)
    every = np.arange(len(nodes))
    top = every
    while len(a):
        up = np.full(len(nodes), len(nodes))
        np.minimum.at(up, a, b)
        np.minimum.at(up, b, a)
        up = np.where(up < len(nodes), up, every)
        up = np.where(up[up] == every, np.minimum(up, every), up)
        while (up[up] != up).any():
            up = up[up]
        top, a, b = up[top], up[a], up[b]
        a, b = a[a != b], b[a != b]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[top])], ["node", "top"])


def _trees(links: DataFrame) -> DataFrame:
    """(node, top): the top of the tree that each node is in."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    up = store.checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top")), "neighbours")
    after = lambda up: up.join(up.select(F.col("node").alias("top"), F.col("top").alias("next")), "top")
    # the two nodes at the top name each other
    up = store.checkpoint(after(up).select("node", F.when(F.col("next") == F.col("node"), F.least("node", "top")).otherwise(F.col("top")).alias("top")), "trees")
    while True:
        jumped = store.checkpoint(after(up).select("node", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")), "trees")
        up = jumped.select("node", "top")
        if jumped.filter("moved").isEmpty():
            return up


def components(nodes: DataFrame, links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: column ``node``; ``links``: columns ``a``, ``b`` (undirected, ids of nodes, which
    are whole numbers). Returns (node, component)."""
    merged = []
    left = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    while True:
        left = left.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        left = store.checkpoint(left, "links")
        if left.count() <= task_links:
            break
        merged.append(_trees(left))
        top = lambda end: merged[-1].select(F.col("node").alias(end), F.col("top").alias(f"{end}_top"))
        left = left.join(top("a"), "a").join(top("b"), "b").select(F.col("a_top").alias("a"), F.col("b_top").alias("b"))
    found = left.coalesce(1).mapInArrow(_settle, "node long, top long")
    for trees in reversed(merged):
        found = trees.join(found.select(F.col("node").alias("top"), F.col("top").alias("last")), "top", "left").select(
            "node", F.coalesce("last", "top").alias("top"))
    return store.checkpoint(nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("top", "node").alias("component")), "components")
