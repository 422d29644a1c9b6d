"""Near-duplicate texts by an exact n-gram Jaccard join over prefix trees.

N-grams have one global order, rare ones first. Two similar sets must share an n-gram near
the start of that order (the prefix), so documents whose first n-grams occur nowhere else
are settled without comparing them. The others are gathered into groups of possible
partners. Each group's sets are stored in a trie and all of them walk it together: the
overlap with a path is counted once for every set below it, and a branch is left as soon
as what remains of its sets, or of the visiting set, can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.store import checkpoint
from .marks import marked, without
from .text import forget_kept, mix, slices, word_hashes

#: Most n-grams and most sets that one trie holds.
TRIE_NGRAMS = 1 << 20
TRIE_SETS = 4096

_ODD = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of `width` words of each text as sorted hashes, set after set,
    and the sizes of the sets. A shorter text has its whole word sequence as one n-gram; a
    text without words has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = mix(rolled * _ODD + words[k : k + len(rolled)])
    sets = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= width:
            found = np.sort(rolled[end - n : end - width + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif n:
            short = np.full(1, n, np.uint64)
            for w in words[end - n : end]:
                short = mix(short * _ODD + w)
            sets.append(short)
        else:
            sets.append(words[:0])
    return np.concatenate(sets) if sets else words[:0], np.array([len(s) for s in sets], np.int64)


def _describe(batches: Iterator[pa.RecordBatch], width: int, share: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its set, and the first n-grams of the global order.

    The order puts the lowest part of the hash range first, so only that part needs counts.
    `slack` is how many n-grams are listed beyond the prefix."""
    forget_kept()
    lowest = np.uint64(min(1.0, 2 * (1 - share[0] / share[1])) * (2**64 - 2048))
    for batch in batches:
        for rows in slices(batch, "text"):
            flat, sizes = ngram_sets(rows.column("text"), width)
            ends = np.cumsum(sizes)
            digests = []
            for salt in (np.uint64(0), _ODD):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat ^ salt), dtype=np.uint64)])
                digests.append((sums[ends] - sums[ends - sizes]).view(np.int64))
            below = np.concatenate([[0], np.cumsum(flat <= lowest)])
            prefix = np.where(sizes > 0, sizes - -(-sizes * share[0] // share[1]) + 1, 0)
            listed = np.maximum(below[ends] - below[ends - sizes], prefix)
            offsets = np.concatenate([[0], np.cumsum(listed)])
            at = np.arange(offsets[-1]) + np.repeat(ends - sizes - offsets[:-1], listed)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), *map(pa.array, digests), pa.array((listed - prefix).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat[at].view(np.int64)))],
                ["doc_id", "size", "digest_a", "digest_b", "slack", "first"])


def _as_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            flat, sizes = ngram_sets(rows.column("text"), width)
            ends = np.cumsum(sizes)
            sets = [flat[e - n : e].tobytes() for n, e in zip(sizes.tolist(), ends.tolist())]
            keys = ["doc_id", "block", "parts", "part"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, keys), pa.array(sizes), pa.array(sets, pa.binary())], [*keys, "size", "ngrams"])


def trie_join(sets: list[np.ndarray], share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between similar sets: enough to connect every two sets whose Jaccard similarity
    is at least share[0] / share[1], and none between others."""
    least, both = share[0], share[0] + share[1]  # similar: both * overlap >= least * (sum of the sizes)
    k = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(k), sizes)
    # Common n-grams come first in a path, so that similar sets share long ones. An n-gram of
    # one set alone adds to no overlap and is left out.
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    token, owner = rank[token][count[token] > 1], owner[count[token] > 1]
    length = np.bincount(owner, minlength=k)
    path = token[np.lexsort((token, owner))]
    paths = np.split(path, np.cumsum(length)[:-1])
    turn = np.array(sorted(range(k), key=lambda i: paths[i].astype(">u4").tobytes()))
    holders = owner[np.argsort(token, kind="stable")]
    held = np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(count)))])

    label, links = np.arange(k), []
    branches = [(0, k, 0, np.zeros(k, np.int64), np.arange(k))]
    while branches:
        low, high, depth, overlap, visitors = branches.pop()
        below = turn[low:high]
        if (label[below] == label[below[0]]).all():  # nothing to gain for sets already connected to all below
            visitors = visitors[label[visitors] != label[below[0]]]
            if not len(visitors):
                continue
        first, last = paths[below[0]], paths[below[-1]]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:n] != last[depth:n])
        end = depth + int(differ[0]) if len(differ) else n
        if end > depth:
            overlap = overlap + np.bincount(np.concatenate([holders[held[t] : held[t + 1]] for t in first[depth:end]]), minlength=k)
        shared = overlap[visitors]
        most = shared + np.minimum(length[below].max() - end, length[visitors] - shared)
        visitors = visitors[both * most >= least * (sizes[visitors] + sizes[below].min())]
        if not len(visitors):
            continue
        while low < high and length[turn[low]] == end:
            here = turn[low]
            near = visitors[both * overlap[visitors] >= least * (sizes[visitors] + sizes[here])]
            for other in np.unique(label[near]):
                if other != label[here]:
                    links.append((int(here), int(near[label[near] == other][0])))
                    label[label == other] = label[here]
            low += 1
        if low < high:
            heads = np.array([paths[i][end] for i in turn[low:high]])
            cuts = [0, *(np.flatnonzero(np.diff(heads)) + 1), high - low]
            branches += [(low + a, low + b, end, overlap, visitors) for a, b in zip(cuts, cuts[1:])]
    return links


def _join_group(group: pa.Table, share: tuple[int, int]) -> pa.Table:
    ids = group.column("doc_id").to_numpy()
    links = trie_join([np.frombuffer(s, np.uint64) for s in group.column("ngrams").to_pylist()], share) if len(ids) > 1 else []
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})


def _join(members: DataFrame, keys: list[str], share: tuple[int, int]) -> DataFrame:
    return members.select(*keys, "doc_id", "ngrams").groupBy(*keys).applyInArrow(lambda group: _join_group(group, share), "a long, b long")


def _dealt(members: DataFrame, name: str) -> DataFrame:
    """Add `name`: a part of the block that one trie can hold."""
    parts = members.groupBy("block").agg(
        F.ceil(F.greatest(F.sum("size") / TRIE_NGRAMS, F.count("*") / TRIE_SETS)).alias("parts"))
    return members.join(parts, "block").withColumn(name, F.pmod(F.xxhash64("doc_id"), "parts"))


def possible_partners(described: DataFrame) -> DataFrame:
    """(doc_id, block) of the documents that may have a similar one; such two share a block.

    Rows with one doc_id are taken together, which can only add partners."""
    rare = described.select("doc_id", "slack", F.explode("first").alias("ngram"))
    counts = checkpoint(rare.groupBy("ngram").agg(F.count("*").alias("holders")).filter("holders > 1"), "shared-ngrams")
    # n-grams without a second holder fill the prefix first; what room is left goes to the rarest others
    prefixes = marked(rare, counts, "ngram").join(counts, "ngram").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("holders", "ngram"))).alias("shared"), F.min("slack").alias("slack"))
    prefixes = checkpoint(prefixes.filter(F.size("shared") > F.col("slack")).select(
        "doc_id", F.explode(F.expr("slice(shared, 1, size(shared) - slack)")).alias("s")).select("doc_id", "s.ngram"), "prefixes")
    stars = prefixes.groupBy("ngram").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    edges = prefixes.withColumnRenamed("doc_id", "a").join(stars, "ngram").filter("a != b").select("a", "b")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    return components(nodes, edges).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))


def similarity_links(texts: DataFrame, placed: DataFrame, width: int, share: tuple[int, int]) -> DataFrame:
    """(a, b) that connect all similar documents of each block. ``placed``: doc_id, block, and
    the part of the block, of how many parts, that the document is dealt to.

    A block that one trie can't hold is dealt into parts. After joining each part, and then
    one member of each group found so far, only members outside a block's largest group can
    miss a link; these visit every part. Only their sets are stored."""
    sets = lambda chosen: marked(texts, chosen, "doc_id").join(chosen, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        partial(_as_sets, width=width), "doc_id long, block long, parts long, part long, size long, ngrams binary")
    links = checkpoint(_join(sets(placed.filter("parts = 1")), ["block"], share), "links")
    if placed.filter("parts > 1").isEmpty():
        return links
    large = checkpoint(sets(placed.filter("parts > 1")), "members")
    links = checkpoint(links.unionByName(_join(large, ["block", "part"], share)), "links")
    for step in ("heads", "rest"):
        groups = large.drop("parts").join(
            components(large.select(F.col("doc_id").alias("node")), links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"))
            .withColumnRenamed("node", "doc_id"), "doc_id")
        if step == "heads":
            heads = groups.join(groups.groupBy("block", "component", "part").agg(F.min("doc_id").alias("doc_id")), ["block", "component", "part", "doc_id"], "left_semi")
            links = checkpoint(links.unionByName(_join(_dealt(heads, "deal"), ["block", "deal"], share)), "links")
    sizes = groups.groupBy("block", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("block").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    visitors = _dealt(groups.join(largest, "block").filter("component != largest").drop("part"), "deal")
    visits = visitors.select("block", "deal").distinct().join(large.select("block", "part").distinct(), "block")
    met = visits.join(visitors.select("block", "deal", "doc_id", "ngrams"), ["block", "deal"]).unionByName(
        visits.join(large.select("block", "part", "doc_id", "ngrams"), ["block", "part"]))
    met = met.dropDuplicates(["block", "deal", "part", "doc_id"])
    return checkpoint(links.unionByName(_join(met, ["block", "deal", "part"], share)), "links")


def similar_documents(docs: DataFrame, width: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Connect documents whose sets of `width`-word n-grams have a Jaccard similarity of at
    least share[0] / share[1].

    Takes `doc_id` (long) and `text`; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the set) and component_id, the smallest doc_id reachable over
    links. Null, empty and blank texts have an empty set and no links. Rows with one doc_id
    count as one document; a null doc_id links with nothing and has no component."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = checkpoint(texts.mapInArrow(
        partial(_describe, width=width, share=share),
        "doc_id long, size long, digest_a long, digest_b long, slack int, first array<long>"), "ngrams")
    one = ["size", "digest_a", "digest_b"]
    classes = checkpoint(described.filter("size > 0 and doc_id is not null").groupBy(*one).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = classes.groupBy(F.col("first_id").alias("doc_id")).agg(F.max("size").alias("size"))
    filled = described.filter("size > 0 and doc_id is not null")
    copies = checkpoint(filled.select("doc_id").join(firsts, "doc_id", "left_anti").distinct(), "copies")
    blocks = possible_partners(without(filled, copies, "doc_id"))
    placed = checkpoint(_dealt(blocks.join(firsts, "doc_id"), "part").select("doc_id", "block", F.col("parts").cast("long"), F.col("part").cast("long")), "placed")
    links = similarity_links(texts, placed, width, share)
    found = components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
    labelled = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *one, F.coalesce("component", "first_id").alias("class_id"))
    return described.select("doc_id", *one).join(labelled, one, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id"))
