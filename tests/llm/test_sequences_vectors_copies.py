"""Conversation tries, whitening and the register of texts, against brute force on small odd tables."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slowstreets.llm import conversation_trie, cover_tree, quality, text_register, whitening


def expected_trie(rows):
    own, nodes, full = defaultdict(list), defaultdict(list), {}
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append(((turn is not None, turn or 0), role or "", text or ""))
    own = defaultdict(list, {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()})
    for c in sorted(own):
        shared = zlib.crc32(str(c).encode()) % 4
        full[c] = tuple(own.get(c - c % 20, [])[:shared] + own[c][shared:])
        for d in range(len(full[c]) + 1):
            nodes[full[c][:d]].append(c)
    below = defaultdict(list)
    for node in sorted(nodes, key=len, reverse=True):
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    children = lambda node: sum(len(n) == len(node) + 1 for n in below[node])
    ends = lambda node: ",".join(str(c) for c in nodes[node] if full[c] == node)
    return sorted((m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), children(n), sum(not children(b) for b in below[n]),
                   sum((len(nodes[b]) - 1) * words(b) for b in below[n]), hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in nodes.items())


@pytest.mark.parametrize("chunk", [4096, 2])
def test_conversation_trie(spark, monkeypatch, chunk):
    """Copies, prefixes, an absent first conversation, turns without number, role or text, and a long one."""
    monkeypatch.setattr(conversation_trie, "CHUNK", chunk)
    said = ["hello there", "yes", None, "", "a b\tc", "go on"]  # made-up turns
    rows = [(c, t, "user" if t % 2 else None, said[(t + c // 30) % 6]) for c in [*range(20, 47), 61, 62] for t in range(c % 7)]
    rows += [(40, None, "system", "x"), (40, None, "system", "x"), (None, 1, "user", "lost"), (63, 5, "user", "z"), (41, 3, "user", "tie")]
    rows += [(80, t, "user", f"w{t % 3}") for t in range(40)] + [(81, t, "user", f"w{t % 3}") for t in range(30)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    assert sorted(map(tuple, conversation_trie.conversation_trie(table).collect()), key=lambda r: r[:2]) == expected_trie(rows)
    assert conversation_trie.conversation_trie(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [np.arange(1, 41) ** 2.0, np.repeat([7.0, 3.0], 20), np.append(np.ones(3), np.zeros(37)), np.zeros(40)])
def test_leading_components(spread):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0]
    matrix = (turn * spread) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert whitening.count_above(matrix, 5.5) == (spread > 5.5).sum()
    values, vectors = whitening.leading_components(matrix, 16)
    wanted = np.sort(spread[spread > 0])[::-1][:16]
    assert np.allclose(values, wanted, rtol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9)


def test_whitened_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 5)) * [5, 4, 3, 2, 1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    odd = [(90, None), (91, []), (92, [1.0] * 4), (93, [None] * 5), (94, [float("nan")] * 5), (95, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int")
    got = whitening.whitened(table, most=3).toPandas()
    x = np.floor(64 * vectors).astype(int) + 10**6
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 3 * len(rows) and set(got.n) == {60} and got.identity_error.max() < 1e-9
    for r in got.dropna(subset=["vec_id"]).itertuples():
        own = x[int(r.vec_id)]
        assert r.deviation == ((60 * own - x.sum(axis=0)) ** 2).sum()
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs((own - x.mean(axis=0)) @ axes[:, -r.component]) / values[-r.component] ** 0.5) < 1e-8
    assert whitening.whitened(table.limit(0)).count() == 0 and whitening.whitened(table.filter("vec_id = 0")).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e30, 5.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened(huge).filter("deviation is null").count() > 0


@pytest.mark.parametrize("digest", [text_register.sha256, lambda text: F.length(text)])
def test_register_finds_copies_across_runs(spark, tmp_path, digest):
    """Also when a digest stands for different texts, here any of the same length."""
    texts = [(1, "one"), (5, "one"), (2, None), (3, ""), (4, "two"), (4, "two"), (None, "one"), (6, "é" * 100_000), (7, "One")]
    later = [(9, "one"), (8, "six"), (0, "é" * 100_000)]
    path, state = str(tmp_path / "documents"), str(tmp_path / "state")
    for arriving in (texts, later):
        spark.createDataFrame([(*r, "z") for r in arriving], "doc_id long, text string, place string").write.mode("append").parquet(path)
        so_far = texts if arriving is texts else texts + later
        rows = text_register.exact_copies(spark, path, state, digest).collect()
        groups = defaultdict(list)
        for i, t in so_far:
            groups[t or ""].append(i)
        largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
        assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.text_sha256) for r in rows) == sorted(
            (i or -1, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in so_far)
        assert sum(r.kept for r in rows) == len(groups) and all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_register_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    assert text_register.exact_copies(spark, str(tmp_path / "documents"), str(tmp_path / "state")).count() == 0


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["Hello there friend.", "Hello there friend.", "friend.", None, "", "Hello there friend."]
    ids, counts = quality.ngram_ids(pa.array(texts))
    each = np.split(ids, np.cumsum(counts)[:-1])
    for text, got in zip(texts, each):
        assert np.array_equal(got, quality.ngram_ids(pa.array([text], pa.string()))[0])


def test_products_of_large_vectors(spark):
    """Finite components of any size take part, and their products are exact."""
    big = 2.0**40
    rows = [(0, [big, 1.0, 3.0]), (1, [big / 2**12, 1.0, 0.0]), (2, [big / 2**12, 1.0, 1.0]), (3, [1e-3, 0.0, 0.0]), (4, [-1e300, 0.0, 0.0]), (5, [1e300, 1.0, 1.0])]
    got = cover_tree.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    exact = lambda v: sum(int(a * 64) * int(b * 64) for a, b in zip(rows[0][1], v))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == [5, 2, 1, 3, 4]
    score = {r.vec_id: r.score for r in got}
    assert score[5] == 2**63 - 1 and score[4] == -(2**63 - 1)
    assert all(score[i] == min(exact(rows[i][1]), 2**63 - 1) for i in (1, 2, 3))
