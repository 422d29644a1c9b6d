"""Operators against brute force on small inputs built here, odd rows included."""

import math
import random

from pyspark.sql import functions as F

from slowstreets.functions import geometry as G
from slowstreets.operators import components as C
from slowstreets.operators import ids as ID
from slowstreets.operators import intervals as I
from slowstreets.operators.grid import box_join


def test_box_join_equals_brute_force(spark):
    rnd = random.Random(7)
    left, right = [], []
    for i in range(150):
        x, y = rnd.uniform(0, 3000), rnd.uniform(0, 3000)
        left.append((i, x, y, x + rnd.uniform(0, 400), y + rnd.uniform(0, 400)))
    for j in range(150):
        x, y = rnd.uniform(0, 3000), rnd.uniform(0, 3000)
        right.append((j, x, y, x + rnd.uniform(0, 900), y + rnd.uniform(0, 50)))
    # a touching pair and a box on a cell edge
    left.append((1000, 500.0, 500.0, 600.0, 600.0))
    right.append((1000, 600.0, 600.0, 700.0, 700.0))
    ldf = spark.createDataFrame(left, "a long, ax0 double, ay0 double, ax1 double, ay1 double")
    rdf = spark.createDataFrame(right, "b long, bx0 double, by0 double, bx1 double, by1 double")
    want = {(l[0], r[0]) for l in left for r in right
            if l[1] <= r[3] and r[1] <= l[3] and l[2] <= r[4] and r[2] <= l[4]}
    for cell in (100.0, 250.0, 1000.0):
        rows = box_join(ldf, rdf, ("ax0", "ay0", "ax1", "ay1"), ("bx0", "by0", "bx1", "by1"), cell).select("a", "b").collect()
        got = [(r.a, r.b) for r in rows]
        assert len(got) == len(set(got)), "a pair appeared twice"
        assert set(got) == want


def _brute_segment_distance(a, c):
    def psd(p, s0, s1):
        dx, dy = s1[0] - s0[0], s1[1] - s0[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - s0[0]) * dx + (p[1] - s0[1]) * dy) / l2))
        return math.hypot(s0[0] + t * dx - p[0], s0[1] + t * dy - p[1])
    (p0, p1), (q0, q1) = a, c
    n = 2000
    # dense sampling of both segments bounds the true distance from above
    return min(psd((p0[0] + (p1[0] - p0[0]) * i / n, p0[1] + (p1[1] - p0[1]) * i / n), q0, q1) for i in range(n + 1))


def test_segment_distance_and_capsule_interval(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        a = ((rnd.uniform(0, 100), rnd.uniform(0, 100)), (rnd.uniform(0, 100), rnd.uniform(0, 100)))
        c = ((rnd.uniform(0, 100), rnd.uniform(0, 100)), (rnd.uniform(0, 100), rnd.uniform(0, 100)))
        if i % 10 == 0:
            c = (c[0], c[0])  # a point
        rows.append((i, *a[0], *a[1], *c[0], *c[1], rnd.uniform(1, 40)))
    df = spark.createDataFrame(rows, "i long, ax double, ay double, bx double, by double, "
                                     "cx double, cy double, dx double, dy double, r double")
    seg_a, seg_c = ("ax", "ay", "bx", "by"), ("cx", "cy", "dx", "dy")
    out = G.with_capsule_interval(G.with_segment_distance(df, seg_a, seg_c, "d"), seg_a, seg_c, "r").collect()
    for row in out:
        a = ((row.ax, row.ay), (row.bx, row.by))
        c = ((row.cx, row.cy), (row.dx, row.dy))
        assert abs(row.d - _brute_segment_distance(a, c)) < 0.05
        # every sampled point inside the interval is within r; outside it is beyond r
        for k in range(101):
            t = k / 100
            p = (a[0][0] + (a[1][0] - a[0][0]) * t, a[0][1] + (a[1][1] - a[0][1]) * t)
            d = _brute_segment_distance((p, p), c)
            inside = row.t0 <= t <= row.t1
            if abs(d - row.r) > 1e-6:
                assert inside == (d <= row.r), (row, t, d)


def test_interval_merge_and_sweep(spark):
    rnd = random.Random(11)
    rows = []
    for key in range(5):
        for _ in range(30):
            a = rnd.uniform(0, 1000)
            kind = "add" if rnd.random() < 0.6 else "cut"
            rows.append((key, a, a + rnd.uniform(0, 80), kind))
    rows.append((9, 10.0, 10.0, "add"))  # a zero-length piece
    df = spark.createDataFrame(rows, "k long, m_from double, m_to double, kind string")
    merged = {(r.k, round(r.m_from, 9), round(r.m_to, 9)) for r in
              I.merge(df.filter("kind = 'add'"), ["k"]).collect()}
    # brute force on a fine grid
    for key in range(5):
        adds = [(a, b) for k, a, b, t in rows if k == key and t == "add"]
        cuts = [(a, b) for k, a, b, t in rows if k == key and t == "cut"]
        mine = [(a, b) for k, a, b in merged if k == key]
        for x in [i * 0.37 for i in range(3000)]:
            assert any(a <= x <= b for a, b in adds) == any(a <= x <= b for a, b in mine)
        swept = [(r.m_from, r.m_to) for r in I.sweep(df.filter(F.col("k") == key), ["k"]).collect()]
        for x in [i * 0.37 + 0.001 for i in range(3000)]:
            want = any(a < x < b for a, b in adds) and not any(a <= x <= b for a, b in cuts)
            got = any(a < x < b for a, b in swept)
            near_edge = any(min(abs(x - a), abs(x - b)) < 1e-3 for a, b in adds + cuts)
            if not near_edge:
                assert want == got, (key, x)


def test_bridge_gaps(spark):
    df = spark.createDataFrame([(1, 0.0, 100.0), (1, 599.9, 700.0), (1, 1200.0, 1300.0), (2, 0.0, 1.0)],
                               "k long, m_from double, m_to double")
    got = sorted((r.k, r.m_from, r.m_to) for r in I.merge(df, ["k"], gap=500.0, bridge_below=True).collect())
    assert got == [(1, 0.0, 700.0), (1, 1200.0, 1300.0), (2, 0.0, 1.0)]


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(200))
    links = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    links += [(i, i + 1) for i in range(300, 340)]  # a long chain
    nodes += list(range(300, 341))
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = C.components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                       spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want


def test_components_merge_what_one_task_cannot_hold(spark, monkeypatch):
    """Every round leaves at most half of the nodes, also in the order that is worst for labels passed
    from node to node: a chain with its ids in order, and leaves around a large id."""
    chain, star = [(i, i + 1) for i in range(1, 64)], [(i, 999) for i in range(100, 164)]
    pairs = [(i, i + 1) for i in range(2000, 2064, 2)]
    sizes, keep = [], C.store.checkpoint

    def counted(df, name="stage"):
        kept = keep(df, name)
        if name == "links":
            sizes.append(kept.count())
        return kept
    monkeypatch.setattr(C.store, "checkpoint", counted)
    links = spark.createDataFrame([*chain, *star, *pairs, (7, 7), (64, 1), (1, 2)], "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in [*range(1, 65), *range(100, 164), 999, *range(2000, 2064), 5000]], "node long")
    got = {r.node: r.component for r in C.components(nodes, links, task_links=0).collect()}
    want = {n: 1 for n in range(1, 65)} | {n: 100 for n in [*range(100, 164), 999]} | {n: n - n % 2 for n in range(2000, 2064)} | {5000: 5000}
    assert got == want
    assert sizes == [160, 0]
    assert {r.node: r.component for r in C.components(nodes, links).collect()} == want


def test_assign_ids_dense_and_stable(spark):
    rows = [(k % 7, k) for k in range(500)]
    df = spark.createDataFrame(rows, "osm_id long, fid long")
    for parts in (1, 3, 8):
        got = ID.assign_ids(df.repartition(parts), ["osm_id", "fid"], partitions=parts).collect()
        by_key = sorted((r.osm_id, r.fid, r.id) for r in got)
        assert [r[2] for r in by_key] == list(range(1, 501))
