"""Zone components against a brute-force pairing and union-find over the same pieces."""

import math
import os

from pyspark.sql import functions as F

from slowstreets.operators import intervals as I
from slowstreets.operators import regions as RG
from slowstreets.operators import zones as Z
from slowstreets.plans import analysis as A
from slowstreets.sources import layers as L


def _dist(a, b):
    def psd(p, s0, s1):
        dx, dy = s1[0] - s0[0], s1[1] - s0[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - s0[0]) * dx + (p[1] - s0[1]) * dy) / l2))
        return math.hypot(s0[0] + t * dx - p[0], s0[1] + t * dy - p[1])

    def crosses(p0, p1, q0, q1):
        def o(a_, b_, c_):
            return (b_[0] - a_[0]) * (c_[1] - a_[1]) - (b_[1] - a_[1]) * (c_[0] - a_[0])
        return o(p0, p1, q0) * o(p0, p1, q1) < 0 and o(q0, q1, p0) * o(q0, q1, p1) < 0

    (p0, p1), (q0, q1) = a, b
    if crosses(p0, p1, q0, q1):
        return 0.0
    return min(psd(p0, q0, q1), psd(p1, q0, q1), psd(q0, p0, p1), psd(q1, p0, p1))


def test_zone_components_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    a = A.analyse(*(L.read_layer(spark, d, x) for x in ("point", "line", "polygon")))
    r = a.rules
    merged = I.merge(a.segments.select("road_fid", "part", "m_from", "m_to"), ["road_fid", "part"])
    grown = [(p.road_fid, ((p.sx0, p.sy0), (p.sx1, p.sy1)), r.zone_growth_m)
             for p in RG.clip_edges(merged, a.redges, []).collect()]
    res = [(e.road_fid, ((e.x0, e.y0), (e.x1, e.y1)), 0.0)
           for e in a.redges.filter(F.col("road_highway") == "residential").collect()]
    pieces = grown + res
    parent = {p[0]: p[0] for p in pieces}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for i in range(len(pieces)):
        for j in range(i + 1, len(pieces)):
            ri, si, gi = pieces[i]
            rj, sj, gj = pieces[j]
            if ri != rj and find(ri) != find(rj) and _dist(si, sj) <= 2 * r.closing_m + gi + gj:
                a_, b_ = sorted((find(ri), find(rj)))
                parent[b_] = a_
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {row.road_fid: (row.component, row.roads) for row in Z.zone_components(a.segments, a.redges, r).collect()}
    assert got == want


def test_named_street_chains_match_brute_force(spark, data_root):
    lines = L.read_layer(spark, os.path.join(data_root, "odd"), "line")
    rows = [r for r in lines.collect() if r.highway is not None and r.name is not None]
    ends = {}
    for r in rows:
        parts = r.way.parts
        for p in ([parts[0][0]] if parts and parts[0] else []) + ([parts[-1][-1]] if parts and parts[-1] else []):
            ends.setdefault((r.name, p.x, p.y), set()).add(r.fid)
    parent = {r.fid: r.fid for r in rows}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for fids in ends.values():
        fids = sorted(fids)
        for f in fids[1:]:
            a_, b_ = sorted((find(fids[0]), find(f)))
            parent[b_] = a_
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.fid: (r.chain_id, r.chain_size) for r in Z.named_street_chains(lines).collect()}
    assert got == want
