"""Skipping exact tests in wholly covered grid cells leaves the mask unchanged."""

import os

from slowstreets.operators import regions as RG
from slowstreets.plans import analysis as A
from slowstreets.sources import layers as L


def test_pruned_mask_equals_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = A.analyse(*(L.read_layer(spark, d, x) for x in ("point", "line", "polygon")))
    r = a.rules

    def rows(prune):
        st = RG.mask_stretches(a.redges, a.caps, r.closing_m, r.arc_segments, r.grid_cell_m * 2, prune=prune)
        return sorted((x.road_fid, x.part, round(x.m_from, 6), round(x.m_to, 6)) for x in st.collect())

    pruned = rows(True)
    assert pruned and pruned == rows(False)
