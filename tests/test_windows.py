"""All windows in one pass give what a separate run per window gives."""

import os

from pyspark.sql import functions as F

from slowstreets import rules as R
from slowstreets.plans import analysis as A
from slowstreets.plans import jobs
from slowstreets.sources import layers as L


def test_per_window_pass_equals_separate_runs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    together = jobs.eligible_roads_per_window(spark, d)
    wf = jobs.window_features(spark, d)
    busiest = wf.groupBy("window_id").count().orderBy(F.desc("count"), "window_id").first().window_id
    layers = []
    for layer in ("point", "line", "polygon"):
        keep = wf.filter((F.col("window_id") == busiest) & (F.col("layer") == layer)).select("fid")
        layers.append(L.read_layer(spark, d, layer).join(keep, "fid", "left_semi"))
    alone = A.analyse(*layers, R.DOCUMENTED).result

    def rows(df):
        return sorted((r.id, r.fid, r.osm_id, r.justification, r.category, round(r.length_m, 3)) for r in df.collect())

    got = rows(together.filter(F.col("window_id") == busiest).drop("window_id"))
    want = rows(alone)
    assert got and got == want
