"""Fast gaps between slow roads, and the edits behind changed roads."""

import os
import random

from pyspark.sql import functions as F

from slowstreets import rules as R
from slowstreets.plans import analysis as A
from slowstreets.plans import changes

from . import scenes

METRIC = R.DOCUMENTED.with_(utm_lon0=None)


def test_edits_and_their_distance(spark):
    """A school moves, a road gets a limit, a far school goes, a house stays."""
    near, far = scenes.point(2, 100, 40, "school"), scenes.point(3, 5000, 0, "school")
    house = scenes.point(4, 10, 10, building="house")
    before = scenes.layers(spark, [scenes.road(1, [(0, 0), (300, 0)]), scenes.road(9, [(0, 650), (300, 650)])], [near, far, house])
    after = scenes.layers(spark, [scenes.road(1, [(0, 0), (300, 0)]), scenes.road(9, [(0, 650), (300, 650)], maxspeed="30")],
                          [scenes.point(2, 100, 90, "school"), house, scenes.point(5, 100, 701, "hospital"), scenes.point(6, 100, 699, "hospital")])
    changed = spark.createDataFrame([(1, "lost")], "osm_id long, change string")

    def rows(a, b):
        both = changes.compared_features(*a).withColumn("later", F.lit(False)).unionByName(changes.compared_features(*b).withColumn("later", F.lit(True)))
        return {(r.osm_id, r.change, r.layer, r.edit_osm_id, r.kind, r.edit, round(r.distance_m, 6)) for r in changes.edits_near_roads(changed, both, METRIC).collect()}

    social = R.SOCIAL
    assert rows(before, after) == {(1, "lost", "point", 2, social, "changed", 40.0), (1, "lost", "line", 9, "road", "changed", 650.0),
                                   (1, "lost", "point", 6, social, "added", 699.0)}
    assert rows(after, before) == {(*r[:5], {"added": "removed"}.get(r[5], r[5]), r[6]) for r in rows(before, after)}
    assert rows(before, before) == set()
