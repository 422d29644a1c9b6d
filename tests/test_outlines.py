"""Protection zones of single features, measured against a fine grid of points."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowstreets.operators import regions
from slowstreets.operators import select as S
from slowstreets.plans import jobs

from . import scenes


def corners(*points):
    return np.array(points, float)


def box(x0, y0, x1, y1):
    return corners((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


HOOK = corners((0, 0), (200, 0), (200, 40), (40, 40), (40, 200), (0, 200), (0, 0))
RANDOM = np.random.default_rng(11).random((9, 2)) * [2 * np.pi, 90] + [0, 10]
STAR = np.stack([RANDOM[:, 1] * np.cos(np.sort(RANDOM[:, 0])), RANDOM[:, 1] * np.sin(np.sort(RANDOM[:, 0]))], axis=1)


def test_zones_of_triggers(spark, small_dir):
    pts, lns, pls = scenes.layers(spark, points=[scenes.point(1, 0, 0, "school")], polygons=[scenes.polygon(2, [scenes.rect(0, 0, 40, 20)], building="house")])
    got = {r.fid: r for r in regions.buffer_outlines(S.distinct_triggers(S.trigger_objects(pts, lns, pls)), None).collect()}
    assert abs(got[1].area_m2 / (math.pi * 2500) - 1) < 0.01 and abs(got[2].area_m2 / (800 + 120 * 15 + math.pi * 225) - 1) < 0.01
    assert got[2].zone.kind == "Polygon" and got[2].zone.parts[0][0] == got[2].zone.parts[0][-1]
    zones = jobs.buffer_outlines(spark, small_dir)
    key = ["layer", "fid", "type"]
    assert zones.select(key).exceptAll(jobs.trigger_objects(spark, small_dir).select(key).distinct()).isEmpty()
    assert zones.filter((F.col("area_m2") < 3) | (F.size("zone.parts") == 0)).isEmpty() and not zones.isEmpty()
