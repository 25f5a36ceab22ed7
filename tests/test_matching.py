import math
import random

import pytest

from skyloom.plans.matching import nearest_objects


def _angle(a, b):
    (r1, d1), (r2, d2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(min(1.0, math.sqrt(h))))


@pytest.mark.parametrize("hot", [None, 3])
def test_nearest_objects_equal_all_pairs(spark, hot):
    rng = random.Random(4)
    spots = [(0.0, 0.0), (359.995, 1.0), (40.0, 89.99), (200.0, -89.995), (10.0, 45.0)]
    near = lambda: (lambda c: ((c[0] + rng.uniform(-0.03, 0.03)) % 360, max(-90.0, min(90.0, c[1] + rng.uniform(-0.03, 0.03)))))(rng.choice(spots))
    objects = [(i, *near()) for i in range(200)]
    objects.append((500, *objects[7][1:]))  # a tie
    points = [(i, *near()) for i in range(150)] + [(900, *objects[7][1:]), (901, objects[7][1] + 360, objects[7][2]), (902, 5.0, 91.0)]
    got = nearest_objects(spark.createDataFrame(points, "row long, ra double, decl double"),
                          spark.createDataFrame(objects, "deepSourceId long, ra double, decl double"), 0.02, hot).collect()
    assert len(got) == len(points)
    found = {r.row: r for r in got}
    for row, ra, decl in points:
        close = sorted((d, i) for i, r, e in objects if decl <= 90 and (d := _angle((ra, decl), (r, e))) <= 0.02)
        assert found[row].candidates == len(close)
        assert found[row].distance == (pytest.approx(close[0][0], abs=1e-9) if close else None)
        if row != 901:
            assert found[row].matched_id == (close[0][1] if close else None)
