import math

import numpy as np
from pyspark.sql import functions as F

from skyloom.layout import DEFAULT_LAYOUT, Layout
from skyloom.operators import chunking as ch
from skyloom.operators import search


def _hav(r1, d1, r2, d2):
    r1, d1, r2, d2 = map(math.radians, (r1, d1, r2, d2))
    a = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(min(1.0, math.sqrt(a))))


def _points():
    rng = np.random.default_rng(11)
    pts = []
    # Clusters across ra = 0, around both poles and at a sub-chunk corner; two identical points.
    for ra0, de0, spread in [(0.0, 0.0, 0.05), (359.99, 0.5, 0.05), (0.0, 89.98, 0.03), (120.0, -89.97, 0.03),
                             (10.0, 20.0, 0.06)]:
        for _ in range(120):
            pts.append(((ra0 + rng.uniform(-spread, spread)) % 360.0,
                        max(-90.0, min(90.0, de0 + rng.uniform(-spread, spread)))))
    pts += [(5.0, 5.0), (5.0, 5.0)]
    return [(i, r, d) for i, (r, d) in enumerate(pts)]


def test_neighbor_pairs_equal_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "deepSourceId long, ra double, decl double")
    radius = 0.01667
    got = {(r.left_id, r.right_id) for r in search.neighbor_pairs(df, radius, radius).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _hav(a[1], a[2], b[1], b[2]) <= radius}
    assert got == want and len(want) > 50


def test_neighbor_pairs_with_salted_hot_cells(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "deepSourceId long, ra double, decl double")
    plain = {(r.left_id, r.right_id) for r in search.neighbor_pairs(df, 0.01).collect()}
    salted = {(r.left_id, r.right_id) for r in search.neighbor_pairs(df, 0.01, hot_threshold=5, salts=4).collect()}
    assert plain == salted


def test_radius_above_overlap_rejected(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "deepSourceId long, ra double, decl double")
    try:
        search.neighbor_pairs(df, 0.05, 0.01667)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_overlap_rows_brute_force(spark):
    """Every margin copy lies in its sub-chunk's grown box; every grown box holding a point
    (checked over all sub-chunks of the neighbouring sub-stripes) yields a copy."""
    L = DEFAULT_LAYOUT
    pts = _points()
    df = ch.assign_chunks(spark.createDataFrame(pts, "deepSourceId long, ra double, decl double"))
    got = {(r.deepSourceId, r.chunkId, r.subChunkId) for r in ch.overlap_rows(df).collect()}
    home = {(r.deepSourceId, r.chunkId, r.subChunkId) for r in df.collect()}
    rho, h = L.overlap, L.sub_stripe_height
    want = set()
    for i, ra, de in pts:
        j0 = min(int(math.floor((de + 90) / h)), L.total_sub_stripes - 1)
        for j in range(max(0, j0 - 1), min(L.total_sub_stripes, j0 + 2)):
            lo, hi = -90 + j * h, -90 + (j + 1) * h
            if not (lo - rho <= de <= hi + rho):
                continue
            s = j // 12
            n, m = L.chunks_per_stripe[s], L.sub_chunks_per_chunk[j]
            phi = L.sub_stripe_far_edge[j]
            for g in range(n * m):
                if phi + rho >= 90:
                    inside = True
                else:
                    alpha = math.degrees(math.asin(math.sin(math.radians(rho)) / math.cos(math.radians(phi))))
                    left = 360.0 * g / (n * m) - alpha
                    width = 360.0 / (n * m) + 2 * alpha
                    inside = width >= 360 or (ra - left) % 360.0 <= width
                if inside:
                    key = (i, 2 * 85 * s + g // m, (j % 12) * 69 + g % m)
                    if key not in home:
                        want.add(key)
    assert got == want and len(want) > 100


def test_empty_chunks_and_batches(spark):
    two = Layout(num_stripes=2)
    populated = spark.createDataFrame([(0,), (4,)], "chunkId int")
    assert sorted(r.chunkId for r in ch.empty_chunks(populated, two).collect()) == [1, 2, 3, 5, 6, 7]
    chunks = spark.createDataFrame([(340,), (0,), (171,), (170,)], "chunkId int")
    got = {r.chunkId: r.batch for r in ch.chunk_batches(chunks, 3).collect()}
    assert got == {0: 1, 170: 2, 171: 3, 340: 1}


def test_default_region_chunk_count(spark):
    assert ch.chunks_in_box(spark).count() == 7737
    populated = ch.chunks_in_box(spark)
    empty = ch.empty_chunks(populated)
    assert populated.count() + empty.count() == 14450


def test_cone_and_box_across_zero(spark):
    pts = [(1, 359.9, 0.0), (2, 0.1, 0.0), (3, 1.0, 0.0), (4, 180.0, 0.0)]
    df = spark.createDataFrame(pts, "deepSourceId long, ra double, decl double")
    assert sorted(r.deepSourceId for r in search.cone_search(df, 0.0, 0.0, 0.2).collect()) == [1, 2]
    assert sorted(r.deepSourceId for r in search.box_search(df, 359.0, 0.5, -1, 1).collect()) == [1, 2]
    assert sorted(r.deepSourceId for r in search.cone_search(df, 0.0, 0.0, 0.0).collect()) == []


def test_neighbor_join_over_stored_chunks_and_overlap(spark):
    pts = _points()
    df = ch.assign_chunks(spark.createDataFrame(pts, "deepSourceId long, ra double, decl double"))
    margin = ch.overlap_rows(df)
    got = {(r.left_id, r.right_id) for r in search.neighbor_join_stored(df, margin, 0.01).collect()}
    want = {(r.left_id, r.right_id) for r in search.neighbor_pairs(df, 0.01).collect()}
    assert got == want and len(want) > 10


def test_contiguous_batches(spark):
    chunks = spark.createDataFrame([(c,) for c in [5, 1, 9, 3, 7, 11]], "chunkId int")
    got = {r.chunkId: r.batch for r in ch.contiguous_batches(chunks, 3).collect()}
    assert got == {1: 1, 3: 1, 5: 2, 7: 2, 9: 3, 11: 3}
