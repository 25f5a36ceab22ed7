import numpy as np
from pyspark.sql import functions as F

from skyloom.functions.chunks import chunk_columns
from skyloom.functions.htm import cell_vertices, htm_ids, htm_id20, unit_vectors
from skyloom.layout import DEFAULT_LAYOUT, Layout

KNOWN = [  # ra, decl, level-8 id, level-20 id, chunkId, subChunkId
    (10.0, 20.0, 1029906, 17278962273766, 8674, 764),
    (200.0, -30.0, 661062, 11090789593805, 4841, 277),
    (359.9, 0.1, 786432, 13194155508543, 7308, 425),
]


def test_known_cells():
    ra = np.array([k[0] for k in KNOWN])
    dec = np.array([k[1] for k in KNOWN])
    assert list(htm_ids(ra, dec, 8)) == [k[2] for k in KNOWN]
    assert list(htm_ids(ra, dec, 20)) == [k[3] for k in KNOWN]


def test_points_lie_in_their_cells():
    rng = np.random.default_rng(7)
    ra = rng.uniform(0, 360, 2000)
    dec = np.degrees(np.arcsin(rng.uniform(-1, 1, 2000)))
    ra = np.concatenate([ra, [0.0, 90.0, 180.0, 270.0, 0.0, 45.0]])
    dec = np.concatenate([dec, [0.0, 0.0, 90.0, -90.0, 89.999, -0.0]])
    ids20 = htm_ids(ra, dec, 20)
    ids8 = htm_ids(ra, dec, 8)
    assert (ids20 >> 24 == ids8).all()
    p = unit_vectors(ra, dec)
    v = cell_vertices(ids8, 8)
    for k in range(3):
        a, b = v[:, k], v[:, (k + 1) % 3]
        assert (np.einsum("ij,ij->i", np.cross(a, b), p) >= -1e-12).all()


def test_layout_counts():
    assert DEFAULT_LAYOUT.max_sub_chunks == 69
    assert len(DEFAULT_LAYOUT.chunk_ids()) == 8983
    total = sum(DEFAULT_LAYOUT.chunks_per_stripe[s] * sum(DEFAULT_LAYOUT.sub_chunks_per_chunk[s * 12:(s + 1) * 12])
                for s in range(85))
    assert total == 1300320


def test_known_chunks_and_udf(spark):
    df = spark.createDataFrame([(k[0], k[1]) for k in KNOWN], "ra double, decl double")
    out = df.select(htm_id20("ra", "decl").alias("h"), *[c.alias(n) for n, c in chunk_columns("ra", "decl").items()]).collect()
    assert [(r.h, r.chunkId, r.subChunkId) for r in out] == [(k[3], k[4], k[5]) for k in KNOWN]


def test_chunks_match_direct_evaluation(spark):
    """Chunk ids from column arithmetic equal a direct evaluation of the layout rules."""
    L = DEFAULT_LAYOUT
    rng = np.random.default_rng(3)
    pts = [(float(r), float(d)) for r, d in zip(rng.uniform(0, 360, 500), rng.uniform(-90, 90, 500))]
    pts += [(0.0, -90.0), (359.999999, 90.0), (-10.0, 0.0), (360.0, 0.0)]
    got = spark.createDataFrame(pts, "ra double, decl double").select(
        "ra", "decl", *[c.alias(n) for n, c in chunk_columns("ra", "decl").items()]).collect()
    h = L.sub_stripe_height
    for r in got:
        ra = r.ra % 360.0
        j = min(int(np.floor((r.decl + 90) / h)), L.total_sub_stripes - 1)
        s = j // 12
        n, m = L.chunks_per_stripe[s], L.sub_chunks_per_chunk[j]
        g = min(int(np.floor(ra * n * m / 360.0)), n * m - 1)
        assert r.chunkId == 2 * 85 * s + g // m
        assert r.subChunkId == (j % 12) * 69 + g % m


def test_fine_grid_layout_by_formula(spark):
    grid = Layout(num_stripes=3600, num_sub_stripes=1)
    df = spark.range(1).select(F.lit(12.5).alias("ra"), F.lit(-33.3).alias("decl"))
    r = df.select(*[c.alias(n) for n, c in chunk_columns("ra", "decl", grid).items()]).first()
    j = int(np.floor((-33.3 + 90) / grid.sub_stripe_height))
    n = grid.chunks_per_stripe[j]
    assert r.chunkId == 2 * 3600 * j + int(np.floor(12.5 * n / 360.0))
