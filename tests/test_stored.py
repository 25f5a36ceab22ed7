"""Tables laid out for their readers: coverage maps, objects with their measurements, repairs, crowded sub-chunks."""

import os
import random

from skyloom.operators import chunking, coverage, search
from skyloom.sources.together import BY, Measured, store_together


def test_cells_merge_upwards_and_cut_tables(spark):
    # All of cell 8 of level 0 but one cell of level 8, and one cell far away.
    inside = set(range(8 * 4 ** 8, 9 * 4 ** 8)) - {8 * 4 ** 8 + 5}
    cells = spark.createDataFrame([(c,) for c in [*inside, 15 * 4 ** 8, 15 * 4 ** 8, None]], "cell long")
    cover = coverage.merge_cells(cells).cache()
    rows = cover.collect()
    assert len(rows) == 3 * 8 + 1 and sum(4 ** (8 - r.level) for r in rows) == len(inside) + 1
    ids = [c * 4 ** 12 + k for c in (8 * 4 ** 8, 8 * 4 ** 8 + 5, 9 * 4 ** 8 - 1, 9 * 4 ** 8, 15 * 4 ** 8) for k in (0, 4 ** 12 - 1)]
    table = spark.createDataFrame([(i, i) for i in ids] + [(0, None)], "id long, htmId20 long")
    want = {i for i in ids if i >> 24 in inside or i >> 24 == 15 * 4 ** 8}
    for most in (1, 2, 64):
        assert {r.id for r in coverage.cut_to_map(table, cover, most_ranges=most).collect()} == want
    assert coverage.cut_to_map(table, cover.where("level > 99")).count() == 0


def test_tables_stored_together_join_without_moving_rows(spark):
    rnd = random.Random(5)
    objects = spark.createDataFrame([(i, f"o{i}") for i in range(50)], "oid long, name string")
    # Object 7 has a third of all measurements; some belong to no known object.
    rows = [(m, 7 if m % 3 == 0 else rnd.randrange(60)) for m in range(3000)]
    table = spark.createDataFrame(rows, "mid long, oid long")
    kept = store_together(objects, "oid", {"seen": Measured(table, "oid", "mid")}, buckets=4, part_rows=100)
    assert kept["objects"].where("part = 0").count() == 50 and kept["objects"].where("oid = 7").count() >= 10
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = kept["seen"].select(*BY, "mid").join(kept["objects"].select(*BY, "name"), BY)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.mid, r.name) for r in joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == sorted((m, f"o{o}") for m, o in rows if o < 50)


def test_crowded_sub_chunks_are_split(spark):
    rnd = random.Random(3)
    pts = [(i, (rnd.uniform(-0.04, 0.04)) % 360, rnd.uniform(0.01, 0.1)) for i in range(400)]
    pts += [(400 + i, rnd.uniform(0, 360), rnd.uniform(89.9, 90)) for i in range(300)] + [(700 + i, 10.0, 5.0) for i in range(30)]
    objects = chunking.assign_chunks(spark.createDataFrame(pts, "deepSourceId long, ra double, decl double"))
    margin = chunking.overlap_rows(objects)
    want = sorted((r.left_id, r.right_id) for r in search.neighbor_pairs(objects, 0.01).collect())
    for crowded, hot_rows in ((2000, 50_000), (10, 50_000), (10, 8)):
        got = sorted((r.left_id, r.right_id) for r in search.neighbor_join_stored(
            objects, margin, 0.01, crowded=crowded, hot_rows=hot_rows).collect())
        assert got == want and len(want) > 400
