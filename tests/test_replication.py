import hashlib
import os
from skyloom.operators.integrity import child_chunk_mismatch, chunk_fingerprints
from skyloom.operators.joins import director_join
from skyloom.plans.common import table

BOX = (355.0, 5.0, -2.0, 2.0)


def test_salted_director_join_equals_plain_join(spark):
    child = spark.createDataFrame([(i, 7 if i % 3 else i) for i in range(300)], "id long, obj long")
    director = spark.createDataFrame([(k, float(k)) for k in range(300)], "obj long, ra double")
    plain = sorted(child.join(director, "obj").collect())
    salted = sorted(director_join(child, director, "obj", hot_threshold=10, allow_broadcast=False).collect())
    assert plain == salted and len(plain) == 300


def test_fingerprints_ignore_order_and_see_nulls(spark):
    rows = [(1, None, 0), (2, 5, 0), (3, 0, 1)]
    a = spark.createDataFrame(rows, "id long, v int, chunkId int")
    b = spark.createDataFrame(list(reversed(rows)), "id long, v int, chunkId int").repartition(3)
    fa = sorted(map(tuple, chunk_fingerprints(a).collect()))
    assert fa == sorted(map(tuple, chunk_fingerprints(b).collect()))
    c = spark.createDataFrame([(1, 0, 0), (2, 5, 0), (3, 0, 1)], "id long, v int, chunkId int")
    assert fa != sorted(map(tuple, chunk_fingerprints(c).collect()))
