"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Gives every node of `edges` (a, b) the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: every node sends its larger neighbours to
    the smallest node it knows, then its smaller ones.  What remains is one star for each
    component, after a number of rounds that grows with the logarithm of the longest path.
    Edges of a node to itself and repeated edges are ignored; no edges give no rows.
    """
    a, b = F.col("a"), F.col("b")
    star = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return star.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                star.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u")
        star = stored(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "edges")
