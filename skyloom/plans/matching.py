"""Matching a new extraction to the known objects by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.chunks import chunk_columns
from skyloom.functions.sphere import haversine_deg
from skyloom.operators.chunking import overlap_rows
from skyloom.operators.joins import spread_hot_keys
from skyloom.operators.search import search_grid
from skyloom.plans.common import table
from skyloom.sources import tsv


def nearest_objects(points: DataFrame, objects: DataFrame, radius: float, hot_threshold: int | None = None) -> DataFrame:
    """Adds to each of `points` (ra, decl, and columns that tell the rows apart) the nearest object within `radius`.

    The new columns are matched_id (the smaller id on a tie), distance in degrees, and candidates, the
    number of objects within `radius`.  Points and objects meet in grid cells a few radii wide.  A point
    with a latitude beyond 90 degrees, or without a position, matches nothing.
    """
    spark, own = points.sparkSession, [c for c in points.columns if c not in ("ra", "decl")]
    grid = search_grid(radius + 1e-6)
    usable = F.coalesce((F.abs("decl") <= 90.0) & F.col("ra").isNotNull(), F.lit(False))
    home = objects.where(usable).select("deepSourceId", "ra", "decl").dropDuplicates(["deepSourceId"]) \
        .withColumns(chunk_columns("ra", "decl", grid))
    near = home.unionByName(overlap_rows(home, grid)).select(
        F.col("deepSourceId").alias("near_id"), F.col("ra").alias("near_ra"), F.col("decl").alias("near_decl"),
        F.col("chunkId").alias("cell"))
    placed = points.withColumns({c: F.when(usable, F.col(c)).otherwise(F.lit(0.0)) for c in ("ra", "decl")} | {"usable": usable})
    placed = placed.withColumns(chunk_columns("ra", "decl", grid)).select(
        *own, "ra", "decl", F.when(F.col("usable"), F.col("chunkId")).alias("cell"))
    threshold = hot_threshold if hot_threshold is not None else int(spark.conf.get("skyloom.join.hotKeyRows", "2000000"))
    left, right = spread_hot_keys(placed, near, "cell", threshold, 16) or (
        placed.withColumn("_salt", F.lit(0)), near.withColumn("_salt", F.lit(0)))
    right = right.withColumnsRenamed({"cell": "near_cell", "_salt": "near_salt"})
    angle = haversine_deg("ra", "decl", "near_ra", "near_decl")
    met = left.join(right, (F.col("cell") == F.col("near_cell")) & (F.col("_salt") == F.col("near_salt")) & (angle <= radius), "left")
    best = F.min(F.when(F.col("near_id").isNotNull(), F.struct(angle.alias("distance"), "near_id")))
    return met.groupBy(*own).agg(best.alias("best"), F.count("near_id").alias("candidates")).select(
        *own, F.col("best.near_id").alias("matched_id"), "best.distance", "candidates")


def match_new_extraction(spark: SparkSession, root: str, radius: float = 0.01667) -> DataFrame:
    """The known object nearest to every good line of an Object dump, to tell known objects from new ones."""
    lines = tsv.parse_lines(table(spark, root, "object_dump_lines")).select(
        "file_name", "line_no", F.col("deepSourceId").alias("new_id"), "ra", "decl")
    return nearest_objects(lines, table(spark, root, "deep_source"), radius)
