"""Jobs over tables laid out for their readers: coverage maps, and objects stored with their measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.photometry import mag_bucket
from skyloom.operators import coverage
from skyloom.operators.distribution import object_magnitudes
from skyloom.operators.footprint import covered_cells
from skyloom.plans.common import store, stored_selection, table
from skyloom.plans.extracts import DUMP_FORCED_SOURCE_EXTRACT_SQL, DUMP_OBJECT_EXTRACT_SQL, DUMP_SOURCE_EXTRACT_SQL
from skyloom.plans.extracts import forced_source_extract, source_extract
from skyloom.plans.selection import _OBJECT_MAGS, COVERED_CELLS_SQL
from skyloom.sources.together import BY, Measured, store_together


def coverage_map(spark: SparkSession, root: str) -> DataFrame:
    """The completely covered sky as the fewest cells, each with its range of level-20 ids and its objects.

    The map is stored; `coverage.cut_to_map` cuts any table with such ids to it.
    """
    objects = table(spark, root, "deep_source")
    cover = store(coverage.merge_cells(covered_cells(objects)), "covered_sky")
    return store(coverage.count_in_map(objects, cover, "deepSourceId"), "coverage_map")


def source_completeness(spark: SparkSession, root: str) -> DataFrame:
    """For each object magnitude: objects, their forced measurements, and how many of those are in Source too."""
    _, selected = stored_selection(spark, root)
    picked = table(spark, root, "deep_source").join(selected.select("deepSourceId"), "deepSourceId", "left_semi")
    objects = object_magnitudes(picked, table(spark, root, "deep_coadd")).select("deepSourceId", mag_bucket("mag").alias("mag"))
    kept = store_together(objects, "deepSourceId", {
        "forced": Measured(forced_source_extract(spark, root, selected).select("deepSourceId", "deepForcedSourceId"),
                           "deepSourceId", "deepForcedSourceId"),
        "sources": Measured(source_extract(spark, root, selected).select("objectId", "id"), "objectId", "id")})
    forced = kept["forced"].select(*BY, F.col("deepForcedSourceId").alias("id"))
    sources = kept["sources"].select(*BY, "id", F.lit(1).alias("in_source"))
    # The two upstream tables may name different objects for one measurement; such rows are found by id alone.
    elsewhere = store(sources.join(forced, [*BY, "id"], "left_anti").select("id"), "sources_elsewhere")
    counted = forced.join(sources, [*BY, "id"], "left").unionByName(
        forced.join(elsewhere, "id", "left_semi").select(*BY, "id", F.lit(-1).alias("in_source")))
    measured = counted.groupBy(*BY).agg(
        F.count_if(F.coalesce("in_source", F.lit(0)) >= 0).alias("forced_sources"), F.count("in_source").alias("sources"))
    return kept["objects"].join(measured, BY, "left").groupBy("mag").agg(
        F.count_if(F.col("part") == 0).alias("objects"),
        F.coalesce(F.sum("forced_sources"), F.lit(0)).cast("long").alias("forced_sources"),
        F.coalesce(F.sum("sources"), F.lit(0)).cast("long").alias("sources"),
    ).withColumn("completeness", F.try_divide("sources", "forced_sources"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

COVERAGE_MAP_SQL = f"""
WITH own AS ({COVERED_CELLS_SQL}),
above AS (SELECT CAST(level AS INTEGER) AS level, CAST(htmId8 AS BIGINT) // CAST(pow(4, 8 - level) AS BIGINT) AS cell, count(*) AS n
          FROM own, range(0, 9) AS levels(level) GROUP BY 1, 2),
covered AS (SELECT level, cell FROM above WHERE n = pow(4, 8 - level)),
cover AS (SELECT level, cell, cell * CAST(pow(4, 20 - level) AS BIGINT) AS first_htmId20,
                 (cell + 1) * CAST(pow(4, 20 - level) AS BIGINT) - 1 AS last_htmId20
          FROM covered c WHERE NOT EXISTS (SELECT 1 FROM covered p WHERE p.level = c.level - 1 AND p.cell = c.cell // 4))
SELECT level, cell, first_htmId20, last_htmId20, count(DISTINCT deepSourceId) AS objects
FROM cover LEFT JOIN deep_source ON htmId20 BETWEEN first_htmId20 AND last_htmId20 GROUP BY 1, 2, 3, 4
"""

SOURCE_COMPLETENESS_SQL = f"""
WITH {_OBJECT_MAGS},
o AS (SELECT deepSourceId, round_even(mag * 10, 0) / 10 AS mag FROM mags
      WHERE deepSourceId IN (SELECT deepSourceId FROM ({DUMP_OBJECT_EXTRACT_SQL}))),
s AS (SELECT DISTINCT id FROM ({DUMP_SOURCE_EXTRACT_SQL})),
f AS (SELECT f.deepSourceId, count(*) AS n, count(s.id) AS kept
      FROM ({DUMP_FORCED_SOURCE_EXTRACT_SQL}) f LEFT JOIN s ON f.deepForcedSourceId = s.id GROUP BY 1)
SELECT mag, count(*) AS objects, CAST(coalesce(sum(n), 0) AS BIGINT) AS forced_sources,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS sources, sum(kept) / nullif(sum(n), 0) AS completeness
FROM o LEFT JOIN f USING (deepSourceId) GROUP BY 1
"""
