"""Integrity and skew checks over the upstream and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators import integrity as ig
from skyloom.plans.common import table


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return (
        ig.key_violations(table(spark, root, "deep_source"), ["deepSourceId"], "deep_source")
        .unionByName(ig.key_violations(table(spark, root, "run_forced_source"), ["id"], "run_forced_source"))
        .unionByName(ig.key_violations(table(spark, root, "deep_forced_source"),
                                       ["deepSourceId", "scienceCcdExposureId"], "deep_forced_source"))
    )


def orphan_measurements(spark: SparkSession, root: str) -> DataFrame:
    objects = table(spark, root, "deep_source")
    return ig.orphans(table(spark, root, "run_forced_source"), objects, "id", "objectId", "run_forced_source") \
        .unionByName(ig.orphans(table(spark, root, "deep_forced_source"), objects, "deepForcedSourceId",
                                "deepSourceId", "deep_forced_source"))


def exposures_without_zero_point(spark: SparkSession, root: str) -> DataFrame:
    return ig.exposures_without_zero_point(table(spark, root, "run_forced_source"), table(spark, root, "ccd_exposure"))


def busiest_objects(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ig.busiest_objects(table(spark, root, "run_forced_source"), k)


def chunk_population(spark: SparkSession, root: str) -> DataFrame:
    from skyloom.operators.chunking import assign_chunks
    from skyloom.plans.common import stored_selection
    from skyloom.plans.extracts import forced_source_extract, object_extract, source_extract

    _, selected = stored_selection(spark, root)
    o = assign_chunks(object_extract(spark, root, selected).select("ra", "decl"))
    s = assign_chunks(source_extract(spark, root, selected).select("ra", "decl"))
    f = assign_chunks(forced_source_extract(spark, root, selected).select("ra", "decl"))
    return ig.chunk_population(o, s, f)


def child_chunk_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Checks the replicated ForcedSource copies against the replicated objects."""
    from skyloom.plans.chunks import duplicate_sky_children, duplicate_sky_objects
    from skyloom.plans.common import store

    place = ["deepSourceId", "chunkId", "subChunkId"]
    objects = store(duplicate_sky_objects(spark, root).select(*place), "object_copies")
    children = store(duplicate_sky_children(spark, root), "forced_source_copies")
    return ig.child_chunk_mismatch(objects, children)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the upstream tables registered as views, what the job of the
# same name returns; tests compare the job with it.

KEY_VIOLATIONS_SQL = """
SELECT 'deep_source' AS table_name, coalesce(CAST(deepSourceId AS VARCHAR), 'NULL') AS key, count(*) AS rows
FROM deep_source GROUP BY deepSourceId HAVING count(*) > 1 OR deepSourceId IS NULL
UNION ALL
SELECT 'run_forced_source', coalesce(CAST(id AS VARCHAR), 'NULL'), count(*)
FROM run_forced_source GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'deep_forced_source',
       coalesce(CAST(deepSourceId AS VARCHAR), 'NULL') || ',' || coalesce(CAST(scienceCcdExposureId AS VARCHAR), 'NULL'),
       count(*)
FROM deep_forced_source GROUP BY deepSourceId, scienceCcdExposureId
HAVING count(*) > 1 OR deepSourceId IS NULL OR scienceCcdExposureId IS NULL
"""

ORPHAN_MEASUREMENTS_SQL = """
SELECT DISTINCT 'run_forced_source' AS table_name, id AS measurement_id, objectId AS object_id
FROM run_forced_source WHERE objectId NOT IN (SELECT deepSourceId FROM deep_source)
UNION ALL
SELECT DISTINCT 'deep_forced_source', deepForcedSourceId, deepSourceId
FROM deep_forced_source WHERE deepSourceId NOT IN (SELECT deepSourceId FROM deep_source)
"""

EXPOSURES_WITHOUT_ZERO_POINT_SQL = """
WITH m AS (SELECT exposure_id, count(DISTINCT id) AS measurements FROM run_forced_source GROUP BY 1)
SELECT m.exposure_id, CASE WHEN e.scienceCcdExposureId IS NULL THEN 'missing' ELSE 'nonpositive' END AS reason,
       m.measurements
FROM m LEFT JOIN ccd_exposure e ON m.exposure_id = e.scienceCcdExposureId
WHERE e.scienceCcdExposureId IS NULL OR e.fluxMag0 <= 0
"""

BUSIEST_OBJECTS_SQL = """
WITH r AS (SELECT DISTINCT id, objectId FROM run_forced_source),
c AS (SELECT objectId, count(*) AS measurements FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY measurements DESC, objectId) AS INTEGER) AS rank, objectId, measurements,
       measurements / (SELECT count(*) FROM r) AS share
FROM c ORDER BY measurements DESC, objectId LIMIT 10
"""
