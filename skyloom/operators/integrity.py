"""Integrity checks and table statistics: keys, orphans, chunk placement, fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyloom.operators.joins import fits_broadcast


def key_violations(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """(table_name, key, rows) for keys that are null in any part or held by several rows."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key])
    return counts.where(any_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), text.alias("key"), F.col("rows").cast("long")
    )


def orphans(children: DataFrame, objects: DataFrame, id_col: str, fk: str, table_name: str,
            key: str = "deepSourceId") -> DataFrame:
    """(table_name, measurement_id, object_id) of children whose object is missing."""
    rows = children.select(F.col(id_col).alias("measurement_id"), F.col(fk).alias("object_id")) \
        .dropDuplicates(["measurement_id"])
    objs = objects.select(F.col(key).alias("object_id")).distinct()
    return rows.join(objs, "object_id", "left_anti").select(
        F.lit(table_name).alias("table_name"), "measurement_id", "object_id"
    )


def child_chunk_mismatch(objects: DataFrame, children: DataFrame, fk: str = "deepSourceId",
                         child_id: str = "scienceCcdExposureId") -> DataFrame:
    """Child rows whose object is missing ('orphan') or sits in another chunk/sub-chunk ('moved').

    Objects are reduced to (id, chunkId, subChunkId), distinct per id, before the left
    join; AQE splits a skewed child partition against that narrow side.
    """
    obj = objects.select(F.col("deepSourceId").alias("_obj"), F.col("chunkId").alias("_oc"),
                         F.col("subChunkId").alias("_os")).dropDuplicates(["_obj"])
    j = children.join(obj, children[fk] == obj["_obj"], "left")
    reason = (
        F.when(F.col("_obj").isNull(), F.lit("orphan"))
        .when((F.col("chunkId") != F.col("_oc")) | (F.col("subChunkId") != F.col("_os")), F.lit("moved"))
    )
    return j.select(F.col(fk).alias("deepSourceId"), child_id, "chunkId", "subChunkId", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def row_hash(df: DataFrame, cols: list[str] | None = None):
    """Order-free 64-bit row hash that distinguishes null from every value.

    Each column contributes its value and a null marker, so (null, 0) and (0, null) and
    rows differing only in which column is null hash differently.
    """
    cols = cols or df.columns
    parts = []
    for c in cols:
        parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.xxhash64(*parts)


def chunk_fingerprints(df: DataFrame, chunk_col: str = "chunkId") -> DataFrame:
    """(chunkId, rows, fingerprint): row count and the exact sum of row hashes per chunk."""
    cols = [c for c in df.columns]
    h = row_hash(df, cols).cast(DecimalType(38, 0))
    return df.groupBy(F.col(chunk_col).cast("int").alias("chunkId")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h).cast(DecimalType(38, 0)).alias("fingerprint"),
    )


def exposures_without_zero_point(measurements: DataFrame, exposures: DataFrame) -> DataFrame:
    """Exposures used by measurements with no usable zero point, and the measurements lost."""
    per_exp = (
        measurements.select("id", "exposure_id").dropDuplicates(["id"])
        .groupBy("exposure_id").agg(F.count(F.lit(1)).alias("measurements"))
    )
    zp = exposures.select(F.col("scienceCcdExposureId").alias("exposure_id"), F.col("fluxMag0").alias("_zp"))
    zp = F.broadcast(zp) if fits_broadcast(zp) else zp
    j = per_exp.join(zp, "exposure_id", "left")
    reason = F.when(F.col("_zp").isNull(), F.lit("missing")).when(F.col("_zp") <= 0, F.lit("nonpositive"))
    return j.select("exposure_id", reason.alias("reason"), "measurements").where(F.col("reason").isNotNull())


def busiest_objects(measurements: DataFrame, k: int = 10, id_col: str = "id", fk: str = "objectId") -> DataFrame:
    """Top-k objects by distinct measurements, ties to the smaller id, with their share.

    Counting is a partial aggregation (one row per object and task crosses the shuffle);
    the top-k is a TakeOrderedAndProject, so only k rows per task reach the final merge.
    """
    rows = measurements.select(id_col, fk).dropDuplicates([id_col])
    counts = rows.groupBy(fk).agg(F.count(F.lit(1)).alias("measurements"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("measurements").desc(), F.col(fk).asc()).limit(k)
    w = Window.orderBy(F.col("measurements").desc(), F.col(fk).asc())
    return top.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(fk).alias("objectId"),
        F.col("measurements").cast("long"),
        (F.col("measurements") / F.col("_total")).alias("share"),
    )


def chunk_population(objects: DataFrame, sources: DataFrame, forced: DataFrame) -> DataFrame:
    """Row counts of the three tables per chunk with at least one object (0 when none)."""
    def per_chunk(df, name):
        return df.groupBy("chunkId").agg(F.count(F.lit(1)).alias(name))

    o = per_chunk(objects, "objects")
    s = per_chunk(sources, "sources")
    f = per_chunk(forced, "forced_sources")
    return (
        o.join(s, "chunkId", "left").join(f, "chunkId", "left")
        .select(F.col("chunkId").cast("int"), F.col("objects").cast("long"),
                F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
                F.coalesce("forced_sources", F.lit(0)).cast("long").alias("forced_sources"))
    )
