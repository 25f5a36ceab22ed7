"""Streaming Source extract and ForcedSource chunk append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.operators import extract as ex
from skyloom.operators.chunking import assign_chunks
from skyloom.schemas import DEEP_FORCED_SOURCE, FORCED_SOURCE, SOURCE, names


def _stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def source_extract_stream(
    spark: SparkSession,
    landing: str,
    exposures: DataFrame,
    selected: DataFrame,
    output: str,
    checkpoint: str,
    band: int = 2,
    limit: float = 22.5,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends (ra, decl, the 87 measurement columns) of each arriving measurement that
    passes the Source extract's band, zero-point, magnitude and selection tests.

    The zero points and the selected objects are static tables joined to each micro-batch
    (stream-static inner joins); ids already written are dropped by the state store.
    """
    rows = _stream(spark, landing, SOURCE, max_files)
    cand = ex.band_filter(rows, band, "exposure_filter_id")
    z = exposures.select(F.col("scienceCcdExposureId").alias("exposure_id"), F.col("fluxMag0").alias("_zp"))
    cand = cand.join(F.broadcast(z) if ex.fits_broadcast(z) else z, "exposure_id", "inner")
    cut = ex.magnitude_cut(cand, "flux_psf", "_zp", limit).drop("_zp")
    sel = selected.select(F.col("deepSourceId").alias("objectId"), "ra", "decl")
    joined = cut.join(F.broadcast(sel) if ex.fits_broadcast(sel) else sel, "objectId", "inner")
    out = joined.dropDuplicates(["id"]).select("ra", "decl", *names(SOURCE))
    writer = out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def forced_chunk_append_stream(
    spark: SparkSession,
    landing: str,
    selected: DataFrame,
    output: str,
    checkpoint: str,
    band: int = 2,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends the 13 ForcedSource columns of arriving band measurements of selected
    objects into per-chunk partitions of the store (the object's chunk)."""
    rows = _stream(spark, landing, DEEP_FORCED_SOURCE, max_files)
    picked = ex.band_filter(rows, band, "filterId")
    sel = assign_chunks(selected.select("deepSourceId", "ra", "decl")).select("deepSourceId", "chunkId", "subChunkId")
    joined = picked.join(F.broadcast(sel) if ex.fits_broadcast(sel) else sel, "deepSourceId", "inner")
    deduped = joined.dropDuplicates(["deepForcedSourceId"])
    out = deduped.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("psfFlux", "psfFluxSigma")}) \
        .select(*names(FORCED_SOURCE))
    writer = out.writeStream.format("parquet").partitionBy("chunkId").option("path", output) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
