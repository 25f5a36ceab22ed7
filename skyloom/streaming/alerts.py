"""Alerts for measurements much brighter or fainter than their object in the stacked image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.functions.photometry import dn_to_flux, dn_to_flux_sigma
from skyloom.operators.extract import attach_zero_point
from skyloom.operators.joins import fits_broadcast
from skyloom.schemas import DEEP_FORCED_SOURCE


def object_brightness(objects: DataFrame, coadds: DataFrame) -> DataFrame:
    """(deepSourceId, filterId, object_flux, object_sigma) of every distinct object, calibrated."""
    rows = objects.select("deepSourceId", "filterId", "deepCoaddId", "psfFlux", "psfFluxSigma").dropDuplicates(["deepSourceId"])
    return attach_zero_point(rows, coadds, "deepCoaddId").select(
        "deepSourceId", "filterId", dn_to_flux("psfFlux", "fluxMag0").alias("object_flux"),
        dn_to_flux_sigma("psfFlux", "psfFluxSigma", "fluxMag0", "fluxMag0Sigma").alias("object_sigma"))


def brightness_alert_stream(
    spark: SparkSession,
    landing: str,
    exposures: DataFrame,
    brightness: DataFrame,
    output: str,
    checkpoint: str,
    threshold: float = 5.0,
) -> StreamingQuery:
    """Appends an alert for each arriving measurement at least `threshold` sigmas off its object in the same band.

    Measurements whose alert was written are dropped by the state store, so repeats and restarts add nothing.
    """
    rows = spark.readStream.schema(DEEP_FORCED_SOURCE).parquet(landing)
    measured = attach_zero_point(rows, exposures, "scienceCcdExposureId").select(
        "deepForcedSourceId", "deepSourceId", "scienceCcdExposureId", "filterId",
        dn_to_flux("psfFlux", "fluxMag0").alias("flux"),
        dn_to_flux_sigma("psfFlux", "psfFluxSigma", "fluxMag0", "fluxMag0Sigma").alias("sigma"))
    known = F.broadcast(brightness) if fits_broadcast(brightness) else brightness
    error = F.sqrt(F.col("sigma") * F.col("sigma") + F.col("object_sigma") * F.col("object_sigma"))
    judged = measured.join(known, ["deepSourceId", "filterId"]).withColumn(
        "significance", F.when(error > 0, (F.col("flux") - F.col("object_flux")) / error))
    alerts = judged.where(F.abs("significance") >= threshold).dropDuplicates(["deepForcedSourceId"]).select(
        "deepForcedSourceId", "deepSourceId", "scienceCcdExposureId", "filterId", "flux", "object_flux", "significance")
    return alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start()
