"""Jobs over repeated measurements: light curves, zero points won back, and agreement of the two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.photometry import dn_to_flux, dn_to_flux_sigma, finite
from skyloom.operators.extract import zero_points
from skyloom.operators.joins import director_join, fits_broadcast
from skyloom.plans.common import store, table
from skyloom.plans.selection import _flux, _sigma


def calibrated_measurements(forced: DataFrame, exposures: DataFrame) -> DataFrame:
    """Distinct forced measurements with calibrated `flux` and `sigma` and the `time` of their exposure."""
    rows = forced.select("deepForcedSourceId", "deepSourceId", "scienceCcdExposureId", "filterId", "psfFlux",
                         "psfFluxSigma").dropDuplicates(["deepForcedSourceId"])
    zp = exposures.select("scienceCcdExposureId", "fluxMag0", "fluxMag0Sigma", F.col("taiMidPoint").alias("time"))
    return rows.join(F.broadcast(zp) if fits_broadcast(zp) else zp, "scienceCcdExposureId").select(
        "deepForcedSourceId", "deepSourceId", "filterId", "time", dn_to_flux("psfFlux", "fluxMag0").alias("flux"),
        dn_to_flux_sigma("psfFlux", "psfFluxSigma", "fluxMag0", "fluxMag0Sigma").alias("sigma"))


def build_light_curves(spark: SparkSession, root: str) -> DataFrame:
    """Stores each object's calibrated measurements by band and time; returns how much each curve varies.

    chi2 sums the squared distances from the weighted mean in units of sigma; it is null for a single
    measurement.  The curves are range-partitioned, so that one much observed object fills several files.
    """
    rows = calibrated_measurements(table(spark, root, "deep_forced_source"), table(spark, root, "ccd_exposure"))
    order = ["deepSourceId", "filterId", "time"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = store(rows.where(F.col("flux").isNotNull() & (F.col("sigma") > 0)).repartitionByRange(n, *order)
                   .sortWithinPartitions(*order), "light_curves")
    points = points.withColumn("curve", F.struct("deepSourceId", "filterId"))
    weight, time = 1 / (F.col("sigma") * F.col("sigma")), F.when(~F.isnan("time"), F.col("time"))
    means = store(points.groupBy("curve").agg(
        F.count(F.lit(1)).alias("measurements"), (F.sum(F.col("flux") * weight) / F.sum(weight)).alias("mean_flux"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time")), "light_curve_means")
    off = (F.col("flux") - F.col("mean_flux")) / F.col("sigma")
    spread = director_join(points.select("curve", "flux", "sigma"), means.select("curve", "mean_flux"), "curve") \
        .groupBy("curve").agg(F.sum(off * off).alias("chi2"))
    return means.join(spread, "curve").select(
        "curve.deepSourceId", "curve.filterId", "measurements", "mean_flux",
        F.when(F.col("measurements") > 1, F.col("chi2")).alias("chi2"), "first_time", "last_time")


def recover_zero_points(spark: SparkSession, root: str) -> DataFrame:
    """Zero points of uncalibrated exposures, from objects that calibrated exposures show in the same band.

    Also stores a zero-point table that holds the usable values unchanged and the recovered ones.
    """
    exposures = table(spark, root, "ccd_exposure")
    usable = exposures.where(finite("fluxMag0") & (F.col("fluxMag0") > 0))
    known = usable.select(F.col("scienceCcdExposureId").alias("exposure_id"), F.col("fluxMag0").cast("double").alias("known")) \
        .dropDuplicates(["exposure_id"])
    rows = table(spark, root, "run_forced_source").select("id", "exposure_id", "exposure_filter_id", "objectId", "flux_psf") \
        .dropDuplicates(["id"]).where("exposure_id is not null")
    rows = store(rows.join(F.broadcast(known) if fits_broadcast(known) else known, "exposure_id", "left").select(
        "exposure_id", "known", F.when(finite("flux_psf"), F.col("flux_psf")).alias("flux"), "objectId",
        F.struct("objectId", "exposure_filter_id").alias("seen")), "measured_exposures")
    bright = rows.where("flux is not null and objectId is not null and seen.exposure_filter_id is not null")
    references = bright.where("known is not null").groupBy("seen").agg(F.avg(F.col("flux") / F.col("known")).alias("reference"))
    compared = director_join(bright.where("known is null").drop("known"), store(references, "object_references"), "seen")
    zero_point = F.when((F.sum("flux") > 0) & (F.sum("reference") > 0), F.sum("flux") / F.sum("reference"))
    won = compared.groupBy("exposure_id").agg(F.count_distinct("objectId").alias("objects"), zero_point.alias("fluxMag0"))
    found = store(rows.where("known is null").select("exposure_id").distinct().join(won, "exposure_id", "left").select(
        "exposure_id", F.coalesce("objects", F.lit(0)).cast("long").alias("objects"), "fluxMag0"), "recovered_zero_points")
    added = found.where("fluxMag0 is not null").select(
        F.col("exposure_id").alias("scienceCcdExposureId"), "fluxMag0", F.lit(None).cast("float").alias("fluxMag0Sigma"))
    store(zero_points(usable.select(*added.columns).unionByName(added)), "zero_points")
    return found


def reconcile_measurements(spark: SparkSession, root: str) -> DataFrame:
    """What differs between the two upstream tables of the same measurements: one row for each difference."""
    value = lambda c: F.when(~F.isnan(c), F.col(c)).cast("float")
    run = table(spark, root, "run_forced_source").dropDuplicates(["id"]).select(
        F.col("id").alias("run_id"), F.struct(
            F.col("objectId").alias("object"), F.col("exposure_id").alias("exposure"),
            F.col("exposure_filter_id").alias("band"), value("flux_psf").alias("flux")).alias("run"))
    deep = table(spark, root, "deep_forced_source").dropDuplicates(["deepForcedSourceId"]).select(
        F.col("deepForcedSourceId").alias("deep_id"), F.struct(
            F.col("deepSourceId").alias("object"), F.col("scienceCcdExposureId").alias("exposure"),
            F.col("filterId").alias("band"), value("psfFlux").alias("flux")).alias("deep"))
    unlike = F.array_compact(F.array(*[
        F.when(~F.col(f"run.{c}").eqNullSafe(F.col(f"deep.{c}")), F.lit(c)) for c in ("object", "exposure", "band", "flux")]))
    found = F.when(F.col("deep").isNull(), F.array(F.lit("only_run"))).when(
        F.col("run").isNull(), F.array(F.lit("only_deep"))).otherwise(unlike)
    return run.join(deep, F.col("run_id") == F.col("deep_id"), "full_outer").select(
        F.coalesce("run_id", "deep_id").alias("measurement_id"), F.explode(found).alias("difference"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the upstream tables registered as views, what the job of the
# same name returns; tests compare the job with it.

BUILD_LIGHT_CURVES_SQL = f"""
WITH m AS (SELECT DISTINCT deepForcedSourceId, deepSourceId, filterId, scienceCcdExposureId,
                  CAST(psfFlux AS DOUBLE) AS dn, CAST(psfFluxSigma AS DOUBLE) AS ds FROM deep_forced_source),
e AS (SELECT scienceCcdExposureId, taiMidPoint AS t, CAST(fluxMag0 AS DOUBLE) AS zp, CAST(fluxMag0Sigma AS DOUBLE) AS zs
      FROM ccd_exposure),
p AS (SELECT deepSourceId, filterId, CASE WHEN NOT isnan(t) THEN t END AS t, {_flux('dn', 'zp')} AS f,
             {_sigma('dn', 'ds', 'zp', 'zs')} AS s FROM m JOIN e USING (scienceCcdExposureId)),
k AS (SELECT * FROM p WHERE f IS NOT NULL AND s > 0),
a AS (SELECT deepSourceId, filterId, count(*) AS n, sum(f / (s * s)) / sum(1 / (s * s)) AS mean FROM k GROUP BY ALL)
SELECT deepSourceId, filterId, any_value(n) AS measurements, any_value(mean) AS mean_flux,
       CASE WHEN any_value(n) > 1 THEN sum(((f - mean) / s) * ((f - mean) / s)) END AS chi2,
       min(t) AS first_time, max(t) AS last_time
FROM k JOIN a USING (deepSourceId, filterId) GROUP BY deepSourceId, filterId
"""

RECOVER_ZERO_POINTS_SQL = """
WITH m AS (SELECT DISTINCT id, exposure_id, exposure_filter_id AS band, objectId,
                  CASE WHEN isfinite(flux_psf) THEN flux_psf END AS f FROM run_forced_source),
z AS (SELECT scienceCcdExposureId AS exposure_id, CAST(fluxMag0 AS DOUBLE) AS zp FROM ccd_exposure
      WHERE isfinite(fluxMag0) AND fluxMag0 > 0),
r AS (SELECT objectId, band, avg(f / zp) AS reference FROM m JOIN z USING (exposure_id) WHERE f IS NOT NULL GROUP BY ALL),
u AS (SELECT * FROM m WHERE exposure_id NOT IN (SELECT exposure_id FROM z)),
c AS (SELECT exposure_id, count(DISTINCT objectId) AS objects, sum(f) AS f, sum(reference) AS r
      FROM u JOIN r USING (objectId, band) WHERE f IS NOT NULL GROUP BY exposure_id)
SELECT exposure_id, coalesce(objects, 0) AS objects, CASE WHEN f > 0 AND r > 0 THEN f / r END AS fluxMag0
FROM (SELECT DISTINCT exposure_id FROM u) LEFT JOIN c USING (exposure_id)
"""

RECONCILE_MEASUREMENTS_SQL = """
WITH r AS (SELECT DISTINCT id, objectId, exposure_id, exposure_filter_id,
                  CAST(CASE WHEN NOT isnan(flux_psf) THEN flux_psf END AS FLOAT) AS f FROM run_forced_source),
d AS (SELECT DISTINCT deepForcedSourceId, deepSourceId, scienceCcdExposureId, filterId,
             CASE WHEN NOT isnan(psfFlux) THEN psfFlux END AS f FROM deep_forced_source),
b AS (SELECT id, objectId IS DISTINCT FROM deepSourceId AS o, exposure_id IS DISTINCT FROM scienceCcdExposureId AS e,
             exposure_filter_id IS DISTINCT FROM filterId AS b, r.f IS DISTINCT FROM d.f AS f
      FROM r JOIN d ON r.id = d.deepForcedSourceId)
SELECT id AS measurement_id, 'object' AS difference FROM b WHERE o
UNION ALL SELECT id, 'exposure' FROM b WHERE e
UNION ALL SELECT id, 'band' FROM b WHERE b
UNION ALL SELECT id, 'flux' FROM b WHERE f
UNION ALL SELECT id, 'only_run' FROM r WHERE id NOT IN (SELECT deepForcedSourceId FROM d)
UNION ALL SELECT deepForcedSourceId, 'only_deep' FROM d WHERE deepForcedSourceId NOT IN (SELECT id FROM r)
"""
