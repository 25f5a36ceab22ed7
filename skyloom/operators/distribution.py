"""Magnitude distributions and the choice of a brightness cut.

The histogram groups objects by 0.1-magnitude bucket (partial aggregation, so only
one row per bucket and task is shuffled).  Its cumulative form is a running-sum window
over the buckets, which are at most a few hundred rows; the window is unpartitioned on
purpose because its input is that small aggregate, never the object table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.photometry import dn_to_ab_mag, mag_bucket


def object_magnitudes(objects: DataFrame, coadds: DataFrame, flux: str = "psfFlux") -> DataFrame:
    """(deepSourceId, mag) for distinct objects with a coadd (inner join on deepCoaddId)."""
    zp = coadds.select("deepCoaddId", F.col("fluxMag0").alias("_zp"))
    return (
        objects.select("deepSourceId", "deepCoaddId", flux)
        .dropDuplicates(["deepSourceId"])
        .join(F.broadcast(zp) if _small(zp) else zp, "deepCoaddId", "inner")
        .select("deepSourceId", dn_to_ab_mag(flux, "_zp").alias("mag"))
    )


def _small(df: DataFrame) -> bool:
    from skyloom.operators.joins import fits_broadcast

    return fits_broadcast(df)


def mag_histogram(mags: DataFrame, mag_col: str = "mag", digits: int = 1) -> DataFrame:
    """(mag, num_sources) per bucket, with one null bucket for rows without a magnitude."""
    scale = 10 ** digits
    return (
        mags.groupBy(F.rint(F.col(mag_col) * F.lit(float(scale))).alias("_tenths"))
        .agg(F.count(F.lit(1)).alias("num_sources"))
        .select((F.col("_tenths") / F.lit(float(scale))).alias("mag"), "num_sources")
    )


def cumulative_counts(hist: DataFrame) -> DataFrame:
    """Running total of each non-null bucket over all buckets at that magnitude or brighter."""
    w = Window.orderBy("mag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hist.where(F.col("mag").isNotNull())
        .select("mag", F.sum("num_sources").over(w).cast("long").alias("num_sources"))
    )


def mag_threshold(cumulative: DataFrame, budget: float) -> DataFrame:
    """The bucket with the largest running total strictly below `budget` (no row if none)."""
    return (
        cumulative.where(F.col("num_sources") < F.lit(budget))
        .orderBy(F.col("num_sources").desc())
        .limit(1)
    )


def sampling_budget(objects: DataFrame, forced: DataFrame, band: int = 2, per_object_target: float = 19.44) -> DataFrame:
    """Measurements per object, the fraction of objects to keep and the object budget."""
    n_obj = objects.select(F.countDistinct("deepSourceId").alias("objects"))
    n_meas = forced.where(F.col("filterId") == band).select(
        F.countDistinct("deepForcedSourceId").alias("measurements")
    )
    return (
        n_obj.crossJoin(n_meas)
        .withColumn("per_object", F.col("measurements") / F.col("objects"))
        .withColumn("fraction", F.lit(per_object_target) / F.col("per_object"))
        .withColumn("budget", F.col("fraction") * F.col("objects"))
    )


def approx_quantile_mag(mags: DataFrame, fraction: float = 0.215, accuracy: int = 10000) -> DataFrame:
    """A magnitude whose rank among non-null magnitudes lies within about 1/accuracy of `fraction`."""
    return mags.where(F.col("mag").isNotNull()).agg(
        F.lit(float(fraction)).alias("fraction"),
        F.percentile_approx("mag", F.lit(float(fraction)), accuracy).alias("mag"),
    )


def approx_cell_counts(objects: DataFrame, levels=(8, 11, 20), rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct cells at several levels, in one pass."""
    aggs = [
        F.approx_count_distinct(F.shiftright("htmId20", 2 * (20 - lv)), rsd).alias(f"l{lv}") for lv in levels
    ]
    row = objects.agg(*aggs)
    stack = ", ".join(f"{lv}, CAST(l{lv} AS DOUBLE)" for lv in levels)
    return row.selectExpr(f"stack({len(levels)}, {stack}) AS (level, estimate)")


def histogram_comparison(obj_hist: DataFrame, meas_hist: DataFrame) -> DataFrame:
    """Full outer join of two histograms with each side's share of its own total."""
    o = obj_hist.select(F.col("mag"), F.col("num_sources").alias("objects"))
    m = meas_hist.select(F.col("mag"), F.col("num_sources").alias("measurements"))
    joined = o.join(m, o["mag"].eqNullSafe(m["mag"]), "full_outer").select(
        F.coalesce(o["mag"], m["mag"]).alias("mag"),
        F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
        F.coalesce("measurements", F.lit(0)).cast("long").alias("measurements"),
    )
    w = Window.partitionBy()
    return joined.select(
        "mag", "objects", "measurements",
        (F.col("objects") / F.sum("objects").over(w)).alias("object_share"),
        (F.col("measurements") / F.sum("measurements").over(w)).alias("measurement_share"),
    )


def yield_by_cut(mags: DataFrame, selected_objects: DataFrame) -> DataFrame:
    """For each non-null bucket L: rows with unrounded mag <= L, and rows per selected object.

    Exact: rows with mag <= L are those in buckets below L plus those of bucket L whose
    unrounded value is <= L, so one grouped pass gives per-bucket counts split at the
    bucket value, and a running sum over the (small) bucket list finishes the job.
    """
    b = mag_bucket("mag")
    per_bucket = (
        mags.where(F.col("mag").isNotNull())
        .groupBy(b.alias("mag_b"))
        .agg(
            F.count_if(F.col("mag") <= b).alias("at_or_below"),
            F.count_if(F.col("mag") > b).alias("above"),
        )
    )
    w = Window.orderBy("mag_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_sel = selected_objects.select(F.count(F.lit(1)).alias("_nsel"))
    return (
        per_bucket.select(
            F.col("mag_b").alias("mag"),
            (F.sum(F.col("at_or_below") + F.col("above")).over(w) - F.col("above")).cast("long").alias("rows"),
        )
        .crossJoin(n_sel)
        .select("mag", "rows", (F.col("rows") / F.col("_nsel")).alias("per_object"))
    )
