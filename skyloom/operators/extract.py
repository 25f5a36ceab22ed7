"""Extracting the Object, Source and ForcedSource tables from the upstream tables.

Each extract is scan -> filter -> calibration join -> director join -> projection.
Filters (band, flux) sit directly on the scans so they reach the Parquet reader as
pushed filters; the calibration tables (one row per coadd or exposure) are joined with a
size-checked broadcast; the director join against the selected objects goes through
`director_join`, which copes with one object owning a large share of the measurements.
Rows are de-duplicated by key only after the filters and joins, on narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, ByteType, DoubleType, FloatType, StructType

from skyloom.functions.photometry import dn_to_ab_mag, dn_to_flux, dn_to_flux_sigma
from skyloom.operators.joins import director_join, fits_broadcast
from skyloom.schemas import (
    BAND_BLOCK,
    BANDS,
    FLUX_MEASURES,
    FORCED_FLAGS,
    FORCED_SOURCE,
    OBJECT,
    OBJECT_EXTRACT,
    SOURCE,
    names,
)


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def zero_points(exposures: DataFrame) -> DataFrame:
    """(scienceCcdExposureId, fluxMag0, fluxMag0Sigma) as 32-bit floats, ordered by id."""
    return exposures.select(
        F.col("scienceCcdExposureId").cast("long"),
        F.col("fluxMag0").cast("float"),
        F.col("fluxMag0Sigma").cast("float"),
    ).orderBy("scienceCcdExposureId")


def band_filter(df: DataFrame, band: int = 2, col: str = "filterId") -> DataFrame:
    """Rows of one filter band (2 is r); a null band never matches."""
    return df.where(F.col(col) == F.lit(band))


def magnitude_cut(df: DataFrame, flux: str, zp: str, limit: float = 22.5) -> DataFrame:
    """Rows whose unrounded AB magnitude is <= limit; a null magnitude drops out."""
    return df.where(dn_to_ab_mag(flux, zp) <= F.lit(limit))


def flux_cut(df: DataFrame, limit: float = 200000.0, col: str = "flux_psf") -> DataFrame:
    """Rows whose raw flux is strictly above `limit`; null and NaN never pass."""
    return df.where(~F.isnan(F.col(col)) & (F.col(col) > F.lit(limit)))


def attach_zero_point(df: DataFrame, zp: DataFrame, on: str, zp_key: str | None = None,
                      prefix: str = "") -> DataFrame:
    """Inner join of rows to a calibration table (one row per key)."""
    zp_key = zp_key or on
    z = zp.select(
        F.col(zp_key).alias(on),
        F.col("fluxMag0").alias(f"{prefix}fluxMag0"),
        F.col("fluxMag0Sigma").alias(f"{prefix}fluxMag0Sigma"),
    )
    return df.join(_maybe_broadcast(z), on, "inner")


def calibrate_fluxes(df: DataFrame, zp: str = "fluxMag0", zp_sigma: str = "fluxMag0Sigma",
                     measures=FLUX_MEASURES) -> DataFrame:
    """Replaces raw fluxes and sigmas of each measure by calibrated ones (erg/s/cm^2/Hz)."""
    updates = {}
    for m in measures:
        flux, sigma = f"{m}Flux", f"{m}FluxSigma"
        updates[flux] = dn_to_flux(flux, zp)
        updates[sigma] = dn_to_flux_sigma(flux, sigma, zp, zp_sigma)
    return df.withColumns(updates)


def extract_objects(objects: DataFrame, coadds: DataFrame, selected: DataFrame) -> DataFrame:
    """The 44-column Object extract of selected objects with calibrated fluxes."""
    picked = objects.join(selected.select("deepSourceId"), "deepSourceId", "left_semi")
    joined = attach_zero_point(picked, coadds, "deepCoaddId", prefix="_")
    calibrated = calibrate_fluxes(joined, "_fluxMag0", "_fluxMag0Sigma")
    return calibrated.select(*names(OBJECT_EXTRACT)).dropDuplicates(["deepSourceId"])


def attach_director(child: DataFrame, selected: DataFrame, fk: str, **kw) -> DataFrame:
    """Gives each child row its director's (ra, decl); children of unselected objects drop out."""
    director = selected.select(F.col("deepSourceId"), F.col("ra"), F.col("decl"))
    return director_join(child, director, fk, "deepSourceId", "inner", **kw)


def source_candidates(forced: DataFrame, exposures: DataFrame, band: int = 2) -> DataFrame:
    """Band rows of the measurement table with their exposure's zero point (as `_zp`)."""
    rows = band_filter(forced, band, "exposure_filter_id")
    z = exposures.select(F.col("scienceCcdExposureId").alias("exposure_id"), F.col("fluxMag0").alias("_zp"))
    return rows.join(_maybe_broadcast(z), "exposure_id", "inner")


def extract_sources(forced: DataFrame, exposures: DataFrame, selected: DataFrame, band: int = 2,
                    limit: float = 22.5, **kw) -> DataFrame:
    """Source extract: the director's ra, decl then all 87 measurement columns, raw fluxes."""
    cut = magnitude_cut(source_candidates(forced, exposures, band), "flux_psf", "_zp", limit)
    with_pos = attach_director(cut.drop("_zp"), selected, "objectId", **kw)
    return with_pos.select("ra", "decl", *names(SOURCE)).dropDuplicates(["id"])


def extract_forced_sources(forced: DataFrame, selected: DataFrame, band: int = 2, **kw) -> DataFrame:
    """ForcedSource extract: id, the director's ra, decl, then ForcedSource without chunks."""
    rows = band_filter(forced, band, "filterId").drop("filterId")
    with_pos = attach_director(rows, selected, "deepSourceId", **kw)
    cols = ["deepForcedSourceId", "ra", "decl", "deepSourceId", "scienceCcdExposureId",
            "psfFlux", "psfFluxSigma"] + FORCED_FLAGS
    out = with_pos.select(*cols).dropDuplicates(["deepForcedSourceId"])
    return out.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("psfFlux", "psfFluxSigma")})


def project_output(extract: DataFrame, drop=("deepForcedSourceId", "ra", "decl"),
                   schema: StructType = FORCED_SOURCE) -> DataFrame:
    """Drops partitioning-only columns and orders the rest as the stored table."""
    kept = [c for c in names(schema) if c not in drop]
    return extract.select(*kept)


def narrow_forced(forced: DataFrame) -> DataFrame:
    """The six-column ForcedSource: 32-bit fluxes (NaN to null) and a byte flag."""
    def f32(c):
        return F.when(~F.isnan(c), F.col(c)).cast("float")

    return forced.select(
        "id", "parent", "coord_htmId20",
        f32("flux_psf").alias("flux_psf"),
        f32("flux_psf_err").alias("flux_psf_err"),
        F.col("flux_psf_flags").cast(ByteType()).alias("flux_psf_flags"),
    )


VARIANT_SKIP = ("deepCoaddId", "x", "y", "xVar", "yVar", "xyCov")
VARIANT_SHARED = ("deepSourceId", "parentDeepSourceId", "filterId", "ra", "decl", "raVar", "declVar",
                  "radeclCov", "htmId20")


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, skip=VARIANT_SKIP) -> DataFrame:
    """Applies source-to-target aliases, dropping the skipped columns; types follow df.schema."""
    mapping = mapping or {}
    unknown = [c for c in mapping if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown source columns: {unknown}")
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns if c not in skip])


def widen_bands(df: DataFrame, lead: list[str], block: list[str], bands=BANDS, keep_base: bool = False) -> DataFrame:
    """Copies each per-band column under every band prefix (identical values, not a pivot)."""
    base = [F.col(c) for c in (lead + block if keep_base else lead)]
    copies = [F.col(c).alias(f"{b}_{c}") for b in bands for c in block]
    return df.select(*base, *copies)


def object_variant(objects: DataFrame) -> DataFrame:
    """The alternative wide Object: the base columns (raw), then six prefixed copies of the
    per-band columns."""
    renamed = rename_columns(objects)
    block = [c for c in renamed.columns if c not in VARIANT_SHARED]
    return renamed.select(*renamed.columns, *[F.col(c).alias(f"{b}_{c}") for b in BANDS for c in block])


def wide_object(extract_with_chunks: DataFrame) -> DataFrame:
    """The 236-column Object table from chunked Object extract rows."""
    lead = ["deepSourceId", "ra", "decl", "raVar", "declVar", "radeclCov", "chunkId", "subChunkId"]
    return widen_bands(extract_with_chunks, lead, BAND_BLOCK).select(*names(OBJECT))


def conform_schema(df: DataFrame, schema: StructType = SOURCE) -> DataFrame:
    """Target names, order and types; unrepresentable values and NaN become null; rows with a
    null in a required column are dropped."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).try_cast(f.dataType)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    required = [f.name for f in schema.fields if not f.nullable or isinstance(f.dataType, BooleanType)]
    return out.dropna(how="any", subset=required)


def measurement_magnitudes(forced: DataFrame, exposures: DataFrame) -> DataFrame:
    """(id, exposure_filter_id, mag, mag_bucket) of measurements with a known exposure."""
    from skyloom.functions.photometry import mag_bucket

    z = exposures.select(F.col("scienceCcdExposureId").alias("exposure_id"), F.col("fluxMag0").alias("_zp"))
    rows = forced.select("id", "exposure_id", "exposure_filter_id", "flux_psf").dropDuplicates(["id"])
    mag = dn_to_ab_mag("flux_psf", "_zp")
    return rows.join(_maybe_broadcast(z), "exposure_id", "inner").select(
        "id", "exposure_filter_id", mag.alias("mag"), mag_bucket(mag).alias("mag_bucket")
    )
