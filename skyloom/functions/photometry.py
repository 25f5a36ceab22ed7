"""Photometric conversions of raw detector counts (DN), as native column expressions.

A zero point `fluxMag0` is the DN of a magnitude-0 source.  Calibrated fluxes are in
erg/s/cm^2/Hz (AB system, zero point 10^(-48.6/2.5)).  Every result is null when the
zero point is not positive or an input is null, NaN or infinite, so a bad calibration
never divides by zero and never leaks a NaN into a cut.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# AB flux of a magnitude-0 source, erg/s/cm^2/Hz.
AB_ZERO_FLUX = 10.0 ** (-48.6 / 2.5)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a finite number; false for NaN and +-inf; null for null."""
    return F.abs(_col(c).cast("double")) < F.lit(_INF)


def _usable(dn: Column, zp: Column) -> Column:
    return finite(dn) & finite(zp) & (zp > 0)


def dn_to_flux(dn: Column | str, zp: Column | str) -> Column:
    dn, zp = _col(dn).cast("double"), _col(zp).cast("double")
    return F.when(_usable(dn, zp), F.lit(AB_ZERO_FLUX) * dn / zp)


def dn_to_flux_sigma(dn: Column | str, dn_sigma: Column | str, zp: Column | str, zp_sigma: Column | str) -> Column:
    dn, ds = _col(dn).cast("double"), _col(dn_sigma).cast("double")
    zp, zs = _col(zp).cast("double"), _col(zp_sigma).cast("double")
    ok = _usable(dn, zp) & finite(ds) & finite(zs)
    a = ds
    b = dn * zs / zp
    return F.when(ok, F.lit(AB_ZERO_FLUX) * F.sqrt(a * a + b * b) / zp)


def dn_to_ab_mag(dn: Column | str, zp: Column | str) -> Column:
    dn, zp = _col(dn).cast("double"), _col(zp).cast("double")
    return F.when(_usable(dn, zp) & (dn > 0), F.lit(-2.5) * F.log10(dn / zp))


def mag_bucket(mag: Column | str, digits: int = 1) -> Column:
    """Magnitude rounded to `digits` decimals, halves to even (22.25 -> 22.2).

    Groups on whole tenths (`rint` of mag*10) and divides at the end, so the bucket
    value is exact and float/double mismatches cannot split a bucket.
    """
    scale = 10.0 ** digits
    return F.rint(_col(mag) * F.lit(scale)) / F.lit(scale)


def register_sql_functions(spark: SparkSession) -> None:
    """Makes the conversions callable from SQL: dn_to_flux, dn_to_flux_sigma, dn_to_ab_mag."""
    k = repr(AB_ZERO_FLUX)
    ok = "abs(CAST({x} AS DOUBLE)) < double('inf')"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION dn_to_flux(dn DOUBLE, zp DOUBLE) RETURNS DOUBLE RETURN "
        f"CASE WHEN {ok.format(x='dn')} AND {ok.format(x='zp')} AND zp > 0 THEN {k} * dn / zp END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION dn_to_flux_sigma(dn DOUBLE, dn_sigma DOUBLE, zp DOUBLE, "
        "zp_sigma DOUBLE) RETURNS DOUBLE RETURN "
        f"CASE WHEN {ok.format(x='dn')} AND {ok.format(x='dn_sigma')} AND {ok.format(x='zp')} "
        f"AND {ok.format(x='zp_sigma')} AND zp > 0 "
        f"THEN {k} * sqrt(dn_sigma * dn_sigma + (dn * zp_sigma / zp) * (dn * zp_sigma / zp)) / zp END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION dn_to_ab_mag(dn DOUBLE, zp DOUBLE) RETURNS DOUBLE RETURN "
        f"CASE WHEN {ok.format(x='dn')} AND {ok.format(x='zp')} AND zp > 0 AND dn > 0 "
        "THEN -2.5 * log10(dn / zp) END"
    )
