"""Angular distances on the sphere, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_deg(ra1, decl1, ra2, decl2) -> Column:
    """Great-circle angle between two positions, in degrees (haversine form)."""
    r1, d1 = F.radians(_col(ra1)), F.radians(_col(decl1))
    r2, d2 = F.radians(_col(ra2)), F.radians(_col(decl2))
    sd = F.sin((d2 - d1) / 2.0)
    sr = F.sin((r2 - r1) / 2.0)
    a = sd * sd + F.cos(d1) * F.cos(d2) * sr * sr
    return F.degrees(F.lit(2.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
