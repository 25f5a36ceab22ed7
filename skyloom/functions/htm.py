"""Hierarchical Triangular Mesh (HTM) cells.

The sphere is split into the 8 faces of an octahedron (root cells 8-15); each level
splits every triangle into four by its edge midpoints, so a level adds two bits to the
id.  Ancestors and descendant ranges are therefore bit shifts on 64-bit ids, which stay
JVM-side.  Locating a point needs one triangle test per level, reusing the previous
level's vertices several times, so it runs as NumPy over Arrow batches (a vectorised
pandas UDF) rather than as a nested column expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

# Octahedron vertices a..f and the vertex triples of root cells 8..15, as published
# with the mesh definition.
_VERTS = {
    "a": (0.0, 0.0, 1.0),
    "b": (1.0, 0.0, 0.0),
    "c": (0.0, 1.0, 0.0),
    "d": (-1.0, 0.0, 0.0),
    "e": (0.0, -1.0, 0.0),
    "f": (0.0, 0.0, -1.0),
}
_ROOTS = ["bfc", "cfd", "dfe", "efb", "bae", "ead", "dac", "cab"]
ROOT_VERTICES = np.array([[_VERTS[v] for v in tri] for tri in _ROOTS])  # (8, 3, 3)


def unit_vectors(ra_deg: np.ndarray, decl_deg: np.ndarray) -> np.ndarray:
    ra = np.radians(ra_deg)
    dec = np.radians(decl_deg)
    cd = np.cos(dec)
    return np.stack([cd * np.cos(ra), cd * np.sin(ra), np.sin(dec)], axis=-1)


def to_ra_decl(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (n, 3) back to (ra in [0, 360), decl) in degrees."""
    x, y, z = v[:, 0], v[:, 1], v[:, 2]
    ra = np.degrees(np.arctan2(y, x))
    ra = np.where(ra < 0.0, ra + 360.0, ra)
    ra = np.where(ra >= 360.0, 0.0, ra)
    decl = np.degrees(np.arctan2(z, np.hypot(x, y)))
    return ra, decl


def _normalise(v: np.ndarray) -> np.ndarray:
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def _inside_edge(x: np.ndarray, y: np.ndarray, p: np.ndarray) -> np.ndarray:
    """True where p lies on the inner side of the great-circle edge x -> y."""
    return np.einsum("ij,ij->i", np.cross(x + y, y - x), p) >= 0.0


def _children(v0, v1, v2):
    w0 = _normalise(v1 + v2)
    w1 = _normalise(v0 + v2)
    w2 = _normalise(v0 + v1)
    return w0, w1, w2


def root_cell(ra_deg: np.ndarray, decl_deg: np.ndarray) -> np.ndarray:
    ra = np.mod(ra_deg, 360.0)
    q = np.floor(ra / 90.0).astype(np.int64)
    q = np.clip(q, 0, 3)
    return np.where(decl_deg < 0.0, 8 + q, 15 - q)


def _unit(x, y, z):
    n = np.sqrt(x * x + y * y + z * z)
    return x / n, y / n, z / n


def _inside(a, b, p) -> np.ndarray:
    """((a + b) x (b - a)) . p >= 0 on component arrays (a, b, p are (x, y, z) tuples)."""
    sx, sy, sz = a[0] + b[0], a[1] + b[1], a[2] + b[2]
    dx, dy, dz = b[0] - a[0], b[1] - a[1], b[2] - a[2]
    cx = sy * dz - sz * dy
    cy = sz * dx - sx * dz
    cz = sx * dy - sy * dx
    return cx * p[0] + cy * p[1] + cz * p[2] >= 0.0


def htm_ids(ra_deg: np.ndarray, decl_deg: np.ndarray, level: int) -> np.ndarray:
    """Level-`level` cell ids of the points; -1 where the position is unusable.

    Vertices are kept as separate x, y, z arrays, so each level is a few elementwise
    operations over the batch with no per-row Python work.
    """
    ra_deg = np.asarray(ra_deg, dtype=np.float64)
    decl_deg = np.asarray(decl_deg, dtype=np.float64)
    ok = np.isfinite(ra_deg) & np.isfinite(decl_deg) & (np.abs(decl_deg) <= 90.0)
    out = np.full(ra_deg.shape, -1, dtype=np.int64)
    if not ok.any():
        return out
    ra, dec = ra_deg[ok], decl_deg[ok]
    pv = unit_vectors(np.mod(ra, 360.0), dec)
    p = (pv[:, 0], pv[:, 1], pv[:, 2])
    ids = root_cell(ra, dec).astype(np.int64)
    tri = ROOT_VERTICES[ids - 8]
    v0 = tuple(tri[:, 0, k].copy() for k in range(3))
    v1 = tuple(tri[:, 1, k].copy() for k in range(3))
    v2 = tuple(tri[:, 2, k].copy() for k in range(3))
    for _ in range(level):
        w0 = _unit(v1[0] + v2[0], v1[1] + v2[1], v1[2] + v2[2])
        w1 = _unit(v0[0] + v2[0], v0[1] + v2[1], v0[2] + v2[2])
        w2 = _unit(v0[0] + v1[0], v0[1] + v1[1], v0[2] + v1[2])
        c0 = _inside(w2, w1, p)
        c1 = ~c0 & _inside(w0, w2, p)
        c2 = ~c0 & ~c1 & _inside(w1, w0, p)
        child = np.where(c0, 0, np.where(c1, 1, np.where(c2, 2, 3)))
        ids = ids * 4 + child
        # Children: 0 (v0,w2,w1), 1 (v1,w0,w2), 2 (v2,w1,w0), 3 (w0,w1,w2).
        v0, v1, v2 = (
            tuple(np.choose(child, opts) for opts in zip(v0, v1, v2, w0)),
            tuple(np.choose(child, opts) for opts in zip(w2, w0, w1, w1)),
            tuple(np.choose(child, opts) for opts in zip(w1, w2, w0, w2)),
        )
    out[ok] = ids
    return out


def cell_vertices(ids: np.ndarray, level: int) -> np.ndarray:
    """Vertices (n, 3, 3) of level-`level` cells, one vertex per row of each 3x3."""
    ids = np.asarray(ids, dtype=np.int64)
    roots = ids >> (2 * level)
    tri = ROOT_VERTICES[roots - 8]
    v0, v1, v2 = tri[:, 0, :].copy(), tri[:, 1, :].copy(), tri[:, 2, :].copy()
    for lv in range(level - 1, -1, -1):
        child = (ids >> (2 * lv)) & 3
        w0, w1, w2 = _children(v0, v1, v2)
        c = [child == k for k in range(4)]
        n0 = np.select([c[0][:, None], c[1][:, None], c[2][:, None]], [v0, v1, v2], w0)
        n1 = np.select([c[0][:, None], c[1][:, None], c[2][:, None]], [w2, w0, w1], w1)
        n2 = np.select([c[0][:, None], c[1][:, None], c[2][:, None]], [w1, w2, w0], w2)
        v0, v1, v2 = n0, n1, n2
    return np.stack([v0, v1, v2], axis=1)


@pandas_udf(LongType())
def _htm20_udf(ra: pd.Series, decl: pd.Series) -> pd.Series:
    ids = htm_ids(ra.to_numpy(dtype=np.float64, na_value=np.nan),
                  decl.to_numpy(dtype=np.float64, na_value=np.nan), 20)
    s = pd.Series(ids, dtype="Int64")
    return s.mask(s < 0)


def htm_id20(ra: Column | str, decl: Column | str) -> Column:
    """Level-20 HTM id of a position (null for a null or off-sphere position)."""
    return _htm20_udf(F.col(ra) if isinstance(ra, str) else ra,
                      F.col(decl) if isinstance(decl, str) else decl)


def relevel(cell: Column | str, from_level: int, to_level: int) -> Column:
    """Ancestor id at a coarser level (64-bit shift)."""
    c = F.col(cell) if isinstance(cell, str) else cell
    if to_level > from_level:
        raise ValueError("relevel goes to a coarser level; use descendant_range for finer ids")
    return F.shiftright(c.cast("long"), 2 * (from_level - to_level))


def descendant_range(cell: Column | str, level: int, to_level: int) -> tuple[Column, Column]:
    """Half-open [lo, hi) range of a cell's descendant ids at a finer level."""
    c = (F.col(cell) if isinstance(cell, str) else cell).cast("long")
    shift = 2 * (to_level - level)
    return F.shiftleft(c, shift), F.shiftleft(c + F.lit(1).cast("long"), shift)
