"""Chunk and sub-chunk assignment as JVM column expressions.

The per-stripe chunk counts and per-sub-stripe sub-chunk counts of a `Layout` are
embedded as array literals, so assigning a row to its chunk is a handful of floor
operations inside whole-stage codegen, with no join and no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyloom.layout import DEFAULT_LAYOUT, Layout


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_array(values) -> Column:
    """Array literal of layout constants (constant-folded into a single literal)."""
    return F.expr("array(" + ",".join(str(int(v)) for v in values) + ")")


def _double_array(values) -> Column:
    return F.expr("array(" + ",".join(f"{float(v)!r}D" for v in values) + ")")


def reduce_ra(ra: Column | str) -> Column:
    """Longitude reduced to [0, 360)."""
    r = F.pmod(_col(ra).cast("double"), F.lit(360.0))
    return F.when(r >= 360.0, F.lit(0.0)).otherwise(r)


def sub_stripe(decl: Column | str, layout: Layout = DEFAULT_LAYOUT) -> Column:
    j = F.floor((_col(decl) + F.lit(90.0)) / F.lit(layout.sub_stripe_height))
    return F.least(F.greatest(j, F.lit(0)), F.lit(layout.total_sub_stripes - 1)).cast("int")


# Layouts with more sub-stripes than this compute per-stripe counts by formula instead
# of looking them up in array literals (fine search grids have thousands of stripes).
_LOOKUP_LIMIT = 1200


def _by_formula(layout: Layout) -> bool:
    return layout.total_sub_stripes > _LOOKUP_LIMIT


def _far_edge(lo: Column, hi: Column) -> Column:
    return F.greatest(F.abs(lo), F.abs(hi))


def _segments(far: Column, width: float) -> Column:
    ratio = F.lit(math.sin(math.radians(width) / 2.0)) / F.cos(F.radians(far))
    return F.floor(F.lit(math.pi) / F.asin(F.least(F.lit(1.0), ratio))).cast("int")


def chunks_in_stripe(stripe: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    if not _by_formula(layout):
        return F.element_at(_int_array(layout.chunks_per_stripe), stripe + 1)
    H = layout.stripe_height
    lo = F.lit(-90.0) + stripe.cast("double") * F.lit(H)
    pole = (stripe == 0) | (stripe == layout.num_stripes - 1)
    return F.when(pole, F.lit(1)).otherwise(_segments(_far_edge(lo, lo + F.lit(H)), H))


def sub_chunks_in_sub_stripe(j: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    if not _by_formula(layout):
        return F.element_at(_int_array(layout.sub_chunks_per_chunk), j + 1)
    h = layout.sub_stripe_height
    n = chunks_in_stripe((j / F.lit(layout.num_sub_stripes)).cast("int"), layout)
    pole = (j == 0) | (j == layout.total_sub_stripes - 1)
    segs = F.when(pole, F.lit(1)).otherwise(_segments(sub_stripe_far_edge(j, layout), h))
    return F.greatest(F.lit(1), (segs / n).cast("int"))


def sub_stripe_far_edge(j: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    if not _by_formula(layout):
        return F.element_at(_double_array(layout.sub_stripe_far_edge), j + 1)
    h = layout.sub_stripe_height
    lo = F.lit(-90.0) + j.cast("double") * F.lit(h)
    return _far_edge(lo, lo + F.lit(h))


def overlap_alpha_column(j: Column, radius: float, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Longitude half-margin of sub-stripe j's boxes grown by `radius`; -1 = all longitudes."""
    if not _by_formula(layout):
        alphas = [-1.0 if a is None else a for a in (overlap_alpha(phi, radius) for phi in layout.sub_stripe_far_edge)]
        return F.element_at(_double_array(alphas), j + 1)
    far = sub_stripe_far_edge(j, layout)
    alpha = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(radius))) / F.cos(F.radians(far)))))
    return F.when(far + F.lit(radius) >= 90.0, F.lit(-1.0)).otherwise(alpha)


def column_in_sub_stripe(ra: Column, nm: Column) -> Column:
    """Zero-based longitude column g of a reduced longitude in a sub-stripe of nm columns."""
    g = F.floor(ra * nm.cast("double") / F.lit(360.0))
    return F.least(g, nm - 1).cast("int")


def chunk_columns(ra: Column | str, decl: Column | str, layout: Layout = DEFAULT_LAYOUT,
                  known_position: bool = False) -> dict[str, Column]:
    """`chunkId` and `subChunkId` expressions for a position.

    With `known_position` (positions that cannot be null, such as computed copies) the
    ids are declared non-null.  That matters for plans that filter or join on the ids:
    the optimizer then infers no `isnotnull` guard, which it would otherwise push below
    the projection and evaluate the whole position computation a second time.
    """
    j = sub_stripe(decl, layout)
    s = (j / F.lit(layout.num_sub_stripes)).cast("int")
    n = chunks_in_stripe(s, layout)
    m = sub_chunks_in_sub_stripe(j, layout)
    g = column_in_sub_stripe(reduce_ra(ra), n * m)
    chunk = F.lit(2 * layout.num_stripes) * s + (g / m).cast("int")
    sub = (j % F.lit(layout.num_sub_stripes)) * F.lit(max_sub_chunks(layout)) + g % m
    chunk, sub = chunk.cast("int"), sub.cast("int")
    if known_position:
        chunk, sub = F.coalesce(chunk, F.lit(-1)), F.coalesce(sub, F.lit(-1))
    return {"chunkId": chunk, "subChunkId": sub}


def max_sub_chunks(layout: Layout) -> int:
    """Largest sub-chunk count per chunk; fine search grids use one sub-chunk per chunk."""
    return layout.max_sub_chunks if not _by_formula(layout) or layout.num_sub_stripes > 1 else 1


def overlap_alpha(far_edge_deg: float, radius_deg: float) -> float | None:
    """Longitude half-margin of a box whose far edge is at `far_edge_deg`; None = all longitudes."""
    if far_edge_deg + radius_deg >= 90.0:
        return None
    return math.degrees(math.asin(math.sin(math.radians(radius_deg)) / math.cos(math.radians(far_edge_deg))))
