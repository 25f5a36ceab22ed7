"""Chunking: assigning rows to chunks, listing chunks of a region, margins and manifests.

Chunk and sub-chunk ids are column arithmetic over layout constants.  Chunk lists are
generated from the layout itself (at most 2*S^2 ids), so they are bounded by the layout,
never by the data, and may be broadcast.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.functions.chunks import (
    _int_array,
    chunk_columns,
    chunks_in_stripe,
    column_in_sub_stripe,
    max_sub_chunks,
    overlap_alpha_column,
    reduce_ra,
    sub_chunks_in_sub_stripe,
    sub_stripe,
)
from skyloom.functions.columns import once
from skyloom.functions.htm import cell_vertices, to_ra_decl
from skyloom.layout import DEFAULT_BOX, DEFAULT_LAYOUT, Layout


def assign_chunks(df: DataFrame, layout: Layout = DEFAULT_LAYOUT, ra: str = "ra", decl: str = "decl") -> DataFrame:
    """Adds chunkId and subChunkId from the position."""
    return df.withColumns(chunk_columns(ra, decl, layout))


def all_chunks(spark: SparkSession, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every real chunk with its stripe, column and box: generated, not read."""
    s = F.col("stripe")
    n = F.element_at(_int_array(layout.chunks_per_stripe), s + 1)
    h = layout.stripe_height
    return (
        spark.range(layout.num_stripes).select(F.col("id").cast("int").alias("stripe"))
        .withColumn("n", n)
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            (F.lit(2 * layout.num_stripes) * s + F.col("k")).cast("int").alias("chunkId"),
            "stripe", "k", "n",
            (F.lit(-90.0) + s.cast("double") * F.lit(h)).alias("lat_lo"),
            (F.lit(-90.0) + (s + 1).cast("double") * F.lit(h)).alias("lat_hi"),
            (F.lit(360.0) * F.col("k") / F.col("n")).alias("lon_lo"),
            (F.lit(360.0) * (F.col("k") + 1) / F.col("n")).alias("lon_hi"),
        )
    )


def _interior_overlap(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    return F.greatest(lo1, lo2) < F.least(hi1, hi2)


def chunks_in_box(spark: SparkSession, box=DEFAULT_BOX, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Chunks whose box shares interior points with a lon/lat box (lon_min > lon_max wraps)."""
    lon_min, lon_max, lat_min, lat_max = (float(v) for v in box)
    c = all_chunks(spark, layout)
    lat_ok = _interior_overlap(F.col("lat_lo"), F.col("lat_hi"), F.lit(lat_min), F.lit(lat_max))
    if lon_min <= lon_max:
        lon_ok = _interior_overlap(F.col("lon_lo"), F.col("lon_hi"), F.lit(lon_min), F.lit(lon_max))
    else:
        lon_ok = _interior_overlap(F.col("lon_lo"), F.col("lon_hi"), F.lit(lon_min), F.lit(360.0)) | \
            _interior_overlap(F.col("lon_lo"), F.col("lon_hi"), F.lit(0.0), F.lit(lon_max))
    return c.where(lat_ok & lon_ok).select("chunkId")


def region_chunks(objects: DataFrame, box=DEFAULT_BOX, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Chunks meeting a box with their object counts (0 for empty chunks, which stay listed)."""
    spark = objects.sparkSession
    chunks = chunks_in_box(spark, box, layout)
    counts = (
        assign_chunks(objects.select("deepSourceId", "ra", "decl").where(F.col("ra").isNotNull() & F.col("decl").isNotNull()), layout)
        .groupBy("chunkId")
        .agg(F.countDistinct("deepSourceId").alias("objectCount"))
    )
    return chunks.join(counts, "chunkId", "left").select(
        "chunkId", F.coalesce("objectCount", F.lit(0)).cast("long").alias("objectCount")
    )


def overlap_rows(df: DataFrame, layout: Layout = DEFAULT_LAYOUT, radius: float | None = None,
                 ra: str = "ra", decl: str = "decl") -> DataFrame:
    """A copy of each row for every other sub-chunk whose margin-grown box contains it.

    Each copy carries that sub-chunk's chunkId and subChunkId (replacing any the row had).
    Candidates come from the three neighbouring sub-stripes; columns are worked out
    separately in each (they do not line up), modulo the sub-stripe's column count, and
    an exact inclusive box test keeps the true ones.
    """
    rho = layout.overlap if radius is None else float(radius)
    total = layout.total_sub_stripes
    h = layout.sub_stripe_height
    U = layout.num_sub_stripes
    base = [c for c in df.columns if c not in ("chunkId", "subChunkId")]
    r = reduce_ra(ra)
    j = sub_stripe(decl, layout)
    s = (j / F.lit(U)).cast("int")
    n = chunks_in_stripe(s, layout)
    m = sub_chunks_in_sub_stripe(j, layout)
    home_g = column_in_sub_stripe(r, n * m)
    x = once(df.select(*base), {"_ra": r, "_decl": F.col(decl), "_j": j, "_g": home_g, "_nm": n * m})
    # Only rows within the margin of their own sub-chunk's edges can fall in another grown
    # box; interior rows (most of them) are dropped before any candidate is generated.
    home_lo = F.lit(-90.0) + F.col("_j").cast("double") * F.lit(h)
    home_w = F.lit(360.0) / F.col("_nm").cast("double")
    off = F.col("_ra") - F.col("_g").cast("double") * home_w
    alpha_home = overlap_alpha_column(F.col("_j"), rho, layout)
    slack = 1e-9
    near_edge = (
        (F.col("_decl") - home_lo <= F.lit(rho + slack))
        | (home_lo + F.lit(h) - F.col("_decl") <= F.lit(rho + slack))
        | (alpha_home < 0)
        | (off <= alpha_home + F.lit(slack))
        | (home_w - off <= alpha_home + F.lit(slack))
    )
    x = x.where(near_edge)
    x = x.withColumn("_j2", F.explode(F.array(F.col("_j") - 1, F.col("_j"), F.col("_j") + 1)))
    x = x.where((F.col("_j2") >= 0) & (F.col("_j2") < total))
    j2 = F.col("_j2")
    s2 = (j2 / F.lit(U)).cast("int")
    n2 = chunks_in_stripe(s2, layout)
    m2 = sub_chunks_in_sub_stripe(j2, layout)
    alpha = overlap_alpha_column(j2, rho, layout)
    lat_lo = F.lit(-90.0) + j2.cast("double") * F.lit(h)
    lat_hi = F.lit(-90.0) + (j2 + 1).cast("double") * F.lit(h)
    x = once(x, {"_n2": n2, "_m2": m2, "_alpha": alpha, "_lat_lo": lat_lo, "_lat_hi": lat_hi})
    x = x.where((F.col("_decl") >= F.col("_lat_lo") - F.lit(rho)) & (F.col("_decl") <= F.col("_lat_hi") + F.lit(rho)))
    nm = F.col("_n2") * F.col("_m2")
    width = F.lit(360.0) / nm.cast("double")
    lo = F.floor((F.col("_ra") - F.col("_alpha")) / width).cast("int") - 1
    hi = F.floor((F.col("_ra") + F.col("_alpha")) / width).cast("int") + 1
    cand = F.when(
        (F.col("_alpha") < 0) | (hi - lo + 1 >= nm), F.sequence(F.lit(0), nm - 1)
    ).otherwise(F.transform(F.sequence(lo, hi), lambda g: F.pmod(g, nm)))
    x = x.withColumn("_g2", F.explode(F.array_distinct(cand)))
    g2 = F.col("_g2")
    box_lo = F.lit(360.0) * g2.cast("double") / nm.cast("double") - F.col("_alpha")
    box_w = F.lit(360.0) / nm.cast("double") + F.lit(2.0) * F.col("_alpha")
    inside_lon = (F.col("_alpha") < 0) | (box_w >= 360.0) | (F.pmod(F.col("_ra") - box_lo, F.lit(360.0)) <= box_w)
    not_home = (F.col("_j2") != F.col("_j")) | (g2 != F.col("_g"))
    x = once(x, {"_inside": inside_lon & not_home}).where("_inside")
    chunk = F.lit(2 * layout.num_stripes) * s2 + (g2 / F.col("_m2")).cast("int")
    sub = (F.col("_j2") % F.lit(U)) * F.lit(max_sub_chunks(layout)) + g2 % F.col("_m2")
    return x.select(*base, chunk.cast("int").alias("chunkId"), sub.cast("int").alias("subChunkId"))


def empty_chunks(populated: DataFrame, layout: Layout = DEFAULT_LAYOUT, col: str = "chunkId") -> DataFrame:
    """Ids in [0, 2*S^2) absent from the populated list, including ids naming no real chunk."""
    spark = populated.sparkSession
    ids = spark.range(layout.max_chunk_id).select(F.col("id").cast("int").alias("chunkId"))
    return ids.join(populated.select(F.col(col).cast("int").alias("chunkId")).distinct(), "chunkId", "left_anti")


def chunk_batches(chunks: DataFrame, n: int = 24, col: str = "chunkId") -> DataFrame:
    """Deals sorted chunk ids round-robin into batches 1..n by rank (not by id modulo n).

    The window is global on purpose: its input is a list of chunk ids, bounded by the
    layout (at most 2*S^2 rows).
    """
    w = Window.orderBy(col)
    return (
        chunks.select(F.col(col).cast("int").alias("chunkId")).distinct()
        .withColumn("batch", (((F.row_number().over(w) - 1) % n) + 1).cast("int"))
    )


def contiguous_batches(chunks: DataFrame, n: int = 8, col: str = "chunkId") -> DataFrame:
    """Splits sorted chunk ids into n contiguous runs (batches 1..n).

    Batches that run one after another on the whole cluster gain nothing from dealing
    neighbouring chunks to different batches; contiguous runs keep each batch's target
    cells and margins close to its own chunks, so little work is repeated across batches.
    The window is global over a chunk list, which the layout bounds (2*S^2 ids).
    """
    ids = chunks.select(F.col(col).cast("int").alias("chunkId")).distinct()
    w = Window.orderBy("chunkId")
    total = Window.partitionBy()
    return ids.select(
        "chunkId",
        (F.floor((F.row_number().over(w) - 1) * F.lit(n) / F.count(F.lit(1)).over(total)) + 1).cast("int").alias("batch"),
    )


# ------------------------------------------------------------------ cell geometry on chunks

def _descendant_centres(pdf_iter, level: int, depth: int):
    """mapInPandas body: cells -> the centres of their 4^depth descendants.

    The parent's vertices are found once; descendants are then subdivided depth times
    in bulk, so the cost is one level-`level` walk per cell plus 4 + 16 + ... per level.
    """
    from skyloom.functions.htm import _children

    for pdf in pdf_iter:
        cells = pdf["htmId8"].to_numpy(dtype=np.int64)
        if len(cells) == 0:
            yield pd.DataFrame({"htmId8": np.zeros(0, np.int64), "ra": np.zeros(0), "decl": np.zeros(0)})
            continue
        tri = cell_vertices(cells, level)
        v0, v1, v2 = tri[:, 0, :], tri[:, 1, :], tri[:, 2, :]
        owner = cells
        for _ in range(depth):
            w0, w1, w2 = _children(v0, v1, v2)
            # Children 0..3 of every triangle, kept together per parent.
            n0 = np.stack([v0, v1, v2, w0], axis=1).reshape(-1, 3)
            n1 = np.stack([w2, w0, w1, w1], axis=1).reshape(-1, 3)
            n2 = np.stack([w1, w2, w0, w2], axis=1).reshape(-1, 3)
            v0, v1, v2 = n0, n1, n2
            owner = np.repeat(owner, 4)
        centre = v0 + v1 + v2
        centre /= np.linalg.norm(centre, axis=1, keepdims=True)
        ra, decl = to_ra_decl(centre)
        yield pd.DataFrame({"htmId8": owner, "ra": ra, "decl": decl})


def descendant_centres(cells: DataFrame, level: int = 8, depth: int = 3) -> DataFrame:
    """(htmId8, ra, decl) of the centres of each cell's level+depth descendants."""
    return cells.select(F.col("htmId8").cast("long")).mapInPandas(
        lambda it: _descendant_centres(it, level, depth), "htmId8 long, ra double, decl double"
    )


def _cell_circles(pdf_iter, level: int):
    for pdf in pdf_iter:
        cells = pdf["htmId8"].to_numpy(dtype=np.int64)
        if len(cells) == 0:
            yield pd.DataFrame({"htmId8": [], "ra": [], "decl": [], "radius": []})
            continue
        v = cell_vertices(cells, level)
        c = v.sum(axis=1)
        c /= np.linalg.norm(c, axis=1, keepdims=True)
        cos = np.clip(np.einsum("nij,nj->ni", v, c), -1.0, 1.0)
        radius = np.degrees(np.arccos(cos.min(axis=1)))
        ra, decl = to_ra_decl(c)
        yield pd.DataFrame({"htmId8": cells, "ra": ra, "decl": decl, "radius": radius})


def cell_circles(cells: DataFrame, level: int = 8) -> DataFrame:
    """Bounding circle (centre ra, decl and radius in degrees) of each cell."""
    return cells.select(F.col("htmId8").cast("long")).mapInPandas(
        lambda it: _cell_circles(it, level), "htmId8 long, ra double, decl double, radius double"
    )


def all_cells(spark: SparkSession, level: int = 8) -> DataFrame:
    lo, hi = 8 * 4 ** level, 16 * 4 ** level
    return spark.range(lo, hi, numPartitions=max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))) \
        .select(F.col("id").alias("htmId8"))


def cells_meeting_chunks(spark: SparkSession, chunks: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                         margin: float = 0.0, level: int = 8, circles: DataFrame | None = None,
                         pairs: bool = False) -> DataFrame:
    """Level-8 cells whose bounding circle, grown by `margin`, may meet one of `chunks`
    (with `pairs`, the (htmId8, chunkId) candidate pairs).

    Conservative: a cell is listed if its circle reaches any candidate chunk box of the
    stripes it spans; callers filter rows exactly later.
    """
    circ = circles if circles is not None else cell_circles(all_cells(spark, level), level)
    H = layout.stripe_height
    R = F.col("radius") + F.lit(margin)
    s_lo = F.greatest(F.floor((F.col("decl") - R + 90.0) / F.lit(H)), F.lit(0)).cast("int")
    s_hi = F.least(F.floor((F.col("decl") + R + 90.0) / F.lit(H)), F.lit(layout.num_stripes - 1)).cast("int")
    x = circ.withColumn("stripe", F.explode(F.sequence(s_lo, s_hi)))
    n = F.element_at(_int_array(layout.chunks_per_stripe), F.col("stripe") + 1)
    far = F.greatest(F.abs(F.col("decl") - R), F.abs(F.col("decl") + R))
    alpha = F.when(far >= 89.999, F.lit(-1.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(R)) / F.cos(F.radians(far)))))
    )
    x = x.withColumns({"_n": n, "_alpha": alpha})
    width = F.lit(360.0) / F.col("_n").cast("double")
    lo = F.floor((F.col("ra") - F.col("_alpha")) / width - F.lit(1e-9)).cast("int")
    hi = F.floor((F.col("ra") + F.col("_alpha")) / width + F.lit(1e-9)).cast("int")
    ks = F.when((F.col("_alpha") < 0) | (hi - lo + 1 >= F.col("_n")), F.sequence(F.lit(0), F.col("_n") - 1)) \
        .otherwise(F.transform(F.sequence(lo, hi), lambda k: F.pmod(k, F.col("_n"))))
    x = x.withColumn("k", F.explode(F.array_distinct(ks)))
    cand = x.select("htmId8", (F.lit(2 * layout.num_stripes) * F.col("stripe") + F.col("k")).cast("int").alias("chunkId"))
    wanted = chunks.select(F.col("chunkId").cast("int")).distinct()
    # The chunk list is bounded by the layout (at most 2*S^2 ids), so it is broadcast.
    hits = cand.join(F.broadcast(wanted), "chunkId", "left_semi")
    return hits.distinct() if pairs else hits.select("htmId8").distinct()


def source_cell_map(spark: SparkSession, occupied: DataFrame, targets: DataFrame) -> DataFrame:
    """(htmId8 target, source) for target cells: self if occupied, else a hashed occupied cell.

    Source cells are numbered 0..N-1 in id order; the unoccupied target t takes number
    ((t * 2654435761) mod 2^32) mod N.  Both inputs are cell lists (bounded by the 524,288
    level-8 cells).
    """
    w = Window.orderBy("htmId8")
    numbered = occupied.select(F.col("htmId8").cast("long")).distinct() \
        .withColumn("_idx", (F.row_number().over(w) - 1).cast("long"))
    n_src = numbered.agg(F.count(F.lit(1)).alias("_N"))
    t = targets.select(F.col("htmId8").cast("long").alias("t"))
    hashed = ((F.col("t") * F.lit(2654435761)) % F.lit(1 << 32)) % F.col("_N")
    with_n = t.crossJoin(F.broadcast(n_src))
    own = with_n.join(F.broadcast(numbered.select(F.col("htmId8").alias("t"), F.lit(True).alias("_occ"))), "t", "left")
    own = own.withColumn("_want", F.when(F.col("_occ").isNull(), hashed))
    src = own.join(F.broadcast(numbered.select(F.col("_idx").alias("_want"), F.col("htmId8").alias("_hs"))), "_want", "left")
    return src.select(
        F.col("t").alias("target"),
        F.when(F.col("_occ"), F.col("t")).otherwise(F.col("_hs")).alias("source"),
    )


def estimate_chunks(cell_counts: DataFrame, chunks: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                    depth: int = 3) -> DataFrame:
    """Predicted objects per listed chunk after replication, without generating rows.

    estimate(c) = sum over level-8 cells t of count(source(t)) * (share of t's 64 level-11
    descendant centres lying in c).  Only cells that may meet a listed chunk can have a
    centre inside one, so the sum runs over those.
    """
    spark = cell_counts.sparkSession
    targets = cells_meeting_chunks(spark, chunks, layout)
    mapping = source_cell_map(spark, cell_counts.select("htmId8"), targets)
    counts = cell_counts.select(F.col("htmId8").cast("long").alias("source"), F.col("objects"))
    per_cell = mapping.join(F.broadcast(counts), "source").select(F.col("target").alias("htmId8"), "objects")
    fan = 4 ** depth
    centres = descendant_centres(targets, 8, depth)
    placed = centres.withColumns(chunk_columns("ra", "decl", layout, known_position=True)).select("htmId8", "chunkId")
    weights = placed.groupBy("htmId8", "chunkId").agg((F.count(F.lit(1)) / F.lit(float(fan))).alias("w"))
    listed = chunks.select(F.col("chunkId").cast("int")).distinct()
    est = (
        weights.join(F.broadcast(listed), "chunkId", "left_semi")
        .join(per_cell, "htmId8")
        .groupBy("chunkId")
        .agg(F.sum(F.col("objects") * F.col("w")).alias("estimate"))
    )
    return listed.join(est, "chunkId", "left").select(
        "chunkId", F.coalesce("estimate", F.lit(0.0)).cast("double").alias("estimate")
    )
