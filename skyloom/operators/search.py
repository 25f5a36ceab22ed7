"""Spatial and id queries over objects: neighbours, cones, boxes and id lookups.

Distance joins never compare all pairs of a large group.  Rows are bucketed on a grid
whose cells are about the search radius (a chunk layout with one sub-stripe per stripe
and stripes at least the radius tall); every row is also copied into the neighbouring
cells whose radius-grown box contains it (the overlap rule), and the join is then an
equi-join on the cell id.  Each pair is found exactly once, in the home cell of its
smaller-id member.  Work per cell is bounded by the local density times the radius
area, and a cell holding a large share of the rows is split over salt buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.chunks import chunk_columns, reduce_ra
from skyloom.functions.sphere import haversine_deg
from skyloom.layout import DEFAULT_LAYOUT, Layout
from skyloom.operators.chunking import overlap_rows
from skyloom.operators.joins import director_join, spread_hot_keys


def search_grid(radius: float, cells_per_radius: float = 3.0, max_stripes: int = 3600) -> Layout:
    """A layout whose cells are about `cells_per_radius` radii on a side.

    Cells a few radii wide keep the margin copies few (a row is copied only when it lies
    within the radius of a cell edge) while each cell still holds only nearby rows.
    """
    side = radius * cells_per_radius
    stripes = max_stripes if side <= 0 else max(2, min(max_stripes, int(math.floor(180.0 / side))))
    return Layout(num_stripes=stripes, num_sub_stripes=1, overlap=max(radius, 1e-9))


def neighbor_pairs(
    objects: DataFrame,
    radius: float = DEFAULT_LAYOUT.overlap,
    overlap: float = DEFAULT_LAYOUT.overlap,
    key: str = "deepSourceId",
    hot_threshold: int | None = None,
    salts: int = 16,
) -> DataFrame:
    """Unordered pairs of distinct objects within `radius` degrees (haversine): left_id < right_id."""
    if radius > overlap:
        raise ValueError(f"radius {radius} exceeds the overlap radius {overlap}")
    if radius < 0:
        raise ValueError("radius must not be negative")
    grid = search_grid(radius)
    pts = (
        objects.select(F.col(key).alias("id"), "ra", "decl")
        .where(F.col("ra").isNotNull() & F.col("decl").isNotNull())
        .dropDuplicates(["id"])
    )
    home = pts.withColumns(chunk_columns("ra", "decl", grid))
    near = home.unionByName(overlap_rows(home, grid))
    left = home.select(F.col("id").alias("left_id"), F.col("ra").alias("lra"), F.col("decl").alias("ldecl"),
                       F.col("chunkId").alias("cell"))
    right = near.select(F.col("id").alias("right_id"), F.col("ra").alias("rra"), F.col("decl").alias("rdecl"),
                        F.col("chunkId").alias("cell"))
    spark = objects.sparkSession
    threshold = hot_threshold if hot_threshold is not None else int(
        spark.conf.get("skyloom.join.hotKeyRows", "2000000"))
    spread = spread_hot_keys(left, right, "cell", threshold, salts)
    if spread:
        left, right = spread
    on = ["cell", "_salt"] if spread else ["cell"]
    pairs = left.join(right, on).where(F.col("left_id") < F.col("right_id"))
    dist = haversine_deg("lra", "ldecl", "rra", "rdecl")
    return pairs.select("left_id", "right_id", dist.alias("distance")).where(F.col("distance") <= F.lit(radius))


def cone_search(objects: DataFrame, ra0: float, decl0: float, radius: float, key: str = "deepSourceId") -> DataFrame:
    """Objects within `radius` degrees of (ra0, decl0), with their distance.

    A latitude band filter (pushed to the Parquet scan as min/max statistics) prunes
    before the exact haversine test.
    """
    lo, hi = decl0 - radius, decl0 + radius
    pts = objects.select(key, "ra", "decl").where(
        (F.col("decl") >= F.lit(lo - 1e-9)) & (F.col("decl") <= F.lit(hi + 1e-9))
    ).dropDuplicates([key])
    d = haversine_deg("ra", "decl", F.lit(float(ra0)), F.lit(float(decl0)))
    return pts.select(key, "ra", "decl", d.alias("distance")).where(F.col("distance") <= F.lit(float(radius)))


def box_search(objects: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float,
               layout: Layout = DEFAULT_LAYOUT, key: str = "deepSourceId") -> DataFrame:
    """Objects inside a lon/lat box (inclusive); lon_min > lon_max wraps through 0."""
    r = reduce_ra("ra")
    if lon_min <= lon_max:
        lon_ok = (r >= F.lit(lon_min)) & (r <= F.lit(lon_max))
    else:
        lon_ok = (r >= F.lit(lon_min)) | (r <= F.lit(lon_max))
    lat_ok = (F.col("decl") >= F.lit(lat_min)) & (F.col("decl") <= F.lit(lat_max))
    pts = objects.select(key, "ra", "decl").where(lat_ok & lon_ok).dropDuplicates([key])
    return pts.select(key, "ra", "decl", chunk_columns("ra", "decl", layout)["chunkId"].alias("chunkId"))


def lookup_by_id(objects: DataFrame, index: DataFrame, ids: DataFrame, key: str = "deepSourceId",
                 columns=("ra", "decl")) -> DataFrame:
    """Rows of requested ids, reading only the chunks that hold them.

    The id index (sorted by id) is filtered by the requested ids first.  The chunks it names, of
    which the layout allows some thousands at most, then select the store's partitions.
    """
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias(key)).where(F.col(key).isNotNull()).distinct()
    located = index.join(wanted, key, "left_semi").select(key, "chunkId", "subChunkId")
    chunks = [r.chunkId for r in located.select("chunkId").distinct().collect()]
    rows = objects.where(F.col("chunkId").isin(chunks)).select(key, "chunkId", *columns)
    return rows.join(located, [key, "chunkId"], "inner").select(key, "chunkId", "subChunkId", *columns)


def object_measurement_join(objects: DataFrame, children: DataFrame, fk: str = "deepSourceId",
                            child_cols=None, **kw) -> DataFrame:
    """Director-to-child join: each child row gets its object's chunk (skew-safe)."""
    obj = objects.select(F.col("deepSourceId").alias("_obj"), "chunkId", "subChunkId")
    kids = children if child_cols is None else children.select(*child_cols)
    return director_join(kids, obj, fk, "_obj", "inner", **kw)


def _cubes(ra: str, decl: str, side: float, reach: float) -> Column:
    """Ids of the cubes of `side` that a position on the unit sphere lies in or within `reach` of."""
    r, d = F.radians(ra), F.radians(decl)
    along = [F.sequence(*[F.floor((v + F.lit(2.0 + off)) / F.lit(side)).cast("long") for off in (-reach, reach)])
             for v in (F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d))]
    return F.flatten(F.transform(along[0], lambda x: F.flatten(F.transform(along[1], lambda y: F.transform(
        along[2], lambda z: F.shiftleft(x, 42) + F.shiftleft(y, 21) + z)))))


def neighbor_join_stored(objects: DataFrame, overlap: DataFrame, radius: float, overlap_radius: float = DEFAULT_LAYOUT.overlap,
                         key: str = "deepSourceId", crowded: int = 2000, hot_rows: int = 50_000) -> DataFrame:
    """Neighbour pairs over a stored chunked catalog: each sub-chunk's objects joined with the
    objects and margin rows stored for that sub-chunk.

    Both inputs carry (key, ra, decl, chunkId, subChunkId); the margin store holds, per
    sub-chunk, copies of the objects within the overlap radius of it, so a pair is found
    once, in the home sub-chunk of its smaller-id member, without reading other chunks.
    Sub-chunks of more than `crowded` objects are cut into cubes a few radii wide, each with its own margin.
    A cube that still holds more than `hot_rows` objects deals them over several tasks.
    """
    if radius > overlap_radius:
        raise ValueError(f"radius {radius} exceeds the overlap radius {overlap_radius}")
    cols, home = [key, "ra", "decl", "chunkId", "subChunkId"], ["chunkId", "subChunkId"]
    # One row for each crowded sub-chunk; the layout bounds their number.
    dense = F.broadcast(objects.groupBy(*home).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > crowded))
    chord = 2 * math.sin(math.radians(radius) / 2)
    side = max(4 * chord, 2.0 ** -19)

    def placed(rows: DataFrame, side_name: str, reach: float) -> DataFrame:
        cube = F.explode(F.when(F.col("_n").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(_cubes("ra", "decl", side, reach)))
        return rows.select(*cols).join(dense, home, "left").select(*cols, cube.alias("cube")).select(
            F.col(key).alias(f"{side_name}_id"), F.col("ra").alias(f"{side_name}_ra"), F.col("decl").alias(f"{side_name}_decl"),
            F.struct(*home, "cube").alias("place"))

    left = placed(objects, "left", 0.0)
    right = placed(objects.select(*cols).unionByName(overlap.select(*cols)), "right", chord * (1 + 1e-9) + 1e-12)
    spread = spread_hot_keys(left, right, "place", hot_rows, 16)
    pairs = spread[0].join(spread[1], ["place", "_salt"]) if spread else left.join(right, "place")
    dist = haversine_deg("left_ra", "left_decl", "right_ra", "right_decl")
    return pairs.where(F.col("left_id") < F.col("right_id")).select(
        "left_id", "right_id", dist.alias("distance"), "place.chunkId", "place.subChunkId").where(F.col("distance") <= F.lit(radius))
