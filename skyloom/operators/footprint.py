"""Sky coverage: occupied cells, fully covered cells and the objects inside them.

All cell arithmetic is 64-bit shifts on HTM ids.  Coverage is a distinct plus a
group-and-having over cell ids; both aggregate map-side before the shuffle, so the
shuffled data is bounded by the number of cells, not of objects.  The containment test
"h * 4^12 <= htmId20 < (h + 1) * 4^12" is evaluated as the equi-join
"htmId20 >> 24 = h" against the covered-cell list, which is bounded by the number of
level-8 cells (524,288) and broadcast, so the object table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.htm import descendant_range, relevel


def occupied_cells(objects: DataFrame, level: int = 11, cell_col: str = "htmId20") -> DataFrame:
    """Distinct level-`level` cells holding at least one object: (htmId)."""
    return objects.select(relevel(cell_col, 20, level).alias("htmId")).distinct()


def covered_cells(objects: DataFrame, level: int = 8, probe_level: int = 11, cell_col: str = "htmId20") -> DataFrame:
    """Level-`level` cells all of whose 4^(probe-level) descendants are occupied: (htmId8 int)."""
    need = 4 ** (probe_level - level)
    shift = 2 * (probe_level - level)
    occupied = occupied_cells(objects, probe_level, cell_col)
    return (
        occupied.groupBy(F.shiftright("htmId", shift).alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == need)
        .select(F.col("cell").cast("int").alias(f"htmId{level}"))
    )


def select_in_cells(objects: DataFrame, cells: DataFrame, level: int = 8, cell_col: str = "htmId20",
                    cells_col: str = "htmId8") -> DataFrame:
    """Objects whose level-20 cell lies inside one of `cells` (a semi-join, no columns added)."""
    key = relevel(cell_col, 20, level)
    c = cells.select(F.col(cells_col).cast("long").alias("_cell"))
    return objects.join(F.broadcast(c), key == F.col("_cell"), "left_semi")


def select_footprint(objects: DataFrame, covered: DataFrame | None = None, level: int = 8,
                     probe_level: int = 11) -> DataFrame:
    """Distinct (deepSourceId, ra, decl) of objects inside fully covered level-8 cells."""
    covered = covered if covered is not None else covered_cells(objects, level, probe_level)
    picked = select_in_cells(
        objects.select("deepSourceId", "ra", "decl", "htmId20").where(
            F.col("ra").isNotNull() & F.col("decl").isNotNull()
        ),
        covered, level, cells_col=f"htmId{level}",
    )
    return picked.select("deepSourceId", "ra", "decl").dropDuplicates(["deepSourceId"])


def cell_counts(objects: DataFrame, level: int = 8, cell_col: str = "htmId20") -> DataFrame:
    """Objects per occupied cell: (htmId8, objects), counting distinct ids."""
    return (
        objects.select(relevel(cell_col, 20, level).alias(f"htmId{level}"), "deepSourceId")
        .distinct()
        .groupBy(f"htmId{level}")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


def cell_ancestors(objects: DataFrame) -> DataFrame:
    """Each object's level-11 and level-8 ancestors and its level-8 cell's level-20 range."""
    lo, hi = descendant_range(relevel("htmId20", 20, 8), 8, 20)
    return objects.select(
        "deepSourceId",
        relevel("htmId20", 20, 11).alias("htmId11"),
        relevel("htmId20", 20, 8).alias("htmId8"),
        lo.alias("lo20"),
        hi.alias("hi20"),
    )
