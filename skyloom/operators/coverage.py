"""Coverage maps: a part of the sky as few cells of mixed sizes, and tables cut to it.

Four covered sibling cells are one covered cell of the level above, so a large covered area needs few
rows.  Each cell is one range of level-20 ids.  A table sorted by those ids is cut to the map by a few ranges
that reach its scan, where they skip whole row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.functions.htm import relevel

ID_LEVEL = 20


def _descendants(cell: Column, level: Column | int, to: int) -> tuple[Column, Column]:
    """First and last cell of level `to` inside a cell; both inclusive."""
    size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(to) - level).cast("int") * 2)
    return cell * size, (cell + 1) * size - 1


def merge_cells(cells: DataFrame, level: int = 8) -> DataFrame:
    """The fewest cells that make up the given ones: (level, cell, first_htmId20, last_htmId20).

    `cells` has one column of cell ids of `level`; nulls and repeats don't count.  Every cell is counted for
    each of its ancestors at once.  An ancestor with all its descendants is covered, and those without a
    covered parent form the map.  The work is bounded by the number of cells of `level`.
    """
    own = cells.select(F.col(cells.columns[0]).cast("long").alias("own")).where(F.col("own").isNotNull()).distinct()
    above = F.explode(F.array(*[
        F.struct(F.lit(up).alias("level"), F.shiftright("own", 2 * (level - up)).alias("cell")) for up in range(level + 1)]))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(level) - F.col("level")) * 2)
    covered = own.select(above.alias("up")).select("up.*").groupBy("level", "cell").agg(F.count("*").alias("n")).where(F.col("n") == size)
    parents = covered.select((F.col("level") + 1).alias("level"), F.col("cell").alias("parent"))
    first, last = _descendants(F.col("cell"), F.col("level"), ID_LEVEL)
    return covered.withColumn("parent", F.shiftright("cell", 2)).join(parents, ["level", "parent"], "left_anti").select(
        "level", "cell", first.alias("first_htmId20"), last.alias("last_htmId20"))


def _few_ranges(cover: DataFrame, most: int) -> list[tuple[int, int]]:
    """At most `most` ranges that hold all ranges of a map, parted at the widest gaps."""
    by_id = Window.orderBy("first_htmId20")
    gaps = cover.select("first_htmId20", F.lag("last_htmId20").over(by_id).alias("before")).where(
        F.col("first_htmId20") > F.col("before") + 1)
    cuts = gaps.orderBy((F.col("before") - F.col("first_htmId20")), "before").limit(most - 1).collect()
    ends = cover.agg(F.min("first_htmId20"), F.max("last_htmId20")).first()
    if ends[0] is None:
        return []
    cuts = sorted((c.before, c.first_htmId20) for c in cuts)
    return list(zip([ends[0], *(after for _, after in cuts)], [*(before for before, _ in cuts), ends[1]], strict=True))


def cut_to_map(rows: DataFrame, cover: DataFrame, cell_col: str = "htmId20", level: int = 8, most_ranges: int = 64) -> DataFrame:
    """Rows whose level-20 cell lies in the map `cover`, whose cells are of `level` or above.

    The scan gets at most `most_ranges` ranges that hold the whole map; the rows they let through are then
    compared with its cells of `level`.  Rows without a cell are dropped, and an empty map keeps none.
    """
    ranges = _few_ranges(cover, most_ranges)
    near = reduce(lambda a, b: a | b, [F.col(cell_col).between(a, b) for a, b in ranges], F.lit(False))
    return rows.where(near).join(
        _cells_of(cover, level).select("own"), relevel(cell_col, ID_LEVEL, level) == F.col("own"), "left_semi")


def _cells_of(cover: DataFrame, level: int) -> DataFrame:
    """Each cell of the map with its descendants of `level`, named `own`."""
    return cover.select("level", "cell", F.explode(F.sequence(*_descendants(F.col("cell"), F.col("level"), level))).alias("own"))


def count_in_map(rows: DataFrame, cover: DataFrame, key: str, cell_col: str = "htmId20", level: int = 8) -> DataFrame:
    """The map with `objects`, the number of different keys in each of its cells."""
    found = rows.select(key, relevel(cell_col, ID_LEVEL, level).alias("own")).distinct().join(_cells_of(cover, level), "own")
    # A key whose rows lie in several small cells of one map cell counts once there.
    counts = found.select("level", "cell", key).distinct().groupBy("level", "cell").agg(F.count(key).alias("objects"))
    return cover.join(counts, ["level", "cell"], "left").withColumn("objects", F.coalesce("objects", F.lit(0)).cast("long"))
