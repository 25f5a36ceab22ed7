"""Writing copies of a table over the sky without moving the copies.

A catalog has many more copies than source rows, so moving copies between tasks costs most of a load.  Here
only places and source rows move: a place is a target cell with a requested chunk that it may reach and the cell
it copies from.  Places are dealt out, source rows are sent to the tasks that copy them, and every task makes the
copies of its own places.  A copy is kept at the place whose chunk it falls in, so it is made once and written
where it is made.  Few source rows are broadcast; many are shuffled, so the driver never holds them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.chunks import chunk_columns, reduce_ra
from skyloom.functions.columns import once
from skyloom.layout import DEFAULT_LAYOUT, Layout
from skyloom.operators.chunking import cells_meeting_chunks, overlap_rows
from skyloom.operators.duplicate import cell_map
from skyloom.operators.joins import broadcast_limit

#: Copies that one task makes, about; source rows in bytes that one task holds, and that all tasks hold at once.
COPIES_PER_TASK, TASK_BYTES, HELD_BYTES = 2_000_000, 64 << 20, 4 << 30
#: Parts that a task gets, about: several, so that tasks come out alike.
PARTS_PER_TASK = 8
#: How copies are written.  Rows dealt by part can be joined on part and row where they lie.  A task has few stripes or
#: chunks, so it keeps a file open for each; otherwise Spark would sort all copies.  Steps on wide rows get code of
#: their own, so that the code of those on short rows stays small.
WRITING = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.maxConcurrentOutputFileWriters": "64",
           "spark.sql.codegen.maxFields": "50"}


def cell_places(indexed: DataFrame, chunks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(home, target, source, m00..m22): each target cell with each of the `chunks` that its copies or their
    margins may reach, its source cell and the map from there."""
    reached = cells_meeting_chunks(indexed.sparkSession, chunks, layout, margin=layout.overlap, pairs=True).select(
        F.col("chunkId").alias("home"), F.col("htmId8").alias("target"))
    return reached.join(cell_map(indexed, None, layout, targets=reached.select(F.col("target").alias("htmId8")).distinct()), "target")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds `row`, by which `copies` finds a source row again.  Store the result: numbers change from run to run."""
    return rows.withColumn("row", F.monotonically_increasing_id())


def slices(rows: DataFrame, held_bytes: int = HELD_BYTES) -> Iterator[tuple[int, DataFrame]]:
    """Numbered `rows` in slices of at most about `held_bytes` each, in which no cell has more than a task can hold."""
    found = rows.groupBy("htmId8").agg(F.count("*").alias("n")).agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    width = rows._jdf.schema().defaultSize()
    n = max(1, math.ceil((found["all"] or 0) * width / held_bytes), math.ceil((found.most or 0) * width / TASK_BYTES))
    for i in range(n):
        yield i, rows if n == 1 else rows.where(F.pmod(F.xxhash64("row"), F.lit(n)) == i)


def _vector(ra: str, decl: str) -> Column:
    a, d = F.radians(F.col(ra)), F.radians(F.col(decl))
    return F.struct((F.cos(d) * F.cos(a)).alias("x"), (F.cos(d) * F.sin(a)).alias("y"), F.sin(d).alias("z"))


def _moved(vector: str, ra: str, decl: str) -> dict[str, Column]:
    """The position of a source row's vector in the target cell; cells that copy themselves keep positions exactly."""
    x, y, z = (sum(F.col(f"m{i}{j}") * F.col(f"{vector}.{axis}") for j, axis in enumerate("xyz")) for i in range(3))
    same = F.col("target") == F.col("source")
    return {ra: F.when(same, F.col(ra)).otherwise(reduce_ra(F.degrees(F.atan2(y, x)))),
            decl: F.when(same, F.col(decl)).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y))))}


def _ranges(places: DataFrame, rows: DataFrame) -> DataFrame:
    """Places dealt out in ranges of chunks, for `rows` that every task can hold."""
    sizes = places.agg(F.count("*").alias("places"), F.count_distinct("source").alias("cells")).first()
    made = sizes.places * rows.count() / max(1, sizes.cells)
    tasks = max(4 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(made / COPIES_PER_TASK))
    return places.repartitionByRange(tasks, "home", "target")


def _parts(places: DataFrame, rows: DataFrame, by_chunk: bool) -> tuple[DataFrame, DataFrame, int]:
    """Target cells dealt out by `part`, with `homes`, the chunks they may reach; numbered `rows`, each in all parts
    that copy its cell; the number of tasks.

    A part has places of one source cell, or with `by_chunk` those of neighbouring chunks.
    """
    # Lists of cells are bounded by the sky, whatever the number of rows.
    cells = rows.groupBy(F.col("htmId8").alias("source")).agg(F.count("*").alias("n"))
    used = places.join(F.broadcast(cells), "source")
    found = used.agg(F.sum("n").alias("made"), F.count("*").alias("places"), F.count_distinct("source").alias("cells"),
                     F.min("home").alias("first"), F.max("home").alias("last")).first()
    made, width = found.made or 0, rows._jdf.schema().defaultSize()
    tasks = max(4 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(made / COPIES_PER_TASK),
                math.ceil(rows.count() * width / TASK_BYTES))
    parts = PARTS_PER_TASK * tasks
    if by_chunk:
        part = F.floor(F.col("home") / F.lit(math.ceil(((found.last or 0) - (found.first or 0) + 1) / parts)))
    else:
        # A cell that makes many copies is copied in several parts.
        share = F.ceil(F.col("n") * F.lit(found.places / max(1, found.cells) * parts / max(1, made)))
        part = F.xxhash64("source", F.pmod(F.xxhash64("target"), share))
    dealt = used.withColumn("part", part).groupBy("part", *[c for c in places.columns if c != "home"]).agg(
        F.collect_set("home").alias("homes"))
    needed = dealt.groupBy(F.col("source").alias("htmId8")).agg(F.collect_set("part").alias("parts"))
    sent = rows.join(F.broadcast(needed), "htmId8").select(F.explode("parts").alias("part"), *rows.columns)
    return dealt.repartition(tasks, "part"), sent, tasks


def copies(places: DataFrame, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, margin: bool = False,
           moved: tuple[tuple[str, str], ...] = (), located: dict[str, Column] | None = None,
           by_chunk: bool = False) -> DataFrame:
    """Copies of numbered `rows` (ra, decl, htmId8, other columns) at all `places`, with target, chunkId and subChunkId.

    With `margin`, the copies' margin rows instead of themselves.  `moved` names further pairs of positions that
    move along, `located` columns that follow from new positions.  Rows within Spark's limit for broadcasts go to all tasks,
    and every task makes the copies of a range of chunks.  More rows go only to tasks that copy them: with `by_chunk`, a
    task makes all copies of its chunks; otherwise it takes source cells, so that most rows go to few tasks.
    Use the settings `WRITING`.
    """
    pairs = [("ra", "decl"), *moved]
    where = list(dict.fromkeys(["row", "htmId8", *(c for pair in pairs for c in pair)]))
    if rows.count() * rows._jdf.schema().defaultSize() <= broadcast_limit(rows):
        dealt, sent, by, own = _ranges(places, rows), rows, [], F.col("chunkId") == F.col("home")
        send = F.broadcast
    else:
        dealt, sent, tasks = _parts(places, rows, by_chunk)
        by, own = ["part"], F.array_contains("homes", F.col("chunkId"))
        send = lambda side: side.repartition(tasks, "part").hint("shuffle_hash")
    # Columns that decide nothing are fetched at the end, so all steps before it handle short rows.
    points = sent.select(*by, *where, *[_vector(*pair).alias(f"v{i}") for i, pair in enumerate(pairs)])
    found = dealt.join(send(points.withColumnRenamed("htmId8", "source")), [*by, "source"])
    found = once(found, _moved("v0", "ra", "decl"))
    if margin:
        found = overlap_rows(found, layout)
    else:
        found = once(found, chunk_columns("ra", "decl", layout, known_position=True))
    found = found.where(own)
    for i, pair in enumerate(moved, 1):
        found = once(found, _moved(f"v{i}", *pair))
    found = found.select(*by, "row", "target", *[c for pair in pairs for c in pair], "chunkId", "subChunkId").withColumns(located or {})
    rest = sent.select(*by, "row", *[c for c in rows.columns if c not in where])
    return found.join(send(rest), [*by, "row"]).drop("row", *by)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_copies(places: DataFrame, rows: DataFrame, path: str, finish: Callable[[DataFrame], DataFrame],
                 by: str = "chunkId", layout: Layout = DEFAULT_LAYOUT, held_bytes: int = HELD_BYTES, **how) -> str:
    """Stores `finish` of the `copies` below `path`, a folder for each slice of rows and each value of `by`.

    `by` is chunkId, or stripe for many small chunks.  Folders that get rows are replaced, others stay.
    """
    with settings(rows.sparkSession, WRITING):
        for i, part in slices(rows, held_bytes):
            made = finish(copies(places, part, layout, by_chunk=by == "chunkId", **how))
            if by == "stripe":
                made = made.withColumn("stripe", F.floor(F.col("chunkId") / F.lit(2 * layout.num_stripes)).cast("int"))
            made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(f"{path}/slice={i}")
    return path
