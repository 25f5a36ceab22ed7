"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document belongs to the first point at or after the hash
of its text, unless that shard is full; then it goes on clockwise to the next shard with room.  So
no shard exceeds its bound, equal texts meet in one shard while it has room, and a new shard moves
little more than its own share.

The ring is settled for ranges of hashes, not single documents: only their sizes reach the driver,
and their number depends on the number of shards alone.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.llm.common import documents, free_names, stored

RANGE_BITS = 16


def ring_points(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node in ring order; positions are 64-bit numbers."""
    place = lambda s, n: int.from_bytes(hashlib.blake2b(f"{s}/{n}".encode(), digest_size=8).digest(), "big")
    return sorted((place(s, n), s) for s in range(shards) for n in range(nodes))


def settle(ranges: Iterable[tuple[int, int, int, int]], shards: int, nodes: int, slack: float) -> list[tuple]:
    """Gives each range (cell, part, size, rows) a shard and the first slot of its rows there.

    The largest ranges are placed first.  If none has room, the emptiest shard takes the range.
    """
    ranges = sorted(ranges, key=lambda r: (-r[2], r[0], r[1]))
    points = ring_points(shards, nodes)
    positions, owners = [p for p, _ in points], [s for _, s in points]
    bound = sum(r[2] for r in ranges) / shards * (1 + slack)
    load, rows, found = [0] * shards, [0] * shards, []
    for cell, part, size, count in ranges:
        at, tried = bisect.bisect_left(positions, cell << (64 - RANGE_BITS)), set()
        while len(tried) < shards and load[shard := owners[at % len(owners)]] + size > bound:
            tried.add(shard)
            at += 1
        if len(tried) == shards:
            shard = load.index(min(load))
        found.append((cell, part, shard, rows[shard]))
        load[shard] += size
        rows[shard] += count
    return found


def stride(rows: int) -> int:
    """A step that reaches each of `rows` places once and puts neighbours far apart."""
    return next((step for step in range(int(rows * 0.618), 1, -1) if math.gcd(step, rows) == 1), 1)


def assign_shards(
    docs: DataFrame, shards: int, size: Column, key: Column, nodes: int = 64, slack: float = 0.002, parts: int = 256,
) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (0, 1, ... without gaps in each shard) to every row.

    `size` is a row's load, `key` the 64-bit hash that places it on the ring.  No shard exceeds the
    mean load by more than `slack`, or by one range where rows are too large to fit.  A range that
    holds more than 1/parts of a shard, such as the copies of one text, is split by doc_id.  Null
    sizes count 0 and a null key hashes as any other value; existing columns named shard or slot
    are replaced.  An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    cell, part, first, split, load, total, step = free_names(docs, "cell", "part", "first", "split", "load", "total", "step")
    placed = docs.withColumns({
        cell: F.shiftrightunsigned(F.coalesce(key, F.lit(0)), 64 - RANGE_BITS),
        load: F.coalesce(size.cast("long"), F.lit(0))})
    sizes = placed.groupBy(cell).agg(F.sum(load).alias(load)).collect()
    most = max(1.0, sum(r[1] for r in sizes) / shards / parts)
    spark = docs.sparkSession
    heavy = spark.createDataFrame(
        [(r[0], int(r[1] / most) + 1) for r in sizes if r[1] > most], f"`{cell}` long, `{split}` long")
    placed = placed.join(F.broadcast(heavy), cell, "left").withColumn(
        part, F.pmod(F.xxhash64("doc_id"), F.coalesce(split, F.lit(1))))
    ranges = placed.groupBy(cell, part).agg(F.sum(load), F.count("*")).collect()
    found, held = settle(ranges, shards, nodes, slack), {(r[0], r[1]): r[3] for r in ranges}
    rows: dict[int, int] = {}
    for at, piece, shard, _ in found:
        rows[shard] = rows.get(shard, 0) + held[at, piece]
    table = spark.createDataFrame(
        [(*f, rows[f[2]], stride(rows[f[2]])) for f in found],
        f"`{cell}` long, `{part}` long, shard int, `{first}` long, `{total}` long, `{step}` long")
    order = Window.partitionBy(cell, part).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        placed.join(F.broadcast(table), [cell, part])
        # Copies of a text lie in one range, so slots are permuted to keep them apart.
        .withColumn("slot", (F.col(first) + F.row_number().over(order) - 1) * F.col(step) % F.col(total))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", "slot"))


def text_bytes(text: str = "text") -> Column:
    """Bytes of a text in UTF-8 plus 1; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deals whole documents out to shards of nearly equal bytes; adds `shard` and `slot`."""
    return assign_shards(docs, shards, text_bytes(), F.xxhash64("text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard (0 to 15) and slot of every document, with the size and checksum of its text."""
    rows = stored(documents(spark, folder).select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key")), "document-sizes")
    placed = assign_shards(rows, 16, F.col("size"), F.col("text_key"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
