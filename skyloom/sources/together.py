"""Objects and their measurements stored together, so that joining them moves no rows.

All tables are bucketed alike, by object and part.  An object with very many measurements has
several parts: its measurements are dealt over them and its own row is stored once for each, so no bucket
holds a whole crowded object.  Stored tables join on `BY`.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.session import new_location

#: Columns on which tables stored together are joined.
BY = ["object_id", "part"]


class Measured(NamedTuple):
    """A table of measurements with the columns that name its objects and its rows."""

    rows: DataFrame
    object_key: str
    key: str


def store_together(objects: DataFrame, key: str, measured: dict[str, Measured], buckets: int | None = None,
                   part_rows: int = 2_000_000) -> dict[str, DataFrame]:
    """Stores objects and tables of measurements bucketed by object; returns them by name, objects as 'objects'.

    Each gets the columns `object_id` and `part` in front.  A measurement's part follows from its key, so rows
    with one object and key meet in all tables.  Parts hold about `part_rows` measurements of a table.
    Rows of `objects` with part 0 are the objects themselves, each once; rows without an object are kept.
    """
    spark = objects.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = None
    for table in measured.values():
        own = table.rows.groupBy(F.col(table.object_key).alias("object_id")).agg(F.count("*").alias("n")).where(F.col("n") > part_rows)
        counts = own if counts is None else counts.unionByName(own)
    # Few objects can have that many rows; stored, the list has a known size when Spark plans the joins.
    path = new_location(spark, "crowded_objects")
    counts.groupBy("object_id").agg(F.ceil(F.max("n") / part_rows).cast("int").alias("parts")).write.parquet(path)
    crowded = spark.read.parquet(path)

    def write(name: str, rows: DataFrame) -> DataFrame:
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        rows.repartition(buckets, *BY).write.bucketBy(buckets, *BY).sortBy(*BY).option(
            "path", new_location(spark, name)).saveAsTable(table)
        return spark.table(table)

    parts = F.coalesce("parts", F.lit(1))
    copies = objects.withColumn("object_id", F.col(key)).join(crowded, "object_id", "left")
    stored = {"objects": write("objects", copies.select(
        "object_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), *objects.columns))}
    for name, (rows, object_key, row_key) in measured.items():
        placed = rows.withColumn("object_id", F.col(object_key)).join(crowded, "object_id", "left")
        stored[name] = write(name, placed.select(
            "object_id", F.pmod(F.xxhash64(F.col(row_key).cast("long")), parts).cast("int").alias("part"), *rows.columns))
    return stored
