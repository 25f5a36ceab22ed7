"""Finds the chunks of a store that no longer match their source, and writes only those again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.integrity import chunk_fingerprints
from skyloom.session import new_location
from skyloom.sources.store import write_chunks


def compare_chunks(rows: DataFrame, path: str) -> DataFrame:
    """(chunkId, state, rows_found) of every chunk that `rows` fill, compared with the store at `path`.

    The state is 'missing' if the store has no row of the chunk, 'changed' if its rows differ in any column or in
    how often they repeat, else 'intact'.  Each side is reduced to a count and a hash for each chunk where it lies.
    """
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    found = chunk_fingerprints(stored.select(*rows.columns)).toDF("chunkId", "rows_found", "print_found")
    same = (F.col("rows") == F.col("rows_found")) & (F.col("fingerprint") == F.col("print_found"))
    state = F.when(F.col("rows_found").isNull(), "missing").when(same, "intact").otherwise("changed")
    return chunk_fingerprints(rows).join(found, "chunkId", "left").select(
        "chunkId", state.alias("state"), F.coalesce("rows_found", F.lit(0)).cast("long").alias("rows_found"))


def repair_chunks(rows: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Writes missing and changed chunks of the store at `path` anew from `rows`; the files of others stay.

    `rows` carry chunkId and subChunkId and have the columns of the store.  Returns what `compare_chunks`
    found before, with `rows`, the rows of each chunk afterwards.  Chunks that only the store has are left alone.
    """
    spark, report = rows.sparkSession, new_location(rows.sparkSession, "chunk_states")
    compare_chunks(rows, path).write.parquet(report)
    states = spark.read.parquet(report)
    broken = states.where(F.col("state") != "intact").select("chunkId")
    # A layout has some thousand chunks, so the list of broken ones is small whatever they hold.
    write_chunks(rows.join(F.broadcast(broken), "chunkId", "left_semi"), path, rows.schema, key)
    now = spark.read.schema(rows.schema).parquet(path).groupBy("chunkId").agg(F.count("*").alias("rows"))
    return states.join(now, "chunkId", "left").select("chunkId", "state", "rows_found", "rows")
