"""Joins of many child rows to one director row per key, safe under key skew.

A child table (measurements) may hold a third of its rows under one key (one bright
object).  The director side (objects) holds one row per key.  The join:

* broadcasts the director when its planned size is within the session's broadcast
  threshold (the size comes from the optimizer's statistics);
* otherwise finds the hot keys of the child with one partially-aggregated count, spreads
  each hot key's child rows over several salt buckets and replicates only the hot
  director rows into every bucket, so no task receives a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.session import new_location


def planned_size_bytes(df: DataFrame) -> int:
    """Optimizer's size estimate of a plan."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    size = stats.sizeInBytes()
    return int(size if isinstance(size, int) else str(size.toString()))


def broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def fits_broadcast(df: DataFrame) -> bool:
    limit = broadcast_limit(df)
    return limit > 0 and planned_size_bytes(df) <= limit


def spread_hot_keys(many: DataFrame, one: DataFrame, key: str, threshold: int, salts: int) -> tuple[DataFrame, DataFrame] | None:
    """Both sides with a column `_salt` to join on beside `key`; None if no key has over `threshold` rows in `many`.

    Rows of `many` under a hot key are dealt over `salts` values, and its rows of `one` are copied to
    each.  The hot keys stay a stored table, which Spark broadcasts only while its size allows that.
    """
    spark, path = many.sparkSession, new_location(many.sparkSession, "hot_keys")
    counts = many.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    counts.where(F.col("_n") > threshold).select(key, F.lit(salts).alias("_salts")).write.parquet(path)
    hot = spark.read.parquet(path)
    if hot.isEmpty():
        return None
    own = F.pmod(F.xxhash64(*many.columns), F.coalesce("_salts", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    return (many.join(hot, key, "left").select(*many.columns, own.alias("_salt")),
            one.join(hot, key, "left").select(*one.columns, F.explode(every).alias("_salt")))


def director_join(
    child: DataFrame,
    director: DataFrame,
    child_key: str,
    director_key: str | None = None,
    how: str = "inner",
    hot_threshold: int | None = None,
    salts: int | None = None,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Joins `child` to `director` (one row per key) on child_key = director_key.

    The director's key column is dropped from the result when the names differ; the
    child's key column is kept.
    """
    director_key = director_key or child_key
    spark = child.sparkSession
    d = director if director_key == child_key else director.withColumnRenamed(director_key, child_key)
    if allow_broadcast and fits_broadcast(d):
        return child.join(F.broadcast(d), child_key, how)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if hot_threshold is None:
        # A key is hot when it alone would fill more than a typical shuffle partition.
        hot_threshold = int(spark.conf.get("skyloom.join.hotKeyRows", "2000000"))
    spread = spread_hot_keys(child, d, child_key, hot_threshold, salts or max(2, min(partitions, 64)))
    if spread is None:
        return child.join(d, child_key, how)
    return spread[0].join(spread[1], [child_key, "_salt"], how).drop("_salt")
