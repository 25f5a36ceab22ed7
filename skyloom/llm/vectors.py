"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.llm.common import stored

#: Entries from this size on count as unusable; below it, sums of squares fit a long.
LARGEST = float(1 << 17)


def whole_vectors(df: DataFrame, scale: int, offset: int = 0, key: str = "vec_id", column: str = "embedding",
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """(key, kept columns, x) with x = floor(scale * entry) + offset, stored, and the number of entries of x.

    Left out are rows whose vector is null or empty or holds a null, a non-finite entry or one of 2^17 or more
    in size, and vectors of another length than most (of the longest such length if two are as common).
    """
    entries = F.col(column).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    whole = F.transform(entries, lambda c: F.floor(c * scale) + offset)
    found = stored(df.where(usable).select(key, *keep, whole.alias("x")), "whole-vectors")
    most = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most.length if most else 0
    return found.where(F.size("x") == length), length
