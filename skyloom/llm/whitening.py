"""Whitening of embeddings: the directions of largest variance, and each vector along them at variance 1.

The rows, less their mean, are reduced by QR factorisations: each task stacks its rows in blocks on the triangle
that it has so far, and tasks' triangles are stacked in the same way until one is left.  Its singular vectors are
the directions.  The covariance matrix itself, which would square all errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.bidiagonal import singular_pairs
from skyloom.llm.common import stored
from skyloom.llm.vectors import whole_vectors

#: Triangles that one task stacks into one.
STACK = 32


def _matrix(column: pa.Array, length: int, dtype: str = "int64") -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, length)


def _stack(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([triangle, rows]), mode="r")


def column_sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each entry, exactly."""
    row = vectors.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")) for i in range(length)]).first()
    return row[0], np.array([int(s or 0) for s in row[1:]], object)


def triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor R of all rows x - sums / n, so that R^T R / n is their covariance."""
    length = len(sums)
    mean = [divmod(int(s), n) for s in sums]
    whole, part = np.array([m[0] for m in mean], np.int64), np.array([m[1] / n for m in mean])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, length))
        for batch in batches:
            x = _matrix(batch.column(0), length)
            for start in range(0, len(x), 4096):
                r = _stack(r, (x[start:start + 4096] - whole) - part)
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

    def reduce_triangles(group: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, length))
        for one in group["r"]:
            r = _stack(r, np.asarray(one).reshape(-1, length))
        return pd.DataFrame({"r": [r.ravel()]})

    found = stored(vectors.select("x").mapInArrow(reduce_rows, "r array<double>"), "triangles")
    left = found.count()
    while left > 1:
        groups = -(-left // STACK)
        # Numbers by file and place deal the triangles out evenly.
        dealt = found.withColumn("group", F.pmod(F.xxhash64("r"), F.lit(groups)))
        found = stored(dealt.groupBy("group").applyInPandas(reduce_triangles, "r array<double>"), "triangles")
        left = found.count()
    r = np.asarray(found.first().r if left else []).reshape(-1, length)
    return np.vstack([r, np.zeros((length - len(r), length))])


def whiten(df: DataFrame, scale: int = 1024, offset: int = 0, components: int = 8, key: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """Each usable vector as (key, n, deviation, whitened, explained, identity_error).

    Entries count as floor(scale * entry) + offset; `vectors.whole_vectors` says which rows are left out.  n is the
    number of vectors, `deviation` the sum of (n * x - sum of all x)^2 over the entries (a decimal, exact).
    `whitened` has the vector's place along each component, from the one with the largest variance, divided by
    its standard deviation; `explained` the components' shares of the whole variance.  identity_error is the
    largest difference between the covariance of `whitened`, as computed from it, and the identity matrix.
    Directions without variance are no components, so equal vectors have none; an empty table gives no rows.
    Of components with equal variance, any basis may come out, the same for all rows.
    """
    vectors, length = whole_vectors(df, scale, offset, key, column)
    out = (f"key {df.schema[key].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>, "
           "explained array<double>, identity_error double")
    if not length:
        return df.sparkSession.createDataFrame([], out).withColumnRenamed("key", key)
    n, sums = column_sums(vectors, length)
    values, directions, total = singular_pairs(triangle(vectors, n, sums), components)
    along = directions * np.sqrt(n) / values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), length)
            apart = x * n - sums  # Python's whole numbers: products may not fit 64 bits
            white = (apart / n).astype(float) @ along
            deviation = [int(d) for d in (apart * apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                ["key", "deviation", "whitened"])

    kind = df.schema[key].dataType.simpleString()
    white = stored(vectors.select(key, "x").mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    place = lambda i: F.get("whitened", F.lit(i))
    errors = white.agg(F.lit(0.0), *[F.abs(F.covar_pop(place(i), place(j)) - float(i == j)) for i, j in pairs]).first()
    return white.select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v * v / total)) for v in values]).cast("array<double>").alias("explained"),
        F.lit(float(max(errors))).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each usable embedding and each of its first 8 whitened components."""
    white = whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), offset=100_000)
    each = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")
