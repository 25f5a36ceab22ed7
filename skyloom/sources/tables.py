"""Bulk reads of upstream tables with their declared schemas.

Tables are read by name from a folder of Parquet files (`<root>/<name>.parquet`), or
through JDBC from a relational source split on its key range.  The schema is always the
declared one, never inferred, so column order and types are stable for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyloom.schemas import UPSTREAM, floating_columns, names


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replaces NaN by null in floating-point columns (NaN would pass `>` comparisons)."""
    cols = columns if columns is not None else floating_columns(df.schema)
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    nan_as_null: bool = False,
) -> DataFrame:
    """Reads upstream table `name` from `root` with its declared schema, columns in order."""
    schema = schema or UPSTREAM[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet").select(*names(schema))
    return nan_to_null(df) if nan_as_null else df


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    schema: StructType | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Reads a relational table in parallel, split into `partitions` ranges of `key`."""
    schema = schema or UPSTREAM.get(name)
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=name, partitionColumn=key, lowerBound=str(lower),
        upperBound=str(upper), numPartitions=str(partitions), **(properties or {}),
    )
    df = reader.load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
