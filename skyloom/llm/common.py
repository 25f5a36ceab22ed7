"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.session import new_location

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Lets Spark delete the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a new folder of the cluster's shared storage and reads it back.

    Later steps start from these files, so a lost executor costs only the running tasks.  What was shuffled
    on the way is no longer needed then, and Spark frees it.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names close to the wanted ones that `df` does not have yet."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def own_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Selects columns by their exact names, dots and all."""
    return df.select(*[F.col(f"`{c}`") for c in names])
