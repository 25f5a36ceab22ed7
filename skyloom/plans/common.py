"""Shared inputs of the jobs: typed upstream reads and the selected objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.operators.footprint import covered_cells, select_footprint
from skyloom.session import new_location
from skyloom.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str, nan_as_null: bool = False) -> DataFrame:
    return read_table(spark, root, name, nan_as_null=nan_as_null)


def store(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Writes `df` to a fresh folder of this run and returns it read back."""
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def stored_selection(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Writes the covered-cell table and the selected objects; returns both, read back.

    The selected objects feed all three extracts, so they are stored once and re-read
    rather than recomputed by each consumer.
    """
    objects = table(spark, root, "deep_source")
    covered = store(covered_cells(objects), "covered_cells")
    selected = store(select_footprint(objects, covered), "selected_objects")
    return covered, selected
