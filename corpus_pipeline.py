"""Prepares a training corpus: drops toxic, repeated and contaminated documents, mixes sources, deals out shards.

Each stage takes (spark, docs, folder) and returns a DataFrame; the folder holds the tables `labels` and
`benchmark`.  All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyloom.llm.common import documents, stored
from skyloom.llm.decontamination import drop_contaminated
from skyloom.llm.mixing import mix_sources
from skyloom.llm.sharding import shard_documents
from skyloom.llm.simhash import drop_near_duplicates
from skyloom.llm.toxicity import drop_toxic, train_on


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose toxicity is 0.7 or more."""
    return drop_toxic(docs, train_on(docs, _table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs, words=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, _table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes sources by weight; a document may come twice, or not at all."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard and slot of each document."""
    return shard_documents(docs, 16)


STAGES = [
    ("toxicity", toxicity), ("near duplicates", near_duplicates), ("decontamination", decontamination),
    ("mixing", mixing), ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents, each stored before the next one starts."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
