"""Streaming ingest of Object dump lines with a quarantine for rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyloom.schemas import OBJECT_DUMP_LINES
from skyloom.sources import tsv


def object_dump_ingest_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parses arriving dump lines: good rows go to `output`, rejected lines with their
    reason to `quarantine`.

    Each micro-batch is written to a folder named by its batch id with overwrite, so a
    batch replayed after a failure replaces its own output instead of adding to it.
    """
    reader = spark.readStream.schema(OBJECT_DUMP_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = tsv.judge_lines(batch).persist()
        try:
            good = tsv.typed_rows(judged)
            good.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            bad = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "field")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            judged.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a batch-folder sink, without the batch column."""
    return spark.read.parquet(path).drop("batch")
