"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import path_exists

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on replay keeps output exactly-once."""
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root`` (empty when none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def start(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
          available_now: bool = True, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``source``, checkpointing progress.

    ``available_now`` processes what has arrived and stops; otherwise the stream runs
    on a ``processing_time`` trigger until stopped.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
