"""Input parallelism for per-row heavy work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread_input(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Spread rows over all cores when the input yields fewer partitions than that.

    A small table stored as one Parquet row group is read by one task, which then does
    all per-row work (tokenising, parsing) alone. Such input is hash-partitioned by
    ``keys`` to the session's default parallelism. Large inputs already have a split per
    file block and are returned unchanged, so they are never shuffled for this.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without the RDD API (Spark Connect) keep the input as read
    if current >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
