"""Streams of star ratings: validated exactly-once ingestion, and current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.latest import current_ratings
from shelfwise.operators.validation import RATING_COLUMNS, VALID, check_ratings
from shelfwise.session import delete_folder, path_exists
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.common import batch_folder, start, write_batch

PART = "ingest_part"
HASH = "row_hash"
BUCKET = "key_bucket"
#: Up to this many hashes of repeated rows are broadcast.
BROADCAST_REPEATS = 200_000


def rating_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating rows from Parquet files as they arrive in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["book_ratings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def ingest_ratings(source: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                   partition_format: str = "yyyy-MM-dd", **trigger) -> StreamingQuery:
    """Validate arriving ratings; write each distinct valid row once, invalid ones to quarantine.

    The table is partitioned by ingestion time in UTC, formatted with ``partition_format``
    (one folder per day by default; a month suits sparse feeds). An exact repeat has
    the same ``ingested_at``, so it can only collide with rows of the same partition.
    Each batch is de-duplicated, then checked against just the partitions it touches:
    first on a stored 64-bit hash of the row (one narrow column is read and shuffled),
    then on every column (NULL-safe) for the few rows whose hash matched. Survivors are
    appended. A replayed batch finds its own earlier rows and adds nothing, and
    lateness never drops a row.
    """
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        suspects = None
        checked = check_ratings(batch)
        write_batch(checked.where(F.col("reason") != VALID), quarantine_dir, batch_id)
        fresh = (
            checked.where(F.col("reason") == VALID)
            .select(*RATING_COLUMNS)
            .dropDuplicates()
            .withColumn(PART, F.date_format(F.to_utc_timestamp("ingested_at", F.current_timezone()), partition_format))
            .withColumn(HASH, F.xxhash64(*RATING_COLUMNS))
            .persist()
        )
        try:
            parts = [r[0] for r in fresh.select(PART).distinct().collect()]
            if not parts:
                return
            new_rows = fresh
            if path_exists(spark, table_dir):
                existing = spark.read.parquet(table_dir).where(F.col(PART).isin(parts))
                suspects = fresh.join(existing.select(PART, HASH), [PART, HASH], "left_semi").select(PART, HASH).distinct()
                suspects = suspects.persist()
                # A feed that is delivered again repeats all of its rows, which are too many for a broadcast.
                few = suspects.count() <= BROADCAST_REPEATS
                matches = existing.join(F.broadcast(suspects) if few else suspects, [PART, HASH], "left_semi")
                same = [fresh[c].eqNullSafe(matches[c]) for c in RATING_COLUMNS]
                new_rows = fresh.join(matches, same, "left_anti")
            # One task per touched partition, so a batch adds one file per partition.
            clustered = new_rows.repartition(PART).sortWithinPartitions(PART, HASH)
            clustered.write.mode("append").partitionBy(PART).parquet(table_dir)
        finally:
            fresh.unpersist()
            if suspects is not None:
                suspects.unpersist()

    return start(source, handle, checkpoint_dir, **trigger)


def read_ingested_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ratings table written by :func:`ingest_ratings`, in its original columns."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], SCHEMAS["book_ratings"])
    return spark.read.parquet(table_dir).select(*RATING_COLUMNS)


def _snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each key bucket, by the latest committed snapshot (``before`` a batch)."""
    if not path_exists(spark, f"{table_dir}/snapshots"):
        return {}
    found = spark.read.schema("bucket int, written_by long, batch_id long").parquet(f"{table_dir}/snapshots")
    if before is not None:
        found = found.where(F.col("batch_id") < before)
    last = found.agg(F.max("batch_id")).first()[0]
    return {} if last is None else {r["bucket"]: r["written_by"] for r in found.where(F.col("batch_id") == last).collect()}


def _buckets(spark: SparkSession, table_dir: str, held: dict[int, int]) -> DataFrame:
    """The current rows of the buckets in ``held``."""
    if not held:
        return spark.createDataFrame([], SCHEMAS["book_ratings"])
    folders = [f"{batch_folder(table_dir + '/rows', written_by)}/{BUCKET}={bucket}" for bucket, written_by in held.items()]
    return spark.read.schema(SCHEMAS["book_ratings"]).parquet(*folders)


def upsert_current_ratings(source: DataFrame, table_dir: str, checkpoint_dir: str, buckets: int = 64, **trigger) -> StreamingQuery:
    """Merge arriving ratings into the current-ratings table (one row per user and book).

    The table lies in ``buckets`` by a hash of the key. A batch rewrites the buckets that it
    touches, beside the old ones, and then commits a snapshot that lists which batch wrote each
    bucket. So readers always see one whole state, and reading costs no more as history grows.
    A replayed batch starts from the snapshot before it. The winner rule is a total order, so
    the table doesn't depend on batch boundaries, order or lateness.

    Folders that neither of the last two snapshots needs are deleted if this query wrote them.
    Choose ``buckets`` so that one holds a few hundred MB; a table keeps its number.
    """
    spark, own = source.sparkSession, set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _snapshot(spark, table_dir, batch_id)
        checked = check_ratings(batch)
        valid = checked.where(F.col("reason") == VALID).select(*RATING_COLUMNS)
        bucket = F.pmod(F.xxhash64("user_no", "book_id"), F.lit(buckets)).cast("int")
        touched = [r[0] for r in valid.select(bucket).distinct().collect()]
        old = _buckets(spark, table_dir, {b: w for b, w in before.items() if b in touched})
        merged = current_ratings(valid, old).withColumn(BUCKET, bucket)
        merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(batch_folder(f"{table_dir}/rows", batch_id))
        after = before | dict.fromkeys(touched, batch_id)
        listed = spark.createDataFrame(list(after.items()), "bucket int, written_by long").coalesce(1)
        write_batch(listed, f"{table_dir}/snapshots", batch_id)
        own.update((b, batch_id) for b in touched)
        for b, written_by in own - set(after.items()) - set(before.items()):
            delete_folder(spark, f"{batch_folder(table_dir + '/rows', written_by)}/{BUCKET}={b}")
            own.discard((b, written_by))

    return start(source, handle, checkpoint_dir, **trigger)


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current ratings of the latest snapshot."""
    return _buckets(spark, table_dir, _snapshot(spark, table_dir))


def compact_current_ratings(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write the current ratings as one plain table, for readers that don't know of snapshots."""
    read_current_ratings(spark, table_dir).write.mode("errorifexists").parquet(out_dir)
