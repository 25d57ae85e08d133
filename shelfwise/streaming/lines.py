"""Rating files ingested as they land, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.landing import rating_lines
from shelfwise.streaming.common import read_batches, start, write_batch

GOOD_SCHEMA = "file_name string, line_no bigint, user_no string, book_id bigint, rating int"
BAD_SCHEMA = "file_name string, line_no bigint, line string"


def landed_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows ``file_name, line_no, feed, line`` from Parquet line files as they arrive."""
    reader = spark.readStream.schema("file_name string, line_no bigint, feed string, line string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def text_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows ``file_name, line_no, line`` from plain text files as they arrive whole.

    Each file is read as one value and split at line feeds, so lines keep their number
    and a trailing carriage return stays for the parser to remove.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(source_dir, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return files.where(F.col("value") != "").select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def ingest_rating_lines(source: DataFrame, good_dir: str, quarantine_dir: str, checkpoint_dir: str,
                        feed: str | None = "ratings", **trigger) -> StreamingQuery:
    """Parse arriving rating lines; good rows and quarantined lines go to their folders.

    The file source records which files each batch took, and a replayed batch rewrites
    its own folders, so every file is processed exactly once across restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch if feed is None else batch.where(F.col("feed") == feed)
        good, bad = rating_lines(lines.select("file_name", "line_no", "line"))
        write_batch(good, good_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)

    return start(source, handle, checkpoint_dir, **trigger)


def read_ingested_lines(spark: SparkSession, good_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed rating rows, quarantined lines) written by :func:`ingest_rating_lines`."""
    good = read_batches(spark, good_dir, GOOD_SCHEMA + ", batch_id int").select(
        "file_name", "line_no", "user_no", "book_id", "rating"
    )
    bad = read_batches(spark, quarantine_dir, BAD_SCHEMA + ", batch_id int").select("file_name", "line_no", "line")
    return good, bad
