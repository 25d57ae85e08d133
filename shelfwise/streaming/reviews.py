"""Streams of reviews: rating new unrated reviews, and running keyword frequencies.

Both use models fixed before the stream starts (the text model, or the IDF and its
document count), so a review's result never depends on the batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import keywords as kw
from shelfwise.operators import naive_bayes as nb
from shelfwise.operators.text_model import TextModel
from shelfwise.sources.sinks import rating_line_rows
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.common import batch_folder, read_batches, start, write_batch

DERIVED_SCHEMA = "review_id bigint, user_no string, book_id bigint, rating int"


def review_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Review rows from Parquet files as they arrive in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["reviews"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def rate_new_reviews(source: DataFrame, model: TextModel, out_dir: str, checkpoint_dir: str,
                     lines_dir: str | None = None, **trigger) -> StreamingQuery:
    """Rate each arriving unrated review 5 or 1 with ``model``; optionally as rating lines too.

    Rating lines go to ``lines_dir/batch_id=N`` (replaced on replay), so they are
    appended exactly once as well.
    """

    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        unrated = batch.where(F.col("stars").isNull())
        cls = model.classify(unrated, ["review_id"], "body", carry=["user_no", "book_id"])
        derived = cls.select("review_id", "user_no", "book_id", nb.class_to_rating(F.col("class")).alias("rating"))
        write_batch(derived, out_dir, batch_id)
        if lines_dir:
            rating_line_rows(spark.read.parquet(batch_folder(out_dir, batch_id))).write.mode("overwrite").text(
                batch_folder(lines_dir, batch_id)
            )

    return start(source, handle, checkpoint_dir, **trigger)


def read_rated_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, DERIVED_SCHEMA + ", batch_id int").select(
        "review_id", "user_no", "book_id", "rating"
    )


def count_keywords(source: DataFrame, idf: DataFrame, n_docs: int, counts_dir: str, checkpoint_dir: str,
                   **trigger) -> StreamingQuery:
    """Running keyword frequencies of rated reviews: per-batch counts under their batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rated = batch.where(F.col("stars").isNotNull())
        keywords = kw.extract_keywords(rated, idf, n_docs, ["review_id"], "body")
        write_batch(kw.keyword_frequencies(keywords), counts_dir, batch_id)

    return start(source, handle, checkpoint_dir, **trigger)


def read_keyword_frequencies(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The running totals: per-batch counts summed per term."""
    parts = read_batches(spark, counts_dir, "term string, freq long, batch_id int")
    return parts.groupBy("term").agg(F.sum("freq").cast("long").alias("freq"))

