"""Writers of derived files: rating lines and the ranked keyword list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.session import scratch_path

LOG = logging.getLogger(__name__)


def rating_line_rows(ratings: DataFrame) -> DataFrame:
    """``line`` = ``user,book,rating`` for rows with a user key and a book."""
    return ratings.where(F.col("user_no").isNotNull() & F.col("book_id").isNotNull()).select(
        F.concat_ws(",", F.col("user_no"), F.col("book_id").cast("string"), F.col("rating").cast("string")).alias("line")
    )


def append_rating_lines(ratings: DataFrame, path: str) -> None:
    """Append ``user,book,rating`` lines ending in a line feed; a rerun appends again."""
    rating_line_rows(ratings).write.mode("append").text(path)


def publish_ratings(ratings: DataFrame, lines_dir: str) -> tuple[DataFrame, int]:
    """Append derived ratings to ``lines_dir`` and report how many were converted.

    The ratings are written as a table first, so they are derived once only. Returns that table
    and the number of lines; ratings without stars, user or book make no line.
    """
    table = scratch_path(ratings.sparkSession, "derived-ratings")
    ratings.write.parquet(table)
    ratings = ratings.sparkSession.read.schema(ratings.schema).parquet(table)
    seen = Observation("converted")
    lines = rating_line_rows(ratings.where(F.col("rating").isNotNull()))
    lines.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").text(lines_dir)
    n = int(seen.get["n"])
    LOG.info("%d ratings appended to %s", n, lines_dir)
    return ratings, n


def write_keyword_list(freqs: DataFrame, path: str) -> None:
    """Replace the keyword list at ``path``: one line per term, in list order.

    The global sort range-partitions the terms, so part files follow each other in
    list order and no single task holds the whole list.
    """
    freqs.select(
        F.concat(F.lit("('"), F.col("term"), F.lit("', "), F.col("freq").cast("string"), F.lit(")")).alias("line"),
        "freq", "term",
    ).orderBy(F.desc("freq"), F.asc("term")).select("line").write.mode("overwrite").text(path)
