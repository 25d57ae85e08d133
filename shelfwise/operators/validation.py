"""Validation of received star ratings, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_no", "book_id", "rating", "rated_at", "ingested_at", "channel"]
VALID = "valid"


def rating_reason() -> Column:
    """First failing check of a rating row, or ``valid``.

    Checks run in this order: ``missing_user`` (NULL or empty key), ``missing_book``,
    ``bad_rating`` (not 1 to 5). User keys are never trimmed or case-folded.
    """
    return (
        F.when(F.col("user_no").isNull() | (F.col("user_no") == ""), "missing_user")
        .when(F.col("book_id").isNull(), "missing_book")
        .when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "bad_rating")
        .otherwise(VALID)
    )


def check_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with a ``reason`` column (``valid`` for good rows)."""
    return ratings.select(*RATING_COLUMNS, rating_reason().alias("reason"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that pass every check, columns unchanged; repeats and re-ratings stay."""
    return check_ratings(ratings).where(F.col("reason") == VALID).drop("reason")


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail a check, with the first failing reason."""
    return check_ratings(ratings).where(F.col("reason") != VALID)


def write_checked_ratings(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write valid and quarantined rows in one pass, as one table partitioned by reason.

    The valid ratings are the ``reason=valid`` partition; any other partition is the
    quarantine. One scan of the input feeds both, and readers prune by partition.
    """
    check_ratings(ratings).write.mode(mode).partitionBy("reason").parquet(path)


def read_checked_valid(spark, path: str) -> DataFrame:
    """Valid ratings from a table written by :func:`write_checked_ratings`."""
    return spark.read.parquet(path).where(F.col("reason") == VALID).select(*RATING_COLUMNS)


def read_checked_quarantine(spark, path: str) -> DataFrame:
    """Quarantined ratings from a table written by :func:`write_checked_ratings`."""
    return spark.read.parquet(path).where(F.col("reason") != VALID).select(*RATING_COLUMNS, "reason")
