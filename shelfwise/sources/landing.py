"""Landed text lines: rating, comment and catalog files, parsed with a quarantine.

Every reader takes rows ``file_name, line_no, line`` (one row per line, as landed) and
returns the typed rows and the quarantined lines separately. File and line number
identify a line. Parsing is done with JVM string functions, row by row, so a reader
never shuffles; only the catalog needs a merge by book id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import (
    field,
    parse_integer,
    split_commas,
    split_comment_fields,
    strip_one_cr,
    strip_white_space,
)
from shelfwise.operators.latest import latest_per_key

LINE_COLUMNS = ["file_name", "line_no", "line"]


def feed_lines(landing: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed (the filter reaches the Parquet scan)."""
    return landing.where(F.col("feed") == feed).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``file_name, line_no, line``, lines numbered from 1.

    Large files are read in splits. Each split counts its lines, and its numbers start after
    those of the splits before it. Lines end at line feeds only, so a carriage return stays
    at the end of its line for the parsers to remove, and a final line feed does not make an
    extra empty line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        lines.groupBy("file_name", "_split").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("file_name", "_split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("_shift"))
    )
    return lines.join(starts, ["file_name", "_split"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user,book,rating`` lines with a ``good`` flag.

    A line is good with at least three comma-separated fields whose second is a 64-bit
    and third a 32-bit integer; later fields are ignored. The user key is kept as
    written (spaces and case included); the rating's range is not checked here.
    """
    fields = split_commas(strip_one_cr(F.col("line")))
    parsed = lines.select(
        *LINE_COLUMNS,
        F.size(fields).alias("_n"),
        field(fields, 0).alias("user_no"),
        parse_integer(field(fields, 1), "bigint").alias("book_id"),
        parse_integer(field(fields, 2), "int").alias("rating"),
    )
    good = (F.col("_n") >= 3) & F.col("book_id").isNotNull() & F.col("rating").isNotNull()
    return parsed.withColumn("good", good).drop("_n")


def rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ratings ``file_name, line_no, user_no, book_id, rating``, quarantined lines)."""
    parsed = parse_rating_lines(lines)
    good = parsed.where("good").select("file_name", "line_no", "user_no", "book_id", "rating")
    bad = parsed.where(~F.col("good")).select(*LINE_COLUMNS)
    return good, bad


def rated_comment_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user##*##book##*##rating##*##text`` lines: (rows, quarantined short lines).

    Fewer than four fields is quarantined. A book or rating that is not an integer is
    NULL. The comment is the fourth field of the line stripped of white space at both
    ends; text after a fifth delimiter is dropped.
    """
    line = strip_one_cr(F.col("line"))
    fields = split_comment_fields(line)
    stripped = split_comment_fields(strip_white_space(line))
    parsed = lines.select(
        *LINE_COLUMNS,
        (F.size(fields) >= 4).alias("_ok"),
        field(fields, 0).alias("user_no"),
        parse_integer(field(fields, 1), "bigint").alias("book_id"),
        parse_integer(field(fields, 2), "int").alias("rating"),
        field(stripped, 3).alias("comment"),
    )
    rows = parsed.where("_ok").select("file_name", "line_no", "user_no", "book_id", "rating", "comment")
    bad = parsed.where(~F.col("_ok")).select(*LINE_COLUMNS)
    return rows, bad


def unrated_comment_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user##*##book##*##text`` lines: (rows, quarantine with reason).

    Quarantine reasons: ``short`` (fewer than three fields) and ``bad_book`` (the book
    is not an integer). The comment is the third field exactly as written.
    """
    fields = split_comment_fields(strip_one_cr(F.col("line")))
    book = parse_integer(field(fields, 1), "bigint")
    reason = F.when(F.size(fields) < 3, "short").when(book.isNull(), "bad_book")
    parsed = lines.select(
        *LINE_COLUMNS,
        reason.alias("reason"),
        field(fields, 0).alias("user_no"),
        book.alias("book_id"),
        field(fields, 2).alias("comment"),
    )
    rows = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "user_no", "book_id", "comment")
    bad = parsed.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
    return rows, bad


def catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``book,field,...`` lines: (one ``book_id, attrs`` row per id, quarantined lines).

    For an id with several good lines the last in (file_name, line_no) order wins,
    whatever its fields; an id alone gives an empty list.
    """
    fields = split_commas(strip_one_cr(F.col("line")))
    parsed = lines.select(
        *LINE_COLUMNS,
        parse_integer(field(fields, 0), "bigint").alias("book_id"),
        F.slice(fields, 2, F.size(fields) - 1).alias("attrs"),
    )
    good = parsed.where(F.col("book_id").isNotNull())
    catalog = latest_per_key(
        good.select("book_id", "attrs", "file_name", "line_no"), ["book_id"], [F.desc("file_name"), F.desc("line_no")]
    ).select("book_id", "attrs")
    bad = parsed.where(F.col("book_id").isNull()).select(*LINE_COLUMNS)
    return catalog, bad
