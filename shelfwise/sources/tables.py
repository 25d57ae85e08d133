"""The landed Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The log of requests for book lists.
REQUEST_LOG = "recommend_requests"

SCHEMAS = {
    "book_ratings": "user_no string, book_id bigint, rating int, rated_at timestamp, "
    "ingested_at timestamp, channel string",
    "reviews": "review_id bigint, user_no string, book_id bigint, stars int, body string, "
    "posted_at timestamp, lang string, votes int",
    "books": "book_id bigint, title string, author string, tags array<string>, publisher string, "
    "pub_year int, price double, updated_at timestamp",
    "landing_lines": "file_name string, line_no bigint, feed string, line string",
    "edited_vocabulary": "line_no int, line string",
    REQUEST_LOG: "request_id bigint, requested_at timestamp, userno string, client string",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; known tables get their declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
