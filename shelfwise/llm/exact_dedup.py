"""Exact duplicates: group texts by a 128-bit content hash, then compare bytes inside groups."""

from __future__ import annotations

import hashlib
import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from shelfwise.llm.rows import written


@F.pandas_udf(BinaryType())
def folded_md5(text: pd.Series) -> pd.Series:
    """MD5 of the text's UTF-8 bytes with A-Z (and no other letters) in lower case."""
    return text.map(lambda t: hashlib.md5(t.encode().lower()).digest())


@F.pandas_udf(StringType())
def folded_sha256(text: pd.Series) -> pd.Series:
    """SHA-256, in hex, of the same bytes."""
    return text.map(lambda t: hashlib.sha256(t.encode().lower()).hexdigest())


def folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    order: Column | None = None, digest=folded_md5,
) -> DataFrame:
    """Which texts are equal, and which row of each group stays.

    Texts are equal when they are identical after lower-casing A-Z. The row with the
    smallest ``order`` stays (default: the smallest id; ids that are null stay only where a
    group has no other). Returns the columns of ``docs`` but its text, in a struct ``doc``,
    then ``keep_id``, ``group_size`` and ``kept``, one row for each input row.

    Texts with one hash are compared with the text of the group's first row. Those that
    differ from it, as colliding hashes would, are grouped by their whole text. A group is
    never gathered: each row meets one text, and Spark may split a large group's rows.

    Null texts count as empty. Repeated rows are copies of each other, and all rows with
    the id that stays are kept. An empty table gives an empty result.
    """
    order = F.col(id_col) if order is None else order
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"),
        F.struct(order.isNull().alias("last"), order.alias("order"), F.col(id_col).alias("id")).alias("place"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("digest", digest("text"))
    shared = (
        rows.groupBy("digest").agg(F.min("place").alias("place"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "place")
    )
    firsts = (
        rows.select("digest", "place", "text").join(shared, ["digest", "place"])
        .groupBy("digest").agg(F.min("text").alias("first"))
    )
    differs = (F.col("text") != F.col("first")) & (folded(F.col("text")) != folded(F.col("first")))
    compared = written(rows.join(firsts, "digest", "left").select(
        "doc", "place", "digest", F.when(differs, folded(F.col("text"))).alias("other")
    ), "compared")
    groups = (
        compared.groupBy("digest", "other").agg(F.min("place").alias("kept"), F.count("*").alias("group_size"))
        .withColumnsRenamed({"digest": "its_digest", "other": "its_other"})
    )
    same = (F.col("digest") == F.col("its_digest")) & F.col("other").eqNullSafe(F.col("its_other"))
    return compared.join(groups, same).select(
        "doc", F.col("kept.id").alias("keep_id"), "group_size",
        F.col("place.id").eqNullSafe(F.col("kept.id")).alias("kept"),
    )
