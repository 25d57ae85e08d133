"""Dense integer ids for users and books, and encoding of ratings with them.

Dense numbering in key order is done without a single-partition window: keys are
range-partitioned and sorted, each partition counts its rows, and a partition's ids
start after the rows of all partitions before it. The partitioned keys are
checkpointed to the shared folder first, so the sampled range bounds are fixed and a
lost executor re-reads the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

MAX_INT_ID = 2**31 - 1


def number_rows(df: DataFrame, order: Sequence[Column], id_col: str, start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows consecutively from ``start`` in ``order``.

    Rows equal in ``order`` get distinct ids in no fixed order, so callers number
    unique keys. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect()
    offsets, next_id = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], next_id - row["first"]))
        next_id += row["n"]
    if next_id - 1 > MAX_INT_ID:
        raise ValueError(f"{next_id - start} keys do not fit 32-bit ids")
    shift = spark.createDataFrame(offsets, "_part int, _shift long")
    return (
        ranged.join(F.broadcast(shift), "_part")
        .withColumn(id_col, (F.col("_pos") + F.col("_shift")).cast("int"))
        .drop("_part", "_pos", "_shift")
    )


def build_user_index(valid: DataFrame) -> DataFrame:
    """``user_no, user_id``: users numbered from 0 in binary order of the exact key."""
    users = valid.select("user_no").where(F.col("user_no").isNotNull()).distinct()
    return number_rows(users, [F.col("user_no")], "user_id")


def extend_user_index(index: DataFrame, valid: DataFrame) -> DataFrame:
    """Add users missing from ``index`` after its largest id; existing ids never change."""
    top = index.agg(F.max("user_id")).first()[0]
    start = 0 if top is None else top + 1
    new_users = (
        valid.select("user_no").where(F.col("user_no").isNotNull()).distinct()
        .join(index.select("user_no"), "user_no", "left_anti")
    )
    added = number_rows(new_users, [F.col("user_no")], "user_id", start=start)
    return index.select("user_no", "user_id").unionByName(added)


def build_book_index(valid: DataFrame) -> DataFrame:
    """``book_id, book_idx``: rated books numbered from 0 in ascending ``book_id``.

    The factor model takes 32-bit ids; book ids are 64-bit and may not fit.
    """
    books = valid.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    return number_rows(books, [F.col("book_id")], "book_idx")


def encode_ratings(valid: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """``user_id, book_idx, rating`` for every valid rating row, repeats kept.

    Plain equi-joins: adaptive execution broadcasts an index that turns out small and
    splits the partitions of hot books (skew join) when it does not.
    """
    return (
        valid.select("user_no", "book_id", "rating")
        .join(users, "user_no")
        .join(books, "book_id")
        .select("user_id", "book_idx", "rating")
    )


def decode_users(encoded: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Map ``user_id`` and ``book_idx`` back to ``user_no`` and ``book_id``."""
    return (
        encoded.join(users, "user_id")
        .join(books, "book_idx")
        .select("user_no", "book_id", "rating")
    )
