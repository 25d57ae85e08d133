"""Shards under a byte limit by extendible hashing: only oversized buckets split on another bit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import written

HASH_BITS = 64


def prefix(bits: Column, depth: Column | int) -> Column:
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def directory(sizes: DataFrame, limit: int, step: int = 8) -> DataFrame:
    """The shard of every hash prefix: ``cell`` (a prefix) and ``shard`` (the prefix it belongs to).

    ``sizes`` has ``bits``, a row's hash as a string of 0 and 1, and ``bytes``. Each pass
    looks ``step`` bits deeper, at the buckets that are still too large only, and gives a
    cell the shortest prefix whose bytes fit. A bucket whose rows agree in every bit, such as
    a single row above the limit, stays whole.
    """
    done, depth, open_cells = None, 0, None
    while True:
        deeper = min(depth + step, HASH_BITS)
        rows = sizes if open_cells is None else sizes.withColumn(
            "above", prefix(F.col("bits"), depth)).join(open_cells, "above", "left_semi")
        cells = rows.groupBy(prefix(F.col("bits"), deeper).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        levels = cells.select(
            "cell", "bytes", F.explode(F.sequence(F.lit(min(depth, deeper)), F.lit(deeper))).alias("level")
        ).withColumn("shard", prefix(F.col("cell"), F.col("level")))
        totals = levels.groupBy("shard").agg(F.sum("bytes").alias("total"))
        fits = (F.col("total") <= limit) | (F.col("level") == HASH_BITS)
        placed = (
            levels.join(totals, "shard")
            .groupBy("cell").agg(F.min(F.when(fits, F.col("level"))).alias("level"))
            .withColumn("shard", prefix(F.col("cell"), F.col("level")))
        )
        placed = written(placed, "directory")
        found = placed.where("level is not null").select("cell", "shard")
        done = found if done is None else done.unionByName(found)
        open_cells = placed.where("level is null").select(F.col("cell").alias("above"))
        depth = deeper
        if open_cells.isEmpty():
            return done


def shard(
    docs: DataFrame, limit: int = 256 << 20, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Gives every document a shard of at most ``limit`` bytes of text.

    Returns one row for each input row: the id, ``shard`` (its hash prefix, ``""`` if all
    fits in one), ``bytes`` (of the text in UTF-8; null counts as empty) and ``oversized``,
    true where one text alone is above the limit and so has its shard to itself.

    Rows are hashed by id and text, so neither many rows with one id nor copies of one text
    under different ids share a bucket for long. Rows that repeat both are numbered, and from
    the second on the number is hashed as well. So the shards are the same on every run.
    """
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    hashed = docs.select(F.col(id_col), size.alias("bytes"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"))
    repeat = F.row_number().over(Window.partitionBy("hash").orderBy(id_col, "bytes"))
    own = F.when(F.col("repeat") == 1, F.col("hash")).otherwise(F.xxhash64("hash", "repeat"))
    rows = written(hashed.withColumn("repeat", repeat).select(
        id_col, "bytes", F.lpad(F.bin(own), HASH_BITS, "0").alias("bits")), "hashed")
    cells = directory(rows.select("bits", "bytes"), limit)
    depths = [r.depth for r in cells.select(F.length("cell").alias("depth")).distinct().collect()]
    return (
        rows.withColumn("cell", F.explode(F.array(*[prefix(F.col("bits"), d) for d in depths] or [F.lit("")])))
        .join(cells, "cell")
        .select(id_col, "shard", "bytes", (F.col("bytes") > limit).alias("oversized"))
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes the documents with one folder for each shard; ids must be unique."""
    placed = docs.join(shards.select(id_col, "shard"), id_col)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
