"""Mixing sources to target weights by a splitting tree of exact block quotas.

Each source lies in blocks of texts, dealt by hash. A tree over the output shards splits the
number of blocks of every source at each node, by a multivariate hypergeometric draw, until each
shard has an exact quota. A shard's blocks follow those of the shards before it, so no block is
drawn twice, and its texts are shuffled within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import written

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``source`` and its ``source_size``.

    The sources, by code point and null last, have the ``weights`` in turn. They share ``share``
    times the sum of all sizes by weight. Where that is above ``most`` times a source's size,
    the source stops there and the others share the excess, until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = written(sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights))), "sources")
    limit, level, stopped = F.col("source_size") * most, 0.0, -1
    while True:
        full = limit < F.col("weight") * level
        n, held, free, total = ranked.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.sum("source_size")).first()
        if n == stopped or not free:
            return ranked.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))
        stopped, level = n, (total * share - (held or 0.0)) / free


def quotas(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source precede those of ``shard``, and how many it gets.

    Every node's draw depends on its range of shards and the seed only, so each shard finds
    its own way down the tree, on any machine and in any order, and all agree.
    """
    first, last, before = 0, shards, np.zeros_like(blocks)
    while last - first > 1:
        middle = (first + last) // 2
        size = int(blocks.sum()) * (middle - first) // (last - first)
        left = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(blocks, size, method="marginals")
        if shard < middle:
            last, blocks = middle, left
        else:
            first, before, blocks = middle, before + left, blocks - left
    return before, blocks


def dealt_blocks(sources: DataFrame, shards: int, seed: int, most_sources: int = 100_000) -> DataFrame:
    """``source``, ``round``, ``block`` and ``shard`` of every block of ``sources`` (``source``, ``blocks``, ``rounds``).

    A source that is taken more than once has all its blocks in each round.
    """
    strata = sources.select("source", "blocks", F.explode(F.sequence(F.lit(1), "rounds")).alias("round"))
    strata = strata.orderBy(F.asc_nulls_last("source"), "round").limit(most_sources + 1).toPandas()
    if len(strata) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    blocks = strata["blocks"].to_numpy(np.int64)

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                before, n = quotas(blocks, shards, int(shard), seed)
                yield strata[["source", "round"]].assign(shard=int(shard), first=before, n=n)[n > 0]

    kind = sources.schema["source"].dataType.simpleString()
    ranges = sources.sparkSession.range(shards).mapInPandas(draw, f"source {kind}, round int, shard int, first bigint, n bigint")
    return ranges.select("source", "round", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("block"))


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 1,
    block_words: int = 65_536, shard_words: int = 50_000_000,
) -> DataFrame:
    """What a mix of the sources takes of each text, and the shard that each part goes to.

    Returns one row for each input row: the id, ``size`` (words), the source's ``source_size``
    and ``target`` (see :func:`targets`), ``taken`` (words, repeats counted) and ``parts``: for
    each time that the text is taken, the ``round``, its ``shard``, its ``order`` there and how
    many of its first ``words`` are taken.

    Each block gives the share of its words that its source's target asks for, so a source's
    sum differs from the target by a word a block at most. In a block, texts are taken whole
    in a random order, and only the last one is cut. A source whose target is above its size
    is taken once in full and again in part; nothing is taken more than twice.

    Sources are as large as they are; a common one only has more blocks. There may be 100,000
    of them, as every shard's quotas are one list. Everything random is a hash, so a rerun
    gives the same mix, whatever the partitions. Null texts and texts without words have size
    0, and nothing of them is taken. A null source is a source of its own. Repeated rows can't
    be told apart: they lie in one block and are taken in turn.
    """
    hashed = lambda *more: F.xxhash64(F.lit(seed), *more, F.col(id_col), F.col(text_col))
    rows = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), hashed().alias("hash"), hashed(F.lit("order")).alias("order"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    ), "sizes")
    sources = written(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share).withColumns({
        "blocks": F.floor(F.col("source_size") / block_words) + 1,
        "rounds": F.when(F.col("target") > F.col("source_size"), 2).otherwise(1)}), "targets")
    shards = int((sources.agg(F.sum("target")).first()[0] or 0) // shard_words) + 1
    blocks = dealt_blocks(sources, shards, seed).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("draws")).withColumnRenamed("source", "of")
    by_block = Window.partitionBy("source", "block")
    before = F.sum("size").over(by_block.orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1))
    placed = (
        rows.join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("block", F.pmod("hash", "blocks"))
        .withColumns({"before": F.coalesce(before, F.lit(0)), "in_block": F.sum("size").over(by_block)})
        .join(blocks.withColumnRenamed("block", "its"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("its")))
    )

    def part(draw: Column) -> Column:
        wanted = F.try_divide("target", "source_size") - (draw["round"] - 1)
        quota = F.round(F.col("in_block") * F.greatest(F.lit(0.0), F.least(F.lit(1.0), wanted))).cast("long")
        words = F.greatest(F.lit(0), F.least("size", quota - F.col("before")))
        return F.struct(draw["round"].alias("round"), draw["shard"].alias("shard"), F.xxhash64("order", draw["round"]).alias("order"), words.alias("words"))

    parts = F.filter(F.transform("draws", part), lambda p: p["words"] > 0)
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", parts.alias("parts")).select(
        id_col, "size", "source_size", "target",
        F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["words"]).alias("taken"), "parts")


def write_mix(docs: DataFrame, mixed: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the texts that :func:`mix` takes, one folder for each shard, in shuffled order.

    Cut texts end after their last word. Ids must be unique.
    """
    taken = mixed.select(id_col, "size", F.explode("parts").alias("part")).select(id_col, "size", "part.*")
    # Zero-width splits after every word keep the white space between them.
    cut = F.array_join(F.slice(F.split(F.col(text_col), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), F.col("words").cast("int")), "")
    texts = taken.join(docs.select(id_col, text_col), id_col).withColumn(
        text_col, F.when(F.col("words") < F.col("size"), cut).otherwise(F.col(text_col)))
    texts.repartition("shard").sortWithinPartitions("shard", "order").drop("size").write.partitionBy("shard").parquet(path)
