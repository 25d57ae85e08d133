"""Near-duplicate groups: MinHash signatures, joined by a multi-index on their chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.rows import settled, written

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct runs of ``words`` words.

    A-Z count as lower case; words are parted by spaces and the characters 0x09 to 0x0D. A
    text with fewer words has one shingle, all of it; one without words has none.
    """
    parts = (text or "").encode().lower().split()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    if not parts:
        return each
    n = min(words, len(parts))
    runs = np.full(len(parts) - n + 1, n, np.uint64)
    for i in range(n):
        runs = runs * ODD + each[i : len(each) - n + 1 + i]
    return np.unique(mixed(runs))


class Signatures:
    """MinHash signatures of 16-bit symbols in ``chunks`` chunks of ``width`` symbols.

    A key stands for one chunk with ``errors`` of its symbols left out. Two signatures share
    a key if some chunk differs in at most ``errors`` symbols, which must be so when they
    differ in fewer than ``chunks * (errors + 1)`` symbols altogether.
    """

    def __init__(self, chunks: int = 10, width: int = 5, errors: int = 1) -> None:
        self.chunks, self.width, self.errors = chunks, width, errors
        self.factors = mixed(np.arange(1, chunks * width + 1, dtype=np.uint64) * ODD) | np.uint64(1)

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), np.uint64(2**64 - 1))
        for at in range(0, len(hashes), 4096):
            np.minimum(low, (hashes[at : at + 4096, None] * self.factors).min(axis=0), out=low)
        return (mixed(low) & np.uint64(0xFFFF)).astype(np.uint16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """One row of keys for each row of signatures."""
        symbols, made = signatures.astype(np.uint64), []
        for chunk in range(self.chunks):
            for left_out in combinations(range(self.width), self.errors):
                key = np.full(len(symbols), len(made) + 1, np.uint64)
                for i in range(self.width):
                    if i not in left_out:
                        key = mixed(key * ODD + symbols[:, chunk * self.width + i])
                made.append(key)
        return np.stack(made, axis=1).view(np.int64)


def signed(docs: DataFrame, signatures: Signatures, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``content`` (a hash of the whole set) and ``signature`` of every row."""
    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            made = []
            for text in part["text"]:
                found = shingles(text, words)
                made.append((len(found), hashlib.md5(found).digest(), signatures.sign(found).tobytes()))
            yield pd.DataFrame({"id": part["id"], **dict(zip(("n_shingles", "content", "signature"), zip(*made), strict=False))})

    return docs.mapInPandas(sign, "id bigint, n_shingles bigint, content binary, signature binary")


def keyed(nodes: DataFrame, signatures: Signatures) -> DataFrame:
    def keys(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 2000):
                some = part[at : at + 2000]
                made = signatures.keys(np.stack([np.frombuffer(s, np.uint16) for s in some["signature"]]))
                yield pd.DataFrame({"key": made.ravel(), "node": np.repeat(some["node"].to_numpy(), made.shape[1])})

    return nodes.mapInPandas(keys, "key bigint, node bigint")


def sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its whole set of ``shingles``, for ``nodes`` (``node``, ``content``)."""
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shingles(t, words) for t in part["text"]]
            yield pd.DataFrame({"id": part["id"], "content": [hashlib.md5(s).digest() for s in found], "shingles": [s.view(np.int64) for s in found]})

    needed = nodes.select(F.col("node").alias("id"), "content")
    whole = docs.join(needed.select("id"), "id").mapInPandas(cut, "id bigint, content binary, shingles array<bigint>")
    return written(whole.join(needed, ["id", "content"]).dropDuplicates(["id"]).select(F.col("id").alias("node"), "shingles"), "shingles")


def alike(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int, most: int) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` whose whole shingle sets are similar enough.

    Pairs whose signatures differ in more than ``most`` symbols are not compared further.
    """
    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([int((np.frombuffer(x, np.uint16) != np.frombuffer(y, np.uint16)).sum()) for x, y in zip(a, b, strict=True)])

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    near = written(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(distance("signature_a", "signature_b") <= most).select("a", "b"), "pairs")
    needed = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "content"), "node")
    whole = sets(docs, needed, words)
    side = lambda name: whole.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return near.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def compared(cells: DataFrame, values: DataFrame, near: Callable, found: Callable, schema: str, block: int = 256) -> DataFrame:
    """Compares, in each cell, the nodes outside its main group with all nodes of other groups.

    Both are cut into blocks of about ``block`` nodes, and every pair of blocks is one unit of
    work with bounded memory. ``near`` gives the matrix of pairs that match, by the values of
    two blocks; ``found`` makes rows of it. So pairs are looked at, but not written.
    """
    cells = cells.withColumn("outside", F.col("group") != F.col("main"))
    sizes = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block).alias("blocks"), F.ceil(F.sum(F.col("outside").cast("int")) / block).alias("outer")
    ).where("outer > 0")
    dealt = cells.join(sizes, "cell").join(values, "node")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (F.col(n) - 1).cast("int")))
    columns = ["cell", "i", "j", "left", "node", "group", "value"]
    left = dealt.where("outside").withColumns({"i": own("outer"), "j": every("blocks"), "left": F.lit(True)}).select(columns)
    right = dealt.withColumns({"j": own("blocks"), "i": every("outer"), "left": F.lit(False)}).select(columns)
    units = left.union(right)
    tasks = max(sizes.agg(F.sum(F.col("blocks") * F.col("outer"))).first()[0] or 1, 1)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        made = []
        for _, unit in part.groupby(["cell", "i", "j"], sort=False):
            a, b = unit[unit["left"]], unit[~unit["left"]]
            if len(a) and len(b):
                other = a["group"].to_numpy()[:, None] != b["group"].to_numpy()
                if other.any():
                    made += found(a, b, other & near(a["value"].tolist(), b["value"].tolist()))
        names = [c.split()[0] for c in schema.split(", ")]
        return pd.DataFrame(made, columns=names).drop_duplicates().astype("int64")

    # Most cells are tiny, so a group of the hashed key holds several units.
    key = F.pmod(F.xxhash64("cell", "i", "j"), F.lit(int(tasks) // 64 + 64))
    return units.groupBy(key).applyInPandas(compare, schema).distinct()


def links_outside(cells: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int, most: int) -> DataFrame:
    """Links between nodes of different groups in the same cell, one at least for each two groups that have one."""
    def near(a: list[bytes], b: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        return np.stack([(row != b).sum(axis=1) <= most for row in a])

    def ends(a: pd.DataFrame, b: pd.DataFrame, match: np.ndarray) -> list[tuple]:
        cell = int(a["cell"].iat[0])
        return [(cell, n) for n in [*a["node"][match.any(axis=1)], *b["node"][match.any(axis=0)]]]

    def similar(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        seen, at = np.unique(np.concatenate([*a, *b]), return_inverse=True)
        size = np.array([len(x) for x in [*a, *b]])
        held = np.zeros((len(size), len(seen)), np.float32)
        held[np.repeat(np.arange(len(size)), size), at] = 1
        both = held[: len(a)] @ held[len(a) :].T
        return 100 * both >= percent * (size[: len(a), None] + size[len(a) :] - both)

    def links(a: pd.DataFrame, b: pd.DataFrame, match: np.ndarray) -> list[tuple]:
        left, right = np.nonzero(match)
        pairs = pd.DataFrame({"a": a["node"].to_numpy()[left], "b": b["node"].to_numpy()[right], "of_a": a["group"].to_numpy()[left], "of_b": b["group"].to_numpy()[right]})
        return list(pairs.drop_duplicates(["of_a", "of_b"])[["a", "b"]].itertuples(index=False, name=None))

    likely = written(compared(cells, nodes.select("node", F.col("signature").alias("value")), near, ends, "cell bigint, node bigint"), "likely")
    needed = likely.select("node").distinct().join(nodes.select("node", "content"), "node")
    whole = sets(docs, needed, words).withColumnRenamed("shingles", "value")
    return compared(cells.join(likely, ["cell", "node"]), whole, similar, links, "a bigint, b bigint")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    signatures: Signatures | None = None,
) -> DataFrame:
    """Groups texts that are linked by a Jaccard similarity of ``percent`` or more.

    Returns one row for each input row: the id, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, itself included) and ``kept`` (whether that is the row's own id).

    Texts with equal shingle sets are one node. Within every bucket of the multi-index, all
    nodes are compared with the bucket's first one. Most copies are then in one group. Only
    pairs of different groups are left to compare: the nodes outside the first one's group
    meet the whole bucket, block by block, so no pair in a bucket is skipped and none but real
    links are written. The default signature shares no bucket for about one in a million
    pairs at the threshold.

    Texts that are null or without words are linked with nothing. Of rows with a repeated id,
    each is grouped by its own text. A row with a null id is kept only if no other row has its
    text.
    """
    signatures = signatures or Signatures()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = written(signed(texts, signatures, words), "signatures")
    nodes = written(
        rows.where("n_shingles > 0 and id is not null").groupBy("content", "signature").agg(F.min("id").alias("node")), "nodes")
    keys = keyed(nodes, signatures)
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(keys.join(shared, "key"), "buckets")
    most = signatures.chunks * signatures.width * 3 // 5
    spark = docs.sparkSession
    found = settled(spark, lambda: alike(
        shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(),
        nodes, texts, words, percent, most), "edges")
    group = settled(spark, lambda: components(found), "components")
    whole = shared.select(F.col("first").alias("cell"), "node").distinct()
    cells = written(
        whole.join(group, "node", "left")
        .join(group.select(F.col("node").alias("cell"), F.col("component").alias("main")), "cell", "left")
        .select("cell", "node", F.coalesce("component", "node").alias("group"), F.coalesce("main", "cell").alias("main")), "cells")
    more = settled(spark, lambda: links_outside(cells, nodes, texts, words, percent, most), "edges")
    first_groups = group.toDF("a", "b")
    group = settled(spark, lambda: components(first_groups.union(more)), "components")
    return (
        rows.join(nodes.select("content", "node"), "content", "left")
        .join(group, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("node")), "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
