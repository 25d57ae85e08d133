"""Best-fit packing of texts into training sequences, without two of a source or of a copy group."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.near_dedup import Signatures, shingles

PACKED = "size int, doc_ids array<bigint>, starts array<int>, texts array<string>"


class Bins:
    """Open bins ordered by what is left in them.

    ``levels`` has a set bit for each residual that some bin has, so the next larger residual
    is found by shifting. A bin carries a bitmap of its sources and one of its copy groups.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = 0
        self.at: dict[int, list[list]] = {}

    def open(self, residual: int, made: list) -> None:
        self.at.setdefault(residual, []).append(made)
        self.levels |= 1 << residual

    def place(self, size: int, source: int, group: int, item: int) -> None:
        """Into the tightest bin that has room and neither the source nor the copy group."""
        residual = size
        while rest := self.levels >> residual:
            residual += (rest & -rest).bit_length() - 1
            same = self.at[residual]
            for i, made in enumerate(same):
                if not (made[0] & source or made[1] & group):
                    same[i] = same[-1]
                    same.pop()
                    if not same:
                        self.levels &= ~(1 << residual)
                    self.open(residual - size, [made[0] | source, made[1] | group, [*made[2], item]])
                    return
            residual += 1
        self.open(self.capacity - size, [source, group, [item]])


def best_fit(sizes: Iterable[int], sources: Iterable, groups: Iterable, capacity: int) -> list[list[int]]:
    """The positions of the items in each bin; larger items are placed first."""
    items = list(zip(sizes, sources, groups, strict=True))
    bit_of_source = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for _, s, _ in items))}
    bit_of_group = {g: 1 << i for i, g in enumerate(dict.fromkeys(g for _, _, g in items))}
    bins = Bins(capacity)
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], i)):
        size, source, group = items[i]
        bins.place(size, bit_of_source[source], bit_of_group[group], i)
    return [made[2] for same in bins.at.values() for made in same]


def near_copies(texts: list[str], signatures: Signatures, agree: float = 0.6) -> np.ndarray:
    """A number for each text that it shares with its near copies: texts whose signatures agree enough.

    Each text is compared with the first one of every bucket that it lies in.
    """
    sets = [shingles(text) for text in texts]
    signed = np.stack([signatures.sign(s) for s in sets])
    group, filled = np.arange(len(texts)), np.array([len(s) > 0 for s in sets])
    links = []
    for keys in signatures.keys(signed).T:
        _, first, bucket = np.unique(keys, return_index=True, return_inverse=True)
        first = first[bucket]
        near = np.flatnonzero(filled & (first != group) & ((signed == signed[first]).mean(axis=1) >= agree))
        links.append(np.stack([near, first[near]]))
    a, b = np.unique(np.concatenate(links, axis=1), axis=1)
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
    return group


def pack(
    docs: DataFrame, capacity: int = 8192, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", group_col: str | None = None, per_task: int = 4096,
) -> DataFrame:
    """Packs whole texts into sequences of at most ``capacity`` characters.

    No sequence holds two texts of one source, or two of one copy group (``group_col``; by
    default, near copies, found by their MinHash signatures among the texts packed together). A text above the capacity is cut into
    pieces; each full piece is a sequence of its own and the rest is packed like a text.

    Returns one row for each sequence: ``size``, ``doc_ids``, ``starts`` (where each piece
    begins in its text) and ``texts``. Every character of every text is in one sequence.

    Pieces are dealt by hash into packs of about ``per_task`` that are filled separately, so
    a task's memory and time don't grow with the data, nor with a common source. Null or
    empty texts take no room and are in no sequence. A null source conflicts with other null
    sources. Repeated rows are copies, so they go to different sequences.
    """
    group, signatures = F.lit("") if group_col is None else F.col(group_col), Signatures()
    length = F.length(text_col)
    pieces = (
        docs.where(length > 0)
        .select(
            F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("whole"),
            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
            F.coalesce(group.cast("string"), F.lit("")).alias("copies"),
            F.explode(F.sequence(F.lit(0), length - 1, F.lit(capacity))).alias("start"),
        )
        .withColumn("text", F.substring("whole", F.col("start") + 1, F.lit(capacity)))
        .drop("whole")
    )
    n = docs.agg(F.sum(F.ceil(length / capacity))).first()[0] or 0
    packs = int(n) // per_task + 1

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "start"], kind="stable", ignore_index=True)
        ids, starts, texts = part["id"], part["start"], part["text"]
        sizes = [len(t) for t in texts]
        copies = part["copies"] if group_col is not None else near_copies(texts.tolist(), signatures)
        made = best_fit(sizes, part["source"], copies, capacity)
        return pd.DataFrame({
            "size": [sum(sizes[i] for i in b) for b in made],
            "doc_ids": [[None if pd.isna(ids[i]) else int(ids[i]) for i in b] for b in made],
            "starts": [[int(starts[i]) for i in b] for b in made],
            "texts": [[texts[i] for i in b] for b in made],
        })

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("id", "start", "source"), F.lit(packs)))
    return dealt.groupBy("pack").applyInPandas(fill, PACKED)
