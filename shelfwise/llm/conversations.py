"""Repairs the role structure of conversations by generalised LR parsing with weighted edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The parser reads all turns with every edit at once: keep a turn, give it another
role, delete it, or insert an empty one. Stacks with equal tops are merged into the one with the
smallest (cost, audit); the audit lists the edits' initials.

Long conversations are parsed in pieces. A piece gives the best edits from every top that it may
begin with to every top that it may end with, and the pieces are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import written

#: The tops of a stack: ``^`` for an empty one, else the last turn's initial; and what must follow each.
FOLLOWS = {"^": "u", "s": "u", "u": "a", "a": "u"}
TOPS = "".join(FOLLOWS)
LEGAL = {"su", "ua", "au"}
#: Turns inserted at the end, by top.
ENDS = {"^": "", "s": "II", "u": "I", "a": ""}
REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1

Stacks = dict[str, tuple[int, str]]


def merge(stacks: Stacks, top: str, cost: int, audit: str) -> None:
    if top not in stacks or (cost, audit) < stacks[top]:
        stacks[top] = cost, audit


def with_inserts(stacks: Stacks) -> Stacks:
    """The stacks and what up to two inserted turns make of them; more would only repeat a top."""
    found = dict(stacks)
    for _ in range(2):
        for top, (cost, audit) in list(found.items()):
            merge(found, FOLLOWS[top], cost + INSERT, audit + "I")
    return found


@lru_cache(50_000)
def parsed(turns: str, top: str) -> Stacks:
    """For every top that ``turns`` can lead to from ``top``, the smallest (cost, audit).

    ``turns`` has two characters for each turn: its role's initial, and ``x`` if it must go,
    ``t`` if it is truncated or ``-``.
    """
    stacks: Stacks = {top: (0, "")}
    for role, fault in zip(turns[::2], turns[1::2], strict=True):
        before, stacks = with_inserts(stacks), {}
        for at, (cost, audit) in before.items():
            merge(stacks, at, cost + DELETE, audit + "D")
            if fault != "x":
                cost += TRUNCATED * (fault == "t")
                merge(stacks, FOLLOWS[at], cost + REROLE, audit + "R")
                if role == FOLLOWS[at] or at + role == "^s":
                    merge(stacks, role, cost, audit + "K")
    return stacks


def moves(turns: pd.Series) -> pd.DataFrame:
    """Every piece's audits from top to top, in order, and as numbers: the first and last role, the
    illegal neighbours, and for each audit both tops and the cost."""
    made = []
    for piece in turns:
        roles = piece[::2]
        ways = sorted((audit, TOPS.index(a), TOPS.index(b), cost) for a in TOPS for b, (cost, audit) in parsed(piece, a).items())
        illegal = sum(a + b not in LEGAL for a, b in pairwise(roles))
        made.append(([w[0] for w in ways], [TOPS.find(roles[0]), TOPS.find(roles[-1]), illegal, *(n for w in ways for n in w[1:])]))
    return pd.DataFrame(made, columns=["audits", "summary"])


def chain(pieces: list[list[int]]) -> tuple[int, int, list[int], str]:
    """Cost, illegal neighbours, the number of the audit chosen in each piece, and what is inserted at the end."""
    # Audits of one length differ before their end, so their order in a piece decides unless what went before does.
    tops, links = {0: (0, 0)}, []
    for _, _, _, *ways in pieces:
        found: dict[int, tuple[int, int, int, int]] = {}
        for i, (a, b, cost) in enumerate(zip(ways[::3], ways[1::3], ways[2::3], strict=True)):
            if a in tops:
                way = tops[a][0] + cost, tops[a][1], i, a
                found[b] = min(found.get(b, way), way)
        links.append(found)
        order = sorted(way[1:3] for way in found.values())
        tops = {top: (way[0], order.index(way[1:3])) for top, way in found.items()}
    cost, _, top = min((cost + INSERT * len(ENDS[TOPS[top]]), order, top) for top, (cost, order) in tops.items())
    last, path = ENDS[TOPS[top]], []
    for found in reversed(links):
        _, _, way, top = found[top]
        path.append(way)
    role = lambda at: TOPS[at] if at >= 0 else "-"
    between = sum(role(a[1]) + role(b[0]) not in LEGAL for a, b in pairwise(pieces))
    return cost, between + sum(piece[2] for piece in pieces), path[::-1], last


def chained(pieces: pd.Series) -> pd.DataFrame:
    known = lru_cache(50_000)(lambda *summaries: chain(list(summaries)))
    return pd.DataFrame(
        [known(*(tuple(map(int, piece)) for piece in some)) for some in pieces], columns=["cost", "illegal", "path", "last"])


def edits(turns: pd.Series, first: pd.Series, audit: pd.Series) -> pd.Series:
    """For each turn its edit, its new role's initial, and the initials of the turns inserted before it."""
    def of_piece(turns: str, top: str, audit: str) -> list[str]:
        made, inserted = [], ""
        for edit in audit:
            role = turns[2 * len(made)] if edit == "K" else FOLLOWS[top]
            if edit == "I":
                inserted += role
            else:
                made.append(edit + role + inserted)
                inserted = ""
            top = top if edit == "D" else role
        return made

    return pd.Series([of_piece(t, TOPS[int(a)], e) for t, a, e in zip(turns, first, audit, strict=True)])


def full_name(initial: Column) -> Column:
    return F.when(initial == "u", "user").otherwise("assistant")


class Repaired(NamedTuple):
    """``turns``: ``conv`` (the id), ``at`` and ``step`` (their order), ``role``, ``text`` and ``edit``.

    ``report``, a row for each conversation: ``conv``, ``gaps`` (missing turn numbers), turns that
    are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, ``cost`` and ``audit``.
    """

    turns: DataFrame
    report: DataFrame


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    piece_bits: int = 12,
) -> Repaired:
    """Gives every conversation sound roles by the cheapest edits.

    Turns are taken by number (nulls first), then role and text. A turn's first fault counts:
    blank (no visible character), duplicate (role and text came before in the conversation) or
    truncated (the last visible character isn't ``.``, ``!`` or ``?``). Blank and duplicate turns
    must be deleted, at 3; a new role or an inserted empty turn costs 2, a truncated turn that
    stays 1. Of equally cheap repairs, the one with the smallest audit in ASCII is made.

    Roles count by their first letter. Null roles and texts are empty. Turns without an id are
    one conversation. Repeated rows are duplicates. No conversation is gathered: all steps
    work on pieces of up to ``2**piece_bits`` turns, and a summary of each piece is all that is brought
    together. An empty table gives empty results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["conv", F.asc_nulls_first("turn"), "role"]
    # Ids that grow along the sorted rows; consecutive within a partition.
    rows = written(
        turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"))
        .repartitionByRange(*order, F.left("text", F.lit(40))).sortWithinPartitions(*order, "text")
        .withColumn("at", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("conv", "role", F.md5("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    coded = rows.join(first, "at", "left").select("conv", "turn", "at", fault.alias("fault"), F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", "t").otherwise("-")).alias("code"))
    n = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    pieces = written(
        coded.groupBy("conv", F.shiftright("at", piece_bits).alias("piece")).agg(
            F.min("at").alias("at"), F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns"), n("blank"), n("duplicate"), n("truncated"))
        .withColumn("turns", F.array_join("turns.code", "")).withColumn("moves", F.pandas_udf(moves, "audits array<string>, summary array<bigint>")("turns")), "pieces")
    plans = written(
        pieces.groupBy("conv").agg(
            F.array_sort(F.collect_list(F.struct("piece", "moves.summary"))).alias("pieces"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
        .withColumn("plan", F.pandas_udf(chained, "cost bigint, illegal bigint, path array<int>, last string")("pieces.summary"))
        .select("conv", "blank", "duplicate", "truncated", "plan", F.col("pieces.piece").alias("pieces")), "plans")
    ways = plans.select("conv", F.explode(F.arrays_zip("pieces", F.col("plan.path").alias("way"))).alias("way")).select(
        F.col("conv").alias("of"), F.col("way.pieces").alias("its"), "way.way")
    chosen = pieces.join(ways, F.col("conv").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("its"))).select(
        "conv", "piece", "at", "turns", F.get("moves.audits", "way").alias("audit"),
        F.get("moves.summary", F.col("way") * 3 + 3).alias("first"))

    each = chosen.select("at", F.posexplode(F.pandas_udf(edits, "array<string>")("turns", "first", "audit")).alias("i", "code")).select(
        (F.col("at") + F.col("i")).alias("at"), F.left("code", F.lit(1)).alias("edit"),
        F.substring("code", 2, 1).alias("new"), F.split(F.substring("code", 3, 2), "").alias("inserted"))
    turn = lambda step, role, text, edit: F.struct(step.cast("int").alias("step"), role.alias("role"), text.alias("text"), edit.alias("edit"))
    empty = lambda initial, i: turn(i, full_name(initial), F.lit(""), F.lit("I"))
    own = turn(F.lit(2), F.when(F.col("edit") == "R", full_name(F.col("new"))).otherwise(F.col("role")), F.col("text"), F.col("edit"))
    left = F.concat(F.transform(F.filter("inserted", lambda r: r != ""), empty), F.filter(F.array(own), lambda t: t["edit"] != "D"))
    repaired = rows.join(each, "at").select("conv", "at", F.explode(left).alias("t")).select("conv", "at", "t.*")
    roles = F.when(F.col("plan.last") == "II", F.array(F.lit("u"), F.lit("a"))).when(F.col("plan.last") == "I", F.array(F.lit("a")))
    ends = plans.select("conv", F.lit(2**62).alias("at"), F.explode(F.transform(roles, empty)).alias("t")).select("conv", "at", "t.*")

    audits = chosen.groupBy(F.col("conv").alias("of")).agg(F.array_sort(F.collect_list(F.struct("piece", "audit"))).alias("audits"))
    numbers = rows.groupBy(F.col("conv").alias("its")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (
        plans.join(audits, F.col("conv").eqNullSafe(F.col("of"))).join(numbers, F.col("conv").eqNullSafe(F.col("its")))
        .select("conv", "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost",
                F.concat(F.array_join("audits.audit", ""), "plan.last").alias("audit")))
    return Repaired(repaired.unionByName(ends), report)


def digests(turns: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of the ``role:text`` of its repaired ``turns``, joined by line feeds.

    A conversation's turns pass through one task in order, and none is held.
    """
    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, made = None, None
        for part in parts:
            done = []
            for key, line in zip(part["conv"], part["line"], strict=True):
                if made is None or key != now:
                    done += [(now, made.hexdigest())] if made else []
                    now, made = key, hashlib.sha256(line.encode())
                else:
                    made.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if made:
            yield pd.DataFrame([(now, made.hexdigest())], columns=["conv", "sha256"])

    kind = turns.schema["conv"].dataType.simpleString()
    lines = turns.where("conv is not null").repartition("conv").sortWithinPartitions("conv", "at", "step")
    return lines.select("conv", F.concat_ws(":", "role", "text").alias("line")).mapInPandas(digest, f"conv {kind}, sha256 string")
