"""Conversation repair against a parser that keeps whole audits; all turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfwise.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at int, conv string"
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def plainly_repaired(turns):
    """Faults, cost, audit and repaired lines by trying every edit at every turn."""
    seen, faults = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    ways = {"": (0, "", [])}

    def put(found, top, way):
        if top not in found or way[:2] < found[top][:2]:
            found[top] = way

    def inserted(ways):
        found = dict(ways)
        for _ in range(4):
            for top, (cost, audit, lines) in list(found.items()):
                put(found, FOLLOWS[top], (cost + 2, audit + "I", [*lines, NAMES[FOLLOWS[top]] + ":"]))
        return found

    for (role, text), fault in zip(turns, faults):
        found = {}
        for top, (cost, audit, lines) in inserted(ways).items():
            put(found, top, (cost + 3, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                put(found, FOLLOWS[top], (cost + 2, audit + "R", [*lines, f"{NAMES[FOLLOWS[top]]}:{text}"]))
                if role[:1] == FOLLOWS[top] or (top == "" and role[:1] == "s"):
                    put(found, role[:1], (cost, audit + "K", [*lines, f"{role}:{text}"]))
        ways = found
    cost, audit, lines = min(way for top, way in inserted(ways).items() if top in ("", "a"))
    counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


@pytest.mark.parametrize("piece_bits", [1, 12], ids=["short pieces", "whole"])
def test_repairs_are_the_cheapest_and_first(spark, piece_bits):
    rng = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "so", " \n", "", "Why? ", "é", "Go.", "Up.", "In?"]
    made = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 14))] for c in range(150)}
    made[150] = [("user", f"Turn {i}." if i % 7 else "cut") for i in range(300)]
    rows = [(c, i, role, text, 1, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_bits=piece_bits)
    hashes = {r.conv: r.sha256 for r in conversations.digests(repaired.turns).collect()}
    found = {r.conv: (*r[2:], hashes.get(r.conv)) for r in repaired.report.collect()}
    assert found == {c: plainly_repaired(turns) for c, turns in made.items()}
    left = defaultdict(str)
    for r in sorted(repaired.turns.collect(), key=lambda r: (r.conv, r.at, r.step)):
        left[r.conv] += r.role[0]
    assert all(re.fullmatch("(s?(ua)+)?", roles) for roles in left.values())


def test_nulls_repeated_rows_gaps_and_an_empty_table(spark):
    rows = [
        (1, None, None, None, 1, "x"), (1, 2, "user", "Hi.", 1, "x"), (1, 2, "user", "Hi.", 1, "x"), (1, 5, "assistant", "Yes.", 1, "x"),
        (None, 1, "user", "Alone.", 1, "x"), (2, None, "user", None, 1, "x")]
    report = {r.conv: tuple(r[1:]) for r in conversations.repair(spark.createDataFrame(rows, SCHEMA)).report.collect()}
    assert report == {1: (2, 1, 1, 0, 2, 6, "DKDK"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 1, 0, 0, 0, 3, "D")}
    empty = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == 0 and conversations.digests(empty.turns).count() == 0
