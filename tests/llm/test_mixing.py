"""Mixes keep to their targets, take nothing more than twice and are the same on every run."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, place int, `my size` int, block int"


def rows_of(spark, n):
    texts = [None, "", " \n", "one", "two words", "a b\tc\nd  e f", "w " * 500]
    return spark.createDataFrame([(i, texts[i % 7], [None, "é", "z", "a", "B", "big", "big"][i * 5 % 11 % 7], 1, 2, 3) for i in range(n)], SCHEMA)


def shared_out(sizes, weights=(3, 1, 2)):
    """Targets by lifting the level of all sources together until the sum is reached."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * weight[s]) for s in names) < 1.5 * sum(sizes.values()) else (low, level)
    return {s: min(2 * sizes[s], level * weight[s]) for s in names}


@pytest.mark.parametrize("block_words", [50, 65_536])
def test_mix_meets_its_targets(spark, block_words):
    docs = rows_of(spark, 400)
    options = {"block_words": block_words, "shard_words": 2000}
    mixed = mixing.mix(docs, **options)
    sizes, taken, target, blocks = defaultdict(int), defaultdict(int), {}, {}
    source = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    rows = mixed.collect()
    assert len(rows) == 400
    for r in rows:
        name, size = source[r.doc_id]
        assert r.size == size and r.taken == sum(p.words for p in r.parts) <= 2 * size
        assert len({p.round for p in r.parts}) == len(r.parts)
        sizes[name] += size
        taken[name] += r.taken
        target[name], blocks[name] = r.target, r.source_size // block_words + 1
    assert target == pytest.approx(shared_out(sizes), rel=1e-9)
    assert all(abs(taken[s] - target[s]) <= blocks[s] for s in sizes)
    again = mixing.mix(docs.repartition(7), **options).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(rows, key=lambda r: r.doc_id)


def test_tree_deals_every_block_once_and_evenly():
    blocks = np.array([1000, 0, 300, 7])
    drawn = [mixing.quotas(blocks, 13, shard, seed=3) for shard in range(13)]
    assert sum(n for _, n in drawn).tolist() == blocks.tolist()
    for (before, n), (after, _) in zip(drawn, drawn[1:]):
        assert (before + n == after).all()
    totals = [n.sum() for _, n in drawn]
    assert max(totals) - min(totals) <= 4
    # A hypergeometric share of 1000 of 1307 blocks in about 100 draws.
    assert all(60 <= n[0] <= 92 for _, n in drawn)


def test_written_shards_hold_what_the_mix_takes(spark, tmp_dir):
    docs = rows_of(spark, 200)
    mixed = mixing.mix(docs, block_words=100, shard_words=3000)
    mixing.write_mix(docs, mixed, f"{tmp_dir}/mix")
    found = spark.read.parquet(f"{tmp_dir}/mix")
    wanted = {(r.doc_id, p.round): (p.shard, p.words) for r in mixed.collect() for p in r.parts}
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    assert {(r.doc_id, r.round): (r.shard, r.n) for r in found.select("doc_id", "round", "shard", words.alias("n")).collect()} == wanted


def test_repeated_rows_and_an_empty_table(spark):
    docs = rows_of(spark, 0)
    assert mixing.mix(docs).count() == 0
    same = spark.createDataFrame([(1, "a b c d", "s", 1, 2, 3)] * 10, SCHEMA)
    assert sorted(r.taken for r in mixing.mix(same).collect()) == [4] * 5 + [8] * 5
