"""Secrets, shards, packing and pipeline stages on odd rows; all keys and tokens are made up for the test."""

import random
import re
import string
import time
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import packing, secret_scan, sharding
from tests.llm.test_corpus import ODD, table

ORDINARY = ["2024-01-01/2024-12-31", "order-2023-0001234", "version-2024-10-release-candidate-3", "=" * 40, "2021/09/12_page_0042317"]
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def ratios(spark, sf_mid):
    rng = random.Random(7)
    known = [("".join(rng.choices(string.ascii_letters + string.digits, k=30)), True) for _ in range(1000)]
    samples = secret_scan.samples(spark.read.parquet(f"{sf_mid}/documents.parquet")).unionByName(secret_scan.ordinary_numbers(spark))
    return secret_scan.train(samples.unionByName(spark.createDataFrame(known, "string string, random boolean")))


def test_random_keys_are_told_from_ordinary_strings(spark, ratios):
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(50)]
    rows = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(ORDINARY + keys)], "i int, t string")
    found = {r.i: r.n for r in rows.select("i", F.size(secret_scan.secrets(F.col("t"), ratios)).alias("n")).collect()}
    assert [text for i, text in enumerate(ORDINARY) if found[i]] == []
    assert sum(found[i] > 0 for i in range(len(ORDINARY), len(found))) >= 48


def test_known_formats_equal_a_plain_scan(spark, ratios):
    rng = random.Random(4)
    parts = ["token=", "api_key: '", "PASSWORD = ", "AKIA" + "Z9" * 8, "AKIAX", "0123456789abcdef" * 2, "beef", "é😀", "\n", " ", "x" * 12, "Ab3/+=._-" * 2]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 300))) for _ in range(150)] + ["", None]

    def plain(text):
        spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])

    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", secret_scan.secrets(F.col("t"), ratios).alias("s"))
    for r in rows.collect():
        assert [tuple(s) for s in r.s if s.kind < 3] == plain(texts[r.i] or "")


def test_time_grows_with_the_number_of_secrets(spark, ratios):
    took = []
    for n in (2000, 8000, 32_000):
        text = " ".join(f"{random.Random(i).getrandbits(128):032x}" for i in range(n))
        rows = spark.createDataFrame([(text,)], "t string").select(F.size(secret_scan.secrets(F.col("t"), ratios)))
        start = time.time()
        assert rows.first()[0] == n
        took.append(time.time() - start)
    assert took[2] < 8 * took[1] + 2


def test_shards_are_the_same_whatever_the_partitions(spark):
    rows = [(i, f"text {i} " * (i % 9)) for i in range(400)] + [(5, "again")] * 30 + ODD
    docs = table(spark, rows)
    first, second = (sharding.shard(d, 600) for d in (docs.repartition(3), docs.repartition(11, "source")))
    assert sorted(first.collect(), key=str) == sorted(second.collect(), key=str)
    sizes = {}
    for r in first.collect():
        sizes.setdefault(r.shard, []).append(r.bytes)
    assert all(sum(b) <= 600 or len(b) == 1 or sum(b) == max(b) for b in sizes.values())


def test_near_copies_never_share_a_sequence(spark):
    rng = random.Random(6)
    base = [" ".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(20)]
    rows = [(i * 10 + j, f"{text} {j}") for i, text in enumerate(base) for j in range(5)]
    docs = table(spark, rows).withColumn("source", F.col("doc_id").cast("string"))
    packed = packing.pack(docs, 1000).collect()
    assert sorted(i for r in packed for i in r.doc_ids) == sorted(i for i, _ in rows)
    assert all(len({i // 10 for i in r.doc_ids}) == len(r.doc_ids) for r in packed)
    assert max(len(r.doc_ids) for r in packed) > 4


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4], ids=[n for n, _ in corpus_pipeline.STAGES[:4]])
def test_stages_keep_odd_rows_and_columns(spark, sf_small, rows, name, stage):
    docs = table(spark, rows).withColumn("my col-1", F.lit(1)).withColumn("_row", F.lit(2)) if name != "near dedup" else table(
        spark, rows).withColumn("my col-1", F.lit(1))
    left = stage(spark, docs, sf_small)
    assert left.columns == docs.columns
    kept = {zlib.crc32((r.text or "").encode()) for r in left.collect()}
    assert not rows or {zlib.crc32(t.encode()) for t in ("one", "no id")} & kept
