"""Corpus jobs over a folder of tables: what the operators return for ``documents`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, exact_dedup, line_dedup, mixing, near_dedup, packing, sanitise, secret_scan, sharding, source_audit, toxicity,
    vector_search)
from shelfwise.sources.tables import read_table


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of largest integer inner product with every 50th vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.scaled_integers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def span_digests(spans: Column, kinds: tuple[str, ...], base: tuple[str, ...]) -> list[Column]:
    """A count for each base kind, a hash of all base spans, and the description of all spans."""
    of_kind = lambda i: F.size(F.filter(spans, lambda s: s.kind == i)).cast("long")
    known = secret_scan.described(F.filter(spans, lambda s: s.kind < len(base)), kinds)
    return [
        *[of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(base)],
        F.sha2(known, 256).alias("base_sha256"), secret_scan.described(spans, kinds).alias("spans"),
    ]


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by format or by looking random."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secret_scan.train(secret_scan.samples(docs).unionByName(secret_scan.ordinary_numbers(spark)))
    found = docs.select("doc_id", secret_scan.secrets(F.col("text"), ratios).alias("found"))
    return found.select("doc_id", *span_digests(F.col("found"), secret_scan.KINDS, secret_scan.KINDS[:3]))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of at most 64 MB of text."""
    return sharding.shard(read_table(spark, tables_dir, "documents"), limit=64 << 20)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with hashes of its ids and of the text decoded from them."""
    coder = bpe.ByteBpe()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encoded(coder, F.col("text")).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(coder, F.col("ids")), 256).alias("decoded_sha256"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier one has."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, or terms that reveal it."""
    found = sanitise.personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *span_digests(F.col("spans"), sanitise.KINDS, sanitise.KINDS[:4]))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents"), words=4)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of up to 8,192 characters that hold all text of all documents."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents equal but for the case of A-Z; the newest (largest id) of each stays."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", exact_dedup.folded_sha256(F.coalesce("text", F.lit(""))).alias("text_sha256"))
    groups = exact_dedup.exact_groups(docs, order=F.bitwise_not("doc_id"))
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


def held_out() -> Column:
    """A fifth of the documents, by their id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str, most_labels: int = 5_000) -> toxicity.Model:
    """Learnt from ``most_labels`` of the labelled documents that aren't held out, chosen by a hash of their ids.

    So few ids can be sent to every task, and no other document is shuffled.
    """
    labels = read_table(spark, tables_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labels)
    return toxicity.train(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return source_audit.divergences(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix half as large again as the corpus takes of each document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))
