"""Keywords by TF-IDF and the vocabulary work built on them.

Documents are rows with one or more key columns and a text column. Term frequencies
are counted inside each row (sorted tokens, run lengths), so no token is shuffled;
the IDF lookup is a hash join on the term, and the per-document top 10 is a ranked
window over documents that are brought together first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import sorted_run_starts, term_counts, tokens
from shelfwise.operators.partitioning import spread_input
from shelfwise.sources.vocabulary import number_terms

TOP_K = 10
VOCABULARY_SIZE = 1000
#: A task ranks the terms of about this many documents at most.
DOCS_PER_TASK = 25_000


def as_given(column: Column) -> Column:
    """For a column that already holds arrays of tokens."""
    return column


def idf_value(n_docs: int, df_col) -> F.Column:
    """Smoothed inverse document frequency: ln((N + 1) / (df + 1)) + 1."""
    return F.log((F.lit(n_docs) + 1) / (df_col + 1)) + 1


def fit_idf(docs: DataFrame, text: str, split: Callable[[Column], Column] = tokens) -> tuple[DataFrame, int]:
    """(``term, df, idf`` for every term in the documents, number of documents N).

    ``split`` gives the array of tokens of column ``text``.
    """
    n_docs = docs.count()
    df = (
        spread_input(docs.select(text))
        .select(F.explode(F.array_distinct(split(F.col(text)))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return df.select("term", "df", idf_value(n_docs, F.col("df")).alias("idf")), n_docs


def term_frequencies(docs: DataFrame, keys: Sequence[str], text: str, carry: Sequence[str] = (),
                     split: Callable[[Column], Column] = tokens) -> DataFrame:
    """``keys..., carry..., term, tf``: one row per document and distinct term."""
    cols = [*keys, *carry]
    spread = spread_input(docs.select(*cols, text), keys)
    toks = spread.select(*cols, F.sort_array(split(F.col(text))).alias("_toks"))
    starts = toks.withColumn("_starts", sorted_run_starts(F.col("_toks")))
    return starts.select(*cols, F.explode(term_counts(F.col("_toks"), F.col("_starts"))).alias("_tc")).select(
        *cols, "_tc.term", "_tc.tf"
    )


def extract_keywords(docs: DataFrame, idf: DataFrame, n_docs: int, keys: Sequence[str], text: str,
                     top_k: int = TOP_K, carry: Sequence[str] = (),
                     split: Callable[[Column], Column] = tokens) -> DataFrame:
    """``keys..., rank, term, weight, carry...``: the ``top_k`` terms of largest tf x idf.

    Weights are compared rounded to 9 decimals, ties broken by the term in binary
    order. A term missing from ``idf`` scores with df = 0. Documents without tokens
    give no rows.
    """
    tf = term_frequencies(docs, keys, text, carry, split)
    unseen = math.log(n_docs + 1) + 1
    # The terms of all documents stream past the IDF, so a task holds and sorts none of them there.
    weighted = tf.join(idf.select("term", "idf").hint("shuffle_hash"), "term", "left").select(
        *keys, *carry, "term", (F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen))).alias("weight")
    )
    tasks = n_docs // DOCS_PER_TASK
    # Few documents are left to adaptive execution, which would put more and more of many into one task.
    few = tasks <= docs.sparkSession.sparkContext.defaultParallelism
    weighted = weighted.repartition(*keys) if few else weighted.repartition(tasks, *keys)
    order = Window.partitionBy(*keys).orderBy(F.desc(F.round("weight", 9)), F.asc("term"))
    ranked = weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "term", "weight", *carry)


def distinct_vocabulary(keywords: DataFrame) -> DataFrame:
    """Every distinct keyword: the set union of all keyword lists."""
    return keywords.select("term").distinct()


def keyword_frequencies(keywords: DataFrame) -> DataFrame:
    """``term, freq``: how many documents carry each keyword (once per document)."""
    return keywords.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))


def top_vocabulary(freqs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent terms (ties by term), numbered in term order."""
    top = freqs.orderBy(F.desc("freq"), F.asc("term")).limit(size)
    return number_terms(top)


def _small(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def vectorize(keywords: DataFrame, vocabulary: DataFrame, keys: Sequence[str], broadcast: bool = True) -> DataFrame:
    """``keys..., term, term_id, n``: sparse counts of in-vocabulary keywords.

    A vocabulary capped by its size limit is broadcast (``broadcast=False`` joins a
    large one by term instead).
    """
    return (
        keywords.join(_small(vocabulary.select("term", "term_id"), broadcast), "term")
        .groupBy(*keys, "term", "term_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def out_of_vocabulary(keywords: DataFrame, vocabulary: DataFrame, broadcast: bool = True) -> DataFrame:
    """``term, n``: keywords missing from the vocabulary and how many documents use each."""
    return (
        keywords.join(_small(vocabulary.select("term"), broadcast), "term", "left_anti")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def without_known_terms(docs: DataFrame, keywords: DataFrame, vocabulary: DataFrame,
                        keys: Sequence[str], broadcast: bool = True) -> DataFrame:
    """``keys..., n_keywords`` for documents none of whose keywords is in the vocabulary."""
    known = _small(vocabulary.select("term", F.lit(1).alias("_known")), broadcast)
    per_doc = keywords.join(known, "term", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_known").alias("_any")
    )
    return (
        docs.select(*keys)
        .join(per_doc, list(keys), "left")
        .where(F.col("_any").isNull())
        .select(*keys, F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_keywords"))
    )
