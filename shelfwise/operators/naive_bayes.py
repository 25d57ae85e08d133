"""Two-class keyword Naive Bayes, and star ratings derived from its output.

Let n(c, w) be the number of training documents of class c with keyword w of the
vocabulary, N(c) its sum over the vocabulary, and x the keywords of a document:

    prior(1)  = mean label            prior(0) = 1 - prior(1)     (not smoothed)
    log_p(c,w) = ln((n(c,w) + 1) / (N(c) + 2))                    (the 2 is fixed)
    score(c)  = sum of log_p(c,w) over w in x and the vocabulary + ln prior(c)
    class     = 1 if score(1) > score(0) else 0                   (ties go to 0)

ln 0 is minus infinity, so with one training class the other can never win.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vocabularies (and so models) up to this many terms are broadcast to the keyword rows.
BROADCAST_TERMS = 1_000_000


def _small(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def label(stars: Column) -> Column:
    """1 for exactly five stars, otherwise 0 (NULL included)."""
    return F.when(stars == 5, 1).otherwise(0)


def class_prior(labels: DataFrame) -> float:
    """Mean label of the training documents; empty training data is an error."""
    n, mean = labels.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n:
        raise ValueError("empty training data: no labelled documents")
    return float(mean)


def train(keywords: DataFrame, vocabulary: DataFrame, prior1: float, broadcast: bool = True) -> DataFrame:
    """``term, term_id, log_p0, log_p1, prior1`` for every vocabulary term.

    ``keywords`` carries each training document's ``label``. Terms never seen in
    training get counts of 0. The class totals are two sums over the per-term table.
    ``broadcast`` says the vocabulary is small enough to send to every task.
    """
    counts = (
        keywords.join(_small(vocabulary.select("term"), broadcast), "term")
        .groupBy("term")
        .agg(F.sum("label").alias("n1"), F.sum(1 - F.col("label")).alias("n0"))
    )
    # One row per vocabulary term: kept in memory so the totals and the likelihoods
    # share a single pass over the training keywords.
    table = vocabulary.select("term", "term_id").join(counts, "term", "left").fillna(0, ["n0", "n1"]).persist()
    total0, total1 = table.agg(F.sum("n0"), F.sum("n1")).first()
    return table.select(
        "term",
        "term_id",
        F.log((F.col("n0") + 1) / F.lit((total0 or 0) + 2)).alias("log_p0"),
        F.log((F.col("n1") + 1) / F.lit((total1 or 0) + 2)).alias("log_p1"),
        F.lit(prior1).cast("double").alias("prior1"),
    )


def _ln(p: float) -> float:
    return math.log(p) if p > 0 else float("-inf")


def classify(docs: DataFrame, keywords: DataFrame, model: DataFrame, prior1: float,
             keys: Sequence[str], carry: Sequence[str] = (), broadcast: bool = True) -> DataFrame:
    """``keys..., carry..., score0, score1, class`` for every document in ``docs``.

    Documents without a known keyword are scored by the priors alone. ``carry`` names
    document columns to keep, which saves joining them back afterwards.
    """
    sums = (
        keywords.join(_small(model.select("term", "log_p0", "log_p1"), broadcast), "term")
        .groupBy(*keys)
        .agg(F.sum("log_p0").alias("_s0"), F.sum("log_p1").alias("_s1"))
    )
    scored = docs.select(*keys, *carry).join(sums, list(keys), "left").select(
        *keys,
        *carry,
        (F.coalesce(F.col("_s0"), F.lit(0.0)) + F.lit(_ln(1.0 - prior1))).alias("score0"),
        (F.coalesce(F.col("_s1"), F.lit(0.0)) + F.lit(_ln(prior1))).alias("score1"),
    )
    return scored.withColumn("class", F.when(F.col("score1") > F.col("score0"), 1).otherwise(0))


def class_to_rating(cls: Column) -> Column:
    """Five stars for class 1, one star otherwise."""
    return F.when(cls == 1, 5).otherwise(1)


def sentiment(score0: Column, score1: Column) -> Column:
    """Posterior of class 1: 1 / (1 + exp(score0 - score1)), saturating to 0 or 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(score0 - score1))


def score_to_rating(score: Column) -> Column:
    """1-5 stars by five equal buckets with inclusive upper edges; NULL when invalid.

    NULL, NaN and scores above 1 give NULL; negative scores give 1.
    """
    return (
        F.when(score.isNull() | F.isnan(score) | (score > 1), F.lit(None).cast("int"))
        .when(score <= 0.2, 1)
        .when(score <= 0.4, 2)
        .when(score <= 0.6, 3)
        .when(score <= 0.8, 4)
        .otherwise(5)
    )
