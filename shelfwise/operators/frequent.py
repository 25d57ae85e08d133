"""Keyword frequencies with a bounded error and fixed memory, for corpora too large for exact counts.

Each map task keeps a summary of at most ``2 m`` counters. When there are more, the (m+1)-th
largest count is taken off all of them, and what falls to zero is dropped. Every such step takes
as much off at least m + 1 terms at once, so over n keywords a term loses n / (m + 1) at most.
Summaries are merged by adding their counters, which adds no further error.

A document has a limited number of keywords, so m = keywords per document / ``error`` keeps every
estimate within ``error x R`` of the true count (R = all documents), and never above it. The terms
with an estimate of at least ``error x R`` then include every term with a true count of
``2 x error x R`` or more, and none below ``error x R``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.keywords import TOP_K

ERROR = 0.0005


def summarised(terms: Iterator[pd.Series], most: int) -> Iterator[pd.Series]:
    """Counts of the frequent terms, each too low by at most (number of terms) / (``most`` + 1)."""
    counts = pd.Series(dtype="int64")
    for some in terms:
        counts = counts.add(some.value_counts(), fill_value=0)
        if len(counts) > 2 * most:
            counts = counts - counts.nlargest(most + 1).iloc[-1]
            counts = counts[counts > 0]
    yield counts


def approx_keyword_frequencies(keywords: DataFrame, n_docs: int, error: float = ERROR, top_k: int = TOP_K) -> DataFrame:
    """``term, freq_estimate`` for terms with an estimated count of at least ``error x n_docs``.

    ``keywords`` has at most ``top_k`` rows for each of the ``n_docs`` documents.
    """
    most = math.ceil(top_k / error)

    def local(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in summarised((part["term"] for part in parts), most):
            yield pd.DataFrame({"term": counts.index.astype(str), "count": counts.to_numpy().astype("int64")})

    merged = keywords.select("term").mapInPandas(local, "term string, count long").groupBy("term").agg(
        F.sum("count").alias("freq_estimate"))
    return merged.where(F.col("freq_estimate") >= F.lit(error * n_docs))
