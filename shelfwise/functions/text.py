"""Tokenisation of review text and per-document term counts, as JVM expressions.

Tokens of a text: lower-case it, then take every maximal run of two or more letters
that are not Han characters, and every overlapping pair of adjacent Han letters (a run
of k Han letters gives k-1 pairs). Digits, punctuation, white space and symbols only
separate tokens. This keeps Chinese text usable without a dictionary-based segmenter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of two or more letters outside the Han script.
NON_HAN_WORD = r"[\p{L}&&[^\p{IsHan}]]{2,}"
# Each position followed by two Han letters; group 1 captures the pair (overlapping).
HAN_PAIR = r"(?=([\p{L}&&\p{IsHan}]{2}))"


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in an array; an empty array for NULL text."""
    low = F.lower(text)
    words = F.regexp_extract_all(low, F.lit(NON_HAN_WORD), 0)
    pairs = F.regexp_extract_all(low, F.lit(HAN_PAIR), 1)
    return F.coalesce(F.concat(words, pairs), F.array().cast("array<string>"))


def sorted_run_starts(sorted_tokens: Column) -> Column:
    """1-based positions where a new term starts in a sorted token array."""
    n = F.size(sorted_tokens)
    return F.when(
        n > 0,
        F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == 1) | (F.element_at(sorted_tokens, i) != F.try_element_at(sorted_tokens, i - 1)),
        ),
    ).otherwise(F.array().cast("array<int>"))


def term_counts(sorted_tokens: Column, starts: Column) -> Column:
    """``array<struct<term, tf>>`` from a sorted token array and its run starts.

    Counting runs in the sorted array keeps term frequencies inside the row, so no
    shuffle of individual tokens is needed.
    """
    n = F.size(sorted_tokens)
    return F.transform(
        starts,
        lambda p, j: F.struct(
            F.element_at(sorted_tokens, p).alias("term"),
            (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - p).cast("long").alias("tf"),
        ),
    )
