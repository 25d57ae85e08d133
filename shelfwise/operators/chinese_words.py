"""Chinese words learnt from the texts alone, and texts split into them.

A string of Han characters is taken for a word if it is common, if its parts occur together
far more often than chance would have it, and if no single neighbour mostly goes with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import NON_HAN_WORD

HAN_RUN = regex.compile(r"\p{Han}+")
LONGEST = 4


def grams(text: Column, sizes: range) -> Column:
    """The distinct strings of so many Han characters within the text's runs of them."""
    found = [F.regexp_extract_all(text, F.lit(rf"(?=(\p{{IsHan}}{{{n}}}))"), F.lit(1)) for n in sizes]
    return F.array_distinct(F.concat(*found))


def learn_words(docs: DataFrame, text: str, least_docs: int = 5, cohesion: int = 2) -> DataFrame:
    """``word, n_docs``: the words of 2 to 4 Han characters that the documents share.

    Let n(x) be the number of documents with string x within a run of Han characters, and N
    that of all documents. A word w has n(w) >= ``least_docs``, n(w) N >= ``cohesion`` n(a) n(b)
    wherever it is cut into a and b, and no character that comes directly before it, or
    directly after it, in more than half of its documents.
    """
    # A neighbour that more than half of a word's documents share is itself that common.
    counts = (
        docs.select(F.explode(grams(F.col(text), range(1, LONGEST + 2))).alias("x")).groupBy("x")
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least_docs // 2)
    ).checkpoint()
    total, size = docs.count(), F.length("x")
    longer = counts.where(size > 2).select("n", F.explode(F.array(
        F.expr("substring(x, 2)"), F.expr("left(x, length(x) - 1)"))).alias("word"))
    # The strings are far more than Spark infers from the size of the texts, so no join may broadcast them.
    neighbours = longer.groupBy("word").agg(F.max("n").alias("beside")).hint("merge")
    words = counts.where((F.col("n") >= least_docs) & size.between(2, LONGEST)).withColumnsRenamed({"x": "word"})
    free = words.join(neighbours, "word", "left").where(F.coalesce("beside", F.lit(0)) * 2 <= F.col("n"))
    cuts = free.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at")).select(
        "word", "n", F.expr("left(word, at)").alias("a"), F.expr("substring(word, at + 1)").alias("b"))
    part = lambda name: counts.select(F.col("x").alias(name), F.col("n").cast("decimal(19,0)").alias(f"n_{name}")).hint("merge")
    holds = F.col("n").cast("decimal(19,0)") * total >= F.col("n_a") * F.col("n_b") * cohesion
    return cuts.join(part("a"), "a").join(part("b"), "b").groupBy("word", F.col("n").alias("n_docs")).agg(
        F.bool_and(holds).alias("holds")).where("holds").select("word", "n_docs")


def split_run(run: str, words: dict[str, int]) -> list[str]:
    """The run cut into words and single characters: the fewest pieces, then the most common words,
    then the longer piece where two splits first differ."""
    best: list[tuple[int, int, int]] = [(0, 0, 0)]
    for at in range(len(run) - 1, -1, -1):
        ways = []
        for size in range(1, min(LONGEST, len(run) - at) + 1):
            n = words.get(run[at : at + size]) if size > 1 else 0
            if n is not None:
                pieces, common, _ = best[len(run) - at - size]
                ways.append((pieces - 1, common + n, size))
        best.append(max(ways))
    found, at = [], 0
    while at < len(run):
        size = best[len(run) - at][2]
        found.append(run[at : at + size])
        at += size
    return found


def with_word_tokens(docs: DataFrame, keys: list[str], text: str, words: DataFrame, column: str = "tokens") -> DataFrame:
    """``docs`` with the tokens of each text: its learnt words, and runs of two or more other letters.

    A document meets only the words that occur in it, by a join on the word, so the list of
    words may have any size. ``keys`` identify a document. A NULL text has no tokens.
    """
    own = docs.select(*keys, F.explode(grams(F.col(text), range(2, LONGEST + 1))).alias("word")).join(words.hint("shuffle_hash"), "word").groupBy(*keys).agg(
        F.collect_list("word").alias("_words"), F.collect_list("n_docs").alias("_counts"))

    def split(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for part in parts:
            made = []
            for body, known, counts in zip(*part, strict=True):
                found = {} if known is None else dict(zip(known, map(int, counts), strict=True))
                runs = HAN_RUN.findall(body or "") if found else []
                made.append([piece for run in runs for piece in split_run(run, found) if len(piece) > 1])
            yield pd.Series(made)

    chinese = F.pandas_udf(split, "array<string>")(F.col(text), F.col("_words"), F.col("_counts"))
    others = F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(NON_HAN_WORD), F.lit(0)), F.array().cast("array<string>"))
    return docs.join(own, keys, "left").withColumn(column, F.concat(others, chinese)).drop("_words", "_counts")
