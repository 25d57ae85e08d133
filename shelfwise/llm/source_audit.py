"""How the sources of a language differ in their words: how far apart they are, and by which terms.

A term's share in a source, or in a language, is the number of its occurrences plus two, in
billionths of all of them, rounded down; plus one. Two shares diverge by the square of their
difference over their sum. All of it is integer arithmetic, so results don't depend on order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import written

#: Runs of ASCII letters and of everything outside ASCII, in UTF-8.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
BAND = "lang string, source string, term string, n bigint, in_lang bigint"

DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
words AS (SELECT lang, source, doc_id, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
langs AS (SELECT lang, count(term) AS v, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
  SELECT lang, source, coalesce(sum(n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
shares AS (
  SELECT lang, source, term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (s.total + 2 * v) AS p,
         1 + (1000000000::HUGEINT * (k.n + 2)) // (langs.total + 2 * v) AS q
  FROM sources s JOIN langs USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
),
parts AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""


def counted(docs: DataFrame, most_terms: int = 200_000) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (texts with it), summed within tasks.

    Each language and source also has rows with an empty term, so it is known without terms
    too. A task writes its counts out once it holds ``most_terms`` of them.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pd.DataFrame:
            made = [(*group, term.decode(), times, texts[term]) for group, (n, texts) in held.items() for term, times in n.items()]
            made += [(*group, "", 0, 0) for group in held]
            held.clear()
            return pd.DataFrame(made, columns=["lang", "source", "term", "n", "docs"])

        for part in parts:
            for lang, source, text in zip(part["lang"], part["source"], part["text"], strict=True):
                n, texts = held.setdefault((lang, source), (Counter(), Counter()))
                found = TERM.findall(text.encode().lower())
                n.update(found)
                texts.update(set(found))
            if sum(len(n) for n, _ in held.values()) > most_terms:
                yield rows()
        yield rows()

    return docs.mapInPandas(count, "lang string, source string, term string, n bigint, docs bigint")


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``term``, ``in_lang`` (its occurrences) and ``sources`` (``source``, ``n``) of the terms in enough texts.

    The empty term of each language lists all its sources.
    """
    by_source = (
        counted(docs).repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    ).where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs")


def shares(n: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(10**9 * (n + 2) / (total + 2 * kept)), three decimal digits at a time to stay within 64 bits."""
    whole, rest, share = total + 2 * kept, n + 2, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_divergences(terms: DataFrame, groups: DataFrame, langs: DataFrame, slice_terms: int = 20_000, width: int = 64) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their divergence over all terms.

    A unit of work takes a slice of a language's terms and ``width`` of its sources, and
    compares these with all its sources, so neither a large language nor one with many
    sources is one task's.
    """
    own = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    slices = (F.col("kept") / slice_terms).cast("int") + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / width).alias("blocks")).join(langs, "lang").withColumn("slices", slices)
    sides = (
        groups.withColumn("place", own).join(sizes, "lang")
        .withColumn("slice", numbers(F.col("slices"))).withColumn("block", numbers(F.col("blocks")))
        .select("lang", "slice", "block", "source", "total", "kept", "place")
    )
    dealt = (
        terms.where("term != ''").join(sizes, "lang")
        .withColumn("slice", F.pmod(F.xxhash64("term"), F.col("slices")).cast("int")).withColumn("block", numbers(F.col("blocks")))
        .select("lang", "slice", "block", F.col("sources.source").alias("names"), F.col("sources.n").alias("counts"))
    )

    def compare(found: pd.DataFrame, side: pd.DataFrame) -> pd.DataFrame:
        side = side.sort_values("place", ignore_index=True)
        names, kept, block = side["source"].tolist(), int(side["kept"].iat[0]), int(side["block"].iat[0])
        at, mine = {name: i for i, name in enumerate(names)}, range(block * width, min((block + 1) * width, len(side)))
        sums = np.zeros((len(mine), len(names)), np.int64)
        step = max(1_000_000 // len(names), 1)
        for start in range(0, len(found), step):
            some = found[start : start + step]
            n = np.zeros((len(some), len(names)), np.int64)
            for row, sources, counts in zip(n, some["names"], some["counts"], strict=True):
                row[[at[s] for s in sources]] = counts
            p = shares(n, side["total"].to_numpy(), kept)
            for i, source in enumerate(mine):
                sums[i] += divergence(p[:, source, None], p).sum(axis=0)
        made = [(side["lang"].iat[0], names[a], names[b], int(sums[i, b])) for i, a in enumerate(mine) for b in range(len(names)) if a != b]
        return pd.DataFrame(made, columns=["lang", "source", "item", "value"])

    keys = ["lang", "slice", "block"]
    found = dealt.groupBy(*keys).cogroup(sides.groupBy(*keys)).applyInPandas(
        compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def undominated(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows of one source that fewer than ``k`` others dominate.

    A row dominates another if it has no smaller count in the source, no larger one in the
    language and an earlier term. Then its divergence can't be smaller, and it ranks first.
    """
    rows = rows.sort_values(["n", "in_lang", "term"], ascending=[False, True, True], ignore_index=True)
    rows = rows.groupby(["n", "in_lang"], sort=False).head(k)
    in_lang, term = rows["in_lang"].to_numpy(), rows["term"].rank(method="first").to_numpy()
    # Whatever dominates a row stands before it; rows left out needn't be counted, as what dominates them does so too.
    held, size = np.empty((2, len(rows))), 0
    stays = np.zeros(len(rows), bool)
    for i in range(len(rows)):
        if ((held[0, :size] <= in_lang[i]) & (held[1, :size] < term[i])).sum() < k:
            held[:, size] = in_lang[i], term[i]
            stays[i], size = True, size + 1
    return rows[stays]


def skybands(counts: DataFrame, k: int, most_rows: int = 300_000) -> DataFrame:
    """The undominated rows of every source within each partition of ``counts``."""
    def reduced(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat([undominated(rows, k) for _, rows in pd.concat(held).groupby(["lang", "source"], sort=False)])

    def keep(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for part in parts:
            if len(part):
                held, size = [*held, part], size + len(part)
            if size > most_rows:
                held = [reduced(held)]
                size = len(held[0])
                if size > most_rows // 2:
                    yield held.pop()
                    size = 0
        if held:
            yield reduced(held)

    return counts.select("lang", "source", "term", "n", "in_lang").mapInPandas(keep, BAND)


def telling_terms(terms: DataFrame, groups: DataFrame, langs: DataFrame, k: int) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term) and ``value`` of each source's ``k`` most over-represented terms, at least."""
    counts = terms.where("term != ''").select("lang", "term", "in_lang", F.explode("sources").alias("s")).select(
        "lang", "s.source", "term", "s.n", "in_lang")
    bands = skybands(skybands(counts, k).repartition("lang", "source"), k)
    share = lambda n, total: F.expr(f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * kept)")
    return (
        bands.join(groups, ["lang", "source"]).join(langs, "lang")
        .withColumns({"p": share("n", "total"), "q": share("in_lang", "lang_total")}).where("p > q")
        .select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    )


def divergences(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_docs: int = 10, k: int = 10,
) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart.

    Terms are runs of letters (A-Z count as lower case) and of characters outside ASCII. A
    language keeps those in at least ``least_docs`` of its texts. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (largest value first, then by item in UTF-8):

    - ``pair``: every other source of the language and the divergence over all kept terms;
    - ``term``: the ``k`` kept terms of largest divergence among those with a larger share in
      the source than in the language.

    Each partition keeps only the terms that fewer than ``k`` others dominate; what is left
    is merged in the same way and ranked exactly. Nulls in any column count as empty strings,
    which are a language and a source of their own. Repeated rows count each time. A source
    without terms has pairs all the same, and an empty table gives no rows.
    """
    named = lambda name, column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
    texts = docs.select(named("lang", lang_col), named("source", source_col), named("text", text_col))
    terms = written(kept_terms(texts, least_docs), "terms")
    groups = written(
        terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total")), "groups")
    langs = terms.groupBy("lang").agg(F.count(F.when(F.col("term") != "", 1)).alias("kept"), F.sum("in_lang").alias("lang_total"))
    langs = written(langs, "languages")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, name: rows.select(
        "lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pair_divergences(terms, groups, langs), "pair").unionByName(
        ranked(telling_terms(terms, groups, langs, k), "term").where(F.col("rank") <= k))
