"""Personal data in texts: identifiers of known forms, and the terms that give them away.

An identifier such as an email address is protected. A term that is in the texts with one
identifier again and again, and seldom in others, reveals it even when the identifier is
removed. How strongly is estimated from the whole corpus: the term's pointwise mutual
information with the identifier, as a share of all the information that the identifier carries.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import row_key, written

KINDS = ("email", "ip", "card", "phone", "revealing")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"\w{3,}")
#: The same words for Spark's regular expressions.
SQL_WORD = r"[\p{L}\p{N}_]{3,}"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left. What may stand before an @ is looked for backwards from it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a position in ``KINDS``) and end of every identifier, in this order."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def outside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words of the text that overlap none of the sorted spans."""
    at = reached = 0
    for word in WORD.finditer(text):
        while at < len(spans) and spans[at][0] < word.end():
            reached = max(reached, spans[at][2])
            at += 1
        if word.start() >= reached:
            yield word


def context(text: str, spans: list[tuple[int, int, int]], reach: int) -> tuple[list[str], list[str], list[str]]:
    """The distinct identifiers, the terms within ``reach`` characters of them, and all distinct terms."""
    if not spans:
        return [], [], []
    words = list(outside(text, spans))
    terms, starts, ends = [w[0].lower() for w in words], [w.start() for w in words], [w.end() for w in words]
    near = [t for start, _, end in spans for t in terms[bisect_left(starts, start - reach) : bisect_right(ends, end + reach)]]
    return sorted({text[start:end].lower() for start, _, end in spans}), near, sorted(set(terms))


SPANS = "array<struct<start:int,kind:int,end:int>>"


def scanned(docs: DataFrame, id_col: str, text_col: str, reach: int) -> DataFrame:
    """``row``, the id, ``known`` (spans of identifiers) and, if there are any, ``identifiers``, ``surroundings`` and ``terms``."""
    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            known = [identifiers(t or "") for t in part["text"]]
            found = [context(t, k, reach) for t, k in zip(part["text"], known, strict=True)]
            yield part.drop(columns="text").assign(
                known=known, identifiers=[f[0] for f in found], near=[f[1] for f in found], terms=[f[2] for f in found])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = rows.mapInPandas(scan, f"row binary, id {kind}, known {SPANS}, identifiers array<string>, near array<string>, terms array<string>")
    return made.withColumn("near", F.xxhash64("near")).withColumnRenamed("near", "surroundings")


def all_terms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` and ``term`` for each distinct term of each text."""
    words = F.regexp_extract_all(F.col(text_col), F.lit(SQL_WORD), F.lit(0))
    held = docs.select(row_key(id_col, text_col).alias("row"), F.array_distinct(F.transform(words, F.lower)).alias("terms"))
    return held.select("row", F.explode("terms").alias("term"))


def revealing(found: DataFrame, terms: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Each ``term`` that discloses some identifier beyond the threshold.

    Texts are counted, so it does not matter how often or where in a text a term stands.
    ``support`` is how many different surroundings of the identifier must go with the term, so
    copies of one text are no evidence. Nor is a term whose texts may all hold a frequent
    identifier by chance.
    """
    held = found.where(F.size("identifiers") > 0).select("row", "surroundings", "terms", F.explode("identifiers").alias("identifier"))
    whole = (
        held.groupBy("identifier", "surroundings").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row") % (1 << 31)).alias("rows"), F.bit_xor(F.xxhash64("row")).alias("mix"))
        .groupBy("identifier").agg(F.sum("n").alias("holders"), F.count("*").alias("seen"), F.sum("rows").alias("rows"), F.bit_xor("mix").alias("mix"))
        .where(F.col("seen") >= support)
        # Identifiers that the same texts hold go with the same terms: one stands for all.
        .groupBy("holders", "rows", "mix").agg(F.min("identifier").alias("identifier")).select("identifier", "holders")
    )
    whole = written(whole, "identifiers")
    together = (
        held.join(whole, "identifier").select("identifier", "holders", "surroundings", F.explode("terms").alias("term"))
        .groupBy("identifier", "holders", "term", "surroundings").agg(F.count("*").alias("n"))
        .groupBy("identifier", "holders", "term").agg(F.sum("n").alias("together"), F.count("*").alias("seen"))
        .where(F.col("seen") >= support)
    )
    texts = F.lit(max(found.count(), 1))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"))
    known = F.log(texts / F.col("holders"))
    left = F.log(F.greatest(F.col("n"), F.col("together")) / F.col("together"))
    return together.join(counts, "term").where(
        (known > 0) & (left <= (1 - disclosure) * known) & (F.col("together") * known > F.log(texts))).select("term").distinct()


def places(docs: DataFrame, hits: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` and ``more``, where the text holds the row's ``terms`` outside its identifiers."""
    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sought = [set(t) for t in part["terms"]]
            more = [[(w.start(), 4, w.end()) for w in outside(t, identifiers(t)) if w[0].lower() in s] for t, s in zip(part["text"], sought, strict=True)]
            yield pd.DataFrame({"row": part["row"], "more": more})

    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    return texts.join(hits, "row").mapInPandas(find, f"row binary, more {SPANS}").dropDuplicates(["row"])


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 40, disclosure: float = 0.95, support: int = 3,
) -> DataFrame:
    """Spans to remove from each text: its identifiers, and every term that reveals one of the corpus.

    A revealing term is removed wherever it stands, also from texts without the identifier.

    Returns ``row`` (a key of the row's id and text), the id and ``spans``, by start and then
    kind, one row for each input row. Null and empty texts have no spans. Repeated rows get
    the same spans. An identifier that very many texts hold is only counted, never gathered.
    """
    found = written(scanned(docs, id_col, text_col, reach), "personal")
    terms = all_terms(docs, id_col, text_col)
    telling = written(revealing(found, terms, disclosure, support), "revealing")
    hits = written(terms.join(telling, "term").groupBy("row").agg(F.collect_set("term").alias("terms")), "hits")
    more = places(docs, hits, id_col, text_col)
    spans = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(more, "row", "left").select("row", F.col("id").alias(id_col), spans.alias("spans"))


def redacted(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of ``found`` replaced by its kind in brackets; overlapping ones by the first."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        made = []
        for text, marks in zip(texts, spans, strict=True):
            parts, at = [], 0
            for mark in marks if marks is not None else ():
                if mark["start"] >= at:
                    parts += [text[at : mark["start"]], f"[{KINDS[mark['kind']]}]"]
                at = max(at, mark["end"])
            made.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(made, dtype=object)

    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("held"), row_key(id_col, text_col).alias("row"))
    marked = found.where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    both = held.join(marked, "row", "left")
    text: Column = F.col(f"held.{text_col}")
    return both.select(*[
        F.when(F.col("spans").isNull(), text).otherwise(clean(text, F.col("spans"))).alias(c) if c == text_col else F.col(f"held.`{c}`")
        for c in docs.columns])
