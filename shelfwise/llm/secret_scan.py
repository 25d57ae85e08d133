"""Secrets in texts: known formats, and random-looking strings found by two character models.

Everything here is a column expression or an aggregate, so texts stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: What the character models judge: long unbroken strings of the characters that keys use.
STRING = r"[A-Za-z0-9+/_=-]{16,}"
#: Ordinary identifiers, paths, dates and numbers to learn from: words and numbers, joined by signs.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{8})(?:[A-Za-z]++[0-9]{0,4}+|[0-9]++)(?:[+/_=-]++(?:[A-Za-z]++[0-9]{0,4}+|[0-9]++))*+(?![A-Za-z0-9+/_=-])"
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:int,kind:int,end:int>"
#: Characters 0x21 to 0x7E and one number for all others.
LETTERS = 95


def pieces(text: Column, pattern: str) -> Column:
    """The text before each of the pattern's successive matches (``gap``) and the match (``hit``)."""
    # Naming the text in an array of one computes it once.
    return F.transform(F.array(text), lambda t: F.zip_with(
        F.split(t, pattern, -1), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))))[0]


def located(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column], block: int = 128) -> Column:
    """Spans of the pattern's successive matches that ``keep`` accepts, counted in characters.

    Positions are summed block by block, since an array that grows is copied at each step.
    """
    size = lambda piece: F.length(piece.gap) + F.coalesce(F.length(piece.hit), F.lit(0))

    def spans(part: Column) -> Column:
        def step(found: Column, piece: Column) -> Column:
            end = found.at + size(piece)
            span = F.struct((end - F.length(piece.hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            kept = F.when(keep(piece.hit), F.concat(found.spans, F.array(span))).otherwise(found.spans)
            return F.struct(end.alias("at"), kept.alias("spans"))

        nothing = F.struct(part.at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(part.pieces, nothing, step, lambda found: found.spans)

    def in_blocks(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_), F.lit(block))
        sizes = F.transform(starts, lambda at: F.aggregate(F.slice(all_, at, block), F.lit(0), lambda sum_, piece: sum_ + size(piece)))
        before = F.aggregate(sizes, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        parts = F.zip_with(starts, F.slice(before, 1, F.size(starts)), lambda at, sum_: F.struct(
            sum_.alias("at"), F.slice(all_, at, block).alias("pieces")))
        return F.flatten(F.transform(parts, spans))

    return F.transform(F.array(pieces(text, pattern)), in_blocks)[0]


def blanked(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """The text with spaces in place of the matches that ``keep`` accepts."""
    return F.array_join(F.transform(pieces(text, pattern), lambda piece: F.concat(
        piece.gap, F.when(keep(piece.hit), F.repeat(F.lit(" "), F.length(piece.hit))).otherwise(F.coalesce(piece.hit, F.lit(""))))), "")


def transitions(string: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    codes = F.transform(F.split(string, ""), lambda c: F.when(F.ascii(c).between(0x21, 0x7E), F.ascii(c) - 0x21).otherwise(LETTERS - 1))
    return F.zip_with(F.slice(codes, 1, F.length(string) - 1), F.slice(codes, 2, F.length(string) - 1), lambda a, b: a * LETTERS + b)


def samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled strings from the texts: ``random`` for values of known secrets, else ordinary words."""
    text = F.col(text_col)
    every = lambda pattern, group, random: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s: F.struct(s.alias("string"), F.lit(random).alias("random")))
    known = F.filter(every(ASSIGNED, 2, True), lambda s: F.length(s.string) >= 12)
    return docs.select(F.explode(F.concat(known, every(ACCESS_KEY, 0, True), every(HEX, 0, True), every(ORDINARY, 0, False))).alias("s")).select("s.*")


def ordinary_numbers(spark: SparkSession, days: int = 10_000) -> DataFrame:
    """Labelled samples of what texts seldom hold enough of: dates, spans of them, numbered names and rules."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    number, word = F.lpad(F.col("id").cast("string"), 7, "0"), F.get(F.array(*map(F.lit, ("order", "version", "item", "release", "page"))), F.col("id") % 5)
    iso = F.date_format(day, "yyyy-MM-dd")
    made = F.array(
        iso, F.date_format(day, "yyyy/MM/dd"), F.concat_ws("/", iso, F.date_add(day, 30)), F.concat_ws("-", word, F.year(day), number),
        F.concat_ws("_", word, F.date_format(day, "yyyyMMdd"), F.col("id") % 100), F.repeat(F.get(F.array(*map(F.lit, "=-_+/")), F.col("id") % 5), F.lit(40)))
    return spark.range(days).select(F.explode(made).alias("string"), F.lit(False).alias("random"))


def train(labelled: DataFrame, prior: float = 10.0) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters.

    Two first-order Markov models are counted over all of ``labelled`` (``string``,
    ``random``). Where a letter was seen seldom, what follows it is guessed from how common
    each letter is, with the weight of ``prior`` sightings. The result has a fixed size.
    """
    counts = (
        labelled.groupBy("string", "random").agg(F.count("*").alias("n"))
        .select("random", "n", F.explode(transitions(F.col("string"))).alias("pair"))
        .groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    )
    models = []
    for random in (True, False):
        pairs = np.zeros((LETTERS, LETTERS))
        for row in counts:
            if row.random == random:
                pairs[divmod(row.pair, LETTERS)] = row.n
        letter = (pairs.sum(axis=0) + 1) / (pairs.sum() + LETTERS)
        models.append((pairs + prior * letter) / (pairs.sum(axis=1, keepdims=True) + prior))
    return np.log(models[0] / models[1]).ravel().tolist()


def secrets(text: Column, ratios: list[float], threshold: float = 12.0) -> Column:
    """The spans of all secrets in a text, by start and then kind (positions in ``KINDS``).

    Besides the known formats it finds strings of 16 or more characters that are at least
    ``exp(threshold)`` times as likely under the model of random strings as under that of
    ordinary ones, outside the spans of known formats. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    weights = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    ratio = lambda s: F.aggregate(transitions(s), F.lit(0.0), lambda sum_, pair: sum_ + F.get(weights, pair))
    formats = (
        (ASSIGNED, lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 12),
        (ACCESS_KEY, lambda hit: hit.isNotNull()), (HEX, lambda hit: hit.isNotNull()))
    rest = text
    for pattern, keep in formats:
        rest = blanked(rest, pattern, keep)
    # Most texts hold no secret of a known format and are searched as they are.
    known = F.concat(*[located(text, pattern, kind, keep) for kind, (pattern, keep) in enumerate(formats)])
    return F.transform(F.array(known), lambda found: F.array_sort(F.concat(found, located(
        F.when(F.size(found) == 0, text).otherwise(rest), STRING, len(formats), lambda hit: ratio(hit) >= threshold))))[0]


def described(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
