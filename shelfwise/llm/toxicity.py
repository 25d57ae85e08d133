"""Toxicity by a support vector machine over a subsequence string kernel with Nystroem landmarks.

Two words are similar if they share subsequences of three characters; each gap within one
costs a factor. So ``id.iot`` is close to ``idiot``. Letters that stand alone one after another,
as in ``i d i o t`` or ``i..d..i..o..t``, are read as a word too. Landmark words span the space in which
the machine is trained; its weights are then folded into one weight for each subsequence,
which scores long texts quickly. A text is as toxic as its most toxic words, taken together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import discarded, written

LETTERS = 64
DECAY = 0.6
#: How far the third character of a subsequence may lie from its first; beyond, the factor is below 0.004.
SPAN = 12
#: So many different words, the most toxic ones, decide on a text: one alone may look like an insult by chance.
WITNESSES = 2
#: Three or more letters with something else than letters between all of them.
SPELLED = re.compile(r"(?<![^\W\d_])[^\W\d_](?:[\W\d_]++[^\W\d_](?![^\W\d_])){2,}+")
APART = re.compile(r"[\W\d_]+")
#: Small letters a-z are 1 to 26 and white space is 0; the others share what is left.
CODES = np.arange(0x10000) % 37 + 27
CODES[0x61:0x7B] = np.arange(1, 27)
CODES[[*range(9, 14), 0x20, 0x85, 0xA0, 0x2028, 0x2029, 0x3000]] = 0


def codes(text: str) -> np.ndarray:
    """A number for each character of the text in lower case, with white space at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    return CODES[np.minimum(points, 0xFFFF)]


def with_spelled_words(text: str) -> str:
    """The text, followed by the words that it spells letter by letter."""
    return " ".join([text, *(APART.sub("", m[0]) for m in SPELLED.finditer(text))])


def subsequences(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: where in the text it fits inside one word, what is there, and its factor.

    The white space before and after a word belongs to it, so beginnings and ends count.
    """
    ends = np.append(np.flatnonzero(text == 0), len(text))
    room = ends[np.searchsorted(ends, np.arange(len(text)), side="right").clip(max=len(ends) - 1)] - np.arange(len(text))
    room[room + np.arange(len(text)) >= len(text)] = 0
    at = np.arange(len(text))
    for b in range(2, SPAN + 1):
        at = at[room[at] >= b]
        if not len(at):
            break
        ends = text[at] * LETTERS**2 + text[at + b]
        for a in range(1, b):
            yield at, ends + text[at + a] * LETTERS, DECAY ** (b - 2)


def norms(sizes: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector if no subsequence occurs in it twice."""
    return np.sqrt(sum(np.maximum(sizes + 2 - b, 0) * (b - 1) * DECAY ** (2 * (b - 2)) for b in range(2, SPAN + 1)).clip(min=1e-9))


def features(words: list[str], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences (``among``, or all that occur) and each word's normalised weight for them."""
    text = codes(" ".join(words))
    spaces = np.flatnonzero(text == 0)
    found = [(np.searchsorted(spaces, at, side="right") - 1, what, factor) for at, what, factor in subsequences(text)]
    among = np.unique(np.concatenate([what for _, what, _ in found])) if among is None else among
    made = np.zeros((len(words), len(among)), np.float32)
    for word, what, factor in found:
        at = np.searchsorted(among, what).clip(max=len(among) - 1)
        known = among[at] == what
        np.add.at(made, (word[known], at[known]), factor)
    return among, made / norms(np.diff(spaces) - 1)[:, None]


@dataclass
class Model:
    """``weights`` of subsequences and ``bias`` give a word's margin; ``slope`` and ``offset`` a text's score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def of_words(self, words: list[str]) -> np.ndarray:
        """The margin of each word."""
        text = codes(" ".join(words))
        at_each = np.zeros(len(text))
        for at, what, factor in subsequences(text):
            at_each[at] += factor * self.weights[what]
        spaces = np.flatnonzero(text == 0)
        return np.add.reduceat(at_each, spaces[:-1]) / norms(np.diff(spaces) - 1) + self.bias

    def margins(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each text, the mean margin of its most toxic words; for each that is missing, -1.

        A word that many of the texts hold is looked at once.
        """
        known, made = {}, np.full((len(texts), WITNESSES), -1.0)
        for start in range(0, len(texts), 500):
            held = [set(with_spelled_words(t or "").lower().split()) for t in texts[start : start + 500]]
            new = list(set().union(*held) - known.keys())
            for at in range(0, len(new), 2000):
                known.update(zip(new[at : at + 2000], self.of_words(new[at : at + 2000]).tolist()))
            for row, words in enumerate(held, start):
                best = np.sort(np.fromiter(map(known.__getitem__, words), float, len(words)))[-WITNESSES:]
                made[row, : len(best)] = best
        return made.mean(axis=1)

    def margin(self, text: str | None) -> float:
        return float(self.margins([text])[0])

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def support_vectors(examples: DataFrame, size: int, cost: float, rounds: int = 30) -> np.ndarray:
    """Weights and, last, bias of a linear machine with squared hinge loss, by Newton's method.

    Each row of ``examples`` is a ``vector`` of ``size`` half-precision numbers and counts
    ``toxic`` times as an example of one side and ``clean`` times of the other. Every step
    reads all rows; tasks return sums only, whose size depends on ``size`` alone.
    """
    def sums(parts: Iterator[pd.DataFrame], w: np.ndarray) -> Iterator[pd.DataFrame]:
        curve, pull = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
        for part in parts:
            x = np.frombuffer(b"".join(part["vector"]), np.float16).reshape(len(part), size)
            a = np.column_stack([x, np.ones(len(x))]).astype(float)
            margin = a @ w
            up, down = cost * part["toxic"].to_numpy() * (margin < 1), cost * part["clean"].to_numpy() * (margin > -1)
            curve += (a * (up + down)[:, None]).T @ a
            pull += a.T @ (up - down)
        yield pd.DataFrame({"curve": [curve.tobytes()], "pull": [pull.tobytes()]})

    w, ridge = np.zeros(size + 1), np.eye(size + 1)
    ridge[-1, -1] = 1e-6
    few = examples.coalesce(32)
    for done in range(rounds):
        parts = few.mapInPandas(lambda rows, w=w: sums(rows, w), "curve binary, pull binary").collect()
        curve = sum((np.frombuffer(p.curve).reshape(ridge.shape) for p in parts), ridge)
        step = np.linalg.solve(curve, sum(np.frombuffer(p.pull) for p in parts)) - w
        w = w + step * (1.0 if done < 15 else 0.5)
        if np.abs(step).max() < 1e-4:
            break
    return w


def logistic(x: np.ndarray, toxic: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the probability by ``x`` that a text is toxic; each ``x`` counts ``n`` times, ``toxic`` of them as such."""
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (n * (p * (1 - p) + 1e-6))[:, None]).T @ a + np.eye(2) * 1e-3, a.T @ (toxic - n * p) - w * 1e-3)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def margins(texts: DataFrame, model: Model, schema: str) -> DataFrame:
    """The columns of ``texts`` but ``text``, and ``margin``."""
    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.drop(columns="text").assign(margin=model.margins(part["text"].tolist()))

    return texts.mapInPandas(score, schema)


def train(labelled: DataFrame, most_texts: int = 5_000, landmarks: int = 256, cost: float = 1.0) -> Model:
    """Learns from labelled sentences or texts (``text``, ``label`` 0 or 1).

    Of more than ``most_texts`` different texts, about so many are used, chosen by a hash. Each
    counts as often as it is labelled. All their words of 2 to 60 characters are examples: of
    toxicity, as often as toxic texts hold them, if these are more than four times as many as the
    clean ones; and of clean words, as often as clean texts hold them. Half the landmarks are
    words that toxic texts alone hold, half are frequent words of the others. How toxic words
    make a toxic text is then learnt from whole texts. Rows without text or label are left out.
    With one label only, every score is that label's share.
    """
    with discarded(labelled.sparkSession):
        chosen = labelled.where("text is not null and label is not null").select("text", F.col("label").cast("int").alias("label"))
        share = most_texts / max(chosen.select(F.xxhash64("text")).distinct().count(), 1)
        if share < 1:
            chosen = chosen.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        chosen = written(chosen.groupBy("text").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")), "labelled")
        toxic, n = chosen.agg(F.sum("toxic"), F.sum("n")).first()
        if not toxic or toxic == n:
            return Model(np.zeros(LETTERS**3), 0.0, 0.0, 30.0 if toxic else -30.0)
        model = word_machine(chosen, max(1.0, toxic / (n - toxic)), landmarks, cost)
        seen = margins(chosen, model, "toxic bigint, n bigint, margin double").toPandas()
    model.slope, model.offset = logistic(seen["margin"].to_numpy(), seen["toxic"].to_numpy(float), seen["n"].to_numpy(float))
    return model


def word_machine(texts: DataFrame, odds: float, landmarks: int, cost: float) -> Model:
    """The machine that tells toxic words from others, by how many texts (``n``, ``toxic`` of them so) hold each.

    Where toxic texts are the majority, ``odds`` to one, they must hold a toxic word so much more often.
    """
    words = written(
        texts.select("toxic", "n", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
        .where(F.length("word").between(2, 60)).groupBy("word")
        .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum(F.col("n") - F.col("toxic")).cast("double").alias("clean")), "words")
    tells = F.col("toxic") / (F.col("clean") + 1) / odds
    telling = words.where("toxic >= 2").orderBy(tells.desc(), "word").limit(landmarks // 2)
    frequent = words.orderBy(F.desc("clean"), "word").limit(landmarks // 2)
    among, basis = features(sorted({row.word for row in telling.union(frequent).collect()}))
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    good = values > 1e-3
    project = basis.T @ (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)

    def placed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 1000):
                rows = part.iloc[at : at + 1000]
                x = (features(rows["word"].tolist(), among)[1] @ project).astype(np.float16)
                yield rows[["toxic", "clean"]].assign(vector=[v.tobytes() for v in x])

    examples = words.withColumn("toxic", F.when(tells > 4, F.col("toxic")).otherwise(0.0)).where("toxic > 0 or clean > 0")
    spread = examples.repartition(texts.sparkSession.sparkContext.defaultParallelism, "word")
    w = support_vectors(written(spread.mapInPandas(placed, "toxic double, clean double, vector binary"), "vectors"), int(good.sum()), cost)
    model = Model(np.zeros(LETTERS**3), float(w[-1]))
    model.weights[among] = project @ w[:-1]
    return model


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: more likely toxic) of every row.

    The whole text counts: its most toxic words, wherever they are, decide. Null and empty texts
    are scored like a text without words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    made = margins(texts, model, f"id {kind}, margin double")
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), model.slope * F.col("margin") + model.offset))))
    return made.select(F.col("id").alias(id_col), score.alias("score"))
