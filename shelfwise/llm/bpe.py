"""Byte-level BPE with forced boundaries.

Two neighbouring bytes that stand next to each other inside no vocabulary token can never be
merged, so every text may be cut between them. The fragments are encoded on their own, which
keeps merging short and lets equal fragments be encoded once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies part a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


SPACED = regex.compile(r"\s ")
NEVER = np.iinfo(np.int64).max


def pieces(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The picked pieces of ``pool``, one after another."""
    size = sizes[picks]
    ends = np.cumsum(size)
    return pool[np.arange(size.sum()) + np.repeat(starts[picks] - ends + size, size)]


class ByteBpe:
    """Encodes and decodes with a vocabulary file of the tokenizers format.

    The file's truncation and padding are not applied. Its added tokens are recognised in a
    text and decoded again.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            made = json.load(file)
        letters, vocabulary = byte_letters(), made["model"]["vocab"]
        token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in made["added_tokens"]}
        token_bytes |= {i: token.encode() for token, i in self.added.items()}
        in_order = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.pool = np.frombuffer(b"".join(in_order), np.uint8)
        self.sizes = np.array([len(t) for t in in_order])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in made["model"]["merges"]]
        keys = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in pairs])
        self.rank_of, self.keys = np.argsort(keys), np.sort(keys)
        self.into = np.array([vocabulary[left + right] for left, right in pairs])
        self.inside = np.zeros((256, 256), bool)
        for token in in_order:
            self.inside[list(token[:-1]), list(token[1:])] = True
        every = np.arange(256)
        self.byte_ranks = np.where(self.inside, self.ranks(self.first[every][:, None], self.first[every]), NEVER)
        self.words = regex.compile(WORDS)
        self.added_space = any(" " in t for t in self.added)
        self.marks = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], NEVER)

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and each word's number of ids.

        The words are cut at every forced boundary. Then each fragment's pair of lowest rank
        is merged, in all fragments at once, until no fragment has a pair to merge.
        """
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        following = np.r_[raw[1:], raw[:1]]
        cut = ~self.inside[raw, following]  # after this byte
        cut[ends - 1] = True
        out = np.full(len(raw), -1)
        ids, at = self.first[raw], np.arange(len(raw))
        rank = np.where(cut, NEVER, self.byte_ranks[raw, following])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, cut[:-1]])
            size = np.diff(np.r_[starts, len(ids)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), size)
            open_ = lowest != NEVER
            out[at[~open_]] = ids[~open_]
            ids, at, cut, rank, lowest = (x[open_] for x in (ids, at, cut, rank, lowest))
            merge = rank == lowest
            index = np.arange(len(ids))
            merge &= (index - np.maximum.accumulate(np.where(merge, -1, index))) % 2 == 1  # of "aaa", the first pair
            left = np.flatnonzero(merge)
            ids[left] = self.into[rank[left]]
            cut[left] = cut[left + 1]
            stays = np.ones(len(ids), bool)
            stays[left + 1] = False
            ids, at, cut, rank, merge = (x[stays] for x in (ids, at, cut, rank, merge))
            new = np.flatnonzero(merge | np.r_[merge[1:], False])
            rank[new] = np.where(cut[new], NEVER, self.ranks(ids[new], ids[np.minimum(new + 1, len(ids) - 1)]))
        made = out >= 0
        return out[made], np.diff(np.r_[0, np.cumsum(made)[ends - 1]])

    def parts(self, text: str) -> list[str]:
        """The text's words and added tokens."""
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += [*self.words.findall(text[at : mark.start()]), mark[0]]
            at = mark.end()
        return found + self.words.findall(text[at:])

    def stretches(self, text: str) -> list[str]:
        """The text cut before spaces where one word always ends and another begins.

        A stretch is given without its space; the first, which has none, ends with one instead.
        """
        if self.added_space or SPACED.search(text):
            return [text + " "]
        stretches = text.split(" ")
        stretches[0] += " "
        return stretches

    def words_of(self, stretches: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words of all stretches, where those of each begin among them, and how many it has."""
        begin, number = np.zeros(len(stretches), int), np.zeros(len(stretches), int)
        joined = [i for i, s in enumerate(stretches) if s and not s[-1].isspace() and not self.marks.search(s)]
        words = self.words.findall("".join([f" {stretches[i]}" for i in joined]))
        ends = np.cumsum([len(stretches[i]) + 1 for i in joined])
        until = np.searchsorted(np.cumsum([len(w) for w in words]), ends, side="right")
        number[joined] = np.diff(until, prepend=0)
        begin[joined] = until - number[joined]
        for i in sorted(set(range(len(stretches))) - set(joined)):
            own = self.parts(stretches[i][:-1] if stretches[i].endswith(" ") else f" {stretches[i]}")
            begin[i], number[i] = len(words), len(own)
            words += own
        return words, begin, number

    def encode(self, texts: list[str], at_once: int = 50_000) -> list[np.ndarray]:
        """Each text's ids. Stretches and words that occur several times are encoded once."""
        stretches, words = {}, {}
        uses = [np.array([stretches.setdefault(s, len(stretches)) for s in self.stretches(t)], np.int32) for t in texts]
        held, begin, number = self.words_of(list(stretches))
        flat = np.array([words.setdefault(w, len(words)) for w in held], int)
        ids, sizes, distinct = [np.empty(0, np.int32)], [np.empty(0, int)], list(words)
        for i in range(0, len(distinct), at_once):
            made = self.merged([w.encode() for w in distinct[i : i + at_once]])
            ids.append(made[0].astype(np.int32))
            sizes.append(made[1])
        added = [(words[t], i) for t, i in self.added.items() if t in words]
        pool, size = np.concatenate([*ids, np.array([i for _, i in added], np.int32)]), np.concatenate(sizes)
        starts = np.cumsum(size) - size
        for n, (word, _) in enumerate(added):
            starts[word], size[word] = len(pool) - len(added) + n, 1
        return [pieces(pool, starts, size, pieces(flat, begin, number, u)) for u in uses]

    def decode(self, ids: np.ndarray) -> str:
        return pieces(self.pool, self.starts, self.sizes, ids).tobytes().decode("utf-8", "replace")


def encoded(bpe: ByteBpe, text: Column) -> Column:
    """The ids of each text. A null text has none, like an empty one."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(bpe.encode(texts.tolist()), dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decoded(bpe: ByteBpe, ids: Column) -> Column:
    """The text of each list of ids."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(bpe.decode)

    return decode(ids)
