"""Groups the spelling variants of a corpus' words around their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. A word's form is its most frequent near word, provided that it is at least
``DOMINANCE`` times as frequent; its root is the last of the forms that follow.

Near words are found with a bit-sliced position index: for every position and
letter, one bit per word of the vocabulary says whether the word has that letter
there. Reading a word letter by letter, a few word-parallel steps keep the sets of
all words that agree so far exactly, with one letter replaced, and with one letter
more, the latter by looking one position ahead.

Near words share their first or their second half, so the vocabulary is dealt by
halves, and every index covers a bounded part of it. Halves that more words share
than fit are worked through in blocks.

Null and empty words count for nothing. Equal words are counted together; equally
frequent near words are ranked by code point.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DOMINANCE = 2
PART_WORDS = 8192  # words of the vocabulary for every part that halves are dealt to
INDEX_WORDS = 4096
NEAR = "word string, n_near long, best_n long, best string"


def words_of(text: Column | str) -> Column:
    """The runs of Latin letters of a text column as a list, A-Z as a-z; null for null texts."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


class PositionIndex:
    """For every position and letter, a bit for each word that has this letter there."""

    def __init__(self, codes: np.ndarray, letters: int):
        n = len(codes)
        self.all = self._bits(np.ones((1, n), bool))[0]
        self.at = np.stack([self._bits(codes[:, i] == np.arange(letters)[:, None]) for i in range(codes.shape[1])])

    @staticmethod
    def _bits(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
        padded[:, :flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def near(self, words: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and an indexed one with one letter replaced or, where ``longer``, one letter more."""
        exact = np.repeat(self.all[None], len(words), axis=0)
        replaced, added = np.zeros_like(exact), np.zeros_like(exact)
        for i in range(words.shape[1]):
            here, ahead = self.at[i][words[:, i]], self.at[i + 1][words[:, i]]
            added = (added | exact) & ahead
            replaced = (replaced & here) | (exact & ~here)
            exact &= here
        more = self._bits(longer[None])[0]
        found = (replaced & ~more) | ((added | exact) & more)
        row, column = np.nonzero(found)
        bits = np.unpackbits(found[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        return row[hit], column[hit] * 64 + bit


def _near_words(key: tuple, table: pa.Table) -> pa.Table:
    """The near words of each word of one part, summed up: their number and the most frequent one.

    The part holds words of ``size`` letters and of one letter more. Pairs that share both halves
    count with the first.
    """
    size, second = key[0].as_py(), key[1].as_py()
    half, order = size // 2, np.argsort(np.array(table.column("word").to_pylist(), dtype=np.str_), kind="stable")
    table = table.take(pa.array(order))
    longer = table.column("n_letters").to_numpy() > size
    words = np.array(table.column("word").to_pylist(), dtype=f"<U{size + 1}")
    codes = words.view(np.uint32).reshape(-1, size + 1)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(-1, size + 1)
    codes[~longer, -1] = len(letters)  # no letter
    ends = np.where(longer[:, None], codes[:, size + 1 - half:], codes[:, size - half:size])
    short, pairs = np.flatnonzero(~longer), []
    for a in range(0, len(codes), INDEX_WORDS):
        index = PositionIndex(codes[a:a + INDEX_WORDS], len(letters))
        for b in range(0, len(short), INDEX_WORDS // 4):
            asked = short[b:b + INDEX_WORDS // 4]
            left, right = index.near(codes[asked, :size], longer[a:a + INDEX_WORDS])
            left, right = asked[left], right + a
            same = (codes[left, :half] == codes[right, :half]).all(axis=1)
            if second:
                same = ~same & (ends[left] == ends[right]).all(axis=1)
            pairs.append((left[same], right[same]))
    left, right = (np.concatenate([p[side] for p in pairs] or [np.zeros(0, np.int64)]) for side in (0, 1))
    back = longer[right]  # shorter words ask for both directions
    left, right = np.concatenate([left, right[back]]), np.concatenate([right, left[back]])
    n = table.column("n").to_numpy()
    ranked = np.lexsort((right, -n[right], left))
    word, first, count = np.unique(left[ranked], return_index=True, return_counts=True)
    best = right[ranked][first]
    return pa.table({"word": table.column("word").take(pa.array(word)), "n_near": pa.array(count, pa.int64()),
                     "best_n": pa.array(n[best], pa.int64()), "best": table.column("word").take(pa.array(best))})


def _roots(links: DataFrame) -> DataFrame:
    """For links from ``word`` to ``root``, the last word that each leads to. Steps double until none moves."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(links.join(further, "root", "left"), "spelling-roots")
        links = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 5, at_least: int = 3) -> DataFrame:
    """One row per distinct word with its form and root, from a table with one row per occurrence.

    Returns word, form (null if none), root (the word itself if it has no form), n (occurrences), n_near (near
    words) and form_n (the form's occurrences). Words of fewer than ``shortest`` letters (2 at least) or fewer than
    ``at_least`` occurrences are left out, also as forms.
    """
    if shortest < 2:
        raise ValueError("words of a single letter have no halves")
    counted = words.select(F.col(word).alias("word")).where(F.char_length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= at_least), "vocabulary")
    parts = max(1, math.ceil(vocabulary.count() / PART_WORDS))
    # A word is compared with those of its length and of one letter more, and with those of one letter less.
    sizes = vocabulary.withColumn("n_letters", F.char_length("word")).withColumn(
        "size", F.explode(F.array("n_letters", F.col("n_letters") - 1))).where(F.col("size") >= shortest)
    half = F.floor(F.col("size") / 2).cast("int")
    halves = F.posexplode(F.array(F.substring("word", F.lit(1), half), F.substring("word", -half, half)))
    dealt = sizes.select("*", halves.alias("second", "half")).withColumn("part", F.pmod(F.xxhash64("half"), F.lit(parts)))
    found = dealt.select("word", "n", "n_letters", "size", "second", "part").groupBy("size", "second", "part").applyInArrow(
        _near_words, NEAR)
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("b"))
    joined = vocabulary.join(near, "word", "left")
    usual = -F.col("b.rank") >= DOMINANCE * F.col("n")
    forms = stored(joined.select("word", F.when(usual, F.col("b.best")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(usual, -F.col("b.rank")).alias("form_n")), "spelling-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
