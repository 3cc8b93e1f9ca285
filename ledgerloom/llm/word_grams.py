"""Hashed letter n-grams of words: features for linear text models, and fast scoring.

A text's features are sums over its words, so a linear model scores a text by adding up a
score for each word. Workers remember the scores of words they have met.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")

# Words whose scores a Python worker remembers between groups of texts, and texts in a group.
REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 64


class Grams(NamedTuple):
    """Which n-grams to take: their lengths, the number of hash buckets, and whether a word
    that a text repeats counts once."""

    shortest: int
    longest: int
    buckets: int
    distinct_words: bool

    def words(self, text: str | None) -> list[str] | set[str]:
        words = WORDS.findall((text or "").lower())
        return set(words) if self.distinct_words else words

    def of(self, words: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all n-grams of ``words``, each with its word's place. A word's
        n-grams include the space on either side of it."""
        letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
        is_space = letters == 32
        owner = np.cumsum(is_space) - 1
        buckets, owners = [], []
        code = np.zeros(len(letters), np.uint64)
        for n in range(1, self.longest + 1):
            # The n-gram at each place, from the shorter one there and the letter after it.
            code = code[:len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1:]
            if n >= self.shortest:
                mixed = (code ^ code >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
                inside = np.ones(len(code), bool)
                for i in range(1, n - 1):
                    inside &= ~is_space[i:i + len(code)]
                if n == 1:
                    inside = ~is_space
                buckets.append((mixed[inside] >> np.uint64(33)) % np.uint64(self.buckets))
                owners.append(owner[:len(code)][inside])
        return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def label_sample(rows: DataFrame, label: str, key: Column, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` of the rows of each label, or all where there are fewer. The same rows are
    picked whenever they are read, by a hash of ``key``."""
    wanted = F.lit(0.0)
    for value, n in rows.groupBy(label).count().collect():
        wanted = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, rows_per_label / n))).otherwise(wanted)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) / F.lit(float(1 << 20)) < wanted)


def fitting_sample(rows: DataFrame, label: str, text: str, grams: Grams,
                   texts_per_label: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list]:
    """The n-grams (buckets, counts) and labels of about ``texts_per_label`` rows of each
    label, or of all rows where there are fewer. Rows without text or label are left out.

    Rows are picked by a hash of their text, so the same rows are picked whenever they are
    read. Only this bounded sample's counts reach the driver.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()

    @F.pandas_udf("struct<buckets:binary,counts:binary>")
    def count(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(grams.of(grams.words(t))[0], return_counts=True) for t in texts]
        return pd.DataFrame([(k.astype(np.int32).tobytes(), n.astype(np.float32).tobytes()) for k, n in found],
                            columns=["buckets", "counts"])

    sample = label_sample(rows, "label", F.col("text"), texts_per_label).select("label", count("text").alias("grams")).collect()
    sample.sort(key=lambda r: (r["label"], r["grams"]["buckets"]))
    return ([(np.frombuffer(r["grams"]["buckets"], np.int32),
              np.frombuffer(r["grams"]["counts"], np.float32)) for r in sample],
            [r["label"] for r in sample])


def fit_svm(features: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, buckets: int,
            cost: float, epochs: int = 8) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss,
    fitted by dual coordinate descent: one text after another gets its best multiplier."""
    weights, intercept = np.zeros(buckets), 0.0
    signs = np.where(positive, 1.0, -1.0)
    multipliers = np.zeros(len(features))
    curvature = [float(values @ values) + 1 + 0.5 / cost for _, values in features]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            places, values = features[i]
            slope = (signs[i] * (weights[places] @ values + intercept) - 1
                     + multipliers[i] * 0.5 / cost)
            better = max(multipliers[i] - slope / curvature[i], 0.0)
            move = (better - multipliers[i]) * signs[i]
            if move:
                weights[places] += move * values
                intercept += move
                multipliers[i] = better
    return weights, intercept


class WordScores(dict):
    """Adds up rows of ``weights`` (buckets x outputs) over the n-grams of texts' words. As a
    dict, it gives the place of a remembered word in ``rows``."""

    def __init__(self, grams: Grams, weights: np.ndarray):
        super().__init__()
        self.grams = grams
        self.weights = np.column_stack([weights, np.ones(len(weights))])
        self.rows = np.zeros((0, self.weights.shape[1]))

    def learn(self, words: Collection[str]) -> None:
        buckets, owners = self.grams.of(words)
        rows = np.column_stack([np.bincount(owners, column[buckets], len(words))
                                for column in self.weights.T])
        start = len(self)
        if start + len(words) > len(self.rows):
            larger = np.zeros((2 * (start + len(words)), rows.shape[1]))
            larger[:start] = self.rows[:start]
            self.rows = larger
        self.rows[start:start + len(words)] = rows
        self.update(zip(words, range(start, start + len(words))))

    def totals(self, texts: Collection[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the outputs' sums and the number of n-grams."""
        out = np.zeros((len(texts), self.weights.shape[1]))
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            words = [self.grams.words(t) for t in texts[start:start + TEXTS_AT_ONCE]]
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            unknown = [w for w in set().union(*words) if w not in self]
            if unknown:
                self.learn(unknown)
            for i, own in enumerate(words, start):
                if own:
                    places = np.fromiter(map(self.__getitem__, own), np.int64, len(own))
                    out[i] = self.rows[places].sum(axis=0)
        return out[:, :-1], out[:, -1]


_SCORES: dict[str, WordScores] = {}


def word_scores(model_id: str, grams: Grams, weights: np.ndarray) -> WordScores:
    """This worker's word scores for a model; they outlive the task that made them."""
    if model_id not in _SCORES:
        _SCORES.clear()
        _SCORES[model_id] = WordScores(grams, weights)
    return _SCORES[model_id]
