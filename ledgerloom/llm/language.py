"""Tells the language of whole texts: first its family, then the language within it.

Linear support vector machines over the shares of letter n-grams, one for each family against
the others, pick the family. Within a family, one machine for every two languages separates
them, and the language that wins most of its duels is taken.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.word_grams import Grams, fit_svm, fitting_sample, word_scores

UNKNOWN = "und"

# Families of languages that share a script and many n-grams, by language code.
# A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "celtic": ("br", "cy", "ga", "gd"),
}

GRAMS = Grams(shortest=1, longest=3, buckets=1 << 15, distinct_words=False)

# Labelled texts of each language that the model is fitted on, about.
TEXTS_PER_LANGUAGE = 400

# Shares of n-grams are small; machines are fitted on this many times their values.
SCALE = 30.0


class LanguageModel(NamedTuple):
    """Weights (n-gram buckets x outputs) and intercepts: first an output for each family,
    then one for each duel. A positive duel output speaks for its first language."""

    id: str
    families: list[list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def decide(self, outputs: np.ndarray) -> tuple[str, float]:
        """The language and, from 0 to 1, how sure the family and the closest duel are."""
        odds = np.exp(3 * (outputs[:len(self.families)] - outputs[:len(self.families)].max()))
        family = int(odds.argmax())
        score = float(odds[family] / odds.sum())
        wins, margins = defaultdict(int), defaultdict(dict)
        for (a, b), output in zip(self.duels, outputs[len(self.families):].tolist()):
            wins[a if output > 0 else b] += 1
            margins[a][b], margins[b][a] = output, -output
        members = self.families[family]
        best = max(members, key=lambda m: (wins[m], sum(margins[m].values())))
        closest = min(margins[best].values(), default=None)
        if closest is not None:
            score *= float(1 / (1 + np.exp(-np.clip(3 * closest, -50, 50))))
        return best, score


def fit_language_model(documents: DataFrame, text: str = "text", lang: str = "lang",
                       texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fits on about ``texts_per_language`` labelled texts of each language. Rows without a
    label or a text are left out; without any other rows there is no model."""
    features, labels = fitting_sample(documents, lang, text, GRAMS, texts_per_language)
    if not labels:
        return None
    features = [(k, n * (SCALE / max(n.sum(), 1.0))) for k, n in features]
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    grouped = defaultdict(list)
    for code in sorted(set(labels)):
        grouped[family_of.get(code, code)].append(code)
    families = list(grouped.values())
    duels = [pair for family in families for pair in combinations(family, 2)]

    def separate(ours: list[str], others: list[str]) -> tuple[np.ndarray, float]:
        rows = [i for i, code in enumerate(labels) if code in ours or code in others]
        return fit_svm([features[i] for i in rows], np.array([labels[i] in ours for i in rows]),
                       GRAMS.buckets, cost=1.0)

    outputs = [separate(f, [c for g in families if g is not f for c in g]) for f in families]
    outputs += [separate([a], [b]) for a, b in duels]
    return LanguageModel(uuid.uuid4().hex, families, duels,
                         SCALE * np.column_stack([weights for weights, _ in outputs]),
                         np.array([intercept for _, intercept in outputs]))


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct with the ``lang`` of each whole text and a ``score`` from 0 to 1.

    A null text, a text without letters, and any text where there is no model, is ``und``
    with score 0.
    """

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = word_scores(model.id, GRAMS, model.weights) if model else None

        for texts in batches:
            found = [(UNKNOWN, 0.0)] * len(texts)
            if scores is not None:
                sums, counts = scores.totals(list(texts))
                for i in np.flatnonzero(counts):
                    found[i] = model.decide(sums[i] / counts[i] + model.intercepts)
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(F.when(text.rlike(r"\p{L}"), text))
