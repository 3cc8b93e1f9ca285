"""Scores whole texts for toxicity with a linear model over letter n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio: how much more often toxic texts
have it than others. A linear support vector machine over the scaled features separates
the two, and a logistic curve turns its margin into a score.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.word_grams import Grams, fit_svm, fitting_sample, label_sample, word_scores

GRAMS = Grams(shortest=3, longest=5, buckets=1 << 18, distinct_words=True)

# Toxic texts, and as many others, that the model is fitted on, about.
TEXTS_PER_LABEL = 2_500


class ToxicityModel(NamedTuple):
    """Weights of n-gram buckets, and an intercept."""

    id: str
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(texts: DataFrame, text: str = "text", toxic: str = "toxic",
                       texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fits on about ``texts_per_label`` texts of each label, 0 or 1. Other labels and null
    texts are left out. If one label is missing, every text gets a score for the other; with no
    labels at all, every score is near 0."""
    rows = texts.filter(F.col(toxic).isin(0, 1))
    features, labels = fitting_sample(rows, toxic, text, GRAMS, texts_per_label)
    positive = np.array([label == 1 for label in labels], dtype=bool)
    if positive.all() or not positive.any():
        certain = 20.0 if labels and positive.all() else -20.0
        return ToxicityModel(uuid.uuid4().hex, np.zeros(GRAMS.buckets), certain)
    having = np.ones((2, GRAMS.buckets))
    for (places, _), is_toxic in zip(features, positive):
        having[int(is_toxic), places] += 1
    ratios = (np.log(having[1] / (1 + positive.sum())) - np.log(having[0] / (1 + (~positive).sum())))
    scaled = [(places, ratios[places] * counts) for places, counts in features]
    weights, intercept = fit_svm(scaled, positive, GRAMS.buckets, cost=0.01)
    return ToxicityModel(uuid.uuid4().hex, weights * ratios, intercept)


def sampled_labels(labels: DataFrame, doc_id: str = "doc_id", toxic: str = "toxic",
                   texts_per_label: int = TEXTS_PER_LABEL) -> DataFrame:
    """About ``texts_per_label`` rows of each label, 0 or 1, or all where there are fewer, picked by a hash of
    their id. It is small enough to broadcast, so that a model can be fitted without a join of all texts."""
    return label_sample(labels.filter(F.col(toxic).isin(0, 1)), toxic, F.col(doc_id), texts_per_label)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each whole text; from 0.5 on it is taken for toxic. A null or empty text gets the
    score of a text without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = word_scores(model.id, GRAMS, model.weights[:, None])
        for texts in batches:
            margins = scores.totals(list(texts))[0][:, 0]
            yield pd.Series(1 / (1 + np.exp(-np.clip(3 * (margins + model.intercept), -50, 50))))

    return score(text)
