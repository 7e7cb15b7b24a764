"""Toxicity scoring based on exact and fuzzy lexicon matches and the context of each match."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from staywatch.functions.parsing import named
from staywatch.llm.abuse_lexicon import LexiconHit, Lexicon, learn_lexicon
from staywatch.llm.frames import sample_per_label
from staywatch.llm.texts import TextKernel, annotate_documents, sanitize_text

# Sliding window size for the burst feature, which is not diluted by long stretches of clean text.
BURST_WINDOW_WORDS = 50

# The intercept (log odds with no hits), then the coefficients for total abuse, density and largest burst.
DEFAULT_COEFFICIENTS = (-4.0, 2.5, 8.0, 1.0)

# L2 regularization strength toward the default coefficients, as an equivalent number of examples.
PRIOR_STRENGTH = 0.5

_HITS_SCHEMA = "array<struct<term string, word string, position int, edits int, weight double, context double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic model over its hits. ``ToxicityModel(Lexicon(terms))`` works without training."""

    lexicon: Lexicon
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS


def fit_toxicity_model(
    examples: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 5_000,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the lexicon and coefficients on at most ``max_examples`` distinct, untruncated texts per label.

    Rows whose label is null or not 0 or 1 are dropped. If either class is missing, the model uses only ``known_terms``.
    """
    labelled_df = examples.select(
        named(label).try_cast("int").alias("label"), sanitize_text(text).alias("text")
    )
    sample_df = sample_per_label(labelled_df.filter("label IN (0, 1)"), max_examples)
    lexicon = learn_lexicon(sample_df, known_terms)

    def create_kernel() -> TextKernel:
        find_hits = lexicon.finder()
        return lambda texts: [
            (_extract_features(*find_hits(content)),) for content in texts
        ]

    features_df = annotate_documents(
        sample_df, "text", create_kernel, "features array<double>"
    )
    rows = sorted(features_df.select("features", "label").collect())
    if len({row["label"] for row in rows}) < 2:
        return ToxicityModel(lexicon)
    return ToxicityModel(lexicon, _fit_logistic_regression(*map(np.array, zip(*rows))))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the contributing ``toxic_hits``, computed from the full text only.

    Texts with no hits, including null and empty ones, get the model's base score, which is below 0.5.
    Identical texts get identical scores, and empty input produces empty output. A word that is equally
    close to two terms matches the earlier one.
    """

    def create_kernel() -> TextKernel:
        find_hits = model.lexicon.finder()

        def score_text(content: str) -> tuple[float, list[tuple]]:
            n_words, hits = find_hits(content)
            log_odds = math.fsum(
                coef * x
                for coef, x in zip(model.coefficients, _extract_features(n_words, hits))
            )
            return (1 + math.tanh(log_odds / 2)) / 2, [
                tuple(hit) for hit in hits if hit.weight
            ]

        return lambda texts: list(map(score_text, texts))

    return annotate_documents(
        docs, text, create_kernel, f"toxicity double, toxic_hits {_HITS_SCHEMA}"
    )


def _extract_features(n_words: int, hits: list[LexiconHit]) -> list[float]:
    """Return the feature vector: intercept term, total abuse, density and largest burst."""
    if not hits:
        return [1.0, 0.0, 0.0, 0.0]
    positions = np.array([hit.position for hit in hits])
    cum_weights = np.cumsum([0.0, *(hit.weight * hit.context for hit in hits)])
    max_burst = (
        cum_weights[np.searchsorted(positions, positions + BURST_WINDOW_WORDS)]
        - cum_weights[:-1]
    ).max()
    return [
        1.0,
        math.log1p(cum_weights[-1]),
        math.sqrt(cum_weights[-1] / n_words),
        math.log1p(max_burst),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Compute MAP coefficients under a Gaussian prior centred on the defaults, using damped Newton steps."""
    prior_mean = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior_mean.copy()
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - prior_mean
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    # Cap the intercept so a text with no hits is never classified as toxic, even if the lexicon has poor recall.
    coefficients[0] = min(coefficients[0], -1.0)
    return tuple(coefficients.tolist())
