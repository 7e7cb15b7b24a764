"""Language identification using a string kernel.

The blended-spectrum presence kernel of two texts counts their shared character n-grams, up to a
maximum length. One-vs-rest kernel ridge regression is solved in the span of a small set of landmark
texts (the Nystrom method), so neither fitting nor scoring materializes the full kernel matrix of
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.parsing import named
from staywatch.llm.arrays import distinct
from staywatch.llm.frames import sample_per_label
from staywatch.llm.texts import (
    BREAK,
    TextKernel,
    annotate_documents,
    fold,
    folding_table,
    chunk_texts,
    sanitize_text,
    sliding_windows,
)
from staywatch.models.batches import (
    PARTIAL_SCHEMA,
    tree_sum,
    to_partial_sums_batch,
    broadcast_value,
)
from staywatch.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Width of an n-gram hash. The remaining bits of a 32-bit key hold the text's index within its chunk.
NGRAM_HASH_BITS = 22

# Softmax scale. Regression targets are 0 and 1, so a margin of 0.5 maps to odds of about 150 to 1.
CONFIDENCE_SCALE = 10.0

# Maximum number of fit tasks, since each one returns a landmark-by-landmark matrix.
NUM_FIT_TASKS = 16

# Odd constants with well-mixed bits, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SCRAMBLER = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class CharNgramFeaturizer:
    """Extracts lowercase n-grams of up to ``longest`` characters, collapsing non-letters to a single space."""

    longest: int
    table: np.ndarray

    def grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes, concatenated in order, and the count per text."""
        codes, starts, _ = fold(texts, self.table, gap=1)
        text_prefixes = np.arange(len(texts), dtype=np.uint32) << np.uint32(
            NGRAM_HASH_BITS
        )
        char_prefixes = np.repeat(text_prefixes, np.diff(starts, append=len(codes)))
        keys = np.zeros(0, np.uint32)
        for window in sliding_windows(len(codes), self.longest):
            keys = distinct(
                np.concatenate(
                    [keys, *self._keys(codes[window], char_prefixes[window])]
                )
            )
        ngram_counts = np.diff(np.searchsorted(keys, text_prefixes), append=len(keys))
        return (keys & np.uint32((1 << NGRAM_HASH_BITS) - 1)).astype(
            np.int64
        ), ngram_counts

    def _keys(
        self, codes: np.ndarray, char_prefixes: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = np.zeros_like(codes)
        is_valid = np.ones(len(codes), bool)
        for shift in range(min(self.longest, len(codes))):
            tail = codes[shift:]
            hashes = (hashes[: len(tail)] + tail) * _MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            is_valid = is_valid[: len(tail)] & (tail != BREAK)
            yield (
                char_prefixes[: len(tail)]
                | (hashes * _SCRAMBLER) >> np.uint32(32 - NGRAM_HASH_BITS)
            )[is_valid]


class _Projection:
    """Multiplies L2-normalized n-gram presence vectors by a matrix with one row per vocabulary n-gram."""

    def __init__(
        self,
        featurizer: CharNgramFeaturizer,
        vocabulary: np.ndarray,
        matrix: np.ndarray,
    ) -> None:
        self.spectrum = featurizer
        # Row 0 is reserved for out-of-vocabulary n-grams, which occur in no landmark.
        self.matrix = np.pad(matrix, ((1, 0), (0, 0)))
        self.rows = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
        self.rows[vocabulary] = np.arange(1, len(vocabulary) + 1)

    def __call__(self, texts: list[str]) -> np.ndarray:
        ngrams, ngram_counts = self.spectrum.grams(texts)
        rows = self.rows.take(ngrams).astype(np.int64)
        is_used = np.zeros(len(self.matrix), bool)
        is_used[rows] = True
        presence = np.zeros(
            (len(texts), np.count_nonzero(is_used)),
            np.result_type(self.matrix, np.float32),
        )
        flat_indices = np.repeat(
            np.arange(len(texts)) * presence.shape[1], ngram_counts
        ) + (np.cumsum(is_used) - 1).take(rows)
        presence.ravel()[flat_indices] = 1
        return (
            presence
            @ self.matrix[is_used].astype(presence.dtype)
            / np.sqrt(ngram_counts)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regression in primal form: ``weights`` has one row per n-gram and one column per language."""

    languages: tuple[str, ...]
    spectrum: CharNgramFeaturizer
    grams: np.ndarray
    weights: np.ndarray


def has_letter(text: str) -> Column:
    """Return whether the text column contains at least one Unicode letter."""
    return sanitize_text(text).rlike(r"\p{L}")


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 2_000,
    num_landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` distinct full texts per language, sampled by hash.

    ``num_landmarks`` is split evenly across languages, with at least two each. Rows with a null
    language or no letters are ignored. If no rows remain, the returned model has no languages.
    """
    labelled_df = examples.select(
        named(lang).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    valid_df = labelled_df.filter(F.col("label").isNotNull() & has_letter("text"))
    sample_df = sample_per_label(valid_df, max_examples)
    languages = tuple(
        sorted(row["label"] for row in sample_df.select("label").distinct().collect())
    )
    featurizer = CharNgramFeaturizer(max_ngram_length, folding_table("LM"))
    if not languages:
        return LanguageModel((), featurizer, np.zeros(0, np.int64), np.zeros((0, 0)))

    landmarks_df = top_n_per_group(
        sample_df, ["label"], ["draw"], max(num_landmarks // len(languages), 2), "place"
    )
    vocabulary, presence = _build_landmark_matrix(landmarks_df, featurizer)
    norms = np.sqrt(presence.sum(axis=0))
    gram_matrix, targets = _compute_normal_equations(
        sample_df, languages, featurizer, vocabulary, presence
    )
    blocks = np.array_split(presence, len(vocabulary) // 50_000 + 1)
    landmark_kernel = sum(block.T.astype(float) @ block for block in blocks) / np.outer(
        norms, norms
    )
    coefficients = (
        np.linalg.lstsq(gram_matrix + ridge * landmark_kernel, targets, rcond=1e-10)[0]
        / norms[:, None]
    )
    weights = np.concatenate([block @ coefficients for block in blocks])
    return LanguageModel(languages, featurizer, vocabulary, _quantize(weights, 32))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full text, and ``lang_score``, a confidence from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. A text that resembles no known language scores about 1 / number of languages. Ties
    are broken alphabetically. Identical texts get identical results, and empty input gives empty output.
    """

    def create_kernel() -> TextKernel:
        project = _Projection(model.spectrum, model.grams, model.weights)

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            if not model.languages:
                return [(UNDETERMINED, 0.0)] * len(texts)
            raw_scores = project(texts)
            confidence = 1 / np.exp(
                CONFIDENCE_SCALE * (raw_scores - raw_scores.max(axis=1, keepdims=True))
            ).sum(axis=1)
            return [
                (
                    (model.languages[best_index], score)
                    if any(map(str.isalpha, content))
                    else (UNDETERMINED, 0.0)
                )
                for content, best_index, score in zip(
                    texts, raw_scores.argmax(axis=1), confidence.tolist()
                )
            ]

        return classify

    return annotate_documents(
        docs, text, create_kernel, "lang_pred string, lang_score double"
    )


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to multiples of 2**-bits, so that sums are exact and independent of how rows are batched."""
    return np.ldexp(np.rint(np.ldexp(values, bits)), -bits)


def _build_landmark_matrix(
    landmarks_df: DataFrame, featurizer: CharNgramFeaturizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-gram vocabulary and the binary n-gram-by-landmark presence matrix."""

    def serialize_ngrams(texts: list[str]) -> list[tuple[bytes]]:
        ngrams, ngram_counts = featurizer.grams(texts)
        return [
            (ngram_set.astype(np.int32).tobytes(),)
            for ngram_set in np.split(ngrams, np.cumsum(ngram_counts)[:-1])
        ]

    ngrams_df = annotate_documents(
        landmarks_df, "text", lambda: serialize_ngrams, "grams binary"
    ).select("label", "place", "grams")
    ngram_sets = [
        np.frombuffer(row["grams"], np.int32) for row in sorted(ngrams_df.collect())
    ]
    vocabulary = distinct(np.concatenate(ngram_sets))
    presence = np.zeros((len(vocabulary), len(ngram_sets)), np.uint8)
    for column, ngram_set in enumerate(ngram_sets):
        presence[np.searchsorted(vocabulary, ngram_set), column] = 1
    return vocabulary, presence


def _compute_normal_equations(
    sample_df: DataFrame,
    languages: tuple[str, ...],
    featurizer: CharNgramFeaturizer,
    vocabulary: np.ndarray,
    presence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate K'K and K'Y on the executors, for the example-by-landmark kernel K and one-hot targets Y."""
    num_landmarks = presence.shape[1]
    norms = np.sqrt(presence.sum(axis=0))
    get_broadcast = broadcast_value(
        sample_df.sparkSession, (featurizer, vocabulary, presence)
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project = _Projection(*get_broadcast())
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            kernel = _quantize(
                np.concatenate([project(texts) for texts in chunk_texts(batch["text"])])
                / norms,
                16,
            )
            targets = np.array(batch["label"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield to_partial_sums_batch(
            TaskContext.get().partitionId(), {"sums": sums.ravel()}
        )

    partial_sums_df = sample_df.coalesce(NUM_FIT_TASKS).mapInArrow(
        accumulate, PARTIAL_SCHEMA
    )
    sums = tree_sum(partial_sums_df, NUM_FIT_TASKS)["sums"].reshape(num_landmarks, -1)
    return sums[:, :num_landmarks], sums[:, num_landmarks:]
