"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass over them tracks
only the best score and its token count. No backpointers or token id lists are stored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from staywatch.llm.texts import TextKernel, annotate_documents

WORD_START = "▁"

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Size of the per-task LRU cache of token counts, and the maximum length of a cached word.
CACHED_WORDS, CACHED_LENGTH = 1 << 19, 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log probabilities. With ``byte_fallback`` an unknown character counts as one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model, or a unigram model saved as JSON by the ``tokenizers`` library.

        A SentencePiece BPE model stores ranks instead of log probabilities, so its pieces are
        assigned probabilities from their ranks using Zipf's law.
        """
        if path.endswith(".json"):
            config = json.loads(Path(path).read_text(encoding="utf-8"))
            if config["model"].get("type") != "Unigram":
                raise ValueError(f"{path} holds no unigram model.")
            special_tokens = {
                token["content"] for token in config["added_tokens"] if token["special"]
            }
            scores = {
                piece: score
                for piece, score in config["model"]["vocab"]
                if piece not in special_tokens
            }
            return cls(scores, config["model"].get("byte_fallback", False))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the length of the most probable segmentation of the whole text.

    Each space begins a word, as does the start of the text, and no piece spans two words. Special
    tokens such as ``<s>`` are treated as ordinary text. Ties between segmentations are broken in favor
    of the longer last piece, as in SentencePiece and ``tokenizers``. Without byte fallback a run of
    unknown characters is one token.

    Null and empty texts have 0 tokens, duplicate rows are each counted, and empty input gives empty output.
    """

    def make_kernel() -> TextKernel:
        count_word = _make_word_token_counter(vocabulary)
        count_word_cached = lru_cache(CACHED_WORDS)(count_word)

        def count_text(content: str) -> int:
            words = content.replace(WORD_START, " ").removeprefix(" ").split(" ")
            if max(map(len, words)) <= CACHED_LENGTH:
                return sum(map(count_word_cached, words))
            return sum(
                (
                    count_word_cached(word)
                    if len(word) <= CACHED_LENGTH
                    else count_word(word)
                )
                for word in words
            )

        return lambda texts: [
            (count_text(content) if content else 0,) for content in texts
        ]

    return annotate_documents(docs, text, make_kernel, "n_tokens bigint")


def _make_word_token_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a word."""
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
    alphabet = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()

    def make_unknown_piece(char: str) -> tuple[int, float, int]:
        return 1, unknown_score, len(char.encode()) if vocabulary.byte_fallback else 0

    def count_word(word: str) -> int:
        word = WORD_START + word
        # Matches are ordered by end position, longest first, so keeping the first of equal scores breaks ties correctly.
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            unknown_matches = [
                (end, make_unknown_piece(char))
                for end, char in enumerate(word)
                if char not in alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        # The extra last element, at index -1, represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * len(best_scores)
        last_increment = [1] * len(best_scores)
        for end, (length, score, increment) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end], last_increment[end] = score, increment
                # An increment of 0 marks an unknown character, which counts only at the start of a run.
                token_counts[end] = token_counts[prev_end] + (
                    increment or last_increment[prev_end] > 0
                )
        return token_counts[-2]

    return count_word
