"""Lexicon of abusive terms: fuzzy matching, context weighting, and learning the terms from labelled examples."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import sum_where
from staywatch.llm.levenshtein import STEM_WILDCARD, FuzzyLexicon
from staywatch.llm.texts import TextKernel, annotate_documents
from staywatch.workspace import stage

# Number of context words on each side of a term.
CONTEXT_WINDOW = 5

# Cues that a term is directed at the reader, or is only reported or mentioned, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called quote quoted word term slur insult
    sagte schrieb nannte wort begriff dit écrit mot terme dijo escribió llamó palabra término""".split()
)

# Weight multipliers for a term that is directed at the reader, in reported speech, or quoted.
ADDRESSED, REPORTED, QUOTED = 1.5, 0.4, 0.2

# Default weight multiplier per edit, used when there is no learned weight.
MISSPELLING_WEIGHT = 0.8

# Prefix lengths used to generate candidate stems.
STEM_LENGTHS = range(3, 9)

# Size of the per-task LRU cache of word matches.
WORD_CACHE_SIZE = 1 << 18

_WORD_PATTERN = re.compile(r"[^\W_]+")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Maps leetspeak digits to the letters they stand for.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")


class LexiconHit(NamedTuple):
    """A term match. The ``context`` multiplier is 1 by default, higher if addressed, lower if quoted or reported."""

    term: str
    word: str
    position: int
    edits: int
    weight: float
    context: float


@dataclass(frozen=True)
class Lexicon:
    """A list of lowercase terms. Terms ending in ``*`` are stems.

    ``weights`` maps ``(term, edit distance)`` to a weight. ``harmless`` is an allowlist of legitimate words
    that happen to be within edit distance of a term or to start with a stem.
    """

    terms: Sequence[str]
    weights: Mapping[tuple[str, int], float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()

    def matcher(self) -> Callable[[str], tuple[str, int] | None]:
        """Return a function that maps a word to its closest term and edit distance, or ``None`` if nothing matches."""
        automaton = FuzzyLexicon(
            [term.translate(_LEETSPEAK_TABLE) for term in self.terms]
        )

        @lru_cache(WORD_CACHE_SIZE)
        def match_word(word: str) -> tuple[str, int] | None:
            closest = automaton.closest(
                word
                if word.isalpha() or word.isdigit()
                else word.translate(_LEETSPEAK_TABLE)
            )
            return (
                None
                if closest is None or word in self.harmless
                else (self.terms[closest[1]], closest[0])
            )

        return match_word

    def finder(self) -> Callable[[str], tuple[int, list[LexiconHit]]]:
        """Return a function that maps a text to its word count and lexicon hits."""
        match_word = self.matcher()

        def find_hits(text: str) -> tuple[int, list[LexiconHit]]:
            words = words_of(text)
            matches = list(map(match_word, words))
            if not any(matches):
                return len(words), []
            quoted_positions = _quoted_positions(text)
            hits = []
            for position, match in enumerate(matches):
                if match:
                    term, edits = match
                    window = words[
                        max(position - CONTEXT_WINDOW, 0) : position
                        + CONTEXT_WINDOW
                        + 1
                    ]
                    weight = self.weights.get(match, MISSPELLING_WEIGHT**edits)
                    context_weight = _context_weight(
                        window, position in quoted_positions
                    )
                    hits.append(
                        LexiconHit(
                            term,
                            words[position],
                            position,
                            edits,
                            weight,
                            context_weight,
                        )
                    )
            return len(words), hits

        return find_hits


def words_of(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase alphanumeric words."""
    return _WORD_PATTERN.findall(text.lower())


def _quoted_positions(text: str) -> set[int]:
    positions, word_offset, char_offset = set(), 0, 0
    for quotation in _QUOTATION_PATTERN.finditer(text):
        start = word_offset + len(words_of(text[char_offset : quotation.start()]))
        word_offset = start + len(words_of(quotation[0]))
        char_offset = quotation.end()
        positions.update(range(start, word_offset))
    return positions


def _context_weight(window: list[str], is_quoted: bool) -> float:
    reported_factor = 1.0 if REPORTED_SPEECH_WORDS.isdisjoint(window) else REPORTED
    return reported_factor * (
        QUOTED
        if is_quoted
        else 1.0 if SECOND_PERSON_WORDS.isdisjoint(window) else ADDRESSED
    )


def learn_lexicon(
    examples: DataFrame,
    known_terms: Iterable[str] = (),
    max_terms: int = 20_000,
    min_lift: float = 15.0,
) -> Lexicon:
    """Learn the words and stems that indicate toxicity in ``examples(label, text, draw)``, appended to ``known_terms``.

    A term must be at least ``min_lift`` times as frequent in toxic texts as in clean ones, and significant
    after correcting for multiple comparisons. The top ``max_terms`` are kept, with at most ten times as many
    allowlisted words. Each term's misspellings are then down-weighted by how often they occur in clean texts.
    """
    word_counts = stage(_count_word_usage(examples), "word-uses")
    terms = list(
        dict.fromkeys(
            [
                *map(str.lower, known_terms),
                *_select_discriminative_terms(word_counts, max_terms, min_lift),
            ]
        )
    )

    def make_kernel() -> TextKernel:
        match_word = Lexicon(terms).matcher()
        return lambda words: [match_word(word) or (None, None) for word in words]

    matched = annotate_documents(
        word_counts, "word", make_kernel, "term string, edits int"
    ).filter("term IS NOT NULL")
    is_harmless = F.expr(
        "word != term AND clean >= 2 AND clean * IF(edits > 0, 4, 1) > toxic"
    )
    matched = stage(matched.withColumn("harmless", is_harmless), "matched-words")
    allowlist = (
        matched.filter("harmless")
        .orderBy(F.desc("clean"), "word")
        .limit(10 * max_terms)
        .select("word")
    )
    term_counts = (
        matched.filter("NOT harmless")
        .groupBy("term", "edits")
        .agg(F.sum("toxic"), F.sum("clean"))
    )
    # Smooth with a pseudocount of two toxic occurrences, so that an unseen misspelling keeps its default weight.
    weights = {
        (term, edits): MISSPELLING_WEIGHT**edits
        * max(toxic + 2 - 2 * clean, 0)
        / (toxic + 2 + clean)
        for term, edits, toxic, clean in term_counts.filter("edits > 0").collect()
    }
    return Lexicon(
        terms, weights, frozenset(row["word"] for row in allowlist.collect())
    )


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences per ``word``, with a 64-bit sketch of the toxic ``texts`` containing it.

    Only a word's first occurrence in each text counts, and occurrences are deduplicated by their adjacent
    words. This stops near-duplicates of one toxic text from making all of its words look abusive.
    """

    def extract_first_occurrences(texts: list[str]) -> list[tuple]:
        results = []
        for words in map(words_of, texts):
            trigrams = zip(words[::-1], ["", *words][-2::-1], [*words, ""][:0:-1])
            neighbours = {word: f"{before} {after}" for word, before, after in trigrams}
            results.append((list(neighbours), list(neighbours.values())))
        return results

    tokenized = annotate_documents(
        examples,
        "text",
        lambda: extract_first_occurrences,
        "word array<string>, neighbours array<string>",
    )
    occurrences = tokenized.select(
        "label", "draw", F.inline(F.arrays_zip("word", "neighbours"))
    )
    deduplicated = occurrences.groupBy("word", "label", F.hash("neighbours")).agg(
        F.min(F.col("draw") % 64).cast("int").alias("bit")
    )
    is_toxic = F.col("label") == 1
    text_sketch = F.bit_or(F.when(is_toxic, F.expr("shiftleft(1L, bit)")).otherwise(0))
    counts = [F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")]
    return deduplicated.groupBy("word").agg(*counts, text_sketch.alias("texts"))


def _select_discriminative_terms(
    word_counts: DataFrame, max_terms: int, min_lift: float
) -> list[str]:
    toxic, clean = F.col("toxic"), F.col("clean")
    n_tested, total_toxic, total_clean = word_counts.agg(
        sum_where(toxic > 1, F.lit(1)), F.sum(toxic), F.sum(clean)
    ).first()
    if not total_toxic or not total_clean:
        return []
    stems = [
        F.when(
            F.length("word") > n,
            F.concat(F.left("word", F.lit(n)), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    ]
    candidates = word_counts.withColumn(
        "term", F.explode(F.array("word", *stems))
    ).filter("term IS NOT NULL")
    aggregates = [
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        F.count_if(toxic > 0).alias("forms"),
    ]
    term_counts = candidates.groupBy("term").agg(
        *aggregates, F.bit_count(F.bit_or("texts")).alias("texts")
    )

    # Log-likelihood ratio of the term's toxic rate against the base rate over all words.
    base_rate = total_toxic / (total_toxic + total_clean)
    rate = toxic / (toxic + clean)
    llr = toxic * F.log(rate / base_rate) + F.coalesce(
        clean * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    has_min_support = (F.col("texts") >= 3) & (
        ~F.col("term").endswith(STEM_WILDCARD) | (F.col("forms") >= 3)
    )
    has_min_lift = toxic / total_toxic >= min_lift * clean / total_clean
    significant = term_counts.filter(
        has_min_support & has_min_lift & (llr >= math.log(n_tested + 1))
    )
    return _remove_overlapping_terms(
        row["term"]
        for row in significant.orderBy(llr.desc(), "term").limit(max_terms).collect()
    )


def _remove_overlapping_terms(ranked_terms: Iterable[str]) -> list[str]:
    """Drop terms covered by a higher-ranked stem, and stems that cover a higher-ranked term."""
    selected, excluded_stems = {}, set()
    for term in ranked_terms:
        covering_stems = {term[:length] + STEM_WILDCARD for length in STEM_LENGTHS}
        if term not in excluded_stems and selected.keys().isdisjoint(covering_stems):
            selected[term] = None
            excluded_stems |= covering_stems
    return list(selected)
