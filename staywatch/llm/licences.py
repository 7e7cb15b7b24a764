"""Licence detection by Dice coefficient over word bigrams, using built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.llm.frames import add_struct_fields
from staywatch.llm.licence_templates import COMMON_LICENCES, LicenceTemplate
from staywatch.llm.texts import sanitize_text

# Regexes for paragraph, line and sentence boundaries.
_PASSAGE_DELIMITERS = (r"\n[ \t\r#*/]*\n", r"\n", r"[.!?]\s")

# Words that occur in nearly every English text and are therefore useless for prefiltering.
_STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to with you".split()
)

# Tolerance so that floating-point rounding does not prune a template exactly on a size bound.
_EPSILON = 1e-9

# ``span`` is the template's bigram count, including duplicates.
_TEMPLATES_SCHEMA = """array<struct<rank int, licence string, kind string, includes array<string>, span int,
    bigrams array<string>, anchors array<string>>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_LICENCES,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add ``licences`` (all detected licences) and the best match's ``licence``, ``licence_kind`` and ``dice``.

    The full text and each of its paragraphs, lines and sentences are compared with the templates,
    ignoring case, punctuation and line wrapping. A passage matches its most similar template if their
    Dice coefficient is at least ``threshold``. Ties go to the earlier template. A licence is dropped
    if a matching template lists it in ``includes``.

    To detect notices inside longer sentences, each template is also compared with sliding windows of
    the same word count. The best match at each start position is kept unless a better one overlaps
    it. When licences tie, passage matches rank above window matches.

    Two lossless prefilters reduce the work. A passage is only compared with templates whose bigram
    count makes the threshold reachable, and a passage or window is only compared if it contains an
    anchor word. Every match must contain at least one of these.

    A text that is null, empty or has no notice gets no licences and null in the other three
    columns. Duplicate rows are scanned independently, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold lies above 0 and at most at 1, got {threshold}."
        )
    min_ratio = threshold / (2 - threshold) - _EPSILON
    tokens_expr = F.transform(
        nested_literal([template.text for template in templates], "array<string>"),
        _tokenize,
    )
    template_tokens = docs.sparkSession.range(1).select(tokens_expr).first()[0]
    entries = [
        {
            "rank": rank,
            "licence": name,
            "kind": kind,
            "includes": includes,
            "span": len(words) - 1,
        }
        | {
            "bigrams": list(map(" ".join, distinct_bigrams)),
            "anchors": _select_anchor_words(distinct_bigrams, min_ratio),
        }
        for rank, ((name, kind, _, includes), words) in enumerate(
            zip(templates, template_tokens)
        )
        if (distinct_bigrams := sorted(set(pairwise(words))))
    ]
    anchors = nested_literal(
        sorted({word for entry in entries for word in entry["anchors"]}),
        "array<string>",
    )
    template_bigrams = nested_literal(
        sorted({bigram for entry in entries for bigram in entry["bigrams"]}),
        "array<string>",
    )
    template_array = nested_literal(entries, _TEMPLATES_SCHEMA)

    content = sanitize_text(text)
    passages = F.array_distinct(
        F.concat(
            F.array(content),
            *[F.split(content, delimiter) for delimiter in _PASSAGE_DELIMITERS],
        )
    )
    candidate_passages = F.filter(
        F.transform(passages, _tokenize), lambda words: F.arrays_overlap(words, anchors)
    )
    bigram_sets = F.transform(
        candidate_passages, lambda words: F.array_distinct(_bigrams(words))
    )
    best_matches = F.transform(
        bigram_sets, lambda bigram_set: _closest(bigram_set, template_array, min_ratio)
    )
    passage_matches = F.filter(best_matches, lambda match: match["dice"] >= threshold)

    def find_window_matches(words: Column, bigrams: Column) -> Column:
        candidate_templates = _evaluate_once(
            F.array_intersect(bigrams, template_bigrams),
            lambda shared: _filter_candidate_templates(
                shared, template_array, min_ratio
            ),
        )
        windows = _evaluate_once(
            candidate_templates,
            lambda candidates: _find_matching_windows(
                words, bigrams, candidates, threshold
            ),
        )
        return _evaluate_once(
            windows,
            lambda matched: _suppress_overlapping_matches(
                matched, max(map(len, template_tokens), default=0)
            ),
        )

    def find_all_matches(words: Column) -> Column:
        all_matches = F.concat(
            passage_matches,
            _evaluate_once(
                _bigrams(words), lambda bigrams: find_window_matches(words, bigrams)
            ),
        )
        return F.when(F.arrays_overlap(words, anchors), all_matches).otherwise(
            F.array()
        )

    matches = F.sort_array(
        _evaluate_once(_tokenize(content), find_all_matches), asc=False
    )
    filtered_matches = F.transform(F.array(matches), _drop_included_licences)
    return add_struct_fields(
        docs,
        F.transform(filtered_matches, _summarize_matches)[0],
        ["licence", "licence_kind", "dice", "licences"],
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\p{N}+"), 0)


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _select_anchor_words(bigrams: list[tuple[str, str]], min_ratio: float) -> list[str]:
    """Select template words, likely rare ones first, until too few bigrams remain to match without any of them."""
    words = {word for bigram in bigrams for word in bigram}
    min_overlap = min_ratio * len(bigrams)
    anchors = []
    for word in sorted(words, key=lambda word: (word in _STOP_WORDS, -len(word), word)):
        if len(bigrams) < min_overlap:
            break
        anchors.append(word)
        bigrams = [bigram for bigram in bigrams if word not in bigram]
    return anchors


def _closest(bigrams: Column, templates: Column, min_ratio: float) -> Column:
    """Return the best match among the templates within the size bounds, or null if there are none."""

    def is_within_bounds(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return F.least(*sizes) >= F.greatest(*sizes) * min_ratio

    return F.array_max(
        F.transform(
            F.filter(templates, is_within_bounds),
            lambda template: _compared(bigrams, template, True),
        )
    )


def _compared(bigrams: Column, template: Column, is_passage: bool) -> Column:
    """Score distinct bigrams against a template, returning a match struct. Better matches compare greater."""
    overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
    dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
    sort_keys = (
        dice.alias("dice"),
        F.lit(is_passage).alias("is_passage"),
        (-template["rank"]).alias("precedence"),
    )
    return F.struct(
        *sort_keys,
        *[
            template[field].alias(field)
            for field in ("licence", "kind", "includes", "span")
        ],
    )


def _filter_candidate_templates(
    bigrams: Column, templates: Column, min_ratio: float
) -> Column:
    """Keep the templates that share enough bigrams with the text for some part of it to match."""

    def has_min_overlap(template: Column) -> Column:
        min_overlap = F.size(template["bigrams"]) * min_ratio
        return (F.size(bigrams) >= min_overlap) & (
            F.size(F.array_intersect(template["bigrams"], bigrams)) >= min_overlap
        )

    return F.filter(templates, has_min_overlap)


def _find_matching_windows(
    words: Column, bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return the ``start`` and best ``match`` of each window near an anchor that meets the threshold, in text order."""

    def get_candidate_starts(anchors: Column) -> Column:
        anchor_positions = F.transform(
            words,
            lambda word, index: F.when(F.array_contains(anchors, word), index + 1),
        )
        max_span = F.array_max(templates["span"])
        starts = F.transform(
            F.array_compact(anchor_positions),
            lambda pos: F.sequence(F.greatest(pos - max_span, F.lit(1)), pos),
        )
        return F.array_distinct(F.flatten(starts))

    def find_best_match(start: Column) -> Column:
        def score_window(template: Column) -> Column:
            # Avoid Spark's slice, which would copy the full text's bigram array for every window.
            window = F.transform(
                F.sequence(start - 1, start + template["span"] - 2),
                lambda index: bigrams[index],
            )
            return _evaluate_once(
                F.array_distinct(window),
                lambda bigram_set: _compared(bigram_set, template, False),
            )

        eligible_templates = F.filter(
            templates, lambda template: start + template["span"] <= F.size(words)
        )
        return F.struct(
            start.alias("start"),
            F.array_max(F.transform(eligible_templates, score_window)).alias("match"),
        )

    starts = _evaluate_once(
        F.array_distinct(F.flatten(templates["anchors"])), get_candidate_starts
    )
    return F.filter(
        F.transform(starts, find_best_match),
        lambda window: window["match"]["dice"] >= threshold,
    )


def _suppress_overlapping_matches(windows: Column, max_window_words: int) -> Column:
    """Return the matches of windows that do not overlap a better one. No window exceeds ``max_window_words``.

    Without this, a window ending just before a notice's version number would also report the wrong version.
    """

    def is_local_best(window: Column, index: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            ends = [w["start"] + w["match"]["span"] for w in (window, other)]
            return (F.greatest(window["start"], other["start"]) < F.least(*ends)) & (
                other["match"] > window["match"]
            )

        neighbour_indices = F.sequence(
            F.greatest(index - max_window_words, F.lit(0)),
            F.least(index + max_window_words, F.size(windows) - 1),
        )
        return ~F.exists(
            neighbour_indices,
            lambda other_index: is_suppressed_by(windows[other_index]),
        )

    return F.filter(windows, is_local_best)["match"]


def _drop_included_licences(matches: Column) -> Column:
    def exclude_licences(included: Column) -> Column:
        return F.filter(
            matches, lambda match: ~F.array_contains(included, match["licence"])
        )

    return F.transform(
        F.array(F.array_distinct(F.flatten(matches["includes"]))), exclude_licences
    )[0]


def _summarize_matches(matches: Column) -> Column:
    """Build the struct of output columns from a text's matches, which must be sorted best first."""

    def get_best_match(licence: Column) -> Column:
        match = F.filter(matches, lambda match: match["licence"] == licence)[0]
        return F.struct(
            licence.alias("licence"),
            match["kind"].alias("kind"),
            match["dice"].alias("dice"),
        )

    best = F.get(matches, 0)
    licences = F.transform(F.array_distinct(matches["licence"]), get_best_match)
    return F.struct(best["licence"], best["kind"], best["dice"], licences)
