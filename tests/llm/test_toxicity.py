"""Tests for toxicity scoring: the Levenshtein automaton, context handling and held-out accuracy.

All abusive words and sentences in these tests are synthetic.
"""

import zlib

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import jobs
from staywatch.llm.abuse_lexicon import Lexicon
from staywatch.llm.levenshtein import FuzzyLexicon, max_edit_distance
from staywatch.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from staywatch.sources.files import create_small_df
from tests.brute_force import roc_auc
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    add_conflicting_columns,
    words,
)


def term_edit_distance(term, word):
    row = list(range(len(word) + 1))
    for term_char in term.removesuffix("*"):
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return min(row) if term.endswith("*") else row[-1]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(st.from_regex(r"[ab]{3,11}\*?", fullmatch=True), max_size=8),
    st.lists(st.text("ab", max_size=12)),
)
def test_automaton_finds_closest_term_within_max_edit_distance(terms, queries):
    automaton = FuzzyLexicon(terms)
    for word in [*queries, *(term.removesuffix("*")[1:] + "c" for term in terms)]:
        matches = [
            (edits, i)
            for i, term in enumerate(terms)
            if (edits := term_edit_distance(term, word)) <= max_edit_distance(term)
        ]
        assert automaton.closest(word) == min(matches, default=None)


def test_flags_misspellings_but_not_quotations(spark):
    abusive = [
        "You blorthead, you utter snarvling.",
        "what a BL0RTHEAD and a snarrvling",
        "stop your grumfishness, blorthed",
        f"{generate_text(1, 40_000)} you blorthead, you snarvling {generate_text(2, 20_000)}",
    ]
    harmless = [
        'The report says that he was called a "blorthead" and a "snarvling" during the match.',
        "> you blorthead\nPlease do not write to anyone on this list in such a way again.",
        "The starvling sang.",
        *EDGE_CASE_TEXTS,
    ]
    model = ToxicityModel(
        Lexicon(
            ["blorthead", "snarvling", "grumfish*"], harmless=frozenset(["starvling"])
        )
    )
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*abusive, *harmless, abusive[0]]),
        "toxicity",
        "_toxic_hits",
    )
    rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert [row.toxicity >= 0.5 for row in rows] == [True] * len(abusive) + [
        False
    ] * len(harmless) + [True]
    assert (
        all(0 < row.toxicity < 1 for row in rows)
        and rows[0].toxicity == rows[-1].toxicity
    )
    hits = [hit[:4] for hit in rows[1].toxic_hits]
    assert hits == [("blorthead", "bl0rthead", 2, 0), ("snarvling", "snarrvling", 5, 1)]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_fit_is_robust_to_near_duplicates_and_similar_harmless_words(spark):
    def make_text_with_terms(seed, *terms):
        return " ".join(
            [
                *words(seed, 20),
                terms[0],
                *words(-seed, 5),
                terms[1],
                *words(seed + 999, 5),
            ]
        )

    examples = [
        (make_text_with_terms(seed, "blorth", f"snarv{'aeiou'[seed % 5]}x"), 1)
        for seed in range(1, 31)
    ]
    examples += [
        (make_text_with_terms(seed, "ka", "blurth"), 0) for seed in range(31, 200)
    ]
    examples += [
        (f"{generate_text(7, 30, 'or')} blorth {number}", 1) for number in range(40)
    ]
    examples += [(None, 0), ("", 1), ("blorth", None), ("ka", 7)]
    model = fit_toxicity_model(
        add_conflicting_columns(
            create_small_df(spark, examples, "text string, toxic int"), "label"
        )
    )
    assert "blorth" in model.lexicon.terms and len(model.lexicon.terms) == 2
    texts = [
        make_text_with_terms(500, "blorrth", "snarvyx"),
        make_text_with_terms(501, "blurth", "blurth"),
        generate_text(7, 30, "or"),
        None,
    ]
    assert [
        row.toxicity >= 0.5
        for row in collect_sorted_by_id(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ] == [1, 0, 0, 0]


def test_fit_on_empty_input_keeps_only_known_terms(spark):
    model = fit_toxicity_model(
        create_small_df(spark, [], "text string, toxic int"), known_terms=["Blorth"]
    )
    assert model == ToxicityModel(Lexicon(["blorth"]))


def test_held_out_accuracy_and_auc_on_sample_corpus(spark, sample_root):
    labels = pq.read_table(sample_root / "sf0.1" / "labels.parquet").to_pydict()
    toxic_by_doc, quality_by_doc = (
        dict(zip(labels["doc_id"], labels[name])) for name in ("toxic", "quality")
    )
    rows = jobs.toxicity_scores(spark, str(sample_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in toxic_by_doc]
    assert sum(
        row.predicted == toxic_by_doc[row.doc_id] for row in eval_rows
    ) >= 0.99 * len(eval_rows)
    # Exclude low-quality documents: some are labelled toxic but no longer contain an abusive word.
    scores_and_labels = [
        (row.score, toxic_by_doc[row.doc_id])
        for row in eval_rows
        if quality_by_doc[row.doc_id]
    ]
    assert roc_auc(*zip(*scores_and_labels)) >= 0.99
