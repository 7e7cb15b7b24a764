"""Test language identification against a set-based reference kernel and on held-out documents."""

import numpy as np
import pyarrow.parquet as pq
from pytest import approx

from staywatch.llm import jobs
from staywatch.llm.frames import sample_per_label
from staywatch.llm.language_id import (
    CONFIDENCE_SCALE,
    fit_language_model,
    identify_language,
)
from staywatch.sources.files import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    add_conflicting_columns,
)


def cosine_kernel(left, right):
    def char_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    ngram_sets = [list(map(char_ngrams, texts)) for texts in (left, right)]
    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets[1]]
            for a in ngram_sets[0]
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, monkeypatch
):
    monkeypatch.setattr("staywatch.llm.texts.WINDOW_CHARS", 97)
    languages = sorted(SYLLABLES)
    examples = [
        (generate_text(seed, 6, language), language)
        for language in languages
        for seed in range(5)
    ]
    ignored_examples = [
        (None, "ka"),
        ("123", "digits"),
        (generate_text(1, 9), None),
        examples[0],
    ]
    model = fit_language_model(
        create_small_df(spark, examples + ignored_examples, "text string, lang string"),
        ridge=0.5,
    )
    assert model.languages == tuple(languages)

    test_texts = [
        generate_text(seed, seed - 9, language)
        for language in languages
        for seed in range(10, 14)
    ]
    train_texts = [text for text, _ in examples]
    targets = [[label == language for language in languages] for _, label in examples]
    coefficients = np.linalg.solve(
        cosine_kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)),
        np.array(targets, float),
    )
    scores = cosine_kernel(test_texts, train_texts) @ coefficients
    exp_scores = np.exp(CONFIDENCE_SCALE * scores)

    texts = [
        *test_texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000, "or"),
        test_texts[0].upper(),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "lang_pred", "_lang_score", "lang"
    )
    rows = collect_sorted_by_id(identify_language(docs_df, model))
    assert [row.lang_pred for row in rows[:12]] == [
        languages[i] for i in scores.argmax(axis=1)
    ]
    assert [row.lang_score for row in rows[:12]] == approx(
        exp_scores.max(axis=1) / exp_scores.sum(axis=1), abs=1e-3
    )
    assert [(row.lang_pred, row.lang_score) for row in rows[12:17]] == [
        ("und", 0.0)
    ] * 5
    assert rows[18].lang_pred in languages and rows[18].lang_score < 0.5
    assert rows[-2].lang_pred == "or" and rows[-1].lang_score == rows[0].lang_score
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_small_df(spark, [], "text string, lang string"))
    assert (
        identify_language(make_documents_df(spark, ["words"]), model).first().lang_pred
        == "und"
    )


def test_sample_per_label_caps_size_and_deduplicates(spark):
    df = spark.range(9_000).selectExpr(
        "id % 2 AS label", "IF(id % 2 = 1 AND id > 6, 'copy', string(id)) AS text"
    )
    assert dict(sample_per_label(df, 50).groupBy("label").count().collect()) == {
        0: 50,
        1: 4,
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    table = pq.read_table(sample_root / "sf0.01" / "documents.parquet").to_pydict()
    lang_by_id = dict(zip(table["doc_id"], table["lang"]))
    rows = jobs.document_languages(spark, str(sample_root / "sf0.01")).collect()
    assert len(rows) == len(lang_by_id)
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
