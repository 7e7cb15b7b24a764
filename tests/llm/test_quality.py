"""Test perplexity scoring against a pure-Python reference implementation of Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from staywatch.llm import jobs, ngram_vocabulary, packed_counts
from staywatch.llm.kneser_ney import train_trigram_model
from staywatch.llm.quality import score_quality
from staywatch.llm.word_hashes import hash_words
from staywatch.sources.files import create_small_df
from tests.brute_force import roc_auc
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNey:
    def __init__(self, texts, min_count):
        word_counts = Counter(
            word for text in texts for word in (text or "").lower().split()
        )
        self.words = {word for word, count in word_counts.items() if count >= min_count}
        self.rare = max(len(word_counts) - len(self.words), 1)
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            [],
        )
        for _ in range(3):
            n, counts_by_context = Counter(counts.values()), defaultdict(dict)
            discounts = [0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                discounts = estimates if min(estimates) > 0 else discounts
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.orders.insert(0, (counts_by_context, [0, *discounts]))
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        tokens = [
            word if word in self.words else "<unk>"
            for word in (text or "").lower().split()
        ]
        padded = ["<s>", "<s>", *tokens, "</s>"]
        return list(zip(padded, padded[1:], padded[2:])) if tokens else []

    def probability(self, trigram):
        prob = 1 / (len(self.words) + 2)
        for context_len, (counts_by_context, discounts) in enumerate(self.orders):
            if next_counts := counts_by_context.get(trigram[2 - context_len : 2]):
                count = next_counts.get(trigram[2], 0)
                discount_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
                prob = (count - discounts[min(count, 3)] + discount_mass * prob) / sum(
                    next_counts.values()
                )
        return prob

    def perplexity(self, text):
        trigram_counts = Counter(self.trigrams(text))
        log_probs = [
            n * math.log(self.probability(g) / (self.rare if g[2] == "<unk>" else 1))
            for g, n in trigram_counts.items()
        ]
        return (
            math.exp(-sum(log_probs) / trigram_counts.total())
            if trigram_counts
            else None
        )


@settings(deadline=None, max_examples=50, derandomize=True)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_packed_blocks_round_trip_int64_values(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        packed_counts.unpack_block(packed_counts.pack_block(*columns)), columns
    )


@settings(deadline=None, max_examples=50, derandomize=True)
@given(st.lists(st.text("aAİé🙂\x00\x08\x0e \t\x0b\r", max_size=60)))
def test_word_hashes_are_consistent_and_collision_free(random_texts):
    one_letter_apart = [
        "x" * pos + "y" + "x" * (length - pos)
        for length in range(42)
        for pos in range(length)
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS[1:],
        " ".join(one_letter_apart),
        *one_letter_apart,
        *random_texts,
    ]
    words_per_text = [text.lower().encode().split() for text in texts]
    hashes, n_words = hash_words(texts)
    assert n_words.tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_tree_aggregation_includes_every_block(spark, monkeypatch):
    monkeypatch.setattr(packed_counts, "FAN_IN", 4)
    partial_counts = [(i % 2, [i % 7, 100], [i % 5 + 1, 1]) for i in range(80)]
    rows = [
        (shard, packed_counts.pack_block(np.array(keys), np.array(counts)))
        for shard, keys, counts in partial_counts
    ]
    expected = defaultdict(Counter)
    for shard, keys, counts in partial_counts:
        expected[shard].update(dict(zip(keys, counts)))
    totals = packed_counts.collect_totals(
        create_small_df(spark, rows, packed_counts.BLOCK_SCHEMA),
        shards=3,
        blocks_each=40,
    )
    assert {shard: dict(zip(*columns)) for shard, columns in totals.items()} == expected


def test_perplexities_and_cutoffs_with_skewed_unigram_and_bigram(spark, monkeypatch):
    monkeypatch.setattr(packed_counts, "ROWS_AT_ONCE", 500)
    train_texts = [
        generate_text(seed, 40).replace(" ", " hot " if seed % 2 else " The pair ", 25)
        for seed in range(60)
    ]
    train_texts += [*EDGE_CASE_TEXTS, train_texts[0]]
    reference = ReferenceKneserNey(train_texts, min_count=2)
    assert sum(
        reference.probability(("the", "pair", word))
        for word in [*reference.words, "<unk>", "</s>"]
    ) == approx(1)
    model = train_trigram_model(make_documents_df(spark, train_texts))
    assert len(model.vocabulary.split_words()[0]) >= 3
    assert max(model.shard_loads.values()) > 1.5 * model.vocabulary.shard_tokens

    texts = [
        *train_texts[:9],
        *(
            generate_text(seed, seed - 99).replace(" ", " hot ", 3)
            for seed in range(100, 130)
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_text(1, 50, "or"), generate_text(2, 30_000), "ka", "ka"]
    rows = [
        (i * 2**40 - 5, text, ["a", "b", None][i % 3]) for i, text in enumerate(texts)
    ]
    rows += [rows[12], (None, "hot ka", "a")]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "perplexity", "group", "key"
    )
    scored_rows = score_quality(docs_df, model, quantile=0.75, waves=2).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    expected = {
        doc_id: (perplexity := reference.perplexity(text))
        and approx(perplexity, rel=1e-4)
        for doc_id, text, _ in rows
    }
    assert {row.doc_id: row.perplexity for row in scored_rows} == expected
    for row in scored_rows:
        lang_perplexities = sorted(
            other.perplexity
            for other in scored_rows
            if other.lang == row.lang and other.perplexity
        )
        assert (
            row.cutoff
            == lang_perplexities[math.floor((len(lang_perplexities) - 1) * 0.75 + 0.5)]
        )
        assert row.kept == (row.perplexity is not None and row.perplexity <= row.cutoff)


def test_preserves_counts_for_words_outside_broadcast_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(ngram_vocabulary, "BROADCAST_WORDS", 5)
    train_texts = [
        *(generate_text(seed, 40).replace(" ", " hot ", 15) for seed in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceKneserNey(train_texts, min_count=2)
    model = train_trigram_model(make_documents_df(spark, train_texts))
    assert (
        len(model.vocabulary.hashes)
        <= 5
        < model.tail.count()
        == len(reference.words) - len(model.vocabulary.hashes)
    )
    texts = [
        *train_texts[50:],
        *(generate_text(seed, 60) for seed in range(100, 120)),
        generate_text(1, 50, "or"),
    ]
    scored_rows = score_quality(
        make_documents_df(spark, texts).selectExpr("*", "'a' AS lang"), model, waves=2
    ).collect()
    expected = [
        (perplexity := reference.perplexity(text)) and approx(perplexity, rel=1e-4)
        for text in texts
    ]
    assert {row.doc_id: row.perplexity for row in scored_rows} == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "any words", "a")]], ids=["no documents", "one document"]
)
def test_empty_training_set_gives_uniform_distribution(spark, rows):
    scored_df = score_quality(
        create_small_df(spark, rows, SCHEMA),
        train_trigram_model(make_documents_df(spark, [])),
    )
    assert [(row.perplexity, row.kept) for row in scored_df.collect()] == [
        (approx(2, rel=1e-4), True)
    ] * len(rows)


def test_low_quality_sample_documents_have_higher_perplexity_than_unlabelled(
    spark, sample_root
):
    labels = pq.read_table(sample_root / "sf0.01" / "labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = jobs.document_quality(spark, str(sample_root / "sf0.01")).collect()
    rows = [row for row in rows if not quality_by_id.get(row.doc_id)]
    assert (
        roc_auc(
            [row.perplexity for row in rows],
            [int(row.doc_id in quality_by_id) for row in rows],
        )
        >= 0.8
    )
