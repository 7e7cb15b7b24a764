"""Test benchmark leak detection against a brute-force alignment of every passage with every document."""

import random

import numpy as np
import pytest

from staywatch.llm import decontamination
from staywatch.llm.decontamination import LeakRule, PassageIndex, find_leaks
from staywatch.llm.texts import folding_table
from staywatch.sources.files import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_min_edits(item, text, rule):
    """Return the minimum edit distance of any passage that satisfies the rule, or None if none does.

    Tries every passage start and length using the full dynamic programming table.
    """
    item_codes = np.array([*map(ord, item)])
    text_codes = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    dp = np.zeros((len(item) + 1, len(text) + 1), np.int16)
    distances = []
    for length in range(1, len(item) + 1):
        substitution_costs = dp[:-1, :-1] + (
            text_codes != item_codes[length - 1 :, None]
        )
        dp = np.hstack(
            [dp[:-1, :1] + 1, np.minimum(dp[:-1, 1:] + 1, substitution_costs)]
        )
        dp = np.minimum.accumulate(dp - offsets, axis=1) + offsets
        if (
            length >= min(len(item), rule.passage_chars)
            and dp.min() <= length * rule.error_rate
        ):
            distances.append(dp.min())
    return min(distances, default=None)


def apply_random_edits(text, num_edits, rng, edit_types):
    """Return the text deliberately corrupted with `num_edits` random character edits."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[pos : pos + (edit_type != "insert")] = "q" * (edit_type != "delete")
    return " ".join("".join(chars).split())


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(0.2, 48, 12, 5), LeakRule(0.0)], ids=str
)
@pytest.mark.parametrize("hits_at_once", [50, 1 << 21])
def test_candidate_filter_and_banded_alignment_match_brute_force(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(decontamination, "BANDS_AT_ONCE", 300)
    monkeypatch.setattr("staywatch.llm.texts.WINDOW_CHARS", 333)
    rng = random.Random(5)
    items = [generate_text(1, 8), generate_text(2, 15), generate_text(3, 30), "ab" * 20]
    texts = []
    for i in range(48):
        item = items[i % 4]
        edit_types = rng.choice(
            [["insert"], ["delete"], ["insert", "delete", "change"]]
        )
        leak = apply_random_edits(
            item,
            rng.randint(0, int(len(item) * (2 * rule.error_rate + 0.02))),
            rng,
            edit_types,
        )
        texts.append(
            f"{generate_text(100 + i, i % 3 * 6)} {leak} {generate_text(200 + i, i % 5)}".strip()
        )

    results = PassageIndex(list(enumerate(items)), rule, folding_table("LMN")).leaks(
        texts
    )
    for text, (leaks,) in zip(texts, results):
        expected = {}
        for item_id, item in enumerate(items):
            if (edits := brute_force_min_edits(item, f" {text} ", rule)) is not None:
                expected[item_id] = edits
        assert {
            item_id: edits
            for item_id, *_, edits in sorted(leaks, key=lambda leak: -leak[3])
        } == expected
    assert 0 < sum(bool(leaks) for (leaks,) in results) < len(texts)


@pytest.mark.parametrize("size", [128, 140])
def test_detects_excerpt_with_max_allowed_edits_at_any_offset(size):
    item = generate_text(1, 60)
    rng = random.Random(2)
    texts = []
    # The excerpts are deliberately corrupted.
    for start in range(len(item) - size + 1):
        edit_positions = rng.sample(range(size), size // 10)
        texts.append(
            "".join(
                "q" if pos in edit_positions else item[start + pos]
                for pos in range(size)
            )
        )
    assert all(
        leaks
        for (leaks,) in PassageIndex(
            [(1, item)], LeakRule(), folding_table("LMN")
        ).leaks(texts)
    )


@pytest.mark.parametrize(
    "index_chars", [400, 2_000_000], ids=["several passes", "one pass"]
)
def test_leak_spans_and_edge_cases(spark, monkeypatch, index_chars):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", index_chars)
    long_item = generate_text(1, 80)
    short_item = generate_text(2, 12)
    filler = "🙂 " + generate_text(3, 60_000, "or")
    reformatted_item = long_item.upper().replace(" ", ",\n")
    benchmark_rows = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, short_item),
        (4, None),
        (5, "ka"),
        (None, generate_text(9, 12)),
    ]
    texts = [
        f"{filler} {reformatted_item}. end",
        short_item,
        short_item,
        long_item[: len(long_item) // 2],
        short_item[:30],
        short_item[30:],
        filler,
    ]
    texts += EDGE_CASE_TEXTS
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "leaks", "_leaks0", "contaminated"
    ).coalesce(1)
    rows = collect_sorted_by_id(
        find_leaks(docs_df, create_small_df(spark, benchmark_rows, ITEM_SCHEMA))
    )
    assert rows[0].leaks == [
        (1, len(filler) + 1, len(filler) + 1 + len(reformatted_item), 0)
    ]
    assert (
        rows[1].leaks
        == rows[2].leaks
        == [(2, 0, len(short_item), 0), (3, 0, len(short_item), 0)]
    )
    assert [row.contaminated for row in rows] == [True] * 4 + [False] * (len(texts) - 4)
    assert rows[0]._leaks0 == "own"


def test_detects_every_excerpt_of_item_split_across_indexes(spark, monkeypatch):
    index_sizes = []

    def passage_index_spy(*args):
        index = PassageIndex(*args)
        index_sizes.append(index.passages.size)
        return index

    monkeypatch.setattr(decontamination, "PassageIndex", passage_index_spy)
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 8_000)
    monkeypatch.setattr(decontamination, "PIECE_PASSAGES", 4)
    item = generate_text(1, 2_000)
    size = LeakRule().passage_chars
    excerpts = [item[start : start + size] for start in range(len(item) - size + 1)]
    short_excerpts = [excerpt[: size * 3 // 4] for excerpt in excerpts[::7]]
    rows = collect_sorted_by_id(
        find_leaks(
            make_documents_df(spark, excerpts + short_excerpts),
            create_small_df(spark, [(1, item)], ITEM_SCHEMA),
        )
    )
    assert [row.contaminated for row in rows] == [True] * len(excerpts) + [False] * len(
        short_excerpts
    )
    assert max(index_sizes) < 1.5 * decontamination.INDEX_CHARS < sum(index_sizes)


def test_handles_empty_documents_or_benchmark(spark):
    benchmark_df = create_small_df(spark, [(1, generate_text(1, 20))], ITEM_SCHEMA)
    docs_df = make_documents_df(spark, [generate_text(1, 20)])
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []
    assert find_leaks(docs_df, benchmark_df.limit(0)).first().leaks == []


def test_flags_thirteen_word_and_half_item_quotes_but_not_surrounding_text():
    items = [generate_text(seed, 37) for seed in range(20)]
    index = PassageIndex(list(enumerate(items)), LeakRule(), folding_table("LMN"))
    for item_id, item in enumerate(items):
        quotes = [" ".join(item.split()[item_id:][:13]), item[: len(item) // 2], ""]
        texts = [
            f"{generate_text(100 + item_id, 40)} {quote} {generate_text(200 + item_id, 40)}"
            for quote in quotes
        ]
        assert [[leak[0] for leak in leaks] for (leaks,) in index.leaks(texts)] == [
            [item_id],
            [item_id],
            [],
        ]
