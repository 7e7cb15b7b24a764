"""Test near-duplicate grouping against a brute-force all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import pytest

from staywatch.llm import jobs, jobs_sql, minhash, near_duplicates
from staywatch.llm.components import connected_components
from staywatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from staywatch.operators import skew
from staywatch.sources.files import create_small_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_edge_case_texts():
    """Return texts that exercise near-duplicate detection.

    Includes noisy variants of one text, a chain of overlapping texts, a shared prefix with suffixes
    of varying length, exact duplicates, and pairs on both sides of the 0.75 Jaccard threshold.
    """
    rng = random.Random(3)
    base_words = words(1, 120)
    chain_words = words(2, 400)
    variants = [
        " ".join(f"edit{n}" if rng.random() < 0.025 else word for word in base_words)
        for n in range(50)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    shared_prefix = [
        f"{generate_text(4, 60)} {generate_text(100 + n, 1 + n % 30, 'or')}"
        for n in range(60)
    ]
    near_threshold = [
        generate_text(5, 34),
        generate_text(5, 44),
        generate_text(6, 33),
        generate_text(6, 44),
    ]
    short_texts = [
        "Two Words",
        "two\x0bwords",
        "two words more",
        "É b",
        "é b",
        "a b c d e a b c d e",
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix,
        *near_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(7, 20)] * 40,
    ]
    texts += [generate_text(8, 20_000), generate_text(8, 21_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("block_load", "hot_rows"),
    [(5, 10), (5, 10**6), (256, 10**6)],
    ids=["salted", "crowded buckets", "small buckets"],
)
def test_groups_match_brute_force(spark, monkeypatch, block_load, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(near_duplicates, "HOT_SEATS", hot_rows)
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", block_load)
    monkeypatch.setattr(minhash, "COLUMNS_AT_ONCE", 64)
    texts = make_edge_case_texts()
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b) > 0]
    roots = smallest_reachable(range(len(shingle_sets)), edges)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "version", "n_shingles", "root", "kept"
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]
    assert_same_rows(near_duplicate_groups(docs_df).collect(), expected)


def test_avoids_all_pairs_comparison_of_similar_variants(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 4)
    rng, base_words, texts = random.Random(5), words(1, 120), []
    for i in range(300):
        edit_positions = rng.sample(range(5, 115, 5), 4)
        texts.append(
            " ".join(
                f"edit{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [f"{text} more" for text in texts[:10]]
    candidate_counts = []
    original_screened = near_duplicates._screened
    monkeypatch.setattr(
        near_duplicates,
        "_screened",
        lambda *args: candidate_counts.append(args[0].count())
        or original_screened(*args),
    )
    rows = near_duplicate_groups(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        doc_id: doc_id % 300 for doc_id in range(310)
    }
    assert sum(candidate_counts) < 2 * len(texts)


def test_keeps_one_row_per_group(spark):
    a = generate_text(1, 30)
    b = generate_text(2, 30)
    c = generate_text(3, 30)
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (4, c),
        (None, c),
        (None, c),
        (5, None),
        (6, None),
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"), "_place", "rows"
    )
    expected = [(1, a), (4, c), (None, c), (None, c), (5, None), (6, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df).collect(),
        [(*row, "own", "own", "own") for row in expected],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-50, 50), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7_000, 7_000),
        (500, 100),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_df(spark, [*edges, (1, None)], "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_sample_corpus_matches_reference_sql(spark, sample_root):
    sample_dir = sample_root / "sf0.001"
    groups_df = jobs.near_duplicate_groups(spark, str(sample_dir))
    assert_matches_sql(
        groups_df, create_duckdb_connection(sample_dir), jobs_sql.NEAR_DUPLICATE_GROUPS
    )
