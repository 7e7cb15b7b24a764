"""Test source mixing against a pure-Python reference for water-filling and sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staywatch.llm import frames, jobs
from staywatch.llm.mixing import mix_sources, repeat_documents, compute_source_targets
from staywatch.operators import skew
from staywatch.sources.files import create_small_df
from tests.llm.made_up import generate_text, add_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"


def water_filling(sizes, weights, volume, max_epochs):
    targets, uncapped, budget = {}, dict(weights), volume * sum(sizes.values())
    while over_cap := [
        s
        for s in uncapped
        if budget * uncapped[s] / sum(uncapped.values()) > max_epochs * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets | {
        source: budget * weight / sum(uncapped.values())
        for source, weight in uncapped.items()
    }


def test_standard_mix_meets_targets_regardless_of_row_order(spark, monkeypatch):
    doc_counts = {
        "Z": 20,
        "a": 300,
        "b": 150,
        "empty": 0,
        "src10": 40,
        "é": 90,
        None: 60,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 23), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, None, "empty"),
        (901, " \n", "empty"),
        (None, "no\x0bid\xa0here", "a"),
        rows[30],
    ]
    rows += [(902, "w " * 400, "b"), (903, "w" * 500_000, "b")]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, SCHEMA),
        "size",
        "target",
        "copies",
        "weight",
        "_cutoff",
    )
    mixed_df = jobs.build_standard_mix(docs_df)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    mixed_rows = mixed_df.collect()
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        assert row.size == len((row.text or "").encode().split())
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.weight == row._cutoff == "own"
        rows_by_source[row.source].append(row)

    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in doc_counts
    }
    targets = water_filling(sizes, dict(zip(doc_counts, [5, 2, 1] * 3)), 1.5, 2)
    assert (
        len(mixed_rows) == len(rows)
        and sum(targets[source] < 2 * sizes[source] for source in doc_counts) >= 2
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )

    monkeypatch.setattr(frames, "CUTOFF_BUCKETS", 32)
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    rerun_df = repeat_documents(
        jobs.build_standard_mix(
            create_small_df(spark, rows[::-1], SCHEMA).repartition(3)
        )
    )
    expected = Counter(
        (row.doc_id, epoch) for row in mixed_rows for epoch in range(1, row.copies + 1)
    )
    assert Counter(map(tuple, rerun_df.select("doc_id", "epoch").collect())) == expected


def test_targets_are_capped_and_invalid_weights_get_zero(spark):
    sizes_df = create_small_df(
        spark, [(source, 10) for source in "abcde"], "source string, source_size bigint"
    )
    weights = [("a", 1.0), ("a", 9.0), ("b", 1.0), ("c", -1.0), ("d", float("nan"))]
    targets_df = compute_source_targets(
        sizes_df,
        create_small_df(spark, weights, "source string, weight double"),
        100,
        2.5,
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "a": 25,
        "b": 25,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = create_small_df(spark, [], SCHEMA)
    assert (
        mix_sources(
            docs_df, docs_df.select("source", F.lit(1).alias("weight"))
        ).collect()
        == []
    )
