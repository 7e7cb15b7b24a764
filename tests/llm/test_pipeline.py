"""Test the pipeline on a synthetic corpus that contains rows for each stage to filter out."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staywatch.llm import frames
from staywatch.workspace import stage
from tests.llm.made_up import SYLLABLES, generate_text, add_conflicting_columns

CLEAN = range(120)
TOXIC = range(200, 230)
LETTERLESS = [300, 301, 302]
COPIES = [400, 401]
LEAKING = [500]


def make_synthetic_tables():
    def get_language(doc_id):
        return sorted(SYLLABLES)[doc_id % 3]

    texts = {
        doc_id: generate_text(doc_id, 60, get_language(doc_id))
        for doc_id in [*CLEAN, *TOXIC, *LEAKING]
    }
    texts |= {doc_id: texts[doc_id].replace(" ", " blorth ", 3) for doc_id in TOXIC}
    texts |= dict(zip(LETTERLESS, [None, "", "12 34"]))
    texts |= {
        5: generate_text(5, 20_000, get_language(5)),
        400: texts[1].upper(),
        401: f"{texts[2]} more",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": get_language(doc_id),
            "source": ["a", "b", None][doc_id % 7 % 3],
        }
        for doc_id, text in texts.items()
    ]
    rows[4]["lang"] = None
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC)}
        for doc_id in [*CLEAN[6:], *TOXIC[5:]]
    ]
    return {
        "documents": pa.Table.from_pylist([*rows, rows[3]]),
        "labels": pa.Table.from_pylist(
            [*labels, labels[0], {"doc_id": 1}, {"toxic": 1}]
        ),
        "benchmark": pa.table({"item_id": [1, 2], "text": [texts[500][50:200], None]}),
    }


def test_each_stage_removes_only_expected_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    for name, table in make_synthetic_tables().items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    docs_df = add_conflicting_columns(
        docs_df, "toxicity", "lang_score", "kept", "contaminated", "row", "epoch"
    )
    expected = set(docs_df.collect())
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, LETTERLESS, COPIES, LEAKING]
    ):
        filtered_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        expected = {row for row in expected if row.doc_id not in removed_ids}
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and set(filtered_df.collect()) == expected
        ), name
        docs_df = filtered_df
    assert docs_df.count() == len(CLEAN)

    mixed_rows = corpus_pipeline.mix(spark, docs_df, str(tmp_path)).collect()
    assert set(Counter(row.doc_id for row in mixed_rows).values()) <= {1, 2}
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * (119 * 60 + 20_000), abs=10_000
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for name, table in make_synthetic_tables().items():
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_drops_only_letterless_texts_when_language_labels_are_missing(spark, tmp_path):
    docs_df = spark.sql(
        "SELECT id AS doc_id, IF(id = 0, '12', 'words') AS text, string(NULL) AS lang FROM range(3)"
    )
    assert (
        corpus_pipeline.drop_unknown_languages(spark, docs_df, str(tmp_path)).count()
        == 2
    )
