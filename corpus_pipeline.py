"""Corpus pipeline: toxicity and language filtering, near-deduplication, decontamination and data mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``, ``labels``
and ``benchmark``. A stage fits any model it needs on its own input. All stages except the last are
filters that leave the retained rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.llm import (
    decontamination,
    jobs,
    language_id,
    mixing,
    near_duplicates,
    toxicity,
)
from staywatch.llm.frames import filter_by_derived_columns
from staywatch.plans.tables import read_table
from staywatch.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    model = jobs.train_toxicity_model(spark, docs, sf_dir)
    return filter_by_derived_columns(
        docs, lambda texts: toxicity.score_toxicity(texts, model), "toxicity < 0.5"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    Texts with no letters are always dropped. If there are no language labels to train on, nothing else is dropped.
    """
    model = jobs.train_language_model(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter("text"))
    return filter_by_derived_columns(
        docs,
        lambda texts: language_id.identify_language(texts, model),
        "lang_score >= 0.5",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts with no words are not treated as duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_by_derived_columns(
        docs,
        lambda texts: decontamination.find_leaks(texts, benchmark),
        "NOT contaminated",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: one row per document and sampled ``epoch``, with ``size`` and per-source statistics."""
    return mixing.repeat_documents(jobs.build_standard_mix(docs)).drop(
        "copies", "taken"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
