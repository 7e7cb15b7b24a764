"""Document quality filtering by perplexity under a model trained on trusted text, with per-language cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nearest_rank_index
from staywatch.functions.parsing import named
from staywatch.llm.frames import find_cumulative_cutoffs
from staywatch.llm.kneser_ney import (
    UNITS_PER_NAT,
    TrigramModel,
    compute_total_surprisal,
)
from staywatch.llm.texts import sanitize_text
from staywatch.operators.skew import join_group_summary
from staywatch.workspace import stage

# Placeholder for null ids during scoring.
_NULL_ID_SENTINEL = -(2**63)


def score_quality(
    docs: DataFrame,
    model: TrigramModel,
    quantile: float = 0.9,
    waves: int = 3,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``cutoff`` and a ``kept`` flag for each row.

    Perplexity is computed over all words plus the end-of-text token. The cutoff is the exact ``quantile``
    over all documents of the language, and is inclusive. Texts from the model's training data score
    lower than comparable unseen texts. More ``waves`` use less scratch disk but take longer.

    A null language forms its own group. A null text or one without words has no perplexity and is not
    kept. Rows with the same id, or a null id, are scored together as one document, so duplicating a row
    does not change its perplexity. Other columns are ignored, and empty input gives empty output.
    """
    scoring_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    totals = compute_total_surprisal(
        docs.select(scoring_id.alias("doc_id"), sanitize_text(text).alias("text")),
        model,
        waves,
    )
    mean_surprisal = F.round(F.col("surprise") / F.col("n_tokens")).cast("long")
    doc_keys = docs.select(
        "doc_id", named(lang).alias("group"), scoring_id.alias("scored_as")
    )
    doc_scores = totals.select(
        F.col("doc_id").alias("scored_as"), mean_surprisal.alias("key")
    )
    scored = stage(
        join_group_summary(doc_keys, doc_scores, ["scored_as"], "left"), "perplexities"
    )

    valid_scores = scored.dropna(subset="key").select(
        "group", "key", F.lit(1).alias("weight")
    )
    target_ranks = valid_scores.groupBy("group").agg(
        (nearest_rank_index(F.count("*"), quantile) + 1).alias("goal")
    )
    cutoffs = find_cumulative_cutoffs(valid_scores, target_ranks).select(
        "group", F.col("key").alias("cutoff")
    )
    return join_group_summary(scored, cutoffs, ["group"], "left").select(
        "doc_id",
        F.col("group").alias("lang"),
        F.exp(F.col("key") / UNITS_PER_NAT).alias("perplexity"),
        F.exp(F.col("cutoff") / UNITS_PER_NAT).alias("cutoff"),
        F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)).alias("kept"),
    )
