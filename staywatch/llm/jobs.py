"""Jobs that run each corpus operator on a full table in a data directory. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import (
    chat,
    chat_audit,
    decontamination,
    kneser_ney,
    language_id,
    licences,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    toxicity,
    vector_index,
    vector_search,
)
from staywatch.llm.frames import join_narrow_table
from staywatch.operators.ranking import add_row_numbers
from staywatch.plans.tables import read_table
from staywatch.workspace import stage

# Default tokenizer files, loaded from TOKENIZER_DIR unless a job is given an explicit path.
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"

# The standard mix: round-robin source weights, a target of 1.5x the corpus size, and at most two epochs per source.
MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2.0


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to a folder that holds {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split excluded from classifier training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def load_labelled_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str, label: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``label`` column for labelled documents. Conflicting labels resolve to the maximum."""
    raw_labels = read_table(spark, data_dir, "labels").select("doc_id", label).dropna()
    labels = stage(
        raw_labels.groupBy("doc_id").agg(F.max(label).alias(label)), "labels"
    )
    return join_narrow_table(docs.select("doc_id", "text"), labels, ["doc_id"])


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    return toxicity.fit_toxicity_model(
        load_labelled_documents(spark, docs.filter(~is_held_out()), data_dir, "toxic")
    )


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return language_id.fit_language_model(docs.filter(~is_held_out()))


def build_standard_mix(
    docs: DataFrame, seed: int = 0, size: Column | None = None
) -> DataFrame:
    """Mix the sources, assigning :data:`MIX_WEIGHTS` round-robin in code point order with nulls last."""
    ranked_sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit(list(MIX_WEIGHTS))[F.col("place") % len(MIX_WEIGHTS)]
    return mixing.mix_sources(
        docs,
        ranked_sources.select("source", weight.alias("weight")),
        MIX_VOLUME,
        MIX_EPOCHS,
        seed,
        size,
    )


def compute_round_trip_digests(
    turns: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Format the conversations with the default template and return digests of the output."""
    codec = chat.ChatCodec(tokenizer or tokenizer_path(CHAT_TOKENIZER))
    return chat_audit.compute_conversation_digests(
        chat.format_conversations(turns, codec), codec
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    unigram_vocab = token_counts.UnigramVocabulary.load(
        vocabulary or tokenizer_path(COUNTING_VOCABULARY)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), unigram_vocab
    ).select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size")),
        "sizes",
    )
    mixed = build_standard_mix(doc_sizes, seed, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of each one whose id is divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return vector_search.nearest_neighbours(
        vector_index.build_index(embeddings), queries, k
    )


def document_quality(
    spark: SparkSession, data_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on all documents labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = kneser_ney.train_trigram_model(
        load_labelled_documents(spark, docs, data_dir, "quality").filter("quality = 1")
    )
    return quality.score_quality(docs, model, quantile)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    score = F.col("toxicity")
    prediction_cols = [
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    ]
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *prediction_cols,
        F.size("toxic_hits").alias("n_hits"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that match benchmark passages."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    annotated = decontamination.find_leaks(docs, benchmark)
    return annotated.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_language(docs, train_language_model(docs))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    annotated = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return annotated.select("doc_id", "licence", "licence_kind", "dice", "licences")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Format each conversation as text, token ids and a loss mask."""
    codec = chat.ChatCodec(tokenizer or tokenizer_path(CHAT_TOKENIZER))
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), codec
    )
