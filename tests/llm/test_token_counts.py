"""Tests for token counting, validated against two reference tokenizers."""

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staywatch.llm import jobs
from staywatch.llm.token_counts import (
    UnigramVocabulary,
    _make_word_token_counter,
    count_tokens,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    add_conflicting_columns,
)


def build_reference_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    reserved_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * vocabulary.byte_fallback)),
    ]
    pieces = [
        *((piece, min_score) for piece in reserved_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("abé漢", max_size=12),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, word
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert _make_word_token_counter(vocabulary)(word) == len(
        build_reference_tokenizer(vocabulary).encode(f" {word}")
    )


def test_segmentation_tie_break_prefers_longer_last_piece():
    assert (
        _make_word_token_counter(
            UnigramVocabulary(
                {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
            )
        )("abc")
        == 3
    )


def test_count_tokens_handles_edge_cases_with_saved_tokenizer(spark, tmp_path):
    scores = {"▁": -1.5, "ka": -2.0, "▁ki": -2.5, "k": -4.0, "x": -3.0, "xx": -6.0}
    tokenizer = build_reference_tokenizer(UnigramVocabulary(scores))
    tokenizer.save(str(tmp_path / "unigram.json"))
    vocabulary = UnigramVocabulary.load(str(tmp_path / "unigram.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        " ka  ki ",
        "ka▁ki",
        "same",
        "same",
        generate_text(1, 60_000),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "N_TOKENS", "_n_tokens"
    )
    result_df = count_tokens(docs_df, vocabulary)
    assert result_df.columns == ["doc_id", "text", "_n_tokens", "odd.name", "n_tokens"]
    assert [row.n_tokens for row in collect_sorted_by_id(result_df)] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []
    assert (
        count_tokens(spark.sql("SELECT string(X'6B61FF') AS text"), vocabulary)
        .select("n_tokens")
        .first()[0]
        == 3
    )


def test_sample_corpus_counts_match_reference_tokenizers(spark, sample_root):
    path = jobs.tokenizer_path(jobs.COUNTING_VOCABULARY)
    table = pq.read_table(sample_root / "sf0.001" / "documents.parquet").to_pydict()
    counts_by_doc = dict(
        jobs.document_token_counts(spark, str(sample_root / "sf0.001")).collect()
    )
    encoded = build_reference_tokenizer(UnigramVocabulary.load(path)).encode_batch(
        table["text"]
    )
    assert counts_by_doc == dict(zip(table["doc_id"], map(len, encoded)))
    sentencepiece_total = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=path).encode(table["text"]),
        )
    )
    assert sum(counts_by_doc.values()) == pytest.approx(sentencepiece_total, rel=0.03)
