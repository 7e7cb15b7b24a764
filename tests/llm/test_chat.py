"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import jobs, jobs_sql
from staywatch.llm.chat import ChatCodec, ChatTemplate, format_conversations
from staywatch.llm.chat_audit import compute_conversation_digests
from staywatch.operators import ranking
from staywatch.sources.files import create_small_df
from tests.comparing import assert_matches_sql, create_duckdb_connection
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "\\",
    "|end|>",
    "<|turn|>",
    "<|text|>",
    "<|endoftext|>",
    "</s>",
    "[",
    "/INST]",
    " ",
    "\n",
    "é🙂",
]


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(jobs.tokenizer_path(jobs.CHAT_TOKENIZER))


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.lists(st.sampled_from(FRAGMENTS)).map("".join)] * 2),
        min_size=1,
        max_size=3,
    )
)
def test_escaping_is_reversible_and_prevents_special_token_injection(codec, turns):
    formatted, spans = codec.render(turns)
    assert codec.parse(formatted) == turns
    assert [codec.unescape(formatted[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]
    special_tokens = codec.tokenizer.get_added_tokens_decoder()
    assert sum(
        token in special_tokens for token in codec.tokenizer.encode(formatted).ids
    ) == 3 * len(turns)
    assert not any(control_token in formatted for control_token in ChatTemplate.foreign)


def test_loss_mask_covers_assistant_text_and_end_token_when_requested(spark, codec):
    turns_df = create_small_df(
        spark, [(1, 1, "assistant", " Hi there"), (1, 0, "user", "Hello")], SCHEMA
    )
    row = format_conversations(turns_df, codec, learn_to_stop=True).first()
    assert (
        row.formatted
        == "<|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|> Hi there<|end|>"
    )
    loss_tokens = [
        token
        for token, in_loss in zip(row.input_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert (
        codec.tokenizer.decode(loss_tokens, skip_special_tokens=False)
        == " Hi there<|end|>"
    )
    assert [
        codec.tokenizer.decode(row.input_ids[s.first_token : s.end_token])
        for s in row.turn_spans
    ] == [row.formatted[s.start : s.end] for s in row.turn_spans]
    assert (
        compute_conversation_digests(
            format_conversations(turns_df.limit(0), codec), codec
        ).collect()
        == []
    )


def test_edge_cases_and_chunked_conversations_round_trip(spark, codec, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 50)
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, *FRAGMENTS, "<\\|end|>"])
    ]
    rows += [
        (2, turn // 2, ["user", "assistant"][turn % 3 % 2], generate_text(turn, 30))
        for turn in range(200)
    ]
    rows += [
        (3, None, None, "last"),
        (3, 5, "user", "twice"),
        (3, 5, "user", "twice"),
        (None, 0, "</s>", "no id"),
    ]
    rows += [(4, 0, "assistant", generate_text(1, 20_000))]
    turns_df = create_small_df(spark, rows[::-1], SCHEMA)
    conn = duckdb.connect()
    conn.register("conversations", turns_df.toArrow())
    examples_df = format_conversations(
        add_conflicting_columns(turns_df, "part", "size", "formatted"),
        codec,
        part_chars=9_000,
    )
    assert_matches_sql(
        compute_conversation_digests(examples_df, codec),
        conn,
        jobs_sql.CONVERSATION_DIGESTS,
    )

    parts = sorted(
        examples_df.filter("conv_id = 2").collect(), key=lambda row: row.part
    )
    unsplit_row = format_conversations(turns_df.filter("conv_id = 2"), codec).first()
    assert len(parts) > 3 and unsplit_row.part is None
    for col_name in ("formatted", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[col_name]] == list(
            unsplit_row[col_name]
        )


def test_sample_conversations_match_reference_sql(spark, codec, sample_root):
    sample_dir = sample_root / "sf0.001"
    digests_df = compute_conversation_digests(
        jobs.chat_examples(spark, str(sample_dir)), codec
    )
    assert_matches_sql(
        digests_df, create_duckdb_connection(sample_dir), jobs_sql.CONVERSATION_DIGESTS
    )
