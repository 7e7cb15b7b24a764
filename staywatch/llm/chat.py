"""Format conversations as training examples: text, token IDs, and a loss mask aligned by character offsets."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staywatch.llm.texts import TextKernel, annotate_documents, sanitize_text
from staywatch.operators.ranking import add_running_totals
from staywatch.operators.skew import materialize_hot_keys, split_by_hot_keys

# Fixed per-turn overhead, added to the role and text lengths when sizing parts.
TURN_OVERHEAD_CHARS = 32

_EXAMPLE_SCHEMA = """formatted string, input_ids array<int>, loss_mask array<boolean>,
    turn_spans array<struct<role string, start int, end int, first_token int, end_token int>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens that delimit a turn: ``opening``, role, ``separator``, text, ``closing``. Each is a single token.

    ``foreign`` lists control tokens from other templates, which are also escaped.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "<|end|>"
    foreign: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
    )


class ChatCodec:
    """Renders and parses turns with a chat template, and registers the template's special tokens with the tokenizer.

    A control token inside a role or text is escaped by inserting a backslash after its first character,
    even if there are backslashes there already. Escaping is therefore reversible and leaves other text unchanged.
    """

    def __init__(
        self, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
    ) -> None:
        self.template = template
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens(
            [template.opening, template.separator, template.closing]
        )
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        control_tokens = sorted({*special_tokens, *template.foreign})
        reserved_chars = {"\\", *(token[0] for token in control_tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in control_tokens
        ):
            raise ValueError(
                f"Control strings must not hold a backslash or, further in, a first character: {control_tokens}"
            )
        pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in control_tokens
        )
        self._to_escape = re.compile(pattern)
        self._to_unescape = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._to_unescape.sub(r"\1", text)

    def render(self, turns: Iterable[Sequence[str]]) -> tuple[str, np.ndarray]:
        """Render ``(role, text)`` turns, returning the formatted string and the character span of each turn's text."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = (
                f"{self.template.opening}{self.escape(role)}{self.template.separator}"
            )
            body = self.escape(text)
            segments += [header, body, self.template.closing]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.template.closing)
        return "".join(segments), np.array(spans)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted string into ``(role, text)`` turns. Inverse of :meth:`render`."""
        turns = [
            turn.removeprefix(self.template.opening)
            for turn in formatted.split(self.template.closing)[:-1]
        ]
        return [
            tuple(map(self.unescape, turn.split(self.template.separator)))
            for turn in turns
        ]

    def masked_text(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the tokens where ``loss_mask`` is true."""
        spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        decoded = (
            self.tokenizer.decode(
                input_ids[start:end].tolist(), skip_special_tokens=False
            )
            for start, end in spans
        )
        return "".join(map(self.unescape, decoded))


def format_conversations(
    turns: DataFrame,
    codec: ChatCodec,
    loss_roles: Collection[str] = ("assistant",),
    learn_to_stop: bool = False,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training example per conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``input_ids``, ``loss_mask`` and ``turn_spans``.
    Each conversation is tokenized in a single pass, and turns are located by binary search over the token
    offsets. The loss mask covers exactly the text of turns from ``loss_roles``, plus their end-of-turn
    token if ``learn_to_stop`` is set.

    ``part`` is null unless a conversation exceeds ``part_chars``, in which case it is split at turn boundaries
    into parts with increasing numbers. Concatenating them in order gives the full text, token IDs and mask.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.
    Rows with a null ``turn`` sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces empty output.
    """

    def encode_conversation(turns_json: str) -> tuple:
        messages = json.loads(turns_json)
        formatted, spans = codec.render(messages)
        encoding = codec.tokenizer.encode(formatted, add_special_tokens=False)
        token_starts, token_ends = zip(*encoding.offsets)
        first_tokens = np.searchsorted(token_starts, spans[:, 0])
        end_tokens = np.searchsorted(token_ends, spans[:, 1], "right")
        loss_mask = np.zeros(len(encoding), bool)
        turn_spans = []
        for (role, _), span, first_token, end_token in zip(
            messages, spans.tolist(), first_tokens.tolist(), end_tokens.tolist()
        ):
            loss_mask[first_token : end_token + learn_to_stop] = role in loss_roles
            turn_spans.append((role, *span, first_token, end_token))
        return formatted, encoding.ids, loss_mask, turn_spans

    def make_kernel() -> TextKernel:
        return lambda chunk: list(map(encode_conversation, chunk))

    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        F.array(sanitize_text("role"), sanitize_text("text")).alias("said"),
    )
    parts = _assign_parts(
        turns.select("conv_id", turn_struct.alias("turn")), part_chars
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))["said"]
    conversations = parts.groupBy("conv_id", "part").agg(
        F.to_json(sorted_turns).alias("turns")
    )
    return annotate_documents(
        conversations, "turns", make_kernel, _EXAMPLE_SCHEMA
    ).drop("turns")


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add the ``part`` column. Running totals for long conversations are range-partitioned to avoid a single task."""
    turn_size = F.length(F.array_join("turn.said", "")) + TURN_OVERHEAD_CHARS
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    short_convs, long_convs = split_by_hot_keys(
        turns,
        materialize_hot_keys(
            conv_sizes.filter(F.col("size") > part_chars).drop("size")
        ),
    )
    unsplit = short_convs.withColumn("part", F.lit(None).cast("long"))
    if long_convs is None:
        return unsplit
    with_totals = add_running_totals(
        long_convs, ["turn"], {"through": turn_size}, by=["conv_id"]
    )
    return unsplit.union(
        with_totals.select(
            "conv_id", "turn", F.floor((F.col("through") - turn_size) / part_chars)
        )
    )
