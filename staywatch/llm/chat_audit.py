"""Round-trip checks for formatted conversations: verify that no turn is lost and the loss mask covers the right text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywatch.llm.chat import ChatCodec
from staywatch.models.batches import broadcast_value

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def compute_conversation_digests(examples: DataFrame, codec: ChatCodec) -> DataFrame:
    """Compute one digest row per conversation, using only :func:`~staywatch.llm.chat.format_conversations` output.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the decoded tokens selected by the loss mask. The parts of a long
    conversation are decoded in parallel. Only the hashing, which cannot be split, is sequential.
    """
    get_codec = broadcast_value(examples.sparkSession, codec)
    digest_schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    part_schema = StructType(
        [*digest_schema, *StructType.fromDDL("part bigint, turns binary, loss binary")]
    )

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_codec = get_codec()
        for batch in batches:
            for conv_id, part, formatted, *token_columns in zip(*batch.columns):
                part, formatted = part.as_py(), formatted.as_py()
                turns = local_codec.parse(formatted)
                loss_text = local_codec.masked_text(
                    *(
                        column.values.to_numpy(zero_copy_only=False)
                        for column in token_columns
                    )
                )
                transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
                payloads = {"turns": transcript.encode(), "loss": loss_text.encode()}
                if part is None:
                    payloads = {
                        f"{name}_sha256": hashlib.sha256(payload).hexdigest()
                        for name, payload in payloads.items()
                    }
                counts = dict(
                    zip(_COUNT_COLUMNS, (len(turns), len(loss_text), len(formatted)))
                )
                yield {"conv_id": conv_id.as_py(), "part": part, **counts, **payloads}

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            merged = next(parts)
            hashers = {
                name: hashlib.sha256(merged[name])
                for name in ("turns", "loss")
                if merged["part"] is not None
            }
            for part in parts:
                merged |= {name: merged[name] + part[name] for name in _COUNT_COLUMNS}
                for name, hasher in hashers.items():
                    hasher.update(part[name])
            yield merged | {
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            }

    parts = examples.select("conv_id", "part", "formatted", "input_ids", "loss_mask")
    parts = parts.mapInArrow(
        lambda batches: _to_record_batches(decode_parts(batches), part_schema),
        part_schema,
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        lambda batches: _to_record_batches(merge_parts(batches), digest_schema),
        digest_schema,
    )


def _to_record_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(rows, 32)):
        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
