"""Helpers for passing whole texts to Python in bounded chunks and normalizing them into code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staywatch.functions.parsing import named
from staywatch.llm.frames import add_struct_fields
from staywatch.models.batches import broadcast_value

# Approximate amount of text per kernel call, small enough for its working arrays to stay in the CPU caches.
CHUNK_BYTES = 1 << 18

# Number of characters of a very long text that a kernel processes at once.
WINDOW_CHARS = 1 << 19

# Per-row overhead added to the text size, which caps a chunk of short texts at 256 rows.
ROW_BYTES = 1 << 10

SPACE, BREAK = ord(" "), 0

# Unicode has no letters or digits from this code point on.
_LETTER_CODE_POINT_LIMIT = 0x40000

TextKernel = Callable[[list[str]], Sequence[tuple]]


def sanitize_text(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 repaired."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def stretches(costs: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` ranges that each cost less than ``budget``, excluding their last element."""
    chunk_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(costs)])
    )


def chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield consecutive lists of texts of about :data:`CHUNK_BYTES` each, without splitting any text."""
    for start, stop in stretches(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, CHUNK_BYTES
    ):
        yield texts[start:stop].to_pylist()


def sliding_windows(length: int, overlap: int) -> list[slice]:
    """Return overlapping slices covering ``length`` positions, to bound the working memory for a very long text."""
    return [
        slice(start, start + WINDOW_CHARS + overlap)
        for start in range(0, length, WINDOW_CHARS)
    ]


def annotate_documents(
    docs: DataFrame, text: str, kernel_factory: Callable[[], TextKernel], schema: str
) -> DataFrame:
    """Add the columns of ``schema`` to every row, without a shuffle.

    ``kernel_factory`` is broadcast and called once per task. The kernel returns one tuple per text.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)
    get_factory = broadcast_value(docs.sparkSession, kernel_factory)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = get_factory()()
        return (
            pa.array(kernel(chunk), result_type)
            for texts in batches
            for chunk in chunk_texts(texts)
        )

    return add_struct_fields(
        docs,
        F.arrow_udf(apply_kernel, result_schema)(sanitize_text(text)),
        result_schema.names,
    )


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the Unicode major ``categories`` and maps the rest to a space."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32, _LETTER_CODE_POINT_LIMIT)


class NormalizedTexts(NamedTuple):
    """Texts concatenated into one code point array, each padded with spaces and followed by a run of :data:`BREAK`."""

    codes: np.ndarray
    starts: np.ndarray
    places: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def offsets(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert positions to character offsets into the original texts at ``text_indices``."""
        return (
            self.places.take(positions, mode="clip")
            - self.places[self.starts[text_indices]]
            - 1
        )


def fold(texts: Sequence[str], table: np.ndarray, gap: int) -> NormalizedTexts:
    """Normalize the texts through ``table``, collapse runs of spaces, and separate the texts by ``gap`` break codes."""
    padding = " " * (gap + 1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + gap + 2
    joined = " " + f"{padding} ".join(texts) + padding
    codes = table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    ends = np.cumsum(lengths)
    codes[(ends[:, None] - np.arange(1, gap + 1)).ravel()] = BREAK
    non_space = codes != SPACE
    source_positions = np.flatnonzero(np.append(True, non_space[1:] | non_space[:-1]))
    return NormalizedTexts(
        codes.take(source_positions),
        np.searchsorted(source_positions, ends - lengths),
        source_positions,
    )
