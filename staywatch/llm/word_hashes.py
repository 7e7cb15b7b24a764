"""Vectorized word hashing for batches of texts that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import xxhash

# Words up to this many bytes use vectorized hashing in 8-byte chunks. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Entry n is the bitmask that keeps the first n bytes of a little-endian 64-bit integer.
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased words, split on ASCII whitespace, and the word count of each text."""
    encoded = [text.lower().encode() for text in texts]
    buffer = b" ".join([b"", *encoded, b" " * 8])
    byte_values = np.frombuffer(buffer, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_windows[starts[word_indices] + offset] & _LEADING_BYTE_MASKS.take(
            lengths[word_indices] - offset, mode="clip"
        )

    hashes = _mix_bits(
        lengths.astype(np.uint64) * _INCREMENT ^ read_chunk(slice(None), 0)
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining_idx = np.flatnonzero(lengths > offset)
        hashes[remaining_idx] = _mix_bits(
            hashes[remaining_idx] ^ read_chunk(remaining_idx, offset)
        )
    for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            buffer[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, text_starts))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)
