"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of ``m`` characters shares at least ``m + 1 - q * (k + 1)`` q-grams
with any text within ``k`` edits of it, and these lie on ``k + 1`` adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and only bands that meet the bound are aligned
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches", 2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.arrays import distinct, concat_ranges, run_starts
from staywatch.llm.frames import unique_column_name
from staywatch.llm.texts import (
    BREAK,
    NormalizedTexts,
    annotate_documents,
    fold,
    folding_table,
    stretches,
    sanitize_text,
    sliding_windows,
)
from staywatch.workspace import stage

# Approximate number of benchmark characters per broadcast index. Larger benchmarks take multiple passes.
INDEX_CHARS = 4_000_000

# Stride, in passage lengths, of the overlapping chunks that long items are split into and distributed across passes.
PIECE_PASSAGES = 8

# Batch sizes for counting q-gram hits and for aligning bands.
HITS_AT_ONCE, BANDS_AT_ONCE = 1 << 21, 1 << 7

# The q-gram length for the second-stage filter, which runs within each candidate band.
_SHORT_NGRAM_LENGTH = 4

_LEAKS_SCHEMA = "array<struct<item_id bigint, start int, end int, edits int>>"

# An odd number close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LeakRule:
    """Match criteria: a leak is a passage of a benchmark item matched within ``error_rate`` edits per character.

    A passage is any substring of at least ``passage_chars`` characters, or the whole of a shorter
    item. Items shorter than ``min_chars`` are skipped because they can match by chance.
    """

    error_rate: float = 0.1
    passage_chars: int = 50
    min_chars: int = 32
    gram: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_rate <= 0.25
            and 1 <= self.gram <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                f"Need an error rate of 0 to 0.25 and gram <= min_chars <= passage_chars, got {self}."
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    @property
    def least_lengths(self) -> np.ndarray:
        """The minimum passage length that allows each edit distance, indexed by distance.

        Lengths stop below twice ``passage_chars``, because one half of any longer match is itself a match.
        """
        budgets = self.budget(np.arange(2 * self.passage_chars))
        return np.searchsorted(budgets, np.arange(budgets[-1] + 1))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
) -> DataFrame:
    """Add ``leaks``, the spans that match an item of ``benchmark(item_id, text)``, and a ``contaminated`` flag.

    Matching is case-insensitive and treats any run of non-alphanumeric characters as one space. Each
    leak has the ``item_id``, the ``start`` and ``end`` code point offsets of the merged overlapping
    passages, and the minimum number of ``edits`` among them. Leaks are sorted, and tied items are
    all reported.

    Null and empty texts are never contaminated, and an empty benchmark matches nothing. Null items
    are skipped, duplicate items count once, duplicate documents are each checked, and empty input
    produces empty output. The documents are never shuffled.
    """
    chunks = _chunk_benchmark(benchmark, rule)
    padded_chars = chunks.agg(F.count("*") * F.max(F.length("text"))).first()[0]
    n_passes = math.ceil((padded_chars or 1) / INDEX_CHARS)
    leak_cols = [
        unique_column_name(docs, f"leaks{pass_id}") for pass_id in range(n_passes)
    ]
    for pass_id, leak_col in enumerate(leak_cols):
        pass_chunks = chunks.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_id
        )
        index = PassageIndex(pass_chunks.collect(), rule, folding_table("LMN"))
        # Materialize between passes so that a task never holds more than one index.
        docs = annotate_documents(
            stage(docs, "leaks") if pass_id else docs,
            text,
            lambda: index.leaks,
            f"{leak_col} {_LEAKS_SCHEMA}",
        )
    leaks = F.aggregate(
        F.sort_array(F.concat(*leak_cols)), F.array().cast(_LEAKS_SCHEMA), _append_leak
    )
    return (
        docs.withColumn("leaks", leaks)
        .withColumn("contaminated", F.size("leaks") > 0)
        .drop(*leak_cols)
    )


class PassageIndex:
    """An inverted q-gram index over normalized chunks of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: LeakRule, table: np.ndarray
    ) -> None:
        self.table = table
        normalized = [
            (item_id, fold([text], table, gap=0).codes[1:-1]) for item_id, text in items
        ]
        # Sort by length so that chunks aligned in the same batch need little padding.
        chunks = sorted(
            (chunk for chunk in normalized if len(chunk[1]) >= rule.min_chars),
            key=lambda chunk: len(chunk[1]),
        )
        self.item_ids = [item_id for item_id, _ in chunks]
        self.lengths = np.array([len(chunk) for _, chunk in chunks], np.int64)
        max_length = int(self.lengths.max(initial=0))
        self.passages = np.zeros((len(chunks), max_length), np.uint32)
        for row, (_, chunk) in zip(self.passages, chunks):
            row[: len(chunk)] = chunk
        # Minimum match length for each chunk and edit distance.
        self.needed = np.maximum(
            rule.least_lengths, np.minimum(self.lengths, rule.passage_chars)[:, None]
        )
        self.slack = len(rule.least_lengths) - 1
        # A band spans two adjacent bins of 2**bin_bits diagonals, enough for any alignment within the edit budget.
        self.bin_bits = self.slack.bit_length()
        # Reduce q until the lemma guarantees q shared q-grams, a threshold that one shared word rarely meets.
        n_exact_runs = np.arange(self.slack + 1) + 1
        self.gram = int(
            ((self.needed + 1) // (n_exact_runs + 1)).min(initial=rule.gram)
        )
        self.least_shared = (self.needed + 1 - self.gram * n_exact_runs).min(axis=1)

        n_grams = self.lengths - self.gram + 1
        chunk_ids = np.repeat(np.arange(len(chunks)), n_grams)
        offsets = concat_ranges(0, n_grams)
        self.slot_bits = min(len(chunk_ids).bit_length() + 3, 24)
        slots = self._slots(self.passages.ravel())[chunk_ids * max_length + offsets]
        self.bounds = np.append(
            0, np.cumsum(np.bincount(slots, minlength=1 << self.slot_bits))
        ).astype(np.int32)
        self.occupied = np.diff(self.bounds) > 0
        # Adding a text position to an entry gives the chunk id in the high 32 bits and the diagonal in the low 32.
        self.entries = ((chunk_ids << 32) + max_length - offsets)[np.argsort(slots)]

    def leaks(self, texts: list[str]) -> list[tuple]:
        """Return the leaks found in each text."""
        matches_by_text = [[] for _ in texts]
        if self.item_ids:
            # The gap is wide enough that no alignment within the edit budget can span two texts.
            normalized = fold(texts, self.table, gap=self.slack + 1)
            bands = self._promising_bands(normalized.codes)
            dense_bands = [
                batch[self._has_dense_passage(normalized.codes, batch)]
                for batch in _batch_bands(bands)
            ]
            for batch in _batch_bands(np.concatenate([bands[:0], *dense_bands])):
                for text_id, chunk_id, start, end, edits in self._alignments(
                    normalized, batch
                ):
                    matches_by_text[text_id].append(
                        (
                            self.item_ids[chunk_id],
                            max(start, 0),
                            min(end, len(texts[text_id])),
                            edits,
                        )
                    )
        return [(_merge_overlapping_matches(matches),) for matches in matches_by_text]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only inflate counts, so no match is missed."""
        hashes = np.zeros(max(len(codes) - self.gram + 1, 0), np.uint32)
        for shift in range(self.gram):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint32(32 - self.slot_bits)).astype(np.int64)

    def _promising_bands(self, codes: np.ndarray) -> np.ndarray:
        """Return the candidate bands with enough shared q-grams, each encoded as its chunk id and first diagonal."""
        band_span = self.passages.shape[1] + (2 << self.bin_bits)
        candidates = (
            bands
            for window in sliding_windows(len(codes), band_span)
            for bands in self._bands_in(codes, window, band_span)
        )
        return distinct(np.concatenate([np.zeros(0, np.int64), *candidates]))

    def _bands_in(
        self, codes: np.ndarray, window: slice, band_span: int
    ) -> Iterator[np.ndarray]:
        """Yield the candidate bands in a window. Batches overlap by ``band_span`` so each band fits entirely in one."""
        slots = self._slots(codes[window])
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots.take(positions)
        positions = positions + window.start
        entry_starts = self.bounds.take(slots)
        n_hits = self.bounds.take(slots + 1) - entry_starts
        for start, stop in stretches(n_hits, HITS_AT_ONCE):
            batch = slice(start, stop + band_span)
            hits = self.entries.take(
                concat_ranges(entry_starts[batch], n_hits[batch])
            ) + np.repeat(positions[batch], n_hits[batch])
            hits >>= self.bin_bits
            hits.sort()
            bin_starts = run_starts(hits)
            bins = hits.take(bin_starts)
            last_required_hit = (
                bin_starts + self.least_shared.take(bins >> (32 - self.bin_bits)) - 1
            )
            meets_threshold = (last_required_hit < len(hits)) & (
                hits.take(last_required_hit, mode="clip") <= bins + 1
            )
            yield bins[meets_threshold] << self.bin_bits

    def _compared(
        self, codes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's start offset in the text and a character match mask indexed by (band, diagonal, chunk position).

        The mask covers the diagonals that an alignment can reach from a q-gram in the band's first bin.
        """
        chunk_ids = bands >> 32
        length = self.lengths[chunk_ids].max()
        width = (1 << self.bin_bits) + 2 * self.slack
        band_starts = (bands & 0xFFFFFFFF) - self.passages.shape[1] - self.slack
        positions = band_starts[:, None] + np.arange(length + width - 1)
        regions = np.where(positions < 0, BREAK, codes.take(positions, mode="clip"))
        return (
            band_starts,
            sliding_window_view(regions, length, axis=1)
            == self.passages[chunk_ids, None, :length],
        )

    def _has_dense_passage(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return whether each band also meets the q-gram bound for short q-grams, counted per passage instead of per chunk."""
        _, is_match = self._compared(codes, bands)
        q = min(self.gram, _SHORT_NGRAM_LENGTH)
        for _ in range(q - 1):
            is_match = is_match[:, :, 1:] & is_match[:, :, :-1]
        prefix_sums = np.zeros((len(bands), is_match.shape[2] + 1), np.int32)
        np.cumsum(is_match.any(axis=1), axis=1, out=prefix_sums[:, 1:])
        is_dense = np.zeros(len(bands), bool)
        min_lengths = self.needed[bands >> 32]
        for length in distinct(min_lengths[min_lengths < prefix_sums.shape[1] + q - 1]):
            n_shared = (
                prefix_sums[:, length - q + 1 :] - prefix_sums[:, : q - length - 1]
            ).max(axis=1)
            is_dense |= (min_lengths[:, 0] <= length) & (
                n_shared >= length + 1 - q * (min_lengths <= length).sum(axis=1)
            )
        return is_dense

    def _alignments(
        self, normalized: NormalizedTexts, bands: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Align all passages of all bands together, one edit per iteration. Yield (text id, chunk id, start, end, edits)."""
        chunk_ids, (band_starts, is_match) = bands >> 32, self._compared(
            normalized.codes, bands
        )
        is_match = np.pad(is_match, ((0, 0), (0, 0), (1, 0)))
        width = is_match.shape[1]
        rows = np.arange(is_match.shape[2], dtype=np.int32)
        last_mismatch = np.maximum.accumulate(
            np.where(is_match.ravel(), 0, np.arange(is_match.size))
        ).reshape(is_match.shape)

        # Each DP cell holds the earliest start of an alignment that ends there, encoded as row * width + diagonal.
        dp = np.broadcast_to(
            rows * width + np.arange(width, dtype=np.int32)[:, None], is_match.shape
        ).copy()
        edits = np.full(is_match.shape, self.slack + 1, np.int32)
        match_starts = np.zeros_like(edits)
        for n_edits, min_lengths in enumerate(
            self.needed[chunk_ids].T.astype(np.int32)
        ):
            extended = dp.take(last_mismatch)
            is_new_match = (
                extended < (rows - min_lengths[:, None, None] + 1) * width
            ) & (edits > n_edits)
            edits[is_new_match], match_starts[is_new_match] = (
                n_edits,
                extended[is_new_match],
            )
            np.minimum(extended[:, :, 1:], extended[:, :, :-1], out=dp[:, :, 1:])
            np.minimum(dp[:, :-1, 1:], extended[:, 1:, :-1], out=dp[:, :-1, 1:])
            np.minimum(dp[:, 1:, 1:], extended[:, :-1, 1:], out=dp[:, 1:, 1:])

        padded_edits = np.pad(
            edits, ((0, 0), (1, 1), (1, 0)), constant_values=self.slack + 1
        )
        is_local_min = (edits <= padded_edits[:, :-2, 1:]) & (
            edits <= padded_edits[:, 2:, 1:]
        )
        is_local_min &= (edits <= padded_edits[:, 1:-1, :-1]) & (
            edits <= padded_edits[:, 2:, :-1]
        )
        best_cells = np.nonzero(
            is_local_min
            & (edits <= self.slack)
            & (rows <= self.lengths[chunk_ids, None, None])
        )
        band, diagonal, row = best_cells
        starts = band_starts[band] + sum(np.divmod(match_starts[best_cells], width))
        ends = band_starts[band] + diagonal + row
        text_ids = normalized.owners((starts + ends) // 2)
        spans = (
            normalized.offsets(starts, text_ids),
            normalized.offsets(ends - 1, text_ids) + 1,
        )
        return zip(
            *(
                column.tolist()
                for column in (text_ids, chunk_ids[band], *spans, edits[best_cells])
            )
        )


def _batch_bands(bands: np.ndarray) -> Iterator[np.ndarray]:
    return (
        bands[start : start + BANDS_AT_ONCE]
        for start in range(0, len(bands), BANDS_AT_ONCE)
    )


def _chunk_benchmark(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Split items into distinct ``(item_id, text)`` chunks of bounded length that overlap by two passages and two spaces."""
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), normalized_text.alias("text")
    )
    stride = PIECE_PASSAGES * rule.passage_chars
    overlap = 2 * rule.passage_chars + 2
    starts = F.sequence(
        F.lit(0), F.greatest(F.length("text") - overlap, F.lit(0)), F.lit(stride)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("text", start + 1, stride + overlap)
    )
    return items.select("item_id", F.explode(chunks).alias("text")).distinct()


def _append_leak(leaks: Column, leak: Column) -> Column:
    """Append the next sorted leak, or merge it into the last one. An item's leaks from different passes can overlap."""
    last = F.try_element_at(leaks, F.lit(-1))
    merged = last.withField("end", F.greatest(last["end"], leak["end"]))
    merged = merged.withField("edits", F.least(last["edits"], leak["edits"]))
    overlaps = last["item_id"].eqNullSafe(leak["item_id"]) & (
        leak["start"] <= last["end"]
    )
    all_but_last = F.slice(leaks, 1, F.size(leaks) - 1)
    return F.when(overlaps, F.array_append(all_but_last, merged)).otherwise(
        F.array_append(leaks, leak)
    )


def _merge_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    """Merge each item's overlapping matches, keeping the minimum edit count."""
    spans_by_item: dict[int | None, list[tuple[int, int, int]]] = {}
    for item_id, start, end, edits in sorted(matches, key=lambda match: match[1]):
        spans = spans_by_item.setdefault(item_id, [])
        if spans and start <= spans[-1][1]:
            start, prev_end, prev_edits = spans.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        spans.append((start, end, edits))
    return [
        (item_id, *span) for item_id, spans in spans_by_item.items() for span in spans
    ]
