"""Vocabulary of a trigram model, and the assignment of trigrams to shards.

The most frequent words are broadcast and have small ids. All others, the *tail*, stay in a table that is
joined to the texts, and use their hash with the sign bit set as id. The model treats both the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.arrays import lookup_sorted, concat_ranges
from staywatch.llm.packed_counts import Columns, count_distinct_rows, coalesce_chunks
from staywatch.llm.texts import chunk_texts
from staywatch.llm.word_hashes import hash_words
from staywatch.models.batches import broadcast_value
from staywatch.operators.skew import (
    scan_hot_key_hashes,
    get_shuffle_partitions,
    join_salted,
)
from staywatch.workspace import stage

# Reserved ids for out-of-vocabulary words, and for the start and end of a text.
UNKNOWN, BOUNDARY = 0, 1

# Maximum number of words to broadcast. It affects only where a word is looked up, not the results.
BROADCAST_WORDS = 1 << 21

_SIGN_BIT = -(2**63)

# Each shard is sized for at most this many tokens of the training corpus.
TOKENS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class NgramVocabulary:
    """Word ids and shard layout of a trigram model.

    ``hashes`` holds the broadcast words in descending frequency. ``counts`` holds the token count of each
    id, followed by the total for the tail. ``tail_words`` is the size of the tail, and ``rare_words`` the
    number of words below the minimum count.

    A trigram is stored as (middle, first, last) and sharded by its middle word. That co-locates it with
    everything its smoothing needs except the unigrams. Each word is assigned a shard range in
    proportion to its count. A word that would fill over half a shard is *split*: its trigrams are
    hash-partitioned across its range by their first word. All tail words share one range.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tail_words: int
    rare_words: int
    shard_tokens: int

    @property
    def shards(self) -> int:
        return int(self.counts.sum()) // self.shard_tokens + 1

    def is_split(self, word_ids: np.ndarray) -> np.ndarray:
        return (word_ids >= 0) & (
            self.counts.take(word_ids, mode="clip") * 2 > self.shard_tokens
        )

    def split_words(self) -> tuple[np.ndarray, list[list[int]]]:
        """Return the ids of the split words, and the first and last shard of each."""
        word_ids = np.flatnonzero(self.is_split(np.arange(len(self.counts) - 1)))
        ends = np.cumsum(self.counts)[word_ids]
        return (
            word_ids,
            (
                np.stack([ends - self.counts[word_ids], ends - 1], axis=1)
                // self.shard_tokens
            ).tolist(),
        )

    def with_tail(self, texts: DataFrame, tail: DataFrame) -> DataFrame:
        """Add a ``tail`` array column with the rows of the table ``tail(word, n)`` whose word occurs in ``text``."""
        if not self.tail_words:
            return texts.withColumn(
                "tail", F.lit(None).cast("array<struct<word bigint, n bigint>>")
            )
        get_hashes = broadcast_value(texts.sparkSession, self.hashes)

        def extract_non_broadcast_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = pd.Index(get_hashes())
            for batch in batches:
                row_ids = batch["row"].to_numpy()
                for chunk in chunk_texts(batch["text"]):
                    hashes, n_words = hash_words(chunk)
                    is_missing = index.get_indexer(hashes) < 0
                    *pairs, _ = count_distinct_rows(
                        np.repeat(row_ids[: len(chunk)], n_words)[is_missing],
                        hashes[is_missing] | _SIGN_BIT,
                    )
                    yield pa.record_batch(pairs, ["row", "word"])
                    row_ids = row_ids[len(chunk) :]

        indexed_texts = stage(
            texts.withColumn("row", F.monotonically_increasing_id()), "texts"
        )
        lookup_words = stage(
            indexed_texts.mapInArrow(
                extract_non_broadcast_words, "row bigint, word bigint"
            ),
            "other-words",
        )
        matched_words = join_salted(
            lookup_words, tail, ["word"], scan_hot_key_hashes(lookup_words, ["word"])
        )
        tail_by_row = matched_words.groupBy("row").agg(
            F.collect_list(F.struct("word", "n")).alias("tail")
        )
        return stage(
            indexed_texts.join(tail_by_row, "row", "left").drop("row"), "texts"
        )

    def reader(self) -> Callable[[pa.RecordBatch], Iterator[Columns]]:
        """Return a function that extracts trigrams from a batch of :meth:`with_tail`, one chunk of texts at a time.

        It yields each text's trigram count and, for each trigram, its shard, its three word ids, and the last
        word's ``n`` if that is a tail word. A text with words has one trigram per word plus one for its end.
        """
        index = pd.Index(self.hashes)
        starts = np.cumsum(self.counts) - self.counts
        first_shards = (starts // self.shard_tokens).astype(np.int32)
        split_mask = self.is_split(np.arange(len(starts)))
        split_mask[-1] = False

        def extract_trigrams(texts: list[str], tail: Columns) -> Columns:
            hashes, n_words = hash_words(texts)
            n_trigrams = n_words + (n_words > 0)
            last = np.full(n_trigrams.sum(), BOUNDARY, np.int64)
            tail_counts = np.zeros(n_trigrams.sum(), np.int64)
            positions = concat_ranges(np.cumsum(n_trigrams) - n_trigrams, n_words)
            vocab_indices = index.get_indexer(hashes)
            last[positions] = vocab_indices + 2
            missing_positions = positions[vocab_indices < 0]
            tail_ids = hashes[vocab_indices < 0] | _SIGN_BIT
            tail_counts[missing_positions] = lookup_sorted(*tail, tail_ids, 0)
            last[missing_positions] = np.where(
                tail_counts[missing_positions] > 0, tail_ids, UNKNOWN
            )
            middle = np.roll(last, 1)
            first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(last, 2))
            range_indices = np.maximum(middle, -1)
            shards = first_shards.take(range_indices)
            split_rows = np.flatnonzero(split_mask.take(range_indices))
            offsets = (
                (first[split_rows] * 0x9E3779B1 & 0xFFFFFFFF)
                / 2**32
                * self.counts[middle[split_rows]]
            )
            shards[split_rows] = (
                starts[middle[split_rows]] + offsets.astype(np.int64)
            ) // self.shard_tokens
            shards[middle < 0] = (
                starts[-1] + middle[middle < 0] % self.counts[-1]
            ) // self.shard_tokens
            return n_trigrams, shards, middle, first, last, tail_counts

        def read_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            tail = count_distinct_rows(
                *(field.to_numpy() for field in batch["tail"].flatten().flatten())
            )[:2]
            return (
                extract_trigrams(texts, tail) for texts in chunk_texts(batch["text"])
            )

        return read_batch


def build_vocabulary(
    corpus: DataFrame, min_count: int
) -> tuple[NgramVocabulary, DataFrame]:
    """Return the vocabulary of words occurring at least ``min_count`` times in ``text``, and its tail table ``(word, n)``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in coalesce_chunks(
            hash_words(texts)[:1]
            for batch in batches
            for texts in chunk_texts(batch["text"])
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    word_counts = (
        corpus.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = stage(word_counts, "words")
    frequency_bin = F.when(F.col("n") >= min_count, F.floor(16 * F.log2("n")))
    bin_aggs = [
        F.min("n").alias("least"),
        F.count("*").alias("words"),
        F.sum("n").alias("tokens"),
    ]
    histogram = sorted(
        word_counts.groupBy(frequency_bin).agg(*bin_aggs).collect(),
        key=lambda row: -row["least"],
    )
    vocab_bins = [row for row in histogram if row["least"] >= min_count]
    cumulative_sizes = accumulate(row["words"] for row in vocab_bins)
    min_broadcast_count = min(
        (
            row["least"]
            for row, size in zip(vocab_bins, cumulative_sizes)
            if size <= BROADCAST_WORDS
        ),
        default=2**62,
    )
    frequent_words = (
        word_counts.filter(F.col("n") >= min_broadcast_count)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    tail = word_counts.filter(F.col("n").between(min_count, min_broadcast_count - 1))

    n_words, n_tokens = (
        sum(row[name] for row in histogram) for name in ("words", "tokens")
    )
    n_vocab_words, n_vocab_tokens = (
        sum(row[name] for row in vocab_bins) for name in ("words", "tokens")
    )
    counts = frequent_words["n"].to_numpy()
    vocabulary = NgramVocabulary(
        frequent_words["word"].to_numpy(),
        np.concatenate(
            [[n_tokens - n_vocab_tokens, 0], counts, [n_vocab_tokens - counts.sum()]]
        ),
        n_vocab_words - len(frequent_words),
        n_words - n_vocab_words,
        min(
            math.ceil((n_tokens + 1) / get_shuffle_partitions(corpus)), TOKENS_PER_SHARD
        ),
    )
    return vocabulary, tail.withColumn(
        "word", F.col("word").bitwiseOR(F.lit(_SIGN_BIT))
    )
