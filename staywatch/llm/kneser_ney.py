"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), stored as sharded counts.

Only the most frequent words and their unigram counts are broadcast. Scoring routes each trigram of a
document to the shard that holds its counts, and each shard returns partial sums per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.llm import packed_counts as packed
from staywatch.llm.arrays import distinct, lookup_sorted, run_starts, sum_by_key
from staywatch.llm.frames import early_shuffle_release
from staywatch.llm.ngram_vocabulary import UNKNOWN, NgramVocabulary, build_vocabulary
from staywatch.llm.packed_counts import Columns, count_distinct_rows
from staywatch.llm.shards import process_shard_requests
from staywatch.llm.texts import sanitize_text
from staywatch.models.batches import broadcast_value
from staywatch.operators.skew import get_shuffle_partitions
from staywatch.workspace import stage

# Fixed-point scale for surprisal. Summing integers keeps the totals independent of summation order.
UNITS_PER_NAT = 1 << 16

# Statistics aggregated across shards: distinct predecessors per word, and the bigram and trigram counts of counts.
_PREDECESSORS, _BIGRAM_COUNTS, _TRIGRAM_COUNTS = _TALLIES = range(3)

_EMPTY_ARRAY = np.zeros(0, np.int64)


@dataclass(frozen=True)
class UnigramStats:
    """Continuation counts of the broadcast ids (``predecessors``), the ``total`` over all words, and the per-word backoff mass (``left``)."""

    predecessors: np.ndarray
    discounts: np.ndarray
    total: int
    left: float

    def probabilities(
        self, words: np.ndarray, tail_predecessors: np.ndarray
    ) -> np.ndarray:
        counts = np.where(
            words < 0, tail_predecessors, self.predecessors.take(words, mode="clip")
        )
        return (counts - self.discounts[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.left


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``counts`` holds each ``shard``'s trigram blocks, plus the ``bigrams`` of split words that span it.

    ``tail`` holds each ``word`` that is not broadcast, with its number of distinct predecessors ``n``.
    """

    vocabulary: NgramVocabulary
    tail: DataFrame
    unigrams: UnigramStats
    discounts: tuple[np.ndarray, np.ndarray]
    counts: DataFrame
    shard_loads: dict[int, int]


def train_trigram_model(
    training_docs: DataFrame, min_count: int = 2, text_col: str = "text"
) -> TrigramModel:
    """Train the model on every trigram in ``training_docs``, without sampling or pruning.

    Words seen fewer than ``min_count`` times map to one unknown token and share its probability evenly.
    The vocabulary size is otherwise uncapped. Null and empty texts are ignored, and duplicate rows are
    counted each time. Training on no text yields a uniform distribution.
    """
    texts = training_docs.select(sanitize_text(text_col).alias("text"))
    with early_shuffle_release(training_docs.sparkSession):
        vocabulary, tail = build_vocabulary(texts, min_count)
        texts = vocabulary.with_tail(texts, tail)
        get_vocabulary = broadcast_value(training_docs.sparkSession, vocabulary)
        split_words, shard_ranges = vocabulary.split_words()

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_trigrams = get_vocabulary().reader()
            for shards, *words in packed.coalesce_chunks(
                chunk[1:5] for batch in batches for chunk in read_trigrams(batch)
            ):
                for shard, shard_words in packed.split_by_shard(shards, *words):
                    yield packed.to_block_row(shard, *count_distinct_rows(*shard_words))

        def count_split_word_bigrams(
            *trigrams: np.ndarray,
        ) -> Iterable[tuple[int, Columns]]:
            bigrams = _continuation_counts(trigrams, np.isin(trigrams[0], split_words))
            return packed.split_by_shard(
                np.searchsorted(split_words, bigrams[0]), *bigrams
            )

        def compute_trigram_stats(
            *trigrams: np.ndarray,
        ) -> Iterable[tuple[int, Columns]]:
            bigrams = _continuation_counts(trigrams, ~np.isin(trigrams[0], split_words))
            return [
                (_TRIGRAM_COUNTS, _counts_of_counts(trigrams[-1])),
                *_compute_bigram_stats(*bigrams),
            ]

        def extract_tail_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trigrams in packed.iter_blocks(batches):
                yield pa.record_batch(
                    list(_continuation_counts(trigrams, trigrams[2] < 0)[:2]),
                    ["before", "word"],
                )

        trigrams = stage(
            packed.sum_counts_by_shard(
                texts.mapInArrow(count_trigrams, packed.BLOCK_SCHEMA), vocabulary.shards
            ),
            "trigrams",
        )
        bigrams = stage(
            packed.sum_counts_by_shard(
                packed.reshard_blocks(trigrams, count_split_word_bigrams),
                len(split_words),
            ),
            "bigrams",
        )
        partial_stats = packed.reshard_blocks(trigrams, compute_trigram_stats).union(
            packed.reshard_blocks(bigrams, _compute_bigram_stats)
        )
        stats = packed.collect_totals(
            partial_stats, len(_TALLIES), vocabulary.shards + len(split_words)
        )
        if vocabulary.tail_words:
            tail_bigrams = trigrams.mapInArrow(
                extract_tail_bigrams, "before bigint, word bigint"
            ).distinct()
            tail = stage(
                tail_bigrams.groupBy("word").agg(F.count("*").alias("n")), "tail"
            )
    predecessors, *counts_of_counts = (
        stats.get(stat_id, (_EMPTY_ARRAY, _EMPTY_ARRAY)) for stat_id in _TALLIES
    )

    shard_range = nested_literal(shard_ranges, "array<array<int>>")[F.col("shard")]
    replicated_bigrams = bigrams.select(
        F.explode(F.sequence(shard_range[0], shard_range[1])), "block", F.lit(True)
    )
    return TrigramModel(
        vocabulary,
        tail,
        _build_unigram_stats(vocabulary, tail, *predecessors),
        tuple(_estimate_discounts(*histogram) for histogram in counts_of_counts),
        trigrams.select("shard", "block", F.lit(False).alias("bigrams")).union(
            replicated_bigrams
        ),
        dict(trigrams.select("shard", "total").collect()),
    )


def compute_total_surprisal(
    texts: DataFrame, model: TrigramModel, n_passes: int
) -> DataFrame:
    """Return ``n_tokens`` and total fixed-point surprisal (``surprise``) for each non-null ``doc_id`` with words in ``text``.

    The shards are joined in ``n_passes`` passes. Each pass rereads the texts but needs only its share of scratch disk.
    """
    vocabulary = model.vocabulary
    n_partitions = get_shuffle_partitions(texts)
    get_model_params = broadcast_value(
        texts.sparkSession, (vocabulary, model.unigrams, model.discounts)
    )
    n_passes = min(n_passes, vocabulary.shards)

    def score_requests(
        shard_counts: pa.Table, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = _TrigramShard(shard_counts, *get_model_params())
        for batch in requests:
            for block, packed_doc_ids, source_partition in zip(
                batch["block"], batch["doc_ids"], batch["ticket"]
            ):
                (*query_cols, doc_indices), (doc_ids,) = packed.unpack_block(
                    block.as_py()
                ), packed.unpack_block(packed_doc_ids.as_py())
                totals = np.bincount(
                    doc_indices, shard.surprise(*query_cols)
                ), np.bincount(doc_indices)
                yield packed.to_block_row(
                    source_partition.as_py() % n_partitions, doc_ids, *totals
                )

    def sum_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, *partial_sums in packed.coalesce_chunks(
            packed.iter_blocks(batches)
        ):
            doc_ids, totals = sum_by_key(doc_ids, np.stack(partial_sums, axis=1))
            yield pa.record_batch(
                [doc_ids, *totals.T], ["doc_id", "surprise", "n_tokens"]
            )

    def run_pass(pass_id: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_shard_requests(
                batches, get_model_params()[0], pass_id, n_passes
            )

        loads = {
            shard: model.shard_loads.get(shard, 0)
            for shard in range(pass_id, vocabulary.shards, n_passes)
        }
        shard_parallelism = {
            shard: max(1, round(load / vocabulary.shard_tokens))
            for shard, load in loads.items()
        }
        requests = texts.mapInArrow(
            build_requests, f"{packed.BLOCK_SCHEMA}, doc_ids binary, ticket bigint"
        )
        responses = process_shard_requests(
            model.counts.filter(F.col("shard") % n_passes == pass_id),
            requests,
            shard_parallelism,
            score_requests,
            packed.BLOCK_SCHEMA,
        )
        schema = "doc_id bigint, surprise bigint, n_tokens bigint"
        return stage(
            responses.repartitionById(n_partitions, "shard").mapInArrow(
                sum_responses, schema
            ),
            "surprise",
        )

    with early_shuffle_release(texts.sparkSession):
        texts = vocabulary.with_tail(texts, model.tail)
        partial_totals = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return partial_totals.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("surprise").alias("surprise")
    )


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch],
    vocabulary: NgramVocabulary,
    pass_id: int,
    n_passes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of sorted trigrams for the shards of one pass. Each trigram carries an index into its block's ``doc_ids``."""
    read_trigrams = vocabulary.reader()
    source_partition = pa.array([TaskContext.get().partitionId()])
    shard_in_pass = np.arange(vocabulary.shards) % n_passes == pass_id

    def iter_trigrams() -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for doc_lengths, shards, *columns in read_trigrams(batch):
                selected = np.flatnonzero(shard_in_pass.take(shards))
                yield tuple(
                    column.take(selected)
                    for column in (
                        shards,
                        *columns,
                        np.repeat(doc_ids[: len(doc_lengths)], doc_lengths),
                    )
                )
                doc_ids = doc_ids[len(doc_lengths) :]

    for columns in packed.coalesce_chunks(iter_trigrams()):
        for shard, (*query_cols, shard_doc_ids) in packed.split_by_shard(*columns):
            starts, order = run_starts(shard_doc_ids), np.argsort(
                packed.encode_row_keys(*query_cols[:3])
            )
            doc_indices = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(shard_doc_ids))
            )
            row = packed.to_block_row(
                shard, *(column.take(order) for column in (*query_cols, doc_indices))
            )
            yield row.append_column(
                "doc_ids", pa.array([packed.pack_block(shard_doc_ids[starts])])
            ).append_column("ticket", source_partition)


class _NgramTable:
    """Lookup table for one n-gram order: the discounted probability of each n-gram and the backoff weight of each context."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ) -> None:
        starts = run_starts(contexts)
        context_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(words))
        )
        ngram_discounts = discounts[np.minimum(counts, 3)]
        context_totals = np.add.reduceat(counts, starts)
        self.keys = context_indices << 32 | words
        self.contexts = contexts[starts]
        self.places = np.arange(len(starts))
        self.shares = (counts - ngram_discounts) / context_totals[context_indices]
        # The last entry is the backoff weight for all unseen contexts.
        self.passed_down = np.append(
            np.add.reduceat(ngram_discounts, starts) / context_totals, 1.0
        )

    def interpolate(
        self, contexts: np.ndarray, words: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context_indices = lookup_sorted(
            self.contexts, self.places, contexts, len(self.places)
        )
        return (
            lookup_sorted(self.keys, self.shares, context_indices << 32 | words, 0.0)
            + self.passed_down[context_indices] * lower_order_probs
        )


class _TrigramShard:
    """Probability tables for the trigrams assigned to one shard."""

    def __init__(
        self,
        shard_counts: pa.Table,
        vocabulary: NgramVocabulary,
        unigrams: UnigramStats,
        discounts: tuple[np.ndarray, ...],
    ) -> None:
        trigrams = next(
            packed.iter_blocks(shard_counts.filter(~pc.field("bigrams")).to_batches()),
            (_EMPTY_ARRAY,) * 4,
        )
        split_word_bigrams = packed.iter_blocks(
            shard_counts.filter(pc.field("bigrams")).to_batches()
        )
        bigrams = packed.merge_counts(
            _continuation_counts(trigrams, ~vocabulary.is_split(trigrams[0])),
            *split_word_bigrams,
        )
        self.unigrams = unigrams
        self.rare_words = max(vocabulary.rare_words, 1)
        self.tail = distinct(
            np.concatenate(
                [words[words < 0] for words in (*trigrams[:3], *bigrams[:2])]
            )
        )
        self.tail_places = np.arange(len(self.tail))
        middle, first, last = map(self._narrow, trigrams[:3])
        self.bigrams = _NgramTable(
            *map(self._narrow, bigrams[:2]), bigrams[2], discounts[0]
        )
        self.trigrams = _NgramTable(
            middle << 32 | first, last, trigrams[3], discounts[1]
        )

    def surprise(
        self,
        middle: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        predecessors: np.ndarray,
    ) -> np.ndarray:
        """Return the fixed-point surprisal (negative log probability) of each trigram's last word. Input must be sorted."""
        starts = run_starts(packed.encode_row_keys(middle, first, last))
        middle_ids, first_ids, last_ids = (
            self._narrow(words[starts]) for words in (middle, first, last)
        )
        probs = self.unigrams.probabilities(last[starts], predecessors[starts])
        probs = self.bigrams.interpolate(middle_ids, last_ids, probs)
        probs = self.trigrams.interpolate(middle_ids << 32 | first_ids, last_ids, probs)
        probs[last[starts] == UNKNOWN] /= self.rare_words
        return np.repeat(
            np.rint(-UNITS_PER_NAT * np.log(probs)), np.diff(starts, append=len(last))
        )

    def _narrow(self, words: np.ndarray) -> np.ndarray:
        """Remap to compact, order-preserving ids: this shard's tail words, one id for all other tail words, then broadcast words."""
        ids = words + (len(self.tail) + 1)
        tail_indices = np.flatnonzero(words < 0)
        ids[tail_indices] = lookup_sorted(
            self.tail, self.tail_places, words[tail_indices], len(self.tail)
        )
        return ids


def _continuation_counts(trigrams: Columns, mask: np.ndarray) -> Columns:
    """Return the trailing bigrams of the distinct trigrams selected by ``mask``, each with its number of distinct predecessors."""
    middle, _, last, _ = trigrams
    return count_distinct_rows(middle[mask], last[mask])


def _counts_of_counts(counts: np.ndarray) -> Columns:
    return np.arange(6), np.bincount(np.minimum(counts, 5), minlength=6)


def _compute_bigram_stats(
    _: np.ndarray, last: np.ndarray, counts: np.ndarray
) -> list[tuple[int, Columns]]:
    predecessors = np.unique(last[last >= 0], return_counts=True)
    return [(_PREDECESSORS, predecessors), (_BIGRAM_COUNTS, _counts_of_counts(counts))]


def _estimate_discounts(counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+. Fall back to 0, 0.5, 1 and 1.5 when there is too little data."""
    n = lookup_sorted(counts, frequencies, np.arange(1, 5), 0)
    k = np.arange(1, 4)
    if n.all():
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.append(0.0, k / 2)


def _build_unigram_stats(
    vocabulary: NgramVocabulary,
    tail: DataFrame,
    words: np.ndarray,
    predecessors: np.ndarray,
) -> UnigramStats:
    ids = np.arange(len(vocabulary.hashes) + 2)
    (counts, frequencies), total = _counts_of_counts(predecessors), int(
        predecessors.sum()
    )
    if vocabulary.tail_words:
        for count, frequency, subtotal in (
            tail.groupBy(F.least("n", F.lit(5))).agg(F.count("*"), F.sum("n")).collect()
        ):
            frequencies[count] += frequency
            total += subtotal
    discounts = _estimate_discounts(counts, frequencies)
    backoff_mass = (
        frequencies @ discounts[np.minimum(counts, 3)] / total if total else 1.0
    )
    return UnigramStats(
        lookup_sorted(words, predecessors, ids, 0),
        discounts,
        total,
        backoff_mass / (len(ids) + vocabulary.tail_words),
    )
