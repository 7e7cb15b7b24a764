"""Near-duplicate detection by MinHash LSH, signature screening, exact verification and connected components.

Candidate pairs are never materialized. The members of an LSH bucket are compared in tiles of bounded
size. A tile returns only the members that have a likely match, and later a spanning forest of its
verified edges. A bucket too large for one tile is pruned first, in three ways that lose no edge:

- Each member is verified against one central pivot, which resolves a large near-duplicate cluster in
  linear time. Members that match the same pivot need no further comparison with each other.
- A member with too many unique MinHash values cannot pass screening. This removes documents that
  share nothing but a common passage.
- Prefix filtering: two matching sets share one of their rarest shingles (Xiao et al., 2008). Members
  that share those with few others are compared only with them. This breaks up large groups of
  variants whose similarity is just below the threshold.

An exact-duplicate group or a bucket that is too large for one task is salted in every join on its key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.arrays import stream_groups
from staywatch.llm.components import connected_components
from staywatch.llm.frames import (
    early_shuffle_release,
    join_narrow_table,
    unique_column_name,
)
from staywatch.llm.minhash import MinHash, label_components
from staywatch.llm.texts import annotate_documents, sanitize_text
from staywatch.models.batches import lists, broadcast_value, rebatch_by_key
from staywatch.operators.ranking import top_n_per_group
from staywatch.operators.skew import (
    get_shuffle_partitions,
    get_hot_key_hashes,
    join_group_summary,
    join_salted_by_count,
    join_salted,
)
from staywatch.workspace import stage

# A tile holds one or two blocks of about BLOCK_LOAD documents. A document counts once per SHINGLES_PER_LOAD shingles.
BLOCK_LOAD, SHINGLES_PER_LOAD = 256, 4_096

# Maximum copies of one member's shingle set that a single task emits. Above this the join key is salted.
HOT_SEATS = 2_000

# Number of most frequent shingles ranked for prefix filtering. The ranking affects performance, never the edges.
MAX_RANKED_SHINGLES = 200_000

# Sentinel band for a tile assignment (a "seat") that does not come from an LSH bucket.
_NO_BAND = -1

# ``version`` is a hash of the text, which distinguishes rows that share an id.
_MEMBER_KEYS = ["doc_id", "version"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Null texts and texts
    without words have no shingles and match nothing. Rows that share an id are versions of one
    document, which has the edges of all of them. A row with a null id matches nothing, has a null
    component and is kept. Empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    with early_shuffle_release(docs.sparkSession):
        signatures = annotate_documents(
            texts,
            "text",
            minhash.signer,
            "n_shingles bigint, digest binary, signature binary",
        )
        signatures = stage(signatures.drop("text"), "signatures")
        valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representative = F.min(
            F.struct(*_MEMBER_KEYS, "n_shingles", "signature")
        ).alias("first")
        members = valid_docs.groupBy("digest").agg(
            representative, F.count("*").alias("copies")
        )
        members = stage(members.select("digest", "copies", "first.*"), "members")
        duplicate_roots = members.filter("copies > 1").select(
            "digest", "copies", F.col("doc_id").alias("root")
        )
        exact_edges = join_salted_by_count(
            valid_docs, duplicate_roots, ["digest"], "copies"
        ).select("doc_id", "root")
        roots = connected_components(
            exact_edges.union(_find_near_duplicate_edges(members, texts, minhash))
        )
    grouped = join_group_summary(
        signatures.select("doc_id", "n_shingles"),
        roots.toDF("doc_id", "root"),
        ["doc_id"],
        "left",
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return grouped.select(
        "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), text: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id in each group, and only one of its rows if the id is repeated."""
    groups = near_duplicate_groups(docs, minhash, text).dropna(subset="doc_id")
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = stage(id_stats.filter("NOT kept OR rows > 1"), "surplus")
    unique_docs = join_narrow_table(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    versions = join_narrow_table(docs, repeated_ids, ["doc_id"], "left_semi")
    return unique_docs.union(
        top_n_per_group(
            versions, ["doc_id"], [F.xxhash64(F.to_json(F.struct("*")))], 1, rank_col
        ).drop(rank_col)
    )


def _find_near_duplicate_edges(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges ``(doc_id, root)`` that give the same connected components as the full edge set."""
    bucket_members, hot_keys = _find_candidate_buckets(members, minhash)
    tile_cols = [
        F.col("bucket").alias("tile"),
        F.lit(0).alias("side"),
        F.col("doc_id").alias("label"),
    ]
    assignments = bucket_members.filter(F.col("bucket_load") <= BLOCK_LOAD).select(
        *_MEMBER_KEYS, "band", *tile_cols
    )
    large_buckets = bucket_members.filter(F.col("bucket_load") > BLOCK_LOAD)
    if large_buckets.isEmpty():
        return _verify_candidates(
            _screened(assignments, members, minhash), texts, minhash
        ).drop("version")
    member_pivots = stage(_assign_pivots(large_buckets, hot_keys), "followers")
    pair = F.array(F.struct("pivot.doc_id", "pivot.version"), F.struct(*_MEMBER_KEYS))
    pivot_pairs = member_pivots.select(
        F.xxhash64(*_MEMBER_KEYS).alias("tile"),
        F.posexplode(pair).alias("side", "member"),
    )
    pivot_edges = _verify_candidates(
        pivot_pairs.select("tile", "side", "member.*"), texts, minhash
    )
    labels = join_group_summary(
        member_pivots, pivot_edges, _MEMBER_KEYS, "left"
    ).select(*_MEMBER_KEYS, F.coalesce("root", "doc_id").alias("label"))
    labels = stage(labels, "labels")
    candidates = join_group_summary(
        labels,
        _find_isolated_members(
            join_group_summary(members, labels, _MEMBER_KEYS), minhash
        ),
        _MEMBER_KEYS,
        "left_anti",
    )
    prefix_buckets = _build_prefix_buckets(
        _prefix_filter_shingles(stage(candidates, "hopeful"), texts, minhash), minhash
    )
    prefix_assignments = prefix_buckets.filter("fits").select(
        *_MEMBER_KEYS, "label", F.lit(_NO_BAND).alias("band"), *tile_cols[:2]
    )
    remaining = (
        prefix_buckets.filter("NOT fits").select(*_MEMBER_KEYS, "label").distinct()
    )
    assignments = assignments.unionByName(prefix_assignments).unionByName(
        _tile_large_buckets(
            stage(join_group_summary(large_buckets, remaining, _MEMBER_KEYS), "crowd"),
            hot_keys,
        )
    )
    edges = _verify_candidates(_screened(assignments, members, minhash), texts, minhash)
    return edges.drop("version").union(labels.drop("version"))


def _hash_signature_bands(count: int, width: int) -> Column:
    """Hash each of the signature's ``count`` bands of ``width`` MinHash values together with its band index."""
    band_bytes = 4 * width
    return F.array(
        *[
            F.expr(
                f"xxhash64({i}, substring(signature, {i * band_bytes + 1}, {band_bytes}))"
            )
            for i in range(count)
        ]
    )


def _find_candidate_buckets(
    members: DataFrame, minhash: MinHash
) -> tuple[DataFrame, list[int]]:
    """Return the membership rows of all LSH buckets with several members, and the hot buckets' key hashes.

    Buckets with identical members are deduplicated, keeping the one from the first band.
    """
    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD).alias("load")
    bands = F.posexplode(_hash_signature_bands(minhash.bands, minhash.rows)).alias(
        "band", "bucket"
    )
    bucket_members = members.select(*_MEMBER_KEYS, load, bands)
    membership_hash = F.bit_xor(F.xxhash64(*_MEMBER_KEYS)).alias("roster")
    size_aggs = [F.count("*").alias("size"), F.sum("load").alias("bucket_load")]
    buckets = (
        bucket_members.groupBy("bucket")
        .agg(membership_hash, *size_aggs, F.min("band").alias("band"))
        .filter("size > 1")
    )
    buckets = stage(buckets, "bucket-sizes")
    hot_keys = get_hot_key_hashes(buckets, ["bucket"], "size")
    distinct_buckets = buckets.groupBy("roster", "bucket_load").agg(
        F.min_by("bucket", "band").alias("bucket")
    )
    return (
        stage(
            join_salted(
                bucket_members, distinct_buckets.drop("roster"), ["bucket"], hot_keys
            ),
            "buckets",
        ),
        hot_keys,
    )


def _assign_pivots(large_buckets: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Assign each member a pivot: of the members in its large buckets, the one with the highest total bucket load."""
    bucket_list = F.collect_list("bucket").alias("own")
    centrality = large_buckets.groupBy(*_MEMBER_KEYS).agg(
        F.sum("bucket_load").alias("centrality"), bucket_list
    )
    pivot_candidates = centrality.select(
        F.struct("centrality", *_MEMBER_KEYS).alias("pivot"),
        F.explode("own").alias("bucket"),
    )
    best_pivot = F.max("pivot").alias("pivot")
    return (
        join_salted(
            large_buckets,
            pivot_candidates.groupBy("bucket").agg(best_pivot),
            ["bucket"],
            hot_keys,
        )
        .groupBy(*_MEMBER_KEYS)
        .agg(best_pivot)
    )


def _find_isolated_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``members`` that share too few MinHash values with all others combined to pass screening."""
    min_hashes = members.select(
        *_MEMBER_KEYS,
        F.explode(_hash_signature_bands(minhash.hashes, 1)).alias("minimum"),
    )
    hash_counts = min_hashes.groupBy("minimum").agg(
        F.count("*").alias("holders"), *[F.min(key).alias(key) for key in _MEMBER_KEYS]
    )
    unique_counts = hash_counts.filter("holders = 1").groupBy(*_MEMBER_KEYS).count()
    return unique_counts.filter(
        F.col("count") > minhash.hashes - minhash.least_agreement()
    ).drop("count")


def _prefix_filter_shingles(
    labels: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each member's prefix shingles: those that can be the rarest one it shares with a match.

    ``bucket`` is the shingle, and ``left`` the number of shingles from it onward in rarest-first order.
    """
    threshold = minhash.exact_threshold

    def compute_shingle_lists(chunk: list[str]) -> list[tuple[list[int]]]:
        return [
            (minhash.shingles(content).view(np.int64).tolist(),) for content in chunk
        ]

    candidate_texts = join_narrow_table(texts, labels, _MEMBER_KEYS).dropDuplicates(
        _MEMBER_KEYS
    )
    shingle_sets = stage(
        annotate_documents(
            candidate_texts,
            "text",
            lambda: compute_shingle_lists,
            "shingles array<bigint>",
        ).drop("text"),
        "sets",
    )
    shingle_counts = (
        shingle_sets.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter("count > 1")
    )
    top_shingles = shingle_counts.orderBy(F.desc("count"), "shingle").take(
        MAX_RANKED_SHINGLES
    )
    get_frequencies = broadcast_value(
        texts.sparkSession,
        np.array([*sorted(top_shingles), (2**63 - 1, 0)], np.int64).T.copy(),
    )

    def truncate_to_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_shingles, frequencies = get_frequencies()
        for batch in batches:
            prefixes = []
            for shingle_list in batch["shingles"]:
                shingles = shingle_list.values.to_numpy()
                indices = np.searchsorted(frequent_shingles, shingles)
                order = np.lexsort(
                    (
                        shingles,
                        frequencies[indices] * (frequent_shingles[indices] == shingles),
                    )
                )
                prefixes.append(
                    shingles[order[: int(len(order) * (1 - threshold)) + 1]]
                )
            prefix_array = lists(np.concatenate(prefixes), list(map(len, prefixes)))
            yield batch.drop_columns("shingles").append_column("shingles", prefix_array)

    sized_sets = shingle_sets.select(
        *_MEMBER_KEYS,
        "label",
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    prefix_rows = sized_sets.mapInArrow(truncate_to_prefix, sized_sets.schema).select(
        "*", F.posexplode("shingles").alias("place", "bucket")
    )
    return stage(
        prefix_rows.withColumn("left", F.col("size") - F.col("place")).drop(
            "shingles", "place"
        ),
        "rarest",
    )


def _build_prefix_buckets(prefix_rows: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter :func:`_prefix_filter_shingles` to buckets where two labels may match, and flag whether each ``fits`` a tile.

    If a member has more prefix buckets than bands, none of them fit, since its LSH buckets are cheaper to compare.
    """
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    bucket_aggs = [
        F.count("*").alias("holders"),
        (F.min("label") < F.max("label")).alias("mixed"),
    ]
    bucket_stats = (
        prefix_rows.groupBy("bucket")
        .agg(F.min("size").alias("smallest"), *bucket_aggs)
        .filter("mixed")
        .drop("mixed")
    )
    prefix_rows = join_salted_by_count(
        prefix_rows, stage(bucket_stats, "rare-sizes"), ["bucket"], "holders"
    )
    prefix_rows = prefix_rows.filter(
        F.col("left") * (numerator + denominator)
        >= (F.col("size") + F.col("smallest")) * numerator
    )
    has_too_many_buckets = (
        F.count("*").over(Window.partitionBy(*_MEMBER_KEYS)) > minhash.bands
    )
    prefix_rows = stage(
        prefix_rows.withColumn("is_busy", has_too_many_buckets), "rare-slots"
    )
    fits_tile = (
        F.sum(F.ceil(F.col("size") / SHINGLES_PER_LOAD)) <= BLOCK_LOAD
    ) & ~F.bool_or("is_busy")
    buckets = prefix_rows.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64(*_MEMBER_KEYS)).alias("roster"),
        fits_tile.alias("fits"),
        *bucket_aggs,
    )
    distinct_buckets = (
        buckets.filter("mixed")
        .groupBy("roster", "fits", "holders")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_salted_by_count(
        prefix_rows,
        stage(distinct_buckets.drop("roster"), "rare-buckets"),
        ["bucket"],
        "holders",
    )


def _tile_large_buckets(large_buckets: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Assign tiles so that any two members of a bucket share one, unless both have the bucket's dominant ``label``."""
    label_loads = large_buckets.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    layout = label_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "label"))["label"].alias("main_label"),
        F.ceil(F.max("load") / BLOCK_LOAD).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("other_blocks"),
    )
    with_layout = join_salted(
        large_buckets, layout.filter("other_blocks > 0"), ["bucket"], hot_keys
    )
    is_main = F.col("label") == F.col("main_label")
    other_blocks = F.col("other_blocks")
    member_hash = F.xxhash64(*_MEMBER_KEYS)
    block = F.when(
        is_main, other_blocks + F.pmod(member_hash, "main_blocks")
    ).otherwise(F.pmod(member_hash, other_blocks))
    partner_blocks = F.sequence(
        F.lit(0), other_blocks + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1
    )
    block_pairs = with_layout.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    side = F.signum(F.col("block") - F.col("partner")).cast("int")
    return block_pairs.select(
        *_MEMBER_KEYS, "band", "label", tile.alias("tile"), side.alias("side")
    )


def _partition_by_tile(seats: DataFrame) -> DataFrame:
    return seats.repartition(
        get_shuffle_partitions(seats), "tile"
    ).sortWithinPartitions("tile", "side", *_MEMBER_KEYS)


def _screened(seats: DataFrame, members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the tile assignments whose signature is similar enough to one on the other side of the tile.

    A pair from an LSH bucket counts only in its first matching band.
    """
    min_agreement = minhash.least_agreement()

    def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_sizes in rebatch_by_key(batches, ["tile"]):
            signatures = np.frombuffer(
                b"".join(rows["signature"].to_pylist()), "<u4"
            ).reshape(len(rows), -1)
            sides, bands, labels = (
                rows[name].to_numpy() for name in ("side", "band", "label")
            )
            is_candidate = np.zeros(len(rows), bool)
            for start, stop in pairwise([0, *np.cumsum(tile_sizes)]):
                left, right = (
                    start + np.flatnonzero(sides[start:stop] != excluded_side)
                    for excluded_side in (1, -1)
                )
                matches = signatures[left, None] == signatures[right]
                i, j = np.nonzero(
                    np.bitwise_count(np.packbits(matches, axis=2)).sum(axis=2)
                    >= min_agreement
                )
                first_band = (
                    matches[i, j]
                    .reshape(-1, minhash.bands, minhash.rows)
                    .all(axis=2)
                    .argmax(axis=1)
                )
                is_eligible_band = (first_band == bands[left[i]]) | (
                    bands[left[i]] == _NO_BAND
                )
                to_verify = (labels[left[i]] != labels[right[j]]) & is_eligible_band
                is_candidate[left[i[to_verify]]] = is_candidate[right[j[to_verify]]] = (
                    True
                )
            yield from rows.select(["tile", "side", *_MEMBER_KEYS]).filter(
                is_candidate
            ).to_batches()

    with_signatures = join_group_summary(
        seats, members.select(*_MEMBER_KEYS, "signature"), _MEMBER_KEYS
    )
    return stage(
        _partition_by_tile(with_signatures).mapInArrow(
            screen_tiles, "tile bigint, side int, doc_id bigint, version int"
        ),
        "seats",
    )


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the full shingle sets in each tile, and return an edge from each member to its component's ``root``.

    The root is the component's first member within the tile, and gets no row of its own.
    """

    def compute_shingle_sets(chunk: list[str]) -> list[tuple[bytes]]:
        return [(minhash.shingles(content).tobytes(),) for content in chunk]

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"doc_id": pa.int64(), "version": pa.int32(), "root": pa.int64()}
        )
        edges = []
        for _, tile_batches in stream_groups(batches, "tile"):
            rows = [row for batch in tile_batches for row in batch.to_pylist()]
            roots = label_components(
                minhash.linked(
                    [np.frombuffer(row.pop("shingles"), np.uint64) for row in rows]
                )
            )
            edges += [
                row | {"root": rows[root]["doc_id"]}
                for row, root in zip(rows, roots)
                if rows[root] is not row
            ]
            if len(edges) >= 10_000:
                yield pa.RecordBatch.from_pylist(edges, schema)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, schema)

    tile_counts = stage(
        seats.groupBy(*_MEMBER_KEYS).agg(F.count("*").alias("seats")), "needed"
    )
    candidate_texts = join_narrow_table(
        texts, tile_counts.select(*_MEMBER_KEYS), _MEMBER_KEYS, "left_semi"
    )
    shingle_sets = annotate_documents(
        candidate_texts.dropDuplicates(_MEMBER_KEYS),
        "text",
        lambda: compute_shingle_sets,
        "shingles binary",
    ).drop("text")
    # Salt the join: a pivot is in one tile per member assigned to it, and each gets a copy of its full shingle set.
    with_shingles = join_salted(
        seats,
        shingle_sets,
        _MEMBER_KEYS,
        get_hot_key_hashes(tile_counts, _MEMBER_KEYS, "seats", HOT_SEATS),
    )
    return _partition_by_tile(with_shingles).mapInArrow(
        verify_tiles, "doc_id bigint, version int, root bigint"
    )
