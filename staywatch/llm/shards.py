"""Sharded lookups against a table that is too large to broadcast.

A task loads one shard of bounded size into memory and then streams through that shard's requests. A hot
shard is replicated to several partitions (the ``lane`` column), and its requests are spread across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.llm.arrays import stream_groups

ShardHandler = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def process_shard_requests(
    shard_data: DataFrame,
    requests: DataFrame,
    replicas: Mapping[int, int],
    handler: ShardHandler,
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each ``shard``'s rows from ``shard_data`` and a stream of its ``requests``.

    ``replicas`` must give the replica count of every shard that occurs. A request's ``ticket`` selects its replica.
    """
    replica_counts = [replicas.get(shard, 0) for shard in range(max(replicas) + 1)]
    n_replicas = nested_literal(replica_counts, "array<int>")[F.col("shard")]
    first_partition = nested_literal(
        list(accumulate(replica_counts, initial=0)), "array<int>"
    )[F.col("shard")]
    replicated_data = shard_data.withColumn(
        "lane", F.explode(F.sequence(first_partition, first_partition + n_replicas - 1))
    ).withColumn("asks", F.lit(0))
    routed_requests = requests.withColumns(
        {
            "lane": (first_partition + F.pmod("ticket", n_replicas)).cast("int"),
            "asks": F.lit(1),
        }
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_batches = []
        for is_request, group_batches in stream_groups(batches, "asks"):
            if is_request:
                first_batch = next(group_batches)
                yield from handler(
                    pa.Table.from_batches(shard_batches, first_batch.schema),
                    chain([first_batch], group_batches),
                )
            else:
                shard_batches = list(group_batches)

    combined = replicated_data.unionByName(
        routed_requests, allowMissingColumns=True
    ).repartitionById(sum(replica_counts), "lane")
    return combined.sortWithinPartitions("asks").mapInArrow(process_partition, schema)
