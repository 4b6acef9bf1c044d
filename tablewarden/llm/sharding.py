"""Sharding by consistent hashing with virtual nodes and bounded loads, using only built-in Spark functions.

A document maps to the first virtual node clockwise from the hash of its key. If that node's shard
is full, it overflows clockwise to the first node whose shard has free capacity (Mirrokni, Thorup and
Zadimoghaddam, "Consistent hashing with bounded loads", 2018). No shard exceeds its capacity, and adding
a shard reassigns little more than that shard's share of the documents.

Documents are assigned in ring order. Per-node document counts determine the shard for each range of a
node's documents, and a document's shard and slot are derived from its rank within the node.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.corpus import deduplicate_by_id
from tablewarden.operators.ordering import with_running_total
from tablewarden.runtime.scratch import Scratch, materialize

VIRTUAL_NODES = 256

# Ring size is capped because the ring, its counts and the assignment plan are held on the driver.
MAX_RING_NODES = 1 << 20

SHARD_RANGE_SCHEMA = (
    "struct<node: int, first: bigint, last: bigint, shard: int, first_slot: bigint>"
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Return ``(doc_id, shard, slot)``, with slots numbered consecutively from 0 within each shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer documents overflow to another node. Documents with the same ``key`` get consecutive
    slots in id order and are split only when a shard fills up, so any number of duplicates is supported.

    Null, empty and very long keys are hashed like any other value. Rows are deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_RING_NODES} nodes and a slack that is not negative"
        )
    spark = docs.sparkSession
    nodes = spark.range(num_shards * virtual_nodes).selectExpr(
        f"id % {num_shards} AS shard", f"id div {num_shards} AS replica"
    )
    node_hashes, node_shards = zip(
        *sorted(nodes.select(F.xxhash64("shard", "replica"), "shard").collect())
    )

    with Scratch(spark) as scratch:
        hashed = deduplicate_by_id(docs.select("doc_id", F.col(key).alias("key")))
        hashed = materialize(
            hashed.select("doc_id", F.xxhash64("key").alias("position"))
        )
        with_node = hashed.withColumn(
            "node", count_below(node_hashes, F.col("position")) % len(node_hashes)
        )
        node_counts = dict(with_node.groupBy("node").count().collect())
        plan = list(
            _assign_ring_ranges(
                node_counts,
                node_shards,
                _shard_capacities(sum(node_counts.values()), num_shards, slack),
            )
        )
        shard_ranges = spark.range(1).select(
            F.inline(
                F.from_json(F.lit(json.dumps(plan)), f"array<{SHARD_RANGE_SCHEMA}>")
            )
        )

        ranked = with_running_total(
            with_node, "place", F.lit(1), ["position", "doc_id"], ["node"]
        )
        assigned = ranked.join(F.broadcast(shard_ranges), "node").filter(
            "place BETWEEN first AND last"
        )
        return scratch.keep(
            assigned.selectExpr("doc_id", "shard", "first_slot + place - first AS slot")
        )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by shard and sorted by slot.

    ``assignments`` comes from ``assign_shards`` and replaces any existing ``shard`` and ``slot`` columns.
    Large shards are written by multiple tasks.
    """
    assigned = deduplicate_by_id(docs.drop("shard", "slot")).join(assignments, "doc_id")
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` that are less than ``value``, using binary search."""
    values = F.from_json(F.lit(json.dumps(list(sorted_values))), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(values, count + step - 1) < value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def _shard_capacities(num_docs: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_docs / num_shards)] * num_shards
    return [
        num_docs // num_shards + (shard < num_docs % num_shards)
        for shard in range(num_shards)
    ]


def _assign_ring_ranges(
    node_counts: Mapping[int, int],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[dict]:
    """Split each node's documents into single-shard ranges: one per node, plus one per shard that fills up."""
    loads = [0] * len(capacities)
    for node, num_docs in sorted(node_counts.items()):
        num_assigned, ring_index = 0, node
        while num_assigned < num_docs:
            shard = node_shards[ring_index % len(node_shards)]
            ring_index = ring_index + 1
            if range_size := min(
                num_docs - num_assigned, capacities[shard] - loads[shard]
            ):
                bounds = {"first": num_assigned + 1, "last": num_assigned + range_size}
                yield {
                    "node": node,
                    **bounds,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                num_assigned += range_size
                loads[shard] += range_size
