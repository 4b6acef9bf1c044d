"""Near-duplicate detection with SimHash, using pigeonhole blocking to generate candidates.

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks match
exactly. Fingerprints are therefore bucketed on every combination of that many blocks, and candidates in
the same bucket are verified by Hamming distance (Manku, Jain and Das Sarma, "Detecting near-duplicates
for web crawling", 2007). Oversized buckets are split recursively in the same way on their unmasked bits.
No match is lost, and no task holds more than ``max_bucket_size`` fingerprints from one bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import flatten_lists, map_batches, map_texts, slices
from tablewarden.llm.corpus import deduplicate_by_id
from tablewarden.llm.groups import assign_component_ids, union_components
from tablewarden.llm.shingles import shingle_hashes
from tablewarden.operators.merge import union_all
from tablewarden.operators.skew import (
    skew_join,
    get_shuffle_partitions,
    materialize_unless_small,
)
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Matching 3 of 6 blocks gives 20 keys of about 32 bits, which keeps buckets small up to billions of documents.
MATCHING_BLOCKS = 3
MAX_BUCKET_SIZE = 1024
PAIRS_PER_SLICE = 1 << 21


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash by bitwise strict majority of the shingle hashes; 0 if the text has no words."""

    def compute_fingerprint(content: bytes) -> bytes:
        hashes = shingle_hashes(content, shingle_words)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), np.int64
            )
        )

    return map_texts(text, fingerprint_batch, "bigint")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest document id in the connected component. Texts are never truncated.
    Null texts and texts with no words get fingerprint 0, which is matched like any other. Duplicate ids
    are resolved by ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        doc_nodes = materialize(
            docs.select("doc_id", simhash("text", shingle_words).alias("node"))
        )
        edges = find_near_duplicate_edges(doc_nodes.select("node"), max_distance)
        return scratch.keep(
            assign_component_ids(doc_nodes, "doc_id", edges).withColumnRenamed(
                "node", "fingerprint"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        simhash_groups(docs, shingle_words, max_distance)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    packed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return packed_docs.join(
        materialize_unless_small(duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between the fingerprints in a single bigint column.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            f"buckets of {max_bucket_size} cannot be split for a distance of {max_distance}"
        )
    distinct_df = materialize(fingerprints.toDF("fingerprint").distinct())
    masks = _block_masks(0, max_distance + MATCHING_BLOCKS, MATCHING_BLOCKS)
    # Spark sizes tasks by bytes read, which gives too few tasks for tiny rows that explode into many keys.
    repartitioned_df = distinct_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "fingerprint"
    )
    masked_df = repartitioned_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    bucket_keys, edge_dfs = ["mask", "bits"], []
    while True:
        keyed_df = masked_df.withColumn("bits", F.expr("fingerprint & mask"))
        oversized_buckets = materialize(
            keyed_df.groupBy(bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select(bucket_keys)
        )
        grouped = skew_join(
            keyed_df, oversized_buckets, bucket_keys, "left_anti"
        ).groupBy(bucket_keys)
        candidates = grouped.agg(F.collect_list("fingerprint").alias("members")).filter(
            "size(members) > 1"
        )
        verify = partial(_verify_candidate_pairs, max_distance)
        edge_dfs.append(
            map_batches(candidates.select("members"), verify, "a bigint, b bigint")
        )

        # The number of masks collected depends only on the distance and the split depth.
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return union_all(edge_dfs).distinct()
        splits = [
            {"mask": mask, "finer": _block_masks(mask, max_distance + 1, 1)}
            for mask in masks
        ]
        splits = create_small_dataframe(
            distinct_df.sparkSession, splits, "mask bigint, finer array<bigint>"
        )
        to_split_df = skew_join(
            keyed_df, oversized_buckets, bucket_keys, "left_semi"
        ).join(F.broadcast(splits), "mask")
        masked_df = materialize(
            to_split_df.select(
                "fingerprint", F.explode("finer").alias("mask")
            ).distinct()
        )


def _block_masks(base_mask: int, num_blocks: int, num_matching: int) -> list[int]:
    """Split the unset bits of ``base_mask`` into ``num_blocks`` blocks and return signed masks.

    Each mask is ``base_mask`` plus one combination of ``num_matching`` blocks.
    """
    unset_bits = [
        1 << bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1
    ]
    block_combinations = combinations(
        [sum(unset_bits[block::num_blocks]) for block in range(num_blocks)],
        num_matching,
    )
    return [
        (base_mask + sum(combination) + 2**63) % 2**64 - 2**63
        for combination in block_combinations
    ]


def _verify_candidate_pairs(
    max_distance: int, buckets: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in slices(
        flatten_lists(buckets["members"])[1] ** 2 // 2, PAIRS_PER_SLICE
    ):
        members, sizes = flatten_lists(buckets["members"][chunk])
        nodes, node_indices = np.unique(members.to_numpy(), return_inverse=True)
        bits = members.to_numpy().view(np.uint64)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left, pairs = np.arange(len(bits)), []
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            pairs.append([node_indices[matches], node_indices[matches + offset]])
        roots = nodes[
            union_components(np.arange(len(nodes)), *np.concatenate(pairs, axis=1))
        ]
        yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)
