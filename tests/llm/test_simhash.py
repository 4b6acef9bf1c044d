"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tablewarden.llm import queries
from tablewarden.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    make_edge_case_rows,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import frame, read_input_rows, collect_sorted


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_groups(fingerprints, max_distance=3):
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return brute_force_components(fingerprints, pairs)


def test_sample_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_input_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force_groups(fingerprints).items()
    ]
    assert collect_sorted(queries.near_duplicate_groups(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("max_distance, bucket_limit", [(3, 1024), (3, 32), (1, 32)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64)] * 300 + [rng.getrandbits(64) for _ in range(40)] * 3
    perturbed_hashes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres
    ]
    fingerprints = {value - 2**63: value for value in perturbed_hashes}
    edges_df = find_near_duplicate_edges(
        frame(spark, "value bigint", [(value,) for value in fingerprints]),
        max_distance,
        bucket_limit,
    )
    expected = brute_force_groups(fingerprints, max_distance)
    assert brute_force_components(
        fingerprints, edges_df.collect()
    ) == expected and 1 < len(set(expected.values())) < len(fingerprints)


def test_handles_edge_case_rows_and_empty_input(spark, as_if_large):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    groups = brute_force_groups(
        {
            doc_id: fingerprint(row[1])
            for doc_id, row in deduplicate_by_id(make_edge_case_rows()).items()
        }
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(
        deduplicate_by_id(make_edge_case_rows())[group_id][:2]
        for group_id in set(groups.values())
    )
    assert simhash_groups(documents(spark, [])).isEmpty()
