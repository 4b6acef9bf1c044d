"""Tests for source mixing: per-source targets, proportional interleaving and deterministic sampling."""

import re
from collections import Counter
from itertools import accumulate, cycle

import pytest

from tablewarden.llm import queries
from tablewarden.llm.mixing import mix_documents, plan_mix
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def compute_reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped_targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            sources_over_cap := [
                source
                for source in weights
                if scale * weights[source] > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {
            source: 2 * source_sizes[source]
            for source in sources_over_cap
            if weights.pop(source)
        }


def assert_matches_targets(report, rows):
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in rows
    }
    sources = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    targets, report = compute_reference_targets(source_sizes), report.collect()
    assert sorted(row.doc_id for row in report) == sorted(doc_sizes)
    for row in report:
        source = sources[row.doc_id]
        assert row[1:4] == (
            doc_sizes[row.doc_id],
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max(doc_sizes.values())
        for source, target in targets.items()
    )
    assert (
        0
        <= sum(targets.values()) - sampled_sizes.total() + 1e-6
        <= max(doc_sizes.values())
    )


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(sample_dir, "documents")
    ]
    assert_matches_targets(queries.source_mix(spark, sample_dir), rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    mix_plan = plan_mix(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        [3, 1, 2],
        1.5,
        2,
    )
    assert_matches_targets(
        mix_plan.report(),
        [
            (doc_id, text, source)
            for doc_id, text, _, source in deduplicate_by_id(
                make_edge_case_rows()
            ).values()
        ],
    )
    assert plan_mix(documents(spark, []), [1], 1.5, 2).report().isEmpty()


def test_sources_are_interleaved_proportionally_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (doc_id, "one two", None, ["hot", "hot", None, "unwanted"][doc_id % 4])
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights = {"hot": 1, None: 3}
    mixed = mix_documents(docs_df, weights, 0.5, 2)
    assert mixed.dtypes == docs_df.dtypes
    mixed = mixed.collect()
    assert len(mixed) == 200 and {row.source for row in mixed} == set(weights)
    cumulative_hot_counts = accumulate(row.source == "hot" for row in mixed)
    assert all(
        abs(count - prefix_length / 4) <= 1
        for prefix_length, count in enumerate(cumulative_hot_counts, 1)
    )
    first_epoch = [row.doc_id for row in mixed if row.source is None][:100]
    assert len(set(first_epoch)) == 100 and first_epoch != sorted(first_epoch)
    assert mix_documents(docs_df.repartition(5), weights, 0.5, 2).collect() == mixed
