"""Tests for passage deduplication against a brute-force sliding-window search."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm import queries
from tablewarden.llm.repeats import (
    remove_duplicate_spans,
    drop_duplicate_passages,
    find_duplicate_spans,
)
from tablewarden.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows, collect_sorted


def brute_force_spans(texts, window_size):
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(duplicate_mask, np.uint8), prepend=0, append=0)
        )
        spans_by_doc[doc_id] = [
            tuple(span) for span in boundaries.reshape(-1, 2).tolist()
        ]
    return spans_by_doc


def without(text, spans):
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=40),
    st.integers(1, 40),
    st.integers(1, 20),
)
def test_deep_shallow_suffix_sort_matches_naive_sort(parts, depth, shallow_depth):
    text = b"".join(parts)
    starts = np.arange(len(text) - depth + 1)
    bucket_sizes = np.array([len(starts) // 3, len(starts) - len(starts) // 3])
    sorted_starts, is_duplicate = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, bucket_sizes, depth, shallow_depth
    )
    keys = [
        (start >= bucket_sizes[0], text[start : start + depth])
        for start in sorted_starts
    ]
    assert sorted(sorted_starts) == list(starts) and keys == sorted(keys)
    assert list(is_duplicate) == [
        i > 0 for _, group in groupby(keys) for i, _ in enumerate(group)
    ]


@pytest.mark.parametrize("length, bucket_fragments", [(100, 2048), (100, 2), (7, 3)])
def test_spans_match_brute_force_regardless_of_bucket_splits(
    spark, as_if_large, length, bucket_fragments
):
    rng = random.Random(0)
    passage = prose("passage", 80)
    texts = [
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "xy" * 60,
        "abc" * 30_000,
        passage[:150],
        passage[150:],
    ]
    for seed in range(120):
        start = rng.randrange(200)
        texts.append(
            prose(seed, 9)
            + passage[start : start + rng.randrange(60, 220)]
            + prose(-seed, 9)
        )
    texts = dict(zip(rng.sample(range(1000), len(texts) + 20), texts + texts[-20:]))
    result_df = find_duplicate_spans(
        documents(spark, list(texts.items())), length, bucket_fragments
    )
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_spans(texts, length).items()
        if spans
    }
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in result_df.collect()
    } == expected


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    expected = []
    for doc_id, spans in brute_force_spans(texts, 100).items():
        size = len(texts[doc_id].encode())
        deduped_bytes = without(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(deduped_bytes),
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    assert collect_sorted(queries.duplicate_passages(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = {
        doc_id: row[1]
        for doc_id, row in deduplicate_by_id(make_edge_case_rows()).items()
    }
    result_df = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = brute_force_spans(texts, 100)
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (doc_id, without(texts[doc_id], spans)) for doc_id, spans in expected.items()
    ]
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_deduplication_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    shared_passage = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [
        (1, f"{shared_passage}é", "aa", "s", 121),
        (2, f"x{shared_passage}èy", "aa", "s", 123),
        (3, shared_passage),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars", "spans") == [
        (1, f"{shared_passage}é", 121, "spans"),
        (2, "xy", 2, "spans"),
        (4, None, None, "spans"),
        (5, "", None, "spans"),
    ]
