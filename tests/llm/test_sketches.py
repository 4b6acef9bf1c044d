"""Tests that sketches retain exactly the low hash values, merge losslessly and estimate containment."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewarden.llm import queries
from tablewarden.llm.sketches import (
    sketch_to_hex,
    containment,
    merged,
    resemblance,
    sketch,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, read_input_rows, collect_sorted


def brute_force_sketch(*texts):
    hashes = set()
    for words in filter(
        None, ((text or "").encode().lower().split() for text in texts)
    ):
        starts = range(max(len(words) - 4, 1))
        hashes |= {
            xxh64_intdigest(b" ".join(words[start : start + 5]), 42) // 2
            for start in starts
        }
    return sorted(value for value in hashes if value < 2**60) or sorted(hashes)[:1]


def compare_sketches(spark, sketch_op, pairs):
    sketches_df = frame(spark, "a string, b string", pairs).select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    return [
        row[0]
        for row in sketches_df.select(sketch_op(F.col("a"), F.col("b"))).collect()
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (row["doc_id"], brute_force_sketch(row["text"]))
        for row in read_input_rows(sample_dir, "documents")
    ]
    assert sorted(
        map(tuple, queries.document_sketches(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).select(sketch_to_hex(sketch("text")))
    expected = [
        "".join(f"{value:016x}" for value in brute_force_sketch(row[1]))
        for row in make_edge_case_rows()
    ]
    assert [row[0] for row in result_df.collect()] == expected
    assert collect_sorted(documents(spark, []).select(sketch("text"))) == []


def test_containment_detects_excerpt_in_100x_longer_text(spark):
    excerpt = prose(1, 500)
    unrelated_text = prose(2, 500)
    long_text = f"{prose(3, 25_000)} {excerpt} {prose(4, 25_000)}"
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {unrelated_text}", long_text),
        (unrelated_text, long_text),
        (None, long_text),
    ]
    assert compare_sketches(spark, containment, pairs) == [
        1,
        pytest.approx(0.5, abs=0.12),
        0,
        1,
    ]
    assert compare_sketches(spark, resemblance, pairs[:1]) == [
        pytest.approx(0.01, abs=0.004)
    ]


def test_containment_is_null_when_no_hash_is_below_threshold(spark):
    excerpts = [prose(seed, 8) for seed in range(12)]
    long_text = " ".join([prose("book", 500), *excerpts])
    expected = [
        1 if brute_force_sketch(excerpt)[0] < 2**60 else None for excerpt in excerpts
    ]
    assert set(expected) == {1, None}
    assert (
        compare_sketches(
            spark, containment, [(excerpt, long_text) for excerpt in excerpts]
        )
        == expected
    )


def test_short_and_empty_texts_match_only_when_equal_after_normalization(spark):
    pairs = [
        ("one word", "One  word"),
        ("one word", "another"),
        (None, " "),
        ("", "word"),
    ]
    assert compare_sketches(spark, resemblance, pairs) == [1, 0, 1, 0]


def test_merged_sketches_match_sketch_of_union(spark):
    pairs = [
        (prose(1, 300), prose(2, 90)),
        ("one word", prose(2, 90)),
        ("one word", "another"),
        (None, ""),
    ]
    assert compare_sketches(spark, merged, pairs) == [
        brute_force_sketch(*pair) for pair in pairs
    ]
