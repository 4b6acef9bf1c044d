"""Tests that sequence packing preserves every document's tokens and uses a near-optimal number of sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewarden.llm import queries, tokens
from tablewarden.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from tablewarden.llm.packing_plan import pack_best_fit_decreasing, plan_packing
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import read_input_rows


def load_test_tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def brute_force_chunks(rows):
    tokenizer = load_test_tokenizer()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield from (
            (doc_id, start, token_ids[start : start + 2048].tobytes())
            for start in range(0, len(token_ids), 2048)
        )


def count_sequences(runs):
    return sum(run.sequences for run in runs)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    parts = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 ́\x00'sΣİe1.,😀",
        "<|endoftext|>",
        "word",
        "'ll",
        "  ",
    ]
    rng = random.Random(0)
    tokenizer = load_test_tokenizer(name)
    encoder = tokens.TokenEncoder(tokenizer.to_str())
    for _ in range(100):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(20)))
            for _ in range(rng.randint(1, 20))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
def test_plan_assigns_each_chunk_exactly_once(chunk_counts, num_groups):
    assigned_counts = Counter()
    for run in plan_packing(chunk_counts, 100, num_groups):
        assert (
            run.sequences > 0
            and 0
            <= run.room
            == 100 - sum(length * count for length, count in run.contents)
            < 100
        )
        for length, count in run.contents:
            assigned_counts[length] += count * run.sequences
    assert assigned_counts == chunk_counts


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    chunk_counts = {1040: 6000, 544: 6000, 528: 6000, 480: 12_000}
    assert count_sequences(plan_packing(chunk_counts, 2048, groups=5)) == 9000
    assert count_sequences(pack_best_fit_decreasing([], chunk_counts, 2048)) == 11_000


def test_capacity_lost_to_rounding_is_reused_for_longer_chunks():
    lengths = np.random.default_rng(0).lognormal(6, 0.8, 20_000).astype(int) % 2048 + 1
    assert (
        count_sequences(plan_packing(Counter(lengths.tolist()), 2048))
        <= 1.002 * lengths.sum() / 2048
    )


def test_sample_packing_is_near_optimal_and_contiguous(spark, sample_dir):
    packed_rows = queries.packed_chunks(spark, sample_dir).collect()
    sequences = defaultdict(list)
    chunks = brute_force_chunks(
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, start // 2048, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, start, token_bytes in chunks
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * sum(row.length for row in packed_rows) / 2048


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, as_if_large):
    actual = Counter()
    for row in assemble_sequences(
        pack_documents(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    ).collect():
        end_offsets = accumulate(row.lengths)
        actual.update(
            (doc_id, row.ids[4 * (end - length) : 4 * end])
            for doc_id, length, end in zip(row.doc_ids, row.lengths, end_offsets)
        )
    assert actual == Counter(
        (doc_id, token_bytes)
        for doc_id, _, token_bytes in brute_force_chunks(make_edge_case_rows())
    )
    assert pack_documents(documents(spark, [])).isEmpty()
