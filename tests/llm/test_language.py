"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm import queries
from tablewarden.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows, collect_sorted

OTHER_SYLLABLES = "sch ung ei ßt ck wy".split()
TRAINING_ROWS = [
    (1, prose(1, 400), "aa"),
    (2, prose(2, 9).upper(), "aa"),
    (3, prose(3, 300, OTHER_SYLLABLES), "bb"),
]


def normalize_and_pad(text, order):
    return b"\xff" * order + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.encode().lower())


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for content in (normalize_and_pad(example, order) for example in training_texts):
        for pos in range(order, len(content)):
            for length in range(order + 1):
                counts_by_context[content[pos - length : pos]][content[pos]] += 1
    bits, content = 0.0, normalize_and_pad(text, order)
    for pos in range(order, len(content)):
        excluded = set()
        for symbol_counts in filter(
            None,
            (
                counts_by_context[content[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in symbol_counts.items() if byte not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(
                symbol_counts.get(content[pos], len(symbol_counts)) / total
            )
            if content[pos] in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*TRAINING_ROWS, (4, None, "cc"), (5, "unlabelled")])
    )


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = [prose(9, 30), "", "  Kalo, 12 -- ungck!  ", "字q", "k"]
    bits, _ = train_language_model(documents(spark, TRAINING_ROWS), order).code_lengths(
        pa.array(texts).cast(pa.binary())
    )
    training_sets = [
        [text for _, text, lang in TRAINING_ROWS if lang == target_lang]
        for target_lang in ("aa", "bb")
    ]
    assert np.allclose(
        bits,
        [
            [
                compute_reference_bits(examples, text, order)
                for examples in training_sets
            ]
            for text in texts
        ],
    )


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark):
    for tree in train_language_model(
        documents(spark, TRAINING_ROWS), max_grams=300
    ).trees.values():
        assert 30 < sum(len(symbols.keys) for symbols, _ in tree.levels) <= 150
        for context in (b"kal", b"sch", b"???"):
            assert np.exp2(
                -tree.code_lengths(int.from_bytes(context) * 256 + np.arange(256))
            ).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_ngrams(spark, model):
    for lang, tree in train_language_model(
        documents(spark, TRAINING_ROWS), max_grams=300
    ).trees.items():
        for (pruned_table, _), (full_table, _) in zip(
            tree.levels, model.trees[lang].levels
        ):
            assert np.allclose(
                pruned_table.bits, full_table.look_up(pruned_table.keys)[1]
            )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    held_out = collect_sorted(
        queries.document_languages(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in held_out] == [
        key for key in sorted(languages) if zlib.crc32(b"%d" % key) % 3 == 1
    ]
    assert (
        np.mean([languages[doc_id] == predicted for doc_id, predicted in held_out])
        > 0.97
    )


def test_edge_case_rows_are_classified_independently(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3"),
        (2, prose(7, 20, OTHER_SYLLABLES), "aa"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, row[1] or "")) for row in rows
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert (
        predictions[4].lang_pred,
        predictions[-1].lang_pred,
        predictions[-1]["dotted.name"],
    ) == ("aa", "bb", "dotted.name")


def test_filter_drops_rejected_documents_and_preserves_others(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*TRAINING_ROWS, (4, None), (5, "?!")])
    )
    assert collect_sorted(filter_by_language(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id <= 3")
    )
    assert collect_sorted(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [(3,)]


def test_filter_rejects_unseen_language(spark, model):
    unseen_lang_df = documents(spark, [(1, prose(1, 50, "да ни ко ру ве".split()))])
    assert identify_languages(unseen_lang_df, model).first().score > 0.5
    assert filter_by_language(unseen_lang_df, model).isEmpty()


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    assert (
        collect_sorted(
            identify_languages(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("aa", 0.5)] * 2
    )


def test_untrained_model_predicts_undetermined_and_keeps_nonempty_text(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "")])
    assert (
        collect_sorted(
            identify_languages(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(filter_by_language(docs_df, untrained_model), "doc_id") == [
        (1,)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
