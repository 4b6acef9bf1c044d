"""Tests for the ordinal quality model: parameter recovery and scoring of unseen documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm import queries
from tablewarden.llm.corpus import read_corpus_table
from tablewarden.llm.ordinal import SparseRows, fit_ordinal
from tablewarden.llm.quality import score_quality, train_quality_model
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted

# Synthetic marker words for three grades.
GRADE_MARKERS = {1: "zzjunk", 3: "zzplain", 5: "zzfine"}


def make_ratings_df(spark, rows):
    return frame(spark, "doc_id bigint, grade int", rows)


def make_graded_text(seed, grade):
    return " ".join(
        f"{prose(f'{seed} {part}', 8)} {GRADE_MARKERS[grade]}" for part in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    ratings = list(enumerate([*GRADE_MARKERS] * 30))
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *[(doc_id, make_graded_text(doc_id, grade)) for doc_id, grade in ratings],
        ],
    )
    edge_case_ratings = [(0, 1), (None, 2), (-7, None), (777, 4), (-(2**63), 1)]
    return train_quality_model(
        with_conflicting_columns(docs_df),
        make_ratings_df(spark, ratings + edge_case_ratings),
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseRows(len(features), *np.nonzero(features), features.ravel()),
        3,
        ranks,
        0.01,
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_rejects_held_out_junk_and_toxic_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, f"{sample_dir}/../sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade")
    )
    model = train_quality_model(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    scored_df = score_quality(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"),
        model,
        queries.CLEAN,
    )
    keep_rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[queries.JUNK] < 0.03
        and keep_rates[queries.TOXIC] < 0.15
        and keep_rates[queries.CLEAN] > 0.98
    )


def test_model_trained_on_small_sample_generalizes_to_another_corpus(spark, sample_dir):
    def load_graded_documents(data_dir):
        docs_df, labels_df = (
            read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
        )
        return docs_df.join(labels_df, "doc_id").selectExpr(
            "doc_id", "text", "quality * (2 - toxic) AS grade"
        )

    train_df = load_graded_documents(sample_dir)
    test_df = load_graded_documents(f"{sample_dir}/../sf0.1")
    scored_df = score_quality(
        test_df.join(train_df, "text", "left_anti"),
        train_quality_model(train_df, train_df),
        queries.CLEAN,
    )
    keep_rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[queries.JUNK] < 0.03 and keep_rates[queries.CLEAN] > 0.98


def test_scores_every_sample_document(spark, sample_dir):
    scored_df = queries.document_quality(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    assert len(rows) == 1000 and all(
        0 <= row.tail_probability <= row.expected_grade / 2 + 1e-9 <= 1.1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.keep == (row.quality > row.toxic)
                for row in rows
                if row.quality is not None
            ]
        )
        > 0.97
    )


def test_supports_non_consecutive_grades(spark, model):
    docs_df = documents(
        spark, [(grade, make_graded_text("unseen", grade)) for grade in GRADE_MARKERS]
    )
    scored_rows = collect_sorted(
        score_quality(docs_df, model, min_grade=2),
        "doc_id",
        F.round("expected_grade"),
        "keep",
    )
    assert (
        scored_rows == [(1, 1, False), (3, 3, True), (5, 5, True)]
        and np.diff(model.thresholds) > 0
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        model,
        min_grade=1,
    ).collect()
    assert [(row.tail_probability, row.keep) for row in scored_rows] == [
        (None, False)
    ] * 3 + [(1, True)] * 8
    assert score_quality(documents(spark, []), model, 1).collect() == []


def test_training_respects_sample_limits_and_handles_one_or_zero_grades(spark):
    docs_df = documents(spark, [(1, "word"), (2, "other")])
    ratings_df = make_ratings_df(spark, [(1, 4), (2, 6)])
    assert len(train_quality_model(docs_df, ratings_df, sample_bytes=1).grades) == 1
    single_grade_model = train_quality_model(docs_df, ratings_df, sample_documents=1)
    assert (
        collect_sorted(
            score_quality(docs_df, single_grade_model, 4), "expected_grade", "keep"
        )
        == [(single_grade_model.grades[0], True)] * 2
    )
    untrained_model = train_quality_model(documents(spark, []), ratings_df)
    assert (
        collect_sorted(
            score_quality(docs_df, untrained_model, 4), "expected_grade", "keep"
        )
        == [(None, False)] * 2
    )
