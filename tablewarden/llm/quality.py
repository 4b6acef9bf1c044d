"""Quality classifier using ordinal regression on hashed text features.

A linear model scores each text, and ordered thresholds convert the score to a probability for
each grade. Documents are filtered by the probability that they meet a minimum grade.

Features are words, word prefixes and word suffixes, each weighted by the square root of its
relative term frequency. Consecutive repeats of a word map to one shared word feature instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.batches import (
    uint64_sort_keys,
    flatten_binary,
    map_batches,
    map_texts,
    arrow_offsets,
    mix_hash,
    slice_texts,
)
from tablewarden.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    encode_utf8,
    with_struct_fields,
)
from tablewarden.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from tablewarden.runtime.scratch import Scratch, materialize

FEATURE_BITS = 20
PREFIX_BYTES = (3, 5, 7)
SUFFIX_BYTES = 2

# The training sample is capped by both document count and total text size.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 32 << 20

# Number of features to fit, selected by how strongly they vary with the grade.
FITTED_FEATURES = 4096
REGULARIZATION_STRENGTH = 0.003

RATING_SCHEMA = (
    "struct<score: double, expected_grade: double, tail_probability: double>"
)


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the thresholds between adjacent grades, and one weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the model to document-level ``(doc_id, grade)`` ratings. Higher integer grades are better.

    Rated documents are sampled in order of their id hash, up to ``sample_documents`` and
    ``sample_bytes``. Ratings with a null grade or no matching document are skipped, and both tables
    are deduplicated with ``deduplicate_by_id``. Fitting is skipped if there are fewer than two grades.
    """
    docs = deduplicate_by_id(docs.select("doc_id", encode_utf8("text").alias("text")))
    ratings = deduplicate_by_id(
        ratings.select("doc_id", F.col("grade").cast("int")).dropna()
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    with Scratch(docs.sparkSession):
        matched_ratings = (
            ratings.join(docs, "doc_id", "left_semi")
            .orderBy(*sample_order)
            .limit(sample_documents)
        )
        texts = materialize(
            docs.join(F.broadcast(materialize(matched_ratings)), "doc_id")
        )
        sizes = texts.select("doc_id", "grade", F.length("text").alias("size"))
        sizes = sizes.withColumn(
            "so_far", F.sum("size").over(Window.orderBy(*sample_order))
        )
        sample = materialize(
            sizes.filter(F.col("so_far") - F.col("size") < sample_bytes).select(
                "doc_id", "grade"
            )
        )

        doc_ids, labels = (
            column.to_numpy() for column in sample.toArrow().sort_by("doc_id").columns
        )
        (grades, ranks), weights = np.unique(labels, return_inverse=True), np.zeros(
            2**FEATURE_BITS, np.float32
        )
        if len(grades) < 2:
            return QualityModel(grades, np.zeros(0), weights)
        train_docs = texts.join(F.broadcast(sample), "doc_id", "left_semi").withColumn(
            "doc_id", F.expr("bigint(doc_id)")
        )
        entries = materialize(
            map_batches(
                train_docs,
                _extract_feature_entries,
                "doc_id bigint, grade int, feature int, value float",
            )
        )
        selected = entries.join(
            F.broadcast(_select_top_features(entries, sample, len(doc_ids))),
            "feature",
            "left_semi",
        )
        selected = (
            selected.drop("grade")
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("feature", "ascending")])
        )

    features, columns = np.unique(selected["feature"].to_numpy(), return_inverse=True)
    matrix = SparseRows(
        len(doc_ids),
        np.searchsorted(doc_ids, selected["doc_id"].to_numpy()),
        columns,
        selected["value"].to_numpy(),
    )
    weights[features], thresholds = fit_ordinal(
        matrix, len(features), ranks, REGULARIZATION_STRENGTH
    )
    return QualityModel(grades, thresholds, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``keep`` columns computed from the full ``text``.

    The tail probability is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
    ``min_probability``, so all ties are kept. Null texts and texts without words get null scores and
    are not kept, as do all texts if the model was trained on no ratings. Rows are scored independently,
    regardless of id, and existing columns with these four names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades
        scores = extract_hashed_features(texts).times(broadcast_model.value.weights)
        tail_probs = tail_probabilities(
            scores,
            np.concatenate([[-np.inf], broadcast_model.value.thresholds, [np.inf]]),
        )
        fields = [
            scores.astype(float),
            -np.diff(tail_probs) @ grades,
            tail_probs[:, np.searchsorted(grades, min_grade)],
        ]
        return pa.StructArray.from_arrays(
            fields, ["score", "expected_grade", "tail_probability"]
        )

    null_rating = F.struct(*[F.lit(None)] * 3).cast(RATING_SCHEMA)
    rating = F.when(
        F.col("text").rlike(WORD_PATTERN), map_texts("text", score_batch, RATING_SCHEMA)
    ).otherwise(null_rating)
    scored_docs = with_struct_fields(docs, rating if len(model.grades) else null_rating)
    return scored_docs.withColumn(
        "keep", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(False))
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return a sparse feature matrix with one row per UTF-8 text."""
    data, sizes = flatten_binary(pc.binary_replace_slice(texts, 0, 0, b" "))
    is_whitespace = np.append((data == 32) | (data - np.uint8(9) < 5), True)
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    word_counts = np.diff(np.searchsorted(starts, arrow_offsets(sizes)))
    lowercase_keys = uint64_sort_keys(
        data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5)
    )

    def read_bytes(max_bytes: int, offsets: np.ndarray) -> np.ndarray:
        return lowercase_keys[offsets] >> (
            64 - 8 * np.minimum(ends - offsets, max_bytes)
        ).astype(np.uint64)

    word_hashes = mix_hash(
        read_bytes(8, starts) + (ends - starts).astype(np.uint64)
    ) ^ read_bytes(8, np.maximum(ends - 8, starts))
    word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = 0
    feature_groups = [
        word_hashes,
        read_bytes(SUFFIX_BYTES, np.maximum(ends - SUFFIX_BYTES, starts)),
    ]
    feature_groups += [
        read_bytes(prefix_length, starts) for prefix_length in PREFIX_BYTES
    ]
    hashes = np.stack(
        [
            mix_hash(mix_hash(group) + np.uint64(salt))
            for salt, group in enumerate(feature_groups)
        ]
    )
    row_bits = np.repeat(np.arange(len(sizes)), word_counts) << FEATURE_BITS
    entries, counts = np.unique(
        row_bits | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
        return_counts=True,
    )
    rows = entries >> FEATURE_BITS
    return SparseRows(
        len(sizes),
        rows,
        entries & (2**FEATURE_BITS - 1),
        np.sqrt(counts / word_counts[rows]),
    )


def _extract_feature_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    labels = batch.select(["doc_id", "grade"])
    for texts in slice_texts(batch["text"]):
        features = extract_hashed_features(texts)
        entries = labels.take(features.rows).append_column(
            "feature", pa.array(features.columns, pa.int32())
        )
        yield entries.append_column(
            "value", pa.array(features.values.astype(np.float32))
        )
        labels = labels[len(texts) :]


def _select_top_features(
    entries: DataFrame, sample: DataFrame, num_docs: int
) -> DataFrame:
    """Select the features with the highest fraction of variance explained by the grade."""
    sums = entries.groupBy("feature", "grade").agg(
        F.expr("sum(value) AS sum"), F.expr("sum(value * value) AS squares")
    )
    by_feature = sums.join(
        F.broadcast(sample.groupBy("grade").count()), "grade"
    ).groupBy("feature")
    mean_correction = F.sum("sum") ** 2 / num_docs
    explained_ratio = (F.expr("sum(sum * sum / count)") - mean_correction) / (
        F.sum("squares") - mean_correction + 1e-6
    )
    ranked = by_feature.agg(F.round(explained_ratio, 9).alias("explained")).orderBy(
        F.desc("explained"), "feature"
    )
    return materialize(ranked.limit(FITTED_FEATURES))
