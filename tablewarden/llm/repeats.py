"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *key* is its minimizer, the lowest hash among
its short substrings, so equal windows have equal keys and adjacent windows usually share one. A *run* of
adjacent windows with the same key is shuffled as one text *fragment*, slightly longer than a single window.

1. Shuffle only the keys to find candidate runs whose key recurs. No other run can contain a duplicate.
2. Extract the candidates' fragments. Each task deduplicates them before the shuffle, keeping the earliest.
3. Bucket the fragments' suffixes by key and sort each bucket with ``suffix_sort``. Equal windows
   become adjacent, and the earliest is emitted. Oversized buckets are rekeyed by longer substrings,
   and finally by whole windows, so even very frequent passages are handled.
4. The duplicates are exactly the windows from step 1 that were not emitted in step 3.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.batches import (
    uint64_sort_keys,
    flatten_binary,
    flatten_lists,
    group_sizes,
    map_batches,
    map_groups,
    arrow_offsets,
    concat_ranges,
    slices,
    start_offsets,
    mix_hash,
)
from tablewarden.llm.corpus import deduplicate_by_id, encode_utf8
from tablewarden.llm.suffix_sort import sort_suffixes
from tablewarden.operators.merge import union_all
from tablewarden.operators.skew import skew_join
from tablewarden.runtime.scratch import Scratch, materialize
from tablewarden.runtime.session import SHUFFLE_CLEANUP_CONF, settings

MIN_DUPLICATE_BYTES = 100
MAX_FRAGMENTS_PER_BUCKET = 2048
FRAGMENT_BYTES_PER_SLICE = 1 << 24
SUFFIXES_PER_SLICE = 1 << 16

# Window keys are computed in blocks small enough for a position to fit in the low bits of a hash.
WINDOWS_PER_BLOCK = 1 << 15

FRAGMENT_SCHEMA = (
    "key bigint, periodic boolean, fragment binary, doc_id bigint, start int"
)
WINDOW_RUN_SCHEMA = "doc_id bigint, start int, windows int"


class WindowRuns(NamedTuple):
    """Runs of windows sharing a key, each within one ``row``. A ``periodic`` run contains its key more than once."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    periodic: np.ndarray


def find_duplicate_spans(
    docs: DataFrame,
    length: int = MIN_DUPLICATE_BYTES,
    max_bucket_fragments: int = MAX_FRAGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for documents containing duplicate text. Ids must be unique.

    Spans are the maximal byte ranges ``[start, end)`` covered by substrings of ``length`` bytes that
    also occur earlier: in a document with a smaller id, or at a lower offset in the same document.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    with Scratch(spark) as scratch, settings(spark, SHUFFLE_CLEANUP_CONF):
        candidates = materialize(_runs_with_duplicate_keys(texts, length))
        fragments = map_batches(
            texts.join(candidates, "doc_id"),
            partial(_extract_candidate_fragments, length),
            FRAGMENT_SCHEMA,
        )
        first_occurrences = _earliest_windows(fragments, length, max_bucket_fragments)
        spans = scratch.keep(_covered_spans(candidates, first_occurrences, length))
    return spans.filter("size(spans) > 0")


def remove_duplicate_spans(
    docs: DataFrame, length: int = MIN_DUPLICATE_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)``: text size, spans from ``find_duplicate_spans`` and remaining bytes.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are searched in full.
    Matches never cross document boundaries and may overlap themselves. Rows are deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with_spans = docs.join(find_duplicate_spans(docs, length), "doc_id", "left")
    return with_spans.select(
        "doc_id",
        F.length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(
            _bytes_outside_spans(F.col("text"), F.col("spans"), whole_characters=False),
            encode_utf8("text"),
        ).alias("kept"),
    )


def drop_duplicate_passages(
    docs: DataFrame, length: int = MIN_DUPLICATE_BYTES
) -> DataFrame:
    """Remove duplicate passages from ``text`` and recompute ``n_chars``, if present, for the modified rows.

    A character split by a span boundary is removed with the span, and fully duplicated documents are dropped.
    All other rows and columns, including null and empty texts, are unchanged after ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    with_spans = docs.select("doc_id", F.struct("*").alias("row")).join(
        find_duplicate_spans(docs, length), "doc_id", "left"
    )
    with_spans = with_spans.filter(
        "spans IS NULL OR spans[0].end - spans[0].start < octet_length(row.text)"
    )
    remaining_text = _bytes_outside_spans(
        F.col("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.isnull("rest"), F.col("row")).otherwise(updated_row)
    return (
        with_spans.withColumn("rest", remaining_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _key_lengths(length: int) -> list[int]:
    """Return the substring lengths used for the initial window keys and for each rekeying of oversized buckets."""
    return sorted({-(-length * quarters // 4) for quarters in (1, 3, 4)})


def _runs_with_duplicate_keys(texts: DataFrame, length: int) -> DataFrame:
    """Return candidates as ``(doc_id, runs)``. Only a batch's first run per key is shuffled to that key's partition."""

    def extract_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        runs = _split_into_runs(batch["text"], length, _key_lengths(length)[0])
        _, first_indices, counts = np.unique(
            runs.key, return_index=True, return_counts=True
        )
        capped_counts = np.zeros(len(runs.key), np.int8)
        capped_counts[first_indices] = np.minimum(
            counts + runs.periodic[first_indices], 2
        )
        locations = {
            "doc_id": batch["doc_id"].take(runs.row),
            "start": runs.start,
            "windows": runs.windows,
        }
        yield pa.record_batch(
            {
                **locations,
                "key": runs.key,
                "periodic": runs.periodic,
                "seen": capped_counts,
            }
        )

    runs = map_batches(
        texts,
        extract_runs,
        f"{WINDOW_RUN_SCHEMA}, key bigint, periodic boolean, seen tinyint",
    )
    # Later runs with the same key are already known to be candidates, so they can go to any partition.
    partition_key = F.when(F.col("seen") > 0, F.col("key")).otherwise(
        F.xxhash64("doc_id")
    )
    occurrence_count = F.sum("seen").over(Window.partitionBy(partition_key))
    candidates = runs.withColumn("sightings", occurrence_count).filter(
        "seen != 1 OR sightings > 1"
    )
    return candidates.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, windows, key, periodic)) AS runs")
    )


def _earliest_windows(
    fragments: DataFrame, length: int, max_bucket_fragments: int
) -> DataFrame:
    """Return ``(doc_id, start, windows)`` for runs of windows that are first occurrences across all fragments."""
    within_limit = []
    for key_length in _key_lengths(length)[1:]:
        fragments = materialize(fragments, compression="zstd")
        hot_keys = materialize(
            fragments.groupBy("key")
            .count()
            .filter(F.col("count") > max_bucket_fragments)
            .select("key")
        )
        if hot_keys.isEmpty():
            break
        within_limit.append(skew_join(fragments, hot_keys, ["key"], "left_anti"))
        skewed = skew_join(fragments, hot_keys, ["key"], "left_semi")
        fragments = _deduplicate_fragments(
            map_batches(
                skewed, partial(_split_fragments, length, key_length), FRAGMENT_SCHEMA
            )
        )
    buckets = union_all([*within_limit, fragments])
    return map_groups(
        buckets,
        "key",
        ["doc_id", "start"],
        partial(_sort_buckets, length),
        WINDOW_RUN_SCHEMA,
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    earliest = fragments.groupBy("key", "periodic", "fragment").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return earliest.select("key", "periodic", "fragment", "place.*")


def _covered_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    First occurrences are a subset of the candidates, so their sorted boundaries alternately start and end a duplicate run.
    """
    first_occurrences = first_occurrences.groupBy("doc_id").agg(
        F.expr("flatten(collect_list(array(start, start + windows))) AS spared")
    )
    edges_expr = "concat(runs.start, transform(runs, run -> run.start + run.windows), coalesce(spared, array()))"
    covered_expr = f"transform(sequence(0, size(edges) - 1, 2), i -> struct(edges[i] AS start, edges[i + 1] + {length - 1} AS end))"
    starts_expr = (
        "filter(covered, (span, i) -> i = 0 OR covered[i - 1].end < span.start)"
    )
    ends_expr = "filter(covered, (span, i) -> i = size(covered) - 1 OR span.end < covered[i + 1].start)"
    return (
        candidates.join(first_occurrences, "doc_id", "left")
        .selectExpr("doc_id", f"sort_array({edges_expr}) AS edges")
        .selectExpr(
            "doc_id",
            f"filter({covered_expr}, span -> span.end - span.start >= {length}) AS covered",
        )
        .selectExpr(
            "doc_id",
            f"zip_with({starts_expr}, {ends_expr}, (a, b) -> struct(a.start AS start, b.end AS end)) AS spans",
        )
    )


def _bytes_outside_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Null spans give null, and the text is not sent to Python."""

    def remove_spans(content: bytes, doc_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(content)]
        parts = [content[start:end] for start, end in zip(starts, ends)]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [remove_spans(*pair) if pair[1] else None for pair in pairs], pa.binary()
        )

    return remove_spans_udf(F.when(spans.isNotNull(), encode_utf8(text)), spans)


def _split_into_runs(texts: pa.Array, length: int, key_length: int) -> WindowRuns:
    """Split the windows of all ``texts`` into runs that share a key, with at most ``length`` windows per run."""
    data, sizes = flatten_binary(texts)
    ends = np.cumsum(sizes)
    boundaries = np.union1d(ends, ends - length + 1)
    blocks = [np.empty((4, 0), np.int64)]
    for block_start in range(0, len(data) - length + 1, WINDOWS_PER_BLOCK):
        positions, keys = _window_minimizers(
            data[block_start : block_start + WINDOWS_PER_BLOCK + length - 1],
            length,
            key_length,
        )
        is_run_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(boundaries, [block_start, block_start + len(keys)])
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(starts, append=len(keys))
        blocks.append(
            [
                block_start + starts,
                window_counts,
                keys[starts],
                positions[starts] != positions[starts + window_counts - 1],
            ]
        )
    starts, window_counts, keys, periodic = np.concatenate(blocks, axis=1)

    rows = np.searchsorted(ends, starts, side="right")
    split_counts = np.where(
        starts + length <= ends[rows], -(-window_counts // length), 0
    )
    run_indices = np.repeat(np.arange(len(split_counts)), split_counts)
    split_offsets = length * concat_ranges(0, split_counts)
    starts = ((starts - (ends - sizes)[rows])[run_indices] + split_offsets).astype(
        np.int32
    )
    window_counts = np.minimum(
        window_counts[run_indices] - split_offsets, length
    ).astype(np.int32)
    return WindowRuns(
        rows[run_indices],
        starts,
        window_counts,
        keys[run_indices],
        periodic[run_indices] > 0,
    )


def _window_minimizers(
    block: np.ndarray, length: int, key_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the lowest-hashing ``key_length``-byte substring in each window of ``block``."""
    words = uint64_sort_keys(block) >> np.uint64(8 * max(8 - key_length, 0))
    num_substrings = len(block) - key_length + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in [*range(0, key_length - 8, 8), max(key_length - 8, 0)]:
        hashes = mix_hash(hashes ^ words[offset : offset + num_substrings])

    position_mask = np.uint64(2 ** (WINDOWS_PER_BLOCK + length).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(num_substrings, dtype=np.uint64)
    width = 1
    target_width = length - key_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima & position_mask).view(np.int64)
    return positions, hashes.view(np.int64)[positions]


def _extract_candidate_fragments(
    length: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    flat_runs, counts = flatten_lists(batch["runs"])
    runs = WindowRuns(
        np.repeat(np.arange(len(counts)), counts), *map(np.asarray, flat_runs.flatten())
    )
    return _extract_run_fragments(
        batch["text"], runs, length, batch["doc_id"].to_numpy()[runs.row], runs.start
    )


def _split_fragments(
    length: int, key_length: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    runs = _split_into_runs(batch["fragment"], length, key_length)
    starts = batch["start"].to_numpy()[runs.row] + runs.start
    return _extract_run_fragments(
        batch["fragment"], runs, length, batch["doc_id"].to_numpy()[runs.row], starts
    )


def _extract_run_fragments(
    texts: pa.Array,
    runs: WindowRuns,
    length: int,
    doc_ids: np.ndarray,
    starts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of ``runs``, deduplicated per batch. ``doc_ids`` and ``starts`` locate each run in the corpus."""
    contents = texts.to_pylist()
    sizes = runs.windows + length - 1
    corpus_order = np.lexsort((starts, doc_ids))
    for part in slices(sizes[corpus_order], FRAGMENT_BYTES_PER_SLICE):
        indices = corpus_order[part]
        byte_ranges = zip(
            runs.row[indices].tolist(),
            runs.start[indices].tolist(),
            sizes[indices].tolist(),
        )
        fragments = pa.array(
            (
                contents[row][offset : offset + size]
                for row, offset, size in byte_ranges
            ),
            pa.binary(),
        )
        columns = {
            "key": runs.key[indices],
            "periodic": runs.periodic[indices],
            "fragment": fragments,
        }
        yield _deduplicate_fragment_batch(
            pa.record_batch(
                {**columns, "doc_id": doc_ids[indices], "start": starts[indices]}
            )
        )


def _deduplicate_fragment_batch(fragments: pa.RecordBatch) -> pa.RecordBatch:
    _, first_indices = np.unique(
        fragments["fragment"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    return fragments.take(np.sort(first_indices))


def _sort_buckets(length: int, buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    buckets = _deduplicate_fragment_batch(buckets)
    window_counts = pc.binary_length(buckets["fragment"]).to_numpy() - (length - 1)
    buckets, fragment_counts = buckets.append_column(
        "windows", pa.array(window_counts)
    ), group_sizes(buckets["key"])

    # If a fragment contains its key only once, each window has the key at a different offset, so all are distinct.
    is_unique = np.repeat(fragment_counts == 1, fragment_counts) & ~np.asarray(
        buckets["periodic"]
    )
    yield buckets.select(["doc_id", "start", "windows"]).filter(is_unique)

    candidates = buckets.filter(~is_unique)
    boundaries = arrow_offsets(group_sizes(candidates["key"]))
    suffix_counts = np.diff(arrow_offsets(window_counts[~is_unique])[boundaries])
    for part in slices(suffix_counts, SUFFIXES_PER_SLICE):
        yield _earliest_suffixes(
            candidates[boundaries[part.start] : boundaries[part.stop]],
            suffix_counts[part],
            length,
        )


def _earliest_suffixes(
    fragments: pa.RecordBatch, bucket_sizes: np.ndarray, length: int
) -> pa.RecordBatch:
    (data, sizes), window_counts = (
        flatten_binary(fragments["fragment"]),
        fragments["windows"].to_numpy(),
    )
    order, is_duplicate = sort_suffixes(
        data, concat_ranges(start_offsets(sizes), window_counts), bucket_sizes, length
    )

    # A bucket's suffixes are in corpus order, so the lowest index among equal windows is the first occurrence.
    earliest = np.sort(np.minimum.reduceat(order, np.flatnonzero(~is_duplicate)))
    fragment_indices = np.repeat(np.arange(len(sizes)), window_counts)[earliest]
    run_starts = np.flatnonzero(np.diff(earliest + fragment_indices, prepend=-2) != 1)
    fragment_indices = fragment_indices[run_starts]
    first_windows = earliest[run_starts]
    start = (
        fragments["start"].to_numpy()[fragment_indices]
        + first_windows
        - start_offsets(window_counts)[fragment_indices]
    )
    runs = {
        "start": start.astype(np.int32),
        "windows": np.diff(run_starts, append=len(earliest)).astype(np.int32),
    }
    return pa.record_batch(
        {"doc_id": fragments["doc_id"].take(fragment_indices), **runs}
    )
