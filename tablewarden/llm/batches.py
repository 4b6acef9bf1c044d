"""Helpers for processing a task's Arrow batches with NumPy in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.corpus import encode_utf8
from tablewarden.runtime.shipping import ship_package

# Intermediate arrays use tens of bytes per byte of text, so process text in slices of about this size.
SLICE_BYTES = 1 << 20

# Each task holds several off-heap copies of a batch, so use one eighth of Spark's default size.
BATCH_BYTES = 1 << 23
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of ``df``."""
    _prepare_tasks(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, order_by: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Flat-map ``func`` over batches of complete groups, each sorted by ``order_by``.

    Unlike ``applyInArrow``, one call handles thousands of small groups. The caller must bound the group size.
    """
    _prepare_tasks(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            if last_group_start := len(batch) - int(group_sizes(batch[key])[-1]):
                yield from func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for last_group in pending:
            yield from func(last_group)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of UTF-8 encoded text in an Arrow UDF. Null is treated as an empty string."""
    _prepare_tasks(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slice_texts(texts)])

    return apply(encode_utf8(text))


def _prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch size limit unless already configured.

    The setting is not restored afterwards, because results are evaluated lazily.
    """
    ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    boundaries = [
        *np.flatnonzero(np.diff(start_offsets(sizes) // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into slices of about ``limit`` bytes without splitting individual values."""
    return (texts[chunk] for chunk in slices(pc.binary_length(texts).to_numpy(), limit))


def group_sizes(keys: pa.Array) -> np.ndarray:
    """Return the run lengths of consecutive equal ``keys``."""
    return np.diff(pc.run_end_encode(keys).run_ends.to_numpy(), prepend=0)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def arrow_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return offsets for an Arrow list or string array: ``start_offsets`` followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy view of the bytes in ``values`` and the length of each value."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and value lengths. Inverse of ``flatten_binary``."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(arrow_offsets(sizes)), pa.py_buffer(data)],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of ``lists`` and the length of each list."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def uint64_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset into a uint64 that sorts lexicographically, zero-padding at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply one round of hash mixing to uint64 ``values``: multiply by the golden ratio constant, then XOR-shift."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values
