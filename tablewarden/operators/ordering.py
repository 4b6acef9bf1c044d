"""Order-dependent operations that avoid moving an entire table or group into a single task.

Rows are sorted into balanced range partitions (slices). Each slice is processed independently,
using only a one-row summary of each of the others.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.operators.skew import (
    row_salt,
    get_shuffle_partitions,
    materialize_unless_small,
)
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
MIN_ROWS_PER_PARTITION = 20_000


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``. A hot value spans adjacent partitions."""
    partition_args = [] if num_partitions is None else [num_partitions]
    return df.repartitionByRange(
        *partition_args, *order_by, row_salt(df)
    ).sortWithinPartitions(*order_by)


def _with_row_positions(df: DataFrame) -> DataFrame:
    positions = {
        "_slice": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return df.withColumns(positions)


def _materialize_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's ``_slice`` and its ``_index`` within that slice, materialized to keep them stable."""
    return materialize(_with_row_positions(df))


def _repartition_by_slice(indexed_df: DataFrame) -> DataFrame:
    """Assign each slice to its own task. Hash partitioning could colocate several slices of a hot group."""
    return indexed_df.repartitionById(
        get_shuffle_partitions(indexed_df.sparkSession), "_slice"
    )


def _preceding_rows_window(order_column: str, *keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_offset(df: DataFrame, group_column: str, name: str) -> DataFrame:
    """Add the number of rows with a lower value of ``group_column``, such as a slice ID or file path.

    The offsets table has one row per group, and its size is checked before the join.
    """
    offsets_df = (
        df.groupBy(group_column)
        .count()
        .select(
            group_column,
            zero_if_null(
                F.sum("count").over(_preceding_rows_window(group_column))
            ).alias(name),
        )
    )
    return df.join(materialize_unless_small(offsets_df), group_column, "left")


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column] = (),
    first: int = 1,
    expected_rows: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at ``first``.

    Numbering follows ``order_by``. If it is omitted, the order is arbitrary and rows are not shuffled.
    Pass ``expected_rows``, if known, to avoid over-partitioning a small input.
    """
    num_partitions = None
    if expected_rows:
        num_partitions = min(
            math.ceil(expected_rows / MIN_ROWS_PER_PARTITION),
            get_shuffle_partitions(df.sparkSession),
        )
    indexed_df = _materialize_row_positions(
        sort_into_partitions(df, order_by, num_partitions) if order_by else df
    )
    is_single_partition = bool(order_by) and num_partitions == 1
    indexed_df = (
        indexed_df.withColumn("_before", F.lit(0))
        if is_single_partition
        else with_row_offset(indexed_df, "_slice", "_before")
    )
    return indexed_df.select(
        (F.col("_before") + F.col("_index") + first).alias(name), *df.columns
    )


def write_numbered(
    df: DataFrame, name: str, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Equivalent to ``write(number_rows(df, name))`` with no intermediate copy. ``write`` must overwrite its table.

    The first pass counts the rows per partition, scanning only the columns used in filters. The write
    then verifies that the row numbers have no gaps. If the partitioning changed between the two passes,
    the rows are rewritten from a materialized copy.
    """
    indexed_df = _with_row_positions(df)
    observation = Observation()
    sizes_df = indexed_df.groupBy("_slice").agg(F.count("*").alias("_size"))
    offsets_df = materialize_unless_small(
        sizes_df.withColumn(
            "_before",
            zero_if_null(F.sum("_size").over(_preceding_rows_window("_slice"))),
        )
    )
    row_number = F.when(
        F.col("_index") < F.col("_size"), F.col("_before") + F.col("_index") + 1
    )
    numbered_df = indexed_df.join(offsets_df, "_slice", "left").select(
        row_number.alias(name), *df.columns
    )
    is_gapless = (F.count(name) == F.count("*")) & (
        zero_if_null(F.max(name)) == F.count("*")
    )
    written_df = write(numbered_df.observe(observation, is_gapless.alias("gapless")))
    return written_df if observation.get["gapless"] else write(number_rows(df, name))


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    Equivalent to ``sum(value) OVER (PARTITION BY keys ORDER BY order_by ROWS UNBOUNDED PRECEDING)``, but
    scales to groups of any size. Null keys form a group, and null values count as 0.
    """
    group_key = F.struct(*keys)
    value = zero_if_null(value)
    indexed_df = _materialize_row_positions(
        sort_into_partitions(
            df, [*keys, *order_by], get_shuffle_partitions(df.sparkSession)
        )
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    windowed_df = _repartition_by_slice(indexed_df).withColumn(
        name, F.sum(value).over(running_window)
    )

    # Only the first group of a slice can have rows in earlier slices.
    subtotals_df = indexed_df.groupBy("_slice", *keys).agg(F.sum(value).alias("_sum"))
    offsets_df = subtotals_df.select(
        "_slice",
        group_key.alias("_group"),
        F.sum("_sum").over(_preceding_rows_window("_slice", *keys)).alias("_carry"),
    )
    slice_offsets_df = offsets_df.filter("_carry IS NOT NULL")
    offset = zero_if_null(F.when(F.col("_group") == group_key, F.col("_carry")))
    joined_df = windowed_df.join(F.broadcast(slice_offsets_df), "_slice", "left")
    return joined_df.select(*df.columns, (F.col(name) + offset).alias(name))


def with_next_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the next non-null value within the group for each expression in ``values``.

    Equivalent to ``lead(value) IGNORE NULLS OVER (PARTITION BY keys ORDER BY order_by)``, but scales to
    groups of any size. Null keys form a group.
    """
    group_key = F.struct(*keys)
    indexed_df = _materialize_row_positions(
        sort_into_partitions(df, [*keys, *order_by])
    ).withColumns(dict(values))
    following_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(F.desc("_index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed_df = _repartition_by_slice(indexed_df).withColumns(
        {name: F.last(name, ignorenulls=True).over(following_window) for name in values}
    )

    def fill_from_later_slices(name: str) -> Column:
        fallback = F.col(f"_after_{name}")
        return F.coalesce(
            name, F.when(fallback["group"] == group_key, fallback["value"])
        )

    slice_fallbacks_df = _first_values_after_each_slice(
        indexed_df, group_key, list(values)
    )
    joined_df = windowed_df.join(F.broadcast(slice_fallbacks_df), "_slice", "left")
    return joined_df.select(
        *df.columns, *[fill_from_later_slices(name).alias(name) for name in values]
    )


def _first_values_after_each_slice(
    indexed_df: DataFrame, group_key: Column, columns: Sequence[str]
) -> DataFrame:
    """For each slice and column, return the first non-null value in any later slice, with its group key."""

    def first_non_null(name: str) -> Column:
        index = F.when(F.col(name).isNotNull(), F.col("_index"))
        return F.min_by(
            F.struct(group_key.alias("group"), F.col(name).alias("value")), index
        )

    first_values_df = indexed_df.groupBy("_slice").agg(
        *[first_non_null(name).alias(f"_after_{name}") for name in columns]
    )
    next_values, fallback_rows = {}, []
    for slice_row in sorted(
        first_values_df.collect(), key=lambda row: row["_slice"], reverse=True
    ):
        fallback_rows.append({**next_values, "_slice": slice_row["_slice"]})
        next_values.update(
            {
                name: value
                for name, value in slice_row.asDict(recursive=True).items()
                if value is not None
            }
        )
    return create_small_dataframe(
        indexed_df.sparkSession, fallback_rows, first_values_df.schema.toNullable()
    )
