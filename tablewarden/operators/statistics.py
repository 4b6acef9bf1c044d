"""Table profiling: row counts, data quality metrics, and exact or approximate column statistics."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, TimestampNTZType, TimestampType

from tablewarden.functions.numbers import total
from tablewarden.functions.times import micros_text
from tablewarden.operators.merge import union_with_label
from tablewarden.operators.skew import frequent_values, partial_sketches

# An HLL sketch with 2**15 buckets estimates a distinct count with a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def profile(
    df: DataFrame,
    defect_conditions: Mapping[str, Column],
    key: str,
    null_keys_are_surplus: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``total_rows``, defect counts and ``duplicate_surplus`` in one scan, overall or per group.

    ``duplicate_surplus`` is the number of rows in excess of one per distinct ``key``.
    """
    key_count = F.count("*" if null_keys_are_surplus else key)
    return df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ],
        (key_count - F.count_distinct(key)).alias("duplicate_surplus"),
    )


def compare_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Transpose single-row ``profiles`` into one row per shared ``metric`` and one column per profile."""
    first_df, *other_dfs = profiles.values()
    metrics = [
        name for name in first_df.columns if all(name in df.columns for df in other_dfs)
    ]
    unpivoted_df = union_with_label(profiles, "profile").unpivot(
        "profile", metrics, "metric", "value"
    )
    return unpivoted_df.groupBy("metric").agg(
        *[
            F.max(F.when(F.col("profile") == name, F.col("value"))).alias(name)
            for name in profiles
        ]
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus the min and max as strings.

    Each column is scanned and aggregated separately. With columnar files, column pruning means
    no data is read twice, and only distinct values are shuffled.
    """

    def compute_stats(field: StructField) -> DataFrame:
        is_timestamp = isinstance(field.dataType, (TimestampNTZType, TimestampType))
        to_string = micros_text if is_timestamp else lambda value: value.cast("string")
        value_counts = df.groupBy(F.col(field.name).alias("value")).count()
        return value_counts.agg(
            total("count").alias("row_count"),
            total(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            to_string(F.min("value")).alias("min_value"),
            to_string(F.max("value")).alias("max_value"),
        )

    return union_with_label(
        {field.name: compute_stats(field) for field in df.schema}, "column_name"
    )


def estimate_distinct(
    df: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct counts per column, with exact row and null counts, in one scan without shuffling rows."""

    def build_sketch(name: str) -> Column:
        return F.struct(
            F.count(name).alias("values"),
            F.hll_sketch_agg(name, sketch_bits).alias("sketch"),
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            total("_row_count").alias("row_count"),
            total(F.col("_row_count") - F.col(name)["values"]).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"])).alias(
                "distinct_estimate"
            ),
        )

    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    hashed_df = df.select(
        *[
            F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
            for name in df.columns
        ]
    )
    sketches = partial_sketches(
        hashed_df, [F.count("*").alias("_row_count"), *map(build_sketch, df.columns)]
    )
    return sketches.agg(
        F.array(*map(merge_partial_stats, df.columns)).alias("columns")
    ).select(F.inline("columns"))


def estimate_common_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find frequent non-null values in one scan using a bounded-size sketch.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half
    that threshold. The count error is less than ``min_support / 4`` times the row count.
    """
    top_k = math.ceil(2 / min_support) + 1
    max_items_tracked = math.ceil(16 / min_support)

    def build_entries_struct(name: str) -> Column:
        entries = F.col(name).cast(
            "array<struct<common_value: string, estimated_rows: bigint>>"
        )
        return F.struct(F.lit(name).alias("column_name"), entries.alias("entries"))

    summary = frequent_values(df.select(*columns), top_k, max_items_tracked)
    entries_df = summary.select(
        F.inline(F.array(*map(build_entries_struct, columns))),
        F.col("_row_count").alias("row_count"),
    )
    value_counts = entries_df.select("column_name", F.inline("entries"), "row_count")
    return value_counts.filter(
        F.isnotnull("common_value")
        & (F.col("estimated_rows") >= 0.75 * min_support * F.col("row_count"))
    )


def estimate_histogram(
    df: DataFrame, column: str, num_buckets: int, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the ``num_buckets + 1`` bounds of an equi-depth histogram for an integer column.

    The outer bounds are exact. The inner bounds have a rank error of at most about ``1 / accuracy``.
    """
    summary = _estimate_quantiles(
        df, [], column, [i / num_buckets for i in range(1, num_buckets + 1)], accuracy
    )
    bounds = F.concat(
        F.array("min_value"),
        F.slice("quantiles", 1, num_buckets - 1),
        F.array("max_value"),
    )
    return summary.filter("value_count > 0").select(
        F.posexplode(bounds).alias("bound_no", "bound"), "value_count"
    )


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
    accuracy: int = 600,
) -> DataFrame:
    """Estimate named percentiles of an integer column per key, with exact ``value_count`` and ``max_value``.

    Keys with only null values are omitted.
    """
    percentile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)
    ]
    summary = _estimate_quantiles(
        df, keys, column, list(percentiles.values()), accuracy
    )
    return summary.select(*keys, "value_count", *percentile_columns, "max_value")


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Sequence[float],
    accuracy: int,
) -> DataFrame:
    # A KLL sketch of size k has a rank error of at most about 3 / k with 99% confidence.
    sketch = F.kll_sketch_agg_bigint(column, 3 * accuracy).alias("sketch")
    exact_aggs = [
        F.count("*").alias("values"),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    ]
    sketches = partial_sketches(
        df.filter(F.isnotnull(column)), [sketch, *exact_aggs], keys
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), F.lit(list(map(float, ranks)))
    )
    return sketches.groupBy(*keys).agg(
        total("values").alias("value_count"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.when(F.count("*") > 0, quantiles)
        .cast(ArrayType(df.schema[column].dataType))
        .alias("quantiles"),
    )
