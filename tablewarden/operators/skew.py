"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side was aggregated by the join key. Most lookups here follow that pattern,
so they salt their hot keys explicitly.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablewarden.runtime.scratch import materialize

SAMPLE_FRACTION = 0.05
MIN_SAMPLED_ROWS = 8
MAX_HOT_KEYS = 1000
TRACKED_KEYS = 8192
SLOW_ROWS_PER_TASK = 50_000

# Roughly the square root of the maximum expected number of scan tasks.
MERGE_GROUPS = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless its estimated size is already within the broadcast threshold.

    Spark estimates a filter or aggregate to be about as large as its input, so it would otherwise start
    shuffling a large table to join it with only a few keys.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes a key's rows, including exact duplicates from different input splits.

    The salt is independent of row order, so a retried task sends each row to the same partition.
    """
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *atomic_columns)


def partial_sketches(
    rows: DataFrame, sketches: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``sketches`` per key and group of input partitions, as the first stage of a two-stage merge.

    This preserves scan parallelism and avoids merging the sketches of all scan tasks in a single task.
    """
    grouped = rows.withColumn(
        "_merge_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy(*keys, "_merge_group")
    return grouped.agg(*sketches).drop("_merge_group")


def frequent_values(rows: DataFrame, top_k: int, max_tracked: int) -> DataFrame:
    """Return one row with ``_row_count`` and each column's approximate top-k values and counts (no row if empty)."""

    def top_k_exprs(phase: str, size: int) -> list[Column]:
        return [
            F.call_function(f"approx_top_k_{phase}", F.col(name), F.lit(size)).alias(
                name
            )
            for name in rows.columns
        ]

    partial_df = partial_sketches(
        rows,
        [F.count("*").alias("_row_count"), *top_k_exprs("accumulate", max_tracked)],
    )
    # Spark cannot combine an empty set of sketches. Grouping by a constant avoids that case.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("_row_count").alias("_row_count"), *top_k_exprs("combine", max_tracked)
    )
    return merged_df.select("_row_count", *top_k_exprs("estimate", top_k))


def repartition_for_cpu(
    rows: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by a unique ``key`` across all cores, for CPU-bound steps that take milliseconds per row.

    Spark sizes partitions by bytes, which would leave such a step with a few long-running tasks.
    """
    row_count = rows.count() if row_count is None else row_count
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(row_count / SLOW_ROWS_PER_TASK)), key)


class HotKeys:
    """Detects and salts the values of ``columns`` that would cause oversized shuffle partitions of ``rows``.

    Hot keys are detected lazily, using a bounded sketch over a sample of the key columns. Sampling
    affects only the partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self._columns = list(columns)

    @cached_property
    def slices(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, indexed by key hash."""
        sample_df = self._rows.select(self._key_hash().alias("key")).sample(
            fraction=SAMPLE_FRACTION, seed=0
        )
        sample_size, key_counts = frequent_values(
            sample_df, MAX_HOT_KEYS, TRACKED_KEYS
        ).first() or (0, [])
        rows_per_bucket = max(
            sample_size / (4 * get_shuffle_partitions(self._rows.sparkSession)),
            MIN_SAMPLED_ROWS,
        )
        return {
            key: math.ceil(count / rows_per_bucket)
            for key, count in key_counts
            if count > rows_per_bucket
        }

    def salt(
        self, skewed: DataFrame, other: DataFrame, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one salt to each hot-key row in ``skewed`` and replicate its matches in ``other`` for every salt."""
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.slices.items()
        )
        # Map lookups are linear, so check a hash set first to skip the lookup for non-hot keys.
        is_hot = self._key_hash().isin(*self.slices)
        num_buckets = F.when(
            is_hot, F.try_element_at(F.expr(f"map({map_entries})"), self._key_hash())
        )
        assigned_salt = F.coalesce(
            F.pmod(row_salt(skewed), num_buckets).cast("int"), F.lit(0)
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(num_buckets - 1, F.lit(0)))
        )
        return skewed.withColumn(name, assigned_salt), other.withColumn(name, all_salts)

    def _key_hash(self) -> Column:
        """Hash the key using the skewed side's types, so that equal int and bigint keys match."""
        return F.xxhash64(
            *[
                F.col(name).try_cast(self._rows.schema[name].dataType)
                for name in self._columns
            ]
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` for a skewed ``left``, keeping its columns first.

    If ``right`` is small enough, Spark broadcasts it and avoids a shuffle. Otherwise the hot keys
    of ``left`` are salted. Pass ``hot`` to reuse hot key detection across joins, or to run it on a
    cheaper table than ``left``; it may cover a subset of ``keys``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    columns = left.columns
    if how in ("inner", "left"):
        columns = [*columns, *[name for name in right.columns if name not in keys]]
    hot = hot or HotKeys(left, keys)
    if not fits_broadcast(right) and hot.slices:
        left, right = hot.salt(left, right, "_salt")
        keys = [*keys, "_salt"]
    return left.join(right, list(keys), how).select(*columns)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner join where either side may be skewed. Keys hot on both sides are salted on both."""
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, list(keys))
    left_hot = left_hot or HotKeys(left, keys)
    right_hot = right_hot or HotKeys(right, keys)
    salt_columns = []
    if left_hot.slices:
        left, right = left_hot.salt(left, right, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot.slices:
        right, left = right_hot.salt(right, left, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)
