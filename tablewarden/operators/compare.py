"""Row-level comparison of two versions of a table, either by key or as multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.digests import row_digest
from tablewarden.functions.numbers import total
from tablewarden.operators.fingerprints import FingerprintObserver
from tablewarden.operators.merge import upsert

CHANGE_KIND = "change_kind"
INSERTED = "insert"
UPDATED = "update"
DELETED = "delete"
UNCHANGED = "unchanged"


def compare_by_key(
    current: DataFrame, base: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with its ``change_kind`` and current values.

    Keys must be unique and non-null. Values are compared with null-safe equality.
    """
    _require_same_schema(current, base)
    values = F.struct(*[name for name in current.columns if name not in keys])
    new, old = F.col("_new"), F.col("_old")
    old_df = base.select(*keys, values.alias("_old"))
    joined_df = current.select(*keys, values.alias("_new")).join(
        old_df, list(keys), "full"
    )
    change_kind = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(new == old, UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined_df.select(*keys, change_kind.alias(CHANGE_KIND), "_new.*")


def diff_snapshot(
    current: DataFrame,
    base: DataFrame,
    keys: Sequence[str],
    observer: FingerprintObserver | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``base`` into ``current``.

    If given, ``observer`` computes the fingerprint of all of ``current`` while the diff is written.
    """
    comparison_df = compare_by_key(current, base, keys)
    change_kind = F.col(CHANGE_KIND)
    if observer:
        comparison_df = observer.attach(
            comparison_df, base.columns, counted=change_kind != DELETED
        )
    return comparison_df.filter(change_kind != UNCHANGED)


def apply_differential(
    base: DataFrame, differential: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of ``diff_snapshot`` to ``base``. This operation is idempotent."""
    upserts = differential.filter(F.col(CHANGE_KIND) != DELETED).drop(CHANGE_KIND)
    return upsert(base, upserts, keys, source_keys=differential)


def extract_since(
    df: DataFrame, column: str, high_water_mark: Column | int | None
) -> DataFrame:
    """Return the rows above a high-water mark, or all rows if it is ``None``. The filter is pushed down to the scan."""
    return df if high_water_mark is None else df.filter(F.col(column) > high_water_mark)


def _require_same_schema(left: DataFrame, right: DataFrame) -> None:
    if dict(left.dtypes) != dict(right.dtypes):
        raise ValueError(
            f"the tables differ in schema: {left.dtypes} and {right.dtypes}"
        )


def _count_occurrences(source: DataFrame, copy: DataFrame) -> DataFrame:
    _require_same_schema(source, copy)
    combined_df = source.withColumn("_in_source", F.lit(True)).unionByName(
        copy.withColumn("_in_source", F.lit(False))
    )
    return combined_df.groupBy(*source.columns).agg(
        F.count_if("_in_source").alias("source_count"),
        F.count_if(~F.col("_in_source")).alias("copy_count"),
    )


def find_row_count_mismatches(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between two tables with the same schema. No key is required."""
    return _count_occurrences(source, copy).filter(
        F.col("source_count") != F.col("copy_count")
    )


def verify_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and digests, missing and extra row counts, and a ``verified`` flag."""
    source_count = F.col("source_count")
    copy_count = F.col("copy_count")
    digests_df = _count_occurrences(source, copy).select(
        source_count, copy_count, row_digest(source.columns).alias("digest")
    )
    summary_df = digests_df.agg(
        total(source_count).alias("source_rows"),
        total(copy_count).alias("copy_rows"),
        total(F.col("digest") * source_count).alias("source_digest"),
        total(F.col("digest") * copy_count).alias("copy_digest"),
        total(F.greatest(source_count - copy_count, F.lit(0))).alias("missing_rows"),
        total(F.greatest(copy_count - source_count, F.lit(0))).alias("extra_rows"),
    )
    return summary_df.withColumn(
        "verified", F.expr("source_rows = copy_rows AND source_digest = copy_digest")
    )
