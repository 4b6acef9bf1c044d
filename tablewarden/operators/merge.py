"""Upsert, insert and union operations. Keys are assumed to be unique and non-null."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Insert rows from ``source_df`` with new keys and replace entire rows for existing keys.

    The join uses only the keys, so a small ``source_df`` avoids shuffling ``target_df``.
    Pass ``source_keys`` if there is a cheaper way to read the keys of ``source_df``.
    """
    upsert_keys_df = (source_df if source_keys is None else source_keys).select(*keys)
    return (
        target_df.join(upsert_keys_df, list(keys), "left_anti")
        .select(*target_df.columns)
        .unionByName(source_df)
    )


def find_rows_to_insert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``source_df`` by key and return the rows whose keys are missing from ``target_df``."""
    deduplicated_df = source_df.dropDuplicates(list(keys))
    return deduplicated_df.join(
        target_df.select(*keys), list(keys), "left_anti"
    ).select(*source_df.columns)


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the rows from ``find_rows_to_insert``. Existing rows are unchanged, so this is idempotent."""
    return target_df.unionByName(find_rows_to_insert(target_df, source_df, keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Apply ``union_all``, prepending ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
