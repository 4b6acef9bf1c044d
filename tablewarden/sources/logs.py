"""Helpers for idempotent writes to append-only tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tablewarden.operators.ordering import number_rows
from tablewarden.sources.store import Draft, StoreSnapshot


def unseen(
    snapshot: StoreSnapshot, name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose unique ``keys`` are not yet in the stored table."""
    if name not in snapshot:
        return df
    return df.join(snapshot.read(name).select(*keys), list(keys), "left_anti").select(
        *df.columns
    )


def append_new_rows(
    draft: Draft, name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the rows with new ``keys`` and return them."""
    return draft.append(name, unseen(draft, name, df, keys))


def append_with_sequential_ids(
    draft: Draft,
    name: str,
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Append ``df`` with IDs that follow ``order_by`` and continue the table's sequence without gaps."""
    existing_count = draft.read(name).count() if name in draft else 0
    return draft.append(
        name, number_rows(df, id_column, order_by, first=existing_count + 1)
    )
