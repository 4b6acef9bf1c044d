"""Foreign-key-aware deletes with CASCADE or RESTRICT semantics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.operators.skew import HotKeys, skew_join, materialize_unless_small

DELETED_BY = "deleted_by"
DIRECT = "direct"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.parent_key``. ``name`` is reported as the delete reason."""

    name: str
    child: str
    column: str
    parent: str
    parent_key: str


def cascade_delete(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    conditions: Mapping[str, Column],
) -> dict[str, DataFrame]:
    """Mark rows matching their table's condition for deletion, cascading to all descendants.

    Adds ``deleted_by`` to every table: null for retained rows, otherwise a comma-separated list of
    reasons, each ``direct`` or a foreign key name. Null conditions and already missing parents do not
    trigger a delete. The foreign keys must not form a cycle.
    """
    parents = {
        name: [fk.parent for fk in foreign_keys if fk.child == name] for name in tables
    }
    marked_tables: dict[str, DataFrame] = {}
    for name in TopologicalSorter(parents).static_order():
        df = tables[name]
        reasons = [F.when(conditions[name], DIRECT)] if name in conditions else []
        for fk in foreign_keys:
            if fk.child != name:
                continue
            reason_column = f"_cause_{len(reasons)}"
            deleted_keys_df = (
                marked_tables[fk.parent].dropna(subset=DELETED_BY).select(fk.parent_key)
            )
            deleted_keys_df = materialize_unless_small(
                deleted_keys_df.toDF(fk.column).withColumn(
                    reason_column, F.lit(fk.name)
                )
            )
            df = skew_join(
                df,
                deleted_keys_df,
                [fk.column],
                "left",
                HotKeys(tables[name], [fk.column]),
            )
            reasons.append(F.col(reason_column))
        deleted_by = F.nullif(F.concat_ws(",", *reasons), F.lit(""))
        marked_tables[name] = df.select(
            *tables[name].columns, deleted_by.alias(DELETED_BY)
        )
    return {name: marked_tables[name] for name in tables}


def restricted_delete(
    parent_df: DataFrame, child_df: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Evaluate a delete with RESTRICT semantics, adding ``blocking_rows`` and ``outcome`` to ``parent_df``.

    The outcome is ``blocked`` or ``deleted`` for rows matching the condition, and null otherwise.
    """
    child_counts_df = child_df.groupBy(key).agg(F.count("*").alias("blocking_rows"))
    outcome = F.when(F.isnull("blocking_rows"), "deleted").otherwise("blocked")
    return parent_df.join(child_counts_df, key, "left").select(
        *parent_df.columns,
        zero_if_null("blocking_rows").alias("blocking_rows"),
        F.when(condition, outcome).alias("outcome"),
    )
