"""Table reconstruction from a base snapshot and a change data capture (CDC) log.

The log has ``table_name``, ``op``, ``commit_ts``, ``change_seq`` and the columns of its tables.
Changes are applied in ``commit_ts, change_seq`` order: INSERT and UPDATE upsert the full row for a key,
DELETE removes it and DROP truncates the table. Other operations, unknown tables and row changes
with a null key are ignored, and duplicate log entries are applied once.

Each change carries the full row, so only the latest change per key matters. Changes are never replayed
one at a time, and the base tables are only filtered by the changed keys.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.merge import upsert
from tablewarden.operators.ordering import with_next_non_null
from tablewarden.operators.ranking import best_per_key
from tablewarden.operators.skew import materialize_unless_small
from tablewarden.runtime.session import run_concurrently

DELETE = "DELETE"
DROP = "DROP"
ROW_OPERATIONS = ("INSERT", "UPDATE", DELETE)
LOG_ORDER = ("commit_ts", "change_seq")


class LogPosition(NamedTuple):
    """A position in the change log."""

    commit_ts: datetime
    change_seq: int

    def precedes_row(self) -> Column:
        """Return whether the current row comes after this position; null if the row has no position."""
        position_ts = timestamp_ntz_literal(self.commit_ts)
        row_ts = F.col("commit_ts")
        return (row_ts > position_ts) | (
            (row_ts == position_ts) & (F.col("change_seq") > self.change_seq)
        )


class DropPositions(NamedTuple):
    """The log positions of a table's first and last DROP."""

    first: LogPosition
    last: LogPosition


def find_drops(changes: DataFrame, tables: Sequence[str]) -> dict[str, DropPositions]:
    """Return the first and last DROP positions for each of ``tables``, omitting those never dropped."""
    position = F.struct(*LOG_ORDER)
    drops = changes.filter((F.col("op") == DROP) & F.col("table_name").isin(*tables))
    bounds = drops.groupBy("table_name").agg(F.min(position), F.max(position))
    return {
        name: DropPositions(LogPosition(*first), LogPosition(*last))
        for name, first, last in bounds.collect()
    }


def committed_between(
    changes: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return the changes with ``after < commit_ts <= until``. ``None`` leaves that side unbounded."""
    if after is not None:
        changes = changes.filter(F.col("commit_ts") > timestamp_ntz_literal(after))
    if until is not None:
        changes = changes.filter(F.col("commit_ts") <= timestamp_ntz_literal(until))
    return changes


def row_changes(changes: DataFrame, table: str, key: str) -> DataFrame:
    """Return the inserts, updates and deletes for ``table`` that have a non-null key."""
    return changes.filter(
        (F.col("table_name") == table)
        & F.col("op").isin(*ROW_OPERATIONS)
        & F.isnotnull(key)
    )


def net_changes(
    changes: DataFrame,
    table: str,
    columns: Sequence[str],
    key: str,
    since: LogPosition | None,
) -> DataFrame:
    """Return the latest change per key after ``since``, with the table's ``columns``, ``op`` and log position."""
    table_changes = row_changes(changes, table, key)
    if since is not None:
        table_changes = table_changes.filter(since.precedes_row())
    return best_per_key(
        table_changes.select(*columns, "op", *LOG_ORDER), [key], LOG_ORDER
    )


def compute_state_as_of(
    base: Mapping[str, DataFrame],
    changes: DataFrame,
    keys: Mapping[str, str],
    as_of: datetime | None = None,
    base_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return the tables with changes applied up to and including ``as_of`` (all changes by default).

    If ``base_time`` is given, ``base`` is assumed to already include the changes up to that time.
    """
    changes = committed_between(changes, base_time, as_of)
    drops = find_drops(changes, list(base))

    def rebuild_table(name: str) -> DataFrame:
        base_df = base[name]
        last_drop = drops[name].last if name in drops else None
        latest_changes = net_changes(
            changes, name, base_df.columns, keys[name], last_drop
        )
        if last_drop:
            return latest_changes.filter(F.col("op") != DELETE).select(*base_df.columns)
        latest_changes = materialize_unless_small(latest_changes.drop(*LOG_ORDER))
        return upsert(
            base_df,
            latest_changes.filter(F.col("op") != DELETE).select(*base_df.columns),
            [keys[name]],
            source_keys=latest_changes,
        )

    return dict(
        zip(
            base,
            run_concurrently(
                changes.sparkSession, *[partial(rebuild_table, name) for name in base]
            ),
        )
    )


def build_row_versions(
    base: Mapping[str, DataFrame], changes: DataFrame, keys: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build each table's SCD Type 2 history, where a row version is valid for ``valid_from <= time < valid_to``.

    A null bound means unbounded. Versions superseded at the same timestamp they were written are excluded.
    """
    drops = find_drops(changes, list(base))
    table_columns = dict.fromkeys(
        column for base_df in base.values() for column in base_df.columns
    )
    changes = changes.select("table_name", "op", *LOG_ORDER, *table_columns)
    end_dated_changes = _with_valid_to(
        changes, {name: keys[name] for name in base}, drops
    )
    null_ts = F.lit(None).cast("timestamp_ntz")
    versions = {}
    for name, base_df in base.items():
        key = keys[name]
        value_columns = [column for column in base_df.columns if column != key]
        first_changes = (
            row_changes(changes, name, key)
            .groupBy(key)
            .agg(F.min("commit_ts").alias("first_change"))
        )
        base_valid_to = F.least(
            "first_change",
            (
                timestamp_ntz_literal(drops[name].first.commit_ts)
                if name in drops
                else null_ts
            ),
        )
        base_versions = base_df.join(first_changes, key, "left")
        base_versions = base_versions.select(
            key,
            null_ts.alias("valid_from"),
            base_valid_to.alias("valid_to"),
            *value_columns
        )
        log_versions = row_changes(end_dated_changes, name, key).filter(
            F.col("op") != DELETE
        )
        log_versions = log_versions.select(
            key, F.col("commit_ts").alias("valid_from"), "valid_to", *value_columns
        )
        versions[name] = base_versions.unionByName(
            log_versions.filter("valid_from IS DISTINCT FROM valid_to")
        )
    return versions


def versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a table's snapshot at ``as_of`` from its ``build_row_versions`` history."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_ntz_literal(as_of)
    )
    not_expired = F.isnull("valid_to") | (
        F.col("valid_to") > timestamp_ntz_literal(as_of)
    )
    return versions.filter(has_started & not_expired).drop("valid_from", "valid_to")


def _with_valid_to(
    changes: DataFrame, keys: Mapping[str, str], drops: Mapping[str, DropPositions]
) -> DataFrame:
    """Add ``valid_to``: the time of the key's next change or the table's next DROP, whichever comes first."""
    table = F.col("table_name")
    commit_ts = F.col("commit_ts")
    is_drop = F.col("op") == DROP
    row_key = F.coalesce(
        *[
            F.when(table == name, F.col(key).cast("string"))
            for name, key in keys.items()
        ]
    )
    log_df = changes.withColumn(
        "_row_key", F.when(F.col("op").isin(*ROW_OPERATIONS), row_key)
    )
    if all(first == last for first, last in drops.values()):
        next_drops = [
            F.when(
                (table == name) & ~drop_position.precedes_row(),
                timestamp_ntz_literal(drop_position.commit_ts),
            )
            for name, (drop_position, _) in drops.items()
        ]
    else:
        log_df = with_next_non_null(
            log_df,
            ["table_name"],
            LOG_ORDER,
            {"_next_drop": F.when(is_drop, commit_ts)},
        )
        next_drops = [F.col("_next_drop")]
    log_df = with_next_non_null(
        log_df.dropna(subset="_row_key"),
        ["_row_key", "table_name"],
        LOG_ORDER,
        {"valid_to": commit_ts},
    )
    return (
        log_df.withColumn("valid_to", F.least("valid_to", *next_drops))
        if next_drops
        else log_df
    )
