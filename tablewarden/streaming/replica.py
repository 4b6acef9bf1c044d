"""Table replication from a change data capture (CDC) feed, with optional row filters."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewarden.operators.changelog import (
    DELETE,
    LOG_ORDER,
    LogPosition,
    find_drops,
    net_changes,
)
from tablewarden.operators.ranking import best_per_key
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.merged import MergedTable
from tablewarden.sources.store import Draft, StoreSnapshot, Store
from tablewarden.streaming.sinks import publish_each_batch

_VERSION_COLUMNS = ("op", *LOG_ORDER)
_BASE_VERSION = (
    "'INSERT' AS op",
    "CAST(NULL AS timestamp_ntz) AS commit_ts",
    "CAST(NULL AS bigint) AS change_seq",
)


class Replica:
    """Replicated tables that converge despite late, duplicate or out-of-order changes.

    Each key retains the log position of its latest change, including deletes, and each table retains
    the position of its latest drop. Stale changes are therefore ignored regardless of arrival order.

    ``row_filters`` restrict replication to matching rows. A non-matching change is stored as a
    tombstone, so updates can move rows into and out of the replica.
    """

    def __init__(
        self,
        store: Store,
        keys: Mapping[str, str],
        row_filters: Mapping[str, Column] | None = None,
    ):
        self.store = store
        self.keys = keys
        self.row_filters = row_filters or {}
        self._tables = {
            name: MergedTable(
                name, [key], combine=partial(best_per_key, keys=[key], merits=LOG_ORDER)
            )
            for name, key in keys.items()
        }

    def follow(
        self,
        base_tables: Mapping[str, DataFrame],
        changes_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Bootstrap from ``base_tables`` if the store is new, then merge the ``changes_df`` stream."""
        if not self.store.latest().number:
            self._copy_base(base_tables)
        return publish_each_batch(changes_df, self.store, self.merge, every)

    def read(self) -> dict[str, DataFrame]:
        """Return the tables as of the last merged batch."""
        snapshot = self.store.latest()
        return {
            name: table.read(snapshot)
            .filter(F.col("op") != DELETE)
            .drop(*_VERSION_COLUMNS)
            for name, table in self._tables.items()
        }

    def merge(self, draft: Draft, changes_df: DataFrame) -> None:
        """Merge a batch of changes into ``draft``."""
        known_drops = _get_last_drop_positions(draft)
        new_drops = {
            name: drops.last
            for name, drops in find_drops(changes_df, list(self.keys)).items()
            if name not in known_drops or drops.last > known_drops[name]
        }
        last_drops = {**known_drops, **new_drops}

        def merge_table(name: str) -> None:
            table = self._tables[name]
            if name in new_drops:
                table.replace(
                    draft, table.read(draft).filter(new_drops[name].precedes_row())
                )
            columns = draft.read(table.settled_name).drop(*_VERSION_COLUMNS).columns
            net_changes_df = net_changes(
                changes_df, name, columns, self.keys[name], last_drops.get(name)
            )
            table.merge(draft, self._outsiders_as_deletes(name, net_changes_df))

        run_concurrently(
            self.store.spark, *[partial(merge_table, name) for name in self.keys]
        )
        draft.notes["drops"] = {
            name: [commit_ts.isoformat(), seq]
            for name, (commit_ts, seq) in last_drops.items()
        }

    def _copy_base(self, base_tables: Mapping[str, DataFrame]) -> None:
        initial_tables = {
            table.settled_name: base_tables[name]
            .filter(self.row_filters.get(name, "true"))
            .selectExpr("*", *_BASE_VERSION)
            for name, table in self._tables.items()
        }
        draft = self.store.draft("base")
        draft.write_all(initial_tables)
        draft.publish(drops={})

    def _outsiders_as_deletes(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Convert changes that fail the row filter to tombstones with only their key and log position."""
        if name not in self.row_filters:
            return changes_df
        row_filter = self.row_filters[name]
        payload_columns = changes_df.drop(self.keys[name], *_VERSION_COLUMNS).columns
        payload_exprs = {
            column: F.when(row_filter, F.col(column)) for column in payload_columns
        }
        return changes_df.withColumns(
            {**payload_exprs, "op": F.when(row_filter, F.col("op")).otherwise(DELETE)}
        )


def _get_last_drop_positions(snapshot: StoreSnapshot) -> dict[str, LogPosition]:
    return {
        name: LogPosition(datetime.fromisoformat(commit_ts), seq)
        for name, (commit_ts, seq) in snapshot.notes["drops"].items()
    }
