"""Merge-on-read tables with one row per key that accept small batches without a full rewrite.

Batches are appended to ``<name>_recent`` and merged with the base table, ``<name>_settled``, on read.
The two are compacted only when the recent table exceeds a set fraction of the base table's size, so
the bytes written per batch scale with the batch rather than the table. Both names have a suffix so
that neither is mistaken for the full table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.merge import upsert
from tablewarden.operators.ranking import top_n_per_key
from tablewarden.sources.store import Draft, StoreSnapshot

MAX_RECENT_FOLDERS = 32
_MERGED_IN = "_merged_in_release"


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table in a store.

    By default the latest batch overwrites a key. ``combine`` overrides this: it reduces any number
    of rows per key to one, and must give the same result regardless of how they are batched.
    """

    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    recent_share: float = 0.25

    @property
    def settled_name(self) -> str:
        return f"{self.name}_settled"

    @property
    def recent_name(self) -> str:
        return f"{self.name}_recent"

    def read(self, snapshot: StoreSnapshot) -> DataFrame:
        """Return the full merged table, with one row per key."""
        base_df = snapshot.read(self.settled_name)
        if self.recent_name not in snapshot:
            return base_df
        recent_df = self._read_recent(snapshot).drop(_MERGED_IN)
        updates_df = recent_df
        if self.combine:
            updates_df = self.combine(
                recent_df.unionByName(
                    base_df.join(recent_df, list(self.keys), "left_semi")
                )
            )
        return upsert(
            base_df, updates_df, self.keys, source_keys=snapshot.read(self.recent_name)
        )

    def read_some(
        self, snapshot: StoreSnapshot, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``transform(read(snapshot))`` for a row-wise filter or projection that preserves the keys.

        Without ``combine``, the transform is pushed down below the merge so that only its output is merged.
        """
        if self.combine or self.recent_name not in snapshot:
            return transform(self.read(snapshot))
        base_df = snapshot.read(self.settled_name)
        recent_df = self._read_recent(snapshot).drop(_MERGED_IN)
        return upsert(
            transform(base_df),
            transform(recent_df),
            self.keys,
            source_keys=snapshot.read(self.recent_name),
        )

    def replace(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Overwrite the full table with ``rows`` and return them as stored."""
        stored_df = draft.write(self.settled_name, rows)
        draft.drop(self.recent_name)
        return stored_df

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Write this draft's batch, which must have one row per key, and return it as stored."""
        if (
            self.settled_name not in draft
            or not draft.tables[self.settled_name].folders
        ):
            return self.replace(draft, rows)
        return draft.append(
            self.recent_name, rows.withColumn(_MERGED_IN, F.lit(draft.number))
        ).drop(_MERGED_IN)

    def settle(self, draft: Draft) -> None:
        """Compact recent rows into the base table if over the size limit, or into one folder if over the folder limit."""
        recent_metadata = draft.tables.get(self.recent_name)
        if recent_metadata is None:
            return
        if (
            recent_metadata.size_bytes
            > self.recent_share * draft.tables[self.settled_name].size_bytes
        ):
            self.replace(draft, self.read(draft))
        elif len(recent_metadata.folders) > MAX_RECENT_FOLDERS:
            draft.write(
                self.recent_name,
                self._read_recent(draft).withColumn(_MERGED_IN, F.lit(draft.number)),
            )

    def merge(self, draft: Draft, rows: DataFrame) -> None:
        """Add a batch, then compact the table if needed."""
        self.add(draft, rows)
        self.settle(draft)

    def _read_recent(self, snapshot: StoreSnapshot) -> DataFrame:
        recent_df = snapshot.read(self.recent_name)
        if len(snapshot.tables[self.recent_name].folders) == 1:
            return recent_df
        if self.combine:
            unversioned_df = recent_df.drop(_MERGED_IN)
            return self.combine(unversioned_df).select(*unversioned_df.columns)
        return top_n_per_key(recent_df, self.keys, [F.desc(_MERGED_IN)], 1)
