"""Atomic commits across multiple Parquet tables.

A job writes to a new directory and, once all output is written and validated, creates a numbered
commit marker listing each table's directories. Readers use the latest marker, so they never see
output from an interrupted run. Committed data is never overwritten or deleted::

    <root>/run-<id>/<table>/...parquet
    <root>/_published/00000001.json

A store supports one writer at a time. A commit fails if its marker already exists.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewarden.runtime import files
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import new_scratch_path
from tablewarden.runtime.session import run_concurrently

logger = logging.getLogger(__name__)

# Each append adds a directory. At this limit, the smaller half of them are compacted into one.
MAX_FOLDERS = 64


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, data directories relative to the store root, size and partition columns."""

    schema: dict
    folders: Sequence[str] = ()
    size_bytes: int = 0
    partition_by: Sequence[str] = ()

    def plus(self, other: "StoredTable") -> "StoredTable":
        """Return a table that combines this table's directories with those of ``other``."""
        return StoredTable(
            self.schema,
            [*self.folders, *other.folders],
            self.size_bytes + other.size_bytes,
        )


@dataclass
class StoreSnapshot:
    """A store's tables as of one commit. Version 0 is the empty store.

    ``notes`` holds job-specific metadata, such as the batches processed so far.
    """

    store: "Store"
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    folder: str = ""

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external tools."""
        return [f"{self.store.root}/{folder}" for folder in self._table(name).folders]

    def read(self, name: str) -> DataFrame:
        """Read a table using its stored schema."""
        return self._read(self._table(name))

    def read_all(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self.read(name) for name in self.tables}

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view named ``prefix`` plus the table name."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(prefix + name)

    def successor(self, label: str = "run", fresh: bool = False) -> "Draft":
        """Start a draft of the next snapshot based on this one, or an empty draft if ``fresh``."""
        tables, notes = ({}, {}) if fresh else (dict(self.tables), deepcopy(self.notes))
        return Draft(
            self.store, self.number + 1, tables, notes, f"{label}-{uuid.uuid4().hex}"
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise LookupError(
                f"no table {name!r} in {self.store.root}, which holds {sorted(self.tables)}"
            )
        return self.tables[name]

    def _read(self, table: StoredTable) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *[f"{self.store.root}/{folder}" for folder in table.folders]
        )


class Draft(StoreSnapshot):
    """An uncommitted snapshot, invisible to other readers until ``publish`` is called."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self.tables[name] = StoredTable(schema.jsonValue())

    def truncate(self, name: str) -> None:
        """Empty a table but keep its schema."""
        self.tables[name] = StoredTable(self._table(name).schema)

    def drop(self, name: str) -> None:
        """Drop a table from this snapshot if it exists. Earlier snapshots are unaffected."""
        self.tables.pop(name, None)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace a table with ``df`` and return a DataFrame over the written files."""
        self.tables[name] = self._write_folder(name, df, partition_by, options)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame], **options) -> None:
        """Replace multiple tables, writing them concurrently."""
        write_tasks = [
            partial(self._write_folder, name, df, (), options)
            for name, df in tables.items()
        ]
        self.tables.update(
            zip(tables, run_concurrently(self.store.spark, *write_tasks))
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unpartitioned table, creating it if needed, and return the appended rows."""
        existing = self.tables.get(name, StoredTable(df.schema.jsonValue()))
        expected_schema = StructType.fromJson(existing.schema).simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"table {name!r} holds {expected_schema}, not {df.schema.simpleString()}"
            )
        if existing.partition_by:
            raise ValueError(
                f"table {name!r} is split by {', '.join(existing.partition_by)} and takes no appends"
            )
        if len(existing.folders) >= MAX_FOLDERS:
            existing = self._fold_smaller_half(name, existing)
        appended = self._write_folder(name, df, (), {})
        self.tables[name] = existing.plus(appended)
        return self._read(appended)

    def publish(self, **notes) -> StoreSnapshot:
        """Atomically commit all tables and the updated ``notes``."""
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in self.tables.items()}
        marker = json.dumps(
            {"folder": self.folder, "tables": tables, "notes": self.notes},
            ensure_ascii=False,
        )
        files.create_text_file(
            self.store.spark, self.store.marker_path(self.number), marker
        )
        logger.info(
            "published release %d of %s with %s",
            self.number,
            self.store.root,
            ", ".join(self.tables),
        )
        return StoreSnapshot(
            self.store, self.number, dict(self.tables), dict(self.notes), self.folder
        )

    def _fold_smaller_half(self, name: str, table: StoredTable) -> StoredTable:
        spark, root = self.store.spark, self.store.root
        sizes = {
            folder: files.get_folder_size_bytes(spark, f"{root}/{folder}")
            for folder in table.folders
        }
        small = sorted(sizes, key=sizes.get)[: len(sizes) // 2]
        large = [folder for folder in sizes if folder not in small]
        compacted = self._write_folder(
            name, self._read(StoredTable(table.schema, small)).hint("rebalance"), (), {}
        )
        return StoredTable(table.schema, large, sum(map(sizes.get, large))).plus(
            compacted
        )

    def _write_folder(
        self, name: str, df: DataFrame, partition_by: Sequence[str], options: Mapping
    ) -> StoredTable:
        folder = f"{self.folder}/{name}"
        if files.exists(self.store.spark, f"{self.store.root}/{folder}"):
            folder += f"-{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        df.write.options(**options).partitionBy(*partition_by).parquet(path)
        return StoredTable(
            df.schema.jsonValue(),
            [folder],
            files.get_folder_size_bytes(self.store.spark, path),
            partition_by,
        )


class Store:
    """A directory of versioned tables written by a single job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def child(self, name: str) -> "Store":
        """Return an independently versioned store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def marker_path(self, version: int) -> str:
        """Return the path of the commit marker for ``version``."""
        return f"{self.root}/_published/{version:08d}.json"

    def numbers(self) -> range:
        """Return all committed versions. They are contiguous, so exponential search avoids a directory listing."""
        last, step = 0, 1
        while step:
            if files.exists(self.spark, self.marker_path(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return range(1, last + 1)

    def release(self, version: int) -> StoreSnapshot:
        """Load the snapshot committed as ``version``."""
        if version == 0:
            return StoreSnapshot(self)
        marker = json.loads(files.read_text(self.spark, self.marker_path(version)))
        tables = {
            name: StoredTable(**table) for name, table in marker["tables"].items()
        }
        return StoreSnapshot(self, version, tables, marker["notes"], marker["folder"])

    def latest(self) -> StoreSnapshot:
        """Return the latest snapshot. Read related tables from the same snapshot for consistency."""
        return self.release(len(self.numbers()))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.latest().read(name)

    def draft(self, label: str = "run", fresh: bool = False) -> Draft:
        """Start a draft of the next snapshot. See ``StoreSnapshot.successor``."""
        return self.latest().successor(label, fresh)

    def declare(self, name: str, schema: StructType) -> None:
        """Create and commit an empty table if it does not already exist."""
        draft = self.draft()
        if name not in draft:
            draft.create(name, schema)
            draft.publish()

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table in its own commit and return a DataFrame over the written files."""
        draft = self.draft()
        stored_df = draft.write(name, df)
        draft.publish()
        return stored_df


def open_store(spark: SparkSession, root: str | None, label: str) -> Store:
    """Open the store at ``root``, or a new one in the shared scratch directory if no root is given."""
    return Store(spark, root or new_scratch_path(spark, label))
