"""Full and differential table backups, each with a manifest for verification."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tablewarden.operators.compare import diff_snapshot
from tablewarden.operators.fingerprints import Fingerprint, FingerprintObserver
from tablewarden.runtime import files
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.sources.store import Draft, StoreSnapshot, Store

FULL = "FULL"
DIFF = "DIFF"
COMPRESSION = "zstd"

MANIFEST_SCHEMA = (
    "table_name string, row_count bigint, max_id bigint, taken_at timestamp_ntz,"
    " digest decimal(38,0), size_bytes bigint"
)


class MissingBackupError(LookupError):
    """Raised when no complete backup is available to restore from or compare against."""


@dataclass(frozen=True)
class Backup:
    """A completed backup. An interrupted backup has no manifest and is never exposed as a ``Backup``."""

    release: StoreSnapshot

    @property
    def number(self) -> int:
        return self.release.number

    @property
    def kind(self) -> str:
        return self.release.notes["kind"]

    @property
    def taken_at(self) -> datetime:
        return datetime.fromisoformat(self.release.notes["taken_at"])

    @property
    def keys(self) -> dict[str, str]:
        """The key column of each table."""
        return self.release.notes["keys"]

    @property
    def full_number(self) -> int:
        """The number of the base full backup, or this backup's own number if it is a full backup."""
        return self.release.notes["full_number"]

    @property
    def path(self) -> str:
        return f"{self.release.store.root}/{self.release.folder}"

    @property
    def size_bytes(self) -> int:
        return sum(table.size_bytes for table in self.release.tables.values())

    @property
    def written(self) -> dict[str, Fingerprint]:
        """Per-table fingerprints of the rows written to this backup's files."""
        return _load_fingerprints(self.release.notes["written"])

    @property
    def restores_to(self) -> dict[str, Fingerprint]:
        """Expected per-table fingerprints after restoring this backup."""
        return _load_fingerprints(self.release.notes["restores_to"])

    def read(self, name: str) -> DataFrame:
        """Read a table using its stored schema, after validating its size on disk against the manifest."""
        spark = self.release.store.spark
        actual_bytes = sum(
            files.get_folder_size_bytes(spark, path)
            for path in self.release.paths(name)
            if files.exists(spark, path)
        )
        if actual_bytes != self.release.tables[name].size_bytes:
            raise MissingBackupError(
                f"the files of {name} in {self.path} are incomplete"
            )
        return self.release.read(name)

    def manifest(self) -> DataFrame:
        """Return one row per table with its fingerprint, backup time and size on disk."""
        rows = [
            {
                "table_name": name,
                "row_count": fingerprint.row_count,
                "max_id": fingerprint.max_id,
                "taken_at": self.taken_at,
                "digest": fingerprint.digest,
                "size_bytes": self.release.tables[name].size_bytes,
            }
            for name, fingerprint in self.written.items()
        ]
        return create_small_dataframe(self.release.store.spark, rows, MANIFEST_SCHEMA)


def is_backup(release: StoreSnapshot) -> bool:
    """Return whether a snapshot was committed by a ``BackupStore``."""
    return "restores_to" in release.notes


class BackupStore:
    """A store in which each snapshot is a backup in its own directory.

    Backups are chronological, so lookups by time use binary search and scale to long histories.
    """

    def __init__(self, store: Store):
        self.store = store

    def backup(self, number: int) -> Backup:
        """Return the backup with the given 1-based sequence number."""
        return Backup(self.store.release(number))

    def backups(self, since: datetime | None = None) -> list[Backup]:
        """List completed backups, oldest first, optionally only those taken at or after ``since``."""
        numbers = self.store.numbers()
        start_index = (
            0 if since is None else bisect_left(numbers, since, key=self._taken_at)
        )
        return [self.backup(number) for number in numbers[start_index:]]

    def restore_chain(
        self, target_time: datetime | None = None
    ) -> tuple[Backup, Backup | None]:
        """Return the latest full backup and its latest differential, if any, as of ``target_time``."""
        numbers = self.store.numbers()
        eligible = (
            numbers
            if target_time is None
            else numbers[: bisect_right(numbers, target_time, key=self._taken_at)]
        )
        if not eligible:
            time_clause = f" taken by {target_time}" if target_time else ""
            raise MissingBackupError(
                f"no complete full backup{time_clause} in {self.store.root}"
            )
        latest = self.backup(eligible[-1])
        return (
            (latest, None)
            if latest.kind == FULL
            else (self.backup(latest.full_number), latest)
        )

    def take_full(
        self, tables: Mapping[str, DataFrame], keys: Mapping[str, str], now: datetime
    ) -> Backup:
        """Take a full backup of ``tables``, with portable digests for verifying a copy in any SQL database."""
        draft = self._begin(f"full-{now:%Y%m%dT%H%M%S}", now)
        written = write_with_fingerprints(
            draft, tables, keys, portable=True, compression=COMPRESSION
        )
        return _publish_backup(draft, FULL, now, keys, draft.number, written, written)

    def take_differential(
        self, tables: Mapping[str, DataFrame], now: datetime
    ) -> Backup:
        """Back up the changes to ``tables`` since the latest full backup.

        Differentials are cumulative, so a restore needs only the latest one.
        """
        full, _ = self.restore_chain()
        if set(tables) != set(full.keys):
            raise ValueError(
                f"the full backup holds {sorted(full.keys)}, not {sorted(tables)}"
            )
        draft = self._begin(f"diff-of-{full.release.folder}", now)
        observers = {name: FingerprintObserver(key) for name, key in full.keys.items()}
        changes = {
            name: diff_snapshot(tables[name], full.read(name), [key], observers[name])
            for name, key in full.keys.items()
        }
        written = write_with_fingerprints(
            draft, changes, full.keys, portable=False, compression=COMPRESSION
        )
        restores_to = {name: observer.read() for name, observer in observers.items()}
        return _publish_backup(
            draft, DIFF, now, full.keys, full.number, written, restores_to
        )

    def _taken_at(self, number: int) -> datetime:
        return self.backup(number).taken_at

    def _begin(self, label: str, now: datetime) -> Draft:
        latest = self.store.latest()
        if latest.number and not is_backup(latest):
            raise ValueError(f"{self.store.root} holds live tables, not backups")
        if latest.number and now < Backup(latest).taken_at:
            raise ValueError(
                f"{self.store.root} already holds a backup later than {now}"
            )
        return latest.successor(label, fresh=True)


def write_with_fingerprints(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    portable: bool,
    **options,
) -> dict[str, Fingerprint]:
    """Write ``tables`` concurrently and return the fingerprints of the written rows."""
    observers = {name: FingerprintObserver(keys[name], portable) for name in tables}
    draft.write_all(
        {name: observers[name].attach(df) for name, df in tables.items()}, **options
    )
    return {name: observer.read() for name, observer in observers.items()}


def _publish_backup(
    draft: Draft,
    backup_type: str,
    now: datetime,
    keys: Mapping[str, str],
    full_number: int,
    written: Mapping[str, Fingerprint],
    restores_to: Mapping[str, Fingerprint],
) -> Backup:
    snapshot = draft.publish(
        kind=backup_type,
        taken_at=now.isoformat(),
        keys={name: keys[name] for name in written},
        full_number=full_number,
        written={name: asdict(fingerprint) for name, fingerprint in written.items()},
        restores_to={
            name: asdict(fingerprint) for name, fingerprint in restores_to.items()
        },
    )
    return Backup(snapshot)


def _load_fingerprints(serialized: Mapping[str, dict]) -> dict[str, Fingerprint]:
    return {name: Fingerprint(**fields) for name, fields in serialized.items()}
