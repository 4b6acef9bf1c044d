"""Prune the change archive by compacting older changes into a new base backup."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.changelog import committed_between, compute_state_as_of
from tablewarden.operators.fingerprints import fingerprints, verify_fingerprints
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import StoreSnapshot, Store
from tablewarden.sources.vault import Backup, MissingBackupError, BackupStore

ARCHIVE_TABLE = "archive"
BASE_BACKUPS_DIR = "bases"
REPORT_SCHEMA = (
    "table_name string, pruned_changes bigint, kept_changes bigint, base_rows bigint, base_digest decimal(38,0),"
    " recovered_rows bigint, recovered_digest decimal(38,0)"
)


def prune_log(
    base_tables: Mapping[str, DataFrame],
    changes: DataFrame,
    keys: Mapping[str, str],
    cutoff: datetime,
    store: Store,
) -> StoreSnapshot:
    """Back up the state as of ``cutoff`` and publish the later changes as that backup's archive.

    The snapshot references its base backup and is published only after that backup is read back and
    verified. If the job stops at any point, the latest snapshot still has a consistent base and archive.
    """
    backup_store = BackupStore(store.child(BASE_BACKUPS_DIR))
    draft = store.draft("archive")
    with Scratch(store.spark):
        backup, _ = run_concurrently(
            store.spark,
            lambda: backup_store.take_full(
                compute_state_as_of(base_tables, changes, keys, cutoff), keys, cutoff
            ),
            lambda: draft.write(
                ARCHIVE_TABLE,
                committed_between(changes, cutoff, None).dropDuplicates(["change_seq"]),
            ),
        )
    verify_fingerprints(
        fingerprints({name: backup.read(name) for name in keys}), backup.restores_to
    )
    return draft.publish(base_number=backup.number)


def get_base_backup(snapshot: StoreSnapshot) -> Backup:
    """Return the base backup referenced by a pruned archive's snapshot."""
    return BackupStore(snapshot.store.child(BASE_BACKUPS_DIR)).backup(
        snapshot.notes["base_number"]
    )


def recover_from_pruned_archive(
    snapshot: StoreSnapshot, target_time: datetime
) -> dict[str, DataFrame]:
    """Return the tables as of a time at or after the pruning cutoff, using only the new base backup and archive."""
    base_backup = get_base_backup(snapshot)
    if target_time < base_backup.taken_at:
        raise MissingBackupError(
            f"the changes up to {base_backup.taken_at} were pruned"
        )
    return compute_state_as_of(
        {name: base_backup.read(name) for name in base_backup.keys},
        snapshot.read(ARCHIVE_TABLE),
        base_backup.keys,
        target_time,
    )


def build_pruning_report(
    snapshot: StoreSnapshot, changes: DataFrame, now: datetime
) -> DataFrame:
    """Count pruned and retained changes per table, with fingerprints of the new base and the state recovered to ``now``."""
    base_backup = get_base_backup(snapshot)
    is_pruned = F.col("commit_ts") <= timestamp_ntz_literal(base_backup.taken_at)
    grouped_changes = changes.filter(
        F.col("table_name").isin(*base_backup.keys)
    ).groupBy("table_name", is_pruned)
    counts = {
        (name, pruned): count
        for name, pruned, count in grouped_changes.agg(
            F.count_distinct("change_seq")
        ).collect()
    }
    with Scratch(snapshot.store.spark):
        recovered_fingerprints = fingerprints(
            recover_from_pruned_archive(snapshot, now), portable=True
        )
    report = [
        {
            "table_name": name,
            "pruned_changes": counts.get((name, True), 0),
            "kept_changes": counts.get((name, False), 0),
            "base_rows": base_fingerprint.row_count,
            "base_digest": base_fingerprint.digest,
            "recovered_rows": recovered_fingerprints[name].row_count,
            "recovered_digest": recovered_fingerprints[name].digest,
        }
        for name, base_fingerprint in base_backup.restores_to.items()
    ]
    return create_small_dataframe(snapshot.store.spark, report, REPORT_SCHEMA)
