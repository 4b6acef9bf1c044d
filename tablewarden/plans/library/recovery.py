"""Restore tables from backups, scripts and the change log.

A restore follows write-audit-publish: it writes a draft alongside the live tables, verifies it and
only then publishes it. If anything is missing or corrupt, the target is left unchanged.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tablewarden.operators.changelog import compute_state_as_of
from tablewarden.operators.compare import apply_differential, verify_copy
from tablewarden.operators.fingerprints import (
    Fingerprint,
    fingerprints,
    verify_fingerprints,
)
from tablewarden.operators.merge import find_rows_to_insert, union_with_label
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.scripts import parse_insert_statements, read_statements
from tablewarden.sources.store import Draft, StoreSnapshot, Store
from tablewarden.sources.vault import (
    DIFF,
    Backup,
    MissingBackupError,
    BackupStore,
    is_backup,
    write_with_fingerprints,
)

logger = logging.getLogger(__name__)

STAGE_SCHEMA = "stage string, table_name string, row_count bigint, digest decimal(38,0)"
VERIFICATION_SCHEMA = (
    "backup_no bigint, backup_type string, taken_at timestamp_ntz, table_name string,"
    " expected_rows bigint, restored_rows bigint, verdict string"
)


def apply_differential_backup(
    tables: Mapping[str, DataFrame], differential: Backup | None
) -> dict[str, DataFrame]:
    """Return ``tables`` with the differential backup applied, if one is given."""
    if differential is None:
        return dict(tables)
    return {
        name: apply_differential(df, differential.read(name), [differential.keys[name]])
        for name, df in tables.items()
    }


def restore(
    backup_store: BackupStore,
    target: Store,
    tables: Sequence[str] | None = None,
    full_only: bool = False,
) -> StoreSnapshot:
    """Restore the latest full backup and, unless ``full_only``, its latest differential.

    By default the whole target is replaced. If ``tables`` is given, the target's other tables are left unchanged.
    """
    full_backup, differential = backup_store.restore_chain()
    if full_only:
        differential = None
    restored_tables = apply_differential_backup(
        {name: full_backup.read(name) for name in tables or full_backup.keys},
        differential,
    )
    draft = _begin(target, "restore", fresh=not tables)
    draft.write_all(restored_tables)
    verify_fingerprints(
        fingerprints({name: draft.read(name) for name in restored_tables}),
        (differential or full_backup).restores_to,
    )
    return draft.publish(restored_from=(differential or full_backup).path)


def apply_insert_script(
    path: str, target: Store, keys: Mapping[str, str]
) -> StoreSnapshot:
    """Append the rows of an INSERT script to the target's tables, skipping keys that already exist.

    Only the new rows are written; existing data files are not rewritten.
    """
    draft = _begin(target, "script", fresh=False)

    def append_new_rows(name: str, statements: DataFrame) -> None:
        existing_df = draft.read(name)
        incoming_df = parse_insert_statements(
            statements, name, existing_df.schema, keys[name]
        ).select(*existing_df.columns)
        draft.append(name, find_rows_to_insert(existing_df, incoming_df, [keys[name]]))

    run_concurrently(
        target.spark,
        *[
            partial(append_new_rows, *item)
            for item in read_statements(target.spark, path).items()
        ],
    )
    return draft.publish()


def recover_to_time(
    base_tables: Mapping[str, DataFrame],
    changes: DataFrame,
    keys: Mapping[str, str],
    target_time: datetime,
    target: Store,
) -> StoreSnapshot:
    """Replay the change log onto the base tables up to ``target_time`` and publish the result."""
    _require_target_time(target_time)
    if missing_tables := sorted(set(keys) - set(base_tables)):
        raise MissingBackupError(f"the base backup lacks {', '.join(missing_tables)}")
    draft = _begin(target, "recovery")
    with Scratch(target.spark):
        draft.write_all(compute_state_as_of(base_tables, changes, keys, target_time))
    return draft.publish(recovered_to=target_time.isoformat())


def recover_in_stages(
    backup_store: BackupStore, changes: DataFrame, target_time: datetime, target: Store
) -> DataFrame:
    """Recover to ``target_time`` from the last full backup, its last differential, then the change log.

    The first two stages are verified against the manifests, and the written tables against the third stage.
    Only the last stage is written. Returns each table's row count and digest after each stage.
    """
    _require_target_time(target_time)
    full_backup, differential = backup_store.restore_chain(target_time)
    latest_backup = differential or full_backup
    restored_tables = {name: full_backup.read(name) for name in full_backup.keys}
    updated_tables = apply_differential_backup(restored_tables, differential)
    draft = _begin(target, "recovery")

    def replay_log() -> dict[str, Fingerprint]:
        recovered_tables = compute_state_as_of(
            updated_tables,
            changes,
            full_backup.keys,
            target_time,
            base_time=latest_backup.taken_at,
        )
        return write_with_fingerprints(
            draft, recovered_tables, full_backup.keys, portable=True
        )

    compute_fingerprints = partial(fingerprints, portable=True)
    stages = {
        "full": partial(compute_fingerprints, restored_tables),
        "differential": partial(compute_fingerprints, updated_tables),
        "log": replay_log,
    }
    with Scratch(target.spark):
        stage_fingerprints = dict(
            zip(stages, run_concurrently(target.spark, *stages.values()))
        )
    verify_fingerprints(stage_fingerprints["full"], full_backup.restores_to)
    verify_fingerprints(stage_fingerprints["differential"], latest_backup.restores_to)
    verify_fingerprints(fingerprints(draft.read_all()), stage_fingerprints["log"])
    draft.publish(
        restored_from=latest_backup.path, recovered_to=target_time.isoformat()
    )

    report = [
        {
            "stage": stage,
            "table_name": name,
            "row_count": fingerprint.row_count,
            "digest": fingerprint.digest,
        }
        for stage, table_fingerprints in stage_fingerprints.items()
        for name, fingerprint in table_fingerprints.items()
    ]
    return create_small_dataframe(target.spark, report, STAGE_SCHEMA)


def verify_copies(
    source_tables: Mapping[str, DataFrame], copies: Mapping[str, StoreSnapshot]
) -> DataFrame:
    """Compare each stored copy with ``source_tables`` by per-table row counts, digests and differing rows."""

    def verify_snapshot(snapshot: StoreSnapshot) -> DataFrame:
        return union_with_label(
            {
                name: verify_copy(df, snapshot.read(name))
                for name, df in source_tables.items()
            },
            "table_name",
        )

    return union_with_label(
        {name: verify_snapshot(snapshot) for name, snapshot in copies.items()},
        "copy_name",
    )


def verify_backups(
    backup_store: BackupStore, since: datetime | None = None
) -> DataFrame:
    """Dry-run the restore of every backup, or of those taken ``since`` a given time, without writing anything.

    Returns one row per backup and table, with a ``verdict`` of ``sound``, ``altered`` or ``unreadable``.
    Corruption in a full backup also shows in its differentials, which cannot be restored without it.
    """

    def verify_table_restore(backup: Backup, name: str) -> dict:
        expected = backup.restores_to[name]
        try:
            base_tables = {name: backup_store.backup(backup.full_number).read(name)}
            actual = fingerprints(
                apply_differential_backup(
                    base_tables, backup if backup.kind == DIFF else None
                )
            )[name]
        except (MissingBackupError, PySparkException, Py4JJavaError) as error:
            logger.error("cannot restore %s from %s: %s", name, backup.path, error)
            outcome = {"verdict": "unreadable"}
        else:
            outcome = {
                "restored_rows": actual.row_count,
                "verdict": "sound" if actual.matches(expected) else "altered",
            }
        backup_metadata = {
            "backup_no": backup.number,
            "backup_type": backup.kind,
            "taken_at": backup.taken_at,
        }
        return {
            **backup_metadata,
            "table_name": name,
            "expected_rows": expected.row_count,
            **outcome,
        }

    checks = [
        partial(verify_table_restore, backup, name)
        for backup in backup_store.backups(since)
        for name in backup.keys
    ]
    return create_small_dataframe(
        backup_store.store.spark,
        run_concurrently(backup_store.store.spark, *checks),
        VERIFICATION_SCHEMA,
    )


def _begin(target: Store, label: str, fresh: bool = True) -> Draft:
    """Start a draft of the target's next snapshot. Reject backup stores, where publishing would hide the backups."""
    latest_snapshot = target.latest()
    if is_backup(latest_snapshot):
        raise ValueError(f"{target.root} is a vault; restore to another place")
    return latest_snapshot.successor(label, fresh)


def _require_target_time(target_time: datetime | None) -> None:
    if target_time is None:
        raise ValueError("a recovery needs a target time")
