"""Scheduled backup job. A scheduler invokes it once per run, and it records both successes and failures."""

import logging
import math
import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.plans.backups.history import (
    ALERTS_TABLE,
    HISTORY_TABLE,
    SUCCESS,
    build_failure_alerts,
    build_run_history,
)
from tablewarden.plans.backups.retention import (
    RETENTION_LOG_TABLE,
    RETENTION_PERIOD,
    find_backups_expired_by_run,
)
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.sources.logs import append_new_rows
from tablewarden.sources.store import Draft, Store
from tablewarden.sources.tables import SCHEMAS
from tablewarden.sources.vault import DIFF, FULL, Backup, BackupStore

logger = logging.getLogger(__name__)

TableReader = Callable[[], Mapping[str, DataFrame]]


class BackupJob:
    """Writes backups to ``<root>/vault`` and their history, retention log and alerts to ``<root>/audit``."""

    def __init__(
        self,
        root: Store,
        database_name: str,
        keys: Mapping[str, str],
        keep: timedelta = RETENTION_PERIOD,
    ):
        self.vault = BackupStore(root.child("vault"))
        self.audit = root.child("audit")
        self.database_name = database_name
        self.keys = keys
        self.keep = keep

    def run(self, backup_type: str, read_tables: TableReader, now: datetime) -> bool:
        """Take a ``FULL`` or ``DIFF`` backup and return whether it succeeded.

        Backup failures, including table read errors, are recorded with an alert instead of being raised.
        Runs are idempotent on ``(backup_type, now)``: repeating a completed run returns its recorded outcome.
        """
        if backup_type not in (FULL, DIFF):
            raise ValueError(
                f"backup type must be {FULL} or {DIFF}, not {backup_type!r}"
            )
        draft = self.audit.draft()
        latest_run_at = datetime.fromisoformat(
            draft.notes.get("latest_run", datetime.min.isoformat())
        )
        if now <= latest_run_at:
            is_same_run = (F.col("backup_type") == backup_type) & (
                F.col("backup_date") == timestamp_ntz_literal(now)
            )
            if existing_run := draft.read(HISTORY_TABLE).filter(is_same_run).first():
                return existing_run.status == SUCCESS
        result = self._attempt(backup_type, read_tables, now)
        run_id = draft.notes.get("run_count", 0) + 1
        self._record(draft, {**result, "run_id": run_id})
        draft.publish(run_count=run_id, latest_run=max(latest_run_at, now).isoformat())
        return result["exit_code"] == 0

    def history(self) -> DataFrame:
        """Return all recorded runs, with ``expired_by`` set to the ID of the run that expired each backup."""
        audit = self.audit.latest()
        if RETENTION_LOG_TABLE not in audit:
            return audit.read(HISTORY_TABLE).withColumn(
                "expired_by", F.lit(None).cast("bigint")
            )
        expirations = audit.read(RETENTION_LOG_TABLE).selectExpr(
            "run_id AS backup_id", "purged_by AS expired_by"
        )
        return audit.read(HISTORY_TABLE).join(expirations, "backup_id", "left")

    def _attempt(
        self, backup_type: str, read_tables: TableReader, now: datetime
    ) -> dict:
        """Attempt the backup and return the raw job result."""
        result = {
            "database_name": self.database_name,
            "backup_type": backup_type,
            "started_at": now,
        }
        start_time = time.monotonic()
        try:
            backup = self._back_up(backup_type, read_tables, now)
        except Exception as error:
            logger.error(
                "the %s backup of %s failed: %s", backup_type, self.database_name, error
            )
            result.update(
                exit_code=1, console_output=f"{type(error).__name__}: {error}"
            )
        else:
            result.update(
                exit_code=0,
                target_path=backup.path,
                file_size_kb=math.ceil(backup.size_bytes / 1024),
                rows_written=sum(table.row_count for table in backup.written.values()),
            )
        return {
            **result,
            "ended_at": now + timedelta(seconds=time.monotonic() - start_time),
        }

    def _back_up(
        self, backup_type: str, read_tables: TableReader, now: datetime
    ) -> Backup:
        """Take the backup, or reuse one from an attempt that was interrupted before recording its result."""
        for backup in self.vault.backups(since=now):
            if (backup.kind, backup.taken_at) == (backup_type, now):
                return backup
        if backup_type == FULL:
            return self.vault.take_full(read_tables(), self.keys, now)
        return self.vault.take_differential(read_tables(), now)

    def _record(self, draft: Draft, result: dict) -> None:
        """Append the history row, plus an alert on failure or the newly expired backups on success."""
        run_df = create_small_dataframe(
            self.audit.spark, [result], SCHEMAS["backup_runs"]
        )
        now = result["started_at"]
        rows_written = F.lit(result.get("rows_written")).cast("bigint")
        draft.append(
            HISTORY_TABLE,
            build_run_history(run_df).withColumn("rows_written", rows_written),
        )
        if result["exit_code"]:
            draft.append(ALERTS_TABLE, build_failure_alerts(run_df))
        else:
            latest_full, _ = self.vault.restore_chain(now)
            expired = find_backups_expired_by_run(
                draft.read(HISTORY_TABLE),
                result["run_id"],
                now,
                latest_full.taken_at,
                self.keep,
            )
            append_new_rows(draft, RETENTION_LOG_TABLE, expired, ["run_id"])
