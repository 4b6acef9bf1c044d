"""Restore chains and backup retention. This module only builds plans and logs; it deletes no files.

All functions read the audit history. A database's backups are its successful runs, ordered by
``backup_date`` and then ``backup_id``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.ordering import with_next_non_null
from tablewarden.plans.backups.history import SUCCESS
from tablewarden.sources.vault import DIFF, FULL

RETENTION_LOG_TABLE = "retention_log"
RETENTION_PERIOD = timedelta(days=3)


def _is_successful_backup() -> Column:
    return F.col("status") == SUCCESS


def _backup_sort_key() -> Column:
    """Return a struct that orders backups by ``backup_date``, with ``backup_id`` as the tiebreaker."""
    return F.struct("backup_date", "backup_id")


def build_restore_chains(
    history: DataFrame, target_times: Sequence[datetime]
) -> DataFrame:
    """Return the full backup, subsequent differential and log replay start for each database and target time."""

    def build_chain(target_time: datetime) -> Column:
        is_eligible = _is_successful_backup() & (
            F.col("backup_date") <= timestamp_ntz_literal(target_time)
        )
        conditions = {
            backup_type: is_eligible & (F.col("backup_type") == backup_type)
            for backup_type in (FULL, DIFF)
        }
        latest_by_type = [
            F.max(F.when(condition, _backup_sort_key())).alias(backup_type)
            for backup_type, condition in conditions.items()
        ]
        return F.struct(
            timestamp_ntz_literal(target_time).alias("target_time"), *latest_by_type
        )

    chains = history.groupBy("database_name").agg(
        F.array(*map(build_chain, dict.fromkeys(target_times))).alias("chains")
    )
    full_backup = F.col(FULL)
    diff_backup = F.when(F.col(DIFF) > F.col(FULL), F.col(DIFF))
    return chains.select("database_name", F.inline("chains")).select(
        "database_name",
        "target_time",
        full_backup["backup_id"].alias("full_run_id"),
        diff_backup["backup_id"].alias("diff_run_id"),
        F.coalesce(diff_backup, full_backup)["backup_date"].alias("replay_from"),
        full_backup.isNotNull().alias("restorable"),
    )


def plan_retention(
    history: DataFrame, now: datetime, retention_period: timedelta = RETENTION_PERIOD
) -> DataFrame:
    """Mark backups older than ``retention_period`` as ``purge``, or ``keep`` if required to restore to ``now``."""
    required_ids = build_restore_chains(history, [now]).select(
        F.explode(F.array("full_run_id", "diff_run_id")).alias("needed_id")
    )
    purge_candidates = history.filter(
        _is_successful_backup()
        & (F.col("backup_date") < timestamp_ntz_literal(now - retention_period))
    )
    return purge_candidates.join(
        required_ids, F.col("backup_id") == F.col("needed_id"), "left"
    ).select(
        F.col("backup_id").alias("run_id"),
        "database_name",
        "backup_type",
        F.col("backup_date").alias("started_at"),
        F.col("file_path").alias("target_path"),
        "file_size_kb",
        F.when(F.isnull("needed_id"), "purge").otherwise("keep").alias("decision"),
    )


def build_purge_log(
    history: DataFrame, retention_period: timedelta = RETENTION_PERIOD
) -> DataFrame:
    """Build the log of purges that result from applying the retention policy after every backup.

    A backup is purged by the first backup that starts more than ``retention_period`` after it. A full
    backup is also retained until the next full backup. To avoid a range self-join, each backup is
    exploded into a creation event and an expiry event, and each event looks up the next backups on
    the database's timeline.
    """
    backups = history.filter(_is_successful_backup())
    is_expiry = F.col("due")
    is_full = F.col("is_full")
    timeline = backups.select(
        "database_name",
        "backup_id",
        "backup_date",
        (F.col("backup_type") == FULL).alias("is_full"),
        F.explode(F.lit([False, True])).alias("due"),
    ).withColumn(
        "time",
        F.when(is_expiry, F.col("backup_date") + F.lit(retention_period)).otherwise(
            F.col("backup_date")
        ),
    )
    lookahead_columns = {
        "next_backup": F.when(~is_expiry, _backup_sort_key()),
        "next_full": F.when(~is_expiry & is_full, _backup_sort_key()),
    }
    lookahead_df = with_next_non_null(
        timeline, ["database_name"], ["time", "due", "backup_id"], lookahead_columns
    )

    required_successor = F.when(is_expiry, F.col("next_backup")).otherwise(
        F.col("next_full")
    )
    events_by_backup = lookahead_df.filter(is_expiry | is_full).groupBy("backup_id")
    purges = events_by_backup.agg(
        F.max(required_successor).alias("purger"),
        F.every(required_successor.isNotNull()).alias("purged"),
    ).filter("purged")
    return _to_purge_log(
        backups.join(purges, "backup_id"),
        F.col("purger.backup_id"),
        F.col("purger.backup_date"),
    )


def find_backups_expired_by_run(
    history: DataFrame,
    backup_id: int,
    now: datetime,
    latest_full_time: datetime,
    retention_period: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Apply the ``build_purge_log`` retention policy once to a single database, after ``backup_id`` succeeds."""
    backup_date = F.col("backup_date")
    is_superseded = (F.col("backup_type") != FULL) | (
        backup_date < timestamp_ntz_literal(latest_full_time)
    )
    expired_backups = history.filter(
        _is_successful_backup()
        & (backup_date < timestamp_ntz_literal(now - retention_period))
        & is_superseded
    )
    return _to_purge_log(
        expired_backups, F.lit(backup_id).cast("bigint"), timestamp_ntz_literal(now)
    )


def _to_purge_log(
    purged_backups: DataFrame, purged_by: Column, deleted_date: Column
) -> DataFrame:
    return purged_backups.select(
        F.col("backup_id").alias("run_id"),
        "database_name",
        F.col("file_path").alias("deleted_file_path"),
        "file_size_kb",
        purged_by.alias("purged_by"),
        deleted_date.alias("deleted_date"),
        "status",
    )
