"""Build the audit history and failure alerts from raw backup job results.

Both are row-level projections, so they work on streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.functions.text import default_if_empty, outer_lines
from tablewarden.functions.times import (
    MILLISECOND,
    format_timestamp,
    format_compact_timestamp,
    units_between,
)
from tablewarden.sources.logs import append_new_rows
from tablewarden.sources.store import StoreSnapshot, Store

HISTORY_TABLE = "backup_history"
ALERTS_TABLE = "alerts"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Alert subject template, and placeholders for an unknown type, a missing path and an empty error.
ALERT_SUBJECT = "[CRITICAL] PostgreSQL Backup Job Failed - %s (%s)"
UNKNOWN_TYPE = "BİLİNMİYOR"
UNKNOWN_PATH = "Diske Yazılamadı"
UNKNOWN_ERROR = "Bilinmeyen Sistem Hatası"

ALERT_BODY = """The backup of %s failed, so its latest changes are not protected.

Failed at: %s
Type:      %s
Target:    %s
Error:     %s

Fix the cause and run the backup again."""


def succeeded() -> Column:
    """Return whether a run exited with code 0. A null exit code counts as a failure."""
    return F.col("exit_code").eqNullSafe(0)


def duration_ms() -> Column:
    """Return a run's duration in whole milliseconds, or null if it has no end time."""
    return units_between(F.col("started_at"), F.col("ended_at"), MILLISECOND)


def extract_error_message(num_lines: int) -> Column:
    """Extract the first ``num_lines`` of output (the last if negative), converting single quotes to double."""
    return F.translate(
        outer_lines(F.coalesce("console_output", F.lit("")), num_lines), "'", '"'
    )


def build_run_history(runs: DataFrame, error_lines: int = 2) -> DataFrame:
    """Build one audit record per run, with a path and size on success or an error message on failure.

    For jobs that print a banner first, use ``error_lines=-2`` to keep the end of the output instead.
    """
    is_success = succeeded()
    return runs.select(
        F.col("run_id").alias("backup_id"),
        "database_name",
        "backup_type",
        F.col("started_at").alias("backup_date"),
        F.when(is_success, F.col("target_path")).alias("file_path"),
        F.when(is_success, zero_if_null("file_size_kb")).alias("file_size_kb"),
        duration_ms().alias("duration_ms"),
        F.when(is_success, SUCCESS).otherwise(FAILED).alias("status"),
        F.when(~is_success, extract_error_message(error_lines)).alias("error_message"),
    )


def build_failure_alerts(runs: DataFrame, error_lines: int = 2) -> DataFrame:
    """Build one complete alert message per failed run. Sending is left to a downstream mailer."""
    failures = runs.filter(~succeeded()).withColumns(
        {
            "failed_at": F.coalesce("ended_at", "started_at"),
            "backup_type": default_if_empty(F.col("backup_type"), UNKNOWN_TYPE),
            "target_path": default_if_empty(F.col("target_path"), UNKNOWN_PATH),
            "error_message": default_if_empty(
                extract_error_message(error_lines), UNKNOWN_ERROR
            ),
        }
    )
    failed_at = F.col("failed_at")
    body_args = [
        "database_name",
        format_timestamp(failed_at),
        "backup_type",
        "target_path",
        "error_message",
    ]
    return failures.select(
        "run_id",
        "failed_at",
        F.concat(F.lit("alert_"), format_compact_timestamp(failed_at)).alias(
            "alert_name"
        ),
        F.format_string(ALERT_SUBJECT, "database_name", "backup_type").alias("subject"),
        "target_path",
        "error_message",
        F.format_string(ALERT_BODY, *body_args).alias("body"),
    )


def record_history(runs: DataFrame, store: Store) -> StoreSnapshot:
    """Append runs that are not already in the history table."""
    draft = store.draft()
    append_new_rows(draft, HISTORY_TABLE, build_run_history(runs), ["backup_id"])
    return draft.publish()


def record_alerts(runs: DataFrame, store: Store) -> StoreSnapshot:
    """Append an alert for each failed run that is not already in the alerts table."""
    draft = store.draft()
    append_new_rows(draft, ALERTS_TABLE, build_failure_alerts(runs), ["run_id"])
    return draft.publish()
