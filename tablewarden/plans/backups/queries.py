"""Entry points for jobs and reports on the ``backup_runs`` table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans import DEFAULT_CLOCK
from tablewarden.plans.backups.capacity import (
    backtest_durations,
    forecast_backup_growth,
)
from tablewarden.plans.backups.failures import (
    summarize_error_causes,
    find_outages,
    compute_recovery_gaps,
)
from tablewarden.plans.backups.history import (
    ALERTS_TABLE,
    HISTORY_TABLE,
    record_alerts,
    record_history,
    build_run_history,
)
from tablewarden.plans.backups.report import (
    KEY_METRICS_TABLE,
    audit_trail,
    latest_failures,
    latest_purges,
    write_compliance_report,
)
from tablewarden.plans.backups.retention import (
    RETENTION_LOG_TABLE,
    RETENTION_PERIOD,
    plan_retention,
    build_purge_log,
    build_restore_chains,
)
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table

RESTORE_TARGETS = (
    datetime(2026, 5, 25),
    datetime(2026, 6, 4, 18, 53, 15, 526386),
    DEFAULT_CLOCK,
)
FORECAST_HORIZON = DEFAULT_CLOCK + timedelta(days=30)
TRAINING_CUTOFF = DEFAULT_CLOCK - timedelta(days=7)

# Recovery point objective (RPO): a nightly backup plus a grace period for late starts.
RECOVERY_OBJECTIVE = timedelta(hours=26)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backup_runs")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_run_history(_read_runs(spark, data_dir))


def backup_run_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Idempotently append raw job results to the audit history and return the full history."""
    return record_history(
        _read_runs(spark, data_dir), open_store(spark, output, "backup-audit")
    ).read(HISTORY_TABLE)


def backup_failure_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store one alert message per failed run, and return all alerts."""
    return record_alerts(
        _read_runs(spark, data_dir), open_store(spark, output, "backup-audit")
    ).read(ALERTS_TABLE)


def backup_compliance_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the four sections of the audit report and return the per-database and fleet-wide metrics."""
    store = open_store(spark, output, "backup-report")
    return write_compliance_report(_read_history(spark, data_dir), store).read(
        KEY_METRICS_TABLE
    )


def backup_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest runs for each database."""
    return audit_trail(_read_history(spark, data_dir))


def backup_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest failures for each database."""
    return latest_failures(_read_history(spark, data_dir))


def backup_retention_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    keep: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Write the retention log: each expired backup, the run that triggered its purge, and the purge time."""
    store = open_store(spark, output, "backup-audit")
    return store.publish_table(
        RETENTION_LOG_TABLE, build_purge_log(_read_history(spark, data_dir), keep)
    )


def backup_retention_report(
    spark: SparkSession, data_dir: str, *, keep: timedelta = RETENTION_PERIOD
) -> DataFrame:
    """Return the five latest purges and the total space freed for each database."""
    return latest_purges(build_purge_log(_read_history(spark, data_dir), keep))


def backup_retention_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    keep: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Write a plan marking each backup past the retention period as purgeable or still required for a restore."""
    store = open_store(spark, output, "backup-audit")
    return store.publish_table(
        "retention_plan", plan_retention(_read_history(spark, data_dir), now, keep)
    )


def backup_restore_chains(
    spark: SparkSession, data_dir: str, *, targets: Sequence[datetime] = RESTORE_TARGETS
) -> DataFrame:
    """Return the backups and log replay range needed to restore each database to each target time."""
    return build_restore_chains(_read_history(spark, data_dir), targets)


def backup_outages(
    spark: SparkSession, data_dir: str, *, min_days: int = 2
) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days in which a database had no successful backup."""
    return find_outages(_read_runs(spark, data_dir), min_days)


def backup_recovery_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_CLOCK,
    objective: timedelta = RECOVERY_OBJECTIVE,
) -> DataFrame:
    """Check each database's gaps between restorable backups against the recovery point ``objective``."""
    return compute_recovery_gaps(_read_runs(spark, data_dir), now, objective)


def backup_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by cause, taken from the last non-blank line of the job output."""
    return summarize_error_causes(_read_runs(spark, data_dir))


def backup_growth_forecast(
    spark: SparkSession, data_dir: str, *, horizon: datetime = FORECAST_HORIZON
) -> DataFrame:
    """Forecast each database's backup size from the linear trend of its full backups."""
    return forecast_backup_growth(_read_runs(spark, data_dir), horizon)


def backup_duration_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a duration model on runs before ``cutoff`` and predict durations for the remaining runs."""
    return backtest_durations(_read_runs(spark, data_dir), cutoff)
