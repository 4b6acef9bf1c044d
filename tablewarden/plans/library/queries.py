"""Entry points for ``students``, ``books``, ``loans``, their change log ``library_changes``, and stored backups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.changelog import committed_between, build_row_versions
from tablewarden.operators.statistics import row_counts
from tablewarden.plans.backups.retention import RETENTION_PERIOD
from tablewarden.plans.library.damage import compute_rollback_loss, stranded_loans
from tablewarden.plans.library.database import (
    DELETED_ROWS_TABLE,
    PRIMARY_KEYS,
    union_tables,
    delete_with_loans,
    read_library_as_of,
    load_library,
    summarize_load,
    find_orphaned_loans,
    read_changes,
    read_library,
)
from tablewarden.plans.library.extracts import (
    extract_above_high_water_marks,
    compare_backup_to_script_size,
    write_added_rows_script,
)
from tablewarden.plans.library.health import compute_archive_backlog, dead_rows
from tablewarden.plans.library.pruning import prune_log, build_pruning_report
from tablewarden.plans.library.recovery import recover_to_time
from tablewarden.plans.library.rehearsal import verify_stored_backups
from tablewarden.runtime.scratch import new_scratch_path
from tablewarden.sources.scripts import parse_insert_statements, read_statements
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import SCHEMAS, read_table
from tablewarden.sources.vault import BackupStore

# Default timestamps: the base table export, the last scheduled differential backup, the
# last known good point before the books table was dropped, and the end of the change log.
BASE_TIME = datetime(2026, 5, 29, 2)
DIFFERENTIAL_TIME = datetime(2026, 6, 4, 18)
RECOVERY_TARGET = datetime(2026, 6, 4, 18, 53, 15, 526386)
LOG_END = datetime(2026, 6, 6)


def library_database_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the three tables with constraints enforced, and count the source, loaded and rejected rows."""
    source_tables = read_library(spark, data_dir)
    return summarize_load(
        source_tables, load_library(source_tables, open_store(spark, output, "library"))
    )


def loan_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans whose student or book does not exist."""
    return find_orphaned_loans(read_library(spark, data_dir))


def library_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    department: str = "Fener Bilimi",
    author: str = "Anonim",
) -> DataFrame:
    """Delete a department's students and an author's books, cascade to their loans, and list the deleted rows."""
    conditions = {
        "students": F.col("department") == department,
        "books": F.col("author") == author,
    }
    store = open_store(spark, output, "library")
    return delete_with_loans(read_library(spark, data_dir), conditions, store).read(
        DELETED_ROWS_TABLE
    )


def library_full_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = BASE_TIME,
) -> DataFrame:
    """Take a compressed backup of the base tables and return its manifest."""
    backup_store = BackupStore(open_store(spark, output, "vault"))
    return (
        backup_store.take_full(read_library(spark, data_dir), PRIMARY_KEYS, now)
        .manifest()
        .drop("size_bytes")
    )


def library_backup_compression(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = BASE_TIME,
) -> DataFrame:
    """Take a full backup and report how much space it saves over a plain SQL dump."""
    backup_store = BackupStore(open_store(spark, output, "vault"))
    return compare_backup_to_script_size(
        backup_store.take_full(read_library(spark, data_dir), PRIMARY_KEYS, now)
    )


def library_differential_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DIFFERENTIAL_TIME,
) -> DataFrame:
    """Back up and return the rows inserted, updated and deleted since the last full backup.

    If the backup store is empty, a full backup of the base tables is taken first.
    """
    backup_store = BackupStore(open_store(spark, output, "vault"))
    if not backup_store.store.numbers():
        backup_store.take_full(read_library(spark, data_dir), PRIMARY_KEYS, BASE_TIME)
    return union_tables(
        backup_store.take_differential(
            read_library_as_of(spark, data_dir, now), now
        ).release.read_all()
    )


def library_differential_script(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DIFFERENTIAL_TIME,
) -> DataFrame:
    """Write the rows added since the base export as SQL INSERT statements, and return the written statements."""
    path = output or new_scratch_path(spark, "script")
    write_added_rows_script(
        read_library_as_of(spark, data_dir, now),
        read_library(spark, data_dir),
        PRIMARY_KEYS,
        path,
    )
    return union_tables(
        {
            name: parse_insert_statements(
                statements, name, SCHEMAS[name], PRIMARY_KEYS[name]
            ).select(PRIMARY_KEYS[name], "statement_text")
            for name, statements in read_statements(spark, path).items()
        }
    )


def library_high_water_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DIFFERENTIAL_TIME,
) -> DataFrame:
    """Extract the rows whose keys exceed the high-water marks of the base tables."""
    store = open_store(spark, output, "extract")
    extract = extract_above_high_water_marks(
        read_library_as_of(spark, data_dir, now),
        read_library(spark, data_dir),
        PRIMARY_KEYS,
        store,
    )
    return union_tables(extract.read_all())


def library_point_in_time_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: datetime = RECOVERY_TARGET,
) -> DataFrame:
    """Recover and return all three tables as of ``target``, with microsecond precision."""
    base_tables = read_library(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return union_tables(
        recover_to_time(
            base_tables,
            changes,
            PRIMARY_KEYS,
            target,
            open_store(spark, output, "library"),
        ).read_all()
    )


def library_log_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = LOG_END,
    keep: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Compact changes older than ``keep`` into a new base backup, and report the state recovered without them."""
    changes = read_changes(spark, data_dir)
    store = open_store(spark, output, "archive")
    return build_pruning_report(
        prune_log(
            read_library(spark, data_dir), changes, PRIMARY_KEYS, now - keep, store
        ),
        changes,
        now,
    )


def library_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every row with its validity period."""
    return union_tables(
        build_row_versions(
            read_library(spark, data_dir), read_changes(spark, data_dir), PRIMARY_KEYS
        )
    )


def library_drop_damage(
    spark: SparkSession, data_dir: str, *, target: datetime = RECOVERY_TARGET
) -> DataFrame:
    """List the missing books that still have loans, and whether a recovery to ``target`` restores them."""
    return stranded_loans(
        read_library_as_of(spark, data_dir, None),
        read_library_as_of(spark, data_dir, target),
    )


def library_recovery_loss(
    spark: SparkSession, data_dir: str, *, target: datetime = RECOVERY_TARGET
) -> DataFrame:
    """Count the rows per table that a rollback to ``target`` would lose, restore or revert."""
    later_changes = committed_between(
        read_changes(spark, data_dir), after=target, until=None
    )
    return compute_rollback_loss(
        read_library_as_of(spark, data_dir, target), later_changes, PRIMARY_KEYS
    )


def library_row_counts(
    spark: SparkSession, data_dir: str, *, time: datetime | None = None
) -> DataFrame:
    """Count the rows of each table as of ``time``, by default after all logged changes."""
    return row_counts(read_library_as_of(spark, data_dir, time))


def library_archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly backlog of committed changes that were not yet archived and therefore not recoverable."""
    return compute_archive_backlog(read_changes(spark, data_dir))


def library_dead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dead row versions of each table, and flag the tables that are due for a vacuum."""
    return dead_rows(
        read_library(spark, data_dir), read_changes(spark, data_dir), PRIMARY_KEYS
    )


def stored_backup_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each branch's stored backups would still restore to the state recorded in their manifests."""
    catalog, stored_rows = (
        read_table(spark, data_dir, name)
        for name in ("stored_backups", "stored_backup_rows")
    )
    return verify_stored_backups(catalog, stored_rows)
