"""Operational entry points for table stores, backup stores and incoming files.

Unlike the ``queries`` modules, they do not assume a data directory and default to the current time.
Each returns a short summary report.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.constraints import not_null, enforce_constraints, unique
from tablewarden.operators.policies import SessionContext, apply_row_policies, lookup
from tablewarden.operators.statistics import row_counts
from tablewarden.plans.backups.retention import RETENTION_PERIOD
from tablewarden.plans.customers.job import load_and_clear_staging
from tablewarden.plans.customers.load import CUSTOMERS
from tablewarden.plans.library.database import PRIMARY_KEYS
from tablewarden.plans.library.recovery import (
    apply_insert_script,
    recover_in_stages,
    restore,
    verify_backups,
)
from tablewarden.plans.library.scheduled import BackupJob
from tablewarden.plans.maintenance import (
    ROWS_PER_FILE,
    compact_table,
    compaction_report_table_name,
    build_storage_report,
    find_superseded_folders,
)
from tablewarden.plans.retail.access import INVOICE_POLICY, read_customer_lines
from tablewarden.plans.retail.load import INVOICES_TABLE
from tablewarden.plans.trips.layouts import read_trips
from tablewarden.sources.landing import STAGING_TABLE, land_files, land_unnumbered_files
from tablewarden.sources.store import Store
from tablewarden.sources.tables import SCHEMAS
from tablewarden.sources.vault import BackupStore


class BackupFailedError(RuntimeError):
    """Raised when a backup run fails, after its history row and alert have been written."""


def land_customers(
    spark: SparkSession,
    files: str,
    staging: str,
    *,
    file_format: str = "csv",
    numbered: bool = False,
) -> DataFrame:
    """Ingest CSV, JSON Lines, XML or Parquet customer files into a staging store.

    New files form the next batch, unless ``numbered`` indicates they already have batch and sequence numbers.
    """
    ingest = land_files if numbered else land_unnumbered_files
    snapshot = ingest(
        Store(spark, staging), files, file_format, SCHEMAS["customer_staging"]
    )
    return (
        snapshot.read(STAGING_TABLE)
        .groupBy("batch_no")
        .agg(F.count("*").alias("staged"))
        .orderBy("batch_no")
    )


def load_landed_customers(
    spark: SparkSession, staging: str, output: str, *, now: datetime | None = None
) -> DataFrame:
    """Load pending batches into a customer store, write all reports and clear the batches from staging."""
    return load_and_clear_staging(
        Store(spark, staging), Store(spark, output), now or datetime.now()
    ).read("batch_counts")


def show_customers(spark: SparkSession, store: str) -> DataFrame:
    """Read the current customer table of a customer store."""
    return CUSTOMERS.read(Store(spark, store).latest())


def back_up(
    spark: SparkSession,
    backup_type: str,
    data_dir: str,
    output: str,
    *,
    keys: Mapping[str, str] = PRIMARY_KEYS,
    database_name: str = "library",
    keep: timedelta = RETENTION_PERIOD,
    now: datetime | None = None,
) -> DataFrame:
    """Take and record a FULL or DIFF backup of the Parquet tables in ``keys`` (table name to primary key).

    Backups are written to ``<output>/vault``. Failures are recorded, then raised so the scheduler detects them.
    """

    def read_tables() -> dict[str, DataFrame]:
        tables = {
            name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in keys
        }
        for name, key in keys.items():
            enforce_constraints(tables[name], [not_null(key), unique(key)])
        return tables

    job = BackupJob(Store(spark, output), database_name, keys, keep)
    succeeded = job.run(backup_type, read_tables, now or datetime.now())
    history = job.history().orderBy(F.desc("backup_id"))
    if not succeeded:
        raise BackupFailedError(
            history.dropna(subset="error_message").first().error_message
        )
    return history


def rehearse_restores(
    spark: SparkSession, vault: str, *, since: datetime | None = None
) -> DataFrame:
    """Verify that the backups in a backup store are readable and restore to the expected data."""
    return verify_backups(BackupStore(Store(spark, vault)), since)


def restore_latest(
    spark: SparkSession,
    vault: str,
    output: str,
    *,
    tables: Sequence[str] | None = None,
    full_only: bool = False,
) -> DataFrame:
    """Restore all or selected tables from the latest backups in a backup store."""
    return row_counts(
        restore(
            BackupStore(Store(spark, vault)), Store(spark, output), tables, full_only
        ).read_all()
    )


def recover_to(
    spark: SparkSession, target: datetime, vault: str, change_log: str, output: str
) -> DataFrame:
    """Recover to a point in time from a backup store and a Parquet change log, verifying each stage."""
    changes = spark.read.parquet(change_log)
    return recover_in_stages(
        BackupStore(Store(spark, vault)), changes, target, Store(spark, output)
    )


def run_insert_script(
    spark: SparkSession,
    script: str,
    store: str,
    *,
    keys: Mapping[str, str] = PRIMARY_KEYS,
) -> DataFrame:
    """Apply an exported insert script to a store's tables, skipping rows whose keys already exist."""
    return row_counts(apply_insert_script(script, Store(spark, store), keys).read_all())


def find_invoice(
    spark: SparkSession,
    store: str,
    role: str,
    invoice_no: str,
    *,
    customer: str | None = None,
) -> DataFrame:
    """Look up an invoice in the retail data, applying row-level security for the role and session customer."""
    visible = apply_row_policies(
        Store(spark, store).read(INVOICES_TABLE),
        [INVOICE_POLICY],
        SessionContext(role, customer),
    )
    return lookup(visible, "invoice_no", invoice_no).select(
        "invoice_no", "stock_code", "quantity"
    )


def find_customer_lines(spark: SparkSession, store: str, customer_id: int) -> DataFrame:
    """Read one customer's invoice lines from a copy clustered by customer, using data skipping."""
    return read_customer_lines(Store(spark, store), customer_id)


def find_trips(
    spark: SparkSession, store: str, layout: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the trips in a time range from a clustered or month-partitioned copy, avoiding a full scan."""
    return read_trips(Store(spark, store), layout, start, end)


def compact(
    spark: SparkSession,
    store: str,
    table: str,
    *,
    rows_per_file: int = ROWS_PER_FILE,
    flat: bool = False,
) -> DataFrame:
    """Compact a stored table into evenly sized files and refresh its column statistics."""
    return compact_table(Store(spark, store), table, rows_per_file, flat).read(
        compaction_report_table_name(table)
    )


def list_tables(spark: SparkSession, store: str) -> DataFrame:
    """List the tables in a store with their row counts, file counts and sizes."""
    return build_storage_report(Store(spark, store).latest())


def show_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read the latest published version of a table."""
    return Store(spark, store).read(table)


def list_superseded(
    spark: SparkSession, store: str, *, keep_releases: int = 2
) -> DataFrame:
    """List the directories referenced only by older snapshots of a store. Nothing is deleted."""
    return find_superseded_folders(Store(spark, store), keep_releases)
