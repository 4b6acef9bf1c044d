"""Entry points that stream an input table, process all available data, and return the stored result.

Rerunning with the same ``output`` resumes from the checkpoint and processes only new files. Set
``every`` to a trigger interval, such as ``"1 minute"``, to poll for new files until stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import day
from tablewarden.plans.backups.history import build_failure_alerts
from tablewarden.plans.customers.load import CUSTOMERS
from tablewarden.plans.library.database import PRIMARY_KEYS, union_tables, read_library
from tablewarden.plans.retail.deletes import SECURITY_LOG_TABLE
from tablewarden.plans.retail.load import build_invoice_lines
from tablewarden.plans.trips.layouts import PICKUP_TIME_LAYOUT, aggregate_trips
from tablewarden.runtime.scratch import new_scratch_path
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table, stream_table
from tablewarden.streaming import jobs
from tablewarden.streaming.replica import Replica

RECENT_LOANS_FROM = date(2026, 5, 1)


def stream_customer_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each staged customer batch exactly once and return the customer table."""
    store = open_store(spark, output, "customers")
    staged_df = stream_table(spark, data_dir, "customer_staging", files_per_batch=None)
    existing_df = read_table(spark, data_dir, "customer_master")
    jobs.start_customer_load_stream(
        staged_df, store, existing_df, every=every
    ).awaitTermination()
    return CUSTOMERS.read(store.latest())


def stream_library_replica(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replicate the library database from its change feed and return all replica rows."""
    replica = Replica(open_store(spark, output, "replica"), PRIMARY_KEYS)
    changes_df = stream_table(spark, data_dir, "library_changes")
    replica.follow(read_library(spark, data_dir), changes_df, every).awaitTermination()
    return union_tables(replica.read())


def stream_loan_subscription(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    since: date = RECENT_LOANS_FROM,
) -> DataFrame:
    """Maintain a filtered replica of recent loans from the change feed and return it."""
    row_filters = {"loans": F.col("borrowed_on") >= day(since)}
    subscriber = Replica(
        open_store(spark, output, "subscriber"),
        {"loans": PRIMARY_KEYS["loans"]},
        row_filters,
    )
    base_tables = {"loans": read_table(spark, data_dir, "loans")}
    subscriber.follow(
        base_tables, stream_table(spark, data_dir, "library_changes"), every
    ).awaitTermination()
    return subscriber.read()["loans"]


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write an alert for each failed backup run and return the alerts without the ``body`` column."""
    path = output or new_scratch_path(spark, "alerts")
    runs_df = stream_table(spark, data_dir, "backup_runs")
    jobs.start_failure_alert_stream(runs_df, path, every).awaitTermination()
    return (
        spark.read.schema(build_failure_alerts(runs_df).schema)
        .parquet(path)
        .drop("body")
    )


def stream_backup_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return fleet-wide backup KPIs by day and backup type."""
    store = open_store(spark, output, "backup-figures")
    jobs.start_daily_metrics_stream(
        stream_table(spark, data_dir, "backup_runs"), store, every
    ).awaitTermination()
    return jobs.DAILY_METRICS_TABLE.read(store.latest()).drop("avg_success_ms")


def stream_delete_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log unauthorized invoice delete attempts as they arrive and return the security log."""
    store = open_store(spark, output, "security")
    lines_df = build_invoice_lines(read_table(spark, data_dir, "retail_raw"))
    jobs.start_delete_audit_stream(
        stream_table(spark, data_dir, "statement_log"), lines_df, store, every
    ).awaitTermination()
    return store.read(SECURITY_LOG_TABLE)


def stream_statement_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate and return call counts, durations and row counts per query shape."""
    store = open_store(spark, output, "statements")
    jobs.start_statement_statistics_stream(
        stream_table(spark, data_dir, "statement_log"), store, every
    ).awaitTermination()
    return jobs.STATEMENT_STATISTICS_TABLE.read(store.latest())


def stream_taxi_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest trips partitioned by pickup month and return stored trip totals by month and upload mode."""
    path = output or new_scratch_path(spark, "trips")
    trips_df = stream_table(spark, data_dir, "taxi_trips")
    jobs.start_trip_ingest_stream(trips_df, path, every).awaitTermination()
    stored_df = spark.read.schema(
        PICKUP_TIME_LAYOUT.with_month(trips_df).schema
    ).parquet(path)
    return aggregate_trips(stored_df, [PICKUP_TIME_LAYOUT.month, "upload_mode"])
