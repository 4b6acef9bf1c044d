"""Streaming jobs for the customer load, backup audit, delete audit, statement statistics and trip ingestion."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewarden.operators.skew import skew_join
from tablewarden.plans.backups.history import build_failure_alerts, build_run_history
from tablewarden.plans.backups.report import key_figures
from tablewarden.plans.customers.load import load_customers, open_customer_store
from tablewarden.plans.customers.rules import DEFAULT_RULES, CleansingRules
from tablewarden.plans.retail.deletes import (
    SECURITY_LOG_TABLE,
    to_security_log_entries,
    get_delete_requests,
    get_distinct_invoice_numbers,
    find_targeted_invoices,
)
from tablewarden.plans.server.workload import add_up_statistics, statement_statistics
from tablewarden.plans.trips.layouts import PICKUP_TIME_LAYOUT
from tablewarden.runtime.scratch import materialize
from tablewarden.sources.merged import MergedTable
from tablewarden.sources.store import Draft, Store
from tablewarden.streaming.sinks import append_to_folder, publish_each_batch, start

DAILY_METRICS_TABLE = MergedTable("daily_figures", ["run_day", "backup_type"])
STATEMENT_STATISTICS_TABLE = MergedTable(
    "statement_statistics", ["query_shape"], combine=add_up_statistics
)


def start_customer_load_stream(
    staged_df: DataFrame,
    store: Store,
    existing_df: DataFrame | None = None,
    rules: CleansingRules = DEFAULT_RULES,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Load staged customer batches as they arrive. A staged batch must not span micro-batches.

    The load tracks processed batches, so replaying or regrouping them does not affect the result.
    """
    open_customer_store(store, existing_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_customers(batch_df, store, clock(), rules=rules)

    return start(staged_df.writeStream.foreachBatch(process_batch), store.root, every)


def start_failure_alert_stream(
    runs_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert to ``path`` for each failed backup run in the stream."""
    return append_to_folder(build_failure_alerts(runs_df), path, every=every)


def start_daily_metrics_stream(
    runs_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain backup metrics by day and backup type. Streaming state holds one row per group."""
    history_df = build_run_history(runs_df).withColumn(
        "run_day", F.col("backup_date").cast("date")
    )
    metrics_df = key_figures(history_df, DAILY_METRICS_TABLE.keys)
    store.declare(DAILY_METRICS_TABLE.settled_name, metrics_df.schema)
    return publish_each_batch(
        metrics_df, store, DAILY_METRICS_TABLE.merge, every, output_mode="update"
    )


def start_statement_statistics_stream(
    log_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per query shape.

    Query shape cardinality is unbounded, so totals are kept in the table rather than in streaming state.
    """
    store.declare(
        STATEMENT_STATISTICS_TABLE.settled_name, statement_statistics(log_df).schema
    )

    def merge_statistics(draft: Draft, batch_df: DataFrame) -> None:
        STATEMENT_STATISTICS_TABLE.merge(draft, statement_statistics(batch_df))

    return publish_each_batch(log_df, store, merge_statistics, every)


def start_delete_audit_stream(
    log_df: DataFrame, lines_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Log unauthorized delete requests for invoices present in ``lines_df`` when the stream starts."""
    invoices_df = materialize(get_distinct_invoice_numbers(lines_df))
    requests_df = get_delete_requests(log_df, permitted=False)
    store.declare(SECURITY_LOG_TABLE, to_security_log_entries(requests_df).schema)

    def append_log_entries(draft: Draft, batch_df: DataFrame) -> None:
        matched_df = skew_join(
            batch_df,
            find_targeted_invoices(invoices_df, batch_df),
            ["invoice_no"],
            "left_semi",
        )
        draft.append(SECURITY_LOG_TABLE, to_security_log_entries(matched_df))

    return publish_each_batch(requests_df, store, append_log_entries, every)


def start_trip_ingest_stream(
    trips_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming trips to ``path``, partitioned by pickup month."""
    return append_to_folder(
        PICKUP_TIME_LAYOUT.with_month(trips_df), path, [PICKUP_TIME_LAYOUT.month], every
    )
