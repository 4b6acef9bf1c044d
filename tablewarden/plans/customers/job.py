"""Entry point for the end-to-end customer job, and the reports used to review it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import format_time_of_day
from tablewarden.operators.ordering import number_rows
from tablewarden.plans.customers.load import (
    CUSTOMERS,
    DISCARD_LOG,
    batch_counts,
    get_last_batch_no,
    load_customers,
)
from tablewarden.plans.customers.quality import (
    before_and_after,
    profile_curated,
    profile_staging,
)
from tablewarden.plans.customers.rules import DEFAULT_RULES, CleansingRules
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.landing import STAGING_TABLE, retire_batches
from tablewarden.sources.store import StoreSnapshot, Store

REPORTS_DIR = "reports"
LATEST_DISCARDS_LIMIT = 3


def list_pending_rows(staged: DataFrame) -> DataFrame:
    """Number the staged rows, ordered by raw customer ID string with nulls last."""
    rows = staged.select(
        "ingest_seq", "customer_id", "full_name", "email", "phone", "status"
    )
    return number_rows(
        rows, "list_position", [F.asc_nulls_last("customer_id"), "ingest_seq"]
    )


def discard_listing(discards: DataFrame, name_width: int = 15) -> DataFrame:
    """Return all discarded rows in log order, with names truncated to ``name_width`` for display."""
    truncated_name = F.left("full_name", F.lit(name_width)).alias("full_name")
    return discards.select(
        "discard_id", "customer_id", truncated_name, "discard_reason"
    ).orderBy("discard_id")


def latest_discards(
    discards: DataFrame, count: int = LATEST_DISCARDS_LIMIT
) -> DataFrame:
    """Return the most recently discarded rows, with the discard time formatted as a time of day."""
    discarded_at = format_time_of_day(F.col("discard_time")).alias("discarded_at")
    latest = discards.orderBy(F.desc("discard_id")).limit(count)
    return latest.select(
        "discard_id", "customer_id", "full_name", "discard_reason", discarded_at
    )


def first_customers(customers: DataFrame, count: int = 5) -> DataFrame:
    """Return the customers with the lowest IDs as a sample for review."""
    return customers.orderBy("customer_id").limit(count)


def run_customer_job(
    staged: DataFrame,
    store: Store,
    now: datetime,
    existing_customers: DataFrame | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> StoreSnapshot:
    """Load the pending batches, profile the input and output, and publish the load reports.

    Returns the snapshot of the reports, which are published together in the store's ``reports`` directory.
    Only batches not covered by a previous report are profiled and have their counts and discards appended.
    """
    loaded_snapshot = load_customers(staged, store, now, existing_customers, rules)
    previous_reports = store.child(REPORTS_DIR).latest()
    reported_snapshot = store.release(previous_reports.notes.get("covers_release", 0))
    if previous_reports.number and get_last_batch_no(
        reported_snapshot
    ) == get_last_batch_no(loaded_snapshot):
        return previous_reports
    if get_last_batch_no(reported_snapshot) is not None:
        staged = staged.filter(F.col("batch_no") > get_last_batch_no(reported_snapshot))
    customers = CUSTOMERS.read(loaded_snapshot)
    discards = loaded_snapshot.read(DISCARD_LOG)
    draft = previous_reports.successor()
    report_tables = {
        "profile_before": profile_staging(staged),
        "profile_after": profile_curated(customers, rules),
        "latest_discards": latest_discards(
            _get_discards_after(
                discards, loaded_snapshot.notes["discard_count"] - LATEST_DISCARDS_LIMIT
            )
        ),
        "first_customers": first_customers(customers),
    }
    new_discards = _get_discards_after(
        discards, reported_snapshot.notes.get("discard_count", 0)
    )
    run_concurrently(
        store.spark,
        lambda: draft.write_all(report_tables),
        lambda: draft.append(
            "batch_counts",
            batch_counts(loaded_snapshot, reported_snapshot.number).coalesce(1),
        ),
        lambda: draft.append("discard_listing", discard_listing(new_discards)),
    )
    draft.write(
        "before_and_after",
        before_and_after(draft.read("profile_before"), draft.read("profile_after")),
    )
    return draft.publish(covers_release=loaded_snapshot.number)


def load_and_clear_staging(
    staging_store: Store,
    store: Store,
    now: datetime,
    existing_customers: DataFrame | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> StoreSnapshot:
    """Run ``run_customer_job`` on the staging table, then remove the loaded batches from staging.

    A failure between the two steps leaves loaded batches in staging. The next run removes them without reloading.
    """
    reports = run_customer_job(
        staging_store.read(STAGING_TABLE), store, now, existing_customers, rules
    )
    if (last_batch_no := get_last_batch_no(store.latest())) is not None:
        retire_batches(staging_store, last_batch_no)
    return reports


def _get_discards_after(discards: DataFrame, discard_id: int) -> DataFrame:
    return discards.filter(F.col("discard_id") > discard_id)
