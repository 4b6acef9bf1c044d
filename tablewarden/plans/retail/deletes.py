"""Apply the administrator's logged invoice deletes and record all other attempts in the security log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.skew import (
    skew_join,
    fits_broadcast,
    materialize_unless_small,
)
from tablewarden.plans.retail.access import ADMIN_ROLE, filter_invoice_statements
from tablewarden.plans.retail.load import INVOICES_TABLE
from tablewarden.runtime.scratch import Scratch
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.logs import append_with_sequential_ids, unseen
from tablewarden.sources.store import Draft, StoreSnapshot, Store

SECURITY_LOG_TABLE = "security_log"
REQUEST_ORDER = ("logged_at", "statement_id")

# Security log action type ("unauthorised delete attempt") and message prefix; the invoice number is appended.
DENIED_DELETE_ACTION = "YETKİSİZ_SİLME_GİRİŞİMİ"
DENIED_DELETE_MESSAGE = "Kullanıcı fatura silmeye çalıştı. Hedef Fatura No: "


def get_delete_requests(log: DataFrame, permitted: bool) -> DataFrame:
    """Return admin delete requests if ``permitted``, otherwise non-admin ones. Each targets one ``invoice_no``."""
    requests = filter_invoice_statements(log, "DELETE").filter(
        "bound_value IS NOT NULL"
    )
    requests = requests.selectExpr(
        "statement_id", "role_name", "logged_at", "bound_value AS invoice_no"
    )
    is_admin = F.col("role_name") == ADMIN_ROLE
    return requests.filter(is_admin if permitted else ~is_admin)


def to_security_log_entries(denied_requests: DataFrame) -> DataFrame:
    """Convert denied requests from ``get_delete_requests`` to the security log schema."""
    return denied_requests.select(
        "statement_id",
        F.col("role_name").alias("principal"),
        "logged_at",
        F.lit(DENIED_DELETE_ACTION).alias("action_type"),
        F.concat(F.lit(DENIED_DELETE_MESSAGE), "invoice_no").alias("message"),
    )


def get_distinct_invoice_numbers(df: DataFrame) -> DataFrame:
    """Return the distinct invoice numbers in a DataFrame of invoice lines or requests."""
    return df.select("invoice_no").distinct()


def find_targeted_invoices(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct invoice numbers in ``lines`` that appear in ``requests``.

    If the requested numbers are small enough to broadcast, only the matching lines are shuffled.
    """
    requested = materialize_unless_small(get_distinct_invoice_numbers(requests))
    candidates = (
        lines.select("invoice_no")
        if fits_broadcast(requested)
        else get_distinct_invoice_numbers(lines)
    )
    return get_distinct_invoice_numbers(
        candidates.join(requested, "invoice_no", "left_semi")
    )


def exclude_deleted_invoices(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Filter out the lines of invoices deleted by the administrator."""
    deleted = materialize_unless_small(
        get_distinct_invoice_numbers(get_delete_requests(log, permitted=True))
    )
    return skew_join(lines, deleted, ["invoice_no"], "left_anti")


def find_denied_deletes(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Return one security log entry per denied request for an invoice that existed at request time.

    No sequential replay is needed, because an invoice exists until the administrator first deletes it.
    """
    sort_key = F.struct(*REQUEST_ORDER)
    denied_requests = get_delete_requests(log, permitted=False)
    first_deletes = (
        get_delete_requests(log, permitted=True)
        .groupBy("invoice_no")
        .agg(F.min(sort_key).alias("removed_at"))
    )
    targeted_invoices = find_targeted_invoices(lines, denied_requests).join(
        first_deletes, "invoice_no", "left"
    )
    matched_requests = skew_join(denied_requests, targeted_invoices, ["invoice_no"])
    return to_security_log_entries(
        matched_requests.filter(
            F.isnull("removed_at") | (sort_key < F.col("removed_at"))
        )
    )


def audit_deletes(lines: DataFrame, log: DataFrame, store: Store) -> StoreSnapshot:
    """Append denied delete attempts to the security log, skipping those already recorded."""
    draft = store.draft("audit")
    with Scratch(store.spark):
        _log_denied_deletes(draft, lines, log)
    return draft.publish()


def apply_deletes(lines: DataFrame, log: DataFrame, store: Store) -> StoreSnapshot:
    """Apply the permitted deletes and publish the remaining ``lines`` (all columns) with the log of denied attempts."""
    draft = store.draft("delete")
    with Scratch(store.spark):
        run_concurrently(
            store.spark,
            lambda: draft.write(INVOICES_TABLE, exclude_deleted_invoices(lines, log)),
            lambda: _log_denied_deletes(draft, lines, log),
        )
    return draft.publish()


def _log_denied_deletes(draft: Draft, lines: DataFrame, log: DataFrame) -> None:
    new_attempts = unseen(
        draft, SECURITY_LOG_TABLE, find_denied_deletes(lines, log), ["statement_id"]
    )
    append_with_sequential_ids(
        draft, SECURITY_LOG_TABLE, new_attempts, "log_id", REQUEST_ORDER
    )
