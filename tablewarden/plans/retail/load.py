"""Load raw invoice lines into the customer and invoice tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.secrets import DEFAULT_HASH_COST, hash_shared_password
from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.constraints import (
    foreign_key,
    not_null,
    enforce_constraints,
    unique,
)
from tablewarden.operators.deletes import restricted_delete
from tablewarden.operators.merge import union_with_label
from tablewarden.operators.ordering import write_numbered
from tablewarden.operators.ranking import top_n_per_key
from tablewarden.operators.skew import repartition_for_cpu
from tablewarden.runtime.scratch import Scratch, temporary_table
from tablewarden.sources.store import StoreSnapshot, Store

CUSTOMERS = "customers"
INVOICES_TABLE = "invoices"
DELETE_OUTCOMES_TABLE = "delete_outcomes"
OVERLONG_VALUES_TABLE = "overlong_values"
CANCELLATION_PREFIX = "C"

# Maximum expected string length, by table and column.
MAX_LENGTHS = {
    CUSTOMERS: {"country": 50},
    INVOICES_TABLE: {"invoice_no": 20, "stock_code": 20},
}


def build_invoice_lines(raw: DataFrame) -> DataFrame:
    """Return non-cancelled invoice lines that have a customer ID, with prices rounded to two decimal places."""
    valid_lines = raw.filter(
        F.isnotnull("customer_id")
        & ~F.col("invoice_no").startswith(CANCELLATION_PREFIX)
    )
    price = F.col("unit_price").cast("decimal(10,2)")
    return valid_lines.select(
        "invoice_no", "stock_code", "quantity", price, "customer_id"
    )


def _aggregate_last_seen(raw: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        raw.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", *extra_keys)
        .agg(F.max("invoiced_at").alias("last_seen"))
    )


def build_shop_customers(raw: DataFrame) -> DataFrame:
    """Return one row per customer, with the country from their latest invoice line.

    Ties are broken by country in ascending order. Lines are pre-aggregated by customer and country before ranking.
    """
    latest_first = [F.desc_nulls_last("last_seen"), F.asc_nulls_last("country")]
    return top_n_per_key(
        _aggregate_last_seen(raw, "country"), ["customer_id"], latest_first, 1
    ).drop("last_seen")


def load_shop_customers(
    raw: DataFrame, store: Store, initial_password: str, cost: int = DEFAULT_HASH_COST
) -> StoreSnapshot:
    """Overwrite the customer table, hashing the initial password with a separate salt per customer."""
    password_hash = hash_shared_password(initial_password, F.col("customer_id"), cost)
    draft = store.draft("customers")
    with temporary_table(build_shop_customers(raw)) as customers:
        hashed = repartition_for_cpu(customers, "customer_id").withColumn(
            "password_hash", password_hash
        )
        stored = draft.write(CUSTOMERS, hashed)
    enforce_constraints(
        stored,
        [not_null("customer_id"), unique("customer_id"), not_null("password_hash")],
    )
    return draft.publish()


def load_invoices(
    raw: DataFrame, store: Store, customers: DataFrame | None = None
) -> StoreSnapshot:
    """Overwrite the invoice table, assigning a ``line_id`` to each invoice line.

    The table is published only if it passes a foreign key check against ``customers``,
    which defaults to the stored customer table.
    """
    draft = store.draft("invoices")
    customer_fk = foreign_key(
        "customer_id", draft.read(CUSTOMERS) if customers is None else customers
    )
    with Scratch(store.spark):
        written = write_numbered(
            build_invoice_lines(raw), "line_id", partial(draft.write, INVOICES_TABLE)
        )
    enforce_constraints(written, [customer_fk])
    return draft.publish()


def get_current_lines(raw: DataFrame, snapshot: StoreSnapshot) -> DataFrame:
    """Return the stored invoice table with all columns, or build the lines from ``raw`` if it is missing."""
    return (
        snapshot.read(INVOICES_TABLE)
        if INVOICES_TABLE in snapshot
        else build_invoice_lines(raw)
    )


def get_current_customers(raw: DataFrame, snapshot: StoreSnapshot) -> DataFrame:
    """Return the stored customer table with all columns, or build the customers from ``raw`` if it is missing."""
    return (
        snapshot.read(CUSTOMERS) if CUSTOMERS in snapshot else build_shop_customers(raw)
    )


def overlong_values(snapshot: StoreSnapshot) -> DataFrame:
    """Report stored values that exceed ``MAX_LENGTHS``, with their row counts. No rows are removed."""

    def find_length_violations(table: str, column: str) -> DataFrame:
        too_long = snapshot.read(table).filter(
            F.length(column) > MAX_LENGTHS[table][column]
        )
        return too_long.select(F.col(column).alias("value"))

    violations = {
        table: union_with_label(
            {column: find_length_violations(table, column) for column in columns},
            "column_name",
        )
        for table, columns in MAX_LENGTHS.items()
    }
    return (
        union_with_label(violations, "table_name")
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def delete_dormant_customers(
    raw: DataFrame, store: Store, dormant_before: datetime
) -> StoreSnapshot:
    """Delete customers last seen in ``raw`` before ``dormant_before``, unless invoice lines reference them.

    Customers and lines come from ``get_current_customers`` and ``get_current_lines``.
    ``delete_outcomes`` records whether each dormant customer was deleted or blocked. It retains
    customers deleted by previous runs, which makes the job idempotent.
    """
    draft = store.draft("delete")
    is_dormant = F.col("last_seen") < timestamp_ntz_literal(dormant_before)
    customers = get_current_customers(raw, draft)
    with_last_seen = customers.join(_aggregate_last_seen(raw), "customer_id", "left")
    with temporary_table(
        restricted_delete(
            with_last_seen, get_current_lines(raw, draft), "customer_id", is_dormant
        )
    ) as results:
        remaining = results.filter("outcome IS DISTINCT FROM 'deleted'").select(
            *customers.columns
        )
        outcomes = results.selectExpr(
            "customer_id", "last_seen", "blocking_rows AS blocking_lines", "outcome"
        )
        if DELETE_OUTCOMES_TABLE in draft:
            previously_deleted = draft.read(DELETE_OUTCOMES_TABLE).filter(
                "outcome = 'deleted'"
            )
            outcomes = outcomes.unionByName(
                previously_deleted.join(results, "customer_id", "left_anti")
            )
        draft.write_all(
            {
                CUSTOMERS: remaining,
                DELETE_OUTCOMES_TABLE: outcomes.filter("outcome IS NOT NULL"),
            }
        )
    return draft.publish()
