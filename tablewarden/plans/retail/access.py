"""Row-level security for invoices: administrators can read all rows, customers only their own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.layout import cluster_by
from tablewarden.operators.policies import (
    UNRESTRICTED_SCOPE,
    RowPolicy,
    SessionContext,
    batch_lookup,
    lookup,
    publish_secure_view,
)
from tablewarden.operators.skew import skew_join, materialize_unless_small
from tablewarden.runtime.scratch import materialize
from tablewarden.sources.store import Store

INVOICE_OBJECT = "public.invoices"
ADMIN_ROLE = "app_admin"
CUSTOMER_ROLE = "app_user"
INVOICE_POLICY = RowPolicy(
    "customer_id", tenant_roles=[CUSTOMER_ROLE], unrestricted_roles=[ADMIN_ROLE]
)
NON_SENSITIVE_COLUMNS = ("invoice_no", "quantity")
INVOICES_BY_CUSTOMER_TABLE = "invoices_by_customer"


def filter_invoice_statements(log: DataFrame, command: str | None = None) -> DataFrame:
    """Return the logged statements on the invoice table, optionally filtered by ``command``."""
    statements = log.filter(F.col("object_name") == INVOICE_OBJECT)
    return statements.filter(F.col("command_tag") == command) if command else statements


def create_secure_invoice_view(
    lines: DataFrame, context: SessionContext, view_name: str = "secure_invoices"
) -> DataFrame:
    """Register a view with the non-sensitive columns of the invoice lines visible to ``context``."""
    return publish_secure_view(
        lines, view_name, NON_SENSITIVE_COLUMNS, [INVOICE_POLICY], context
    )


def get_top_customer_id(lines: DataFrame) -> str | None:
    """Return the ID of the customer with the most lines (lowest ID on ties), as a string for ``SessionContext``."""
    top_customer = (
        lines.groupBy("customer_id")
        .count()
        .orderBy(F.desc("count"), "customer_id")
        .first()
    )
    return None if top_customer is None else str(top_customer.customer_id)


def replay_invoice_lookups(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Replay the logged invoice number lookups under the row policy. SQL injection payloads match no rows."""
    requests = filter_invoice_statements(log, "SELECT").selectExpr(
        "statement_id AS request_id",
        "role_name AS role",
        "session_customer AS tenant",
        "bound_value AS value",
    )
    results = batch_lookup(
        lines.drop("unit_price"), requests, INVOICE_POLICY, "invoice_no"
    )
    return results.selectExpr(
        "request_id AS statement_id", "found", "invoice_no", "stock_code", "quantity"
    )


def compute_visibility_by_context(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Count the lines, invoices and customers visible to each (role, session customer) pair in the log.

    Lines are aggregated once per customer and once overall, rather than per context. An invoice can
    span several customers, so the overall invoice count requires one row per invoice.
    """
    line_counts = lines.groupBy("customer_id", "invoice_no").count()
    subtotals = line_counts.groupingSets(
        [["customer_id"], ["invoice_no"]], "customer_id", "invoice_no"
    ).agg(F.sum("count").alias("lines"), F.count("*").alias("pairs"))
    is_grand_total = F.grouping("customer_id") == 1
    is_customer_subtotal = F.isnull("invoice_no")
    scope_counts = subtotals.rollup("customer_id").agg(
        F.when(is_grand_total, UNRESTRICTED_SCOPE)
        .otherwise(INVOICE_POLICY.row_scope())
        .alias("scope"),
        F.sum(F.when(is_customer_subtotal, F.col("lines"))).alias("lines"),
        F.when(is_grand_total, F.count("invoice_no"))
        .otherwise(F.sum("pairs"))
        .alias("invoices"),
        F.count_if(is_customer_subtotal).alias("customers"),
    )

    contexts = materialize_unless_small(
        filter_invoice_statements(log)
        .select("role_name", "session_customer")
        .distinct()
    )
    scope = INVOICE_POLICY.session_scope(F.col("role_name"), F.col("session_customer"))
    context_counts = skew_join(
        contexts.withColumn("scope", scope), scope_counts, ["scope"], "left"
    )
    count_columns = [
        zero_if_null(name).alias(f"visible_{name}")
        for name in ("lines", "invoices", "customers")
    ]
    return context_counts.select(*contexts.columns, *count_columns)


def find_exposed_customers(lines: DataFrame, breaches: DataFrame) -> DataFrame:
    """Return the exposed customers, assuming each breach read every line visible to its session.

    Breaches are aggregated by scope first, so each line is counted once even if several breaches exposed it.
    """
    scope = INVOICE_POLICY.session_scope(
        F.col("role_name"), F.col("session_customer")
    ).alias("scope")
    by_scope = materialize(
        breaches.groupBy(scope).agg(
            F.count("*").alias("breaches"), F.min("logged_at").alias("first")
        )
    )
    admin_breach = by_scope.filter(F.col("scope") == UNRESTRICTED_SCOPE).first()
    customers = lines.groupBy("customer_id").agg(
        F.count("*").alias("exposed_lines"),
        F.count_distinct("invoice_no").alias("exposed_invoices"),
    )
    exposed = customers.join(
        by_scope,
        INVOICE_POLICY.row_scope() == F.col("scope"),
        "left" if admin_breach else "inner",
    )
    return exposed.select(
        *customers.columns,
        zero_if_null("breaches").alias("own_breaches"),
        F.lit(admin_breach.breaches if admin_breach else 0)
        .cast("bigint")
        .alias("admin_breaches"),
        (
            F.least("first", timestamp_ntz_literal(admin_breach.first))
            if admin_breach
            else F.col("first")
        ).alias("first_exposed_at"),
    )


def write_clustered_by_customer(
    lines: DataFrame, store: Store, files: int | None = None
) -> DataFrame:
    """Publish the invoice lines clustered by customer, so the row policy's filter can skip most files."""
    return store.publish_table(
        INVOICES_BY_CUSTOMER_TABLE, cluster_by(lines, ["customer_id"], files)
    )


def read_customer_lines(store: Store, customer_id: int) -> DataFrame:
    """Read one customer's lines from the output of ``write_clustered_by_customer``, using data skipping."""
    return lookup(store.read(INVOICES_BY_CUSTOMER_TABLE), "customer_id", customer_id)
