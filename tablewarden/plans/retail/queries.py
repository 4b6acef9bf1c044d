"""Entry points over ``retail_raw``, ``retail_accounts`` and the invoice statements in ``statement_log``."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.secrets import DEFAULT_HASH_COST
from tablewarden.operators.merge import union_with_label
from tablewarden.operators.policies import SessionContext
from tablewarden.operators.statistics import estimate_common_values, estimate_distinct
from tablewarden.plans.retail.access import (
    ADMIN_ROLE,
    CUSTOMER_ROLE,
    replay_invoice_lookups,
    get_top_customer_id,
    find_exposed_customers,
    create_secure_invoice_view,
    write_clustered_by_customer,
    compute_visibility_by_context,
)
from tablewarden.plans.retail.accounts import (
    MIN_PASSWORD_LENGTH,
    check_credentials,
    hash_credentials,
    masked_accounts,
    check_password_policy,
)
from tablewarden.plans.retail.deletes import (
    SECURITY_LOG_TABLE,
    apply_deletes,
    audit_deletes,
)
from tablewarden.plans.retail.load import (
    CUSTOMERS,
    DELETE_OUTCOMES_TABLE,
    INVOICES_TABLE,
    OVERLONG_VALUES_TABLE,
    get_current_customers,
    get_current_lines,
    delete_dormant_customers,
    build_invoice_lines,
    load_invoices,
    load_shop_customers,
    overlong_values,
)
from tablewarden.plans.server.queries import injection_attempts
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table

DORMANT_BEFORE = datetime(2026, 1, 1)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_raw")


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_invoice_lines(_read_raw(spark, data_dir))


def _read_statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_log")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_accounts")


def retail_customer_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    initial_password: str | None = None,
    cost: int = DEFAULT_HASH_COST,
) -> DataFrame:
    """Load the customer table with each customer's latest country and a hashed initial password.

    If ``initial_password`` is omitted, a random one is used and discarded, so all customers must reset theirs.
    """
    password = secrets.token_urlsafe() if initial_password is None else initial_password
    return load_shop_customers(
        _read_raw(spark, data_dir), open_store(spark, output, "shop"), password, cost
    ).read(CUSTOMERS)


def retail_invoice_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the invoice table with line IDs, excluding cancellations and lines with a null customer ID.

    Customer IDs are validated against the customer table at ``output``, falling back to the raw data.
    """
    raw = _read_raw(spark, data_dir)
    store = open_store(spark, output, "shop")
    return load_invoices(raw, store, get_current_customers(raw, store.latest())).read(
        INVOICES_TABLE
    )


def retail_restricted_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dormant_before: datetime = DORMANT_BEFORE,
) -> DataFrame:
    """Delete dormant customers that have no invoices, and return the outcome for each dormant customer.

    Uses the tables stored at ``output``, falling back to customers and lines derived from the raw table.
    """
    store = open_store(spark, output, "shop")
    return delete_dormant_customers(
        _read_raw(spark, data_dir), store, dormant_before
    ).read(DELETE_OUTCOMES_TABLE)


def retail_database_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    initial_password: str | None = None,
    cost: int = DEFAULT_HASH_COST,
    dormant_before: datetime = DORMANT_BEFORE,
) -> DataFrame:
    """Load customers and invoices into one store, apply the guarded and restricted deletes, and return both tables."""
    store = open_store(spark, output, "shop")
    retail_customer_load(
        spark, data_dir, output=store.root, initial_password=initial_password, cost=cost
    )
    retail_invoice_load(spark, data_dir, output=store.root)
    store.publish_table(OVERLONG_VALUES_TABLE, overlong_values(store.latest()))
    invoice_guarded_delete(spark, data_dir, output=store.root)
    retail_restricted_delete(
        spark, data_dir, output=store.root, dormant_before=dormant_before
    )
    snapshot = store.latest()
    return union_with_label(
        {name: snapshot.read(name) for name in (CUSTOMERS, INVOICES_TABLE)},
        "table_name",
    )


def invoice_secure_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the secure invoice view for four session contexts, and return the rows visible to each."""
    lines = _read_invoice_lines(spark, data_dir)
    customer_id = get_top_customer_id(lines)
    contexts = {
        "admin": SessionContext(ADMIN_ROLE),
        "customer": SessionContext(CUSTOMER_ROLE, customer_id),
        "no_customer": SessionContext(CUSTOMER_ROLE),
        "no_policy": SessionContext("data_analyst", customer_id),
    }
    views = {
        name: create_secure_invoice_view(lines, context, f"secure_invoices_{name}")
        for name, context in contexts.items()
    }
    return union_with_label(views, "context_name")


def invoice_bound_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged invoice lookups under row-level security, treating the search text as a bind parameter."""
    return replay_invoice_lookups(
        _read_invoice_lines(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def invoice_visibility_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, invoices and customers visible to each logged role and session customer."""
    return compute_visibility_by_context(
        _read_invoice_lines(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def injection_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose invoices a successful SQL injection may have exposed, with the first exposure time."""
    return find_exposed_customers(
        _read_invoice_lines(spark, data_dir),
        injection_attempts(spark, data_dir).filter("got_through"),
    )


def invoice_guarded_delete(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply logged admin deletes, record denied deletes from other roles, and return the remaining lines.

    Deletes from the invoice table stored at ``output``, falling back to lines derived from the raw table.
    """
    raw = _read_raw(spark, data_dir)
    store = open_store(spark, output, "shop")
    remaining = apply_deletes(
        get_current_lines(raw, store.latest()),
        _read_statement_log(spark, data_dir),
        store,
    ).read(INVOICES_TABLE)
    return remaining.select(build_invoice_lines(raw).columns)


def invoice_delete_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update and return the sequentially numbered security log of denied invoice deletes."""
    store = open_store(spark, output, "shop")
    return audit_deletes(
        _read_invoice_lines(spark, data_dir),
        _read_statement_log(spark, data_dir),
        store,
    ).read(SECURITY_LOG_TABLE)


def invoice_customer_clustering(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the invoice lines clustered by customer, and return per-customer totals from the written table."""
    stored = write_clustered_by_customer(
        _read_invoice_lines(spark, data_dir), open_store(spark, output, "shop")
    )
    return stored.groupBy("customer_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum("quantity").alias("total_quantity"),
    )


def card_masking(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the accounts for reporting, with card numbers masked and no passwords."""
    store = open_store(spark, output, "accounts")
    return store.publish_table(
        "masked_accounts", masked_accounts(_read_accounts(spark, data_dir))
    )


def credential_hashing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cost: int = DEFAULT_HASH_COST,
) -> DataFrame:
    """Store a slow, salted hash of every password, and verify that each hash accepts only the correct password."""
    accounts = _read_accounts(spark, data_dir)
    stored = open_store(spark, output, "accounts").publish_table(
        "credentials", hash_credentials(accounts, cost)
    )
    return check_credentials(stored, accounts)


def password_policy_check(
    spark: SparkSession, data_dir: str, *, min_length: int = MIN_PASSWORD_LENGTH
) -> DataFrame:
    """Flag the passwords that are too short or lack an upper-case, lower-case or special character."""
    return check_password_policy(_read_accounts(spark, data_dir), min_length)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the raw table in a single scan."""
    return estimate_distinct(_read_raw(spark, data_dir))


def approx_common_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find customers, stock codes and countries frequent enough in the raw table to cause data skew."""
    return estimate_common_values(
        _read_raw(spark, data_dir), ["customer_id", "stock_code", "country"], share
    )
