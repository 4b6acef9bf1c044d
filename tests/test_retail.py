"""Tests for retail loads, credential hashing and delete auditing. All passwords and card numbers are synthetic."""

import base64
import hashlib
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablewarden.operators.constraints import ConstraintError
from tablewarden.operators.policies import SessionContext, apply_row_policies
from tablewarden.plans.retail import queries
from tablewarden.plans.retail.access import (
    INVOICE_POLICY,
    read_customer_lines,
    write_clustered_by_customer,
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
    build_invoice_lines,
    load_invoices,
)
from tablewarden.sources.tables import read_table
from tablewarden.sources.usage import measure_query
from tests.support import (
    collect_multiset,
    inject_task_failures,
    frame,
    read_input_rows,
    collect_sorted,
    get_query_plan,
    stopped_at_publish,
    table,
    write_tables,
)

LINES = [
    ("1", "a", 1, None, 7),
    ("1", "b", 2, None, 7),
    ("2", "a", 3, None, 8),
    ("C3", "a", 4, None, 9),
]


def is_hash_of(password, stored_hash):
    _, scheme, params, *encoded = stored_hash.split("$")
    salt, digest = (base64.b64decode(part + "==") for part in encoded)
    expected_digest = hashlib.scrypt(
        password.encode(), salt=salt, n=2**4, r=8, p=1, dklen=32
    )
    return (scheme, params, digest) == ("scrypt", "ln=4,r=8,p=1", expected_digest)


def test_customer_load_assigns_latest_country_and_unique_hash(spark, data_dir):
    lines = [
        line
        for line in read_input_rows(data_dir, "retail_raw")
        if line["customer_id"] is not None
    ]
    lines.sort(
        key=lambda line: (line["country"] is None, line["country"]), reverse=True
    )
    lines.sort(key=lambda line: line["invoiced_at"] or datetime.min)
    latest_countries = {line["customer_id"]: line["country"] for line in lines}

    customers = collect_sorted(
        queries.retail_customer_load(
            spark, data_dir, initial_password="made-up", cost=4
        )
    )
    assert [customer[:2] for customer in customers] == sorted(latest_countries.items())
    hashes = {stored_hash for *_, stored_hash in customers}
    assert len(hashes) == len(customers) and all(
        is_hash_of("made-up", stored_hash) for stored_hash in hashes
    )


def test_invoice_lines_are_numbered_without_gaps(spark, data_dir):
    def round_to_cents(price):
        return price and price.quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = Counter(
        (
            line["invoice_no"],
            line["stock_code"],
            line["quantity"],
            round_to_cents(line["unit_price"]),
            line["customer_id"],
        )
        for line in read_input_rows(data_dir, "retail_raw")
        if None not in (line["customer_id"], line["invoice_no"])
        and not line["invoice_no"].startswith("C")
    )
    loaded_lines = queries.retail_invoice_load(spark, data_dir).collect()
    assert Counter(line[1:] for line in loaded_lines) == expected
    assert sorted(line.line_id for line in loaded_lines) == list(
        range(1, expected.total() + 1)
    )


def test_credentials_store_only_hashes_and_accept_only_correct_password(
    spark, data_dir, store
):
    passwords = {
        row["account_seq"]: row["plain_password"]
        for row in read_input_rows(data_dir, "retail_accounts")
    }
    results = queries.credential_hashing(
        spark, data_dir, output=store.root, cost=4
    ).collect()
    assert sorted(row.account_seq for row in results) == sorted(passwords)
    for account_seq, _, stored_hash, *verification_flags in results:
        if passwords[account_seq] is None:
            assert (stored_hash, verification_flags) == (None, [None, None])
        else:
            assert is_hash_of(
                passwords[account_seq], stored_hash
            ) and verification_flags == [True, False]
    hashes = [row.password_hash for row in results if row.password_hash]
    assert len(set(hashes)) == len(hashes)
    assert collect_multiset(store.read("credentials")) == Counter(
        row[:3] for row in results
    )


def test_invoice_load_is_idempotent_and_enforces_customer_foreign_key(spark, store):
    raw_df = table(spark, "retail_raw", LINES)
    customers_df = frame(spark, "customer_id bigint", [(7,), (8,)])
    with pytest.raises(ConstraintError, match="foreign_key"):
        load_invoices(raw_df, store, customers_df.filter("customer_id = 7"))
    with stopped_at_publish(after=True):
        load_invoices(raw_df, store, customers_df)
    assert collect_sorted(
        load_invoices(raw_df, store, customers_df).read(INVOICES_TABLE), "line_id"
    ) == [(1,), (2,), (3,)]


def test_line_numbers_stay_gapless_when_tasks_are_retried(
    spark, odd_dir, store, as_if_large
):
    raw_df = read_table(spark, odd_dir, "retail_raw")
    stored_df = load_invoices(
        inject_task_failures(raw_df), store, raw_df.select("customer_id").distinct()
    ).read(INVOICES_TABLE)
    assert collect_sorted(stored_df, "line_id") == [
        (i + 1,) for i in range(build_invoice_lines(raw_df).count())
    ]


def test_invoice_and_customer_deletes_apply_to_loaded_tables_and_are_idempotent(
    spark, store, tmp_path
):
    old_ts = datetime(2025, 12, 31)
    recent_ts = datetime(2026, 1, 1)
    raw_rows = [
        ("1", "a", 1, None, 7, "Here", old_ts),
        ("2", "b" * 21, 2, None, 8, "There", old_ts),
    ] * 2
    raw_rows += [
        ("C3", "a", 3, None, 9, None, old_ts),
        ("C4", "a", 4, None, 10, "x" * 51, recent_ts),
        ("C5", "a", 5, None, 11),
    ]
    requests = [(1, recent_ts, "app_admin", "1"), (2, recent_ts, "app_user", "2")]
    log = [
        (*request, None, "DELETE", "public.invoices", None, invoice_no)
        for *request, invoice_no in requests
    ]
    data_dir = write_tables(
        tmp_path / "data", {"retail_raw": raw_rows, "statement_log": log}
    )

    result_df = queries.retail_database_run(spark, data_dir, output=store.root, cost=4)
    assert (
        collect_sorted(result_df, "table_name", "customer_id")
        == [(CUSTOMERS, n) for n in (8, 10, 11)] + [(INVOICES_TABLE, 8)] * 2
    )
    load_release = store.release(2)
    final_tables = {
        name: collect_sorted(df) for name, df in store.latest().read_all().items()
    }
    assert final_tables[INVOICES_TABLE] == collect_sorted(
        load_release.read(INVOICES_TABLE).filter("invoice_no = '2' AND line_id > 0")
    )
    assert final_tables[CUSTOMERS] == collect_sorted(
        load_release.read(CUSTOMERS).filter(
            "customer_id IN (8, 10, 11) AND password_hash > ''"
        )
    )
    assert final_tables[DELETE_OUTCOMES_TABLE] == [
        (7, old_ts, 0, "deleted"),
        (8, old_ts, 2, "blocked"),
        (9, old_ts, 0, "deleted"),
    ]
    assert final_tables[OVERLONG_VALUES_TABLE] == [
        (CUSTOMERS, "country", "x" * 51, 1),
        (INVOICES_TABLE, "stock_code", "b" * 21, 2),
    ]
    assert [entry[:3] for entry in final_tables[SECURITY_LOG_TABLE]] == [
        (1, 2, "app_user")
    ]

    queries.invoice_guarded_delete(spark, data_dir, output=store.root)
    queries.retail_restricted_delete(spark, data_dir, output=store.root)
    assert {
        name: collect_sorted(df) for name, df in store.latest().read_all().items()
    } == final_tables


def test_retail_pipeline_retains_rows_not_removed_by_either_delete(spark, data_dir):
    result_df = queries.retail_database_run(spark, data_dir, cost=4)
    lines_df = queries.invoice_guarded_delete(spark, data_dir)
    assert collect_multiset(
        result_df.filter("table_name = 'invoices'"), *lines_df.columns
    ) == collect_multiset(lines_df)
    raw_rows = [
        line
        for line in read_input_rows(data_dir, "retail_raw")
        if line["customer_id"] is not None
    ]
    dated_ids = {line["customer_id"] for line in raw_rows if line["invoiced_at"]}
    active_ids = {
        line["customer_id"]
        for line in raw_rows
        if (line["invoiced_at"] or datetime.min) >= queries.DORMANT_BEFORE
    }
    expected_ids = (
        {line["customer_id"] for line in raw_rows} - dated_ids
        | active_ids
        | {key for (key,) in collect_multiset(lines_df, "customer_id")}
    )
    assert collect_sorted(
        result_df.filter("table_name = 'customers'"), "customer_id"
    ) == [(key,) for key in sorted(expected_ids)]


def test_denied_deletes_are_logged_once_and_only_while_invoice_exists(spark, store):
    requests = [
        ("app_user", "1"),
        ("app_admin", "1"),
        ("app_user", "1"),
        ("app_user", "C3"),
        ("db_admin", "2"),
    ]
    log = [
        (
            statement_id,
            datetime(2026, 6, 1),
            role,
            None,
            "DELETE",
            "public.invoices",
            None,
            invoice_no,
        )
        for statement_id, (role, invoice_no) in enumerate(requests)
    ]
    lines_df = build_invoice_lines(table(spark, "retail_raw", LINES))
    audit_deletes(lines_df, table(spark, "statement_log", log[:2]), store)
    release = apply_deletes(lines_df, table(spark, "statement_log", log), store)
    assert collect_sorted(release.read(INVOICES_TABLE), "invoice_no") == [("2",)]
    assert collect_sorted(
        release.read(SECURITY_LOG_TABLE),
        "log_id",
        "statement_id",
        "principal",
        "message",
    ) == [
        (1, 0, "app_user", "Kullanıcı fatura silmeye çalıştı. Hedef Fatura No: 1"),
        (2, 4, "db_admin", "Kullanıcı fatura silmeye çalıştı. Hedef Fatura No: 2"),
    ]


def test_customer_filter_pushdown_skips_other_customers_files(spark, sample_dir, store):
    lines_df = build_invoice_lines(read_table(spark, sample_dir, "retail_raw"))
    stored_df = write_clustered_by_customer(lines_df, store, files=8)
    customer_id, line_count = max(
        collect_sorted(lines_df.groupBy("customer_id").count())
    )
    customer_lines_df = read_customer_lines(store, customer_id)
    assert (
        customer_lines_df.count()
        == line_count
        <= measure_query(customer_lines_df).rows_read
        < lines_df.count() / 4
    )
    visible_df = apply_row_policies(
        stored_df, [INVOICE_POLICY], SessionContext("app_user", str(customer_id))
    )
    assert f"EqualTo(customer_id,{customer_id})" in get_query_plan(visible_df)
