"""Report tests using small hand-written datasets that cover edge cases. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablewarden.plans.backups import queries as backups
from tablewarden.plans.customers import queries as customers
from tablewarden.plans.library import queries as library
from tablewarden.plans.retail import queries as retail
from tablewarden.plans.server import queries as server
from tablewarden.sources.tables import SCHEMAS
from tests.odd_tables import MICROSECOND
from tests.support import list_parquet_files, collect_sorted, write_tables

JUNE = datetime(2026, 6, 1)
LINES = [
    ("1", "a", 1, None, 7),
    ("1", "a", 1, None, 7),
    ("1", "b", 2, None, 8),
    ("2", "c", 3, None, 8),
]
LINES += [("C1", "a", 4, None, 7), ("3", "a", 5, None, None)]


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes the given tables to a data directory, leaving all other tables empty."""
    return lambda **tables: write_tables(
        tmp_path / "data", dict.fromkeys(SCHEMAS, []) | tables
    )


def make_change(
    change_seq, commit_ts, table_name, op, archived_after=timedelta(), **values
):
    metadata = {
        "change_seq": change_seq,
        "commit_ts": commit_ts,
        "archived_at": commit_ts + archived_after,
    }
    return {**metadata, "table_name": table_name, "op": op, **values}


def make_lookup_log_rows(*requests):
    return [
        (
            statement_id,
            JUNE,
            role,
            customer,
            "SELECT",
            "public.invoices",
            None,
            bound_value,
        )
        for statement_id, (role, customer, bound_value) in enumerate(requests)
    ]


def test_bound_lookups_treat_input_as_literal_and_enforce_row_policy(spark, folder):
    unmatched = [
        ("app_user", "7", value)
        for value in ("1' OR '1'='1", "%", "1 ", "2", "C1", None)
    ]
    unmatched += [
        ("app_user", "07", "1"),
        ("app_user", None, "1"),
        ("db_admin", "7", "1"),
    ]
    log = make_lookup_log_rows(
        ("app_user", "7", "1"), ("app_admin", None, "2"), *unmatched
    )
    assert collect_sorted(
        retail.invoice_bound_lookups(spark, folder(retail_raw=LINES, statement_log=log))
    ) == [
        *[(0, True, "1", "a", 1)] * 2,
        (1, True, "2", "c", 3),
        *[(statement_id, False, None, None, None) for statement_id in range(2, 11)],
    ]


def test_visibility_counts_shared_invoice_once_for_admin(spark, folder):
    log = make_lookup_log_rows(
        *[("app_user", customer, None) for customer in ("7", "7", " 7", None)],
        ("app_admin", "7", None),
    )
    assert collect_sorted(
        retail.invoice_visibility_by_context(
            spark, folder(retail_raw=LINES, statement_log=log)
        )
    ) == [
        ("app_admin", "7", 4, 2, 2),
        ("app_user", None, 0, 0, 0),
        ("app_user", " 7", 0, 0, 0),
        ("app_user", "7", 2, 1, 1),
    ]


def test_injection_exposure_covers_rows_visible_to_session(spark, folder):
    def make_injection_row(role, customer, day):
        return (
            day,
            JUNE.replace(day=day),
            role,
            customer,
            "SELECT 1 WHERE invoice_no = '1' OR '1'='1'",
        )

    log = [
        make_injection_row("app_user", "7", 3),
        make_injection_row("app_user", "7", 5),
        make_injection_row("app_user", "08", 1),
        make_injection_row("db_admin", "8", 2),
    ]
    data_dir = folder(retail_raw=LINES, search_log=log)
    june_3 = JUNE.replace(day=3)
    june_4 = JUNE.replace(day=4)
    assert collect_sorted(retail.injection_exposure(spark, data_dir)) == [
        (7, 2, 1, 2, 0, june_3)
    ]
    folder(search_log=[make_injection_row("app_admin", None, 4)])
    assert collect_sorted(retail.injection_exposure(spark, data_dir)) == [
        (7, 2, 1, 2, 1, june_3),
        (8, 2, 2, 0, 1, june_4),
    ]


def test_restricted_delete_removes_only_dormant_customers_without_invoice_lines(
    spark, folder, store
):
    cutoff = retail.DORMANT_BEFORE
    invoices = [
        ("C1", cutoff - MICROSECOND),
        ("1", cutoff - MICROSECOND),
        ("C1", cutoff),
        ("C1", None),
    ]
    raw_rows = [
        (invoice_no, "a", 1, None, customer_id, "Here", invoiced_at)
        for customer_id, (invoice_no, invoiced_at) in enumerate(invoices)
    ]
    outcomes_df = retail.retail_restricted_delete(
        spark, folder(retail_raw=raw_rows), output=store.root
    )
    assert collect_sorted(outcomes_df.drop("last_seen")) == [
        (0, 0, "deleted"),
        (1, 1, "blocked"),
    ]
    assert collect_sorted(store.read("customers")) == [
        (1, "Here"),
        (2, "Here"),
        (3, "Here"),
    ]


def test_masked_files_contain_no_card_numbers_or_passwords(spark, folder, store):
    accounts = [
        (1, 7, "0000111122223333", "made-up"),
        (2, 7, " 12"),
        (3, None, ""),
        (4, 8, None),
    ]
    retail.card_masking(spark, folder(retail_accounts=accounts), output=store.root)
    stored_df = spark.read.parquet(
        *map(str, list_parquet_files(store.root)), mergeSchema=True
    )
    assert collect_sorted(stored_df) == [
        (1, 7, "0000****"),
        (2, 7, " 12****"),
        (3, None, "****"),
        (4, 8, None),
    ]


def test_quarantine_stores_each_row_once_and_unchanged(spark, folder, store):
    raw_values = [
        (" +7 ", "\t"),
        (str(2**63 - 1), "Ada"),
        (str(2**63), "Ada"),
        ("", "Ada"),
        ("7", " "),
        (None, None),
    ]
    staged = [(i, 1, *values) for i, values in enumerate(raw_values)]
    customers.customer_quarantine(
        spark, folder(customer_staging=staged), output=store.root
    )
    stored = [
        collect_sorted(store.read(name), *SCHEMAS["customer_staging"].names[:4])
        for name in ("valid", "rejected")
    ]
    assert stored == [staged[:2], staged[2:]]


def test_backup_outages_require_two_days_and_include_days_without_runs(spark, folder):
    outcomes = [
        ("a", 1, 0),
        ("a", 2, 1),
        ("a", 3, 0),
        ("a", 4, None),
        ("a", 6, 1),
        ("a", 6, 0),
        ("b", 4, 0),
        ("c", 5, 0),
    ]
    runs = [
        (n, name, "DIFF", JUNE.replace(day=day), None, code)
        for n, (name, day, code) in enumerate(outcomes)
    ]
    assert collect_sorted(backups.backup_outages(spark, folder(backup_runs=runs))) == [
        ("a", date(2026, 6, 4), date(2026, 6, 5), 2, 1, False),
        ("b", date(2026, 6, 5), date(2026, 6, 6), 2, 0, True),
    ]


def test_backup_error_cause_is_last_non_blank_line_with_numbers_masked(spark, folder):
    outputs = [
        ("a", 1, "banner\n disk 12 full\r\n\t\n"),
        ("b", None, "disk 3 full"),
        ("a", 0, "disk 3 full"),
    ]
    outputs += [("a", 1, "Disk 3 full"), ("a", 1, " \n"), ("a", 1, None)]
    runs = [
        (n, name, "FULL", JUNE + n * MICROSECOND, None, code, None, None, text)
        for n, (name, code, text) in enumerate(outputs)
    ]
    assert collect_sorted(
        backups.backup_error_causes(spark, folder(backup_runs=runs))
    ) == [
        (None, 2, 1, JUNE + 4 * MICROSECOND, JUNE + 5 * MICROSECOND),
        ("Disk # full", 1, 1, JUNE + 3 * MICROSECOND, JUNE + 3 * MICROSECOND),
        ("disk # full", 2, 2, JUNE, JUNE + MICROSECOND),
    ]


def test_recovery_includes_changes_at_target_and_excludes_later_changes(spark, folder):
    target_ts = library.RECOVERY_TARGET
    after_target_ts = library.RECOVERY_TARGET + MICROSECOND
    changes = [
        make_change(1, target_ts, "books", "INSERT", book_id=2, title="Just In Time"),
        make_change(2, after_target_ts, "books", "INSERT", book_id=3, title="Too Late"),
        make_change(3, after_target_ts, "books", "DROP"),
        make_change(
            4, after_target_ts, "books", "INSERT", book_id=1, title="Old", author="Anon"
        ),
        *[
            make_change(
                5,
                after_target_ts,
                "students",
                "UPDATE",
                student_id=1,
                full_name="ada",
                department="Art",
            )
        ]
        * 2,
        make_change(6, after_target_ts, "students", "INSERT", student_id=2),
    ]
    loans = [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, None, 3), (5, 1, None)]
    data_dir = folder(
        students=[(1, "Ada", "Art")],
        books=[(1, "Old", "Anon")],
        loans=loans,
        library_changes=changes,
    )
    assert collect_sorted(library.library_drop_damage(spark, data_dir)) == [
        (2, 2, 1, True, "Just In Time"),
        (3, 1, 0, False, None),
    ]
    assert collect_sorted(library.library_recovery_loss(spark, data_dir)) == [
        ("books", 0, 1, 0, 1),
        ("loans", 0, 0, 0, 5),
        ("students", 1, 0, 1, 0),
    ]


def test_vacuum_is_due_only_above_threshold_and_drop_resets_counts(spark, folder):
    changes = [
        make_change(i, JUNE, "students", "UPDATE", student_id=0) for i in range(51)
    ] * 2
    changes += [
        make_change(100 + i, JUNE, "loans", "UPDATE", loan_id=0) for i in range(52)
    ]
    changes += [
        make_change(200, JUNE, "books", "DELETE", book_id=0),
        make_change(201, JUNE, "books", "DROP"),
    ]
    base_rows = [(i,) for i in range(5)]
    result_df = library.library_dead_rows(
        spark,
        folder(
            students=base_rows,
            books=base_rows,
            loans=base_rows,
            library_changes=changes,
        ),
    )
    assert collect_sorted(result_df) == [
        ("books", 0, 0, False),
        ("loans", 5, 52, True),
        ("students", 5, 51, False),
    ]


def test_archive_backlog_includes_every_hour_with_unarchived_changes(spark, folder):
    late_change = make_change(
        1,
        JUNE.replace(minute=59),
        "books",
        "INSERT",
        archived_after=timedelta(hours=2, minutes=1),
    )
    data_dir = folder(
        library_changes=[
            late_change,
            late_change,
            make_change(2, JUNE.replace(hour=6), "books", "INSERT"),
        ]
    )
    assert [
        (row[1].hour, *row[2:])
        for row in collect_sorted(library.library_archive_backlog(spark, data_dir))
    ] == [
        (0, 1, 0, 7260, 1),
        (1, 0, 0, None, 1),
        (2, 0, 0, None, 1),
        (3, 0, 1, None, 0),
        (6, 1, 1, 0, 0),
    ]


def test_reading_view_does_not_use_base_table_privilege(spark, folder):
    grants = [("GRANT", "clerk", "SELECT"), ("GRANT", "clerk", "INSERT")]
    objects = [
        ("t", "table", None, None, 1, grants),
        ("v", "view", None, ["t"], None, grants[:1]),
    ]
    accesses = [
        ("clerk", "SELECT", "v"),
        ("clerk", "INSERT", "t"),
        ("clerk", "BEGIN", "t"),
        ("Clerk", "SELECT", "t"),
    ]
    log = [
        (statement_id, JUNE, role, None, *operation)
        for statement_id, (role, *operation) in enumerate(accesses)
    ]
    result_df = server.unused_privileges(
        spark, folder(db_objects=objects, statement_log=log)
    )
    assert collect_sorted(result_df) == [("t", "clerk", "SELECT", 2)]


def test_index_scan_and_storage_reports(spark, folder):
    objects = [
        ("t", "table", None, None, 10_000),
        ("small", "table", None, None, 10_239),
        ("unsized", "table"),
    ]
    objects += [
        ("used", "index", "t", None, 200),
        ("PK_t", "index", "t", None, 40),
        ("upkeep", "index", "t"),
    ]
    scans = [(["used", "used"], 1000), (["used"], 2001), ([None], 500), (None, None)]
    log = [
        (n, JUNE + n * MICROSECOND, "clerk", None, "SELECT", "t", None, None, *scan)
        for n, scan in enumerate(scans)
    ]
    data_dir = folder(db_objects=objects, statement_log=log)
    assert collect_sorted(server.unused_indexes(spark, data_dir)) == [("PK_t", "t", 40)]
    assert collect_sorted(
        server.index_usage(spark, data_dir), "index_name", "scans", "last_scanned"
    ) == [
        ("PK_t", 0, None),
        ("upkeep", 0, None),
        ("used", 3, JUNE + MICROSECOND),
    ]
    assert collect_sorted(server.table_scan_profile(spark, data_dir)) == [
        ("t", 2, Decimal("0.5"), 2, Decimal("1.501"))
    ]
    assert collect_sorted(server.table_storage_report(spark, data_dir)) == [
        ("small", 10_239, 0, 0, 10_239, "10239 bytes"),
        ("t", 10_000, 3, 240, 10_240, "10 kB"),
        ("unsized", 0, 0, 0, 0, "0 bytes"),
    ]


def test_top_statements_rank_by_total_time_then_normalized_text(spark, folder):
    statements = [
        ("SELECT 'a''b'", 600),
        (" SELECT\t1.5", 600),
        ("select 1", 1000),
        ("IN (1, 2)", 1000),
        (None, 9000),
    ]
    statements += [("IN (1)", 1), ("t1", None), ("u", None)]
    log = [
        {
            "statement_text": text,
            "duration_us": duration_us,
            "rows_touched": duration_us and 2,
        }
        for text, duration_us in statements
    ]
    assert collect_sorted(server.top_statements(spark, folder(statement_log=log))) == [
        (1, "SELECT ?", 2, Decimal("1.2"), 4),
        (2, "IN (?, ?)", 1, 1, 2),
        (3, "select ?", 1, 1, 2),
        (4, "IN (?)", 1, Decimal("0.001"), 2),
        (5, "t1", 1, 0, 0),
    ]
