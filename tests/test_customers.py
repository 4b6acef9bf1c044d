"""Tests for the customer load, from initial load to restart. All names and contact details are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from tablewarden.operators.batches import ChangedBatchError, LateBatchError
from tablewarden.operators.constraints import ConstraintError
from tablewarden.plans.customers import load
from tablewarden.plans.customers.job import load_and_clear_staging, run_customer_job
from tablewarden.plans.customers.load import (
    CUSTOMERS,
    DISCARD_LOG,
    batch_counts,
    load_customers,
    preview_merge,
)
from tablewarden.plans.customers.queries import customer_linked_groups
from tablewarden.plans.customers.rules import CleansingRules, find_duplicate_records
from tablewarden.sources.landing import RETIRED_BATCHES_TABLE, STAGING_TABLE, stage_rows
from tablewarden.sources.tables import stream_table
from tablewarden.streaming.jobs import start_customer_load_stream
from tests.support import (
    list_parquet_files,
    read_input_rows,
    collect_sorted,
    stopped_at_publish,
    table,
    write_tables,
)

NOW = datetime(2026, 6, 8, 9, 30)
PHONE = "555 000 0001"
DUPLICATE_REASON = "Mükerrer Kayıt (Deduplicated)"

FIRST_BATCH = [
    (
        1,
        1,
        "1",
        "  ada  vel ",
        "ADA@x.org",
        None,
        "03.02.1990",
        "2026/01/20",
        "K",
        "aktif_uye",
    ),
    (2, 1, "001", "Ada Without Address", None, PHONE),
    (3, 1, "2", "ÖNAL KUR", "onal@x.org", PHONE, "junk", "2026.01.18", None, "PASIF"),
    (4, 1, " 2", "Short Phone", "onal@x.org", "123"),
    (5, 1, "3", "Earlier", "no.at.sign", PHONE),
    (6, 1, "3", "Işıl Göl", "no.at.sign", PHONE, "06/25/1971"),
    (7, 1, "4", "isil gol", None, PHONE),
    (8, 1, None, None),
    (9, 1, "5", "  "),
    (10, 1, "six", "A Name That Is Far Too Long"),
]
SECOND_BATCH = [
    (11, 2, "1", "Ada Vel", "new@x.org"),
    (12, 2, "0", "Wants The Old Address", "ada@x.org"),
    (13, 2, "7", "Kai Oru", "kai@x.org"),
    (14, 2, None, "No Id"),
]
THIRD_BATCH = [(15, 3, "0", "Gets The Old Address", "ada@x.org")]
ALL_BATCHES = FIRST_BATCH + SECOND_BATCH + THIRD_BATCH
EXPECTED_BATCH_COUNTS = [
    (1, 10, 3, 3, 1, 3, 0, 3),
    (2, 4, 1, 0, 1, 1, 1, 4),
    (3, 1, 0, 0, 0, 1, 0, 5),
]


@pytest.fixture
def staged(spark):
    return lambda rows: table(spark, "customer_staging", rows)


def test_initial_load_cleanses_deduplicates_and_logs_discards(staged, store):
    release = load_customers(staged(FIRST_BATCH), store, NOW)
    default_date = date(2026, 1, 1)
    assert collect_sorted(CUSTOMERS.read(release)) == [
        (
            1,
            "Ada Vel",
            "ada@x.org",
            "+900000000000",
            date(1990, 2, 3),
            date(2026, 1, 20),
            "Kadın",
            "Aktif",
        ),
        (
            2,
            "Önal Kur",
            "onal@x.org",
            "+905550000001",
            date(1900, 1, 1),
            default_date,
            "Erkek",
            "Pasif",
        ),
        (
            3,
            "Işıl Göl",
            "isilgol@kutuphane.com",
            "+905550000001",
            date(1971, 6, 25),
            default_date,
            "Erkek",
            "Aktif",
        ),
    ]
    assert collect_sorted(
        release.read(DISCARD_LOG),
        "discard_id",
        "ingest_seq",
        "customer_id",
        "discard_reason",
    ) == [
        (1, 8, None, "Müşteri ID bulunamadı (NULL)"),
        (2, 9, "5", "Ad Soyad alanı boş (NULL)"),
        (3, 10, "six", "invalid_id"),
        (4, 2, "001", DUPLICATE_REASON),
        (5, 4, " 2", DUPLICATE_REASON),
        (6, 5, "3", DUPLICATE_REASON),
        (7, 7, "4", "email_conflict"),
    ]
    assert collect_sorted(
        preview_merge(staged(SECOND_BATCH + FIRST_BATCH[2:3]), CUSTOMERS.read(release))
    ) == [
        (0, 12, "email_conflict", None),
        (1, 11, "update", "email,birth_date,registered_on,gender"),
        (2, 3, "unchanged", None),
        (7, 13, "insert", None),
    ]


def test_deduplication_ranks_by_email_then_phone_then_recency(staged):
    duplicates_df = find_duplicate_records(staged(FIRST_BATCH))
    assert collect_sorted(
        duplicates_df, "ingest_seq", "kept_ingest_seq", "lost_on"
    ) == [
        (2, 1, "email"),
        (4, 3, "phone"),
        (5, 6, "arrival"),
    ]


def test_interrupted_load_resumes_at_uncommitted_batch(staged, store):
    with stopped_at_publish(3):
        load_customers(staged(ALL_BATCHES), store, NOW)
    assert (
        CUSTOMERS.read(store.latest()).count(),
        store.read(DISCARD_LOG).count(),
    ) == (3, 7)

    release = load_customers(staged(ALL_BATCHES), store, NOW)
    assert collect_sorted(batch_counts(release)) == EXPECTED_BATCH_COUNTS
    assert collect_sorted(CUSTOMERS.read(release), "customer_id", "email")[:2] == [
        (0, "ada@x.org"),
        (1, "new@x.org"),
    ]
    assert collect_sorted(release.read(DISCARD_LOG), "discard_id", "ingest_seq")[
        6:
    ] == [(7, 7), (8, 14), (9, 12)]
    assert load_customers(staged(ALL_BATCHES), store, NOW).number == release.number


def test_late_rows_for_loaded_batch_raise_error(staged, store):
    rejects_only_release = load_customers(staged(FIRST_BATCH[-3:]), store, NOW)
    assert collect_sorted(batch_counts(rejects_only_release)) == [
        (1, 3, 3, 0, 0, 0, 0, 0)
    ]
    with pytest.raises(
        ChangedBatchError, match="batch 1 was loaded with 3 rows but now has 10"
    ):
        load_customers(staged(FIRST_BATCH), store, NOW)


def test_only_identical_batch_replay_is_skipped(staged, store):
    old_row = (1, 1, "1", "Old")
    new_row = (2, 2, "1", "New")
    other_row = (3, 2, "2", "Other")
    release = load_customers(staged([new_row, (4, 4, "4", "Later")]), store, NOW)
    files = list_parquet_files(store.root)
    with pytest.raises(
        ChangedBatchError,
        match="batch 2 was loaded with 1 rows but now has as many others",
    ):
        load_customers(staged([other_row]), store, NOW)
    for late_row in (old_row, (5, 3, "1", "Between")):
        with pytest.raises(LateBatchError, match=f"batch {late_row[1]} comes too late"):
            load_customers(
                staged([late_row, new_row, (6, 5, "5", "Pending")]), store, NOW
            )
    assert (
        load_customers(staged([new_row]), store, NOW).number == release.number
        and list_parquet_files(store.root) == files
    )
    assert collect_sorted(CUSTOMERS.read(store.latest()), "full_name") == [
        ("Later",),
        ("New",),
    ]


def test_stream_fails_when_batch_arrives_in_equal_halves(spark, store, tmp_path):
    def ingest(rows):
        data_dir = write_tables(tmp_path / "data", {"customer_staging": rows})
        start_customer_load_stream(
            stream_table(spark, data_dir, "customer_staging"), store
        ).awaitTermination()

    ingest(FIRST_BATCH[:2])
    with pytest.raises(Exception, match="as many others"):
        ingest(FIRST_BATCH[2:4])


def test_email_freed_by_uncompacted_batch_can_be_reused(staged, store, monkeypatch):
    monkeypatch.setattr(load, "CUSTOMERS", replace(CUSTOMERS, recent_share=100))
    release = load_customers(staged(ALL_BATCHES), store, NOW)
    assert (
        len(release.paths(CUSTOMERS.recent_name)) == 2
        and collect_sorted(batch_counts(release)) == EXPECTED_BATCH_COUNTS
    )


@pytest.mark.parametrize(
    "stop", [2, 3, 4], ids=["before_the_load", "before_the_reports", "before_retiring"]
)
def test_loaded_batches_are_retired_and_not_reprofiled(staged, store, stop):
    staging = store.child("staging")
    stage_rows(staging, staged(FIRST_BATCH))
    with stopped_at_publish(stop):
        load_and_clear_staging(staging, store, NOW)
    assert staging.read(STAGING_TABLE).count() == 10

    stage_rows(staging, staged(SECOND_BATCH))
    reports = load_and_clear_staging(staging, store, NOW)
    assert collect_sorted(reports.read("profile_before"), "total_rows") == [
        (4 if stop == 4 else 14,)
    ]
    assert collect_sorted(reports.read("batch_counts")) == EXPECTED_BATCH_COUNTS[:2]
    assert collect_sorted(reports.read("discard_listing"), "discard_id") == [
        (discard_id,) for discard_id in range(1, 10)
    ]
    assert collect_sorted(
        staging.read(RETIRED_BATCHES_TABLE), "batch_no", "row_count"
    ) == [(1, 10), (2, 4)]
    assert stage_rows(staging, staged(FIRST_BATCH)).read(STAGING_TABLE).isEmpty()
    with pytest.raises(ChangedBatchError):
        stage_rows(staging, staged(SECOND_BATCH[1:]))
    with pytest.raises(LateBatchError):
        stage_rows(staging, staged([(99, 0, "1", "Late")]))


def test_constraint_violation_publishes_no_rows(staged, store):
    with pytest.raises(ConstraintError, match="gender:allowed_values"):
        load_customers(
            staged(FIRST_BATCH), store, NOW, rules=CleansingRules(default_gender="?")
        )
    assert (
        CUSTOMERS.read(store.latest()).count(),
        store.read(DISCARD_LOG).count(),
    ) == (0, 0)


def test_job_writes_reports_idempotently(staged, store):
    for _ in range(2):
        reports = run_customer_job(staged(FIRST_BATCH), store, NOW)
        assert collect_sorted(reports.read("batch_counts")) == EXPECTED_BATCH_COUNTS[:1]
    assert {("total_rows", 10, 3), ("bad_emails", 7, 0)} < set(
        collect_sorted(reports.read("before_and_after"))
    )
    assert collect_sorted(reports.read("discard_listing"))[2] == (
        3,
        "six",
        "A Name That Is ",
        "invalid_id",
    )
    assert collect_sorted(
        reports.read("latest_discards"), "discard_id", "discarded_at"
    ) == [(n, "09:30:00") for n in (5, 6, 7)]
    assert collect_sorted(reports.read("first_customers"), "customer_id") == [
        (1,),
        (2,),
        (3,),
    ]


def extract_contact_keys(row):
    if re.fullmatch(
        r"[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}", row["email"] or ""
    ):
        yield row["email"].lower()
    digits = re.sub("[^0-9]", "", row["phone"] or "")
    if len(digits) >= 10 and digits[:-10] in ("", "0", "90") and int(digits[-10:]):
        yield digits[-10:]


def test_linked_groups_match_brute_force_connected_components(spark, data_dir):
    components = {}
    for row in read_input_rows(data_dir, "customer_staging"):
        id_text = (row["customer_id"] or "").strip(" ")
        if (
            re.fullmatch("[+-]?[0-9]+", id_text)
            and -(2**63) <= int(id_text) < 2**63
            and (row["full_name"] or "").strip(" ")
        ):
            merged = set().union(
                *[
                    components.get(node, {node})
                    for node in (int(id_text), *extract_contact_keys(row))
                ]
            )
            components |= dict.fromkeys(merged, merged)
    customer_ids = {node for node in components if isinstance(node, int)}
    group_ids = {
        customer_id: min(components[customer_id] & customer_ids)
        for customer_id in customer_ids
    }
    group_sizes = Counter(group_ids.values())
    expected = sorted(
        (customer_id, group_id, group_sizes[group_id])
        for customer_id, group_id in group_ids.items()
    )
    assert collect_sorted(customer_linked_groups(spark, data_dir)) == expected
