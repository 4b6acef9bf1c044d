"""Test verification of stored backups that are either valid or have one known defect. All rows are synthetic."""

import hashlib
from datetime import datetime
from decimal import Decimal

from tablewarden.plans.library.rehearsal import verify_stored_backups
from tests.support import collect_sorted, table

NIGHT = datetime(2026, 6, 5, 2)
BEFORE = {1: "kept", 2: "old", 3: "gone"}
AFTER = {1: "kept", 2: "new", 4: "added"}
CHANGES = [(2, "new", "update"), (3, None, "delete"), (4, "added", "insert")]


def manifest(titles):
    serialized_rows = [
        f"1:{book_id}{len(title)}:{title}N" for book_id, title in titles.items()
    ]
    digest = sum(
        int(hashlib.md5(row.encode()).hexdigest()[:15], 16) for row in serialized_rows
    )
    return [
        ("books", len(titles), Decimal(digest)),
        ("students", 0, Decimal(0)),
        ("loans", 0, Decimal(0)),
    ]


def make_book_rows(titles):
    return [(book_id, title, None) for book_id, title in titles.items()]


def test_verify_stored_backups_classifies_each_defect(spark, as_if_large):
    full = {"backup_type": "FULL", "manifest": manifest(BEFORE)}
    differential = {
        "backup_type": "DIFF",
        "manifest": manifest(AFTER),
        "base_backup_id": 0,
    }
    cases = [
        (full, make_book_rows(BEFORE), (3, "sound", True)),
        (full, make_book_rows(BEFORE | {1: "changed"}), (3, "altered", False)),
        (
            full,
            make_book_rows(BEFORE) + make_book_rows({2: "old"}),
            (4, "altered", False),
        ),
        (
            full | {"finished_at": None},
            make_book_rows(BEFORE),
            (3, "unfinished", False),
        ),
        (full, make_book_rows(BEFORE | {2: "gone", 3: "old"}), (3, "altered", False)),
        (full, [], (0, "altered", False)),
        (full | {"manifest": None}, make_book_rows(BEFORE), (3, "unverifiable", False)),
        (
            full | {"manifest": [("books", 2, None)]},
            make_book_rows(BEFORE),
            (3, "altered", False),
        ),
        (
            full | {"manifest": manifest(BEFORE)[:2]},
            make_book_rows(BEFORE),
            (3, "sound", False),
        ),
        (differential, CHANGES, (3, "sound", True)),
        (differential | {"manifest": manifest(BEFORE)}, [], (3, "sound", True)),
        (differential, CHANGES[:2], (2, "altered", False)),
        (differential | {"base_backup_id": 1}, CHANGES, (3, "altered", False)),
        (differential | {"base_backup_id": 2}, CHANGES, (3, "sound", True)),
        (differential | {"base_backup_id": 3}, CHANGES, (2, "no_base", False)),
        (differential | {"base_backup_id": None}, CHANGES, (2, "no_base", False)),
        (differential | {"branch_name": "other"}, CHANGES, (2, "no_base", False)),
    ]
    defaults = {"branch_name": "main", "taken_at": NIGHT, "finished_at": NIGHT}
    catalog = [
        {**defaults, **entry, "backup_id": backup_id}
        for backup_id, (entry, _, _) in enumerate(cases)
    ]
    rows = [
        {
            "backup_id": backup_id,
            "table_name": "books",
            "row_id": book_id,
            "title": title,
            "change_kind": change_kind,
        }
        for backup_id, (_, stored_rows, _) in enumerate([*cases, cases[0]])
        for book_id, title, change_kind in stored_rows
    ]
    report_df = verify_stored_backups(
        table(spark, "stored_backups", catalog),
        table(spark, "stored_backup_rows", rows),
    )
    actual = collect_sorted(
        report_df.filter("table_name = 'books'"),
        "backup_id",
        "restored_rows",
        "verdict",
        "restorable",
    )
    assert actual == [
        (backup_id, *expected) for backup_id, (_, _, expected) in enumerate(cases)
    ]
