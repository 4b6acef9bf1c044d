"""Test backups, restores and point-in-time recovery, including failure scenarios."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.changelog import (
    build_row_versions,
    compute_state_as_of,
    versions_as_of,
)
from tablewarden.operators.fingerprints import VerificationError
from tablewarden.plans.backups.history import ALERTS_TABLE
from tablewarden.plans.backups.retention import RETENTION_LOG_TABLE
from tablewarden.plans.library.database import (
    PRIMARY_KEYS,
    union_tables,
    delete_with_loans,
    load_library,
    read_changes,
    read_library,
)
from tablewarden.plans.library.extracts import (
    extract_above_high_water_marks,
    write_added_rows_script,
)
from tablewarden.plans.library.queries import library_backup_compression
from tablewarden.plans.library.recovery import (
    apply_insert_script,
    recover_in_stages,
    recover_to_time,
    restore,
    verify_backups,
    verify_copies,
)
from tablewarden.plans.library.scheduled import BackupJob
from tablewarden.sources.scripts import write_script
from tablewarden.sources.tables import SCHEMAS
from tablewarden.sources.vault import DIFF, FULL, MissingBackupError, BackupStore
from tests.odd_tables import MICROSECOND
from tests.support import (
    list_parquet_files,
    read_input_rows,
    collect_sorted,
    stopped_at_publish,
    table,
)

NIGHT = datetime(2026, 6, 4, 2)
NOON = datetime(2026, 6, 4, 12)
ACCIDENT = datetime(2026, 6, 4, 18)
BASE_TABLES = {
    "students": [(1, "Ada", "Maps"), (2, "Kai", "")],
    "books": [(1, "it's", "A"), (20, "NULL", "B")],
    "loans": [(1, 1, 20, date(2026, 1, 1)), (2, None, 99, date(2026, 1, 2))],
}
TABLES_AT_NOON = {
    **BASE_TABLES,
    "books": [(1, "retitled", "A"), (10, "fills\na \\ gap", "C"), (20, "NULL", "B")],
}
TABLES_BEFORE_INCIDENT = {**TABLES_AT_NOON, "students": BASE_TABLES["students"][:1]}


def make_change(seq, commit_ts, name, op, *values):
    return {
        "change_seq": seq,
        "commit_ts": commit_ts,
        "table_name": name,
        "op": op,
    } | dict(zip(SCHEMAS[name].names, values))


CHANGES = [
    make_change(1, NOON - MICROSECOND, "books", "INSERT", *TABLES_AT_NOON["books"][1]),
    make_change(2, NOON, "books", "UPDATE", *TABLES_AT_NOON["books"][0]),
    make_change(3, ACCIDENT - MICROSECOND, "students", "DELETE", 2),
    make_change(4, ACCIDENT, "books", "DROP"),
]


@pytest.fixture
def library(spark):
    return lambda rows_by_table: {
        name: table(spark, name, rows).coalesce(1)
        for name, rows in rows_by_table.items()
    }


@pytest.fixture
def changes(spark):
    return table(spark, "library_changes", CHANGES)


@pytest.fixture
def vault(store, library):
    backup_store = BackupStore(store.child("vault"))
    backup_store.take_full(library(BASE_TABLES), PRIMARY_KEYS, NIGHT)
    return backup_store


def collect_snapshot_tables(release):
    return {name: collect_sorted(df) for name, df in release.read_all().items()}


def replay_changes_sequentially(data_dir, as_of):
    """Return each library table's rows at `as_of` by applying the changes one at a time."""
    state = {
        name: {row[key]: row for row in read_input_rows(data_dir, name)}
        for name, key in PRIMARY_KEYS.items()
    }
    for row in sorted(
        read_input_rows(data_dir, "library_changes"),
        key=lambda row: (row["commit_ts"], row["change_seq"]),
    ):
        name = row["table_name"]
        if row["commit_ts"] > as_of or name not in PRIMARY_KEYS:
            continue
        if row["op"] == "DROP":
            state[name] = {}
        elif row["op"] == "DELETE":
            state[name].pop(row[PRIMARY_KEYS[name]], None)
        elif row["op"] in ("INSERT", "UPDATE") and row[PRIMARY_KEYS[name]] is not None:
            state[name][row[PRIMARY_KEYS[name]]] = row
    return {name: list(rows.values()) for name, rows in state.items()}


def test_as_of_state_and_row_versions_match_sequential_replay(spark, odd_dir, library):
    base_tables = read_library(spark, odd_dir)
    changelog_df = read_changes(spark, odd_dir)
    versions = build_row_versions(base_tables, changelog_df, PRIMARY_KEYS)
    for as_of in (
        datetime(2020, 1, 1),
        ACCIDENT - MICROSECOND,
        ACCIDENT,
        datetime(2030, 1, 1),
    ):
        expected = collect_sorted(
            union_tables(library(replay_changes_sequentially(odd_dir, as_of)))
        )
        assert (
            collect_sorted(
                union_tables(
                    compute_state_as_of(base_tables, changelog_df, PRIMARY_KEYS, as_of)
                )
            )
            == expected
        )
        assert (
            collect_sorted(
                union_tables(
                    {name: versions_as_of(df, as_of) for name, df in versions.items()}
                )
            )
            == expected
        )


def test_recovery_can_stop_one_microsecond_before_table_drop(library, changes, store):
    base_tables = library(BASE_TABLES)
    assert (
        collect_snapshot_tables(
            recover_to_time(
                base_tables, changes, PRIMARY_KEYS, ACCIDENT - MICROSECOND, store
            )
        )
        == TABLES_BEFORE_INCIDENT
    )
    assert collect_snapshot_tables(
        recover_to_time(base_tables, changes, PRIMARY_KEYS, ACCIDENT, store)
    ) == TABLES_BEFORE_INCIDENT | {"books": []}


def test_recovery_writes_nothing_without_base_backup_or_target_time(
    library, changes, store, tmp_path
):
    with pytest.raises(ValueError, match="target time"):
        recover_to_time(library(BASE_TABLES), changes, PRIMARY_KEYS, None, store)
    with pytest.raises(MissingBackupError, match="loans"):
        recover_to_time(
            library({"books": [], "students": []}), changes, PRIMARY_KEYS, NOON, store
        )
    with pytest.raises(MissingBackupError):
        restore(BackupStore(store.child("empty")), store)
    assert not list(tmp_path.iterdir())


def test_interrupted_backup_is_ignored_and_earlier_backups_are_retained(vault, library):
    with stopped_at_publish():
        vault.take_full(library(TABLES_AT_NOON), PRIMARY_KEYS, NOON)
    assert [backup.taken_at for backup in vault.backups()] == [NIGHT]
    manifest_df = (
        vault.take_full(library(TABLES_AT_NOON), PRIMARY_KEYS, NOON)
        .manifest()
        .filter("size_bytes > 0")
    )
    table_stats = collect_sorted(manifest_df, "table_name", "row_count", "max_id")
    assert table_stats == [("books", 3, 20), ("loans", 2, 2), ("students", 2, 2)]
    assert (
        collect_snapshot_tables(vault.restore_chain(NOON - MICROSECOND)[0].release)
        == BASE_TABLES
    )


def test_restore_chain_uses_latest_full_backup_and_matching_differential(spark, store):
    vault = BackupStore(store)
    tables = {"numbers": spark.range(0, 3, 1, 1)}
    for hour, backup_type in enumerate([FULL, DIFF, DIFF, FULL, DIFF]):
        now = NIGHT + timedelta(hours=hour)
        if backup_type == FULL:
            vault.take_full(tables, {"numbers": "id"}, now)
        else:
            vault.take_differential(tables, now)
    chains = [
        vault.restore_chain(NIGHT + timedelta(hours=hour))
        for hour in (0, 1, 2.9, 3, 99)
    ]
    backup_numbers = [
        (full.number, differential and differential.number)
        for full, differential in chains
    ]
    assert backup_numbers == [(1, None), (1, 2), (1, 3), (4, None), (4, 5)]
    assert [
        backup.number for backup in vault.backups(since=NIGHT + timedelta(hours=3))
    ] == [4, 5]
    with pytest.raises(MissingBackupError, match="taken by"):
        vault.restore_chain(NIGHT - MICROSECOND)


def test_unrestorable_backup_is_rejected(vault, library):
    tables = library(BASE_TABLES)
    with pytest.raises(ValueError, match="later than"):
        vault.take_full(tables, PRIMARY_KEYS, NIGHT - MICROSECOND)
    with pytest.raises(ValueError, match="full backup holds"):
        vault.take_differential({"books": tables["books"]}, NOON)
    with pytest.raises(ValueError, match="schema"):
        vault.take_differential(
            tables | {"books": tables["books"].drop("author")}, NOON
        )


def test_restore_rejects_backup_store_as_target(vault):
    with pytest.raises(ValueError, match="is a vault"):
        restore(vault, vault.store)


def test_restore_replaces_all_or_only_selected_tables(spark, vault, library, store):
    differential = vault.take_differential(library(TABLES_AT_NOON), NOON)
    assert vault.restore_chain()[0].release.folder in differential.path
    target = store.child("live")
    target.publish_table("stray", spark.range(1))
    assert collect_snapshot_tables(restore(vault, target, tables=["books"])) == {
        "stray": [(0,)],
        "books": TABLES_AT_NOON["books"],
    }
    restored = restore(vault, target, full_only=True)
    assert collect_snapshot_tables(restored) == BASE_TABLES
    mismatches_df = verify_copies(library(TABLES_AT_NOON), {"old": restored}).filter(
        "NOT verified"
    )
    assert collect_sorted(
        mismatches_df, "table_name", "missing_rows", "extra_rows"
    ) == [("books", 2, 1)]


def test_backup_with_missing_file_fails_verification_and_restore(vault, library, store):
    vault.take_differential(library(TABLES_AT_NOON), NOON)
    list_parquet_files(*vault.backups()[0].release.paths("books"))[0].unlink()
    failures = collect_sorted(
        verify_backups(vault).filter("verdict != 'sound'"),
        "backup_type",
        "table_name",
        "verdict",
    )
    assert failures == [(DIFF, "books", "unreadable"), (FULL, "books", "unreadable")]
    with pytest.raises(MissingBackupError, match="incomplete"):
        restore(vault, store.child("live"))
    assert not list_parquet_files(store.child("live").root)


def test_verify_backups_detects_corrupt_file_with_unchanged_size(vault):
    # Simulate corruption by overwriting the file with zeros.
    [file] = list_parquet_files(*vault.backups()[0].release.paths("loans"))
    file.write_bytes(bytes(file.stat().st_size))
    verdicts = collect_sorted(verify_backups(vault), "table_name", "verdict")
    assert verdicts == [
        ("books", "sound"),
        ("loans", "unreadable"),
        ("students", "sound"),
    ]


def test_restore_with_manifest_mismatch_is_not_published(spark, vault, store):
    tampered_draft = vault.store.draft()
    tampered_draft.notes["restores_to"]["loans"]["checksum"] += 1
    tampered_draft.publish()
    target = store.child("live")
    target.publish_table("loans", spark.range(1))
    with pytest.raises(VerificationError, match="loans"):
        restore(vault, target)
    assert collect_snapshot_tables(target.latest()) == {"loans": [(0,)]}
    assert collect_sorted(
        verify_backups(vault).filter("verdict != 'sound'"), "backup_no", "verdict"
    ) == [(2, "altered")]


def test_staged_recovery_ignores_later_backups_and_can_retry_after_interruption(
    vault, library, changes, store
):
    vault.take_differential(library(TABLES_AT_NOON), NOON)
    vault.take_full(
        library(TABLES_BEFORE_INCIDENT | {"books": []}), PRIMARY_KEYS, ACCIDENT
    )
    target = store.child("live")
    with stopped_at_publish():
        recover_in_stages(vault, changes, ACCIDENT - MICROSECOND, target)
    assert target.latest().number == 0
    stages_df = recover_in_stages(vault, changes, ACCIDENT - MICROSECOND, target)
    assert collect_sorted(stages_df.groupBy("stage").sum("row_count")) == [
        ("differential", 7),
        ("full", 6),
        ("log", 6),
    ]
    assert collect_snapshot_tables(target.latest()) == TABLES_BEFORE_INCIDENT


def test_insert_script_adds_rows_below_high_water_mark_but_skips_updates(
    vault, library, store, tmp_path
):
    script_path = str(tmp_path / "script")
    target = store.child("live")
    write_added_rows_script(
        library(TABLES_AT_NOON), library(BASE_TABLES), PRIMARY_KEYS, script_path
    )
    restore(vault, target)
    for _ in range(2):
        assert collect_sorted(
            apply_insert_script(script_path, target, PRIMARY_KEYS).read("books")
        ) == [BASE_TABLES["books"][0], *TABLES_AT_NOON["books"][1:]]
    extract = extract_above_high_water_marks(
        library(TABLES_AT_NOON),
        library(BASE_TABLES | {"loans": []}),
        PRIMARY_KEYS,
        store.child("extract"),
    )
    assert extract.notes["marks"] == {"students": 2, "books": 20, "loans": None}
    assert collect_snapshot_tables(extract) == {
        "students": [],
        "books": [],
        "loans": BASE_TABLES["loans"],
    }


def test_compression_report_matches_backup_and_script_sizes_on_disk(
    spark, data_dir, store, tmp_path
):
    write_script(read_library(spark, data_dir), PRIMARY_KEYS, str(tmp_path / "script"))
    report = collect_sorted(
        library_backup_compression(spark, data_dir, output=store.root)
    )
    assert [row[:2] for row in report] == [
        (name, len(read_input_rows(data_dir, name))) for name in sorted(PRIMARY_KEYS)
    ]
    for name, _, backup_bytes, script_bytes, savings_pct in report:
        assert backup_bytes == sum(
            file.stat().st_size
            for file in list_parquet_files(*store.latest().paths(name))
        )
        assert script_bytes == sum(
            file.stat().st_size
            for file in tmp_path.glob(f"script/*/*_{name}/part-*.txt")
        )
        if script_bytes:
            assert float(savings_pct) == pytest.approx(
                100 - 100 * backup_bytes / script_bytes, abs=0.05
            )
        else:
            assert savings_pct is None


def test_load_rejects_loans_of_rejected_parents_and_overwrites_tables(library, store):
    source_tables = library(
        BASE_TABLES
        | {
            "students": [
                (1, "x" * 101, "Maps"),
                (2, "Kai", ""),
                (3, "Twin", ""),
                (3, "Twin", ""),
            ]
        }
    )
    load_library(library(BASE_TABLES), store)
    release = load_library(source_tables, store)
    assert (
        collect_sorted(release.read("students")),
        collect_sorted(release.read("loans")),
    ) == ([(2, "Kai", "")], [])
    student_reasons = collect_sorted(release.read("students_rejected"), "reasons")
    assert student_reasons == [("full_name:max_length",), *[("student_id:unique",)] * 2]
    assert collect_sorted(release.read("loans_rejected"), "reasons") == [
        ("book_id:foreign_key",),
        ("student_id:foreign_key",),
    ]


def test_deleting_all_books_cascades_to_loans_but_not_students(library, store):
    remaining = collect_snapshot_tables(
        delete_with_loans(library(BASE_TABLES), {"books": F.lit(True)}, store)
    )
    assert remaining.pop("deleted_rows") == [
        ("books", 1, "direct"),
        ("books", 20, "direct"),
        ("loans", 1, "book"),
    ]
    assert remaining == {
        "students": BASE_TABLES["students"],
        "books": [],
        "loans": BASE_TABLES["loans"][1:],
    }


def test_backup_job_records_each_run_once_and_retains_latest_full_backup(
    library, store
):
    def read_books():
        return library({"books": BASE_TABLES["books"]})

    def raise_connection_error():
        raise OSError("can't connect")

    job = BackupJob(store, "library", {"books": "book_id"})
    four_days = timedelta(days=4)
    with pytest.raises(ValueError, match="LOG"):
        job.run("LOG", read_books, NIGHT)
    assert not job.run(FULL, raise_connection_error, NIGHT - MICROSECOND)
    with stopped_at_publish(2):
        job.run(FULL, read_books, NIGHT)
    schedule = [
        (FULL, NIGHT),
        (FULL, NIGHT),
        (DIFF, NIGHT + four_days),
        (FULL, NOON + four_days),
    ]
    assert all(job.run(backup_type, read_books, now) for backup_type, now in schedule)

    assert collect_sorted(
        job.history(), "backup_id", "status", "rows_written", "expired_by"
    ) == [
        (1, "FAILED", None, None),
        (2, "SUCCESS", 2, 4),
        (3, "SUCCESS", 0, None),
        (4, "SUCCESS", 2, None),
    ]
    assert len(job.vault.backups()) == 3
    assert collect_sorted(job.audit.read(ALERTS_TABLE), "run_id", "error_message") == [
        (1, 'OSError: can"t connect')
    ]
    purged_df = job.audit.read(RETENTION_LOG_TABLE).filter("file_size_kb > 0")
    assert collect_sorted(purged_df, "deleted_file_path") == [
        (job.vault.backups()[0].path,)
    ]
