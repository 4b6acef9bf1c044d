"""Tests for table publishing, merged tables, file ingestion, SQL scripts and temporary storage."""

from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tablewarden.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    temporary_table,
)
from tablewarden.runtime.session import run_concurrently
from tablewarden.runtime.session import settings
from tablewarden.sources import merged
from tablewarden.sources.landing import (
    FILE_FORMATS,
    STAGING_TABLE,
    land_files,
    land_unnumbered_files,
    write_landing_files,
)
from tablewarden.sources.logs import append_with_sequential_ids, append_new_rows
from tablewarden.sources.scripts import (
    parse_insert_statements,
    read_statements,
    write_script,
)
from tablewarden.sources.tables import SCHEMAS
from tests.odd_tables import TEXTS
from tests.support import (
    list_parquet_files,
    frame,
    collect_sorted,
    stopped_at_publish,
    table,
)


def test_publish_is_atomic_and_earlier_releases_stay_readable(spark, store):
    store.publish_table("a", spark.range(1))
    draft = store.draft()
    draft.write_all({"a": spark.range(2), "b": spark.range(3)})
    assert {name: df.count() for name, df in store.latest().read_all().items()} == {
        "a": 1
    }
    draft.publish(note="ğ")
    assert {name: df.count() for name, df in store.latest().read_all().items()} == {
        "a": 2,
        "b": 3,
    }
    assert (store.latest().notes, store.release(1).read("a").count()) == (
        {"note": "ğ"},
        1,
    )


def test_concurrent_publish_fails_for_second_writer(store):
    first, second = store.draft(), store.draft()
    first.publish(winner="first")
    with pytest.raises(FileExistsError):
        second.publish(winner="second")
    assert store.latest().notes == {"winner": "first"}


def test_latest_returns_most_recent_release(store):
    for release_number in range(1, 20):
        store.draft().publish()
        assert store.latest().number == release_number


def test_table_create_append_query_truncate_and_drop(spark, store):
    store.declare("numbers", spark.range(0).schema)
    draft = store.draft()
    draft.append("numbers", spark.range(3))
    with pytest.raises(ValueError, match="holds"):
        draft.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
    draft.publish().register_views("stored_")
    assert collect_sorted(spark.sql("SELECT sum(id) FROM stored_numbers")) == [(3,)]

    draft = store.draft()
    draft.truncate("numbers")
    assert collect_sorted(draft.read("numbers"), "id") == []
    draft.drop("numbers")
    with pytest.raises(LookupError):
        draft.publish().read("numbers")


def test_log_appends_continue_id_sequence_and_skip_existing_keys(spark, store):
    for start in (0, 2):
        draft = store.draft()
        append_with_sequential_ids(
            draft, "numbered", spark.range(start, start + 3), "n", ["id"]
        )
        append_new_rows(draft, "once", spark.range(start, start + 3), ["id"])
        draft.publish()
    assert collect_sorted(store.read("numbered")) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 3),
        (6, 4),
    ]
    assert collect_sorted(store.read("once")) == collect_sorted(spark.range(5))


def test_append_compacts_small_folders_without_rewriting_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tablewarden.sources.store.MAX_FOLDERS", 4)
    for start, end in pairwise([0, *range(5000, 5008)]):
        draft = store.draft()
        assert draft.append("log", spark.range(start, end, 1, 1)).count() == end - start
        release = draft.publish()
    assert collect_sorted(release.read("log")) == collect_sorted(spark.range(5007))
    assert len(release.paths("log")) == 4 and store.release(1).paths("log")[
        0
    ] in release.paths("log")
    assert release.tables["log"].size_bytes == sum(
        file.stat().st_size for file in list_parquet_files(*release.paths("log"))
    )


def test_small_batches_are_merged_without_rewriting_the_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_RECENT_FOLDERS", 2)
    totals = merged.MergedTable("totals", ["id"])
    expected = {}
    base_paths = []
    for batch, ids in enumerate(
        [
            range(20_000),
            range(3),
            range(2, 4),
            range(19_999, 20_002),
            range(1),
            range(9_000),
        ]
    ):
        draft = store.draft()
        totals.merge(
            draft,
            spark.range(ids.start, ids.stop, 1, 1).selectExpr(
                "id", f"{batch} AS batch"
            ),
        )
        expected |= dict.fromkeys(ids, batch)
        release = draft.publish()
        assert collect_sorted(totals.read(release)) == sorted(expected.items())
        base_paths.append(release.paths(totals.settled_name))
    assert base_paths[0] == base_paths[4] != base_paths[5]
    with pytest.raises(LookupError, match="totals_settled"):
        store.read("totals")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_land_files_preserves_values_and_is_idempotent(
    spark, store, tmp_path, file_format
):
    values = [None, "007", " 7 ", "\t", "<a>&amp;</a>", '"', '""', ",", "ığüşİ", *TEXTS]
    staging_df = table(
        spark,
        "customer_staging",
        [(seq, 1, *[value] * 8) for seq, value in enumerate(values)],
    )
    write_landing_files(staging_df, str(tmp_path / "files"), file_format)
    for _ in range(2):
        release = land_files(
            store, str(tmp_path / "files"), file_format, staging_df.schema
        )
        assert collect_sorted(release.read(STAGING_TABLE)) == collect_sorted(staging_df)


def test_unnumbered_files_are_ingested_in_order_as_next_batch(
    spark, store, tmp_path, as_if_large
):
    def write_and_ingest(ids_by_file):
        for name, ids in ids_by_file.items():
            (tmp_path / "inbox" / name).write_text(
                "".join(f'{{"customer_id": "{id_}"}}\n' for id_ in ids)
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            return land_unnumbered_files(
                store, str(tmp_path / "inbox"), "json", SCHEMAS["customer_staging"]
            )

    (tmp_path / "inbox").mkdir()
    write_and_ingest({"c.json": range(41, 61), "b [first].json": range(1, 41)})
    release = write_and_ingest({"a.json": range(61, 64)})
    expected = [(seq, 1 if seq < 61 else 2, str(seq)) for seq in range(1, 64)]
    assert (
        collect_sorted(
            release.read(STAGING_TABLE), "ingest_seq", "batch_no", "customer_id"
        )
        == expected
    )
    assert write_and_ingest({}).number == release.number


# The invalid input files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "error"),
    [
        ('{"ingest_seq": 1, "batch_no":', "MALFORMED_RECORD"),
        ('{"customer_id": "7"}', "batch_no:not_null"),
        ('{"ingest_seq": 1, "batch_no": 1}\n' * 2, "arrival:unique"),
    ],
)
def test_malformed_unnumbered_or_duplicate_record_aborts_ingestion(
    store, tmp_path, content, error
):
    (tmp_path / "delivery.json").write_text(content)
    with pytest.raises(Exception, match=error):
        land_files(
            store, str(tmp_path / "delivery.json"), "json", SCHEMAS["customer_staging"]
        )
    assert store.latest().number == 0


def test_script_round_trips_across_file_splits(spark, tmp_path):
    tables = {
        "books": table(
            spark,
            "books",
            [(-key, title, title) for key, title in enumerate([None, *TEXTS])],
        ).coalesce(1),
        "loans": table(spark, "loans", [(1, None, 2**40, date(2026, 1, 2))]),
    }
    keys = {"books": "book_id", "loans": "loan_id"}
    path = str(tmp_path / "script")
    write_script(tables, keys, path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        statements = read_statements(spark, path)
        assert list(statements) == ["books", "loans"]
        for name, df in tables.items():
            assert collect_sorted(
                parse_insert_statements(statements[name], name, df.schema, keys[name]),
                *df.columns,
            ) == collect_sorted(df)
    assert statements["loans"].first()[0] == (
        "INSERT INTO loans (loan_id, student_id, book_id, borrowed_on) VALUES (1, NULL, 1099511627776, '2026-01-02')"
        " ON CONFLICT (loan_id) DO NOTHING;"
    )


def test_script_can_be_overwritten_after_interrupted_or_successful_write(
    spark, tmp_path
):
    def write_books_script(book_id):
        write_script(
            {"books": table(spark, "books", [(book_id,)])},
            {"books": "book_id"},
            str(tmp_path),
        )

    write_books_script(1)
    with stopped_at_publish():
        write_books_script(2)
    assert "VALUES (1," in read_statements(spark, str(tmp_path))["books"].first()[0]
    write_books_script(3)
    [(statement,)] = read_statements(spark, str(tmp_path))["books"].collect()
    assert "VALUES (3," in statement


def test_incomplete_script_or_non_insert_statement_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_statements(spark, str(tmp_path))
    non_insert_df = frame(spark, "statement_text string", [("DELETE FROM books;",)])
    with pytest.raises(Exception, match="not an insert statement"):
        parse_insert_statements(
            non_insert_df, "books", SCHEMAS["books"], "book_id"
        ).collect()


def test_temporary_table_is_written_to_shared_folder_and_removed_on_exit(spark):
    with temporary_table(spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert (df.count(), folder.parent) == (
            3,
            Path(urlparse(get_shared_folder(spark)).path),
        )
    assert folder.parent.exists() and not folder.exists()


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
