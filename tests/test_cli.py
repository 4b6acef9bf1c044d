"""End-to-end tests for command-line workflows."""

from pathlib import Path

import pytest

from tablewarden.cli import QUERY_MODULES, build_parser, discover_entry_points, main
from tablewarden.plans import operations
from tablewarden.sources.tables import SCHEMAS
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_every_job_is_listed_in_help_and_docs():
    help_text = build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name in discover_entry_points(operations, *QUERY_MODULES):
        assert name in help_text and f"`{name}`" in job_docs


def test_passes_options_to_job_and_saves_result(spark, run, odd_dir, tmp_path):
    run(
        "backup_restore_chains",
        odd_dir,
        "--targets",
        "2026-05-20",
        "2026-05-21T10:00",
        "--save",
        tmp_path / "chains",
    )
    assert (
        len(
            set(
                collect_sorted(
                    spark.read.parquet(str(tmp_path / "chains")), "target_time"
                )
            )
        )
        == 2
    )
    assert "purge" not in run("backup_retention_plan", odd_dir, "--keep", "400d")
    with pytest.raises(SystemExit):
        run("backup_retention_plan", odd_dir, "--keep", "soon")


def test_lands_loads_and_compacts_customer_csv(run, tmp_path):
    # Synthetic customer data.
    lines = [
        ",".join(SCHEMAS["customer_staging"].names[2:]),
        "007,ada vel,,,,,k,",
        ",No Id,,,,,,",
    ]
    (tmp_path / "day1.csv").write_text("\r\n".join(lines) + "\r\n")
    staging_dir = tmp_path / "staging"
    customers_dir = tmp_path / "customers"
    assert "|1|2|" in run("land_customers", tmp_path / "day1.csv", staging_dir)
    assert "|1|2|1|0|0|1|0|1|" in run(
        "load_landed_customers", staging_dir, customers_dir
    )
    assert "|7|AdaVel|adavel@kutuphane.com|" in run("show_customers", customers_dir)
    assert "|after|1|" in run("compact", customers_dir, "discard_log")
    assert "|NoId|" in run("show_table", customers_dir, "discard_log")
    assert "|discard_log|1|1|" in run("list_tables", customers_dir)
    assert "|discard_log|" in run(
        "list_superseded", customers_dir, "--keep-releases", 1
    )


def test_backs_up_verifies_and_recovers_arbitrary_tables(run, odd_dir, tmp_path):
    options = [odd_dir, tmp_path / "backups", "--keys", "books=book_id"]
    vault_dir = tmp_path / "backups" / "vault"
    with pytest.raises(operations.BackupFailedError, match="no complete full backup"):
        run("back_up", "DIFF", *options, "--now", "2026-01-01")
    assert "|SUCCESS|" in run("back_up", "FULL", *options, "--now", "2026-01-02")
    assert "|books|25|25|sound|" in run("rehearse_restores", vault_dir)
    assert "|books|25|" in run("restore_latest", vault_dir, tmp_path / "live")
    change_log_path = f"{odd_dir}/library_changes.parquet"
    assert "|log|books|" in run(
        "recover_to", "2026-06-01", vault_dir, change_log_path, tmp_path / "live"
    )


def test_exported_script_inserts_rows_into_restored_library(run, odd_dir, tmp_path):
    run("library_full_backup", odd_dir, "--output", tmp_path / "vault")
    run("library_differential_script", odd_dir, "--output", tmp_path / "script")
    assert "|loans|300|" in run("restore_latest", tmp_path / "vault", tmp_path / "live")
    output = run("run_insert_script", tmp_path / "script", tmp_path / "live")
    assert int(output.split("|loans|")[1].split("|")[0]) > 300


def test_backup_fails_on_duplicate_keys(run, odd_dir, tmp_path):
    with pytest.raises(operations.BackupFailedError, match="trip_id:unique"):
        run("back_up", "FULL", odd_dir, tmp_path, "--keys", "taxi_trips=trip_id")


def test_find_invoice_enforces_row_level_security(run, odd_dir, tmp_path):
    run("retail_invoice_load", odd_dir, "--output", tmp_path / "shop")
    assert "\n|2|" in run(
        "find_invoice", tmp_path / "shop", "app_user", "2", "--customer", 7
    )
    assert "\n|2|" not in run("find_invoice", tmp_path / "shop", "app_user", "2")


def test_partitioned_and_clustered_tables_support_filtered_reads(
    run, odd_dir, tmp_path
):
    run("taxi_month_partitions", odd_dir, "--output", tmp_path / "trips")
    output = run(
        "find_trips", tmp_path / "trips", "monthly", "2016-01-09", "2016-01-10"
    )
    assert output.count("2016-") == output.count("|1|2016-01-0900:00:00|8|") == 1
    run("invoice_customer_clustering", odd_dir, "--output", tmp_path / "shop")
    assert (
        run("find_customer_lines", tmp_path / "shop", 7, "--show", 3).count("|7|\n")
        == 3
    )
