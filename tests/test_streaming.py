"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewarden.sources.tables import SCHEMAS, read_table, stream_table
from tablewarden.streaming import jobs, queries, sql
from tablewarden.streaming.sinks import CHECKPOINT_FOLDER
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_scratch_tables,
    stopped_at_publish,
    write_tables,
)

SOURCES = {
    "stream_customer_load": "customer_staging",
    "stream_library_replica": "library_changes",
    "stream_loan_subscription": "library_changes",
    "stream_failure_alerts": "backup_runs",
    "stream_backup_kpis": "backup_runs",
    "stream_delete_audit": "statement_log",
    "stream_statement_statistics": "statement_log",
    "stream_taxi_ingest": "taxi_trips",
}


def split_into_micro_batches(source, rows):
    """Split rows into micro-batches: complete and ordered for customer batches, out of order for other sources."""
    if source == "customer_staging":
        return [
            [row for row in rows if row[1] < 0],
            [row for row in rows if row[1] > 0],
        ]
    return [rows[20::2], rows[:10], rows[10:20], rows[21::2]]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir) / CHECKPOINT_FOLDER / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "source"), SOURCES.items())
def test_restarts_and_a_replayed_batch_do_not_change_the_result(
    spark, tmp_path, name, source
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "output")
    batches = split_into_micro_batches(source, tables.pop(source))
    data_dir = write_tables(tmp_path / "data", tables)
    for batch_index, batch in enumerate(batches):
        write_tables(data_dir, {source: batch})
        result_df = getattr(queries, name)(spark, data_dir, output=output_dir)
        if batch_index == len(batches) - 2:
            delete_last_commit(output_dir)
    assert_matches_sql(result_df, getattr(sql, name.upper()), data_dir)


@pytest.mark.parametrize("after", [False, True])
def test_crash_before_or_after_publish_does_not_double_count(
    spark, odd_dir, store, after
):
    log_stream = stream_table(spark, odd_dir, "statement_log", files_per_batch=1)
    with stopped_at_publish(3, after):
        jobs.start_statement_statistics_stream(log_stream, store).awaitTermination()
    jobs.start_statement_statistics_stream(log_stream, store).awaitTermination()
    assert_matches_sql(
        jobs.STATEMENT_STATISTICS_TABLE.read(store.latest()),
        sql.STREAM_STATEMENT_STATISTICS,
        odd_dir,
    )


def test_micro_batches_do_not_leak_scratch_tables(spark, odd_dir, store, as_if_large):
    existing_tables = list_scratch_tables(spark)
    log_stream = stream_table(spark, odd_dir, "statement_log", files_per_batch=1)
    jobs.start_delete_audit_stream(
        log_stream, read_table(spark, odd_dir, "retail_raw"), store
    ).awaitTermination()
    [invoice_numbers_path] = list_scratch_tables(spark) - existing_tables
    assert store.latest().notes["micro_batch"] == 2 and spark.read.parquet(
        str(invoice_numbers_path)
    ).columns == ["invoice_no"]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_new_rows(
    spark, odd_dir, store
):
    store.draft().publish(micro_batch=7)
    with pytest.raises(StreamingQueryException, match="is behind"):
        jobs.start_statement_statistics_stream(
            stream_table(spark, odd_dir, "statement_log"), store
        ).awaitTermination()


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"taxi_trips": []})
    output_dir = str(tmp_path / "output")
    query = jobs.start_trip_ingest_stream(
        stream_table(spark, data_dir, "taxi_trips"),
        output_dir,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        spark.createDataFrame(
            [(1, None, 1, 60, "live")], SCHEMAS["taxi_trips"]
        ).write.mode("append").parquet(f"{data_dir}/taxi_trips.parquet")
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(output_dir).count() == 1
    finally:
        query.stop()
