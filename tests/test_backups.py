"""Tests for backup run auditing: metrics, retention, alerts and the duration model."""

import math
import statistics
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablewarden.plans.backups.capacity import (
    backtest_durations,
    forecast_backup_growth,
)
from tablewarden.plans.backups.failures import compute_recovery_gaps
from tablewarden.plans.backups.history import (
    ALERTS_TABLE,
    HISTORY_TABLE,
    record_alerts,
    record_history,
    build_run_history,
)
from tablewarden.plans.backups.queries import TRAINING_CUTOFF, backup_duration_model
from tablewarden.plans.backups.report import key_figures, write_compliance_report
from tablewarden.plans.backups.retention import (
    plan_retention,
    build_purge_log,
    build_restore_chains,
)
from tests.support import read_input_rows, collect_sorted, table

NOW = datetime(2026, 6, 8)
MILLISECOND = timedelta(milliseconds=1)

# Synthetic job output.
FAILURE_OUTPUT = "FATAL: the server can't take any more connections\nretry later\nbye"


def run(
    run_id, backup_type, hours_ago, size_kb=1, duration_ms=1, exit_code=0, database="db"
):
    started_at = NOW - timedelta(hours=hours_ago)
    return (
        run_id,
        database,
        backup_type,
        started_at,
        started_at + duration_ms * MILLISECOND,
        exit_code,
        None,
        size_kb,
        FAILURE_OUTPUT,
    )


RUNS = [
    run(1, "FULL", 72, 8, 42),
    run(2, "DIFF", 48, 2, 15),
    run(3, "DIFF", 26, 99, 5000, exit_code=1),
    run(4, "FULL", 24, 8, 39),
    run(5, "DIFF", 12, 2, 14),
]


@pytest.fixture
def runs(spark):
    return lambda rows: table(spark, "backup_runs", rows)


def test_compliance_report_writes_all_four_sections(runs, store):
    report = write_compliance_report(build_run_history(runs(RUNS)), store)
    expected_metrics = (5, 4, 1, Decimal("80.00"), Decimal("27.5"), 20)
    assert collect_sorted(report.read("key_figures")) == [
        (None, *expected_metrics),
        ("db", *expected_metrics),
    ]
    assert collect_sorted(
        report.read("audit_trail"), "run_id", "size_text", "duration_text", "error_text"
    )[1:3] == [
        (2, "2", "15 ms", "Yok"),
        (3, "-", "5000 ms", 'FATAL: the server can"t take any more co...'),
    ]
    assert collect_sorted(report.read("latest_failures"), "run_id") == [(3,)]
    assert collect_sorted(report.read("latest_purges")) == []


def test_success_rate_is_null_for_empty_history(runs):
    assert collect_sorted(key_figures(build_run_history(runs([])))) == [
        (0, 0, 0, None, None, 0)
    ]


def test_rerun_does_not_duplicate_history_or_alerts(runs, store):
    for rows in (RUNS[:3], RUNS):
        record_history(runs(rows), store)
        record_alerts(runs(rows), store)
    assert store.read(HISTORY_TABLE).count() == 5
    [alert] = store.read(ALERTS_TABLE).collect()
    assert (alert.alert_name, alert.target_path) == (
        "alert_20260606_220005",
        "Diske Yazılamadı",
    )
    assert alert.subject == "[CRITICAL] PostgreSQL Backup Job Failed - db (DIFF)"
    assert all(
        text in alert.body
        for text in (
            "2026-06-06 22:00:05",
            "DIFF",
            alert.target_path,
            alert.error_message,
        )
    )


def test_negative_error_lines_keeps_output_tail(runs):
    assert collect_sorted(
        build_run_history(runs(RUNS[2:3]), error_lines=-2), "error_message"
    ) == [("retry later\nbye",)]


def test_retention_keeps_latest_restore_chain(runs):
    history_df = build_run_history(runs(RUNS))
    chains_df = build_restore_chains(
        history_df, [NOW - timedelta(hours=hours) for hours in (80, 24, 0)]
    )
    assert collect_sorted(chains_df, "full_run_id", "diff_run_id") == [
        (None, None),
        (4, None),
        (4, 5),
    ]
    assert collect_sorted(plan_retention(history_df, NOW)) == []
    retention_df = plan_retention(history_df, NOW + timedelta(days=9))
    assert collect_sorted(retention_df, "run_id", "decision") == [
        (1, "purge"),
        (2, "purge"),
        (4, "keep"),
        (5, "keep"),
    ]


def test_full_backup_is_purged_only_when_superseded(runs):
    rows = [
        run(1, "FULL", 200),
        run(2, "DIFF", 172),
        run(3, "DIFF", 100),
        run(4, "DIFF", 99),
        run(5, "FULL", 90),
    ]
    assert collect_sorted(
        build_purge_log(build_run_history(runs(rows))), "run_id", "purged_by"
    ) == [(1, 5), (2, 4)]


def test_failed_run_does_not_close_recovery_gap(runs):
    gaps_df = compute_recovery_gaps(
        runs([*RUNS, run(6, "FULL", 1, exit_code=None, database="new")]),
        NOW,
        timedelta(hours=23),
    )
    assert collect_sorted(gaps_df.drop("last_backup")) == [
        ("db", 4, 24 * 60, 2, False),
        ("new", 0, 60, 0, False),
    ]


def test_recovery_gaps_count_only_restorable_backups(runs):
    diff_only_runs = [run(i, "DIFF", 10 * i, database="no_full") for i in range(3)]
    late_full_runs = [
        run(10, "FULL", 18 * 24, exit_code=1),
        run(11, "DIFF", 30),
        run(12, "FULL", 12),
        run(13, "DIFF", 2),
    ]
    compliant_runs = [
        run(20, "FULL", 52, exit_code=1, database="sound"),
        run(21, "FULL", 26, database="sound"),
    ]
    gaps_df = compute_recovery_gaps(
        runs([*diff_only_runs, *late_full_runs, *compliant_runs]),
        NOW,
        timedelta(hours=26),
    )
    assert collect_sorted(gaps_df.drop("last_backup")) == [
        ("db", 2, (18 * 24 - 12) * 60, 1, False),
        ("no_full", 0, 20 * 60, 0, False),
        ("sound", 1, 26 * 60, 0, True),
    ]


def test_linear_growth_is_forecast_exactly(runs):
    rows = [run(day, "FULL", 24 * day, size_kb=1000 - 10 * day) for day in range(5)]
    [(_, observations, daily_growth, forecast)] = forecast_backup_growth(
        runs(rows), NOW + timedelta(days=30)
    ).collect()
    assert (observations, daily_growth, forecast) == (
        5,
        pytest.approx(10),
        pytest.approx(1300),
    )


def read_valid_durations(data_dir, held_out):
    return {
        row["run_id"]: (row["ended_at"] - row["started_at"]) // MILLISECOND
        for row in read_input_rows(data_dir, "backup_runs")
        if row["exit_code"] == 0 and None not in (row["file_size_kb"], row["ended_at"])
        if row["file_size_kb"] >= 0 and row["ended_at"] >= row["started_at"]
        if (row["started_at"] >= TRAINING_CUTOFF) == held_out
    }


def test_every_valid_held_out_run_has_finite_prediction(spark, data_dir):
    predictions = collect_sorted(backup_duration_model(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        read_valid_durations(data_dir, held_out=True).items()
    )
    assert all(0 <= estimate < math.inf for *_, estimate in predictions)


def test_model_outperforms_median_baseline_on_held_out_runs(spark, sample_dir):
    def mean_absolute_log_error(pairs):
        return statistics.mean(
            abs(math.log1p(actual) - math.log1p(estimate)) for actual, estimate in pairs
        )

    predictions = collect_sorted(
        backup_duration_model(spark, sample_dir), "actual_ms", "predicted_ms"
    )
    median = statistics.median(
        read_valid_durations(sample_dir, held_out=False).values()
    )
    assert mean_absolute_log_error(predictions) < 0.5 * mean_absolute_log_error(
        (actual, median) for actual, _ in predictions
    )


def test_predictions_avoid_target_leakage_and_cover_unseen_databases(runs):
    past_runs = [run(i, "FULL", 100 + i, 100 * i, 10 * i) for i in range(1, 30)]

    def predict(duration_ms, training_runs):
        held_out_runs = [
            run(100, "FULL", 1, 500, duration_ms),
            run(101, "DIFF", 1, 500, duration_ms, database="new"),
        ]
        predictions_df = backtest_durations(
            runs(training_runs + held_out_runs), NOW - timedelta(days=1)
        )
        return dict(collect_sorted(predictions_df, "run_id", "predicted_ms"))

    assert predict(1, past_runs) == pytest.approx(predict(10**7, past_runs))
    assert predict(1, past_runs[:1]) == pytest.approx({100: 10, 101: 10})
    assert predict(1, []) == {}
