"""Check that approximate statistics stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tablewarden.operators import skew, statistics
from tablewarden.plans.retail.queries import (
    approx_common_values,
    approx_distinct_counts,
)
from tablewarden.plans.server.queries import approx_statement_latency
from tablewarden.plans.trips.queries import approx_duration_histogram
from tablewarden.sources.tables import SCHEMAS
from tests.support import read_input_rows, collect_sorted, get_query_plan


def is_within_rank_error(value, quantile, sorted_values, relative_error):
    """Return whether ``value`` occurs within ``relative_error * n + 1`` ranks of ``quantile`` among n sorted values."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = read_input_rows(data_dir, "retail_raw")
    estimates = collect_sorted(approx_distinct_counts(spark, data_dir))
    assert [name for name, *_ in estimates] == sorted(SCHEMAS["retail_raw"].names)
    for name, row_count, null_count, estimate in estimates:
        values = [row[name] for row in rows]
        exact_count = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_reports_all_common_values_and_excludes_rare_values(spark, data_dir):
    rows = read_input_rows(data_dir, "retail_raw")
    estimates = collect_sorted(approx_common_values(spark, data_dir))
    columns = ("customer_id", "stock_code", "country")
    exact_counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in columns
        if row[name] is not None
    )
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= {row[:2] for row in estimates}
    for name, value, estimate, row_count in estimates:
        assert row_count == len(rows)
        assert (
            exact_counts[name, value]
            >= 0.005 * row_count
            >= abs(estimate - exact_counts[name, value])
        )


def test_duration_histogram_is_equi_depth(spark, data_dir):
    durations = [
        row["trip_duration"] for row in read_input_rows(data_dir, "taxi_trips")
    ]
    durations = sorted(duration for duration in durations if duration is not None)
    histogram = collect_sorted(approx_duration_histogram(spark, data_dir))
    bounds = [bound for _, bound, _ in histogram]
    assert len(bounds) == (101 if durations else 0) and bounds == sorted(bounds)
    assert bounds[:1] + bounds[-1:] == durations[:1] + durations[-1:]
    for percentile, bound, value_count in histogram:
        assert value_count == len(durations) and is_within_rank_error(
            bound, percentile / 100, durations, 0.002
        )


def test_latency_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = {}
    for row in read_input_rows(data_dir, "statement_log"):
        if row["duration_us"] is not None:
            groups.setdefault((row["object_name"], row["command_tag"]), []).append(
                row["duration_us"]
            )
    for (
        object_name,
        command,
        calls,
        *percentiles,
        max_duration,
    ) in approx_statement_latency(spark, data_dir).collect():
        durations = sorted(groups.pop((object_name, command)))
        assert (calls, max_duration, percentiles) == (
            len(durations),
            durations[-1],
            sorted(percentiles),
        )
        assert all(
            is_within_rank_error(value, quantile, durations, 0.005)
            for value, quantile in zip(percentiles, (0.5, 0.95, 0.99))
        )
    assert not groups


def test_sketches_merge_in_two_stages_without_coalescing_scan(spark, monkeypatch):
    monkeypatch.setattr(skew, "MERGE_GROUPS", 7)
    df = spark.range(0, 1000, 1, 50).selectExpr("if(id % 2 = 0, 0, id) AS value")
    cases = {
        statistics.estimate_distinct(df): [("value", 1000, 0, 501)],
        statistics.estimate_common_values(df, ["value"], 0.01): [
            ("value", "0", 500, 1000)
        ],
        statistics.estimate_histogram(df, "value", 2): [
            (0, 0, 1000),
            (1, 0, 1000),
            (2, 999, 1000),
        ],
    }
    for estimate_df, expected in cases.items():
        assert "Coalesce" not in get_query_plan(
            estimate_df
        ) and "hashpartitioning(_merge_group" in get_query_plan(estimate_df)
        assert collect_sorted(estimate_df) == expected
