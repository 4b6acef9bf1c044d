"""Test that storage layouts and compaction affect how much data is scanned without changing the rows."""

from collections import Counter
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewarden.operators.fingerprints import VerificationError
from tablewarden.plans import maintenance
from tablewarden.plans.trips import layouts
from tablewarden.plans.trips.queries import RANGE_END, RANGE_START, taxi_range_average
from tablewarden.sources.tables import read_table
from tablewarden.sources.usage import measure_query
from tablewarden.sources.vault import BackupStore
from tests.odd_tables import MICROSECOND
from tests.support import (
    collect_multiset,
    list_parquet_files,
    collect_sorted,
    get_query_plan,
    stopped_at_publish,
)


@pytest.fixture
def trips(spark, odd_dir):
    return read_table(spark, odd_dir, "taxi_trips")


@pytest.mark.parametrize("layout", layouts.LAYOUTS)
def test_layout_write_preserves_rows_and_is_idempotent(trips, store, layout):
    for _ in range(2):
        stored_df = layouts.write_trip_layouts(trips, store, [layout]).read(layout)
    assert collect_multiset(stored_df, *trips.columns) == collect_multiset(trips)
    february = datetime(2016, 2, 1)
    rows = trips.collect()
    ranges = [
        (RANGE_START, RANGE_END),
        (datetime(2016, 1, 2), february),
        (february - MICROSECOND, february + MICROSECOND),
    ]
    for start, end in [*ranges, (february, february)]:
        expected = Counter(
            row
            for row in rows
            if row.pickup_datetime and start <= row.pickup_datetime < end
        )
        assert (
            collect_multiset(layouts.read_trips(store, layout, start, end)) == expected
        )


def test_clustered_file_ranges_overlap_only_at_boundaries(trips, store):
    stored_df = layouts.write_trip_layouts(
        trips, store, [layouts.CLUSTERED], files=6
    ).read(layouts.CLUSTERED)
    per_file = stored_df.filter("pickup_datetime IS NOT NULL").groupBy(
        "_metadata.file_name"
    )
    ranges = collect_sorted(
        per_file.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).drop(
            "file_name"
        )
    )
    assert len(ranges) > 3 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(ranges)
    )


def test_monthly_layout_has_partition_for_each_month_and_for_nulls(trips, store):
    [path] = layouts.write_trip_layouts(trips, store, [layouts.MONTHLY]).paths(
        layouts.MONTHLY
    )
    months = {
        file.parent.name.removeprefix("pickup_month=")
        for file in list_parquet_files(path)
    }
    assert months == {
        "1969-12",
        "2015-12",
        "2016-01",
        "2016-02",
        "2016-03",
        "__HIVE_DEFAULT_PARTITION__",
    }


def test_monthly_and_clustered_layouts_scan_fewer_rows_than_plain(
    spark, sample_dir, store
):
    sample_df = read_table(spark, sample_dir, "taxi_trips")
    results_df = layouts.compare_layouts(
        sample_df, store, RANGE_START, RANGE_END, files=8
    )
    [(in_range_count,)] = collect_sorted(
        results_df.filter("layout = 'plain'"), F.sum("trips")
    )
    costs_df = store.read(layouts.LAYOUT_COSTS_TABLE).filter(
        "size_bytes > 0 AND elapsed_ms > 0"
    )
    rows_read = dict(collect_sorted(costs_df, "layout", "rows_read"))
    assert (
        in_range_count
        == rows_read["monthly"]
        <= rows_read["clustered"]
        < 0.6 * rows_read["plain"]
    )
    assert rows_read["plain"] == sample_df.count()


def test_range_average_prunes_unused_columns(spark, sample_dir):
    read_schema = (
        "struct<pickup_datetime:timestamp_ntz,passenger_count:int,trip_duration:int>"
    )
    assert f"ReadSchema: {read_schema}" in get_query_plan(
        taxi_range_average(spark, sample_dir)
    )


def test_compaction_balances_rows_across_fewer_files_and_reports_statistics(
    trips, store
):
    store.publish_table("trips", trips.repartition(30))
    with stopped_at_publish():
        maintenance.compact_table(store, "trips", rows_per_file=100)
    assert len(store.read("trips").inputFiles()) == 30

    release = maintenance.compact_table(store, "trips", rows_per_file=100)
    assert collect_multiset(release.read("trips")) == collect_multiset(trips)
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(*release.paths("trips"))
    ) == [86] * 4 + [87]
    assert collect_sorted(release.read("trips_compaction"), "stage", "file_count") == [
        ("after", 5),
        ("before", 30),
    ]
    assert set(collect_sorted(release.read("trips_statistics"), "row_count")) == {
        (431,)
    }


def test_compaction_preserves_monthly_partition_pruning(trips, store):
    layouts.write_trip_layouts(trips, store, [layouts.MONTHLY])
    [path] = maintenance.compact_table(store, layouts.MONTHLY).paths(layouts.MONTHLY)
    assert (
        len(list_parquet_files(path))
        == len({file.parent for file in list_parquet_files(path)})
        == 6
    )
    in_range_df = layouts.read_trips(store, layouts.MONTHLY, RANGE_START, RANGE_END)
    assert measure_query(in_range_df).rows_read == in_range_df.count() < trips.count()
    assert (
        len(
            list_parquet_files(
                *maintenance.compact_table(store, layouts.MONTHLY, flat=True).paths(
                    layouts.MONTHLY
                )
            )
        )
        == 1
    )


def test_compaction_with_data_loss_is_not_published(trips, store, monkeypatch):
    store.publish_table("trips", trips)
    monkeypatch.setattr(maintenance, "fill_files_evenly", lambda df, *_: df.distinct())
    with pytest.raises(VerificationError):
        maintenance.compact_table(store, "trips")
    assert store.latest().number == 1


def test_storage_report_matches_files_on_disk(trips, store):
    release = layouts.write_trip_layouts(trips, store, [layouts.PLAIN, layouts.MONTHLY])
    files_by_table = {
        name: list_parquet_files(*release.paths(name)) for name in release.tables
    }
    expected = [
        (name, 431, len(files), sum(file.stat().st_size for file in files))
        for name, files in files_by_table.items()
    ]
    store.declare("declared", trips.schema)
    report_df = maintenance.build_storage_report(store.latest())
    assert collect_sorted(report_df.drop("size_text")) == sorted(
        [("declared", 0, 0, 0), *expected]
    )


def test_only_folders_unreferenced_by_retained_releases_are_superseded(spark, store):
    for name in ("kept", "replaced", "replaced", "replaced"):
        store.publish_table(name, spark.range(1))
    [oldest_path] = store.release(2).paths("replaced")
    assert collect_sorted(
        maintenance.find_superseded_folders(store, keep_releases=2)
    ) == [("replaced", oldest_path, 2)]
    assert Path(oldest_path).exists()

    vault = BackupStore(store.child("vault"))
    vault.take_full(
        {"numbers": spark.range(1)}, {"numbers": "id"}, datetime(2026, 1, 1)
    )
    with pytest.raises(ValueError, match="vault"):
        maintenance.find_superseded_folders(vault.store, keep_releases=1)
