"""Entry points for queries on ``taxi_trips``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.statistics import column_statistics, estimate_histogram
from tablewarden.plans.trips.layouts import (
    CLUSTERED,
    MONTHLY,
    PICKUP_TIME_LAYOUT,
    compare_layouts,
    average_duration_in_range,
    write_trip_layouts,
    aggregate_trips,
)
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table

RANGE_START = datetime(2016, 1, 1)
RANGE_END = datetime(2016, 3, 1)


def _read_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def taxi_range_average(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the average trip duration per passenger count over a range of pickup times."""
    return average_duration_in_range(
        _read_taxi_trips(spark, data_dir), start, end
    ).drop("trips")


def taxi_layout_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Run the range average on the plain, clustered and monthly layouts, and record the cost of each."""
    return compare_layouts(
        _read_taxi_trips(spark, data_dir),
        open_store(spark, output, "trips"),
        start,
        end,
    )


def taxi_time_clustering(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the trips clustered by pickup time, and aggregate the stored copy by day.

    Set ``files`` high enough that a typical range spans one file per core; by default Spark picks the file count.
    """
    store = open_store(spark, output, "trips")
    clustered_df = write_trip_layouts(
        _read_taxi_trips(spark, data_dir), store, [CLUSTERED], files
    ).read(CLUSTERED)
    pickup_bounds = [
        F.min(PICKUP_TIME_LAYOUT.time).alias("first_pickup"),
        F.max(PICKUP_TIME_LAYOUT.time).alias("last_pickup"),
    ]
    return aggregate_trips(clustered_df, [PICKUP_TIME_LAYOUT.day], *pickup_bounds)


def taxi_month_partitions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the trips partitioned by month, and aggregate the stored copy by month."""
    partitioned_df = write_trip_layouts(
        _read_taxi_trips(spark, data_dir), open_store(spark, output, "trips"), [MONTHLY]
    ).read(MONTHLY)
    return aggregate_trips(partitioned_df, [PICKUP_TIME_LAYOUT.month])


def taxi_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count, minimum and maximum of each column."""
    return column_statistics(_read_taxi_trips(spark, data_dir))


def approx_duration_histogram(
    spark: SparkSession, data_dir: str, *, buckets: int = 100
) -> DataFrame:
    """Estimate the bucket bounds of an equi-depth histogram of trip duration."""
    histogram_df = estimate_histogram(
        _read_taxi_trips(spark, data_dir), "trip_duration", buckets
    )
    return histogram_df.withColumnRenamed("bound", "duration_bound")
