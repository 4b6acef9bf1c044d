"""Three storage layouts for taxi trips, and the range query used to benchmark them."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import pretty_size
from tablewarden.operators.layout import TimeLayout
from tablewarden.operators.merge import union_with_label
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import StoreSnapshot, Store
from tablewarden.sources.usage import measure_query

PICKUP_TIME_LAYOUT = TimeLayout(
    time="pickup_datetime", day="pickup_day", month="pickup_month"
)

PLAIN = "plain"
CLUSTERED = "clustered"
MONTHLY = "monthly"
LAYOUTS = (PLAIN, CLUSTERED, MONTHLY)
LAYOUT_COSTS_TABLE = "layout_costs"


def average_duration_in_range(
    trips_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the trip count and average duration per passenger count for pickups in ``[start, end)``."""
    grouped = PICKUP_TIME_LAYOUT.between(trips_df, start, end).groupBy(
        "passenger_count"
    )
    return grouped.agg(
        F.count("*").alias("trips"), F.avg("trip_duration").alias("avg_duration")
    )


def aggregate_trips(
    trips_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the trip count, total duration and any ``extra_aggs`` per group."""
    grouped = trips_df.groupBy(*by)
    return grouped.agg(
        F.count("*").alias("trips"),
        F.sum("trip_duration").alias("total_duration"),
        *extra_aggs,
    )


def write_trip_layouts(
    trips_df: DataFrame, store: Store, layouts: Sequence[str], files: int | None = None
) -> StoreSnapshot:
    """Publish a full copy of the trips under each layout's name, overwriting any existing copy."""
    draft = store.draft("layout")

    def write_layout(layout: str) -> None:
        if layout == PLAIN:
            draft.write(layout, trips_df)
        elif layout == CLUSTERED:
            draft.write(layout, PICKUP_TIME_LAYOUT.clustered(trips_df, files))
        elif layout == MONTHLY:
            draft.write(
                layout,
                PICKUP_TIME_LAYOUT.monthly(trips_df),
                partition_by=[PICKUP_TIME_LAYOUT.month],
            )
        else:
            raise ValueError(
                f"layout must be one of {', '.join(LAYOUTS)}, not {layout!r}"
            )

    run_concurrently(
        store.spark, *[partial(write_layout, layout) for layout in layouts]
    )
    return draft.publish()


def read_trips(store: Store, layout: str, start: datetime, end: datetime) -> DataFrame:
    """Read the stored trips in ``[start, end)``, using any partition pruning or data skipping the layout supports."""
    return PICKUP_TIME_LAYOUT.between(store.read(layout), start, end).drop(
        PICKUP_TIME_LAYOUT.day, PICKUP_TIME_LAYOUT.month
    )


def compare_layouts(
    trips_df: DataFrame,
    store: Store,
    start: datetime,
    end: datetime,
    files: int | None = None,
) -> DataFrame:
    """Write the trips in every layout and return the range average from each.

    Each copy's size, rows read and query time are published to the store's ``layout_costs`` table.
    """
    snapshot = write_trip_layouts(trips_df, store, LAYOUTS, files)
    results_by_layout = {
        layout: average_duration_in_range(snapshot.read(layout), start, end)
        for layout in LAYOUTS
    }
    costs = [
        {
            "layout": layout,
            "size_bytes": snapshot.tables[layout].size_bytes,
            **asdict(measure_query(result_df)),
        }
        for layout, result_df in results_by_layout.items()
    ]
    report_df = create_small_dataframe(
        store.spark,
        costs,
        "layout string, size_bytes bigint, rows_read bigint, elapsed_ms double",
    )
    store.publish_table(
        LAYOUT_COSTS_TABLE,
        report_df.withColumn("size_text", pretty_size(F.col("size_bytes"))).coalesce(1),
    )
    return union_with_label(results_by_layout, "layout")
