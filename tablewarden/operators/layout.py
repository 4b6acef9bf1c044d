"""Cluster and partition rows before a write to enable data skipping. Existing values are unchanged."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import (
    MICROSECOND,
    day,
    timestamp_ntz_literal,
    format_year_month,
)
from tablewarden.operators.ordering import sort_into_partitions, with_row_offset
from tablewarden.operators.skew import row_salt

# Salt buckets per month. Adaptive query execution then coalesces or splits them by size.
SHARES_PER_MONTH = 8

# Write several files per core for a clustered copy, so that selective reads still use all cores,
# provided the rows per file stay within these limits.
CLUSTERED_FILES_PER_CORE = 4
CLUSTERED_FILE_ROWS = (200_000, 5_000_000)


def cluster_by(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Sort ``df`` so that the output files' ranges of ``columns`` overlap only at their boundaries.

    Parquet's row group min/max statistics then act as a block-range index. If omitted, ``num_files``
    is derived from the row count. A hot value spans several adjacent files.
    """
    if num_files is None:
        row_count = df.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        max_files, min_files = (
            math.ceil(row_count / limit) for limit in CLUSTERED_FILE_ROWS
        )
        num_files = max(
            min(CLUSTERED_FILES_PER_CORE * cores, max_files), min_files, cores
        )
    return sort_into_partitions(df, columns, num_files)


@dataclass(frozen=True)
class TimeLayout:
    """Names of a timestamp column and the derived day and month columns used for data skipping.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so a clustered copy also stores the
    day. ``between`` filters on whichever derived columns are present.
    """

    time: str
    day: str
    month: str

    def clustered(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Cluster ``df`` by timestamp and add the day column."""
        return cluster_by(df, [self.time], num_files).withColumn(
            self.day, F.col(self.time).cast("date")
        )

    def with_month(self, df: DataFrame) -> DataFrame:
        """Add the month column, formatted as ``yyyy-MM``."""
        return df.withColumn(self.month, format_year_month(F.col(self.time)))

    def monthly(self, df: DataFrame) -> DataFrame:
        """Rebalance for a month-partitioned write: few files per month, with large months split across tasks."""
        salted_df = self.with_month(df).withColumn(
            "_share", F.pmod(row_salt(df), F.lit(SHARES_PER_MONTH))
        )
        return salted_df.hint("rebalance", self.month, "_share").drop("_share")

    def between(self, df: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """Return the rows where ``start <= time < end``.

        The timestamp is not read if the range is whole days or months and that derived column is present.
        """
        first_day = start.date()
        last_day = (end - MICROSECOND).date()
        is_day_aligned = start.time() == end.time() == datetime.min.time()
        if self.month in df.columns:
            df = df.filter(
                F.col(self.month).between(
                    first_day.isoformat()[:7], last_day.isoformat()[:7]
                )
            )
            if is_day_aligned and start.day == end.day == 1:
                return df
        if self.day in df.columns:
            df = df.filter(F.col(self.day).between(day(first_day), day(last_day)))
            if is_day_aligned:
                return df
        return df.filter(
            (F.col(self.time) >= timestamp_ntz_literal(start))
            & (F.col(self.time) < timestamp_ntz_literal(end))
        )


def fill_files_evenly(
    df: DataFrame, rows_per_file: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a Parquet scan into the fewest files of at most ``rows_per_file`` rows.

    File sizes differ by at most one row, except that a write with ``partition_by`` also starts a new file
    in each partition directory. Row order across and within files is preserved, and so is any
    clustering. Row positions are derived from per-file counts, avoiding a global sort.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, not {rows_per_file}")
    if (row_count := df.count()) == 0:
        return df.limit(0)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    indexed_df = with_row_offset(indexed_df, "_file", "_start").select(
        *df.columns, F.expr("_start + _index AS _position")
    )
    num_files = math.ceil(row_count / rows_per_file)
    file_index = F.expr(
        f"int(CAST(_position AS DECIMAL(19, 0)) * {num_files} div {row_count})"
    )
    return (
        indexed_df.repartitionById(num_files, file_index)
        .sortWithinPartitions(*partition_by, "_position")
        .drop("_position")
    )
