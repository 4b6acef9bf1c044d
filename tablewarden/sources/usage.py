"""Storage and query cost metrics: disk usage and rows scanned."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.numbers import total


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``length`` of every data file under ``paths``.

    No files are opened. Spark's listing excludes marker and checksum files.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("path", "length")


def get_disk_usage(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row with the ``file_count`` and total ``size_bytes`` of the data files under ``paths``."""
    return list_files(spark, paths).agg(
        F.count("*").alias("file_count"), total("length").alias("size_bytes")
    )


@dataclass(frozen=True)
class QueryCost:
    """Rows scanned and elapsed time for a single query execution."""

    rows_read: int
    elapsed_ms: float


def measure_query(df: DataFrame) -> QueryCost:
    """Execute ``df``, discard the result, and return the file scan row count and elapsed time."""
    execution = df._jdf.queryExecution()
    start_time = time.perf_counter()
    execution.toRdd().count()
    elapsed_ms = (time.perf_counter() - start_time) * 1000
    return QueryCost(_count_scanned_rows(execution.executedPlan()), elapsed_ms)


def _count_scanned_rows(plan) -> int:
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        return plan.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_scanned_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_scanned_rows(plan.plan())
    children = plan.children()
    return sum(_count_scanned_rows(children.apply(i)) for i in range(children.size()))
