"""Recommend the table layouts that would save the most query time, based on logged filter predicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import pretty_size, total
from tablewarden.plans.server.catalog import filter_objects_by_kind
from tablewarden.plans.server.workload import DURATION_MS_TYPE, statement_statistics

# Captures a column compared to a value in a normalized, lowercased query. %s takes the operator pattern.
FILTER_PATTERN = (
    r"\b(?:where|and|or)[ (]+(?:\w+\.)*+(\w+) ?(?:%s) ?(?:date |timestamp |-)?[?$]"
)
RANGE_OPERATORS = r"[<>]=?|\bbetween"
EQUALITY_OPERATORS = r"=|\bin ?\("
TIME_COLUMN_PATTERN = r"(?:_at|_on|_ts|date|time|timestamp)\z"

# Data skipping barely helps below MIN_CLUSTER_BYTES. From MIN_PARTITION_BYTES, a table can fill monthly partitions.
MIN_CLUSTER_BYTES = 8 * 1024**2
MIN_PARTITION_BYTES = 10 * 1024**3


def compute_filter_costs(query_stats: DataFrame) -> DataFrame:
    """Aggregate calls, execution time and range-filter calls per object and filter column.

    The row with a null ``column_name`` holds the totals for all statements on the object.
    """

    def extract_filter_columns(operators: str) -> Column:
        return F.regexp_extract_all(
            F.lower("query_shape"), F.lit(FILTER_PATTERN % operators), 1
        )

    filter_columns = F.array_distinct(
        extract_filter_columns(f"{RANGE_OPERATORS}|{EQUALITY_OPERATORS}")
    )
    usage = query_stats.withColumn("ranged", extract_filter_columns(RANGE_OPERATORS))
    usage = usage.withColumn(
        "column_name",
        F.explode(F.array_append(filter_columns, F.lit(None).cast("string"))),
    )
    return usage.groupBy("object_name", "column_name").agg(
        F.sum("calls").alias("filtered_calls"),
        F.sum("total_exec_ms").cast(DURATION_MS_TYPE).alias("filtered_ms"),
        total(
            F.when(F.array_contains("ranged", F.col("column_name")), F.col("calls"))
        ).alias("range_calls"),
    )


def recommend_layouts(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Recommend a layout strategy and column for each table filtered by logged statements.

    A table has only one physical order, so the column whose filters took the most time is chosen.
    The ``advice`` is ``partition_by_month`` for time range filters on a very large table, ``keep`` for a
    table too small to benefit, and ``cluster`` otherwise. Statements on views are excluded because the
    catalog has no column-level lineage.
    """
    reads = log.filter(F.col("command_tag").isin("SELECT", "UPDATE", "DELETE"))
    costs = compute_filter_costs(statement_statistics(reads, ["object_name"]))
    is_total = F.isnull("column_name")
    filter_stats = F.struct(
        "filtered_ms", "filtered_calls", "column_name", "range_calls"
    )
    workloads = costs.groupBy("object_name").agg(
        F.max(F.when(is_total, F.col("filtered_ms"))).alias("table_ms"),
        F.max(F.when(~is_total, filter_stats)).alias("costliest"),
    )
    top_filters = workloads.dropna(subset="costliest").select(
        "object_name", "table_ms", "costliest.*"
    )
    tables = top_filters.join(filter_objects_by_kind(objects, "table"), "object_name")

    size = F.col("size_bytes")
    mostly_ranges = 2 * F.col("range_calls") > F.col("filtered_calls")
    should_partition = (
        mostly_ranges
        & F.col("column_name").rlike(TIME_COLUMN_PATTERN)
        & (size >= MIN_PARTITION_BYTES)
    )
    advice = (
        F.when(size < MIN_CLUSTER_BYTES, "keep")
        .when(should_partition, "partition_by_month")
        .otherwise("cluster")
    )
    return tables.select(
        F.col("object_name").alias("table_name"),
        advice.alias("advice"),
        "column_name",
        F.when(mostly_ranges, "range").otherwise("equality").alias("filter_kind"),
        "filtered_calls",
        "filtered_ms",
        F.try_divide(F.col("filtered_ms").cast("double"), "table_ms").alias(
            "share_of_table_time"
        ),
        "size_bytes",
        pretty_size(size).alias("size_text"),
    ).orderBy(F.desc("filtered_ms"), "table_name")
