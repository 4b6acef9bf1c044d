"""Server workload statistics, aggregated by query shape (normalized statement text)."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.functions.sql_text import statement_shape

DURATION_MS_TYPE = "decimal(28,3)"


def statement_statistics(log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the call count, total execution time and total rows per query shape, overall or per group."""
    calls_df = log_df.filter("statement_text IS NOT NULL").select(
        *by,
        statement_shape(F.col("statement_text")).alias("query_shape"),
        F.lit(1).alias("calls"),
        (
            zero_if_null("duration_us").cast("decimal(19,0)") * F.lit(Decimal("0.001"))
        ).alias("total_exec_ms"),
        zero_if_null("rows_touched").alias("total_rows"),
    )
    return add_up_statistics(calls_df, by)


def add_up_statistics(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``statement_statistics`` rows that share the same query shape and ``by`` values."""
    return statistics.groupBy(*by, "query_shape").agg(
        F.sum("calls").alias("calls"),
        F.sum("total_exec_ms").cast(DURATION_MS_TYPE).alias("total_exec_ms"),
        F.sum("total_rows").alias("total_rows"),
    )


def rank_statements_by_total_time(statistics: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` query shapes by total execution time, ranked from 1."""
    top_df = statistics.orderBy(F.desc("total_exec_ms"), "query_shape").limit(count)
    sorted_shapes = F.sort_array(
        F.collect_list(
            F.struct((-F.col("total_exec_ms")).alias("order"), *statistics.columns)
        )
    )
    ranked_df = top_df.agg(sorted_shapes.alias("shapes")).select(
        F.posexplode("shapes").alias("index", "shape")
    )
    return ranked_df.select((F.col("index") + 1).alias("cost_rank"), "shape.*").drop(
        "order"
    )
