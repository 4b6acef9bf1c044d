"""Backup audit report: key metrics, latest runs, latest purges and latest failures."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewarden.functions.numbers import rounded_ratio, total
from tablewarden.functions.times import format_timestamp
from tablewarden.operators.ranking import top_n_per_key
from tablewarden.plans.backups.history import FAILED, SUCCESS
from tablewarden.plans.backups.retention import build_purge_log
from tablewarden.runtime.scratch import materialize, temporary_table
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import StoreSnapshot, Store

KEY_METRICS_TABLE = "key_figures"

# Audit trail placeholders for a missing size or error, and the length at which errors are truncated.
NO_SIZE = "-"
NO_ERROR = "Yok"
ERROR_WIDTH = 40


def _aggregate_run_totals(
    history: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute additive counts and sums that can be rolled up across groups."""
    is_success = F.col("status") == SUCCESS
    success_ms = F.when(is_success, F.col("duration_ms"))
    return history.groupBy(*group_columns).agg(
        F.count("*").alias("total_runs"),
        F.count_if(is_success).alias("succeeded"),
        F.count(success_ms).alias("timed"),
        F.sum(success_ms.cast("decimal(19,0)")).alias("timed_ms"),
        total("file_size_kb").alias("total_kb"),
    )


def _metric_columns() -> list[Column]:
    run_count = F.col("total_runs")
    success_count = F.col("succeeded")
    return [
        run_count,
        success_count,
        (run_count - success_count).alias("failed"),
        rounded_ratio(success_count * 100, run_count, DecimalType(5, 2)).alias(
            "success_pct"
        ),
        rounded_ratio(F.col("timed_ms"), F.col("timed"), DecimalType(20, 1)).alias(
            "avg_success_ms"
        ),
        F.col("total_kb"),
    ]


def key_figures(history: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute run counts, success rate, mean successful run duration and disk usage, overall or per group."""
    return _aggregate_run_totals(history, group_columns).select(
        *group_columns, *_metric_columns()
    )


def fleet_figures(history: DataFrame) -> DataFrame:
    """Compute ``key_figures`` per database and fleet-wide in one scan. The fleet row has a null ``database_name``."""
    database_totals = _aggregate_run_totals(history, ["database_name"])
    fleet_totals = database_totals.agg(
        *[total(name).alias(name) for name in database_totals.columns[1:]]
    )
    return database_totals.unionByName(fleet_totals, allowMissingColumns=True).select(
        "database_name", *_metric_columns()
    )


def audit_trail(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` runs for each database, formatted for display."""
    truncated_error = F.concat(
        F.left("error_message", F.lit(ERROR_WIDTH)), F.lit("...")
    )
    return top_n_per_key(
        history, ["database_name"], [F.desc("backup_id")], count
    ).select(
        "database_name",
        F.col("backup_id").alias("run_id"),
        "backup_type",
        format_timestamp(F.col("backup_date")).alias("run_time"),
        F.coalesce(F.col("file_size_kb").cast("string"), F.lit(NO_SIZE)).alias(
            "size_text"
        ),
        F.concat(F.col("duration_ms").cast("string"), F.lit(" ms")).alias(
            "duration_text"
        ),
        "status",
        F.coalesce(truncated_error, F.lit(NO_ERROR)).alias("error_text"),
    )


def latest_failures(history: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest ``count`` failed runs for each database, with untruncated error messages."""
    latest_df = top_n_per_key(
        history.filter(F.col("status") == FAILED),
        ["database_name"],
        [F.desc("backup_id")],
        count,
    )
    return latest_df.selectExpr(
        "database_name",
        "backup_id AS run_id",
        "backup_type",
        "backup_date",
        "error_message",
    )


def latest_purges(purges: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` purges for each database, with the total space freed by all its purges."""
    newest_first = [F.desc("deleted_date"), F.desc("run_id")]
    latest_df = top_n_per_key(
        purges, ["database_name"], newest_first, count, rank_as="recency"
    )
    freed_totals = purges.groupBy("database_name").agg(
        F.sum("file_size_kb").alias("total_freed_kb")
    )
    return latest_df.join(freed_totals, "database_name").select(
        "database_name",
        "recency",
        "run_id",
        "deleted_file_path",
        format_timestamp(F.col("deleted_date")).alias("deleted_time"),
        F.concat(F.col("file_size_kb").cast("string"), F.lit(" KB")).alias(
            "freed_text"
        ),
        "status",
        "total_freed_kb",
    )


def write_compliance_report(history: DataFrame, store: Store) -> StoreSnapshot:
    """Publish all four report sections in one snapshot. The history and purge log are each computed once."""
    section_builders = {
        "latest_purges": lambda df: latest_purges(materialize(build_purge_log(df))),
        KEY_METRICS_TABLE: fleet_figures,
        "audit_trail": audit_trail,
        "latest_failures": latest_failures,
    }
    draft = store.draft("report")

    def write_section(name: str, df: DataFrame) -> None:
        draft.write(name, section_builders[name](df))

    with temporary_table(history) as materialized_history:
        run_concurrently(
            store.spark,
            *[
                partial(write_section, name, materialized_history)
                for name in section_builders
            ]
        )
    return draft.publish()
