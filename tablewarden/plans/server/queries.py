"""Entry points over ``db_objects``, ``statement_log`` and ``search_log``."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators.merge import union_with_label
from tablewarden.operators.statistics import estimate_percentiles
from tablewarden.plans.server.advice import recommend_layouts
from tablewarden.plans.server.catalog import (
    compute_drop_impact,
    summarize_index_scans,
    find_unused_indexes,
    profile_table_scans,
    compute_table_sizes,
)
from tablewarden.plans.server.grants import (
    LEAST_PRIVILEGE_SCRIPT,
    Script,
    apply_privilege_script,
    compute_reset_impact,
)
from tablewarden.plans.server.injection import find_suspected_injections
from tablewarden.plans.server.privileges import (
    audit_access,
    resolve_effective_privileges,
    find_unused_privileges,
)
from tablewarden.plans.server.workload import (
    rank_statements_by_total_time,
    statement_statistics,
)
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table

LATENCY_PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_objects")


def _read_statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_log")


def top_statements(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top normalized statements by total execution time."""
    return rank_statements_by_total_time(
        statement_statistics(_read_statement_log(spark, data_dir)), count
    )


def approx_statement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per object and command."""
    keys = ["object_name", "command_tag"]
    latency = estimate_percentiles(
        _read_statement_log(spark, data_dir), keys, "duration_us", LATENCY_PERCENTILES
    )
    return latency.withColumnsRenamed(
        {"value_count": "timed_calls", "max_value": "max_us"}
    )


def layout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a clustering or partition column for each table, based on its most expensive filters."""
    return recommend_layouts(
        _read_statement_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexes, other than primary keys, that no logged statement scanned."""
    return find_unused_indexes(
        _read_objects(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def index_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often and how recently each index was scanned."""
    return summarize_index_scans(
        _read_objects(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def table_scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sequential and index scans per table to identify candidates for indexing."""
    return profile_table_scans(
        _read_objects(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size, including its indexes."""
    return compute_table_sizes(_read_objects(spark, data_dir))


def drop_cascade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexes and views that dropping each table would remove, including transitive dependents."""
    return compute_drop_impact(_read_objects(spark, data_dir))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object's grants and revokes into effective privileges per role."""
    return resolve_effective_privileges(_read_objects(spark, data_dir))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every logged data access against the role's privileges."""
    return audit_access(
        _read_statement_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def unused_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the privileges that could be revoked because their roles never used them."""
    return find_unused_privileges(
        _read_objects(spark, data_dir), _read_statement_log(spark, data_dir)
    )


def schema_privilege_reset(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    script: Script = LEAST_PRIVILEGE_SCRIPT
) -> DataFrame:
    """Apply schema-wide revokes and new grants, then report usable privileges and statements that would be denied."""
    objects = _read_objects(spark, data_dir)
    store = open_store(spark, output, "privileges")
    return compute_reset_impact(
        objects,
        apply_privilege_script(objects, script, store),
        _read_statement_log(spark, data_dir),
    )


def injection_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SQL injection attempts in the statement and search logs, and whether each succeeded."""
    searches = read_table(spark, data_dir, "search_log")
    logs = {
        "statement_log": _read_statement_log(spark, data_dir).select(searches.columns),
        "search_log": searches,
    }
    return find_suspected_injections(union_with_label(logs, "log_name"))
