"""Backup failure analysis: outages, recovery gaps and recurring error causes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.numbers import total
from tablewarden.functions.text import last_filled_line
from tablewarden.functions.times import timestamp_ntz_literal, units_between
from tablewarden.operators.merge import union_all
from tablewarden.operators.ordering import with_next_non_null
from tablewarden.operators.skew import skew_join, materialize_unless_small
from tablewarden.plans.backups.history import succeeded
from tablewarden.sources.vault import DIFF, FULL


def find_outages(runs: DataFrame, min_days: int = 2) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days in which a database had no successful backup.

    Each database is observed from its first run to the fleet's latest run, so one that stops reporting
    has an ``ongoing`` outage. The window functions process one row per database and day, regardless
    of the number of runs.
    """
    run_day = F.col("run_day")
    is_covered = F.col("covered")
    dated_runs = runs.withColumn("run_day", F.col("started_at").cast("date"))
    daily_df = dated_runs.groupBy("database_name", "run_day").agg(
        F.bool_or(succeeded()).alias("covered"), F.count("*").alias("runs")
    )

    # Gaps and islands: each group is a day with a successful backup, if any, and the days before the next one.
    day_window = Window.partitionBy("database_name").orderBy("run_day")
    numbered_df = daily_df.withColumns(
        {
            "spell": F.count_if(is_covered).over(day_window),
            "next_day": F.lead(run_day).over(day_window),
        }
    )
    islands = numbered_df.groupBy("database_name", "spell").agg(
        F.min(F.date_add(run_day, is_covered.cast("int"))).alias("first_day"),
        F.max_by("next_day", run_day).alias("covered_again"),
        total(F.when(~is_covered, F.col("runs"))).alias("failed_runs"),
    )
    last_observed_day = dated_runs.agg(F.max(run_day)).scalar()
    outages = islands.withColumn(
        "last_day", F.coalesce(F.date_sub("covered_again", 1), last_observed_day)
    ).select(
        "database_name",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("day_count"),
        "failed_runs",
        F.isnull("covered_again").alias("ongoing"),
    )
    return outages.filter(F.col("day_count") >= min_days)


def compute_recovery_gaps(
    runs: DataFrame, now: datetime, objective: timedelta
) -> DataFrame:
    """Summarize each database's gaps between backups, which measure potential data loss on restore.

    Only restorable backups count: a successful FULL, or a successful DIFF after one. Gaps are measured
    from the database's first run to its first backup, between consecutive backups, and up to ``now``.
    ``breaches`` counts gaps longer than ``objective``, the recovery point objective (RPO). A database
    with no backups never meets the objective.
    """
    sort_key = F.struct("started_at", "run_id")
    backup_type = F.col("backup_type")
    is_in_range = F.col("started_at") <= timestamp_ntz_literal(now)
    first_full = F.min(
        F.when(is_in_range & succeeded() & (backup_type == FULL), sort_key)
    ).alias("first_full")
    first_run = F.min(F.when(is_in_range, F.col("started_at"))).alias("first_run")
    databases = materialize_unless_small(
        runs.groupBy("database_name").agg(first_run, first_full)
    )

    successful_runs = runs.filter(
        is_in_range & succeeded() & backup_type.isin(FULL, DIFF)
    ).select("database_name", "started_at", "run_id")
    backups = skew_join(successful_runs, databases, ["database_name"]).filter(
        sort_key >= F.col("first_full")
    )
    backups = backups.selectExpr(
        "database_name", "started_at AS start", "started_at AS backup"
    )
    initial_gaps = databases.selectExpr(
        "database_name", "first_run AS start", "first_full.started_at AS end"
    )
    gaps = union_all(
        [
            with_next_non_null(
                backups, ["database_name"], ["start"], {"end": F.col("start")}
            ),
            initial_gaps,
        ]
    )

    start = F.col("start")
    end = F.coalesce("end", timestamp_ntz_literal(now))
    gap_stats = gaps.groupBy("database_name").agg(
        F.count("backup").alias("backups"),
        F.max("backup").alias("last_backup"),
        F.max(units_between(start, end, timedelta(minutes=1))).alias(
            "longest_gap_minutes"
        ),
        F.count_if(end - start > F.lit(objective)).alias("breaches"),
    )
    return gap_stats.withColumn(
        "meets_objective", F.expr("backups > 0 AND breaches = 0")
    )


def summarize_error_causes(runs: DataFrame) -> DataFrame:
    """Group failed runs by the last non-blank line of their output, with numbers replaced by ``#``."""
    cause = F.regexp_replace(last_filled_line(F.col("console_output")), "[0-9]+", "#")
    failures_by_cause = runs.filter(~succeeded()).groupBy(cause.alias("cause"))
    return failures_by_cause.agg(
        F.count("*").alias("failures"),
        F.count_distinct("database_name").alias("database_count"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
