"""Database health metrics derived from the change log: archive backlog and dead rows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.times import truncate_to_hour, units_between
from tablewarden.operators.changelog import (
    DELETE,
    find_drops,
    row_changes,
    compute_state_as_of,
)
from tablewarden.operators.merge import union_with_label

# A table is due for a vacuum when its dead rows exceed VACUUM_MIN_ROWS plus VACUUM_PERCENT of its live rows.
VACUUM_MIN_ROWS = 50
VACUUM_PERCENT = 20


def compute_archive_backlog(changes: DataFrame) -> DataFrame:
    """Count the changes committed, archived and still unarchived at the end of each hour, per table.

    Only archived changes can be replayed, so a crash would lose the backlog. An hour is omitted only if it
    has no activity and no backlog. The running total is computed after aggregating to one row per hour.
    """
    commit_ts = F.col("commit_ts")
    archive_ts = F.greatest("archived_at", "commit_ts")
    distinct_changes = changes.select(
        "change_seq", "table_name", "commit_ts", "archived_at"
    ).distinct()
    events = distinct_changes.withColumn("is_commit", F.explode(F.lit([True, False])))
    is_commit = F.col("is_commit")
    events_by_hour = events.groupBy(
        "table_name",
        truncate_to_hour(F.when(is_commit, commit_ts).otherwise(archive_ts)).alias(
            "hour"
        ),
    )
    hourly_counts = events_by_hour.agg(
        F.count_if(is_commit).alias("committed"),
        F.count_if(~is_commit).alias("archived"),
        F.max(
            F.when(
                is_commit, units_between(commit_ts, archive_ts, timedelta(seconds=1))
            )
        ).alias("longest_wait_s"),
    )
    table_window = Window.partitionBy("table_name").orderBy("hour")
    backlog = F.sum(F.col("committed") - F.col("archived")).over(table_window)
    idle_hours = (
        units_between(
            F.col("hour"), F.lead("hour").over(table_window), timedelta(hours=1)
        )
        - 1
    )
    active_hours = hourly_counts.withColumns(
        {"at_risk": backlog, "quiet_hours": idle_hours}
    )
    return active_hours.withColumn(
        "later", F.expr("explode(sequence(0, if(at_risk > 0, quiet_hours, 0)))")
    ).selectExpr(
        "table_name",
        "hour + later * INTERVAL 1 HOUR AS hour",
        "if(later = 0, committed, 0) AS committed",
        "if(later = 0, archived, 0) AS archived",
        "if(later = 0, longest_wait_s, NULL) AS longest_wait_s",
        "at_risk",
    )


def dead_rows(
    base_tables: Mapping[str, DataFrame], changes: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Count each table's live rows and dead row versions, and flag whether a vacuum is due.

    Updates and deletes leave dead versions. Counting starts from the base table, or from the table's
    last drop, which reclaims all earlier versions.
    """
    drops = find_drops(changes, list(base_tables))
    live_tables = compute_state_as_of(base_tables, changes, keys)

    def count_row_versions(name: str) -> DataFrame:
        writes = row_changes(changes, name, keys[name]).filter(F.col("op") != DELETE)
        dfs_by_source = {"live": live_tables[name].select()}
        if name in drops:
            writes = writes.filter(drops[name].last.precedes_row())
        else:
            dfs_by_source["base"] = base_tables[name].select()
        dfs_by_source["logged"] = writes.select("change_seq").distinct().select()
        is_live = F.col("part") == "live"
        return union_with_label(dfs_by_source, "part").agg(
            F.count_if(is_live).alias("live_rows"),
            (F.count_if(~is_live) - F.count_if(is_live)).alias("dead_rows"),
        )

    is_vacuum_due = 100 * (
        F.col("dead_rows") - VACUUM_MIN_ROWS
    ) > VACUUM_PERCENT * F.col("live_rows")
    return union_with_label(
        {name: count_row_versions(name) for name in base_tables}, "table_name"
    ).withColumn("vacuum_due", is_vacuum_due)
