"""Impact analysis before a recovery: the damage an incident caused and the data a rollback would lose."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.changelog import DELETE, find_drops, net_changes
from tablewarden.operators.merge import union_with_label


def stranded_loans(
    current_tables: Mapping[str, DataFrame], recovered_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the orphaned loans and borrowers of each missing book, and flag whether recovery restores it."""
    loan_counts = (
        current_tables["loans"]
        .filter("book_id IS NOT NULL")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("stranded_loans"),
            F.count_distinct("student_id").alias("borrowers"),
        )
    )
    current_books = current_tables["books"].select(
        "book_id", F.lit(True).alias("present")
    )
    recovered_books = recovered_tables["books"].select(
        "book_id", F.lit(True).alias("recoverable"), "title"
    )
    # An anti join would be pushed below the aggregation, sending all of a book's loans to one task (skew).
    missing_books = (
        loan_counts.join(current_books, "book_id", "left")
        .filter("present IS NULL")
        .drop("present")
    )
    return missing_books.join(recovered_books, "book_id", "left").fillna(
        {"recoverable": False}
    )


def compute_rollback_loss(
    recovered_tables: Mapping[str, DataFrame],
    later_changes: DataFrame,
    keys: Mapping[str, str],
) -> DataFrame:
    """Count the rows per table that rolling back ``later_changes`` would lose, restore, revert or leave unchanged.

    Only keys affected by those changes can differ, so the current tables are never built or read.
    """
    drops = find_drops(later_changes, list(keys))

    def count_rollback_effects(name: str) -> DataFrame:
        key = keys[name]
        columns = recovered_tables[name].columns
        net_changes_df = net_changes(
            later_changes,
            name,
            columns,
            key,
            drops[name].last if name in drops else None,
        )
        changed_df = net_changes_df.select(
            key, "op", F.when(F.col("op") != DELETE, F.struct(*columns)).alias("new")
        )
        joined_df = (
            recovered_tables[name]
            .select(key, F.struct(*columns).alias("old"))
            .join(changed_df, key, "full")
        )
        if name not in drops:
            joined_df = joined_df.withColumn("new", F.expr("if(op IS NULL, old, new)"))
        return joined_df.selectExpr(
            "count_if(old IS NULL AND new IS NOT NULL) AS rows_lost",
            "count_if(old IS NOT NULL AND new IS NULL) AS rows_revived",
            "count_if(old != new) AS rows_reverted",
            "count_if(old = new) AS rows_same",
        )

    return union_with_label(
        {name: count_rollback_effects(name) for name in keys}, "table_name"
    )
