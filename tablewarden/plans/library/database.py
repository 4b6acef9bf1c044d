"""Library tables, their primary and foreign keys, and the loads and deletes that enforce them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.changelog import compute_state_as_of
from tablewarden.operators.constraints import (
    Rule,
    find_orphans,
    foreign_key,
    max_length,
    not_null,
    unique,
    with_violated_rules,
)
from tablewarden.operators.deletes import DELETED_BY, ForeignKey, cascade_delete
from tablewarden.operators.merge import union_with_label
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import Draft, StoreSnapshot, Store
from tablewarden.sources.tables import SCHEMAS, TEXT, read_table

PRIMARY_KEYS = {"students": "student_id", "books": "book_id", "loans": "loan_id"}
RELATIONS = (
    ForeignKey(
        "student",
        child="loans",
        column="student_id",
        parent="students",
        parent_key="student_id",
    ),
    ForeignKey(
        "book", child="loans", column="book_id", parent="books", parent_key="book_id"
    ),
)
MAX_TEXT_LENGTH = 100
DELETED_ROWS_TABLE = "deleted_rows"


def read_library(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the base tables without applying any logged changes."""
    return {name: read_table(spark, data_dir, name) for name in PRIMARY_KEYS}


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of changes made since the base tables were exported."""
    return read_table(spark, data_dir, "library_changes")


def read_library_as_of(
    spark: SparkSession, data_dir: str, time: datetime | None
) -> dict[str, DataFrame]:
    """Return the library tables as of ``time``, or after all logged changes if it is None."""
    return compute_state_as_of(
        read_library(spark, data_dir), read_changes(spark, data_dir), PRIMARY_KEYS, time
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables, with ``table_name``, the primary key as ``row_id``, then each table's other columns."""
    return union_with_label(
        {
            name: tables[name].withColumnRenamed(key, "row_id")
            for name, key in PRIMARY_KEYS.items()
        },
        "table_name",
    )


def rejects_table_name(name: str) -> str:
    """Return the name under which a table's rejected rows are stored."""
    return f"{name}_rejected"


def load_library(source_tables: Mapping[str, DataFrame], store: Store) -> StoreSnapshot:
    """Overwrite the stored library with the source rows that satisfy its constraints.

    Parent tables load first, so a loan is rejected if its student or book is. Each table's rejected
    rows are written to a separate rejects table with their ``reasons``.
    """
    draft = store.draft("load", fresh=True)

    def load_table(name: str) -> None:
        validated_df = with_violated_rules(
            source_tables[name].to(SCHEMAS[name]),
            _build_constraints(name, draft),
            "reasons",
        )
        valid_df = validated_df.filter("reasons IS NULL").drop("reasons")
        rejected_df = validated_df.filter("reasons IS NOT NULL")
        draft.write_all({name: valid_df, rejects_table_name(name): rejected_df})

    run_concurrently(
        store.spark, lambda: load_table("students"), lambda: load_table("books")
    )
    load_table("loans")
    return draft.publish()


def _build_constraints(name: str, draft: Draft) -> list[Rule]:
    foreign_keys = {
        relation.column: relation for relation in RELATIONS if relation.child == name
    }
    return [
        unique(PRIMARY_KEYS[name]),
        *[
            not_null(column)
            for column in SCHEMAS[name].names
            if column not in foreign_keys
        ],
        *[
            max_length(field.name, MAX_TEXT_LENGTH)
            for field in SCHEMAS[name]
            if field.dataType == TEXT
        ],
        *[
            foreign_key(column, draft.read(relation.parent), relation.parent_key)
            for column, relation in foreign_keys.items()
        ],
    ]


def summarize_load(
    source_tables: Mapping[str, DataFrame], snapshot: StoreSnapshot
) -> DataFrame:
    """Count the source, loaded and rejected rows for each table."""

    def count_rows(name: str) -> DataFrame:
        dfs_by_metric = {
            "offered_rows": source_tables[name],
            "loaded_rows": snapshot.read(name),
            "rejected_rows": snapshot.read(rejects_table_name(name)),
        }
        return union_with_label(dfs_by_metric, "part").agg(
            *[
                F.count_if(F.col("part") == metric).alias(metric)
                for metric in dfs_by_metric
            ]
        )

    return union_with_label(
        {name: count_rows(name) for name in PRIMARY_KEYS}, "table_name"
    )


def find_orphaned_loans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each reference from a loan to a missing student or book."""

    def find_relation_orphans(relation: ForeignKey) -> DataFrame:
        loans = tables["loans"].select(
            "loan_id", F.col(relation.column).alias("missing_id")
        )
        return find_orphans(
            loans, "missing_id", tables[relation.parent], relation.parent_key
        )

    orphans = union_with_label(
        {relation.parent: find_relation_orphans(relation) for relation in RELATIONS},
        "parent_table",
    )
    return orphans.select("loan_id", "parent_table", "missing_id")


def delete_with_loans(
    tables: Mapping[str, DataFrame], conditions: Mapping[str, Column], store: Store
) -> StoreSnapshot:
    """Delete the rows matching ``conditions``, cascade to their loans and publish the result.

    ``deleted_rows`` lists each deleted row with its cause: ``direct``, or a cascade from its ``student``,
    its ``book`` or ``both``.
    """
    marked_tables = cascade_delete(tables, RELATIONS, conditions)
    cause = (
        F.when(F.col(DELETED_BY).contains(","), "both")
        .otherwise(F.col(DELETED_BY))
        .alias("cause")
    )
    deleted = {
        name: df.filter(F.isnotnull(DELETED_BY)).select(PRIMARY_KEYS[name], cause)
        for name, df in marked_tables.items()
    }
    remaining = {
        name: df.filter(F.isnull(DELETED_BY)).drop(DELETED_BY)
        for name, df in marked_tables.items()
    }
    draft = store.draft("delete")
    draft.write_all({**remaining, DELETED_ROWS_TABLE: union_tables(deleted)})
    return draft.publish()
