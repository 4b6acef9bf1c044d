"""Insert-only extracts, which are cheaper than a differential backup but do not capture updates or deletes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewarden.functions.numbers import rounded_ratio, total
from tablewarden.operators.compare import extract_since
from tablewarden.operators.merge import union_with_label
from tablewarden.sources.scripts import (
    STATEMENT_END,
    build_insert_statement,
    write_script,
)
from tablewarden.sources.store import StoreSnapshot, Store
from tablewarden.sources.vault import Backup

# Parent tables come first so that the script does not violate foreign key constraints.
SCRIPT_ORDER = ("books", "students", "loans")


def write_added_rows_script(
    current_tables: Mapping[str, DataFrame],
    base_tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    path: str,
    table_order: Sequence[str] = SCRIPT_ORDER,
) -> None:
    """Write an INSERT script for all rows whose key is not in ``base_tables``, including keys that fill gaps."""

    def find_added_rows(name: str) -> DataFrame:
        return (
            current_tables[name]
            .join(base_tables[name], keys[name], "left_anti")
            .select(*base_tables[name].columns)
        )

    write_script({name: find_added_rows(name) for name in table_order}, keys, path)


def compare_backup_to_script_size(backup: Backup) -> DataFrame:
    """Report each table's size in a full backup, its size as INSERT statements, and the percentage saved."""

    def compute_sizes(name: str) -> DataFrame:
        df = backup.read(name)
        statement = build_insert_statement(name, df.schema, backup.keys[name])
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(backup.release.tables[name].size_bytes)
            .cast("bigint")
            .alias("backup_bytes"),
            total(F.octet_length(statement) + len(STATEMENT_END)).alias("script_bytes"),
        )

    saved_pct = rounded_ratio(
        F.expr("100 * (script_bytes - backup_bytes)"),
        F.col("script_bytes"),
        DecimalType(12, 1),
    )
    return union_with_label(
        {name: compute_sizes(name) for name in backup.keys}, "table_name"
    ).withColumn("saved_pct", saved_pct)


def extract_above_high_water_marks(
    current_tables: Mapping[str, DataFrame],
    base_tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    store: Store,
) -> StoreSnapshot:
    """Publish the rows whose numeric key exceeds the high-water mark (maximum key) in ``base_tables``.

    This avoids a join but misses new keys that fill gaps below the mark. The high-water marks are
    recorded in the snapshot's ``marks`` note.
    """
    max_keys = {
        name: df.agg(F.max(keys[name]).alias("mark"))
        for name, df in base_tables.items()
    }
    high_water_marks = dict(union_with_label(max_keys, "name").collect())
    draft = store.draft("extract", fresh=True)
    draft.write_all(
        {
            name: extract_since(df, keys[name], high_water_marks[name])
            for name, df in current_tables.items()
        }
    )
    return draft.publish(marks=high_water_marks)
