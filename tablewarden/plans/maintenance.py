"""Maintenance for published tables: file compaction and storage usage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import pretty_size
from tablewarden.operators.fingerprints import fingerprints, verify_fingerprints
from tablewarden.operators.layout import fill_files_evenly
from tablewarden.operators.merge import union_with_label
from tablewarden.operators.statistics import column_statistics
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import StoreSnapshot, Store
from tablewarden.sources.usage import get_disk_usage
from tablewarden.sources.vault import is_backup

ROWS_PER_FILE = 5_000_000


def statistics_table_name(name: str) -> str:
    """Return the name of the table that stores the column statistics for ``name``."""
    return f"{name}_statistics"


def compaction_report_table_name(name: str) -> str:
    """Return the name of the table that stores the latest compaction report for ``name``."""
    return f"{name}_compaction"


def compact_table(
    store: Store, name: str, rows_per_file: int = ROWS_PER_FILE, flat: bool = False
) -> StoreSnapshot:
    """Compact a table into one directory of evenly sized files and refresh its statistics.

    Existing partitioning (e.g. by month) is preserved unless ``flat`` is set. The new copy is published
    only after its fingerprint matches that of the old copy, which stays on disk. File counts and sizes
    before and after compaction are written to ``<name>_compaction``.
    """
    spark = store.spark
    draft = store.draft("compaction")
    original = draft.read(name)
    old_paths = draft.paths(name)
    partition_by = () if flat else draft.tables[name].partition_by
    with Scratch(spark):
        compacted, expected_fingerprints = run_concurrently(
            spark,
            lambda: draft.write(
                name,
                fill_files_evenly(original, rows_per_file, partition_by),
                partition_by,
            ),
            lambda: fingerprints({name: original}),
        )

    def write_compaction_report() -> None:
        usage = {
            "before": get_disk_usage(spark, old_paths),
            "after": get_disk_usage(spark, draft.paths(name)),
        }
        draft.write(
            compaction_report_table_name(name), union_with_label(usage, "stage")
        )

    actual_fingerprints, *_ = run_concurrently(
        spark,
        lambda: fingerprints({name: compacted}),
        lambda: draft.write(statistics_table_name(name), column_statistics(compacted)),
        write_compaction_report,
    )
    verify_fingerprints(actual_fingerprints, expected_fingerprints)
    return draft.publish()


def build_storage_report(snapshot: StoreSnapshot) -> DataFrame:
    """Return the row count, data file count and size of each table in a snapshot."""
    if not snapshot.tables:
        raise LookupError(f"nothing is published in {snapshot.store.root}")

    def get_table_usage(name: str) -> DataFrame:
        row_count = snapshot.read(name).agg(F.count("*")).scalar()
        return get_disk_usage(snapshot.store.spark, snapshot.paths(name)).select(
            row_count.alias("row_count"), "*"
        )

    sizes = union_with_label(
        {name: get_table_usage(name) for name in snapshot.tables}, "dataset_name"
    )
    return sizes.withColumn("size_text", pretty_size(F.col("size_bytes")))


def find_superseded_folders(store: Store, keep_releases: int) -> DataFrame:
    """Return the directories not referenced by the last ``keep_releases`` snapshots, for manual cleanup.

    Backup stores are rejected: their older snapshots are backups, which expire according to the retention log.
    """
    if keep_releases < 1:
        raise ValueError(
            f"at least the latest release must be kept, not {keep_releases}"
        )
    snapshots = [store.release(version) for version in store.numbers()]
    if any(map(is_backup, snapshots)):
        raise ValueError(f"{store.root} is a vault")
    latest_references = {
        path: {"table_name": name, "path": path, "last_release": snapshot.number}
        for snapshot in snapshots
        for name in snapshot.tables
        for path in snapshot.paths(name)
    }
    superseded = [
        ref
        for ref in latest_references.values()
        if ref["last_release"] <= len(snapshots) - keep_releases
    ]
    return create_small_dataframe(
        store.spark, superseded, "table_name string, path string, last_release bigint"
    )
