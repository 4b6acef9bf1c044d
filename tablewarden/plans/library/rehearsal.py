"""Verify that the stored backups of all branches are restorable, without restoring them.

A manifest holds each table's row count and sum of row digests, both of which are additive. The restored
fingerprint of a differential is therefore that of its full backup, minus the replaced rows, plus its own
rows. Each full backup is read and hashed only once, regardless of how many differentials depend on it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.digests import row_digest
from tablewarden.functions.numbers import zero_if_null, total
from tablewarden.operators.merge import union_all
from tablewarden.operators.skew import skew_join
from tablewarden.plans.library.database import PRIMARY_KEYS
from tablewarden.runtime.scratch import Scratch, materialize
from tablewarden.sources.tables import SCHEMAS
from tablewarden.sources.vault import FULL

VERDICT_VALID = "sound"


def verify_stored_backups(catalog: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return one row per catalogued backup and library table, with the first matching ``verdict``.

    - ``unfinished``: the backup did not complete.
    - ``no_base``: a differential does not reference a completed full backup of the same branch.
    - ``altered``: the restored row count or digest would differ from the manifest.
    - ``unverifiable``: the table, its row count or its digest is missing from the manifest.
    - ``sound``: none of the above. A backup is ``restorable`` if all its tables are ``sound``.

    Corruption in a full backup propagates to its differentials, unless they replace the corrupt rows.
    Stored rows of backups that are not in the catalog are ignored.
    """
    with Scratch(catalog.sparkSession) as scratch:
        base_backups = scratch.keep(_find_usable_base_backups(catalog))
        fingerprints = scratch.keep(
            _compute_restored_fingerprints(stored_rows, base_backups)
        )
    tables = catalog.join(base_backups, "backup_id", "left").withColumn(
        "table_name", F.explode(F.lit(list(PRIMARY_KEYS)))
    )
    expected = F.get(
        F.filter("manifest", lambda entry: entry["table_name"] == F.col("table_name")),
        0,
    )
    matches_manifest = (expected["row_count"] == zero_if_null("row_count")) & (
        expected["digest"] == zero_if_null("digest")
    )
    verdict = (
        F.when(F.isnull("finished_at"), "unfinished")
        .when((F.col("backup_type") != FULL) & F.isnull("full_id"), "no_base")
        .when(~matches_manifest, "altered")
        .when(matches_manifest, VERDICT_VALID)
        .otherwise("unverifiable")
    )
    results = tables.join(fingerprints, ["backup_id", "table_name"], "left").select(
        "backup_id",
        "branch_name",
        "backup_type",
        "taken_at",
        "table_name",
        expected["row_count"].alias("expected_rows"),
        zero_if_null("row_count").alias("restored_rows"),
        verdict.alias("verdict"),
    )
    return results.withColumn(
        "restorable",
        F.bool_and(F.col("verdict") == VERDICT_VALID).over(
            Window.partitionBy("backup_id")
        ),
    )


def _find_usable_base_backups(catalog: DataFrame) -> DataFrame:
    """Return ``(backup_id, full_id)`` for differentials based on a completed full backup of the same branch."""
    is_full = F.col("backup_type") == FULL
    full_backups = catalog.filter(is_full & F.isnotnull("finished_at")).selectExpr(
        "backup_id AS full_id", "branch_name"
    )
    differentials = catalog.filter(~is_full).selectExpr(
        "backup_id", "base_backup_id AS full_id", "branch_name"
    )
    return skew_join(
        differentials, full_backups, ["full_id", "branch_name"], "left_semi"
    ).drop("branch_name")


def _compute_restored_fingerprints(
    stored_rows: DataFrame, base_backups: DataFrame
) -> DataFrame:
    """Compute ``(backup_id, table_name, row_count, digest)`` for each table as it would be restored."""
    digests = [
        F.when(
            F.col("table_name") == name,
            row_digest(["row_id", *SCHEMAS[name].names[1:]]),
        )
        for name in PRIMARY_KEYS
    ]
    not_deleted = ~F.col("change_kind").eqNullSafe("delete")
    metrics = {
        "row_count": not_deleted.cast("bigint"),
        "digest": F.when(not_deleted, F.coalesce(*digests)),
    }
    by_key = materialize(
        _aggregate_fingerprints(stored_rows.withColumns(metrics), "row_id")
    )
    by_table = materialize(_aggregate_fingerprints(by_key))

    base_totals = skew_join(
        base_backups, by_table.withColumnRenamed("backup_id", "full_id"), ["full_id"]
    )
    changed_keys = skew_join(
        by_key.select("backup_id", "table_name", "row_id"), base_backups, ["backup_id"]
    )
    replaced = changed_keys.join(
        by_key.withColumnRenamed("backup_id", "full_id"),
        ["full_id", "table_name", "row_id"],
    )
    retractions = replaced.withColumns({name: -F.col(name) for name in metrics})
    return _aggregate_fingerprints(
        union_all(
            [df.select(by_table.columns) for df in (by_table, base_totals, retractions)]
        )
    )


def _aggregate_fingerprints(df: DataFrame, *extra_group_keys: str) -> DataFrame:
    sums = [total(name).alias(name) for name in ("row_count", "digest")]
    return df.groupBy("backup_id", "table_name", *extra_group_keys).agg(*sums)
