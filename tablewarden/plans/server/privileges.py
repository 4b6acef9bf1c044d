"""Resolve effective privileges, audit unauthorized access and find unused grants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.operators.skew import HotKeys, skew_join, materialize_unless_small

# Table-level privileges; ALL expands to this list.
PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE"]
SUPERUSERS = ("db_admin",)


def resolve_effective_privileges(objects: DataFrame) -> DataFrame:
    """Return each ``(object_name, role_name, privilege_name)`` whose latest ACL entry is a grant."""
    entries = objects.select(
        "object_name", F.posexplode("acl_history").alias("turn", "entry")
    )
    entries = entries.filter(
        "entry.verb IN ('GRANT', 'REVOKE') AND entry.role_name IS NOT NULL"
    )
    privilege = F.col("entry.privilege_name")
    expanded = F.explode(
        F.when(privilege == "ALL", F.lit(PRIVILEGES)).when(
            privilege.isin(PRIVILEGES), F.array(privilege)
        )
    )
    acl_changes = entries.select(
        "object_name",
        "entry.role_name",
        expanded.alias("privilege_name"),
        "turn",
        "entry.verb",
    )
    latest_state = acl_changes.groupBy(
        "object_name", "role_name", "privilege_name"
    ).agg(F.max_by(F.col("verb") == "GRANT", "turn").alias("held"))
    return latest_state.filter("held").drop("held")


def audit_access(
    log: DataFrame, objects: DataFrame, superusers: Sequence[str] = SUPERUSERS
) -> DataFrame:
    """Mark every logged data access as ``allowed`` or not, with the ``reason``."""
    accesses = log.filter(F.col("command_tag").isin(PRIVILEGES))
    accesses = accesses.select(
        "statement_id", "role_name", "object_name", "command_tag"
    )
    join_keys = ["object_name", "role_name", "command_tag"]
    known_objects = objects.select("object_name", F.lit(True).alias("known"))
    grants = (
        resolve_effective_privileges(objects)
        .toDF(*join_keys)
        .withColumn("granted", F.lit(True))
    )

    hot_keys = HotKeys(accesses, ["object_name"])
    joined = skew_join(accesses, known_objects, ["object_name"], "left", hot_keys)
    joined = skew_join(
        joined, materialize_unless_small(grants), join_keys, "left", hot_keys
    )
    is_superuser = F.col("role_name").isin(*superusers)
    is_allowed = is_superuser | F.isnotnull("granted")
    reason = (
        F.when(is_superuser, "superuser")
        .when(F.isnull("known"), "unknown_object")
        .when(F.col("granted"), "granted")
        .otherwise("not_granted")
    )
    return joined.select(
        *accesses.columns, is_allowed.alias("allowed"), reason.alias("reason")
    )


def find_unused_privileges(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Find effective privileges that were never used, with the role's ``other_statements`` count on the object."""
    commands = [
        F.when(F.bool_or(F.col("command_tag") == privilege), privilege)
        for privilege in PRIVILEGES
    ]
    activity = log.groupBy("object_name", "role_name").agg(
        F.count("*").alias("statements"), F.array(*commands).alias("commands")
    )
    grants = resolve_effective_privileges(objects)
    is_used = F.array_contains("commands", F.col("privilege_name")).eqNullSafe(True)
    unused = grants.join(activity, ["object_name", "role_name"], "left").filter(
        ~is_used
    )
    return unused.select(
        *grants.columns, zero_if_null("statements").alias("other_statements")
    )
