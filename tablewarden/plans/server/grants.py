"""Apply a script of grants and revokes across the catalog and report its impact."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null
from tablewarden.operators.merge import union_with_label
from tablewarden.operators.skew import skew_join
from tablewarden.plans.server.privileges import resolve_effective_privileges
from tablewarden.sources.store import StoreSnapshot, Store

OBJECT_PRIVILEGES_TABLE = "object_privileges"
SCHEMA_PRIVILEGES_TABLE = "schema_privileges"
DEFAULT_SCHEMA = "public"
USAGE = "USAGE"


@dataclass(frozen=True)
class PrivilegeStatement:
    """A ``GRANT`` or ``REVOKE`` of a table privilege, ``ALL``, or schema ``USAGE``.

    Applies to ``object_name`` if set, otherwise to all tables and views in ``schema``.
    If neither is set, it applies to every schema.
    """

    verb: str
    privilege: str
    roles: Sequence[str]
    schema: str | None = None
    object_name: str | None = None

    def covers_schema(self) -> Column:
        """Return a predicate matching the ``schema_name`` values this statement applies to."""
        return (
            F.lit(True) if self.schema is None else F.col("schema_name") == self.schema
        )

    def covers_object(self) -> Column:
        """Return a predicate matching the catalog objects this statement applies to."""
        if self.object_name is not None:
            return F.col("object_name") == self.object_name
        return self.covers_schema() & F.col("object_kind").isin("table", "view")


type Script = Sequence[PrivilegeStatement]

# Revoke both data roles' privileges in the public schema, restrict them to it, then grant access to taxi_trips.
_DATA_ROLES = ("data_analyst", "data_entry")
LEAST_PRIVILEGE_SCRIPT = (
    PrivilegeStatement("REVOKE", "ALL", _DATA_ROLES, schema="public"),
    PrivilegeStatement("REVOKE", USAGE, _DATA_ROLES),
    PrivilegeStatement("GRANT", USAGE, _DATA_ROLES, schema="public"),
    PrivilegeStatement("GRANT", "SELECT", _DATA_ROLES, object_name="public.taxi_trips"),
    PrivilegeStatement(
        "GRANT", "INSERT", ["data_entry"], object_name="public.taxi_trips"
    ),
)


def apply_privilege_script(
    objects: DataFrame, script: Script, store: Store
) -> StoreSnapshot:
    """Publish the object and schema privileges in effect after applying ``script``.

    All roles start with ``USAGE`` on every schema. ``schema_privileges`` pairs each schema with the roles
    that appear in the script or hold a privilege in that schema.
    """
    objects = _add_schema_name(objects)
    draft = store.draft("privileges")
    entries = [
        F.when(
            statement.covers_object(),
            F.struct(F.lit(statement.verb), F.lit(role), F.lit(statement.privilege)),
        )
        for statement in script
        for role in statement.roles
    ]
    new_entries = F.array(*entries).cast(objects.schema["acl_history"].dataType)
    history = F.coalesce(F.concat("acl_history", new_entries), new_entries)
    privileges = draft.write(
        OBJECT_PRIVILEGES_TABLE,
        resolve_effective_privileges(objects.withColumn("acl_history", history)),
    )

    has_usage = F.lit(True)
    for statement in script:
        if statement.privilege == USAGE:
            applies = statement.covers_schema() & F.col("role_name").isin(
                *statement.roles
            )
            has_usage = F.when(applies, statement.verb == "GRANT").otherwise(has_usage)
    script_roles = F.lit(
        sorted({role for statement in script for role in statement.roles})
    ).cast("array<string>")
    script_pairs = objects.select(
        "schema_name", F.explode(script_roles).alias("role_name")
    )
    schema_role_pairs = script_pairs.unionByName(
        _add_schema_name(privileges).select(script_pairs.columns)
    ).distinct()
    draft.write(
        SCHEMA_PRIVILEGES_TABLE, schema_role_pairs.withColumn("may_use", has_usage)
    )
    return draft.publish()


def compute_reset_impact(
    objects: DataFrame, snapshot: StoreSnapshot, log: DataFrame
) -> DataFrame:
    """Compare privileges before a script (``objects``) and after it (``snapshot``).

    Reports whether each privilege is usable afterwards and, if not, how many logged statements would be denied.
    """
    keys = ["object_name", "role_name", "privilege_name"]
    states = {
        "held_before": resolve_effective_privileges(objects),
        "held_after": snapshot.read(OBJECT_PRIVILEGES_TABLE),
    }
    combined = _add_schema_name(union_with_label(states, "state"))
    combined = skew_join(
        combined,
        snapshot.read(SCHEMA_PRIVILEGES_TABLE),
        ["schema_name", "role_name"],
        "left",
    )
    is_usable = F.bool_or((F.col("state") == "held_after") & F.col("may_use")).alias(
        "usable"
    )
    comparison = combined.groupBy(*keys).agg(
        *[F.bool_or(F.col("state") == name).alias(name) for name in states], is_usable
    )
    usage_counts = log.groupBy(
        "object_name", "role_name", F.col("command_tag").alias("privilege_name")
    ).count()
    denied_count = zero_if_null(F.when(~F.col("usable"), F.col("count"))).alias(
        "refused_statements"
    )
    return comparison.join(usage_counts, keys, "left").select(
        *comparison.columns, denied_count
    )


def _add_schema_name(df: DataFrame) -> DataFrame:
    name = F.col("object_name")
    schema = F.when(name.contains("."), F.substring_index(name, ".", 1)).otherwise(
        DEFAULT_SCHEMA
    )
    return df.withColumn("schema_name", schema)
