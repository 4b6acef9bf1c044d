"""Row-level security policies implemented as filters and joins.

Policies control the contents of a published dataset or view. They do not protect against direct
access to the underlying files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewarden.operators.merge import union_all
from tablewarden.operators.skew import (
    HotKeys,
    skew_join,
    many_to_many_join,
    materialize_unless_small,
)

UNRESTRICTED_SCOPE = "everything"


@dataclass(frozen=True)
class SessionContext:
    """The reader's role and the tenant string that the application set for the session."""

    role: str
    tenant: str | None = None


@dataclass(frozen=True)
class RowPolicy:
    """Grants ``unrestricted_roles`` access to all rows, and ``tenant_roles`` to their session tenant's rows."""

    tenant_column: str
    tenant_roles: Sequence[str] = ()
    unrestricted_roles: Sequence[str] = ()

    def session_scope(self, role: Column, tenant: Column) -> Column:
        """Return the session's scope as a join key: ``UNRESTRICTED_SCOPE``, a ``row_scope``, or null for no access."""
        scope = F.when(role.isin(*self.unrestricted_roles), UNRESTRICTED_SCOPE)
        return scope.when(role.isin(*self.tenant_roles), _tenant_scope(tenant))

    def row_scope(self) -> Column:
        """Return the scope of the current row's tenant."""
        return _tenant_scope(F.col(self.tenant_column).cast("string"))


def _tenant_scope(tenant: Column) -> Column:
    return F.concat(F.lit("tenant "), tenant)


def parse_tenant_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` if it round-trips exactly. Return null for padded, zero-filled or malformed input.

    Casting the session value rather than the table column allows predicate pushdown.
    """
    value = text.try_cast(data_type)
    return F.when(value.cast("string") == text, value)


def apply_row_policies(
    df: DataFrame, policies: Sequence[RowPolicy], context: SessionContext
) -> DataFrame:
    """Return the rows that any of ``policies`` allows ``context`` to read. Access is denied by default."""
    predicates = [F.lit(False)]
    for policy in policies:
        if context.role in policy.unrestricted_roles:
            return df
        if context.role in policy.tenant_roles and context.tenant is not None:
            tenant = parse_tenant_value(
                F.lit(context.tenant), df.schema[policy.tenant_column].dataType
            )
            predicates.append(F.col(policy.tenant_column) == tenant)
    return df.filter(reduce(or_, predicates))


def publish_secure_view(
    df: DataFrame,
    name: str,
    columns: Sequence[str],
    policies: Sequence[RowPolicy],
    context: SessionContext,
) -> DataFrame:
    """Register and return a temporary view restricted to ``columns`` and the rows visible to ``context``."""
    view_df = apply_row_policies(df, policies, context).select(*columns)
    view_df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def lookup(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows where ``column`` equals ``value``, which is a literal, never parsed as SQL or a pattern."""
    return df.filter(F.col(column) == F.lit(value))


def batch_lookup(
    df: DataFrame, requests_df: DataFrame, policy: RowPolicy, column: str
) -> DataFrame:
    """Run a batch of lookups on ``column``, applying the policy to each request's session.

    ``requests_df`` has ``request_id``, ``role``, ``tenant`` and ``value``. The result has ``request_id``,
    ``found`` and the columns of ``df``: one row per match, or one null-filled row if there is none. The
    tenant is part of the join key, so a request is never joined to another tenant's rows.
    ``df`` is prefiltered to the requested values.
    """
    scope = policy.session_scope(F.col("role"), F.col("tenant"))
    probes_df = requests_df.select(
        "request_id", F.col("value").alias(column), scope.alias("_scope")
    )

    requested_values_df = materialize_unless_small(
        probes_df.dropna(subset="_scope").select(column).distinct()
    )
    candidates_df = materialize_unless_small(
        skew_join(df, requested_values_df, [column], "left_semi")
    )
    scoped_df = candidates_df.withColumn(
        "_scope", F.explode(F.array(F.lit(UNRESTRICTED_SCOPE), policy.row_scope()))
    )

    join_keys = [column, "_scope"]
    hot_keys = HotKeys(probes_df, join_keys)
    matched_df = many_to_many_join(
        scoped_df, probes_df, join_keys, right_hot=hot_keys
    ).withColumn("found", F.lit(True))
    unmatched_df = skew_join(
        probes_df,
        scoped_df.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        hot_keys,
    )
    results_df = union_all(
        [matched_df, unmatched_df.select("request_id", F.lit(False).alias("found"))]
    )
    return results_df.select("request_id", "found", *df.columns)
