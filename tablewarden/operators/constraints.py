"""Table constraint checks, since Parquet enforces none. As in SQL, only NOT NULL rejects null values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.merge import union_all
from tablewarden.operators.ranking import find_duplicate_keys
from tablewarden.operators.skew import HotKeys, skew_join, materialize_unless_small


class ConstraintError(ValueError):
    """Raised when a table about to be published violates its constraints."""


@dataclass(frozen=True)
class RowRule:
    """A constraint evaluated on each row independently."""

    column: str
    name: str
    broken: Column


@dataclass(frozen=True)
class TableRule:
    """A constraint that depends on other rows. ``bad_values`` returns a table's distinct violating values."""

    column: str
    name: str
    bad_values: Callable[[DataFrame], DataFrame]


Rule = RowRule | TableRule


def not_null(column: str) -> RowRule:
    """Require the value to be non-null."""
    return RowRule(column, "not_null", F.isnull(column))


def max_length(column: str, limit: int) -> RowRule:
    """Require the string to have at most ``limit`` code points."""
    return RowRule(column, "max_length", F.length(column) > limit)


def allowed_values(column: str, values: Sequence[str]) -> RowRule:
    """Require the string to exactly match one of ``values``."""
    return RowRule(column, "allowed_values", ~F.col(column).isin(*values))


def parseable_by(column: str, parse: Callable[[Column], Column]) -> RowRule:
    """Require the string to parse as the column's type. ``parse`` must return null for invalid input."""
    return RowRule(column, "type", F.isnotnull(column) & parse(F.col(column)).isNull())


def unique(column: str) -> TableRule:
    """Require unique values. Every row with a duplicated value is a violation."""
    return TableRule(
        column, "unique", lambda df: find_duplicate_keys(df, [column]).select(column)
    )


def foreign_key(
    column: str, parent_df: DataFrame, parent_key: str | None = None
) -> TableRule:
    """Require the value to exist in ``parent_df``. ``parent_key`` defaults to ``column``."""
    parent_keys_df = parent_df.select(F.col(parent_key or column).alias(column))
    return TableRule(
        column,
        "foreign_key",
        lambda df: df.select(column)
        .dropna()
        .distinct()
        .join(parent_keys_df, column, "left_anti"),
    )


def find_violating_rows(df: DataFrame, rule: TableRule) -> DataFrame:
    """Return the rows that violate ``rule``."""
    bad_values_df = materialize_unless_small(rule.bad_values(df))
    return skew_join(
        df.filter(F.isnotnull(rule.column)), bad_values_df, [rule.column], "left_semi"
    )


def find_orphans(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null ``column`` has no matching key in ``parent_df``."""
    return find_violating_rows(child_df, foreign_key(column, parent_df, parent_key))


def _violation_struct(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.name).alias("rule_name"),
        F.col(rule.column).cast("string").alias("bad_value"),
    )


def _rule_label(rule: Rule) -> str:
    return f"{rule.column}:{rule.name}"


def check_constraints(df: DataFrame, rules: Sequence[Rule], row_id: str) -> DataFrame:
    """Return one row per input row and violated rule: ``row_id``, ``column_name``, ``rule_name``, ``bad_value``."""
    violation_dfs = []
    row_checks = [
        F.when(rule.broken, _violation_struct(rule))
        for rule in rules
        if isinstance(rule, RowRule)
    ]
    if row_checks:
        violation_dfs.append(
            df.select(
                row_id, F.explode(F.array(*row_checks)).alias("violation")
            ).dropna(subset="violation")
        )
    for rule in rules:
        if isinstance(rule, TableRule):
            values_df = df.select(*dict.fromkeys([row_id, rule.column]))
            violation_dfs.append(
                find_violating_rows(values_df, rule).select(
                    row_id, _violation_struct(rule).alias("violation")
                )
            )
    return union_all(violation_dfs).select(row_id, "violation.*")


def with_violated_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> DataFrame:
    """Add a column listing each row's violated rules as ``column:rule``, or null if the row is valid."""
    flagged_df, labels = df, []
    for index, rule in enumerate(rules):
        if isinstance(rule, TableRule):
            flag_column = f"_broken_{index}"
            bad_values_df = materialize_unless_small(
                rule.bad_values(df).withColumn(flag_column, F.lit(True))
            )
            flagged_df = skew_join(
                flagged_df,
                bad_values_df,
                [rule.column],
                "left",
                HotKeys(df, [rule.column]),
            )
            labels.append(F.when(F.col(flag_column), _rule_label(rule)))
        else:
            labels.append(F.when(rule.broken, _rule_label(rule)))
    return flagged_df.select(
        *df.columns, F.nullif(F.concat_ws(",", *labels), F.lit("")).alias(name)
    )


def enforce_constraints(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``ConstraintError`` if any rule is violated. The message lists the rules but no data values."""
    violation_dfs = [
        rule.bad_values(df).select(F.lit(_rule_label(rule)).alias("rule"))
        for rule in rules
        if isinstance(rule, TableRule)
    ]
    row_checks = [
        F.when(rule.broken, _rule_label(rule))
        for rule in rules
        if isinstance(rule, RowRule)
    ]
    if row_checks:
        violation_dfs.append(df.select(F.coalesce(*row_checks).alias("rule")).dropna())
    violated_rules = sorted(
        row.rule for row in union_all(violation_dfs).distinct().collect()
    )
    if violated_rules:
        raise ConstraintError(f"broken constraints: {', '.join(violated_rules)}")


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return F.coalesce(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
