"""Test merges, comparisons, constraints, deletes and row policies on hand-written rows."""

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import constraints
from tablewarden.operators.compare import (
    apply_differential,
    find_row_count_mismatches,
    diff_snapshot,
    extract_since,
    verify_copy,
)
from tablewarden.operators.deletes import ForeignKey, cascade_delete, restricted_delete
from tablewarden.operators.fingerprints import (
    FingerprintObserver,
    VerificationError,
    fingerprints,
    verify_fingerprints,
)
from tablewarden.operators.merge import insert_if_absent, upsert
from tablewarden.operators.policies import (
    RowPolicy,
    SessionContext,
    apply_row_policies,
    lookup,
    publish_secure_view,
)
from tablewarden.operators.ranking import (
    best_per_key,
    find_duplicate_keys,
    top_n_per_key,
)
from tests.support import frame, collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, "id bigint, value string", rows)


def test_upsert_overwrites_existing_values_even_with_null(pairs):
    merged_df = upsert(
        pairs((1, "old"), (2, "old")), pairs((2, None), (3, "new")), ["id"]
    )
    assert collect_sorted(merged_df) == [(1, "old"), (2, None), (3, "new")]


def test_insert_if_absent_preserves_existing_rows_and_is_idempotent(pairs):
    source_df = pairs((1, "new"), (2, "new"), (2, "new"))
    merged_df = insert_if_absent(pairs((1, "old")), source_df, ["id"])
    assert (
        collect_sorted(merged_df)
        == collect_sorted(insert_if_absent(merged_df, source_df, ["id"]))
        == [(1, "old"), (2, "new")]
    )


def test_ranking_keeps_whole_rows_and_ranks_null_lowest(pairs):
    df = pairs((1, "a"), (1, None), (1, "b"), (2, None), (None, "x"), (None, "y"))
    assert collect_sorted(best_per_key(df, ["id"], ["value"], count_as="n")) == [
        (None, "y", 2),
        (1, "b", 3),
        (2, None, 1),
    ]
    assert collect_sorted(
        top_n_per_key(df.filter("id = 1"), ["id"], [F.desc("value")], 2, "rank")
    ) == [(1, "a", 2), (1, "b", 1)]
    assert collect_sorted(find_duplicate_keys(df, ["id"])) == [(1, 3, 2)]


def test_applying_differential_to_base_reproduces_current_table(pairs):
    base_df = pairs((1, None), (2, "a"), (3, "a"), (4, None))
    current_df = pairs((1, None), (2, None), (5, None))
    diff_df = diff_snapshot(current_df, base_df, ["id"])
    assert collect_sorted(diff_df, "id", "change_kind") == [
        (2, "update"),
        (3, "delete"),
        (4, "delete"),
        (5, "insert"),
    ]
    applied_df = apply_differential(base_df, diff_df, ["id"])
    assert (
        collect_sorted(applied_df)
        == collect_sorted(apply_differential(applied_df, diff_df, ["id"]))
        == collect_sorted(current_df)
    )


def test_high_water_mark_extract_misses_backfilled_keys(pairs):
    df = pairs((10, "fills a gap"), (20, "the mark"), (21, "new"))
    assert collect_sorted(extract_since(df, "id", 20), "id") == [(21,)]
    assert extract_since(df, "id", None).count() == 3


def test_tables_without_key_are_compared_as_multisets(pairs):
    source_df = pairs((1, "a"), (1, "a"), (2, None), (None, None))
    copy_df = pairs((1, "a"), (2, ""), (None, None))
    assert collect_sorted(find_row_count_mismatches(source_df, copy_df)) == [
        (1, "a", 2, 1),
        (2, None, 1, 0),
        (2, "", 0, 1),
    ]
    assert collect_sorted(
        verify_copy(source_df, copy_df), "missing_rows", "extra_rows", "verified"
    ) == [(2, 1, False)]
    assert collect_sorted(
        verify_copy(source_df, source_df.select("value", "id")), "verified"
    ) == [(True,)]
    with pytest.raises(ValueError, match="schema"):
        find_row_count_mismatches(source_df, copy_df.drop("value"))


def test_fingerprints_ignore_row_order_but_not_duplicates(pairs):
    df = pairs((1, "a"), (1, "a"), (2, "b"))
    table_fingerprints = fingerprints(
        {
            "rows": df,
            "shuffled": df.repartition(3),
            "other": pairs((2, "b"), (3, "c"), (3, "c")),
        }
    )
    observer = FingerprintObserver("id", portable=True)
    observer.attach(df).write.format("noop").mode("append").save()
    assert observer.read().max_id == 2
    verify_fingerprints(
        {"rows": table_fingerprints["shuffled"]}, {"rows": observer.read()}
    )
    with pytest.raises(VerificationError):
        verify_fingerprints({"rows": table_fingerprints["other"]}, table_fingerprints)


def test_only_not_null_constraint_rejects_nulls(spark, pairs):
    df = pairs((1, "a"), (2, "a"), (3, None), (4, None), (5, "long"))
    rules = [
        constraints.not_null("value"),
        constraints.unique("value"),
        constraints.max_length("value", 3),
        constraints.allowed_values("value", ["a"]),
        constraints.foreign_key("value", frame(spark, "code string", [("a",)]), "code"),
    ]
    expected_violations = [
        (1, "unique"),
        (2, "unique"),
        (3, "not_null"),
        (4, "not_null"),
    ]
    expected_violations += [
        (5, "allowed_values"),
        (5, "foreign_key"),
        (5, "max_length"),
    ]
    assert (
        collect_sorted(
            constraints.check_constraints(df, rules, "id"), "id", "rule_name"
        )
        == expected_violations
    )
    reasons = dict(
        collect_sorted(
            constraints.with_violated_rules(df, rules[1:], "reasons"), "id", "reasons"
        )
    )
    assert (reasons[3], reasons[5]) == (
        None,
        "value:max_length,value:allowed_values,value:foreign_key",
    )

    constraints.enforce_constraints(df.filter("id = 1"), rules)
    with pytest.raises(
        constraints.ConstraintError, match="value:not_null, value:unique"
    ):
        constraints.enforce_constraints(df, rules[:2])


def test_delete_cascades_to_grandchildren_but_not_to_orphans(spark):
    def make_df(*rows):
        return frame(spark, "id bigint, parent bigint", rows)

    tables = {
        "c": make_df((1, 1), (2, 2)),
        "b": make_df((1, 1), (2, 9), (3, None)),
        "a": make_df((1, 0), (2, None)),
    }
    foreign_keys = [
        ForeignKey("via_a", "b", "parent", "a", "id"),
        ForeignKey("via_b", "c", "parent", "b", "id"),
    ]
    marked_tables = cascade_delete(tables, foreign_keys, {"a": F.col("parent") == 0})
    assert {
        name: collect_sorted(df, "id", "deleted_by")
        for name, df in marked_tables.items()
    } == {
        "a": [(1, "direct"), (2, None)],
        "b": [(1, "via_a"), (2, None), (3, None)],
        "c": [(1, "via_b"), (2, None)],
    }


def test_child_rows_block_restricted_delete(pairs):
    parent_df = pairs((1, "go"), (2, "go"), (3, None))
    child_df = pairs((1, "x"), (1, "y"), (None, "z"))
    result_df = restricted_delete(parent_df, child_df, "id", F.col("value") == "go")
    assert collect_sorted(result_df, "id", "blocking_rows", "outcome") == [
        (1, 2, "blocked"),
        (2, 0, "deleted"),
        (3, 0, None),
    ]


POLICY = RowPolicy("id", tenant_roles=["user"], unrestricted_roles=["admin"])


@pytest.mark.parametrize(
    ("role", "tenant", "visible"),
    [
        ("admin", None, 3),
        ("user", "7", 2),
        ("user", "9", 0),
        ("user", None, 0),
        ("user", " 7", 0),
        ("user", "07", 0),
        ("user", "7 OR true", 0),
        ("guest", "7", 0),
    ],
)
def test_row_policy_denies_by_default(pairs, role, tenant, visible):
    df = pairs((7, "a"), (7, "b"), (8, "c"))
    assert (
        apply_row_policies(df, [POLICY], SessionContext(role, tenant)).count()
        == visible
    )


def test_secure_view_filters_rows_before_dropping_tenant_column(spark, pairs):
    publish_secure_view(
        pairs((7, "a"), (8, "b")),
        "own_values",
        ["value"],
        [POLICY],
        SessionContext("user", "8"),
    )
    assert collect_sorted(spark.sql("SELECT * FROM own_values")) == [("b",)]


def test_lookup_treats_sql_injection_payloads_as_literals(pairs):
    # The SQL injection payloads are synthetic test data.
    df = pairs((1, "a"), (2, "b"))
    assert [
        lookup(df, "value", text).count() for text in ("a", "a' OR 'x'='x", "%", None)
    ] == [1, 0, 0, 0]
