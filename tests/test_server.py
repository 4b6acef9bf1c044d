"""Tests for privileges, layout recommendations and SQL injection detection using hand-written logs."""

from pyspark.sql import functions as F

from tablewarden.plans.server.advice import recommend_layouts
from tablewarden.plans.server.grants import (
    PrivilegeStatement,
    apply_privilege_script,
    compute_reset_impact,
)
from tablewarden.plans.server.injection import find_suspected_injections
from tablewarden.plans.server.privileges import (
    audit_access,
    resolve_effective_privileges,
)
from tablewarden.plans.server.queries import layout_advice
from tests.support import read_input_rows, collect_sorted, table

GIGABYTE = 1024**3


def test_latest_grant_or_revoke_determines_effective_privilege(spark):
    acl_history = [
        ("GRANT", "clerk", "ALL"),
        ("REVOKE", "clerk", "DELETE"),
        ("REVOKE", "guest", "ALL"),
    ]
    acl_history += [
        ("GRANT", "guest", "SELECT"),
        ("GRANT", "gone", "INSERT"),
        ("REVOKE", "gone", "ALL"),
    ]
    objects_df = table(
        spark,
        "db_objects",
        [{"object_name": "t", "object_kind": "table", "acl_history": acl_history}],
    )
    privilege_counts = collect_sorted(
        resolve_effective_privileges(objects_df).groupBy("role_name").count()
    )
    assert privilege_counts == [("clerk", 4), ("guest", 1)]

    accesses = [("clerk", "UPDATE", "t"), ("clerk", "DELETE", "t")]
    accesses += [("clerk", "SELECT", "x"), ("db_admin", "DELETE", "x")]
    log = [
        (statement_id, None, role, None, *operation)
        for statement_id, (role, *operation) in enumerate(accesses)
    ]
    audit_rows = collect_sorted(
        audit_access(table(spark, "statement_log", log), objects_df),
        "statement_id",
        "reason",
    )
    assert [reason for _, reason in audit_rows] == [
        "granted",
        "not_granted",
        "unknown_object",
        "superuser",
    ]


def test_layout_advice_uses_filter_with_highest_total_duration(spark):
    sizes = {
        "events": 50 * GIGABYTE,
        "orders": GIGABYTE,
        "tiny": 1000,
        "unfiltered": GIGABYTE,
    }
    statements = [
        (
            "events",
            "SELECT * FROM events e WHERE e.seen_at >= '2026-01-01' AND e.seen_at < '2026-02-01'",
            9000,
        ),
        ("events", "SELECT * FROM events WHERE id = 1", 500),
        ("events", "SELECT * FROM events WHERE id = 2", 500),
        ("orders", "UPDATE orders SET paid = 1 WHERE (owner IN (1, 2))", 3000),
        ("orders", "SELECT 'where paid = 1' FROM orders", 9000),
        ("tiny", "select 1 from tiny where k between $1 and $2", 1000),
        ("unfiltered", "SELECT count(*) FROM unfiltered", 9000),
        ("unknown", "SELECT 1 FROM unknown WHERE k = 1", 9000),
    ]
    objects_df = table(
        spark,
        "db_objects",
        [(name, "table", None, None, size) for name, size in sizes.items()],
    )
    log = [
        dict(zip(("object_name", "statement_text", "duration_us"), statement))
        for statement in statements
    ]
    advice_df = recommend_layouts(
        table(spark, "statement_log", log).withColumn("command_tag", F.lit("SELECT")),
        objects_df,
    )
    assert collect_sorted(
        advice_df,
        "table_name",
        "advice",
        "column_name",
        "filter_kind",
        "share_of_table_time",
    ) == [
        ("events", "partition_by_month", "seen_at", "range", 0.9),
        ("orders", "cluster", "owner", "equality", 0.25),
        ("tiny", "keep", "k", "range", 1.0),
    ]


def test_layout_advice_is_unique_per_table_and_uses_only_referenced_columns(
    spark, data_dir
):
    advice = layout_advice(spark, data_dir).collect()
    log = read_input_rows(data_dir, "statement_log")
    assert len({row.table_name for row in advice}) == len(advice) and bool(
        advice
    ) == bool(log)
    for row in advice:
        statements = [
            (entry["statement_text"] or "").lower()
            for entry in log
            if entry["object_name"] == row.table_name
        ]
        assert (
            0
            < row.filtered_calls
            <= sum(row.column_name in text for text in statements)
        )


def test_injection_detection_distinguishes_attacks_from_benign_input(spark):
    # The injection payloads are synthetic test data.
    conditions = [
        "1' OR 'a'='a",
        "1' OR TRUE --",
        "1' OR 'a' LIKE 'a",
        "1 OR 1=1",
        "1'\tOR\t'1'='1",
        "' or ''='",
    ]
    attacks = {
        **dict.fromkeys(
            [*conditions, "1') or (1<2) --", "1' AND pg_sleep(5) IS NULL"],
            "added_condition",
        ),
        **dict.fromkeys(
            ["1') union all select 2", "1' UNION/**/SELECT 1", "1'\nUNION\nSELECT\n1"],
            "union_select",
        ),
        **dict.fromkeys(["1'; --", "1; DROP TABLE t"], "stacked_statement"),
        "1' ORDER BY 3 --": "column_probe",
        "1' --": "cut_off",
    }
    benign_inputs = [
        None,
        "",
        "%",
        "d'orel",
        "rock 'n' roll",
        "a = b or c = d",
        "1 or 2",
        "'1' or '2'",
        "1; 2",
        "no=1",
    ]
    benign_inputs += [
        "the boys' and girls' order",
        "12 (return)",
        "credit union selection",
    ]
    log_df = table(
        spark,
        "statement_log",
        [{"bound_value": value} for value in [*attacks, *benign_inputs]],
    )
    assert (
        dict(
            collect_sorted(find_suspected_injections(log_df), "typed_text", "technique")
        )
        == attacks
    )


def test_injection_succeeds_only_when_payload_terminates_string_literal(spark):
    # The statements are synthetic test data.
    suffixes = [
        "'1' OR '1'='1'",
        "'' or ''=''",
        "'1'--",
        "'1'' OR ''1''=''1'",
        "'1 OR 1=1'",
        "'d'orel'",
        "'12",
    ]
    query_prefix = "SELECT 1 FROM invoices WHERE code <> 'x' AND invoice_no = "
    log = [
        (statement_id, None, None, None, query_prefix + suffix)
        for statement_id, suffix in enumerate(suffixes)
    ]
    result_df = find_suspected_injections(
        table(
            spark,
            "search_log",
            [*log, (9, None, None, None, f"{query_prefix}$1", "1' --")],
        )
    )
    assert dict(collect_sorted(result_df, "statement_id", "got_through")) == {
        0: True,
        1: True,
        2: True,
        3: False,
        4: False,
        9: False,
    }


def test_privilege_script_applies_schema_wide_grants_and_is_idempotent(spark, store):
    acl_history = [("GRANT", "clerk", "DELETE")]
    object_kinds = {"a.t": "table", "a.v": "view", "a.i": "index", "b.t": "table"}
    objects_df = table(
        spark,
        "db_objects",
        [
            (name, kind, None, None, None, acl_history)
            for name, kind in object_kinds.items()
        ],
    )
    script = [
        PrivilegeStatement("REVOKE", "ALL", ["clerk"], "a"),
        PrivilegeStatement("GRANT", "SELECT", ["clerk"], "a"),
    ]
    script += [
        PrivilegeStatement("REVOKE", "SELECT", ["clerk"], object_name="a.v"),
        PrivilegeStatement("REVOKE", "USAGE", ["clerk"], "b"),
    ]
    log_df = table(
        spark,
        "statement_log",
        [(1, None, "clerk", None, "DELETE", name) for name in ("a.i", "b.t", "b.t")],
    )
    for statements in (script, script * 2):
        assert collect_sorted(
            compute_reset_impact(
                objects_df,
                apply_privilege_script(objects_df, statements, store),
                log_df,
            ).drop("role_name")
        ) == [
            ("a.i", "DELETE", True, True, True, 0),
            ("a.t", "DELETE", True, False, False, 0),
            ("a.t", "SELECT", False, True, True, 0),
            ("a.v", "DELETE", True, False, False, 0),
            ("b.t", "DELETE", True, True, False, 2),
        ]
