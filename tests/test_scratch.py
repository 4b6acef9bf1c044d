"""Tests that scratch tables are cleaned up as soon as they go out of scope."""

import pytest

from tablewarden.operators.graph import connected_components
from tablewarden.runtime.scratch import Scratch, materialize
from tablewarden.runtime.session import run_concurrently
from tests.support import list_scratch_tables


def test_scratch_scope_cleans_up_all_but_retained_table(spark):
    initial_tables = list_scratch_tables(spark)
    with Scratch(spark):
        with Scratch(spark) as inner_scope:
            first_df, second_df = run_concurrently(
                spark, *[lambda: materialize(spark.range(5))] * 2
            )
            inner_scope.free(first_df)
            assert len(list_scratch_tables(spark) - initial_tables) == 1
            retained_df = inner_scope.keep(second_df.filter("id > 2"))
        assert (
            retained_df.count() == 2
            and len(list_scratch_tables(spark) - initial_tables) == 1
        )
    assert list_scratch_tables(spark) == initial_tables


def test_failed_write_leaves_no_scratch_tables(spark):
    initial_tables = list_scratch_tables(spark)
    with pytest.raises(Exception, match="on purpose"), Scratch(spark):
        materialize(
            spark.range(5).selectExpr("if(id = 3, raise_error('on purpose'), id) AS id")
        )
    assert list_scratch_tables(spark) == initial_tables


def test_connected_components_cleans_up_intermediate_tables(spark):
    initial_tables = list_scratch_tables(spark)
    labels_df = connected_components(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        labels_df.select("component").distinct().count()
        == len(list_scratch_tables(spark) - initial_tables)
        == 1
    )
