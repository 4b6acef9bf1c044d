"""Tests for correctness and partition balance under data skew, with a third of all rows on one key."""

import random
from collections import deque

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewarden.operators import graph
from tablewarden.operators.ordering import (
    number_rows,
    with_running_total,
    sort_into_partitions,
    with_next_non_null,
)
from tablewarden.operators.ranking import flag_best, top_n_per_key
from tablewarden.operators.skew import (
    skew_join,
    many_to_many_join,
    repartition_for_cpu,
    materialize_unless_small,
)
from tablewarden.runtime.session import settings
from tests.support import (
    collect_multiset,
    frame,
    get_max_partition_fraction,
    collect_sorted,
    get_query_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

# Eight balanced partitions each hold 1/8 of the rows; a partition with the entire hot key would hold over 1/3.
MAX_PARTITION_FRACTION = 0.3


@pytest.fixture(params=["0", "NULL"], ids=["hot_value", "hot_null"])
def skewed(request, spark):
    return spark.range(0, 30_000, 1, 6).selectExpr(
        "id", f"if(id % 3 = 0, {request.param}, id % 997) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 997, 2).selectExpr(
        "int(id) AS key", "string(id) AS name"
    )
    joined_df = skew_join(skewed, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )


def test_skew_join_distributes_hot_key_across_partitions(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert (
        get_max_partition_fraction(
            skew_join(skewed, key_counts_df, ["key"], "left").filter(
                "id > 0 OR count > 0"
            )
        )
        < MAX_PARTITION_FRACTION
    )
    assert (
        get_max_partition_fraction(
            skewed.join(key_counts_df, "key", "left").filter("id > 0 OR count > 0")
        )
        > 1 / 3
    )
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, key_counts_df, ["key"], "full")


def test_join_with_small_filtered_table_avoids_shuffle(spark):
    large_df = spark.range(0, 10**6, 1, 4)
    small_df = large_df.filter("id % 100000 = 7")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "hashpartitioning" in get_query_plan(
            large_df.join(small_df, "id", "left_anti")
        )
        unmatched_df = skew_join(
            large_df, materialize_unless_small(small_df), ["id"], "left_anti"
        )
        assert (
            "hashpartitioning" not in get_query_plan(unmatched_df)
            and unmatched_df.count() == 10**6 - 10
        )


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(0, 1500, 1, 3).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, id) AS key"
    )
    right_df = spark.range(0, 1200, 1, 3).selectExpr(
        "id AS b", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    aggregates = [F.count("*"), F.sum(F.col("a") * F.col("b"))]
    assert collect_multiset(joined_df, *aggregates) == collect_multiset(
        left_df.join(right_df, "key"), *aggregates
    )
    assert get_max_partition_fraction(joined_df) < 0.7


def test_ranking_avoids_shuffling_all_hot_key_rows_to_one_partition(skewed):
    flagged_df = flag_best(skewed, ["key"], ["id"], "id", F.isnotnull("key"), "best")
    assert collect_sorted(flagged_df.filter("best"), "key", "id") == collect_sorted(
        skewed.dropna().groupBy("key").max("id")
    )
    assert (
        get_max_partition_fraction(flagged_df.filter("NOT best"))
        < MAX_PARTITION_FRACTION
    )
    assert "row_number(), 3, Partial" in get_query_plan(
        top_n_per_key(skewed, ["key"], [F.desc("id")], 3)
    )


def test_sort_splits_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_fraction(sort_into_partitions(skewed, ["key"]))
        < MAX_PARTITION_FRACTION
    )
    assert (
        get_max_partition_fraction(sort_into_partitions(skewed.select("key"), ["key"]))
        < MAX_PARTITION_FRACTION
    )


@pytest.mark.parametrize("expected_rows", [None, 1, 200_000])
def test_row_numbers_follow_sort_order_without_gaps(skewed, expected_rows):
    numbered_df = number_rows(
        skewed, "n", ["key", "id"], first=11, expected_rows=expected_rows
    )
    assert collect_sorted(numbered_df) == [
        (row_number, id_, key)
        for row_number, (key, id_) in enumerate(collect_sorted(skewed, "key", "id"), 11)
    ]


def test_unordered_row_numbering_skips_empty_partitions(spark):
    numbered_df = number_rows(
        spark.range(0, 100, 1, 10).filter("id BETWEEN 25 AND 34 OR id = 70"), "n"
    )
    assert collect_sorted(numbered_df, "n") == [
        (row_number,) for row_number in range(1, 12)
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_matches_window_sum(skewed, keys):
    value = F.expr("nullif(id % 7, 3)")
    result_df = with_running_total(skewed, "so_far", value, [F.desc("id")], keys)
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    assert collect_multiset(result_df) == collect_multiset(
        skewed.withColumn("so_far", F.coalesce(F.sum(value).over(window), F.lit(0)))
    )
    assert get_max_partition_fraction(result_df.filter("so_far >= 0")) < 0.2


def test_with_next_non_null_matches_lead_ignore_nulls(skewed):
    values = {
        "next_id": F.col("id"),
        "next_rare": F.expr("if(id % 13998 = 0, id, NULL)"),
    }
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(values).withColumns(
        {name: F.expr(f"lead({name}) IGNORE NULLS").over(window) for name in values}
    )
    assert collect_multiset(
        with_next_non_null(skewed, ["key"], ["id"], values)
    ) == collect_multiset(expected_df)


def test_with_next_non_null_keeps_partitions_balanced(skewed):
    result_df = with_next_non_null(skewed, ["key"], ["id"], {"next_id": F.col("id")})
    assert get_max_partition_fraction(result_df.filter("next_id > id")) < 0.2


def test_repartition_for_cpu_uses_all_cores(spark):
    repartitioned_df = repartition_for_cpu(spark.range(0, 40_000, 1, 1), "id")
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def compute_shortest_distances(start, edges):
    adjacency = {}
    distances = {start: 0}
    queue = deque([start])
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    while queue:
        node = queue.popleft()
        for target in adjacency.get(node, []):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_connected_components_match_bfs_reference(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, node) for node in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    labels_df = graph.connected_components(frame(spark, "a bigint, b bigint", edges))
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == {
        frozenset(compute_shortest_distances(a, undirected_edges)) for a, _ in edges
    }


def assert_reachability_matches_reference(spark, start_nodes, edges, **options):
    start_nodes_df = frame(spark, "id bigint", [(start,) for start in start_nodes])
    result_df = graph.find_reachable_nodes(
        start_nodes_df, frame(spark, "source bigint, target bigint", edges), **options
    )
    expected = [
        (start, *node_distance)
        for start in start_nodes
        for node_distance in compute_shortest_distances(start, edges).items()
        if node_distance[1]
    ]
    assert collect_sorted(result_df) == sorted(expected)


def test_reachability_handles_long_cycle_with_shortcuts(spark):
    edges = [(node, (node + 1) % 300) for node in range(300)] + [
        (5, 40),
        (100, 3),
        (7, 7),
        (0, 1),
    ]
    assert_reachability_matches_reference(spark, [0, 50, 999], edges)


def test_reachability_falls_back_to_single_hops_when_max_growth_is_zero(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_FOUND_PARTS", 2)
    assert_reachability_matches_reference(
        spark, [0], [(0, 1), (1, 2), (2, 3), (3, 1)], max_growth=0
    )


def test_reachability_avoids_join_explosion_at_hub_node(spark, monkeypatch):
    row_counts, materialize = [], graph.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    edges = [
        edge
        for node in range(100, 300)
        for edge in ((0, node), (node, 1), (1, node + 1000))
    ]
    assert_reachability_matches_reference(spark, [0], edges)
    assert max(row_counts) <= len(edges)
