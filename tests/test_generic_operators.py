"""Test the skew-handling operators against simple single-node reference implementations."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerclose.operators.generic import joins
from ledgerclose.operators.generic.graphs import (
    find_ancestors,
    connected_components,
    with_roots,
)
from ledgerclose.operators.generic.joins import join_aggregated, salted_left_join
from ledgerclose.operators.generic.running import (
    top_n_per_group,
    with_running_aggregates,
)
from tests.support.results import executed_plan, rows


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def walk(parents, node):
    """Return the path of known nodes from `node` upward, and whether it ends in a cycle."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in path


@pytest.fixture
def parents():
    """Map nodes to parents: a long chain, a hub, 1-, 2- and 5-cycles with tails, random edges."""
    rng = Random(3)
    return (
        {node: node - 1 for node in range(70)}
        | {node: 0 for node in range(70, 150)}
        | {150: 150, 151: 152, 152: 151, 153: 152}
        | {node: 160 + (node + 1) % 5 for node in range(160, 168)}
        | {
            node: rng.choice([None, 999, rng.randrange(300)])
            for node in range(200, 300)
        }
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_sum_distributes_hot_key_across_partitions(spark):
    rng = Random(4)
    data = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randint(-9, 9))
        for n in range(4000)
    ]
    df = spark.createDataFrame(data, "key string, position int, amount int")
    result_df = with_running_aggregates(
        df, ["key"], ["position"], {"so_far": F.col("amount")}
    )

    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        _, positions, amounts = zip(*group)
        expected += zip(positions, accumulate(amounts))
    assert rows(result_df, "position", "so_far") == sorted(expected)
    assert largest_partition_share(result_df) < 0.6


@pytest.mark.usefixtures("as_if_large")
def test_running_max_propagates_across_all_null_blocks(spark):
    df = spark.range(3000).selectExpr(
        "1 as key", "id", "if(id in (5, 2900), id, null) as mark"
    )
    result_df = with_running_aggregates(
        df, ["key"], ["id"], {"last_mark": F.col("mark")}, aggregate=F.max
    )
    assert rows(result_df.groupBy("last_mark").count()) == [
        (None, 5),
        (5, 2895),
        (2900, 100),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 as key", "id"),
        ["key"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in executed_plan(top_df)


@pytest.mark.usefixtures("as_if_large")
def test_join_aggregated_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) as key", "hash(id) as value"
    )
    joined_df = join_aggregated(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_many_to_many_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 10)
    left = [("hot", n) for n in range(90)] + [("alone", 1)] * 30
    left += [("copies", 1), ("cold", 1), (None, 1)]
    right = [("hot", n) for n in range(70)] + [("copies", 2)] * 50
    right += [("cold", 2), (None, 2), ("other", 2)]
    left = spark.createDataFrame(left, "key string, a int")
    right = spark.createDataFrame(right, "key string, b int")
    joined_df = salted_left_join(left, right, ["key"])
    assert rows(joined_df) == rows(left.join(right, "key", "left"))
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(50_500).selectExpr("'hot' as key", "1 as a")
    joined_df = salted_left_join(
        duplicates_df, spark.sql("select 'hot' as key, 2 as b"), ["key"]
    )
    assert rows(joined_df.groupBy("a", "b").count()) == [(1, 2, 50_500)]
    assert largest_partition_share(joined_df) < 0.4


def test_ancestors_are_listed_once_even_in_cycles(spark, parents):
    hierarchy_df = spark.createDataFrame(parents.items(), "node int, parent int")
    expected = [
        (node, ancestor) for node in parents for ancestor in walk(parents, node)[0]
    ]
    assert rows(find_ancestors(hierarchy_df, "node", "parent")) == sorted(expected)


def test_roots_are_resolved_at_any_depth_and_null_for_cycles(spark, parents):
    hierarchy_df = spark.createDataFrame(parents.items(), "node int, parent int")
    traversals = {node: walk(parents, node) for node in sorted(parents)}
    assert rows(
        with_roots(hierarchy_df, "node", "parent"), "node", "root", "depth"
    ) == [
        (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        for node, (path, has_cycle) in traversals.items()
    ]


def test_connected_components_handles_long_paths(spark):
    rng = Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        (500, 500),
        *((node, 199) for node in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected)
