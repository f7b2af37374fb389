import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows
from vacancyflow.operators.graphs import collect_ancestors, connected_components
from vacancyflow.operators.ranks import exact_quantiles, rank_amounts
from vacancyflow.operators.skew import join_lookup


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_handles_hot_cold_null_and_unmatched_keys(
    spark, little_broadcast_room, how
):
    keys = [1] * 100 + [None] * 100 + [-1] * 100 + list(range(-5, 60))
    lookup = {key: f"value {key}" for key in [None, *range(50)]}
    df = make_df(spark, [(key,) for key in keys], "key int")
    joined_df = join_lookup(
        df, make_df(spark, lookup.items(), "key int, v string"), ["key"], how
    )
    assert_same_rows(
        collect_sorted(joined_df),
        [(key, lookup.get(key)) for key in keys if how == "left" or key in lookup],
    )


def test_hot_key_stays_distributed_across_partitions(spark, little_broadcast_room):
    df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_lookup(
        df, spark.range(6000).selectExpr("id AS key", "id AS v"), ["key"]
    )
    hot_key_counts_df = (
        joined_df.select("key", F.spark_partition_id().alias("part"))
        .where("key = 0")
        .groupBy("part")
        .count()
    )
    assert (
        sorted(row["count"] for row in hot_key_counts_df.collect())
        == [333] * 4 + [334] * 2
    )


def test_ranks_and_quantiles_are_exact_within_and_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.lognormvariate(11, 3) for _ in range(300)],
        "narrow": [1000 + rng.randrange(40) / 100 for _ in range(200)],
        "extreme": [0.0, 1e-300, 1e300],
        "lone": [7.0],
    }
    df = make_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    expected_ranks = [
        (name, x, sum(y < x for y in values), len(values))
        for name, values in groups.items()
        for x in set(values)
    ]
    assert_same_rows(
        collect_sorted(
            rank_amounts(df, ["name"], "x"), "name", "x", "rows_before", "rows_total"
        ),
        expected_ranks,
    )
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    expected_quantiles = [
        (name, len(xs), *np.quantile(xs, list(probabilities.values())).tolist())
        for name, xs in groups.items()
    ]
    assert_same_rows(
        collect_sorted(exact_quantiles(df, ["name"], "x", probabilities)),
        expected_quantiles,
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    node_ranges = [range(200), range(1000, 1100), range(2000, 2005)]
    edges = [(n, n + 1) for n in node_ranges[0][:-1]] + [
        (n, 1050) for n in node_ranges[1]
    ]
    edges += [(n, 2000 + (n + 1) % 5) for n in node_ranges[2]] * 2
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(row[1] for row in members_df.collect()) == [
        list(nodes) for nodes in node_ranges
    ]


def test_chain_requiring_many_iterations_converges_to_one_component(spark):
    edges_df = spark.range(30_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.count("*"), F.count_distinct("node"))
    )
    assert [row[1:] for row in sizes_df.collect()] == [(30_001, 30_001)]


def test_collect_ancestors_handles_deep_trees_and_cycles(spark):
    parents = {n: n - 1 for n in range(40)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 102,
        200: 200,
        300: None,
    }
    expected = {n: set(range(n + 1)) for n in range(40)} | dict.fromkeys(
        [100, 101, 102], {100, 101, 102}
    )
    expected |= {103: {100, 101, 102, 103}, 200: {200}, 300: {300}}
    ancestors_df = collect_ancestors(
        make_df(spark, parents.items(), "node int, parent int")
    )
    assert {row.node: sorted(row.ancestors) for row in ancestors_df.collect()} == {
        n: sorted(a) for n, a in expected.items()
    }
