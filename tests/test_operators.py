"""Tests for the generic operators against brute-force results on skewed, multi-partition data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.operators import grouping, ordering
from rentloom.operators.components import connected_components
from rentloom.operators.membership import build_bloom_filter, probe_bloom_filter
from rentloom.operators.quantiles import exact_quantiles
from tests.rows import collect_by_key


def test_exact_quantiles_match_numpy(like_a_cluster):
    rng = random.Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 30) for _ in range(2000)],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(999)],
        "pair": [1.0, 4.0],
        "single": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("pair", None), ("none", None)]
    df = like_a_cluster.createDataFrame(rows, "g string, v double")
    probabilities = {
        f"p{index}": p for index, p in enumerate((0, 0.01, 0.25, 0.5, 0.99, 1))
    }
    actual = collect_by_key(
        exact_quantiles(df, ["g"], "v", probabilities),
        "g",
        "value_count",
        *probabilities,
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(probabilities.values())))
        assert actual[name] == pytest.approx(expected, rel=1e-12)


def test_quantile_at_integer_position_is_not_interpolated(spark):
    quantiles = exact_quantiles(spark.range(701), [], "id", {"low": 0.01}).first()
    assert quantiles.low == 7


def test_number_rows_handles_skewed_sort_key(like_a_cluster):
    rows = [
        (index, None if index % 7 == 0 else min(index % 50, 20))
        for index in range(3000)
    ]
    df = like_a_cluster.createDataFrame(rows, "id long, v int")
    numbered_df = ordering.number_rows(df, [F.asc_nulls_last("v"), "id"], "n")
    expected = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    assert collect_by_key(numbered_df, "id", "n") == {
        row[0]: n for n, row in enumerate(expected, 1)
    }


def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(spark.range(0), ["id"], "n").collect() == []


def test_running_totals_carry_across_partitions_of_skewed_group(like_a_cluster):
    rows = [(index, 5 if index % 2 else index % 11, index % 3) for index in range(3000)]
    df = like_a_cluster.createDataFrame(rows, "id int, g int, amount int")
    totals, ranks, expected = Counter(), Counter(), {}
    for index, group, amount in rows:
        totals[group] += amount
        ranks[group] += 1
        expected[index] = (totals[group], ranks[group])
    totals_df = ordering.with_running_total(df, ["g"], ["id"], F.col("amount"), "total")
    ranked_df = ordering.rank_positions(totals_df, ["g"], "id", "place", block_bits=6)
    assert collect_by_key(ranked_df, "id", "total", "place") == expected


def test_salted_join_spreads_hot_key_across_partitions(like_a_cluster):
    df = like_a_cluster.range(400_000).selectExpr(
        "id", "if(id % 2 = 0, null, id div 4) AS k"
    )
    duplicates_df = grouping.find_duplicates(df, ["k"], "id").withColumn(
        "task", F.spark_partition_id()
    )
    counts = duplicates_df.groupBy("task", "copies").count().collect()
    assert sum(row["count"] for row in counts) == 400_000
    assert {row.copies for row in counts} == {2, 200_000}
    assert max(row["count"] for row in counts) < 200_000 / 4


def test_null_keys_are_deduplicated_only_by_keep_last(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (4, "a")], "id int, k string"
    )
    assert sorted(
        row.id for row in grouping.keep_last(df, ["k"], ["id"]).collect()
    ) == [2, 4]
    assert sorted(
        row.id for row in grouping.deduplicate_by_key(df, "k", ["id"]).collect()
    ) == [1, 2, 4]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    node_groups = [range(300), range(1000, 1500), range(2000, 2003)]
    edges = [(n, n + 1) for n in range(299)] + [(1000, n) for n in node_groups[1]]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    component_by_node = collect_by_key(components_df, "node", "component")
    members = defaultdict(list)
    for node in (node for group in node_groups for node in group):
        members[component_by_node.get(node, node)].append(node)
    assert list(members.values()) == [list(group) for group in node_groups]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    bloom_df = build_bloom_filter(keys_df.filter("id < 20000"), "key")
    hits_df = probe_bloom_filter(keys_df, "key", bloom_df, "hit").filter("hit")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 40
    assert bloom_df.count() * 9 * 8 < 4 * 20_000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = spark.range(3)
    assert (
        probe_bloom_filter(
            keys_df, "id", build_bloom_filter(keys_df.limit(0), "id"), "hit"
        )
        .filter("hit")
        .isEmpty()
    )
