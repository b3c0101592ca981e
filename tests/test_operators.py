"""Tests that compare the generic operators with brute-force Python implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, collect_plan_metrics, session_settings
from tillwatch.operators import similarity
from tillwatch.operators.components import connected_components
from tillwatch.operators.copies import flag_duplicates
from tillwatch.operators.distinct import pack_ids
from tillwatch.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    with_running_values,
    top_per_group,
)
from tillwatch.operators.quantiles import exact_quantiles, median_over, value_counts
from tillwatch.operators.skew import split_hot_keys


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def test_running_values_carry_across_slice_boundaries(spark):
    rng = random.Random(0)
    rows = sorted(
        (
            rng.choice((0, 0, 0, 1, rng.randrange(40))),
            position,
            rng.choice((None,) * 60 + (position,)),
        )
        for position in range(900)
    )
    expected, totals, last_values = [], Counter(), {}
    for group, position, value in rows:
        totals[group] += value or 0
        expected.append((group, position, value, totals[group], last_values.get(group)))
        if value is not None:
            last_values[group] = value

    sliced_df = assign_range_slices(
        spark.createDataFrame(rows, "group int, place int, value int"), "group", "place"
    )
    result_df = with_running_values(
        sliced_df,
        ["group"],
        ["place"],
        totals={"total": col("value")},
        previous={"last": col("value")},
    )

    assert sliced_df.filter("group = 0").select(SLICE_COLUMN).distinct().count() >= 4
    assert_same_rows(
        result_df.select("group", "place", "value", "total", "last"), expected
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(4000).selectExpr("id", "id < 2 AS is_small_group")
    top_df = top_per_group(df, ["is_small_group"], [desc("id")], limit, "rank")
    assert_same_rows(
        top_df,
        [
            (1, True, 1),
            (0, True, 2),
            *((4000 - rank, False, rank) for rank in range(1, limit + 1)),
        ],
    )


def test_exact_quantiles_over_many_buckets(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(
            rng.choice((7, -(2**20), 2**20, rng.randint(-(2**23), 2**40)))
            for _ in range(size)
        )
        for size in (1, 2, 3, 4, 10, 11, 100, 1001)
    }
    percentiles = {"least": 0, "low": 10, "median": 50, "high": 90, "greatest": 100}
    df = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]],
        "size int, value long",
    )
    assert_same_rows(
        exact_quantiles(
            value_counts(df, ["size"], "value"), ["size"], "value", percentiles
        ),
        [
            (
                size,
                *(
                    values[max(math.ceil(size * percentile / 100), 1) - 1]
                    for percentile in percentiles.values()
                ),
            )
            for size, values in groups.items()
        ],
    )


def test_median_over_returns_lower_median_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [(1, 9), (1, 2), (1, None), (1, 5), (1, 7), (2, None)], "key int, value long"
    )
    assert_same_rows(
        df.select("key", median_over("value", "key")).distinct(), [(1, 5), (2, None)]
    )


def test_only_keys_that_skew_a_partition_are_hot(spark):
    counts = {1: 300, 2: 70, 3: 60} | dict.fromkeys(range(4, 574), 1)
    df = spark.createDataFrame(
        [(key,) for key in Counter(counts).elements()], "key int"
    )
    regular_df, hot_df = split_hot_keys(df, "key")
    assert_same_rows(hot_df.groupBy("key").count(), [(1, 300), (2, 70)])
    assert_same_rows(regular_df.groupBy("key").count(), list(counts.items())[2:])


def test_packed_ids_unpack_to_distinct_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 63, 64, 2**63 - 1]
    blocks = pack_ids(
        spark.createDataFrame([(value,) for value in ids], "id long"), [], "id"
    ).collect()
    unpacked = [
        block * 64 + bit
        for block, bitmap in blocks
        for bit in range(64)
        if bitmap >> bit & 1
    ]
    assert sorted(unpacked) == sorted(set(ids))


def test_flag_duplicates_keeps_all_rows_and_flags_all_but_one_per_group(spark):
    counts = {(1, "a"): 1, (1, None): 2, (2, "a"): 4, (2, "A"): 7, (None, None): 11}
    df = spark.createDataFrame(list(Counter(counts).elements()), "id int, text string")
    expected = [
        (*row, occurrence > 0)
        for row, count in counts.items()
        for occurrence in range(count)
    ]
    assert_same_rows(flag_duplicates(df, chunk_rows=3), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_chain_star_and_cycle_graphs(spark, shuffled):
    nodes = list(range(-50, 750))
    if shuffled:
        random.Random(0).shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:700]
    cycle = nodes[700:799]
    isolated = nodes[799]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated, isolated),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "one long, other long")),
        expected,
    )


def nearest_by_brute_force(memberships, k):
    members_by_set = defaultdict(set)
    for set_id, member in memberships:
        members_by_set[set_id].add(member)
    for set_id, members in members_by_set.items():
        ranked = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other_id,
                len(members & other_members),
            )
            for other_id, other_members in members_by_set.items()
            if other_id != set_id and members & other_members
        )
        for rank, (negated_jaccard, other_id, intersection_size) in enumerate(
            ranked[:k], start=1
        ):
            yield set_id, other_id, intersection_size, -negated_jaccard, rank


@pytest.mark.parametrize(
    ("seed", "k", "spread", "guests"), [(0, 1, 32, 512), (1, 3, 1, 100), (2, 5, 32, 2)]
)
def test_nearest_sets_are_exact_with_high_frequency_members(
    spark, monkeypatch, seed, k, spread, guests
):
    monkeypatch.setattr(similarity, "_ORDINARY_SPREAD", spread)
    monkeypatch.setattr(similarity, "_MOST_GUESTS", guests)
    rng = random.Random(seed)
    probabilities = [1, 0.9, 0.5, 0.5, 0.3, 0.1, *[0.03] * 10, *[0.005] * 300]
    memberships = [
        (s, member)
        for s in range(250)
        for member, p in enumerate(probabilities)
        if rng.random() < p
    ]
    df = spark.createDataFrame(
        memberships + memberships[::7], "set_id long, member long"
    )
    assert_same_rows(
        similarity.nearest_sets(df, k), nearest_by_brute_force(memberships, k)
    )


def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark):
    num_sets = 60_000
    df = spark.range(num_sets).selectExpr(
        "id AS set_id", "explode(array(-1, -2, -3, id)) AS member"
    )
    neighbour_counts_df = (
        similarity.nearest_sets(df, 2).groupBy("other_id", "shared").count()
    )
    assert_same_rows(
        neighbour_counts_df, [(0, 3, num_sets - 1), (1, 3, num_sets - 1), (2, 3, 2)]
    )


def test_join_output_scales_near_linearly_with_independent_high_frequency_members(
    spark,
):
    def get_max_join_rows(num_sets: int) -> int:
        frequent_expr = (
            "filter(sequence(-30, -1), guest -> pmod(xxhash64(id, guest), 10) < 3)"
        )
        df = spark.range(num_sets).selectExpr(
            "id AS set_id",
            f"explode(concat({frequent_expr}, sequence(id, id + 12))) member",
        )
        return max(
            collect_plan_metrics(
                similarity.nearest_sets(df, 5), "Join", "numOutputRows"
            )
        )

    assert get_max_join_rows(10_000) < 15 * get_max_join_rows(1000)
