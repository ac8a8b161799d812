"""Tests that skew-aware operators match reference implementations and balance work across tasks."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortloom.operators.components import connected_components
from cohortloom.operators.fixed_point import solve_fixed_point
from cohortloom.operators.lookup import lookup, rows_per_key
from cohortloom.operators.pairs import member_pairs
from cohortloom.operators.running import (
    MIN_SLICE_ROWS,
    after,
    before,
    assign_slices,
    overall,
    with_running_aggregates,
)
from cohortloom.operators.salting import BROADCAST_BYTES, balanced_join, salted_join
from cohortloom.storage.folders import materialize
from tests.comparing import assert_same_rows, largest_task_share


def skewed_rows(spark, num_rows: int):
    """Build a skewed DataFrame with half of its rows in group -1 and the rest in small groups."""
    group = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1001)
    return spark.range(num_rows).select(
        "id", group.alias("group"), F.md5(F.col("id").cast("string")).alias("key")
    )


@pytest.mark.parametrize("slice_rows", [10, 1_000_000])
def test_running_aggregates_match_window_functions(spark, slice_rows):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, slice_rows)
    # Most values are null, so partial aggregates must propagate through all-null slices.
    df = skewed_rows(session, 3000).withColumn(
        "value", F.when(F.col("id") % 401 < 2, F.col("id"))
    )
    ordered_window = Window.partitionBy("group").orderBy("key")
    frames = {
        before: ordered_window.rowsBetween(Window.unboundedPreceding, -1),
        after: ordered_window.rowsBetween(1, Window.unboundedFollowing),
        overall: Window.partitionBy("group"),
    }
    measures, window_columns = {}, {}
    for (span, frame), aggregate in itertools.product(
        frames.items(), (F.sum, F.min, F.max)
    ):
        name = f"{aggregate.__name__}_{span.__name__}"
        measures[name] = span(aggregate, "value")
        window_columns[name] = F.coalesce(
            aggregate("value").over(frame), F.lit(0 if aggregate is F.sum else None)
        )
    assert_same_rows(
        with_running_aggregates(df, ["group"], ["key"], **measures),
        df.withColumns(window_columns),
    )


def test_only_large_groups_are_split_into_balanced_slices(spark):
    sliced_df = assign_slices(
        skewed_rows(spark, 200_000),
        ["group"],
        ["key"],
        slice_rows=5_000,
        most_slices=40,
    )
    slices = sliced_df.where("_is_cut").groupBy("group", "_slice").count().collect()
    assert {row["group"] for row in slices} == {-1}
    assert max(row["count"] for row in slices) < 10_000


def test_lookup_balances_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed_rows(session, 60_000).withColumn(
        "group", F.when(F.col("id") % 3 > 0, F.col("group"))
    )
    lookup_df = (
        df.where("group < 900")
        .groupBy("group")
        .agg(F.max("key").alias("last"), rows_per_key())
    )
    joined_df = lookup(df, lookup_df, ["group"], spread_by=["id"])
    assert joined_df.exceptAll(
        df.join(lookup_df, "group", "left").select(joined_df.columns)
    ).isEmpty()
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.2 * 60_000 / len(
        partition_sizes
    )


def test_tiling_generates_each_pair_once(spark):
    sizes = (0, 1, 2, 4, 5, 11)
    sets = spark.createDataFrame(
        [(size, list(range(size))) for size in sizes], "size int, members array<int>"
    )
    expected = [
        (size, *pair)
        for size in sizes
        for pair in itertools.combinations(range(size), 2)
    ]
    assert sorted(member_pairs(sets, "members", tile_size=4).collect()) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = skewed_rows(spark, 4000).withColumn("group", F.nullif("group", F.lit(7)))
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (3, "c"), (None, "d")], "group long, detail string"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["group"], how=how),
        df.join(lookup_df, ["group"], how),
    )


def test_balanced_join_reduces_skew_when_lookup_is_too_large_to_broadcast(unassisted):
    lookup_df = materialize(unassisted.range(-1, 1001).toDF("group"))
    assert (
        largest_task_share(skewed_rows(unassisted, 20_000).join(lookup_df, "group"))
        > 0.5
    )
    assert (
        largest_task_share(
            balanced_join(skewed_rows(unassisted, 20_000), lookup_df, ["group"])
        )
        < 0.2
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    node_ids = [str(number) for number in random.Random(0).sample(range(1000), 700)]
    chain = node_ids[:100]
    star = node_ids[100:690]
    cycle = node_ids[690:698]
    pair = node_ids[698:]
    node_pairs = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle),
        pair,
        pair[::-1],
    ]
    edges = [("a", *node_pair) for node_pair in node_pairs] + [("b", chain[0], star[0])]
    labels = connected_components(
        spark.createDataFrame(edges, "brand_id string, left string, right string"),
        ["brand_id"],
    )
    components = (
        labels.groupBy("brand_id", "component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
        .collect()
    )
    assert sorted(components) == sorted(
        [("a", sorted(nodes)) for nodes in (chain, star, cycle, pair)]
        + [("b", sorted(edges[-1][1:]))]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_fixed_point_matches_direct_solver(spark, broadcast_bytes):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    constants = []
    weights = []
    expected = {}
    session.conf.set(BROADCAST_BYTES, broadcast_bytes)
    transitions = {
        "dense": rng.dirichlet(np.ones(30), 30),
        "hub": np.eye(300)[[0] * 300],
        "swap": np.eye(2)[::-1],
    }
    for brand, matrix in transitions.items():
        rhs = rng.normal(size=len(matrix))
        constants += [(brand, str(row), float(value)) for row, value in enumerate(rhs)]
        weights += [
            (brand, str(row), str(col), 0.9 * float(p))
            for (row, col), p in np.ndenumerate(matrix)
            if p
        ]
        solution = np.linalg.solve(np.eye(len(matrix)) - 0.9 * matrix, rhs)
        expected |= {(brand, str(row)): value for row, value in enumerate(solution)}
    actual = solve_fixed_point(
        materialize(
            session.createDataFrame(
                constants, "brand_id string, unknown string, constant double"
            )
        ),
        session.createDataFrame(
            weights, "brand_id string, unknown string, depends_on string, weight double"
        ),
    ).collect()
    assert {(row.brand_id, row.unknown): row.value for row in actual} == pytest.approx(
        expected, abs=1e-10
    )
