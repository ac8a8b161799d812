"""Connected components by iterative graph contraction."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.salting import HotKeys, find_hot_keys, salted_join
from cohortloom.storage.folders import materialize, scratch_scope


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list (``left``, ``right``) with its ``component`` representative.

    Each value of ``group_cols`` defines a separate graph. Each iteration merges every node into its minimum neighbour,
    until no edges remain. After the first iteration, nodes are ordered by a reseeded hash each time, so even a chain
    needs only a logarithmic number of iterations. Joins on high-degree nodes are salted.
    """
    node_key = [*group_cols, "node"]
    with scratch_scope() as persist_result:
        iterations: list[tuple[DataFrame, HotKeys]] = []
        edges = materialize(
            edges.where(F.col("left") != F.col("right")).select(
                *group_cols, "left", "right"
            )
        )
        for seed in itertools.count():
            node_mapping = materialize(_min_neighbours(edges, group_cols, seed))
            hot_keys = find_hot_keys(node_mapping, node_key, "degree")
            iterations.append((node_mapping.drop("degree"), hot_keys))
            for endpoint in ("left", "right"):
                edges = _relabel_nodes(
                    edges, endpoint, node_mapping, group_cols, hot_keys
                )
            edges = materialize(_normalize_edges(edges, group_cols))
            if edges.isEmpty():
                break
        labels, _ = iterations.pop()
        for node_mapping, hot_keys in reversed(iterations):
            labels = _relabel_nodes(
                node_mapping, "component", labels, group_cols, hot_keys
            )
        return persist_result(labels.select(*node_key, "component"))


def _normalize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return (
        edges.where(F.col("left") != F.col("right"))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _min_neighbours(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    ranked = [
        F.struct(
            (F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    ]
    return (
        edges.select(
            *group_cols,
            F.least(*ranked).alias("least"),
            F.explode(F.array("left", "right")).alias("node")
        )
        .groupBy("node", *group_cols)
        .agg(F.min("least")["node"].alias("component"), F.count("*").alias("degree"))
    )


def _relabel_nodes(
    rows: DataFrame,
    column: str,
    labels: DataFrame,
    group_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        *group_cols, F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = salted_join(rows, label_lookup, [*group_cols, column], hot_keys, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
