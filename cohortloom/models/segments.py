"""Behavioural segments: k-means on recency, frequency and spend.

Spark ML's k-means samples its initial centroids per partition, so its results depend on how the data is partitioned.
Here sampling is based on a hash of each point's values. Several restarts run together, and each seeding step and Lloyd
iteration is one pass over all points, which each task reduces to a few partial aggregates. Only centroids are collected.
"""

import functools
import operator
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortloom.analytics.customer_value import compute_rfm_measures
from cohortloom.functions.values import cast_to_doubles, ratio
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.storage.folders import materialize, scratch_scope

_MAX_PASSES = 100
# A run has converged once an iteration reassigns at most this fraction of customers.
_REASSIGNMENT_TOLERANCE = 0.01
# Scale factors are rounded and sums use decimals, so that results do not depend on summation order.
_DECIMALS = 10
_AXES = range(3)
_COORDINATES = [f"axis_{axis}" for axis in _AXES]
_SEED_CANDIDATE_SCHEMA = ", ".join(
    ["restart long, wait double", *[f"{name} double" for name in _COORDINATES]]
)
# Per-segment sums in each iteration: customers, reassigned customers, squared distances and coordinates.
_SUM_COLUMNS = ["n", "moved", "squares", *_COORDINATES]
_SUMS_SCHEMA = ", ".join(
    [
        "restart int, segment int",
        *[f"{name} decimal(38,{_DECIMALS})" for name in _SUM_COLUMNS],
    ]
)

Centroids = list[list[float]]


def segment_customers(
    lines: DataFrame, n_segments: int = 5, n_restarts: int = 6
) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in ascending order of mean spend.

    The features are the log1p of each measure, scaled to unit variance across all brands.
    """
    customers = compute_rfm_measures(lines)
    log_features = [
        F.log1p(measure)
        for measure in ("recency_days", "orders", F.greatest("total_spent", F.lit(0)))
    ]
    output_columns = [
        *CUSTOMER_COLUMNS,
        "recency_days",
        "orders",
        *cast_to_doubles("total_spent"),
    ]
    n_customers, *stddevs = customers.agg(
        F.count("*"), *map(F.stddev_pop, log_features)
    ).first()
    if not n_customers:
        return customers.select(
            *output_columns, F.lit(None).cast("int").alias("segment")
        )
    scaled_features = [
        feature / (round(stddev, _DECIMALS) or 1.0)
        for feature, stddev in zip(log_features, stddevs)
    ]
    customer_features = customers.withColumns(dict(zip(_COORDINATES, scaled_features)))
    with scratch_scope():
        weighted_points = customer_features.groupBy(*_COORDINATES).agg(
            F.count("*").alias("n"), F.sum("total_spent").alias("spent")
        )
        points = materialize(weighted_points)
        runs = _fit_centroids(
            points, _init_centroids(points, n_segments, n_restarts), n_customers
        )
        centroids, clusters = min(
            runs, key=lambda run: sum(cluster["squares"] for cluster in run[1])
        )
        with_distances = points.withColumn("squares", _squared_distances(centroids))
        mean_spend = dict(
            with_distances.groupBy(_nearest_centroid("squares"))
            .agg(ratio(F.sum("spent"), F.sum("n")))
            .collect()
        )
    segments_by_spend = [
        row["segment"]
        for row in sorted(
            clusters, key=lambda row: (mean_spend[row["segment"]], row["mean"])
        )
    ]
    segment = (
        F.array_position(F.lit(segments_by_spend), _nearest_centroid("squares"))
        .cast("int")
        .alias("segment")
    )
    return customer_features.withColumn(
        "squares", _squared_distances(centroids)
    ).select(*output_columns, segment)


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of the squared distances from a row's point to each centroid."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_COORDINATES, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(distances_column: str) -> Column:
    return F.array_position(distances_column, F.array_min(distances_column)) - 1


def _init_centroids(
    points: DataFrame, n_segments: int, n_restarts: int
) -> list[Centroids]:
    """Seed with k-means++: each point draws an exponential key with its weight as the rate, and the smallest is chosen."""
    seeds: list[Centroids] = [[] for _ in range(n_restarts)]
    for seed_idx in range(n_segments):
        hashes = [
            F.xxhash64(F.lit(restart), F.lit(seed_idx), *_COORDINATES)
            for restart in range(n_restarts)
        ]
        exponential_draws = [
            -F.log((F.shiftrightunsigned(point_hash, 11) + 1) / 2.0**53)
            for point_hash in hashes
        ]
        sampled_seeds = (
            points.select(
                *_COORDINATES,
                "n",
                *[
                    draw.alias(f"time_{idx}")
                    for idx, draw in enumerate(exponential_draws)
                ],
            )
            .mapInArrow(
                functools.partial(_sample_seed_candidates, seeds=seeds),
                _SEED_CANDIDATE_SCHEMA,
            )
            .groupBy("restart")
            .agg(*[F.min_by(name, "wait") for name in _COORDINATES])
            .collect()
        )
        if not sampled_seeds:
            break
        for restart, *point in sampled_seeds:
            seeds[restart].append(point)
    return seeds


def _extract_coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([batch[name].to_numpy() for name in _COORDINATES])


def _sample_seed_candidates(
    batches: Iterator[pa.RecordBatch], seeds: list[Centroids]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's point with the smallest sampling key (``wait``) per restart, excluding existing seeds."""
    candidates: dict[int, dict] = {}
    for batch in filter(len, batches):
        coords = _extract_coordinates(batch)
        for restart, centroids in enumerate(seeds):
            weights = batch["n"].to_numpy() * (
                _assign_to_centroids(coords, centroids)[1] if centroids else 1.0
            )
            default_keys = np.full(len(batch), np.inf)
            sampling_keys = np.divide(
                batch[f"time_{restart}"].to_numpy(),
                weights,
                out=default_keys,
                where=weights > 0,
            )
            min_idx = sampling_keys.argmin()
            if sampling_keys[min_idx] < candidates.get(restart, {}).get("wait", np.inf):
                candidates[restart] = {
                    "restart": restart,
                    "wait": sampling_keys[min_idx],
                } | dict(zip(_COORDINATES, coords[:, min_idx]))
    if candidates:
        yield pa.RecordBatch.from_pylist(list(candidates.values()))


def _assign_to_centroids(
    coords: np.ndarray, centroids: Centroids
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, matching ``_nearest_centroid`` and ``_squared_distances``."""
    nearest = np.zeros(coords.shape[1], int)
    min_sq_distances = np.full(coords.shape[1], np.inf)
    for idx, centroid in enumerate(centroids):
        sq_distances = functools.reduce(
            operator.add, [(coords[axis] - centroid[axis]) ** 2 for axis in _AXES]
        )
        nearest = np.where(sq_distances < min_sq_distances, idx, nearest)
        min_sq_distances = np.minimum(sq_distances, min_sq_distances)
    return nearest, min_sq_distances


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], runs: list[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``_SUM_COLUMNS`` of a partition's points for each restart and segment."""
    n_segments = len(runs[0]["centres"])
    totals = np.zeros((len(_SUM_COLUMNS), len(runs), n_segments), object)
    for batch in batches:
        coords = _extract_coordinates(batch)
        weights = batch["n"].to_numpy() * 10.0**_DECIMALS
        for run_idx, run in enumerate(runs):
            segments, sq_distances = _assign_to_centroids(coords, run["centres"])
            reassigned = (
                segments != _assign_to_centroids(coords, run["earlier"])[0]
                if "earlier" in run
                else 1
            )
            for total, values in zip(totals, [1, reassigned, sq_distances, *coords]):
                # Doubles add integers exactly only while they are small, so sum the high and low bits separately.
                fixed_point = np.rint(weights * values)
                high = np.floor(fixed_point / 2**32)
                for half, scale in ((high, 2**32), (fixed_point - high * 2**32, 1)):
                    total[run_idx] += np.array(
                        [
                            int(subtotal) * scale
                            for subtotal in np.bincount(segments, half, n_segments)
                        ],
                        object,
                    )
    keys = np.repeat([run["restart"] for run in runs], n_segments), np.tile(
        np.arange(n_segments), len(runs)
    )
    sums = [
        [Decimal(f"{value}e-{_DECIMALS}") for value in total.ravel()]
        for total in totals
    ]
    columns = [pa.array(key, pa.int32()) for key in keys] + [
        pa.array(s, pa.decimal128(38, _DECIMALS)) for s in sums
    ]
    yield pa.record_batch(columns, ["restart", "segment", *_SUM_COLUMNS])


def _fit_centroids(
    points: DataFrame, seeds: list[Centroids], n_customers: int
) -> list[tuple[Centroids, list[Row]]]:
    """Run Lloyd's algorithm and return each restart's last centroids before it stopped, with their cluster statistics."""
    n_segments = len(seeds[0])
    cluster_aggs = [
        F.array(*[ratio(F.sum(name), F.sum("n")) for name in _COORDINATES]).alias(
            "mean"
        ),
        *[F.sum(name).alias(name) for name in ("squares", "moved")],
    ]
    results = {}
    active_runs = [
        {"restart": restart, "centres": centroids}
        for restart, centroids in enumerate(seeds)
    ]
    for _ in range(_MAX_PASSES):
        partial_sums = points.select(*_COORDINATES, "n").mapInArrow(
            functools.partial(_compute_partition_sums, runs=active_runs), _SUMS_SCHEMA
        )
        clusters_by_restart = defaultdict(list)
        for cluster in sorted(
            partial_sums.where("n > 0")
            .groupBy("restart", "segment")
            .agg(*cluster_aggs)
            .collect()
        ):
            clusters_by_restart[cluster["restart"]].append(cluster)
        evaluated_runs, active_runs = active_runs, []
        for run in evaluated_runs:
            clusters = clusters_by_restart[run["restart"]]
            if (
                len(clusters) == n_segments
                and sum(cluster["moved"] for cluster in clusters)
                > _REASSIGNMENT_TOLERANCE * n_customers
            ):
                results[run["restart"]] = run["centres"], clusters
                active_runs.append(
                    run
                    | {
                        "centres": [cluster["mean"] for cluster in clusters],
                        "earlier": run["centres"],
                    }
                )
        if not active_runs:
            break
    return list(results.values())
