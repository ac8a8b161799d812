"""Solve one sparse system x = c + Wx per brand by fixed-point iteration, using joins and aggregations."""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.salting import (
    HotKeys,
    balanced_join,
    find_hot_keys,
    is_broadcastable,
    salted_join,
)
from cohortloom.storage.folders import materialize, scratch_scope

# A brand has converged once no residual exceeds this fraction of its largest absolute value.
TOLERANCE = 1e-13
_ITERATIONS_PER_PASS = 8
# Stop extrapolating after this many passes, since plain iteration always converges.
_EXTRAPOLATION_PASSES = 10
_VARIABLE_KEY = ["brand_id", "unknown"]
_DEPENDENCY_KEY = ["brand_id", "depends_on"]


def solve_fixed_point(
    constants: DataFrame, weights: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve for the ``value`` of each ``brand_id`` and ``unknown``.

    Each unknown equals its ``constant`` plus ``weight`` times each unknown that it ``depends_on``. The weights of an
    unknown must sum to less than 1.

    The ``rest`` column holds each unknown's residual. An iteration adds the residuals to the values and propagates
    them along the weighted edges. Residuals soon decay geometrically, so after each pass a brand's values are
    extrapolated by the sum of that series. Converged brands are excluded from later passes.
    """
    with scratch_scope() as persist_result:
        self_loops = constants.select(
            *_VARIABLE_KEY, F.col("unknown").alias("depends_on")
        )
        edges = materialize(weights.unionByName(self_loops, allowMissingColumns=True))
        hot_keys = find_hot_keys(
            edges.groupBy(*_DEPENDENCY_KEY).count(), _DEPENDENCY_KEY
        )
        state, converged = (
            constants.select(
                *_VARIABLE_KEY,
                F.lit(0.0).alias("value"),
                F.col("constant").alias("rest"),
            ),
            [],
        )
        for pass_index in itertools.count():
            for _ in range(_ITERATIONS_PER_PASS):
                state = _run_iteration(state, edges, hot_keys)
            state = materialize(state)
            brand_status = materialize(_check_convergence(state, tolerance))
            state_with_status = balanced_join(state, brand_status, ["brand_id"])
            converged.append(
                state_with_status.where("is_settled").select(*_VARIABLE_KEY, "value")
            )
            if brand_status.where(~F.col("is_settled")).isEmpty():
                return persist_result(functools.reduce(DataFrame.union, converged))
            extrapolation_factor = (
                F.col("leap") if pass_index < _EXTRAPOLATION_PASSES else F.lit(0)
            )
            state = state_with_status.where(~F.col("is_settled")).select(
                *_VARIABLE_KEY,
                (F.col("value") + extrapolation_factor * F.col("step")).alias("value"),
                (
                    F.col("rest")
                    - extrapolation_factor * (F.col("step") - F.col("rest"))
                ).alias("rest"),
            )


def _run_iteration(state: DataFrame, edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the next state and the ``step`` applied. Null-weight self-loops carry each unknown's state forward."""
    sources = state.select(
        "brand_id", F.col("unknown").alias("depends_on"), "value", "rest"
    )
    messages = (
        sources.join(F.broadcast(edges), _DEPENDENCY_KEY)
        if is_broadcastable(edges)
        else salted_join(edges, sources, _DEPENDENCY_KEY, hot_keys)
    )
    is_self_loop = F.col("weight").isNull()
    return messages.groupBy(*_VARIABLE_KEY).agg(
        F.sum(F.when(is_self_loop, F.col("value") + F.col("rest"))).alias("value"),
        F.sum(F.when(is_self_loop, F.col("rest"))).alias("step"),
        F.sum(F.zeroifnull("weight") * F.col("rest")).alias("rest"),
    )


def _check_convergence(state: DataFrame, tolerance: float) -> DataFrame:
    """Return each brand's convergence flag and the least-squares extrapolation factor (``leap``) for its last step."""
    residual_delta = F.col("step") - F.col("rest")
    return state.groupBy("brand_id").agg(
        (F.max(F.abs("rest")) <= tolerance * F.max(F.abs("value"))).alias("is_settled"),
        F.zeroifnull(
            F.try_divide(
                F.sum(F.col("rest") * residual_delta),
                F.sum(residual_delta * residual_delta),
            )
        ).alias("leap"),
    )
