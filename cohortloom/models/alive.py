"""The BG/NBD repeat purchase model (Fader, Hardie and Lee, 2005), fitted per brand.

The likelihood can have several local optima. To find the best one, customers are aggregated into narrow logarithmic
bins, which reduces a brand of any size to a few thousand weighted rows that a single task can optimize. That estimate
initializes the full fit, which takes scoring steps with the likelihood and gradients summed over all customers in Spark.
"""

import functools
import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import with_end_date
from cohortloom.functions.days import date_of
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import summarize
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import materialize, scratch_scope

PARAMETERS = ("r", "alpha", "a", "b")
PARAMETER_RANGE = (1e-3, 1e4)
_SUFFICIENT_STATISTICS = ("frequency", "last_days", "age_days")
_BIN_WIDTH = 0.15
# The likelihood can have optima at the parameter bounds, so the search starts from several different brand profiles.
_INITIAL_PARAMETERS = (
    (0.5, 30.0, 1.0, 3.0),
    (0.1, 3.0, 0.2, 0.5),
    (3.0, 500.0, 20.0, 200.0),
)
# A brand's fit has converged when no step improves its mean log-likelihood by more than this.
_CONVERGENCE_TOLERANCE = 1e-5
_STEP_DAMPINGS = (1e-6, 1e-3, 1e-1)


def summarize_purchase_histories(lines: DataFrame) -> DataFrame:
    """Return each paying customer's frequency (repeat purchase dates), recency and age at the brand's end date."""
    purchase_date = F.when(F.col("total_sales") > 0, date_of("day"))
    aggs = [
        F.count_distinct(purchase_date).alias("dates"),
        F.min(purchase_date).alias("first_paid"),
        F.max(purchase_date).alias("last_paid"),
    ]
    customers = summarize(lines, extra=aggs).select(
        *CUSTOMER_COLUMNS, "last_day", "dates", "first_paid", "last_paid"
    )
    return (
        with_end_date(customers)
        .where(is_identified() & (F.col("dates") > 0))
        .select(
            *CUSTOMER_COLUMNS,
            (F.col("dates") - 1).cast("int").alias("frequency"),
            F.datediff("last_paid", "first_paid").alias("last_days"),
            F.datediff("end_date", "first_paid").alias("age_days"),
        )
    )


def fit_brand_models(histories: DataFrame, bin_width: float = _BIN_WIDTH) -> DataFrame:
    """Fit the four BG/NBD parameters for each brand and return them as a materialized DataFrame."""
    with scratch_scope() as persist:
        history_counts = materialize(
            histories.groupBy("brand_id", *_SUFFICIENT_STATISTICS).agg(
                F.count("*").alias("customers")
            )
        )
        initial = F.array(F.array(*PARAMETERS)).alias("candidates")
        candidates, iterations = (
            _fit_binned_models(histories, bin_width).select(
                "brand_id", initial, F.lit(-np.inf).alias("had")
            ),
            [],
        )
        proposals = F.pandas_udf(_scoring_steps, "array<array<double>>")(
            "point", "slope", "information"
        )
        while True:
            iterations.append(
                materialize(
                    _select_best_candidates(history_counts, materialize(candidates))
                )
            )
            unconverged = iterations[-1].where(
                F.col("height") > F.col("had") + _CONVERGENCE_TOLERANCE
            )
            if unconverged.isEmpty():
                break
            candidates = unconverged.select(
                "brand_id", proposals.alias("candidates"), F.col("height").alias("had")
            )
        best = (
            functools.reduce(DataFrame.union, iterations)
            .groupBy("brand_id")
            .agg(F.max_by("point", "height").alias("at"))
        )
        return persist(
            best.select(
                "brand_id",
                *[
                    F.col("at")[index].alias(name)
                    for index, name in enumerate(PARAMETERS)
                ],
            )
        )


def _select_best_candidates(
    history_counts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select the ``point`` with the highest likelihood among each brand's ``candidates``.

    The result also has the mean log-likelihood (``height``), and the mean (``slope``) and mean outer product
    (``information``) of the per-customer gradients with respect to the log parameters.
    """
    r, alpha, a, b = (F.col("point")[index] for index in range(len(PARAMETERS)))
    x, recency, age = map(F.col, _SUFFICIENT_STATISTICS)

    def sum_over_repeats(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.slice(F.sequence(F.lit(0), x), 1, x),
            F.lit(0.0),
            lambda acc, j: acc + term(j),
        )

    def weighted_mean(values: Column) -> Column:
        return F.sum(F.col("customers") * values) / F.sum("customers")

    log_alive = -(r + x) * F.log(alpha + age)
    shifted_b = b + F.greatest(x - 1, F.lit(0))
    log_churn = F.when(
        x > 0, F.log(a / shifted_b) - (r + x) * F.log(alpha + recency)
    ).otherwise(-np.inf)
    log_marginal = F.col("either")
    p_churn = F.col("gone")
    gradient = F.col("gradient")
    log_likelihood = (
        sum_over_repeats(lambda j: F.log((r + j) * (b + j) / (a + b + j)))
        + r * F.log(alpha)
        + log_marginal
    )
    partials = [
        r
        * (
            sum_over_repeats(lambda j: 1 / (r + j))
            - (1 - p_churn) * F.log1p(age / alpha)
            - p_churn * F.log1p(recency / alpha)
        ),
        r
        - alpha
        * (r + x)
        * ((1 - p_churn) / (alpha + age) + p_churn / (alpha + recency)),
        p_churn - a * sum_over_repeats(lambda j: 1 / (a + b + j)),
        b
        * (
            sum_over_repeats(lambda j: 1 / (b + j) - 1 / (a + b + j))
            - p_churn / shifted_b
        ),
    ]
    axes = range(len(partials))
    return (
        balanced_join(history_counts, candidates, ["brand_id"])
        .withColumn("point", F.explode("candidates"))
        .withColumn(
            "either",
            F.greatest(log_alive, log_churn)
            + F.log1p(F.exp(-F.abs(log_alive - log_churn))),
        )
        .withColumn("gone", F.exp(log_churn - log_marginal))
        .withColumn("gradient", F.array(*partials))
        .groupBy("brand_id", "had", "point")
        .agg(
            weighted_mean(log_likelihood).alias("height"),
            F.array(*[weighted_mean(gradient[i]) for i in axes]).alias("slope"),
            F.array(
                *[weighted_mean(gradient[i] * gradient[j]) for i in axes for j in axes]
            ).alias("information"),
        )
        .groupBy("brand_id", "had")
        .agg(F.max(F.struct("height", "point", "slope", "information")).alias("best"))
        .select("brand_id", "had", "best.*")
    )


def _scoring_steps(
    points: pd.Series, slopes: pd.Series, informations: pd.Series
) -> pd.Series:
    """Propose one candidate per damping factor, approximating the curvature by the outer product of gradients (BHHH)."""

    def propose_candidates(
        point: np.ndarray, gradient: np.ndarray, information: np.ndarray
    ) -> list:
        curvature = information.reshape(len(point), -1)
        log_candidates = _damped_newton_steps(
            np.log(point),
            gradient,
            curvature,
            np.array(_STEP_DAMPINGS),
            *np.log(PARAMETER_RANGE),
        )
        return np.exp(log_candidates).clip(*PARAMETER_RANGE).tolist()

    return pd.Series(map(propose_candidates, points, slopes, informations))


def _fit_binned_models(histories: DataFrame, bin_width: float) -> DataFrame:
    axes = (
        F.col("frequency"),
        F.col("last_days"),
        F.col("age_days") - F.col("last_days"),
    )
    bins = histories.groupBy(
        "brand_id", *[F.floor(F.log1p(axis) / bin_width) for axis in axes]
    ).agg(
        F.count("*").alias("customers"),
        *[F.avg(name).alias(name) for name in _SUFFICIENT_STATISTICS],
    )
    return (
        bins.select("brand_id", "customers", *_SUFFICIENT_STATISTICS)
        .repartition(shuffle_partitions(histories.sparkSession), "brand_id")
        .groupBy("brand_id")
        .applyInPandas(
            _fit_brand,
            "brand_id string, " + ", ".join(f"{name} double" for name in PARAMETERS),
        )
    )


def predict_alive_probabilities(lines: DataFrame) -> DataFrame:
    """Return each paying customer's history, brand parameters and probability of still being active."""
    histories = summarize_purchase_histories(lines)
    r, alpha, a, b = map(F.col, PARAMETERS)
    x, recency, age = map(F.col, _SUFFICIENT_STATISTICS)
    churn_odds = a / (b + x - 1) * F.pow((alpha + age) / (alpha + recency), r + x)
    p_alive = F.when(x == 0, 1.0).otherwise(1 / (1 + churn_odds))
    return balanced_join(
        histories, fit_brand_models(histories), ["brand_id"]
    ).withColumn("p_alive", p_alive)


def _fit_brand(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values(list(_SUFFICIENT_STATISTICS))
    x = bins["frequency"].round().to_numpy(dtype=int)
    recency = bins["last_days"].to_numpy()
    age = bins["age_days"].to_numpy()
    weights = (bins["customers"] / bins["customers"].sum()).to_numpy()
    # The j-th factor of the rising factorials is weighted by the fraction of customers with more than j repeats.
    j = np.arange(x.max())
    tail_weights = 1 - np.cumsum(np.bincount(x, weights))[:-1]

    def mean_log_likelihood(points: np.ndarray) -> np.ndarray:
        r, alpha, a, b = np.exp(points).T[:, :, None]
        log_factorials = np.log((r + j) * (b + j) / (a + b + j)) @ tail_weights
        log_alive = -(r + x) * np.log(alpha + age)
        log_churn = np.where(
            x > 0,
            np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + recency),
            -np.inf,
        )
        return (
            log_factorials
            + (r * np.log(alpha) + np.logaddexp(log_alive, log_churn)) @ weights
        )

    optima = np.array(
        [
            _maximise(mean_log_likelihood, np.log(start), *np.log(PARAMETER_RANGE))
            for start in _INITIAL_PARAMETERS
        ]
    )
    best = np.exp(optima[mean_log_likelihood(optima).argmax()]).clip(*PARAMETER_RANGE)
    return pd.DataFrame([(key[0], *best)], columns=["brand_id", *PARAMETERS])


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray],
    point: np.ndarray,
    low: float,
    high: float,
) -> np.ndarray:
    """Run box-constrained damped Newton ascent using finite differences. ``objective`` takes one point per row."""
    size, delta = len(point), 1e-3
    axes = np.eye(size) * delta
    axis_pairs = list(itertools.combinations(range(size), 2))
    perturbations = np.array([*axes, *[axes[i] + axes[j] for i, j in axis_pairs]])
    value = objective(point[None])[0]
    for _ in range(100):
        forward = objective(point + perturbations)
        backward = objective(point - perturbations)
        gradient = (forward - backward)[:size] / (2 * delta)
        curvatures = (forward + backward - 2 * value) / delta**2
        hessian = np.diag(curvatures[:size])
        for (i, j), curvature in zip(axis_pairs, curvatures[size:]):
            hessian[i, j] = hessian[j, i] = (
                curvature - curvatures[i] - curvatures[j]
            ) / 2
        candidates = _damped_newton_steps(
            point, gradient, hessian, np.logspace(-7, 1, 9), low, high
        )
        candidate_values = objective(candidates)
        if candidate_values.max() < value + 1e-7:
            break
        point = candidates[candidate_values.argmax()]
        value = candidate_values.max()
    return point


def _damped_newton_steps(
    point: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
    dampings: np.ndarray,
    low: float,
    high: float,
) -> np.ndarray:
    """Return the point after one Newton ascent step for each damping factor, clipped to the bounds."""
    is_free = ~((point <= low) & (gradient < 0) | (point >= high) & (gradient > 0))
    eigenvalues, eigenvectors = np.linalg.eigh(curvature * np.outer(is_free, is_free))
    steps = (
        (gradient * is_free) @ eigenvectors / (np.abs(eigenvalues) + dampings[:, None])
    ) @ eigenvectors.T
    return (point + steps.clip(-2, 2)).clip(low, high)
