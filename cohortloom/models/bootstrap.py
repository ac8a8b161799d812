"""Bootstrap confidence intervals for the lifetime value of product cohorts.

A cohort may be too large for one task, so it is partitioned into chunks. Each resample of n customers allocates n
draws multinomially across the chunks, then samples with replacement within each chunk. All chunks derive the same
allocation from the cohort's seed, so they can be processed independently and the bootstrap remains exact.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import get_cohort_members
from cohortloom.functions.values import ratio
from cohortloom.operators.cells import product_cohort
from cohortloom.operators.running import before, overall, with_running_aggregates
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import materialize

NUM_RESAMPLES = 1_000
MIN_COHORT_SIZE = 20
CHUNK_SIZE = 10_000
_COHORT_KEY = ["brand_id", "cohort"]
_DRAWS_PER_BATCH = 250_000


def _count_chunk_draws(
    chunk: int, chunk_size: int, cohort_size: int, seed: int
) -> np.ndarray:
    """Count the chunk's draws in each resample by repeatedly bisecting the cohort with binomial splits."""
    draws = np.full(NUM_RESAMPLES, cohort_size)
    low = 0
    high = math.ceil(cohort_size / chunk_size)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (
            (middle - low)
            * chunk_size
            / (min(high * chunk_size, cohort_size) - low * chunk_size)
        )
        lower_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, lower_fraction
        )
        draws, low, high = (
            (lower_draws, low, middle)
            if chunk < middle
            else (draws - lower_draws, middle, high)
        )
    return draws


def _compute_resampled_sums(
    spends: np.ndarray, chunk: int, chunk_size: int, cohort_size: int, seed: int
) -> list[float]:
    """Return the chunk's partial sum for each resample."""
    rng = np.random.default_rng([seed, chunk, chunk + 1])
    sums = []
    draws = _count_chunk_draws(chunk, chunk_size, cohort_size, seed)
    for counts in np.array_split(draws, 1 + draws.sum() // _DRAWS_PER_BATCH):
        samples = spends.take(rng.integers(len(spends), size=counts.sum()))
        partial_sums = np.add.reduceat(
            np.append(samples, 0.0), counts.cumsum() - counts
        )
        sums += np.where(counts > 0, partial_sums, 0.0).tolist()
    return sums


def _bootstrap_sum_intervals(
    materialized_customers: DataFrame, chunk_size: int
) -> DataFrame:
    """Return the 2.5th and 97.5th percentiles of resampled total spend for cohorts of at least ``MIN_COHORT_SIZE``."""

    @F.pandas_udf("array<double>")
    def resampled_sums(
        spends: pd.Series, chunks: pd.Series, sizes: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        rows = zip(spends, chunks, sizes, seeds)
        return pd.Series(
            [
                _compute_resampled_sums(values, chunk, chunk_size, size, seed)
                for values, chunk, size, seed in rows
            ]
        )

    counts = {"place": before(F.sum, F.lit(1)), "cohort_size": overall(F.sum, F.lit(1))}
    partial_sums = resampled_sums(
        "spends",
        "chunk",
        "cohort_size",
        F.shiftrightunsigned(F.xxhash64(*_COHORT_KEY), 1),
    )
    sorted_totals = F.sort_array(F.collect_list("total"))
    tail_rank = NUM_RESAMPLES // 40
    return (
        with_running_aggregates(
            materialized_customers,
            _COHORT_KEY,
            ["customer_email"],
            is_stored=True,
            **counts,
        )
        .where(F.col("cohort_size") >= MIN_COHORT_SIZE)
        .withColumn("chunk", F.floor(F.col("place") / chunk_size))
        .repartition(
            shuffle_partitions(materialized_customers.sparkSession),
            *_COHORT_KEY,
            "chunk",
        )
        .groupBy(*_COHORT_KEY, "chunk", "cohort_size")
        .agg(
            F.sort_array(F.collect_list(F.col("total_sales").cast("double"))).alias(
                "spends"
            )
        )
        .select(*_COHORT_KEY, F.posexplode(partial_sums).alias("resample", "part"))
        .groupBy(*_COHORT_KEY, "resample")
        .agg(F.sum(F.col("part").cast("decimal(28,4)")).cast("double").alias("total"))
        .groupBy(*_COHORT_KEY)
        .agg(
            F.element_at(sorted_totals, tail_rank).alias("low"),
            F.element_at(sorted_totals, -tail_rank).alias("high"),
        )
    )


def bootstrap_ltv_intervals(
    lines: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each product cohort's mean spend, with a 95% interval if it has at least ``MIN_COHORT_SIZE`` customers."""
    members = get_cohort_members(lines, "total_sales")
    customers = materialize(
        members.select(
            *CUSTOMER_COLUMNS, product_cohort().alias("cohort"), "total_sales"
        )
    )
    cohorts = customers.groupBy(*_COHORT_KEY).agg(
        F.count("*").alias("cohort_size"),
        ratio(F.sum("total_sales"), F.count("*")).alias("ltv"),
        F.min("total_sales").cast("double").alias("least"),
        F.max("total_sales").cast("double").alias("greatest"),
    )

    def to_mean(total_column: str) -> Column:
        # Clamp the mean so that rounding cannot push it outside the observed spend range.
        mean = F.least(
            F.greatest(ratio(total_column, "cohort_size"), "least"), "greatest"
        )
        return F.when(F.col(total_column).isNotNull(), mean).alias(
            f"ltv_{total_column}"
        )

    with_intervals = cohorts.join(
        _bootstrap_sum_intervals(customers, chunk_size), _COHORT_KEY, "left"
    )
    return with_intervals.select(
        *_COHORT_KEY, "cohort_size", "ltv", to_mean("low"), to_mean("high")
    )
