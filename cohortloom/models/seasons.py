"""Separate the effects of cohort age and calendar month on repeat purchases.

A cell's expected repeat purchasers are its cohort's size, times a base rate for the offset, times a factor for the
calendar month. The residual is attributed to the cohort. Spark aggregates the lines to cells, whose count is bounded
by the date range, and the two sets of factors are fitted per brand by iterative proportional fitting.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.curves import build_dense_cells
from cohortloom.functions.days import month_start
from cohortloom.functions.values import ratio
from cohortloom.schema import OFFSET

# Convergence tolerances between each offset's expected and observed totals: relative, or absolute in customers.
_RELATIVE_ERROR, _ABSOLUTE_ERROR = 0.001, 0.01


def fit_age_and_calendar_effects(lines: DataFrame) -> DataFrame:
    """Return each month cohort's cells from offset 1 through its age, with the fitted factors and ``cohort_index``.

    A brand's ``calendar_factor`` averages 1, weighted by cohort size. The index is actual over expected repeaters.
    """
    purchase_month = month_start(F.col("first_month") + F.col(OFFSET)).alias(
        "purchase_month"
    )
    cells = (
        build_dense_cells(lines)
        .where(F.col(OFFSET) > 0)
        .select(
            "brand_id",
            "cohort",
            OFFSET,
            purchase_month,
            "cohort_size",
            "repeat_purchasers",
        )
    )
    schema = f"{cells.schema.toDDL().replace(' NOT NULL', '')}, base_rate double, calendar_factor double"
    cohort_window = Window.partitionBy("brand_id", "cohort")
    cohort_index = ratio(
        F.sum("repeat_purchasers").over(cohort_window),
        F.sum("expected_repeaters").over(cohort_window),
    )
    return (
        cells.groupBy("brand_id")
        .applyInPandas(_with_factors, schema)
        .withColumn(
            "expected_repeaters",
            F.col("cohort_size") * F.col("base_rate") * F.col("calendar_factor"),
        )
        .withColumn("cohort_index", cohort_index)
    )


def _with_factors(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["cohort", OFFSET])
    offset_idx, month_idx = (
        pd.factorize(cells[name])[0] for name in (OFFSET, "purchase_month")
    )
    cohort_sizes = cells["cohort_size"].to_numpy()
    offset_totals, month_totals = (
        np.bincount(group_idx, cells["repeat_purchasers"])
        for group_idx in (offset_idx, month_idx)
    )

    def safe_divide(
        totals: np.ndarray, exposure: np.ndarray, default: float
    ) -> np.ndarray:
        return np.divide(
            totals, exposure, out=np.full(len(totals), default), where=exposure > 0
        )

    rate = np.zeros(len(offset_totals))
    factor = np.ones(len(month_totals))
    tolerance = np.maximum(_RELATIVE_ERROR * offset_totals, _ABSOLUTE_ERROR)
    while (
        np.abs(
            rate
            * (exposure := np.bincount(offset_idx, cohort_sizes * factor[month_idx]))
            - offset_totals
        )
        > tolerance
    ).any():
        rate = safe_divide(offset_totals, exposure, 0.0)
        factor = safe_divide(
            month_totals, np.bincount(month_idx, cohort_sizes * rate[offset_idx]), 1.0
        )
    mean_factor = np.average(factor[month_idx], weights=cohort_sizes)
    return cells.assign(
        base_rate=rate[offset_idx] * mean_factor,
        calendar_factor=factor[month_idx] / mean_factor,
    )
