"""Report matrices: one row per cohort, one column per month offset.

Matrix columns vary by brand, so they are stored as arrays: every row has its report's ``offsets`` and its own
``values``. This lets a single query plan process all brands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.caching import built_once
from cohortloom.operators.cells import CELL_KEY
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import (
    LTV,
    OFFSET,
    REPEAT_RATE,
    REPORT_TYPES,
    REVENUE,
    require_known,
)
from cohortloom.storage.folders import materialize

REPORT_KEY = ("brand_id", "report_type", "cohort_type")


@built_once
def _report_value(report_type: str) -> Column:
    """Return a cell's metric for ``report_type``, or null if the report excludes the cell."""
    return {
        LTV: F.col("avg_cumulative_total_spent"),
        REVENUE: F.col("total_sales"),
        REPEAT_RATE: F.when(
            F.col("repeat_purchasers") > 0, F.col("repeat_purchase_rate")
        ),
    }[report_type]


def report_matrices(
    metrics: DataFrame, report_types: Sequence[str] = REPORT_TYPES
) -> DataFrame:
    """Pivot cohort metrics into one row per report and cohort.

    A report only includes offsets where some cohort has a sales line (a repeat purchase, for the repeat rate report).
    Missing cells are 0, even for LTV. In the repeat rate report, a cohort with no repeat purchases has all null values.
    """
    require_known("report type", report_types, REPORT_TYPES)
    report_structs = [
        F.struct(F.lit(name).alias("report_type"), _report_value(name).alias("value"))
        for name in report_types
    ]
    map_entry = F.when(F.col("value").isNotNull(), F.struct(OFFSET, "value"))
    cohort_rows = materialize(
        metrics.select(*CELL_KEY, "cohort_size", F.inline(F.array(*report_structs)))
        .groupBy(*REPORT_KEY, "cohort", "cohort_size")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("cells"))
    )
    report_offsets = materialize(
        cohort_rows.select(
            *REPORT_KEY, F.explode_outer(F.map_keys("cells")).alias(OFFSET)
        )
        .groupBy(*REPORT_KEY)
        .agg(F.sort_array(F.collect_set(OFFSET)).alias("offsets"))
    )
    fill_value = F.when(F.size("cells") > 0, F.lit(0.0))
    values = F.transform(
        "offsets",
        lambda offset: F.coalesce(F.try_element_at("cells", offset), fill_value),
    )
    rows_with_offsets = balanced_join(cohort_rows, report_offsets, REPORT_KEY)
    return rows_with_offsets.select(
        *REPORT_KEY, "cohort", "cohort_size", "offsets", values.alias("values")
    )


def matrix_cells(matrices: DataFrame) -> DataFrame:
    """Unpivot to one ``value`` row per cohort and offset. A row without offsets gets a null offset and value."""
    cells = F.inline_outer(F.arrays_zip("offsets", "values")).alias(OFFSET, "value")
    return matrices.select("*", cells).drop("offsets", "values")


def wide_report(
    matrices: DataFrame, brand_id: str, report_type: str, cohort_type: str
) -> DataFrame:
    """Return one report as a wide DataFrame: ``cohort``, ``cohort_size``, then its offsets in numeric order."""
    report = matrices
    for name, value in zip(REPORT_KEY, (brand_id, report_type, cohort_type)):
        report = report.where(F.col(name) == value)
    first_row = report.select("offsets").first()
    offsets = first_row["offsets"] if first_row else []
    value_columns = [
        F.col("values")[index].alias(str(offset))
        for index, offset in enumerate(offsets)
    ]
    return report.select("cohort", "cohort_size", *value_columns).orderBy("cohort")
