"""Tests for the side outputs and failure conditions of the validation and load jobs."""

import hashlib

import pytest

from cohortloom.operators.cells import build_cohort_cells
from cohortloom.operators.cleaning import clean
from cohortloom.operators.customers import customer_months
from cohortloom.plans.catalog import JOBS
from cohortloom.quality.lines import RevenueReconciliationError, reconcile
from cohortloom.storage.tables import current_version
from tests.building import make_export, table
from tests.comparing import run_sql


def read_stored_rows(spark, output_dir, subdir: str = "") -> list:
    return spark.read.parquet(
        f"{current_version(spark, str(output_dir))}/{subdir}"
    ).collect()


def test_reconciliation_fails_when_report_cell_is_missing(spark):
    sales = [
        ("1", "2024-01-05", "ann", "Mug", "5"),
        ("2", "2024-02-05", "ann", "Mug", "0.0001"),
    ]
    raw_df = table(spark, "export_lines", make_export(sales))
    cells = build_cohort_cells(customer_months(clean(raw_df)))
    with pytest.raises(RevenueReconciliationError, match="shop"):
        reconcile(
            raw_df,
            cells.where("cohort_type = 'Month' or months_since_first_purchase = 0"),
        )


@pytest.mark.parametrize(
    ("name", "listing"),
    [("validate_export_files", ""), ("union_exports", "unreadable")],
)
def test_unreadable_files_are_listed_with_their_status(
    spark, awkward_dir, tmp_path, name, listing
):
    JOBS[name](spark, awkward_dir, str(tmp_path / "out"))
    expected = [
        (row["url"], row["status"])
        for row in run_sql("file_shapes", awkward_dir)
        if row["status"] != "ok"
    ]
    assert sorted(read_stored_rows(spark, tmp_path / "out", listing)) == sorted(
        expected
    )


def test_failed_brands_are_listed_with_failure_reason(spark, awkward_dir, tmp_path):
    JOBS["load_brand_sales"](spark, awkward_dir, str(tmp_path / "out"))
    statuses = [tuple(row.values()) for row in run_sql("load_statuses", awkward_dir)]
    expected = [
        (brand_id, status) for brand_id, status in statuses if status != "success"
    ]
    assert sorted(read_stored_rows(spark, tmp_path / "out")) == sorted(expected)


def test_stored_texts_match_their_checksums(spark, awkward_dir, tmp_path):
    JOBS["csv_encoding_fallback"](spark, awkward_dir, str(tmp_path / "out"))
    files = read_stored_rows(spark, tmp_path / "out")
    assert files and all(
        hashlib.sha256(file.text.encode()).hexdigest() == file.text_sha256
        for file in files
    )
