"""Tests for expiring customer data from stored lines. All email addresses and notes are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.incremental.retention import RetainedLinesTable
from cohortloom.operators.cells import cohort_metrics
from cohortloom.operators.cleaning import clean
from cohortloom.plans.incremental import expire_customer_data
from cohortloom.sources.tables import read_clean_lines, read_raw_lines
from cohortloom.storage.folders import shared_folder
from cohortloom.storage.tables import CommitLog
from tests.building import make_export, write_tables
from tests.comparing import assert_same_rows

SALES = [
    ("1", "2021-03-01", "ann@x", "Mug", "10", None, None, "ring Ann"),
    ("2", "2021-12-31 23:59", "ann@x", "Cap", "5"),
    ("3", "2022-01-01", "bo@x", None, "7", None, None, "ring Bo"),
    ("4", "2021-05-01", "cy@x", "Pen", "3"),
    ("5", "no day", "cy@x", "Zip", "3", None, None, "ring Cy"),
    ("6", "2021-05-01", "NA", "Pen", "3"),
]
COLUMNS = "customer_email", "note", "pseudonym", "product_cohort", "expired_in_run"
EXPECTED_ROWS = [
    (None, None, "expired:0:0", "Mug", 1),
    (None, None, "expired:0:0", "Mug", 1),
    (None, None, "expired:0:2", "Mug", 2),
    ("cy@x", None, None, "Pen", None),
    ("cy@x", "ring Cy", None, None, None),
    ("NA", None, None, None, None),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", export_lines=make_export(SALES))


def read_stored_values(folder: Path) -> set:
    rows = [
        row
        for path in folder.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    return {value for row in rows for value in row.values()}


def test_expiration_removes_pii_and_preserves_cohorts(spark, data_dir, tmp_path):
    output_dir = tmp_path / "retained"
    scratch_before = set(Path(shared_folder(spark)).iterdir())
    lines_df = expire_customer_data(spark, data_dir, str(output_dir))
    assert lines_df.orderBy("row_seq").select(*COLUMNS).collect() == EXPECTED_ROWS
    assert read_stored_values(output_dir) & {
        "ann@x",
        "ring Ann",
        "bo@x",
        "ring Bo",
        "cy@x",
    } == {"cy@x"}
    assert set(Path(shared_folder(spark)).iterdir()) == scratch_before

    pseudonymized_df = clean(
        lines_df.withColumn("customer_email", F.coalesce("pseudonym", "customer_email"))
    )
    assert_same_rows(
        cohort_metrics(pseudonymized_df, ["Month"]),
        cohort_metrics(read_clean_lines(spark, data_dir), ["Month"]),
    )

    files_before = set(output_dir.rglob("*"))
    expire_customer_data(spark, data_dir, str(output_dir))
    assert set(output_dir.rglob("*")) == files_before


def test_restart_completes_expiration_and_reports_unpurged_versions(
    spark, data_dir, tmp_path, monkeypatch
):
    def fail_commit(*_, **__):
        raise InterruptedError

    output_dir = str(tmp_path / "retained")
    interrupted_table = RetainedLinesTable(spark, output_dir)
    interrupted_table.store(read_raw_lines(spark, data_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_commit)
        interrupted_table.expire(datetime(2022, 1, 1), run=1)
    assert interrupted_table.read().where("expired_in_run IS NULL").count() == len(
        SALES
    )

    with pytest.warns(UserWarning, match="shard=2021"):
        lines_df = expire_customer_data(spark, data_dir, output_dir)
    assert lines_df.orderBy("row_seq").select(*COLUMNS).collect() == EXPECTED_ROWS
    unpurged_folders = set(
        map(Path, RetainedLinesTable(spark, output_dir).table.purge())
    )
    assert {
        folder
        for folder in Path(output_dir).glob("*/shard=*")
        if read_stored_values(folder) & {"ann@x", "bo@x"}
    } <= unpurged_folders


def test_expiration_handles_empty_table(spark, tmp_path):
    assert expire_customer_data(spark, write_tables(tmp_path)).count() == 0
