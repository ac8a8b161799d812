"""Incremental and streaming jobs produce correct tables after failures, restarts and batch replays."""

import itertools
import json
import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortloom.incremental.cells import CellStore, LiveMonthCells
from cohortloom.incremental.customers import CustomerTable
from cohortloom.incremental.landing import LandingZone
from cohortloom.incremental.reexports import MergedLinesTable
from cohortloom.operators.cleaning import clean, is_identified
from cohortloom.plans.catalog import JOBS
from cohortloom.sources.tables import STREAM_SCHEMAS, read_clean_lines, read_raw_lines
from cohortloom.storage.folders import Location, new_folder
from cohortloom.storage.tables import StoredTable, current_version
from cohortloom.streaming.requests import track_bursts
from cohortloom.streaming.runtime import FILES_PER_BATCH, stream_table
from cohortloom.streaming.sales import track_customers
from tests.building import (
    LANDED_AT,
    arrow_table,
    make_export,
    table,
    make_upload,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.running_ahead import run_ahead


@pytest.fixture(scope="module")
def resumed_jobs(request, spark, awkward_dir):
    create_text = Location.create_text
    failure_points = {}

    def fail_at_commit(location: Location, text: str) -> None:
        for folder, (commit_counter, commit, is_written) in list(
            failure_points.items()
        ):
            if folder in location.uri() and next(commit_counter) == commit:
                if is_written:
                    create_text(location, text)
                raise InterruptedError("stopped")
        create_text(location, text)

    def interrupt_and_resume(name: str, commit: int, is_written: bool) -> list[dict]:
        folder = new_folder(spark, "stopped")
        failure_points[folder] = itertools.count(1), commit, is_written
        with pytest.raises(
            (InterruptedError, StreamingQueryException),
            match="^stopped|InterruptedError: stopped",
        ):
            JOBS[name](spark.newSession(), awkward_dir, folder)
        return collect_rows(JOBS[name](spark.newSession(), awkward_dir, folder))

    with mock.patch.object(Location, "create_text", fail_at_commit), run_ahead(
        request, interrupt_and_resume
    ) as results:
        yield results


@pytest.mark.parametrize(
    ("name", "commit", "is_written"),
    [
        ("append_new_uploads", 3, False),
        ("merge_reexported_orders", 2, False),
        ("upsert_first_purchase", 2, True),
        ("refresh_cohort_cells", 4, False),
        ("stream_export_files", 4, True),
        ("stream_first_purchase", 3, False),
        ("stream_cohort_cells", 4, True),
        ("stream_distinct_lines", 3, False),
        ("stream_distinct_lines", 3, True),
        ("stream_daily_revenue", 3, True),
        ("stream_request_bursts", 3, True),
        ("stream_delivery_deadlines", 5, True),
    ],
)
def test_job_resumes_after_interrupted_commit(
    request, resumed_jobs, awkward_dir, name, commit, is_written
):
    assert_same_rows(
        resumed_jobs[request.node.name].result(), run_sql(name, awkward_dir)
    )


def test_restarted_stream_processes_new_files(spark, awkward_dir, tmp_path):
    raw_df = read_raw_lines(spark, awkward_dir)
    for parity in (0, 1):
        raw_df.where(F.col("row_seq") % 2 == parity).write.mode("append").parquet(
            str(tmp_path / "export_lines.parquet")
        )
        revenue_df = JOBS["stream_daily_revenue"](
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_same_rows(revenue_df, run_sql("stream_daily_revenue", awkward_dir))


def test_running_stream_updates_first_purchase_on_out_of_order_line(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    later_df, earlier_df = (
        table(
            spark,
            "export_lines",
            make_export([(str(index), day, "ann", "Mug", "5")], upload_seq=index),
        )
        for index, day in enumerate(["2024-03-01", "2024-01-01"])
    )
    (tmp_path / "inbox").mkdir()
    lines_df = clean(
        stream_table(
            spark, input_dir, STREAM_SCHEMAS["export_lines"], str(tmp_path / "unused")
        )
    )
    query, customer_table = track_customers(
        lines_df, str(tmp_path / "job"), interval="100 milliseconds"
    )
    try:
        later_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert customer_table.read().select(
            "first_order_id", "total_spent"
        ).collect() == [("0", 5)]
        earlier_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert customer_table.read().select(
            "first_order_id", "total_spent"
        ).collect() == [("1", 10)]
    finally:
        query.stop()


def test_merged_lines_are_independent_of_batching(spark, awkward_dir, tmp_path):
    lines_df = read_clean_lines(spark, awkward_dir)
    merged_lines = MergedLinesTable(spark, str(tmp_path))
    for batch_filter in (
        "row_seq % 2 = 1",
        "landed_at > '2024-08-01'",
        "row_seq % 2 = 0",
    ):
        merged_lines.merge(lines_df.where(batch_filter))
    assert_same_rows(
        merged_lines.table.read(), run_sql("merge_reexported_orders", awkward_dir)
    )


def test_customer_merge_is_idempotent(spark, awkward_dir, tmp_path):
    customer_table = CustomerTable(spark, str(tmp_path))
    for batch_id in (1, 2):
        customer_table.merge(read_clean_lines(spark, awkward_dir), batch_id)
    assert_same_rows(
        customer_table.read(2),
        [
            row | {"change": "unchanged"}
            for row in run_sql("first_purchase", awkward_dir)
        ],
    )


def test_single_brand_batch_does_not_rewrite_other_brands_cells(
    spark, awkward_dir, tmp_path
):
    lines_df = read_clean_lines(spark, awkward_dir)
    store = CellStore(spark, str(tmp_path))
    is_late = (F.col("brand_id") == "007") & F.col("product_title").isNotNull()
    store.apply(lines_df.where(~is_late), batch=1)
    folders_before = store.cells.folders()
    for batch_id, batch_df in [
        (2, lines_df.where(is_late)),
        (2, lines_df.where(is_late)),
        (3, lines_df.limit(0)),
    ]:
        store.apply(batch_df, batch_id)
    added_df = spark.read.parquet(*set(store.cells.folders()) - set(folders_before))
    assert set(folders_before) < set(store.cells.folders()) and added_df.select(
        "brand_id"
    ).distinct().collect() == [("007",)]
    assert store.read().where("changed_in_batch > 1").select(
        "brand_id"
    ).distinct().collect() == [("007",)]
    assert_same_rows(
        store.read().drop("changed_in_batch"), run_sql("cohort_cells", awkward_dir)
    )
    sales_totals = [
        df.agg(F.sum("total_sales")).first()
        for df in (store.months.read(), lines_df.where(is_identified()))
    ]
    assert sales_totals[0] == sales_totals[1]


def test_live_cells_handle_batches_in_reverse_chronological_order(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortloom.storage.tables.COMPACTION_FOLDERS", 2)
    lines_df = read_clean_lines(spark, awkward_dir)
    live_cells = LiveMonthCells(spark, str(tmp_path))
    for batch_id, year_filter in enumerate(("> 2999", "= 2024", "= 2023", "< 2023")):
        live_cells.apply(lines_df.where(f"year(day) {year_filter}"), batch_id)
    assert_same_rows(live_cells.read(), run_sql("stream_cohort_cells", awkward_dir))
    assert len(live_cells.months.folders()) < 4 and len(live_cells.cells.folders()) < 4


def test_skipped_upload_is_recorded_then_ingested_when_file_is_available(
    spark, tmp_path
):
    brands_df = table(spark, "brands", [("shop", "Shop")])
    uploads_df = table(
        spark, "uploads", [make_upload(1, ["Shop"], "late"), make_upload(2, ["Shop"])]
    )
    zone = LandingZone(spark, str(tmp_path))
    for run_id, content in enumerate([None, b"day\n2024-01-01\n"]):
        zone.add_uploads(
            brands_df,
            uploads_df,
            table(spark, "export_files", [("late", content)]),
            run_id,
        )
    assert zone.lines().select("upload_seq", "added_in_run").collect() == [(1, 1)]
    skipped_rows = zone.skipped.read().select("run", "upload_seq", "cause").collect()
    assert sorted(skipped_rows) == [
        (0, 1, "no_content"),
        (0, 2, "no_attachment"),
        (1, 2, "no_attachment"),
    ]


def test_landing_lines_avoids_partitioned_write_sort(spark, tmp_path):
    raw_df = table(spark, "export_lines", make_input_records(range(3))["export_lines"])
    zone = LandingZone(spark, str(tmp_path))
    with mock.patch.object(
        type(raw_df.write),
        "partitionBy",
        side_effect=AssertionError("sorts each task's lines"),
    ):
        zone.add_lines(raw_df, run=0)
    uploads_df = table(spark, "uploads", [make_upload(0, ["Shop"], "a")])
    files_df = table(spark, "export_files", [("a", b"day\n1")])
    zone.add_uploads(
        table(spark, "brands", [("shop", "Shop")]), uploads_df, files_df, run=1
    )
    assert sorted(zone.lines().select("row_seq", "added_in_run").collect()) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_processed_upload_is_not_reprocessed(spark, tmp_path):
    brands_df = table(spark, "brands", [("shop", "Shop")])
    uploads_df = table(
        spark,
        "uploads",
        [make_upload(1, ["Shop"], "header"), make_upload(2, ["Shop"], "cut")],
    )
    zone = LandingZone(spark, str(tmp_path))
    zone.add_uploads(
        brands_df,
        uploads_df,
        table(spark, "export_files", [("header", b"day"), ("cut", b'day\n"')]),
        0,
    )
    zone.add_uploads(
        brands_df,
        uploads_df,
        table(spark, "export_files", [("header", b"day\n1"), ("cut", b'"')]),
        1,
    )
    assert zone.lines().count() == 0
    assert zone.skipped.read().select("run", "url", "cause").collect() == [
        (0, "cut", "open_quote")
    ]


def test_file_stream_quarantines_unreadable_files(spark, tmp_path):
    files = {
        "good": b"day,product_title\n2024-01-01,Mug",
        "cut": b'day\n"2024',
        "long": b"day\n1,2",
        "null": None,
    }
    data_dir = write_tables(tmp_path / "in", export_files=files.items())
    assert JOBS["stream_export_files"](spark, data_dir, str(tmp_path)).select(
        "url"
    ).collect() == [("good",)]
    quarantine_df = StoredTable(spark, str(tmp_path / "quarantine")).read()
    assert sorted(quarantine_df.collect()) == [
        ("cut", "open_quote"),
        ("long", "long_record"),
        ("null", "no_content"),
    ]


@pytest.fixture(scope="module")
def repeated_jobs(request, spark, small_dir):
    def run_twice(name: str) -> list[tuple[int, str]]:
        folder = new_folder(spark, "twice")
        return [
            (
                JOBS[name](spark, small_dir, folder).count(),
                current_version(spark, folder),
            )
            for _ in range(2)
        ]

    with run_ahead(request, run_twice) as results:
        yield results


@pytest.mark.parametrize(
    "name",
    [
        "repeat_propensity",
        "customer_ltv_prediction",
        "map_renamed_columns",
        "quarantine_lines",
        "assign_cohorts",
        "csv_encoding_fallback",
        "union_exports",
        "load_brand_sales",
        "validate_export_files",
        "approx_rolling_customers",
    ],
)
def test_rerun_in_same_folder_commits_new_version(request, repeated_jobs, name):
    (first_count, first_version), (second_count, second_version) = repeated_jobs[
        request.node.name
    ].result()
    assert first_count == second_count and first_version != second_version


def make_input_records(ids: range) -> dict[str, list[tuple]]:
    """Build one sale (with a unique customer and product), report request and delivery for each ID."""
    sales = [
        (str(n), f"2023-{n % 12 + 1:02d}-01", f"customer {n}", f"product {n}", "5")
        for n in ids
    ]
    timestamps = {n: LANDED_AT + timedelta(hours=n) for n in ids}
    return {
        "export_lines": make_export(sales, upload_seq=ids.start),
        "report_requests": [
            (n, timestamps[n], json.dumps({"brand_name": "Shop", "brand_id": "shop"}))
            for n in ids
        ],
        "delivery_log": [(n, "LTV", "Month", timestamps[n], 200) for n in ids],
    }


@pytest.fixture(scope="module")
def rows_written(request, spark):
    def run_batch(name: str, folder: Path, batch_id: int) -> None:
        output_dir = str(folder / "out")
        if name in JOBS:
            JOBS[name](spark.newSession(), str(folder), output_dir)
        else:
            apply_batch = (
                CustomerTable(spark, output_dir).merge
                if name == "customers"
                else CellStore(spark, output_dir).apply
            )
            apply_batch(
                clean(
                    spark.read.parquet(
                        f"{folder}/export_lines.parquet/{batch_id}.parquet"
                    )
                ),
                batch_id,
            )

    def count_incremental_rows(name: str, history_size: int) -> int:
        folder = Path(new_folder(spark, "history"))
        file_snapshots = []
        for batch_id, ids in enumerate([range(history_size), range(1200, 1203)]):
            for table_name, rows in make_input_records(ids).items():
                (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    arrow_table(table_name, rows),
                    folder / f"{table_name}.parquet/{batch_id}.parquet",
                )
            run_batch(name, folder, batch_id)
            file_snapshots.append(set(folder.glob("out/**/*.parquet")))
        return sum(
            pq.read_metadata(path).num_rows
            for path in file_snapshots[1] - file_snapshots[0]
        )

    with run_ahead(
        request, lambda name: [count_incremental_rows(name, size) for size in (50, 500)]
    ) as results:
        yield results


@pytest.mark.parametrize(
    "name",
    [
        "cells",
        "customers",
        "stream_first_purchase",
        "stream_cohort_cells",
        "stream_request_bursts",
        "stream_delivery_deadlines",
    ],
)
def test_rows_written_by_small_batch_are_independent_of_history_size(
    request, rows_written, name
):
    short_history_count, long_history_count = rows_written[request.node.name].result()
    assert 3 <= short_history_count == long_history_count <= 12


@pytest.mark.parametrize("name", ["stream_daily_revenue", "stream_cohort_cells"])
def test_stream_starts_with_empty_input_folder(spark, tmp_path, name):
    (tmp_path / "export_lines.parquet").mkdir()
    assert JOBS[name](spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    pq.write_table(
        arrow_table("export_lines", make_input_records(range(2))["export_lines"]),
        tmp_path / "export_lines.parquet/a",
    )
    assert JOBS[name](spark, str(tmp_path), str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    "name", ["stream_first_purchase", "stream_distinct_lines", "stream_request_bursts"]
)
def test_state_store_partitions_are_capped_at_core_count(spark, tmp_path, name):
    session = spark.newSession()
    num_cores = max(spark.sparkContext.defaultParallelism, FILES_PER_BATCH)
    session.conf.set("spark.sql.shuffle.partitions", 5 * num_cores)
    data_dir = write_tables(tmp_path / "in", **make_input_records(range(3)))
    assert JOBS[name](session, data_dir, str(tmp_path / "out")).count() == 3
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == num_cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(5 * num_cores)


@pytest.mark.parametrize("name", ["stream_distinct_lines", "stream_request_bursts"])
def test_high_cardinality_stream_disables_two_level_aggregate_map(
    spark, tmp_path, name
):
    session = spark.newSession()
    config_key = "spark.sql.codegen.aggregate.map.twolevel.enabled"
    original_append = StoredTable.append
    observed_values = set()

    def spy_append(stored_table: StoredTable, df, batch: int) -> None:
        observed_values.add(df.sparkSession.conf.get(config_key))
        original_append(stored_table, df, batch)

    data_dir = write_tables(
        tmp_path / "in",
        **{
            table_name: rows * 2
            for table_name, rows in make_input_records(range(3)).items()
        },
    )
    with mock.patch.object(StoredTable, "append", spy_append):
        assert JOBS[name](session, data_dir, str(tmp_path / "out")).count() == 3
    assert observed_values == {"false"} and session.conf.get(config_key) == "true"


def create_request_stream(spark, folder: Path, *batches: list[int]):
    """Stream one caller's requests, one micro-batch per list. Each request ID is its arrival offset in minutes."""
    folder.mkdir()
    body = json.dumps({"brand_name": "Shop", "brand_id": "shop"})
    for batch_id, minutes in enumerate(batches):
        rows = [
            (minute, LANDED_AT + timedelta(minutes=minute), body) for minute in minutes
        ]
        pq.write_table(
            arrow_table("report_requests", rows), folder / f"{batch_id}.parquet"
        )
        os.utime(folder / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    return stream_table(
        spark,
        str(folder),
        STREAM_SCHEMAS["report_requests"],
        f"{folder}-unused",
        files_per_batch=1,
    )


def test_request_batch_shuffles_only_for_stateful_operator(spark, tmp_path):
    query, burst_table = track_bursts(
        create_request_stream(spark.newSession(), tmp_path / "in", [0, 5, 5, 30]),
        str(tmp_path),
    )
    assert sorted(
        burst_table.read().select("run_request_id", "requests").collect()
    ) == [(5, 2), (30, 1)]
    tracker = spark.sparkContext.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(query.runId)
    ] == [2]


def test_late_request_merges_compacted_bursts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortloom.storage.tables.COMPACTION_FOLDERS", 2)
    requests_df = create_request_stream(
        spark, tmp_path / "in", [0], [0, 10, 30, 35, 46], [1, 20, 35]
    )
    _, burst_table = track_bursts(requests_df, str(tmp_path))
    assert len(burst_table.folders()) == 2
    assert sorted(
        burst_table.read()
        .select("first_at", "last_at", "requests", "run_request_id")
        .collect()
    ) == [
        (
            LANDED_AT + timedelta(minutes=first),
            LANDED_AT + timedelta(minutes=last),
            request_count,
            last,
        )
        for first, last, request_count in [(0, 35, 6), (46, 46, 1)]
    ]
