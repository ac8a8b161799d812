"""End-to-end tests for publishing six reports from two small exports, with hand-calculated expected values."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from cohortloom.__main__ import main
from cohortloom.operators.cells import cohort_metrics
from cohortloom.plans.defaults import RUN_TIME
from cohortloom.plans.models import map_renamed_columns
from cohortloom.plans.reports import (
    ltv_by_product,
    recover_brand_reports,
    report_bundle,
    report_bundles_all_brands,
    report_manifest,
    resume_report_deliveries,
    serve_report_requests,
)
from cohortloom.reports import bundles
from cohortloom.reports.matrices import report_matrices, wide_report
from cohortloom.storage.tables import StoredTable
from tests.building import (
    LANDED_AT,
    make_export,
    make_clean_lines,
    make_upload,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

UTF_8_EXPORT = """order_id,day,customer_email,product_title,total_sales
100,2024-01-10,abe@example.com,,5.00
101,2024-01-31,ann@example.com,Apple,10.00
101,2024-01-31,ann@example.com,Zest,20.00
102,2024-02-01,ann@example.com,Apple,30.00
103,2024-04-15,ann@example.com,Apple,-6.00
104,2023-12-20,bob@example.com,,0
105,2024-01-05,bob@example.com,,4.00
106,2024-01-20,bob@example.com,Apple,21.00
107,not-a-date,bob@example.com,Apple,99.00
108,2024-06-30,,Apple,50.00
""".encode()
LATIN_1_EXPORT = """customer_email,total_sales,product_title,day,order_id,channel
ann@example.com,30.00,Apple,2024-02-01,102,web
cat@example.com,8.00,Café,2024-02-10,110,web
cat@example.com,8.00,Café,2024-02-10,109,web
cat@example.com,N/A,,2024-03-02,110,web
dan@example.com,12.00,,2024-03-03,111,web
eve@example.com,0,Apple,2024-02-14,112,web
eve@example.com,16.00,Apple,2024-05-01,,web
""".encode("latin-1")
HEADER = b"order_id,day,customer_email,product_title,total_sales\n"
FILES = {
    "a": UTF_8_EXPORT,
    "b": LATIN_1_EXPORT,
    "cut": HEADER + b'1,"2024',
    "narrow": b"order_id,day\n1,2024-01-01\n",
    "undated": HEADER + b"1,never,ann,Mug,1\n",
    "anonymous": HEADER + b"1,2024-01-01,,Mug,1\n",
}
# Columns: cohort, cohort size, then month offsets 0, 1 and 3. No order line has offset 2.
EXPECTED_REPORTS = {
    "LTV_Month": [
        ["2024-01", 3, 20, 40, 38],
        ["2024-02", 2, 8, 8, 16],
        ["2024-03", 1, 12, 0, 0],
    ],
    "Revenue_Month": [
        ["2024-01", 3, 60, 60, -6],
        ["2024-02", 2, 16, 0, 16],
        ["2024-03", 1, 12, 0, 0],
    ],
    "Repeat Purchase Rate_Month": [
        ["2024-01", 3, *[1 / 3] * 3],
        ["2024-02", 2, 0.5, 0, 0.5],
        ["2024-03", 1, *[None] * 3],
    ],
    "LTV_First Product Purchased": [
        ["Apple", 2, 12.5, 0, 20.5],
        ["Café", 2, 14, 14, 0],
        ["Zest", 2, 17.5, 47.5, 44.5],
    ],
    "Revenue_First Product Purchased": [
        ["Apple", 2, 25, 0, 16],
        ["Café", 2, 28, 0, 0],
        ["Zest", 2, 35, 60, -6],
    ],
    "Repeat Purchase Rate_First Product Purchased": [
        ["Apple", 2, 0.5, 0, 0.5],
        ["Café", 2, 0.5, 0, 0],
        ["Zest", 2, 0, 0.5, 0.5],
    ],
}
RUN_STAMP = "20250401_060000"
FAILURES = {
    "no_uploads": [],
    "no_attachment": [None, "cut"],
    "unreadable_file": ["a", "cut"],
    "missing_column": ["narrow"],
    "no_lines": ["undated"],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    urls_by_brand = {
        "Acme": ["a", "b"],
        "Twice": ["a", "b", "a", "b"],
        "Walk-in": ["anonymous"],
    } | FAILURES
    brand_url_pairs = [
        (name, url) for name, urls in urls_by_brand.items() for url in urls
    ]
    request_bodies = [
        {"brand_name": name, "brand_id": "../up"}
        for name in ("Acme", "Twice", "no_lines")
    ]
    return write_tables(
        tmp_path_factory.mktemp("uploads"),
        brands=[(name.lower(), name) for name in urls_by_brand],
        uploads=[
            make_upload(upload_seq, [name], url)
            for upload_seq, (name, url) in enumerate(brand_url_pairs)
        ],
        export_files=FILES.items(),
        report_requests=[
            (request_id, LANDED_AT, json.dumps(body))
            for request_id, body in enumerate(request_bodies)
        ],
    )


def read_report(path: Path) -> list[list]:
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    return [
        header,
        *[
            [cohort, *(float(field) if field else None for field in fields)]
            for cohort, *fields in records
        ],
    ]


def test_bundle_contains_six_reports_and_rerun_overwrites_them(
    spark, data_dir, tmp_path
):
    duplicate_upload_cells = collect_rows(
        report_bundle(spark, data_dir, str(tmp_path), "Twice", "acme")
    )
    cells = collect_rows(report_bundle(spark, data_dir, str(tmp_path), "Acme", "acme"))

    bundle_dir = tmp_path / "brand_id=acme"
    assert {path.name for path in bundle_dir.iterdir()} == {
        f"manifest_{RUN_STAMP}.json",
        *(f"{name}_{RUN_STAMP}.csv" for name in EXPECTED_REPORTS),
    }
    for name, rows in EXPECTED_REPORTS.items():
        assert read_report(bundle_dir / f"{name}_{RUN_STAMP}.csv") == [
            ["cohort", "cohort_size", "0", "1", "3"],
            *rows,
        ]
    manifest = [
        json.loads(line)
        for line in (bundle_dir / f"manifest_{RUN_STAMP}.json").read_text().splitlines()
    ]
    assert [
        (row["file_name"], row["start_date"], row["end_date"]) for row in manifest
    ] == [
        (f"{name}_{RUN_STAMP}.csv", "2024-01-05", "2024-06-30")
        for name in EXPECTED_REPORTS
    ]
    doubled_cells = [
        cell if "Rate" in cell["report_type"] else cell | {"value": 2 * cell["value"]}
        for cell in cells
    ]
    assert_same_rows(duplicate_upload_cells, doubled_cells)


def stop(*_, **__):
    raise InterruptedError


def test_interrupted_rerun_on_changed_data_leaves_no_stale_manifest(
    spark, data_dir, tmp_path, monkeypatch
):
    report_bundle(spark, data_dir, str(tmp_path), "Walk-in", "acme")
    assert bundles.read_manifests(spark, str(tmp_path), RUN_TIME).count() == 6
    monkeypatch.setattr(bundles, "write_text_files", stop)
    with pytest.raises(InterruptedError):
        report_bundle(spark, data_dir, str(tmp_path), "Acme", "acme")
    assert (
        read_report(tmp_path / f"brand_id=acme/LTV_Month_{RUN_STAMP}.csv")[1:]
        == EXPECTED_REPORTS["LTV_Month"]
    )
    assert bundles.read_manifests(spark, str(tmp_path), RUN_TIME).count() == 0


@pytest.fixture(scope="module")
def local_dir(tmp_path_factory) -> str:
    """Write input tables where one brand uses month-first dates and another names its amount column "Total Sales"."""
    files = {
        "US": HEADER
        + b"0,2024-01-01,a@b.c,,0\n1,1/31/2024,a@b.c,Y,4\n2,2/1/2024,a@b.c,Y,6\n3,2024-03-01,a@b.c,Z,9",
        "Renamed": b"order_id,day,customer_email,product_title,Total Sales\n101,2024-01-31,a@b.c,Mug,7.50",
        "Plain": UTF_8_EXPORT,
    }
    return write_tables(
        tmp_path_factory.mktemp("local"),
        brands=[(name, name) for name in ("US", "Renamed", "Idle")],
        uploads=[
            make_upload(upload_seq, [name], name)
            for upload_seq, name in enumerate(files)
        ],
        export_files=files.items(),
        report_requests=[
            (request_id, LANDED_AT, json.dumps({"brand_name": name, "brand_id": name}))
            for request_id, name in enumerate(files)
        ],
    )


def test_recovery_handles_localized_dates_and_renamed_columns(
    spark, local_dir, tmp_path
):
    cells_df = recover_brand_reports(spark, local_dir, str(tmp_path))
    filtered_df = cells_df.where(
        "report_type is null or report_type = 'LTV' and cohort_type = 'Month'"
    )
    assert sorted(
        filtered_df.drop("report_type", "cohort_type", "start_date").collect()
    ) == [
        ("Idle", "no_uploads", *[None] * 7),
        ("Renamed", "success", "iso", 0, "2024-01", 0, 1, 7.5, "2024-01-31"),
        ("US", "success", "M/d/yyyy", 1, "2024-01", 0, 1, 4, "2024-02-01"),
        ("US", "success", "M/d/yyyy", 1, "2024-01", 1, 1, 10, "2024-02-01"),
    ]
    assert len(list(tmp_path.glob("*/*.csv"))) == 12


def test_all_bundle_jobs_accept_the_same_options(spark, local_dir, tmp_path):
    options = {"day_format": "inferred", "renames": "Total Sales=total_sales"}
    assert (
        serve_report_requests(spark, local_dir, **options)
        .where("http_status = 200")
        .count()
        == 3
    )
    assert (
        report_bundles_all_brands(spark, local_dir, **options)
        .where("status = 'success'")
        .count()
        == 12
    )
    map_renamed_columns(spark, local_dir, str(tmp_path))
    cells_df = report_bundle(
        spark, local_dir, brand_name="Renamed", renames_dir=str(tmp_path)
    )
    assert {cell.value for cell in cells_df.collect()} == {7.5, None}


def test_failed_brand_raises_with_reason_and_writes_nothing(spark, data_dir, tmp_path):
    with pytest.raises(bundles.BundleError, match="unreadable_file"):
        report_bundle(spark, data_dir, str(tmp_path), "unread", "x")
    for name, brand_id in [("", "x"), ("Acme", "")]:
        with pytest.raises(ValueError, match="required"):
            report_bundle(spark, data_dir, str(tmp_path), name, brand_id)
    assert not list(tmp_path.iterdir())


def test_nightly_run_isolates_failures_and_resumes(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bundles, "write_text_files", stop)
        report_bundles_all_brands(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*/*.csv"))) == 18 and not list(
        tmp_path.glob("*/manifest*")
    )

    baseline_rows = collect_rows(
        report_bundles_all_brands(spark, data_dir, str(tmp_path))
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "brand_id=acme",
        "brand_id=twice",
        "brand_id=walk-in",
        "failed_brands",
    }
    assert read_report(tmp_path / f"brand_id=walk-in/LTV_Month_{RUN_STAMP}.csv") == [
        ["cohort", "cohort_size"]
    ]

    complete_path, incomplete_path = (
        tmp_path / f"brand_id={name}/LTV_Month_{RUN_STAMP}.csv"
        for name in ("twice", "acme")
    )
    original_mtime = complete_path.stat().st_mtime_ns
    incomplete_path.write_text("cohort")
    incomplete_path.with_name(f"manifest_{RUN_STAMP}.json").unlink()
    assert_same_rows(
        report_bundles_all_brands(spark, data_dir, str(tmp_path)), baseline_rows
    )
    assert complete_path.stat().st_mtime_ns == original_mtime
    assert read_report(incomplete_path)[1:] == EXPECTED_REPORTS["LTV_Month"]
    failed_brands_df = StoredTable(spark, str(tmp_path / "failed_brands")).read()
    assert sorted(failed_brands_df.select("brand_id", "status").collect()) == sorted(
        zip(FAILURES, FAILURES)
    )


def test_request_output_paths_prevent_traversal_and_collisions(
    spark, data_dir, tmp_path
):
    responses_df = serve_report_requests(spark, data_dir, str(tmp_path / "out put"))
    assert [
        row.http_status for row in responses_df.orderBy("request_id").collect()
    ] == [200, 200, 400]
    assert sorted(
        str(path.parent.relative_to(tmp_path))
        for path in tmp_path.rglob("manifest_20241201_000000.json")
    ) == [f"out put/brand_id=..%2Fup/brand_name={name}" for name in ("Acme", "Twice")]


def test_single_report_is_written_in_wide_format(spark, tmp_path):
    sales = [
        ("1", "2023-01-31", "ann", 'a,"b"\n', "1"),
        ("2", "2023-03-01", "ann", None, "2"),
        ("3", "2023-11-01", "ann", None, "4"),
    ]
    ltv_by_product(
        spark,
        write_tables(tmp_path / "in", export_lines=make_export(sales)),
        str(tmp_path),
    )
    assert read_report(tmp_path / "brand_id=shop/LTV_First Product Purchased.csv") == [
        ["cohort", "cohort_size", "0", "2", "10"],
        ['a,"b"\n', 1, 1, 3, 7],
    ]


def test_wide_report_includes_only_its_own_offsets(spark):
    lines_df = make_clean_lines(
        spark,
        make_export(
            [
                ("1", "2024-01-31", "ann", None, "3"),
                ("1", "2024-03-01", "ann", None, "-1"),
            ]
        ),
    )
    matrices = report_matrices(cohort_metrics(lines_df))
    assert collect_rows(
        wide_report(matrices, "shop", "LTV", "First Product Purchased")
    ) == [{"cohort": "nan", "cohort_size": 1, "0": 3, "2": 2}]
    assert collect_rows(
        wide_report(matrices, "shop", "Repeat Purchase Rate", "Month")
    ) == [{"cohort": "2024-01", "cohort_size": 1}]
    with pytest.raises(ValueError, match="Week"):
        cohort_metrics(lines_df, ["Week"])


def test_manifest_rerun_overwrites_only_rows_with_same_run_time(
    spark, small_dir, tmp_path
):
    row_count = report_manifest(spark, small_dir, str(tmp_path)).count()
    report_manifest(spark, small_dir, str(tmp_path), datetime(2025, 4, 2))
    report_manifest(spark, small_dir, str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).read().count() == 2 * row_count


def test_rerun_does_not_queue_duplicate_reports(spark, small_dir, tmp_path):
    pending_deliveries = collect_rows(
        resume_report_deliveries(spark, small_dir, str(tmp_path))
    )
    resume_report_deliveries(spark, small_dir, str(tmp_path))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), pending_deliveries)


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    main(
        [
            "report_manifest",
            small_dir,
            "--run-time",
            "2030-01-02 03:04:05",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved"))
        .first()
        .file_name.endswith("_20300102_030405.csv")
    )
    with pytest.raises(SystemExit, match="Unknown cohort type"):
        main(["cohort_cells", small_dir, "--cohort-type", "Week"])


def test_cli_requires_brand_arguments(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["report_bundle", small_dir])
    assert "required: --brand-name, --brand-id" in capsys.readouterr().err
