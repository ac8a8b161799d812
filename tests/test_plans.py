"""Tests for physical plan properties that affect performance on large tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import with_end_date
from cohortloom.incremental import reexports
from cohortloom.operators.cells import cohort_metrics
from cohortloom.sources.brand_sales import load_sales
from cohortloom.sources.tables import read_clean_lines, read_table
from cohortloom.sources.uploads import match_uploads
from tests.building import LANDED_AT, arrow_table, table, make_upload
from tests.comparing import largest_task_share


def get_query_plan(rows, capsys) -> str:
    rows.explain("formatted")
    return capsys.readouterr().out


def test_month_metrics_use_single_scan_single_date_parse_and_no_joins(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        cohort_metrics(read_clean_lines(spark, small_dir), ["Month"]), capsys
    )
    assert plan.count("ReadSchema") == 1 and plan.count("RLIKE(day") == 1
    assert "Join" not in plan and "Python" not in plan


def test_revenue_by_month_prunes_columns_and_avoids_sort_aggregate(
    spark, small_dir, capsys
):
    metrics = cohort_metrics(read_clean_lines(spark, small_dir), ["Month"])
    plan = get_query_plan(metrics.select("cohort", "total_sales"), capsys)
    assert "order_id" not in plan and "note" not in plan and "SortAggregate" not in plan


def test_filters_on_clean_lines_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(
        read_clean_lines(spark, small_dir).where(F.col("brand_id") == "acme"), capsys
    )
    assert "EqualTo(brand_id,acme)" in plan


def test_name_matching_avoids_nested_loop_join(spark, small_dir, capsys):
    matched_df = match_uploads(
        read_table(spark, small_dir, "brands"), read_table(spark, small_dir, "uploads")
    )
    plan = get_query_plan(matched_df, capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("session", ["spark", "unassisted"])
def test_load_sales_reads_content_only_from_matching_part_files(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    content = b"order_id,day,customer_email,product_title,total_sales\n1\n2"
    for index in range(12):
        path = tmp_path / f"part {index}.parquet"
        pq.write_table(
            arrow_table(
                "export_files", [(url, content) for url in ("a", f"file {index}", "z")]
            ),
            path,
        )
        if index != 7:
            # Corrupt the content column of this part file so that any attempt to read it fails.
            column_chunk = pq.read_metadata(path).row_group(0).column(1)
            with path.open("r+b") as part_file:
                part_file.seek(column_chunk.dictionary_page_offset)
                part_file.write(b"\xff" * column_chunk.total_compressed_size)
    uploads = table(
        spark,
        "uploads",
        [make_upload(1, ["Small"], "file 7"), make_upload(2, ["Small"], "file 7")],
    )
    sales = load_sales(
        table(spark, "brands", [("small", "Small")]),
        uploads,
        spark.read.parquet(str(tmp_path)),
    )
    assert sorted(sales.lines.select("upload_seq", "order_id").collect()) == [
        (1, "1"),
        (1, "2"),
        (2, "1"),
        (2, "2"),
    ]


def test_match_uploads_avoids_skew_for_single_brand(unassisted):
    uploads = table(
        unassisted,
        "uploads",
        [make_upload(index, ["Large"], "url") for index in range(8000)],
    )
    assert (
        largest_task_share(
            match_uploads(table(unassisted, "brands", [("large", "Large")]), uploads)
        )
        < 0.2
    )


def test_with_end_date_avoids_skew_for_single_brand(unassisted):
    df = unassisted.range(8000).withColumns(
        {"brand_id": F.lit("large"), "last_day": F.lit(LANDED_AT)}
    )
    assert largest_task_share(with_end_date(df)) < 0.2


def test_reexport_deduplication_avoids_sort_in_scan_stage(
    spark, small_dir, monkeypatch, capsys
):
    original_lookup = reexports.lookup

    def explain_and_lookup(rows, latest_df, *args, **kwargs):
        latest_df.explain()
        return original_lookup(rows, latest_df, *args, **kwargs)

    monkeypatch.setattr(reexports, "lookup", explain_and_lookup)
    reexports.deduplicate_reexports(read_clean_lines(spark, small_dir))
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "FileScan" in scan_stage
        and "Sort" not in scan_stage
        and "Aggregate" not in scan_stage
    )
