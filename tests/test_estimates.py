"""Tests comparing approximate and iterative algorithms with exact brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortloom.analytics.estimates import (
    build_monthly_sketches,
    estimate_rolling_customers,
)
from cohortloom.models.bootstrap import bootstrap_ltv_intervals
from cohortloom.plans.analytics import (
    approx_ltv_quantiles,
    approx_rolling_customers,
    product_path_value,
)
from tests.building import make_export, make_clean_lines
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_rolling_customer_estimates_are_close_to_exact_counts(spark, data_dir):
    lines_pdf = pd.DataFrame(run_sql("customer_lines", data_dir))
    monthly_emails = lines_pdf.groupby(["brand_id", "purchase_month"])[
        "customer_email"
    ].agg(set)
    rows = collect_rows(approx_rolling_customers(spark, data_dir))
    assert sorted((row["brand_id"], row["purchase_month"]) for row in rows) == list(
        monthly_emails.index
    )
    for row in rows:
        window_end = row["purchase_month"]
        for suffix, window_months in {
            "1m": 1,
            "3m": 3,
            "12m": 12,
            "to_date": math.inf,
        }.items():
            window_email_sets = [
                emails
                for month, emails in monthly_emails[row["brand_id"]].items()
                if 0
                <= (window_end.year - month.year) * 12 + window_end.month - month.month
                < window_months
            ]
            assert row[f"customers_{suffix}"] == pytest.approx(
                len(set.union(*window_email_sets)), rel=0.03
            )


def test_sketches_stay_small_and_count_returning_customers_once(spark):
    lines_df = spark.range(600_000).selectExpr(
        "'shop' AS brand_id",
        "string(id % 250000) AS customer_email",
        "make_date(2024, 1 + int(id / 200000), 1) AS day",
    )
    sketches_df = build_monthly_sketches(lines_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 20_000
    counts = estimate_rolling_customers(sketches_df).orderBy("purchase_month").collect()
    assert [row.customers_to_date for row in counts] == pytest.approx(
        [200_000, 250_000, 250_000], rel=0.03
    )


def test_spend_quantiles_are_within_rank_tolerance(spark, data_dir):
    customers_pdf = pd.DataFrame(run_sql("customer_totals", data_dir)).astype(
        {"spend": float}
    )
    spends_by_cohort = {
        (brand_id, cohort_type, cohort): sorted(group)
        for cohort_type, column in [
            ("Month", "month_cohort"),
            ("First Product Purchased", "product_cohort"),
        ]
        for (brand_id, cohort), group in customers_pdf.groupby(["brand_id", column])[
            "spend"
        ]
    }
    for row in collect_rows(approx_ltv_quantiles(spark, data_dir)):
        values = spends_by_cohort.pop(
            (row["brand_id"], row["cohort_type"], row["cohort"])
        )
        assert (row["cohort_size"], row["mean_spend"]) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        for percentile in (25, 50, 90, 99):
            min_rank = math.floor((percentile - 0.5) * len(values) / 100)
            max_rank = math.ceil((percentile + 0.5) * len(values) / 100)
            assert row[f"p{percentile}"] in values[max(min_rank, 1) - 1 : max_rank]
    assert not spends_by_cohort


@pytest.mark.parametrize("chunk_size", [8, 1000])
def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, chunk_size
):
    rng = np.random.default_rng(0)
    spends_by_cohort = {
        f"skewed {size}": rng.lognormal(3, 1.5, size).round(2) for size in (20, 50, 400)
    }
    spends_by_cohort |= {
        "one whale": np.array([0.0] * 19 + [1000.0]),
        "equal": np.full(30, 0.1),
        "few": np.arange(19.0),
    }
    sales = [
        ("1", "2024-01-01", f"{title} {index}", title, str(spend))
        for title in spends_by_cohort
        for index, spend in enumerate(spends_by_cohort[title])
    ]
    rows = collect_rows(
        bootstrap_ltv_intervals(make_clean_lines(spark, make_export(sales)), chunk_size)
    )
    assert len(rows) == len(spends_by_cohort)
    for row in rows:
        values = spends_by_cohort[row["cohort"]]
        assert (row["cohort_size"], row["ltv"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        if len(values) < 20:
            assert row["ltv_low"] is None and row["ltv_high"] is None
            continue
        bounds = np.quantile(
            rng.choice(values, (20_000, len(values))).mean(axis=1),
            [0.005, 0.07, 0.93, 0.995],
        ).round(9)
        assert (
            bounds[0] <= row["ltv_low"] <= bounds[1]
            and bounds[2] <= row["ltv_high"] <= bounds[3]
        )
    assert_same_rows(
        bootstrap_ltv_intervals(
            make_clean_lines(spark, make_export(sales[::-1])).repartition(3), chunk_size
        ),
        rows,
    )


def test_path_values_match_linear_system_solution(spark, data_dir):
    orders_pdf = (
        pd.DataFrame(run_sql("customer_orders", data_dir))
        .dropna(subset="product_title")
        .astype({"value": float})
    )
    orders_pdf["next"] = (
        orders_pdf.sort_values(["day", "order_id"])
        .groupby(["brand_id", "customer_email"])["product_title"]
        .shift(-1)
    )
    expected = []
    for brand_id, brand_orders_pdf in orders_pdf.groupby("brand_id"):
        products_pdf = brand_orders_pdf.groupby("product_title").agg(
            orders=("value", "size"), avg_order_value=("value", "mean")
        )
        transition_counts = pd.crosstab(
            brand_orders_pdf["product_title"], brand_orders_pdf["next"]
        ).reindex(index=products_pdf.index, columns=products_pdf.index, fill_value=0)
        transition_matrix = transition_counts.div(products_pdf["orders"], axis="index")
        products_pdf["continuation_rate"] = transition_matrix.sum(axis="columns")
        products_pdf["path_value"] = np.linalg.solve(
            np.eye(len(transition_matrix)) - 0.9 * transition_matrix,
            products_pdf["avg_order_value"],
        )
        expected += [
            {"brand_id": brand_id} | row
            for row in products_pdf.reset_index().to_dict("records")
        ]
    assert_same_rows(product_path_value(spark, data_dir), expected)
