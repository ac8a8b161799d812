"""Tests comparing job output on small synthetic datasets with hand-calculated results."""

import json
from datetime import date, datetime
from pathlib import Path
from statistics import mean, stdev

import pytest

from cohortloom.plans.catalog import JOBS
from cohortloom.schema import BY_MONTH, BY_PRODUCT
from cohortloom.storage.folders import new_folder
from tests.building import make_export, make_upload, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.running_ahead import run_ahead

APRIL = datetime(2024, 4, 1)
AUGUST = datetime(2024, 8, 1)
# ann's second order is exported twice, bob has a null product title and a late refund, a late-arriving export moves
# cat to the January cohort, "Ann " is a distinct customer from "ann", and an anonymous line sets the end date.
SHOP_LINES = [
    *make_export(
        [
            ("1", "2024-01-10", "ann", "Mug", "10", "web"),
            ("2", "2024-03-05", "ann", "Tea", "20", "till"),
            ("3", "2024-01-20", "bob", None, "6"),
            ("4", "2024-02-01", "cat", "Tea", "8", "till"),
            ("5", "2024-03-31", None, "Mug", "5"),
            ("6", "never", "ann", "Mug", "oops"),
            ("7", "2024-01-01", "N/A", None, "0"),
        ],
        upload_seq=1,
        landed_at=APRIL,
    ),
    *make_export(
        [
            ("2", "2024-03-05", "ann", "Tea", "20.00"),
            ("0", "2024-01-15", "cat", "Mug", "4", "web"),
        ],
        upload_seq=2,
        landed_at=AUGUST,
    ),
    *make_export(
        [
            ("8", "2024-04-10", "Ann ", "Tea", "30", "web"),
            ("3", "2024-04-12", "bob", None, "-2"),
            (None, "2024-05-02", "", "Tea", "1"),
        ],
        upload_seq=3,
        landed_at=AUGUST,
    ),
]


def date_in_2024(month: int, day: int = 1) -> date:
    return date(2024, month, day)


def cells(cohort_key: tuple, size: int, *metrics: tuple) -> list[tuple]:
    """Build expected cohort cells from (month offset, sales, cumulative sales, repeat purchasers) tuples."""
    return [
        (
            *cohort_key,
            offset,
            size,
            sales,
            cum_sales,
            cum_sales / size,
            repeat_count,
            repeat_count / size,
        )
        for offset, sales, cum_sales, repeat_count in metrics
    ]


# Expected output of each job on SHOP_LINES, excluding the brand_id column.
SHOP_RESULTS = {
    "channel_cohort_cells": [
        *cells(("web",), 3, (0, 44, 44, 0), (1, 8, 52, 1), (2, 40, 92, 1)),
        *cells(("nan",), 1, (0, 6, 6, 0), (3, -2, 4, 0)),
    ],
    "corrected_cohort_cells": [
        *cells(
            (BY_MONTH, "2024-01"),
            3,
            (0, 20, 20, 0),
            (1, 8, 28, 1),
            (2, 20, 48, 1),
            (3, 28, 76, 1),
        ),
        *cells(
            (BY_PRODUCT, "Mug"),
            2,
            (0, 14, 14, 0),
            (1, 8, 22, 1),
            (2, 20, 42, 1),
            (3, 30, 72, 1),
        ),
        *cells((BY_PRODUCT, "nan"), 1, (0, 6, 6, 0), (3, -2, 4, 0)),
    ],
    "quarantine_lines": [
        (
            1,
            5,
            "6",
            "never",
            "ann",
            "Mug",
            "oops",
            ["invalid_day", "invalid_amount"],
            True,
        ),
        (1, 6, "7", "2024-01-01", "N/A", None, "0", ["empty_line", "anonymous"], True),
        (1, 4, "5", "2024-03-31", None, "Mug", "5", ["anonymous"], False),
        (3, 2, None, "2024-05-02", "", "Tea", "1", ["anonymous"], False),
    ],
    "upload_quality_profile": [
        (1, 7, 0, 2, 2, 1, 1, 5, 3, date_in_2024(1, 10), date_in_2024(3, 31), 49),
        (2, 2, 0, 0, 0, 0, 0, 2, 2, date_in_2024(1, 15), date_in_2024(3, 5), 24),
        (3, 3, 1, 1, 1, 0, 0, 3, 2, date_in_2024(4, 10), date_in_2024(5, 2), 29),
    ],
    "overlapping_exports": [(1, 2, 1, 20, date_in_2024(3, 5), date_in_2024(3, 5), 0.5)],
    "sales_coverage_gaps": [(date_in_2024(4, 1), date_in_2024(4, 9), 9)],
    "report_restatements": [
        ("2024-01", 0, "changed", 2, 3, 16, 20, 0, 0),
        ("2024-01", 1, "added", None, 3, None, 8, None, 1),
        ("2024-01", 2, "changed", 2, 3, 20, 40, 1, 1),
        ("2024-01", 3, "added", None, 3, None, -2, None, 0),
        ("2024-02", 0, "removed", 1, None, 8, None, 0, None),
        ("2024-04", 0, "added", None, 1, None, 30, None, 0),
    ],
    "cohort_membership_history": [
        ("Ann ", 1, "2024-04", "Tea", AUGUST, None),
        ("ann", 1, "2024-01", "Mug", APRIL, None),
        ("bob", 1, "2024-01", None, APRIL, None),
        ("cat", 1, "2024-02", "Tea", APRIL, AUGUST),
        ("cat", 2, "2024-01", "Mug", AUGUST, None),
    ],
    "cumulative_repeat_rate": [
        *[
            (*cohort_key, offset, 3, new_count, cum_count, cum_count / 3)
            for cohort_key in [(BY_MONTH, "2024-01"), (BY_PRODUCT, "Mug")]
            for offset, (new_count, cum_count) in enumerate(
                [(0, 0), (1, 1), (1, 2), (0, 2)]
            )
        ],
        (BY_MONTH, "2024-04", 0, 1, 0, 0, 0),
        (BY_PRODUCT, "Tea", 0, 1, 0, 0, 0),
    ],
    "month_product_cohort_cube": [
        ("month_product", "2024-01", "Mug", 3, 2, 66, 22, 2 / 3),
        ("month_product", "2024-04", "Tea", 1, 0, 30, 30, 0),
        ("month", "2024-01", None, 3, 2, 66, 22, 2 / 3),
        ("month", "2024-04", None, 1, 0, 30, 30, 0),
        ("product", None, "Mug", 3, 2, 66, 22, 2 / 3),
        ("product", None, "Tea", 1, 0, 30, 30, 0),
        ("brand", None, None, 4, 2, 96, 24, 0.5),
    ],
    "ltv_curve_carried_forward": [
        ("2024-01", 0, 3, 20, 20 / 3),
        ("2024-01", 1, 3, 8, 28 / 3),
        ("2024-01", 2, 3, 40, 68 / 3),
        ("2024-01", 3, 3, -2, 22),
        ("2024-01", 4, 3, 0, 22),
        ("2024-04", 0, 1, 30, 30),
        ("2024-04", 1, 1, 0, 30),
    ],
    "ltv_projection": [
        *[
            ("2024-01", offset, 3, offset > 4, ltv)
            for offset, ltv in enumerate([20 / 3, 28 / 3, 68 / 3, *[22] * 21])
        ],
        *[
            ("2024-04", offset, 1, offset > 1, ltv)
            for offset, ltv in enumerate([30, 30, 30 + 40 / 3, *[30 + 38 / 3] * 21])
        ],
    ],
    "blended_ltv_curve": [
        (offset, len(spends), mean(spends), stdev(spends) / len(spends) ** 0.5)
        for offset, spends in enumerate(
            [(10, 6, 4, 30), (10, 6, 12, 30), (50, 6, 12), (50, 4, 12), (50, 4, 12)]
        )
    ],
    "new_vs_repeat_revenue": [
        (date_in_2024(1), 20, 0, 0, 20, 0, None),
        (date_in_2024(2), 0, 8, 0, 8, 1, None),
        (date_in_2024(3), 0, 40, 5, 45, 1, None),
        (date_in_2024(4), 28, 0, 0, 28, 0, None),
        (date_in_2024(5), 0, 0, 1, 1, None, None),
    ],
    "customer_growth_accounting": [
        (date_in_2024(1), 3, 3, 0, 0, 0),
        (date_in_2024(2), 1, 0, 1, 0, 2),
        (date_in_2024(3), 1, 0, 0, 1, 1),
        (date_in_2024(4), 2, 1, 0, 1, 1),
        (date_in_2024(5), 0, 0, 0, 0, 2),
    ],
    "customer_rfm": [
        ("Ann ", "2024-04", 22, 1, 30, 3, 1, 3),
        ("ann", "2024-01", 58, 2, 50, 2, 3, 4),
        ("bob", "2024-01", 20, 1, 4, 4, 1, 1),
        ("cat", "2024-01", 91, 2, 12, 1, 3, 2),
    ],
    "customer_value_deciles": [
        (decile, 1, spend, spend, spend, spend / 96, cum_spend / 96)
        for decile, spend, cum_spend in [
            (1, 50, 50),
            (3, 30, 80),
            (6, 12, 92),
            (8, 4, 96),
        ]
    ],
    "heavy_customers": [
        ("Ann ", 8, 1, 1 / 8),
        ("ann", 8, 3, 3 / 8),
        ("bob", 8, 2, 2 / 8),
        ("cat", 8, 2, 2 / 8),
    ],
    "cohort_order_economics": [
        ("2024-01", 0, 3, 3, 20, -2, 6, 4),
        ("2024-01", 1, 1, 1, 8, 0, 8, 8),
        ("2024-01", 2, 1, 1, 40, 0, 40, 40),
        ("2024-04", 0, 1, 1, 30, 0, 30, 30),
    ],
    "order_sequence_funnel": [
        (1, 4, 4, 0.5, 12, (17 + 55) / 2),
        (2, 2, 2, 0, 24, None),
    ],
    "second_purchase_survival": [
        (17, 4, 1, 0, 0.75),
        (22, 3, 0, 1, 0.75),
        (55, 2, 1, 0, 0.375),
        (103, 1, 0, 1, 0.375),
    ],
    "cross_sell_by_first_product": [("Mug", "Tea", 2, 2, 1, 1.5)],
}


def make_customer_orders(brand_id: str, *purchases: tuple[str, str]) -> list[tuple]:
    return make_export(
        [("1", day, email, "Mug", "5") for email, day in purchases],
        len(brand_id),
        brand_id,
    )


def make_first_orders(title: str, count: int, day: str, amount: str) -> list[tuple]:
    return [("first", day, f"{title} {i}", title, amount) for i in range(count)]


# Input tables and expected rows for the remaining jobs, keyed by job name.
OTHER_CASES = {
    "select_uploads": (
        {
            "brands": [("shop", "A%b"), ("nameless", "")],
            "uploads": [
                make_upload(9, ["A%b"], "first", "second"),
                make_upload(2, [None, "A%b Kids", "A%b Pets"]),
                make_upload(3, ["a%b", "Axb"], "other"),
                make_upload(4, None, "unfiled"),
            ],
        },
        [(2, 1, None, False), (9, 2, "first", True)],
    ),
    "report_freshness": (
        {
            "uploads": [
                (2, APRIL, ["Shop"]),
                (1, APRIL, ["Shop Kids"]),
                (0, AUGUST, ["Shop"]),
            ],
            "report_requests": [
                (
                    request_id,
                    requested_at,
                    json.dumps({"brand_name": name, "brand_id": "x"}),
                )
                for request_id, requested_at, name in [
                    (1, APRIL, "Shop"),
                    (1, APRIL, "Shop"),
                    (2, AUGUST, "Nobody"),
                    (3, APRIL, ""),
                ]
            ],
        },
        [
            (1, "Shop", APRIL, 2, 1, 2, APRIL, AUGUST),
            (2, "Nobody", AUGUST, 0, 0, None, None, None),
        ],
    ),
    "export_schema_drift": (
        {
            "brands": [("shop", "Shop")],
            "uploads": [
                make_upload(upload_seq, ["Shop"], str(upload_seq))
                for upload_seq in range(5)
            ],
            "export_files": zip(
                "01234",
                [
                    b"day,a,b",
                    b'\xef\xbb\xbf"day",a,b,a\r\n',
                    b'"cut',
                    b"day,a,c",
                    b"c,a",
                ],
            ),
        },
        [(3, 1, ["c"], ["b"], False, False), (4, 3, [], ["day"], True, True)],
    ),
    "parse_days_by_export": (
        {
            "export_lines": make_export(
                [("1", day) for day in ("2/30/2024", " 1.4.2024", "8/1/2024")]
            )
            + make_export([("1",)], 1)
        },
        [
            (0, 0, "d.M.yyyy", None),
            (0, 1, "d.M.yyyy", APRIL),
            (0, 2, "d.M.yyyy", None),
            (1, 0, None, None),
        ],
    ),
    "warehouse_cohort_cells": (
        {
            "orders": [
                (0, 7, datetime(2020, 1, 1)),
                (2, 7, APRIL),
                (1, 7, APRIL),
                (3, 7, AUGUST),
                (4, None, APRIL),
            ],
            "lineitem": [
                (1, 1.5),
                (1, 1.5),
                (2, 4.0),
                (3, float("nan")),
                (4, 50.0),
                (5, 60.0),
            ],
        },
        cells(("2024-04",), 1, (0, 7, 7, 1), (4, 0, 7, 1)),
    ),
    "top_entry_products": (
        {
            "export_lines": make_export(
                [
                    *make_first_orders("Tea", 5, "2023-01-31", "10"),
                    *make_first_orders("Mug", 5, "2023-01-31", "12"),
                    *make_first_orders("Rare", 4, "2023-01-31", "99"),
                    *make_first_orders("Recent", 5, "2023-02-01", "99"),
                    ("again", "2023-12-31", "Tea 0", "Mug", "10"),
                    ("again", "2024-01-01", "Mug 0", "Mug", "500"),
                ]
            )
        },
        [(1, "Mug", 5, 12, 0), (2, "Tea", 5, 12, 0.2)],
    ),
    "cross_brand_customer_overlap": (
        {
            "export_lines": [
                *make_customer_orders(
                    "a",
                    ("ann", "2024-01-01"),
                    ("bob", "2024-01-02 08:00"),
                    ("cat", "2024-01-01"),
                ),
                *make_customer_orders(
                    "bb",
                    ("ann", "2024-01-05"),
                    ("bob", "2024-01-02 20:00"),
                    ("Cat", "2024-01-01"),
                ),
                *make_customer_orders("ccc", ("dan", "2024-01-01")),
            ]
        },
        [("a", "bb", 2, 1, 0, 1, 0.5)],
    ),
    # The SHA-256 digests of "d", "x" and "q" start with 1, 2 and 8, respectively.
    "sampled_ltv_preview": (
        {
            "export_lines": make_customer_orders(
                "shop", *[(email, "2024-01-01") for email in "dxq"], ("d", "2024-03-01")
            )
        },
        [("2024-01", 0, 1, 8, 40, 5), ("2024-01", 2, 1, 8, 40, 10)],
    ),
}
CASES = {
    name: ({"export_lines": SHOP_LINES}, rows) for name, rows in SHOP_RESULTS.items()
} | OTHER_CASES


@pytest.fixture(scope="module")
def results_by_hand(request, spark):
    def run_job(name: str) -> list[dict]:
        return collect_rows(
            JOBS[name](
                spark, write_tables(Path(new_folder(spark, "tables")), **CASES[name][0])
            )
        )

    with run_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(request, results_by_hand, name):
    actual = results_by_hand[request.node.name].result()
    assert all(row.pop("brand_id", "shop") == "shop" for row in actual)
    float_columns = {
        column
        for row in actual
        for column, value in row.items()
        if isinstance(value, float)
    }
    expected = [
        {
            column: (
                float(value) if column in float_columns and value is not None else value
            )
            for column, value in zip(actual[0], row, strict=True)
        }
        for row in CASES[name][1]
    ]
    assert_same_rows(actual, expected)
