"""Small edge-case tables, far dirtier than real data, with many ties, duplicates, nulls and near-identical values.

All data is synthetic, and the corrupt files and request bodies are malformed on purpose.
"""

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from cohortloom.schema import COHORT_TYPES, REPORT_TYPES, REQUIRED_COLUMNS
from tests.building import write_tables

BRANDS = {
    "br_7bb30258": "Quillomere",
    "kids/../7": "Quillomere Kids",
    "007": "Ash, Elm",
    "": "Ash",
    "_untitled é": "Elm",
    "anonymous": "100% (Oak)",
    "one-timers": "O'Yew",
    "undated": "Fir",
    "headers-only": "Pine",
    "renamed": "Larch",
    "nameless": "",
}
_EMAILS = [
    f"{name}@shop.example"
    for name in ("ann", "Ann", " ann", "bob", "ÉVA", "éva", "ｚed", "\U0001f33f")
]
_EMAILS += (
    [f"buyer{number}@shop.example" for number in range(45)]
    + [" ", "  ", "", None, "N/A"]
    + ["till@shop.example"] * 25
)
_TITLES = (
    ["Mug"] * 6
    + ["Tea"] * 6
    + [
        "mug",
        "Mug ",
        "Café",
        "Cafe\u0301",
        '12" pan, red',
        "two\r\nlines",
        "a\rb",
        "a\nb",
    ]
)
_TITLES += [
    "back\\",
    '\\"',
    '"',
    " ",
    "#1",
    "ｚ",
    "\U0001f33f",
    "007",
    None,
    None,
    "",
    "nan",
    "None",
]
_AMOUNTS = [
    "12.5",
    "12.50",
    "20",
    "7.25",
    "-3.10",
    "-12.5",
    ".5",
    "12.",
    "1e2",
    " 5.5 ",
    "0",
    "-0.00004",
    "0.00005",
]
_AMOUNTS += ["$5", "1,200.00", "inf", None, "NA"]
_TIMES = ["", "", "", " 00:00", "T23:30:00-05:00", " 09:15:00.5", "T09:15Z"]
_BAD_DAYS = [
    "2024-02-30",
    "1/5/2024",
    "13/1/2024",
    "5.1.2024",
    "0001-01-01",
    "2024-01-05 24:00",
    "2024-01-05Z",
    " ",
    None,
    "NaN",
]
_LANDING_TIMES = [
    datetime(2024, 3, 1),
    datetime(2024, 6, 30, 23, 59),
    datetime(2024, 7, 1),
    datetime(2024, 9, 9),
    datetime(2025, 1, 1),
]


def _random_sale(rng: random.Random, brand_id: str) -> dict:
    year = rng.choice(["2022", "2022", "2023", "2024"])
    date = year + rng.choice(
        ["-01-31", "-02-01", "-02-28", "-06-30", "-07-01", "-12-31"]
    )
    if rng.random() < 0.01:
        # Midnight on this date falls in a DST gap in the test session's time zone.
        date = "2018-11-04"
    sale = {
        "order_id": rng.choice(
            [str(rng.randrange(400))] * 12 + ["7", "007", "7.0", None, "null"]
        ),
        "day": (
            date + rng.choice(_TIMES) if rng.random() < 0.9 else rng.choice(_BAD_DAYS)
        ),
        "customer_email": rng.choice(_EMAILS),
        "product_title": rng.choice(_TITLES),
        "total_sales": rng.choice(_AMOUNTS),
        "channel": rng.choice(["web", "Web", "pos", None, "NULL"]),
        "quantity": rng.choice(["1", "2", "-1", "many", "99999999999", None]),
    }
    return sale | {
        "_untitled é": {"product_title": None},
        "007": {
            "product_title": sale["product_title"] if rng.random() < 0.05 else None
        },
        "anonymous": {"customer_email": None},
        "one-timers": {"order_id": "1"},
        "undated": {"day": rng.choice(_BAD_DAYS)},
    }.get(brand_id, {})


def _random_sales(
    rng: random.Random, brand_id: str, orders: int | None = None
) -> list[dict]:
    """Generate random orders, some with multiple lines that each vary at most one field of a base sale."""
    sales = []
    for _ in range(orders or rng.choice([1, 2, 12, 25])):
        sale = _random_sale(rng, brand_id)
        for varied_field in rng.sample(list(sale), rng.choice([1, 1, 2, 3])):
            sales.append(
                sale | {varied_field: _random_sale(rng, brand_id)[varied_field]}
            )
    return sales


def _random_export_lines(rng: random.Random) -> list[dict]:
    rows = []
    upload_seqs = iter(rng.sample(range(1000, 2000), 200))
    for brand_id in list(BRANDS)[:8]:
        sales = _random_sales(rng, brand_id, orders=50)
        for _ in range(20 if brand_id == "br_7bb30258" else 6):
            metadata = {
                "upload_seq": next(upload_seqs),
                "brand_id": brand_id,
                "landed_at": rng.choice(_LANDING_TIMES),
            }
            rows += [
                sale | metadata | {"row_seq": row_seq}
                for row_seq, sale in enumerate(sales)
            ]
            # The next export repeats all, half or none of this one, and usually adds new sales.
            sales = rng.choice([sales, sales[::2], [], []]) + (
                _random_sales(rng, brand_id) if rng.random() < 0.75 else []
            )
    for day in ("2024-01-01", "2024-01-02", "2024-01-04", "2024-03-01"):
        metadata = {
            "upload_seq": next(upload_seqs),
            "row_seq": 0,
            "brand_id": "gappy",
            "landed_at": rng.choice(_LANDING_TIMES),
        }
        rows.append(
            metadata
            | {
                "day": day,
                "customer_email": "ann@shop.example",
                "product_title": "Mug",
                "total_sales": "0",
            }
        )
    rng.shuffle(rows)
    return rows


def _random_csv_file(rng: random.Random, brand_id: str) -> bytes:
    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = (
            any(char in text for char in ",\r\n")
            or text.startswith('"')
            or rng.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = rng.sample(
        [*REQUIRED_COLUMNS, "channel", "day", "", "a=b"], rng.choice([8, 9, 9])
    )
    sales = [] if brand_id == "headers-only" else _random_sales(rng, brand_id)
    column_names = [
        "Email" if brand_id == "renamed" and name == "customer_email" else name
        for name in header
    ]
    records = [",".join(map(format_field, column_names))]
    for sale in sales:
        fields = [format_field(sale.get(name, "x")) for name in header]
        records += [
            ",".join(rng.choice([fields] * 8 + [fields[:-2], [*fields, "", '""']]))
        ]
        records += rng.choice([[]] * 12 + [[""], [" \t"], [",,"], ['" "']])
    text = rng.choice(["\n", "\r\n", "\r"]).join(records + rng.choice([[], [""]]))
    return text.encode(
        rng.choice(["utf-8", "utf-8-sig", "iso-8859-1"]), errors="replace"
    )


def _random_uploads_and_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    corrupt_files = {
        "null": None,
        "empty": b"",
        "blank": b"\xef\xbb\xbf \n\n",
        "cut": b'day,note\n1,"open\n2,',
        "long": b"day\n1,2\n",
    }
    files = dict(corrupt_files) | {
        "https://files.example/" + "long%20name/é" * 30: _random_csv_file(rng, "")
    }
    upload_specs = [(["O'Yew"], [url]) for url in (*corrupt_files, "absent")]
    upload_specs += [(["Birch"], urls) for urls in (None, [], [None, "long"])] + [
        (brand_names, ["long"]) for brand_names in (None, [], [None])
    ]
    for brand_id, name in BRANDS.items():
        for file_index in range(5):
            url = f"https://files.example/{brand_id}/{file_index}.csv?x=a+b"
            files[url] = _random_csv_file(rng, brand_id)
            brand_names = rng.choice(
                [[name], [name, name], [None, f" {name} "], name.split(", ")]
            )
            upload_specs += [(brand_names, [url, "cut"])] * rng.choice([1, 1, 2])
    uploads = [
        (
            upload_seq,
            rng.choice(_LANDING_TIMES),
            brand_names,
            urls and [{"url": url} for url in urls],
        )
        for upload_seq, (brand_names, urls) in zip(
            rng.sample(range(1000), len(upload_specs)), upload_specs
        )
    ]
    return uploads, list(files.items())


def _random_requests_and_deliveries(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    invalid_bodies = [
        None,
        "",
        "{}",
        "[]",
        '{"brand_name": "Ash"',
        "{'brand_name': 'Ash'}",
        '{"brand_name": "Ash", "brand_id": 1} x',
    ]
    invalid_bodies += ['{"brand_name": "Ash", "brand_id": "1", "brand_name": null}']
    requests, deliveries = [], []
    for request_id in range(150):
        brand_name = rng.choice(
            [*BRANDS.values(), "Birch", "h, E", "nobody", 5] + ["Quillomere"] * 12
        )
        body = json.dumps(
            {
                "brand_name": brand_name,
                "brand_id": rng.choice(
                    ["a"] * 8 + ["../b", "c" * 300, 7, 0, 1.5, True]
                ),
            }
        )
        received_at = rng.choice(_LANDING_TIMES[1:3]) + timedelta(
            minutes=5 * rng.randrange(24)
        )
        requests += [
            (
                request_id,
                received_at,
                body if rng.random() < 0.85 else rng.choice(invalid_bodies),
            )
        ] * rng.choice([1, 1, 3])
        for report_type, cohort_type in itertools.product(
            [*REPORT_TYPES, "ltv"], COHORT_TYPES
        ):
            for _ in range(rng.choice([0, 1, 2]) if request_id % 2 else 4):
                posted_at = received_at + timedelta(
                    minutes=rng.choice([-1, 0, 10, 30, 31])
                )
                status = rng.choice([200, 200, 302, 399, 400, 199, None])
                deliveries += [
                    (
                        request_id + (request_id % 9 == 0) * 500,
                        report_type,
                        cohort_type,
                        posted_at,
                        status,
                    )
                ] * rng.choice([1, 2])
    return requests, deliveries


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    uploads, files = _random_uploads_and_files(rng)
    requests, deliveries = _random_requests_and_deliveries(rng)
    prices = [10.0, 0.00005, -2.00005, 1e14, float("nan"), float("inf"), None]
    write_tables(
        data_dir,
        brands=BRANDS.items(),
        uploads=uploads,
        export_files=files,
        export_lines=_random_export_lines(rng),
        report_requests=requests,
        delivery_log=deliveries,
        orders=[
            (key, rng.choice([None, *range(20)]), rng.choice([None, *_LANDING_TIMES]))
            for key in range(-5, 120)
        ],
        lineitem=[(rng.randrange(-5, 130), rng.choice(prices)) for _ in range(200)],
    )
