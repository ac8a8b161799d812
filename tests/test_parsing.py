"""Tests for parsing amounts, dates, CSV text and request bodies. The malformed inputs are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortloom.functions.days import parse_day
from cohortloom.functions.values import MISSING_TOKENS, null_if_missing, parse_amount
from cohortloom.operators.cleaning import clean
from cohortloom.quality.files import transcode
from cohortloom.sources.csv_exports import scan_exports
from cohortloom.sources.requests import INVALID_BODY, distinct_requests
from tests.building import LANDED_AT, make_export, make_clean_lines, table


def parse_all(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = [" ", " NA", "na", "none", "Null", "007"]
    assert parse_all(
        spark, null_if_missing, [*MISSING_TOKENS, *non_missing]
    ) == dict.fromkeys(MISSING_TOKENS) | dict(zip(non_missing, non_missing))


def test_parses_amounts(spark):
    valid = {
        "1e2": "100",
        " 5.5 ": "5.5",
        "-3.10": "-3.1",
        "+.5": "0.5",
        "12.": "12",
        "12.E-1": "1.2",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "5e-5": "0.0001",
        "0.00004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-99999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid = [
        "99999999999999.99995",
        "1e14",
        "1e99999999999",
        "9" * 60,
        "$5",
        "1,200.00",
        "inf",
        "NaN",
        ".",
        "e2",
        "1e",
    ]
    invalid += ["5\n", "\t5", "- 5", "５", "5d", "0x10", "", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert parse_all(spark, parse_amount, expected) == expected


def test_parses_iso_dates(spark):
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-01-31T23:30:00-05:00": datetime(2024, 1, 31, 23, 30),
        "2024-01-31 23:30+23:00 ": datetime(2024, 1, 31, 23, 30),
        "2024-01-31T23:30Z": datetime(2024, 1, 31, 23, 30),
        "2024-01-31T23:30:59.123456Z": datetime(2024, 1, 31, 23, 30, 59, 123456),
        "2018-11-04": datetime(2018, 11, 4),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-00-10",
        "1677-12-31",
        "2262-01-01",
        "2024-1-5",
        "2024-01",
        "01/05/2024",
    ]
    invalid += [
        "2024-01-05Z",
        "2024-01-05T",
        "2024-01-05 24:00",
        "2024-01-05 10:60",
        "2024-01-05 10:00:60",
        "2024-01-05 10",
    ]
    invalid += [
        "2024-01-05 10:00:00.1234567",
        "2024-01-05 10:00 Z",
        "2024-01-05\n",
        "\t2024-01-05",
        "today",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_all(spark, parse_day, expected) == expected


def test_parse_day_accepts_exactly_the_supported_year_range(spark):
    days = parse_all(spark, parse_day, [f"{year:04d}-06-15" for year in range(3000)])
    assert sorted(day.year for day in days.values() if day) == list(range(1678, 2262))


def test_custom_date_format_overrides_default(spark):
    raw_df = table(
        spark,
        "export_lines",
        make_export(
            [
                ("1", day, "ann", "Mug", "1")
                for day in ("01/05/2024", "2024-01-05", "2/30/2024")
            ]
        ),
    )
    assert [row.day for row in clean(raw_df, "M/d/yyyy").collect()] == [
        datetime(2024, 1, 5)
    ]
    with pytest.raises(ValueError, match="day format"):
        clean(raw_df, "yy")


def test_only_zero_amount_lines_without_title_are_dropped_as_empty(spark):
    fields = [
        (None, "0"),
        ("N/A", "0.00004"),
        (None, None),
        (None, "oops"),
        ("Mug", "0"),
    ]
    lines = make_clean_lines(
        spark, make_export([("1", "2024-01-05", "ann", *pair) for pair in fields])
    )
    assert sorted(row.row_seq for row in lines.collect()) == [2, 3, 4]


def test_lines_without_a_required_column_are_rejected(spark):
    with pytest.raises(ValueError, match="product_title"):
        clean(table(spark, "export_lines", []).drop("product_title"))


def test_invalid_utf8_falls_back_to_latin1_for_entire_file(spark):
    contents = [
        b"",
        "\ufeff\ufeffé".encode(),
        "\ufeffé".encode() + b"\xe9",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        bytes(range(256)),
    ]
    files = transcode(
        table(
            spark,
            "export_files",
            [(str(index), content) for index, content in enumerate(contents)],
        )
    )
    assert [row.text for row in files.orderBy("url").collect()] == [
        "",
        "\ufeffé",
        *(raw.decode("latin-1") for raw in contents[2:]),
    ]


def parse_csv_reference(text: str) -> tuple[str, list[list[str]]]:
    """Parse the CSV dialect with a simple state machine and return the file's status and records."""
    records, fields, line, state = [], [""], "", "start"
    for character in text + "\n":
        line += character
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in "\r\n":
            records += [fields] if line.strip(" \t\r\n") else []
            fields, line, state = [""], "", "start"
        else:
            fields[-1] += character
            state = "plain"
    if state == "quoted":
        return "open_quote", []
    if not records:
        return "no_header", []
    return (
        ("long_record", [])
        if any(any(record[len(records[0]) :]) for record in records)
        else ("ok", records)
    )


def test_csv_scan_matches_reference_parser_on_random_files(spark):
    rng = random.Random(0)
    tokens = [
        "a",
        "b",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "é",
        "\x00",
        "\x85",
        "\u2028",
        "$1",
    ]
    texts = [
        rng.choice(["", "a,b,,\n", ' \n"b",a,a\r\n'])
        + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for _ in range(5000)
    ]
    scan = scan_exports(
        table(spark, "export_files", [(text, text.encode()) for text in set(texts)]),
        ["a", "b"],
    )
    expected_statuses, expected_records = {}, set()
    for text in texts:
        expected_statuses[text], records = parse_csv_reference(text)
        for row_seq, record in enumerate(records[1:]):
            row = dict(reversed(list(zip(records[0], record + [""] * len(records[0])))))
            expected_records.add(
                (text, row_seq, row.get("a") or None, row.get("b") or None)
            )
    assert dict(scan.files.select("url", "status").collect()) == expected_statuses
    assert set(map(tuple, scan.records.collect())) == expected_records
    assert len(set(expected_statuses.values())) == 4


def test_large_fields_and_files_do_not_cause_stack_overflow(spark):
    note = 'a,"\n' * 200_000
    content = (
        'note\n"' + note.replace('"', '""') + '"\n' + " \n" * 100_000 + "x\n" * 100_000
    )
    records = scan_exports(
        table(spark, "export_files", [("big", content.encode())]), ["note"]
    ).records
    assert records.count() == 100_001
    assert records.where("row_seq = 0").first().note == note


def parse_with_standard_library(body: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        fields = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None
    values = fields.get("brand_name"), fields.get("brand_id")
    return True, *(
        str(value) if value and type(value) in (str, int) else None for value in values
    )


def test_random_request_bodies_are_parsed_as_strict_json(spark):
    rng = random.Random(0)
    keys = [
        '"brand_name"',
        '"brand_id"',
        '"brand\\u005fid"',
        '"Brand_Name"',
        '"other"',
        '"_seal"',
    ]
    values = [
        '"Ash"',
        '" Caf\\u00e9\\n"',
        '"0"',
        '"true"',
        '"{}"',
        '""',
        "7",
        "-7",
        "0",
        "-0",
        "7.0",
        "1e2",
        "1e999",
        "9" * 50,
    ]
    values += [
        "07",
        "NaN",
        "true",
        "null",
        "[1]",
        '{"brand_id": 3, "brand_id": 4}',
        "'x'",
        '"tab\t"',
        '"\\x"',
        "1 /* one */",
    ]
    suffixes = ["}"] * 12 + [
        "} \n",
        "",
        ",}",
        "} x",
        "}]",
        "}, {}",
        "}}",
        '}, {"_seal": "x"}]',
        "}\x0c",
    ]
    bodies = [
        rng.choice(["{"] * 12 + [" \r\n{", "[{", "", "\ufeff{"])
        + ", ".join(
            f"{rng.choice(keys)}: {rng.choice(values)}" for _ in range(rng.randrange(5))
        )
        + rng.choice(suffixes)
        for _ in range(4000)
    ]
    request_log = table(
        spark,
        "report_requests",
        [(index, LANDED_AT, body) for index, body in enumerate(bodies)],
    )
    for row in distinct_requests(request_log).collect():
        body = bodies[row.request_id]
        assert (
            row.error != INVALID_BODY,
            row.brand_name,
            row.brand_id,
        ) == parse_with_standard_library(body), body
