"""Builders for small test input tables. All names, addresses and sales in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.operators.cleaning import clean
from cohortloom.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "brands": {"brand_id": _TEXT, "brand_name": _TEXT},
    "uploads": {
        "upload_seq": _NUMBER,
        "uploaded_at": _TIME,
        "brands": pa.list_(_TEXT),
        "attachments": pa.list_(pa.struct({"url": _TEXT, "filename": _TEXT})),
    },
    "export_files": {"url": _TEXT, "content": pa.binary()},
    "export_lines": {
        "upload_seq": _NUMBER,
        "row_seq": _NUMBER,
        "brand_id": _TEXT,
        "landed_at": _TIME,
    }
    | dict.fromkeys((*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS), _TEXT),
    "report_requests": {"request_id": _NUMBER, "received_at": _TIME, "body": _TEXT},
    "delivery_log": {
        "request_id": _NUMBER,
        "report_type": _TEXT,
        "cohort_type": _TEXT,
        "posted_at": _TIME,
        "http_status": pa.int32(),
    },
    "orders": {"o_orderkey": _NUMBER, "o_custkey": _NUMBER, "o_orderdate": _TIME},
    "lineitem": {"l_orderkey": _NUMBER, "l_extendedprice": pa.float64()},
}
LANDED_AT = datetime(2024, 12, 1)


def arrow_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Columns missing from a row are null."""
    columns = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    data = arrow_table(name, rows)
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_export(
    sales: Iterable[tuple],
    upload_seq: int = 0,
    brand_id: str = "shop",
    landed_at: datetime = LANDED_AT,
) -> list[tuple]:
    """Build `export_lines` rows from (order id, day, email, title, amount) tuples."""
    return [
        (upload_seq, row_seq, brand_id, landed_at, *sale)
        for row_seq, sale in enumerate(sales)
    ]


def make_clean_lines(spark: SparkSession, *exports: list[tuple]) -> DataFrame:
    """Combine the given exports and return their cleaned lines."""
    return clean(
        table(spark, "export_lines", [row for rows in exports for row in rows])
    )


def make_upload(upload_seq: int, brands: list | None, *urls: str | None) -> tuple:
    return (
        upload_seq,
        LANDED_AT,
        brands,
        [{"url": url, "filename": "sales.csv"} for url in urls],
    )
