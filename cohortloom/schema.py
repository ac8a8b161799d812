"""Shared column names, report constants and validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The columns that a sales export must have.
REQUIRED_COLUMNS = ("order_id", "day", "customer_email", "product_title", "total_sales")
# Additional export columns retained in the landing table.
OPTIONAL_COLUMNS = ("channel", "quantity", "note")

# A line's position in the input. Uniquely identifies the line and breaks ties between purchases.
POSITION_COLUMNS = ("upload_seq", "row_seq")
CUSTOMER_COLUMNS = ("brand_id", "customer_email")
# The same columns as a grouping and join key. The first sort key is cheap to compare, so high-cardinality email leads.
CUSTOMER_KEY = ("customer_email", "brand_id")
EXPORT_KEY = ("brand_id", "upload_seq")
OFFSET = "months_since_first_purchase"

# Cohort and report types as they appear in manifests and file names, in delivery order.
BY_MONTH = "Month"
BY_PRODUCT = "First Product Purchased"
COHORT_TYPES = (BY_MONTH, BY_PRODUCT)
LTV = "LTV"
REVENUE = "Revenue"
REPEAT_RATE = "Repeat Purchase Rate"
REPORT_TYPES = (LTV, REVENUE, REPEAT_RATE)

# The cohort label for customers whose cohort attribute is missing.
UNKNOWN_COHORT = "nan"


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``rows`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"Input lacks required columns: {', '.join(missing)}")


def require_known(label: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is not in ``allowed``."""
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"Unknown {label} {name!r}; expected one of: {', '.join(allowed)}"
            )
