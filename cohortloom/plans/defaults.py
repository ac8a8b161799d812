"""Default job parameters."""

from datetime import datetime

# Sample-data brand whose bundle is published. The CLI requires an explicit brand.
BRAND_NAME, BRAND_ID = "Quillomere", "br_7bb30258"
# Known aliases that shops use for required columns.
KNOWN_RENAMES = "email=customer_email,Total Sales=total_sales"
# Timestamp recorded on reports.
RUN_TIME = datetime(2025, 4, 1, 6)
# Arrival-time cutoffs that incremental jobs use to split the input into batches.
FIRST_LOAD = datetime(2024, 7, 1)
SECOND_LOAD = datetime(2025, 1, 1)
# Retention cutoffs for the first and second runs: emails last seen before the cutoff expire.
FIRST_EXPIRY = datetime(2022, 1, 1)
SECOND_EXPIRY = datetime(2023, 1, 1)
# Models are trained on sales before this cutoff and tested on later sales.
TRAINING_CUTOFF = datetime(2024, 1, 1)
# Customers acquired on or after this date have an incomplete six-month repeat purchase window.
OPEN_FROM = datetime(2024, 7, 1)
