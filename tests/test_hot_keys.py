"""End-to-end tests that jobs avoid join skew when a hot key accounts for a large share of the rows."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from cohortloom.analytics.identities import resolve_identities
from cohortloom.models.recommendations import recommend
from tests.building import make_export, make_clean_lines

NUM_CUSTOMERS = 4000
DAY = "2024-01-05"
# Maximum fraction of a join's output rows that a single task may produce.
MAX_TASK_SHARE = 0.25


@contextmanager
def watching_joins() -> Iterator[list[float]]:
    """Record the largest partition's share of output rows for each large shuffle join inside the block."""
    task_shares, original_join = [], DataFrame.join

    def instrumented_join(
        left_df: DataFrame, right_df: DataFrame, *join_args
    ) -> DataFrame:
        joined_df = original_join(left_df, right_df, *join_args)
        if right_df._jdf.queryExecution().analyzed().nodeName() != "ResolvedHint":
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            if sum(partition_sizes) >= NUM_CUSTOMERS:
                task_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "join", instrumented_join)
        yield task_shares


def test_detects_skew_in_naive_join_on_hot_key(unassisted):
    skewed_df = unassisted.range(NUM_CUSTOMERS).select(
        (F.col("id") % 2 * F.col("id")).alias("id")
    )
    with watching_joins() as task_shares:
        skewed_df.join(unassisted.range(NUM_CUSTOMERS), "id")
    assert max(task_shares) >= 0.5


def test_identity_resolution_avoids_skew_when_all_orders_share_an_email(unassisted):
    sales = [
        (str(i), DAY, email, "Mug", "1")
        for i in range(NUM_CUSTOMERS)
        for email in ("a-till@shop", f"buyer{i}@shop")
    ]
    with watching_joins() as task_shares:
        identities_df = resolve_identities(
            make_clean_lines(unassisted, make_export(sales))
        )
    assert max(task_shares) < MAX_TASK_SHARE
    assert identities_df.groupBy("person_email").count().collect() == [
        ("a-till@shop", NUM_CUSTOMERS + 1)
    ]


def test_recommendations_avoid_skew_when_all_customers_buy_the_same_product(unassisted):
    sales = [
        (str(i), DAY, f"buyer{i}@shop", title, "1")
        for i in range(NUM_CUSTOMERS)
        for title in ("Bestseller", f"Rarity {i % 400}")
    ]
    with watching_joins() as task_shares:
        recommendations_df = recommend(make_clean_lines(unassisted, make_export(sales)))
    assert max(task_shares) < MAX_TASK_SHARE
    assert (
        recommendations_df.count() == 5 * NUM_CUSTOMERS
        and recommendations_df.where(F.col("product_title") == "Bestseller").isEmpty()
    )
