"""Tests for refund matching and association rules against pure Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from cohortloom.analytics.baskets import mine_association_rules
from cohortloom.analytics.refunds import match_refunds
from cohortloom.operators.running import MIN_SLICE_ROWS
from tests.building import make_export, make_clean_lines


def random_lines(spark, order_ids: list[str | None]):
    rng = random.Random(0)
    days = [f"2024-01-0{day} {hour}:00" for day in range(1, 7) for hour in ("08", "20")]
    amounts = ["5", "2.5", "0.0001", "-5", "-3.25", "0", "x"]
    field_choices = (
        order_ids,
        days,
        ["ann", "ann", "bob", None],
        [*"AAABBCDé", None],
        amounts,
    )
    sales = [
        [tuple(map(rng.choice, field_choices)) for _ in range(size)]
        for size in (1500, 300)
    ]
    return make_clean_lines(
        spark, make_export(sales[0], 1, "large"), make_export(sales[1], 0, "small")
    )


@pytest.mark.parametrize("slice_rows", [10, 1_000_000])
def test_refunds_are_allocated_to_sales_in_fifo_order(spark, slice_rows):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, slice_rows)
    lines = random_lines(session, [*"1111111111112345", None])
    groups = defaultdict(list)
    expected = []
    for line in (
        lines.where("order_id is not null and total_sales != 0")
        .orderBy("day", "row_seq")
        .collect()
    ):
        groups[line.brand_id, line.order_id, line.product_title].append(line)
    for key, group_lines in groups.items():
        balances = {
            sale: sale.total_sales for sale in group_lines if sale.total_sales > 0
        }
        for refund in (line for line in group_lines if line.total_sales < 0):
            unallocated = -refund.total_sales
            date = refund.day.date()
            for sale in balances:
                if sale.day.date() <= date and (
                    allocated := min(unallocated, balances[sale])
                ):
                    expected.append(
                        (
                            *refund[:2],
                            *sale[:2],
                            *key,
                            date,
                            allocated,
                            (date - sale.day.date()).days,
                        )
                    )
                    unallocated, balances[sale] = (
                        unallocated - allocated,
                        balances[sale] - allocated,
                    )
            if unallocated:
                expected.append(
                    (*refund[:2], None, None, *key, date, unallocated, None)
                )
    assert Counter(map(tuple, match_refunds(lines).collect())) == Counter(expected)


def test_association_rules_match_brute_force_itemset_counts(spark):
    lines = random_lines(spark, list(map(str, range(40))))
    baskets = defaultdict(set)
    for line in (
        lines.where("total_sales > 0")
        .dropna(subset=["customer_email", "product_title"])
        .collect()
    ):
        baskets[line.brand_id, line.customer_email, line.order_id].add(
            line.product_title
        )
    itemset_counts = Counter(
        (brand, itemset)
        for (brand, *_), titles in baskets.items()
        for size in range(len(titles) + 1)
        for itemset in itertools.combinations(sorted(titles), size)
    )
    expected = {}
    for (brand, titles), count in itemset_counts.items():
        if len(titles) > 1 and count >= 3 and count * 12 >= itemset_counts[brand, ()]:
            for consequent in titles:
                antecedent = tuple(title for title in titles if title != consequent)
                support = count / itemset_counts[brand, ()]
                confidence = count / itemset_counts[brand, antecedent]
                lift = confidence / (
                    itemset_counts[brand, (consequent,)] / itemset_counts[brand, ()]
                )
                expected[brand, antecedent, consequent] = (
                    count,
                    support,
                    confidence,
                    lift,
                )
    rules = mine_association_rules(lines, one_in=12).collect()
    assert {
        (rule.brand_id, tuple(rule.antecedent), rule.consequent): rule[3:]
        for rule in rules
    } == expected
    assert (
        len(rules) == len(expected) and max(len(rule.antecedent) for rule in rules) >= 3
    )
