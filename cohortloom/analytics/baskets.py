"""Market basket analysis: frequent itemsets and association rules per brand.

Itemsets are extended one title at a time, in sorted order. Each occurrence of a frequent itemset stores the remaining
titles in its basket as candidate extensions, and identical occurrences are merged. Spark ML's FP-growth is not used
because it applies one minimum support to all baskets, while each brand needs its own.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.values import ratio
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.storage.folders import materialize, scratch_scope

_ORDER = ["order_id", *CUSTOMER_COLUMNS]
_SET = ["brand_id", "titles"]


def mine_association_rules(
    lines: DataFrame, min_baskets: int = 3, one_in: int = 1000
) -> DataFrame:
    """Return one rule per title in each frequent itemset, with that title as consequent and the rest as antecedent.

    A basket is the set of titles with a positive sales line in an order. An itemset is frequent if it appears in at
    least ``min_baskets`` of a brand's baskets and its support within the brand is at least ``1 / one_in``.
    """
    has_required_fields = (
        is_identified()
        & F.col("order_id").isNotNull()
        & F.col("product_title").isNotNull()
    )
    with scratch_scope() as persist_result:
        items = materialize(
            lines.where(has_required_fields & (F.col("total_sales") > 0))
            .select(
                *_ORDER,
                F.array("product_title").alias("titles"),
                F.lit(1).alias("baskets"),
            )
            .distinct()
        )
        orders = items.select(*_ORDER).distinct()
        brand_totals = materialize(
            orders.groupBy("brand_id").agg(F.count("*").alias("all_baskets"))
        )

        def find_frequent_itemsets(occurrences: DataFrame) -> DataFrame:
            counts = occurrences.groupBy(*_SET).agg(F.sum("baskets").alias("baskets"))
            has_min_support = (F.col("baskets") >= min_baskets) & (
                F.col("baskets") * one_in >= F.col("all_baskets")
            )
            return materialize(
                balanced_join(counts, brand_totals, ["brand_id"]).where(has_min_support)
            )

        itemsets_by_level = [find_frequent_itemsets(items)]
        # Prune infrequent titles. A brand has at most ``one_in`` times its mean basket size in frequent titles.
        occurrences = (
            balanced_join(items, itemsets_by_level[0], _SET, "semi")
            .groupBy(*_ORDER, "baskets")
            .agg(F.sort_array(F.flatten(F.collect_list("titles"))).alias("later"))
            .withColumn("titles", F.array().cast("array<string>"))
        )
        occurrences = _extend_itemsets(occurrences)
        while not itemsets_by_level[-1].isEmpty():
            candidates = materialize(_extend_itemsets(occurrences))
            itemsets_by_level.append(find_frequent_itemsets(candidates))
            occurrences = balanced_join(candidates, itemsets_by_level[-1], _SET, "semi")
        return persist_result(
            _derive_rules(
                materialize(functools.reduce(DataFrame.union, itemsets_by_level))
            )
        )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Merge identical occurrences, then generate one extended itemset for each title in ``later``."""
    merged = occurrences.groupBy(*_SET, "later").agg(F.sum("baskets").alias("baskets"))
    return merged.select("*", F.posexplode("later").alias("place", "title")).select(
        "brand_id",
        F.array_append("titles", F.col("title")).alias("titles"),
        F.slice("later", F.col("place") + 2, F.array_size("later")).alias("later"),
        "baskets",
    )


def _derive_rules(itemsets: DataFrame) -> DataFrame:
    def with_basket_count(rules: DataFrame, column: str) -> DataFrame:
        counts = itemsets.select(
            "brand_id",
            F.col("titles").alias(column),
            F.col("baskets").alias(f"{column}_baskets"),
        )
        return balanced_join(rules, counts, ["brand_id", column])

    unscored_rules = (
        itemsets.where(F.array_size("titles") > 1)
        .withColumn("consequent", F.explode("titles"))
        .withColumns(
            {
                "antecedent": F.array_remove("titles", F.col("consequent")),
                "single": F.array("consequent"),
            }
        )
    )
    confidence = ratio("baskets", "antecedent_baskets")
    return with_basket_count(
        with_basket_count(unscored_rules, "antecedent"), "single"
    ).select(
        "brand_id",
        "antecedent",
        "consequent",
        "baskets",
        ratio("baskets", "all_baskets").alias("support"),
        confidence.alias("confidence"),
        (confidence / ratio("single_baskets", "all_baskets")).alias("lift"),
    )
