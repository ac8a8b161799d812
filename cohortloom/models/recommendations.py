"""Recommend products that a customer has not bought yet, using item-based collaborative filtering.

Full co-occurrence counts would pair all titles of each customer. Instead, each of their titles is paired, in both
directions, with the few that they bought most often. A title's *neighbours* are the titles it co-occurs with most, and
its *affinity* to a neighbour is that neighbour's share of its co-occurrences, smoothed towards popularity in the brand.
A customer's score for a title is the sum of the affinities from their purchased titles, weighted by purchase count.

Smoothing gives every title a baseline score proportional to its popularity. For a customer who owns n titles, the top k
by baseline are among the n + k most popular, so the results are exact without cross joining customers and titles.

Each purchased title generates about twenty candidates. They are generated, aggregated and ranked within the partition
that holds the customer's titles, so they are never shuffled or materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import customer_window
from cohortloom.operators.running import before, overall, with_running_aggregates
from cohortloom.operators.salting import MOST_HOT_KEYS, balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS, CUSTOMER_KEY
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import materialize, scratch_scope

# Weight of the popularity prior, as a pseudo-count of co-occurrences.
_PRIOR_COOCCURRENCES = 20
# Affinities are fixed-point integers at this scale, summed as high and low bits, so sums are order-independent.
_PARTS, _LOW_BITS = 10**15, 25
# Scoring explodes each row into many, so it uses this many tasks per shuffle partition.
_SCORING_TASKS = 4
_TITLE_KEY = ["brand_id", "product_title"]
_CUSTOMER_TITLE_KEY = [*CUSTOMER_KEY, "product_title"]


def _with_row_number(
    rows: DataFrame, partition_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    return rows.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def _top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark limits each group before the shuffle."""
    return _with_row_number(rows, partition_by, *order_by).where(F.col("position") <= n)


def _candidate_signal(
    title_column: str, affinity: Column, popularity: Column, is_owned: bool = False
) -> Column:
    """Build a scoring signal for a candidate title: its ``affinity``, its ``buyers`` count or an ownership flag."""
    return F.struct(
        F.col(title_column).alias("product_title"),
        affinity.cast("long").alias("affinity"),
        popularity.cast("long").alias("buyers"),
        F.lit(is_owned).alias("is_owned"),
    )


def _build_title_profiles(
    owned_titles: DataFrame, max_favourites: int, max_neighbours: int
) -> DataFrame:
    """Build each title's ``profile``: its neighbours' candidate signals (``offers``) and popularity weight (``prior``)."""
    title = F.col("product_title")
    neighbour = F.col("neighbour")
    favourite_titles = F.collect_list(
        F.when(F.col("position") <= max_favourites, title)
    ).over(customer_window())
    symmetric_pairs = F.stack(F.lit(2), title, neighbour, neighbour, title).alias(
        "product_title", "neighbour"
    )
    cooccurrences = materialize(
        owned_titles.withColumn("liked", favourite_titles)
        .withColumn("neighbour", F.explode("liked"))
        .select("brand_id", symmetric_pairs)
        .groupBy(*_TITLE_KEY, neighbour)
        .agg(F.count("*").alias("ties"))
    )
    totals = cooccurrences.groupBy(*_TITLE_KEY).agg(
        (F.sum("ties") + _PRIOR_COOCCURRENCES).alias("all_ties")
    )
    top_neighbours = _top_n_per_group(
        cooccurrences.where(title != neighbour),
        _TITLE_KEY,
        max_neighbours,
        F.desc("ties"),
        neighbour,
    )
    affinity = (
        (F.col("ties") / F.col("all_ties")).cast("decimal(16,15)") * _PARTS
    ).cast("long")
    candidates = F.collect_list(
        F.when(
            neighbour.isNotNull(), _candidate_signal("neighbour", affinity, F.lit(0))
        )
    )
    profile = F.struct(
        candidates.alias("offers"),
        F.max(F.when(neighbour.isNull(), affinity)).alias("prior"),
    )
    return (
        top_neighbours.unionByName(
            totals.select(*_TITLE_KEY, F.lit(_PRIOR_COOCCURRENCES).alias("ties")),
            allowMissingColumns=True,
        )
        .join(totals, _TITLE_KEY)
        .groupBy(*_TITLE_KEY, "all_ties")
        .agg(profile.alias("profile"))
    )


def _rank_bestsellers(owned_titles: DataFrame, top_k: int) -> DataFrame:
    """Bucket each brand's ``bestsellers`` so that positions 1 to n hold the n + ``top_k`` most popular titles."""
    buyer_counts = owned_titles.groupBy(*_TITLE_KEY).agg(
        F.count("*").alias("buyers"),
        (-F.count("*")).alias("obscurity"),
        F.max("position").alias("depth"),
    )
    running_aggs = {
        "place": before(F.sum, F.lit(1)),
        "purchases": overall(F.sum, "buyers"),
        "reach": overall(F.max, "depth"),
    }
    return (
        with_running_aggregates(
            buyer_counts, ["brand_id"], ["obscurity", "product_title"], **running_aggs
        )
        .withColumn(
            "position", F.greatest(F.col("place") - top_k + 1, F.lit(1)).cast("int")
        )
        .where(F.col("position") <= F.col("reach"))
        .groupBy("brand_id", "position", "purchases")
        .agg(
            F.collect_list(
                _candidate_signal("product_title", F.lit(0), F.col("buyers"))
            ).alias("bestsellers")
        )
    )


def _weighted_sum(
    affinity_column: str, sum_fn: Callable[[Column], Column] = F.sum
) -> Column:
    """Sum a fixed-point affinity weighted by ``lines`` using ``sum_fn``, and return it as a double."""
    halves = F.shiftright(affinity_column, _LOW_BITS), F.col(
        affinity_column
    ).bitwiseAND(2**_LOW_BITS - 1)
    high, low = (sum_fn(F.col("lines") * half) for half in halves)
    return (high * 2.0**_LOW_BITS + low) / _PARTS


def recommend(
    history: DataFrame,
    top_k: int = 5,
    max_favourites: int = 3,
    max_neighbours: int = 20,
) -> DataFrame:
    """Return the ``top_k`` unpurchased titles for each customer with a title in the clean lines of ``history``.

    Each title is paired with up to ``max_favourites`` titles per buyer and keeps up to ``max_neighbours`` neighbours.
    """
    with scratch_scope() as persist_result:
        purchase_counts = (
            history.where(
                is_identified()
                & F.col("product_title").isNotNull()
                & F.col("brand_id").isNotNull()
            )
            .groupBy(*_CUSTOMER_TITLE_KEY)
            .agg(F.count("*").alias("lines"), F.max("day").alias("last_day"))
        )
        preference_order = F.desc("lines"), F.desc("last_day"), F.desc("product_title")
        owned_titles = materialize(
            _with_row_number(purchase_counts, CUSTOMER_KEY, *preference_order).drop(
                "last_day"
            )
        )
        profiles = materialize(
            _build_title_profiles(owned_titles, max_favourites, max_neighbours)
        )
        # Profiles are wide, so broadcast those of the most frequent titles and shuffle only the rest.
        hot_profiles = materialize(
            profiles.orderBy(F.desc("all_ties")).limit(MOST_HOT_KEYS).drop("all_ties")
        )
        rare_profiles = materialize(
            profiles.join(hot_profiles, _TITLE_KEY, "anti").select(
                *_TITLE_KEY, F.col("profile").alias("rare")
            )
        )
        bestsellers = materialize(_rank_bestsellers(owned_titles, top_k))
        rows = balanced_join(
            balanced_join(owned_titles, rare_profiles, _TITLE_KEY, "left"),
            bestsellers,
            ["brand_id", "position"],
            "left",
        )
        # Sorting by a hash is faster than by email addresses, which often share a prefix.
        customer_key = ["customer_hash", *CUSTOMER_KEY]
        prior = _weighted_sum(
            "profile.prior",
            lambda values: F.sum(values).over(Window.partitionBy(*customer_key)),
        )
        owned_signal = F.array(
            _candidate_signal("product_title", F.lit(0), F.lit(0), is_owned=True)
        )
        candidates = F.concat(
            owned_signal, "profile.offers", F.coalesce("bestsellers", F.array())
        )
        popularity = F.max(F.col("prior") * F.col("buyers") / F.col("purchases"))
        scores = (
            rows.withColumn("customer_hash", F.hash(*CUSTOMER_KEY))
            .repartition(
                _SCORING_TASKS * shuffle_partitions(history.sparkSession),
                "customer_hash",
            )
            .sortWithinPartitions(*customer_key)
            .join(F.broadcast(hot_profiles), _TITLE_KEY, "left")
            .withColumn("profile", F.coalesce("profile", "rare"))
            .withColumn("prior", prior)
            .select(*customer_key, "lines", "prior", "purchases", F.inline(candidates))
            .groupBy(*customer_key, "product_title")
            .agg(
                (_weighted_sum("affinity") + popularity).alias("score"),
                F.max("is_owned").alias("is_owned"),
            )
            .where(~F.col("is_owned") & F.col("score").isNotNull())
        )
        recommendations = _top_n_per_group(
            scores, customer_key, top_k, F.desc("score"), "product_title"
        )
        return persist_result(
            recommendations.select(
                *CUSTOMER_COLUMNS, "position", "product_title", "score"
            ),
            merge_tasks=False,
        )
