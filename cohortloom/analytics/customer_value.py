"""Customer rankings per brand. Ranks are derived from counts per distinct value to avoid sorting all customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.analytics.lifetimes import with_end_date
from cohortloom.functions.days import date_of, month_label, month_number
from cohortloom.functions.values import cast_to_doubles, ratio
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import summarize
from cohortloom.operators.running import contains_rank, ranked_values
from cohortloom.operators.salting import balanced_join
from cohortloom.schema import CUSTOMER_COLUMNS
from cohortloom.storage.folders import materialize

NUM_SCORES = 5
NUM_DECILES = 10


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def _tile_start_position(tile: Column, num_tiles: int) -> Column:
    """Return the start position of a zero-based tile when ``total`` rows are split into ``num_tiles`` tiles."""
    return _integer_divide(tile * F.col("total") + num_tiles - 1, F.lit(num_tiles))


def compute_rfm_measures(lines: DataFrame) -> DataFrame:
    """Return each customer's month cohort, days since their last order line, order count and exact total spend."""
    summaries = summarize(lines, extra=[F.count_distinct("order_id").alias("orders")])
    customers = with_end_date(
        summaries.select(
            *CUSTOMER_COLUMNS, "first_day", "last_day", "orders", "total_sales"
        )
    )
    return customers.where(is_identified()).select(
        *CUSTOMER_COLUMNS,
        month_label(month_number("first_day")).alias("month_cohort"),
        F.datediff("end_date", date_of("last_day")).alias("recency_days"),
        "orders",
        F.col("total_sales").alias("total_spent"),
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer's RFM measures from 1 to 5 by the share of the brand's customers who rank strictly lower.

    A score is 1 plus the number of the brand's four quintile cutoffs that the customer outranks.
    """
    customers = compute_rfm_measures(lines)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("total_spent"),
    }
    structs = [
        F.struct(
            F.lit(name).alias("score"), metric.cast("decimal(38,4)").alias("merit")
        )
        for name, metric in metrics.items()
    ]
    ranked = ranked_values(
        customers.select("brand_id", F.inline(F.array(*structs))),
        ["brand_id", "score"],
        "merit",
    )
    cutoffs = materialize(
        ranked.withColumn("tile", F.explode(F.lit(list(range(1, NUM_SCORES)))))
        .where(contains_rank(_tile_start_position(F.col("tile"), NUM_SCORES) - 1))
        .groupBy("brand_id")
        .agg(F.collect_list(F.struct("score", "merit")).alias("cuts"))
    )

    def score(name: str) -> Column:
        exceeded = F.filter(
            "cuts",
            lambda cutoff: (cutoff["score"] == name)
            & (cutoff["merit"] < metrics[name]),
        )
        return (F.array_size(exceeded) + 1).alias(name)

    return balanced_join(customers, cutoffs, ["brand_id"]).select(
        *CUSTOMER_COLUMNS,
        "month_cohort",
        "recency_days",
        "orders",
        *cast_to_doubles("total_spent"),
        *map(score, metrics),
    )


def compute_value_deciles(lines: DataFrame) -> DataFrame:
    """Split each brand's customers into spend deciles, highest first, and compute each decile's revenue share."""
    ranked_spend = ranked_values(
        summarize(lines.where(is_identified())), ["brand_id"], "total_sales"
    )
    # Customers tied on spend occupy positions [start, stop), which may span several deciles.
    stop = F.col("total") - F.col("below")
    start = stop - F.col("equal")
    spanned_tiles = F.sequence(
        *[
            _integer_divide(pos * NUM_DECILES, F.col("total"))
            for pos in (start, stop - 1)
        ]
    )
    tile = F.col("tile")
    overlap = F.least(stop, _tile_start_position(tile + 1, NUM_DECILES)) - F.greatest(
        start, _tile_start_position(tile, NUM_DECILES)
    )
    deciles = (
        ranked_spend.withColumn("tile", F.explode(spanned_tiles))
        .withColumn("members", overlap)
        .where(F.col("members") > 0)
        .groupBy("brand_id", (tile + 1).cast("int").alias("decile"))
        .agg(
            F.sum("members").alias("customers"),
            F.sum(F.col("members") * F.col("total_sales")).alias("sales"),
            F.min("total_sales").alias("min_spend"),
            F.max("total_sales").alias("max_spend"),
        )
    )
    brand_window = Window.partitionBy("brand_id")
    brand_sales = F.sum("sales").over(brand_window)
    return deciles.select(
        "brand_id",
        "decile",
        "customers",
        F.col("sales").cast("double").alias("total_sales"),
        *cast_to_doubles("min_spend", "max_spend"),
        ratio("sales", brand_sales).alias("revenue_share"),
        ratio(F.sum("sales").over(brand_window.orderBy("decile")), brand_sales).alias(
            "cumulative_share"
        ),
    )


def find_heavy_hitter_emails(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """Find emails with at least ``1 / one_in`` of their brand's identified lines, such as point-of-sale addresses."""
    counts = materialize(
        lines.where(is_identified())
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(F.count("*").alias("n_lines"))
    )
    brand_totals = counts.groupBy("brand_id").agg(F.sum("n_lines").alias("brand_lines"))
    # At most ``one_in`` customers per brand can qualify, and Spark applies this top-k filter before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("brand_id").orderBy(F.desc("n_lines"))
    )
    return (
        counts.withColumn("place", rank)
        .where(F.col("place") <= one_in)
        .join(brand_totals, "brand_id")
        .where(F.col("n_lines") * one_in >= F.col("brand_lines"))
        .select(
            *CUSTOMER_COLUMNS,
            "brand_lines",
            "n_lines",
            ratio("n_lines", "brand_lines").alias("line_share"),
        )
    )
