"""Predict what existing customers will spend in the year after a cutoff.

The model is trained on spend in the year before the cutoff, with features as of the start of that year. Lines dated on
or after the cutoff never leak into training.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of, timestamp_ntz_literal
from cohortloom.functions.values import cast_to_doubles, sum_or_zero
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import summarize
from cohortloom.schema import CUSTOMER_COLUMNS

_FEATURES = (
    "age_days",
    "recency_days",
    "dates",
    "dates_in_year",
    "dates_in_quarter",
    "spend",
    "spend_in_year",
)
# Features are clipped at this many standard deviations above their mean to limit extrapolation.
FEATURE_CLIP_LIMIT = 4.0
# Annual spend labels are capped at this multiple of the customer's scale, so one mistyped amount cannot skew the fit.
MAX_SPEND_MULTIPLE = 30.0


def _features_as_of(as_of: Column) -> Column:
    """Aggregate a customer's daily rows into point-in-time features, or null if they had no purchase before ``as_of``."""
    date = F.col("date")
    is_past = date < as_of
    in_year, in_quarter = (
        is_past & (date >= F.add_months(as_of, -months)) for months in (12, 3)
    )

    def sum_spend(in_period: Column) -> Column:
        return F.greatest(
            sum_or_zero(F.when(in_period, F.col("total_sales"))), F.lit(0)
        )

    values = (
        F.datediff(as_of, F.min(date)),
        F.datediff(as_of, F.max(F.when(is_past, date))),
        *map(F.count_if, (is_past, in_year, in_quarter)),
        sum_spend(is_past),
        sum_spend(in_year),
    )
    features = F.struct(
        *[
            value.cast("double").alias(name)
            for value, name in zip(values, _FEATURES, strict=True)
        ]
    )
    return F.when(F.min(date) < as_of, features)


def build_spend_features(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return features at the cutoff and a year earlier, plus spend totals, per customer who bought before the cutoff."""
    cutoff_date = timestamp_ntz_literal(cutoff).cast("date")
    year_before = F.add_months(cutoff_date, -12)
    year_after = F.add_months(cutoff_date, 12)
    date, sales = F.col("date"), F.col("total_sales")
    return (
        summarize(lines.where(is_identified()), date_of("day").alias("date"))
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            _features_as_of(year_before).alias("earlier"),
            _features_as_of(cutoff_date).alias("current"),
            sum_or_zero(F.when(date < cutoff_date, sales)).alias("past_spend"),
            sum_or_zero(
                F.when((date >= cutoff_date) & (date < year_after), sales)
            ).alias("actual_spend"),
        )
        .where(F.col("current").isNotNull())
    )


def _add_columns_transformer(*expressions: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def fit_spend(
    customer_features: DataFrame,
    clip_limit: float = FEATURE_CLIP_LIMIT,
    max_multiple: float = MAX_SPEND_MULTIPLE,
) -> PipelineModel:
    """Fit a Poisson regression of next year's spend as a multiple of the customer's scale.

    The scale is last year's spend plus a typical spend. Normalizing by it gives a shared point-of-sale email no more
    influence than any other customer. Without usable training data, the model falls back to last year's spend.
    """
    training_customers = customer_features.where(F.col("earlier").isNotNull())
    examples = training_customers.select(
        "earlier.*", F.col("current.spend_in_year").alias("outcome")
    )
    upper_bound_aggs = [
        F.avg(F.log1p(name)) + clip_limit * F.stddev_pop(F.log1p(name))
        for name in _FEATURES
    ]
    # log(0) is null, so the typical spend is the geometric mean over customers with positive spend.
    typical_spend, *upper_bounds = examples.agg(
        F.exp(F.avg(F.log("outcome"))), *upper_bound_aggs
    ).first()
    if typical_spend is None:
        return PipelineModel(
            [_add_columns_transformer("spend_in_year AS predicted_spend")]
        )
    scale_expr = f"(spend_in_year + {typical_spend:.3e})"
    stages = [
        _add_columns_transformer(
            *[
                f"least(log1p({name}), {bound:.3e}) AS log_{name}"
                for name, bound in zip(_FEATURES, upper_bounds)
            ]
        ),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _FEATURES], outputCol="features"
        ),
        GeneralizedLinearRegression(
            family="poisson", regParam=1e-3, maxIter=10, tol=1e-2
        ),
        _add_columns_transformer(f"prediction * {scale_expr} AS predicted_spend"),
    ]
    spend_multiple = F.least(F.col("outcome") / F.expr(scale_expr), F.lit(max_multiple))
    return Pipeline(stages=stages).fit(examples.withColumn("label", spend_multiple))


def score_spend(model: PipelineModel, customer_features: DataFrame) -> DataFrame:
    """Return each customer's ``predicted_spend``, with their actual spend before and after the cutoff."""
    scored = model.transform(
        customer_features.select(
            *CUSTOMER_COLUMNS, "past_spend", "actual_spend", "current.*"
        )
    )
    return scored.select(
        *CUSTOMER_COLUMNS,
        *cast_to_doubles("past_spend", "actual_spend"),
        "predicted_spend",
    )
