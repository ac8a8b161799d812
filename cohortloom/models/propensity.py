"""Predict whether a customer will buy again within six months, using features of their first purchase date."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.days import date_of, month_number, timestamp_ntz_literal
from cohortloom.functions.values import normalize_email
from cohortloom.operators.cleaning import is_identified
from cohortloom.operators.customers import (
    customer_window,
    summarize,
    with_first_purchase,
)
from cohortloom.schema import CUSTOMER_COLUMNS

HORIZON_MONTHS = 6
_CATEGORICAL_FEATURES = (
    "brand_id",
    "channel",
    "product",
    "untidy_email",
    "only_refunds",
)
_NUMERIC_FEATURES = ("log_sales", "log_lines", "log_units")
# Variance of the normal prior on each coefficient. It shrinks rare products towards their brand's baseline.
_PRIOR_VARIANCE = 0.2


def build_first_date_features(
    lines: DataFrame, test_from: datetime, open_from: datetime
) -> DataFrame:
    """Return each customer's first-date features, ``split`` (by first purchase day) and ``repeated`` label.

    The label is null for ``open`` customers, whose six-month horizon has not ended.
    """
    basket_aggs = [
        F.max("channel").alias("channel"),
        F.sum(
            F.when(
                F.col("quantity").rlike(r"\A\d{1,6}\z"), F.col("quantity").cast("int")
            )
        ).alias("units"),
    ]
    daily_summaries = with_first_purchase(
        summarize(
            lines.where(is_identified()),
            date_of("day").alias("date"),
            extra=basket_aggs,
        )
    )
    month_offset = month_number("date") - month_number("first_purchase_day")
    first_purchase_day = F.col("first_purchase_day")
    split = (
        F.when(first_purchase_day < timestamp_ntz_literal(test_from), "train")
        .when(first_purchase_day < timestamp_ntz_literal(open_from), "test")
        .otherwise("open")
    )
    return (
        daily_summaries.withColumn(
            "returns",
            F.max(F.col("has_repeat") & month_offset.between(1, HORIZON_MONTHS)).over(
                customer_window()
            ),
        )
        .where(F.col("first_day") == first_purchase_day)
        .select(
            *CUSTOMER_COLUMNS,
            split.alias("split"),
            F.when(split != "open", F.col("returns")).alias("repeated"),
            "channel",
            F.concat_ws("/", "brand_id", "leading_title.value").alias("product"),
            (F.col("customer_email") != normalize_email(F.col("customer_email"))).alias(
                "untidy_email"
            ),
            (F.col("total_sales") < 0).alias("only_refunds"),
            F.log1p(F.abs("total_sales")).alias("log_sales"),
            F.log("n_lines").alias("log_lines"),
            F.log1p(F.coalesce("units", F.lit(0))).alias("log_units"),
        )
    )


def fit_propensity(customers: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression on the ``train`` split. Feature hashing lets it score unseen categories."""
    examples = customers.where(F.col("split") == "train").withColumn(
        "label", F.col("repeated").cast("double")
    )
    # Laplace smoothing: one featureless example per class keeps the fit finite on single-class or empty data.
    smoothing_examples = customers.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label")
    )
    training_data = examples.unionByName(smoothing_examples, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=1 << 14,
    )
    regression = LogisticRegression(
        regParam=1 / (_PRIOR_VARIANCE * training_data.count()),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score_propensity(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Return each customer's repeat purchase ``probability``, with their split and observed label."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(customers).select(
        *CUSTOMER_COLUMNS, "split", "repeated", probability
    )
