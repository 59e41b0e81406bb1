"""Two logistic regression models, each trained on data before the reporting week and used to score the rest.

MLlib fits the coefficients. Scoring is a native column expression, so it benefits from code generation.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    log1p,
    pmod,
    sequence,
    stddev_pop,
    transform,
    when,
)

from alertctl.functions.account_rules import DEFAULT_THRESHOLD
from alertctl.functions.delivery_rules import is_failure
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.delivery.ledger import read_ledger
from alertctl.plans.delivery.service_levels import with_local_weekday_and_hour
from alertctl.plans.warehouse.balances import account_date_window, read_known_balances
from alertctl.scratch import materialize

# Hours are one-hot encoded. Categorical columns use feature hashing, which handles null and unseen values.
# The weekday is excluded: with only a few weeks of data it mostly overfits to past outages.
_HOURS_PER_DAY = 24
_CATEGORICAL_COLUMNS = ("processing_centre", "account_status")
_HASH_BUCKETS_PER_COLUMN = 128

# Hours shift the log-odds by about 1 and categorical features by about a third of that. Scaling the
# categorical indicators lets a single L2 penalty regularize both kinds of effect appropriately.
_CATEGORICAL_SCALE = 0.3


def _fit_logistic_regression(
    training: DataFrame, num_features: int, standardize: bool
) -> tuple[float, list[float]]:
    """Fit on ``features`` (an array) and ``label``, weighted by ``count``, and return the intercept and coefficients.

    The L2 penalty is a standard normal prior, so its effect shrinks as the sample grows. If the training data
    does not contain both classes, return an intercept-only model that predicts the smoothed positive rate.
    """
    totals = training.agg(
        F.sum("count"), F.sum(when(col("label"), col("count")))
    ).first()
    num_samples, num_positive = (total or 0 for total in totals)
    if num_positive in (0, num_samples):
        return (
            math.log((num_positive + 0.5) / (num_samples - num_positive + 0.5)),
            [0.0] * num_features,
        )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / num_samples,
        standardization=standardize,
        tol=1e-5,
    )
    model = estimator.fit(
        training.select(
            array_to_vector("features").alias("features"),
            col("label").cast("double"),
            "count",
        )
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _risk_probability(log_odds: Column) -> Column:
    return (1 / (1 + exp(-log_odds))).alias("risk")


def _indicator_indices() -> list[Column]:
    buckets = [
        pmod(F.hash(name), lit(_HASH_BUCKETS_PER_COLUMN))
        for name in _CATEGORICAL_COLUMNS
    ]
    return [
        col("local_hour"),
        *[
            _HOURS_PER_DAY + i * _HASH_BUCKETS_PER_COLUMN + bucket
            for i, bucket in enumerate(buckets)
        ],
    ]


def _indicator_value(index: Column) -> Column:
    return when(index < _HOURS_PER_DAY, 1.0).otherwise(_CATEGORICAL_SCALE)


def late_delivery_model(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Predict each recent alert's probability of being late or lost from its local hour, centre and account status."""
    indices = _indicator_indices()
    num_features = _HOURS_PER_DAY + len(_CATEGORICAL_COLUMNS) * _HASH_BUCKETS_PER_COLUMN
    alerts = materialize(
        with_local_weekday_and_hour(
            read_ledger(spark, data_dir, run.rules), run.rules
        ).select(
            "decision_id",
            "transaction_date",
            is_failure().alias("failed"),
            array(*indices).alias("slots"),
        )
    )
    is_training = col("transaction_date") < run.start
    # Pre-aggregating bounds the training set by the number of feature combinations, regardless of feed size.
    weighted_samples = (
        alerts.filter(is_training)
        .groupBy("slots", col("failed").alias("label"))
        .count()
    )
    indicators = transform(
        sequence(lit(0), lit(num_features - 1)),
        lambda index: when(
            array_contains("slots", index), _indicator_value(index)
        ).otherwise(0.0),
    )
    training = materialize(weighted_samples).withColumn("features", indicators)
    intercept, coefficients = _fit_logistic_regression(
        training, num_features, standardize=False
    )

    coefficient_array = array(*map(lit, coefficients))
    active_indices = [col("slots")[i] for i in range(len(indices))]
    log_odds = intercept + sum(
        get(coefficient_array, index) * _indicator_value(index)
        for index in active_indices
    )
    return alerts.filter(~is_training).select(
        "decision_id", "transaction_date", "failed", _risk_probability(log_odds)
    )


def _balance_features(threshold: int) -> dict[str, Column]:
    """Build end-of-day account features. No window includes later days, which avoids data leakage."""
    balance = col("bal").cast("double")
    history_window = account_date_window()
    headroom = log1p(greatest(balance - threshold, lit(0.0)))
    low_days = count_if(balance < threshold).over(history_window)
    total_days = count("*").over(history_window)
    return {
        "headroom": headroom,
        "headroom_squared": headroom * headroom,
        "swing": log1p(stddev_pop(balance).over(history_window)),
        "low_share": (low_days + 0.5) / (total_days + 2),
        "just_recovered": coalesce(
            (lag(balance).over(history_window) < threshold).cast("double"), lit(0.0)
        ),
    }


def low_balance_model(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Predict the probability that an account at or above ``threshold`` closes below it the next day."""
    features = _balance_features(threshold)
    has_next_day = lead("snap_dt").over(account_date_window()) == date_add("snap_dt", 1)
    label = when(has_next_day, lead("bal").over(account_date_window()) < threshold)
    samples = materialize(
        read_known_balances(spark, data_dir)
        .withColumns({"fell": label, **features})
        .filter((col("bal") >= threshold) & isnotnull("fell"))
    )
    is_training = col("snap_dt") < run.start
    training_columns = {
        "features": array(*features),
        "label": col("fell"),
        "count": lit(1),
    }
    intercept, coefficients = _fit_logistic_regression(
        samples.filter(is_training).withColumns(training_columns),
        len(features),
        standardize=True,
    )

    log_odds = intercept + sum(
        col(name) * coefficient for name, coefficient in zip(features, coefficients)
    )
    return samples.filter(~is_training).select(
        "ar_id", "snap_dt", "fell", _risk_probability(log_odds)
    )
