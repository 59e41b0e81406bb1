"""Detect decisions that are anomalous for their account.

Four scores, each roughly in standard deviations, compare a decision with the account's other decisions:
debit amount, resulting balance (also compared with the warehouse's closing balances), time of day, and
number of decisions that day. Each account's statistics are smoothed with a prior worth a few average
decisions, so an account with little history is compared with the whole feed.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    sqrt,
    when,
)

from alertctl.functions.dates import local_hour
from alertctl.operators.columns import all_not_null, union_by_name
from alertctl.operators.preceding import with_preceding_aggregates
from alertctl.operators.skew import lookup_join
from alertctl.plans.feeds.duplicates import deduplicate_events
from alertctl.plans.warehouse.balances import read_known_balances
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.scratch import materialize
from alertctl.sources.feeds import read_decisions

_OUTPUT_COLUMNS = (
    "event_id",
    "decision_id",
    "ar_id",
    "activity",
    "transaction_ts",
    "transaction_date",
)
_PRIOR_WEIGHT = 3
_BAND_HOURS = 4
_BAND_COLUMNS = [f"band_{band}" for band in range(24 // _BAND_HOURS)]

# Lower bound on the standard deviation, for accounts with very low variance.
_MIN_STDDEV = 0.5


def _signed_log(amount: Column) -> Column:
    """Apply a log-like transform that is roughly linear within 100 of zero and preserves the sign of overdrafts."""
    return asinh(amount.cast("double") / 100)


def _moments(name: str, value: Column) -> list[Column]:
    return [
        count(value).alias(f"{name}_count"),
        F.sum(value).alias(f"{name}_sum"),
        F.sum(value * value).alias(f"{name}_squares"),
    ]


def _profile_aggregates() -> list[Column]:
    band_counts = [
        count_if(col("band") == band).alias(name)
        for band, name in enumerate(_BAND_COLUMNS)
    ]
    moments = [*_moments("debit", col("debit")), *_moments("level", col("level"))]
    return [count("*").alias("decisions"), *moments, *band_counts]


def _build_account_profiles(decisions: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the decision count per account and day as ``today``, with the account's totals over all days."""
    # Pace is the square root of the daily count, a variance-stabilizing transform. Each day is weighted by
    # its decision count, so an occasional low-volume day has little effect on a high-volume account.
    daily_count = col("decisions")
    pace_moments = {
        "pace_count": daily_count,
        "pace_sum": daily_count * sqrt(daily_count),
        "pace_squares": F.pow(daily_count, 2),
    }
    daily_stats = (
        decisions.groupBy("ar_id", "transaction_date")
        .agg(*_profile_aggregates())
        .withColumns(pace_moments)
    )
    balance_stats = balances.groupBy("ar_id").agg(
        *_moments("level", _signed_log(col("bal")))
    )
    totals = [
        F.sum(name).over(Window.partitionBy("ar_id")).alias(name)
        for name in daily_stats.columns[2:]
    ]
    return union_by_name([daily_stats, balance_stats]).select(
        "ar_id", "transaction_date", daily_count.alias("today"), *totals
    )


def _leave_one_out_z_score(
    name: str,
    value: Column,
    value_weight: Column | int,
    usual: float,
    usual_square: float,
) -> Column:
    """Compute the z-score of ``value`` against the account's smoothed statistics, excluding its own contribution.

    ``usual`` and ``usual_square`` are the prior's mean and mean square.
    """
    total_weight = col(f"{name}_count") - value_weight + _PRIOR_WEIGHT
    mean = (
        col(f"{name}_sum") - value_weight * value + _PRIOR_WEIGHT * usual
    ) / total_weight
    mean_square = (
        col(f"{name}_squares")
        - value_weight * value * value
        + _PRIOR_WEIGHT * usual_square
    ) / total_weight
    return (value - mean) / sqrt(
        greatest(mean_square - mean * mean, lit(_MIN_STDDEV**2))
    )


def _anomaly_scores(feed_totals: Row) -> dict[str, Column]:
    """Build the four anomaly score expressions from the feed-wide totals. Missing values score 0."""

    def absolute_z_score(name: str) -> Column:
        prior_moments = [
            (feed_totals[f"{name}_{stat}"] or 0) / (feed_totals[f"{name}_count"] or 1)
            for stat in ("sum", "squares")
        ]
        return F.abs(_leave_one_out_z_score(name, col(name), 1, *prior_moments))

    prior_share = get(
        lit(
            [feed_totals[band] / (feed_totals.decisions or 1) for band in _BAND_COLUMNS]
        ),
        "band",
    )
    others_in_band = get(array(*_BAND_COLUMNS), "band") - 1
    band_share = (others_in_band + _PRIOR_WEIGHT * prior_share) / (
        col("decisions") - 1 + _PRIOR_WEIGHT
    )
    scores = {
        "amount": absolute_z_score("debit"),
        "balance": absolute_z_score("level"),
        # The z-score at which the normal density, relative to its peak, equals the band's share relative to uniform.
        "timing": sqrt(-2 * log(least(band_share * len(_BAND_COLUMNS), lit(1.0)))),
        "frequency": _leave_one_out_z_score(
            "pace", sqrt("today"), col("today"), usual=1.0, usual_square=1.0
        ),
    }
    return {
        name: F.round(greatest(score, lit(0.0)), 4) for name, score in scores.items()
    }


def decision_anomaly_ranking(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank decisions that have an account and timestamp by descending anomaly score, with the top component as ``reason``."""
    band = floor(
        local_hour("transaction_ts", col("processing_centre"), rules) / _BAND_HOURS
    )
    decisions = materialize(
        deduplicate_events(read_decisions(spark, data_dir, rules), "decision")
        .filter(all_not_null("ar_id", "transaction_ts"))
        .select(
            *_OUTPUT_COLUMNS,
            _signed_log(col("previous_balance") - col("alert_amount")).alias("debit"),
            _signed_log(col("alert_amount")).alias("level"),
            band.cast("int").alias("band"),
        )
    )
    scores = _anomaly_scores(decisions.agg(*_profile_aggregates()).first())
    account_profiles = _build_account_profiles(
        decisions, read_known_balances(spark, data_dir)
    )
    max_score = nullifzero(greatest(*scores))
    scored = (
        lookup_join(decisions, account_profiles, ["ar_id", "transaction_date"])
        .withColumns(scores)
        .select(
            *_OUTPUT_COLUMNS,
            F.round(sqrt(sum(F.pow(name, 2) for name in scores)), 4).alias("score"),
            coalesce(*[when(col(name) == max_score, name) for name in scores]).alias(
                "reason"
            ),
            *[col(name).alias(f"{name}_score") for name in scores],
        )
    )
    ranked = with_preceding_aggregates(
        scored.withColumn("calm", -col("score")),
        [],
        ["calm", "event_id"],
        {"ahead": lit(1)},
    )
    return ranked.select((col("ahead") + 1).alias("place"), *scored.columns)
