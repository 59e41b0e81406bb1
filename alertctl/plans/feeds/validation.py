"""Validate feeds and quarantine malformed records that the permissive parsers would silently drop or null out."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from alertctl.functions.values import holds
from alertctl.operators.columns import union_with_tag
from alertctl.scratch import materialize, new_scratch_path
from alertctl.sinks.parquet import overwrite_table
from alertctl.sources.envelopes import (
    is_low_balance,
    member_amount,
    member_instant,
    member_text,
    opened,
    process_time,
    source_time,
    with_header,
)
from alertctl.sources.tables import check_schema, read_envelopes

VALID = "valid"
OTHER_TYPE = "other_type"


class FeedRules(NamedTuple):
    """Payload fields that the control depends on. Each entry in ``keys`` lists the alternative names of one key."""

    type_member: str
    keys: tuple[tuple[str, ...], ...]
    amounts: tuple[str, ...] = (
        "thresholdAmount",
        "alertAmount",
        "previousBalance",
        "threshold",
    )
    times: tuple[str, ...] = ()


_PREFERENCE_RULES = FeedRules(
    "preferenceType", keys=(("clientId",), ("account", "accountId"))
)
FEED_RULES = {
    "decision_feed": FeedRules(
        "alertType", keys=(("decisionId",),), times=("transactionTimestamp",)
    ),
    "inbox_feed": FeedRules("alertType", keys=(("decisionId",),)),
    "preference_load": _PREFERENCE_RULES,
    "preference_feed": _PREFERENCE_RULES,
}


def with_validation_status(envelopes: DataFrame, rules: FeedRules) -> DataFrame:
    """Add a ``status`` column with each envelope's first failed check, or ``valid`` if all checks pass."""
    fields = [
        rules.type_member,
        *(name for key in rules.keys for name in key),
        *rules.amounts,
        *rules.times,
    ]
    timestamps = [process_time(), source_time(), *map(member_instant, rules.times)]
    checks = [
        ("bad_payload", isnull("payload")),
        (OTHER_TYPE, ~holds(is_low_balance(rules.type_member))),
        ("bad_header", isnull("header")),
        *[("bad_time", timestamp.isNull()) for timestamp in timestamps],
        *[("no_key", coalesce(*map(member_text, key)).isNull()) for key in rules.keys],
        *[
            ("bad_amount", member_text(name).isNotNull() & member_amount(name).isNull())
            for name in rules.amounts
        ],
    ]
    status = coalesce(*[when(failed, reason) for reason, failed in checks], lit(VALID))
    return with_header(opened(envelopes, fields)).select(
        *envelopes.columns, status.alias("status")
    )


def feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the four feed schemas, overwrite the quarantine table with malformed envelopes, and count rows by status."""
    for feed in FEED_RULES:
        check_schema(spark, data_dir, feed)
    validated_feeds = {
        feed: with_validation_status(read_envelopes(spark, data_dir, feed), rules)
        for feed, rules in FEED_RULES.items()
    }
    is_malformed = ~col("status").isin(VALID, OTHER_TYPE)
    # Well-formed rows are only counted, so omit their envelopes from the checkpoint.
    results = materialize(
        union_with_tag("feed", validated_feeds).withColumn(
            "eventattributes", when(is_malformed, col("eventattributes"))
        )
    )
    quarantined = results.filter(is_malformed).hint("rebalance", "feed")
    overwrite_table(
        quarantined, f"{output_dir or new_scratch_path(spark)}/quarantine", ["feed"]
    )
    return results.groupBy("feed", "status").agg(count("*").alias("row_count"))
