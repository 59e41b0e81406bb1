"""Per-account event timelines for investigations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from alertctl.functions.dates import seconds_between
from alertctl.operators.columns import all_not_null, union_with_tag
from alertctl.operators.preceding import with_preceding_aggregates
from alertctl.sources.feeds import read_decisions, read_messages

_DETAIL_COLUMNS = ("decision_id", "alert_amount", "activity", "alert_sent")


def account_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's decisions and inbox messages chronologically, with the seconds between events."""
    feeds = {
        "decision": read_decisions(spark, data_dir),
        "inbox": read_messages(spark, data_dir),
    }
    events = (
        union_with_tag("feed", feeds)
        .filter(all_not_null("account_id", "source_ts"))
        .select("feed", "event_id", "account_id", "source_ts", *_DETAIL_COLUMNS)
        .distinct()
    )
    # Timestamp ties are broken by feed name, so "decision" sorts before "inbox".
    steps = with_preceding_aggregates(
        events,
        ["account_id"],
        ["source_ts", "feed", "event_id"],
        totals={"steps_before": lit(1)},
        latest={"previous_ts": col("source_ts")},
    )
    return steps.select(
        "feed",
        "event_id",
        "account_id",
        (col("steps_before") + 1).alias("step_no"),
        "source_ts",
        seconds_between("previous_ts", "source_ts").alias("seconds_since_previous"),
        *_DETAIL_COLUMNS,
    )
