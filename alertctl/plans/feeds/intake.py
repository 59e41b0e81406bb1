"""Daily input row counts for a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from alertctl.operators.columns import union_by_name, union_with_tag
from alertctl.operators.ranking import deduplicate_by_key
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.plans.preferences.history import read_initial_load
from alertctl.sources.tables import read_table


def text_partitioned_feeds(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count rows read and extracted per feed and daily partition, whether the partition key is a string or a date."""
    initial_load = deduplicate_by_key(
        read_initial_load(spark, data_dir, run), ["event_id"]
    )
    inputs = {
        "decision_feed": (
            run.landing_days,
            extract_week_decisions(spark, data_dir, run),
        ),
        "inbox_feed": (run.landing_days, extract_week_inbox(spark, data_dir, run)),
        "preference_load": (run.load_days, initial_load),
    }
    raw_rows = union_with_tag(
        "feed",
        {
            feed: read_table(spark, data_dir, feed, days)
            for feed, (days, _) in inputs.items()
        },
    )
    extracted_rows = union_with_tag(
        "feed", {feed: df for feed, (_, df) in inputs.items()}
    ).withColumn("taken", lit(True))
    counts = count_if(isnull("taken")).alias("row_count"), count("taken").alias(
        "extracted"
    )
    return (
        union_by_name([raw_rows, extracted_rows])
        .groupBy("feed", "partition_date")
        .agg(*counts)
    )
