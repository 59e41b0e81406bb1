"""Deduplicate feed events and report on resends and exact duplicates."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from alertctl.operators.columns import union_with_tag
from alertctl.operators.frequencies import with_frequency_stats
from alertctl.operators.ranking import first_per_key
from alertctl.operators.skew import lookup_join
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.scratch import materialize, new_scratch_path
from alertctl.sinks.parquet import overwrite_table

MATCH_KEY = "match_key"


@cache
def match_key(feed: str) -> Column:
    """Build a join key from the decision id, falling back to the feed name and event id.

    The key is never null, so rows without a decision id neither cause skew nor match across feeds.
    Deduplication and the join between the feeds both use it, so they share one shuffle per feed.
    """
    fallback_key = concat(lit(f"{feed}#"), col("event_id").cast("string"))
    return coalesce(concat(lit("="), "decision_id"), fallback_key)


def processing_order() -> list[Column]:
    """Return ascending sort keys for deduplication: processing time (nulls last), then event id."""
    return [isnull("process_ts").alias("untimed"), col("process_ts"), col("event_id")]


def deduplicate_events(events: DataFrame, feed: str) -> DataFrame:
    """Add ``match_key`` and keep the first row per decision id, or per event id if the decision id is null."""
    return first_per_key(
        events.withColumn(MATCH_KEY, match_key(feed)), [MATCH_KEY], processing_order()
    )


def first_per_decision(events: DataFrame) -> DataFrame:
    """Keep the first row per decision id, dropping events without one."""
    return first_per_key(
        events.filter(col("decision_id").isNotNull()),
        ["decision_id"],
        processing_order(),
    )


def mark_duplicates(events: DataFrame, feed: str) -> DataFrame:
    """Mark each row as kept or removed in ``fate``, and add the retained row's id as ``kept_event_id``."""
    # Row ids distinguish exact duplicates, and the checkpoint keeps them stable across task retries.
    keyed_events = materialize(
        events.withColumns(
            {MATCH_KEY: match_key(feed), "row": monotonically_increasing_id()}
        )
    )
    duplicate_groups = (
        keyed_events.groupBy(MATCH_KEY)
        .agg(
            F.min(struct(*processing_order(), "row")).alias("winner"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return lookup_join(keyed_events, duplicate_groups, [MATCH_KEY], "left").select(
        *events.columns,
        coalesce("winner.event_id", "event_id").alias("kept_event_id"),
        when(col("winner.row") != col("row"), "removed")
        .otherwise("kept")
        .alias("fate"),
    )


def _read_extracts(
    spark: SparkSession, data_dir: str, run: ControlRun
) -> dict[str, DataFrame]:
    return {
        "decision": extract_week_decisions(spark, data_dir, run),
        "inbox": extract_week_inbox(spark, data_dir, run),
    }


def removed_duplicates(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each feed partitioned into kept and removed rows, and return the removed rows with their kept event id."""
    output_dir = output_dir or new_scratch_path(spark)
    tables_by_feed = {
        feed: overwrite_table(
            mark_duplicates(events, feed), f"{output_dir}/{feed}_duplicates", ["fate"]
        )
        for feed, events in _read_extracts(spark, data_dir, run).items()
    }
    removed = union_with_tag("feed", tables_by_feed).filter(col("fate") == "removed")
    return removed.select(
        "feed", "decision_id", "event_id", "process_ts", "kept_event_id"
    )


def duplicate_id_frequencies(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count how many decision ids occur once, twice and so on in each feed."""
    return count_id_frequencies(**_read_extracts(spark, data_dir, run))


def count_id_frequencies(**extracts: DataFrame) -> DataFrame:
    """Compute the distribution of rows per decision id for each named extract."""
    events = union_with_tag("feed", extracts)
    rows_per_id = events.groupBy("feed", "decision_id").agg(
        count("decision_id").alias("copies")
    )
    counts = (
        rows_per_id.filter(col("copies") > 0)
        .groupBy("feed", "copies")
        .agg(count("*").alias("id_count"))
    )
    return with_frequency_stats(
        counts, ["feed"], ["copies"], col("id_count")
    ).withColumnRenamed("cum_count", "cum_id_count")


def conflicting_resends(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Find the run's decisions that were resent with conflicting values, which deduplication would hide."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    compared_columns = (
        "activity",
        "client_id",
        "account_id",
        "transaction_ts",
        "alert_amount",
        "threshold_amount",
    )
    return (
        extract_week_decisions(spark, data_dir, run)
        .filter(isnotnull("decision_id"))
        .groupBy("decision_id")
        .agg(
            F.min(struct(*processing_order()))["event_id"].alias("kept_event_id"),
            count("*").alias("row_count"),
            concat_ws(
                ",", *[when(has_conflict(name), name) for name in compared_columns]
            ).alias("conflicts"),
        )
        .filter(col("conflicts") != "")
    )
