"""Profile each feed's landing lag and payload fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    when,
)

from alertctl.functions.dates import utc_date
from alertctl.functions.values import parse_json_object
from alertctl.operators.columns import union_with_tag
from alertctl.operators.frequencies import with_frequency_stats
from alertctl.scratch import materialize
from alertctl.sources.envelopes import payload_text, process_time
from alertctl.sources.tables import (
    EVENT_FEEDS,
    INCREMENTAL_FEEDS,
    read_envelopes,
    read_table,
)


def feed_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's lag in days from processing to landing, to show how long a run should wait for late data."""
    envelopes = union_with_tag(
        "feed", {feed: read_table(spark, data_dir, feed) for feed in INCREMENTAL_FEEDS}
    )
    lag_days = datediff("partition_date", utc_date(process_time())).alias("lag_days")
    counts = (
        envelopes.groupBy("feed", lag_days, "event_id")
        .count()
        .groupBy("feed", "lag_days")
        .agg(count("*").alias("events"), (F.sum("count") - count("*")).alias("repeats"))
    )
    known_lag_count = when(col("lag_days").isNotNull(), col("events"))
    distribution = with_frequency_stats(counts, ["feed"], ["lag_days"], known_lag_count)
    return distribution.select(
        *counts.columns, (col("cum_pct") / 100).alias("landed_share")
    )


def payload_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and date range of each feed's top-level JSON payload fields, to detect schema drift."""
    envelopes = union_with_tag(
        "feed", {feed: read_envelopes(spark, data_dir, feed) for feed in EVENT_FEEDS}
    )
    field_names = array_distinct(map_keys(parse_json_object(payload_text())))
    # Each parseable payload also emits one null field name, so the same pass computes the feed's total.
    exploded_fields = envelopes.withColumn(
        "member_name", explode(concat(field_names, array(lit(None))))
    )
    counts = materialize(
        exploded_fields.groupBy("feed", "member_name").agg(
            count("*").alias("row_count"),
            F.min("partition_date").alias("first_seen"),
            F.max("partition_date").alias("last_seen"),
        )
    )
    feed_totals = counts.filter(isnull("member_name")).select(
        "feed", col("row_count").alias("readable")
    )
    share = (col("row_count") / col("readable")).alias("share")
    return (
        counts.filter(isnotnull("member_name"))
        .join(broadcast(feed_totals), "feed")
        .select("feed", "member_name", "row_count", share, "first_seen", "last_seen")
    )
