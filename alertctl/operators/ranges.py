"""Count the events in each of many ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, explode, lit, struct, when

from alertctl.operators.columns import all_not_null, union_by_name
from alertctl.operators.preceding import with_preceding_aggregates


def events_in_range(
    ranges: DataFrame, events: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """For each range, count the events with the same key from ``tick`` to ``tick + length``, inclusive.

    Both inputs have the key columns, an integer ``tick`` and a unique integer ``id``. Returns the range's
    ``id``, its number of ``events``, and the ``first_id`` and ``first_after`` (ticks since the range's start)
    of its earliest event, breaking ties by lowest ID. Null keys never match.

    The timeline is scanned in reverse, and a range's count is the difference between the running counts at
    its two endpoints. The cost is linear even if every range of a key covers every event.
    """
    valid_events = events.filter(all_not_null(*keys, "tick")).select(
        *keys, "tick", "id", lit(0).alias("_sign")
    )
    endpoints = ranges.select(
        *keys, "tick", "id", explode(array(lit(1), lit(-1))).alias("_sign")
    )
    is_event = col("_sign") == 0
    is_start = col("_sign") == 1
    endpoints = endpoints.withColumn(
        "tick", col("tick") + when(is_start, 0).otherwise(length + 1)
    )
    reverse_sort_cols = {
        "_tick": -col("tick"),
        "_is_end": ~is_event,
        "_id": bitwise_not("id"),
    }
    timeline = with_preceding_aggregates(
        union_by_name([valid_events, endpoints]).withColumns(reverse_sort_cols),
        keys,
        list(reverse_sort_cols),
        totals={"_seen": is_event.cast("int")},
        latest={"_next": when(is_event, struct("tick", "id"))},
    )
    ticks_to_next_event = col("_next.tick") - col("tick")
    has_event = is_start & (ticks_to_next_event <= length)
    return (
        timeline.filter(~is_event)
        .groupBy("id")
        .agg(
            F.sum(col("_sign") * col("_seen")).alias("events"),
            F.max(when(has_event, col("_next.id"))).alias("first_id"),
            F.max(when(has_event, ticks_to_next_event)).alias("first_after"),
        )
    )
