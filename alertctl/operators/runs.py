"""Gaps and islands: collapse consecutive rows into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, struct

from alertctl.operators.columns import union_by_name
from alertctl.operators.preceding import with_preceding_aggregates
from alertctl.scratch import materialize


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], tick: Column, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` for each maximal run of consecutive integer ticks within a key.

    ``df`` must have one row per key and tick. With days or hours as ticks, the number of rows per key is then
    bounded by the time span, regardless of data volume.
    """
    # The difference between a tick and its row number is constant until there is a gap.
    run_id = tick - row_number().over(Window.partitionBy(*keys).orderBy(tick))
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def build_validity_periods(
    events: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse a log with one event per key and timestamp into periods in which ``state_cols`` do not change.

    Returns the keys, ``valid_from``, ``valid_to`` (exclusive; null for the open period), the state columns and
    the number of ``events``. A key may have any number of events.
    """
    log = materialize(
        events.select(
            *keys,
            col(time_col).alias("valid_from"),
            struct(*state_cols).alias("_state"),
        )
    )
    # A null-state sentinel row after each key's last event ends the open period like any other state change.
    with_sentinels = union_by_name([log, log.select(*keys).distinct()]).withColumn(
        "_is_end", col("_state").isNull()
    )
    numbered = with_preceding_aggregates(
        with_sentinels,
        keys,
        ["_is_end", "valid_from"],
        totals={"_position": lit(1)},
        latest={"_previous": col("_state")},
    )
    changes = numbered.filter(~col("_state").eqNullSafe(col("_previous"))).drop(
        "_previous"
    )
    periods = with_preceding_aggregates(
        changes.withColumn("_backwards", -col("_position")),
        keys,
        ["_backwards"],
        latest={"_next": struct("_position", "valid_from")},
    )
    return periods.filter(~col("_is_end")).select(
        *keys,
        "valid_from",
        col("_next.valid_from").alias("valid_to"),
        "_state.*",
        (col("_next._position") - col("_position")).alias("events"),
    )
