"""Forecast hourly decision event volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from alertctl.functions.dates import HOUR, hour_start, midnight_seconds, utc_hour
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.sources.feeds import read_decisions

_HOURS_PER_WEEK = 168


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    training_weeks: int = 3,
) -> DataFrame:
    """Return actual and forecast event counts for the week's 168 hours, to detect feed outages and spikes.

    The forecast averages two seasonal models of the preceding weeks: the mean for the same hour of the week,
    which is unbiased but noisy, and the hour-of-day profile scaled by the weekday's level, which is smoother.
    """
    start_hour = midnight_seconds(run.start) // HOUR
    hours = range(
        start_hour - training_weeks * _HOURS_PER_WEEK, start_hour + _HOURS_PER_WEEK
    )
    hour = col("hour")
    counts = (
        read_decisions(spark, data_dir)
        .select("event_id", utc_hour("source_ts").alias("hour"))
        .filter(hour.between(hours[0], hours[-1]))
        .groupBy("hour")
        .agg(count_distinct("event_id").alias("actual"))
    )
    # From here on there is one row per hour (four weeks by default), regardless of feed size.
    series = spark.range(hours.start, hours.stop, numPartitions=1).toDF("hour")
    series = series.join(broadcast(counts), "hour", "left").fillna(0, ["actual"])

    def training_mean(*season_keys: Column) -> Column:
        return avg(when(hour < start_hour, col("actual"))).over(
            Window.partitionBy(*season_keys)
        )

    hour_of_week = pmod(hour, lit(_HOURS_PER_WEEK))
    smoothed = try_divide(
        training_mean(hour_of_week % 24) * training_mean(floor(hour_of_week / 24)),
        training_mean(),
    )
    forecast = (training_mean(hour_of_week) + coalesce(smoothed, lit(0.0))) / 2
    forecast_week = series.withColumn("forecast", forecast).filter(hour >= start_hour)
    return forecast_week.select(
        hour_start(hour).alias("hour_start"), "actual", "forecast"
    )
