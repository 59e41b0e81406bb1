"""Holiday calendar for flagging days when unusual alert volumes and delays are expected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    when,
)

from alertctl.period import DEFAULT_RUN, ControlRun, DateRange
from alertctl.sources.tables import read_table

# Include national holidays, and regional holidays for the regions set in the rules, from FIRST_HOLIDAY onward.
NATIONAL, REGIONAL = "F", "P"
FIRST_HOLIDAY = date(2021, 11, 1)


def holiday_calendar(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return holidays up to the run date and the day after each, using the previous month's calendar version."""
    holiday_type = col("holiday_typ")
    holidays = read_table(
        spark, data_dir, "holidays", DateRange(run.month_end, run.month_end)
    ).filter(
        col("holiday_dt").between(FIRST_HOLIDAY, run.run_date)
        & (
            (holiday_type == NATIONAL)
            | (
                (holiday_type == REGIONAL)
                & col("subcntry_cd").isin(*run.rules.holiday_regions)
            )
        )
    )
    return (
        holidays.withColumn("days_after", explode(array(lit(0), lit(1))))
        .groupBy(date_add("holiday_dt", "days_after").alias("calendar_date"))
        .agg((F.min("days_after") == 1).alias("day_after_only"))
    )


def with_holiday_flag(
    df: DataFrame,
    calendar: DataFrame,
    date_column: str = "transaction_date",
    flag_column: str = "is_holiday",
) -> DataFrame:
    """Add ``flag_column``, indicating whether ``date_column`` is in the calendar (null if the date is null).

    The calendar has at most one row per day, so it is broadcast.
    """
    joined = df.join(
        broadcast(calendar), col(date_column) == col("calendar_date"), "left"
    )
    return joined.select(
        *df.columns,
        when(isnotnull(date_column), isnotnull("calendar_date")).alias(flag_column)
    )
