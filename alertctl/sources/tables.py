"""Declared schemas and readers for the input tables."""

import re
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from alertctl import paths
from alertctl.period import ALL_DAYS, DateSet, DateRange

CATALOG_PREFIX = "catalog:"
PARSING_TASKS_SETTING = "spark.alertctl.parsingTasks"

ENVELOPE_SCHEMA = (
    "event_id bigint, eventattributes map<string,string>, partition_date date"
)

SCHEMAS = {
    "decision_feed": ENVELOPE_SCHEMA,
    "inbox_feed": ENVELOPE_SCHEMA,
    "preference_load": ENVELOPE_SCHEMA,
    "preference_feed": ENVELOPE_SCHEMA,
    "relation_daily": """
        clnt_no bigint, ar_id string, snap_dt date, reltn_typ int, prmry_clnt_ind string, clnt_typ int""",
    "account_daily": """
        ar_id string, snap_dt date, srvc_cd int, captr_dt date, spcfc_fnd_ind string, acct_no string,
        open_cls_sts string, dt_open date, dt_cls date, curr_cd string, shrt_nm string, chg_dt date,
        lst_updt_dt_tm timestamp, acct_catg_cd string, acct_typ int, acct_cls int""",
    "deposit_daily": """
        ar_id string, snap_dt date, dep_acct_sts int, msg_cd1 int, msg_cd2 int, msg_cd3 int, msg_cd4 int,
        msg_cd5 int, restraint_date date, restraint_ovrrd_dt date, restraint_typ string""",
    "balance_daily": "ar_id string, snap_dt date, bal decimal(18,2)",
    "holidays": "holiday_dt date, holiday_typ string, subcntry_cd string, cntry_cd string, snap_dt date",
}

ALERT_FEEDS = ("decision_feed", "inbox_feed")
INCREMENTAL_FEEDS = (*ALERT_FEEDS, "preference_feed")
EVENT_FEEDS = (*INCREMENTAL_FEEDS, "preference_load")
SNAPSHOT_TABLES = ("relation_daily", "account_daily", "deposit_daily", "balance_daily")


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has a different type."""


def get_declared_columns(table_name: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their types, in schema order."""
    return dict(column.split() for column in re.split(r",\s", SCHEMAS[table_name]))


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    days: DateRange | DateSet = ALL_DAYS,
) -> DataFrame:
    """Read an input table's declared columns for the landing or snapshot dates in ``days``.

    ``data_dir`` is a directory containing ``<table_name>.parquet``, a file or an optionally partitioned directory.
    Pass ``catalog:<namespace>`` to read from the session catalog instead, such as a metastore.
    A feed's partition values may be dates or strings; see ``parse_partition_date``. Other partitions are not listed.
    """
    partition_column = get_partition_column(table_name)
    if data_dir.startswith(CATALOG_PREFIX):
        df = _read_catalog_table(spark, data_dir, table_name)
    else:
        path = get_table_path(data_dir, table_name)
        partition_dirs = list_partition_dirs(spark, path, partition_column, days)
        df = read_partition_dirs(
            spark.read.schema(_get_read_schema(table_name, partition_dirs is not None)),
            path,
            partition_dirs,
        )
    df = _with_partition_date(df)
    declared_columns = list(get_declared_columns(table_name))
    df = df if days == ALL_DAYS else df.filter(in_date_range(partition_column, days))
    return df if df.columns == declared_columns else df.select(*declared_columns)


def read_envelopes(
    spark: SparkSession, data_dir: str, feed: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Read an event feed's raw envelopes for parsing.

    By default, parsing runs in the scan tasks. It costs far more than reading and a row group cannot be split, so
    a feed with a few large row groups can first be repartitioned to the task count in ``PARSING_TASKS_SETTING``.
    """
    envelopes = read_table(spark, data_dir, feed, days)
    num_tasks = spark.conf.get(PARSING_TASKS_SETTING, None)
    return envelopes.repartition(int(num_tasks)) if num_tasks else envelopes


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table's directory as a streaming file source."""
    path = get_table_path(data_dir, table_name)
    reader = spark.readStream.schema(
        _get_read_schema(
            table_name,
            list_partition_dirs(spark, path, get_partition_column(table_name))
            is not None,
        )
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_partition_date(reader.parquet(path))


def get_partition_column(table_name: str) -> str:
    """Return the date column by which a table may be partitioned."""
    return "partition_date" if table_name in EVENT_FEEDS else "snap_dt"


def in_date_range(column: str, days: DateRange | DateSet) -> Column:
    """Return a predicate testing whether a date column falls within ``days``."""
    if isinstance(days, DateSet):
        return col(column).isin(sorted(days))
    meets_lower_bound = col(column) >= days.first if days.first else lit(True)
    return (
        meets_lower_bound & (col(column) <= days.last)
        if days.last
        else meets_lower_bound
    )


def list_partition_dirs(
    spark: SparkSession, path: str, column: str, days: DateRange | DateSet = ALL_DAYS
) -> list[str] | None:
    """List the partition directories under ``path`` for ``days``, or return None if not partitioned by ``column``.

    Spark lists every file under a table before pruning partitions, which for years of daily partitions takes longer
    than reading a week. This checks only the directory names. A partition whose value is not a valid date is always
    included, so that the read fails instead of silently skipping it.
    """

    def should_include(value: str) -> bool:
        with suppress(ValueError):
            return days.holds(date.fromisoformat(value))
        return True

    partition_values = [
        name.partition("=")[2]
        for name in paths.list_directory(spark, path)
        if name.startswith(f"{column}=")
    ]
    return (
        [
            f"{path}/{column}={value}"
            for value in sorted(partition_values)
            if should_include(value)
        ]
        if partition_values
        else None
    )


def read_partition_dirs(
    reader: DataFrameReader,
    path: str,
    partition_dirs: list[str] | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``partition_dirs`` returned by ``list_partition_dirs``, or the whole table at ``path`` if None."""
    if partition_dirs is None:
        return reader.load(path, file_format)
    return (reader.option("basePath", path) if partition_dirs else reader).load(
        list(map(paths.literal, partition_dirs)), file_format
    )


def parse_partition_date(partition_value: Column) -> Column:
    """Parse a yyyyMMdd or yyyy-MM-dd partition value. Any other string raises an error to avoid silent data loss.

    Spark evaluates filters on this expression against the partition values, so partition pruning still applies.
    """
    date_string = partition_value.cast("string")
    parsed_date = regexp_replace(
        date_string, r"\A(\d{4})-?(\d\d)-?(\d\d)\z|(?s).+", "$1-$2-$3"
    ).try_cast("date")
    return coalesce(
        parsed_date,
        when(
            partition_value.isNotNull(),
            raise_error(concat(lit("Not a landing day: "), date_string)),
        ),
    )


def _get_read_schema(table_name: str, is_partitioned: bool) -> str:
    """Return the declared schema, with ``partition_date`` as a string for partitioned feeds."""
    return (
        SCHEMAS[table_name].replace("partition_date date", "partition_date string")
        if is_partitioned
        else SCHEMAS[table_name]
    )


def _with_partition_date(df: DataFrame) -> DataFrame:
    if dict(df.dtypes).get("partition_date") not in ("string", "int"):
        return df
    return df.withColumn("partition_date", parse_partition_date(col("partition_date")))


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def check_schema(
    spark: SparkSession, data_dir: str, table_name: str, days: DateRange = ALL_DAYS
) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type. Extra columns are allowed.

    Reading with a declared schema turns a missing column into nulls, which a control must not overlook.
    For a partitioned table, only the partitions in ``days`` are checked.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = _read_catalog_table(spark, data_dir, table_name)
    elif (
        partition_dirs := list_partition_dirs(
            spark,
            get_table_path(data_dir, table_name),
            get_partition_column(table_name),
            days,
        )
    ) == []:
        return
    else:
        df = read_partition_dirs(
            spark.read, get_table_path(data_dir, table_name), partition_dirs
        )
    actual_types = {
        column.lower(): dtype for column, dtype in _with_partition_date(df).dtypes
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in get_declared_columns(table_name).items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


def _read_catalog_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table_name}")
