"""Spreadsheet-compatible CSV exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spreadsheets are limited to just over a million rows.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that each have a header, even if ``df`` is empty."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match ``schema``."""
    # With a null sentinel that never occurs, an empty field is still null but a quoted one stays an empty string.
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\x00null",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
